import re
from itertools import permutations

from roadwatch.llm.filter_audit import audit_filters

NUMBERS = " ".join(f"w{i}" for i in range(120))


def brute_force(docs, labels):
    """Run every order over every document."""
    texts = [(i, t or "", lang or "") for i, t, lang, _ in docs]
    good = {i for i, quality, _ in labels if quality == 1}
    toxic = {i for i, _, label in labels if label == 1}

    def failures(doc_id, text):
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        tests = {"A": len(words) < 100, "B": 100 * len(set(words)) < 80 * len(words),
                 "C": 100 * len(re.findall("[A-Z]", text)) > 10 * len(text),
                 "D": bool(re.search(r"[#$%&*|]", text)),
                 "E": doc_id is not None and any(t == text and i is not None and i < doc_id
                                                 for i, t, _ in texts)}
        return {name for name, fails in tests.items() if fails}

    rows = []
    for part in {lang for _, _, lang in texts}:
        own = [(i, failures(i, t)) for i, t, lang in texts if lang == part]
        removed_by = dict.fromkeys("ABCDE", 0)
        found = []
        for order in map("".join, permutations("ABCDE")):
            alive = list(own)
            for step, name in enumerate(order, 1):
                removed = [i for i, failed in alive if name in failed]
                fails = sum(name in failed for _, failed in own)
                alive = [(i, failed) for i, failed in alive if name not in failed]
                removed_by[name] += len(removed)
                found.append((part, order, step, len(alive), len(removed), fails - len(removed),
                              sum(failed == {name} for _, failed in own),
                              sum(i in good for i in removed), sum(i in toxic for i in removed)))
        rows += [(*row, removed_by[row[1][row[2] - 1]]) for row in found]
    return sorted(rows)


def test_every_order_matches_brute_force(spark):
    docs = [(1, NUMBERS, "en", "x"), (2, NUMBERS, "de", "x"), (3, NUMBERS, "en", None),
            (4, None, "en", "x"), (5, "", None, "x"), (6, "A B\tC\n" * 60, "", "x"),
            (7, NUMBERS + " 5%", "en", "x"), (8, NUMBERS + " 5%", "en", "x"), (None, NUMBERS, "en", "x"),
            (None, NUMBERS, "en", "x"), (9, "é ü " * 300, "fr", "x"), (9, "é ü " * 300, "fr", "x"),
            (10, NUMBERS.upper(), "de", "x"), (11, " lead " + NUMBERS, "de", "x"), (0, "few words", "en", "x"),
            (12, "long " * 20000, "en", "x")]
    labels = [(2, 1, 0), (3, 1, 1), (3, 1, None), (8, None, 1), (12, 1, 1), (4, 0, 1), (None, 1, 1), (99, 1, 1)]
    found = audit_filters(spark.createDataFrame(docs, "doc_id bigint, text string, lang string, mask string"),
                          spark.createDataFrame(labels, "doc_id bigint, quality int, toxic int"))
    assert sorted(map(tuple, found.collect())) == brute_force(docs, labels)


def test_no_documents(spark):
    docs = spark.createDataFrame([], "doc_id bigint, text string, lang string")
    assert audit_filters(docs, spark.createDataFrame([], "doc_id bigint, quality int, toxic int")).count() == 0
