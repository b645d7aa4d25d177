import hashlib
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from roadwatch.llm import repeated_passages as rp

SCHEMA = "doc_id bigint, text string, n_chars bigint, kept string"  # a clashing extra column


def made_up_texts(seed=1):
    """Random words made up for the test, with shared and repeated passages."""
    rng = random.Random(seed)
    words = lambda n: [rng.choice("ab") + rng.choice("cdé") * rng.randint(0, 3) for _ in range(n)]
    shared = [words(n) for n in (34, 35, 36, 60)]
    texts = [" ".join(words(rng.choice((0, 10, 50, 200))) + rng.choice(shared)
                      + words(rng.choice((0, 40)))) for _ in range(40)]
    texts.append(" ".join(["same"] * 200))
    texts.append("\n".join([" ".join(words(12))] * 9))
    return texts + texts[:5] + [None, "", " \x0b ", "one", " ".join(words(34)), "y" * 50_000]


def slow_removal(texts, window):
    split = [(t or "").encode().split() for t in texts]
    seen = Counter(tuple(w[i:i + window]) for w in split for i in range(len(w) - window + 1))
    for words in split:
        gone = {j for i in range(len(words) - window + 1)
                if seen[tuple(words[i:i + window])] > 1 for j in range(i, i + window)}
        yield len(words), len(gone), b" ".join(w for i, w in enumerate(words) if i not in gone)


@pytest.mark.parametrize("bucket_windows", [1, 5000])
def test_matches_counting_every_window(spark, bucket_windows):
    texts = made_up_texts()
    docs = spark.createDataFrame([(i, t, 0, "x") for i, t in enumerate(texts)], SCHEMA)
    got = (docs.select("doc_id", rp.text_key().alias("text_key"))
           .join(rp.without_repeats(docs, bucket_windows=bucket_windows), "text_key").collect())
    assert {r.doc_id: (r.n_words, r.n_removed, r.kept.encode()) for r in got} == \
        dict(enumerate(slow_removal(texts, rp.WINDOW_WORDS)))
    assert len(got) == len(texts)


def test_digest_of_kept_words(spark):
    texts = made_up_texts(2)
    docs = spark.createDataFrame([(i, t, 0, "x") for i, t in enumerate(texts)], SCHEMA)
    got = {r.doc_id: (r.n_words, r.n_removed, r.kept_sha256)
           for r in rp.removed_repeats(docs).collect()}
    assert got == {i: (n, gone, hashlib.sha256(kept).hexdigest())
                   for i, (n, gone, kept) in enumerate(slow_removal(texts, rp.WINDOW_WORDS))}


def test_documents_keep_their_rows_and_columns(spark):
    passage = " ".join(f"p{i}" for i in range(40))
    rows = [(1, f"start\n{passage} end", 0, "k"), (2, passage, 0, None), (2, passage, 0, None),
            (None, "left  alone\n", 99, "k"), (3, None, None, "k")]
    cleaned = rp.remove_repeats(spark.createDataFrame(rows, SCHEMA))
    assert cleaned.columns == ["doc_id", "text", "n_chars", "kept"]
    got = sorted(map(tuple, cleaned.select(F.coalesce("doc_id", F.lit(0)), "text", "n_chars",
                                           "kept").collect()), key=repr)
    assert got == sorted([(1, "start end", 9, "k"), (2, "", 0, None), (2, "", 0, None),
                          (0, "left  alone\n", 12, "k"), (3, None, None, "k")], key=repr)


def test_empty_table(spark):
    assert rp.removed_repeats(spark.createDataFrame([], SCHEMA)).collect() == []
