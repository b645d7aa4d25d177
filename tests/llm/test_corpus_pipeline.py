import random
from collections import Counter

import corpus_pipeline

DOCUMENTS = "doc_id bigint, text string, lang string, source string, n_chars bigint, score string"
LABELS = "doc_id bigint, quality int, toxic int"


def tables(spark, folder, docs, labels):
    spark.createDataFrame(docs, DOCUMENTS).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(labels, LABELS).write.parquet(f"{folder}/labels.parquet")
    return str(folder)


def test_each_stage_keeps_what_it_should(spark, tmp_path):
    rng = random.Random(8)  # all texts, rude words included, are made up for the test
    words = ["".join(rng.choices("abcdefghijklmnop", k=7)) for _ in range(3000)]

    def text(n):
        return " ".join(rng.choices(words, k=n))

    texts = {i: text(80) for i in range(300)}
    toxic = {i: " ".join(w for pair in zip(text(60).split(), rng.choices(["grolk", "snarv", "blemp"], k=60))
                         for w in pair) for i in range(300, 400)}
    copies = {400: texts[7], 401: texts[7], 402: texts[8]}
    passage = text(60)
    sharing = {500: f"{text(50)} {passage} {text(50)}", 501: f"{text(50)} {passage} {text(50)}"}
    long = {600: text(60_000)}
    docs = [(i, t, "en", "x", len(t), "y") for i, t in {**texts, **toxic, **copies, **sharing, **long}.items()]
    docs += [(700, None, None, None, None, None), (None, text(80), None, None, None, None), docs[9]]
    labels = [(i, 1, int(i in toxic)) for i in {**texts, **toxic}] + [(None, None, None)]
    folder = tables(spark, tmp_path, docs, labels)

    kept, names = spark.read.parquet(f"{folder}/documents.parquet"), [name for name, _ in corpus_pipeline.STAGES]
    results = {}
    for name, stage in corpus_pipeline.STAGES:
        stage(spark, kept, folder).write.parquet(str(tmp_path / name))
        kept = spark.read.parquet(str(tmp_path / name))
        results[name] = kept.collect()
        if name != names[-1]:
            assert kept.columns == [column.split()[0] for column in DOCUMENTS.split(", ")]

    clean = Counter(row[0] for row in docs if row[0] not in toxic)
    assert Counter(r.doc_id for r in results["toxicity"]) == clean
    unique = set(clean) - set(copies)
    assert Counter(r.doc_id for r in results["near_duplicates"]) == Counter(unique)
    cut = {r.doc_id: r.text for r in results["repeated_passages"]}
    assert set(cut) == unique and cut[600].split() == long[600].split()
    assert all(passage not in cut[i] and len(cut[i].split()) == 100 for i in sharing)
    pieces = {}
    for r in results["packing"]:
        pieces.setdefault(r.doc_id, []).append(r)
    assert set(pieces) == unique
    for own in pieces.values():  # every token lies in exactly one piece
        end = 0
        for r in sorted(own, key=lambda r: r.start):
            assert r.start == end
            end += r.length
        assert end == own[0].doc_tokens


def test_no_documents(spark, tmp_path):
    folder = tables(spark, tmp_path, [], [])
    assert corpus_pipeline.run(spark, folder).collect() == []
