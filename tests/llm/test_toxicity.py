import random
from itertools import accumulate

import pytest
from pyspark.sql import functions as F

from roadwatch.llm import toxicity as tx

SCHEMA = "doc_id bigint, text string, score string"  # a clashing extra column


@pytest.fixture(scope="module")
def corpus(spark):
    """Words and insults made up for the test; a tenth of the texts is toxic."""
    rng = random.Random(4)
    words = ["".join(rng.choices("abcdefghi", k=4)) for _ in range(500)]
    rows, labels = [], []
    for i in range(1500):
        text = rng.choices(words, k=rng.randint(5, 200))
        toxic = i % 10 == 0
        for _ in range(3 * toxic):
            text.insert(rng.randrange(len(text)), rng.choice(["zounds", "Knave!", "VARLET"]))
        rows.append((i, " ".join(text), "x"))
        labels.append((i, int(toxic)))
    rows += [(3000 + i, rows[0][1] + f" copy{i}", None) for i in range(200)]
    labels += [(3000 + i, 1) for i in range(200)] + [(5000, 1), (None, 1), (1, None)]
    rows += [(None, None, "x"), (None, "you knave you varlet", "x"), (6000, "", "x"), (6000, "", "x")]
    return (spark.createDataFrame(rows, SCHEMA),
            spark.createDataFrame(labels, "doc_id bigint, toxic int"), dict(labels))


def test_finds_held_out_toxic_documents(corpus):
    docs, labels, truth = corpus
    rows = tx.scored_documents(docs, labels).collect()
    assert len(rows) == docs.count()
    judged = [r for r in rows if r.held_out and r.doc_id in truth]
    assert len(judged) > 250
    assert sum(r.predicted == truth[r.doc_id] for r in judged) >= 0.98 * len(judged)
    assert all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.5) for r in rows)
    assert all(bool(r.passages) or not r.predicted for r in rows)


def test_clean_documents_stay_as_they_are(corpus):
    docs, labels, truth = corpus
    kept = tx.without_toxic(docs, labels)
    assert kept.columns == docs.columns
    clean = docs.where(F.col("doc_id").isin([i for i, t in truth.items() if t == 0]))
    assert clean.exceptAll(kept).count() <= 3
    assert kept.where("doc_id = 6000").count() == 2
    assert kept.where("doc_id is null and text is not null").count() == 0


def test_nothing_is_rejected_without_examples(corpus):
    docs, labels, _ = corpus
    assert tx.without_toxic(docs, labels.where("toxic = 0")).count() == docs.count()
    assert tx.scored_documents(docs.where("false"), labels).collect() == []


def test_passages_are_the_maximal_ones():
    rng = random.Random(9)
    for _ in range(300):
        scores = [rng.choice([-1.0, -1.0, -1.0, 2.0, 3.5]) for _ in range(rng.randint(1, 14))]
        sums = [0.0, *accumulate(scores)]

        def maximal(a, b):  # by definition: the best passage, then the same on both sides
            if a >= b:
                return []
            best, i, j = max(((sums[j] - sums[i], i, j) for i in range(a, b)
                              for j in range(i + 1, b + 1)), key=lambda x: (x[0], x[1] - x[2], -x[1]))
            return maximal(a, i) + [(i, j - 1, best)] + maximal(j, b) if best > 0 else []
        hits = [(i, s) for i, s in enumerate(scores) if s > 0]
        assert tx.maximal_passages(hits, 1.0) == maximal(0, len(scores))


def test_scattered_hits_take_linear_time():
    # No two of these join, and each starts from a lower sum than the one before.
    hits = [(10 * i, 1.0) for i in range(200_000)]
    found = tx.maximal_passages(hits, 1.0)
    assert [(a, b) for a, b, _ in found] == [(at, at) for at, _ in hits]
    # Here each starts from a higher sum than all before, and the last one joins them all.
    steps = [(2 * i, 1.5) for i in range(200_000)]
    assert [p[:2] for p in tx.maximal_passages(steps, 1.0)] == [(0, 2 * 199_999)]
