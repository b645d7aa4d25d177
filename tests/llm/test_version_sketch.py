import random

import numpy as np

from roadwatch.llm import version_sketch as vs


def made_up_texts():
    rng = random.Random(8)
    texts = [" ".join(rng.choice("abcdefgh") * rng.randint(1, 5) + rng.choice(["", ".", "\n"])
                      for _ in range(rng.choice((0, 1, 5, 100, 3000)))) for _ in range(60)]
    return texts + ["same line\n" * 500, None, ""]


def test_recovers_exactly_the_differing_digests():
    rng = np.random.default_rng(1)
    for shared, ours, theirs in ((0, 0, 0), (1000, 3, 4), (50, 0, 6), (0, 5, 0)):
        d = rng.integers(0, 2**63, shared + ours + theirs).astype(np.uint64)
        a, b = d[:shared + ours], np.concatenate([d[:shared], d[shared + ours:]])
        found = vs.differing_digests(vs.sketch(a, 48) - vs.sketch(b, 48))
        assert sorted(found) == sorted(d[shared:])
    many = rng.integers(0, 2**63, 500).astype(np.uint64)
    assert vs.differing_digests(vs.sketch(many, 48)) is None
    assert vs.n_differing([many, many[:9]], [many[:100], many[:9]]).tolist() == [400, 0]


def test_likeness_is_that_of_the_passage_sets(spark):
    texts = made_up_texts()
    rows = [(i, t, texts[i - 1], "x") for i, t in enumerate(texts)]
    table = spark.createDataFrame(rows, "id int, now string, then string, now_fingerprint string")
    got = vs.compare_versions(table, "now", ["then"]).collect()
    assert len(got) == len(rows)
    for r in got:
        a, b = (set(vs.passage_digests(t or "").tolist()) for t in (r.now, r.then))
        assert abs(r.then_likeness - (len(a & b) / len(a | b) if a | b else 1)) < 1e-12
        assert (r.now_fingerprint == r.then_fingerprint) == (a == b)


def test_an_edit_changes_little():
    text = " ".join(f"w{i}" + "." * (i % 9 == 0) for i in range(600))
    a, b = vs.passage_digests(text), vs.passage_digests(text.replace("w300 ", "new words here "))
    assert 0.95 < vs.likeness([a], [b])[0] < 1


def test_short_sentences_stay_like_their_edited_version():
    ours = vs.passage_digests("The road was closed because a lorry had lost wood.")
    theirs = vs.passage_digests("The road was closed again after two cars had met.")
    assert vs.likeness([ours], [theirs])[0] > 0


def test_empty_table(spark):
    none = spark.createDataFrame([], "a string, b string")
    assert vs.compare_versions(none, "a", ["b"]).collect() == []
