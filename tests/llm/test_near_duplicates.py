import random

import pytest
import xxhash
from pyspark.sql import functions as F

from roadwatch.llm import simhash
from roadwatch.llm.components import connected_components

SCHEMA = "doc_id bigint, text string, fingerprint string"  # a clashing extra column


def made_up_texts(seed=3):
    """Random words made up for the test, with copies and near copies."""
    rng = random.Random(seed)
    word = lambda: "".join(rng.choices("abcdeé", k=rng.randint(1, 6)))
    texts = [" ".join(word() for _ in range(rng.choice((1, 3, 4, 60, 400)))) for _ in range(60)]
    for _ in range(60):
        words = rng.choice(texts[:60]).split(" ")
        words[rng.randrange(len(words))] = word()
        texts.append(" ".join(words))
    return texts + texts[:10] + [None, "", " \t\n", "A b\x0bC  d", "a B c D", "x" * 100_000]


def slow_fingerprint(text):
    words = [w for w in (text or "").encode().lower().split()]
    shingles = [b" ".join(words[i:i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, seed=42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def slow_components(values, max_bits):
    root = list(range(len(values)))

    def find(i):
        while root[i] != i:
            i = root[i]
        return i
    for i, a in enumerate(values):
        for j in range(i):
            if (a ^ values[j]).bit_count() <= max_bits:
                a_root, b_root = sorted((find(i), find(j)))
                root[b_root] = a_root
    return [find(i) for i in range(len(values))]


def test_matches_comparison_of_all_pairs(spark):
    texts = made_up_texts()
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], SCHEMA)
    prints = [slow_fingerprint(t) for t in texts]
    expected = {(i, f"{p:016x}", c)
                for i, (p, c) in enumerate(zip(prints, slow_components(prints, 4)))}
    assert {tuple(r) for r in simhash.near_duplicates(docs).collect()} == expected


@pytest.mark.parametrize("count", [10, 1 << 22, 1 << 30])
@pytest.mark.parametrize("bits", [0, 1, 2, 4, 6])
def test_near_fingerprints_always_share_a_key(bits, count):
    rng = random.Random(bits)
    masks = simhash.deletion_masks(bits, count)
    for _ in range(500):
        differ = sum(1 << b for b in rng.sample(range(64), bits))
        assert any(m & differ == 0 for m in masks)


def test_links_in_small_parts_join_the_same_fingerprints(spark):
    rng = random.Random(5)
    centre = rng.getrandbits(64)
    prints = {centre ^ sum(1 << b for b in rng.sample(range(64), 3)) for _ in range(150)}
    prints |= {rng.getrandbits(64) for _ in range(50)}
    for _ in range(20):  # pairs that differ in the sign bit and another
        pair = rng.getrandbits(64)
        prints |= {pair, pair ^ (1 << 63 | 1 << rng.randrange(63))}
    values = sorted(p - (p >> 63 << 64) for p in prints)
    table = spark.createDataFrame([(v,) for v in values], "f bigint")
    roots = slow_components([v % (1 << 64) for v in values], 4)
    expected = {(v, values[r]) for v, r in zip(values, roots) if values[r] != v}
    for rows in (7, 1 << 20):
        links = simhash.near_links(table, 4, bucket_rows=rows)
        assert {tuple(r) for r in connected_components(links).collect()} == expected


def test_filed_fingerprints_are_never_broadcast(spark, capsys):
    links = simhash.near_links(spark.range(1000).select(F.xxhash64("id")))
    links.collect()
    links.explain()
    plan = capsys.readouterr().out
    assert "SortMergeJoin" in plan and "BroadcastHashJoin" not in plan


def test_components_of_a_long_chain(spark):
    chain = spark.range(200).select((F.col("id") + 1).alias("x"), F.col("id").alias("y"))
    odd = spark.createDataFrame([(500, 500), (None, 3), (900, 901), (901, 900)], "x long, y long")
    found = {tuple(r) for r in connected_components(chain.union(odd)).collect()}
    assert found == {(i, 0) for i in range(1, 201)} | {(901, 900)}


def test_one_document_of_each_group_stays(spark):
    long = " ".join(f"w{i}" for i in range(300))
    rows = [(5, long, "a"), (2, long, "b"), (None, long, "c"), (7, "other words here", None),
            (7, "other words here", None), (9, None, "d"), (8, "", "e")]
    kept = simhash.keep_one_per_group(spark.createDataFrame(rows, SCHEMA))
    assert kept.columns == ["doc_id", "text", "fingerprint"]
    assert sorted(r.doc_id for r in kept.collect()) == [2, 7, 8]


def test_empty_table(spark):
    docs = spark.createDataFrame([], SCHEMA)
    assert simhash.near_duplicates(docs).collect() == []
    assert simhash.keep_one_per_group(docs).collect() == []
