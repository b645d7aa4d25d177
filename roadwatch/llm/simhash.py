"""Near-duplicate documents by SimHash, found through deletion variants.

A fingerprint has 64 bits; bit *i* is set when more than half the hashes of
the text's word shingles have it set.  Two fingerprints that differ in at most
``d`` bits are found without comparing all pairs: cut the 64 bits into few
segments, so few that some segments of the two differ in one bit at most.  Each
fingerprint is filed under every variant of those segments with one bit
deleted; two that may be near then share a key, and the distance of
those that meet is verified.
"""

from collections.abc import Iterator
from itertools import combinations, repeat

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roadwatch.llm.common import read_table, sorted_groups, text_key
from roadwatch.llm.components import connected_components
from roadwatch.session import cut_lineage

SHINGLE_WORDS = 4
MAX_BITS = 4
HASH_SEED = 42
HASHES_AT_ONCE = 1 << 16
FILED_ROWS = 2_000_000
KEY_BITS = 24
LINKS_AT_ONCE = 10_000


def text_fingerprint(text: str, shingle_words: int) -> int:
    """The signed 64-bit fingerprint of one text; 0 when it has no words.

    Words are runs of bytes other than ASCII white space, A-Z in lower case.
    """
    words = text.encode().lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1)
    starts = np.concatenate(([0], ends[:-1]))[:max(1, len(words) - shingle_words + 1)].tolist()
    ends = (ends[min(shingle_words, len(words)) - 1:] - 1).tolist()
    shingles = map(joined.__getitem__, map(slice, starts, ends))
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)),
                         "<u8", len(starts))
    ones = sum(np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
               .sum(axis=0, dtype=np.int64)
               for part in np.split(hashes, range(HASHES_AT_ONCE, len(hashes), HASHES_AT_ONCE)))
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<i8")[0])


def fingerprint(text: Column, shingle_words: int) -> Column:
    """Column of fingerprints of a text column."""
    def of(texts: pd.Series) -> pd.Series:
        return pd.Series([text_fingerprint(t, shingle_words) for t in texts], dtype="int64")
    return F.pandas_udf(of, "bigint")(F.coalesce(text, F.lit("")))


def deletion_masks(max_bits: int, count: int) -> list[int]:
    """Bit masks such that fingerprints within ``max_bits`` agree under one.

    Each mask keeps some segments less one bit.  With ``max_bits // 2 + 1``
    segments, one of them differs by a bit at most.  More segments allow
    longer keys (all but ``max_bits - 1`` segments together differ by a bit at
    most), which very many fingerprints need to keep chance meetings rare;
    ``count`` fingerprints get keys of 8 times as many values, 24 bits at least,
    up to 8 segments.
    """
    for segments in range(max_bits // 2 + 1, 9):
        edges = [64 * i // segments for i in range(segments + 1)]
        kept = min(segments, max(1, segments - max_bits + 1))
        masks = []
        for chosen in combinations(range(segments), kept):
            bits = [b for s in chosen for b in range(edges[s], edges[s + 1])]
            whole = sum(1 << b for b in bits)
            masks += [whole & ~(1 << b) for b in bits]
        if 1 << min(m.bit_count() for m in masks) >= max(8 * count, 1 << KEY_BITS):
            break
    return [m - (1 << 64) if m >> 63 else m for m in masks]


def _hang_together(values: np.ndarray, max_bits: int) -> Iterator[tuple[np.ndarray, int]]:
    """Groups of ``values`` that links connect, each with one member.

    Grows a group from a seed and compares only with values not reached yet,
    so a dense group costs few passes however large it is.
    """
    values = values.view(np.uint64)  # of signed numbers, numpy counts the bits of the absolute value
    if len(values) == 2:  # nearly all keys that are shared by chance
        if 0 < int(np.bitwise_count(values[0] ^ values[1])) <= max_bits:
            yield values[:1].view(np.int64), values[1].view(np.int64)
        return
    left = np.unique(values)
    while len(left) > 1:
        seed, left = left[0], left[1:]
        group, queue = [], [seed]
        while queue and len(left):
            near = np.bitwise_count(left ^ queue.pop()) <= max_bits
            if near.any():
                group.append(left[near])
                queue.extend(left[near])
                left = left[~near]
        if group:
            yield np.concatenate(group).view(np.int64), seed.view(np.int64)


def near_links(fingerprints: DataFrame, max_bits: int = MAX_BITS,
               bucket_rows: int = 1 << 20) -> DataFrame:
    """Links ``(a, b)`` between distinct fingerprints that join the same ones as
    all pairs within ``max_bits`` would, but only a few per fingerprint.

    ``fingerprints`` has one bigint column without repeats.  A key shared by more than
    ``bucket_rows`` fingerprints is cut into parts, and each two parts meet in
    a task of their own.
    """
    fingerprints = fingerprints.toDF("f")
    count = fingerprints.count()
    masks = deletion_masks(max_bits, count)
    filed = (fingerprints.repartition(1 + count * len(masks) // FILED_ROWS).select("f", F.posexplode(F.array(*map(F.lit, masks))))
             .select("f", F.xxhash64("pos", F.col("col").bitwiseAND(F.col("f"))).alias("key")))
    shared = filed.groupBy("key").agg(F.count("*").alias("n")).where("n > 1")
    parts = F.ceil(F.col("n") / bucket_rows).cast("int")
    # Spark reckons the filed rows as few as the fingerprints, and would broadcast them.
    met = (filed.join(shared.hint("merge"), "key")
           .select("f", "key", parts.alias("parts"),
                   F.pmod(F.xxhash64("f"), parts).cast("int").alias("part"))
           .select("f", "key", "part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1))
                   .alias("other"))
           .select("f", F.xxhash64("key", F.least("part", "other"), F.greatest("part", "other"))
                   .alias("block")))

    def link(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        found: list[tuple[np.ndarray, int]] = []
        for rows in sorted_groups(frames, "block"):
            found.extend(_hang_together(rows["f"], max_bits))
            if len(found) >= LINKS_AT_ONCE:
                yield _as_links(found)
                found = []
        yield _as_links(found)

    return (met.repartition("block").sortWithinPartitions("block")
            .mapInPandas(link, "a bigint, b bigint").distinct())


def _as_links(found: list[tuple[np.ndarray, int]]) -> pd.DataFrame:
    return pd.DataFrame({
        "a": np.concatenate([g for g, _ in found]) if found else np.array([], np.int64),
        "b": np.repeat(np.array([s for _, s in found], np.int64), [len(g) for g, _ in found])})


def similar_texts(docs: DataFrame, shingle_words: int = SHINGLE_WORDS,
                  max_bits: int = MAX_BITS) -> DataFrame:
    """Per distinct text of ``docs``: ``text_key``, ``fingerprint`` and
    ``group_id``, which texts share when links of at most ``max_bits`` bits
    connect them.  Null and empty texts have fingerprint 0; an empty table
    gives an empty result.  Other columns of ``docs`` are not read.
    """
    marked = cut_lineage(docs.select(
        text_key().alias("text_key"),
        fingerprint(F.col("text"), shingle_words).alias("fingerprint")).distinct())
    groups = connected_components(near_links(marked.select("fingerprint").distinct(), max_bits))
    return (marked.join(groups, marked["fingerprint"] == groups["node"], "left")
            .select("text_key", "fingerprint",
                    F.coalesce("root", "fingerprint").alias("group_id")))


def near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS,
                    max_bits: int = MAX_BITS) -> DataFrame:
    """Per document: ``doc_id``, ``fingerprint`` as 16 hex digits and
    ``component_id``, the smallest ``doc_id`` among the documents that links
    connect with it.  A null ``doc_id`` keeps its row and never names a
    component unless all its members are null; repeated rows stay."""
    marked = docs.select("doc_id", text_key().alias("text_key")).join(
        similar_texts(docs, shingle_words, max_bits), "text_key")
    least = marked.groupBy("group_id").agg(F.min("doc_id").alias("component_id"))
    return marked.join(least, "group_id").select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        "component_id")


def keep_one_per_group(docs: DataFrame, shingle_words: int = SHINGLE_WORDS,
                       max_bits: int = MAX_BITS) -> DataFrame:
    """``docs`` with one document of each group of near duplicates, that with
    the smallest ``doc_id`` (nulls last, then by text digest), all columns unchanged."""
    similar = similar_texts(docs, shingle_words, max_bits).select("text_key", "group_id")
    order = F.struct(F.col("doc_id").isNull(), "doc_id")
    kept = (docs.select("doc_id", text_key().alias("text_key")).groupBy("text_key")
            .agg(F.min(order).alias("first")).join(similar, "text_key").groupBy("group_id")
            .agg(F.min(F.struct("first", "text_key")).alias("least")).select("least.text_key"))
    # Whole rows are shuffled once, and of equal texts only one a task.
    return (docs.select(F.struct("*").alias("row"), order.alias("order"), text_key().alias("text_key"))
            .groupBy("text_key").agg(F.min_by("row", "order").alias("row"))
            .join(kept, "text_key", "left_semi").select("row.*"))


def near_duplicates_job(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of the whole ``documents`` table."""
    return near_duplicates(read_table(spark, folder, "documents"))
