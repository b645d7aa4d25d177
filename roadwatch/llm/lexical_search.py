"""Ranked search of all documents for a set of short texts.

Documents are indexed in segments of bounded size.  Each term has a posting list, the
documents that hold it in order, and a range-maximum table over how much each of them
gains by it.  A range of documents can then score no more than the sum of its terms'
maxima.  The search looks at the most promising ranges first: it scores the
document with the greatest gain of a range and goes on with the ranges left and right of it,
until no range can hold a better document than those found.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from roadwatch.llm.common import read_table
from roadwatch.session import cut_lineage

TOP = 50
SEGMENT_DOCUMENTS = 8192
BLOCK_TERMS = 100_000
MERGE_GROUPS = 1000
RANGES_AT_ONCE = 512
NO_ID = np.iinfo(np.int64).max
# ASCII letters and digits and all bytes of other characters make up terms.
FOLD = bytes(b + 32 if 65 <= b <= 90 else b if b > 127 or chr(b).isalnum() else 32 for b in range(256))
SEGMENTS = "ids binary, lengths binary, terms binary, docs binary, counts binary"
FOUND = "item int, score bigint, id bigint"


def terms_of(text: str) -> list[bytes]:
    """Terms of a text in order; only A-Z are lower-cased."""
    return text.encode().translate(FOLD).split()


@dataclass
class RangeMaxima:
    """Where the greatest value of any range of ``values`` is, in constant time."""

    values: np.ndarray

    def __post_init__(self):
        self.table = [np.arange(len(self.values), dtype=np.int32)]
        width = 1
        while 2 * width <= len(self.values):
            left, right = self.table[-1][:-width], self.table[-1][width:]
            self.table.append(np.where(self.values[right] > self.values[left], right, left))
            width *= 2
        self.starts = np.cumsum([0, *map(len, self.table)])[:-1]
        self.table = np.concatenate(self.table)

    def find(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """Places of the maxima of non-empty ranges ``start`` to ``end`` (exclusive)."""
        level = np.frexp(end - start)[1] - 1
        left = self.table[self.starts[level] + start]
        right = self.table[self.starts[level] + end - (1 << level)]
        return np.where(self.values[right] > self.values[left], right, left)


class Segment:
    """Posting lists of a run of documents, in order of term and document."""

    def __init__(self, ids: np.ndarray, lengths: np.ndarray, terms: np.ndarray, docs: np.ndarray,
                 counts: np.ndarray, n_docs: int, n_terms: int):
        self.ids, self.keys = ids, terms.astype(np.int64) * len(ids) + docs
        # Python's integers: the product may pass 64 bits for very long texts.
        length_part = np.array([50 + 50 * n * n_docs // max(1, n_terms) for n in lengths.tolist()])
        self.gains = 10**9 * counts.astype(np.int64) // (1000 * counts + 20 * length_part[docs])
        self.maxima = RangeMaxima(self.gains)

    def search(self, terms: np.ndarray, weights: np.ndarray, best: np.ndarray, top: int) -> np.ndarray:
        """``best`` (rows of minus score and id, in order) with this segment's documents."""
        size = len(self.ids)
        first = np.searchsorted(self.keys, terms * size)
        last = np.searchsorted(self.keys, (terms + 1) * size)
        here = last > first
        terms, weights = terms[here], weights[here]
        starts, ends, low = first[here][None], last[here][None], np.zeros(1, np.int64)
        waiting = []  # ranges of postings per term, first document, bound and where to split

        def add(starts: np.ndarray, ends: np.ndarray, low: np.ndarray) -> None:
            held = ends > starts
            at = self.maxima.find(np.where(held, starts, 0), np.where(held, ends, 1))
            gains = np.where(held, self.gains[at] * weights, 0)
            most = gains.argmax(axis=1)[:, None]
            split = self.keys[np.take_along_axis(at, most, 1)[:, 0]] % size
            waiting.append((starts, ends, low, gains.sum(axis=1), split))

        if len(terms):
            add(starts, ends, low)
        while waiting:
            starts, ends, low, bound, split = map(np.concatenate, zip(*waiting))
            waiting.clear()
            hopeful = bound > 0
            if len(best) == top:  # of equal scores the smaller ids count
                score, last_id = -best[-1, 0], best[-1, 1]
                hopeful &= (bound > score) | (bound == score) & (self.ids[np.minimum(low, size - 1)] < last_id)
            order = np.flatnonzero(hopeful)
            if not len(order):
                break
            order = order[np.argsort(-bound[order], kind="stable")]
            now, later = order[:RANGES_AT_ONCE], order[RANGES_AT_ONCE:]
            if len(later):
                waiting.append((starts[later], ends[later], low[later], bound[later], split[later]))
            starts, ends, low, split = starts[now], ends[now], low[now], split[now]
            wanted = terms * size + split[:, None]
            at = np.clip(np.searchsorted(self.keys, wanted), starts, ends)
            hit = (at < ends) & (self.keys[np.minimum(at, len(self.keys) - 1)] == wanted)
            scores = np.where(hit, self.gains[np.minimum(at, len(self.keys) - 1)] * weights, 0).sum(axis=1)
            best = np.concatenate([best, np.stack([-scores, self.ids[split]], axis=1)])
            best = best[np.lexsort((best[:, 1], best[:, 0]))][:top]
            add(np.concatenate([starts, at + hit]), np.concatenate([at, ends]), np.concatenate([low, split + 1]))
        return best


def index_documents(docs: DataFrame, numbers: dict[bytes, int]) -> DataFrame:
    """Segments of posting lists for the terms in ``numbers``, with every document's length."""
    def index(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for at in range(0, len(frame), SEGMENT_DOCUMENTS):
                rows = frame.iloc[at:at + SEGMENT_DOCUMENTS].sort_values("id", kind="stable")
                lengths, keys, counts = [], [], []
                for doc, text in enumerate(rows["text"]):
                    words = terms_of(text)
                    own, n = np.unique(np.array([numbers[w] for w in words if w in numbers], np.int64),
                                       return_counts=True)
                    lengths.append(len(words))
                    keys.append(own * len(rows) + doc)
                    counts.append(n)
                keys, counts = np.concatenate(keys), np.concatenate(counts)
                order = np.argsort(keys)
                yield pd.DataFrame([{
                    "ids": rows["id"].to_numpy().tobytes(), "lengths": np.array(lengths, np.int64).tobytes(),
                    "terms": (keys[order] // len(rows)).astype(np.int32).tobytes(),
                    "docs": (keys[order] % len(rows)).astype(np.int32).tobytes(),
                    "counts": counts[order].astype(np.int64).tobytes()}])

    return docs.select(F.coalesce("doc_id", F.lit(int(NO_ID))).alias("id"),
                       F.coalesce("text", F.lit("")).alias("text")).mapInPandas(index, SEGMENTS)


def search_block(docs: DataFrame, items: list[tuple[int, set[bytes]]], top: int) -> DataFrame:
    """The ``top`` documents of each (item_id, terms), by one pass over the texts."""
    spark = docs.sparkSession
    numbers = {term: i for i, term in enumerate(sorted(set().union(*(own for _, own in items))))}
    segments = cut_lineage(index_documents(docs, numbers))

    def count(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        df, totals = np.zeros(len(numbers) + 2, np.int64), np.zeros(2, np.int64)
        for frame in frames:
            for terms, lengths in zip(frame["terms"], frame["lengths"]):
                found = np.bincount(np.frombuffer(terms, np.int32), minlength=len(numbers) + 2)
                lengths = np.frombuffer(lengths, np.int64)
                df, totals = df + found, totals + [(lengths > 0).sum(), lengths.sum()]
        df[-2:] = totals
        yield pd.DataFrame({"term": np.arange(len(df)), "n": df})[df > 0]

    # One number for each term of the block and two for the corpus.
    sums = dict(map(tuple, segments.select("terms", "lengths").mapInPandas(count, "term int, n bigint")
                    .groupBy("term").agg(F.sum("n")).collect()))
    n_docs, n_terms = sums.get(len(numbers), 0), sums.get(len(numbers) + 1, 0)
    df = np.array([sums.get(i, 0) for i in range(len(numbers))])
    weights = np.floor(1000 * np.log((2 * n_docs + 2) / (2 * df + 1))).astype(np.int64)
    wanted = [np.array(sorted(numbers[t] for t in own), np.int64) for _, own in items]
    wanted = [own[(weights[own] > 0) & (df[own] > 0)] for own in wanted]

    def search(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        best = [np.zeros((0, 2), np.int64)] * len(wanted)
        for frame in frames:
            for ids, lengths, *postings in frame.itertuples(index=False):
                segment = Segment(np.frombuffer(ids, np.int64), np.frombuffer(lengths, np.int64),
                                  np.frombuffer(postings[0], np.int32), np.frombuffer(postings[1], np.int32),
                                  np.frombuffer(postings[2], np.int64), n_docs, n_terms)
                best = [segment.search(own, weights[own], old, top) for own, old in zip(wanted, best)]
        for item, rows in enumerate(best):
            yield pd.DataFrame({"item": item, "score": -rows[:, 0], "id": rows[:, 1]})

    found = segments.mapInPandas(search, FOUND).where("score > 0")
    ranked = F.row_number().over(Window.partitionBy("item").orderBy(F.desc("score"), "id"))
    # Each task hands on its best of each item; these meet in groups first.
    group = Window.partitionBy("item", "group").orderBy(F.desc("score"), "id")
    found = (found.withColumn("group", F.spark_partition_id() % MERGE_GROUPS)
             .withColumn("rank", F.row_number().over(group)).where(F.col("rank") <= top)
             .withColumn("rank", ranked).where(F.col("rank") <= top))
    names = spark.createDataFrame([(i, item_id) for i, (item_id, _) in enumerate(items)],
                                  "item int, item_id bigint")
    return found.join(F.broadcast(names), "item").select(
        "item_id", "rank", F.when(F.col("id") != int(NO_ID), F.col("id")).alias("doc_id"), "score")


def query_blocks(items: DataFrame, block_terms: int) -> Iterator[list[tuple[int, set[bytes]]]]:
    """(item_id, terms) of ``items`` in lists of about ``block_terms`` terms in all."""
    texts = (items.groupBy("item_id").agg(F.sort_array(F.collect_list("text")).alias("texts"))
             .orderBy("item_id"))
    block, held = [], 0
    for row in texts.toLocalIterator():
        terms = {term for text in row.texts for term in terms_of(text)}
        block.append((row.item_id, terms))
        held += len(terms)
        if held >= block_terms:
            yield block
            block, held = [], 0
    if block:
        yield block


def rank_documents(docs: DataFrame, items: DataFrame, top: int = TOP,
                   block_terms: int = BLOCK_TERMS) -> DataFrame:
    """The ``top`` best of ``docs`` (``doc_id``, ``text``) for each of ``items`` (``item_id``, ``text``).

    A term's weight falls with the number of documents that hold it, and its gain grows with
    its count in a document and shrinks with the document's length; scores are integers.
    Per item: ``item_id``, ``rank`` from 1, ``doc_id`` and ``score`` above 0, equal scores by
    ascending id, rows without an id last.

    A null text has no terms.  Rows that share an ``item_id`` are one item with the terms of all;
    rows that share a ``doc_id`` are documents of their own.  Other columns are ignored.  Items are
    taken in blocks of about ``block_terms`` terms, each with a pass of its own over
    ``docs``, so their number is not limited.
    """
    found = None
    for block in query_blocks(items, block_terms):
        ranked = search_block(docs, block, top)
        found = ranked if found is None else found.unionAll(ranked)
    if found is None:
        return docs.sparkSession.createDataFrame(
            [], "item_id bigint, rank int, doc_id bigint, score bigint")
    return found


def rank_documents_job(spark: SparkSession, folder: str) -> DataFrame:
    """The 50 best of all ``documents`` for each text of ``benchmark``."""
    return rank_documents(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
