"""Score texts by a bigram model with deleted interpolation.

A word's probability mixes three estimates: how often it follows the word
before it, how often it occurs, and a uniform one for words never seen.  How far to trust the
first depends on how often its context was seen, so contexts are put into buckets by
frequency.  Each bucket has weights of its own, learned by expectation-maximisation on
documents that were withheld from the counts (Jelinek and Mercer, 1980).

Counts grow with the corpus and no worker holds them all.  Documents are gathered into
batches; each sends its different words and word pairs, packed by hash, to the tasks
that add them up, and gets their totals back.
"""

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roadwatch.llm.common import read_table
from roadwatch.session import work_path

BATCH_TOKENS = 1 << 20
SLOT_TOKENS = 1 << 21
PSEUDO_COUNT = 0.1
CELLS_PER_DOUBLING = 4
END = b"\n"  # white space, so no word of a text equals it
UNLEARNED, COUNTED, WITHHELD = 0, 1, 2
NO_ID = np.iinfo(np.int64).max
BATCHES = ("batch bigint, use int, n_tokens bigint, ids binary, lengths binary, tokens binary, "
           "words binary")
GRAMS = "size int, slot bigint, batch bigint, use int, keys binary, counts binary"
TOTALS = "size int, slot bigint, batch bigint, learned binary, counted binary, n_different bigint"
SCORES = ("id bigint, held_out boolean, n_tokens bigint, n_known bigint, base_score double, "
          "score double")


def _mixed(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each pair of 64-bit hashes; the order within a pair counts."""
    x = first * np.uint64(0x9E3779B97F4A7C15) + second
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        x = (x ^ x >> np.uint64(shift)) * np.uint64(factor)
    return x ^ x >> np.uint64(31)


class Batch:
    """Documents as numbers of their words, in the order in which words first occur."""

    def __init__(self):
        self.numbers, self.ids, self.tokens = {END: 0}, [], []
        self.held = 0

    def add(self, doc_id: int, text: str) -> None:
        numbers = self.numbers
        own = [numbers.setdefault(word, len(numbers)) for word in text.encode().lower().split()]
        self.ids.append(doc_id)
        self.tokens.append(np.array(own + [0], np.uint32))
        self.held += len(own) + 1

    def row(self, number: int, use: int) -> tuple:
        words = np.fromiter(map(xxhash.xxh64_intdigest, self.numbers), np.uint64, len(self.numbers))
        return (number, use, self.held, np.array(self.ids, np.int64).tobytes(),
                np.array([*map(len, self.tokens)], np.int64).tobytes(),
                np.concatenate(self.tokens).tobytes(), words.tobytes())


def batch_documents(docs: DataFrame, use: Column) -> DataFrame:
    """``docs`` as batches of documents of the same ``use``."""
    def gather(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        names = [c.split()[0] for c in BATCHES.split(", ")]
        open_batches, number = {}, TaskContext.get().partitionId() << 32
        for frame in frames:
            for doc_id, text, kind in zip(frame["id"], frame["text"], frame["use"]):
                batch = open_batches.setdefault(kind, Batch())
                batch.add(doc_id, text)
                if batch.held >= BATCH_TOKENS:
                    yield pd.DataFrame([open_batches.pop(kind).row(number, kind)], columns=names)
                    number += 1
        for kind, batch in open_batches.items():
            yield pd.DataFrame([batch.row(number, kind)], columns=names)
            number += 1

    return docs.select(F.coalesce("doc_id", F.lit(int(NO_ID))).alias("id"),
                       F.coalesce("text", F.lit("")).alias("text"),
                       use.cast("int").alias("use")).mapInPandas(gather, BATCHES)


def _grams(tokens: bytes, words: bytes, slots: int) -> Iterator[tuple]:
    """For words and for pairs of a batch: which of its different ones each token is, their
    hashes and counts, and the places of those that belong to each slot."""
    tokens, words = np.frombuffer(tokens, np.uint32).astype(np.int64), np.frombuffer(words, np.uint64)
    before = np.concatenate([[0], tokens[:-1]])  # a text's first word follows an end
    pairs, of_token, counts = np.unique(before * len(words) + tokens, return_inverse=True,
                                        return_counts=True)
    hashes = _mixed(words[pairs // len(words)], words[pairs % len(words)])
    for size, at, keys, n in ((1, tokens, words, np.bincount(tokens, minlength=len(words))),
                              (2, of_token, hashes, counts)):
        slot = (keys >> np.uint64(8)) % np.uint64(slots)
        order = np.argsort(slot, kind="stable")
        cuts = np.flatnonzero(np.diff(slot[order])) + 1
        yield size, at, keys, n, {int(slot[own[0]]): own for own in np.split(order, cuts)}


def count_grams(batches: DataFrame, slots: int) -> DataFrame:
    """Totals of every batch's words and pairs: ``learned`` from all learned documents, and
    ``counted`` without the withheld ones (only for batches of these)."""
    def send(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        names = [c.split()[0] for c in GRAMS.split(", ")]
        for frame in frames:
            for batch, use, tokens, words in frame.itertuples(index=False):
                for size, _, keys, counts, places in _grams(tokens, words, slots):
                    yield pd.DataFrame([(size, slot, batch, use, keys[own].tobytes(),
                                         counts[own].astype(np.uint32).tobytes())
                                        for slot, own in places.items()], columns=names)

    def add_up(rows: pd.DataFrame) -> pd.DataFrame:
        keys = np.frombuffer(b"".join(rows["keys"]), np.uint64)
        lengths = rows["keys"].map(len) // 8
        counts, use = np.frombuffer(b"".join(rows["counts"]), np.uint32), np.repeat(rows["use"], lengths)
        different, at = np.unique(keys, return_inverse=True)
        learned, counted = (np.bincount(at, counts * holds.to_numpy(), len(different)).astype(np.int64)
                            for holds in (use != UNLEARNED, use == COUNTED))
        ends = np.cumsum(lengths).tolist()
        own = [at[end - n:end] for end, n in zip(ends, lengths)]
        return pd.DataFrame({
            "size": rows["size"], "slot": rows["slot"], "batch": rows["batch"],
            "learned": [learned[i].tobytes() for i in own],
            "counted": [counted[i].tobytes() if u == WITHHELD else b"" for i, u in zip(own, rows["use"])],
            "n_different": [int((learned > 0).sum())] + [0] * (len(rows) - 1)})

    return (batches.select("batch", "use", "tokens", "words").mapInPandas(send, GRAMS)
            .groupBy("size", "slot").applyInPandas(add_up, TOTALS))


def _counts_of_tokens(batch: pd.DataFrame, totals: pd.DataFrame, column: str, slots: int) -> list[np.ndarray]:
    """For each token of a batch: the count of its context, of itself and of the pair."""
    answers = {(size, slot): value for size, slot, value in
               zip(totals["size"], totals["slot"], totals[column])}
    found = []
    for size, at, keys, _, places in _grams(batch["tokens"][0], batch["words"][0], slots):
        counts = np.empty(len(keys), np.int64)
        for slot, own in places.items():
            counts[own] = np.frombuffer(answers[size, slot], np.int64)
        found += [counts[np.concatenate([[0], at[:-1]])], counts[at]] if size == 1 else [counts[at]]
    return found


def _estimates(counts: list[np.ndarray], n_tokens: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Frequency bucket of the context, and the two maximum-likelihood estimates."""
    context, word, pair = counts
    return np.frexp(context)[1], pair / np.maximum(context, 1), word / max(n_tokens, 1)


def learn_weights(cells: pd.DataFrame, uniform: float, buckets: int = 64) -> np.ndarray:
    """Weights of the pair, word and uniform estimates for each bucket.

    ``cells`` has ``n`` withheld tokens per ``bucket`` with their mean estimates ``pair``
    and ``word``.  A token's worth of pseudo-counts keeps every weight above 0;
    a bucket without tokens takes the weights of the one below it.
    """
    weights = np.full((buckets, 3), 1 / 3)
    for bucket in range(buckets):
        own = cells[cells["bucket"] == bucket]
        if not len(own):
            weights[bucket] = weights[max(0, bucket - 1)]
            continue
        estimates = np.stack([own["pair"], own["word"], np.full(len(own), uniform)], axis=1)
        n = own["n"].to_numpy(float)[:, None]
        for _ in range(1000):
            share = estimates * weights[bucket]
            share = (n * share / share.sum(axis=1, keepdims=True)).sum(axis=0) + 1 / 3
            old, weights[bucket] = weights[bucket].copy(), share / share.sum()
            if np.abs(weights[bucket] - old).max() < 1e-7:
                break
    weights[0] = [0, *(weights[0, 1:] / weights[0, 1:].sum())]  # a context never seen
    return weights


def score_texts(docs: DataFrame, held_out: Column, withheld: Column) -> DataFrame:
    """Log10 probability of every text of ``docs`` (``doc_id``, ``text``).

    Words are separated by ASCII white space, only A-Z are lower-cased, and every text has an end
    as its last token.  The model learns from the documents that are not ``held_out``; those of
    them that are ``withheld`` teach the weights first and are counted then.  Per document:
    ``doc_id``, ``held_out``, ``n_tokens``, ``n_known`` (tokens seen in learned texts),
    ``train_tokens`` (all tokens of these), ``base_score`` (by word counts with ``PSEUDO_COUNT``
    added) and ``score``.

    A null text counts as empty.  Where ``held_out`` is null, as for a null id, the
    document is scored, not learned from and not held out.  Repeated rows are documents of their
    own; other columns are ignored.  A text must fit into a worker's memory several times.
    """
    spark = docs.sparkSession
    use = F.when(held_out | held_out.isNull(), UNLEARNED).when(withheld, WITHHELD).otherwise(COUNTED)
    path = work_path(spark, "language-model")
    batch_documents(docs, use).write.option("compression", "zstd").parquet(f"{path}/batches")
    batches = spark.read.parquet(f"{path}/batches")
    sizes = {row.use: row.n for row in batches.groupBy("use").agg(F.sum("n_tokens").alias("n")).collect()}
    slots = sum(sizes.values()) // SLOT_TOKENS + 1
    count_grams(batches, slots).write.option("compression", "zstd").parquet(f"{path}/totals")
    totals = spark.read.parquet(f"{path}/totals")
    n_different = totals.where("size = 1").agg(F.sum("n_different")).first()[0] or 0
    n_counted = sizes.get(COUNTED, 0)
    n_learned = n_counted + sizes.get(WITHHELD, 0)

    def bin_withheld(_, batch: pd.DataFrame, own: pd.DataFrame) -> pd.DataFrame:
        bucket, pair, word = _estimates(_counts_of_tokens(batch, own, "counted", slots), n_counted)
        with np.errstate(divide="ignore"):
            cells = [np.maximum(np.rint(np.log2(p) * CELLS_PER_DOUBLING), -999).astype(int)
                     for p in (pair, word)]
        frame = pd.DataFrame({"bucket": bucket, "a": cells[0], "b": cells[1], "pair": pair, "word": word})
        sums = frame.groupby(["bucket", "a", "b"], as_index=False).agg(
            n=("pair", "size"), pair=("pair", "sum"), word=("word", "sum"))
        return sums.astype({"n": "int64"})

    # Estimates in steps of a quarter doubling: the cells are bounded, whatever the corpus.
    withheld_batches = batches.where(F.col("use") == WITHHELD)
    cells = (withheld_batches.groupBy("batch")
             .cogroup(totals.where(F.length("counted") > 0).groupBy("batch"))
             .applyInPandas(bin_withheld, "bucket int, a int, b int, n bigint, pair double, word double")
             .groupBy("bucket", "a", "b").agg(F.sum("n").alias("n"), (F.sum("pair") / F.sum("n")).alias("pair"),
                                              (F.sum("word") / F.sum("n")).alias("word"))
             .select("bucket", "n", "pair", "word").toPandas())
    uniform = 1 / (n_different + 1)
    weights = learn_weights(cells, uniform)

    def score(_, batch: pd.DataFrame, own: pd.DataFrame) -> pd.DataFrame:
        counts = _counts_of_tokens(batch, own, "learned", slots)
        bucket, pair, word = _estimates(counts, n_learned)
        mixed = weights[bucket, 0] * pair + weights[bucket, 1] * word + weights[bucket, 2] * uniform
        base = (counts[1] + PSEUDO_COUNT) / (n_learned + PSEUDO_COUNT * (n_different + 1))
        ids, lengths = (np.frombuffer(batch[c][0], np.int64) for c in ("ids", "lengths"))
        starts = np.cumsum(lengths) - lengths
        return pd.DataFrame({
            "id": ids, "held_out": (batch["use"][0] == UNLEARNED) & (ids != NO_ID), "n_tokens": lengths,
            "n_known": np.add.reduceat((counts[1] > 0).astype(np.int64), starts),
            "base_score": np.add.reduceat(np.log10(base), starts),
            "score": np.add.reduceat(np.log10(mixed), starts)})

    scored = (batches.groupBy("batch").cogroup(totals.select("size", "slot", "batch", "learned").groupBy("batch"))
              .applyInPandas(score, SCORES))
    return scored.select(F.when(F.col("id") != int(NO_ID), F.col("id")).alias("doc_id"), "held_out",
                         "n_tokens", "n_known", F.lit(n_learned).cast("bigint").alias("train_tokens"),
                         "base_score", "score")


def score_documents(docs: DataFrame) -> DataFrame:
    """:func:`score_texts` with a tenth of all ids held out and a tenth of the others withheld."""
    digest = F.crc32(F.col("doc_id").cast("string").cast("binary"))
    return score_texts(docs, digest % 10 == 0, F.pmod(F.xxhash64("doc_id"), F.lit(10)) == 0)


def score_documents_job(spark: SparkSession, folder: str) -> DataFrame:
    """Language-model scores of the whole ``documents`` table."""
    return score_documents(read_table(spark, folder, "documents"))
