"""Remove word passages that occur more than once in a corpus.

A window is ``window_words`` consecutive words of a document.  Every word
covered by a window whose word sequence also starts anywhere else goes.  The
windows are counted by super-k-mer partitioning:

1. The minimiser of a window is the smallest hash among its short word
   sequences.  Equal windows have equal minimisers, and neighbours mostly
   share theirs, so a text falls into few *runs* of windows.  Minimisers that
   occur once in the corpus cannot belong to a repeated window; their runs
   stay where they are.
2. Each other run travels as one packed string to its minimiser's bucket,
   where its windows are sorted and counted exactly.
3. A minimiser with very many runs is not gathered: its windows go
   out one by one as digests, which Spark counts with partial aggregation.

Texts are handled once however many copies there are; copies count.
"""

from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadwatch.llm.common import read_table, sorted_groups, text_key

WINDOW_WORDS = 35
MINIMISER_WORDS = 5
BUCKET_WINDOWS = 75_000  # about 30 MB in a worker
RANGES_AT_ONCE = 10_000


def window_runs(words: list[bytes], window: int,
                gram: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Word ranges (first, stop) of the runs of one text, their minimisers and
    in how many places of its run each minimiser leads windows."""
    if len(words) < window:
        return (np.array([], np.int64),) * 4
    x = np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64, len(words))
    grams = len(x) - gram + 1
    mixed = np.zeros(grams, np.uint64)
    for i in range(gram):
        mixed = mixed * np.uint64(0x9E3779B97F4A7C15) + x[i:i + grams]
    mixed = (mixed ^ (mixed >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    least = mixed = mixed ^ (mixed >> np.uint64(29))
    span, wanted = 1, window - gram + 1
    while span < wanted:  # the minimum over a span is that over two shorter ones
        step = min(span, wanted - span)
        least, span = np.minimum(least[:-step], least[step:]), span + step
    changes = least[1:] != least[:-1]
    first = np.concatenate(([0], np.flatnonzero(changes) + 1))
    stop = np.concatenate((first[1:], [len(least)])) + window - 1
    # Where a window starts with its minimiser, the next one has another place of it.
    moves = np.concatenate(([True], changes | (mixed[:len(least) - 1] == least[:-1])))
    return first, stop, least[first].view(np.int64), np.add.reduceat(moves.astype(np.int64), first)


def _repeated_ranges(runs: dict[str, np.ndarray], window: int) -> Iterator[tuple[str, int, int]]:
    """Word ranges that repeated windows cover, among the runs of one minimiser."""
    copies = runs["copies"]
    if len(copies) == 1 and copies[0] == 1 and runs["words"][0].count(b" ") < window:
        return  # one window, once
    windows, owners = [], []
    for i, packed in enumerate(runs["words"]):
        ends = list(accumulate(map(len, packed.split(b" ")), lambda end, n: end + 1 + n))
        starts = [0, *(end + 1 for end in ends[:len(ends) - window])]
        windows += [packed[a:b] for a, b in zip(starts, ends[window - 1:])]
        owners += [(i, at) for at in range(len(starts))]
    order = sorted(range(len(windows)), key=windows.__getitem__)
    marked, last = set(), None
    for at in order:
        if last is not None and windows[at] == windows[last]:
            marked |= {owners[at], owners[last]}
        elif copies[owners[at][0]] > 1:
            marked.add(owners[at])
        last = at
    start = before = None
    for run, at in sorted(marked):  # neighbouring windows make one range
        if before is None or run != before[0] or at > before[1] + window:
            if before is not None:
                yield _range(runs, before[0], start, before[1] + window)
            start = at
        before = run, at
    if before is not None:
        yield _range(runs, before[0], start, before[1] + window)


def _range(runs: dict[str, np.ndarray], run: int, start: int, stop: int) -> tuple[str, int, int]:
    first = int(runs["first"][run])
    return runs["text_key"][run], first + start, first + stop


def repeated_ranges(texts: DataFrame, window: int = WINDOW_WORDS, gram: int = MINIMISER_WORDS,
                    bucket_windows: int = BUCKET_WINDOWS) -> DataFrame:
    """``(text_key, first, stop)``: word ranges covered by repeated windows.

    ``texts`` holds distinct texts: ``text_key``, ``text``, ``copies``.
    """
    def find(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            found = [window_runs(t.encode().split(), window, gram) for t in frame["text"]]
            sizes = [len(f[0]) for f in found]
            yield pd.DataFrame({
                "text_key": np.repeat(frame["text_key"].to_numpy(), sizes),
                **{name: np.concatenate([f[i] for f in found])
                   for i, name in enumerate(("first", "stop", "minimiser", "places"))},
                "copies": np.repeat(frame["copies"].to_numpy(), sizes)})

    runs = texts.mapInPandas(
        find, "text_key string, first int, stop int, minimiser bigint, places int, copies bigint")
    shared = (runs.groupBy("minimiser")
              .agg(F.sum(F.col("copies") * F.col("places")).alias("n"), F.sum(F.col("stop") - F.col("first") - (window - 1)).alias("windows"))
              .where("n > 1").select("minimiser", (F.col("windows") > bucket_windows).alias("spread")))
    wanted = (runs.join(shared, "minimiser").groupBy("text_key")
              .agg(F.collect_list(F.struct("first", "stop", "minimiser", "spread")).alias("runs")))

    def pack(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        columns, rows = ["text_key", "copies", "first", "minimiser", "spread", "words"], []
        for frame in frames:
            for key, text, copies, own in zip(frame["text_key"], frame["text"],
                                              frame["copies"], frame["runs"]):
                words = text.encode().split()
                for run in own:
                    first, stop = run["first"], run["stop"]
                    # A run of a very common minimiser goes out window by window.
                    for a, b in (((i, i + window) for i in range(first, stop - window + 1))
                                 if run["spread"] else [(first, stop)]):
                        packed = b" ".join(words[a:b])
                        rows.append((key, copies, a, run["minimiser"], run["spread"],
                                     xxhash.xxh3_128_digest(packed) if run["spread"] else packed))
                        if len(rows) >= RANGES_AT_ONCE:
                            yield pd.DataFrame(rows, columns=columns)
                            rows = []
        yield pd.DataFrame(rows, columns=columns)

    def count(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        found, columns = [], ["text_key", "first", "stop"]
        for runs in sorted_groups(frames, "minimiser"):
            found.extend(_repeated_ranges(runs, window))
            if len(found) >= RANGES_AT_ONCE:
                yield pd.DataFrame(found, columns=columns)
                found = []
        yield pd.DataFrame(found, columns=columns)

    schema = ("text_key string, copies bigint, first int, minimiser bigint, spread boolean, "
              "words binary")
    packed = texts.join(wanted, "text_key").mapInPandas(pack, schema)
    gathered = (packed.where("not spread").drop("spread").repartition("minimiser")
                .sortWithinPartitions("minimiser")
                .mapInPandas(count, "text_key string, first int, stop int"))
    spread = packed.where("spread")
    common = spread.groupBy("words").agg(F.sum("copies").alias("n")).where("n > 1")
    return gathered.union(spread.join(common, "words", "left_semi")
                          .select("text_key", "first", F.col("first") + window))


def without_repeats(docs: DataFrame, window: int = WINDOW_WORDS, gram: int = MINIMISER_WORDS,
                    bucket_windows: int = BUCKET_WINDOWS) -> DataFrame:
    """Per distinct text of ``docs``: ``text_key``, ``n_words``, ``n_removed``
    and ``kept``, its words outside repeated windows joined by one space.

    Words are runs of characters other than ASCII white space.  Null and
    empty texts have no words.  Only the column ``text`` is read.
    """
    texts = (docs.select(text_key().alias("text_key"), F.coalesce("text", F.lit("")).alias("text"))
             .groupBy("text_key").agg(F.first("text").alias("text"), F.count("*").alias("copies")))
    ranges = (repeated_ranges(texts, window, gram, bucket_windows).groupBy("text_key")
              .agg(F.collect_list("first").alias("firsts"), F.collect_list("stop").alias("stops")))

    def cut(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            rows = []
            for key, text, firsts, stops in zip(frame["text_key"], frame["text"],
                                                frame["firsts"], frame["stops"]):
                words = text.encode().split()
                depth = np.zeros(len(words) + 1, np.int64)
                if firsts is not None:
                    np.add.at(depth, firsts, 1)
                    np.add.at(depth, stops, -1)
                keep = np.cumsum(depth[:-1]) == 0
                kept = [words[i] for i in np.flatnonzero(keep)] if firsts is not None else words
                rows.append((key, len(words), len(words) - len(kept), b" ".join(kept).decode()))
            yield pd.DataFrame(rows, columns=["text_key", "n_words", "n_removed", "kept"])

    return texts.join(ranges, "text_key", "left").mapInPandas(
        cut, "text_key string, n_words bigint, n_removed bigint, kept string")


def remove_repeats(docs: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """``docs`` with repeated passages cut from ``text`` and ``n_chars``, where
    there is one, counted anew.  Every row stays, also one that loses all its
    words; texts without a repeat are unchanged."""
    cleaned = without_repeats(docs, window).where("n_removed > 0").select("text_key", "kept")
    rows = docs.select(F.struct("*").alias("row"), text_key().alias("text_key"))
    text = F.coalesce("kept", "row.text")
    columns = {"text": text, "n_chars": F.length(text).cast("bigint")}
    return rows.join(cleaned, "text_key", "left").select(
        *[columns.get(c, F.col("row")[c]).alias(c) for c in docs.columns])


def removed_repeats(docs: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """Per document: ``doc_id``, ``n_words``, ``n_removed`` and ``kept_sha256``,
    the digest of the words kept."""
    cleaned = without_repeats(docs, window).select(
        "text_key", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
    return (docs.select("doc_id", text_key().alias("text_key"))
            .join(cleaned, "text_key").drop("text_key"))


def removed_repeats_job(spark: SparkSession, folder: str) -> DataFrame:
    """What repeated passages of 35 words cost each of the ``documents``."""
    return removed_repeats(read_table(spark, folder, "documents"))
