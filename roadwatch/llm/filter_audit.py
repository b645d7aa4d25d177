"""How filters on documents interact, for every order in which they can run.

A document is removed by the first filter of an order that it fails, so what a
filter removes depends on those before it.  All that matters of a document is which
filters it fails.  Documents are therefore counted by that mask first; then each
count is folded across all orders at once and the results are added up, so trying
every order costs no further pass over the texts.
"""

import json
from itertools import permutations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from roadwatch.llm.common import read_table, text_key

LEAST_WORDS = 100
LEAST_DISTINCT_PERCENT = 80
MOST_CAPITALS_PERCENT = 10
FILTERS = "ABCDE"
ORDERS = ["".join(order) for order in permutations(FILTERS)]
COPY = 1 << FILTERS.index("E")
MEASURES = ("kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost")


def text_failures(text: Column, words: Column) -> Column:
    """The filters that a text fails by itself, one bit each.

    A: under 100 words.  B: under 80 % of its words are distinct.  C: over 10 % of
    its characters are in A-Z.  D: it holds any of ``#$%&*|``.
    """
    fails = [F.size(words) < LEAST_WORDS,
             100 * F.size(F.array_distinct(words)) < LEAST_DISTINCT_PERCENT * F.size(words),
             100 * F.regexp_count(text, F.lit("[A-Z]")) > MOST_CAPITALS_PERCENT * F.length(text),
             text.rlike("[#$%&*|]")]
    return sum(F.when(failed, 1 << bit).otherwise(0) for bit, failed in enumerate(fails))


def count_masks(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Documents per ``part``, ``mask`` of failed filters and label: ``n``, ``good`` and
    ``toxic`` of them.

    ``part`` is ``lang``, null as empty.  Filter E fails copies of a text with a smaller
    ``doc_id``; of rows without an id none fails it.  Texts are told apart by a 128-bit digest.
    """
    flags = labels.where("doc_id is not null").groupBy("doc_id").agg(
        F.coalesce(F.max(F.col("quality") == 1), F.lit(False)).alias("good"),
        F.coalesce(F.max(F.col("toxic") == 1), F.lit(False)).alias("toxic"))
    words = F.array_remove(F.split("text", r"[\x20\x09-\x0D]+"), "")
    rows = (docs.select("doc_id", F.coalesce("lang", F.lit("")).alias("part"),
                        F.coalesce("text", F.lit("")).alias("text"))
            .select("*", words.alias("words"))
            .select("doc_id", "part", F.unhex(text_key()).alias("digest"),
                    text_failures(F.col("text"), F.col("words")).alias("mask"))
            .join(flags, "doc_id", "left").fillna(False, ["good", "toxic"]))
    # Rows of one id first: the join has put them together already.  Then copies of a text are
    # counted before they meet, so that a text of a third of all documents is a few rows.
    cell = ["digest", "part", "mask", "good", "toxic"]
    of_id = F.struct("doc_id", "rows")
    copies = (rows.groupBy("doc_id", *cell).agg(F.count("*").alias("rows")).groupBy(cell)
              .agg(F.sum("rows").alias("rows"),
                   F.min(F.when(F.col("doc_id").isNotNull(), of_id)).alias("first"),
                   F.sum(F.when(F.col("doc_id").isNull(), F.col("rows")).otherwise(0)).alias("no_id")))
    smallest = F.min("first.doc_id").over(Window.partitionBy("digest"))
    originals = F.col("no_id") + F.when(F.col("first.doc_id") == smallest,
                                        F.col("first.rows")).otherwise(0)
    both = F.array(F.struct("mask", F.col("originals").alias("n")),
                   F.struct((F.col("mask") + COPY).alias("mask"),
                            (F.col("rows") - F.col("originals")).alias("n")))
    return (copies.withColumn("originals", originals)
            .select("part", "good", "toxic", F.explode(both).alias("own"))
            .groupBy("part", "own.mask")
            .agg(F.sum("own.n").alias("n"),
                 F.sum(F.when(F.col("good"), F.col("own.n")).otherwise(0)).alias("good"),
                 F.sum(F.when(F.col("toxic"), F.col("own.n")).otherwise(0)).alias("toxic")))


def fold_across_orders(cell: Column, orders: Column) -> Column:
    """What every step of every order does to the documents of one mask: an array of a
    struct of ``MEASURES`` per order and step.  ``orders`` holds arrays of filter bits."""
    def step(state: Column, bit: Column) -> Column:
        fails = cell["mask"].bitwiseAND(bit) != 0
        removed = state["alive"] & fails
        counts = {"kept": (state["alive"] & ~fails, "n"), "removed": (removed, "n"),
                  "redundant": (~state["alive"] & fails, "n"),
                  "unique_fails": (cell["mask"] == bit, "n"),
                  "good_lost": (removed, "good"), "toxic_lost": (removed, "toxic")}
        return F.struct((state["alive"] & ~fails).alias("alive"), F.concat(state["steps"], F.array(
            F.struct(*(F.when(holds, cell[of]).otherwise(F.lit(0).cast("bigint")).alias(name)
                       for name, (holds, of) in counts.items())))).alias("steps"))

    steps = T.ArrayType(T.StructType([T.StructField(m, T.LongType(), False) for m in MEASURES]), False)
    start = F.struct(F.lit(True).alias("alive"), F.array().cast(steps).alias("steps"))
    return F.flatten(F.transform(orders, lambda order: F.aggregate(order, start, step,
                                                                   lambda state: state["steps"])))


def audit_filters(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Effect of each filter at each step of each order, per language.

    Takes ``docs`` (``doc_id``, ``text``, ``lang``) and ``labels`` (``doc_id``, ``quality``,
    ``toxic``); other columns are ignored.  Per ``part`` (a language; null as empty),
    ``filter_order`` and ``step`` (from 1): documents ``kept`` after it, ``removed`` by it,
    ``redundant`` (they fail its filter but went before), ``unique_fails`` (they fail no other
    filter), ``good_lost`` and ``toxic_lost`` (labelled ones among the removed), and
    ``shapley``, what the filter removes summed over all orders.  A null text
    counts as empty.  An id with several labels has each label that any of them gives.
    Without documents there are no rows.
    """
    # One literal: a plan with an expression for every step of every order takes seconds to make.
    bits = json.dumps([[1 << FILTERS.index(f) for f in order] for order in ORDERS])
    orders = F.from_json(F.lit(bits), "array<array<int>>")
    nothing = F.struct(*(F.lit(0).cast("bigint").alias(m) for m in MEASURES))
    add = lambda x, y: F.struct(*((x[m] + y[m]).alias(m) for m in MEASURES))
    # A part has at most 32 masks, whatever the number of its documents.
    cells = F.collect_list(F.struct("mask", "n", "good", "toxic"))
    sums = F.aggregate("cells", F.array_repeat(nothing, len(ORDERS) * len(FILTERS)), lambda total, cell:
                       F.zip_with(total, fold_across_orders(cell, orders), add))
    names = F.split(F.lit(" ".join(ORDERS)), " ")
    step = F.col("at") % len(FILTERS) + 1
    order = F.get(names, F.floor(F.col("at") / len(FILTERS)).cast("int"))
    whole = Window.partitionBy("part", F.substring("filter_order", F.col("step"), F.lit(1)))
    return (count_masks(docs, labels).groupBy("part").agg(cells.alias("cells"))
            .select("part", F.posexplode(sums).alias("at", "sums"))
            .select("part", order.alias("filter_order"), step.alias("step"), "sums.*")
            .withColumn("shapley", F.sum("removed").over(whole)))


def audit_filters_job(spark: SparkSession, folder: str) -> DataFrame:
    """The filters' interaction on the whole ``documents`` table."""
    return audit_filters(read_table(spark, folder, "documents"), read_table(spark, folder, "labels"))
