"""How well a score ranks rows, without sorting a group in one task."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roadwatch.operators.ordering import with_range


def ranking_quality(rows: DataFrame, key: str, score: str, positive: str,
                    n_ranges: int | None = None) -> DataFrame:
    """Per ``key``: ``n_rows``, ``n_positive`` and ``auc``, the share of pairs of a positive
    and another row in which the positive has the higher ``score``; ties count half.

    ``auc`` is null if either kind is missing; rows with a null score or a null ``positive``
    are left out.  Equal scores are counted together first.  The scores are then cut into ranges:
    rows below a range are known from the totals of the ranges, and only the scores inside one
    are sorted, so a key with most of the rows is still spread over many tasks.
    """
    counts = (rows.where(F.col(score).isNotNull() & F.col(positive).isNotNull())
              .groupBy(F.col(key).alias("key"), F.col(score).alias("score"))
              .agg(F.count_if(F.col(positive)).alias("hits"),
                   F.count_if(~F.col(positive)).alias("others")))
    ranged = with_range(counts, "score", n_ranges)
    before = Window.partitionBy("key").orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    lower = (ranged.groupBy("key", "_range").agg(F.sum("others").alias("others"))
             .select(F.col("key").alias("range_key"), F.col("_range").alias("range_no"),
                     F.coalesce(F.sum("others").over(before), F.lit(0)).alias("in_lower_ranges")))
    inside = (Window.partitionBy("key", "_range").orderBy("score")
              .rowsBetween(Window.unboundedPreceding, -1))
    below = F.coalesce(F.sum("others").over(inside), F.lit(0))
    won = F.col("hits").cast("double") * (F.col("in_lower_ranges") + F.col("below") + F.col("others") / 2)
    return (ranged.withColumn("below", below)
            .join(lower, F.col("key").eqNullSafe(F.col("range_key")) & (F.col("_range") == F.col("range_no")))
            .groupBy(F.col("key").alias(key))
            .agg(F.sum(F.col("hits") + F.col("others")).alias("n_rows"), F.sum("hits").alias("n_positive"),
                 F.sum(won).alias("won"), F.sum("others").alias("n_others"))
            .select(key, "n_rows", "n_positive",
                    F.try_divide("won", F.col("n_positive").cast("double") * F.col("n_others")).alias("auc")))
