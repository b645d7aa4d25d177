"""Running maximum in delivery order, without a global single-task window.

``prior_max`` gives each row the largest value among all rows delivered
before it (smaller order key), across the whole table.  A window over the
whole table would pull every row into one task; instead rows are cut into
order-key ranges (boundaries from an approximate quantile sketch):

1. one small aggregate gives each range's maximum;
2. an exclusive prefix maximum over those few rows gives each range's offset
   (one row per range, broadcast; its size is the number of ranges);
3. a window partitioned by range computes the running maximum inside each
   range, combined with the range's offset.

Boundaries only balance the work; results do not depend on them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.ml.feature import Bucketizer
from pyspark.sql import functions as F

# Ranges per shuffle partition, and the most ranges the offsets table may hold
# (it is broadcast, so its size is bounded here).
RANGES_PER_PARTITION = 4
MAX_RANGES = 20000


def _range_bounds(df: DataFrame, order: str, n_ranges: int) -> list[float]:
    probs = [i / n_ranges for i in range(1, n_ranges)]
    # Bounds only balance the ranges, so a quarter of a range's share is
    # precise enough and keeps the sketch small however many ranges there are.
    bounds = df.approxQuantile(order, probs, 0.25 / n_ranges) if probs else []
    return sorted(set(b for b in bounds if b is not None))


def with_range(df: DataFrame, order: str, n_ranges: int | None = None) -> DataFrame:
    """Adds ``_range``: the index of the order-key range holding each row.

    Ranges come from a binary search over the sorted bounds (MLlib's
    ``Bucketizer``).  The key is compared as a double; that conversion is
    monotone, so range indexes never decrease along the order.
    """
    spark = df.sparkSession
    if n_ranges is None:
        n_ranges = int(spark.conf.get("spark.sql.shuffle.partitions")) * RANGES_PER_PARTITION
    n_ranges = max(1, min(n_ranges, MAX_RANGES))
    bounds = _range_bounds(df, order, n_ranges)
    if not bounds:
        return df.withColumn("_range", F.lit(0))
    splits = [float("-inf")] + sorted(set(float(b) for b in bounds)) + [float("inf")]
    bucketizer = Bucketizer(splits=splits, inputCol="_order_d", outputCol="_range_d")
    keyed = df.withColumn("_order_d", F.col(order).cast("double"))
    return (bucketizer.transform(keyed)
            .withColumn("_range", F.col("_range_d").cast("int"))
            .drop("_order_d", "_range_d"))


def prior_max(df: DataFrame, order: str, value: str, out: str,
              n_ranges: int | None = None) -> DataFrame:
    """``df`` plus ``out``: max of ``value`` over rows with a smaller ``order`` key
    (NULL for the first row).  Order keys must be unique."""
    ranged = with_range(df, order, n_ranges)
    range_max = ranged.groupBy("_range").agg(F.max(value).alias("_range_max"))
    before = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    # The offsets table has one row per range (at most MAX_RANGES rows).
    offsets = range_max.select("_range", F.max("_range_max").over(before).alias("_offset"))
    inside = Window.partitionBy("_range").orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    local = ranged.withColumn("_local", F.max(value).over(inside))
    return (local.join(F.broadcast(offsets), "_range", "left")
            .withColumn(out, F.greatest("_local", "_offset"))
            .drop("_range", "_local", "_offset"))
