"""Tumbling-window aggregates over position reports.

All of them are algebraic (count, sum, min, min_by), so Spark aggregates
partially before each shuffle: a hot key such as the shared vehicle id 0
reaches the exchange as one row per task, not as all of its reports.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadwatch.functions.speed import first_delivered, truncated_mean_agg
from roadwatch.functions.timewin import window_start


def with_window(df: DataFrame, window_s, time_col: str = "time_s",
                name: str = "window_start") -> DataFrame:
    return df.withColumn(name, window_start(time_col, window_s))


def report_counts(df: DataFrame, keys: Sequence[str], window_s=3600,
                  order: str = "seq") -> DataFrame:
    """Per window and key: ``first_time`` (time of the first-delivered row)
    and ``n_reports`` (rows, repeats included)."""
    return (with_window(df, window_s)
            .groupBy("window_start", *keys)
            .agg(first_delivered("time_s", order).alias("first_time"),
                 F.count(F.lit(1)).alias("n_reports")))


def vehicle_means(df: DataFrame, keys: Sequence[str] = ("xway", "vid"), window_s=3600,
                  order: str = "seq") -> DataFrame:
    """Per window and key: ``first_time``, truncated ``avg_speed`` and ``n_reports``.

    The mean is ``floor(sum(speed) / rows)``; every delivered row counts.
    """
    return (with_window(df, window_s)
            .groupBy("window_start", *keys)
            .agg(first_delivered("time_s", order).alias("first_time"),
                 truncated_mean_agg("speed").alias("avg_speed"),
                 F.count(F.lit(1)).alias("n_reports")))


def id_list(ids: Column) -> Column:
    """``'[ a - b - c ]'`` from an array of ids."""
    return F.concat(F.lit("[ "), F.array_join(F.transform(ids, lambda v: v.cast("string")), " - "),
                    F.lit(" ]"))


def list_vehicles(kept: DataFrame, keys: Sequence[str] = ("window_start", "xway")) -> DataFrame:
    """Per group of vehicle rows: ``first_time`` (smallest), ``n_vehicles`` and
    ``vids``, the ids ordered by their first time, then id.

    The list holds the vehicles of one highway in one window, so its size is
    bounded by a highway's traffic, not by the size of the data.
    """
    ordered = F.array_sort(F.collect_list(F.struct("first_time", "vid")))
    return (kept.groupBy(*keys)
            .agg(F.min("first_time").alias("first_time"),
                 F.count(F.lit(1)).alias("n_vehicles"),
                 ordered.alias("_ordered"))
            .withColumn("vids", id_list(F.col("_ordered.vid")))
            .drop("_ordered"))


def fastest(means: DataFrame, keys: Sequence[str] = ("window_start", "xway")) -> DataFrame:
    """Per group: the largest ``avg_speed`` and a vehicle having it.

    Ties go to the vehicle seen first (smallest ``first_time``), then the
    smallest id, so the choice is deterministic.
    """
    rank = F.struct((-F.col("avg_speed")).alias("neg_avg"), "first_time", "vid")
    return (means.groupBy(*keys)
            .agg(F.max("avg_speed").alias("avg_speed"),
                 F.min_by("vid", rank).alias("vid")))
