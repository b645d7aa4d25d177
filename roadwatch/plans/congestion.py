"""Connected regions of slow traffic per highway and direction.

A cell is one minute of one segment; it is slow when the mean speed of its
reports is below the threshold.  Cells are aggregated on the JVM (partial
aggregation, one row per cell); only the slow cells of one (highway,
direction) grid reach a Python task, which labels connected regions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadwatch.functions.timewin import int_div
from roadwatch.operators.components import regions_of_group
from roadwatch.sources.tables import read_position_reports

SLOW_SPEED = 40
REGION_SCHEMA = ("xway int, dir int, anchor_minute bigint, anchor_seg int, n_cells bigint, "
                 "first_minute bigint, last_minute bigint, min_seg int, max_seg int, "
                 "n_reports bigint")


def slow_cells(reports: DataFrame, threshold: float = SLOW_SPEED) -> DataFrame:
    return (reports.withColumn("minute", int_div(F.col("time_s"), F.lit(60)))
            .groupBy("xway", "dir", "minute", "seg")
            .agg(F.avg("speed").alias("mean_speed"), F.count(F.lit(1)).alias("n"))
            .where(F.col("mean_speed") < threshold))


def congestion_regions(reports: DataFrame, threshold: float = SLOW_SPEED) -> DataFrame:
    cells = slow_cells(reports, threshold).select("xway", "dir", "minute", "seg", "n")
    return cells.groupBy("xway", "dir").applyInPandas(regions_of_group, REGION_SCHEMA)


def congestion_regions_job(spark: SparkSession, folder: str) -> DataFrame:
    return congestion_regions(read_position_reports(spark, folder))
