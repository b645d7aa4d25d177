"""Hourly traffic profiles per highway: exit share, segment profile, speed
histogram, the speeder roll-ups and the combined hourly overview."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from roadwatch.functions.speed import truncated_mean_agg
from roadwatch.functions.timewin import window_start
from roadwatch.operators.windowed import with_window
from roadwatch.plans.traffic import DEFAULT_SEGMENT, HOUR, speeding_vehicle_windows
from roadwatch.schema import EXIT_LANE
from roadwatch.sources.tables import read_position_reports

HISTOGRAM_BIN = 5
TOP_SPEEDERS = 10
REPEAT_MIN_WINDOWS = 3


def exit_share_hourly(reports: DataFrame) -> DataFrame:
    """Per highway and hour: all reports, exit-lane reports and their share."""
    return (with_window(reports, HOUR)
            .groupBy("window_start", "xway")
            .agg(F.count(F.lit(1)).alias("n_reports"),
                 F.count_if(F.col("lane") == EXIT_LANE).alias("n_exit"))
            .withColumn("exit_share", F.col("n_exit").cast("double") / F.col("n_reports")))


def segment_speed_profile(reports: DataFrame) -> DataFrame:
    """Per highway, direction, segment and hour: reports, distinct vehicles,
    mean, minimum and maximum speed."""
    return (with_window(reports, HOUR)
            .groupBy("window_start", "xway", "dir", "seg")
            .agg(F.count(F.lit(1)).alias("n_reports"),
                 F.count_distinct("vid").alias("n_vehicles"),
                 F.avg("speed").alias("mean_speed"),
                 F.min("speed").alias("min_speed"),
                 F.max("speed").alias("max_speed")))


def speed_histogram(reports: DataFrame, bin_width: int = HISTOGRAM_BIN) -> DataFrame:
    """Reports per highway, hour and ``bin_width`` mph speed bin."""
    return (with_window(reports, HOUR)
            .withColumn("bin", window_start("speed", bin_width).cast("int"))
            .groupBy("window_start", "xway", "bin")
            .agg(F.count(F.lit(1)).alias("n_reports")))


def speeders_hourly_summary(reports: DataFrame) -> DataFrame:
    """Speeding results rolled up to hours: windows with a speeder, speeding
    vehicle-windows and distinct speeders per highway."""
    speeding = speeding_vehicle_windows(reports)
    return (speeding.withColumn("hour_start", window_start("window_start", HOUR))
            .groupBy("hour_start", "xway")
            .agg(F.count_distinct("window_start").alias("n_windows"),
                 F.count(F.lit(1)).alias("n_speeding"),
                 F.count_distinct("vid").alias("n_speeders")))


def speeding_window_counts(reports: DataFrame) -> DataFrame:
    """Per highway and vehicle: the speeding windows over the whole span."""
    return (speeding_vehicle_windows(reports)
            .groupBy("xway", "vid")
            .agg(F.count(F.lit(1)).alias("n_windows"),
                 F.min("window_start").alias("first_window"),
                 F.max("window_start").alias("last_window"),
                 F.max("avg_speed").alias("max_avg_speed")))


def repeat_speeders(reports: DataFrame, min_windows: int = REPEAT_MIN_WINDOWS) -> DataFrame:
    """Vehicles speeding in at least ``min_windows`` windows on one highway."""
    return speeding_window_counts(reports).where(F.col("n_windows") >= min_windows)


def top_speeders(reports: DataFrame, k: int = TOP_SPEEDERS) -> DataFrame:
    """Per highway, the ``k`` vehicles with the most speeding windows.

    The rank filter lets Spark keep only the best ``k`` per highway in each
    task before the shuffle (a window group limit).
    """
    counts = speeding_window_counts(reports)
    order = Window.partitionBy("xway").orderBy(F.col("n_windows").desc(), F.col("vid"))
    return (counts.withColumn("rank", F.row_number().over(order))
            .where(F.col("rank") <= k)
            .select("xway", F.col("rank").cast("int").alias("rank"), "vid", "n_windows"))


def highway_hourly_overview(reports: DataFrame, segment: int = DEFAULT_SEGMENT) -> DataFrame:
    """One row per highway and hour: all reports, exit-lane reports, distinct
    speeders and the top vehicle mean in ``segment``.

    The three parts are aggregated separately (each a partial aggregation of
    the reports) and joined on the small per-hour results.
    """
    base = (with_window(reports, HOUR)
            .groupBy("window_start", "xway")
            .agg(F.count(F.lit(1)).alias("n_reports"),
                 F.count_if(F.col("lane") == EXIT_LANE).alias("n_exit_reports")))
    speeders = (speeding_vehicle_windows(reports)
                .withColumn("hour_start", window_start("window_start", HOUR))
                .groupBy(F.col("hour_start").alias("window_start"), "xway")
                .agg(F.count_distinct("vid").alias("n_speeders")))
    top_seg = (with_window(reports.where(F.col("seg") == segment), HOUR)
               .groupBy("window_start", "xway", "vid")
               .agg(truncated_mean_agg("speed").alias("avg_speed"))
               .groupBy("window_start", "xway")
               .agg(F.max("avg_speed").alias("top_seg47_speed")))
    return (base.join(speeders, ["window_start", "xway"], "left")
            .join(top_seg, ["window_start", "xway"], "left")
            .select("window_start", "xway", "n_reports", "n_exit_reports",
                    F.coalesce("n_speeders", F.lit(0)).cast("bigint").alias("n_speeders"),
                    "top_seg47_speed"))


def exit_share_hourly_job(spark: SparkSession, folder: str) -> DataFrame:
    return exit_share_hourly(read_position_reports(spark, folder))


def segment_speed_profile_job(spark: SparkSession, folder: str) -> DataFrame:
    return segment_speed_profile(read_position_reports(spark, folder))


def speed_histogram_job(spark: SparkSession, folder: str) -> DataFrame:
    return speed_histogram(read_position_reports(spark, folder))


def speeders_hourly_summary_job(spark: SparkSession, folder: str) -> DataFrame:
    return speeders_hourly_summary(read_position_reports(spark, folder))


def repeat_speeders_job(spark: SparkSession, folder: str) -> DataFrame:
    return repeat_speeders(read_position_reports(spark, folder))


def top_speeders_job(spark: SparkSession, folder: str) -> DataFrame:
    return top_speeders(read_position_reports(spark, folder))


def highway_hourly_overview_job(spark: SparkSession, folder: str) -> DataFrame:
    return highway_hourly_overview(read_position_reports(spark, folder))


# ------------------------------------------------- reference SQL (DuckDB)

EXIT_SHARE_HOURLY_SQL = """
SELECT time_s // 3600 * 3600 AS window_start, xway, count(*) AS n_reports,
       count(*) FILTER (WHERE lane = 4) AS n_exit,
       (count(*) FILTER (WHERE lane = 4))::DOUBLE / count(*) AS exit_share
FROM position_reports GROUP BY window_start, xway
"""

SEGMENT_SPEED_PROFILE_SQL = """
SELECT time_s // 3600 * 3600 AS window_start, xway, dir, seg, count(*) AS n_reports,
       count(DISTINCT vid) AS n_vehicles, avg(speed) AS mean_speed,
       min(speed) AS min_speed, max(speed) AS max_speed
FROM position_reports GROUP BY window_start, xway, dir, seg
"""

SPEED_HISTOGRAM_SQL = """
SELECT time_s // 3600 * 3600 AS window_start, xway, (speed // 5 * 5)::INT AS bin,
       count(*) AS n_reports
FROM position_reports GROUP BY window_start, xway, bin
"""

SPEEDING_WINDOWS_SQL = """
SELECT time_s // 30 * 30 AS window_start, xway, vid,
       floor(sum(speed) / count(*))::INT AS avg_speed
FROM position_reports WHERE dir = 0 AND seg BETWEEN 45 AND 60
GROUP BY window_start, xway, vid
HAVING floor(sum(speed) / count(*)) > 45
"""

SPEEDERS_HOURLY_SUMMARY_SQL = """
SELECT window_start // 3600 * 3600 AS hour_start, xway,
       count(DISTINCT window_start) AS n_windows, count(*) AS n_speeding,
       count(DISTINCT vid) AS n_speeders
FROM (""" + SPEEDING_WINDOWS_SQL + """) GROUP BY hour_start, xway
"""

REPEAT_SPEEDERS_SQL = """
SELECT xway, vid, count(*) AS n_windows, min(window_start) AS first_window,
       max(window_start) AS last_window, max(avg_speed) AS max_avg_speed
FROM (""" + SPEEDING_WINDOWS_SQL + """) GROUP BY xway, vid HAVING count(*) >= 3
"""

TOP_SPEEDERS_SQL = """
SELECT xway, rank::INT AS rank, vid, n_windows FROM (
  SELECT xway, vid, count(*) AS n_windows,
         row_number() OVER (PARTITION BY xway ORDER BY count(*) DESC, vid) AS rank
  FROM (""" + SPEEDING_WINDOWS_SQL + """) GROUP BY xway, vid)
WHERE rank <= 10
"""

HIGHWAY_HOURLY_OVERVIEW_SQL = """
WITH base AS (
  SELECT time_s // 3600 * 3600 AS window_start, xway, count(*) AS n_reports,
         count(*) FILTER (WHERE lane = 4) AS n_exit_reports
  FROM position_reports GROUP BY window_start, xway),
speeders AS (
  SELECT window_start // 3600 * 3600 AS hour_start, xway, count(DISTINCT vid) AS n
  FROM (""" + SPEEDING_WINDOWS_SQL + """) GROUP BY hour_start, xway),
seg AS (
  SELECT window_start, xway, max(avg_speed) AS top FROM (
    SELECT time_s // 3600 * 3600 AS window_start, xway, vid,
           floor(sum(speed) / count(*))::INT AS avg_speed
    FROM position_reports WHERE seg = 47 GROUP BY window_start, xway, vid)
  GROUP BY window_start, xway)
SELECT b.window_start, b.xway, b.n_reports, b.n_exit_reports,
       coalesce(s.n, 0) AS n_speeders, g.top AS top_seg47_speed
FROM base b
LEFT JOIN speeders s ON s.hour_start = b.window_start AND s.xway = b.xway
LEFT JOIN seg g ON g.window_start = b.window_start AND g.xway = b.xway
"""
