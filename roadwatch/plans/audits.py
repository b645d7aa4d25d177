"""Delivery audits: resent copies, delivery order and lateness.

Delivery order is ``seq``.  A report is out of order when an earlier
delivered report carries a later event time.  The running maximum of event
time in delivery order is computed over the whole table by
:func:`roadwatch.operators.ordering.prior_max`, which never gathers the table
into a single task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadwatch.operators.ordering import prior_max
from roadwatch.operators.spreading import spread
from roadwatch.operators.windowed import with_window
from roadwatch.plans.traffic import HOUR, dedup_reports
from roadwatch.schema import EXIT_LANE
from roadwatch.session import work_path
from roadwatch.sources.sinks import write_table
from roadwatch.sources.tables import read_position_reports

REPORT_VALUE_COLUMNS = ("time_s", "vid", "speed", "xway", "lane", "dir", "seg", "pos")


def duplicate_report_audit(reports: DataFrame) -> DataFrame:
    """Reports delivered more than once (equal in every column but ``seq``)."""
    return (spread(reports, *REPORT_VALUE_COLUMNS).groupBy(*REPORT_VALUE_COLUMNS)
            .agg(F.min("seq").alias("first_seq"), F.max("seq").alias("last_seq"),
                 F.count(F.lit(1)).alias("n_copies"))
            .where(F.col("n_copies") >= 2)
            .select("first_seq", "last_seq", "n_copies", *REPORT_VALUE_COLUMNS))


def dedup_position_reports(reports: DataFrame) -> DataFrame:
    """The reports with resent copies removed, keeping each first delivery."""
    return dedup_reports(spread(reports, *REPORT_VALUE_COLUMNS)).select("seq", *REPORT_VALUE_COLUMNS)


def write_dedup_position_reports(reports: DataFrame, path: str) -> None:
    write_table(dedup_position_reports(reports), path)


def order_audit(reports: DataFrame) -> DataFrame:
    """Reports delivered after a report with a later event time."""
    ranked = prior_max(reports.select("seq", "time_s"), "seq", "time_s", "running_max_s")
    return (ranked.where(F.col("time_s") < F.col("running_max_s"))
            .select("seq", "time_s", "running_max_s",
                    (F.col("running_max_s") - F.col("time_s")).alias("lag_s")))


def late_arrival_profile(reports: DataFrame) -> DataFrame:
    """Per highway and event hour: reports, out-of-order reports, their largest
    lag behind the delivery front, and reports whose hour had already ended."""
    ranked = prior_max(reports.select("seq", "time_s", "xway"), "seq", "time_s", "front_s")
    lag = F.col("front_s") - F.col("time_s")
    out_of_order = lag > 0
    return (with_window(ranked, HOUR)
            .groupBy("window_start", "xway")
            .agg(F.count(F.lit(1)).alias("n_reports"),
                 F.count_if(out_of_order).alias("n_out_of_order"),
                 F.max(F.when(out_of_order, lag)).alias("max_lag_s"),
                 F.count_if(F.col("window_start") + HOUR <= F.col("front_s"))
                 .alias("n_late_for_window")))


def late_dropped_reports(reports: DataFrame, lane: int = EXIT_LANE,
                         window_s: int = HOUR) -> DataFrame:
    """Lane reports that arrived after their window could have closed: the
    window end is at or before the largest event time of earlier delivered
    lane reports (the watermark a stream would hold after every row)."""
    lane_rows = reports.where(F.col("lane") == lane).select("seq", "time_s", "xway")
    ranked = with_window(prior_max(lane_rows, "seq", "time_s", "watermark_s"), window_s)
    return (ranked.where(F.col("window_start") + window_s <= F.col("watermark_s"))
            .select("seq", "time_s", "xway", "window_start", "watermark_s"))


def duplicate_report_audit_job(spark: SparkSession, folder: str) -> DataFrame:
    return duplicate_report_audit(read_position_reports(spark, folder))


def dedup_position_reports_job(spark: SparkSession, folder: str,
                               output: str | None = None) -> DataFrame:
    """The reports without resent copies, as the table written to ``output``."""
    path = output or work_path(spark, "dedup-reports")
    write_dedup_position_reports(read_position_reports(spark, folder), path)
    return spark.read.parquet(path)


def order_audit_job(spark: SparkSession, folder: str) -> DataFrame:
    return order_audit(read_position_reports(spark, folder))


def late_arrival_profile_job(spark: SparkSession, folder: str) -> DataFrame:
    return late_arrival_profile(read_position_reports(spark, folder))


def late_dropped_reports_job(spark: SparkSession, folder: str) -> DataFrame:
    return late_dropped_reports(read_position_reports(spark, folder))


# ------------------------------------------------- reference SQL (DuckDB)

DUPLICATE_REPORT_AUDIT_SQL = """
SELECT min(seq) AS first_seq, max(seq) AS last_seq, count(*) AS n_copies,
       time_s, vid, speed, xway, lane, dir, seg, pos
FROM position_reports GROUP BY time_s, vid, speed, xway, lane, dir, seg, pos
HAVING count(*) >= 2
"""

DEDUP_POSITION_REPORTS_SQL = """
SELECT min(seq) AS seq, time_s, vid, speed, xway, lane, dir, seg, pos
FROM position_reports GROUP BY time_s, vid, speed, xway, lane, dir, seg, pos
"""

ORDER_AUDIT_SQL = """
SELECT seq, time_s, running_max_s, running_max_s - time_s AS lag_s FROM (
  SELECT seq, time_s, max(time_s) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING
                                        AND 1 PRECEDING) AS running_max_s
  FROM position_reports)
WHERE time_s < running_max_s
"""

LATE_ARRIVAL_PROFILE_SQL = """
WITH ranked AS (
  SELECT time_s // 3600 * 3600 AS window_start, xway, time_s,
         max(time_s) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING
                           AND 1 PRECEDING) AS front_s
  FROM position_reports)
SELECT window_start, xway, count(*) AS n_reports,
       count(*) FILTER (WHERE front_s - time_s > 0) AS n_out_of_order,
       max(front_s - time_s) FILTER (WHERE front_s - time_s > 0) AS max_lag_s,
       count(*) FILTER (WHERE window_start + 3600 <= front_s) AS n_late_for_window
FROM ranked GROUP BY window_start, xway
"""

LATE_DROPPED_REPORTS_SQL = """
SELECT seq, time_s, xway, window_start, watermark_s FROM (
  SELECT seq, time_s, xway, time_s // 3600 * 3600 AS window_start,
         max(time_s) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING
                           AND 1 PRECEDING) AS watermark_s
  FROM position_reports WHERE lane = 4)
WHERE window_start + 3600 <= watermark_s
"""
