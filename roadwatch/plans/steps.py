"""The building blocks of the traffic jobs, each run on its own over the
whole reports table: projections, filters, event time and window
assignment, and the single aggregates the jobs combine.  Useful to inspect
an intermediate result or to test one step in isolation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadwatch.operators import filters
from roadwatch.operators.windowed import list_vehicles, report_counts, with_window
from roadwatch.plans import traffic
from roadwatch.sources.tables import read_position_reports

LANE_FIELDS = ("time_s", "xway", "lane")
TRAVEL_FIELDS = ("time_s", "vid", "speed", "xway", "dir", "seg")
SEGMENT_FIELDS = ("time_s", "vid", "speed", "xway", "seg")


def _reports(spark: SparkSession, folder: str) -> DataFrame:
    return read_position_reports(spark, folder)


def project_lane_job(spark: SparkSession, folder: str) -> DataFrame:
    """The fields the exit-lane job reads."""
    return _reports(spark, folder).select(*LANE_FIELDS)


def project_travel_job(spark: SparkSession, folder: str) -> DataFrame:
    """The fields the speeding job reads."""
    return _reports(spark, folder).select(*TRAVEL_FIELDS)


def project_segment_job(spark: SparkSession, folder: str) -> DataFrame:
    """The fields the segment job reads."""
    return _reports(spark, folder).select(*SEGMENT_FIELDS)


def filter_exit_lane_job(spark: SparkSession, folder: str) -> DataFrame:
    return filters.in_lane(_reports(spark, folder))


def filter_eastbound_range_job(spark: SparkSession, folder: str) -> DataFrame:
    return filters.eastbound_in_range(_reports(spark, folder), traffic.DEFAULT_START,
                                      traffic.DEFAULT_END)


def filter_segment_job(spark: SparkSession, folder: str) -> DataFrame:
    return filters.in_segment(_reports(spark, folder), traffic.DEFAULT_SEGMENT)


def filter_speeders_job(spark: SparkSession, folder: str) -> DataFrame:
    """Vehicle windows whose truncated mean is above the limit (the HAVING step)."""
    return traffic.speeding_vehicle_windows(_reports(spark, folder))


def event_time_job(spark: SparkSession, folder: str) -> DataFrame:
    """Each report's event time in epoch milliseconds next to its seconds."""
    return _reports(spark, folder).select(
        "seq", "time_s", F.unix_millis(F.timestamp_seconds("time_s")).alias("event_ms"))


def tumbling_hour_job(spark: SparkSession, folder: str) -> DataFrame:
    """Each report's hour window start."""
    return with_window(_reports(spark, folder).select("seq", "time_s"), 3600)


def tumbling_seconds_job(spark: SparkSession, folder: str) -> DataFrame:
    """Each report's window start for the speeding job's window length."""
    return with_window(_reports(spark, folder).select("seq", "time_s"),
                       traffic.DEFAULT_WINDOW_S)


def count_reports_job(spark: SparkSession, folder: str) -> DataFrame:
    """Exit-lane reports per highway and hour."""
    exit_lane = filters.in_lane(_reports(spark, folder))
    return report_counts(exit_lane, ["xway"]).select("window_start", "xway", "n_reports")


def first_report_job(spark: SparkSession, folder: str) -> DataFrame:
    """Per highway and hour, the time and lane of the first-delivered exit-lane report."""
    exit_lane = filters.in_lane(_reports(spark, folder))
    return (with_window(exit_lane, 3600).groupBy("window_start", "xway")
            .agg(F.min_by("time_s", "seq").alias("first_time"),
                 F.min_by("lane", "seq").alias("lane")))


def vehicle_avg_speed_job(spark: SparkSession, folder: str) -> DataFrame:
    return traffic.vehicle_window_speeds(_reports(spark, folder))


def vehicle_hourly_speed_job(spark: SparkSession, folder: str) -> DataFrame:
    return traffic.segment_avg_speeds(_reports(spark, folder))


def _speeder_lists(spark: SparkSession, folder: str) -> DataFrame:
    return list_vehicles(traffic.speeding_vehicle_windows(_reports(spark, folder)))


def count_speeders_job(spark: SparkSession, folder: str) -> DataFrame:
    return _speeder_lists(spark, folder).select("window_start", "xway", "n_vehicles")


def earliest_speeder_job(spark: SparkSession, folder: str) -> DataFrame:
    return _speeder_lists(spark, folder).select("window_start", "xway", "first_time")


def list_speeders_job(spark: SparkSession, folder: str) -> DataFrame:
    return _speeder_lists(spark, folder).select("window_start", "xway", "vids")


def fastest_vehicle_job(spark: SparkSession, folder: str) -> DataFrame:
    return traffic.segment_fastest(_reports(spark, folder))


# ------------------------------------------------- reference SQL (DuckDB)

PROJECT_LANE_SQL = "SELECT time_s, xway, lane FROM position_reports"
PROJECT_TRAVEL_SQL = "SELECT time_s, vid, speed, xway, dir, seg FROM position_reports"
PROJECT_SEGMENT_SQL = "SELECT time_s, vid, speed, xway, seg FROM position_reports"
FILTER_EXIT_LANE_SQL = "SELECT * FROM position_reports WHERE lane = 4"
FILTER_EASTBOUND_RANGE_SQL = ("SELECT * FROM position_reports "
                              "WHERE dir = 0 AND seg BETWEEN 45 AND 60")
FILTER_SEGMENT_SQL = "SELECT * FROM position_reports WHERE seg = 47"
FILTER_SPEEDERS_SQL = ("SELECT * FROM (" + traffic.VEHICLE_WINDOW_SPEEDS_SQL
                       + ") WHERE avg_speed > 45")
EVENT_TIME_SQL = "SELECT seq, time_s, time_s * 1000 AS event_ms FROM position_reports"
TUMBLING_HOUR_SQL = ("SELECT seq, time_s, time_s // 3600 * 3600 AS window_start "
                     "FROM position_reports")
TUMBLING_SECONDS_SQL = ("SELECT seq, time_s, time_s // 30 * 30 AS window_start "
                        "FROM position_reports")
COUNT_REPORTS_SQL = ("SELECT time_s // 3600 * 3600 AS window_start, xway, count(*) AS n_reports "
                     "FROM position_reports WHERE lane = 4 GROUP BY ALL")
FIRST_REPORT_SQL = ("SELECT time_s // 3600 * 3600 AS window_start, xway, "
                    "arg_min(time_s, seq) AS first_time, arg_min(lane, seq) AS lane "
                    "FROM position_reports WHERE lane = 4 GROUP BY ALL")
VEHICLE_AVG_SPEED_SQL = traffic.VEHICLE_WINDOW_SPEEDS_SQL
VEHICLE_HOURLY_SPEED_SQL = traffic.SEGMENT_AVG_SPEEDS_SQL
COUNT_SPEEDERS_SQL = ("SELECT window_start, xway, n_vehicles FROM ("
                      + traffic.SPEEDING_VEHICLES_SQL + ")")
EARLIEST_SPEEDER_SQL = ("SELECT window_start, xway, first_time FROM ("
                        + traffic.SPEEDING_VEHICLES_SQL + ")")
LIST_SPEEDERS_SQL = "SELECT window_start, xway, vids FROM (" + traffic.SPEEDING_VEHICLES_SQL + ")"
FASTEST_VEHICLE_SQL = traffic.SEGMENT_FASTEST_SQL
