"""The three traffic jobs and their direct variants.

* exit-lane counts: reports in the exit lane per highway and hour;
* speeding vehicles: eastbound vehicles in a segment range whose truncated
  mean speed in a short window exceeds a limit, counted and listed;
* segment speeds: each vehicle's hourly truncated mean in one segment and the
  fastest vehicle per highway and hour.

Time is event time ``time_s``; windows are tumbling and aligned to 0
(``window_start = time_s div w * w``).  "First" always means first
delivered (smallest ``seq``).  Every delivered row counts, resent copies and
the shared vehicle id 0 included.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from roadwatch.operators import filters
from roadwatch.operators.windowed import fastest, list_vehicles, report_counts, vehicle_means
from roadwatch.schema import EXIT_LANE
from roadwatch.session import cut_lineage, work_path
from roadwatch.sources.sinks import csv_lines, delivered, write_csv
from roadwatch.sources.tables import read_position_reports

HOUR = 3600
DEFAULT_LIMIT, DEFAULT_WINDOW_S, DEFAULT_START, DEFAULT_END = 45, 30, 45, 60
DEFAULT_SEGMENT = 47

EXIT_LANE_CSV_COLUMNS = ("first_time", "xway", "lane", "n_reports")
SPEEDING_CSV_COLUMNS = ("first_time", "xway", "n_vehicles", "vids")
SEGMENT_CSV_COLUMNS = ("vid", "xway", "avg_speed")


# --------------------------------------------------------------- exit lanes

def exit_lane_counts(reports: DataFrame, lane: int = EXIT_LANE, window_s: int = HOUR,
                     order: str = "seq") -> DataFrame:
    """Per highway and window: first_time, lane and n_reports of ``lane`` reports."""
    counts = report_counts(filters.in_lane(reports, lane), ["xway"], window_s, order)
    return counts.select("window_start", "first_time", "xway",
                         F.lit(lane).cast("int").alias("lane"), "n_reports")


def exit_lane_counts_csv(reports: DataFrame) -> DataFrame:
    """The CSV lines the exit-lane job writes (the window start is not written)."""
    return csv_lines(exit_lane_counts(reports), EXIT_LANE_CSV_COLUMNS)


def dedup_reports(reports: DataFrame) -> DataFrame:
    """One row per report: of the copies equal in every column but ``seq``
    (NULL ``pos`` equal to NULL ``pos``), the first delivered."""
    keys = [c for c in reports.columns if c != "seq"]
    return reports.groupBy(*keys).agg(F.min("seq").alias("seq")).select("seq", *keys)


def exit_lane_counts_deduplicated(reports: DataFrame) -> DataFrame:
    """Exit-lane counts after removing resent copies of reports."""
    # The lane filter reads a dedup key, so Catalyst applies it before the dedup.
    return exit_lane_counts(dedup_reports(reports))


def lane_counts_hourly(reports: DataFrame) -> DataFrame:
    """Hourly report counts for every lane of every highway."""
    return (report_counts(reports, ["xway", "lane"], HOUR)
            .select("window_start", "xway", "lane", "first_time", "n_reports"))


# ----------------------------------------------------------------- speeding

def vehicle_window_speeds(reports: DataFrame, window_s: int = DEFAULT_WINDOW_S,
                          start_seg: int = DEFAULT_START, end_seg: int = DEFAULT_END,
                          order: str = "seq") -> DataFrame:
    """Speeding stage one: each eastbound vehicle's truncated mean speed per
    highway and window within the segment range, before the limit."""
    kept = filters.eastbound_in_range(reports, start_seg, end_seg)
    return (vehicle_means(kept, ["xway", "vid"], window_s, order)
            .select("window_start", "xway", "vid", "first_time", "avg_speed", "n_reports"))


def speeding_vehicle_windows(reports: DataFrame, limit: int = DEFAULT_LIMIT,
                             window_s: int = DEFAULT_WINDOW_S, start_seg: int = DEFAULT_START,
                             end_seg: int = DEFAULT_END, order: str = "seq") -> DataFrame:
    """Stage one rows whose truncated mean is strictly above ``limit``."""
    stage_one = vehicle_window_speeds(reports, window_s, start_seg, end_seg, order)
    return stage_one.where(F.col("avg_speed") > F.lit(limit))


def speeding_vehicles(reports: DataFrame, limit: int = DEFAULT_LIMIT,
                      window_s: int = DEFAULT_WINDOW_S, start_seg: int = DEFAULT_START,
                      end_seg: int = DEFAULT_END, order: str = "seq") -> DataFrame:
    """Per highway and window: speeders counted and listed as ``[ a - b ]``."""
    if window_s <= 0:
        raise ValueError("window_s must be positive")
    kept = speeding_vehicle_windows(reports, limit, window_s, start_seg, end_seg, order)
    return (list_vehicles(kept)
            .select("window_start", "first_time", "xway", "n_vehicles", "vids"))


# ----------------------------------------------------------- segment speeds

def segment_vehicle_means(reports: DataFrame, segment: int = DEFAULT_SEGMENT,
                          window_s: int = HOUR, order: str = "seq") -> DataFrame:
    """Per window, highway and vehicle in one segment (both directions):
    first_time, avg_speed and n_reports."""
    return vehicle_means(filters.in_segment(reports, segment), ["xway", "vid"], window_s, order)


def segment_avg_speeds(reports: DataFrame, segment: int = DEFAULT_SEGMENT,
                       window_s: int = HOUR, order: str = "seq") -> DataFrame:
    return (segment_vehicle_means(reports, segment, window_s, order)
            .select("window_start", "vid", "xway", "avg_speed"))


def segment_fastest(reports: DataFrame, segment: int = DEFAULT_SEGMENT,
                    window_s: int = HOUR, order: str = "seq") -> DataFrame:
    means = segment_vehicle_means(reports, segment, window_s, order)
    return fastest(means).select("window_start", "vid", "xway", "avg_speed")


def segment_fastest_ties(reports: DataFrame, segment: int = DEFAULT_SEGMENT,
                         window_s: int = HOUR) -> DataFrame:
    """Every vehicle that shares the highest mean of its highway and window."""
    top = F.max("avg_speed").over(Window.partitionBy("window_start", "xway"))
    return (segment_avg_speeds(reports, segment, window_s).withColumn("top", top)
            .where(F.col("avg_speed") == F.col("top")).select("window_start", "xway", "vid", "avg_speed"))


def segment_speed_outputs(means: DataFrame, outputs=("avg", "fastest")) -> DataFrame:
    """Both segment results from one table of vehicle means, tagged by ``output``.

    With both outputs on, one window over each highway and hour marks its
    fastest vehicle (same tie rule as :func:`fastest`) and every vehicle row
    is emitted as ``avg``, plus once more as ``fastest`` when marked.  The
    means are computed once, so the input is scanned once.
    """
    outputs = tuple(outputs)
    if not outputs:
        raise ValueError("at least one output must be switched on")
    columns = ["window_start", "vid", "xway", "avg_speed"]
    if outputs == ("avg",):
        return means.select(F.lit("avg").alias("output"), *columns)
    if outputs == ("fastest",):
        return fastest(means).select(F.lit("fastest").alias("output"), *columns)
    order = Window.partitionBy("window_start", "xway").orderBy(
        F.col("avg_speed").desc(), F.col("first_time"), F.col("vid"))
    flagged = means.withColumn("_top", F.row_number().over(order) == 1)
    tags = F.when(F.col("_top"), F.array(F.lit("avg"), F.lit("fastest"))) \
        .otherwise(F.array(F.lit("avg")))
    return flagged.select(F.explode(tags).alias("output"), *columns)


def segment_speeds_two_outputs(reports: DataFrame, segment: int = DEFAULT_SEGMENT,
                               outputs=("avg", "fastest"), window_s: int = HOUR,
                               order: str = "seq") -> DataFrame:
    """Vehicle means (``output = 'avg'``) and fastest vehicles
    (``output = 'fastest'``) from one aggregation of the reports; both
    branches reuse the same shuffle, so the input is scanned once."""
    means = segment_vehicle_means(reports, segment, window_s, order)
    return segment_speed_outputs(means, outputs)


def write_segment_outputs(means: DataFrame, avg_path: str | None,
                          fastest_path: str | None) -> None:
    """Write the per-vehicle means and the fastest vehicles as headerless CSV.

    The means are checkpointed once when both outputs are wanted, so the
    reports are read a single time and a lost executor re-reads the
    checkpoint rather than the input.
    """
    if avg_path is None and fastest_path is None:
        return
    if avg_path is not None and fastest_path is not None:
        means = cut_lineage(means)
    write_csv(means, SEGMENT_CSV_COLUMNS, avg_path)
    if fastest_path is not None:
        write_csv(fastest(means), SEGMENT_CSV_COLUMNS, fastest_path)


# ------------------------------------------------------- all-segment variants

def segment_avg_speeds_all_segments(reports: DataFrame) -> DataFrame:
    """Hourly truncated mean of each vehicle in every segment at once."""
    return (vehicle_means(reports, ["xway", "seg", "vid"], HOUR)
            .select("window_start", "xway", "seg", "vid", "avg_speed"))


def segment_fastest_all_segments(reports: DataFrame) -> DataFrame:
    means = vehicle_means(reports, ["xway", "seg", "vid"], HOUR)
    return (fastest(means, ["window_start", "xway", "seg"])
            .select("window_start", "xway", "seg", "vid", "avg_speed"))


def vehicle_hourly_speeds(reports: DataFrame) -> DataFrame:
    """Each vehicle's hourly truncated mean per highway over all segments."""
    return (vehicle_means(reports, ["xway", "vid"], HOUR)
            .select("window_start", "xway", "vid", "avg_speed", "n_reports", "first_time"))


def highway_fastest_hourly(reports: DataFrame) -> DataFrame:
    """Per highway and hour: the top vehicle mean, a vehicle having it and
    how many vehicles tie for it."""
    means = vehicle_means(reports, ["xway", "vid"], HOUR)
    group = Window.partitionBy("window_start", "xway")
    top = (means.withColumn("_top", F.max("avg_speed").over(group))
           .where(F.col("avg_speed") == F.col("_top")))
    rank = F.struct("first_time", "vid")
    return (top.groupBy("window_start", "xway")
            .agg(F.min_by("vid", rank).alias("vid"), F.max("avg_speed").alias("avg_speed"),
                 F.count(F.lit(1)).alias("n_tied"))
            .select("window_start", "xway", "vid", "avg_speed", "n_tied"))


# --------------------------------------------------------------------- jobs

def exit_lane_counts_job(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Exit-lane counts, also written as headerless CSV to ``output``."""
    return delivered(exit_lane_counts(read_position_reports(spark, folder)), EXIT_LANE_CSV_COLUMNS,
                     output, "exit-lane-counts")


def exit_lane_counts_csv_job(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """The lines of the exit-lane job, as written to ``output``."""
    path = output or work_path(spark, "exit-lane-lines")
    write_csv(exit_lane_counts(read_position_reports(spark, folder)), EXIT_LANE_CSV_COLUMNS, path)
    return spark.read.text(path).toDF("csv_line")


def exit_lane_counts_deduplicated_job(spark: SparkSession, folder: str) -> DataFrame:
    return exit_lane_counts_deduplicated(read_position_reports(spark, folder))


def lane_counts_hourly_job(spark: SparkSession, folder: str) -> DataFrame:
    return lane_counts_hourly(read_position_reports(spark, folder))


def vehicle_window_speeds_job(spark: SparkSession, folder: str) -> DataFrame:
    return vehicle_window_speeds(read_position_reports(spark, folder))


def speeding_vehicles_job(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Speeding vehicles, also written as headerless CSV to ``output``."""
    return delivered(speeding_vehicles(read_position_reports(spark, folder)), SPEEDING_CSV_COLUMNS,
                     output, "speeding-vehicles")


def segment_avg_speeds_job(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Vehicle means, also written as headerless CSV to ``output``."""
    return delivered(segment_avg_speeds(read_position_reports(spark, folder)), SEGMENT_CSV_COLUMNS,
                     output, "segment-avg-speeds")


def segment_fastest_job(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Fastest vehicles, also written as headerless CSV to ``output``."""
    return delivered(segment_fastest(read_position_reports(spark, folder)), SEGMENT_CSV_COLUMNS,
                     output, "segment-fastest")


def segment_fastest_ties_job(spark: SparkSession, folder: str) -> DataFrame:
    return segment_fastest_ties(read_position_reports(spark, folder))


def segment_speeds_two_outputs_job(spark: SparkSession, folder: str,
                                   output: str | None = None) -> DataFrame:
    """Both segment results, also written as CSV to ``output``/avg and /fastest."""
    return deliver_segment_outputs(
        segment_vehicle_means(read_position_reports(spark, folder)), output)


def deliver_segment_outputs(means: DataFrame, output: str | None) -> DataFrame:
    """Write both segment outputs of one table of vehicle means and return their
    rows.  The fastest vehicles come from partial aggregates, so no task
    gathers a highway's vehicles of an hour."""
    means = cut_lineage(means)
    path = output or work_path(means.sparkSession, "segment-speeds")
    write_csv(means, SEGMENT_CSV_COLUMNS, f"{path}/avg")
    write_csv(fastest(means), SEGMENT_CSV_COLUMNS, f"{path}/fastest")
    return segment_speed_outputs(means, ("avg",)).union(segment_speed_outputs(means, ("fastest",)))


def segment_avg_speeds_all_segments_job(spark: SparkSession, folder: str) -> DataFrame:
    return segment_avg_speeds_all_segments(read_position_reports(spark, folder))


def segment_fastest_all_segments_job(spark: SparkSession, folder: str) -> DataFrame:
    return segment_fastest_all_segments(read_position_reports(spark, folder))


def vehicle_hourly_speeds_job(spark: SparkSession, folder: str) -> DataFrame:
    return vehicle_hourly_speeds(read_position_reports(spark, folder))


def highway_fastest_hourly_job(spark: SparkSession, folder: str) -> DataFrame:
    return highway_fastest_hourly(read_position_reports(spark, folder))


# ------------------------------------------------- reference SQL (DuckDB)
# Each statement reads the tables as views named position_reports,
# report_lines and run_settings, and returns the same rows as the query.

EXIT_LANE_COUNTS_SQL = """
SELECT time_s // 3600 * 3600 AS window_start, arg_min(time_s, seq) AS first_time,
       xway, 4 AS lane, count(*) AS n_reports
FROM position_reports WHERE lane = 4
GROUP BY window_start, xway
"""

EXIT_LANE_COUNTS_CSV_SQL = """
SELECT concat_ws(',', arg_min(time_s, seq), xway, 4, count(*)) AS csv_line
FROM position_reports WHERE lane = 4
GROUP BY time_s // 3600, xway
"""

EXIT_LANE_COUNTS_DEDUPLICATED_SQL = """
WITH first_copies AS (
  SELECT min(seq) AS seq, time_s, xway
  FROM position_reports WHERE lane = 4
  GROUP BY time_s, vid, speed, xway, lane, dir, seg, pos)
SELECT time_s // 3600 * 3600 AS window_start, arg_min(time_s, seq) AS first_time,
       xway, 4 AS lane, count(*) AS n_reports
FROM first_copies GROUP BY window_start, xway
"""

LANE_COUNTS_HOURLY_SQL = """
SELECT time_s // 3600 * 3600 AS window_start, xway, lane,
       arg_min(time_s, seq) AS first_time, count(*) AS n_reports
FROM position_reports GROUP BY window_start, xway, lane
"""

VEHICLE_WINDOW_SPEEDS_SQL = """
SELECT time_s // 30 * 30 AS window_start, xway, vid, arg_min(time_s, seq) AS first_time,
       floor(sum(speed) / count(*))::INT AS avg_speed, count(*) AS n_reports
FROM position_reports WHERE dir = 0 AND seg BETWEEN 45 AND 60
GROUP BY window_start, xway, vid
"""

SPEEDING_VEHICLES_SQL = """
WITH stage_one AS (""" + VEHICLE_WINDOW_SPEEDS_SQL + """)
SELECT window_start, min(first_time) AS first_time, xway, count(*) AS n_vehicles,
       '[ ' || string_agg(vid::VARCHAR, ' - ' ORDER BY first_time, vid) || ' ]' AS vids
FROM stage_one WHERE avg_speed > 45
GROUP BY window_start, xway
"""

SEGMENT_MEANS_SQL = """
SELECT time_s // 3600 * 3600 AS window_start, xway, vid, arg_min(time_s, seq) AS first_time,
       floor(sum(speed) / count(*))::INT AS avg_speed
FROM position_reports WHERE seg = 47
GROUP BY window_start, xway, vid
"""

SEGMENT_AVG_SPEEDS_SQL = """
SELECT window_start, vid, xway, avg_speed FROM (""" + SEGMENT_MEANS_SQL + """)
"""

SEGMENT_FASTEST_SQL = """
SELECT window_start, vid, xway, avg_speed FROM (""" + SEGMENT_MEANS_SQL + """)
QUALIFY row_number() OVER (PARTITION BY window_start, xway
                           ORDER BY avg_speed DESC, first_time, vid) = 1
"""

SEGMENT_SPEEDS_TWO_OUTPUTS_SQL = (
    "SELECT 'avg' AS output, * FROM (" + SEGMENT_AVG_SPEEDS_SQL + ")\nUNION ALL\n"
    "SELECT 'fastest' AS output, * FROM (" + SEGMENT_FASTEST_SQL + ")")

ALL_SEGMENT_MEANS_SQL = """
SELECT time_s // 3600 * 3600 AS window_start, xway, seg, vid,
       arg_min(time_s, seq) AS first_time, floor(sum(speed) / count(*))::INT AS avg_speed
FROM position_reports GROUP BY window_start, xway, seg, vid
"""

SEGMENT_AVG_SPEEDS_ALL_SEGMENTS_SQL = """
SELECT window_start, xway, seg, vid, avg_speed FROM (""" + ALL_SEGMENT_MEANS_SQL + """)
"""

SEGMENT_FASTEST_ALL_SEGMENTS_SQL = """
SELECT window_start, xway, seg, vid, avg_speed FROM (""" + ALL_SEGMENT_MEANS_SQL + """)
QUALIFY row_number() OVER (PARTITION BY window_start, xway, seg
                           ORDER BY avg_speed DESC, first_time, vid) = 1
"""

VEHICLE_HOURLY_SPEEDS_SQL = """
SELECT time_s // 3600 * 3600 AS window_start, xway, vid,
       floor(sum(speed) / count(*))::INT AS avg_speed, count(*) AS n_reports,
       arg_min(time_s, seq) AS first_time
FROM position_reports GROUP BY window_start, xway, vid
"""

HIGHWAY_FASTEST_HOURLY_SQL = """
WITH means AS (""" + VEHICLE_HOURLY_SPEEDS_SQL + """),
top AS (
  SELECT *, max(avg_speed) OVER (PARTITION BY window_start, xway) AS top_speed FROM means)
SELECT window_start, xway, arg_min(vid, (first_time, vid)) AS vid, max(avg_speed) AS avg_speed,
       count(*) AS n_tied
FROM top WHERE avg_speed = top_speed GROUP BY window_start, xway
"""
