"""Run a job once for every parameter set in ``run_settings``, in one pass.

The settings of a job are joined to the reports by an equality on the
parameter that selects rows (segment or lane); a segment range is expanded
into one row per segment, so no range or cross join is needed.  Each report
is paired with every setting that keeps it, and the setting id joins the
grouping keys.  The settings table is small and does not grow; it is
broadcast only after its row count is checked.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadwatch.functions.speed import first_delivered, truncated_mean_agg
from roadwatch.functions.timewin import window_start
from roadwatch.operators.spreading import spread
from roadwatch.operators.windowed import fastest, list_vehicles
from roadwatch.schema import EASTBOUND
from roadwatch.sources.tables import read_position_reports, read_run_settings

# Largest settings table that is broadcast; above it the join shuffles.
MAX_BROADCAST_SETTINGS = 100_000


def bounded_broadcast(df: DataFrame, max_rows: int = MAX_BROADCAST_SETTINGS) -> DataFrame:
    """``broadcast(df)`` when it has at most ``max_rows`` rows, else ``df``."""
    return F.broadcast(df) if df.limit(max_rows + 1).count() <= max_rows else df


def job_settings(settings: DataFrame, job: str, params: list[str]) -> DataFrame:
    """The settings of ``job`` with ``params``; raises if any is NULL or a
    window length is not positive."""
    chosen = settings.where(F.col("job") == job).select("setting_id", "window_s", *params)
    bad = F.lit(False)
    for p in ["window_s", *params]:
        bad = bad | F.col(p).isNull()
    bad = bad | (F.col("window_s") <= 0)
    offending = chosen.where(bad).select("setting_id").limit(5).collect()
    if offending:
        ids = [r.setting_id for r in offending]
        raise ValueError(f"run_settings for job {job!r} with a NULL parameter or "
                         f"window_s <= 0: setting_id {ids}")
    return chosen


def speeding_vehicles_sweep(reports: DataFrame, settings: DataFrame) -> DataFrame:
    chosen = job_settings(settings, "speeding", ["speed_limit", "start_seg", "end_seg"])
    segs = F.when(F.col("start_seg") <= F.col("end_seg"),
                  F.sequence("start_seg", "end_seg")).otherwise(F.array().cast("array<int>"))
    per_seg = chosen.select("setting_id", "window_s", "speed_limit", F.explode(segs).alias("seg"))
    eastbound = reports.where(F.col("dir") == EASTBOUND).select("seq", "time_s", "vid", "speed", "xway", "seg")
    # Dealt out before each report is paired with its settings, which makes several rows of one.
    rows = spread(eastbound, "xway", "vid").join(bounded_broadcast(per_seg), "seg")
    stage_one = (rows.withColumn("window_start", window_start("time_s", F.col("window_s")))
                 .groupBy("setting_id", "speed_limit", "window_start", "xway", "vid")
                 .agg(first_delivered("time_s").alias("first_time"),
                      truncated_mean_agg().alias("avg_speed")))
    kept = stage_one.where(F.col("avg_speed") > F.col("speed_limit"))
    return (list_vehicles(kept, ["setting_id", "window_start", "xway"])
            .select("setting_id", "window_start", "first_time", "xway", "n_vehicles", "vids"))


def segment_speeds_sweep(reports: DataFrame, settings: DataFrame) -> DataFrame:
    chosen = (job_settings(settings, "segment_speeds", ["segment"])
              .select("setting_id", "window_s", F.col("segment").alias("seg")))
    rows = (reports.select("seq", "time_s", "vid", "speed", "xway", "seg")
            .join(bounded_broadcast(chosen), "seg"))
    means = (rows.withColumn("window_start", window_start("time_s", F.col("window_s")))
             .groupBy("setting_id", "window_start", "xway", "vid")
             .agg(first_delivered("time_s").alias("first_time"),
                  truncated_mean_agg().alias("avg_speed")))
    avg = means.select("setting_id", F.lit("avg").alias("output"), "window_start", "vid",
                       "xway", "avg_speed")
    top = (fastest(means, ["setting_id", "window_start", "xway"])
           .select("setting_id", F.lit("fastest").alias("output"), "window_start", "vid",
                   "xway", "avg_speed"))
    return avg.unionByName(top)


def lane_counts_sweep(reports: DataFrame, settings: DataFrame) -> DataFrame:
    chosen = job_settings(settings, "exit_lanes", ["lane"])
    rows = (reports.select("seq", "time_s", "xway", "lane")
            .join(bounded_broadcast(chosen), "lane"))
    return (rows.withColumn("window_start", window_start("time_s", F.col("window_s")))
            .groupBy("setting_id", "window_start", "xway", "lane")
            .agg(first_delivered("time_s").alias("first_time"),
                 F.count(F.lit(1)).alias("n_reports"))
            .select("setting_id", "window_start", "first_time", "xway", "lane", "n_reports"))


def speeding_vehicles_sweep_job(spark: SparkSession, folder: str) -> DataFrame:
    return speeding_vehicles_sweep(read_position_reports(spark, folder),
                                   read_run_settings(spark, folder))


def segment_speeds_sweep_job(spark: SparkSession, folder: str) -> DataFrame:
    return segment_speeds_sweep(read_position_reports(spark, folder),
                                read_run_settings(spark, folder))


def lane_counts_sweep_job(spark: SparkSession, folder: str) -> DataFrame:
    return lane_counts_sweep(read_position_reports(spark, folder),
                             read_run_settings(spark, folder))


# ------------------------------------------------- reference SQL (DuckDB)

SPEEDING_VEHICLES_SWEEP_SQL = """
WITH s AS (SELECT * FROM run_settings WHERE job = 'speeding'),
stage_one AS (
  SELECT s.setting_id, s.speed_limit, r.time_s // s.window_s * s.window_s AS window_start,
         r.xway, r.vid, arg_min(r.time_s, r.seq) AS first_time,
         floor(sum(r.speed) / count(*))::INT AS avg_speed
  FROM position_reports r JOIN s ON r.seg BETWEEN s.start_seg AND s.end_seg
  WHERE r.dir = 0
  GROUP BY s.setting_id, s.speed_limit, window_start, r.xway, r.vid)
SELECT setting_id, window_start, min(first_time) AS first_time, xway, count(*) AS n_vehicles,
       '[ ' || string_agg(vid::VARCHAR, ' - ' ORDER BY first_time, vid) || ' ]' AS vids
FROM stage_one WHERE avg_speed > speed_limit
GROUP BY setting_id, window_start, xway
"""

SEGMENT_SPEEDS_SWEEP_SQL = """
WITH s AS (SELECT * FROM run_settings WHERE job = 'segment_speeds'),
means AS (
  SELECT s.setting_id, r.time_s // s.window_s * s.window_s AS window_start, r.xway, r.vid,
         arg_min(r.time_s, r.seq) AS first_time, floor(sum(r.speed) / count(*))::INT AS avg_speed
  FROM position_reports r JOIN s ON r.seg = s.segment
  GROUP BY s.setting_id, window_start, r.xway, r.vid)
SELECT setting_id, 'avg' AS output, window_start, vid, xway, avg_speed FROM means
UNION ALL
SELECT setting_id, 'fastest' AS output, window_start, vid, xway, avg_speed FROM means
QUALIFY row_number() OVER (PARTITION BY setting_id, window_start, xway
                           ORDER BY avg_speed DESC, first_time, vid) = 1
"""

LANE_COUNTS_SWEEP_SQL = """
SELECT s.setting_id, r.time_s // s.window_s * s.window_s AS window_start,
       arg_min(r.time_s, r.seq) AS first_time, r.xway, s.lane, count(*) AS n_reports
FROM position_reports r JOIN run_settings s ON s.job = 'exit_lanes' AND r.lane = s.lane
GROUP BY s.setting_id, window_start, r.xway, s.lane
"""
