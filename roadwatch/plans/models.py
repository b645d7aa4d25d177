"""Learned models over the reports, fitted with Spark MLlib.

* segment speed forecast: trained on the first five hours only, it predicts
  each segment's mean speed in the last hour and keeps the fitted model;
* exit intent: the probability that a vehicle's next report is in the exit
  lane, from its current and previous report, and how well it ranks unseen reports;
* speed anomaly scores: how far a report's speed lies from the usual speed of
  its highway, segment, direction and hour of day;
* speed profile clusters: k-means over vehicles' speed profiles along the
  road, iterated until the assignments settle.

Features are built with DataFrame aggregates and windows; model fitting and
scoring run distributed in MLlib.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark import StorageLevel
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from roadwatch.functions.timewin import int_div
from roadwatch.operators.ranking import ranking_quality
from roadwatch.operators.spreading import spread
from roadwatch.plans.traffic import dedup_reports
from roadwatch.schema import EXIT_LANE
from roadwatch.session import cut_lineage, work_path
from roadwatch.sources.sinks import write_table
from roadwatch.sources.tables import read_position_reports

HOUR = 3600
TRAIN_END_S = 18000          # training uses reports before this time
FORECAST_HOUR = TRAIN_END_S // HOUR
CELL = ["xway", "dir", "seg"]
SHARED_VID = 0


# ----------------------------------------------------- speed forecasting

def hourly_cells(reports: DataFrame) -> DataFrame:
    """Sum and number of speeds per cell and hour, the only thing that the forecast
    reads; kept as a small table, so the reports are scanned once."""
    hour = int_div(F.col("time_s"), F.lit(HOUR)).alias("hour")
    return cut_lineage(reports.groupBy(*CELL, hour)
                       .agg(F.sum("speed").alias("s"), F.count(F.lit(1)).alias("n")))


def _roads(cell: DataFrame) -> DataFrame:
    return cell.groupBy("xway", "dir", "hour").agg(F.sum("s").alias("rs"), F.sum("n").alias("rn"))


def _forecast_features(cell: DataFrame, road: DataFrame, cells: DataFrame,
                       target_hour: int) -> DataFrame:
    """Features of each cell for ``target_hour`` from the hours before it."""
    prev = target_hour - 1
    past = cell.where(F.col("hour") < target_hour)
    cell_feats = past.groupBy(*CELL).agg(
        (F.sum(F.when(F.col("hour") == prev, F.col("s"))) /
         F.sum(F.when(F.col("hour") == prev, F.col("n")))).alias("cell_prev"),
        (F.sum("s") / F.sum("n")).alias("cell_all"))
    road_past = road.where(F.col("hour") < target_hour)
    road_feats = road_past.groupBy("xway", "dir").agg(
        (F.sum(F.when(F.col("hour") == prev, F.col("rs"))) /
         F.sum(F.when(F.col("hour") == prev, F.col("rn")))).alias("road_prev"),
        (F.sum("rs") / F.sum("rn")).alias("road_all"))
    feats = cells.join(cell_feats, CELL, "left").join(road_feats, ["xway", "dir"], "left")
    road_all = F.coalesce("road_all", "road_prev")
    road_prev = F.coalesce("road_prev", "road_all")
    return feats.select(
        *CELL, F.lit(target_hour).alias("hour"),
        F.coalesce("cell_prev", "cell_all", road_prev).alias("f_cell_prev"),
        F.coalesce("cell_all", "cell_prev", road_all).alias("f_cell_all"),
        road_prev.alias("f_road_prev"), road_all.alias("f_road_all"),
        F.col("cell_prev").isNull().cast("double").alias("f_no_prev"))


FORECAST_FEATURES = ["f_cell_prev", "f_cell_all", "f_road_prev", "f_road_all", "f_no_prev"]


def fit_speed_forecast(cells: DataFrame) -> PipelineModel:
    """Fit on targets in hours 1-4 of :func:`hourly_cells`, each from the hours
    before it, using only reports before ``TRAIN_END_S``."""
    cell = cells.where(F.col("hour") < FORECAST_HOUR)
    road = _roads(cell)
    examples = None
    for h in range(1, FORECAST_HOUR):
        target = (cell.where(F.col("hour") == h)
                  .select(*CELL, (F.col("s") / F.col("n")).alias("label"), "n"))
        feats = _forecast_features(cell, road, target.select(*CELL), h)
        part = feats.join(target, CELL).dropna(subset=FORECAST_FEATURES)
        examples = part if examples is None else examples.unionByName(part)
    pipeline = Pipeline(stages=[
        VectorAssembler(inputCols=FORECAST_FEATURES, outputCol="features"),
        LinearRegression(featuresCol="features", labelCol="label", weightCol="n",
                         regParam=0.01)])
    return pipeline.fit(examples)


def segment_speed_forecast(reports: DataFrame, model_path: str | None = None) -> DataFrame:
    """Predicted mean speed of each cell reported in the forecast hour."""
    cells = hourly_cells(reports)
    model = fit_speed_forecast(cells)
    if model_path is not None:
        model.write().overwrite().save(model_path)
    cell = cells.where(F.col("hour") < FORECAST_HOUR)
    wanted = cells.where(F.col("hour") >= FORECAST_HOUR).select(*CELL).distinct()
    feats = _forecast_features(cell, _roads(cell), wanted, FORECAST_HOUR)
    overall = cell.agg(F.sum("s") / F.sum("n")).first()[0]
    feats = feats.fillna({c: overall for c in FORECAST_FEATURES if c != "f_no_prev"})
    return (model.transform(feats)
            .select(*CELL, F.col("prediction").alias("predicted_speed")))


def load_speed_forecast(path: str) -> PipelineModel:
    return PipelineModel.load(path)


# ------------------------------------------------------------ exit intent

def exit_intent_examples(reports: DataFrame, track_by: Sequence[str] = ("vid", "xway")) -> DataFrame:
    """Per tagged report: features of it and of the previous report with the same
    ``track_by`` columns, ``next_time``, and whether the next report is in the exit lane
    (``label``, null where there is none yet)."""
    track = Window.partitionBy(*track_by).orderBy("time_s", "seq")
    tagged = reports.where(F.col("vid") != SHARED_VID)
    return (tagged
            .withColumn("next_lane", F.lead("lane").over(track))
            .withColumn("next_time", F.lead("time_s").over(track))
            .withColumn("prev_lane", F.lag("lane").over(track))
            .withColumn("prev_seg", F.lag("seg").over(track))
            .withColumn("prev_speed", F.lag("speed").over(track))
            .withColumn("prev_time", F.lag("time_s").over(track))
            .withColumn("n_prior", F.row_number().over(track) - 1)
            .select("seq", "vid", "xway", "time_s", "lane", "seg", "dir", "speed", "next_time",
                    (F.col("next_lane") == EXIT_LANE).cast("double").alias("label"),
                    (F.col("lane") == EXIT_LANE).cast("double").alias("f_in_exit"),
                    (F.col("lane") == 0).cast("double").alias("f_on_ramp"),
                    F.col("lane").cast("double").alias("f_lane"),
                    F.col("speed").cast("double").alias("f_speed"),
                    F.coalesce(F.col("prev_lane") == EXIT_LANE, F.lit(False)).cast("double")
                    .alias("f_prev_exit"),
                    F.coalesce(F.col("lane") - F.col("prev_lane"), F.lit(0)).cast("double")
                    .alias("f_lane_change"),
                    F.coalesce(F.col("speed") - F.col("prev_speed"), F.lit(0)).cast("double")
                    .alias("f_speed_change"),
                    F.coalesce(F.abs(F.col("seg") - F.col("prev_seg")), F.lit(0)).cast("double")
                    .alias("f_seg_moved"),
                    F.log1p(F.col("n_prior").cast("double")).alias("f_log_prior"),
                    F.log1p(F.coalesce(F.col("time_s") - F.col("prev_time"), F.lit(0))
                            .cast("double")).alias("f_log_gap")))


EXIT_FEATURES = ["f_in_exit", "f_on_ramp", "f_lane", "f_speed", "f_prev_exit",
                 "f_lane_change", "f_speed_change", "f_seg_moved", "f_log_prior", "f_log_gap"]


def exit_intent_classifier(reports: DataFrame, model_path: str | None = None) -> DataFrame:
    """Train on the first five hours; score the reports of the last hour.

    Returns every tagged report from ``TRAIN_END_S`` on, a vehicle's latest
    included, with ``p_exit``, the probability that its next report is in the exit
    lane, and ``label``, whether it was (null where none followed).
    """
    return _scored_exit_intent(exit_intent_examples(reports), model_path)


def _scored_exit_intent(examples: DataFrame, model_path: str | None = None) -> DataFrame:
    train = examples.where(F.col("next_time") < TRAIN_END_S)
    test = examples.where(F.col("time_s") >= TRAIN_END_S)
    model = Pipeline(stages=[
        VectorAssembler(inputCols=EXIT_FEATURES, outputCol="features"),
        LogisticRegression(featuresCol="features", labelCol="label", regParam=0.001),
    ]).fit(train)
    if model_path is not None:
        model.write().overwrite().save(model_path)
    return (model.transform(test)
            .select("seq", "vid", "xway", "time_s", "lane", "speed", "label",
                    vector_to_array("probability")[1].alias("p_exit")))


def exit_intent_evaluation(reports: DataFrame) -> DataFrame:
    """How well the classifier ranks the reports of the last hour, per highway.

    Resent copies (their ``pos`` may differ) are left out, and a vehicle is followed across highways.  ``auc`` is the
    chance that a report followed by one in the exit lane scores higher than another report
    (ties count half), ``baseline_auc`` the same with speed as the score; both are null where one
    kind is missing.  Reports that nothing follows are not evaluated.
    """
    tagged = spread(reports.where(F.col("vid") != SHARED_VID).drop("pos"), "vid")
    examples = exit_intent_examples(dedup_reports(tagged), track_by=("vid",))
    # Kept on disk in the parts they were dealt to; files would be read in larger ones.
    examples = examples.where(F.col("label").isNotNull()).persist(StorageLevel.DISK_ONLY)
    path = work_path(reports.sparkSession, "exit-intent-scores")
    try:
        write_table(_scored_exit_intent(examples).select(
            "xway", (F.col("label") == 1).alias("exits"), "p_exit", F.col("speed").cast("double").alias("speed")), path)
    finally:
        examples.unpersist()
    scored = reports.sparkSession.read.parquet(path)
    model = ranking_quality(scored, "xway", "p_exit", "exits")
    speed = ranking_quality(scored, "xway", "speed", "exits")
    return (model.alias("m").join(speed.alias("s"), F.col("m.xway").eqNullSafe(F.col("s.xway")))
            .select("m.xway", F.col("m.n_rows").alias("n_scored"), F.col("m.n_positive").alias("n_exits"),
                    "m.auc", F.col("s.auc").alias("baseline_auc")))


# -------------------------------------------------------- anomaly scores

def speed_anomaly_scores(reports: DataFrame) -> DataFrame:
    """Each report's speed as a z-score against its highway, segment,
    direction and hour-of-day distribution (0 where that spread is 0)."""
    keyed = reports.withColumn("hour_of_day",
                               F.pmod(int_div(F.col("time_s"), F.lit(HOUR)), F.lit(24)))
    keys = ["xway", "seg", "dir", "hour_of_day"]
    stats = keyed.groupBy(*keys).agg(F.avg("speed").alias("mean_speed"),
                                     F.stddev_pop("speed").alias("std_speed"))
    z = F.when(F.col("std_speed") > 0,
               (F.col("speed") - F.col("mean_speed")) / F.col("std_speed")).otherwise(0.0)
    return (keyed.join(stats, keys)
            .select("seq", "time_s", "vid", "xway", "dir", "seg", "speed", "mean_speed",
                    "std_speed", z.alias("z_score"), F.abs(z).alias("anomaly_score")))


# ------------------------------------------------------ profile clusters

N_BANDS = 10
N_CLUSTERS = 4
MAX_ITERATIONS = 200


def vehicle_speed_profiles(reports: DataFrame) -> DataFrame:
    """Per tagged vehicle: mean speed in each tenth of the road (missing
    bands take the vehicle's overall mean) and its report count."""
    tagged = reports.where(F.col("vid") != SHARED_VID).withColumn(
        "band", int_div(F.col("seg"), F.lit(100 // N_BANDS)).cast("int"))
    per_band = (tagged.groupBy("vid").pivot("band", list(range(N_BANDS)))
                .agg(F.avg("speed")))
    overall = tagged.groupBy("vid").agg(F.avg("speed").alias("mean_speed"),
                                        F.count(F.lit(1)).alias("n_reports"))
    prof = per_band.join(overall, "vid")
    return prof.select("vid", "mean_speed", "n_reports",
                       *[F.coalesce(F.col(str(b)), F.col("mean_speed")).alias(f"band_{b}")
                         for b in range(N_BANDS)])


def speed_profile_clusters(reports: DataFrame, k: int = N_CLUSTERS, seed: int = 7) -> DataFrame:
    profiles = vehicle_speed_profiles(reports)
    bands = [f"band_{b}" for b in range(N_BANDS)]
    model = Pipeline(stages=[
        VectorAssembler(inputCols=bands, outputCol="features"),
        KMeans(featuresCol="features", predictionCol="cluster", k=k, seed=seed,
               maxIter=MAX_ITERATIONS, tol=1e-9),
    ]).fit(profiles)
    if model.stages[-1].summary.numIter >= MAX_ITERATIONS:
        raise RuntimeError(f"clusters still moved after {MAX_ITERATIONS} iterations")
    return (model.transform(profiles)
            .select("vid", F.col("cluster").cast("int").alias("cluster"), "mean_speed",
                    "n_reports", *bands))


# --------------------------------------------------------------------- jobs

def segment_speed_forecast_job(spark: SparkSession, folder: str) -> DataFrame:
    return segment_speed_forecast(read_position_reports(spark, folder),
                                  work_path(spark, "speed-forecast-model"))


def exit_intent_classifier_job(spark: SparkSession, folder: str) -> DataFrame:
    return exit_intent_classifier(read_position_reports(spark, folder),
                                  work_path(spark, "exit-intent-model"))


def exit_intent_evaluation_job(spark: SparkSession, folder: str) -> DataFrame:
    return exit_intent_evaluation(read_position_reports(spark, folder))


def speed_anomaly_scores_job(spark: SparkSession, folder: str) -> DataFrame:
    return speed_anomaly_scores(read_position_reports(spark, folder))


def speed_profile_clusters_job(spark: SparkSession, folder: str) -> DataFrame:
    return speed_profile_clusters(read_position_reports(spark, folder))
