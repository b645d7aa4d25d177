"""Rows are dealt to tasks by their number, so that a task's memory does not grow with the data."""

from pyspark.sql import functions as F

from roadwatch.operators.spreading import spread
from roadwatch.plans import models
from roadwatch.plans.audits import dedup_position_reports, duplicate_report_audit
from roadwatch.plans.sweeps import speeding_vehicles_sweep
from roadwatch.sources.tables import read_position_reports, read_run_settings

DEALT = "REPARTITION_BY_NUM"


def plan_of(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_tasks_grow_with_the_rows(spark):
    ids = spark.range(1000).withColumn("key", F.col("id") % 100)
    dealt = spread(ids, "key", rows_per_task=100)
    assert dealt.rdd.getNumPartitions() == 11
    assert dealt.select("key", F.spark_partition_id()).distinct().count() == 100
    assert spread(ids.limit(0), "key").count() == 0


def test_resent_copies_are_found_without_another_shuffle(spark, small_dir):
    plan = plan_of(duplicate_report_audit(read_position_reports(spark, small_dir)))
    assert DEALT in plan and plan.count("Exchange") == 1
    assert DEALT in plan_of(dedup_position_reports(read_position_reports(spark, small_dir)))


def test_sweep_deals_reports_before_pairing_them_with_settings(spark, small_dir):
    plan = plan_of(speeding_vehicles_sweep(read_position_reports(spark, small_dir), read_run_settings(spark, small_dir)))
    assert plan.index("Join") < plan.index(DEALT)


def test_exit_intent_learns_from_rows_dealt_by_vehicle(spark, small_dir, monkeypatch):
    seen = []
    scored = models._scored_exit_intent
    monkeypatch.setattr(models, "_scored_exit_intent", lambda rows: seen.append(plan_of(rows)) or scored(rows))
    models.exit_intent_evaluation(read_position_reports(spark, small_dir))
    assert DEALT in seen[0] and seen[0].count("Exchange") == 1
