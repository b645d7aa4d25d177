"""Physical plan shape of the main queries: pushdown, pruning, shuffles."""

import re

import pytest

from roadwatch.plans import ingest, profiles, traffic
from roadwatch.sources.tables import read_position_reports, read_report_lines


def plan_of(df):
    return df._jdf.queryExecution().executedPlan().toString()


def exchanges(plan):
    return len(re.findall(r"Exchange (hashpartitioning|rangepartitioning|SinglePartition|"
                          r"RoundRobinPartitioning)", plan))


@pytest.fixture(scope="module")
def reports(spark, small_dir):
    return read_position_reports(spark, small_dir)


def test_exit_lane_counts_prunes_pushes_and_shuffles_once(reports):
    plan = plan_of(traffic.exit_lane_counts(reports))
    assert "EqualTo(lane,4)" in plan
    assert "ReadSchema: struct<seq:bigint,time_s:bigint,xway:int,lane:int>" in plan
    assert exchanges(plan) == 1
    assert "partial_min_by" in plan and "partial_count" in plan


def test_speeding_has_two_shuffles(reports):
    assert exchanges(plan_of(traffic.speeding_vehicles(reports))) == 2


def test_two_outputs_scan_input_once(reports):
    plan = plan_of(traffic.segment_speeds_two_outputs(reports))
    assert plan.count("FileScan parquet") == 1
    assert exchanges(plan) == 2


def test_top_k_limits_before_shuffle(reports):
    plan = plan_of(profiles.top_speeders(reports))
    assert "WindowGroupLimit" in plan
    assert "Partial" in plan[plan.index("WindowGroupLimit"):] or plan.count("WindowGroupLimit") >= 2


def test_line_parse_runs_once(spark, small_dir):
    lines = read_report_lines(spark, small_dir)
    plan = plan_of(ingest.exit_lane_counts_from_lines(lines))
    filters = [ln for ln in plan.splitlines() if "Filter" in ln]
    assert filters and all("split(" not in ln for ln in filters)
    assert plan.count("split(") == 1
