import pytest
from pyspark.sql import functions as F

from roadwatch.plans import audits, profiles, traffic
from roadwatch.sources.sinks import csv_lines
from tests.conftest import assert_same_rows, duck
from tests.fixtures import (GOLDEN_EXIT_LANES, GOLDEN_SEGMENT_AVG, GOLDEN_SEGMENT_FASTEST,
                            GOLDEN_SPEEDING, golden_reports)

# (query function of the reports, reference SQL)
SQL_CHECKED = [
    (traffic.exit_lane_counts, traffic.EXIT_LANE_COUNTS_SQL),
    (traffic.exit_lane_counts_csv, traffic.EXIT_LANE_COUNTS_CSV_SQL),
    (traffic.exit_lane_counts_deduplicated, traffic.EXIT_LANE_COUNTS_DEDUPLICATED_SQL),
    (traffic.lane_counts_hourly, traffic.LANE_COUNTS_HOURLY_SQL),
    (traffic.vehicle_window_speeds, traffic.VEHICLE_WINDOW_SPEEDS_SQL),
    (traffic.speeding_vehicles, traffic.SPEEDING_VEHICLES_SQL),
    (traffic.segment_avg_speeds, traffic.SEGMENT_AVG_SPEEDS_SQL),
    (traffic.segment_fastest, traffic.SEGMENT_FASTEST_SQL),
    (traffic.segment_speeds_two_outputs, traffic.SEGMENT_SPEEDS_TWO_OUTPUTS_SQL),
    (traffic.segment_avg_speeds_all_segments, traffic.SEGMENT_AVG_SPEEDS_ALL_SEGMENTS_SQL),
    (traffic.segment_fastest_all_segments, traffic.SEGMENT_FASTEST_ALL_SEGMENTS_SQL),
    (traffic.vehicle_hourly_speeds, traffic.VEHICLE_HOURLY_SPEEDS_SQL),
    (traffic.highway_fastest_hourly, traffic.HIGHWAY_FASTEST_HOURLY_SQL),
    (profiles.exit_share_hourly, profiles.EXIT_SHARE_HOURLY_SQL),
    (profiles.segment_speed_profile, profiles.SEGMENT_SPEED_PROFILE_SQL),
    (profiles.speed_histogram, profiles.SPEED_HISTOGRAM_SQL),
    (profiles.speeders_hourly_summary, profiles.SPEEDERS_HOURLY_SUMMARY_SQL),
    (profiles.repeat_speeders, profiles.REPEAT_SPEEDERS_SQL),
    (profiles.top_speeders, profiles.TOP_SPEEDERS_SQL),
    (profiles.highway_hourly_overview, profiles.HIGHWAY_HOURLY_OVERVIEW_SQL),
    (audits.duplicate_report_audit, audits.DUPLICATE_REPORT_AUDIT_SQL),
    (audits.dedup_position_reports, audits.DEDUP_POSITION_REPORTS_SQL),
    (audits.order_audit, audits.ORDER_AUDIT_SQL),
    (audits.late_arrival_profile, audits.LATE_ARRIVAL_PROFILE_SQL),
    (audits.late_dropped_reports, audits.LATE_DROPPED_REPORTS_SQL),
]


def _lines(df, columns):
    return sorted(r[0] for r in csv_lines(df, columns).collect())


def test_golden_exit_lanes(spark):
    out = traffic.exit_lane_counts(golden_reports(spark))
    assert _lines(out, traffic.EXIT_LANE_CSV_COLUMNS) == sorted(GOLDEN_EXIT_LANES)


def test_golden_speeding(spark):
    out = traffic.speeding_vehicles(golden_reports(spark))
    assert _lines(out, traffic.SPEEDING_CSV_COLUMNS) == sorted(GOLDEN_SPEEDING)


def test_golden_segment_speeds(spark):
    reports = golden_reports(spark)
    assert _lines(traffic.segment_avg_speeds(reports), traffic.SEGMENT_CSV_COLUMNS) == \
        sorted(GOLDEN_SEGMENT_AVG)
    assert _lines(traffic.segment_fastest(reports), traffic.SEGMENT_CSV_COLUMNS) == \
        sorted(GOLDEN_SEGMENT_FASTEST)


def test_golden_window_start_and_first_time(spark):
    out = traffic.exit_lane_counts(golden_reports(spark)).orderBy("window_start", "xway")
    assert [(r.window_start, r.first_time) for r in out.collect()] == [(0, 0), (0, 25), (3600, 3600)]


def test_first_time_is_first_delivered_not_earliest(spark):
    rows = [(1, 500, 1, 50, 0, 4, 0, 47, None), (2, 100, 1, 50, 0, 4, 0, 47, None)]
    df = spark.createDataFrame(rows, golden_reports(spark).schema)
    out = traffic.exit_lane_counts(df).collect()
    assert [(r.first_time, r.n_reports) for r in out] == [(500, 2)]


def test_truncated_mean_is_floor(spark):
    rows = [(i, 0, 5, s, 0, 1, 0, 47, 0) for i, s in enumerate([45, 46, 46])]
    df = spark.createDataFrame(rows, golden_reports(spark).schema)
    assert traffic.segment_avg_speeds(df).collect()[0].avg_speed == 45


@pytest.mark.parametrize("query,sql", SQL_CHECKED, ids=[q.__name__ for q, _ in SQL_CHECKED])
@pytest.mark.parametrize("which", ["small", "odd"])
def test_matches_reference_sql(spark, small_dir, odd_dir, which, query, sql):
    from roadwatch.sources.tables import read_position_reports
    folder = small_dir if which == "small" else odd_dir
    assert_same_rows(query(read_position_reports(spark, folder)), duck(folder), sql)


def test_laws(spark, small_dir):
    from roadwatch.sources.tables import read_position_reports
    reports = read_position_reports(spark, small_dir)
    exit_rows = traffic.exit_lane_counts(reports)
    n_lane4 = reports.where("lane = 4").count()
    assert exit_rows.agg(F.sum("n_reports")).first()[0] == n_lane4
    assert exit_rows.where("first_time < window_start or first_time >= window_start + 3600") \
        .count() == 0
    fastest = traffic.segment_fastest(reports)
    means = traffic.segment_avg_speeds(reports)
    assert fastest.exceptAll(means).count() == 0
    lanes = traffic.lane_counts_hourly(reports)
    assert lanes.agg(F.sum("n_reports")).first()[0] == reports.count()
    lane4 = lanes.where("lane = 4").select("window_start", "first_time", "xway", "lane",
                                           "n_reports")
    assert lane4.exceptAll(exit_rows).count() == 0 and exit_rows.exceptAll(lane4).count() == 0


def test_empty_segment_range_gives_no_rows(spark):
    assert traffic.speeding_vehicles(golden_reports(spark), start_seg=60, end_seg=45).count() == 0


def test_window_length_must_be_positive(spark):
    with pytest.raises(ValueError):
        traffic.speeding_vehicles(golden_reports(spark), window_s=0)


def test_identical_rows_across_hours_are_kept(spark):
    rows = [(0, 10, 3, 50, 0, 1, 0, 47, 0), (1, 3610, 3, 50, 0, 1, 0, 47, 0)]
    df = spark.createDataFrame(rows, golden_reports(spark).schema)
    assert _lines(traffic.segment_avg_speeds(df), traffic.SEGMENT_CSV_COLUMNS) == \
        ["3,0,50", "3,0,50"]


def test_segment_outputs_can_be_switched_off(spark):
    reports = golden_reports(spark)
    only_avg = traffic.segment_speeds_two_outputs(reports, outputs=("avg",))
    assert {r.output for r in only_avg.collect()} == {"avg"}
    only_top = traffic.segment_speeds_two_outputs(reports, outputs=("fastest",))
    assert only_top.count() == len(GOLDEN_SEGMENT_FASTEST)


def test_write_segment_outputs(spark, tmp_path):
    means = traffic.segment_vehicle_means(golden_reports(spark))
    traffic.write_segment_outputs(means, str(tmp_path / "avg"), str(tmp_path / "top"))
    top = sorted(r.value for r in spark.read.text(str(tmp_path / "top")).collect())
    avg = sorted(r.value for r in spark.read.text(str(tmp_path / "avg")).collect())
    assert top == sorted(GOLDEN_SEGMENT_FASTEST) and avg == sorted(GOLDEN_SEGMENT_AVG)
