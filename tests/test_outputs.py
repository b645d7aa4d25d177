import os

import pytest

from roadwatch.plans import audits, ingest, traffic


def lines(spark, path):
    return sorted(r.value for r in spark.read.text(str(path)).collect())


@pytest.mark.parametrize("job, columns", [
    (traffic.exit_lane_counts_job, traffic.EXIT_LANE_CSV_COLUMNS),
    (traffic.speeding_vehicles_job, traffic.SPEEDING_CSV_COLUMNS),
    (traffic.segment_avg_speeds_job, traffic.SEGMENT_CSV_COLUMNS),
    (traffic.segment_fastest_job, traffic.SEGMENT_CSV_COLUMNS)])
def test_job_replaces_its_csv(spark, small_dir, tmp_path, job, columns):
    for _ in range(2):
        rows = job(spark, small_dir, str(tmp_path / "out")).collect()
        assert rows and lines(spark, tmp_path / "out") == sorted(
            ",".join(str(r[c]) for c in columns) for r in rows)


def test_segment_outputs_and_rejects_are_written(spark, small_dir, tmp_path):
    out = str(tmp_path / "out")
    for job in (traffic.segment_speeds_two_outputs_job, ingest.segment_speeds_from_lines_job):
        rows = job(spark, small_dir, out).collect()
        for name in ("avg", "fastest"):
            assert lines(spark, f"{out}/{name}") == sorted(
                f"{r.vid},{r.xway},{r.avg_speed}" for r in rows if r.output == name)
    assert {"line_id", "src_file", "line"} <= set(spark.read.parquet(f"{out}/rejects").columns)


def test_line_jobs_write_csv_and_rejects(spark, small_dir, tmp_path):
    for job in (ingest.exit_lane_counts_from_lines_job, ingest.speeding_vehicles_from_lines_job):
        out = str(tmp_path / job.__name__)
        n = job(spark, small_dir, out).count()
        assert n == len(lines(spark, f"{out}/csv")) > 0
        assert spark.read.parquet(f"{out}/rejects").count() > 0


def test_tables_are_written(spark, small_dir, tmp_path):
    out = str(tmp_path / "out")
    n = audits.dedup_position_reports_job(spark, small_dir, out).count()
    assert n == spark.read.parquet(out).count() > 0
    n = ingest.parse_reports_quarantine_job(spark, small_dir, f"{out}-lines").count()
    assert n == spark.read.parquet(f"{out}-lines/reports").count() > 0
    assert spark.read.parquet(f"{out}-lines/rejects").count() > 0
