import os

import pytest

from roadwatch.plans import ingest
from roadwatch.sources.tables import read_report_lines
from tests.conftest import assert_same_rows, duck
from tests.fixtures import lines_frame

SQL_CHECKED = [
    (ingest.parse_reports_quarantine, ingest.PARSE_REPORTS_QUARANTINE_SQL),
    (ingest.rejected_report_lines, ingest.REJECTED_REPORT_LINES_SQL),
    (ingest.reject_reason_summary, ingest.REJECT_REASON_SUMMARY_SQL),
    (ingest.file_ingest_manifest, ingest.FILE_INGEST_MANIFEST_SQL),
    (ingest.duplicate_line_audit, ingest.DUPLICATE_LINE_AUDIT_SQL),
    (ingest.exit_lane_counts_from_lines, ingest.EXIT_LANE_COUNTS_FROM_LINES_SQL),
    (ingest.speeding_vehicles_from_lines, ingest.SPEEDING_VEHICLES_FROM_LINES_SQL),
    (ingest.segment_speeds_from_lines, ingest.SEGMENT_SPEEDS_FROM_LINES_SQL),
]


def test_strict_ignores_unneeded_fields(spark):
    # Made-up lines whose unneeded fields are malformed.
    lines = lines_frame(spark, ["1,x,y,0,4", "2,x,y,0,4,z"])
    out = ingest.exit_lane_counts_from_lines(lines, strict=True).collect()
    assert [(r.first_time, r.n_reports) for r in out] == [(1, 2)]


def test_quarantine_partitions_all_lines(spark, small_dir):
    lines = read_report_lines(spark, small_dir)
    good = ingest.parse_reports_quarantine(lines).select("line_id")
    bad = ingest.rejected_report_lines(lines).select("line_id")
    assert good.count() + bad.count() == lines.count()
    assert good.union(bad).distinct().count() == lines.count()


@pytest.mark.parametrize("query,sql", SQL_CHECKED, ids=[q.__name__ for q, _ in SQL_CHECKED])
@pytest.mark.parametrize("which", ["small", "odd"])
def test_matches_reference_sql(spark, small_dir, odd_dir, which, query, sql):
    folder = small_dir if which == "small" else odd_dir
    assert_same_rows(query(read_report_lines(spark, folder)), duck(folder), sql)
