"""Ingest of raw report lines: parsing policies, rejects, feed monitoring and
the three traffic jobs run directly on raw lines.

Lines come either from the ``report_lines`` table (``line_id``, ``src_file``,
``line``) or from a folder of text files read by
:func:`roadwatch.sources.text_files.scan_text_folder`, where the delivery
order of a line is ``(src_file, line_no)``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roadwatch import schema
from roadwatch.operators.filters import eastbound_between, lane_is, segment_is
from roadwatch.plans import traffic
from roadwatch.session import work_path
from roadwatch.sources import report_lines as rl
from roadwatch.sources.sinks import delivered, write_csv, write_table
from roadwatch.sources.tables import read_report_lines
from roadwatch.sources.text_files import scan_text_folder


# ------------------------------------------------------------ parse and audit

def parse_reports_strict(lines: DataFrame) -> DataFrame:
    """Typed reports of all lines; raises ``MalformedLineError`` if any is bad."""
    return rl.parse_strict(lines, rl.ALL_FIELDS, keep=("line_id",))


def parse_reports_quarantine(lines: DataFrame) -> DataFrame:
    """Typed reports of the good lines (the rest: :func:`rejected_report_lines`)."""
    good, _ = rl.parse_quarantine(lines, rl.ALL_FIELDS, keep=("line_id",))
    return good


def write_parse_quarantine(lines: DataFrame, reports_path: str, rejects_path: str) -> None:
    """Write good lines to a typed reports table and bad ones to a rejects table."""
    good, rejects = rl.parse_quarantine(lines, rl.ALL_FIELDS, keep=("line_id",))
    write_table(good, reports_path)
    write_table(rejects, rejects_path)


def rejected_report_lines(lines: DataFrame) -> DataFrame:
    """Every line that is not a good report, with its reason."""
    return rl.rejected_lines(rl.parse_lines(lines, rl.ALL_FIELDS))


def reject_reason_summary(lines: DataFrame) -> DataFrame:
    """Rejected lines per reason: lines, distinct files and the first line id."""
    return (rejected_report_lines(lines)
            .groupBy("reason")
            .agg(F.count(F.lit(1)).alias("n_lines"),
                 F.count_distinct("src_file").alias("n_files"),
                 F.min("line_id").alias("first_line_id")))


def file_ingest_manifest(lines: DataFrame) -> DataFrame:
    """Per input file: lines, good and rejected lines, id range and the
    event-time range of its good lines."""
    parsed = rl.parse_lines(lines, rl.ALL_FIELDS)
    good = F.col("reason").isNull()
    return (parsed.groupBy("src_file")
            .agg(F.count(F.lit(1)).alias("n_lines"),
                 F.count_if(good).alias("n_good"),
                 F.min("line_id").alias("first_line_id"),
                 F.max("line_id").alias("last_line_id"),
                 F.min(F.when(good, F.col("time_s"))).alias("min_time_s"),
                 F.max(F.when(good, F.col("time_s"))).alias("max_time_s"))
            .select("src_file", "n_lines", "n_good",
                    (F.col("n_lines") - F.col("n_good")).alias("n_rejected"),
                    "first_line_id", "last_line_id", "min_time_s", "max_time_s"))


def duplicate_line_audit(lines: DataFrame) -> DataFrame:
    """Texts delivered more than once, compared exactly as stored.

    Very common texts (headers, blank lines) are hot keys; count, min and max
    aggregate partially in each task before the shuffle.
    """
    return (lines.groupBy("line")
            .agg(F.count(F.lit(1)).alias("n_copies"),
                 F.min("line_id").alias("first_line_id"),
                 F.max("line_id").alias("last_line_id"))
            .where(F.col("n_copies") >= 2))


# ----------------------------------------------- traffic jobs on raw lines

def _parse(lines: DataFrame, needed: Sequence[int], strict: bool,
           keep: Sequence[str]) -> DataFrame:
    if strict:
        return rl.parse_strict(lines, needed, keep)
    return rl.parse_quarantine(lines, needed, keep)[0]


def exit_lane_counts_from_lines(lines: DataFrame, strict: bool = False,
                                order: str = "line_id") -> DataFrame:
    reports = _parse(lines, rl.EXIT_LANE_FIELDS, strict, keep=(order,))
    return traffic.exit_lane_counts(reports, order=order)


def speeding_vehicles_from_lines(lines: DataFrame, strict: bool = False,
                                 limit: int = traffic.DEFAULT_LIMIT,
                                 window_s: int = traffic.DEFAULT_WINDOW_S,
                                 start_seg: int = traffic.DEFAULT_START,
                                 end_seg: int = traffic.DEFAULT_END,
                                 order: str = "line_id") -> DataFrame:
    reports = _parse(lines, rl.SPEEDING_FIELDS, strict, keep=(order,))
    return traffic.speeding_vehicles(reports, limit, window_s, start_seg, end_seg, order=order)


def segment_speeds_from_lines(lines: DataFrame, strict: bool = False,
                              segment: int = traffic.DEFAULT_SEGMENT,
                              outputs=("avg", "fastest"), order: str = "line_id") -> DataFrame:
    reports = _parse(lines, rl.SEGMENT_FIELDS, strict, keep=(order,))
    return traffic.segment_speeds_two_outputs(reports, segment, outputs, order=order)


# ------------------------------------------- command-line style job runners

def _accepted(lines: DataFrame, needed: Sequence[int], wanted: Column, strict: bool = False,
              rejects_path: str | None = None) -> DataFrame:
    """Typed reports of the good lines that meet ``wanted``.

    A strict job fails here on any bad line.  Otherwise bad lines go to ``rejects_path``.  The lines are
    parsed once: a table below the shared folder keeps the wanted reports, and the text of bad lines only.
    """
    if strict:
        return rl.parse_strict(lines, needed).where(wanted)
    if rejects_path is None:
        return rl.parse_quarantine(lines, needed)[0].where(wanted)
    bad = F.col("reason").isNotNull()
    names = [schema.REPORT_FIELDS[i] for i in sorted(set(needed))]
    path = work_path(lines.sparkSession, "parsed-lines")
    write_table(rl.parse_lines(lines, needed).where(bad | wanted)
                .select("line_id", *names, "reason",
                        *[F.when(bad, F.col(c)).alias(c) for c in ("src_file", "line")]), path)
    parsed = lines.sparkSession.read.parquet(path)
    write_table(rl.rejected_lines(parsed), rejects_path)
    return rl.good_reports(parsed, needed)


def _file_lines(spark: SparkSession, input_path: str) -> DataFrame:
    """Lines of a folder of raw files, ordered by ``(src_file, line_no)``."""
    lines = scan_text_folder(spark, input_path)
    return lines.withColumn("line_id", F.struct("src_file", "line_no"))


def run_exit_lane_job(spark: SparkSession, input_path: str, output_path: str | None,
                      strict: bool = True, rejects_path: str | None = None) -> None:
    """Exit-lane counts of a folder of raw report files, as headerless CSV."""
    lines = _file_lines(spark, input_path)
    reports = _accepted(lines, rl.EXIT_LANE_FIELDS, lane_is(), strict, rejects_path)
    write_csv(traffic.exit_lane_counts(reports, order="line_id"),
              traffic.EXIT_LANE_CSV_COLUMNS, output_path)


def run_speeding_job(spark: SparkSession, input_path: str, output_path: str | None,
                     limit: int, window_s: int, start_seg: int, end_seg: int,
                     strict: bool = True, rejects_path: str | None = None) -> None:
    """Speeders per highway and window of a folder of raw report files."""
    lines = _file_lines(spark, input_path)
    reports = _accepted(lines, rl.SPEEDING_FIELDS, eastbound_between(start_seg, end_seg), strict, rejects_path)
    write_csv(traffic.speeding_vehicles(reports, limit, window_s, start_seg, end_seg,
                                        order="line_id"),
              traffic.SPEEDING_CSV_COLUMNS, output_path)


def run_segment_job(spark: SparkSession, input_path: str, avg_path: str | None,
                    fastest_path: str | None, segment: int, strict: bool = True,
                    rejects_path: str | None = None) -> None:
    """Vehicle means in one segment and the fastest vehicle per highway and
    hour, from one read of a folder of raw report files."""
    lines = _file_lines(spark, input_path)
    reports = _accepted(lines, rl.SEGMENT_FIELDS, segment_is(segment), strict, rejects_path)
    means = traffic.segment_vehicle_means(reports, segment, order="line_id")
    traffic.write_segment_outputs(means, avg_path, fastest_path)


# --------------------------------------------------------------------- jobs

def parse_reports_strict_job(spark: SparkSession, folder: str) -> DataFrame:
    return parse_reports_strict(read_report_lines(spark, folder))


def parse_reports_quarantine_job(spark: SparkSession, folder: str,
                                 output: str | None = None) -> DataFrame:
    """The table of good reports, written with the rejects below ``output``."""
    path = output or work_path(spark, "parsed-reports")
    write_parse_quarantine(read_report_lines(spark, folder), f"{path}/reports", f"{path}/rejects")
    return spark.read.parquet(f"{path}/reports")


def rejected_report_lines_job(spark: SparkSession, folder: str) -> DataFrame:
    return rejected_report_lines(read_report_lines(spark, folder))


def reject_reason_summary_job(spark: SparkSession, folder: str) -> DataFrame:
    return reject_reason_summary(read_report_lines(spark, folder))


def file_ingest_manifest_job(spark: SparkSession, folder: str) -> DataFrame:
    return file_ingest_manifest(read_report_lines(spark, folder))


def duplicate_line_audit_job(spark: SparkSession, folder: str) -> DataFrame:
    return duplicate_line_audit(read_report_lines(spark, folder))


def _exit_lane_lines(spark: SparkSession, folder: str, output: str | None, strict: bool) -> DataFrame:
    path = output or work_path(spark, "exit-lane-lines")
    reports = _accepted(read_report_lines(spark, folder), rl.EXIT_LANE_FIELDS, lane_is(), strict,
                        f"{path}/rejects")
    return delivered(traffic.exit_lane_counts(reports, order="line_id"), traffic.EXIT_LANE_CSV_COLUMNS,
                     f"{path}/csv", "exit-lane-lines")


def exit_lane_counts_from_lines_strict_job(spark: SparkSession, folder: str,
                                           output: str | None = None) -> DataFrame:
    """The job over raw lines, with its CSV below ``output``; a bad line fails it with nothing written."""
    return _exit_lane_lines(spark, folder, output, strict=True)


def exit_lane_counts_from_lines_job(spark: SparkSession, folder: str,
                                    output: str | None = None) -> DataFrame:
    """The job over raw lines, with its CSV and the rejected lines below ``output``."""
    return _exit_lane_lines(spark, folder, output, strict=False)


def _speeding_lines(spark: SparkSession, folder: str, output: str | None, strict: bool) -> DataFrame:
    path = output or work_path(spark, "speeding-lines")
    reports = _accepted(read_report_lines(spark, folder), rl.SPEEDING_FIELDS, eastbound_between(
        traffic.DEFAULT_START, traffic.DEFAULT_END), strict, f"{path}/rejects")
    return delivered(traffic.speeding_vehicles(reports, order="line_id"), traffic.SPEEDING_CSV_COLUMNS,
                     f"{path}/csv", "speeding-lines")


def speeding_vehicles_from_lines_strict_job(spark: SparkSession, folder: str,
                                            output: str | None = None) -> DataFrame:
    """The job over raw lines, with its CSV below ``output``; a bad line fails it with nothing written."""
    return _speeding_lines(spark, folder, output, strict=True)


def speeding_vehicles_from_lines_job(spark: SparkSession, folder: str,
                                     output: str | None = None) -> DataFrame:
    """The job over raw lines, with its CSV and the rejected lines below ``output``."""
    return _speeding_lines(spark, folder, output, strict=False)


def _segment_lines(spark: SparkSession, folder: str, output: str | None, strict: bool) -> DataFrame:
    path = output or work_path(spark, "segment-lines")
    reports = _accepted(read_report_lines(spark, folder), rl.SEGMENT_FIELDS,
                        segment_is(traffic.DEFAULT_SEGMENT), strict, f"{path}/rejects")
    return traffic.deliver_segment_outputs(traffic.segment_vehicle_means(reports, order="line_id"), path)


def segment_speeds_from_lines_strict_job(spark: SparkSession, folder: str,
                                         output: str | None = None) -> DataFrame:
    """The job over raw lines, with both CSVs below ``output``; a bad line fails it with nothing written."""
    return _segment_lines(spark, folder, output, strict=True)


def segment_speeds_from_lines_job(spark: SparkSession, folder: str,
                                  output: str | None = None) -> DataFrame:
    """The job over raw lines, with both CSVs and the rejected lines below ``output``."""
    return _segment_lines(spark, folder, output, strict=False)


# ------------------------------------------------- reference SQL (DuckDB)

def parsed_lines_sql(needed: Sequence[int] = rl.ALL_FIELDS) -> str:
    """DuckDB query giving each report line its typed needed fields and reason."""
    from roadwatch.functions.fields import digit_translation

    src, dst = digit_translation()
    src, dst = src.replace("'", "''"), dst.replace("'", "''")
    duck_types = {"time_s": "BIGINT"}
    values, checks = [], []
    for i in sorted(set(needed)):
        name = schema.REPORT_FIELDS[i]
        dtype = duck_types.get(name, "INTEGER")
        values.append(
            f"CASE WHEN regexp_full_match(f[{i + 1}], '[+-]?[0-9]+') "
            f"THEN TRY_CAST(f[{i + 1}] AS {dtype}) "
            f"WHEN regexp_full_match(f[{i + 1}], '[+-]?\\p{{Nd}}+') "
            f"THEN TRY_CAST(translate(f[{i + 1}], '{src}', '{dst}') AS {dtype}) END AS {name}")
        checks.append(f"WHEN {name} IS NULL THEN 'bad_field_{i}'")
    top = max(needed) + 1
    return f"""
WITH split AS (
  SELECT line_id, src_file, line,
         string_split(regexp_replace(line, ',+$', ''), ',') AS f
  FROM report_lines),
typed AS (
  SELECT line_id, src_file, line, len(f) AS n_fields,
         {", ".join(values)}
  FROM split)
SELECT *, CASE WHEN n_fields < {top} THEN 'too_few_fields' {" ".join(checks)} END AS reason
FROM typed"""


PARSE_REPORTS_QUARANTINE_SQL = (
    "SELECT line_id, time_s, vid, speed, xway, lane, dir, seg FROM ("
    + parsed_lines_sql() + ") WHERE reason IS NULL")

REJECTED_REPORT_LINES_SQL = (
    "SELECT line_id, src_file, line, reason FROM (" + parsed_lines_sql()
    + ") WHERE reason IS NOT NULL")

REJECT_REASON_SUMMARY_SQL = (
    "SELECT reason, count(*) AS n_lines, count(DISTINCT src_file) AS n_files, "
    "min(line_id) AS first_line_id FROM (" + parsed_lines_sql()
    + ") WHERE reason IS NOT NULL GROUP BY reason")

FILE_INGEST_MANIFEST_SQL = (
    "SELECT src_file, count(*) AS n_lines, count(*) FILTER (WHERE reason IS NULL) AS n_good, "
    "count(*) FILTER (WHERE reason IS NOT NULL) AS n_rejected, min(line_id) AS first_line_id, "
    "max(line_id) AS last_line_id, min(time_s) FILTER (WHERE reason IS NULL) AS min_time_s, "
    "max(time_s) FILTER (WHERE reason IS NULL) AS max_time_s FROM (" + parsed_lines_sql()
    + ") GROUP BY src_file")

DUPLICATE_LINE_AUDIT_SQL = """
SELECT line, count(*) AS n_copies, min(line_id) AS first_line_id, max(line_id) AS last_line_id
FROM report_lines GROUP BY line HAVING count(*) >= 2
"""

EXIT_LANE_COUNTS_FROM_LINES_SQL = """
SELECT time_s // 3600 * 3600 AS window_start, arg_min(time_s, line_id) AS first_time,
       xway, 4 AS lane, count(*) AS n_reports
FROM (""" + parsed_lines_sql(rl.EXIT_LANE_FIELDS) + """)
WHERE reason IS NULL AND lane = 4
GROUP BY window_start, xway
"""

SPEEDING_VEHICLES_FROM_LINES_SQL = """
WITH stage_one AS (
  SELECT time_s // 30 * 30 AS window_start, xway, vid, arg_min(time_s, line_id) AS first_time,
         floor(sum(speed) / count(*))::INT AS avg_speed
  FROM (""" + parsed_lines_sql(rl.SPEEDING_FIELDS) + """)
  WHERE reason IS NULL AND dir = 0 AND seg BETWEEN 45 AND 60
  GROUP BY window_start, xway, vid)
SELECT window_start, min(first_time) AS first_time, xway, count(*) AS n_vehicles,
       '[ ' || string_agg(vid::VARCHAR, ' - ' ORDER BY first_time, vid) || ' ]' AS vids
FROM stage_one WHERE avg_speed > 45
GROUP BY window_start, xway
"""

SEGMENT_SPEEDS_FROM_LINES_SQL = """
WITH means AS (
  SELECT time_s // 3600 * 3600 AS window_start, xway, vid,
         arg_min(time_s, line_id) AS first_time, floor(sum(speed) / count(*))::INT AS avg_speed
  FROM (""" + parsed_lines_sql(rl.SEGMENT_FIELDS) + """)
  WHERE reason IS NULL AND seg = 47
  GROUP BY window_start, xway, vid)
SELECT 'avg' AS output, window_start, vid, xway, avg_speed FROM means
UNION ALL
SELECT 'fastest' AS output, window_start, vid, xway, avg_speed FROM means
QUALIFY row_number() OVER (PARTITION BY window_start, xway
                           ORDER BY avg_speed DESC, first_time, vid) = 1
"""
