"""The three traffic jobs as streams, on typed reports or raw text files.

Each builder returns a :class:`WindowedStreamJob`; ``job.run(stream)``
processes everything available, emits each closed window once, writes late
rows to the side output and flushes at end of input.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadwatch import schema
from roadwatch.functions.speed import truncated_mean
from roadwatch.operators.windowed import fastest, list_vehicles
from roadwatch.plans import traffic
from roadwatch.sources import report_lines as rl
from roadwatch.sources.sinks import write_csv
from roadwatch.sources.text_files import line_stream, number_lines
from roadwatch.streaming.windowed import WindowedStreamJob

HOUR = 3600


# --------------------------------------------------------------- sources

def report_stream(spark: SparkSession, folder: str, files_per_batch: int = 1) -> DataFrame:
    """Typed position reports arriving as Parquet files in ``folder``,
    taken in arrival order, ``files_per_batch`` per micro-batch."""
    return (spark.readStream.schema(schema.POSITION_REPORTS)
            .option("maxFilesPerTrigger", files_per_batch)
            .parquet(folder))


def raw_file_stream(spark: SparkSession, folder: str, files_per_batch: int = 1) -> DataFrame:
    """Lines of raw report text files arriving in ``folder``, as :func:`line_stream` gives them.

    Each new file is picked up once; a file offered again under the same
    path is ignored by the file source's log of seen files.
    """
    return line_stream(spark, folder, files_per_batch)


# ----------------------------------------------------------------- finish

def _means(closed: DataFrame) -> DataFrame:
    return closed.select("window_start", "xway", "vid",
                         F.col("first.t").alias("first_time"),
                         truncated_mean(F.col("speed_sum"), F.col("n")).alias("avg_speed"))


def _exit_lane_finish(lane: int):
    def finish(closed: DataFrame) -> dict[str, DataFrame]:
        return {"counts": closed.select("window_start", F.col("first.t").alias("first_time"),
                                        "xway", F.lit(lane).cast("int").alias("lane"),
                                        F.col("n").alias("n_reports"))}
    return finish


def _speeding_finish(limit: int):
    def finish(closed: DataFrame) -> dict[str, DataFrame]:
        kept = _means(closed).where(F.col("avg_speed") > limit)
        return {"speeders": list_vehicles(kept).select(
            "window_start", "first_time", "xway", "n_vehicles", "vids")}
    return finish


def _segment_finish(outputs):
    def finish(closed: DataFrame) -> dict[str, DataFrame]:
        means = _means(closed)
        result = {}
        if "avg" in outputs:
            result["avg"] = means.select("window_start", "vid", "xway", "avg_speed")
        if "fastest" in outputs:
            result["fastest"] = fastest(means).select("window_start", "vid", "xway", "avg_speed")
        return result
    return finish


# --------------------------------------------------------------- builders

def exit_lane_stream_job(spark: SparkSession, root: str, lane: int = schema.EXIT_LANE,
                         window_s: int = HOUR, order: str = "seq") -> WindowedStreamJob:
    return WindowedStreamJob(
        spark, root, window_s, ["xway"],
        prepare=lambda b: b.where(F.col("lane") == lane).select(order, "time_s", "xway"),
        finish=_exit_lane_finish(lane), order=order)


def speeding_stream_job(spark: SparkSession, root: str, limit: int = traffic.DEFAULT_LIMIT,
                        window_s: int = traffic.DEFAULT_WINDOW_S,
                        start_seg: int = traffic.DEFAULT_START,
                        end_seg: int = traffic.DEFAULT_END,
                        order: str = "seq") -> WindowedStreamJob:
    def prepare(b: DataFrame) -> DataFrame:
        kept = b.where((F.col("dir") == schema.EASTBOUND)
                       & F.col("seg").between(start_seg, end_seg))
        return kept.select(order, "time_s", "xway", "vid", "speed")
    return WindowedStreamJob(spark, root, window_s, ["xway", "vid"], prepare,
                             _speeding_finish(limit), order=order)


def segment_stream_job(spark: SparkSession, root: str, segment: int = traffic.DEFAULT_SEGMENT,
                       outputs=("avg", "fastest"), window_s: int = HOUR,
                       order: str = "seq") -> WindowedStreamJob:
    def prepare(b: DataFrame) -> DataFrame:
        return b.where(F.col("seg") == segment).select(order, "time_s", "xway", "vid", "speed")
    return WindowedStreamJob(spark, root, window_s, ["xway", "vid"], prepare,
                             _segment_finish(outputs), order=order)


def exit_lane_line_stream_job(spark: SparkSession, root: str, rejects_path: str,
                              lane: int = schema.EXIT_LANE,
                              window_s: int = HOUR) -> WindowedStreamJob:
    """Exit-lane counts over raw lines: each batch's bad lines go to
    ``rejects_path`` (keyed by batch, so retries add no copies), where ``line_id`` is the
    file and number of the line."""
    def parse(lines: DataFrame) -> DataFrame:
        return (rl.parse_lines(number_lines(lines), rl.EXIT_LANE_FIELDS)
                .withColumn("line_key", F.struct("src_file", "line_no")))

    def prepare(parsed: DataFrame) -> DataFrame:
        return (parsed.where(F.col("reason").isNull() & (F.col("lane") == lane))
                .select("line_key", "time_s", "xway"))

    def quarantine(parsed: DataFrame, part: str) -> None:
        (parsed.where(F.col("reason").isNotNull())
         .select(F.col("line_key").alias("line_id"), "src_file", "line_no", "line", "reason")
         .write.mode("overwrite").parquet(f"{rejects_path}/part={part}"))

    return WindowedStreamJob(spark, root, window_s, ["xway"], prepare, _exit_lane_finish(lane),
                             order="line_key", inspect=quarantine, parse=parse)


# ------------------------------------------------ from the command line

def reading_lines(job: WindowedStreamJob, needed: Sequence[int], rejects_path: str | None) -> WindowedStreamJob:
    """Let a job on typed reports take raw lines (``src_file``, ``line``).

    Lines with a bad ``needed`` field go to ``rejects_path``; without one they fail the job.  The
    first report of a window is its earliest.
    """
    typed = job.prepare

    def prepare(lines: DataFrame) -> DataFrame:
        good = rl.parse_lines(lines, needed).where(F.col("reason").isNull())
        return typed(good.withColumn(job.order, F.col("time_s")))

    def set_bad_aside(lines: DataFrame, part: str) -> None:
        bad = (rl.parse_lines(lines, needed).where(F.col("reason").isNotNull())
               .select("src_file", "line", "reason"))
        if rejects_path:
            bad.write.mode("overwrite").parquet(f"{rejects_path}/part={part}")
        elif row := bad.first():
            raise rl.MalformedLineError(None, row["src_file"], row["line"], row["reason"], bad.count())

    job.prepare, job.inspect = prepare, set_bad_aside
    return job


def run_to_csv(job: WindowedStreamJob, lines: DataFrame,
               outputs: dict[str, tuple[Sequence[str], str | None]]) -> None:
    """Run ``job`` to the end of its input and write ``outputs`` (columns and path by name)
    as headerless CSV that replaces earlier output; those without a path are skipped."""
    job.run(lines)
    for name, (columns, path) in outputs.items():
        if path:
            write_csv(job.output(name), columns, path)


def stream_exit_lanes(spark: SparkSession, folder: str, root: str, output: str | None,
                      rejects_path: str | None = None) -> None:
    """Hourly exit-lane counts of the text files in ``folder``; state and progress go below ``root``."""
    job = exit_lane_stream_job(spark, root, order="earliest")
    run_to_csv(reading_lines(job, rl.EXIT_LANE_FIELDS, rejects_path), line_stream(spark, folder),
               {"counts": (traffic.EXIT_LANE_CSV_COLUMNS, output)})


def stream_speeding(spark: SparkSession, folder: str, root: str, output: str | None, limit: int,
                    window_s: int, start_seg: int, end_seg: int, rejects_path: str | None = None) -> None:
    """Speeding vehicles per highway and window, as :func:`stream_exit_lanes`."""
    job = speeding_stream_job(spark, root, limit, window_s, start_seg, end_seg, order="earliest")
    run_to_csv(reading_lines(job, rl.SPEEDING_FIELDS, rejects_path), line_stream(spark, folder),
               {"speeders": (traffic.SPEEDING_CSV_COLUMNS, output)})


def stream_segment_speeds(spark: SparkSession, folder: str, root: str, avg_output: str | None,
                          fastest_output: str | None, segment: int, rejects_path: str | None = None) -> None:
    """Hourly means in a segment and the fastest vehicle, as :func:`stream_exit_lanes`."""
    wanted = {"avg": (traffic.SEGMENT_CSV_COLUMNS, avg_output),
              "fastest": (traffic.SEGMENT_CSV_COLUMNS, fastest_output)}
    job = segment_stream_job(spark, root, segment, [name for name, (_, path) in wanted.items() if path],
                             order="earliest")
    run_to_csv(reading_lines(job, rl.SEGMENT_FIELDS, rejects_path), line_stream(spark, folder), wanted)
