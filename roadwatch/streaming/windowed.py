"""Tumbling-window aggregation over a stream, with a side output for late rows.

Two queries share the work.  The first takes the input as it arrives and decides once about
every row: one whose window has ended by the largest event time of earlier batches goes to the
side output, all others are accepted.  The second reads only accepted rows and
lets Spark's watermark and state store do the windowing: each window is emitted
once, when it closes.  It takes the rows in the order of acceptance, so its watermark is never
ahead of the first query's and it drops nothing: every row is either counted or
in the side output, also when input arrives during a run.

Everything a batch writes goes under its batch id, so a batch that runs again
after a failure replaces its own output.

At end of input a marker row moves the watermark past the last open window.  The
marker is never counted, and later input cannot open these windows again.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from roadwatch.functions.timewin import window_start

PROGRESS_SCHEMA = "max_time bigint, part string"
IS_MARKER = "part = 'marker'"
# Open windows are as many as a backlog holds, so they are kept on disk, not in an executor's heap.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true",
}


def _part(batch_id: int) -> str:
    return f"b{batch_id:012d}"


@contextmanager
def _state_on_disk(spark: SparkSession) -> Iterator[None]:
    """Streams started meanwhile keep their state on disk, unless the session names a way itself."""
    unset = [name for name in STATE_SETTINGS if spark.conf.get(name, None) is None]
    for name in unset:
        spark.conf.set(name, STATE_SETTINGS[name])
    try:
        yield
    finally:
        for name in unset:
            spark.conf.unset(name)


class WindowedStreamJob:
    """One windowed aggregation stream with its sinks and side output.

    ``prepare`` filters and types the rows of the input; ``keys`` are the
    grouping keys besides the window; ``finish`` turns closed windows
    (``window_start``, keys, ``first``, ``n``, ``speed_sum``) into named
    outputs; ``inspect``, if given, sees every raw batch with its part name.  ``parse``, if given,
    turns a raw batch, once, into what ``inspect`` and ``prepare`` take.  Everything lives below ``root``.
    """

    def __init__(self, spark: SparkSession, root: str, window_s: int, keys: Sequence[str],
                 prepare: Callable[[DataFrame], DataFrame],
                 finish: Callable[[DataFrame], dict[str, DataFrame]], order: str = "seq",
                 inspect: Callable[[DataFrame, str], None] | None = None,
                 parse: Callable[[DataFrame], DataFrame] | None = None):
        if window_s <= 0:
            raise ValueError("window_s must be positive")
        self.spark = spark
        self.root = root.rstrip("/")
        self.window_s = int(window_s)
        self.keys = list(keys)
        self.prepare = prepare
        self.finish = finish
        self.order = order
        self.inspect = inspect
        self.parse = parse

    # ---------------------------------------------------------------- paths
    @property
    def late_path(self) -> str:
        return f"{self.root}/late"

    def sink_path(self, name: str) -> str:
        return f"{self.root}/sink/{name}"

    @property
    def accepted_path(self) -> str:
        return f"{self.root}/accepted"

    # -------------------------------------------------------- accepting rows
    def _latest_time(self, which: str) -> int | None:
        """The largest event time noted for the parts that ``which`` selects."""
        return (self.spark.read.schema(PROGRESS_SCHEMA).parquet(f"{self.root}/progress")
                .where(which).agg(F.max("max_time")).first()[0])

    def _note_time(self, part: str, times: DataFrame, mode: str = "overwrite") -> None:
        times.write.mode(mode).parquet(f"{self.root}/progress/part={part}")

    def accept(self, batch: DataFrame, batch_id: int) -> None:
        """Split a batch into late rows, each with the watermark it met, and accepted ones."""
        if not self.parse:
            return self._accept(batch, batch_id)
        parsed = self.parse(batch).persist()
        try:
            self._accept(parsed, batch_id)
        finally:
            parsed.unpersist()

    def _accept(self, batch: DataFrame, batch_id: int) -> None:
        part = _part(batch_id)
        if self.inspect:
            self.inspect(batch, part)
        # A batch notes the largest time up to itself, so only the one before it is read.
        before = self._latest_time(f"part = '{_part(batch_id - 1)}'") if batch_id else None
        watermark = max((t for t in (before, self._latest_time(IS_MARKER)) if t is not None),
                        default=None)
        ends = window_start("time_s", self.window_s) + self.window_s
        late = F.lit(False) if watermark is None else ends <= F.lit(watermark)
        rows = self.prepare(batch).persist()
        try:
            (rows.where(late).withColumn("window_start", ends - self.window_s)
             .withColumn("watermark_s", F.lit(watermark).cast("bigint"))
             .write.mode("overwrite").parquet(f"{self.late_path}/part={part}"))
            rows.where(~late).write.mode("overwrite").parquet(f"{self.accepted_path}/part={part}")
            self._note_time(part, rows.agg(F.greatest(F.max("time_s"), F.lit(before).cast("bigint"))
                                           .alias("max_time")))
        finally:
            rows.unpersist()

    # ------------------------------------------------------ counting windows
    def _windows(self, schema: StructType) -> DataFrame:
        """Closed windows of the accepted rows.

        Takes all that is new in one batch: a part of an accepted batch must not move the
        watermark before the rest of it has come.
        """
        rows = self.spark.readStream.schema(schema).parquet(self.accepted_path)
        event_time = F.col("event_time")
        # The filter names the event time, so it stays behind the watermark,
        # which has to see the marker.
        counted = F.when(event_time.isNotNull(), F.col(self.order).isNotNull())
        speed_sum = F.sum(F.col("speed").cast("bigint")) if "speed" in rows.columns \
            else F.first(F.lit(None).cast("bigint"))
        return (rows.withColumn("event_time", F.timestamp_seconds("time_s"))
                .withWatermark("event_time", "0 seconds").where(counted)
                .groupBy(F.window("event_time", f"{self.window_s} seconds"), *self.keys)
                .agg(F.min(F.struct(F.col(self.order).alias("o"), F.col("time_s").alias("t")))
                     .alias("first"),
                     F.count(F.lit(1)).alias("n"), speed_sum.alias("speed_sum"))
                .select(F.unix_seconds("window.start").alias("window_start"), *self.keys,
                        "first", "n", "speed_sum"))

    def emit(self, closed: DataFrame, batch_id: int) -> None:
        """Write the outputs of the windows that a batch has closed."""
        closed = closed.persist()
        try:
            for name, df in self.finish(closed).items():
                df.write.mode("overwrite").parquet(f"{self.sink_path(name)}/part={_part(batch_id)}")
        finally:
            closed.unpersist()

    # --------------------------------------------------------------- results
    def output(self, name: str) -> DataFrame:
        """Everything appended to sink ``name`` so far."""
        return self.spark.read.parquet(self.sink_path(name)).drop("part")

    def late_rows(self) -> DataFrame:
        """The side output: every late row dropped so far, with its watermark."""
        return self.spark.read.parquet(self.late_path).drop("part")

    def counted_rows(self) -> DataFrame:
        """Every row that entered a window."""
        rows = self.spark.read.parquet(self.accepted_path).drop("part")
        return (rows.where(F.col(self.order).isNotNull())
                .withColumn("window_start", window_start("time_s", self.window_s)))

    def late_rows_beside_counts(self) -> DataFrame:
        """:meth:`late_rows` with ``n_counted``, the rows of the same window and keys that counted."""
        group = ["window_start", *self.keys]
        counts = self.counted_rows().groupBy(group).agg(F.count(F.lit(1)).alias("n_counted"))
        return self.late_rows().join(counts, group, "left").fillna(0, ["n_counted"])

    # ------------------------------------------------------------------ run
    def _process(self, rows: DataFrame, handler, name: str) -> None:
        query = (rows.writeStream.foreachBatch(handler).outputMode("append")
                 .option("checkpointLocation", f"{self.root}/{name}")
                 .trigger(availableNow=True).start())
        query.awaitTermination()

    def run(self, stream: DataFrame, flush: bool = True) -> None:
        """Process everything available in ``stream``, then flush if asked."""
        schema = self.prepare(self.parse(stream) if self.parse else stream).schema
        nothing = self.spark.createDataFrame([], schema)
        nothing.write.mode("append").parquet(f"{self.accepted_path}/part=marker")
        self._note_time("marker", self.spark.createDataFrame([], "max_time bigint"), "append")
        self._process(stream, self.accept, "accept-checkpoint")
        last = self._latest_time(f"not {IS_MARKER}") if flush else None
        end = None if last is None else (last // self.window_s + 1) * self.window_s
        if end is not None and end != self._latest_time(IS_MARKER):
            marker = self.spark.createDataFrame([(end,)], "max_time bigint")
            (nothing.unionByName(marker.withColumnRenamed("max_time", "time_s"), allowMissingColumns=True)
             .write.mode("append").parquet(f"{self.accepted_path}/part=marker"))
            self._note_time("marker", marker, "append")
        with _state_on_disk(self.spark):
            self._process(self._windows(schema), self.emit, "checkpoint")
