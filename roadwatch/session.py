"""Spark session helpers and shared scratch locations.

Intermediate tables, stream checkpoints and job outputs without an explicit
path go below the checkpoint directory the cluster names in
``spark.checkpoint.dir`` (a shared file system on a real cluster), never a
machine-local temporary folder.
"""

from __future__ import annotations

import re
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def build_session(master: str | None = None, app_name: str = "roadwatch",
                  shuffle_partitions: int | None = None,
                  checkpoint_dir: str | None = None) -> SparkSession:
    """Create or reuse a session with the settings these jobs rely on.

    Adaptive execution coalesces small shuffle partitions and splits skewed
    ones at run time; the session time zone is pinned to UTC so that
    event-time arithmetic never depends on the machine.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    builder = (builder
               .config("spark.sql.adaptive.enabled", "true")
               .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
               .config("spark.sql.adaptive.skewJoin.enabled", "true")
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.ui.enabled", "false"))
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    if checkpoint_dir:
        builder = builder.config("spark.checkpoint.dir", checkpoint_dir)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint directory configured for this session.

    Jobs that cut lineage or keep stream state need a location every executor
    can reach, so this raises when a cluster names none.  A session
    that runs in one process gets a temporary folder instead.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root and re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master):
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="roadwatch-"))
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "no checkpoint directory: set spark.checkpoint.dir to a shared folder")
    return root.rstrip("/")


def work_path(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder name below the shared checkpoint directory."""
    return f"{checkpoint_root(spark)}/roadwatch-{name}-{uuid.uuid4().hex[:12]}"


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` reliably in the checkpoint directory.

    Used where one intermediate result feeds several outputs, so the input is
    read once and a lost executor re-reads the checkpoint, not the source.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)
