"""Readers for the Parquet report tables.

Each reader selects the known columns with their declared types; Spark prunes
unread columns and pushes filters into the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadwatch import schema


def table_path(folder: str, name: str) -> str:
    """Location of table ``name`` inside a folder of Parquet tables."""
    return f"{folder.rstrip('/')}/{name}.parquet"


def _typed(df: DataFrame, struct) -> DataFrame:
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in struct.fields])


def read_position_reports(spark: SparkSession, folder: str) -> DataFrame:
    """Typed position reports as delivered (``seq`` is the delivery order)."""
    return _typed(spark.read.parquet(table_path(folder, "position_reports")),
                  schema.POSITION_REPORTS)


def read_report_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Raw report text lines with their id and source file."""
    return _typed(spark.read.parquet(table_path(folder, "report_lines")),
                  schema.REPORT_LINES)


def read_run_settings(spark: SparkSession, folder: str) -> DataFrame:
    """Parameter sets for the report jobs (a small table)."""
    return _typed(spark.read.parquet(table_path(folder, "run_settings")),
                  schema.RUN_SETTINGS)
