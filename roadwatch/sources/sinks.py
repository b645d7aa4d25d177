"""Output writers.

CSV outputs are headerless, unquoted lines of plain decimal fields, written
to a folder of part files that replaces earlier output (Spark's commit
protocol publishes the files only when the job succeeds).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadwatch.session import cut_lineage, work_path


def csv_line(columns: Sequence[str]) -> Column:
    """The CSV text of one row: the columns in decimal, joined by commas."""
    return F.concat_ws(",", *[F.col(c).cast("string") for c in columns])


def csv_lines(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """One ``csv_line`` string per row."""
    return df.select(csv_line(columns).alias("csv_line"))


def write_csv(df: DataFrame, columns: Sequence[str], path: str | None) -> None:
    """Write ``columns`` as headerless CSV lines to ``path``, replacing it.

    Values are written as plain text lines so that no quoting or escaping
    rule can alter them.  Nothing happens when ``path`` is None, so outputs
    can be switched off.
    """
    if path is None:
        return
    csv_lines(df, columns).write.mode("overwrite").text(path)


def delivered(df: DataFrame, columns: Sequence[str], path: str | None, name: str) -> DataFrame:
    """Write ``df`` as the CSV output of job ``name`` and return its rows.

    Without a ``path`` the output goes to a new folder below the shared one.
    The rows are kept in a checkpoint, so they are worked out once.
    """
    df = cut_lineage(df)
    write_csv(df, columns, path or work_path(df.sparkSession, name))
    return df


def write_table(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> None:
    """Write ``df`` as a Parquet table at ``path``, replacing earlier content."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
