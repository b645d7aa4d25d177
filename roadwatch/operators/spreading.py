"""Deals rows to as many tasks as their number asks for."""

from __future__ import annotations

from pyspark.sql import DataFrame

ROWS_PER_TASK = 500_000


def spread(df: DataFrame, *keys: str, rows_per_task: int = ROWS_PER_TASK) -> DataFrame:
    """``df`` dealt by a hash of ``keys`` to tasks of about ``rows_per_task`` rows.

    Grouping by ``keys``, or by these and more columns, needs no other shuffle then.  A
    task's memory stays the same however many rows there are, which a fixed number of
    shuffle partitions does not give.  Counts ``df`` first.
    """
    return df.repartition(1 + df.count() // rows_per_task, *keys)
