"""Speed aggregates."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from roadwatch.functions.timewin import floor_div


def truncated_mean(speed_sum: Column, n_rows: Column) -> Column:
    """``floor(sum / rows)`` as an int, computed exactly on integers."""
    return floor_div(speed_sum, n_rows).cast("int")


def truncated_mean_agg(speed: str = "speed") -> Column:
    """Aggregate: the truncated mean speed of a group's rows."""
    return truncated_mean(F.sum(F.col(speed).cast("bigint")), F.count(F.lit(1)))


def first_delivered(value: str, order: str = "seq") -> Column:
    """Aggregate: ``value`` of the group's first-delivered row (smallest order key)."""
    return F.min_by(F.col(value), F.col(order))
