"""Event-time window arithmetic on integer seconds."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def as_col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def int_div(a: Column, b: Column) -> Column:
    """Integral division truncating toward zero (SQL ``a div b``)."""
    return F.call_function("div", a.cast("bigint"), b.cast("bigint"))


def floor_div(a: Column, b: Column) -> Column:
    """Exact floor of ``a / b`` for integers, with ``b > 0``."""
    a = a.cast("bigint")
    b = b.cast("bigint")
    return int_div(a - F.pmod(a, b), b)


def window_start(time_col: Column | str, window_s) -> Column:
    """Start of the tumbling window of ``window_s`` seconds holding a time.

    ``time_s div w * w``: windows are aligned to time 0.  ``window_s`` may be
    a number or a column (parameter sweeps carry it per row).
    """
    w = window_s if isinstance(window_s, Column) else F.lit(int(window_s))
    return (int_div(as_col(time_col), w) * w).cast("bigint")


def hour_start(time_col: Column | str) -> Column:
    return window_start(time_col, 3600)
