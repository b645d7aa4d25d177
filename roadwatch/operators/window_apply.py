"""Run a user function over all reports of one key and tumbling window.

The general form of a window function: rows are grouped by window and key
on the JVM, then each group is handed to ``fn(key, pdf)`` as one pandas
DataFrame through Arrow (``applyInPandas``), and what it returns is emitted.
Use it for logic the built-in aggregates cannot express; a group holds one
key's reports of one window, so choose keys whose windows fit in memory.
"""

from __future__ import annotations

import sys
from collections.abc import Callable, Sequence

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame

from roadwatch.operators.windowed import with_window

# Functions of this module run in Python workers; ship them by value so the
# workers need not have this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def window_apply(df: DataFrame, keys: Sequence[str], window_s: int,
                 fn: Callable[[tuple, pd.DataFrame], pd.DataFrame], schema: str) -> DataFrame:
    """``fn((window_start, *keys), rows)`` for each window and key."""
    return (with_window(df, window_s)
            .groupBy("window_start", *keys)
            .applyInPandas(fn, schema))


EXIT_LANE_COUNT_SCHEMA = ("window_start bigint, first_time bigint, xway int, lane int, "
                          "n_reports bigint")


def count_window_reports(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
    """Window function: the group's report count and first-delivered time."""
    window, xway = key
    first = rows.loc[rows["seq"].idxmin()]
    return pd.DataFrame({"window_start": [window], "first_time": [first["time_s"]],
                         "xway": [xway], "lane": [first["lane"]], "n_reports": [len(rows)]})
