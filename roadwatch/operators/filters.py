"""Row filters of the report jobs (pushed down into the Parquet scan)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadwatch.schema import EASTBOUND, EXIT_LANE


def lane_is(lane: int = EXIT_LANE) -> Column:
    return F.col("lane") == F.lit(lane)


def eastbound_between(start_seg: int, end_seg: int) -> Column:
    """Eastbound with ``start_seg <= seg <= end_seg`` (never if start > end)."""
    return (F.col("dir") == F.lit(EASTBOUND)) & F.col("seg").between(F.lit(start_seg), F.lit(end_seg))


def segment_is(segment: int) -> Column:
    """In one segment, in either direction."""
    return F.col("seg") == F.lit(segment)


def in_lane(df: DataFrame, lane: int = EXIT_LANE) -> DataFrame:
    return df.where(lane_is(lane))


def eastbound_in_range(df: DataFrame, start_seg: int, end_seg: int) -> DataFrame:
    return df.where(eastbound_between(start_seg, end_seg))


def in_segment(df: DataFrame, segment: int) -> DataFrame:
    return df.where(segment_is(segment))
