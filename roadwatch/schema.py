"""Column names and types of the report tables."""

from __future__ import annotations

from pyspark.sql import types as T

# Position report fields in the order of the raw comma-separated line.
REPORT_FIELDS = ("time_s", "vid", "speed", "xway", "lane", "dir", "seg")
REPORT_FIELD_TYPES = {
    "time_s": T.LongType(),
    "vid": T.IntegerType(),
    "speed": T.IntegerType(),
    "xway": T.IntegerType(),
    "lane": T.IntegerType(),
    "dir": T.IntegerType(),
    "seg": T.IntegerType(),
}

POSITION_REPORTS = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("time_s", T.LongType()),
    T.StructField("vid", T.IntegerType()),
    T.StructField("speed", T.IntegerType()),
    T.StructField("xway", T.IntegerType()),
    T.StructField("lane", T.IntegerType()),
    T.StructField("dir", T.IntegerType()),
    T.StructField("seg", T.IntegerType()),
    T.StructField("pos", T.IntegerType()),
])

REPORT_LINES = T.StructType([
    T.StructField("line_id", T.LongType()),
    T.StructField("src_file", T.StringType()),
    T.StructField("line", T.StringType()),
])

RUN_SETTINGS = T.StructType([
    T.StructField("setting_id", T.LongType()),
    T.StructField("job", T.StringType()),
    T.StructField("speed_limit", T.IntegerType()),
    T.StructField("window_s", T.IntegerType()),
    T.StructField("start_seg", T.IntegerType()),
    T.StructField("end_seg", T.IntegerType()),
    T.StructField("segment", T.IntegerType()),
    T.StructField("lane", T.IntegerType()),
])

EXIT_LANE = 4
EASTBOUND = 0
