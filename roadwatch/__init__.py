"""roadwatch: highway position-report analytics on Apache Spark.

Vehicles on numbered highways send position reports (time, vehicle id,
speed, highway, lane, direction, segment).  This package answers event-time
questions over those reports with Spark DataFrames: exit-lane traffic per
highway and hour, vehicles averaging above a speed limit along a stretch of
road, hourly mean speed per vehicle and the fastest vehicle per highway,
plus ingest of raw report text, audits of delivery order and duplicates,
approximate summaries, trips, congestion regions and simple learned models.

Every query is a ``DataFrame -> DataFrame`` transformation, so Catalyst
plans it (filter and column pushdown into the Parquet scan, partial
aggregation before each shuffle) and the same code runs at any scale.
Jobs that read a folder of tables take ``(spark, folder)``.
"""

__all__ = ["session", "schema"]
