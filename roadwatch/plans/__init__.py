"""End-to-end queries over the report tables.

Each query is a function of DataFrames, plus a ``*_job(spark, folder)`` that
reads the tables it needs from a folder of Parquet tables.  Where a query's
result can be stated in SQL, a DuckDB reference query sits beside it as a
module constant named for what it computes; the tests compare the two.
"""
