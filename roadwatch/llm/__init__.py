"""Preparing text, page and vector tables as training data for language models.

Each module holds one operation with a general DataFrame interface and, where
it is run over a folder of Parquet tables, a ``*_job(spark, folder)``.
Functions that run in Python workers are shipped by value, so workers need
not have this package installed.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
