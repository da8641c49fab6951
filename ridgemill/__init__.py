"""Fingerprint ingestion, extraction, matching and evaluation as PySpark jobs.

plans, streaming: jobs that read stored tables and write their results.
operators: DataFrame transformations used by the jobs.
functions: column expressions.
sources: schemas, readers and output tables.
kernels: vectorised helpers that run inside tasks.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value, so executors need numpy and pyarrow but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
