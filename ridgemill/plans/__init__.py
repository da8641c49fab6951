"""Batch jobs.

Each job takes a SparkSession and the directory of its input tables, and returns a DataFrame. Jobs
that write tables also take ``out_dir``, which defaults to a new directory under
``spark.checkpoint.dir``. The ``*_sql`` modules contain equivalent DuckDB queries that the tests use
as reference implementations.
"""
