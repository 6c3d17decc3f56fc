"""Batch jobs. Each takes ``(spark, data_dir)`` and returns its result as a DataFrame.

Jobs that write output also take ``output_dir``; without it they write to a temporary directory under
``spark.checkpoint.dir``. A ``*_sql`` module next to a job module holds the DuckDB reference queries used by the tests.
"""
