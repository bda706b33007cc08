"""Batch jobs. Each takes a SparkSession and the raw data directory, and returns a DataFrame.

Jobs that also write files accept ``out_dir``, which defaults to a new directory under ``spark.checkpoint.dir``.
A ``.sql`` file next to a job contains the equivalent DuckDB query, and the tests check that their results match.
"""
