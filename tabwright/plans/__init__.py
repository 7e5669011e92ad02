"""Batch jobs on the passenger tables.

A job is a function of ``(spark, data_dir)`` that returns its result as a DataFrame. ``data_dir`` holds one
``<table>.parquet`` per table. Jobs that also write tables, models or reports take an ``output_dir``, which defaults
to a new directory under ``spark.checkpoint.dir``.

``sql`` contains DuckDB reference queries for the exact jobs, which the tests use to verify their results.
"""
