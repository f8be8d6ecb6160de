"""Batch jobs and reports over the enrollment tables.

Functions taking ``(spark, data_dir)`` read the tables in that directory and return their result. Jobs that write
output also have a variant that takes the output directory. Each ``*_sql`` module holds DuckDB reference queries
for the matching Spark module, which the tests use to verify its results.
"""
