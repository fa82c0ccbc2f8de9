"""Batch jobs.

Each job takes a SparkSession and the landing directory of raw tables, and returns a DataFrame. Jobs that write tables
also take a `warehouse`, which defaults to a new directory under `spark.checkpoint.dir`.

Each module has a matching `*_sql` module with a reference implementation in DuckDB SQL. The tests compare the two.
"""
