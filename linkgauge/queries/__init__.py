"""Predefined queries and jobs over a folder of Parquet tables.

Every query takes ``(spark, data_dir)`` and returns a DataFrame. Queries write any output to a new scratch
folder on shared storage, whereas the jobs in :mod:`linkgauge.plans` write to caller-specified paths. Each module
has a matching ``_sql`` module with equivalent DuckDB SQL, and the tests check that both give the same results.
"""
