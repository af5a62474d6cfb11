"""Predefined queries over a directory of Parquet tables.

Every query takes ``(spark, data_dir)`` and returns a DataFrame; intermediate output is written to
the shared scratch directory. Each module has a companion ``*_sql`` module with equivalent DuckDB
SQL, which the tests use as a reference.
"""
