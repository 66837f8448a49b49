"""Predefined queries over a directory of Parquet tables, each called as ``query(spark, data_dir)``.

Queries never modify ``data_dir``. Those that write use a new store under the session's shared
directory and return the data read back from it. Each module has a companion ``*_sql`` module with
equivalent DuckDB SQL, and the tests compare their results.
"""
