"""Predefined queries over a directory of Parquet tables, each taking ``(spark, data_dir)``.

Queries that write output use a new workspace under the session's shared scratch directory. The
companion ``*_sql`` modules hold equivalent DuckDB SQL, which the tests use as a reference.
"""
