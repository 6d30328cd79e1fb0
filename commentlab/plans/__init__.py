"""Predefined queries over a directory of the site's tables.

Every public function takes ``(spark, data_dir)`` and returns a DataFrame. Any output is written to
a new directory under ``spark.checkpoint.dir`` unless a path is provided.
Each ``NAME_sql`` module holds the DuckDB reference queries that the tests compare ``NAME`` against.
"""
