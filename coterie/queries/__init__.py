"""Predefined queries over a directory of Parquet tables.

Every public function takes ``(spark, data_dir)`` and returns a DataFrame. Queries that write output use
a new directory under ``spark.checkpoint.dir``. Queries expressible in plain SQL are followed by a ``*_SQL``
constant in DuckDB's dialect, and the tests assert that both return the same rows.
"""
