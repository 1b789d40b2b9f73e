"""Predefined queries, each a function of ``(spark, data_dir)`` that returns a DataFrame.

``data_dir`` holds the Parquet tables under their standard names and is treated as read-only. Any
writes go to a new directory under ``spark.checkpoint.dir``. Queries expressible in plain SQL have
a DuckDB reference implementation in a module ending in ``_sql``, and the tests compare the two.
"""
