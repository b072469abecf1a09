"""Predefined queries over a directory of Parquet tables, each a function of ``(spark, data_dir)``.

Queries that write more than they return accept a new directory as ``output``. By default, files
are written under ``spark.checkpoint.dir``. Where a result can be expressed in SQL, the query is
followed by an equivalent DuckDB statement over the same tables, and the tests compare the two.
"""
