"""Predefined queries over a folder of Parquet tables.

Each query takes a SparkSession and the folder, and returns a flat DataFrame with property sets as
comma-separated strings. Any output is written to a new folder under ``spark.checkpoint.dir``. Where a result
can be expressed in SQL, the equivalent DuckDB query follows the function, and the tests compare the two.
"""
