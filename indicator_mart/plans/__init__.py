"""End-to-end jobs over a folder of Parquet tables, each a function of ``(spark, data_dir)``.

The input folder is treated as read-only. Jobs that modify the mart work on a copy, and all output
is written to a new folder under ``spark.checkpoint.dir``.

Each module has a companion ``*_sql`` module with reference queries in plain DuckDB SQL. The tests
compare the results of the two.
"""
