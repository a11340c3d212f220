"""Prebuilt jobs. Each takes ``(spark, data_dir)``, reads the input tables in ``data_dir`` and returns a DataFrame.

Jobs that write output use a new directory under ``spark.checkpoint.dir``. A module ``x`` has a companion
``x_sql`` with equivalent DuckDB SQL queries, which the tests use as the reference implementation.
"""
