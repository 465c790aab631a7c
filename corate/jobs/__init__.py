"""Predefined jobs that read a directory of input tables. Each takes ``(spark, data_dir)``.

Jobs that write results accept an ``output`` directory, which must not already exist. If it is
omitted, they write to scratch space that lasts for the lifetime of the Spark application.

Each topic has a companion ``<topic>_sql`` module that expresses the same results in DuckDB SQL.
These queries are a reference specification for readers and tests; no job runs them.
"""
