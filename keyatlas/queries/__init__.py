"""Predefined jobs that run on a directory of input tables.

Each job takes ``(spark, folder)`` and returns a DataFrame. Jobs that persist their results also take
``output``, the directory for their tables, which defaults to a new directory under ``spark.checkpoint.dir``.

Each module has a companion ``<module>_sql`` with reference queries in plain DuckDB SQL. The tests
validate the job results against these queries.
"""
