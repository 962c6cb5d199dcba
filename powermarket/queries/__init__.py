"""Predefined queries. Each takes ``(spark, data_dir)`` and returns a DataFrame.

``data_dir`` holds the input tables (see :mod:`powermarket.sources.inputs`). A query that writes
tables uses its own scratch lake, which exists for the lifetime of the Spark application.

Each ``*_sql`` module holds reference implementations of the matching module's queries in plain DuckDB SQL
with exact arithmetic. The library never runs that SQL; the tests use it to verify the query results.
"""
