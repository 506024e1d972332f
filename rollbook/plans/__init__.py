"""Predefined pipelines over a district's extract, with one function per query.

Each takes `(spark, extract)` and returns a DataFrame. The extract is a directory of Parquet tables
or any other source. Pipelines that write data use a new store in scratch storage, so they are safe
to run on real data. Most have a matching `_SQL` constant with the equivalent DuckDB query, which
the tests use to verify the result.
"""
