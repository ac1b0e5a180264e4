"""Runnable queries and jobs.

Each takes a Spark session and the input table directory and returns a DataFrame. Jobs also accept
an ``output_dir`` for published tables, which defaults to a new directory in the shared scratch
space. Each module has a companion ``*_sql.py`` with a reference implementation in DuckDB SQL,
which the tests use to validate the Spark results.
"""
