"""Entry points for running each job and report against a data directory.

Each public function takes `(spark, data_dir)` and returns a DataFrame; `data_dir` holds the tables
listed in `schemas.TABLES`. Jobs write their output to the shared scratch directory, then read it
back and return it. Streaming jobs get their input from a `Replay`. The `*_sql` modules contain
equivalent DuckDB SQL queries, which the tests use as reference implementations.
"""
