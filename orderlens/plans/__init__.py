"""Ready-to-run jobs.

Each job takes a SparkSession and the directory of source tables, and returns a DataFrame. Jobs
that write tables also take ``out_dir``; without it they write to a new scratch directory.

A ``*_sql`` module next to a job module defines the same results in plain DuckDB SQL. The jobs never
run that SQL: it is an independent reference implementation that the tests compare them against.
"""
