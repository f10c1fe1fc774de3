"""Batch jobs.

Each job takes a Spark session and the directory of input tables, and returns its result as a DataFrame.
Jobs that publish tables also take ``output_dir``. A ``*_sql`` module next to a job module computes the same
results in DuckDB SQL, as an independent reference implementation for the tests.
"""
