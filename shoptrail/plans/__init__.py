"""Batch jobs and queries.

Each takes a Spark session and an input directory and returns a DataFrame. Jobs that write tables
also take ``output_dir``, which defaults to a new folder in the cluster's shared checkpoint
directory. Every module lists its jobs in ``__all__``. The matching ``*_sql`` module provides an
independent reference implementation in DuckDB SQL that the tests compare results against.
"""
