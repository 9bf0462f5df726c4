"""Batch jobs, organized into one package per subject area.

A job is a function that takes ``(spark, source)`` and returns a DataFrame. ``source`` is a catalog
directory or a mapping from table names to DataFrames. Jobs that write also take a ``target`` directory.
Each package's ``sql`` module holds DuckDB reference queries that give the expected results for the tests.
"""
