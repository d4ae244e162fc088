"""Predefined queries with default settings, each taking a Spark session and a data directory.

Queries that write files use a new directory under ``spark.checkpoint.dir`` unless an output path is
given. The ``sql`` package contains equivalent SQL that the tests use as a reference.
"""
