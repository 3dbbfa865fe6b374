"""Prebuilt queries and jobs, with one package per domain.

Each is a function that takes ``(spark, source)`` and returns a DataFrame. ``source`` is the directory
of input tables or, for a single input, the table's path. Functions that produce additional reports
also take an ``output`` directory. Functions ending in ``_job`` run an end-to-end analysis and always
write their reports, by default to a new subdirectory of the cluster's shared directory.

A ``.sql`` file next to the code provides an independent reference implementation in DuckDB SQL.
"""
