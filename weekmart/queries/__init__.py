"""Entry points that run each job and report against a dataset directory.

Each function takes ``(spark, data_dir)`` and returns a DataFrame. Jobs that write run against an
isolated copy of their tables, so the dataset is never modified. The ``*_SQL`` constant next to a
function is an independent reference query in DuckDB's dialect; the tests compare the two results.
"""
