"""Batch jobs. Each job is a transform of DataFrames plus a ``run_*`` function
that reads its input tables from a folder and returns the result."""
