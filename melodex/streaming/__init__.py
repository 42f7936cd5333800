"""Structured Streaming jobs.

Every job takes a streaming DataFrame and a checkpoint folder, so a stopped
or failed query restarts where it left off. Writers run in ``foreachBatch``
and write each micro-batch to its own folder, replacing an earlier attempt
of the same batch, which makes the output exactly-once.
"""
