"""melodex: Spark jobs for word statistics, music-chart reports and listening history.

The package is organised by layer:

* ``melodex.functions`` - Column expressions (tokenizing, cleaning, JSON decoding).
* ``melodex.sources`` - readers and writers: tables, CSV and text files, the
  listening-history store, message topics.
* ``melodex.operators`` - reusable DataFrame operators (top-k per group,
  latest row per key, sessions, sketches, nearest neighbours).
* ``melodex.plans`` - the batch jobs, one function per job.
* ``melodex.streaming`` - the Structured Streaming jobs.

Every job is a DataFrame transform; none collects data to the driver.
"""

__version__ = "0.1.0"
