"""Publishing and reading listen messages offline; chart CSV files as a stream."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from melodex.plans import listens
from melodex.sources.messages import publish
from melodex.sources.tables import read_table
from tests.oracle import rounded_rows


def test_publish_gzip_files_round_trip(spark, sf001, scratch):
    history = read_table(spark, sf001, "listening_history")
    folder = os.path.join(scratch, "topic")
    publish(listens.history_events(history.select("id", "name", "song", "time")), folder=folder)
    assert any(f.endswith(".gz") for f in os.listdir(folder))
    lines = spark.read.text(folder)
    msgs = lines.select(F.lit(0).cast("bigint").alias("seq"), F.current_timestamp().alias("arrived_at"),
                        F.col("value").cast("binary").alias("value"))
    back = listens.decode(msgs).select("id", "name", "song", "time")
    assert rounded_rows(back) == rounded_rows(history.select("id", "name", "song", "time"))
