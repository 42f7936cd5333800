"""Streaming reports end equal to their batch forms, also across restarts."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from tests.oracle import rounded_rows

from melodex.plans import charts
from melodex.sources.tables import read_table
from melodex.streaming import reports


def _sorted(df):
    return rounded_rows(df)


def test_chart_stream_equals_batch(spark, sf001):
    got = reports.run_chart_monthly_stats_stream(spark, sf001)
    want = charts.run_chart_monthly_stats(spark, sf001)
    assert _sorted(got.select(*want.columns)) == _sorted(want)


def test_window_plays_equal_whole_table_count(spark, sf001):
    got = reports.run_song_plays_by_window_stream(spark, sf001)
    msgs = read_table(spark, sf001, "listen_messages")
    want = reports.combine_window_plays(reports.window_plays_partial(msgs))
    assert _sorted(got) == _sorted(want)
    first = got.orderBy("window_start").first()
    assert first.window_start.minute % 10 == 0 and first.window_start.second == 0


def test_distinct_messages_stream(spark, sf001):
    got = reports.run_distinct_messages_stream(spark, sf001)
    msgs = read_table(spark, sf001, "listen_messages")
    assert got.agg(F.sum("copies")).first()[0] == msgs.where(F.col("value").isNotNull()).count()
    assert got.count() == msgs.where(F.col("value").isNotNull()).select("value").distinct().count()
    lowest = msgs.groupBy("value").agg(F.min("seq").alias("seq"))
    assert got.join(lowest, ["value", "seq"], "left_anti").count() == 0


def test_partial_sums_are_read_by_a_later_run(spark, sf0001, scratch):
    messages = read_table(spark, sf0001, "listen_messages").select("seq", "arrived_at", "value")
    none = reports.first_arrivals_partial(messages.limit(0))
    root = os.path.join(scratch, "firsts")

    def sink():
        return reports.PartialSums(spark, root, reports.merge_first_arrivals, reports.finish_first_arrivals)

    assert sink().read(none).count() == 0
    sink().writer(reports.first_arrivals_partial)(messages, 0)
    assert _sorted(sink().read(none)) == _sorted(reports.distinct_messages(messages))
