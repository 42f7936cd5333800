"""Recovering missed listens: equal to SQL, and a second recovery finds nothing."""

from __future__ import annotations

import datetime as dt
import json

from melodex.plans import backfill
from melodex.schemas import SONG_ATTRIBUTES
from melodex.sources.tables import read_table
from tests.oracle import assert_same_rows, duck

RECORDS = "partition int, offset long, timestamp timestamp, value binary"
COMMITS = "partition int, from_offset long, until_offset long"


def test_equals_sql(spark, sf0001):
    assert_same_rows(backfill.run_backfill_missed_listens(spark, sf0001), duck(sf0001), backfill.BACKFILL_MISSED_LISTENS_SQL)


def test_ranges_merge_where_they_meet(spark):
    commits = spark.createDataFrame([(0, 0, 5), (0, 5, 9), (0, 3, 4), (0, 12, 14), (0, 12, 14), (0, 20, 20), (0, 30, None), (1, 1, 2)], COMMITS)
    assert sorted(map(tuple, backfill.read_ranges(commits).collect())) == [(0, 0, 9), (0, 12, 14), (1, 1, 2)]


def test_the_latest_record_wins_across_partitions(spark):
    """Records made up for the test: the same minute of one listener in several partitions."""
    def record(partition, offset, second, song, time="2026-03-01 10:05"):
        value = json.dumps({"id": 1, "name": "ann", "song": song, "time": time}).encode()
        return partition, offset, dt.datetime(2026, 3, 1, 10, 5, second, tzinfo=dt.timezone.utc), value

    records = spark.createDataFrame([
        record(7, 900, 1, "old"), record(0, 3, 2, "new"),  # a new record of a low partition beats an old one of a high one
        record(0, 4, 5, "read", "2026-03-01 11:05"), record(1, 4, 4, "missed", "2026-03-01 11:05"),
        record(2, 4, 4, "higher", "2026-03-01 09:05"), record(1, 9, 4, "lower", "2026-03-01 09:05"), (3, 1, None, None)], RECORDS)
    catalog = spark.createDataFrame([(k, s) for k, s in enumerate(["old", "new", "read", "missed", "higher", "lower"])], "song_id long, name string")
    catalog = catalog.selectExpr("*", *[f"cast(null as string) as {c}" for c, _ in SONG_ATTRIBUTES])
    commits = spark.createDataFrame([(0, 4, 5)], COMMITS)
    found = backfill.missed_listens(records, commits, catalog).select("song", "partition", "offset").collect()
    assert sorted(map(tuple, found)) == [("higher", 2, 4), ("new", 0, 3)]
    noted = commits.union(backfill.recovered_ranges(records, commits))
    assert backfill.missed_listens(records, noted, catalog).count() == 0
    assert backfill.recovered_ranges(records, noted).count() == 0


def test_shared_titles_merge_one_row_for_a_record(spark, sf001, monkeypatch):
    newest, rows = backfill.newest_per_key, []
    monkeypatch.setattr(backfill, "newest_per_key", lambda versions: rows.append(versions.count()) or newest(versions))
    backfill.run_backfill_missed_listens(spark, sf001)
    assert 0 < sum(rows) <= read_table(spark, sf001, "listen_topic").count()
