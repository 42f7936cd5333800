"""Streaming ingest: equals the batch merge, survives restarts, counts batches."""

from __future__ import annotations

import os
import re
import shutil
import uuid

import pytest
from pyspark.sql import functions as F

from tests.oracle import rounded_rows
from melodex.plans import listens
from melodex.schemas import HISTORY_COLUMNS, HISTORY_NAMES
from melodex.sources.history_store import HistoryStore, create_history_table, merge_latest
from melodex.sources.tables import read_table


def _sorted(df):
    return rounded_rows(df)


def message_files(folder, messages, count):
    """The messages in ``count`` files, by seq, so that a stream can take them one at a time."""
    bounds = [r.seq for r in messages.select("seq").orderBy("seq").collect()]
    for k in range(count):
        part = (F.col("seq") >= bounds[len(bounds) * k // count])
        if k + 1 < count:
            part = part & (F.col("seq") < bounds[len(bounds) * (k + 1) // count])
        messages.where(part).coalesce(1).write.mode("append").parquet(os.path.join(folder, "listen_messages.parquet"))


def tables_with(spark, sf, folder, messages, count):
    """A folder of tables whose messages are those given, in several files."""
    message_files(folder, messages, count)
    for name in ("song_catalog", "listening_history"):
        os.symlink(os.path.join(sf, f"{name}.parquet"), os.path.join(folder, f"{name}.parquet"))
    return folder


CANDIDATE = "name string, date string, hour int, time string, song string, seq long, song_id long"


def candidates(spark, rows):
    """Candidates made up for the test: listener, time, song, seq, song_id."""
    frame = spark.createDataFrame([(n, (t or "").split(" ")[0], 1, t, song, seq, song_id) for n, t, song, seq, song_id in rows], CANDIDATE)
    return frame.select("*", *[F.lit(None).cast(t).alias(n) for n, t in HISTORY_COLUMNS if n not in frame.columns])


def shown(store):
    return sorted((r.name, r.time, r.song) for r in store.read().collect())


def test_clients_cannot_choose_folder_names(spark, scratch):
    times = [" 10:05", "d" * 300 + " 10:05", "a/b=c 10:05", "2026-03-05 10:05", "2026-02-30 10:05", "9999-01-01 10:05", "2026-03-05\n 10:05"]
    store = HistoryStore(spark, scratch)
    rows = candidates(spark, [("ann", t, "tune", k, 1) for k, t in enumerate(times)])
    store.write_batch(rows, 0)
    want = _sorted(merge_latest(rows.limit(0).select(*HISTORY_NAMES), rows))
    assert _sorted(store.read()) == want and len(want) == len(times)
    store.compact()
    assert _sorted(store.read()) == want
    for t in times:
        assert [r.time for r in store.read_hour("ann", t.split(" ")[0], 1).collect()] == [t]
    days = {d for _, dirs, _ in os.walk(scratch) for d in dirs if d.startswith("day=")}
    assert days <= {"day=2026-03-05", "day=__HIVE_DEFAULT_PARTITION__"}


def test_later_reads_skip_folded_batches(spark, scratch):
    store = HistoryStore(spark, scratch)
    store.write_batch(candidates(spark, [("ann", "2026-03-05 10:05", "new", 7, 1), ("bob", "2026-03-06 10:05", "a", 8, 1)]), 0)
    assert store.compact() == 0
    assert all("/snapshots/" in f for f in store.read().inputFiles())
    # an older message in a later batch still loses, a newer one wins
    store.write_batch(candidates(spark, [("ann", "2026-03-05 10:05", "old", 6, 9), ("bob", "2026-03-06 10:05", "b", 9, 1)]), 1)
    want = [("ann", "2026-03-05 10:05", "new"), ("bob", "2026-03-06 10:05", "b")]
    assert shown(store) == want
    assert store.compact() == 1 and store.compact() == 1
    assert shown(store) == want and shown(HistoryStore(spark, scratch)) == want


def test_lookups_read_one_day(spark, scratch):
    store = HistoryStore(spark, scratch)
    store.write_batch(candidates(spark, [("ann", f"2026-03-{d:02} 10:05", "tune", d, 1) for d in range(1, 20)]), 0)
    store.compact()
    store.write_batch(candidates(spark, [("ann", f"2026-03-{d:02} 10:05", "next", 50 + d, 1) for d in range(5, 9)]), 1)
    found = store.read_hour("ann", "2026-03-05", 1)
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert [r.song for r in found.collect()] == ["next"]
    for scan in (line for line in plan.splitlines() if "FileScan" in line):
        assert re.search(r"PartitionFilters: \[[^]]*day#\d+ = 2026-03-05\)", scan)
    assert plan.count("FileScan") == 2


def test_expiry_keeps_what_readers_need(spark, scratch):
    store = HistoryStore(spark, scratch)

    def kept():
        return list(store.snapshots.batches()), list(store.log.batches())

    for k in range(4):
        store.write_batch(candidates(spark, [("ann", f"2026-03-0{k + 1} 10:05", str(k), k, 1)]), k)
        if k in (0, 2):
            store.compact()
    before = shown(store)
    assert store.expire(3600) == [] and kept() == ([0, 2], [0, 1, 2, 3])
    other = HistoryStore(spark, scratch)  # a later run lists what it did not write, and leaves it alone
    assert len(other.expire(0)) == 4 and kept() == ([0, 2], [0, 1, 2, 3])
    assert store.expire(0) == [] and kept() == ([2], [3])
    assert store.expire(0) == [] and kept() == ([2], [3])
    assert shown(store) == before and len(before) == 4
    assert HistoryStore(spark, os.path.join(scratch, "none")).expire(0) == []


def test_history_table_create_is_idempotent(spark, sf0001, scratch):
    loc = os.path.join(scratch, "tbl")
    first = create_history_table(spark, "music_t1.listening_history", loc)
    assert first.count() == 0
    rows = read_table(spark, sf0001, "listening_history")
    table_order = spark.table("music_t1.listening_history").columns
    rows.select(*table_order).write.mode("append").insertInto("music_t1.listening_history")
    again = create_history_table(spark, "music_t1.listening_history", loc)
    assert again.count() == rows.count()
    assert again.columns == first.columns


def test_logged_batches_are_sorted_by_key(spark, scratch):
    store = HistoryStore(spark, scratch)
    store.write_batch(candidates(spark, [(f"n{k * 7 % 10}", f"2026-03-05 10:0{k % 3}", "tune", k, 1) for k in range(40)]), 0)
    for file in store.log.read().inputFiles():
        keys = [(r.name, r.time) for r in spark.read.parquet(file).collect()]
        assert len(keys) > 1 and keys == sorted(keys)


def test_folding_moves_rows_once_and_reading_a_snapshot_never(spark, scratch, monkeypatch):
    store = HistoryStore(spark, scratch)
    for k in range(3):
        store.write_batch(candidates(spark, [("ann", f"2026-03-0{d} 10:05", f"{k}", 10 * k + d, 1) for d in range(k + 1, 6)]), k)
    write, plans = store.snapshots.write_arranged, []

    def note_plan(rows, upto):
        plans.append(rows._jdf.queryExecution().executedPlan().toString())
        write(rows, upto)

    monkeypatch.setattr(store.snapshots, "write_arranged", note_plan)
    store.compact()
    assert [p.count("Exchange") for p in plans] == [1]
    assert shown(store) == [("ann", f"2026-03-0{d} 10:05", str(min(d - 1, 2))) for d in range(1, 6)]
    assert "Exchange" not in store.read()._jdf.queryExecution().executedPlan().toString()
