"""Listen messages: decoding rules, enrichment, upsert semantics and reports."""

from __future__ import annotations

import datetime as dt
import json
import os
import time

import pytest
from pyspark.sql import functions as F

from melodex.functions import events
from melodex.plans import audience, listens
from melodex.schemas import HISTORY_SCHEMA
from melodex.sources.tables import read_table
from tests.oracle import assert_same_rows, duck

T0 = dt.datetime(2024, 3, 3, 10, 0, tzinfo=dt.timezone.utc)

# Made-up messages: a redelivery, an unknown title, a missing time and broken JSON.
EDGE_MESSAGES = [
    '{"id": 1, "name": "u1", "song": "Beta", "time": "2024-03-03 10:01"}',
    '{"id": 2, "name": "u1", "song": "Alpha", "time": "2024-03-03 10:01"}',
    '{"id": 3, "name": "u1", "song": "Beta", "time": "2024-03-03 10:02"}',
    '{"id": 4, "name": "u1", "song": "alpha", "time": "2024-03-03 10:02"}',
    '{"id": 5, "name": "u1", "song": "Alpha", "time": "2024-03-03 22:01"}',
    '{"id": 6, "name": "u1", "song": "Alpha"}',
    '{oops',
]


@pytest.fixture(scope="module")
def edge(spark):
    msgs = spark.createDataFrame(
        [(i + 1, T0 + dt.timedelta(minutes=i), m.encode()) for i, m in enumerate(EDGE_MESSAGES)],
        "seq bigint, arrived_at timestamp, value binary")
    catalog = spark.createDataFrame(
        [(1, "Alpha", 0.5, 100.0, 0.25), (2, "Beta", 0.25, 90.0, 0.5), (3, "Beta", 0.75, 140.0, 0.75)],
        "song_id bigint, name string, danceability double, tempo double, acousticness double")
    for c, t in [("artists", "string"), ("duration_ms", "int"), ("album_name", "string"),
                 ("album_release_date", "string"), ("energy", "double"), ("key", "int"),
                 ("loudness", "double"), ("mode", "int"), ("speechiness", "double"),
                 ("instrumentalness", "double"), ("liveness", "double"), ("valence", "double")]:
        catalog = catalog.withColumn(c, F.lit(None).cast(t))
    stored = spark.createDataFrame([], HISTORY_SCHEMA)
    return msgs, catalog, stored


def test_decode_field_types(spark):
    # Made-up payloads with wrong JSON types, out-of-range ids and escapes.
    vals = ['{"id": "123", "name": 5, "song": null, "time": "2026-03-05T10:01"}',
            '{"id": 99999999999, "name": "K\\u00e9", "time": "2026-03-05 7:01"}',
            '[1, 2]', None, '{"id": 7, "time": "2026-03-05 22:05", "client": "x"}']
    df = spark.createDataFrame([(i, T0, None if v is None else v.encode()) for i, v in enumerate(vals)],
                               "seq bigint, arrived_at timestamp, value binary")
    got = {r.seq: r for r in listens.decode(df).collect()}
    assert (got[0].id, got[0].name, got[0].song, got[0].time, got[0].date, got[0].hour) == \
        (None, None, None, "2026-03-05T10:01", None, None)
    assert (got[1].id, got[1].name, got[1].date, got[1].hour) == (None, "Ké", "2026-03-05", None)
    assert got[2].id is None and got[3].name is None
    assert (got[4].id, got[4].date, got[4].hour) == (7, "2026-03-05", 22)


def test_edge_merge(edge):
    msgs, catalog, stored = edge
    cands = listens.candidates(listens.decode(msgs), catalog)
    merged = {r.time: (r.id, r.song, r.danceability) for r in listens.merge_history(stored, cands).collect()}
    assert merged == {"2024-03-03 10:01": (2, "Alpha", 0.5), "2024-03-03 10:02": (3, "Beta", 0.75),
                      "2024-03-03 22:01": (5, "Alpha", 0.5)}


@pytest.mark.parametrize("run", [
    audience.run_artist_royalty_shares,
    listens.run_listener_song_transitions,
    audience.run_daily_listen_chart,
    audience.run_listener_cohorts,
])
def test_shared_titles_merge_one_row_for_a_message(spark, sf001, monkeypatch, run):
    merge, rows = listens.merge_history, []
    monkeypatch.setattr(listens, "merge_history", lambda stored, cands: rows.append(cands.count()) or merge(stored, cands))
    run(spark, sf001)
    assert 0 < sum(rows) <= read_table(spark, sf001, "listen_messages").count()


def test_shared_titles_get_more_tasks(edge):
    messages, catalog, _ = edge  # 7 messages; a song's title has 5/3 songs on average
    assert listens.spread_matches(messages.coalesce(1), catalog, 0.1).rdd.getNumPartitions() == 117


def test_edge_merge_replay_changes_nothing(edge):
    msgs, catalog, stored = edge
    once = listens.merge_history(stored, listens.candidates(listens.decode(msgs), catalog))
    twice = listens.merge_history(once, listens.candidates(listens.decode(msgs.unionByName(msgs)), catalog))
    assert sorted(map(tuple, once.collect())) == sorted(map(tuple, twice.collect()))


def test_edge_quarantine(edge):
    msgs, catalog, _ = edge
    got = {r.seq: r.reason for r in listens.quarantine(msgs, catalog).collect()}
    assert got == {4: "unknown_song", 6: "no_time", 7: "unreadable"}


def test_candidates_beat_stored(spark, edge):
    msgs, catalog, stored = edge
    row = {n: None for n in HISTORY_SCHEMA.names}
    row.update(name="u1", date="2024-03-03", hour=10, time="2024-03-03 10:01", id=99, song="Old")
    old = spark.createDataFrame([tuple(row[n] for n in HISTORY_SCHEMA.names)], HISTORY_SCHEMA)
    extra = dict(row, time="2024-03-03 09:59", id=98)
    old = old.union(spark.createDataFrame([tuple(extra[n] for n in HISTORY_SCHEMA.names)], HISTORY_SCHEMA))
    cands = listens.candidates(listens.decode(msgs), catalog)
    merged = {r.time: r.id for r in listens.merge_history(old, cands).collect()}
    assert merged["2024-03-03 10:01"] == 2 and merged["2024-03-03 09:59"] == 98
    lost = listens.overwritten(old, cands).collect()
    assert [(r.name, r.date, r.overwritten, r.keys) for r in lost] == [("u1", "2024-03-03", 4, 2)]


def test_format_arrival_time_clocks(spark):
    df = spark.createDataFrame([(1, dt.datetime(2024, 1, 1, 22, 5, 59, tzinfo=dt.timezone.utc)),
                                (2, dt.datetime(2024, 1, 1, 0, 5, tzinfo=dt.timezone.utc))],
                               "seq bigint, arrived_at timestamp")
    assert [r.minute_text for r in listens.arrival_minutes(df).orderBy("seq").collect()] == \
        ["2024-01-01 22:05", "2024-01-01 00:05"]
    assert [r.minute_text for r in listens.arrival_minutes(df, 12).orderBy("seq").collect()] == \
        ["2024-01-01 10:05", "2024-01-01 12:05"]


def test_sessions_split_at_gaps(spark):
    base = dt.datetime(2024, 1, 1, 0, 0, tzinfo=dt.timezone.utc)
    mins = [0, 10, 40, 71, 72, 200, 230]  # gaps 10, 30, 31, 1, 128, 30
    rows = [(i, base + dt.timedelta(minutes=m), json.dumps({"name": "u", "song": f"s{i % 2}"}).encode())
            for i, m in enumerate(mins)]
    df = spark.createDataFrame(rows, "seq bigint, arrived_at timestamp, value binary")
    got = sorted((r.session_start, r.session_end, r.plays, r.songs)
                 for r in listens.sessions(listens.decode(df)).collect())
    def at(m):
        return base.replace(tzinfo=None) + dt.timedelta(minutes=m)
    assert [(g[0].replace(tzinfo=None), g[1].replace(tzinfo=None), g[2], g[3]) for g in got] == [
        (at(0), at(40), 3, 2), (at(71), at(72), 2, 2), (at(200), at(230), 2, 2)]


def test_publish_round_trip(spark, sf001):
    h = spark.read.parquet(f"{sf001}/listening_history.parquet")
    events = listens.history_events(h.select("id", "name", "song", "time"))
    decoded = listens.decode(events.select(F.lit(0).cast("bigint").alias("seq"),
                                           F.current_timestamp().alias("arrived_at"), "value"))
    a = sorted(map(tuple, decoded.select("id", "name", "song", "time").collect()), key=repr)
    b = sorted(map(tuple, h.select("id", "name", "song", "time").collect()), key=repr)
    assert a == b


def test_synthesize_is_reproducible(spark, sf001):
    cat = spark.read.parquet(f"{sf001}/song_catalog.parquet")
    a = listens.synthesize(cat, n=500, seed=7).collect()
    b = listens.synthesize(cat.repartition(5), n=500, seed=7).collect()
    assert sorted(a) == sorted(b) and len(a) == 500
    assert all(0 <= r.id <= 99999 and r.name.startswith("user ") for r in a)
    assert sorted(r.time for r in a)[0] == "2026-03-01 00:00"


def test_batch_counts_match_sql(spark, sf001):
    con = duck(sf001)
    assert_same_rows(listens.run_catalog_duplicate_titles(spark, sf001), con, listens.CATALOG_DUPLICATE_TITLES_SQL)
    assert_same_rows(listens.run_format_arrival_time(spark, sf001), con, listens.FORMAT_ARRIVAL_TIME_SQL)


def test_quarantine_plus_candidates_are_all_messages(spark, sf001):
    q = listens.run_listen_quarantine(spark, sf001)
    msgs = listens._messages(spark, sf001)
    cands = listens.candidates(listens.decode(msgs), listens._catalog(spark, sf001))
    n_cand_msgs = cands.select("seq").distinct().count()
    assert q.count() + n_cand_msgs == msgs.count()
    assert q.join(cands.select("seq"), "seq", "left_semi").count() == 0


def test_write_quarantine_reports_counts(spark, edge, scratch):
    msgs, catalog, _ = edge
    path = f"{scratch}/quarantine"
    counts = listens.write_quarantine(msgs, catalog, path)
    assert counts == {"unreadable": 1, "no_name": 0, "no_time": 1, "bad_time": 0, "no_song": 0,
                      "unknown_song": 1}
    back = spark.read.parquet(path)
    assert sorted(r.seq for r in back.collect()) == [4, 6, 7]


@pytest.mark.parametrize("run,sql", [
    (listens.run_decode_listens, listens.DECODE_LISTENS_SQL),
    (listens.run_enrich_listens, listens.ENRICH_LISTENS_SQL),
    (listens.run_merged_history, listens.MERGED_HISTORY_SQL),
    (listens.run_overwritten_listens, listens.OVERWRITTEN_LISTENS_SQL),
    (listens.run_listen_quarantine, listens.LISTEN_QUARANTINE_SQL),
    (listens.run_unmatched_listens, listens.UNMATCHED_LISTENS_SQL),
    (listens.run_late_listens, listens.LATE_LISTENS_SQL),
    (listens.run_listen_sessions, listens.LISTEN_SESSIONS_SQL),
])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_matches_reference_sql(spark, data_root, run, sql, scale):
    tables = f"{data_root}/{scale}"
    if not os.path.isdir(tables):
        pytest.skip(f"no {scale} tables")
    assert_same_rows(run(spark, tables), duck(tables), sql)


def test_synthetic_stream_equals_table(spark, sf001, scratch):
    cat = spark.read.parquet(f"{sf001}/song_catalog.parquet")
    q = (listens.synthesize_stream(cat, rows_per_batch=200, seed=5).writeStream.format("memory")
         .queryName("synthetic_listens").trigger(processingTime="1 second")
         .option("checkpointLocation", f"{scratch}/ck").start())
    deadline = time.monotonic() + 120
    try:
        while spark.table("synthetic_listens").count() < 600 and time.monotonic() < deadline:
            time.sleep(1)
    finally:
        q.stop()
    got = spark.table("synthetic_listens").where(F.col("seq") < 600)
    want = listens.synthesize(cat, n=600, seed=5)
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.collect()))


def test_text_after_the_object_makes_a_payload_invalid(spark):
    # payloads made up for the test
    good = '{"id": 5, "name": "n", "song": "s", "time": "2026-03-05 10:05"}'
    rows = spark.createDataFrame([(good + " ",), (good + " oops",), (good + good,), (good[:-1],)], "value string")
    got = rows.select(events.int_field(events.parse_payload("value"), "id").alias("id")).collect()
    assert [r.id for r in got] == [5, None, None, None]


def decoded(spark, payloads):
    rows = spark.createDataFrame([(k, None, p.encode()) for k, p in enumerate(payloads)], "seq long, arrived_at timestamp, value binary")
    return [r.name for r in listens.decode(rows).orderBy("seq").collect()]


def test_only_whole_json_objects_are_decoded(spark):
    """Payloads made up for the test: two that read well, then broken ones."""
    good = '{"id": 1, "name": "ann", "song": "x", "time": "y"}'
    assert decoded(spark, [good, ' {"client": 1, "client": 2, "name": "ann"}\n', good + ',"x":1', good + ",{}", good + "]", good + ", 1] [", good[:-1], f"[{good}]", ""]) == ["ann"] * 2 + [None] * 7


def test_event_times_from_a_twelve_hour_clock(spark):
    """Arrivals and written times made up for the test."""
    cases = [("22:05:30", "2026-03-05 10:05", "22:05"), ("22:04:00", "2026-03-05 10:05", "22:05"), ("22:03:59", "2026-03-05 10:05", "10:05"),
             ("12:06:00", "2026-03-05 12:05", "12:05"), ("03:00:00", "2026-03-05 12:05", "00:05"), ("03:00:00", "2026-03-05 23:59", "23:59"),
             ("03:00:00", "2026-03-05 00:00", "00:00"), ("03:00:00", "2026-02-30 10:05", None), ("03:00:00", "2026-03-05 24:05", None),
             ("03:00:00", "2026-03-05 10:05\n", None), ("03:00:00", "2026-03-05  10:05", None), ("03:00:00", None, None)]
    rows = spark.createDataFrame([(k, f"2026-03-05 {at}", json.dumps({"time": t}).encode()) for k, (at, t, _) in enumerate(cases)], "seq long, at string, value binary")
    messages = rows.selectExpr("seq", "cast(at as timestamp) as arrived_at", "value")
    found = listens.event_times(messages).selectExpr("seq", "date_format(event_time, 'HH:mm') as t").orderBy("seq").collect()
    assert [r.t for r in found] == [want for _, _, want in cases]


@pytest.mark.parametrize("run, sql", [(listens.run_restore_event_times, listens.RESTORE_EVENT_TIMES_SQL), (listens.run_song_skip_rates, listens.SONG_SKIP_RATES_SQL),
                                      (listens.run_listen_quarantine, listens.LISTEN_QUARANTINE_SQL)])
def test_message_reports_equal_sql(spark, sf0001, run, sql):
    assert_same_rows(run(spark, sf0001), duck(sf0001), sql)


def test_published_messages_decode_to_the_history(spark, sf0001):
    sent = listens.run_publish_history_events(spark, sf0001)
    assert all(f.endswith(".gz") for f in sent.inputFiles())
    back = listens.decode(sent.selectExpr("0L as seq", "cast(null as timestamp) as arrived_at", "value")).select("id", "name", "song", "time")
    stored = read_table(spark, sf0001, "listening_history").select("id", "name", "song", "time")
    assert back.exceptAll(stored).count() == 0 and stored.exceptAll(back).count() == 0
