"""History queries: reference SQL, laws and edge rows."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from melodex.plans import history
from tests.oracle import assert_same_rows, duck


@pytest.mark.parametrize("run,sql", [
    (history.run_songs_in_hour, history.SONGS_IN_HOUR_SQL),
    (history.run_taste_in_hour, history.TASTE_IN_HOUR_SQL),
    (history.run_hourly_taste, history.HOURLY_TASTE_SQL),
    (history.run_user_daily_listens, history.USER_DAILY_LISTENS_SQL),
    (history.run_song_play_counts, history.SONG_PLAY_COUNTS_SQL),
    (history.run_hour_of_day_profile, history.HOUR_OF_DAY_PROFILE_SQL),
    (history.run_user_top_songs, history.USER_TOP_SONGS_SQL),
    (history.run_user_taste_profile, history.USER_TASTE_PROFILE_SQL),
    (history.run_song_pair_cooccurrence, history.SONG_PAIR_COOCCURRENCE_SQL),
    (history.run_artist_play_counts, history.ARTIST_PLAY_COUNTS_SQL),
])
def test_matches_reference_sql(spark, sf001, run, sql):
    assert_same_rows(run(spark, sf001), duck(sf001), sql)


def test_sample_is_ordered_prefix(spark, sf001):
    got = [tuple(r) for r in history.run_history_sample(spark, sf001).collect()]
    want = [tuple(r) for r in duck(sf001).execute(history.HISTORY_SAMPLE_SQL).fetchall()]
    assert len(got) == 50
    assert [g[:4] for g in got] == [w[:4] for w in want]
    cols = history.run_history_sample(spark, sf001).columns
    assert cols[:4] == ["name", "date", "hour", "time"] and cols[4:] == sorted(cols[4:])


def test_songs_in_hour_newest_first_and_no_match(spark, sf001):
    h = history._history(spark, sf001)
    times = [r.time for r in history.run_songs_in_hour(spark, sf001).collect()]
    assert times == sorted(times, reverse=True) and len(times) > 1
    assert history.songs_in_hour(h, "nobody", "2026-01-01", 1).count() == 0
    assert history.taste_in_hour(h, "nobody", "2026-01-01", 1).count() == 0


def test_taste_in_hour_equals_hourly_row(spark, sf001):
    h = history._history(spark, sf001)
    row = history.hourly_taste(h).orderBy(F.col("listens").desc(), "name", "date", "hour").first()
    t = history.taste_in_hour(h, row.name, row.date, row.hour).first()
    assert (t.avg_danceability, t.avg_tempo) == (row.avg_danceability, row.avg_tempo)


def test_edge_hour_means(spark):
    # A made-up listener-hour with a null feature value.
    rows = [("u1", "2024-03-03", 10, "2024-03-03 10:02", "Beta", 0.75, 140.0, None),
            ("u1", "2024-03-03", 10, "2024-03-03 10:01", "Alpha", 0.5, 100.0, 0.25)]
    h = spark.createDataFrame(rows, "name string, date string, hour int, time string, song string, "
                                    "danceability float, tempo float, acousticness float")
    assert [r.song for r in history.songs_in_hour(h, "u1", "2024-03-03", 10).collect()] == ["Beta", "Alpha"]
    t = history.taste_in_hour(h, "u1", "2024-03-03", 10).first()
    assert (t.avg_danceability, t.avg_tempo, t.avg_acousticness) == (0.625, 120.0, 0.25)
    assert history.taste_in_hour(h, "u1", "2024-03-03", 11).count() == 0


def test_tempo_quantiles_bound(spark, sf001):
    h = history._history(spark, sf001, "name", "tempo")
    vals = {}
    for r in h.where(F.col("tempo").isNotNull()).collect():
        vals.setdefault(r.name, []).append(float(r.tempo))
    for r in history.tempo_quantiles_per_user_approx(h).collect():
        v = sorted(vals[r.name])
        assert r.plays == len(v)
        for q, est in ((0.5, r.median_tempo), (0.9, r.p90_tempo)):
            exact = max(1, -(-int(q * len(v) * 1000) // 1000))
            ranks = [i + 1 for i, x in enumerate(v) if x == est]
            assert ranks and min(abs(k - exact) for k in ranks) <= max(1, 0.01 * len(v))
