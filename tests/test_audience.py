"""Reports from the merged history: equal to their SQL, and right on small made-up histories."""

from __future__ import annotations

import datetime as dt

import pytest

from melodex.plans import audience
from tests.oracle import assert_same_rows, duck


@pytest.mark.parametrize("run, sql", [(audience.run_daily_listen_chart, audience.DAILY_LISTEN_CHART_SQL),
                                      (audience.run_listener_cohorts, audience.LISTENER_COHORTS_SQL),
                                      (audience.run_artist_royalty_shares, audience.ARTIST_ROYALTY_SHARES_SQL)])
def test_reports_equal_sql(spark, sf0001, run, sql):
    assert_same_rows(run(spark, sf0001), duck(sf0001), sql)


def history(spark, rows):
    return spark.createDataFrame(rows, "name string, date string, song string, artists string")


def test_movement_spans_gaps_in_the_calendar(spark):
    plays = {"2026-03-01": "aab", "2026-03-02": "bba", "2026-03-08": "bca", "2026-03-09": "b", "2026-3-10": "a", "2026-02-30": "a"}
    rows = [("ann", date, song, None) for date, songs in plays.items() for song in songs] + [("ann", "2026-03-01", None, None)]
    found = {tuple(r) for r in audience.daily_chart(history(spark, rows), k=2).collect()}
    assert found == {("2026-03-01", 1, "a", 2, None, None), ("2026-03-01", 2, "b", 1, None, None),
                     ("2026-03-02", 1, "b", 2, 1, None), ("2026-03-02", 2, "a", 1, -1, None),
                     ("2026-03-08", 1, "a", 1, None, 0), ("2026-03-08", 2, "b", 1, None, 0),
                     ("2026-03-09", 1, "b", 1, 1, 0)}


def test_cohorts_by_first_week(spark):
    rows = [("ann", "2026-03-01"), ("ann", "2026-03-02"), ("ann", "2026-03-08"), ("bob", "2026-02-23"), ("bob", "2026-03-17"), ("cat", "2026-03-03"), ("dan", "soon")]
    found = {tuple(r) for r in audience.cohorts(history(spark, [(*r, "x", None) for r in rows])).collect()}
    first, second = dt.date(2026, 2, 23), dt.date(2026, 3, 2)
    assert found == {(first, 0, 2, 2, 1.0), (first, 1, 2, 1, 0.5), (first, 3, 2, 1, 0.5), (second, 0, 1, 1, 1.0)}


def test_a_listener_counts_the_same_however_much_they_play(spark):
    rows = [("ann", "2026-03-01", "x", "A")] * 3 + [("bob", "2026-03-09", "y", "B, A")] + [("cat", "2026-03-09", "y", " , ")]
    for times in (1, 4):
        more = [r for r in rows for _ in range(times if r[0] == "ann" else 1)]
        found = {r.artist: r for r in audience.royalty_shares(history(spark, more)).collect()}
        assert found["A"].listener_share == pytest.approx(0.75) and found["B"].listener_share == pytest.approx(0.25)
        assert found["A"].pool_share == pytest.approx((3 * times + 0.5) / (3 * times + 1))
