"""Reports on pairs: songs that follow each other, and countries that chart the same titles."""

from __future__ import annotations

import pytest

from melodex.plans import charts, listens
from tests.oracle import assert_same_rows, duck


@pytest.mark.parametrize("run,sql", [
    (listens.run_listener_song_transitions, listens.LISTENER_SONG_TRANSITIONS_SQL),
    (charts.run_chart_country_overlap, charts.COUNTRY_OVERLAP_SQL),
])
def test_matches_reference_sql(spark, sf001, run, sql):
    assert_same_rows(run(spark, sf001), duck(sf001), sql)


def test_transitions_cross_hours_and_days(spark):
    # listens made up for the test; a row without a song does not come between two others
    rows = [("ann", "2024-01-02", 1, "01:00", "A"), ("ann", "2024-01-01", 9, "09:30", "A"), ("ann", "2024-01-01", 10, "10:00", "B"),
            ("ann", "2024-01-01", 10, "10:01", None), ("ann", "2024-01-02", 1, "01:05", "A"), ("ann", "2024-01-04", 0, "00:00", "B"),
            ("bob", "2024-01-01", 0, "00:00", "A")]
    history = spark.createDataFrame(rows, "name string, date string, hour int, time string, song string")
    got = {tuple(r) for r in listens.song_transitions(history).collect()}
    assert got == {("ann", "A", "B", 2), ("ann", "B", "A", 1), ("ann", "A", "A", 1)}
