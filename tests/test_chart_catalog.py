"""The catalog from chart rows: equal to SQL, field by field, and readable by the listen ingest."""

from __future__ import annotations

import os

from melodex.plans import chart_catalog, listens
from melodex.plans.chart_catalog import CATALOG_COLUMNS, catalog_from_charts
from tests.oracle import assert_same_rows, duck


def raw(spark, rows):
    """Chart rows made up for the test: a dict of fields each."""
    names = ["track_id", "snapshot_date", *CATALOG_COLUMNS]
    return spark.createDataFrame([tuple(r.get(n) for n in names) for r in rows], ", ".join(f"{n} string" for n in names))


def test_equals_sql(spark, sf0001):
    assert_same_rows(chart_catalog.run_catalog_from_charts(spark, sf0001), duck(sf0001), chart_catalog.CATALOG_FROM_CHARTS_SQL)


def test_each_column_takes_its_latest_readable_value(spark):
    rows = [{"track_id": " t\t", "snapshot_date": "2026-03-01", "name": " Tune #1 ", "tempo": "1.2e2", "key": "3"},
            {"track_id": "t", "snapshot_date": "2026-03-03", "name": "\u0001 ", "tempo": "NaN", "key": "4.0", "energy": "0.5"},
            {"track_id": "t", "snapshot_date": "2026-03-03", "energy": "0.7", "key": "99999999999"},
            {"track_id": "t", "snapshot_date": "2026-02-30", "name": "never"}, {"track_id": "track_id", "snapshot_date": "snapshot_date"},
            {"track_id": "  ", "snapshot_date": "2026-03-03"}]
    (row,) = catalog_from_charts(raw(spark, rows + rows[:2])).collect()
    assert (row.track_id, row.name, row.tempo, row.key, row.energy, row.mode) == ("t", "Tune #1", 120.0, 3, 0.7, None)
