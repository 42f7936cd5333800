"""Build the song catalog from raw chart snapshots, with each track's latest known attributes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from melodex.functions.chart import finite_or_null, integer_or_null
from melodex.functions.events import calendar_date
from melodex.functions.text import trim_blank
from melodex.operators.parallelism import spread
from melodex.plans.charts import CHART_TABLE
from melodex.session import new_work_dir
from melodex.sources.files import write_csv
from melodex.sources.tables import read_table

TEXTS = ["name", "artists", "album_name", "album_release_date"]
INTEGERS = ["duration_ms", "key", "mode"]
CATALOG_COLUMNS = ["name", "artists", "duration_ms", "album_name", "album_release_date", "danceability", "energy", "key", "loudness",
                   "mode", "speechiness", "acousticness", "instrumentalness", "liveness", "valence", "tempo"]


def _readable(column: str) -> Column:
    text = F.nullif(trim_blank(column), F.lit(""))
    return text if column in TEXTS else integer_or_null(text) if column in INTEGERS else finite_or_null(text)


def catalog_from_charts(raw: DataFrame) -> DataFrame:
    """One row per track_id: each column's value on the latest day that has a readable one, null if none has.

    Columns are taken on their own, so one bad field never costs a track
    the others. Of several values on that day the largest counts. Rows
    without a track or a real snapshot day, such as header lines, are left
    out. All columns come out of one aggregation.
    """
    rows = (raw.select(F.nullif(trim_blank("track_id"), F.lit("")).alias("track_id"), calendar_date(trim_blank("snapshot_date")).alias("day"),
                       *[_readable(c).alias(c) for c in CATALOG_COLUMNS])
            .where(F.col("track_id").isNotNull() & F.col("day").isNotNull()))
    latest = [F.max(F.when(F.col(c).isNotNull(), F.struct("day", c)))[c].alias(c) for c in CATALOG_COLUMNS]
    return rows.groupBy("track_id").agg(*latest)


def write_catalog_csv(catalog: DataFrame, path: str) -> None:
    """Write the catalog as the CSV that the listen ingest reads; ``song_id`` is a number made from the track_id."""
    write_csv(catalog.select(F.xxhash64("track_id").alias("song_id"), "*"), path)


def run_catalog_from_charts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build the catalog from all chart snapshots, write it as CSV, and return it."""
    raw = read_table(spark, tables_dir, CHART_TABLE).select("track_id", "snapshot_date", *CATALOG_COLUMNS)
    catalog = catalog_from_charts(spread(raw)).checkpoint()
    write_catalog_csv(catalog, new_work_dir(spark, "catalog_from_charts") + "/song_catalog")
    return catalog


# -- reference SQL (DuckDB) over the tables registered as views ----------------

def _latest_sql(column: str) -> str:
    text = f"nullif(regexp_replace({column}, '^[\\x00-\\x20]+|[\\x00-\\x20]+$', '', 'g'), '')"
    if column in INTEGERS:
        text = f"CASE WHEN regexp_full_match({text}, '[+-]?[0-9]+') THEN TRY_CAST({text} AS INTEGER) END"
    elif column not in TEXTS:
        text = f"CASE WHEN regexp_full_match({text}, '[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST({text} AS DOUBLE)) THEN TRY_CAST({text} AS DOUBLE) END"
    return f"struct_extract(max(CASE WHEN {text} IS NOT NULL THEN {{'d': day, 'v': {text}}} END), 'v') AS {column}"


CATALOG_FROM_CHARTS_SQL = f"""
WITH r AS (SELECT *, nullif(regexp_replace(track_id, '^[\\x00-\\x20]+|[\\x00-\\x20]+$', '', 'g'), '') AS track,
                  regexp_replace(snapshot_date, '^[\\x00-\\x20]+|[\\x00-\\x20]+$', '', 'g') AS day FROM chart_snapshots)
SELECT track AS track_id, {", ".join(map(_latest_sql, CATALOG_COLUMNS))}
FROM r WHERE track IS NOT NULL AND regexp_full_match(day, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') AND TRY_CAST(day AS DATE) IS NOT NULL GROUP BY track
"""
