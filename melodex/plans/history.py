"""Queries over the keyed listening history.

The history holds at most one row per key (name, date, hour, time), and
time has minute resolution, so one listener-hour holds at most 60 rows and
one listener-day at most a few thousand, however large the table grows.
Jobs below rely on that bound where they gather a group's values.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from melodex.operators.ranking import top_k_per_group
from melodex.schemas import HISTORY_KEY
from melodex.sources.tables import read_table

HISTORY_TABLE = "listening_history"
HOUR_KEY = ["name", "date", "hour"]


def _history(spark: SparkSession, tables_dir: str, *cols: str) -> DataFrame:
    df = read_table(spark, tables_dir, HISTORY_TABLE)
    return df.select(*cols) if cols else df


def key_first_columns(columns: list[str]) -> list[str]:
    """The key columns, then the others in alphabetical order."""
    return HISTORY_KEY + sorted(c for c in columns if c not in HISTORY_KEY)


def sample(history: DataFrame, n: int = 50) -> DataFrame:
    """The first ``n`` rows by name, date, hour, then newest time first."""
    order = [F.col("name").asc(), F.col("date").asc(), F.col("hour").asc(), F.col("time").desc()]
    return history.orderBy(*order).limit(n).select(*key_first_columns(history.columns))


def in_hour(history: DataFrame, name: str, date: str, hour: int) -> DataFrame:
    """Rows of one listener-hour; the filter reaches the Parquet scan."""
    return history.where((F.col("name") == F.lit(name)) & (F.col("date") == F.lit(date))
                         & (F.col("hour") == F.lit(hour)))


def songs_of_rows(rows: DataFrame) -> DataFrame:
    """(time, song), newest first."""
    return rows.select("time", "song").orderBy(F.col("time").desc())


def _taste(prefix: str = "avg_") -> list[Column]:
    return [F.avg(F.col(c).cast("double")).alias(f"{prefix}{c}")
            for c in ("danceability", "tempo", "acousticness")]


def taste_of_rows(rows: DataFrame) -> DataFrame:
    """Per listener-hour present: means of danceability, tempo and acousticness."""
    return rows.groupBy(*HOUR_KEY).agg(*_taste())


def songs_in_hour(history: DataFrame, name: str, date: str, hour: int) -> DataFrame:
    return songs_of_rows(in_hour(history, name, date, hour))


def taste_in_hour(history: DataFrame, name: str, date: str, hour: int) -> DataFrame:
    return taste_of_rows(in_hour(history, name, date, hour))


def busiest_hour(history: DataFrame) -> DataFrame:
    """The listener-hour with the most rows, ties by smallest (name, date, hour)."""
    counts = history.groupBy(*HOUR_KEY).agg(F.count(F.lit(1)).alias("n"))
    return counts.orderBy(F.col("n").desc(), *HOUR_KEY).limit(1).select(*HOUR_KEY)


def hourly_taste(history: DataFrame) -> DataFrame:
    """Per listener-hour: listens and taste means."""
    return history.groupBy(*HOUR_KEY).agg(F.count(F.lit(1)).alias("listens"), *_taste())


def user_daily_listens(history: DataFrame) -> DataFrame:
    """Per listener-day: listens, distinct songs and distinct hours.

    A listener-day holds one row per minute key at most, so the distinct
    sets gathered per group stay small.
    """
    return history.groupBy("name", "date").agg(
        F.count(F.lit(1)).alias("listens"),
        F.size(F.collect_set("song")).cast("bigint").alias("distinct_songs"),
        F.size(F.collect_set("hour")).cast("bigint").alias("hours"))


def song_play_counts(history: DataFrame) -> DataFrame:
    """Per song title: plays and distinct listeners."""
    return (history.where(F.col("song").isNotNull()).groupBy("song")
            .agg(F.count(F.lit(1)).alias("plays"), F.countDistinct("name").alias("listeners")))


def credited_artists(credit: str) -> Column:
    """The distinct artists of a credit: split at every comma and trimmed of white space."""
    pieces = F.transform(F.split(credit, ","), lambda p: F.regexp_replace(p, r"(?U)^\s+|\s+$", ""))
    return F.array_distinct(F.filter(pieces, lambda p: p != F.lit("")))


def artist_play_counts(history: DataFrame) -> DataFrame:
    """Per artist named in a credit: plays and distinct listeners.

    Credits are split at every comma and the pieces trimmed of white space;
    an artist named twice in one credit counts once for that row.
    """
    return (history.where(F.col("artists").isNotNull())
            .select("name", F.explode(credited_artists("artists")).alias("artist"))
            .groupBy("artist")
            .agg(F.count(F.lit(1)).alias("plays"), F.countDistinct("name").alias("listeners")))


def hour_of_day_profile(history: DataFrame) -> DataFrame:
    """Per stored hour value: plays, distinct listeners and distinct days."""
    return history.groupBy("hour").agg(F.count(F.lit(1)).alias("plays"),
                                       F.countDistinct("name").alias("listeners"),
                                       F.countDistinct("date").alias("days"))


def user_top_songs(history: DataFrame, k: int = 5) -> DataFrame:
    """Each listener's ``k`` most played songs, ties by smaller song."""
    plays = (history.where(F.col("song").isNotNull())
             .groupBy("name", "song").agg(F.count(F.lit(1)).alias("plays")))
    ranked = top_k_per_group(plays, ["name"], k, [F.col("plays").desc(), F.col("song").asc()])
    return ranked.select("name", "rank", "song", "plays")


PROFILE_FEATURES = ["danceability", "energy", "valence", "acousticness", "tempo", "loudness"]


def user_taste_profile(history: DataFrame) -> DataFrame:
    """Per listener: plays and mean audio features over all their rows."""
    return history.groupBy("name").agg(
        F.count(F.lit(1)).alias("plays"),
        *[F.avg(F.col(c).cast("double")).alias(f"mean_{c}") for c in PROFILE_FEATURES])


def song_pair_cooccurrence(history: DataFrame, min_user_hours: int = 2) -> DataFrame:
    """Pairs of different songs played in the same listener-hour, counted over listener-hours.

    Songs in fewer than ``min_user_hours`` listener-hours cannot be part of
    a reported pair and are dropped first. Pairs are formed inside each
    listener-hour, which holds at most 60 rows, so a group yields at most
    1,770 pairs; pair counts are then aggregated with a map-side step.
    """
    distinct_plays = (history.where(F.col("song").isNotNull())
                      .select(*HOUR_KEY, "song").distinct())
    frequent = (distinct_plays.groupBy("song").agg(F.count(F.lit(1)).alias("hours"))
                .where(F.col("hours") >= min_user_hours).select("song"))
    kept = distinct_plays.join(frequent, "song", "left_semi")
    per_hour = kept.groupBy(*HOUR_KEY).agg(F.array_sort(F.collect_list("song")).alias("songs"))
    pairs = F.expr(
        "flatten(transform(songs, (a, i) -> "
        "transform(slice(songs, i + 2, size(songs)), b -> named_struct('song_a', a, 'song_b', b))))")
    return (per_hour.where(F.size("songs") >= 2)
            .select(F.explode(pairs).alias("p"))
            .groupBy(F.col("p.song_a").alias("song_a"), F.col("p.song_b").alias("song_b"))
            .agg(F.count(F.lit(1)).alias("user_hours"))
            .where(F.col("user_hours") >= min_user_hours))


def tempo_quantiles_per_user_approx(history: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per listener: plays with a tempo and approximate median and 90th percentile tempo."""
    q = F.percentile_approx(F.col("tempo").cast("double"), [0.5, 0.9], accuracy)
    return (history.where(F.col("tempo").isNotNull()).groupBy("name")
            .agg(F.count(F.lit(1)).alias("plays"), q.alias("q"))
            .select("name", "plays", F.col("q")[0].alias("median_tempo"),
                    F.col("q")[1].alias("p90_tempo")))


# -- runs over a folder of tables --------------------------------------------

def run_history_sample(spark: SparkSession, tables_dir: str, n: int = 50) -> DataFrame:
    return sample(_history(spark, tables_dir), n)


def _rows_of_hour(spark: SparkSession, tables_dir: str, name, date, hour, *cols) -> DataFrame:
    history = _history(spark, tables_dir, *HOUR_KEY, *cols)
    if name is None:
        return history.join(busiest_hour(history), HOUR_KEY, "left_semi")
    return in_hour(history, name, date, hour)


def run_songs_in_hour(spark: SparkSession, tables_dir: str, name: str | None = None,
                      date: str | None = None, hour: int | None = None) -> DataFrame:
    """Songs of one listener-hour; without parameters, the busiest listener-hour."""
    return songs_of_rows(_rows_of_hour(spark, tables_dir, name, date, hour, "time", "song"))


def run_taste_in_hour(spark: SparkSession, tables_dir: str, name: str | None = None,
                      date: str | None = None, hour: int | None = None) -> DataFrame:
    """Taste of one listener-hour; without parameters, the busiest listener-hour."""
    return taste_of_rows(_rows_of_hour(spark, tables_dir, name, date, hour,
                                       "danceability", "tempo", "acousticness"))


def run_hourly_taste(spark: SparkSession, tables_dir: str) -> DataFrame:
    return hourly_taste(_history(spark, tables_dir, *HOUR_KEY, "danceability", "tempo", "acousticness"))


def run_user_daily_listens(spark: SparkSession, tables_dir: str) -> DataFrame:
    return user_daily_listens(_history(spark, tables_dir, "name", "date", "song", "hour"))


def run_song_play_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return song_play_counts(_history(spark, tables_dir, "song", "name"))


def run_artist_play_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return artist_play_counts(_history(spark, tables_dir, "artists", "name"))


def run_hour_of_day_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return hour_of_day_profile(_history(spark, tables_dir, "hour", "name", "date"))


def run_user_top_songs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return user_top_songs(_history(spark, tables_dir, "name", "song"))


def run_user_taste_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return user_taste_profile(_history(spark, tables_dir, "name", *PROFILE_FEATURES))


def run_song_pair_cooccurrence(spark: SparkSession, tables_dir: str) -> DataFrame:
    return song_pair_cooccurrence(_history(spark, tables_dir, *HOUR_KEY, "song"))


def run_tempo_quantiles_per_user_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tempo_quantiles_per_user_approx(_history(spark, tables_dir, "name", "tempo"))


# -- reference SQL (DuckDB) over the tables registered as views ----------------

HISTORY_SAMPLE_SQL = """
SELECT name, date, hour, time, acousticness, album_name, album_release_date, artists, danceability,
       duration_ms, energy, id, instrumentalness, liveness, loudness, mode, musical_key, song,
       speechiness, tempo, valence
FROM listening_history ORDER BY name, date, hour, time DESC LIMIT 50
"""

BUSIEST_HOUR_SQL = """
(SELECT name, date, hour FROM listening_history GROUP BY name, date, hour
 ORDER BY count(*) DESC, name, date, hour LIMIT 1)
"""

SONGS_IN_HOUR_SQL = f"""
SELECT time, song FROM listening_history SEMI JOIN {BUSIEST_HOUR_SQL} b USING (name, date, hour)
ORDER BY time DESC
"""

TASTE_IN_HOUR_SQL = f"""
SELECT name, date, hour, avg(CAST(danceability AS DOUBLE)) AS avg_danceability,
       avg(CAST(tempo AS DOUBLE)) AS avg_tempo, avg(CAST(acousticness AS DOUBLE)) AS avg_acousticness
FROM listening_history SEMI JOIN {BUSIEST_HOUR_SQL} b USING (name, date, hour)
GROUP BY name, date, hour
"""

HOURLY_TASTE_SQL = """
SELECT name, date, hour, count(*) AS listens, avg(CAST(danceability AS DOUBLE)) AS avg_danceability,
       avg(CAST(tempo AS DOUBLE)) AS avg_tempo, avg(CAST(acousticness AS DOUBLE)) AS avg_acousticness
FROM listening_history GROUP BY name, date, hour
"""

USER_DAILY_LISTENS_SQL = """
SELECT name, date, count(*) AS listens, count(DISTINCT song) AS distinct_songs,
       count(DISTINCT hour) AS hours
FROM listening_history GROUP BY name, date
"""

SONG_PLAY_COUNTS_SQL = """
SELECT song, count(*) AS plays, count(DISTINCT name) AS listeners
FROM listening_history WHERE song IS NOT NULL GROUP BY song
"""

HOUR_OF_DAY_PROFILE_SQL = """
SELECT hour, count(*) AS plays, count(DISTINCT name) AS listeners, count(DISTINCT date) AS days
FROM listening_history GROUP BY hour
"""

USER_TOP_SONGS_SQL = """
SELECT name, rank, song, plays FROM (
  SELECT name, song, plays,
         CAST(row_number() OVER (PARTITION BY name ORDER BY plays DESC, song) AS INTEGER) AS rank
  FROM (SELECT name, song, count(*) AS plays FROM listening_history
        WHERE song IS NOT NULL GROUP BY name, song))
WHERE rank <= 5
"""

USER_TASTE_PROFILE_SQL = """
SELECT name, count(*) AS plays,
       avg(CAST(danceability AS DOUBLE)) AS mean_danceability, avg(CAST(energy AS DOUBLE)) AS mean_energy,
       avg(CAST(valence AS DOUBLE)) AS mean_valence, avg(CAST(acousticness AS DOUBLE)) AS mean_acousticness,
       avg(CAST(tempo AS DOUBLE)) AS mean_tempo, avg(CAST(loudness AS DOUBLE)) AS mean_loudness
FROM listening_history GROUP BY name
"""

SONG_PAIR_COOCCURRENCE_SQL = """
WITH d AS (SELECT DISTINCT name, date, hour, song FROM listening_history WHERE song IS NOT NULL)
SELECT a.song AS song_a, b.song AS song_b, count(*) AS user_hours
FROM d a JOIN d b ON a.name = b.name AND a.date = b.date AND a.hour = b.hour AND a.song < b.song
GROUP BY a.song, b.song HAVING count(*) >= 2
"""

ARTIST_PLAY_COUNTS_SQL = """
WITH p AS (
  SELECT DISTINCT rid, name, trim(regexp_replace(piece, '^\\s+|\\s+$', '', 'g')) AS artist
  FROM (SELECT row_number() OVER () AS rid, name, unnest(string_split(artists, ',')) AS piece
        FROM listening_history WHERE artists IS NOT NULL))
SELECT artist, count(*) AS plays, count(DISTINCT name) AS listeners
FROM p WHERE artist <> '' GROUP BY artist
"""
