"""Reports on who listens to what, from the history that all messages have been merged into.

Rows whose ``date`` is no real calendar day written yyyy-MM-dd are left out.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from melodex.functions.events import calendar_date
from melodex.operators.ranking import top_k_per_group
from melodex.plans.history import credited_artists
from melodex.plans.listens import MERGED_HISTORY_SQL, run_merged_history


def daily_chart(history: DataFrame, k: int = 50) -> DataFrame:
    """Each day's ``k`` most played songs, and how far each has climbed since the day and the week before.

    Returns (date, rank, song, plays, daily_movement, weekly_movement); a
    movement is null if the song was not among that earlier day's ``k``.
    A ranked song also counts for the days one and seven later, so one
    grouping by day and song brings the three ranks together.
    """
    plays = (history.where(F.col("song").isNotNull()).select(calendar_date("date").alias("day"), "song")
             .where(F.col("day").isNotNull()).groupBy("day", "song").agg(F.count(F.lit(1)).alias("plays")))
    ranked = top_k_per_group(plays, ["day"], k, [F.col("plays").desc(), F.col("song").asc()])
    ages = ranked.select("song", "rank", "plays", F.explode(F.array(F.lit(0), F.lit(1), F.lit(7))).alias("age"), "day")

    def rank_of(age: int):
        return F.max(F.when(F.col("age") == age, F.col("rank")))

    return (ages.withColumn("day", F.date_add("day", F.col("age"))).groupBy("day", "song")
            .agg(rank_of(0).alias("rank"), F.max(F.when(F.col("age") == 0, F.col("plays"))).alias("plays"),
                 rank_of(1).alias("before"), rank_of(7).alias("week_before"))
            .where(F.col("rank").isNotNull())
            .select(F.date_format("day", "yyyy-MM-dd").alias("date"), "rank", "song", "plays",
                    (F.col("before") - F.col("rank")).alias("daily_movement"),
                    (F.col("week_before") - F.col("rank")).alias("weekly_movement")))


def cohorts(history: DataFrame) -> DataFrame:
    """How many of each week's new listeners still listen in later weeks.

    Returns (cohort_week, weeks_later, cohort_size, active, share). Weeks
    begin on Monday; a listener belongs to the week of their first listen.
    """
    week = F.date_trunc("week", calendar_date("date")).cast("date")
    active = history.select("name", week.alias("week")).where(F.col("week").isNotNull()).distinct()
    first = F.min("week").over(Window.partitionBy("name"))
    weeks = (active.withColumn("cohort_week", first)
             .groupBy("cohort_week", (F.datediff("week", "cohort_week") / 7).cast("int").alias("weeks_later"))
             .agg(F.count(F.lit(1)).alias("active")))
    size = F.max(F.when(F.col("weeks_later") == 0, F.col("active"))).over(Window.partitionBy("cohort_week"))
    return (weeks.withColumn("cohort_size", size)
            .select("cohort_week", "weeks_later", "cohort_size", "active", (F.col("active") / F.col("cohort_size")).alias("share")))


def royalty_shares(history: DataFrame) -> DataFrame:
    """How a month's royalties fall to artists: by all plays together, and by what each listener played.

    Returns (month, artist, plays, pool_share, listener_share). A play is
    divided equally among its artists. ``pool_share`` is the artist's part
    of all plays, ``listener_share`` the mean of their part of each
    listener's plays, so a listener counts the same however much they play.
    """
    credits = (history.select("name", F.date_format(calendar_date("date"), "yyyy-MM").alias("month"), credited_artists("artists").alias("artists"))
               .where(F.col("month").isNotNull() & (F.size("artists") > 0))
               .select("name", "month", (1 / F.size("artists")).alias("part"), F.explode("artists").alias("artist")))
    own = credits.groupBy("month", "name", "artist").agg(F.sum("part").alias("plays"))
    own = own.withColumn("part", F.col("plays") / F.sum("plays").over(Window.partitionBy("month", "name")))
    artists = own.groupBy("month", "artist").agg(F.sum("plays").alias("plays"), F.sum("part").alias("parts"))
    month = Window.partitionBy("month")  # one row for each artist of the month
    return artists.select("month", "artist", "plays", (F.col("plays") / F.sum("plays").over(month)).alias("pool_share"),
                          (F.col("parts") / F.sum("parts").over(month)).alias("listener_share"))


def run_daily_listen_chart(spark: SparkSession, tables_dir: str, k: int = 50) -> DataFrame:
    return daily_chart(run_merged_history(spark, tables_dir).select("date", "song"), k)


def run_listener_cohorts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cohorts(run_merged_history(spark, tables_dir).select("name", "date"))


def run_artist_royalty_shares(spark: SparkSession, tables_dir: str) -> DataFrame:
    return royalty_shares(run_merged_history(spark, tables_dir).select("name", "date", "artists"))


# -- reference SQL (DuckDB) over the tables registered as views ----------------

_DATED_SQL = f"""
dated AS (SELECT name, song, artists, TRY_CAST(date AS DATE) AS day FROM ({MERGED_HISTORY_SQL})
          WHERE regexp_full_match(date, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') AND TRY_CAST(date AS DATE) IS NOT NULL)
"""

DAILY_LISTEN_CHART_SQL = f"""
WITH {_DATED_SQL},
ranked AS (SELECT *, CAST(row_number() OVER (PARTITION BY day ORDER BY plays DESC, song) AS INTEGER) AS rank
           FROM (SELECT day, song, count(*) AS plays FROM dated WHERE song IS NOT NULL GROUP BY day, song)
           QUALIFY rank <= 50)
SELECT strftime(r.day, '%Y-%m-%d') AS date, r.rank, r.song, r.plays, d.rank - r.rank AS daily_movement, w.rank - r.rank AS weekly_movement
FROM ranked r LEFT JOIN ranked d ON d.song = r.song AND d.day = r.day - 1 LEFT JOIN ranked w ON w.song = r.song AND w.day = r.day - 7
"""

LISTENER_COHORTS_SQL = f"""
WITH {_DATED_SQL},
weeks AS (SELECT DISTINCT name, CAST(date_trunc('week', day) AS DATE) AS week FROM dated),
firsts AS (SELECT name, min(week) AS cohort_week FROM weeks GROUP BY name),
sizes AS (SELECT cohort_week, count(*) AS cohort_size FROM firsts GROUP BY cohort_week)
SELECT cohort_week, CAST((week - cohort_week) // 7 AS INTEGER) AS weeks_later, cohort_size, count(*) AS active, count(*) / cohort_size AS share
FROM weeks JOIN firsts USING (name) JOIN sizes USING (cohort_week) GROUP BY cohort_week, week, cohort_size
"""

ARTIST_ROYALTY_SHARES_SQL = f"""
WITH {_DATED_SQL},
split AS (SELECT name, strftime(day, '%Y-%m') AS month,
                 list_distinct(list_filter(list_transform(string_split(artists, ','), lambda a: regexp_replace(a, '^\\s+|\\s+$', '', 'g')), lambda a: a <> '')) AS a
          FROM dated WHERE artists IS NOT NULL),
parts AS (SELECT name, month, unnest(a) AS artist, 1.0::DOUBLE / len(a) AS part FROM split WHERE len(a) > 0),
totals AS (SELECT month, name, sum(part) AS total FROM parts GROUP BY month, name),
months AS (SELECT month, sum(total) AS plays, count(*) AS listeners FROM totals GROUP BY month)
SELECT month, artist, sum(part) AS plays, sum(part) / any_value(months.plays) AS pool_share, sum(part / total) / any_value(listeners) AS listener_share
FROM parts JOIN totals USING (month, name) JOIN months USING (month) GROUP BY month, artist
"""
