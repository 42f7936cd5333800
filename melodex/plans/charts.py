"""Monthly chart statistics and other reports over raw chart snapshots.

Raw rows are cleaned once (``clean_rows``): rows with a blank or short date,
a non-integer year or month, or a score that is not a finite number are
dropped before any shuffle, and what is left is typed. All grouped reports
aggregate the cleaned rows with a map-side partial step, so a dominating
country or song costs one partial row per map partition.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F

from melodex.functions.chart import (clean_title, country_or_global, finite_or_null,
                                     integer_or_null, month_of, reject_reason, six_decimals,
                                     year_of)
from melodex.operators.barrier import derive_once
from melodex.operators.numbering import ordered_ids
from melodex.operators.parallelism import spread
from melodex.operators.ranking import top_k, top_k_per_group
from melodex.session import new_work_dir
from melodex.sources.files import output_mode, read_positional_csv, write_kv_report
from melodex.sources.tables import read_table

log = logging.getLogger(__name__)

CHART_TABLE = "chart_snapshots"

# Zero-based positions of the chart CSV's fields, as the daily chart files lay them out.
CHART_FIELDS = {
    0: "track_id", 1: "name", 2: "artists", 3: "daily_rank", 4: "daily_movement",
    5: "weekly_movement", 6: "country", 7: "snapshot_date", 8: "popularity",
    9: "is_explicit", 10: "duration_ms", 11: "album_name", 12: "album_release_date",
    13: "danceability", 14: "energy", 15: "key", 16: "loudness", 17: "mode",
    18: "speechiness", 19: "acousticness", 20: "instrumentalness", 21: "liveness",
    22: "valence", 23: "tempo", 24: "time_signature",
}
CHART_WIDTH = 25

# Audio features averaged per country and month.
FEATURE_COLUMNS = ["energy", "valence", "acousticness", "speechiness", "liveness",
                   "instrumentalness", "loudness", "tempo"]

GROUP = ["country", "year", "month"]


def read_chart_csv(spark: SparkSession, path: str, fields: dict[int, str] | None = None) -> DataFrame:
    """Read chart CSV files as strings, taking the fields by position."""
    return read_positional_csv(spark, path, fields or CHART_FIELDS, CHART_WIDTH)


def _checked(raw: DataFrame, drop_hash: bool, extra: tuple[str, ...]) -> DataFrame:
    """Every raw row with its reject reason and typed fields, computed once."""
    return derive_once(raw, list(extra), [
        reject_reason("snapshot_date", "danceability").alias("_reason"),
        country_or_global("country").alias("country"),
        year_of("snapshot_date").alias("year"),
        month_of("snapshot_date").alias("month"),
        F.col("snapshot_date"),
        clean_title("name", drop_hash).alias("title"),
        finite_or_null("danceability").alias("score")])


def clean_rows(raw: DataFrame, drop_hash: bool = True, *extra: str) -> DataFrame:
    """Typed rows (country, year, month, snapshot_date, title, score) of usable raw rows.

    ``extra`` raw columns are carried along unchanged.
    """
    checked = _checked(raw, drop_hash, extra)
    return checked.where(F.col("_reason").isNull()).select(
        "country", "year", "month", "snapshot_date", "title", "score", *extra)


def rejected_rows(raw: DataFrame) -> DataFrame:
    """Rows that cleaning drops, as read, with the first failing check as reason."""
    return (derive_once(raw, ["name", "country", "snapshot_date", "danceability"],
                        [reject_reason("snapshot_date", "danceability").alias("reason")])
            .where(F.col("reason").isNotNull()))


REJECT_REASONS = ["blank_date", "blank_score", "short_date", "bad_date", "bad_score"]


def write_rejected_rows(raw: DataFrame, path: str) -> dict[str, int]:
    """Write the rows cleaning drops to the quarantine folder ``path``, replacing this process's earlier output.

    Returns the number of rows per reason, counted while writing.
    """
    counts = Observation("rejected")
    rejected = rejected_rows(raw).observe(
        counts, *[F.sum((F.col("reason") == r).cast("long")).alias(r) for r in REJECT_REASONS])
    rejected.write.mode(output_mode(path)).parquet(path)
    return {r: int(counts.get.get(r) or 0) for r in REJECT_REASONS}


def exact_mean(c: str) -> F.Column:
    """Mean of a double column computed exactly in decimal, returned as a double.

    A double converts to decimal through its shortest text form, so scores
    read from decimal text are summed exactly and the mean is the double
    nearest the true mean; half-way means such as 0.5808125 then round the
    right way when formatted. If some value does not fit the decimal type
    unchanged, or their sum doesn't, the plain double mean is used instead.
    """
    dec = F.col(c).try_cast("decimal(38,18)")
    unchanged = F.count(F.when(dec.cast("double") == F.col(c), 1)) == F.count(c)
    return F.coalesce(F.when(unchanged, F.try_avg(dec).cast("double")), F.avg(c))


def monthly_stats(clean: DataFrame) -> DataFrame:
    """Per country and month: best title, its score and the mean score.

    One aggregation computes all three, so the job needs one shuffle. The
    best title is the minimum of (-score, title), so ties go to the smallest
    title; that string-valued minimum makes Spark aggregate by sorting each
    map partition on the group key before the partial step, which measured
    faster than folding per-title rows first with a second shuffle.
    """
    best = F.min(F.struct((-F.col("score")).alias("neg"), F.col("title").alias("title")))
    agg = clean.groupBy(*GROUP).agg(best.alias("best"), exact_mean("score").alias("avg_score"))
    return agg.select(*GROUP, F.col("best.title").alias("best_song"),
                      (-F.col("best.neg")).alias("max_score"), "avg_score")


def report_lines(stats: DataFrame) -> DataFrame:
    """(report_key, report_value) for every row of the monthly statistics."""
    return stats.select(
        F.concat(F.col("country"), F.lit(": "), F.col("year").cast("string"), F.lit("-"),
                 F.col("month").cast("string")).alias("report_key"),
        F.concat(F.col("best_song"), F.lit(": "), six_decimals("max_score"), F.lit(", avg: "),
                 six_decimals("avg_score")).alias("report_value"))


def monthly_report(stats: DataFrame) -> DataFrame:
    """The text report: ``GR: 2024-1`` keys, ``Title: 0.900000, avg: 0.700000`` values.

    Lines are numbered in code point order of the key, so month 10 sorts
    before month 2; the numbering is spread over key prefixes.
    """
    numbered = ordered_ids(report_lines(stats), "report_key", "line_no")
    return numbered.select("line_no", "report_key", "report_value")


def report_preview(stats: DataFrame, n: int = 100) -> DataFrame:
    """The first ``n`` report lines in key order."""
    return top_k(report_lines(stats), n, [F.col("report_key")], "line_no").select(
        "line_no", "report_key", "report_value")


def write_monthly_report(report: DataFrame, path: str) -> None:
    """Write ``key<TAB>value`` lines in line order, replacing earlier output."""
    write_kv_report(report, "report_key", "report_value", path, order_by=[F.col("line_no")])


def feature_means(raw: DataFrame) -> DataFrame:
    """Per country and month: kept rows and the mean of each audio feature."""
    clean = clean_rows(raw, True, *FEATURE_COLUMNS)
    means = [F.avg(finite_or_null(c)).alias(f"mean_{c}") for c in FEATURE_COLUMNS]
    return clean.groupBy(*GROUP).agg(F.count(F.lit(1)).alias("rows"), *means)


def distinct_titles(clean: DataFrame) -> DataFrame:
    """Per country and month: kept rows and distinct titles."""
    return clean.groupBy(*GROUP).agg(F.count(F.lit(1)).alias("rows"),
                                     F.countDistinct("title").alias("titles"))


def distinct_titles_approx(clean: DataFrame, relative_sd: float = 0.01) -> DataFrame:
    """Per country and month: kept rows and a HyperLogLog++ estimate of distinct titles."""
    return clean.groupBy(*GROUP).agg(
        F.count(F.lit(1)).alias("rows"),
        F.approx_count_distinct("title", relative_sd).cast("double").alias("estimated_titles"))


def monthly_quantiles(clean: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per country and month: approximate median and 90th percentile of the score.

    The estimates are scores of the group whose rank is within
    ``rows / accuracy`` of the exact rank.
    """
    q = F.percentile_approx("score", [0.5, 0.9], accuracy)
    return (clean.groupBy(*GROUP).agg(F.count(F.lit(1)).alias("rows"), q.alias("q"))
            .select(*GROUP, "rows", F.col("q")[0].alias("median_score"),
                    F.col("q")[1].alias("p90_score")))


def song_days(raw: DataFrame) -> DataFrame:
    """Per country and title: chart days, first and last date, best rank and rows."""
    clean = clean_rows(raw, True, "daily_rank")
    return clean.groupBy("country", "title").agg(
        F.countDistinct("snapshot_date").alias("days"),
        F.min("snapshot_date").alias("first_date"),
        F.max("snapshot_date").alias("last_date"),
        F.min(integer_or_null("daily_rank")).alias("best_rank"),
        F.count(F.lit(1)).alias("rows"))


def top_titles_per_country(clean: DataFrame, k: int = 10) -> DataFrame:
    """Per country, the ``k`` titles with the most kept rows, ties by smaller title."""
    counts = clean.groupBy("country", "title").agg(F.count(F.lit(1)).alias("rows"))
    ranked = top_k_per_group(counts, ["country"], k, [F.col("rows").desc(), F.col("title").asc()])
    return ranked.select("country", "rank", "title", "rows")


def title_streaks(clean: DataFrame) -> DataFrame:
    """Per country and title: the longest run of consecutive calendar days on the chart.

    Only dates that are real calendar dates (``yyyy-MM-dd``) take part.
    Consecutive days share ``date - position``, so each run is one group
    (gaps and islands). The window over a (country, title) holds one row
    per distinct chart day, a size set by the calendar, not by the rows.
    Returns (country, title, chart_days, longest_streak, streak_start, streak_end).
    """
    days = (clean.select("country", "title", F.try_to_date("snapshot_date", "yyyy-MM-dd").alias("day"))
            .where(F.col("day").isNotNull()).distinct())
    pos = F.row_number().over(Window.partitionBy("country", "title").orderBy("day"))
    runs = (days.withColumn("_run", F.date_sub("day", pos))
            .groupBy("country", "title", "_run")
            .agg(F.count(F.lit(1)).alias("length"), F.min("day").alias("start"), F.max("day").alias("end")))
    longest = F.max(F.struct(F.col("length"), (-F.datediff("start", F.lit("1970-01-01"))).alias("_neg"),
                             F.col("start"), F.col("end")))
    return (runs.groupBy("country", "title")
            .agg(F.sum("length").alias("chart_days"), longest.alias("_best"))
            .select("country", "title", "chart_days",
                    F.col("_best.length").alias("longest_streak"),
                    F.col("_best.start").alias("streak_start"), F.col("_best.end").alias("streak_end")))


# -- runs over a folder of tables --------------------------------------------

def _raw(spark: SparkSession, tables_dir: str, *cols: str) -> DataFrame:
    return spread(read_table(spark, tables_dir, CHART_TABLE).select(*cols))


_CORE = ("name", "country", "snapshot_date", "danceability")


def run_chart_clean_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return clean_rows(_raw(spark, tables_dir, *_CORE))


def run_chart_rejected_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the rows that cleaning drops to a quarantine folder, and return them as written."""
    raw, path = _raw(spark, tables_dir, *_CORE), new_work_dir(spark, "chart_rejected_rows") + "/rows"
    log.info("rows set aside: %s", write_rejected_rows(raw, path))
    return spark.read.schema(rejected_rows(raw).schema).parquet(path)


def run_chart_monthly_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return monthly_stats(clean_rows(_raw(spark, tables_dir, *_CORE)))


def run_chart_monthly_stats_keep_hash(spark: SparkSession, tables_dir: str) -> DataFrame:
    return monthly_stats(clean_rows(_raw(spark, tables_dir, *_CORE), drop_hash=False))


def run_chart_monthly_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the monthly report, one key and value a line, and return its lines."""
    report = monthly_report(run_chart_monthly_stats(spark, tables_dir)).checkpoint()
    write_kv_report(report, "report_key", "report_value", new_work_dir(spark, "chart_monthly_report") + "/report", order_by=["line_no"])
    return report


def run_chart_report_preview(spark: SparkSession, tables_dir: str, n: int = 100) -> DataFrame:
    return report_preview(run_chart_monthly_stats(spark, tables_dir), n)


def run_chart_monthly_feature_means(spark: SparkSession, tables_dir: str) -> DataFrame:
    return feature_means(_raw(spark, tables_dir, *_CORE, *FEATURE_COLUMNS))


def run_chart_distinct_titles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return distinct_titles(clean_rows(_raw(spark, tables_dir, *_CORE)))


def run_chart_distinct_titles_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    return distinct_titles_approx(clean_rows(_raw(spark, tables_dir, *_CORE)))


def run_chart_monthly_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return monthly_quantiles(clean_rows(_raw(spark, tables_dir, *_CORE)))


def run_chart_song_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    return song_days(_raw(spark, tables_dir, *_CORE, "daily_rank"))


def run_chart_top_titles_per_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    return top_titles_per_country(clean_rows(_raw(spark, tables_dir, *_CORE)))


def country_overlap(rows: DataFrame) -> DataFrame:
    """Per month, how many titles each two countries share: year, month, country_a, country_b, shared_titles."""
    titles = rows.select("year", "month", "title", "country").distinct()
    other = titles.withColumnRenamed("country", "country_b")
    return (titles.withColumnRenamed("country", "country_a").join(other, ["year", "month", "title"])
            .where("country_a < country_b").groupBy("year", "month", "country_a", "country_b")
            .agg(F.count("*").alias("shared_titles")))


def run_chart_country_overlap(spark: SparkSession, tables_dir: str) -> DataFrame:
    return country_overlap(clean_rows(_raw(spark, tables_dir, *_CORE)))


def run_chart_title_streaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    return title_streaks(clean_rows(_raw(spark, tables_dir, *_CORE)))


def chart_report_files(spark: SparkSession, input_path: str, output_path: str) -> DataFrame:
    """Read chart CSV files, compute the monthly statistics and write the report."""
    stats = monthly_stats(clean_rows(read_chart_csv(spark, input_path)))
    report = monthly_report(stats)
    write_monthly_report(report, output_path)
    return report


# -- reference SQL (DuckDB) over the tables registered as views ----------------

CLEAN_ROWS_SQL = r"""
SELECT CASE WHEN country IS NULL OR regexp_full_match(country, '[\x00-\x20]*') THEN 'GLOBAL'
            ELSE country END AS country,
       TRY_CAST(substr(snapshot_date, 1, 4) AS INTEGER) AS year,
       TRY_CAST(substr(snapshot_date, 6, 2) AS INTEGER) AS month,
       snapshot_date,
       replace(coalesce(name, ''), '#', '') AS title,
       TRY_CAST(danceability AS DOUBLE) AS score
FROM chart_snapshots
WHERE snapshot_date IS NOT NULL AND NOT regexp_full_match(snapshot_date, '[\x00-\x20]*')
  AND danceability IS NOT NULL AND NOT regexp_full_match(danceability, '[\x00-\x20]*')
  AND length(snapshot_date) >= 7
  AND regexp_full_match(substr(snapshot_date, 1, 4), '[+-]?[0-9]+')
  AND regexp_full_match(substr(snapshot_date, 6, 2), '[+-]?[0-9]+')
  AND regexp_full_match(danceability, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
  AND isfinite(TRY_CAST(danceability AS DOUBLE))
"""

MONTHLY_STATS_SQL = f"""
SELECT country, year, month,
       min(title) FILTER (WHERE score = mx) AS best_song,
       any_value(mx) AS max_score, avg(score) AS avg_score
FROM (SELECT *, max(score) OVER (PARTITION BY country, year, month) AS mx FROM ({CLEAN_ROWS_SQL}))
GROUP BY country, year, month
"""

DISTINCT_TITLES_SQL = f"""
SELECT country, year, month, count(*) AS rows, count(DISTINCT title) AS titles
FROM ({CLEAN_ROWS_SQL}) GROUP BY country, year, month
"""

COUNTRY_OVERLAP_SQL = f"""
WITH t AS (SELECT DISTINCT year, month, title, country FROM ({CLEAN_ROWS_SQL}))
SELECT a.year, a.month, a.country AS country_a, b.country AS country_b, count(*) AS shared_titles
FROM t a JOIN t b ON a.year = b.year AND a.month = b.month AND a.title = b.title AND a.country < b.country
GROUP BY a.year, a.month, a.country, b.country
"""

TOP_TITLES_PER_COUNTRY_SQL = f"""
SELECT country, rank, title, rows FROM (
  SELECT country, title, rows,
         CAST(row_number() OVER (PARTITION BY country ORDER BY rows DESC, title) AS INTEGER) AS rank
  FROM (SELECT country, title, count(*) AS rows FROM ({CLEAN_ROWS_SQL}) GROUP BY country, title))
WHERE rank <= 10
"""

REJECTED_ROWS_SQL = r"""
SELECT name, country, snapshot_date, danceability, reason FROM (
  SELECT *, CASE
    WHEN snapshot_date IS NULL OR regexp_full_match(snapshot_date, '[\x00-\x20]*') THEN 'blank_date'
    WHEN danceability IS NULL OR regexp_full_match(danceability, '[\x00-\x20]*') THEN 'blank_score'
    WHEN length(snapshot_date) < 7 THEN 'short_date'
    WHEN NOT regexp_full_match(substr(snapshot_date, 1, 4), '[+-]?[0-9]+')
      OR NOT regexp_full_match(substr(snapshot_date, 6, 2), '[+-]?[0-9]+') THEN 'bad_date'
    WHEN NOT regexp_full_match(danceability, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
      OR NOT isfinite(TRY_CAST(danceability AS DOUBLE)) THEN 'bad_score'
  END AS reason FROM chart_snapshots)
WHERE reason IS NOT NULL
"""

TITLE_STREAKS_SQL = f"""
WITH d AS (
  SELECT DISTINCT country, title, TRY_CAST(try_strptime(snapshot_date, '%Y-%m-%d') AS DATE) AS day
  FROM ({CLEAN_ROWS_SQL})
  WHERE TRY_CAST(try_strptime(snapshot_date, '%Y-%m-%d') AS DATE) IS NOT NULL),
r AS (
  SELECT country, title, day,
         day - CAST(row_number() OVER (PARTITION BY country, title ORDER BY day) AS INTEGER) AS run
  FROM d),
g AS (
  SELECT country, title, run, count(*) AS length, min(day) AS start, max(day) AS "end"
  FROM r GROUP BY country, title, run)
SELECT country, title, sum(length) AS chart_days,
       arg_max(length, struct_pack(l := length, s := -epoch(start))) AS longest_streak,
       arg_max(start, struct_pack(l := length, s := -epoch(start))) AS streak_start,
       arg_max("end", struct_pack(l := length, s := -epoch(start))) AS streak_end
FROM g GROUP BY country, title
"""

_FINITE_SQL = ("CASE WHEN regexp_full_match({c}, '[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?') "
               "AND isfinite(TRY_CAST({c} AS DOUBLE)) THEN TRY_CAST({c} AS DOUBLE) END")

FEATURE_MEANS_SQL = f"""
WITH k AS ({CLEAN_ROWS_SQL.replace("FROM chart_snapshots", "FROM chart_snapshots_features")})
SELECT country, year, month, count(*) AS rows,
""" + ",\n".join(f"       avg({_FINITE_SQL.format(c=c)}) AS mean_{c}" for c in FEATURE_COLUMNS) + """
FROM k GROUP BY country, year, month
"""
FEATURE_MEANS_SQL = FEATURE_MEANS_SQL.replace(
    "SELECT CASE WHEN country IS NULL", "SELECT " + ", ".join(FEATURE_COLUMNS) + ", CASE WHEN country IS NULL"
).replace("FROM chart_snapshots_features", "FROM chart_snapshots")

SONG_DAYS_SQL = f"""
WITH k AS ({CLEAN_ROWS_SQL.replace("SELECT CASE WHEN country IS NULL", "SELECT daily_rank, CASE WHEN country IS NULL")})
SELECT country, title, count(DISTINCT snapshot_date) AS days, min(snapshot_date) AS first_date,
       max(snapshot_date) AS last_date,
       min(CASE WHEN regexp_full_match(daily_rank, '[+-]?[0-9]+') THEN TRY_CAST(daily_rank AS INTEGER) END)
         AS best_rank,
       count(*) AS rows
FROM k GROUP BY country, title
"""

MONTHLY_STATS_KEEP_HASH_SQL = MONTHLY_STATS_SQL.replace(
    "replace(coalesce(name, ''), '#', '') AS title", "coalesce(name, '') AS title")

_REPORT_LINES_SQL = f"""
SELECT country || ': ' || CAST(year AS VARCHAR) || '-' || CAST(month AS VARCHAR) AS report_key,
       best_song || ': ' || printf('%.6f', round(CAST(max_score AS DECIMAL(38, 18)), 6)) || ', avg: '
         || printf('%.6f', round(avg_exact, 6)) AS report_value
FROM ({MONTHLY_STATS_SQL.replace("avg(score) AS avg_score",
                                 "avg(score) AS avg_score, avg(CAST(score_text AS DECIMAL(38, 18))) AS avg_exact")
      .replace("TRY_CAST(danceability AS DOUBLE) AS score", "TRY_CAST(danceability AS DOUBLE) AS score, "
               "danceability AS score_text")})
"""

MONTHLY_REPORT_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY report_key) AS INTEGER) AS line_no, report_key, report_value
FROM ({_REPORT_LINES_SQL})
"""

REPORT_PREVIEW_SQL = MONTHLY_REPORT_SQL + " ORDER BY line_no LIMIT 100"
