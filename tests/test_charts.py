"""Chart statistics: cleaning rules, report format and reference SQL."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from melodex.functions import chart
from melodex.plans import charts
from tests.oracle import assert_same_rows, duck

# Hand-made chart rows covering each cleaning rule (titles and values are invented).
EDGE_CSV = '''"c0","name","c2","c3","c4","c5","country","snapshot_date","c8","c9","c10","c11","c12","danceability"
"","Zed","","","","","GR","2024-01-05","","","","","","0.9"
"","Amber, Too","","","","","GR","2024-01-06","","","","","","0.9"
"","Low","","","","","GR","2024-01-07","","","","","","0.3"
"","#1 Tune","","","","","GR","2024-10-01","","","","","","0.5"
"","Say ""Hi"", Bo","","","","","GR","2024-02-01","","","","","","0.25"
"","World","","","","","","2024-01-01","","","","","","0.8"
"","No date","","","","","GR","","","","","","","1.0"
"","Short date","","","","","GR","2024-1","","","","","","1.0"
"","No score","","","","","GR","2024-01-01","","","","","",""
"","Bad score","","","","","GR","2024-01-01","","","","","","n/a"
"","Not finite","","","","","GR","2024-01-01","","","","","","NaN"
"","Short row"
'''


@pytest.fixture(scope="module")
def edge_raw(spark, tmp_path_factory):
    d = tmp_path_factory.mktemp("chartcsv")
    (d / "chart.csv").write_text(EDGE_CSV, encoding="utf-8")
    return charts.read_chart_csv(spark, str(d))


def test_edge_report(edge_raw):
    stats = charts.monthly_stats(charts.clean_rows(edge_raw))
    got = [(r.report_key, r.report_value) for r in
           charts.monthly_report(stats).orderBy("line_no").collect()]
    assert got == [("GLOBAL: 2024-1", "World: 0.800000, avg: 0.800000"),
                   ("GR: 2024-1", "Amber, Too: 0.900000, avg: 0.700000"),
                   ("GR: 2024-10", "1 Tune: 0.500000, avg: 0.500000"),
                   ("GR: 2024-2", 'Say "Hi", Bo: 0.250000, avg: 0.250000')]


def test_edge_rejections_cover_the_rest(edge_raw):
    reasons = sorted(r.reason for r in charts.rejected_rows(edge_raw).collect())
    assert reasons == ["bad_date", "bad_score", "bad_score", "blank_date", "blank_date",
                       "blank_score", "short_date"]
    # header row: date "snapshot_date" is long enough, "snap" is not an integer
    assert charts.clean_rows(edge_raw).count() + len(reasons) == edge_raw.count()


def test_report_written_in_line_order(spark, edge_raw, scratch):
    stats = charts.monthly_stats(charts.clean_rows(edge_raw))
    out = os.path.join(scratch, "report")
    charts.write_monthly_report(charts.monthly_report(stats), out)
    lines = []
    for p in sorted(f for f in os.listdir(out) if f.startswith("part-")):
        with open(os.path.join(out, p), encoding="utf-8") as fh:
            lines.extend(fh.read().split("\n")[:-1])
    assert lines[0] == "GLOBAL: 2024-1\tWorld: 0.800000, avg: 0.800000"
    assert lines[2].startswith("GR: 2024-10\t")


def test_six_decimals_round_half_away_from_zero(spark):
    from melodex.functions.chart import six_decimals
    got = spark.createDataFrame([(0.0078125,), (0.0000005,), (0.7000000000000001,)], "x double") \
        .select(six_decimals("x").alias("s")).collect()
    assert [r.s for r in got] == ["0.007813", "0.000001", "0.700000"]


def test_csv_round_trip_matches_table(spark, sf001, scratch):
    raw = spark.read.parquet(os.path.join(sf001, "chart_snapshots.parquet"))
    from melodex.sources.files import write_csv
    out = os.path.join(scratch, "csv")
    write_csv(raw.select(*charts.CHART_FIELDS.values()), out, header=True)
    back = charts.read_chart_csv(spark, out)
    a = charts.monthly_stats(charts.clean_rows(back))
    b = charts.run_chart_monthly_stats(spark, sf001)
    def rounded(df):
        return sorted(tuple(round(v, 9) if isinstance(v, float) else v for v in r) for r in df.collect())
    assert rounded(a) == rounded(b)


@pytest.mark.parametrize("run,sql", [
    (charts.run_chart_clean_rows, charts.CLEAN_ROWS_SQL),
    (charts.run_chart_monthly_stats, charts.MONTHLY_STATS_SQL),
    (charts.run_chart_distinct_titles, charts.DISTINCT_TITLES_SQL),
    (charts.run_chart_top_titles_per_country, charts.TOP_TITLES_PER_COUNTRY_SQL),
    (charts.run_chart_rejected_rows, charts.REJECTED_ROWS_SQL),
    (charts.run_chart_title_streaks, charts.TITLE_STREAKS_SQL),
    (charts.run_chart_monthly_stats_keep_hash, charts.MONTHLY_STATS_KEEP_HASH_SQL),
    (charts.run_chart_monthly_report, charts.MONTHLY_REPORT_SQL),
    (charts.run_chart_report_preview, charts.REPORT_PREVIEW_SQL),
    (charts.run_chart_monthly_feature_means, charts.FEATURE_MEANS_SQL),
    (charts.run_chart_song_days, charts.SONG_DAYS_SQL),
])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_matches_reference_sql(spark, data_root, run, sql, scale):
    tables = os.path.join(data_root, scale)
    if not os.path.isdir(tables):
        pytest.skip(f"no {scale} tables")
    assert_same_rows(run(spark, tables), duck(tables), sql)


def test_half_way_means_round_away_from_zero(spark):
    # Made-up scores whose exact mean, 0.5808125, lies half-way between two six-decimal values.
    rows = [("GR", 2024, 1, "2024-01-01", f"T{i}", v) for i, v in enumerate([0.848, 0.3136250])]
    clean = spark.createDataFrame(rows, "country string, year int, month int, snapshot_date string, "
                                        "title string, score double")
    line = charts.monthly_report(charts.monthly_stats(clean)).first()
    assert line.report_value == "T0: 0.848000, avg: 0.580813"


def test_keep_hash_differs_only_in_best_song(spark, sf001):
    a = charts.run_chart_monthly_stats(spark, sf001)
    b = charts.run_chart_monthly_stats_keep_hash(spark, sf001)
    ka = {(r.country, r.year, r.month): (r.max_score, round(r.avg_score, 12)) for r in a.collect()}
    kb = {(r.country, r.year, r.month): (r.max_score, round(r.avg_score, 12)) for r in b.collect()}
    assert ka == kb


def test_preview_is_prefix_of_report(spark, sf001):
    full = [tuple(r) for r in charts.run_chart_monthly_report(spark, sf001).orderBy("line_no").collect()]
    prev = [tuple(r) for r in charts.run_chart_report_preview(spark, sf001).orderBy("line_no").collect()]
    assert prev == full[:100]


def test_quantiles_within_rank_bound(spark, sf001):
    clean = charts.run_chart_clean_rows(spark, sf001)
    scores = {}
    for r in clean.select("country", "year", "month", "score").collect():
        scores.setdefault((r.country, r.year, r.month), []).append(r.score)
    for r in charts.run_chart_monthly_quantiles(spark, sf001).collect():
        vals = sorted(scores[(r.country, r.year, r.month)])
        n = len(vals)
        assert r.rows == n
        for q, est in ((0.5, r.median_score), (0.9, r.p90_score)):
            ranks = [i + 1 for i, v in enumerate(vals) if v == est]
            exact = max(1, -(-int(q * n * 1000) // 1000))
            assert ranks and min(abs(k - exact) for k in ranks) <= max(1, 0.01 * n)


def test_distinct_titles_approx_bound(spark, sf001):
    exact = {(r.country, r.year, r.month): r.titles for r in charts.run_chart_distinct_titles(spark, sf001).collect()}
    for r in charts.run_chart_distinct_titles_approx(spark, sf001).collect():
        e = exact[(r.country, r.year, r.month)]
        assert abs(r.estimated_titles - e) <= 0.05 * e


def test_feature_means_and_song_days_run(spark, sf001):
    fm = charts.run_chart_monthly_feature_means(spark, sf001)
    assert fm.columns[:4] == ["country", "year", "month", "rows"]
    sd = charts.run_chart_song_days(spark, sf001)
    r = sd.agg(F.sum("rows")).first()[0]
    assert r == charts.run_chart_clean_rows(spark, sf001).count()


def test_write_rejected_rows_counts(spark, edge_raw, scratch):
    path = os.path.join(scratch, "rejected")
    counts = charts.write_rejected_rows(edge_raw, path)
    assert counts == {"blank_date": 2, "blank_score": 1, "short_date": 1, "bad_date": 1, "bad_score": 2}
    assert spark.read.parquet(path).count() == 7


def test_title_streaks_edge(spark):
    # Made-up chart days: a 3-day run, a gap, a 3-day run; the earlier run wins the tie.
    days = ["2024-01-01", "2024-01-02", "2024-01-03", "2024-01-05", "2024-01-06", "2024-01-07",
            "2024-01-07", "2024-02-3x"]
    rows = [("GR", 2024, 1, d, "Song", 0.5) for d in days]
    clean = spark.createDataFrame(rows, "country string, year int, month int, snapshot_date string, "
                                        "title string, score double")
    r = charts.title_streaks(clean).first()
    assert (r.chart_days, r.longest_streak, str(r.streak_start), str(r.streak_end)) == \
        (6, 3, "2024-01-01", "2024-01-03")


def test_fields_that_end_in_a_line_break_are_no_numbers(spark):
    # values made up for the test
    rows = spark.createDataFrame([("0.5\r", "2024-1\r"), ("0.5\n", "2024-1\n"), ("0.5", "2024-10")], "score string, date string")
    got = rows.select(chart.finite_or_null("score"), chart.month_of("date")).collect()
    assert [tuple(r) for r in got] == [(None, None), (None, None), (0.5, 10)]


def test_means_of_tiny_and_huge_scores(spark):
    rows = spark.createDataFrame([("a", 3e-20), ("b", 9e19), ("b", 9e19)], "k string, score double")
    got = dict(map(tuple, rows.groupBy("k").agg(charts.exact_mean("score")).collect()))
    assert got == {"a": 3e-20, "b": 9e19}
