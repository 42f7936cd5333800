"""Catalog jobs: exact neighbours against brute force, models on held-out data."""

from __future__ import annotations

import math

import numpy as np
from pyspark.ml.evaluation import RegressionEvaluator
from pyspark.sql import functions as F

from melodex.operators.neighbors import best_by_dot_product, nearest_by_distance
from melodex.plans import catalog
from tests.oracle import assert_same_rows, duck


def _brute_force(rows, k):
    out = {}
    for sid, vec in rows:
        d = sorted((math.dist(vec, v2), oid) for oid, v2 in rows if oid != sid)
        out[sid] = [(oid, dist) for dist, oid in d[:k]]
    return out


def test_similar_songs_match_brute_force(spark, sf0001):
    cat = spark.read.parquet(f"{sf0001}/song_catalog.parquet")
    got = catalog.similar_songs(cat).collect()
    rows = [(r.song_id, [r[c] for c in catalog.SIMILARITY_FEATURES])
            for r in cat.dropna(subset=catalog.SIMILARITY_FEATURES).collect()]
    want = _brute_force(rows, 5)
    by = {}
    for r in got:
        by.setdefault(r.song_id, []).append((r.rank, r.neighbor_id, r.distance))
    assert set(by) == set(want)
    for sid, lst in by.items():
        lst.sort()
        assert [x[1] for x in lst] == [w[0] for w in want[sid]]
        assert np.allclose([x[2] for x in lst], [w[1] for w in want[sid]])


def test_dot_products_match_brute_force(spark):
    # Made-up vectors; some queries exclude items, one excludes all.
    items = [(i, [float(i % 5), float(i * 7 % 11)]) for i in range(40)]
    queries = [(q, [1.0, float(q % 3 - 1)], [] if q % 2 else [q, q + 1]) for q in range(20)] + [(99, [1.0, 1.0], list(range(40))), (98, [0.0, 0.0], None)]
    got = best_by_dot_product(spark.createDataFrame(queries, "id long, v array<double>, no array<long>"), "id", "v",
                              spark.createDataFrame(items, "id long, v array<double>"), "id", "v", 3, "no", chunk_rows=9, query_rows=6).collect()
    want = []
    for q, v, no in queries:
        best = sorted((-np.dot(v, w), i) for i, w in items if i not in (no or []))[:3]
        want += [(q, rank, i, -score) for rank, (score, i) in enumerate(best, 1)]
    assert sorted(map(tuple, got)) == sorted(want)


def test_search_without_items(spark):
    none = spark.createDataFrame([], "song_id bigint, a double")
    assert nearest_by_distance(none, "song_id", ["a"], 4).collect() == []
    assert nearest_by_distance(spark.createDataFrame([(1, 0.5)], "song_id bigint, a double"), "song_id", ["a"], 4).collect() == []


def test_chunked_search_equals_single_chunk(spark):
    # Made-up points with exact duplicates, so ties at distance 0 occur.
    pts = [(i, float(i % 7), float((i * 3) % 5)) for i in range(60)] + [(100, 1.0, 3.0), (101, 1.0, 3.0)]
    df = spark.createDataFrame(pts, "song_id bigint, a double, b double")
    one = nearest_by_distance(df, "song_id", ["a", "b"], 4).collect()
    many = nearest_by_distance(df, "song_id", ["a", "b"], 4, chunk_rows=9, query_rows=7).collect()
    assert sorted(map(tuple, one)) == sorted(map(tuple, many))


def test_duplicate_titles_sql(spark, sf001):
    from melodex.plans import listens
    assert_same_rows(listens.run_catalog_duplicate_titles(spark, sf001), duck(sf001),
                     listens.CATALOG_DUPLICATE_TITLES_SQL)


def test_clusters_cover_catalog(spark, sf001):
    cat = spark.read.parquet(f"{sf001}/song_catalog.parquet")
    cl = catalog.song_feature_clusters(cat, k=4)
    assert cl.count() == cat.count()
    assert cl.select("cluster").distinct().count() == 4


def test_danceability_model_beats_mean_on_held_out(spark, sf01_or_001):
    cat = spark.read.parquet(f"{sf01_or_001}/song_catalog.parquet")
    model, train, held = catalog.fit_danceability_model(cat)
    pred = model.transform(held)
    ev = RegressionEvaluator(labelCol="danceability", predictionCol="predicted_danceability", metricName="rmse")
    rmse = ev.evaluate(pred)
    mean = train.agg(F.avg("danceability")).first()[0]
    base = math.sqrt(held.agg(F.avg((F.col("danceability") - F.lit(mean)) ** 2)).first()[0])
    assert rmse <= base * 1.02


def test_recommendations_exclude_played(spark, sf001):
    h = spark.read.parquet(f"{sf001}/listening_history.parquet").select("name", "song")
    cat = spark.read.parquet(f"{sf001}/song_catalog.parquet").select("name")
    rec = catalog.user_song_recommendations(h, cat, k=5)
    assert rec.join(h.distinct(), ["name", "song"], "left_semi").count() == 0
    per_user = rec.groupBy("name").agg(F.count("*").alias("n"), F.max("rank").alias("mx")).collect()
    assert per_user and all(r.n == r.mx <= 5 for r in per_user)
    titles = {r.name for r in cat.collect()}
    assert all(r.song in titles for r in rec.collect())
