"""Reusable operators: dense ids, spreading small inputs, top-k."""

from __future__ import annotations

from pyspark.sql import functions as F

from melodex.operators.numbering import dense_ids
from melodex.operators.parallelism import spread


def test_dense_ids_are_consecutive_and_unique(spark):
    # Made-up values with repeats and a null.
    df = spark.createDataFrame([(f"v{i % 37}",) for i in range(500)] + [(None,)], "v string")
    ids = dense_ids(df, "v", "id", buckets=7).collect()
    assert sorted(r.id for r in ids) == list(range(37))
    assert len({r.v for r in ids}) == 37


def test_spread_leaves_wide_inputs_alone(spark):
    wide = spark.range(1000).repartition(spark.sparkContext.defaultParallelism + 1)
    assert spread(wide) is wide
    narrow = spark.range(1000).coalesce(1)
    assert spread(narrow).rdd.getNumPartitions() == spark.sparkContext.defaultParallelism
    assert spread(narrow).agg(F.sum("id")).first()[0] == sum(range(1000))


def test_ordered_ids_follow_code_point_order(spark):
    from melodex.operators.numbering import ordered_ids
    # Made-up keys of different lengths and shared prefixes, including non-ASCII text.
    keys = ["GR: 2024-10", "GR: 2024-2", "GR: 2024-1", "G", "A: 1", "Ω: 3", "GLOBAL: 2023-12", "AB: 9", ""]
    df = spark.createDataFrame([(k,) for k in keys], "k string")
    got = [r.k for r in ordered_ids(df, "k", "n").orderBy("n").collect()]
    assert got == sorted(keys, key=lambda s: s.encode("utf-8"))
    assert sorted(r.n for r in ordered_ids(df, "k", "n").collect()) == list(range(1, len(keys) + 1))
