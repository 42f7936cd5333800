"""The best inner products equal those of comparing everything."""

import math
import random

import pytest
from pyspark.sql import functions as F

from melodex.llm import top_products as module
from melodex.llm import vectors
from melodex.llm.top_products import top_products

COLUMNS = "vec_id long, embedding array<double>, score string"


def whole(vector, scale):
    if vector is None or any(x is None or not math.isfinite(x) for x in vector):
        return None
    return [math.floor(scale * x) for x in vector]


def brute(rows, size, every, scale=64):
    rows = [(k, whole(v, scale)) for k, v in rows]
    rows = [(k, v) for k, v in rows if v is not None]
    found = []
    for k, v in rows:
        if k % every == 0:
            scores = sorted((-max(min(sum(a * b for a, b in zip(v, w)), 2**63 - 1), -(2**63)), other) for other, w in rows if other != k)
            found += [(k, rank + 1, other, -score) for rank, (score, other) in enumerate(scores[:size])]
    return sorted(found)


def made_up_rows(seed, count=400, width=9):
    """Vectors made up for the test: of many lengths, near copies, equal ones, and some that are no vectors."""
    rng = random.Random(seed)
    rows = [(k, [rng.gauss(0, 1) * rng.choice([0.1, 1, 5]) / (i + 1) for i in range(width)]) for k in range(count)]
    rows += [(count + k, rows[7][1]) for k in range(60)]
    rows += [(1000 + k, [x + rng.gauss(0, 0.01) for x in rows[8][1]]) for k in range(30)]
    rows += [(2000, None), (2010, [1.0, None]), (2020, [math.nan] * 3), (2030, [math.inf]), (2040, []), (2050, [1.0, -1.0]), (20, rows[3][1]), (-30, rows[4][1])]
    return rng.sample(rows, len(rows))


@pytest.fixture
def small_blocks(monkeypatch):
    for name, value in (("QUERY_ROWS", 16), ("BLOCK_ROWS", 50)):
        monkeypatch.setattr(module, name, value)
    monkeypatch.setattr(module, "_STEP", 20)
    monkeypatch.setattr(vectors, "STRIPES", 3)


def result(spark, rows, size, every, **options):
    frame = spark.createDataFrame([(*r, "made up") for r in rows], COLUMNS).repartition(4)
    return sorted(tuple(r) for r in top_products(frame, F.col("vec_id") % every == 0, size=size, **options).collect())


def test_equals_comparing_everything(spark, small_blocks):
    for seed, size in ((1, 5), (2, 20)):
        rows = made_up_rows(seed)
        assert result(spark, rows, size, 10) == brute(rows, size, 10)


def test_one_large_block(spark):
    rows = made_up_rows(3)
    assert result(spark, rows, 7, 10) == brute(rows, 7, 10)


def test_long_vectors_are_exact(spark):
    rng = random.Random(4)
    for factor in (1e3, 1e7, 1e8):
        rows = [(k, [rng.uniform(-factor, factor) for _ in range(5)]) for k in range(60)] + [(90, [1e30, 0.0])]
        assert result(spark, rows, 6, 10) == brute(rows, 6, 10)


def test_few_rows(spark):
    assert result(spark, [], 3, 10) == []
    assert result(spark, [(10, [1.0])], 3, 10) == []
    assert result(spark, [(1, [1.0])], 3, 10) == []
    assert result(spark, [(10, [1.0]), (11, [-2.0])], 3, 10) == [(10, 1, 11, -64 * 128)]
