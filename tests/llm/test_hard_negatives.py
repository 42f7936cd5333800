"""Hard negatives equal those of comparing everything, and the tree covers its rows."""

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from melodex.llm import hard_negatives as module
from melodex.llm.hard_negatives import cover_tree, hard_negatives

COLUMNS = "vec_id long, embedding array<float>, label int, score string"


def brute(rows, every, positives=5, negatives=10):
    good = [(k, [math.floor(256 * x) for x in v], label) for k, v, label in rows
            if v is not None and label is not None and all(x is not None and math.isfinite(x) for x in v)]
    found = []
    for anchor, vector, label in good:
        if anchor % every:
            continue
        scored = sorted((-sum(a * b for a, b in zip(vector, v)), k, own == label) for k, v, own in good if k != anchor)
        for up, positive, _ in [s for s in scored if s[2]][:positives]:
            hard = [(k, -s) for s, k, same in scored if not same and 30 * -up <= 100 * -s <= 90 * -up][:negatives]
            found += [(anchor, positive, rank + 1, k, -up, s) for rank, (k, s) in enumerate(hard)]
    return sorted(found)


def made_up_rows(seed, count=500, width=6):
    """Vectors made up for the test: groups around centres, equal ones with and without the same label, and some that are no vectors."""
    rng = random.Random(seed)
    centres = [[rng.gauss(0, 1) for _ in range(width)] for _ in range(25)]
    near = lambda centre, spread: [float(np.float32(x + rng.gauss(0, spread))) for x in centre]
    rows = [(k, near(rng.choice(centres), rng.choice([0.01, 0.3])), rng.randrange(4)) for k in range(count)]
    rows += [(count + k, rows[5][1], rng.randrange(2)) for k in range(80)]
    rows += [(1000, None, 1), (1010, [1.0, None], 1), (1020, [math.nan], 1), (1030, [1.0], None), (1040, [], 2), (1050, [0.5, 0.5], 9), (10, rows[20][1], 1)]
    return rng.sample(rows, len(rows))


def result(spark, rows, every):
    frame = spark.createDataFrame([(*r, "made up") for r in rows], COLUMNS).repartition(4)
    return sorted(tuple(r) for r in hard_negatives(frame, F.col("vec_id") % every == 0).collect())


@pytest.mark.parametrize("block_rows", [60, 8192])
def test_equals_comparing_everything(spark, monkeypatch, block_rows):
    monkeypatch.setattr(module, "BLOCK_ROWS", block_rows)
    monkeypatch.setattr(module, "QUERY_ROWS", block_rows)
    rows = made_up_rows(block_rows)
    assert result(spark, rows, 10) == brute(rows, 10)


def test_few_rows(spark):
    assert result(spark, [], 10) == []
    assert result(spark, [(10, [1.0], 1)], 10) == []
    assert result(spark, [(10, [1.0], 1), (11, [1.0], 1), (12, [0.5], 2), (13, [0.95], 3)], 10) == [(10, 11, 1, 12, 65536, 32768)]


def test_tree_covers_its_rows():
    rng = np.random.default_rng(1)
    vectors = np.round(np.repeat(rng.normal(size=(30, 4)), 40, 0) * 300 + rng.normal(size=(1200, 4)) * 9).astype(np.int64)
    order, levels = cover_tree(vectors)
    assert sorted(order) == list(range(1200)) and len(levels) > 2 and len(levels[-1]["start"]) > 10
    for level, above in zip(levels, levels[:1] + levels):
        ends = np.append(level["start"][1:], 1200)
        for start, end, radius, parent in zip(level["start"], ends, level["radius"], level["parent"]):
            assert np.linalg.norm(vectors[order[start:end]] - vectors[order[start]], axis=1).max() <= radius + 1e-6
            assert start >= above["start"][parent]
