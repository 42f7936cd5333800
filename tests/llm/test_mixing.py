"""Source mixes: targets, exact totals, and quotas that follow the hypergeometric distribution."""

import math
import re
from collections import Counter

from pyspark.sql import functions as F

from melodex.llm import mixing
from melodex.llm.mixing import mix, mixed_documents, shard_quotas, source_targets, word_count


def brute_targets(sizes):
    names = sorted(sizes, key=lambda s: (s is None, s))
    weight = {s: (5, 2, 1)[k % 3] for k, s in enumerate(names)}
    target, left = dict.fromkeys(names, 0.0), float(sum(sizes.values()))
    while left > 1e-6:
        open_ones = [s for s in names if target[s] < 3 * sizes[s] - 1e-9]
        share = left / sum(weight[s] for s in open_ones)
        for s in open_ones:
            target[s] += share * weight[s]
        left = 0.0
        for s in open_ones:
            left += max(0.0, target[s] - 3 * sizes[s])
            target[s] = min(target[s], 3.0 * sizes[s])
    return target


def test_targets(spark):
    for sizes in ({"a": 10, "b": 500, "c": 90, "é": 7, None: 40, "d": 0}, {"z": 5}, {"a": 100, "b": 1}):
        rows = source_targets(spark.createDataFrame(list(sizes.items()), "source string, source_size long")).collect()
        assert {r.source: round(r.target, 6) for r in rows} == {s: round(t, 6) for s, t in brute_targets(sizes).items()}


def test_quotas_are_drawn_without_replacement(spark):
    quotas = spark.createDataFrame([([30, 0, 50, 7],)], "quotas array<long>")
    left = Counter()
    for seed in range(0, 900, 3):
        rows = {r.shard: r.quotas for r in shard_quotas(quotas, 1, seed).collect()} if seed < 6 else {}
        if rows:
            assert [a + b for a, b in zip(rows[0], rows[1], strict=True)] == [30, 0, 50, 7] and sum(rows[0]) == 43
    many = spark.range(4000).select(F.col("id").alias("node"), F.lit(None).cast("array<long>").alias("quotas"))
    drawn = many.withColumn("quotas", F.expr("array(30L, 0L, 50L, 7L)")).select("node", F.expr(mixing._left_quotas(5)).alias("q")).where("node % 2 = 0")
    left = Counter(r.q[0] for r in drawn.collect())
    for k in range(11, 20):
        p = math.comb(30, k) * math.comb(57, 43 - k) / math.comb(87, 43)
        assert abs(left[k] / 2000 - p) < 5 * math.sqrt(p / 2000) + 0.002


def documents(spark):
    # texts made up for the test; one source holds a third of them, one a single long text
    rows = [(k, ["hot", "a", "b", None, "c"][max(0, k % 7 - 2)], " ".join(["w\n"] * (k * 37 % 90))) for k in range(600)]
    return spark.createDataFrame([*rows, (700, "one", "x  y " * 900), (701, "one", None), (702, "none", ""), (5, "a", "again")], "doc_id long, source string, text string")


def test_mix_meets_targets(spark, monkeypatch):
    monkeypatch.setattr(mixing, "SHARD_WORDS", 3000)
    monkeypatch.setattr(mixing, "BLOCK_WORDS", 300)
    docs = documents(spark)
    sized = docs.withColumn("size", word_count("text")).repartition(4)
    rows = mix(sized).collect()
    sizes, taken, target = Counter(), Counter(), {}
    for r in rows:
        assert r.size == len(re.findall(r"\S+", r.text or "")) and r.taken <= 3 * r.size and r.taken == sum(d.words for d in r.draws)
        sizes[r.source] += r.size
        taken[r.source] += r.taken
        target[r.source] = r.target
    assert all(abs(target[s] - t) < 1e-6 and abs(taken[s] - t) <= 1 for s, t in brute_targets(sizes).items())
    assert len({d.shard for r in rows for d in r.draws}) == 16
    assert sorted(map(str, mix(sized.repartition(2)).collect())) == sorted(map(str, rows))
    own = docs.withColumn("target", F.lit("mine")).withColumn("Draws", F.lit(7))
    copies = mixed_documents(own)
    assert copies.columns == own.columns
    got, texts, longest = Counter(), {(r.doc_id, r.text) for r in rows}, Counter()
    for r in rows:
        longest[r.source] = max(longest[r.source], r.size)
    for r in copies.collect():
        got[r.source] += len((r.text or "").split())
        assert (r.doc_id, r.text) in texts and r.target == "mine" and r.Draws == 7  # whole documents, and the caller's columns
    assert all(abs(got[s] - taken[s]) <= longest[s] / 2 for s in taken)


def test_no_documents(spark):
    empty = spark.createDataFrame([], "doc_id long, source string, text string")
    assert mixed_documents(empty).collect() == [] and mix(empty.withColumn("size", word_count("text"))).collect() == []
