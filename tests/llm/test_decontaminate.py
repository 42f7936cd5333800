"""Benchmark passages: hits equal a plain search for every window."""

import random
import re

from melodex.llm import decontaminate
from melodex.llm.decontaminate import find_benchmark


def brute(text, items, size=10):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    hit, found = set(), set()
    for item_id, item in items:
        own = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), item or ""))
        windows = [own[k : k + size] for k in range(max(1, len(own) - size + 1))] if own else []
        for window in windows:
            for k in range(len(words) - len(window) + 1):
                if words[k : k + len(window)] == window:
                    hit.update(range(k, k + len(window)))
                    if item_id is not None:
                        found.add(str(item_id))
    return len(words), len(hit), sorted(found), hit


def rows_and_items(seed=3):
    """Texts over few words, made up for the test, with items pasted in whole and in part."""
    rng = random.Random(seed)
    word = lambda: rng.choice(["a", "The", "é1", "zeta", "of", "Über", "x9", "mu", "nu", "pi"])
    items = [(k, " ".join(word() for _ in range(n))) for k, n in enumerate([14, 12, 10, 9, 3, 2, 30, 0, 11])]
    items += [(9, None), (10, items[0][1]), (None, items[1][1]), (11, "mu-nu")]
    docs = [(k, " ".join(word() for _ in range(rng.randrange(60)))) for k in range(40)]
    docs += [(40 + k, f"so it is... {t.upper()}\n{t} and on" if t else t) for k, (_, t) in enumerate(items)]
    docs += [(60, None), (61, ""), (62, " ".join(items[0][1].split()[2:]) + "!"), (62, "mu nu " * 4000)]
    return docs, items


def check(spark):
    docs, items = rows_and_items()
    frame = spark.createDataFrame([(*d, "own") for d in docs], "doc_id long, text string, N_HIT string").repartition(3)
    found = find_benchmark(frame, spark.createDataFrame(items, "item_id long, text string"))
    got = sorted((r.doc_id, r.n_words, r.n_hit, r.hit_items, [i for s in r.hit_spans for i in range(s.begin, s.end)]) for r in found.collect())
    want = sorted((d, *brute(t, items)[:3], sorted(brute(t, items)[3])) for d, t in docs)
    assert got == want


def test_equals_plain_search(spark):
    check(spark)


def test_several_blocks_of_items(spark, monkeypatch):
    monkeypatch.setattr(decontaminate, "BLOCK_BYTES", 200)
    check(spark)


def test_empty_tables(spark):
    docs, items = spark.createDataFrame([(1, "a b")], "doc_id long, text string"), spark.createDataFrame([], "item_id long, text string")
    assert [(r.n_words, r.n_hit, r.hit_items) for r in find_benchmark(docs, items).collect()] == [(2, 0, [])]
    assert find_benchmark(docs.limit(0), docs.withColumnRenamed("doc_id", "item_id")).collect() == []
