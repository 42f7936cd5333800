"""Removed passages equal those found by a table of all windows."""

import random
from collections import Counter

from melodex.llm.repeats import remove_repeats


def brute(texts, length):
    data = [(t or "").encode() for t in texts]
    seen = Counter(d[k : k + length] for d in data for k in range(len(d) - length + 1))
    out = []
    for d in data:
        gone = [False] * len(d)
        for k in range(len(d) - length + 1):
            if seen[d[k : k + length]] > 1:
                gone[k : k + length] = [True] * length
        spans = [k for k in range(len(d)) if gone[k] and (not k or not gone[k - 1])]
        out.append((len(spans), bytes(b for b, g in zip(d, gone, strict=True) if not g)))
    return out


def made_up_texts(length, seed=4):
    """Texts made up for the test: passages in many places, copies with edits, and periodic ones."""
    rng = random.Random(seed)
    text = lambda n: "".join(rng.choice("abcdé \n") for _ in range(n))
    passages = [text(rng.randrange(length - 20, 3 * length)) for _ in range(6)]
    texts = ["".join(rng.choice([text(rng.randrange(200)), rng.choice(passages)]) for _ in range(rng.randrange(6))) for _ in range(60)]
    for _ in range(40):
        copy = list(texts[rng.randrange(20)])
        for _ in range(rng.randrange(4)):
            if copy:
                copy[rng.randrange(len(copy))] = rng.choice("xyz")
        texts.append("".join(copy))
    return [*texts, None, "", "a" * (length - 1), "b" * (length + 3), "Wher. " * length, "Wher. " * 40 + text(300), texts[0]]


def check(spark, texts, length, **more):
    docs = spark.createDataFrame([(k, t, "own") for k, t in enumerate(texts)], "doc_id long, text string, Kept string").repartition(4)
    got = {r.doc_id: (len(r.removed), bytes(r.kept)) for r in remove_repeats(docs, length=length).collect()}
    assert [got[k] for k in range(len(texts))] == brute(texts, length)


def test_equals_table_of_windows(spark):
    check(spark, made_up_texts(60), 60)


def test_long_windows(spark):
    check(spark, made_up_texts(400, 9), 400)


def test_no_documents(spark):
    assert remove_repeats(spark.createDataFrame([], "doc_id long, text string")).collect() == []
