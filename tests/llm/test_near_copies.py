"""Groups of near copies equal those of a comparison of all pairs."""

import random

from melodex.llm.components import connected_components
from melodex.llm.near_copies import keep_one_of_each, near_copies


def brute(docs):
    sets = []
    for _, text in docs:
        words = (text or "").encode().lower().split()  # bytes: only A-Z change, only ASCII white space separates
        sets.append({tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))} if words else set())
    group = list(range(len(docs)))
    for a in range(len(docs)):
        for b in range(a):
            both = len(sets[a] & sets[b])
            if both and 100 * both >= 80 * (len(sets[a]) + len(sets[b]) - both) and group[a] != group[b]:
                old, new = group[a], group[b]
                group = [new if g == old else g for g in group]
    least = {}
    for (doc_id, _), g in zip(docs, group, strict=True):
        least[g] = min(doc_id, least.get(g, doc_id))
    return sorted((d, len(s), least[g]) for (d, _), s, g in zip(docs, sets, group, strict=True))


def documents(seed=2):
    """Texts made up for the test: chains of edits, exact copies, a passage that many share, and odd rows."""
    rng = random.Random(seed)
    text = lambda n: [f"w{rng.randrange(400)}" for _ in range(n)]
    passage, docs = text(60), []
    for size in (5, 6, 30, 60, 90, 150, 300):
        base = text(size)
        for _ in range(12):
            docs.append(" ".join(base))
            if rng.random() < 0.7:
                base = [*base]
                base[rng.randrange(size)] = f"e{rng.randrange(99)}"
    docs += [" ".join(passage + text(rng.randrange(1, 40))) for _ in range(60)]
    docs += ["", None, " \n", "one", "ONE ", "one two", "É one", "é one", "x " * 30000, docs[0].upper()]
    rng.shuffle(docs)
    return [(k + 3, t) for k, t in enumerate(docs)]


def test_equals_all_pairs(spark):
    docs = documents()
    frame = spark.createDataFrame([(*d, 0) for d in docs], "doc_id long, text string, n int").repartition(5)
    got = near_copies(frame)
    assert sorted(map(tuple, got.collect())) == brute(docs)
    kept = keep_one_of_each(frame.union(frame.limit(50)))
    assert kept.columns == frame.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted({c for _, _, c in brute(docs)})


def test_components(spark):
    edges = [(k, k + 1) for k in range(40)] + [(100, 90), (90, 95), (7, 7), (100, 95)]
    got = {r.node: r.component for r in connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert got == {k: 0 for k in range(41)} | {90: 90, 95: 90, 100: 90}


def test_no_documents(spark):
    assert near_copies(spark.createDataFrame([], "doc_id long, text string")).collect() == []
