"""Rankings of sources and terms equal those of plain counting."""

import random
import re
from collections import Counter, defaultdict

from melodex.llm.divergence import source_divergence

COLUMNS = "text string, lang string, source string, value long, `Rank` string"


def brute(rows, least_docs=3, top_terms=200):
    counts, docs, groups = defaultdict(Counter), defaultdict(Counter), set()
    for text, lang, source in ((r[0] or "", r[1] or "", r[2] or "") for r in rows):
        groups.add((lang, source))
        terms = re.findall("[^\x00-\x40\x5b-\x60\x7b-\x7f]+", text)
        terms = [re.sub("[A-Z]", lambda m: m[0].lower(), t) for t in terms]
        counts[lang, source].update(terms)
        docs[lang].update(set(terms))
    result = set()
    for lang, source in groups:
        kept = [t for t, n in docs[lang].items() if n >= least_docs]

        def shares(count):
            size = sum(count[t] for t in kept) + len(kept)
            return {t: 1 + 10**9 * (count[t] + 1) // size for t in kept}

        p, q = shares(counts[lang, source]), shares(sum((c for (own, _), c in counts.items() if own == lang), Counter()))
        pair = []
        for own, other in groups:
            if own == lang and other != source:
                theirs = shares(counts[lang, other])
                pair.append((-sum((p[t] - theirs[t]) ** 2 // theirs[t] for t in kept), other.encode()))
        term = [(-((p[t] - q[t]) ** 2 // q[t]), t.encode()) for t in kept if counts[lang, source][t] and p[t] > q[t]]
        for part, found in (("pair", sorted(pair)), ("term", sorted(term)[:top_terms])):
            result |= {(lang, source, part, item.decode(), -value, k + 1) for k, (value, item) in enumerate(found)}
    return result


def made_up_rows(seed):
    """Rows made up for the test: terms of 1 to 40 bytes, some of exactly 8, 9, 16 and 17, and sources of odd names."""
    rng = random.Random(seed)
    terms = ["".join(rng.choice("abzAZéß漢") for _ in range(rng.choice([1, 2, 5, 8, 9, 15, 16, 17, 20, 40]))) for _ in range(60)]
    terms += ["a" * n for n in (7, 8, 9, 15, 16, 17, 300)]
    rows = []
    for _ in range(150):
        words = [terms[int(len(terms) * rng.random() ** 2)] for _ in range(rng.randrange(40))]
        rows.append(("".join(w + rng.choice([" ", "7", "\n", "@", "{"]) for w in words), rng.choice(["en", "de", None]), rng.choice(["a", "é", "", None, "b"])))
    return rows + rows[:9] + [(None, "en", "silent"), ("1 2 3", "xx", "a"), (None, "xx", None), ("lonely", "yy", "a"), ("long " * 50_000, "en", "b")]


def result(spark, rows, **options):
    docs = spark.createDataFrame([(*r, 1, "made up") for r in rows], COLUMNS).repartition(5)
    found = [tuple(r) for r in source_divergence(docs, **options).collect()]
    assert len(found) == len(set(found))
    return set(found)


def test_equals_plain_counting(spark):
    for seed in (1, 2):
        rows = made_up_rows(seed)
        assert result(spark, rows) == brute(rows)
    assert result(spark, rows, least_docs=9, top_terms=4) == brute(rows, 9, 4)


def test_tables_without_terms(spark):
    assert result(spark, []) == set()
    assert result(spark, [(None, None, None)]) == set()
    assert result(spark, [("a", "en", "x"), ("", "en", "y")]) == {("en", "x", "pair", "y", 0, 1), ("en", "y", "pair", "x", 0, 1)}
