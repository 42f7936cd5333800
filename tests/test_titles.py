"""Matches of listened titles equal a comparison with every catalog name."""

from __future__ import annotations

import random

from melodex.plans import listens, titles
from melodex.sources.tables import read_table

BLANKS = "".join(map(chr, range(0x21)))


def edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        before, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            before, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, before + (x != y))
    return row[-1]


def match_by_hand(song, names):
    plain = song.strip(BLANKS).lower()
    near = ((name, name.strip(BLANKS).lower()) for name in names)
    found = [(edits(plain, other), name) for name, other in near if abs(len(plain) - len(other)) <= 2]
    return min(((d, name) for d, name in found if d <= 2 and 5 * d <= len(plain)), default=(None, None))[::-1]


def assert_matches(resolved, sent, names):
    rows = resolved.collect()
    assert {r.song: r.listens for r in rows} == sent and len(rows) == len(sent)
    assert {r.song: (r.catalog_title, r.distance) for r in rows} == {song: match_by_hand(song, names) for song in sent}


def test_equals_all_comparisons(spark, sf001):
    catalog = read_table(spark, sf001, "song_catalog")
    sent = listens.run_unmatched_listens(spark, sf001).collect()
    names = {r.name for r in catalog.select("name").collect()} - {None}
    assert_matches(titles.run_resolve_listen_titles(spark, sf001), {r.song: r.listens for r in sent}, names)


def test_made_up_titles(spark):
    """Random titles of two letters lie close together; some are long, blank or not ASCII."""
    rng = random.Random(5)
    names = {"".join(rng.choices("ab", k=rng.choice([0, 1, 4, 5, 9, 10, 11, 19, 20, 21, 22, 30]))) for _ in range(250)}
    names |= {"Ünder 😀 Pressure", " Ünder 😀 pressure", "x" * 3000, "Love", "love "}
    sent = {}
    for name in sorted(names)[::2] + ["Ünder 😀 Pressure", "x" * 3000, "love"]:
        changed = list(name)
        for _ in range(rng.randrange(4)):
            at = rng.randrange(len(changed) + 1)
            changed[at:at + rng.randrange(2)] = rng.choice(["", "a", "B", "é"])
        sent[rng.choice(["", "\t", "  "]) + "".join(changed)] = rng.randrange(1, 9)
    catalog = spark.createDataFrame([(n,) for n in [*names, *sorted(names)[:9], None]], "name string")
    assert_matches(titles.resolve_titles(spark.createDataFrame(list(sent.items()), "song string, listens long"), catalog), sent, names)
    assert titles.resolve_titles(spark.createDataFrame([("a", 1)], "song string, listens long"), catalog.limit(0)).first().distance is None
