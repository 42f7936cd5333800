"""The word index equals one made line by line, and a lookup reads one folder."""

from __future__ import annotations

import re
from collections import defaultdict

from pyspark.sql import functions as F

from melodex.plans import search_index
from melodex.sources.tables import read_table

BLANKS = bytes(range(0x21))


def positions_by_hand(lines):
    """The same index from the bytes of each line."""
    index = defaultdict(list)
    for book, offset, value in lines:
        data = value.encode()
        start, end = len(data) - len(data.lstrip(BLANKS)), len(data.rstrip(BLANKS))
        for word in re.finditer(rb"[^ \t\n\x0b\f\r]+", data[start:end]):
            index[word[0].decode(), book].append(offset + start + word.start())
    return {key: sorted(found) for key, found in index.items()}


def as_dict(index):
    rows = index.collect()
    found = {(r.word, r.book): r.positions for r in rows}
    assert len(found) == len(rows)
    return found


def test_odd_lines(spark):
    lines = [("a", 0, ""), ("a", 1, " \x01\t "), ("a", 9, "\x02 one\x01 \x01 é x  one\r\n"), ("a", 9, "one"), ("b", 7, "😀 " * 3000 + "\x85one two"),
             ("b", 90_000, "w" * 2500 + " " * 2500 + "one"), ("b", 99_000, " ".join("one" * (k % 3 + 1) for k in range(900)))]
    frame = spark.createDataFrame(lines, "book string, byte_offset long, value string")
    assert as_dict(search_index.search_index(frame)) == positions_by_hand(lines)
    assert search_index.search_index(frame.limit(0)).collect() == []


def test_lookup_reads_one_folder(spark, sf0001, scratch):
    index = search_index.search_index(read_table(spark, sf0001, "corpus_lines"))
    search_index.write_index(index, f"{scratch}/index")
    word = index.orderBy(F.size("positions").desc(), "word").first().word
    found = search_index.look_up(spark, f"{scratch}/index", word)
    assert as_dict(found) == as_dict(index.where(F.col("word") == word)) != {}
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert re.search(r"PartitionFilters: \[[^]]*\(bucket#\d+ = \d+\)", plan) and f"EqualTo(word,{word})" in plan
    assert search_index.look_up(spark, f"{scratch}/index", "no such word").collect() == []
