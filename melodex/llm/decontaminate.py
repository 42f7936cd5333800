"""Find benchmark passages in documents: a prefix-filtered containment join on word shingles.

An item is cut into windows of consecutive words. A document contains a window only if it contains every
shingle of it, so the window's rarest shingle is the whole prefix that a join needs. Shingles are counted
over all documents, each window is filed under its rarest one, and a document's shingles are looked up
there. A match fixes where the window would start; if it fits between the document's ends, its words are
compared one by one.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from melodex.llm.bytes import ALNUM, Words, sequence_hashes, slices
from melodex.llm.columns import add_columns, lists

WINDOW_WORDS = 10
SHINGLE_WORDS = 3
BLOCK_BYTES = 16 << 20
"""Bytes of item texts that one pass over the documents looks for; larger benchmarks take several passes."""


class _Windows:
    """The windows of a block of items, all of whose prefix shingles have the same number of words."""

    def __init__(self, width: int, words: np.ndarray, start: np.ndarray, length: np.ndarray, item: np.ndarray):
        self.width, self.words, self.start, self.length, self.item = width, words, start, length, item
        self.shingles = sequence_hashes(words, width)
        self.keys = np.unique(self.shingles[np.concatenate([start + k for k in range(int(length.max()) - width + 1)]).clip(max=len(self.shingles) - 1)])

    def order(self, counts: np.ndarray) -> None:
        """File each window under the rarest shingle in it, given how often documents hold each of `keys`."""
        rarity = counts[np.searchsorted(self.keys, self.shingles).clip(max=len(self.keys) - 1)]
        best, self.offset = np.full(len(self.start), np.iinfo(np.int64).max), np.zeros(len(self.start), np.int64)
        for k in range(int(self.length.max()) - self.width + 1):
            at = self.start + k
            rarer = (k + self.width <= self.length) & (rarity[at.clip(max=len(rarity) - 1)] < best)
            best[rarer], self.offset[rarer] = rarity[at[rarer]], k
        prefix = self.shingles[self.start + self.offset]
        by = np.argsort(prefix, kind="stable")
        self.start, self.length, self.item, self.offset = self.start[by], self.length[by], self.item[by], self.offset[by]
        self.keys, self.begin = np.unique(prefix[by], return_index=True)
        self.begin = np.append(self.begin, len(by))

    def occurrences(self, text: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """First word, length and item of every window that occurs in the texts."""
        shingles = sequence_hashes(text.hashes, self.width)
        at = np.searchsorted(self.keys, shingles).clip(max=len(self.keys) - 1)
        place = np.flatnonzero(self.keys[at] == shingles)
        low, sizes = self.begin[at[place]], self.begin[at[place] + 1] - self.begin[at[place]]
        window = np.repeat(low - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())
        place = np.repeat(place, sizes)
        first = place - self.offset[window]
        row = np.searchsorted(text.first, place, "right") - 1
        fits = (first >= text.first[row]) & (first + self.length[window] <= text.first[row + 1])
        first, window = first[fits], window[fits]
        for k in range(int(self.length.max())):
            inside = k < self.length[window]
            same = ~inside | (text.hashes[(first + k).clip(max=len(text.hashes) - 1)] == self.words[(self.start[window] + k).clip(max=len(self.words) - 1)])
            first, window = first[same], window[same]
        return first, self.length[window], self.item[window]


def _windows(texts: list[str | None], window_words: int) -> list[_Windows]:
    words = Words(pa.array(texts, pa.string()), ALNUM)
    sizes = np.diff(words.first)
    count = np.where(sizes > 0, np.maximum(sizes - window_words + 1, 1), 0)
    item = np.repeat(np.arange(len(texts)), count)
    start = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count) + words.first[item]
    length = np.minimum(sizes[item], window_words)
    widths = np.minimum(length, SHINGLE_WORDS)
    return [_Windows(int(w), words.hashes, start[widths == w], length[widths == w], item[widths == w]) for w in np.unique(widths)]


def _count_shingles(docs: DataFrame, text_column: str, groups: list[_Windows]) -> None:
    """Order each group's windows by how often all documents hold their shingles."""
    keys = docs.sparkSession.sparkContext.broadcast([(g.width, g.keys) for g in groups])

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = [np.zeros(len(k), np.int64) for _, k in keys.value]
        for rows in slices(batches, text_column):
            words = Words(rows.column(text_column), ALNUM)
            for (width, known), total in zip(keys.value, totals, strict=True):
                shingles = sequence_hashes(words.hashes, width)
                at = np.searchsorted(known, shingles).clip(max=len(known) - 1)
                total += np.bincount(at[known[at] == shingles], minlength=len(known))
        for group, total in enumerate(totals):
            at = np.flatnonzero(total)
            yield pa.RecordBatch.from_arrays([pa.array(np.full(len(at), group)), pa.array(at), pa.array(total[at])], ["part", "at", "n"])

    found = (docs.select(text_column).mapInArrow(count, "part long, at long, n long")
             .groupBy("part", "at").agg(F.sum("n").alias("n")).toPandas())  # at most a row for each shingle of the block
    for k, group in enumerate(groups):
        counts, own = np.zeros(len(group.keys), np.int64), found[found["part"] == k]
        counts[own["at"].to_numpy(np.int64)] = own["n"].to_numpy(np.int64)
        group.order(counts)


def find_benchmark(docs: DataFrame, items: DataFrame, *, text_column: str = "text", item_column: str = "item_id",
                   item_text_column: str = "text", window_words: int = WINDOW_WORDS) -> DataFrame:
    """Add n_words, n_hit, hit_spans (runs of hit words) and hit_items (sorted item ids) to each document.

    Words are runs of letters, digits and characters beyond ASCII, with A-Z in lower case. A window is
    `window_words` consecutive words of an item, or the whole of a shorter item; an item without words has
    none. Every word of an occurrence is hit. Null and empty texts have no words. Repeated items all count;
    an item with a null id counts as hit, but is not listed.
    """
    items = items.select(F.col(item_column).cast("string").alias("id"), F.col(item_text_column).alias("text"))
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    n_blocks = size // BLOCK_BYTES + 1
    found = docs
    for block in range(n_blocks):
        rows = items.where(F.pmod(F.xxhash64("text"), F.lit(n_blocks)) == block).collect()
        groups = _windows([r.text for r in rows], window_words)
        if groups:
            _count_shingles(docs, text_column, groups)
        index = docs.sparkSession.sparkContext.broadcast((groups, [r.id for r in rows]))
        found = add_columns(found, text_column, FIELDS, _marker(index, text_column, earlier=block > 0))
    return found


FIELDS = "n_words long, n_hit long, hit_spans array<struct<begin:long,end:long>>, hit_items array<string>"


def _marker(index: Broadcast, text_column: str, earlier: bool) -> Callable[[pa.RecordBatch], list[pa.Array]]:
    """Computes the columns of `find_benchmark` for a batch; with `earlier`, adds to what other blocks have found."""

    def mark(rows: pa.RecordBatch) -> list[pa.Array]:
        text = Words(rows.column(text_column), ALNUM)
        groups, ids = index.value
        steps = np.zeros(len(text.hashes) + 1, np.int64)
        pairs: set[tuple[int, str]] = set()
        for group in groups:
            first, length, item = group.occurrences(text)
            np.add.at(steps, first, 1)
            np.add.at(steps, first + length, -1)
            row = np.searchsorted(text.first, first, "right") - 1
            pairs.update((int(r), ids[i]) for r, i in np.unique(np.stack([row, item], 1), axis=0).tolist() if ids[i] is not None)
        if earlier:
            for r, (spans, names) in enumerate(zip(*(rows.column(c).to_pylist() for c in ("hit_spans", "hit_items")), strict=True)):
                pairs.update((r, name) for name in names)
                for span in spans:
                    steps[text.first[r] + span["begin"]] += 1
                    steps[text.first[r] + span["end"]] -= 1
        hit = np.cumsum(steps[:-1]) > 0
        before = np.append(0, np.cumsum(hit))
        edge = np.ones(len(hit) + 1, bool)
        edge[1:-1] = hit[1:] != hit[:-1]
        edge[text.first] = True
        edges = np.flatnonzero(edge)
        runs = np.flatnonzero(hit[edges[:-1]]) if len(hit) else np.zeros(0, int)
        begin, end = edges[runs], edges[runs + 1] if len(runs) else edges[runs]
        row = np.searchsorted(text.first, begin, "right") - 1
        spans = pa.StructArray.from_arrays([pa.array(begin - text.first[row]), pa.array(end - text.first[row])], ["begin", "end"])
        names = sorted(pairs)
        return [pa.array(np.diff(text.first)), pa.array(before[text.first[1:]] - before[text.first[:-1]]),
                lists(spans, np.bincount(row, minlength=rows.num_rows)),
                lists(pa.array([n for _, n in names], pa.string()), np.bincount([r for r, _ in names], minlength=rows.num_rows) if names else np.zeros(rows.num_rows, int))]

    return mark


def without_benchmark(docs: DataFrame, items: DataFrame) -> DataFrame:
    """The documents in which no window of any item occurs, with all their columns."""
    columns = [F.col(c).alias(f"__{k}") for k, c in enumerate(docs.columns)]  # so that none is replaced
    text = f"__{[c.lower() for c in docs.columns].index('text')}"
    found = find_benchmark(docs.select(*columns), items, text_column=text).where("n_hit = 0")
    return found.select(*(F.col(f"__{k}").alias(c) for k, c in enumerate(docs.columns)))


def run_benchmark_overlap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of each document consists of benchmark passages, and of which items."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    found = find_benchmark(docs, spark.read.parquet(f"{tables_dir}/benchmark.parquet"))
    return found.select("doc_id", "n_words", "n_hit", F.size("hit_items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("hit_items", ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"))
