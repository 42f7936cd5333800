"""Audit how the sources of each language differ in their choice of words.

Terms are counted inside tasks without building strings. A term of up to 8 bytes is one unsigned 64-bit number,
one of up to 16 bytes is two; these are radix-sorted and their runs counted. Longer terms are sorted as bytes,
each length on its own. Only the counts of a slice of text leave a task, and Spark adds them up.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from melodex.llm.bytes import LETTERS, slices, word_spans
from melodex.llm.tables import Scratch, small_side

UNIT = 1_000_000_000
"""Shares are whole numbers of this many parts."""
_CELLS = 1 << 18


def _radix_order(keys: list[np.ndarray]) -> np.ndarray:
    """The stable order of rows by unsigned keys, the most significant first: one pass for each 16 bits that differ."""
    order = np.arange(len(keys[0]))
    for key in reversed(keys):
        for shift in range(0, 8 * key.itemsize, 16):
            digit = (key >> key.dtype.type(shift)).astype(np.uint16)
            if (digit != digit[0]).any():
                order = order[np.argsort(digit[order], kind="stable")]
    return order


def _runs(order: np.ndarray, keys: list[np.ndarray], row: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each run of equal keys: its first entry, its length, and how many rows it touches (rows ascend in a run)."""
    new = np.zeros(len(order), bool)
    new[0] = True
    for key in keys:
        key = key[order]
        new[1:] |= key[1:] != key[:-1]
    first = np.flatnonzero(new)
    row = row[order]
    new[1:] |= row[1:] != row[:-1]
    return order[first], np.diff(np.append(first, len(order))), np.add.reduceat(new.astype(np.int64), first)


def _counted(column: pa.Array, group: np.ndarray) -> Iterator[tuple[np.ndarray, pa.Array, np.ndarray, np.ndarray]]:
    """Groups, terms, occurrences and numbers of rows, in one part for each way of packing."""
    data, starts, begin, end = word_spans(column, LETTERS)
    length, row = end - begin, np.searchsorted(starts, begin, "right") - 1
    group = group[row]
    data = np.append(data, np.zeros(16, np.uint8))

    def packed(begin: np.ndarray, length: np.ndarray) -> np.ndarray:
        """Up to 8 bytes from each place as a number, in which they keep their order; zeros follow shorter terms."""
        eight = np.ndarray(len(data) - 7, ">u8", data, strides=(1,))[begin].astype(np.uint64)
        spare = (64 - 8 * length.clip(max=8)).astype(np.uint64)
        return eight >> spare << spare

    for low, high in ((0, 8), (8, 16)):
        some = np.flatnonzero((length > low) & (length <= high))
        if len(some):
            words = [packed(begin[some] + skip, length[some] - skip) for skip in range(0, high, 8)]
            keys = [group[some], *words]
            first, count, rows = _runs(_radix_order(keys), keys, row[some])
            terms = np.stack([w[first] for w in words], 1).astype(">u8").view(f"S{high}")[:, 0]
            yield group[some[first]], pa.array(terms), count, rows
    for size in np.unique(length[length > 16]).tolist():
        some = np.flatnonzero(length == size)
        terms = np.ndarray(len(data) - size + 1, f"S{size}", data, strides=(1,))[begin[some]]
        order = np.argsort(terms, kind="stable")
        order = order[_radix_order([group[some[order]]])]
        first, count, rows = _runs(order, [group[some], terms], row[some])
        yield group[some[first]], pa.array(terms[first]), count, rows


def term_counts(docs: DataFrame) -> DataFrame:
    """Count the terms of each language and source: lang, source, term, count, docs (documents that hold the term).

    docs: lang, source, text, none of them null.
    """

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text", 1 << 22):
            langs, sources = (batch.column(c).dictionary_encode() for c in ("lang", "source"))
            pairs = np.asarray(langs.indices).astype(np.int64) * len(sources.dictionary) + np.asarray(sources.indices)
            known, group = np.unique(pairs, return_inverse=True)
            lang = langs.dictionary.take(pa.array(known // len(sources.dictionary)))
            source = sources.dictionary.take(pa.array(known % len(sources.dictionary)))
            for groups, terms, counts, rows in _counted(batch.column("text"), group.astype(np.uint32)):
                groups = pa.array(groups)
                yield pa.RecordBatch.from_arrays([lang.take(groups), source.take(groups), terms.cast(pa.string()), pa.array(counts), pa.array(rows)], names)

    names = ["lang", "source", "term", "count", "docs"]
    found = docs.select("lang", "source", "text").mapInArrow(count, "lang string, source string, term string, count long, docs long")
    return found.groupBy("lang", "source", "term").agg(F.sum("count").alias("count"), F.sum("docs").alias("docs"))


def _shares(counts: np.ndarray, totals: np.ndarray) -> np.ndarray:
    """1 + floor(UNIT * (counts + 1) / totals), three decimal places at a time, so that no product overflows."""
    found, rest = np.zeros_like(counts), counts + 1
    for _ in range(3):
        place, rest = np.divmod(rest * 1000, totals)
        found = found * 1000 + place
    return found + 1


def _distances(kept: DataFrame, sizes: dict[str, tuple[list[str], np.ndarray]]) -> DataFrame:
    """Add up the distance of each source from each other source of its language: lang, source, item, value.

    sizes: each language's sources and what their shares are parts of.
    """
    shared = kept.sparkSession.sparkContext.broadcast(sizes)

    def add(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[str, np.ndarray] = {}
        for batch in batches:
            for lang in batch.column("lang").unique().to_pylist():
                names, totals = shared.value[lang]
                uses = batch.filter(pc.equal(batch.column("lang"), lang)).column("uses")
                sums.setdefault(lang, np.zeros((len(names), len(names)), np.int64))
                step = max(_CELLS // len(names), 1)
                for part in (uses.slice(k, step) for k in range(0, len(uses), step)):
                    term = np.repeat(np.arange(len(part)), np.asarray(pc.list_value_length(part)))
                    source, count = part.flatten().flatten()
                    source = np.asarray(pc.index_in(source, pa.array(names, source.type)))
                    shares = np.tile(_shares(np.zeros_like(totals), totals), (len(part), 1))
                    shares[term, source] = _shares(np.asarray(count), totals[source])
                    for k in range(len(names)):
                        other = shares[:, k : k + 1]
                        sums[lang][:, k] += ((shares - other) ** 2 // other).sum(0)
        for lang, values in sums.items():
            names = pa.array(shared.value[lang][0], pa.string())
            for k in range(len(names)):
                yield pa.RecordBatch.from_arrays([pa.array([lang] * len(names)), names, pa.array([names[k].as_py()] * len(names)), pa.array(values[:, k])], ["lang", "source", "item", "value"])

    found = kept.select("lang", "uses").mapInArrow(add, "lang string, source string, item string, value long")
    return found.groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))


def source_divergence(docs: DataFrame, *, text_column: str = "text", lang_column: str = "lang", source_column: str = "source",
                      least_docs: int = 3, top_terms: int = 200) -> DataFrame:
    """Rank, for each source of a language, the sources that it differs from most and the terms that it overuses.

    Terms are runs of letters (A-Z in lower case) and of characters beyond ASCII. Each language keeps the terms that
    occur in `least_docs` of its documents or more. A term's share is p = 1 + floor(10^9 * (count + 1) / (N + V)), with
    N the counts of all V kept terms. Columns: lang, source, part, item, value, rank.

    - part 'pair': item is another source of the language; value adds up floor((p - q)^2 / q) over all kept terms, q
      being the other source's share. All sources are listed, with value 0 if no term is kept.
    - part 'term': item is a term that the source uses and whose share p is above the language's share q; value is
      floor((p - q)^2 / q). The first `top_terms` are listed.

    Ranks go by value, highest first, then by item. Null texts, languages and sources count as empty; a source without
    terms is still compared. Repeated rows count each time. The sources' names and sizes pass through the driver: a
    table far smaller than the result, which holds each pair of them.
    """
    rows = docs.select(*(F.coalesce(F.col(c), F.lit("")).alias(name) for name, c in (("lang", lang_column), ("source", source_column), ("text", text_column))))
    scratch = Scratch(docs.sparkSession, "source-divergence")
    groups = scratch.write("groups", rows.select("lang", "source").distinct())
    kept = (term_counts(rows).groupBy("lang", "term")
            .agg(F.sum("docs").alias("docs"), F.sum("count").alias("total"), F.collect_list(F.struct("source", "count")).alias("uses"))
            .where(F.col("docs") >= least_docs).drop("docs"))
    kept = scratch.write("kept", kept)

    uses = kept.select("lang", "term", "total", F.inline("uses"))
    of_lang = kept.groupBy("lang").agg(F.count("*").alias("terms"), F.sum("total").alias("lang_size"))
    of_source = uses.groupBy("lang", "source").agg(F.sum("count").alias("size"))
    sizes = scratch.write("sizes", groups.join(of_lang, "lang").join(of_source, ["lang", "source"], "left")
                          .select("lang", "source", (F.coalesce("size", F.lit(0)) + F.col("terms")).alias("size"), (F.col("lang_size") + F.col("terms")).alias("lang_size")))
    by_lang: dict[str, list[tuple[str, int]]] = {}
    for row in sizes.toLocalIterator():
        by_lang.setdefault(row.lang, []).append((row.source, row.size))
    distances = _distances(kept, {lang: ([s for s, _ in found], np.array([n for _, n in found])) for lang, found in by_lang.items()})
    others = groups.join(groups.withColumnRenamed("source", "item"), "lang").where("source != item")
    pairs = others.join(distances, ["lang", "source", "item"], "left").withColumn("value", F.coalesce("value", F.lit(0)))

    share = "1 + cast({0} + 1 as decimal(20, 0)) * {1} div {2}"
    terms = (uses.join(small_side(sizes, 64), ["lang", "source"])
             .withColumn("p", F.expr(share.format("count", UNIT, "size"))).withColumn("q", F.expr(share.format("total", UNIT, "lang_size")))
             .where("p > q").select("lang", "source", F.col("term").alias("item"), F.expr("(p - q) * (p - q) div q").alias("value")))

    rank = F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item"))
    pairs, terms = (part.withColumn("rank", rank) for part in (pairs, terms))
    return (pairs.withColumn("part", F.lit("pair")).unionByName(terms.where(F.col("rank") <= top_terms).withColumn("part", F.lit("term")))
            .select("lang", "source", "part", "item", "value", "rank"))


def run_source_divergence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compare the sources of all documents."""
    return source_divergence(spark.read.parquet(f"{tables_dir}/documents.parquet"))
