"""Group near copies: an exact Jaccard join on word shingles with adaptive prefixes.

Every document's shingles are put in one order, rarest first. Two sets that overlap enough must share a
shingle among their first few, the prefix; with prefixes longer by k shingles they must share k + 1. A
document whose prefix is expected to meet many others gets a longer prefix, and a pair is compared only
if it shares as many shingles as the shorter extension of the two demands.

Only groups are asked for, not all pairs in them. So each set is first compared with the set that it most
often meets as the smallest of a shingle's group, which joins up large groups of copies; only sets that
are not connected by then are paired.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from melodex.llm.bytes import SPACED, Words, mixed, sequence_hashes, slices
from melodex.llm.components import connected_components
from melodex.llm.tables import Scratch, small_side

SHINGLE_WORDS = 5
PERCENT = 80
COUNTERS = 1 << 20
_BLOCK = 1 << 16
_SIZE_STEP = 1.02
LEAST_DEMAND, MOST_DEMAND = 4, 8
"""How many prefix shingles a pair must share: the fewest, unless the sets themselves are smaller, and the most."""


def _sets(column: pa.Array) -> Iterator[np.ndarray]:
    """Each text's distinct shingles in ascending order."""
    words = Words(column, SPACED)
    shingles = words.windows(SHINGLE_WORDS)
    for begin, end in zip(words.first[:-1].tolist(), words.first[1:].tolist(), strict=True):
        if end - begin >= SHINGLE_WORDS:
            yield np.unique(shingles[begin : end - SHINGLE_WORDS + 1])
        else:
            yield sequence_hashes(words.hashes[begin:end], end - begin) if end > begin else shingles[:0]


def _name(shingles: np.ndarray) -> int:
    """A signed 64-bit name of a set; equal sets have equal names."""
    return int(mixed(np.bitwise_xor.reduce(mixed(shingles), keepdims=True) + np.add.reduce(shingles, keepdims=True)).view(np.int64)[0])


def _read_sets(rows: DataFrame) -> DataFrame:
    """A row for each document (id, n, node), and rows of counts: how many shingles fall on each counter."""

    def read(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, part = np.zeros(COUNTERS, np.int64), TaskContext.get().partitionId()
        for batch in slices(batches, "text", 1 << 22):
            n, nodes = [], []
            for shingles in _sets(batch.column("text")):
                n.append(len(shingles))
                nodes.append(_name(shingles) if len(shingles) else None)
                if len(shingles):
                    np.add.at(counts, (shingles % np.uint64(COUNTERS)).astype(np.int64), 1)
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(n, pa.int64()), pa.array(nodes, pa.int64()), pa.nulls(len(n), pa.int64()), pa.nulls(len(n), pa.int64()), pa.nulls(len(n), pa.binary())], names)
        if counts.any():
            blocks = counts.astype("<i4").reshape(-1, _BLOCK)
            none = pa.nulls(len(blocks), pa.int64())
            yield pa.RecordBatch.from_arrays([none, none, none, pa.array([part] * len(blocks)), pa.array(range(len(blocks))), pa.array([b.tobytes() for b in blocks], pa.binary())], names)

    names = ["id", "n", "node", "part", "block", "counts"]
    return rows.mapInArrow(read, "id long, n long, node long, part long, block long, counts binary")


def _sum_counts(counts: DataFrame) -> np.ndarray:
    """Add up the counters of all tasks, 64 tasks at a time first."""

    def add(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[int, np.ndarray] = {}
        for batch in batches:
            for block, values in zip(batch.column("block").to_pylist(), batch.column("counts"), strict=True):
                values = np.frombuffer(values.as_buffer(), np.uint8)
                totals[block] = totals.get(block, 0) + values.view("<i4" if len(values) == 4 * _BLOCK else "<i8").astype(np.int64)
        for block, total in totals.items():
            yield pa.RecordBatch.from_arrays([pa.array([block]), pa.array([total.tobytes()], pa.binary())], ["block", "counts"])

    schema = "block long, counts binary"
    some = counts.repartition(F.floor(F.col("part") / 64), "block").select("block", "counts").mapInArrow(add, schema)
    total = np.zeros(COUNTERS, np.int64)
    for row in some.repartition("block").mapInArrow(add, schema).toLocalIterator():
        total[row.block * _BLOCK : (row.block + 1) * _BLOCK] += np.frombuffer(row.counts, "<i8")
    return total


def _prefixes(rows: DataFrame, counts: np.ndarray) -> DataFrame:
    """Each set's prefix: node, n, demand (how many shingles of it a pair must share) and shingles."""
    shared = rows.sparkSession.sparkContext.broadcast((counts.clip(max=(1 << 32) - 1).astype(np.uint32), int(counts.mean() + 3 * counts.mean() ** 0.5)))

    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, usual = shared.value
        seen: set[int] = set()
        for batch in slices(batches, "text", 1 << 22):
            nodes, sizes, demands, prefixes = [], [], [], []
            for shingles in _sets(batch.column("text")):
                n = len(shingles)
                if not n or (node := _name(shingles)) in seen:
                    continue
                if len(seen) < 1_000_000:  # saves sending copies; those that remain are dropped later
                    seen.add(node)
                load = known[(shingles % np.uint64(COUNTERS)).astype(np.int64)]
                order = np.lexsort((shingles, load))
                shortest = n - -(-PERCENT * n // 100) + 1
                cost = int(np.maximum(load[order[:shortest]].astype(np.int64) - usual, 0).sum())
                demand = min(LEAST_DEMAND + cost.bit_length() // 3, MOST_DEMAND, n - shortest + 1)
                nodes.append(node)
                sizes.append(n)
                demands.append(demand)
                prefixes.append(shingles[order[: shortest + demand - 1]].view(np.int64))
            if nodes:
                ends = np.append(0, np.cumsum([len(p) for p in prefixes])).astype(np.int32)
                yield pa.RecordBatch.from_arrays([pa.array(nodes), pa.array(sizes), pa.array(demands), pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(prefixes)))], ["node", "n", "demand", "shingles"])

    return rows.select("text").mapInArrow(cut, "node long, n long, demand long, shingles array<long>").dropDuplicates(["node"])


def _contents(rows: DataFrame, nodes: DataFrame) -> DataFrame:
    """A compressed text for each of some sets: node, packed. Text takes a fraction of the room that its shingles do."""

    def read(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pack, seen = zstandard.ZstdCompressor().compress, set()
        for batch in slices(batches, "text", 1 << 22):
            found = {_name(s): text for s, text in zip(_sets(batch.column("text")), batch.column("text"), strict=True) if len(s)}
            found = {node: text for node, text in found.items() if node not in seen}
            if len(seen) < 1_000_000:  # saves sending copies; those that remain are dropped later
                seen.update(found)
            yield pa.RecordBatch.from_arrays([pa.array(list(found), pa.int64()), pa.array([pack(t.as_buffer()) for t in found.values()], pa.binary())], ["node", "packed"])

    found = rows.select("text").mapInArrow(read, "node long, packed binary")
    return found.join(small_side(nodes, 16), "node", "left_semi").dropDuplicates(["node"])


def _similar(pairs: DataFrame, contents: DataFrame) -> DataFrame:
    """Those of the pairs (a, b) whose sets are similar enough."""

    def compare(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        unpack = zstandard.ZstdDecompressor().decompress
        last, other = None, np.zeros(0, np.uint64)
        for batch in slices(batches, "one", 1 << 20):
            keep = []
            ones = _sets(pa.array([unpack(t.as_buffer()) for t in batch.column("one")], pa.binary()))
            for one, b, text in zip(ones, batch.column("b").to_pylist(), batch.column("other"), strict=True):
                if b != last:  # the pairs of a set that many are compared with come one after the other
                    last, other = b, next(_sets(pa.array([unpack(text.as_buffer())], pa.binary())))
                both = len(np.intersect1d(one, other, assume_unique=True))
                keep.append(100 * both >= PERCENT * (len(one) + len(other) - both))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    sides = pairs.join(contents.select(F.col("node").alias("a"), F.col("packed").alias("one")), "a")
    sides = sides.join(contents.select(F.col("node").alias("b"), F.col("packed").alias("other")), "b")
    return sides.select("a", "b", "one", "other").mapInArrow(compare, "a long, b long")


def _open_pairs(shared: DataFrame) -> DataFrame:
    """Pairs (a, b) of sets from different groups that may be similar; shared: shingle, node, n, rest, alone, group.

    The set of the smaller group looks for partners, on its own in each class of sets that are about equally large and
    have equally long prefixes. If it must share k of its m shingles with any partner of a class, one of its m - k + 1
    rarest is among those, so only these are looked up. The more alike the sets of a class are, the closer k is to what
    each pair needs, and the fewer common shingles are looked up.
    """
    enough = f"{PERCENT} * (n + least_n) / {100 + PERCENT}"
    sized = shared.withColumn("kind", F.struct(F.floor(F.log("n") / math.log(_SIZE_STEP)), F.expr(f"ceil({PERCENT} * n / 100) - rest")))
    partners = (sized.groupBy("shingle", "kind")
                .agg(F.max("group").alias("main"), F.count("*").alias("sets"), F.min("n").alias("least_n"), F.max("n").alias("most_n"), F.max("rest").alias("most_rest")))
    several = shared.groupBy("shingle").agg(F.min("group").alias("g"), F.max("group").alias("h")).where("g < h").select("shingle")
    sized, partners = sized.join(several, "shingle"), partners.join(several, "shingle")
    own = Window.partitionBy("node", "kind")
    one = (sized.drop("kind").join(partners, "shingle").where("group < main")
           .where(f"100 * most_n >= {PERCENT} * n and 100 * n >= {PERCENT} * least_n")
           .withColumn("least_n", F.min(F.expr(f"greatest(least_n, ceil({PERCENT} * n / 100))")).over(own))
           .withColumn("most_rest", F.max(F.greatest("rest", "most_rest")).over(own))
           .withColumn("skipped", F.expr(f"greatest(cast(ceil({enough}) as long) - most_rest, 1) - 1"))
           .withColumn("met", F.count("*").over(own)).withColumn("number", F.row_number().over(own.orderBy("sets", "shingle")))
           .where("number <= met - skipped")
           .select("shingle", "kind", "skipped", *(F.col(c).alias(f"{c}_a") for c in ("node", "n", "rest", "group"))))
    # the prefix that ends first has all its common shingles in the other, and only its rest can add to them
    return (sized.join(one, ["shingle", "kind"]).where("group_a < group").where(f"100 * least(n, n_a) >= {PERCENT} * greatest(n, n_a)")
            .groupBy(F.col("node_a").alias("a"), F.col("node").alias("b"))
            .agg(F.count("*").alias("met"), F.max(F.expr("skipped + greatest(rest, rest_a)")).alias("rest"), F.max(F.expr("n + n_a")).alias("n"))
            .where(f"{100 + PERCENT} * (met + rest) >= {PERCENT} * n").select("a", "b"))


def near_copies(docs: DataFrame, *, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Give each document the smallest id among all that it is linked with, directly or through others.

    Two documents are linked if the Jaccard similarity of their distinct shingles is 0.8 or more. Words are
    separated by white space, with A-Z in lower case; a text of fewer words than a shingle has is one
    shingle. Texts without words, and null texts, are linked with nothing. Columns: the id, n_shingles,
    component_id. Rows that repeat an id are linked like any others.
    """
    rows = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
    scratch = Scratch(docs.sparkSession, "near-copies")
    read = scratch.write("read", _read_sets(rows))
    sets = scratch.write("sets", read.where("n is not null").select("id", "n", "node"))
    prefixes = scratch.write("prefixes", _prefixes(rows, _sum_counts(read.where("part is not null"))))
    scratch.remove("read")
    postings = prefixes.select(F.explode("shingles").alias("shingle"), "node", "n", "demand")
    met = scratch.write("met", postings.groupBy("shingle").count().where("count > 1").select("shingle"))
    shared = scratch.write("shared", postings.join(met, "shingle"))
    scratch.remove("prefixes", "met")
    # a partner has 0.8 times as many shingles at least, and so a demand of its own
    nodes = shared.groupBy("node").agg(F.count("*").alias("met"), F.first("n").alias("n")).where(f"met >= least({LEAST_DEMAND}, ceil(0.64 * n))")
    nodes = scratch.write("nodes", nodes.select("node", "met"))
    shared = scratch.write("candidates", shared.join(nodes, "node")
                           .withColumn("rest", F.expr(f"ceil({PERCENT} * n / 100) - demand"))
                           .withColumn("alone", F.expr("n - rest - met")).drop("met", "demand"))
    contents = scratch.write("contents", _contents(rows, nodes.select("node")))
    scratch.remove("shared", "nodes")

    # the set with the fewest shingles of its own is the likeliest to be similar to the others
    first = shared.groupBy("shingle").agg(F.min(F.struct("alone", "node"))["node"].alias("first"))
    stars = (shared.join(first, "shingle").where("node != first").groupBy("node", "first").count()
             .groupBy("node").agg(F.max(F.struct("count", "first"))["first"].alias("b")))
    links = scratch.write("stars", _similar(stars.select(F.col("node").alias("a"), "b"), contents))
    joined = connected_components(links)
    sizes = joined.groupBy("component").agg(F.count("*").alias("size"))
    shared = scratch.write("joined", shared.join(joined.join(sizes, "component"), "node", "left")
                           .withColumn("group", F.struct(F.coalesce("size", F.lit(1)).alias("size"), F.coalesce("component", "node").alias("component")))
                           .drop("size", "component"))
    scratch.remove("candidates")
    links = scratch.write("links", links.union(_similar(_open_pairs(shared), contents)))
    scratch.remove("joined", "contents", "stars")

    grouped = sets.join(connected_components(links), "node", "left").withColumn("component", F.coalesce("component", "node"))
    least = grouped.groupBy("component").agg(F.min("id").alias("component_id"))
    return grouped.join(least, "component", "left").select(
        F.col("id").alias(id_column), F.col("n").alias("n_shingles"), F.coalesce("component_id", "id").alias("component_id"))


def keep_one_of_each(docs: DataFrame, *, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Keep one document of each group of near copies: the one with the smallest id. All columns stay.

    Documents without words are kept. Of several rows with that id, one is kept for each number of shingles.
    """
    first = near_copies(docs, id_column=id_column, text_column=text_column).where(F.col(id_column).eqNullSafe(F.col("component_id")))
    kept = docs.join(first.select(id_column).distinct(), docs[id_column].eqNullSafe(first[id_column]), "left_semi")
    number = F.row_number().over(Window.partitionBy(id_column, F.xxhash64(text_column)).orderBy(F.lit(0)))
    return kept.withColumn("__copy", number).where("__copy = 1").drop("__copy")


def run_near_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of near copies among all documents."""
    return near_copies(spark.read.parquet(f"{tables_dir}/documents.parquet"))
