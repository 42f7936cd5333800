"""Remove long repeated passages: bytes covered by a string that also starts elsewhere in the collection.

Every window of `length` bytes is compared with every other by content, though only few hashes travel.
A window's anchor is the piece of 32 bytes in it with the smallest hash, which depends on its content
alone, so equal windows have equal anchors at the same place. Neighbouring windows with one anchor form a
stretch. In most cases whole stretches decide: if the same stretch occurs twice, all its windows are
repeated; if its anchor occurs in no other stretch, none is. What is left, mostly stretches that contain
an edit, is cut into blocks of a few windows, judged likewise, and the rest into single windows.

Occurrences are counted by grouping, with partial counts before each shuffle, and one representative of
each content goes on to the next step, so passages with any number of copies cost one row a task.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from melodex.llm.bytes import prefix_sums, slices, span_hashes, text_bytes
from melodex.llm.columns import lists
from melodex.llm.tables import Scratch

LENGTH = 400
ANCHOR_BYTES = 32
BLOCK_WINDOWS = 16
_PLACE = np.uint64((1 << 32) - 1)
_SCHEMA = "text_key long, anchor long, low long, high long, whole long, core long, n long"
"""Windows from low to high (inclusive) of a text, the anchor's place, hashes of all their bytes and of the
bytes that they share, and for how many occurrences the row stands."""


def _smallest(values: np.ndarray, width: int) -> np.ndarray:
    """The minimum of each run of `width` values."""
    padded = np.append(values, np.full(-len(values) % width, np.iinfo(np.uint64).max, np.uint64)).reshape(-1, width)
    ahead = np.minimum.accumulate(padded, 1).ravel()
    behind = np.minimum.accumulate(padded[:, ::-1], 1)[:, ::-1].ravel()
    return np.minimum(behind[: len(values) - width + 1], ahead[width - 1 : len(values)])


def _rows(*columns: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c.view(np.int64) if c.dtype == np.uint64 else c) for c in columns], [f.split()[0] for f in _SCHEMA.split(", ")])


def _stretches(texts: DataFrame, length: int) -> DataFrame:
    """All windows of all texts, put together by anchor."""

    def read(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            data, starts = text_bytes(batch.column("text"))
            if len(data) < length:
                continue
            sums = prefix_sums(data)
            pieces = span_hashes(sums, slice(0, len(data) - ANCHOR_BYTES + 1), slice(ANCHOR_BYTES, None))
            places = (_smallest((pieces & ~_PLACE) | np.arange(len(pieces), dtype=np.uint64), length - ANCHOR_BYTES + 1) & _PLACE).astype(np.int64)
            new = np.ones(len(places), bool)
            new[1:] = places[1:] != places[:-1]
            new[starts[:-1][starts[:-1] < len(new)]] = True
            last = starts[1:] - length + 1  # the first window of each text that would not fit
            new[last[(last > starts[:-1]) & (last < len(new))]] = True
            low = np.flatnonzero(new)
            high = np.append(low[1:], len(places)) - 1
            text = np.searchsorted(starts, low, "right") - 1
            fits = high + length <= starts[text + 1]
            low, high, text = low[fits], high[fits], text[fits]
            start = starts[text]
            yield _rows(batch.column("text_key").to_numpy()[text], places[low] - start, low - start, high - start,
                        span_hashes(sums, low, high + length), pieces[places[low]], np.ones(len(low), np.int64))

    return texts.mapInArrow(read, _SCHEMA)


def _parts(pieces: DataFrame, length: int, width: int) -> DataFrame:
    """Cut stretches, given with their bytes from `start` on, into blocks of `width` windows, counted from the anchor."""

    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "bytes"):
            data, starts = text_bytes(batch.column("bytes"))
            key, anchor, low, high, start, n = (batch.column(c).to_numpy() for c in ("text_key", "anchor", "low", "high", "start", "n"))
            first, last = (anchor - high) // width, (anchor - low) // width
            row = np.repeat(np.arange(len(key)), last - first + 1)
            block = np.arange(len(row)) - np.repeat(np.cumsum(last - first + 1) - last - 1, last - first + 1)
            end = anchor[row] - block * width  # the last window of the whole block, from which on all share their bytes
            begin = end - width + 1
            shift = starts[row] - start[row]
            sums = prefix_sums(data)
            a, z = np.maximum(begin, low[row]), np.minimum(end, high[row])
            yield _rows(key[row], anchor[row], a, z, span_hashes(sums, a + shift, z + length + shift), span_hashes(sums, end + shift, begin + length + shift), n[row])

    return pieces.mapInArrow(cut, _SCHEMA)


def _judge(rows: DataFrame, scratch: Scratch, step: str) -> tuple[DataFrame, DataFrame]:
    """The repeated ones among rows that stand for one occurrence; and a row for each content that shares its core
    with another, to be judged by smaller parts."""
    contents = scratch.write(f"{step}-contents", rows.groupBy("whole").agg(
        F.sum("n").alias("n"), F.min(F.struct("text_key", "anchor", "low", "high", "core")).alias("one")))
    again = scratch.write(f"{step}-again", contents.where("n > 1").select("whole"))
    repeated = scratch.write(f"{step}-repeated", rows.where("n = 1").join(again, "whole").select("text_key", "low", "high").distinct())
    cores = scratch.write(f"{step}-cores", contents.groupBy(F.col("one.core").alias("core")).agg(F.count("*").alias("contents")).where("contents > 1").select("core"))
    open_ones = scratch.write(f"{step}-open", contents.select("one.*", "n").join(cores, "core", "left_semi"))
    scratch.remove(step, f"{step}-contents", f"{step}-again", f"{step}-cores")
    return repeated, open_ones


def _with_bytes(open_ones: DataFrame, source: DataFrame, keys: list[str], length: int, scratch: Scratch, step: str) -> DataFrame:
    """Add each row's bytes; `source` has them from `start` on, a row for each value of `keys`."""
    rest = [c for c in ("anchor", "low", "high", "n") if c not in keys]
    wanted = scratch.write(f"{step}-wanted", open_ones.groupBy(*keys).agg(F.collect_list(F.struct(*rest)).alias("wanted")))
    rows = source.join(wanted, keys).select(*keys, "start", "bytes", F.explode("wanted").alias("one")).select(*keys, "start", "bytes", "one.*")
    return rows.select("text_key", "anchor", "low", "high", "n", F.col("low").alias("start"),
                       F.expr(f"substring(bytes, cast(low - start + 1 as int), cast(high - low + {length} as int))").alias("bytes"))


def repeated_windows(texts: DataFrame, length: int = LENGTH) -> DataFrame:
    """Each text's runs of window starts (low to high, in bytes) whose windows occur elsewhere too; texts: text_key, text."""
    scratch = Scratch(texts.sparkSession, "repeats")
    repeated, open_ones = _judge(scratch.write("stretches", _stretches(texts, length)), scratch, "stretches")
    whole_texts = texts.select("text_key", F.lit(0).cast("long").alias("start"), F.col("text").cast("binary").alias("bytes"))
    # copies of a text have one key; the first one is enough
    pieces = _with_bytes(open_ones, whole_texts, ["text_key"], length, scratch, "stretches").dropDuplicates(["text_key", "anchor", "low"])
    pieces = scratch.write("pieces", pieces)
    more, open_blocks = _judge(scratch.write("blocks", _parts(pieces, length, BLOCK_WINDOWS)), scratch, "blocks")
    small = _with_bytes(open_blocks, pieces.select("text_key", "anchor", "start", "bytes"), ["text_key", "anchor"], length, scratch, "blocks")
    last, _ = _judge(scratch.write("windows", _parts(small, length, 1)), scratch, "windows")
    scratch.remove("pieces")
    runs = repeated.union(more).union(last).groupBy("text_key").agg(F.sort_array(F.collect_set(F.struct("low", "high"))).alias("runs"))
    return scratch.write("runs", runs)


def remove_repeats(docs: DataFrame, *, text_column: str = "text", length: int = LENGTH) -> DataFrame:
    """Add removed (runs of bytes, begin to end) and kept, the remaining bytes put together, to each document.

    A byte is removed if a string of `length` bytes that covers it also starts anywhere else, in the same text
    or another; strings are judged on the texts as given. Null is an empty text. Repeated rows are copies of
    each other, so long ones lose everything.
    """
    keyed = docs.withColumn("__key", F.xxhash64(F.coalesce(text_column, F.lit(""))))
    texts = keyed.select(F.col("__key").alias("text_key"), F.col(text_column).alias("text"))
    runs = repeated_windows(texts, length).select(F.col("text_key").alias("__key"), F.col("runs").alias("__runs"))
    joined = keyed.join(runs, "__key", "left").drop("__key")
    kept = [f for f in joined.schema if f.name.lower() not in ("removed", "kept", "__runs")]
    names = [f.name for f in kept]

    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, text_column):
            data, starts = text_bytes(batch.column(text_column))
            runs = batch.column("__runs").fill_null([])
            row = np.repeat(np.arange(batch.num_rows), np.diff(runs.offsets.to_numpy()))
            windows = runs.flatten()
            steps = np.zeros(len(data) + 1, np.int64)
            np.add.at(steps, windows.field("low").to_numpy() + starts[row], 1)
            np.add.at(steps, windows.field("high").to_numpy() + starts[row] + length, -1)
            gone = np.cumsum(steps[:-1]) > 0
            edge = np.ones(len(data) + 1, bool)
            edge[1:-1] = gone[1:] != gone[:-1]
            edge[starts] = True
            edges = np.flatnonzero(edge)
            runs = np.flatnonzero(gone[edges[:-1]]) if len(data) else np.zeros(0, int)
            begin, end = edges[runs], edges[runs + 1] if len(runs) else edges[runs]
            row = np.searchsorted(starts, begin, "right") - 1
            spans = pa.StructArray.from_arrays([pa.array(begin - starts[row]), pa.array(end - starts[row])], ["begin", "end"])
            left = np.append(0, np.cumsum(~gone))[starts].astype(np.int32)
            rest = pa.Array.from_buffers(pa.binary(), batch.num_rows, [None, pa.py_buffer(left.tobytes()), pa.py_buffer(data[~gone].tobytes())])
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in names), lists(spans, np.bincount(row, minlength=batch.num_rows)), rest], [*names, "removed", "kept"])

    schema = joined.select(*names, F.expr("cast(null as array<struct<begin:long,end:long>>)").alias("removed"), F.expr("cast(null as binary)").alias("kept")).schema
    return joined.select(*names, "__runs").mapInArrow(cut, schema)


def run_repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of each document without its repeated passages of 400 bytes or more."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    gone = F.aggregate("removed", F.lit(0).cast("long"), lambda total, run: total + run["end"] - run["begin"])
    return remove_repeats(docs).select(
        "doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"), gone.alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))
