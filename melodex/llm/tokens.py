"""Token-ID files: flat unsigned integers with 64-bit document offsets, written and read by Spark tasks.

Documents are dealt out by ranges of their id. Each task writes three files into a shared folder:
`.ids` (little-endian uint16, or uint32 for vocabularies beyond 65,536), `.offsets` (uint64, one more than
documents) and `.docs` (int64 document ids). A table with one row a file, with the prefix sum of ids
before it, turns offsets within a file into offsets within the collection.

A task that is run again writes new files; only the files that its successful attempt reports count.
"""

from __future__ import annotations

import os
import re
import uuid
from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from melodex.llm.bytes import prefix_sums, slices, span_hashes, text_bytes
from melodex.session import new_work_dir

CACHED_PIECES = 400_000
SLICE_BYTES = 1 << 22
NULL_ID = np.iinfo(np.int64).min
"""Stands for a null document id in `.docs` files."""

_codes = np.arange(256)
_LETTER = ((_codes >= 65) & (_codes <= 90)) | ((_codes >= 97) & (_codes <= 122))
_SPACE = (_codes == 32) | ((_codes >= 9) & (_codes <= 13))
_SPACED_LEADS = np.isin(_codes, [0xC2, 0xE1, 0xE2, 0xE3])
_WORD = re.compile(r" ?[A-Za-zÀ-ÖØ-öø-ÿ]+")


def _byte_letters() -> dict[int, str]:
    """The printable character that byte-level vocabularies write for each byte."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in shown]
    return {b: chr(b) for b in shown} | {b: chr(256 + k) for k, b in enumerate(rest)}


class PieceEncoder:
    """Encodes many texts at once, tokenizing each distinct piece of text a single time.

    Works for byte-level BPE files whose split pattern never joins a letter with a following
    non-letter, nor anything with following white space: texts are cut at such places only, so the
    pieces' ids, put together, are the ids of the whole text. Texts with an added token, such as an
    end-of-text mark, are encoded whole.
    """

    def __init__(self, definition: str):
        self.tokenizer = Tokenizer.from_str(definition)
        self.added = [t.content.encode() for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.letters = _byte_letters()
        self.clear()

    def clear(self) -> None:
        """Forget all pieces. A worker keeps its encoder for later tasks, but not the memory that pieces take."""
        self.known: dict[int, int] = {}
        self.flat = np.zeros(1 << 16, np.uint32)
        self.begin = np.zeros(1 << 16, np.int64)
        self.size = 0

    def _piece(self, piece: bytes) -> list[int]:
        text = piece.decode("utf-8", "replace")
        if _WORD.fullmatch(text):
            return [t.id for t in self.tokenizer.model.tokenize("".join(map(self.letters.__getitem__, piece)))]
        return self.tokenizer.encode(text, add_special_tokens=False).ids

    def _learn(self, hashes: list[int], pieces: list[bytes]) -> None:
        ids = [self._piece(p) for p in pieces]
        sizes = np.fromiter(map(len, ids), np.int64, len(ids))
        total, row = int(sizes.sum()), len(self.known)
        while self.size + total > len(self.flat):
            self.flat = np.concatenate([self.flat, np.zeros_like(self.flat)])
        while row + len(ids) + 1 > len(self.begin):
            self.begin = np.concatenate([self.begin, np.zeros_like(self.begin)])
        self.flat[self.size : self.size + total] = np.fromiter((i for x in ids for i in x), np.uint32, total)
        self.begin[row + 1 : row + len(ids) + 1] = self.size + np.cumsum(sizes)
        self.size += total
        self.known.update(zip(hashes, range(row, row + len(ids)), strict=True))

    def encode(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids of the texts, and each text's first position in them (one more entry than texts)."""
        data, starts = text_bytes(column)
        whole = bytes(data)
        if any(mark in whole for mark in self.added):
            ids = [self.tokenizer.encode(x or "", add_special_tokens=False).ids for x in column.to_pylist()]
            first = np.concatenate([[0], np.cumsum([len(x) for x in ids])]).astype(np.int64)
            return np.fromiter((i for x in ids for i in x), np.uint32, int(first[-1])), first
        if not len(data):
            return np.zeros(0, np.uint32), np.zeros(len(starts), np.int64)
        begin = self._cuts(data, starts)
        end = np.append(begin[1:], len(data))
        hashes, one, which = np.unique(span_hashes(prefix_sums(data), begin, end), return_index=True, return_inverse=True)
        if len(self.known) + len(hashes) > CACHED_PIECES:
            self.clear()
        keys = hashes.tolist()
        new = [k for k, h in enumerate(keys) if h not in self.known]
        if new:
            at = one[new]
            self._learn([keys[k] for k in new], [whole[a:z] for a, z in zip(begin[at].tolist(), end[at].tolist(), strict=True)])
        rows = np.fromiter(map(self.known.__getitem__, keys), np.int64, len(keys))[which]
        low = self.begin[rows]
        sizes = self.begin[rows + 1] - low
        after = np.cumsum(sizes)
        ids = self.flat[np.repeat(low - after + sizes, sizes) + np.arange(after[-1])]
        return ids, np.append(0, after)[np.searchsorted(begin, starts)]

    @staticmethod
    def _cuts(data: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Where pieces begin: text starts, after letters, before white space, and after a lone line break."""
        letter = _LETTER[data]
        latin = (data[:-1] == 0xC3) & (data[1:] != 0x97) & (data[1:] != 0xB7)  # U+00C0 to U+00FF without the two signs
        letter[1:] |= latin
        letter[:-1] |= latin
        plain = data < 128
        space = _SPACE[data]
        solid = plain & ~space  # certainly no white space; other scripts have white space of their own
        solid |= letter
        cut = np.zeros(len(data) + 1, bool)
        cut[1:-1] = (letter[:-1] & plain[1:] & ~letter[1:]) | (solid[:-1] & space[1:])
        cut[2:-1] |= solid[:-2] & (data[1:-1] == 10) & letter[2:]
        cut[starts] = True
        return np.flatnonzero(cut[:-1])


_encoders: dict[int, PieceEncoder] = {}


def _encoder(definition: str) -> PieceEncoder:
    """One encoder for each Python worker, as building one takes a while."""
    key = hash(definition)
    if key not in _encoders:
        _encoders.clear()
        _encoders[key] = PieceEncoder(definition)
    return _encoders[key]


def _store(folder: str) -> tuple[fs.FileSystem, str]:
    if folder.startswith("file:") or "://" not in folder:
        return fs.LocalFileSystem(use_mmap=True), re.sub("^file:/+", "/", folder)
    return fs.FileSystem.from_uri(folder)


def write_token_files(docs: DataFrame, tokenizer_file: str, folder: str | None = None, *, id_column: str = "doc_id",
                      text_column: str = "text", end_id: int | None = None, order: Sequence[str | Column] = ()) -> DataFrame:
    """Write the texts' token ids in ascending order of document id, or in another `order`; return a row for each file.

    `folder` must be shared by all executors; by default a new one below `spark.checkpoint.dir`. `end_id` is
    appended to each document. A null text has no ids of its own; a null document id sorts first; rows that
    repeat an id are ordered by their text. Columns: part, path, n_docs, n_ids, base (ids in earlier files).
    """
    spark = docs.sparkSession
    with open(tokenizer_file, encoding="utf-8") as file:
        definition = spark.sparkContext.broadcast(file.read())
    folder = folder or new_work_dir(spark, "tokens")

    def write(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(definition.value)
        kind = np.dtype("<u2" if encoder.tokenizer.get_vocab_size() <= 1 << 16 else "<u4")
        store, root = _store(folder)
        part, offset, n_docs, files = TaskContext.get().partitionId(), 0, 0, None
        path = f"part-{part:06d}-{uuid.uuid4().hex}"
        for rows in slices(batches, "text", SLICE_BYTES):
            if files is None:
                store.create_dir(root, recursive=True)
                files = [store.open_output_stream(f"{root}/{path}.{x}") for x in ("ids", "offsets", "docs")]
                files[1].write(np.zeros(1, "<u8").tobytes())
            ids, first = encoder.encode(rows.column("text"))
            if end_id is not None:
                ids = np.insert(ids, first[1:], end_id)
                first = first + np.arange(len(first))
            files[0].write(ids.astype(kind).tobytes())
            files[1].write((first[1:] + offset).astype("<u8").tobytes())
            files[2].write(rows.column("id").fill_null(NULL_ID).to_numpy(zero_copy_only=False).astype("<i8").tobytes())
            offset, n_docs = offset + int(first[-1]), n_docs + rows.num_rows
        encoder.clear()
        if files:
            for file in files:
                file.close()
            yield pa.RecordBatch.from_pydict({"part": [part], "path": [path], "bits": [kind.itemsize * 8], "n_docs": [n_docs], "n_ids": [offset]})

    by = [F.col(c) if isinstance(c, str) else c for c in order] or [F.col(id_column).cast("long"), F.xxhash64(text_column)]
    keys = [f"order_{k}" for k in range(len(by))]
    sorted_docs = (docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"), *(c.alias(k) for c, k in zip(by, keys, strict=True)))
                   .repartitionByRange(*(keys if order else keys[:1])).sortWithinPartitions(*keys))
    files = sorted_docs.select("id", "text").mapInArrow(write, "part long, path string, bits long, n_docs long, n_ids long").checkpoint()
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)  # a row for each file
    return files.select("part", F.concat(F.lit(folder + "/"), "path").alias("path"), "bits", "n_docs", "n_ids",
                        F.coalesce(F.sum("n_ids").over(before), F.lit(0)).alias("base"))


def read_token_files(files: DataFrame) -> DataFrame:
    """One row a document from its memory-mapped file: doc_id, start (ids before it in the collection), n_tokens
    and `ids`, the ids as little-endian unsigned 32-bit integers."""

    def read(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for file in (row for batch in batches for row in batch.to_pylist()):
            store, path = _store(file["path"])
            buffers = [store.open_input_file(f"{path}.{x}").read_buffer() for x in ("ids", "offsets", "docs")]
            ids, offsets, docs = (np.frombuffer(b, t) for b, t in zip(buffers, (f"<u{file['bits'] // 8}", "<u8", "<i8"), strict=True))
            row = 0
            while row < len(docs):
                end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + np.uint64(SLICE_BYTES // 4), "right")) - 1)
                at = offsets[row : end + 1].astype(np.int64)
                values = pa.py_buffer(ids[at[0] : at[-1]].astype("<u4").tobytes())
                binary = pa.Array.from_buffers(pa.binary(), end - row, [None, pa.py_buffer(((at - at[0]) * 4).astype(np.int32).tobytes()), values])
                yield pa.RecordBatch.from_arrays(
                    [pa.array(docs[row:end], mask=docs[row:end] == NULL_ID), pa.array(at[:-1] + file["base"]), pa.array(np.diff(at)), binary],
                    ["doc_id", "start", "n_tokens", "ids"])
                row = end

    spread = files.repartition(max(1, files.sparkSession.sparkContext.defaultParallelism * 4), "part")
    return spread.mapInArrow(read, "doc_id long, start long, n_tokens long, ids binary")


def encoded_documents(docs: DataFrame, tokenizer_file: str, end_id: int, order: Sequence[str | Column] = ()) -> DataFrame:
    """Write the documents' token files, read them back, and return each document's place, length and checksum."""
    back = read_token_files(write_token_files(docs, tokenizer_file, end_id=end_id, order=order))
    return back.select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def run_token_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token files of all documents, each closed by id 2, with the tokenizer in TOKENIZER_DIR."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    return encoded_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), end_id=2)
