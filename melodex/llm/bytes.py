"""Texts of an Arrow batch as numpy byte arrays, and hashes of their words and windows.

A batch's texts lie one after the other in a single buffer, so words, shingles and windows of many
documents are hashed by a few array operations instead of a loop over strings. Hashes are polynomials
modulo 2**64 over the bytes, passed through an avalanche step; equal input gives equal hashes in every
task.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 20
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_STEPS = [pow(0xD6E8FEB86659FD93, k, 1 << 64) for k in range(64)]
_powers = {"up": np.ones(1, np.uint64), "down": np.ones(1, np.uint64)}

FOLD = np.arange(256, dtype=np.uint8)
FOLD[65:91] += 32
_codes = np.arange(256)
SPACED = ~((_codes == 32) | ((_codes >= 9) & (_codes <= 13)))
"""Bytes of words that white space separates."""
LETTERS = (_codes >= 128) | ((_codes >= 97) & (_codes <= 122))
"""Bytes of words of (lower-case) letters and characters beyond ASCII."""
ALNUM = (_codes >= 128) | ((_codes >= 48) & (_codes <= 57)) | ((_codes >= 97) & (_codes <= 122))
"""Bytes of words of (lower-case) letters, digits and characters beyond ASCII."""


def slices(batches: Iterable[pa.RecordBatch], column: str, limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches into runs of rows whose texts hold about `limit` bytes; one longer text stays whole."""
    for batch in batches:
        _, starts = text_bytes(batch.column(column))
        row = 0
        while row < batch.num_rows:
            end = int(np.searchsorted(starts, starts[row] + limit, "right")) - 1
            end = min(max(end, row + 1), batch.num_rows)
            yield batch.slice(row, end - row)
            row = end


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of a string or binary column, and where each row's begin (one more entry than rows). Null is empty."""
    binary = pa.types.is_binary(column.type) or pa.types.is_large_binary(column.type)
    if column.null_count:
        column = column.fill_null(b"" if binary else "")
    large = pa.types.is_large_binary(column.type) or pa.types.is_large_string(column.type)
    _, offsets, data = column.buffers()
    starts = np.frombuffer(offsets, np.int64 if large else np.int32)[column.offset : column.offset + len(column) + 1] if len(column) else np.zeros(1)
    starts = starts.astype(np.int64)
    whole = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    return whole[starts[0] : starts[-1]], starts - starts[0]


def mixed(values: np.ndarray) -> np.ndarray:
    """Avalanche step, so that each bit of a hash depends on all bits of the input."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def _power(kind: str, base: int, size: int) -> np.ndarray:
    have = _powers[kind]
    if len(have) < size:
        have = np.full(max(size, SLICE_BYTES + 1), base, np.uint64)
        have[0] = 1
        _powers[kind] = have = np.multiply.accumulate(have)
    return have[:size]


def prefix_sums(data: np.ndarray) -> np.ndarray:
    """Running polynomial sums; `span_hashes` reads the hash of any stretch of `data` from them."""
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * _power("up", _BASE, len(data)), out=sums[1:])
    return sums


def span_hashes(sums: np.ndarray, begin: np.ndarray | slice, end: np.ndarray | slice) -> np.ndarray:
    """Hashes of the stretches from `begin` to `end` (exclusive)."""
    return mixed((sums[end] - sums[begin]) * _power("down", _INVERSE, len(sums))[begin])


def word_spans(column: pa.Array, kinds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The texts' bytes with A-Z in lower case, where each text begins, and where each word begins and ends."""
    data, starts = text_bytes(column)
    data = FOLD[data]
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = kinds[data]
    cut = np.zeros(len(data) + 1, bool)  # between two texts no word goes on
    cut[starts] = True
    return data, starts, np.flatnonzero(inside[1:] & (~inside[:-1] | cut)), np.flatnonzero(inside[:-1] & (~inside[1:] | cut))


class Words:
    """The words of several texts: `hashes`, `begin` and `end` in bytes, and `first`, each text's first word."""

    def __init__(self, column: pa.Array, kinds: np.ndarray):
        data, self.starts, self.begin, self.end = word_spans(column, kinds)
        self.first = np.searchsorted(self.begin, self.starts)
        self.hashes = span_hashes(prefix_sums(data), self.begin, self.end)

    def windows(self, length: int) -> np.ndarray:
        """Hash of each run of `length` words by its first word; runs over a text's end are to be left out."""
        if len(self.hashes) < length:
            return np.zeros(0, np.uint64)
        return sequence_hashes(self.hashes, length)


def sequence_hashes(hashes: np.ndarray, length: int) -> np.ndarray:
    """Hash of each run of `length` consecutive entries."""
    count = len(hashes) - length + 1
    total = np.zeros(max(count, 0), np.uint64)
    for k in range(length if count > 0 else 0):
        total += hashes[k : k + count] * np.uint64(_STEPS[k])
    return mixed(total + np.uint64(length))
