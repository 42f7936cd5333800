"""Find personal data: fixed patterns, and a linear-chain conditional random field over word shapes.

Patterns find e-mail addresses, IPv4 addresses, payment card and phone numbers that are written by the
book. The field learns from labelled texts what such words and their neighbours look like, and adds the
stretches that no pattern matches, such as a card number with a mistyped digit. Words are far more often
free of digits and @ than not, so only words within two of such a word are labelled; they are decoded
by Viterbi steps over all stretches of a batch at once.
"""

from __future__ import annotations

import re
from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from melodex.llm.bytes import SPACED, text_bytes
from melodex.llm.columns import add_columns, lists

KINDS = ("email", "ip", "card", "phone")
TRAINING_ROWS = 2_000
FIELDS = "personal_data array<struct<kind:string,begin:long,end:long,by_pattern:boolean>>"
_LONGEST = 256

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])[0-9]+(?:\.[0-9]+){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")


def _luhn(digits: str) -> bool:
    values = [int(d) for d in reversed(digits)]
    return (sum(values[::2]) + sum(v * 2 - 9 * (v > 4) for v in values[1::2])) % 10 == 0


def pattern_spans(text: str) -> list[tuple[int, int, int]]:
    """(begin, kind, end) of all pattern matches in order; matches of different kinds may overlap."""
    spans, done, at = [], 0, text.find("@")
    while at >= 0:
        begin = at
        while begin > done and text[begin - 1] in _LOCAL:
            begin -= 1
        domain = _DOMAIN.match(text, at + 1) if begin < at else None
        if domain:
            done = domain.end()
            spans.append((begin, 0, done))
        at = text.find("@", max(at + 1, done))
    digits = lambda m: re.sub("[^0-9]", "", m[0])
    spans += [(m.start(), 1, m.end()) for m in _IP.finditer(text) if all(len(p.lstrip("0")) <= 3 and int(p) <= 255 for p in m[0].split("."))]
    spans += [(m.start(), 2, m.end()) for m in _CARD.finditer(text) if 14 <= len(digits(m)) <= 19 and _luhn(digits(m))]
    spans += [(m.start(), 3, m.end()) for m in _PHONE.finditer(text) if 10 <= len(digits(m)) <= 15]
    return sorted(spans)


class ShapeModel(NamedTuple):
    """Scores of shape features by label, and of a label after another; label 0 is no personal data."""

    features: np.ndarray
    follows: np.ndarray


_codes = np.arange(256)
_CLASSES = np.select([(_codes >= 48) & (_codes <= 57), ((_codes | 32) >= 97) & ((_codes | 32) <= 122) | (_codes >= 128),
                      _codes == 64, _codes == 46, _codes == 45, _codes == 43, (_codes == 40) | (_codes == 41)], range(7), 7)
_BOUNDS = {0: [1, 2, 4, 6, 8, 10, 13, 14, 17, 20], 1: [1, 3, 6, 12], 2: [1, 2], 3: [1, 2, 3, 4], 4: [1, 2, 3]}
_OWN = [len(b) + 1 for b in _BOUNDS.values()] + [8, 8]
_OFFSETS = np.cumsum([0, *_OWN, *_OWN, *_OWN])


class _Stretches:
    """Words near a digit or @ in the texts of a column, with shape features, as stretches to be labelled."""

    def __init__(self, column: pa.Array):
        data, starts = text_bytes(column)
        inside = np.zeros(len(data) + 2, bool)
        inside[1:-1] = SPACED[data]
        cut = np.zeros(len(data) + 1, bool)
        cut[starts] = True
        begin = np.flatnonzero(inside[1:] & (~inside[:-1] | cut))
        end = np.flatnonzero(inside[:-1] & (~inside[1:] | cut))
        kinds = _CLASSES[data]
        telling = np.append(0, np.cumsum((kinds == 0) | (kinds == 2)))
        marked = np.append(telling[end] > telling[begin], [False] * 4)
        text = np.searchsorted(starts, begin, "right") - 1
        near = np.zeros(len(begin), bool)
        for step in range(-2, 3):
            other = np.arange(len(begin)) + step
            near |= marked[other] & (text[other.clip(0, max(len(begin) - 1, 0))] == text)
        words = np.flatnonzero(near)
        self.begin, self.end, self.text = begin[words], end[words], text[words]
        new = np.ones(len(words), bool)
        new[1:] = (np.diff(words) > 1) | (np.diff(self.text) > 0)
        first = np.flatnonzero(new)
        place = np.arange(len(words)) - np.repeat(first, np.diff(np.append(first, len(words))))
        first = np.flatnonzero(place % _LONGEST == 0)
        length = np.diff(np.append(first, len(words)))
        by = np.argsort(-length, kind="stable")  # so that the stretches that go on are always the first ones
        self.first, self.length = first[by], length[by]
        self.features = self._features(kinds)
        self.data, self.starts = data, starts

    def _features(self, kinds: np.ndarray) -> np.ndarray:
        own = []
        for kind, bounds in _BOUNDS.items():
            total = np.append(0, np.cumsum(kinds == kind))
            own.append(np.searchsorted(bounds, total[self.end] - total[self.begin], "right"))
        own = np.stack([*own, kinds[self.begin], kinds[self.end - 1]], 1) if len(self.begin) else np.zeros((0, len(_OWN)), int)
        edge = np.zeros(len(own), bool)
        edge[self.first] = True
        before, after = np.roll(own, 1, 0), np.roll(own, -1, 0)
        before[edge], after[np.roll(edge, -1)] = 0, 0
        return np.concatenate([own, before, after], 1) + _OFFSETS[:-1]

    def steps(self) -> list[np.ndarray]:
        """The words at each place of the stretches that are long enough."""
        longest = int(self.length[0]) if len(self.length) else 0
        return [self.first[: np.searchsorted(-self.length, -t)] + t for t in range(longest)]

    def points(self, places: np.ndarray) -> np.ndarray:
        """Byte positions as code points within their text."""
        before = np.append(0, np.cumsum((self.data & 0xC0) != 0x80))
        return before[places] - before[self.starts[np.searchsorted(self.starts, places, "right") - 1]]


def _labels(model: ShapeModel, stretches: _Stretches) -> np.ndarray:
    """The most probable label of each word, by Viterbi steps."""
    best = model.features[stretches.features].sum(1)
    back, steps = np.zeros(best.shape, np.int8), stretches.steps()
    for at in steps[1:]:
        score = best[at - 1][:, :, None] + model.follows
        back[at] = score.argmax(1)
        best[at] += score.max(1)
    label = best.argmax(1)
    for at in reversed(steps[1:]):
        label[at - 1] = back[at, label[at]]
    return label


def _log_sum(values: np.ndarray, axis: int) -> np.ndarray:
    most = values.max(axis, keepdims=True)
    return np.log(np.exp(values - most).sum(axis)) + most.squeeze(axis)


def fit(texts: list[str], spans: list[list[tuple[int, int, int]]], rounds: int = 120) -> ShapeModel:
    """Learn from texts and their labelled (begin, kind, end) spans by gradient steps on the likelihood."""
    data = _Stretches(pa.array(texts, pa.string()))
    n, size = len(data.begin), len(KINDS) + 1
    model = ShapeModel(np.zeros((_OFFSETS[-1], size)), np.zeros((size, size)))
    if not n:
        model.features[:, 0] = 1.0
        return model
    truth, begin, end = np.zeros(n, int), data.points(data.begin), data.points(data.end - 1) + 1
    low = np.searchsorted(data.text, np.arange(len(texts) + 1))
    for row, found in enumerate(spans):
        own = slice(low[row], low[row + 1])
        for first, kind, last in found:
            truth[own][(begin[own] < last) & (end[own] > first)] = kind + 1
    steps = data.steps()
    flat = data.features.ravel()
    inner = np.concatenate(steps[1:]) if len(steps) > 1 else np.zeros(0, int)
    squares = [np.full_like(part, 1e-6) for part in model]
    for _ in range(rounds):
        emission = model.features[data.features].sum(1)
        ahead, behind = emission.copy(), np.zeros_like(emission)
        for at in steps[1:]:
            ahead[at] += _log_sum(ahead[at - 1][:, :, None] + model.follows, 1)
        for at in reversed(steps[1:]):
            behind[at - 1] = _log_sum(model.follows + (emission[at] + behind[at])[:, None, :], 2)
        node = ahead + behind
        whole = _log_sum(node, 1)
        missing = np.eye(size)[truth] - np.exp(node - whole[:, None])
        slope = np.stack([np.bincount(flat, np.repeat(missing[:, k], data.features.shape[1]), _OFFSETS[-1]) for k in range(size)], 1)
        pair = np.exp(ahead[inner - 1][:, :, None] + model.follows + (emission[inner] + behind[inner])[:, None, :] - whole[inner][:, None, None]).sum(0)
        seen = np.zeros((size, size))
        np.add.at(seen, (truth[inner - 1], truth[inner]), 1)
        for part, total, gradient in zip(model, squares, (slope, seen - pair), strict=True):
            gradient = gradient / n - 1e-5 * part
            total += gradient**2
            part += 0.3 * gradient / np.sqrt(total)
    return model


def _finder(model, text_column: str) -> Callable[[pa.RecordBatch], list[pa.Array]]:
    def find(rows: pa.RecordBatch) -> list[pa.Array]:
        column = rows.column(text_column)
        data = _Stretches(column)
        found: dict[int, list[tuple[int, int, int, bool]]] = {}
        for row in np.unique(data.text).tolist():
            found[row] = [(*span, True) for span in pattern_spans(column[row].as_py())]
        if model is not None and len(data.begin):
            label = _labels(model.value, data)
            edge = np.ones(len(label) + 1, bool)
            edge[1:-1] = (np.diff(label) != 0) | (np.diff(data.text) > 0) | (data.begin[1:] - data.end[:-1] > 1)
            edges = np.flatnonzero(edge)
            runs = np.flatnonzero(label[edges[:-1]])
            first, last = edges[runs], edges[runs + 1] - 1
            spans = zip(data.text[first].tolist(), label[first].tolist(), data.points(data.begin[first]).tolist(), (data.points(data.end[last] - 1) + 1).tolist(), strict=True)
            by_pattern = {row: list(own) for row, own in found.items()}
            for row, kind, begin, end in spans:
                if all(end <= own[0] or own[2] <= begin for own in by_pattern[row]):
                    found[row].append((begin, kind - 1, end, False))
        flat = [span for row in sorted(found) for span in sorted(found[row])]
        sizes = np.zeros(rows.num_rows, int)
        sizes[list(found)] = [len(own) for own in found.values()]
        begin, kind, end, pattern = zip(*flat, strict=True) if flat else ((), (), (), ())
        values = pa.StructArray.from_arrays([pa.array([KINDS[k] for k in kind], pa.string()), pa.array(begin, pa.int64()), pa.array(end, pa.int64()), pa.array(pattern, pa.bool_())], ["kind", "begin", "end", "by_pattern"])
        return [lists(values, sizes)]

    return find


def label_by_patterns(docs: DataFrame, *, text_column: str = "text", max_rows: int = TRAINING_ROWS) -> DataFrame:
    """A small labelled table from texts in which patterns find personal data: text and personal_data."""
    found = add_columns(docs.select(F.col(text_column).alias("text")).where(r"text rlike '[0-9@]'"), "text", FIELDS, _finder(None, "text"))
    return found.where("size(personal_data) > 0").limit(max_rows)


def train(labelled: DataFrame, *, text_column: str = "text", max_rows: int = TRAINING_ROWS) -> ShapeModel:
    """Fit the field to a table of texts with personal_data spans, of which it takes `max_rows` at most."""
    rows = labelled.select(text_column, "personal_data").limit(max_rows).collect()
    return fit([r[0] or "" for r in rows], [[(s.begin, KINDS.index(s.kind), s.end) for s in r[1] or []] for r in rows])


def find_personal_data(docs: DataFrame, model: ShapeModel, *, text_column: str = "text") -> DataFrame:
    """Add personal_data: each span's kind, its code points from begin to end (exclusive), and whether a pattern
    matched it. Spans that the model alone finds overlap no pattern's. Null and empty texts have none."""
    return add_columns(docs, text_column, FIELDS, _finder(docs.sparkSession.sparkContext.broadcast(model), text_column))


def run_personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts and places of personal data in each document."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    sample = docs.where(F.pmod(F.xxhash64("doc_id"), F.lit(max(1, docs.count() // (10 * TRAINING_ROWS)))) == 0)
    found = find_personal_data(docs, train(label_by_patterns(sample)))
    written = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["begin"], s["end"])), ",")
    by_pattern = F.filter("personal_data", lambda s: s["by_pattern"])

    def count(kind: str) -> Column:
        return F.size(F.filter(by_pattern, lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select(
        "doc_id", *map(count, KINDS),
        F.sha2(written(by_pattern), 256).alias("base_sha256"), written(F.col("personal_data")).alias("spans"))
