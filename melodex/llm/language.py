"""Language identification: multinomial naive Bayes over hashed character n-grams.

The log-probability matrix has a row for each hash bucket and a column for each language; it is broadcast,
and a batch of texts is scored by gathering the rows of its n-grams and adding them up text by text.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from melodex.llm.bytes import slices, text_bytes
from melodex.llm.columns import add_columns

BUCKETS = 1 << 16
ORDERS = (1, 2, 3)
TRAINING_ROWS = 60_000
UNKNOWN = "und"
_FACTORS = np.array([0x9E3779B1, 0x85EBCA77, 0xC2B2AE3D], np.uint32)


@cache
def _characters() -> tuple[np.ndarray, np.ndarray]:
    """For each code point, its lower-case form, or a space if it is no letter; and whether it is a letter."""
    letter = np.array([chr(c).isalpha() for c in range(0x110000)])
    low = np.where(letter, np.arange(0x110000), 32).astype(np.uint32)
    for c in np.flatnonzero(letter[:0x20000]).tolist():
        lower = chr(c).lower()
        low[c] = ord(lower) if len(lower) == 1 else c
    return low, letter


def _ngrams(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash buckets of all n-grams within words, the text of each, and each text's number of letters."""
    data, starts = text_bytes(column)
    points = np.frombuffer(bytes(data).decode("utf-8", "replace").encode("utf-32-le", "replace"), np.uint32)
    first = np.append(0, np.cumsum((data & 0xC0) != 0x80))[starts]
    low, letter = _characters()
    text = np.repeat(np.arange(len(column)), np.diff(first))
    letters = np.bincount(text[letter[points]], minlength=len(column))
    chars = np.full(len(points) + 2, 32, np.uint32)
    chars[1:-1] = low[points]
    buckets, owners = [], []
    for order in ORDERS:
        # an n-gram begins at a letter or at the space before one, and may end at a space
        code = np.full(len(points), order * 0x27D4EB2F & 0xFFFFFFFF, np.uint32)
        for k in range(order):
            shift = 1 if order == 1 else 0
            code += chars[k + shift : k + shift + len(points)] * _FACTORS[k]
        centre = letter[points]
        code ^= code >> np.uint32(15)
        code *= np.uint32(0x2C1B3C6D)
        buckets.append((code[centre] >> np.uint32(16)).astype(np.int64))
        owners.append(text[centre])
    return np.stack(buckets, 1), owners[0], letters


def _even_limit(sizes: list[int], total: int) -> float:
    """The limit at which groups of these ascending sizes, each cut down to it, have `total` rows together."""
    for k, size in enumerate(sizes):
        if size * (len(sizes) - k) > total:
            return total / (len(sizes) - k)
        total -= size
    return max(sizes, default=0)


def train(labelled: DataFrame, *, text_column: str = "text", label_column: str = "lang",
          max_rows: int = TRAINING_ROWS) -> tuple[list[str], np.ndarray]:
    """Learn from rows with a label: the languages, and the matrix of log-probabilities (buckets by languages).

    Of larger tables about `max_rows` rows are used, chosen by the hash of their text, the same ones in every run.
    Only the languages with most rows are thinned, down to the same number of rows each, so that rare ones stay whole.
    """
    labelled = labelled.select(F.col(text_column).alias("text"), F.col(label_column).cast("string").alias("label")).where("label is not null")
    sizes = {row["label"]: row["count"] for row in labelled.groupBy("label").count().collect()}  # a row for each column of the matrix
    most = _even_limit(sorted(sizes.values()), max_rows)
    thinned = {label: int(most / n * (1 << 20)) for label, n in sizes.items() if n > most}
    if thinned:
        share = F.create_map(*(F.lit(part) for pair in thinned.items() for part in pair))[F.col("label")]
        labelled = labelled.where(F.pmod(F.xxhash64("text"), F.lit(1 << 20)) < F.coalesce(share, F.lit(1 << 20)))

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, np.ndarray] = {}
        for rows in slices(batches, "text"):
            buckets, owner, _ = _ngrams(rows.column("text"))
            labels = np.array(rows.column("label").to_pylist(), object)
            for label in set(labels):
                total = totals.setdefault(label, np.zeros(BUCKETS, np.int64))
                total += np.bincount(buckets[(labels == label)[owner]].ravel(), minlength=BUCKETS)
        for label, total in totals.items():
            at = np.flatnonzero(total)
            yield pa.RecordBatch.from_arrays([pa.array([label] * len(at), pa.string()), pa.array(at), pa.array(total[at])], ["label", "bucket", "n"])

    counts = labelled.mapInArrow(count, "label string, bucket long, n long").groupBy("label", "bucket").agg(F.sum("n").alias("n")).toPandas()
    languages = sorted(counts["label"].unique())
    table = np.zeros((BUCKETS, len(languages)))
    table[counts["bucket"].to_numpy(np.int64), np.searchsorted(languages, counts["label"].to_numpy())] = counts["n"]
    table += 0.5
    return languages, np.log(table / table.sum(0)).astype(np.float32)


def predict(docs: DataFrame, model: tuple[list[str], np.ndarray], *, text_column: str = "text") -> DataFrame:
    """Add lang_pred and score, the probability of that language given an average n-gram's evidence times ten.

    Texts that are null or have no letters, and all texts if nothing was learned, get `und` and score 0.
    Equal languages are settled by name.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(rows: pa.RecordBatch) -> list[pa.Array]:
        languages, table = shared.value
        buckets, owner, letters = _ngrams(rows.column(text_column))
        names, best = np.full(rows.num_rows, UNKNOWN, object), np.zeros(rows.num_rows)
        known = np.flatnonzero(letters)
        if len(known) and languages:
            total = sum(np.add.reduceat(table[buckets[:, k]], np.searchsorted(owner, known), axis=0, dtype=np.float64) for k in range(len(ORDERS)))
            chosen = total.argmax(1)
            evidence = total - total.max(1, keepdims=True)
            evidence *= np.minimum(1, 10 / letters[known])[:, None]
            best[known] = 1 / np.exp(evidence).sum(1)
            names[known] = np.array(languages, object)[chosen]
        return [pa.array(names, pa.string()), pa.array(best)]

    return add_columns(docs, text_column, "lang_pred string, score double", score)


def run_document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predict each document's language, learning from three quarters of the labelled documents."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    model = train(docs.where(~held_out))
    return predict(docs.select("doc_id", held_out.alias("held_out"), "text"), model).select("doc_id", "held_out", "lang_pred", "score")
