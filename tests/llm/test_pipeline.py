"""The corpus pipeline on small made-up documents: what goes, what stays whole, and the order of the token files."""

import os
import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from corpus_pipeline import STAGES

pytestmark = pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="TOKENIZER_DIR names the folder of the byte-level BPE file")
COLUMNS = "doc_id long, text string, lang string, source string, n_chars long, target string"


def made_up_text(rng, sentences=9):
    """Prose made up for the test."""
    words = ["river", "stone", "cloud", "garden", "window", "paper", "train", "yellow", "quiet", "seven", "music", "letter", "bridge", "coffee", "winter", "island"]
    return "\n".join(" ".join(rng.choice(words) + rng.choice(["", "s", "ed"]) for _ in range(9)).capitalize() + "." for _ in range(sentences))


def tables(spark, folder, rows, items=()):
    spark.createDataFrame(rows, COLUMNS).repartition(3).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(list(items), "item_id long, text string").coalesce(1).write.parquet(f"{folder}/benchmark.parquet")
    return folder


def stages(spark, folder, scratch):
    """The documents after each stage."""
    docs, found = spark.read.parquet(f"{folder}/documents.parquet"), []
    for number, (name, stage) in enumerate(STAGES):
        kept = stage(spark, docs, folder)
        assert number == len(STAGES) - 1 or kept.columns == docs.columns
        kept.write.parquet(f"{scratch}/stage-{number}")
        docs = spark.read.parquet(f"{scratch}/stage-{number}")
        found.append(docs)
    return found


def test_decisions_take_effect(spark, scratch):
    rng = random.Random(1)
    clean = [made_up_text(rng) for _ in range(40)]
    item = " ".join(made_up_text(rng, 2).split()[:12])
    rows = [(k, text, "en", "ab"[k % 2], None, "mine") for k, text in enumerate(clean)]
    rows += [rows[3], (100, clean[3], "en", None, 5, None), (101, clean[4] + " One more.", "en", "a", 5, "mine"), (102, clean[5] + f" {item} " + made_up_text(rng), None, "b", 5, "mine"),
             (103, None, None, None, None, None), (104, "", "en", "a", 0, "mine"), (105, "# $ % & " * 90, "en", "a", 0, "mine"), (None, made_up_text(rng), "en", "a", 1, "mine")]
    good, single, apart, mixed, written = stages(spark, tables(spark, f"{scratch}/in", rows, [(1, item), (2, None)]), scratch)
    ids = lambda docs: sorted(r.doc_id for r in docs.where("doc_id is not null").collect())
    assert ids(good) == sorted([*range(40), 3, 100, 101, 102])
    assert ids(single) == [*range(40), 102] and ids(apart) == list(range(40))
    texts = {(r.doc_id, r.text, r.target) for r in apart.collect()}
    copies = [r for r in mixed.select("*", F.col("_metadata.file_name").alias("file"), F.col("_metadata.row_index").alias("row")).collect()]
    assert copies and all((r.doc_id, r.text, r.target) in texts for r in copies)
    in_files = [r.doc_id for r in sorted(copies, key=lambda r: (r.file, r.row))]
    assert [r.doc_id for r in written.orderBy("start").collect()] == in_files != sorted(in_files, key=lambda k: -1 if k is None else k)


def test_no_documents(spark, scratch):
    assert corpus_pipeline.run(spark, tables(spark, scratch, [])).collect() == []
