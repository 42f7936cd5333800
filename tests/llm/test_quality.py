"""Quality verdicts: exact counts, and agreement with labels that the rules have not seen."""

import random
import re
import textwrap

from pyspark.sql import functions as F

from melodex.llm.quality import RULES, judge, keep_good, measure, run_quality_verdicts


def brute(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    runs = [tuple(words[k : k + 3]) for k in range(len(words) - 2)]
    again = {k + j for k, run in enumerate(runs) if runs.count(run) > 1 for j in range(3)}
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(again)


def test_counts_equal_plain_ones(spark):
    rng = random.Random(8)
    # texts made up for the test
    parts = ["a", "b", " ", "  ", "\n", "\t", "é#", "a b a b", "\r\n", "x|<", " ", "🙂", "\x0b", "f", "\f"]
    texts = ["".join(rng.choice(parts) for _ in range(rng.randrange(40))) for _ in range(300)] + [None, "", " \n", "of of of of", "f f x", "\ff x\f", "one two", "z " * 3000 + "end"]
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) for r in measure(frame).collect()}
    for k, text in enumerate(texts[:-1]):
        assert got[k] == brute(text), text
    assert got[len(texts) - 1] == (3001, 3003, 0, 0, 3000)


def test_verdicts_agree_with_labels(spark, sf001):
    labels = spark.read.parquet(f"{sf001}/labels.parquet")
    rows = run_quality_verdicts(spark, sf001).where("not base_failed").join(labels, "doc_id").groupBy("quality").agg(F.avg(F.col("kept").cast("int")).alias("kept")).collect()
    kept = {r.quality: r.kept for r in rows}
    assert kept[1] > 0.99 and kept[0] < 0.2


def test_clean_text_with_wrapped_lines_is_kept(spark, sf001):
    labels = {r.doc_id: r.quality for r in spark.read.parquet(f"{sf001}/labels.parquet").collect()}
    docs = [(r.doc_id, r.text or "") for r in spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "text").collect()]
    wrapped = {k for k, _ in docs if k % 3 == 0 and labels.get(k) != 0}
    docs = [(k, "\n".join(textwrap.fill(p, 72) for p in text.split("\n")) if k in wrapped else text) for k, text in docs]
    rows = judge(measure(spark.createDataFrame(docs, "doc_id long, text string")).checkpoint()).where("not base_failed").collect()
    kept = [r.kept for r in rows if r.doc_id in wrapped and labels.get(r.doc_id) == 1]
    assert len(kept) > 90 and sum(kept) > 0.98 * len(kept)
    bad = [r.kept for r in rows if labels.get(r.doc_id) == 0]
    assert sum(bad) < 0.2 * len(bad)


def test_a_rule_that_errs_does_not_outweigh_the_others(spark):
    # counts made up for the test: one rule speaks against a third of the good documents
    good = dict(n_words=100, word_chars=500, n_symbols=0, n_repeat_words=0, n_dup_lines=0, n_lines=5, n_exclamations=0, n_paragraphs=5, n_ended=5)
    bad = good | dict(word_chars=800, n_symbols=90, n_exclamations=10)
    rows = [good] * 1200 + [good | dict(n_ended=0)] * 600 + [bad] * 200
    kept = judge(spark.createDataFrame(rows)).groupBy("n_symbols", "n_ended").agg(F.avg(F.col("kept").cast("int"))).collect()
    assert len(RULES) == 6 and {tuple(r) for r in kept} == {(0, 5, 1.0), (0, 0, 1.0), (90, 5, 0.0)}


def test_filter_keeps_columns(spark):
    text = " ".join(f"word{k}" for k in range(80)) + "."
    docs = spark.createDataFrame([(1, text, 7), (1, text, 7), (2, None, 7), (3, "short", 7)], "doc_id long, text string, n_words int")
    assert [tuple(r) for r in keep_good(docs).collect()] == [(1, text, 7)] * 2
    assert keep_good(docs.limit(0)).collect() == []
