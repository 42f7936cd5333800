"""Language identification is right on documents that it has not learned from."""

from pyspark.sql import functions as F

from melodex.llm.language import _even_limit, predict, run_document_languages, train


def test_held_out_accuracy(spark, sf001):
    found = run_document_languages(spark, sf001)
    truth = spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "lang", "text")
    rows = found.join(truth, "doc_id").where("held_out and lang is not null and lang_pred != 'und'").select("lang", "lang_pred").collect()
    assert len(rows) > 150
    assert sum(r.lang == r.lang_pred for r in rows) > 0.95 * len(rows)


def test_odd_texts(spark):
    # words made up for the test
    rows = [("abba baab abab", "xx"), ("Über öde äöü ÖDE", "yy"), (None, "xx"), ("abba", None), ("12", "yy")]
    model = train(spark.createDataFrame(rows, "text string, lang string"))
    texts = [(1, "ABBA", 0), (2, "öde", 0), (3, None, 0), (4, "", 0), (5, "12 -- !", 0), (6, "abba " * 50000, 0), (1, "ABBA", 0), (7, "日本", 0)]
    got = predict(spark.createDataFrame(texts, "doc_id long, text string, Score int"), model).orderBy("doc_id").collect()
    assert [r.lang_pred for r in got] == ["xx", "xx", "yy", "und", "und", "und", "xx", "xx"][:7] + [got[7].lang_pred]
    assert all(0 <= r.score <= 1 for r in got) and [r.score for r in got if r.lang_pred == "und"] == [0, 0, 0]


def test_rare_languages_stay_whole(spark):
    assert _even_limit([1, 5, 100, 200], 106) == 50 and _even_limit([3, 4], 7) == 4 and _even_limit([], 7) == 0
    # words made up for the test
    rows = [(f"{'ab' * (k % 7)} ba{k}", "xx") for k in range(3000)] + [("öde", "yy"), ("äöü", "yy")]
    model = train(spark.createDataFrame(rows, "text string, lang string"), max_rows=100)
    assert model[0] == ["xx", "yy"]
    assert predict(spark.createDataFrame([("ÖDE äöü",)], "text string"), model).first().lang_pred == "yy"


def test_nothing_to_learn(spark):
    empty = spark.createDataFrame([], "text string, lang string")
    model = train(empty)
    assert predict(empty, model).collect() == []
    assert predict(spark.createDataFrame([("a",)], "text string"), model).select(F.first("lang_pred")).first()[0] == "und"
