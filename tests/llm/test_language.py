from __future__ import annotations

from pyspark.sql import functions as F

from claimcheck.llm.language import identify_languages
from corpus_pipeline import keep_known_languages


def test_held_out_accuracy(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    found = identify_languages(docs.select("doc_id", "text", "lang")).filter("held_out")
    right = found.join(docs.select("doc_id", "lang"), "doc_id").agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int")))
    assert right.first()[0] > 0.98


def test_odd_rows(spark):
    rows = [(i, f"the quick brown fox number {i}", "en", 1) for i in range(20)]
    rows += [(i, f"der schnelle braune fuchs nummer {i}", "de", 1) for i in range(20, 40)]
    rows += [(40, None, "en", 1), (41, "", None, 1), (42, "123 !?", "en", 1), (None, "the brown fox", None, 1),
             (43, "der fuchs 😀 " * 40000, None, 1), (44, "😀 🎉 !", None, 1)]
    docs = spark.createDataFrame(rows, "doc_id int, text string, lang string, score int")
    found = {r.doc_id: r for r in identify_languages(docs).collect()}
    assert [found[i].lang_pred for i in (40, 41, 42, None, 43, 44)] == ["und", "und", "und", "en", "de", "und"]
    assert all(0 <= r.score <= 1 for r in found.values())
    assert all(r.lang_pred == ("en" if r.doc_id < 20 else "de") for r in found.values() if r.doc_id is not None and r.doc_id < 40)


def test_nothing_to_learn(spark):
    docs = spark.createDataFrame([(1, "some text", None)], "doc_id int, text string, lang string")
    assert identify_languages(docs).first().lang_pred == "und"
    assert identify_languages(docs.limit(0)).count() == 0


def test_a_corpus_without_labels_is_kept(spark):
    rows = [(1, "some text", None), (2, "Ünï", None), (3, "123 !?", None), (4, "", None), (5, None, None)]
    docs = spark.createDataFrame(rows, "doc_id int, text string, lang string")
    assert sorted(map(tuple, keep_known_languages(spark, docs, "").collect())) == rows[:2]
