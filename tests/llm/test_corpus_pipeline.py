"""All stages in a row over small corpora with odd rows."""

from __future__ import annotations

import corpus_pipeline

PASSAGE = "it was the best of times it was the worst of times it was the age of wisdom and of foolishness too"


def corpus(spark, folder, rows, columns):
    spark.createDataFrame(rows, columns).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(1, PASSAGE)], "item_id int, text string").write.parquet(f"{folder}/benchmark.parquet")
    return {r.doc_id: r.text for r in corpus_pipeline.run(spark, str(folder)).collect()}


def test_every_decision_takes_effect(spark, tmp_path):
    story = " ".join(f"the {a} brown fox jumps over the {b} dog" for a in ("quick", "slow") for b in ("lazy", "old", "young"))
    rows = [(1, story, "en", "a", 1), (2, story, "en", "b", 1), (3, f"He said: {PASSAGE}", "en", "a", 1),
            (4, "the secret is out: password = hunter2hunter2 and the fox knows it", "en", "a", 1),  # made up for the test
            (5, "der schnelle braune fuchs springt über den faulen hund", "de", None, None),
            (6, "123 !? 😀", "en", "a", 1), (7, None, "en", "a", 1), (8, "", None, "a", 1), (9, "x" * 70_000, "en", "a", 1)]
    got = corpus(spark, tmp_path, rows, "doc_id bigint, text string, lang string, source string, n_chars bigint")
    assert got == {1: story, 4: "the secret is out: [assign] and the fox knows it", 5: rows[4][1], 9: "x" * 70_000}


def test_without_labels_or_rows(spark, tmp_path):
    got = corpus(spark, tmp_path / "plain", [(1, "some text here"), (2, "123")], "doc_id bigint, text string")
    assert got == {1: "some text here"}
    assert corpus(spark, tmp_path / "none", [], "doc_id bigint, text string, lang string, n_chars bigint") == {}
