from __future__ import annotations

import os
import time

import pytest
import sentencepiece

from claimcheck.llm.pieces import MODEL_FILE, encode_and_decode, encode_words, merge_word, read_model

TEXTS = ["The internationalisation of energy-efficient cooking", "  two  spaces   here ", "line\n\n ends\n", "a",
         " ", "\n", "é 漢字 😀 \t tab", "<s> </s> <0x0A>", "word word word", "x" * 300, "", None]


@pytest.fixture(scope="module")
def path():
    return os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE)


@pytest.mark.parametrize("words", [4, 1000])
def test_ids_equal_the_library_and_decode_to_the_text(spark, path, words):
    rows = [(i, t, 1) for i, t in enumerate(TEXTS)]
    docs = spark.createDataFrame(rows, "doc_id int, text string, ids int")
    got = {r.doc_id: r for r in encode_and_decode(docs, path, words).collect()}
    plain = sentencepiece.SentencePieceProcessor(model_file=path)
    for i, text in enumerate(TEXTS):
        assert got[i].ids == (plain.encode(text) if text else []), text
        assert got[i].text == (text or "") and got[i].n_ids == len(got[i].ids)


def test_lattice_equals_merging_in_place(spark, path, sf0001):
    docs = spark.read.parquet(f"{sf0001}/documents.parquet")
    words = {w for r in docs.collect() for w in (r.text or "").split(" ") if w and "\n" not in w}
    model = read_model(path)
    words = sorted({" " + w for w in words})[::7]
    got = encode_words(spark.createDataFrame([(w,) for w in words], "word string"), model).collect()
    assert len(got) == len(words)
    assert all(r.ids == merge_word(r.word, model) for r in got)


def test_the_sign_for_a_space_comes_back(spark, path):
    docs = spark.createDataFrame([(1, "a▁b"), (None, "a b")], "doc_id int, text string")
    assert {r.text for r in encode_and_decode(docs, path).collect()} == {"a▁b", "a b"}


def test_empty_table(spark, path):
    assert encode_and_decode(spark.createDataFrame([], "doc_id int, text string"), path).count() == 0


def test_long_words_take_seconds(spark, path):
    texts = ["漢字仮名" * 25_000, "internationalisation" * 50, "aGVsbG8gd29ybGQ" * 7_000]
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id int, text string")
    plain = sentencepiece.SentencePieceProcessor(model_file=path)
    start = time.monotonic()
    got = {r.doc_id: r for r in encode_and_decode(docs, path).collect()}
    assert time.monotonic() - start < 60
    assert all(got[i].ids == plain.encode(t) and got[i].text == t for i, t in enumerate(texts))
