from __future__ import annotations

import math
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from claimcheck.llm.quality import (COUNTS, PLACE_WORDS, grams, judge_quality, kneser_ney, measure, text_counts,
                                    train_model)


def plain_counts(text: str) -> tuple[int, ...]:
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    windows = Counter(tuple(words[i:i + 3]) for i in range(len(words) - 2))
    repeated = {i + k for i in range(len(words) - 2) if windows[tuple(words[i:i + 3])] > 1 for k in range(3)}
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)),
            len(repeated))


def test_counts_equal_a_direct_count(spark, sf0001):
    texts = [r.text or "" for r in spark.read.parquet(f"{sf0001}/documents.parquet").collect()]
    texts += ["", " \n", "a", "a b c a b c", "é\n\né\n x\n x", "<[#]>", "a\x0bb\x85c　d", "x " * 90000, "a b c", "a b c"]
    got = text_counts(pa.array([*texts, None]))
    want = [*map(plain_counts, texts), (0,) * 5]
    assert list(zip(*(got[c].tolist() for c in COUNTS))) == want


def test_probabilities_add_up():
    packed, owner = grams(pa.array(["the cat sat on the mat", "", None, "then they sang"]))
    assert len(packed) == len(owner) == 36
    model = kneser_ney(*np.unique(packed, return_counts=True))
    for context in (packed[3] >> 7, packed[0] >> 7, 5 << 7 | 6):
        assert abs(np.exp(model.score((context << 7) + np.arange(128))).sum() - 1) < 1e-9


def test_noise_goes_and_prose_stays(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    labels = spark.read.parquet(f"{sf001}/labels.parquet")
    found = judge_quality(docs).filter(~F.col("base_failed")).join(labels, "doc_id")
    right = found.groupBy("quality").agg(F.avg(F.col("kept").cast("int")).alias("kept")).collect()
    kept = {r.quality: r.kept for r in right}
    assert kept[1] > 0.99 and kept[0] < 0.05


def test_shuffled_words_go(spark):
    """Sentences made up for the test; every tenth text has the same words in random order."""
    draw = random.Random(5)
    nouns = [a + b for a in "bar cor den fil gam hol jun kel lor mip".split() for b in "an el ist on ump ard er oth".split()]
    verbs = [noun + "s" for noun in nouns[::2]]
    rows = []
    for number in range(600):
        words = [word for _ in range(draw.randint(7, 20)) for word in
                 ("the", draw.choice(nouns), draw.choice(verbs), "a", draw.choice(nouns), "near", "the",
                  draw.choice(nouns), *draw.choice([(), ("and", "then", "sleeps"), ("with", "some", "joy")]))]
        if number % 10 == 0:
            draw.shuffle(words)
        rows.append((number, " ".join(words), "en"))
    found = judge_quality(spark.createDataFrame(rows, "doc_id int, text string, lang string")).filter("not base_failed")
    wrong = [r.doc_id for r in found.collect() if r.kept == (r.doc_id % 10 == 0)]
    assert found.filter("doc_id % 10 = 0").count() > 30 and wrong == []


def plain_order(texts: list[str]) -> list[tuple[int, float | None]]:
    """Pairs that other texts have as well, and by how many nats they are more usual than the reversed ones."""
    counts = [plain_counts(text) for text in texts]
    pairs = [[pair for pair in zip(text.split(), text.split()[1:]) if pair[0] != pair[1]]
             if n_words >= 50 and 2 * repeated <= n_words else [] for text, (n_words, *_, repeated) in zip(texts, counts)]
    own = [Counter(held if 10 * symbols <= n_words else ()) for held, (n_words, _, symbols, *_) in zip(pairs, counts)]
    total = sum(own, Counter())
    out = []
    for of_text, held in zip(pairs, own):
        seen = [(total[a, b] - held[a, b], total[b, a] - held[b, a]) for a, b in of_text]
        gains = [math.log((as_is + 1) / (turned + 1)) for as_is, turned in seen if as_is + turned]
        out.append((len(gains), sum(gains) / len(gains) if gains else None))
    return out


def test_every_pair_of_words_counts(spark):
    """Words made up for the test, 6,000 different ones, most of them rare."""
    draw = random.Random(3)
    texts = [" ".join(f"w{int(6000 ** draw.random())}" for _ in range(draw.randint(40, 400))) for _ in range(300)]
    texts += [texts[0], "", "same " * 60, texts[1] + " #" * 90, "none of these are known", "w1 w2", "w2 w1"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string").selectExpr("*", "'en' AS lang")
    model, n_words = train_model(docs)
    assert n_words == sum(len(text.split()) for text in texts)
    want = plain_order(texts)
    for spread in (n_words, 40 * PLACE_WORDS):
        found = {r.doc_id: r for r in measure(docs, model, spread).collect()}
        assert [found[i].n_known_pairs for i in range(len(texts))] == [n for n, _ in want]
        for number, (_, gain) in enumerate(want):
            got = found[number].order_gain
            assert got == gain or abs(got - gain) < 1e-5


def test_odd_rows(spark):
    docs = spark.createDataFrame([(1, None, None, 1), (1, "", "en", 1), (None, "few words", None, 2)],
                                 "doc_id int, text string, lang string, n_words int")
    assert [r.kept for r in judge_quality(docs).collect()] == [False] * 3
    assert judge_quality(docs.limit(0)).count() == 0
