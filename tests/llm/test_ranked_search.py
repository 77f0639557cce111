"""Ranked search against the score of every document, worked out one by one."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from claimcheck.llm.ranked_search import Block, Statistics, search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text):
    return [re.sub("[A-Z]", lambda m: m[0].lower(), t) for t in TERM.findall(text or "")]


def expected(docs, items, top):
    held = [(i, Counter(terms(t))) for i, t in docs if terms(t)]
    n, total = len(held), sum(c.total() for _, c in held)
    df = Counter(t for _, c in held for t in c)
    out = []
    for item, text in items:
        scores = []
        for doc_id, counts in held:
            m = 75 + 25 * counts.total() * n // total
            score = sum(math.floor(1000 * math.log((2 * n + 2) / (2 * df[t] + 1)))
                        * (1_000_000_000 * counts[t] // (1000 * counts[t] + 12 * m)) for t in terms(text) if counts[t])
            scores.append((-score, doc_id))
        out += [(item, rank, doc_id, -score) for rank, (score, doc_id) in enumerate(sorted(scores)[:top], 1) if score]
    return sorted(out)


@pytest.mark.parametrize("block_terms", [50, 1 << 20])
def test_ranks_equal_brute_force(spark, block_terms):
    rnd = random.Random(3)
    words = ["The", "the", "Été", "été", "ÉTÉ", "x1", "don't", "a_b", *[f"w{i}" for i in range(60)]]
    weights = [1 / (i + 1) for i in range(len(words))]
    docs = [(i, " ".join(rnd.choices(words, weights, k=rnd.choice([0, 1, 5, 40, 400])))) for i in range(600)]
    docs += [(1000 + i, "the w7 w7 w9") for i in range(60)] + [(2000, None), (2001, ""), (2002, "?!")]
    docs.append((2003, "w1 w50 " * 50_000))
    items = [(i, " ".join(rnd.choices(words, k=rnd.choice([1, 4, 30])))) for i in range(25)]
    items += [(98, "w7 w7 w9"), (99, None), (100, "..."), (101, "unheard of")]
    got = search(spark.createDataFrame(docs, "doc_id bigint, text string").repartition(3),
                 spark.createDataFrame(items, "item_id bigint, text string"), block_terms=block_terms)
    assert sorted(map(tuple, got.collect())) == expected(docs, items, 20)


def test_odd_tables(spark):
    docs = spark.createDataFrame([("b", "tree", 1), (None, "tree", 1), ("a", "tree", 1), ("a", "tree", 1), ("c", "sea sea", 1)],
                                 "doc_id string, text string, score int")
    items = spark.createDataFrame([(1, "tree", 1), (1, "sea", 1)], "item_id int, text string, rank int")
    got = search(docs, items, top=4).orderBy("score", "rank").collect()
    assert sorted((r["rank"], r.doc_id) for r in got if r.doc_id != "c") == [(1, "a"), (2, "a"), (3, "b"), (4, None)]
    assert [r["rank"] for r in got if r.doc_id == "c"] == [1]
    assert search(docs.limit(0), items).collect() == [] == search(docs, items.limit(0)).collect()


def test_lists_are_left_once_nothing_below_can_win():
    """One document leads both lists by far, so the thousands below it stay unread."""
    rows = 5000
    block = Block(pa.table({"doc_id": range(rows), "length": [100] * rows, "terms": [[0, 1]] * rows,
                            "counts": [[90, 90]] + [[1 + i % 2, 2 - i % 2] for i in range(1, rows)]}),
                  Statistics(rows, 100 * rows, np.array([5, 5])))
    read = []
    block.docs = type("Counted", (), {"__getitem__": lambda self, at, docs=block.docs: read.extend(at) or docs[at]})()
    assert [doc for _, doc in block.best(np.array([0, 1]), np.array([5, 5]), 1, 0)] == [0]
    assert len(read) < 100 and not block.seen.any() and not block.gain.any()
