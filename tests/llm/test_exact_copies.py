"""Groups of equal texts against a comparison of all texts."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

from claimcheck.llm.exact_copies import PREFIX_CHARS, exact_copies, without_copies


def expected(rows):
    groups = defaultdict(list)
    for doc_id, text in rows:
        groups[text or ""].append(doc_id)
    return sorted((doc_id, max(groups[text or ""]), len(groups[text or ""]), doc_id == max(groups[text or ""]),
                   hashlib.sha256((text or "").encode()).hexdigest()) for doc_id, text in rows)


def test_groups_equal_brute_force(spark):
    rnd = random.Random(5)
    start = "a" * PREFIX_CHARS
    texts = [None, "", " ", "é", "é", start, start + "b", start + "c", "word " * 20_000, "word " * 19_999 + "Word "]
    rows = [(i, rnd.choice(texts) if rnd.random() < 0.7 else f"text {i}") for i in range(400)]
    rows += [(i, "copy") for i in range(1000, 1600)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    got = exact_copies(docs, digest=True)
    assert sorted(map(tuple, got.collect())) == expected(rows)
    assert sorted(map(tuple, exact_copies(docs).collect())) == [r[:4] for r in expected(rows)]
    assert sorted(r.text or "" for r in without_copies(docs).collect()) == sorted({t or "" for _, t in rows})


def test_odd_tables(spark):
    odd = spark.createDataFrame([(1, "a", 7, 7), (1, "a", 7, 7), (None, "a", 7, 7), (None, "b", 7, 7)],
                                "doc_id bigint, text string, slot int, group_size int")
    got = exact_copies(odd).collect()
    assert sorted((r.keep_id or 0, r.group_size) for r in got) == [(0, 1), (1, 3), (1, 3), (1, 3)]
    assert sum(r.kept for r in got) == 2
    assert exact_copies(odd.limit(0)).collect() == []
