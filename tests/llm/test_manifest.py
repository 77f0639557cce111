"""The manifest against a plain tree over small tables, and stored paths for long ones."""

from __future__ import annotations

import random
import zlib
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from claimcheck.llm import manifest as M


def h(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def tree(leaves):
    """Root, and the siblings of every leaf with the side they are on."""
    paths, row, members = [[] for _ in leaves], leaves, [[i] for i in range(len(leaves))]
    while len(row) > 1:
        for k, below in enumerate(members):
            run = row[k // 2 * 2:k // 2 * 2 + 2]
            for i in below:
                paths[i].append((run[:k % 2], run[k % 2 + 1:]))
        row = [h(*row[i:i + 2]) for i in range(0, len(row), 2)]
        members = [sum(members[i:i + 2], []) for i in range(0, len(members), 2)]
    return row[0], paths


def leaf(row, more=0):
    values = [row[0], row[3], row[2], None if row[4] is None else row[4] + more, row[1]]
    return h(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in values])


def expected(rows):
    langs = sorted({r[2] for r in rows}, key=lambda v: (v is not None, (v or "").encode()))
    groups = {lang: sorted((r for r in rows if r[2] == lang), key=lambda r: r[0]) for lang in langs}
    built = {lang: tree([leaf(r) for r in group]) for lang, group in groups.items()}
    root, upper = tree([built[lang][0] for lang in langs])
    out = []
    for lang, above in zip(langs, upper):
        for row, path in zip(groups[lang], built[lang][1]):
            node = leaf(row, zlib.crc32(str(row[0]).encode()) % 7 == 0)
            for left, right in path + above:
                node = h(*left, node, *right)
            siblings = [s for left, right in path + above for s in left + right]
            out.append((row[0], leaf(row), built[lang][0], root, h(*siblings), node, node == root))
    return sorted(out)


def test_every_level_is_stored_once_and_subtrees_are_runs():
    for levels in range(1, 12):
        order = M.places(levels)
        assert [len(level) for level in order] == [2 ** k for k in range(levels)]
        assert sorted(sum(order, [])) == list(range(2 ** levels - 1))
    order = M.places(4)
    assert order[0] + order[1] == [0, 1, 2] and [order[2][1], *order[3][2:4]] == [6, 7, 8]


@pytest.mark.parametrize("count", [1, 2, 3, 5, 1024, 1025, 2600])
def test_report_equals_plain_trees(spark, tmp_path, count):
    rnd = random.Random(count)
    rows = [(i * 3 - 40, rnd.choice([None, "", "é", f"text {i}"]), rnd.choice([None, "", "de", "en", "en", "en", "é"]),
             rnd.choice([None, "web"]), rnd.choice([None, 0, 9, 10])) for i in range(count)]
    (spark.createDataFrame(rows, "doc_id bigint, text string, lang string, source string, n_chars bigint")
     .repartition(3).write.parquet(f"{tmp_path}/documents.parquet"))
    assert sorted(map(tuple, M.manifest_report(spark, str(tmp_path)).collect())) == expected(rows)


def test_odd_tables(spark):
    row = (None, "a", None, None, None, "x")
    docs = spark.createDataFrame([row, row, (1, "a" * 200_000, "en", None, 5, "x")],
                                 "doc_id bigint, text string, lang string, source string, n_chars bigint, block string")
    leaves = M.document_leaves(docs, F.lit(False), F.col("n_chars"))
    got = M.check_leaves(M.build_manifest(leaves, ["doc_id"])).collect()
    assert len(got) == 3 and all(r.verified for r in got) and len({r.root for r in got}) == 1
    assert M.check_leaves(M.build_manifest(leaves.limit(0), ["doc_id"])).collect() == []
