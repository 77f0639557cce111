from __future__ import annotations

import zlib
from collections import Counter, defaultdict

from claimcheck.llm.sharding import assign_shards


def test_equal_shards_without_gaps(spark):
    rows = [(i, f"text {i % 7}") for i in range(150)] + [(9, "same")] * 90 + [(9, str(i)) for i in range(60)]
    rows += [(None, None), (None, ""), (1, "é" * 5000)]
    docs = spark.createDataFrame([(i, t, 1) for i, t in rows], "doc_id int, text string, shard int")
    found = assign_shards(docs, shards=5, nodes=8, cells=4).collect()
    slots = defaultdict(list)
    for r in found:
        slots[r.shard].append(r.slot)
    assert sorted(slots) == list(range(5))
    assert max(map(len, slots.values())) - min(map(len, slots.values())) <= 1
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert Counter((r.doc_id, r.size, r.text_crc32) for r in found) == Counter(
        (i, len((t or "").encode()) + 1, zlib.crc32((t or "").encode())) for i, t in rows)


def test_few_rows_move_when_a_shard_is_added(spark):
    docs = spark.range(4000).selectExpr("id as doc_id", "'x' as text")
    few = {r.doc_id: r.shard for r in assign_shards(docs, 7).collect()}
    more = {r.doc_id: r.shard for r in assign_shards(docs, 8).collect()}
    assert sum(few[i] != more[i] for i in few) < 0.5 * len(few)


def test_many_shards_are_all_filled(spark):
    docs = spark.range(3000).selectExpr("id as doc_id", "'x' as text")
    sizes = Counter(r.shard for r in assign_shards(docs, shards=700, nodes=1).collect())
    assert sizes.total() == 3000 and set(sizes) == set(range(700))
    assert max(sizes.values()) - min(sizes.values()) <= 1


def test_splitting_the_arcs_moves_few_rows(spark):
    docs = spark.range(20000).selectExpr("id as doc_id", "'x' as text")
    few = {r.doc_id: r.shard for r in assign_shards(docs, 32).collect()}
    more = {r.doc_id: r.shard for r in assign_shards(docs, 33).collect()}
    assert sum(few[i] != more[i] for i in few) < 0.5 * len(few)


def test_fewer_rows_than_shards(spark):
    docs = spark.createDataFrame([(1, "a"), (2, "b")], "doc_id int, text string")
    assert len({r.shard for r in assign_shards(docs).collect()}) == 2
    assert assign_shards(docs.limit(0)).count() == 0
