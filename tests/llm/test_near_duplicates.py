from __future__ import annotations

import random
import re

import numpy as np
import pytest
import xxhash

from claimcheck.llm import gray_index
from claimcheck.llm.components import connected_components
from claimcheck.llm.gray_index import GrayTree, near_links
from claimcheck.llm.near_duplicates import near_duplicate_groups, one_of_each_group

SCHEMA = "doc_id bigint, text string, fingerprint string, component bigint"


def plain_fingerprint(text: str | None) -> int:
    lowered = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    if not words:
        return 0
    shingles = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))]
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_components(values: list[int], distance: int) -> list[int]:
    root = list(range(len(values)))
    changed = True
    while changed:
        changed = False
        for i, x in enumerate(values):
            for j, y in enumerate(values):
                if (x ^ y).bit_count() <= distance and root[i] > root[j]:
                    root[i], changed = root[j], True
    return root


def cluster(rng: random.Random, n: int) -> list[int]:
    """Distinct random values with neighbours at a few flipped bits."""
    out = set()
    while len(out) < n:
        v = rng.getrandbits(64)
        for _ in range(rng.choice([1, 1, 2, 8])):
            out.add(v)
            for _ in range(rng.randint(1, 5)):
                v ^= 1 << rng.randrange(64)
    return sorted(out)[:n]


def test_tree_links_what_all_pairs_link():
    rng = random.Random(3)
    for n in (1, 2, 9, 70, 300):
        values = cluster(rng, n)
        tree = GrayTree(np.zeros(n, np.int64), np.array(values, np.uint64))
        labels = tree.link(3)
        want = plain_components([int(v) for v in tree.values], 3)
        assert [want[i] for i in labels] == want
        assert len(set(labels.tolist())) == len(set(want))


@pytest.mark.parametrize("limit", [10, 200_000])
def test_links_meet_over_keys_and_divided_keys(spark, limit):
    rng = random.Random(4)
    values = cluster(rng, 150)
    rows = [((v - (1 << 64)) if v >> 63 else v,) for v in values]
    edges = near_links(spark.createDataFrame(rows, "fingerprint bigint"), 3, limit)
    got = {r.node % (1 << 64): r.component for r in connected_components(edges).collect()}
    want = plain_components(values, 3)
    for i, v in enumerate(values):
        for j, w in enumerate(values):
            same = got.get(v, v) == got.get(w, w)
            assert same == (want[i] == want[j])


def test_groups_match_a_direct_count(spark):
    base = " ".join(f"word{i}" for i in range(400))
    texts = [base, base + " more", base.upper(), "short", "short", None, "", " \t\n", "a b", "Été a b",
             "été a b", base.replace("word7 ", "other "), "x y z", "a b c d " * 3000]
    rows = [(i + 5, t, "clash", 1) for i, t in enumerate(texts)] + [(5, base, None, None), (None, base, None, 2)]
    got = near_duplicate_groups(spark.createDataFrame(rows, SCHEMA)).collect()
    assert len(got) == len(rows)
    values = [plain_fingerprint(r[1]) for r in rows]
    roots = plain_components(values, 3)
    want = sorted((r[0] or -1, v, min(rows[j][0] for j in range(len(rows))
                                      if roots[j] == roots[i] and rows[j][0] is not None))
                  for i, (r, v) in enumerate(zip(rows, values)))
    assert sorted((r.doc_id or -1, r.fingerprint % (1 << 64), r.component_id) for r in got) == want


def test_one_row_of_each_group_stays(spark):
    base = " ".join(f"word{i}" for i in range(400))
    rows = [(3, base), (2, base + " more"), (2, "quite another text"), (None, "no id"), (None, base), (7, "no id"),
            (2, base + " more"), (None, "alone here"), (None, "and me too")]
    docs = spark.createDataFrame([(i, t, "x", 1) for i, t in rows], SCHEMA)
    kept = sorted(((r.doc_id or 0), r.text) for r in one_of_each_group(docs).collect())
    assert kept == [(0, "alone here"), (0, "and me too"), (2, "quite another text"), (2, base + " more"), (7, "no id")]


def test_empty_table(spark):
    assert near_duplicate_groups(spark.createDataFrame([], SCHEMA)).count() == 0


def test_groups_are_read_in_pieces(monkeypatch):
    import pyarrow as pa
    monkeypatch.setattr(gray_index, "ROWS_AT_ONCE", 3)
    table = [(1, 0, 8), (1, 0, 9), (1, 4, 4), (1, 4, 5), (1, 4, 7), (2, 4, 4)]
    batches = [pa.RecordBatch.from_arrays([pa.array([r[k]]) for k in range(3)], ["m", "k", "f"])
               for r in table]
    found = [x for b in gray_index._link_batches(3)(iter(batches)) for x in b.to_pylist()]
    assert sorted(sorted(x.values()) for x in found) == [[4, 7], [5, 7], [8, 9]]
