"""Links between 64-bit fingerprints that differ in few bits.

Fingerprints that differ in at most ``d`` bits agree in one of ``d + 1`` runs
of bits, so each run makes a key under which they meet.  Within a key the
fingerprints are sorted by Gray rank, which puts similar ones side by side,
and a tree of nodes over the sorted list keeps the bits that all members of a
node share.  Two nodes whose shared bits already differ in more than ``d``
places are dropped with everything below them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimcheck.session import materialize

FAN_OUT = 8
PAIRS_AT_ONCE = 1 << 20
ROWS_AT_ONCE = 1 << 16
GROUP_LIMIT = 200_000


def gray_rank(values: np.ndarray) -> np.ndarray:
    """Place of each value in the order where neighbours differ in one bit."""
    rank = values.copy()
    for shift in (1, 2, 4, 8, 16, 32):
        rank ^= rank >> np.uint64(shift)
    return rank


class GrayTree:
    """Sorted fingerprints with the shared bits of every run of neighbours.

    ``levels[0]`` are the fingerprints themselves; a node of level k + 1 spans
    up to FAN_OUT nodes of level k of the same group, and the last level has
    one node for each group.
    """

    def __init__(self, group: np.ndarray, values: np.ndarray):
        order = np.lexsort((gray_rank(values), group))
        self.values, group = values[order], group[order]
        self.labels = np.arange(len(values))
        self.levels = [(self.values, np.full(len(values), ~np.uint64(0)))]
        self.children: list[np.ndarray] = []
        self.spans = [np.arange(len(values) + 1)]
        every, some = self.values, self.values
        while len(group) > 1 and (group[1:] == group[:-1]).any():
            first = np.r_[True, group[1:] != group[:-1]]
            place = np.arange(len(group)) - np.maximum.accumulate(np.where(first, np.arange(len(group)), 0))
            heads = np.flatnonzero(place % FAN_OUT == 0)
            every, some = np.bitwise_and.reduceat(every, heads), np.bitwise_or.reduceat(some, heads)
            group = group[heads]
            self.levels.append((every, ~(every ^ some)))
            self.children.append(np.r_[heads, place.size])
            self.spans.append(self.spans[-1][self.children[-1]])

    def _join(self, a: np.ndarray, b: np.ndarray) -> None:
        """Give linked fingerprints the smaller of their labels until all agree."""
        while len(a):
            low = np.minimum(self.labels[a], self.labels[b])
            high = np.maximum(self.labels[a], self.labels[b])
            keep = low != high
            a, b = a[keep], b[keep]
            np.minimum.at(self.labels, high[keep], low[keep])
            while (self.labels[self.labels] != self.labels).any():
                self.labels = self.labels[self.labels]

    def link(self, distance: int) -> np.ndarray:
        """Index, for each fingerprint, of the first one in its linked set."""
        near = np.bitwise_count(self.values[1:] ^ self.values[:-1]) <= distance
        if len(self.levels) > 1:
            same = np.ones(len(self.values) - 1, bool)
            same[self.spans[-1][1:-1] - 1] = False
            side = np.flatnonzero(near & same)
            self._join(side, side + 1)
        top = len(self.levels) - 1
        roots = np.flatnonzero(np.diff(self.spans[top]) > 1)
        stack = [(top, roots, roots)]
        while stack:
            level, a, b = stack.pop()
            if len(a) > PAIRS_AT_ONCE // FAN_OUT ** 2:
                half = len(a) // 2
                stack += [(level, a[half:], b[half:]), (level, a[:half], b[:half])]
                continue
            if level == 0:
                continue
            a, b = self._unsettled(level, a, b)
            a, b = self._expand(level, a, b)
            bits, shared = self.levels[level - 1]
            close = np.bitwise_count((bits[a] ^ bits[b]) & shared[a] & shared[b]) <= distance
            a, b = a[close], b[close]
            if level == 1:
                self._join(a, b)
            elif len(a):
                stack.append((level - 1, a, b))
        return self.labels

    def _unsettled(self, level: int, a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Leave out pairs of nodes whose members are all linked already."""
        heads = self.spans[level][:-1]
        low, high = np.minimum.reduceat(self.labels, heads), np.maximum.reduceat(self.labels, heads)
        open_ = ~((low[a] == high[a]) & (low[b] == high[b]) & (low[a] == low[b]))
        return a[open_], b[open_]

    def _expand(self, level: int, a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Pairs of children, each once."""
        child = self.children[level - 1]
        wide, high = child[a + 1] - child[a], child[b + 1] - child[b]
        count = wide * high
        pair = np.repeat(np.arange(len(a)), count)
        place = np.arange(len(pair)) - np.repeat(np.cumsum(count) - count, count)
        left, right = child[a][pair] + place // high[pair], child[b][pair] + place % high[pair]
        once = left < right if level == 1 else left <= right
        return left[once], right[once]


def _link_batches(distance: int):
    """Links of whole groups, read as rows sorted by group."""

    def links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[np.ndarray] = []
        rows = 0

        def found(table: np.ndarray) -> Iterator[pa.RecordBatch]:
            cut = np.any(table[1:, :2] != table[:-1, :2], axis=1)
            tree = GrayTree(np.r_[0, np.cumsum(cut)], table[:, 2].astype(np.uint64))
            labels = tree.link(distance)
            linked = labels != np.arange(len(labels))
            yield pa.RecordBatch.from_arrays(
                [pa.array(tree.values[linked].astype(np.int64)),
                 pa.array(tree.values[labels[linked]].astype(np.int64))], ["a", "b"])

        for batch in batches:
            held.append(np.column_stack([c.to_numpy() for c in batch.columns]))
            rows += batch.num_rows
            if rows >= ROWS_AT_ONCE:
                table = np.concatenate(held)
                last = np.flatnonzero(np.any(table[:, :2] != table[-1, :2], axis=1))
                cut = int(last[-1]) + 1 if len(last) else 0
                if cut:
                    yield from found(table[:cut])
                held, rows = [table[cut:]], len(table) - cut
        if rows:
            yield from found(np.concatenate(held))

    return links


def _runs(mask: int, parts: int) -> list[int]:
    """Split the bits that ``mask`` leaves free into runs, each added to it."""
    free = [i for i in range(64) if not mask >> i & 1]
    cuts = [len(free) * i // parts for i in range(parts + 1)]
    return [mask | sum(1 << i for i in free[lo:hi]) for lo, hi in zip(cuts, cuts[1:])]


def _signed(value: int) -> int:
    return value - (1 << 64) if value >> 63 else value


def near_links(fingerprints: DataFrame, distance: int = 3,
               group_limit: int = GROUP_LIMIT) -> DataFrame:
    """Edges (a, b) that connect all fingerprints within ``distance`` bits.

    ``fingerprints`` has one bigint column ``fingerprint`` without repeats or
    nulls.  The result holds at most one edge for each fingerprint and key:
    enough to connect what is linked, never all pairs of a dense group.  Keys
    held by more than ``group_limit`` fingerprints are divided by further
    runs of bits, which loses no link for the same reason as the first ones.
    """
    def keyed(rows: DataFrame, masks: Column) -> DataFrame:
        return (rows.select("fingerprint", F.explode(masks).alias("mask"))
                .withColumn("key", F.col("fingerprint").bitwiseAND(F.col("mask"))))

    parts = distance + 1
    masks = _runs(0, parts)
    rows = keyed(fingerprints, F.array(*[F.lit(_signed(m)) for m in masks]))
    settled = []
    while len(masks) and max(m.bit_count() for m in masks) < 48:
        large = materialize(rows.groupBy("mask", "key").count()
                            .filter(F.col("count") > group_limit).drop("count"))
        if large.isEmpty():
            break
        settled.append(rows.join(large, ["mask", "key"], "left_anti"))
        finer = {m: _runs(m, parts) for m in masks}
        options = F.create_map(*[x for m, subs in finer.items() for x in
                                 (F.lit(_signed(m)), F.array(*[F.lit(_signed(s)) for s in subs]))])
        rows = keyed(rows.join(large, ["mask", "key"], "left_semi"), options[F.col("mask")])
        masks = [s for subs in finer.values() for s in subs]
    for part in settled:
        rows = rows.unionByName(part)
    return (rows.select("mask", "key", "fingerprint").repartition("mask", "key")
            .sortWithinPartitions("mask", "key")
            .mapInArrow(_link_batches(distance), "a bigint, b bigint"))
