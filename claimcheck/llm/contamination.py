"""Finds benchmark passages inside documents.

Every benchmark item is compared with the windows of a document that are as
long as the item; a document shorter than the item is one window.  Window and item have a SimHash fingerprint of their
five-word shingles; a multi-index over the fingerprint's blocks finds every
item within a given number of differing bits, and the weighted similarity of
the shingles themselves then confirms or drops it.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from claimcheck.llm.arrays import find_words, limit_batches, mix, slices, text_bytes
from claimcheck.llm.near_duplicates import row_key

SHINGLE_WORDS = 5
SIMILARITY = 0.8
MAX_DISTANCE = 23
BLOCKS = 8
ITEM_BYTES_AT_ONCE = 16 << 20

LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32


def shingle_hashes(words: np.ndarray, width: int) -> np.ndarray:
    """Hash of the ``width`` words from each position on."""
    count = max(0, len(words) - width + 1)
    out = np.zeros(count, np.uint64)
    for k in range(width):
        out = mix(out + words[k:k + count])
    return out


def fingerprint(shingles: np.ndarray) -> int:
    """SimHash: bits that are set in over half of the shingles, repeats counted."""
    bits = np.unpackbits(shingles.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    ones = bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(shingles), bitorder="little").view("<u8")[0])


def weighted_similarity(a: Counter, b: Counter) -> float:
    """Shared shingles over all shingles, each with its number of repeats."""
    shared = (a & b).total()
    return shared / (a.total() + b.total() - shared)


class Items:
    """Benchmark items with a multi-index over their fingerprints.

    A fingerprint within ``distance`` bits of an item's differs from it in at
    most ``distance // BLOCKS`` bits of some block, so looking up each block
    with that many bits flipped finds them all.
    """

    def __init__(self, ids: list[int], texts: list[str | None], distance: int):
        column = pa.array(texts, pa.string())
        data, offsets = text_bytes(column)
        words = find_words(LOWER[data], offsets)
        self.ids, self.distance = ids, distance
        self.shingles: dict[int, Counter] = {}
        self.prints: dict[int, int] = {}
        self.blocks: dict[tuple[int, int, int], list[int]] = defaultdict(list)
        known = defaultdict(list)
        bounds = np.searchsorted(words.text, np.arange(len(texts) + 1))
        for item, (lo, hi) in enumerate(zip(bounds, bounds[1:])):
            length = int(hi - lo)
            if not length:
                continue
            hashes = shingle_hashes(words.hash[lo:hi], min(SHINGLE_WORDS, length))
            self.shingles[item] = Counter(hashes.tolist())
            self.prints[item] = fingerprint(hashes)
            known[length].append(hashes)
            for block in range(BLOCKS):
                self.blocks[length, block, self.prints[item] >> 8 * block & 255].append(item)
        self.known = {}
        for width in {min(SHINGLE_WORDS, n) for n in known}:
            lengths = sorted(n for n in known if min(SHINGLE_WORDS, n) == width)
            every = np.unique(np.concatenate([h for n in lengths for h in known[n]]))
            self.known[width] = every, {n: np.isin(every, np.concatenate(known[n])) for n in lengths}
        near = self.distance // BLOCKS
        self.flips = [f for f in range(256) if f.bit_count() <= near]

    def within(self, length: int, value: int) -> list[int]:
        """Items of ``length`` words whose fingerprint lies within the distance."""
        found = {item for block in range(BLOCKS) for flip in self.flips
                 for item in self.blocks.get((length, block, (value >> 8 * block & 255) ^ flip), ())}
        return [i for i in found if (self.prints[i] ^ value).bit_count() <= self.distance]

    def windows(self, words: np.ndarray, text: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
        """(item length, starts, sizes, shingle hashes) of the windows that can match.

        A window is as long as the items it is compared with, or a whole text
        that is shorter.

        Similarity s needs at least s times the window's shingles to occur in
        items of that length, and a shorter text s times the item's; windows
        with fewer are left out, and no other.
        """
        first = np.flatnonzero(np.r_[True, text[1:] != text[:-1]])
        size = np.diff(np.r_[first, len(text)])
        for width, (every, by_length) in self.known.items():
            hashes = shingle_hashes(words, width)
            place = np.minimum(np.searchsorted(every, hashes), len(every) - 1)
            hits = np.flatnonzero(every[place] == hashes)
            for length, own in by_length.items():
                per = length - width + 1
                least = int(np.ceil(SIMILARITY * per - 1e-9))
                at = hits[own[place[hits]]]
                if len(at) < least:
                    continue
                # a window with enough hits begins within ``per`` places before one of them
                near = np.zeros(len(words) + 1, np.int32)
                np.add.at(near, np.maximum(at - per + 1, 0), 1)
                np.add.at(near, at + 1, -1)
                starts = np.flatnonzero(np.cumsum(near)[:max(0, len(words) - length + 1)] > 0)
                held = np.searchsorted(at, starts + per) - np.searchsorted(at, starts)
                enough = (held >= least) & (text[starts] == text[starts + length - 1])
                starts = starts[enough]
                short = (size < length) & (size - width + 1 >= least)
                begin, span = first[short], size[short]
                held = np.searchsorted(at, begin + span - width + 1) - np.searchsorted(at, begin)
                yield (length, np.r_[starts, begin[held >= least]],
                       np.r_[np.full(len(starts), length), span[held >= least]], hashes)


def _matches(items: Items, similarity: float, schema: pa.Schema):
    def matches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            data, offsets = text_bytes(batch.column("text"))
            words = find_words(LOWER[data], offsets)
            firsts = np.searchsorted(words.text, np.arange(batch.num_rows))
            best: dict[tuple[int, int], tuple[float, int, int]] = {}
            for length, starts, sizes, hashes in items.windows(words.hash, words.text):
                for start, size in zip(starts.tolist(), sizes.tolist()):
                    window = hashes[start:start + size - min(SHINGLE_WORDS, length) + 1]
                    for item in items.within(length, fingerprint(window)):
                        score = weighted_similarity(Counter(window.tolist()), items.shingles[item])
                        row = int(words.text[start])
                        at = int(start - firsts[row])
                        if score >= similarity and (score, -at) > best.get((row, item), (0.0, 0))[:2]:
                            best[row, item] = score, -at, size
            rows = [r for r, _ in best]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").take(pa.array(rows, pa.int64())),
                 pa.array([items.ids[i] for _, i in best], schema.field("item_id").type),
                 pa.array([s for s, _, _ in best.values()], pa.float64()),
                 pa.array([-at for _, at, _ in best.values()], pa.int64()),
                 pa.array([n for _, _, n in best.values()], pa.int64())], schema.names)

    return matches


def item_runs(benchmark: DataFrame) -> Iterator[tuple[list[int], list[str]]]:
    """Items in runs of bounded size, read one partition at a time."""
    ids, texts, size = [], [], 0
    for row in benchmark.select("item_id", "text").toLocalIterator():
        ids.append(row.item_id)
        texts.append(row.text)
        size += len(row.text or "")
        if size >= ITEM_BYTES_AT_ONCE:
            yield ids, texts
            ids, texts, size = [], [], 0
    if ids:
        yield ids, texts


def find_contamination(docs: DataFrame, benchmark: DataFrame, similarity: float = SIMILARITY,
                       distance: int = MAX_DISTANCE) -> DataFrame:
    """(doc_id, item_id, similarity, first_word, n_words): best match of each
    benchmark item in each document that holds it.

    Words are runs of non-space characters with A-Z in lower case.  Items of
    fewer than five words are one shingle; items and documents without words
    (null, empty, blank) match nothing.  Of equal matches the first in the
    text is reported.  Repeated documents and repeated items are reported
    each.  The benchmark is sent to the tasks in runs of bounded size, one
    pass over the documents for each run.
    """
    schema = T.StructType([docs.schema["doc_id"], benchmark.schema["item_id"],
                           T.StructField("similarity", T.DoubleType()),
                           T.StructField("first_word", T.LongType()),
                           T.StructField("n_words", T.LongType())])
    arrow = pa.schema([(f.name, pa.int32() if f.dataType == T.IntegerType() else
                        pa.string() if f.dataType == T.StringType() else
                        pa.float64() if f.dataType == T.DoubleType() else pa.int64()) for f in schema])
    found = docs.sparkSession.createDataFrame([], schema)
    for ids, texts in item_runs(benchmark):
        matches = _matches(Items(ids, texts, distance), similarity, arrow)
        found = found.unionByName(limit_batches(docs).select("doc_id", "text").mapInArrow(matches, schema))
    return found


def without_contamination(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows of ``docs`` that hold no benchmark item.

    Each row is judged by its own text, also where rows share a doc_id or have none.
    """
    keyed = docs.withColumn("_key", row_key())
    found = find_contamination(keyed.select(F.col("_key").alias("doc_id"), "text"), benchmark)
    return keyed.join(found.select(F.col("doc_id").alias("_key")).distinct(), "_key", "left_anti").select(*docs.columns)


def contamination_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document that holds a benchmark passage, with the item and its place."""
    return find_contamination(spark.read.parquet(f"{sf_dir}/documents.parquet"),
                              spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
