"""Best documents for each query text, by weighted terms.

Documents are counted once: every one becomes a row with the query terms that
it holds.  These rows are then searched in blocks.  A block has one list for
each term, ordered by the term's impact on a document's score, and the Best
Position Algorithm reads the lists of a query from the top.  Each document
met is looked up in all the other lists at once, which marks its places there
as seen.  Up to its best position a list is seen without a gap, so no unseen
document can gain more from it than the impact found there.  Once the sum of
these impacts lies strictly below the score of the last document wanted, the
rest of the block can't matter.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from claimcheck.llm.arrays import find_words, limit_batches, slices, text_bytes
from claimcheck.llm.contamination import LOWER, item_runs
from claimcheck.session import materialize

TOP = 20
BLOCK_TERMS = 1 << 20
FIRST_READ = 16
#: Salts that share out a query's finds before the last of them are compared.
PARTS = 64

#: Terms are runs of ASCII letters, digits and all characters beyond ASCII.
GAPS = np.ones(256, bool)
GAPS[[*range(0x30, 0x3A), *range(0x41, 0x5B), *range(0x61, 0x7B), *range(0x80, 0x100)]] = False


class Queries(NamedTuple):
    """Query texts as numbers of their terms, each with its repeats."""

    hashes: np.ndarray
    terms: list[tuple[np.ndarray, np.ndarray]]


def read_queries(texts: list[str | None]) -> Queries:
    data, offsets = text_bytes(pa.array(texts, pa.string()))
    words = find_words(LOWER[data], offsets, GAPS)
    hashes, numbers = np.unique(words.hash, return_inverse=True)
    bounds = np.searchsorted(words.text, np.arange(len(texts) + 1))
    return Queries(hashes, [np.unique(numbers[a:b], return_counts=True) for a, b in zip(bounds, bounds[1:])])


def count_terms(docs: DataFrame, hashes: np.ndarray) -> DataFrame:
    """(doc_id, length, terms, counts) of every document with a term.

    length counts all its terms; terms are places in the sorted ``hashes``,
    with the number of times that each occurs.
    """
    schema = T.StructType([docs.schema["doc_id"], T.StructField("length", T.LongType()),
                           T.StructField("terms", T.ArrayType(T.IntegerType())),
                           T.StructField("counts", T.ArrayType(T.IntegerType()))])

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            data, offsets = text_bytes(batch.column("text"))
            words = find_words(LOWER[data], offsets, GAPS)
            lengths = np.bincount(words.text, minlength=batch.num_rows)
            place = np.searchsorted(hashes, words.hash)
            known = hashes[np.minimum(place, len(hashes) - 1)] == words.hash
            pairs, counts = np.unique(words.text[known] * len(hashes) + place[known], return_counts=True)
            rows = np.flatnonzero(lengths)
            bounds = pa.array(np.r_[0, np.searchsorted(pairs, (rows + 1) * len(hashes))], pa.int32())
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").take(pa.array(rows)), pa.array(lengths[rows], pa.int64()),
                 pa.ListArray.from_arrays(bounds, pa.array(pairs % len(hashes), pa.int32())),
                 pa.ListArray.from_arrays(bounds, pa.array(counts, pa.int32()))], schema.names)

    return limit_batches(docs).select("doc_id", "text").mapInArrow(counted, schema)


class Statistics(NamedTuple):
    """Documents with a term, all their terms, and the weight of each query term."""

    documents: int
    terms: int
    weights: np.ndarray


def collect_statistics(counted: DataFrame, terms: int) -> Statistics:
    """Read over all documents; what reaches the driver is one number for each query term."""
    documents, total = counted.agg(F.count("*"), F.coalesce(F.sum("length"), F.lit(0))).first()
    weights = np.zeros(terms, np.int64)
    for term, held in counted.select(F.explode("terms").alias("term")).groupBy("term").count().toLocalIterator():
        weights[term] = math.floor(1000 * math.log((2 * documents + 2) / (2 * held + 1)))
    return Statistics(documents, total, weights)


def _ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The numbers start, start + 1, ... of several runs, one run after the other."""
    return np.arange(sizes.sum()) + np.repeat(starts - np.cumsum(sizes) + sizes, sizes)


class Block:
    """Rows of counted terms, readable by document and by impact for each term."""

    def __init__(self, rows: pa.Table, facts: Statistics):
        rows = rows.take(pc.sort_indices(rows, sort_keys=[("doc_id", "ascending")], null_placement="at_end")).combine_chunks()
        self.ids = rows.column("doc_id")
        sizes = pc.list_value_length(rows.column("terms")).to_numpy()
        self.sizes, self.starts = sizes, np.cumsum(sizes) - sizes
        self.terms = pc.list_flatten(rows.column("terms")).to_numpy()
        counts = pc.list_flatten(rows.column("counts")).to_numpy().astype(np.int64)
        # products of whole tables' sizes can pass 64 bits, so Python's own integers divide them
        norm = np.array([75 + 25 * n * facts.documents // facts.terms for n in rows.column("length").to_pylist()], np.int64)
        self.impacts = 1_000_000_000 * counts // (1000 * counts + 12 * np.repeat(norm, sizes))
        order = np.lexsort((-self.impacts, self.terms))
        self.docs = np.repeat(np.arange(len(sizes)), sizes)[order]
        self.ordered = self.impacts[order]
        self.places = np.empty(len(order), np.int64)
        self.places[order] = np.arange(len(order))
        self.bounds = np.searchsorted(self.terms[order], np.arange(len(facts.weights) + 1))
        self.gain = np.zeros(len(facts.weights), np.int64)
        self.seen = np.zeros(len(order) + 1, bool)

    def best(self, terms: np.ndarray, gains: np.ndarray, top: int, floor: int) -> list[tuple[int, int]]:
        """(score, document) of the ``top`` best documents with a score above 0.

        ``gains`` is what a unit of impact adds for each term, and ``floor`` a
        score that others reach already: documents below it may be missing.
        """
        first, last = self.bounds[terms], self.bounds[terms + 1]
        self.gain[terms] = gains
        met, reached, marked = np.zeros(len(self.sizes), bool), first.copy(), []
        docs, scores = np.zeros(0, np.int64), np.zeros(0, np.int64)
        at, step = first.copy(), FIRST_READ
        while (at < last).any():
            # sorted access to the next places of every list
            found = np.unique(self.docs[_ranges(at, np.minimum(last - at, step))])
            at, step = np.minimum(at + step, last), step * 2
            found = found[~met[found]]
            met[found] = True
            # direct access to the same documents in all lists
            held = _ranges(self.starts[found], self.sizes[found])
            gained = np.r_[0, np.cumsum(self.gain[self.terms[held]] * self.impacts[held])]
            ends = np.cumsum(self.sizes[found])
            docs, scores = np.r_[docs, found], np.r_[scores, gained[ends] - gained[ends - self.sizes[found]]]
            if len(docs) > top:
                keep = np.lexsort((docs, -scores))[:top]
                docs, scores = docs[keep], scores[keep]
            places = self.places[held[self.gain[self.terms[held]] > 0]]
            self.seen[places] = True
            marked.append(places)
            # best positions: how far each list is seen without a gap
            reached = np.maximum(reached, at)
            while (more := (reached < last) & self.seen[reached]).any():
                reached += more
            limit = int((gains * np.where(reached < last, self.ordered[np.maximum(reached - 1, 0)], 0)).sum())
            if limit < max(floor, int(scores[-1]) if len(docs) == top else 0):
                break
        self.gain[terms] = 0
        self.seen[np.concatenate(marked or [np.zeros(0, np.int64)])] = False
        return [(s, d) for s, d in zip(scores.tolist(), docs.tolist()) if s > 0]


def _searcher(queries: Queries, facts: Statistics, top: int, block_terms: int, doc_id: pa.DataType):
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best: list[list[tuple]] = [[] for _ in queries.terms]

        def look_through(rows: list[pa.RecordBatch]) -> None:
            block = Block(pa.Table.from_batches(rows), facts)
            for number, (terms, repeats) in enumerate(queries.terms):
                gains = facts.weights[terms] * repeats
                floor = -best[number][-1][0] if len(best[number]) == top else 0
                found = block.best(terms[gains > 0], gains[gains > 0], top, floor)
                rows_found = [(-score, (i := block.ids[doc].as_py()) is None, i) for score, doc in found]
                best[number] = sorted(best[number] + rows_found, key=lambda r: r[:2] if r[1] else r)[:top]

        rows, size = [], 0
        for batch in batches:
            rows.append(batch)
            size += len(pc.list_flatten(batch.column("terms")))
            if size >= block_terms:
                look_through(rows)
                rows, size = [], 0
        if rows:
            look_through(rows)
        found = [(number, i, -score) for number, docs in enumerate(best) for score, _, i in docs]
        yield pa.RecordBatch.from_arrays(
            [pa.array([f[0] for f in found], pa.int32()), pa.array([f[1] for f in found], doc_id),
             pa.array([f[2] for f in found], pa.int64())], ["query", "doc_id", "score"])

    return search


def _first(rows: DataFrame, by: list[str], top: int) -> DataFrame:
    """The ``top`` best rows of each group, with their ``rank``."""
    order = Window.partitionBy(*by).orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
    return rows.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= top)


def search(docs: DataFrame, items: DataFrame, top: int = TOP, block_terms: int = BLOCK_TERMS) -> DataFrame:
    """(item_id, rank, doc_id, score): the ``top`` best documents for every item.

    Terms differ in A-Z by letter only, not by case.  A document's score sums
    over the item's terms, repeats included, their weight (rare terms have
    more) times their impact (more for frequent terms in short documents), in
    whole numbers.  Documents with score 0, which share no telling term, are
    left out.  Equal scores are ordered by doc_id, null last.  Items without
    terms (null, empty) find nothing; repeated items and documents are ranked
    each.  Items are sent to the tasks in runs of bounded size, one pass over
    the documents for each run.  A task holds about ``block_terms`` counted
    terms at once.
    """
    spark = docs.sparkSession
    schema = T.StructType([items.schema["item_id"], T.StructField("rank", T.IntegerType()),
                           docs.schema["doc_id"], T.StructField("score", T.LongType())])
    ranked = spark.createDataFrame([], schema)
    for ids, texts in item_runs(items):
        queries = read_queries(texts)
        if not len(queries.hashes):
            continue
        counted = materialize(count_terms(docs, queries.hashes))
        facts = collect_statistics(counted, len(queries.hashes))
        numbered = spark.createDataFrame(list(enumerate(ids)), T.StructType([
            T.StructField("query", T.IntegerType()), items.schema["item_id"]]))
        doc_id = pa.string() if isinstance(docs.schema["doc_id"].dataType, T.StringType) else pa.int64()
        found = limit_batches(counted).mapInArrow(
            _searcher(queries, facts, top, block_terms, doc_id),
            f"query int, doc_id {docs.schema['doc_id'].dataType.simpleString()}, score bigint")
        parted = _first(found.withColumn("part", F.spark_partition_id() % PARTS), ["query", "part"], top)
        ranked = ranked.unionByName(_first(parted, ["query"], top).join(numbered, "query").select(*schema.names))
    return ranked


def search_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The best documents for each benchmark item."""
    return search(spark.read.parquet(f"{sf_dir}/documents.parquet"), spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
