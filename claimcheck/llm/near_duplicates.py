"""Groups of nearly equal documents by SimHash fingerprints."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from claimcheck.llm.arrays import limit_batches, slices
from claimcheck.llm.components import connected_components
from claimcheck.llm.gray_index import near_links
from claimcheck.llm.hot_groups import join_groups
from claimcheck.session import materialize

SHINGLE_WORDS = 3
MAX_DISTANCE = 3
HASHES_AT_ONCE = 1 << 16


def simhash(text: bytes, width: int = SHINGLE_WORDS) -> int:
    """Bits that are set in over half of the shingles' hashes; 0 without words."""
    words = text.lower().split()
    if not words:
        return 0
    line = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    count = max(1, len(words) - width + 1)
    starts = np.r_[0, ends[:count - 1] + 1].tolist()
    ends = ends[-count:].tolist()
    digest = xxhash.xxh64_intdigest
    ones = np.zeros(64, np.int64)
    for k in range(0, count, HASHES_AT_ONCE):
        hashes = np.array([digest(line[a:b], 42) for a, b in
                           zip(starts[k:k + HASHES_AT_ONCE], ends[k:k + HASHES_AT_ONCE])], "<u8")
        bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += bits.sum(axis=0, dtype=np.int32)
    return int(np.packbits(2 * ones > count, bitorder="little").view("<u8")[0])


def row_key() -> Column:
    return F.xxhash64("doc_id", "text")


def fingerprints(docs: DataFrame, width: int = SHINGLE_WORDS) -> DataFrame:
    """(doc_id, row_key, fingerprint bigint) of every document; a null text is empty.

    row_key tells rows apart that share an id but not the text.
    """

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            texts = batch.column("text").fill_null("").cast(pa.binary())
            values = np.array([simhash(t.as_py(), width) for t in texts], np.uint64)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("row_key"), pa.array(values.view(np.int64))],
                ["doc_id", "row_key", "fingerprint"])

    return limit_batches(docs).select("doc_id", row_key().alias("row_key"), "text").mapInArrow(hashed, T.StructType([
        docs.schema["doc_id"], T.StructField("row_key", T.LongType()), T.StructField("fingerprint", T.LongType())]))


def near_duplicate_groups(docs: DataFrame, width: int = SHINGLE_WORDS,
                          distance: int = MAX_DISTANCE) -> DataFrame:
    """(doc_id, row_key, fingerprint, component, component_id) of every row of ``docs``.

    Documents link when their fingerprints differ in at most ``distance``
    bits; component is a number for each linked group, and component_id the
    smallest doc_id that links lead to.  Texts
    without words (null, empty, blank) all have fingerprint 0.  A null doc_id
    takes part like any other but never names a component that has another
    one.  An empty table gives an empty result.  Equal fingerprints are one
    node, so thousands of copies cost one.
    """
    marked = materialize(fingerprints(docs, width))
    nodes = materialize(marked.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"), F.count("*").alias("copies")))
    members = connected_components(near_links(nodes.select("fingerprint"), distance))
    grouped = (nodes.join(members.withColumnRenamed("node", "fingerprint"), "fingerprint", "left")
               .withColumn("component", F.coalesce("component", "fingerprint")))
    lowest = grouped.groupBy("component").agg(F.min("first_id").alias("component_id"))
    labels = materialize(grouped.join(lowest, "component").select("fingerprint", "component", "component_id", "copies"))
    return (join_groups(marked, labels, "fingerprint", "copies")
            .select("doc_id", "row_key", "fingerprint", "component", "component_id"))


def one_of_each_group(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` without near copies: of each group the one with the
    smallest doc_id stays, null being the largest."""
    order = F.struct(F.col("doc_id").isNull(), "doc_id", "row_key")
    first = near_duplicate_groups(docs).groupBy("component").agg(F.min_by("row_key", order).alias("_key"))
    return (docs.withColumn("_key", row_key()).join(first.select("_key"), "_key", "left_semi")
            .dropDuplicates(["_key"]).drop("_key"))


def near_duplicate_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Near-duplicate group of every document, with its fingerprint in hexadecimal."""
    groups = near_duplicate_groups(spark.read.parquet(f"{sf_dir}/documents.parquet"))
    return groups.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")
