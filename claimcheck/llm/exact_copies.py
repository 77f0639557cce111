"""Finds equal texts by refining groups step by step.

Texts can only be equal if their lengths are, then the hashes of their first
characters, then the hashes of all they hold.  The first two come from one
scan.  They leave a table of keys that two or more texts share; a second scan
hashes only the texts whose key may be among them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from claimcheck.llm.hot_groups import join_groups
from claimcheck.session import materialize

PREFIX_CHARS = 200
#: The shared keys are known by one bit of 2^24, kept in words of 64.
SLOT_BITS = 24


def _text() -> Column:
    return F.coalesce(F.col("text").cast("string"), F.lit(""))


def _slot() -> Column:
    """Number of the bit for a text's length and the hash of its beginning."""
    return F.pmod(F.xxhash64(F.octet_length(_text()), F.substring(_text(), 1, PREFIX_CHARS)), F.lit(1 << SLOT_BITS))


def shared_keys(docs: DataFrame) -> DataFrame:
    """(word, bits): set bits stand for lengths and beginnings that two or more texts share.

    There are at most 2^18 words, whatever the table's size.
    """
    return (docs.groupBy(_slot().alias("slot")).agg(F.count("*").alias("n")).filter("n > 1")
            .groupBy(F.shiftright("slot", 6).alias("word"))
            .agg(F.bit_or(F.expr("shiftleft(1L, cast(slot % 64 as int))")).alias("bits")))


def exact_copies(docs: DataFrame, digest: bool = False) -> DataFrame:
    """(doc_id, keep_id, group_size, kept) of every row of ``docs``.

    Rows with the same text form a group, null being the empty text; the row
    with the largest doc_id stays (a null doc_id only among its like, and of
    repeated rows one).  With ``digest`` the SHA-256 of every text is returned
    too as text_sha256, so that texts without a partner are hashed as well.
    An empty table gives an empty result.
    """
    may_be_shared = F.coalesce(F.getbit("bits", F.col("slot") % 64) == 1, F.lit(False))
    rows = materialize(
        docs.select("doc_id", "text", _slot().alias("slot"), F.shiftright(_slot(), 6).alias("word"))
        .join(F.broadcast(shared_keys(docs)), "word", "left")
        .select("doc_id", F.monotonically_increasing_id().alias("row"), may_be_shared.alias("candidate"),
                F.when(may_be_shared | F.lit(digest), F.sha2(_text(), 256)).alias("text_sha256")))
    alone = rows.filter("not candidate")
    candidates = rows.filter("candidate")
    groups = materialize(
        candidates.groupBy("text_sha256").agg(F.count("*").alias("group_size"), F.max(F.struct("doc_id", "row")).alias("last"))
        .select("text_sha256", "group_size", F.col("last.doc_id").alias("keep_id"), F.col("last.row").alias("keep_row")))
    found = (join_groups(candidates, groups, "text_sha256", "group_size")
             .withColumn("kept", F.col("row") == F.col("keep_row")))
    unique = alone.select("*", F.lit(1).cast("bigint").alias("group_size"), F.col("doc_id").alias("keep_id"),
                          F.lit(True).alias("kept"))
    columns = ["doc_id", "keep_id", "group_size", "kept", *(["text_sha256"] if digest else [])]
    return found.select(*columns).unionByName(unique.select(*columns))


def without_copies(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` that stay when each text is kept once; doc_id must be unique."""
    return docs.join(exact_copies(docs).filter("not kept").select("doc_id"), "doc_id", "left_anti").select(*docs.columns)


def exact_copy_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Group of equal texts of every document, with the text's digest."""
    return exact_copies(spark.read.parquet(f"{sf_dir}/documents.parquet"), digest=True)
