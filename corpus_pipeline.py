"""Cleans a document corpus in stages, from raw texts to piece ids.

Every stage takes what its predecessor kept, written as Parquet and read
again, so a lost executor costs at most the stage that runs.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimcheck.llm.contamination import without_contamination
from claimcheck.llm.language import UNKNOWN, held_out, language_of, learn_prototypes
from claimcheck.llm.near_duplicates import one_of_each_group
from claimcheck.llm.pieces import MODEL_FILE, encode_and_decode
from claimcheck.llm.secrets import mask_secrets
from claimcheck.session import remove_written, sub_dir


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose text has no language; the others get theirs.

    Without labels to learn languages from, only texts without letters go, and
    ``lang`` stays as it is or absent.
    """
    prototypes = learn_prototypes(docs.filter(~held_out())) if "lang" in docs.columns else {}
    if not prototypes:
        return docs.filter(F.col("text").rlike(r"\p{L}"))
    predict = language_of(prototypes)
    return (docs.withColumn("lang", predict("text")["lang"]).filter(F.col("lang") != UNKNOWN)
            .select(*docs.columns))


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return one_of_each_group(docs)


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a passage of the benchmark."""
    return without_contamination(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def hide_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets in the texts by the names of their kinds; n_chars follows if there is one."""
    masked = mask_secrets(docs)
    if "n_chars" not in docs.columns:
        return masked
    return masked.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def encode_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Piece ids of every document, with the text decoded from them."""
    return encode_and_decode(docs, os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE))


STAGES = [
    ("language identification", keep_known_languages),
    ("near-duplicate removal", keep_one_of_each),
    ("benchmark decontamination", drop_benchmark_passages),
    ("secret masking", hide_secrets),
    ("piece encoding", encode_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents`` in ``sf_dir``.

    It needs the columns doc_id and text, and keeps all others up to the last
    stage.  A stage's copy is removed once its successor is written, so a run
    holds two copies of the corpus at most.
    """
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    folder, before = sub_dir(spark, "corpus", uuid.uuid4().hex), None
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
        if before:
            remove_written(spark, before)
        before = path
    return docs
