"""Text terms, vocabulary and TF-IDF weights of the text model.

Terms: lower-cased text split into runs of two or more word characters
(letters and digits of any script, underscore), stop words removed, followed
by the pairs of adjacent remaining tokens.  Tokenising, stop-word removal and
pairing are MLlib transformers (JVM, row-local).

Repeats within a document are found inside the row, so the only shuffle of the
vocabulary is one grouped count per term, combined map-side.  TF-IDF uses
idf = ln((1 + N) / (1 + df)) + 1 and L2 normalisation per document.
"""

from __future__ import annotations

import math

from pyspark.ml import PipelineModel
from pyspark.ml.feature import (CountVectorizerModel, ElementwiseProduct, NGram, Normalizer, RegexTokenizer,
                                StopWordsRemover)
from pyspark.ml.linalg import Vectors
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from claimcheck.config import DEFAULT, Params
from claimcheck.operators.joins import join_lookup

TOKEN_PATTERN = r"[\p{L}\p{N}_]{2,}"
DOC_KEY = ("ProjectTitle", "USD_Commitment")


def with_terms(df: DataFrame, text_col: str = "combined_text", out: str = "terms",
               params: Params = DEFAULT) -> DataFrame:
    """Adds ``out``: unigram tokens then adjacent pairs, stop words removed."""
    tok = RegexTokenizer(inputCol=text_col, outputCol="_tokens", pattern=TOKEN_PATTERN,
                         gaps=False, toLowercase=True, minTokenLength=2)
    stop = StopWordsRemover(inputCol="_tokens", outputCol="_kept",
                            stopWords=list(params.stop_words), caseSensitive=True)
    pairs = NGram(n=2, inputCol="_kept", outputCol="_pairs")
    staged = pairs.transform(stop.transform(tok.transform(
        df.withColumn(text_col, F.coalesce(F.col(text_col), F.lit(""))))))
    return (staged.withColumn(out, F.concat(F.col("_kept"), F.col("_pairs")))
            .drop("_tokens", "_kept", "_pairs"))


def vocabulary(docs: DataFrame, params: Params = DEFAULT) -> DataFrame:
    """Kept terms: in >= min_doc_freq documents and <= max share of them,
    the ``vocab_size`` most frequent (ties by term), indexed in term order.

    The top-k is a TakeOrderedAndProject (each task keeps its best k); the
    index window then runs over at most ``vocab_size`` rows.
    """
    n_docs = docs.agg(F.count(F.lit(1)).alias("n_docs"))
    per_term = term_counts(docs)
    cand = (per_term.crossJoin(n_docs)
            .filter((F.col("doc_freq") >= params.min_doc_freq)
                    & (F.col("doc_freq") <= F.lit(params.max_doc_freq_share) * F.col("n_docs"))))
    top = cand.orderBy(F.desc("total_count"), F.asc("term")).limit(params.vocab_size)
    w = Window.orderBy("term")
    return top.select("term", (F.row_number().over(w) - 1).cast("int").alias("term_index"),
                      "doc_freq", "total_count", "n_docs")


def term_counts(docs: DataFrame, *by: str) -> DataFrame:
    """(by..., term, doc_freq, total_count): documents of each group with a term, and its occurrences there.

    A document gives its terms twice, once all of them and once without
    repeats.  ``explode_outer`` keeps Catalyst from inferring a filter that
    would make the terms a second time; the null rows of documents without
    terms are dropped after it.
    """
    once = F.stack(F.lit(2), F.lit(0), F.col("terms"), F.lit(1), F.array_distinct("terms")).alias("once", "terms")
    return (docs.select(*by, once).select(*by, "once", F.explode_outer("terms").alias("term"))
            .filter(F.col("term").isNotNull()).groupBy(*by, "term")
            .agg(F.sum("once").alias("doc_freq"), F.sum(1 - F.col("once")).alias("total_count")))


def group_vocabularies(counts: DataFrame, sizes: DataFrame, by: str, params: Params = DEFAULT) -> DataFrame:
    """The ``vocabulary`` of every group, from its term counts and its number of documents ``n_docs``.

    Map tasks keep the best ``vocab_size`` terms of a group before the shuffle.
    """
    cand = (join_lookup(counts, sizes.select(by, "n_docs"), on=by, how="inner")
            .filter((F.col("doc_freq") >= params.min_doc_freq)
                    & (F.col("doc_freq") <= F.lit(params.max_doc_freq_share) * F.col("n_docs"))))
    best = Window.partitionBy(by).orderBy(F.desc("total_count"), F.asc("term"))
    return (cand.withColumn("_place", F.row_number().over(best)).filter(F.col("_place") <= params.vocab_size)
            .select(by, "term", (F.row_number().over(Window.partitionBy(by).orderBy("term")) - 1).cast("int")
                    .alias("term_index"), "doc_freq", "total_count", "n_docs"))


def feature_stages(terms: list[str], idf: list[float], terms_col: str = "terms",
                   prefix: str = ""):
    """Row-local stages from a term list to normalised TF-IDF vectors
    (output column ``{prefix}_features``)."""
    cv = CountVectorizerModel.from_vocabulary(terms, inputCol=terms_col,
                                              outputCol=f"{prefix}_tf")
    scale = ElementwiseProduct(scalingVec=Vectors.dense(idf), inputCol=f"{prefix}_tf",
                               outputCol=f"{prefix}_tfidf")
    norm = Normalizer(p=2.0, inputCol=f"{prefix}_tfidf", outputCol=f"{prefix}_features")
    return [cv, scale, norm]


def tfidf_weights(docs: DataFrame, vocab: DataFrame,
                  key: tuple[str, ...] = DOC_KEY) -> DataFrame:
    """Long form (key..., term, term_index, tf, weight) of L2-normalised TF-IDF.

    Every document is turned into its sparse vectors of counts and weights
    where it is read, so nothing is shuffled.  The terms joined to them are at
    most ``vocab_size``.
    """
    terms, idf_values, _ = vocabulary_list(vocab)
    if not terms:
        return docs.limit(0).select(*key, F.lit("").alias("term"), F.lit(0).alias("term_index"), F.lit(0).alias("tf"),
                                    F.lit(0.0).alias("weight"))
    vectors = PipelineModel(feature_stages(terms, idf_values)).transform(docs.select(*key, "terms"))
    counts, weights = F.unwrap_udt("_tf"), F.unwrap_udt("_features")
    entry = F.explode(F.arrays_zip(counts["indices"].alias("at"), counts["values"].alias("tf"), weights["values"].alias("weight")))
    names = docs.sparkSession.createDataFrame(list(enumerate(terms)), "term_index int, term string")
    return (vectors.select(*key, entry.alias("e"))
            .select(*key, F.col("e.at").alias("term_index"), F.col("e.tf").cast("int").alias("tf"), "e.weight")
            .join(F.broadcast(names), "term_index").select(*key, "term", "term_index", "tf", "weight"))


def vocabulary_list(vocab: DataFrame) -> tuple[list[str], list[float], int]:
    """Terms in index order with their idf, and N (bounded by vocab_size)."""
    rows = vocab.orderBy("term_index").select("term", "doc_freq", "n_docs").collect()
    if not rows:
        return [], [], 0
    n = rows[0]["n_docs"]
    return ([r["term"] for r in rows],
            [math.log((1.0 + n) / (1.0 + r["doc_freq"])) + 1.0 for r in rows], n)


# Reference SQL (DuckDB dialect) over the text features view.
def _stop_list_sql(params: Params = DEFAULT) -> str:
    return "[" + ", ".join(f"'{w}'" for w in params.stop_words) + "]"


def terms_ctes(params: Params = DEFAULT) -> str:
    """Text-feature CTEs followed by ``terms`` (key, terms list)."""
    from claimcheck.operators.features import TEXT_FEATURES_SQL
    return TEXT_FEATURES_SQL[len("WITH "):] + f""",
tok AS (
  SELECT ProjectTitle, USD_Commitment,
    list_filter(regexp_extract_all(lower(combined_text), '[\\p{{L}}\\p{{N}}_]{{2,}}'),
                lambda t: NOT list_contains({_stop_list_sql(params)}, t)) AS k
  FROM tf2),
terms AS (
  SELECT ProjectTitle, USD_Commitment,
    list_concat(k, list_transform(range(1, len(k)), lambda i: k[i] || ' ' || k[i + 1])) AS terms
  FROM tok)
"""


def vocabulary_ctes(params: Params = DEFAULT) -> str:
    return terms_ctes(params) + f""",
occ AS (
  SELECT ProjectTitle, USD_Commitment, unnest(terms) AS term FROM terms),
per_doc AS (
  SELECT ProjectTitle, USD_Commitment, term, count(*) AS tf FROM occ
  GROUP BY ProjectTitle, USD_Commitment, term),
nd AS (SELECT count(*) AS n_docs FROM terms),
cand AS (
  SELECT term, count(*) AS doc_freq, sum(tf) AS total_count FROM per_doc GROUP BY term),
top AS (
  SELECT cand.*, nd.n_docs FROM cand, nd
  WHERE doc_freq >= {params.min_doc_freq} AND doc_freq <= {params.max_doc_freq_share} * n_docs
  ORDER BY total_count DESC, term LIMIT {params.vocab_size}),
vocab AS (
  SELECT term, CAST(row_number() OVER (ORDER BY term) - 1 AS INTEGER) AS term_index,
    doc_freq, CAST(total_count AS BIGINT) AS total_count, n_docs FROM top)
"""


TITLE_NGRAMS_SQL = "WITH " + terms_ctes() + "SELECT ProjectTitle, USD_Commitment, terms FROM terms"

VOCABULARY_SQL = "WITH " + vocabulary_ctes() + """
SELECT term, term_index, doc_freq, total_count FROM vocab
"""

TFIDF_WEIGHTS_SQL = "WITH " + vocabulary_ctes() + """,
raw AS (
  SELECT p.ProjectTitle, p.USD_Commitment, p.term, CAST(p.tf AS INTEGER) AS tf,
    p.tf * (ln((1 + v.n_docs) / (1 + v.doc_freq)) + 1) AS r
  FROM per_doc p JOIN vocab v ON p.term = v.term)
SELECT ProjectTitle, USD_Commitment, term, tf,
  r / sqrt(sum(r * r) OVER (PARTITION BY ProjectTitle, USD_Commitment)) AS weight
FROM raw
"""
