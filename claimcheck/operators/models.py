"""Text and donor models: split, fit, apply and evaluate with MLlib.

* Split and folds: each row's rank inside its label by a seeded hash of its
  key (``selection.hash_rank``); the first quota of each label is the test
  part, and rank modulo k is the fold.  Counts are exact and the assignment
  depends only on the rows and the seed.
* Text model: the vocabulary's term counts (``CountVectorizerModel`` built
  from the vocabulary), scaled by idf = ln((1+N)/(1+df)) + 1
  (``ElementwiseProduct``), L2-normalised (``Normalizer``), then a logistic
  regression with class weights n / (2 n_class) and L2 strength
  1 / (C * sum of weights), the optimum of the usual C-scaled objective.
  Every feature stage is row-local; only the optimiser aggregates.
* AUC: exact Mann-Whitney (ties count one half) from MLlib's binary metrics
  without binning, which sorts scores across the cluster.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import NamedTuple

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import GBTClassifier, LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from claimcheck.config import DEFAULT, Params
from claimcheck.operators.features import INFLATION_FEATURES, with_model_label
from claimcheck.operators.selection import hash_rank, mark_lowest, stratified_quotas
from claimcheck.operators.text_vectors import DOC_KEY, feature_stages, vocabulary_list
from claimcheck.session import materialize, side_by_side


# -- split and folds ---------------------------------------------------------

def label_counts(df: DataFrame, label: str) -> dict:
    """Rows per label value (one row per class reaches the driver)."""
    return {r[label]: r["n"] for r in
            df.groupBy(label).agg(F.count(F.lit(1)).alias("n")).collect()}


def stratified_split(df: DataFrame, label: str = "text_label",
                     key: tuple[str, ...] = DOC_KEY, params: Params = DEFAULT) -> DataFrame:
    """Adds ``split`` = 'test' for a per-label quota of rows, else 'train'.

    Test rows total ceil(share * N); each label gets floor or ceil of its
    share.  Rows are chosen by their seeded hash rank within the label.
    """
    counts = label_counts(df, label)
    if not counts:
        return df.withColumn("split", F.lit(None).cast("string"))
    quota = stratified_quotas(counts, params.test_share)
    marked = mark_lowest(df, label, quota, key, params.seed, "_test")
    return marked.withColumn("split", F.when(F.col("_test"), "test").otherwise("train")).drop("_test")


def assign_folds(df: DataFrame, label: str = "text_label",
                 key: tuple[str, ...] = DOC_KEY, params: Params = DEFAULT) -> DataFrame:
    """Adds ``fold`` in 0..k-1: hash rank within the label modulo k, so fold
    sizes differ by at most one per label."""
    ranked = hash_rank(df, [label], key, params.seed + 1, out="_rank")
    return ranked.withColumn("fold", (F.col("_rank") % params.cv_folds).cast("int")).drop("_rank")


# -- AUC ---------------------------------------------------------------------------

def binary_auc(df: DataFrame, score: str, label: str) -> tuple[float | None, int, int]:
    """Exact ROC AUC (ties half), positives, negatives; AUC None for one class."""
    c = df.agg(F.count(F.when(F.col(label) == 1, 1)).alias("p"),
               F.count(F.when(F.col(label) != 1, 1)).alias("q")).first()
    p, q = c["p"], c["q"]
    if p == 0 or q == 0:
        return None, p, q
    ev = BinaryClassificationEvaluator(rawPredictionCol="_s", labelCol="_l",
                                       metricName="areaUnderROC", numBins=0)
    data = df.select(F.col(score).cast("double").alias("_s"),
                     F.col(label).cast("double").alias("_l"))
    return float(ev.evaluate(data)), p, q


def grouped_auc(df: DataFrame, score: str, label: str) -> DataFrame:
    """Exact ROC AUC as a one-row DataFrame (auc, positives, negatives).

    Rows are first reduced to one row per distinct score with its positive
    and negative counts; the cumulative window then runs over the distinct
    scores only.  Meant for scores with few distinct values (rule scores).
    """
    g = df.groupBy(F.col(score).alias("s")).agg(
        F.count(F.when(F.col(label) == 1, 1)).alias("pos"),
        F.count(F.when(F.col(label) != 1, 1)).alias("neg"))
    w = Window.orderBy("s").rowsBetween(Window.unboundedPreceding, -1)
    cum = g.withColumn("neg_below", F.coalesce(F.sum("neg").over(w), F.lit(0)))
    one = cum.agg(F.sum("pos").alias("positives"), F.sum("neg").alias("negatives"),
                  F.sum(F.col("pos") * (F.col("neg_below") + F.col("neg") * 0.5)).alias("u"))
    p, q = F.col("positives"), F.col("negatives")
    return one.select(
        F.when((p > 0) & (q > 0), F.col("u") / (p * q)).alias("auc"),
        F.coalesce(p, F.lit(0)).cast("long").alias("positives"),
        F.coalesce(q, F.lit(0)).cast("long").alias("negatives"))


# -- text model --------------------------------------------------------------------

@dataclass
class TextModel:
    """A fitted text model: feature stages and the logistic regression."""

    pipeline: PipelineModel
    terms: list[str]

    def save(self, path: str) -> None:
        self.pipeline.write().overwrite().save(path)

    @staticmethod
    def load(path: str) -> "TextModel":
        pm = PipelineModel.load(path)
        terms = list(pm.stages[0].vocabulary)
        return TextModel(pm, terms)

    def probability(self, docs: DataFrame, out: str = "probability") -> DataFrame:
        """Adds the positive-class probability; ``docs`` needs ``terms``, or the vectors of ``with_features``."""
        ready = "_features" in docs.columns
        scored = (self.pipeline.stages[-1] if ready else self.pipeline).transform(docs)
        return (scored.withColumn(out, vector_to_array(F.col("_prob"))[1])
                .drop("_tf", "_tfidf", "_features", "_raw", "_prob", "_pred"))


# A term no tokeniser output can equal (tokens never hold a NUL character);
# used to pad a short vocabulary to its fixed width.
_PAD = "\u0000pad"


def padded_vocabulary(vocab: DataFrame, width: int) -> tuple[list[str], list[float]]:
    """Terms and idf of a vocabulary, padded with never-matching terms."""
    terms, idf, _ = vocabulary_list(vocab)
    terms, idf = terms[:width], idf[:width]
    pad = width - len(terms)
    return terms + [f"{_PAD}{i}" for i in range(pad)], idf + [1.0] * pad


def wide_features(clean: DataFrame, params: Params = DEFAULT) -> DataFrame:
    """Title-tool feature vector per project: title TF-IDF, description
    TF-IDF, and label-encoded sector and purpose names (alphabetical codes).

    ``clean`` must carry SectorName and PurposeName of the kept raw row.
    Vocabularies are fitted on the table itself; widths are fixed
    (title_features + description_features + 2).
    """
    from pyspark.ml.feature import StringIndexer
    from claimcheck.functions.text import unicode_normalise
    from claimcheck.operators.text_vectors import vocabulary, with_terms
    docs = with_terms(clean.withColumn("_title_text", unicode_normalise("ProjectTitle")),
                      text_col="_title_text", out="title_terms", params=params)
    docs = with_terms(docs.withColumn("_desc_text", F.coalesce("ShortDescription", F.lit(""))),
                      text_col="_desc_text", out="desc_terms", params=params)
    # both vocabularies and the fitted stages scan the terms: write them once
    docs = materialize(docs.select("ProjectTitle", "USD_Commitment", "title_terms",
                                   "desc_terms", "SectorName", "PurposeName"))
    tv = vocabulary(docs.select(F.col("title_terms").alias("terms")),
                    params.but(vocab_size=params.title_features))
    dv = vocabulary(docs.select(F.col("desc_terms").alias("terms")),
                    params.but(vocab_size=params.description_features))
    t_terms, t_idf = padded_vocabulary(tv, params.title_features)
    d_terms, d_idf = padded_vocabulary(dv, params.description_features)
    stages = [*feature_stages(t_terms, t_idf, "title_terms", "title"),
              *feature_stages(d_terms, d_idf, "desc_terms", "desc"),
              StringIndexer(inputCol="SectorName", outputCol="sector_index",
                            stringOrderType="alphabetAsc", handleInvalid="keep"),
              StringIndexer(inputCol="PurposeName", outputCol="purpose_index",
                            stringOrderType="alphabetAsc", handleInvalid="keep"),
              VectorAssembler(inputCols=["title_features", "desc_features", "sector_index",
                                         "purpose_index"], outputCol="features")]
    model = Pipeline(stages=stages).fit(docs)
    out = model.transform(docs)
    return out.select("ProjectTitle", "USD_Commitment", "features",
                      F.lit(params.title_features + params.description_features + 2)
                      .alias("size"))


def class_weights(df: DataFrame, label: str, counts: dict | None = None) -> DataFrame:
    """Adds ``_w`` = n / (2 * n_label) (balanced classes); ``counts`` are the
    rows per label when the caller already has them."""
    counts = label_counts(df, label) if counts is None else counts
    n = sum(counts.values())
    w = F.create_map(*[x for c, k in counts.items()
                       for x in (F.lit(c), F.lit(n / (len(counts) * k)))])
    return df.withColumn("_w", w[F.col(label)])


# Most partitions merged into one for a fit; each holds what the scan and the
# shuffle were told to put into a partition, so tasks stay bounded in bytes.
MERGED_PARTITIONS = 4


def fewer_waves(df: DataFrame) -> DataFrame:
    """Merge small partitions, without a shuffle, for an iterative optimiser.

    It runs one job per step over the cached training rows, so fewer waves of
    tasks save time.  There is at least one partition for each core.
    """
    parts = df.rdd.getNumPartitions()
    wanted = max(df.sparkSession.sparkContext.defaultParallelism, -(-parts // MERGED_PARTITIONS))
    return df.coalesce(wanted) if parts > wanted else df


def balanced_regression(rows: int, params: Params = DEFAULT, inverse_strength: float | None = None,
                        max_iter: int | None = None) -> LogisticRegression:
    """The text model's regression for so many training rows with weights ``_w``."""
    c = params.lr_inverse_strength if inverse_strength is None else inverse_strength
    return LogisticRegression(featuresCol="_features", labelCol="_label", weightCol="_w",
                              rawPredictionCol="_raw", probabilityCol="_prob",
                              predictionCol="_pred", regParam=1.0 / (c * rows),
                              elasticNetParam=0.0, standardization=False, fitIntercept=True,
                              maxIter=max_iter or params.lr_max_iter, tol=1e-6)


def with_features(docs: DataFrame, vocab: DataFrame) -> DataFrame:
    """Adds ``_features``, the text model's TF-IDF vectors; ``docs`` as it is if there are no terms."""
    terms, idf, _ = vocabulary_list(vocab)
    return PipelineModel(feature_stages(terms, idf)).transform(docs).drop("_tf", "_tfidf") if terms else docs


def fit_regression(train: DataFrame, stages: list, label: str = "text_label", params: Params = DEFAULT,
                   inverse_strength: float | None = None, max_iter: int | None = None) -> PipelineModel | None:
    """``stages``, which lead to ``_features``, and the regression fitted after them; None for one class."""
    counts = label_counts(train, label)
    if len(counts) < 2:
        return None
    lr = balanced_regression(sum(counts.values()), params, inverse_strength, max_iter)
    data = class_weights(train, label, counts).withColumn("_label", F.col(label).cast("double"))
    return Pipeline(stages=[*stages, lr]).fit(fewer_waves(data))


def fit_text_model(train: DataFrame, vocab: DataFrame, label: str = "text_label",
                   params: Params = DEFAULT, inverse_strength: float | None = None,
                   max_iter: int | None = None) -> TextModel | None:
    """Fit on ``train``; None for one class.

    It needs the label and ``terms``, or the vectors that ``with_features``
    makes with the same vocabulary.
    """
    terms, idf, _ = vocabulary_list(vocab)
    if not terms:
        return None
    stages = feature_stages(terms, idf)
    fitted = fit_regression(train, [] if "_features" in train.columns else stages, label, params, inverse_strength, max_iter)
    return TextModel(PipelineModel([*stages, fitted.stages[-1]]), terms) if fitted else None


def evaluate_text_model(model: TextModel | None, test: DataFrame,
                        label: str = "text_label") -> float | None:
    if model is None:
        return None
    # the AUC takes several passes: they read the scores, not the vectors
    scored = materialize(model.probability(test).select("probability", label))
    auc, _, _ = binary_auc(scored, "probability", label)
    return auc


def text_model_train(docs: DataFrame, vocab: DataFrame, params: Params = DEFAULT,
                     label: str = "text_label") -> tuple[TextModel | None, DataFrame]:
    """Fit on the train split, evaluate on the test split.

    ``docs`` should be a written table, as it is read several times.  It isn't
    cached: the optimiser keeps its own copy of the training rows in memory,
    and a second one would push that to disk, from where every step reads it.
    Returns the model (None when the labels have one class) and the one-row
    metrics (train_rows, test_rows, positives_test, auc).
    """
    columns = [c for c in (*DOC_KEY, label, "terms", "_features") if c in docs.columns]
    split = stratified_split(docs.select(*columns), label, params=params)
    train = split.filter(F.col("split") == "train")
    test = split.filter(F.col("split") == "test")
    model = fit_text_model(train, vocab, label, params)
    auc = evaluate_text_model(model, test, label)
    counts = split.agg(
        F.count(F.when(F.col("split") == "train", 1)).alias("train_rows"),
        F.count(F.when(F.col("split") == "test", 1)).alias("test_rows"),
        F.count(F.when((F.col("split") == "test") & (F.col(label) == 1), 1))
        .alias("positives_test"))
    metrics = docs.sparkSession.createDataFrame(
        [(*counts.first(), auc)], "train_rows bigint, test_rows bigint, positives_test bigint, auc double")
    return model, metrics


def cross_validated_auc(docs: DataFrame, vocab: DataFrame, params: Params = DEFAULT,
                        label: str = "text_label") -> DataFrame:
    """Per fold: rows and AUC of a model fitted on the other folds."""
    folded = assign_folds(docs, label, params=params).persist()
    spark = docs.sparkSession
    rows = []
    for k in range(params.cv_folds):
        part = folded.filter(F.col("fold") == k)
        model = fit_text_model(folded.filter(F.col("fold") != k), vocab, label, params)
        auc = evaluate_text_model(model, part, label)
        rows.append((k, part.count(), auc))
    folded.unpersist()
    return spark.createDataFrame(rows, "fold int, rows bigint, auc double")


def cv_summary(folds: DataFrame) -> DataFrame:
    """Mean and (population) standard deviation of the fold AUCs."""
    return folds.agg(F.avg("auc").alias("mean_auc"), F.stddev_pop("auc").alias("std_auc"))


# Inverse regularisation strengths that the search compares.
TEXT_MODEL_GRID = (10.0, 1.0, 0.1, 0.01)


def hyperparameter_search(docs: DataFrame, vocab: DataFrame, params: Params = DEFAULT,
                          label: str = "text_label",
                          grid=TEXT_MODEL_GRID) -> tuple[TextModel | None, DataFrame]:
    """(best model, results): each strength is fitted on one part of the train
    rows and judged on the rest, the validation rows.

    The test rows stay out of the choice; the best model's AUC on them is
    given as ``test_auc``.  Of equal strengths the first in the grid wins.
    """
    split = materialize(stratified_split(docs, label, params=params))
    inner = materialize(stratified_split(split.filter("split = 'train'").drop("split"), label,
                                         params=params.but(seed=params.seed + 1)))
    fitted = []
    for strength in grid:
        model = fit_text_model(inner.filter("split = 'train'"), vocab, label, params, strength)
        fitted.append((model, evaluate_text_model(model, inner.filter("split = 'test'"), label)))
    best = max(range(len(grid)), key=lambda i: (-1.0 if fitted[i][1] is None else fitted[i][1], -i))
    test_auc = evaluate_text_model(fitted[best][0], split.filter("split = 'test'"), label)
    rows = [(strength, auc, i == best, test_auc if i == best else None)
            for i, (strength, (_, auc)) in enumerate(zip(grid, fitted))]
    return fitted[best][0], docs.sparkSession.createDataFrame(
        rows, "inverse_strength double, auc double, best boolean, test_auc double")


# -- donor model ---------------------------------------------------------------

def donor_feature_vector(donors: DataFrame) -> DataFrame:
    filled = donors.fillna(0.0, subset=[c for c in INFLATION_FEATURES if c != "total_projects"])
    return VectorAssembler(inputCols=list(INFLATION_FEATURES), outputCol="_features",
                           handleInvalid="keep").transform(
        filled.withColumn("total_projects", F.col("total_projects").cast("double")))


class TreeSetting(NamedTuple):
    """How boosted trees are grown.

    With ``patience``, no round follows once so many successive ones have not
    lowered the loss on watched rows by LEAST_GAIN.
    """

    rounds: int
    step: float
    depth: int
    patience: int | None = None


LEAST_GAIN = 0.0001
# Rounds tried before the watched loss is looked at; then ever more.
FIRST_ROUNDS = 50


def rounds_needed(losses: list[float], patience: int) -> int:
    """The round at which ``patience`` successive ones have brought no better loss, or all."""
    best, idle = float("inf"), 0
    for done, loss in enumerate(losses, 1):
        best, idle = (loss, 0) if loss < best - LEAST_GAIN else (best, idle + 1)
        if idle == patience:
            return done
    return len(losses)


def fit_trees(train: DataFrame, setting: TreeSetting, seed: int, watched: DataFrame | None = None):
    """Boosted trees on the ``_features`` and ``_label`` of donors.

    Each round depends on the earlier ones alone, so a fit with fewer rounds
    has the same trees as the beginning of a longer one.
    """
    def fit(rounds: int):
        return (GBTClassifier(featuresCol="_features", labelCol="_label", maxIter=rounds, stepSize=setting.step,
                              maxDepth=setting.depth, seed=seed, predictionCol="_pred")
                .setProbabilityCol("_prob").setRawPredictionCol("_raw").fit(train))

    if setting.patience is None:
        return fit(setting.rounds)
    tried = min(FIRST_ROUNDS, setting.rounds)
    while True:
        model = fit(tried)
        needed = rounds_needed(model.evaluateEachIteration(watched), setting.patience)
        if needed < tried:
            return fit(needed)
        if tried == setting.rounds:
            return model
        tried = min(4 * tried, setting.rounds)


def default_setting(params: Params = DEFAULT) -> TreeSetting:
    return TreeSetting(params.gbt_rounds, params.gbt_step, params.gbt_depth)


def split_donors(donors: DataFrame, params: Params = DEFAULT) -> DataFrame:
    """Donors with ``_label``, ``_features`` and ``split``, written once and in one
    part, as the trees pass over these few rows thousands of times."""
    labelled = donor_feature_vector(with_model_label(donors)).withColumn("_label", F.col("model_label").cast("double"))
    return materialize(stratified_split(materialize(labelled), "model_label", key=("donor",), params=params).coalesce(1))


def can_train(counts: dict) -> bool:
    """Whether two or more donors have each label."""
    return min(counts.get(0, 0), counts.get(1, 0)) >= 2


def donor_auc(model, donors: DataFrame) -> float | None:
    scored = model.transform(donors).withColumn("p", vector_to_array("_prob")[1])
    return binary_auc(scored, "p", "model_label")[0]


def donor_inflation_model(donors: DataFrame, params: Params = DEFAULT):
    """Boosted trees on ``features.donor_features``.  Returns (model or None, metrics row).

    No model is fitted, and the AUC is null, when fewer than two donors have
    either value of the label.
    """
    split = split_donors(donors, params)
    counts = label_counts(split, "model_label")
    model = auc = None
    if can_train(counts):
        model = fit_trees(split.filter("split = 'train'"), default_setting(params), params.seed)
        auc = donor_auc(model, split.filter("split = 'test'"))
    return model, donors.sparkSession.createDataFrame(
        [(sum(counts.values()), counts.get(1, 0), model is not None, auc)],
        "donors bigint, positives bigint, trained boolean, auc double")


# The settings that the tuning compares with the default ones.
TUNED_SETTINGS = ("default", "override", "early_stopping")
OVERRIDE = TreeSetting(200, 0.05, 5)
MOST_ROUNDS, PATIENCE = 1000, 10


class Tuned(NamedTuple):
    """A fitted setting: its model, held-out AUC, and loss on the validation donors."""

    name: str
    setting: TreeSetting
    model: object
    auc: float | None
    loss: float


def tune_donor_model(donors: DataFrame, params: Params = DEFAULT) -> list[Tuned]:
    """The donor model under three settings, the best first; empty when it can't be trained.

    A tenth of the training donors is kept for validation: it ends the rounds
    of the setting with early stopping, and its loss decides between the
    settings.  The held-out donors of ``donor_inflation_model`` only judge.
    """
    split = split_donors(donors, params)
    if not can_train(label_counts(split, "model_label")):
        return []
    inner = materialize(stratified_split(split.filter("split = 'train'").drop("split"), "model_label", key=("donor",),
                                         params=params.but(test_share=0.1, seed=params.seed + 1)).coalesce(1))
    fitted, watched = inner.filter("split = 'train'"), inner.filter("split = 'test'")
    usual = default_setting(params)
    settings = dict(zip(TUNED_SETTINGS, (usual, OVERRIDE, usual._replace(rounds=MOST_ROUNDS, patience=PATIENCE))))

    def tune(name: str) -> Tuned:
        model = fit_trees(fitted, settings[name], params.seed, watched)
        return Tuned(name, settings[name], model, donor_auc(model, split.filter("split = 'test'")),
                     model.evaluateEachIteration(watched)[-1])

    return sorted(side_by_side(tune, settings), key=lambda t: t.loss)


def donor_probabilities(model, donors: DataFrame) -> DataFrame:
    """(donor, inflation_score): the model's positive probability, 0 without model."""
    if model is None:
        return donors.select("donor", F.lit(0.0).alias("inflation_score"))
    scored = model.transform(donor_feature_vector(donors))
    return scored.select("donor", vector_to_array("_prob")[1].alias("inflation_score"))


def save_metrics(metrics: DataFrame, path: str) -> None:
    metrics.coalesce(1).write.mode("overwrite").parquet(path)


# Reference SQL (DuckDB dialect) of the rule-score AUC: positives and
# negatives per distinct score, then the Mann-Whitney count.
def _rule_score_auc_sql() -> str:
    from claimcheck.operators.features import TEXT_FEATURE_CTES
    from claimcheck.operators.score import scoring_ctes
    return "WITH " + scoring_ctes() + "," + TEXT_FEATURE_CTES + """,
lab AS (
  SELECT ProjectTitle, USD_Commitment,
    CAST(env_score >= 2 AND total_climate_markers = 0 AS INTEGER) AS text_label FROM tf2),
j AS (
  SELECT s.risk_score, l.text_label FROM scored_full s
  JOIN lab l USING (ProjectTitle, USD_Commitment)),
g AS (
  SELECT risk_score, count(*) FILTER (WHERE text_label = 1) AS pos,
    count(*) FILTER (WHERE text_label <> 1) AS neg FROM j GROUP BY risk_score),
c AS (
  SELECT *, coalesce(sum(neg) OVER (ORDER BY risk_score
    ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS below FROM g)
SELECT CASE WHEN sum(pos) > 0 AND sum(neg) > 0
         THEN sum(pos * (below + 0.5 * neg)) / (sum(pos) * sum(neg)) END AS auc,
  CAST(coalesce(sum(pos), 0) AS BIGINT) AS positives,
  CAST(coalesce(sum(neg), 0) AS BIGINT) AS negatives
FROM c
"""


RULE_SCORE_AUC_SQL = _rule_score_auc_sql()
