"""Model jobs: fit, save, apply and evaluate the text, outlier and donor models.

Fitted models are saved below the work folder (``spark.checkpoint.dir``)
under a fingerprint of the input table, so jobs that apply a model reuse the
saved one instead of refitting; the fingerprint changes when the input
files change.
"""

from __future__ import annotations

import hashlib
import json
import os

from pyspark.ml.classification import GBTClassificationModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimcheck.config import DEFAULT, Params
from claimcheck.functions.text import unicode_normalise
from claimcheck.operators import features as FE
from claimcheck.operators import isolation_forest as IF
from claimcheck.operators import models as M
from claimcheck.operators import text_vectors as TV
from claimcheck.operators import titles as TT
from claimcheck.operators.joins import join_lookup
from claimcheck.plans import pipeline
from claimcheck.session import (files_signature, materialize, path_exists, sub_dir,
                                write_text_file)
from claimcheck.sources import tables


def input_fingerprint(spark: SparkSession, folder: str, params: Params = DEFAULT) -> str:
    """Hash of the activity table's files (name, size, mtime) and parameters."""
    path = tables.table_path(folder, "aid_activities")
    parts = [path, repr(params), files_signature(spark, path)]
    return hashlib.sha256("|".join(parts).encode()).hexdigest()[:16]


def cleaned(spark: SparkSession, folder: str, params: Params = DEFAULT, extra=()) -> DataFrame:
    return pipeline.clean_activities(spark, folder, params, extra)


def documents(spark: SparkSession, folder: str, params: Params = DEFAULT) -> DataFrame:
    """Text features with terms: the text model's documents."""
    return TV.with_terms(FE.text_features(cleaned(spark, folder, params), params), params=params)


def written_documents(spark: SparkSession, folder: str, params: Params = DEFAULT) -> DataFrame:
    """The documents' key, label and terms written once to the shared folder;
    vocabulary, split, folds and fitting all scan this copy."""
    return materialize(documents(spark, folder, params).select(
        "ProjectTitle", "USD_Commitment", "text_label", "terms"))


def model_dir(spark: SparkSession, folder: str, params: Params, name: str) -> str:
    return sub_dir(spark, "models", input_fingerprint(spark, folder, params), name)


def fit_or_load_text_model(spark: SparkSession, folder: str, params: Params = DEFAULT):
    """The saved text model of this input, fitted on first use.

    Returns (model or None, metrics DataFrame).  All projects are saved beside
    it with their TF-IDF vectors, which the split, the optimiser, the
    evaluation and ``scored_projects`` read.
    """
    path = model_dir(spark, folder, params, "text")
    metrics_path, projects_path = path + "-metrics", path + "-projects"
    if all(path_exists(spark, os.path.join(p, "_SUCCESS")) for p in (metrics_path, projects_path)):
        metrics = spark.read.parquet(metrics_path)
        model = M.TextModel.load(path) if path_exists(spark, path) else None
        return model, metrics
    # the terms are several times the texts: to make them twice takes less time than to write and read them
    docs = documents(spark, folder, params)
    TV.vocabulary(docs, params).write.mode("overwrite").parquet(path + "-vocabulary")
    vocab = spark.read.parquet(path + "-vocabulary")
    M.with_features(docs, vocab).drop("combined_text", "terms").write.mode("overwrite").parquet(projects_path)
    model, metrics = M.text_model_train(spark.read.parquet(projects_path), vocab, params)
    if model is not None:
        model.save(path)
    M.save_metrics(metrics, metrics_path)
    return model, spark.read.parquet(metrics_path)


def text_model_train(spark: SparkSession, folder: str, params: Params = DEFAULT) -> DataFrame:
    """Held-out metrics of the balanced logistic-regression text model."""
    _, metrics = fit_or_load_text_model(spark, folder, params)
    return metrics.select("train_rows", "test_rows", "positives_test", "auc")


def _with_probability(model: M.TextModel | None, docs: DataFrame) -> DataFrame:
    if model is None:
        return docs.withColumn("probability", F.lit(None).cast("double"))
    return model.probability(docs)


def scored_projects(spark: SparkSession, folder: str, params: Params = DEFAULT) -> DataFrame:
    """The cleaned projects with their text features and the saved text model's ``probability``."""
    model, _ = fit_or_load_text_model(spark, folder, params)
    return _with_probability(model, spark.read.parquet(model_dir(spark, folder, params, "text") + "-projects"))


def text_model_scores(spark: SparkSession, folder: str, params: Params = DEFAULT) -> DataFrame:
    """Positive-class probability of the saved text model for every project."""
    return scored_projects(spark, folder, params).select("ProjectTitle", "USD_Commitment", "probability")


def title_model_inconsistency(spark: SparkSession, folder: str, params: Params = DEFAULT) -> DataFrame:
    """Rule inconsistency raised by the text model's probability."""
    return TT.project_inconsistency(
        scored_projects(spark, folder, params), probability=F.coalesce(F.col("probability"), F.lit(0.0)), params=params).select(
        "ProjectTitle", "USD_Commitment", "detected_keywords", "total_markers",
        "is_inconsistent", "ml_probability", "inconsistency_score", "risk_level")


def _model_led(spark: SparkSession, folder: str, params: Params = DEFAULT) -> DataFrame:
    clean = cleaned(spark, folder, params)
    titled = TV.with_terms(clean.withColumn("_title_text", unicode_normalise("ProjectTitle")),
                           text_col="_title_text", params=params)
    scored = _with_probability(fit_or_load_text_model(spark, folder, params)[0], titled)
    return TT.model_led_inconsistency(scored, F.coalesce(F.col("probability"), F.lit(0.0)), params)


def model_led_inconsistency(spark: SparkSession, folder: str, params: Params = DEFAULT) -> DataFrame:
    """Model-led inconsistency score per cleaned project."""
    return _model_led(spark, folder, params)


def variant_level_counts(spark: SparkSession, folder: str, params: Params = DEFAULT) -> DataFrame:
    """Projects per model-led level, in the fixed level order."""
    return TT.level_counts(_model_led(spark, folder, params))


def cross_validated_auc(spark: SparkSession, folder: str, params: Params = DEFAULT) -> DataFrame:
    """Five-fold cross-validated AUC of the text model.

    Mean and standard deviation over the folds are saved beside the models.
    """
    docs = written_documents(spark, folder, params)
    vocab = TV.vocabulary(docs, params).persist()
    folds = M.cross_validated_auc(docs, vocab, params)
    vocab.unpersist()
    M.save_metrics(M.cv_summary(folds), model_dir(spark, folder, params, "text-folds"))
    return folds


def hyperparameter_search(spark: SparkSession, folder: str, params: Params = DEFAULT) -> DataFrame:
    """Regularisation strengths of the text model compared by validation AUC.

    The best model is saved beside the default one.
    """
    docs = written_documents(spark, folder, params)
    vocab = TV.vocabulary(docs, params).persist()
    best, results = M.hyperparameter_search(docs, vocab, params)
    vocab.unpersist()
    if best is not None:
        best.save(model_dir(spark, folder, params, "text-best"))
    return results


def rule_score_auc(spark: SparkSession, folder: str, params: Params = DEFAULT) -> DataFrame:
    """Exact AUC of the rule risk score against the text label."""
    from claimcheck.operators.score import score_projects
    # label and score come from the same cleaned row: no self-join needed
    labelled = FE.text_features(cleaned(spark, folder, params), params)
    scored = score_projects(labelled, keep=("text_label",), params=params)
    return M.grouped_auc(scored, "risk_score", "text_label")


def stratified_split(spark: SparkSession, folder: str, params: Params = DEFAULT) -> DataFrame:
    """Repeatable stratified 80/20 assignment by text label."""
    feats = materialize(FE.text_features(cleaned(spark, folder, params), params).select(
        "ProjectTitle", "USD_Commitment", "text_label"))
    return M.stratified_split(feats, params=params)


# -- outlier model ---------------------------------------------------------------

KEY = ["ProjectTitle", "USD_Commitment"]


def fit_or_load_forest(spark: SparkSession, folder: str, params: Params = DEFAULT,
                       forest: Params | None = None) -> DataFrame:
    """Scored rows of the isolation forest (saved on first use).

    ``forest`` may hold other settings of the forest over the same projects.
    """
    forest = forest or params
    path = model_dir(spark, folder, forest, "forest")
    scores_path = path + "-scores"
    if not path_exists(spark, os.path.join(scores_path, "_SUCCESS")):
        # sampling, scoring, the cut and the scaler all read the features
        feats = materialize(FE.anomaly_features(cleaned(spark, folder, params))
                            .select(*FE.ANOMALY_COLUMNS))
        flagged, nodes = IF.isolation_forest(feats, KEY, params=forest)
        nodes.write.mode("overwrite").parquet(path + "-nodes")
        scaler = feats.agg(*[F.avg(c).alias(f"mean_{c}") for c in FE.ANOMALY_FEATURES],
                           *[F.stddev_pop(F.col(c).cast("double")).alias(f"std_{c}")
                             for c in FE.ANOMALY_FEATURES])
        scaler.write.mode("overwrite").parquet(path + "-scaler")
        flagged.write.mode("overwrite").parquet(scores_path)
        IF.anomaly_rate(spark.read.parquet(scores_path)).write.mode("overwrite").parquet(
            path + "-metrics")
    return spark.read.parquet(scores_path)


def isolation_forest_scores(spark: SparkSession, folder: str, params: Params = DEFAULT) -> DataFrame:
    """Isolation-forest score and -1/1 prediction per cleaned project."""
    return fit_or_load_forest(spark, folder, params).select(
        "ProjectTitle", "USD_Commitment", "anomaly_score", "prediction")


def anomaly_reasons(spark: SparkSession, folder: str, params: Params = DEFAULT) -> DataFrame:
    """How much each feature contributed to the isolation of every flagged project."""
    scores = fit_or_load_forest(spark, folder, params)
    feats = FE.anomaly_features(cleaned(spark, folder, params)).select(*KEY, "scaled_features")
    flagged = scores.filter("prediction = -1").select(*KEY, "anomaly_score").join(feats, KEY)
    nodes = spark.read.parquet(model_dir(spark, folder, params, "forest") + "-nodes")
    return IF.anomaly_reasons(flagged, nodes, KEY, FE.ANOMALY_FEATURES, scores.count(), params=params)


def anomaly_rate(spark: SparkSession, folder: str, params: Params = DEFAULT) -> DataFrame:
    """Share of cleaned projects flagged by the isolation forest."""
    return IF.anomaly_rate(fit_or_load_forest(spark, folder, params))


# -- donor model -------------------------------------------------------------------

def fit_or_load_donor_model(spark: SparkSession, folder: str, params: Params = DEFAULT):
    """The saved donor model of this input (None if there is none) and its metrics."""
    path = model_dir(spark, folder, params, "inflation")
    if not path_exists(spark, f"{path}-metrics/_SUCCESS"):
        model, metrics = M.donor_inflation_model(FE.donor_features(cleaned(spark, folder, params)), params)
        if model is not None:
            model.write().overwrite().save(path)
        M.save_metrics(metrics, f"{path}-metrics")
    metrics = spark.read.parquet(f"{path}-metrics")
    return GBTClassificationModel.load(path) if metrics.first()["trained"] else None, metrics


def donor_inflation_model(spark: SparkSession, folder: str, params: Params = DEFAULT) -> DataFrame:
    """Boosted trees on donor features, with held-out AUC."""
    return fit_or_load_donor_model(spark, folder, params)[1]


# The documented changes of the outlier forest that the tuning tries.
FOREST_OVERRIDE = {"forest_trees": 200, "contamination": 0.03}


def tree_model_tuning(spark: SparkSession, folder: str, params: Params = DEFAULT) -> DataFrame:
    """Forest and donor model under their default and other settings.

    The best donor model by validation loss is saved with its settings, and
    the returned metrics are saved beside it.
    """
    rows = []
    for setting, forest in (("default", params), ("override", params.but(**FOREST_OVERRIDE))):
        rate = IF.anomaly_rate(fit_or_load_forest(spark, folder, params, forest)).first()["anomaly_rate"]
        rows.append(("anomaly", setting, True, forest.forest_trees, "anomaly_rate", float(rate)))
    tuned = M.tune_donor_model(FE.donor_features(cleaned(spark, folder, params)), params)
    rows += [("inflation", t.name, True, t.model.getNumTrees, "auc", t.auc) for t in tuned]
    rows += [("inflation", name, False, None, "auc", None) for name in M.TUNED_SETTINGS if not tuned]
    path = model_dir(spark, folder, params, "inflation-tuned")
    if tuned:
        best = tuned[0]
        best.model.write().overwrite().save(path)
        write_text_file(spark, f"{path}.json", json.dumps(
            {"setting": best.name, **best.setting._asdict(), "fitted_rounds": best.model.getNumTrees,
             "validation_loss": best.loss}, indent=2))
    M.save_metrics(spark.createDataFrame(
        rows, "model string, setting string, trained boolean, rounds int, metric string, value double"), f"{path}-metrics")
    return spark.read.parquet(f"{path}-metrics")


def ensemble_score(spark: SparkSession, folder: str, params: Params = DEFAULT) -> DataFrame:
    """Weighted blend of text, anomaly and donor-model outputs per project."""
    clean = cleaned(spark, folder, params)
    text = scored_projects(spark, folder, params).select(
        *KEY, "DonorName", F.coalesce(F.col("probability"), F.lit(0.0)).alias("text_score"))
    anomaly = fit_or_load_forest(spark, folder, params).select(*KEY, "anomaly_score")
    model, _ = fit_or_load_donor_model(spark, folder, params)
    infl = M.donor_probabilities(model, FE.donor_features(clean)).withColumnRenamed("donor", "DonorName")
    wt, wa, wi = params.ensemble_weights
    j = join_lookup(text.join(anomaly, KEY, "left"), infl, "DonorName")
    return j.select(*KEY, "text_score",
                    F.coalesce(F.col("anomaly_score"), F.lit(0.0)).alias("anomaly_score"),
                    F.coalesce(F.col("inflation_score"), F.lit(0.0)).alias("inflation_score")
                    ).withColumn("ensemble", F.lit(wt) * F.col("text_score")
                                 + F.lit(wa) * F.col("anomaly_score")
                                 + F.lit(wi) * F.col("inflation_score"))


def train_models(spark: SparkSession, folder: str, params: Params = DEFAULT) -> DataFrame:
    """Fit all three models, save them with their configuration, and return
    the metrics table (model, metric, value, trained)."""
    model, text_metrics = fit_or_load_text_model(spark, folder, params)
    t = text_metrics.first()
    fit_or_load_forest(spark, folder, params)
    rate = spark.read.parquet(model_dir(spark, folder, params, "forest") + "-metrics").first()
    d = fit_or_load_donor_model(spark, folder, params)[1].first()
    base = model_dir(spark, folder, params, "")
    config = {"keywords": list(params.keywords),
              "anomaly_features": list(FE.ANOMALY_FEATURES),
              "inflation_features": list(FE.INFLATION_FEATURES),
              "seed": params.seed}
    write_text_file(spark, os.path.join(base, "config.json"), json.dumps(config, indent=2))
    rows = [("text", "auc", t["auc"], model is not None),
            ("anomaly", "anomaly_rate", float(rate["anomaly_rate"]), True),
            ("inflation", "auc", d["auc"], bool(d["trained"]))]
    metrics = spark.createDataFrame(rows, "model string, metric string, value double, trained boolean")
    M.save_metrics(metrics, os.path.join(base, "metrics"))
    return spark.read.parquet(os.path.join(base, "metrics"))


def wide_features(spark: SparkSession, folder: str, params: Params = DEFAULT) -> DataFrame:
    """Title-tool feature vector (title and description TF-IDF, sector and
    purpose codes) per cleaned project."""
    return M.wide_features(cleaned(spark, folder, params, extra=("SectorName", "PurposeName")), params)
