"""Jobs that fit many text models to answer one question about the projects.

Models and metrics are saved beside those of ``training``.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimcheck.config import DEFAULT, MARKER_COLUMNS, Params
from claimcheck.operators import features as FE
from claimcheck.operators import models as M
from claimcheck.operators import text_studies as TS
from claimcheck.operators import text_vectors as TV
from claimcheck.operators.joins import join_lookup
from claimcheck.plans.training import KEY, cleaned, model_dir, written_documents
from claimcheck.session import materialize, write_text_file
from claimcheck.sources import tables


def _documents(spark: SparkSession, folder: str, params: Params, *columns: str) -> DataFrame:
    """Key, label, terms and further columns of every project."""
    extra = tuple(c for c in columns if c == "purpose_code")
    texts = FE.text_features(cleaned(spark, folder, params, extra), params)
    return TV.with_terms(texts, params=params).select(*KEY, "text_label", "terms", *columns)


def marker_suggestions(spark: SparkSession, folder: str, params: Params = DEFAULT) -> DataFrame:
    """Markers that each project's text calls for, against the declared ones.

    How well the models rank the projects is saved for every marker.
    """
    docs = materialize(_documents(spark, folder, params, *MARKER_COLUMNS))
    judged = materialize(TS.marker_probabilities(docs, params))
    M.save_metrics(TS.marker_aucs(judged), model_dir(spark, folder, params, "markers-metrics"))
    return TS.marker_suggestions(judged)


def sector_text_models(spark: SparkSession, folder: str, params: Params = DEFAULT) -> DataFrame:
    """One text model for each sector, compared with the general model."""
    sectors = tables.read_purposes(spark, folder).select("purpose_code", "sector_code", F.col("SectorName").alias("sector"))
    docs = join_lookup(_documents(spark, folder, params, "purpose_code"), sectors, "purpose_code")
    return TS.sector_text_models(docs, model_dir(spark, folder, params, "sectors"), params)


def retraining_backtest(spark: SparkSession, folder: str, params: Params = DEFAULT) -> DataFrame:
    """How well a model of all earlier years does on each year."""
    return TS.retraining_backtest(_documents(spark, folder, params, "Year"), params)


def flag_cutoff(spark: SparkSession, folder: str, params: Params = DEFAULT) -> DataFrame:
    """What each cut-off of the text model's probability finds and costs.

    The model is saved with the chosen cut-off.
    """
    model, table = TS.flag_cutoff(written_documents(spark, folder, params), params)
    if model is None:
        return spark.createDataFrame([], "part string, cutoff_percent int, projects bigint, positives bigint, flagged bigint, "
                                         "hits bigint, precision double, recall double, f2 double, chosen boolean")
    path = model_dir(spark, folder, params, "text-cutoff")
    model.save(path)
    chosen = table.filter("chosen and part = 'validation'").first()
    write_text_file(spark, f"{path}.json", json.dumps({"cutoff": chosen["cutoff_percent"] / 100, "f2": chosen["f2"]}, indent=2))
    return table
