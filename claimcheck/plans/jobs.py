"""One function per job, each taking (spark, folder) and returning a DataFrame.

``folder`` holds the parquet tables (aid_activities and the three code
lists).  The functions only compose operators; they never collect data.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from claimcheck.config import DEFAULT, WIDER, Params
from claimcheck.operators import claims as CL
from claimcheck.operators import clean as C
from claimcheck.operators import co_reports as CR
from claimcheck.operators import donors as D
from claimcheck.operators import features as FE
from claimcheck.operators import history as H
from claimcheck.operators import keywords as K
from claimcheck.operators import organisations as O
from claimcheck.operators import quantiles as Q
from claimcheck.operators import rollups as R
from claimcheck.operators import score as S
from claimcheck.operators import taxonomy as TX
from claimcheck.operators import text_vectors as TV
from claimcheck.operators import titles as TT
from claimcheck.plans import pipeline
from claimcheck.session import materialize
from claimcheck.sources import tables
from claimcheck.sources.delimited import read_delimited, write_delimited

SPREADSHEET_COLUMNS = tuple(c for c in S.SCORED_COLUMNS if c not in ("DonorName", "Year"))


def _clean(spark: SparkSession, folder: str, params: Params = DEFAULT,
           extra: tuple[str, ...] = ()) -> DataFrame:
    """The written cleaned table, with further columns of the kept rows."""
    return pipeline.clean_activities(spark, folder, params, extra)


def _scored(spark: SparkSession, folder: str, params: Params = DEFAULT,
            extra: tuple[str, ...] = ()) -> DataFrame:
    return S.score_projects(_clean(spark, folder, params, extra), params, keep=extra)


# -- cleaning -------------------------------------------------------------

def clean_activities(spark: SparkSession, folder: str, params: Params = DEFAULT) -> DataFrame:
    """Validated, defaulted, de-duplicated project table."""
    return _clean(spark, folder, params)


def cleaning_summary(spark: SparkSession, folder: str, params: Params = DEFAULT) -> DataFrame:
    """One row accounting for every raw row, with means of the cleaned table."""
    return pipeline.cleaning_summary(spark, folder, params)


def strict_clean(spark: SparkSession, folder: str, params: Params = DEFAULT) -> DataFrame:
    """Cleaning with commitment > 1000 and titles longer than 10 characters."""
    return C.strict_clean(tables.read_activities(spark, folder), params)


def rejected_activities(spark: SparkSession, folder: str, params: Params = DEFAULT) -> DataFrame:
    """Raw rows the cleaning drops, with the first rule each breaks."""
    return C.rejected_activities(tables.read_activities(spark, folder), params)


def duplicate_groups(spark: SparkSession, folder: str, params: Params = DEFAULT) -> DataFrame:
    """Keys the de-duplication collapsed and how many rows each had."""
    return C.duplicate_groups(tables.read_activities(spark, folder), params)


def donor_code_check(spark: SparkSession, folder: str) -> DataFrame:
    """Reported donor codes and names checked against the donor list."""
    return C.donor_code_check(tables.read_activities(spark, folder),
                              tables.read_donors(spark, folder))


def reporting_lag(spark: SparkSession, folder: str) -> DataFrame:
    """Years from commitment to first report per donor, with re-reports."""
    return D.reporting_lag(tables.read_activities(spark, folder),
                           tables.read_donors(spark, folder))


def marker_delivery(spark: SparkSession, folder: str, params: Params = DEFAULT) -> DataFrame:
    """Money promised and paid out per donor, with and without policy markers."""
    return D.marker_delivery(tables.read_activities(spark, folder), tables.read_donors(spark, folder), params)


def donor_name_variants(spark: SparkSession, folder: str) -> DataFrame:
    """Reported spellings of each donor's name against the donor list."""
    return D.donor_name_variants(tables.read_activities(spark, folder),
                                 tables.read_donors(spark, folder))


# -- scoring and reporting ------------------------------------------------

def score_activities(spark: SparkSession, folder: str, params: Params = DEFAULT) -> DataFrame:
    """Rule score of every cleaned project."""
    return pipeline.score_activities(spark, folder, params)


def config_change_impact(spark: SparkSession, folder: str, old: Params = DEFAULT,
                         new: Params = WIDER) -> DataFrame:
    """Projects whose score or level a changed configuration would change.

    Projects and money per pair of old and new level are written beside.
    """
    out = os.path.join(pipeline.run_dir(spark, folder, old), "config_change")
    S.score_changes(_clean(spark, folder, old), old, new).write.mode("overwrite").parquet(f"{out}/projects")
    changes = spark.read.parquet(f"{out}/projects")
    S.level_moves(changes).write.mode("overwrite").parquet(f"{out}/level_moves")
    return changes


def spreadsheet_export(spark: SparkSession, folder: str, params: Params = DEFAULT) -> DataFrame:
    """The scored table as read back from its spreadsheet files.

    The cleaned table is exported beside it in the same way.
    """
    out = os.path.join(pipeline.run_dir(spark, folder, params), "spreadsheets")
    scored = pipeline.score_activities(spark, folder, params).select(*SPREADSHEET_COLUMNS)
    write_delimited(scored, f"{out}/scored")
    write_delimited(_clean(spark, folder, params), f"{out}/cleaned")
    return read_delimited(spark, f"{out}/scored", scored.schema)


def risk_distribution(spark: SparkSession, folder: str, params: Params = DEFAULT) -> DataFrame:
    """Share of scored projects per risk level."""
    return R.risk_distribution(_scored(spark, folder, params))


def risk_report(spark: SparkSession, folder: str, params: Params = DEFAULT) -> DataFrame:
    """One-row overall statistics of the scored table."""
    return pipeline.end_to_end_run(spark, folder, params)


def donor_rollup(spark: SparkSession, folder: str, params: Params = DEFAULT) -> DataFrame:
    """Risk profile per donor."""
    return R.donor_rollup(_scored(spark, folder, params), params)


def yearly_trends(spark: SparkSession, folder: str, params: Params = DEFAULT) -> DataFrame:
    """Risk trend per commitment year."""
    return R.yearly_trends(_scored(spark, folder, params))


def yearly_trend_revisions(spark: SparkSession, folder: str, params: Params = DEFAULT) -> DataFrame:
    """Each commitment year's risk figures as known at successive year-ends."""
    return R.yearly_trend_revisions(_scored(spark, folder, params, extra=("reported_at",)))


def pattern_analysis(spark: SparkSession, folder: str, params: Params = DEFAULT) -> DataFrame:
    """Summary per inconsistency pattern."""
    return R.pattern_analysis(_scored(spark, folder, params))


def top10_donors(spark: SparkSession, folder: str, params: Params = DEFAULT) -> DataFrame:
    """Ten donors with the highest risk score."""
    return R.top10_donors(R.donor_rollup(_scored(spark, folder, params), params))


def donor_year_rollup(spark: SparkSession, folder: str, params: Params = DEFAULT) -> DataFrame:
    """Risk counts per donor and year."""
    return R.donor_year_rollup(_scored(spark, folder, params))


def recipient_rollup(spark: SparkSession, folder: str, params: Params = DEFAULT) -> DataFrame:
    """Risk counts per recipient with region and income group."""
    scored = _scored(spark, folder, params, extra=("recipient_code",))
    return R.recipient_rollup(scored, tables.read_recipients(spark, folder))


def sector_rollup(spark: SparkSession, folder: str, params: Params = DEFAULT) -> DataFrame:
    """Risk counts per sector."""
    scored = _scored(spark, folder, params, extra=("purpose_code",))
    return R.sector_rollup(scored, tables.read_purposes(spark, folder))


def flow_type_rollup(spark: SparkSession, folder: str, params: Params = DEFAULT) -> DataFrame:
    """Risk counts per flow type."""
    return R.flow_type_rollup(_scored(spark, folder, params, extra=("FlowName",)))



# -- keyword and organisation analyses -------------------------------------

def keyword_stats(spark: SparkSession, folder: str, params: Params = DEFAULT) -> DataFrame:
    """Per keyword: usage and zero-marker rate."""
    return K.keyword_stats(_clean(spark, folder, params), params)


def keyword_abuse_ranking(spark: SparkSession, folder: str, params: Params = DEFAULT) -> DataFrame:
    """Keywords ranked by zero-marker rate."""
    return K.keyword_abuse_ranking(K.keyword_stats(_clean(spark, folder, params), params))


def keyword_summary(spark: SparkSession, folder: str, params: Params = DEFAULT) -> DataFrame:
    """One-line keyword summary with the most abused keyword."""
    return K.keyword_summary(_clean(spark, folder, params), params)


def keyword_year_trends(spark: SparkSession, folder: str, params: Params = DEFAULT) -> DataFrame:
    """Per keyword and year: usage and zero-marker rate."""
    return K.keyword_year_trends(_clean(spark, folder, params), params)


def donor_keyword_usage(spark: SparkSession, folder: str, params: Params = DEFAULT) -> DataFrame:
    """Per donor and keyword: usage and zero-marker rate."""
    return K.donor_keyword_usage(_clean(spark, folder, params), params)


def org_stats(spark: SparkSession, folder: str, params: Params = DEFAULT) -> DataFrame:
    """Suspicion score per donor."""
    return O.org_stats(_clean(spark, folder, params), params=params)


def agency_org_stats(spark: SparkSession, folder: str, params: Params = DEFAULT) -> DataFrame:
    """Suspicion score per reporting agency."""
    return O.org_stats(_clean(spark, folder, params, extra=("AgencyName",)), "AgencyName", params=params)


def org_ranking(spark: SparkSession, folder: str, params: Params = DEFAULT) -> DataFrame:
    """Donors ranked by suspicion score."""
    return O.org_ranking(O.org_stats(_clean(spark, folder, params), params=params))


def org_summary(spark: SparkSession, folder: str, params: Params = DEFAULT) -> DataFrame:
    """One-line summary of the donor suspicion analysis."""
    return O.org_summary(O.org_stats(_clean(spark, folder, params), params=params))


def keyword_candidates(spark: SparkSession, folder: str, params: Params = DEFAULT) -> DataFrame:
    """Words typical of marked projects that the keyword list misses."""
    return CL.keyword_candidates(_clean(spark, folder, params), params)


def claim_evidence(spark: SparkSession, folder: str, params: Params = DEFAULT) -> DataFrame:
    """Whether descriptions back the topics that titles name."""
    return CL.claim_evidence(tables.read_activities(spark, folder), params)


def taxonomy_usage(spark: SparkSession, folder: str, params: Params = DEFAULT) -> DataFrame:
    """Usage of every term of a taxonomy, here made from the keywords and the short descriptions."""
    raw = tables.read_activities(spark, folder)
    return TX.taxonomy_usage(raw, TX.taxonomy_from_descriptions(raw, params), params)


def co_reported_projects(spark: SparkSession, folder: str, params: Params = DEFAULT) -> DataFrame:
    """Projects that two donors probably both reported; the money counted twice is written beside."""
    out = os.path.join(pipeline.run_dir(spark, folder, params), "co_reported")
    members = CR.co_reported_projects(_clean(spark, folder, params, ("donor_code", "recipient_code")))
    members.write.mode("overwrite").parquet(f"{out}/projects")
    members = spark.read.parquet(f"{out}/projects")
    CR.counted_twice(members).write.mode("overwrite").parquet(f"{out}/total")
    return members.drop("group")


# -- history and summaries that grow with new reports -----------------------

def activity_history(spark: SparkSession, folder: str, params: Params = DEFAULT) -> DataFrame:
    """Versions of every activity; the written history has all columns."""
    path = os.path.join(pipeline.run_dir(spark, folder, params), "history")
    H.build_history(tables.read_activities(spark, folder)).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path).select(*H.ACTIVITY, "version", "valid_from", "valid_to", "reports", "changed_columns",
                                           "USD_Disbursement")


def commitment_quantiles(spark: SparkSession, folder: str, params: Params = DEFAULT) -> DataFrame:
    """Median and 90th percentile of commitments at four levels, from the written summaries."""
    path = os.path.join(pipeline.run_dir(spark, folder, params), "commitment_summaries")
    Q.commitment_summaries(_clean(spark, folder, params)).write.mode("overwrite").parquet(path)
    return Q.commitment_quantiles(spark.read.parquet(path))


# -- title tools -------------------------------------------------------------

def normalised_titles(spark: SparkSession, folder: str) -> DataFrame:
    """ASCII and Unicode normalisation of every distinct raw title."""
    return TT.normalised_titles(tables.read_activities(spark, folder))


def title_keywords(spark: SparkSession, folder: str, params: Params = DEFAULT) -> DataFrame:
    """Detected keywords of every distinct cleaned title."""
    return TT.title_keywords(_clean(spark, folder, params), params)


def title_risk(spark: SparkSession, folder: str, params: Params = DEFAULT) -> DataFrame:
    """Title-only risk score of every distinct cleaned title."""
    return TT.title_risk(_clean(spark, folder, params), params)


def project_inconsistency(spark: SparkSession, folder: str, params: Params = DEFAULT) -> DataFrame:
    """Rule inconsistency per cleaned project (no model)."""
    return TT.project_inconsistency(_clean(spark, folder, params), params).select(*TT.PROJECT_COLUMNS)


def suspicious_projects(spark: SparkSession, folder: str, params: Params = DEFAULT) -> DataFrame:
    """Inconsistent projects only."""
    return TT.suspicious_projects(TT.project_inconsistency(_clean(spark, folder, params), params))


def title_batch_analysis(spark: SparkSession, folder: str, params: Params = DEFAULT) -> DataFrame:
    """Batch summary of the rule inconsistency over all cleaned projects.

    The rows per project and the counts per level, most severe first, are
    written beside.
    """
    out = os.path.join(pipeline.run_dir(spark, folder, params), "titles")
    project_inconsistency(spark, folder, params).write.mode("overwrite").parquet(f"{out}/projects")
    rows = spark.read.parquet(f"{out}/projects")
    TT.level_counts(rows).orderBy("position").coalesce(1).write.mode("overwrite").parquet(f"{out}/levels")
    return TT.batch_summary(rows)


# -- features ----------------------------------------------------------------

def _text_features(spark: SparkSession, folder: str, params: Params = DEFAULT) -> DataFrame:
    return FE.text_features(_clean(spark, folder, params), params)


def text_features(spark: SparkSession, folder: str, params: Params = DEFAULT) -> DataFrame:
    """Combined text, keyword score and rule label per cleaned project."""
    return _text_features(spark, folder, params).select(*FE.TEXT_FEATURE_COLUMNS)


def label_rate(spark: SparkSession, folder: str, params: Params = DEFAULT) -> DataFrame:
    """Positive-label count and rate before training."""
    return FE.label_rate(_text_features(spark, folder, params))


def anomaly_features(spark: SparkSession, folder: str, params: Params = DEFAULT) -> DataFrame:
    """Eight investment-anomaly features, raw and scaled."""
    return FE.anomaly_features(_clean(spark, folder, params)).select(*FE.ANOMALY_COLUMNS)


def approx_low_investment_flag(spark: SparkSession, folder: str, params: Params = DEFAULT) -> DataFrame:
    """Low-investment flag with an approximate 25th percentile."""
    return FE.approx_low_investment_flag(_clean(spark, folder, params))


def donor_inflation_features(spark: SparkSession, folder: str, params: Params = DEFAULT) -> DataFrame:
    """Donor marker features and the inflation label."""
    return FE.donor_inflation_features(_clean(spark, folder, params))


def fallback_threshold(spark: SparkSession, folder: str, params: Params = DEFAULT) -> DataFrame:
    """80th percentile of the donor marker-reality gap."""
    return FE.fallback_threshold(FE.donor_inflation_features(_clean(spark, folder, params)))


def custom_features(spark: SparkSession, folder: str, params: Params = DEFAULT) -> DataFrame:
    """Title length, multi-country recipient and recent-project flags."""
    return FE.custom_features(_clean(spark, folder, params, extra=("RecipientName",)))


# -- text vectors --------------------------------------------------------------

def _docs(spark: SparkSession, folder: str, params: Params = DEFAULT) -> DataFrame:
    return TV.with_terms(_text_features(spark, folder, params), params=params)


def title_ngrams(spark: SparkSession, folder: str, params: Params = DEFAULT) -> DataFrame:
    """Terms (words and word pairs) of each project's combined text."""
    return _docs(spark, folder, params).select("ProjectTitle", "USD_Commitment", "terms")


def _written_docs(spark: SparkSession, folder: str, params: Params = DEFAULT) -> DataFrame:
    # terms feed both the vocabulary and the weights: write them once
    return materialize(_docs(spark, folder, params).select("ProjectTitle", "USD_Commitment", "terms"))


def vocabulary(spark: SparkSession, folder: str, params: Params = DEFAULT) -> DataFrame:
    """The text model's vocabulary."""
    return TV.vocabulary(_written_docs(spark, folder, params), params).select(
        "term", "term_index", "doc_freq", "total_count")


def tfidf_weights(spark: SparkSession, folder: str, params: Params = DEFAULT) -> DataFrame:
    """Normalised TF-IDF weight per project and vocabulary term."""
    docs = _written_docs(spark, folder, params)
    return TV.tfidf_weights(docs, TV.vocabulary(docs, params)).select(
        "ProjectTitle", "USD_Commitment", "term", "tf", "weight")
