"""Cleaning of raw activity reports.

Validation rules (checked in this order, the first failure is the reason):
title missing, title length (trimmed) outside the allowed range, commitment
not a number, commitment not above the minimum, disbursement present but not
a number, a marker missing, a marker outside 0..2.

Rows that pass are de-duplicated on (ProjectTitle, parsed USD_Commitment):
among rows sharing a key the one with the earliest reported_at, then the
smallest crs_id, then the smallest disbursement, then the smallest of the
other columns in table order is kept.  The choice is an
aggregate (``min`` of a struct whose leading fields are the ordering), so it
is combined map-side before the shuffle; a key held by millions of rows sends
one row per map task over the network instead of all of them.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from claimcheck.config import DEFAULT, MARKER_COLUMNS, Params
from claimcheck.functions.numbers import amount_text, parse_amount
from claimcheck.operators.joins import join_lookup

CLEAN_COLUMNS = (
    "crs_id", "Year", "ProjectTitle", "ShortDescription", "DonorName",
    "USD_Commitment", "USD_Disbursement", *MARKER_COLUMNS,
)

REASONS = (
    "title_missing", "title_length", "commitment_not_number",
    "commitment_not_positive", "disbursement_not_number", "marker_missing",
    "marker_range",
)


def rejection_reason(params: Params = DEFAULT) -> Column:
    """First failing validation rule of a raw row, null when it passes."""
    title = F.col("ProjectTitle")
    tlen = F.length(F.trim(title))
    commit = parse_amount("USD_Commitment")
    disb_text = amount_text("USD_Disbursement")
    disb = parse_amount("USD_Disbursement")
    markers = [F.col(m) for m in MARKER_COLUMNS]
    any_null = F.lit(False)
    for m in markers:
        any_null = any_null | m.isNull()
    out_of_range = F.lit(False)
    for m in markers:
        out_of_range = out_of_range | ~m.between(0, 2)
    return (F.when(title.isNull(), "title_missing")
            .when(~tlen.between(params.min_title_chars, params.max_title_chars),
                  "title_length")
            .when(commit.isNull(), "commitment_not_number")
            .when(commit <= F.lit(params.min_commitment), "commitment_not_positive")
            .when(disb_text.isNotNull() & disb.isNull(), "disbursement_not_number")
            .when(any_null, "marker_missing")
            .when(out_of_range, "marker_range"))


def with_validation(raw: DataFrame, params: Params = DEFAULT) -> DataFrame:
    """Raw rows plus ``reason`` (null when valid) and parsed amounts."""
    return (raw
            .withColumn("reason", rejection_reason(params))
            .withColumn("commitment_value", parse_amount("USD_Commitment"))
            .withColumn("disbursement_value", parse_amount("USD_Disbursement")))


def typed_rows(checked: DataFrame) -> DataFrame:
    """The valid ones of rows with a ``reason``, their amounts as numbers."""
    return (checked.filter(F.col("reason").isNull())
            .withColumn("USD_Commitment", F.col("commitment_value"))
            .withColumn("USD_Disbursement",
                        F.coalesce("disbursement_value", F.lit(0.0)))
            .drop("reason", "commitment_value", "disbursement_value"))


def with_defaults(rows: DataFrame) -> DataFrame:
    """Missing descriptions become '', missing donor names 'Unknown'."""
    return (rows.withColumn("ShortDescription", F.coalesce("ShortDescription", F.lit("")))
            .withColumn("DonorName", F.coalesce("DonorName", F.lit("Unknown"))))


def valid_rows(raw: DataFrame, params: Params = DEFAULT) -> DataFrame:
    """Rows passing validation, with typed and defaulted project columns.

    Repeats are still present; extra raw columns are carried along.
    """
    return with_defaults(typed_rows(with_validation(raw, params)))


def rejected_activities(raw: DataFrame, params: Params = DEFAULT) -> DataFrame:
    """One row per raw row that fails validation, with the first broken rule."""
    return (with_validation(raw, params)
            .filter(F.col("reason").isNotNull())
            .select("crs_id", "reported_at", "ProjectTitle", "USD_Commitment",
                    "USD_Disbursement", "reason"))


KEY = ("ProjectTitle", "USD_Commitment")
# Ordering that decides which row of a key is kept.
KEEP_ORDER = ("reported_at", "crs_id", "USD_Disbursement")
# The other columns in table order, which break the (rare) ties left after
# KEEP_ORDER.  Long descriptions take part by their hash, so that no long text
# is shuffled.
TIE_ORDER = ("Year", "donor_code", "DonorName", "AgencyName", "recipient_code", "RecipientName", "FlowName",
             "purpose_code", "SectorName", "PurposeName", "ShortDescription", "LongDescription", *MARKER_COLUMNS)
# Further columns of the kept row, for the jobs that need them.
CARRIED_COLUMNS = ("donor_code", "AgencyName", "recipient_code", "RecipientName", "FlowName", "purpose_code",
                   "SectorName", "PurposeName", "reported_at")


def keep_first(rows: DataFrame, key: Sequence[str] = KEY,
               order: Sequence[str] = KEEP_ORDER,
               payload: Sequence[str] = ()) -> DataFrame:
    """One row per key: the smallest by ``order``, then by ``payload`` in the
    given order (nulls first); the payload columns come from that row."""
    key = list(key)
    carried = [c for c in payload if c not in key and c not in order]
    winner = F.min(F.struct(*[F.col(c) for c in (*order, *carried)])).alias("w")
    return (rows.groupBy(*key).agg(winner)
            .select(*key, *[F.col(f"w.{c}").alias(c) for c in (*order, *carried)]))


def hash_long_text(rows: DataFrame) -> DataFrame:
    """Long descriptions replaced by their hash, unless they are already."""
    if rows.schema["LongDescription"].dataType == T.LongType():
        return rows
    return rows.withColumn("LongDescription", F.when(F.col("LongDescription").isNotNull(), F.xxhash64("LongDescription")))


def kept_projects(typed: DataFrame, extra: Sequence[str] = ()) -> DataFrame:
    """The kept row of every project, from ``typed_rows``."""
    return with_defaults(keep_first(hash_long_text(typed), payload=[*TIE_ORDER, *[c for c in extra if c not in TIE_ORDER]])).select(
        *CLEAN_COLUMNS, *[c for c in extra if c not in CLEAN_COLUMNS])


def clean_activities(raw: DataFrame, params: Params = DEFAULT,
                     extra: Sequence[str] = ()) -> DataFrame:
    """Validated, defaulted, de-duplicated project table.

    ``extra`` names further columns of ``raw`` (e.g. recipient_code, or one
    that the caller has worked out from a row) to take from the kept row.
    """
    return kept_projects(typed_rows(with_validation(raw, params)), extra)


def strict_clean(raw: DataFrame, params: Params = DEFAULT) -> DataFrame:
    """Cleaning with the documented stricter options.

    Commitment must exceed 1000 and the trimmed title must have more than 10
    characters.  The stricter rules only remove whole keys (both depend on the
    key alone), so this equals filtering the normal cleaning output.
    """
    strict = params.but(min_commitment=max(params.min_commitment, 1000.0),
                        min_title_chars=max(params.min_title_chars, 11))
    return clean_activities(raw, strict)


def duplicate_groups(raw: DataFrame, params: Params = DEFAULT) -> DataFrame:
    """(title, commitment) keys held by two or more valid rows.

    rows - 1 summed over all groups equals the duplicates the cleaning removes.
    """
    order = [F.col(c) for c in KEEP_ORDER]
    return (valid_rows(raw, params)
            .groupBy(*KEY)
            .agg(F.count(F.lit(1)).alias("rows"),
                 F.count_distinct("crs_id").alias("distinct_crs_ids"),
                 F.min(F.struct(*order)).getField("crs_id").alias("kept_crs_id"))
            .filter(F.col("rows") >= 2))


def donor_code_check(raw: DataFrame, donors: DataFrame) -> DataFrame:
    """Reported (donor_code, DonorName) pairs checked against the donor list."""
    pairs = (raw.groupBy("donor_code", F.col("DonorName").alias("reported_name"))
             .agg(F.count(F.lit(1)).alias("rows")))
    reg = donors.select("donor_code", F.col("DonorName").alias("registry_name"),
                        F.lit(True).alias("known"))
    j = join_lookup(pairs, reg, on="donor_code", how="left")
    status = (F.when(F.col("known").isNull(), "unknown_code")
              .when(F.col("reported_name").isNull(), "name_missing")
              .when(F.col("reported_name") != F.col("registry_name"), "name_mismatch")
              .otherwise("ok"))
    return j.select("donor_code", "reported_name", "registry_name", "rows",
                    status.alias("status"))


# Reference SQL (DuckDB dialect) of the cleaning, used by the tests as an
# independent statement of the same rules.  Views are named as the tables.
_NUMBER_SQL = r"'[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?'"

CLEANING_CTES = f"""
parsed AS (
  SELECT *,
    nullif(trim(USD_Commitment), '') AS c_text,
    nullif(trim(USD_Disbursement), '') AS d_text,
    CASE WHEN regexp_full_match(nullif(trim(USD_Commitment), ''), {_NUMBER_SQL})
         AND isfinite(TRY_CAST(trim(USD_Commitment) AS DOUBLE))
         THEN TRY_CAST(trim(USD_Commitment) AS DOUBLE) END AS c_val,
    CASE WHEN regexp_full_match(nullif(trim(USD_Disbursement), ''), {_NUMBER_SQL})
         AND isfinite(TRY_CAST(trim(USD_Disbursement) AS DOUBLE))
         THEN TRY_CAST(trim(USD_Disbursement) AS DOUBLE) END AS d_val
  FROM aid_activities),
checked AS (
  SELECT *, CASE
    WHEN ProjectTitle IS NULL THEN 'title_missing'
    WHEN NOT length(trim(ProjectTitle)) BETWEEN {{min_title}} AND 199 THEN 'title_length'
    WHEN c_val IS NULL THEN 'commitment_not_number'
    WHEN c_val <= {{min_commit}} THEN 'commitment_not_positive'
    WHEN d_text IS NOT NULL AND d_val IS NULL THEN 'disbursement_not_number'
    WHEN ClimateMitigation IS NULL OR ClimateAdaptation IS NULL
      OR Environment IS NULL OR Biodiversity IS NULL THEN 'marker_missing'
    WHEN NOT (ClimateMitigation BETWEEN 0 AND 2 AND ClimateAdaptation BETWEEN 0 AND 2
      AND Environment BETWEEN 0 AND 2 AND Biodiversity BETWEEN 0 AND 2) THEN 'marker_range'
    END AS reason
  FROM parsed),
valid AS (
  SELECT * EXCLUDE (USD_Commitment, USD_Disbursement, ShortDescription, DonorName),
    coalesce(ShortDescription, '') AS ShortDescription,
    coalesce(DonorName, 'Unknown') AS DonorName, ShortDescription AS raw_short, DonorName AS raw_donor,
    c_val AS USD_Commitment, coalesce(d_val, 0.0) AS USD_Disbursement
  FROM checked WHERE reason IS NULL),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY ProjectTitle, USD_Commitment
    ORDER BY reported_at, crs_id, USD_Disbursement, Year NULLS FIRST, donor_code NULLS FIRST,
      raw_donor NULLS FIRST, AgencyName NULLS FIRST, recipient_code NULLS FIRST, RecipientName NULLS FIRST,
      FlowName NULLS FIRST, purpose_code NULLS FIRST, SectorName NULLS FIRST, PurposeName NULLS FIRST,
      raw_short NULLS FIRST, ClimateMitigation, ClimateAdaptation, Environment, Biodiversity) AS rn
  FROM valid),
cleaned AS (SELECT * FROM ranked WHERE rn = 1)
"""

_CLEAN_SELECT = """
SELECT crs_id, Year, ProjectTitle, ShortDescription, DonorName, USD_Commitment,
  USD_Disbursement, ClimateMitigation, ClimateAdaptation, Environment, Biodiversity
FROM cleaned
"""


def cleaning_ctes(params: Params = DEFAULT) -> str:
    """The cleaning CTEs with the title and commitment limits filled in."""
    return CLEANING_CTES.format(min_title=params.min_title_chars,
                                min_commit=params.min_commitment)


CLEANED_PROJECTS_SQL = "WITH " + cleaning_ctes() + _CLEAN_SELECT

STRICT_CLEANED_PROJECTS_SQL = ("WITH " + cleaning_ctes(DEFAULT.but(
    min_commitment=1000.0, min_title_chars=11)) + _CLEAN_SELECT)

REJECTED_ROWS_SQL = "WITH " + cleaning_ctes() + """
SELECT crs_id, reported_at, ProjectTitle, USD_Commitment, USD_Disbursement, reason
FROM checked WHERE reason IS NOT NULL
"""

CLEANING_SUMMARY_SQL = "WITH " + cleaning_ctes() + """
SELECT (SELECT count(*) FROM aid_activities) AS raw_rows,
  (SELECT count(*) FROM checked WHERE reason IS NOT NULL) AS rejected_rows,
  (SELECT count(*) FROM ranked WHERE rn > 1) AS duplicates_removed, count(*) AS projects,
  avg(USD_Commitment) AS mean_commitment, max(USD_Commitment) AS max_commitment,
  avg(ClimateMitigation) AS mean_mitigation, avg(Environment) AS mean_environment
FROM cleaned
"""

DUPLICATE_GROUPS_SQL = "WITH " + cleaning_ctes() + """
SELECT ProjectTitle, USD_Commitment, count(*) AS rows,
  count(DISTINCT crs_id) AS distinct_crs_ids,
  max(CASE WHEN rn = 1 THEN crs_id END) AS kept_crs_id
FROM ranked GROUP BY ProjectTitle, USD_Commitment HAVING count(*) >= 2
"""

DONOR_CODE_CHECK_SQL = """
SELECT a.donor_code, a.DonorName AS reported_name, d.DonorName AS registry_name,
  count(*) AS rows,
  CASE WHEN d.donor_code IS NULL THEN 'unknown_code'
       WHEN a.DonorName IS NULL THEN 'name_missing'
       WHEN a.DonorName <> d.DonorName THEN 'name_mismatch'
       ELSE 'ok' END AS status
FROM aid_activities a LEFT JOIN donor_registry d ON a.donor_code = d.donor_code
GROUP BY a.donor_code, a.DonorName, d.DonorName, d.donor_code
"""
