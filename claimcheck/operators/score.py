"""Explainable consistency rules over cleaned projects.

Three flags, each a plain column expression:

* text_inconsistency: a topic keyword occurs in the ASCII-normalised title
  while all four markers are 0;
* investment_inconsistency: markers sum to 2 or more while the commitment is
  below the investment threshold;
* excessive_markers: markers sum to 4 or more.

risk_score weighs the flags 40/35/25.  The whole score is one projection, so
it runs inside whole-stage code generation with no shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimcheck.config import (DEFAULT, LEVEL_CAUTION, LEVEL_HIGH, LEVEL_NORMAL,
                               MARKER_COLUMNS, WIDER, Params)
from claimcheck.functions.numbers import money_total
from claimcheck.functions.text import any_keyword, ascii_normalise

SCORED_COLUMNS = (
    "ProjectTitle", "USD_Commitment", "DonorName", "Year", "log_commitment",
    "risk_score", "risk_ratio", "risk_level", "text_inconsistency",
    "investment_inconsistency", "excessive_markers", "total_climate_score",
)

REQUIRED = ("ProjectTitle", "USD_Commitment", *MARKER_COLUMNS)


def total_markers(fill_null: bool = False) -> Column:
    """Sum of the four markers (nulls as 0 when ``fill_null``)."""
    cols = [F.coalesce(F.col(m), F.lit(0)) if fill_null else F.col(m)
            for m in MARKER_COLUMNS]
    out = cols[0]
    for c in cols[1:]:
        out = out + c
    return out


def risk_level(score: Column, params: Params = DEFAULT) -> Column:
    """Level of a 0..100 rule score from the ratio cut-offs."""
    high = int(round(params.high_cutoff * 100))
    caution = int(round(params.caution_cutoff * 100))
    return (F.when(score >= high, LEVEL_HIGH)
            .when(score >= caution, LEVEL_CAUTION)
            .otherwise(LEVEL_NORMAL))


def score_projects(clean: DataFrame, params: Params = DEFAULT,
                   keep: tuple[str, ...] = ()) -> DataFrame:
    """Scored table: one row per cleaned project with flags, score and level.

    ``keep`` names further input columns to pass through (e.g. FlowName).
    """
    t = F.col("total_climate_score")
    c = F.col("USD_Commitment")
    # the normalised title is its own column so the regex runs once per row,
    # not once per keyword
    flagged = (clean.dropna(subset=list(REQUIRED))
               .withColumn("total_climate_score", total_markers())
               .withColumn("_title_ascii", ascii_normalise("ProjectTitle"))
               .withColumn("text_inconsistency",
                           any_keyword(F.col("_title_ascii"), params.keywords) & (t == 0))
               .withColumn("investment_inconsistency",
                           (t >= 2) & (c < F.lit(params.investment_threshold)))
               .withColumn("excessive_markers", t >= 4))
    score = (F.col("text_inconsistency").cast("int") * params.text_weight
             + F.col("investment_inconsistency").cast("int") * params.investment_weight
             + F.col("excessive_markers").cast("int") * params.markers_weight)
    return (flagged
            .withColumn("risk_score", score.cast("int"))
            .withColumn("risk_ratio", F.round(F.col("risk_score") / F.lit(100.0), 3))
            .withColumn("risk_level", risk_level(F.col("risk_score"), params))
            .withColumn("log_commitment", F.log1p(c))
            .select(*SCORED_COLUMNS, *[k for k in keep if k not in SCORED_COLUMNS]))


def score_changes(clean: DataFrame, old: Params, new: Params) -> DataFrame:
    """Projects whose score or level differs between two configurations.

    Both scores are computed in one pass over the cleaned rows.
    """
    before = score_projects(clean, old, keep=MARKER_COLUMNS).withColumnsRenamed(
        {"risk_score": "old_score", "risk_level": "old_level"})
    return (score_projects(before, new, keep=("old_score", "old_level"))
            .filter((F.col("risk_score") != F.col("old_score")) | (F.col("risk_level") != F.col("old_level")))
            .select("ProjectTitle", "USD_Commitment", "DonorName", "old_score",
                    F.col("risk_score").alias("new_score"), "old_level", F.col("risk_level").alias("new_level")))


def level_moves(changes: DataFrame) -> DataFrame:
    """Changed projects and their money per pair of old and new level."""
    return changes.groupBy("old_level", "new_level").agg(
        F.count(F.lit(1)).alias("projects"), money_total("USD_Commitment").alias("money"))


# Reference SQL (DuckDB dialect) of the rule score, built on the cleaning CTEs.
def _any_keyword_sql(expr: str, keywords) -> str:
    return "(" + " OR ".join(f"contains({expr}, '{k}')" for k in keywords) + ")"


_ASCII_TITLE_SQL = (r"trim(regexp_replace(regexp_replace(lower(coalesce(ProjectTitle, '')),"
                    r" '[^a-z\s]', ' ', 'g'), '\s+', ' ', 'g'))")


def scoring_ctes(params: Params = DEFAULT) -> str:
    """Cleaning CTEs followed by ``scored`` (one row per cleaned project)."""
    from claimcheck.operators.clean import cleaning_ctes
    t = "(ClimateMitigation + ClimateAdaptation + Environment + Biodiversity)"
    return cleaning_ctes(params) + f""",
flags AS (
  SELECT *, {t} AS total_climate_score,
    {_any_keyword_sql(_ASCII_TITLE_SQL, params.keywords)} AND {t} = 0 AS text_inconsistency,
    {t} >= 2 AND USD_Commitment < {params.investment_threshold} AS investment_inconsistency,
    {t} >= 4 AS excessive_markers
  FROM cleaned),
scored AS (
  SELECT *,
    CAST(40 * text_inconsistency::INT + 35 * investment_inconsistency::INT
         + 25 * excessive_markers::INT AS INTEGER) AS risk_score
  FROM flags),
scored_full AS (
  SELECT *, round(risk_score / 100.0, 3) AS risk_ratio,
    CASE WHEN risk_score >= {round(100 * params.high_cutoff)} THEN '{LEVEL_HIGH}'
      WHEN risk_score >= {round(100 * params.caution_cutoff)} THEN '{LEVEL_CAUTION}'
         ELSE '{LEVEL_NORMAL}' END AS risk_level,
    ln(1 + USD_Commitment) AS log_commitment
  FROM scored)
"""


SCORED_PROJECTS_SQL = "WITH " + scoring_ctes() + """
SELECT ProjectTitle, USD_Commitment, DonorName, Year, log_commitment, risk_score,
  risk_ratio, risk_level, text_inconsistency, investment_inconsistency,
  excessive_markers, total_climate_score
FROM scored_full
"""

SCORE_CHANGES_SQL = f"""
WITH before AS (WITH {scoring_ctes()} SELECT * FROM scored_full),
after AS (WITH {scoring_ctes(WIDER)} SELECT * FROM scored_full)
SELECT b.ProjectTitle, b.USD_Commitment, b.DonorName, b.risk_score AS old_score, a.risk_score AS new_score,
  b.risk_level AS old_level, a.risk_level AS new_level
FROM before b JOIN after a ON a.ProjectTitle = b.ProjectTitle AND a.USD_Commitment = b.USD_Commitment
WHERE a.risk_score <> b.risk_score OR a.risk_level <> b.risk_level
"""
