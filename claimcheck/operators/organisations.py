"""Organisation suspicion analysis (donors or reporting agencies).

Per organisation with at least ``min_projects`` cleaned projects: how often
its titles use topic keywords and how often such projects declare no marker,
scored 0..70 and levelled.  One grouped aggregate; the ranking runs over the
per-organisation rows only.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from claimcheck.config import DEFAULT, Params
from claimcheck.functions.numbers import percent
from claimcheck.operators.keywords import any_keyword_raw, with_lower_title
from claimcheck.operators.score import total_markers


def _count_if(cond: Column) -> Column:
    return F.count(F.when(cond, F.lit(1)))


def suspicion_score(usage: Column, gw_rate: Column) -> Column:
    u = (F.when(usage > 50, 30).when(usage > 30, 20).when(usage > 15, 10)
         .otherwise(0))
    g = (F.when(gw_rate > 70, 40).when(gw_rate > 50, 30).when(gw_rate > 30, 20)
         .otherwise(0))
    return (u + g).cast("int")


def suspicion_level(score: Column) -> Column:
    return (F.when(score >= 60, "HIGH").when(score >= 40, "MEDIUM")
            .when(score >= 20, "LOW").otherwise("MINIMAL"))


def org_stats(clean: DataFrame, org_column: str = "DonorName",
              params: Params = DEFAULT) -> DataFrame:
    """Suspicion per organisation; null organisations are left out."""
    env = any_keyword_raw(params)
    g = (with_lower_title(clean).filter(F.col(org_column).isNotNull())
         .groupBy(F.col(org_column).alias("organization"))
         .agg(F.count(F.lit(1)).alias("total_projects"),
              _count_if(env).alias("env_projects"),
              _count_if(env & (total_markers() == 0)).alias("greenwashing_projects"),
              F.avg("USD_Commitment").alias("avg_investment"))
         .filter(F.col("total_projects") >= params.min_projects))
    usage = percent("env_projects", "total_projects")
    gw = F.coalesce(percent("greenwashing_projects", "env_projects"), F.lit(0.0))
    return (g.withColumn("env_usage_rate", usage)
            .withColumn("greenwashing_rate", gw)
            .withColumn("suspicion_score",
                        suspicion_score(F.col("env_usage_rate"), F.col("greenwashing_rate")))
            .withColumn("risk_level", suspicion_level(F.col("suspicion_score")))
            .select("organization", "total_projects", "env_projects", "env_usage_rate",
                    "greenwashing_projects", "greenwashing_rate", "suspicion_score",
                    "risk_level", "avg_investment"))


def org_ranking(stats: DataFrame) -> DataFrame:
    """Organisations by suspicion (desc), ties by name; rank 1..n."""
    w = Window.orderBy(F.desc("suspicion_score"), F.asc("organization"))
    return stats.select(F.row_number().over(w).cast("int").alias("rank"),
                        "organization", "suspicion_score", "risk_level",
                        "total_projects", "greenwashing_rate")


def org_summary(stats: DataFrame) -> DataFrame:
    """One row: organisations, HIGH ones, and the most suspicious one."""
    best = F.min(F.struct((F.lit(0) - F.col("suspicion_score")).alias("neg"),
                          F.col("organization").alias("org"),
                          F.col("suspicion_score").alias("score")))
    one = stats.agg(F.count(F.lit(1)).alias("total_organizations"),
                    _count_if(F.col("risk_level") == "HIGH").alias("high_risk_organizations"),
                    best.alias("b"))
    return one.select("total_organizations", "high_risk_organizations",
                      F.col("b.org").alias("most_suspicious"),
                      F.coalesce(F.col("b.score"), F.lit(0)).cast("int")
                      .alias("highest_suspicion_score"))


# Reference SQL (DuckDB dialect).
def _org_stats_sql(org_column: str) -> str:
    from claimcheck.operators.clean import cleaning_ctes
    from claimcheck.operators.keywords import _keyword_values
    return ("WITH " + cleaning_ctes() + f""",
kw(keyword, keyword_index) AS (VALUES {_keyword_values()}),
e AS (
  SELECT c.{org_column} AS organization, c.USD_Commitment,
    EXISTS (SELECT 1 FROM kw WHERE contains(lower(c.ProjectTitle), kw.keyword)) AS env,
    (ClimateMitigation + ClimateAdaptation + Environment + Biodiversity) = 0 AS zero
  FROM cleaned c WHERE c.{org_column} IS NOT NULL),
g AS (
  SELECT organization, count(*) AS total_projects,
    count(*) FILTER (WHERE env) AS env_projects,
    100.0 * count(*) FILTER (WHERE env) / count(*) AS env_usage_rate,
    count(*) FILTER (WHERE env AND zero) AS greenwashing_projects,
    coalesce(100.0 * count(*) FILTER (WHERE env AND zero)
      / nullif(count(*) FILTER (WHERE env), 0), 0.0) AS greenwashing_rate,
    avg(USD_Commitment) AS avg_investment
  FROM e GROUP BY organization HAVING count(*) >= 10),
s AS (
  SELECT *, CAST((CASE WHEN env_usage_rate > 50 THEN 30 WHEN env_usage_rate > 30 THEN 20
      WHEN env_usage_rate > 15 THEN 10 ELSE 0 END)
    + (CASE WHEN greenwashing_rate > 70 THEN 40 WHEN greenwashing_rate > 50 THEN 30
      WHEN greenwashing_rate > 30 THEN 20 ELSE 0 END) AS INTEGER) AS suspicion_score
  FROM g),
st AS (
  SELECT organization, total_projects, env_projects, env_usage_rate, greenwashing_projects,
    greenwashing_rate, suspicion_score,
    CASE WHEN suspicion_score >= 60 THEN 'HIGH' WHEN suspicion_score >= 40 THEN 'MEDIUM'
         WHEN suspicion_score >= 20 THEN 'LOW' ELSE 'MINIMAL' END AS risk_level,
    avg_investment
  FROM s)
""")


ORG_STATS_SQL = _org_stats_sql("DonorName") + "SELECT * FROM st"

AGENCY_ORG_STATS_SQL = _org_stats_sql("AgencyName") + "SELECT * FROM st"

ORG_RANKING_SQL = _org_stats_sql("DonorName") + """
SELECT CAST(row_number() OVER (ORDER BY suspicion_score DESC, organization) AS INTEGER) AS rank,
  organization, suspicion_score, risk_level, total_projects, greenwashing_rate
FROM st
"""

ORG_SUMMARY_SQL = _org_stats_sql("DonorName") + """
SELECT count(*) AS total_organizations,
  count(*) FILTER (WHERE risk_level = 'HIGH') AS high_risk_organizations,
  (SELECT organization FROM st ORDER BY suspicion_score DESC, organization LIMIT 1) AS most_suspicious,
  coalesce((SELECT suspicion_score FROM st ORDER BY suspicion_score DESC, organization LIMIT 1), 0)
    AS highest_suspicion_score
FROM st
"""
