"""Reporting rollups of the scored table.

Every rollup is a single grouped aggregate with conditional sums, so each one
reads the scored rows once and combines partial results map-side; a donor
holding a large share of the rows costs no more than any other group.
Money is summed exactly (decimal) and truncated toward zero; percentages are
rounded to one decimal with halves to even.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from claimcheck.config import (DEFAULT, LEVEL_CAUTION, LEVEL_HIGH, LEVEL_NORMAL,
                               RISK_LEVELS, Params)
from claimcheck.functions.numbers import money_sum, money_total, percent, percent1, truncate
from claimcheck.operators.joins import join_lookup

FLAGS = ("text_inconsistency", "investment_inconsistency", "excessive_markers")


def _count_if(cond: Column) -> Column:
    return F.count(F.when(cond, F.lit(1)))


def risk_aggregates() -> list[Column]:
    """The shared aggregate list of every risk rollup."""
    lvl = F.col("risk_level")
    return [
        F.count(F.lit(1)).alias("total_projects"),
        money_sum("USD_Commitment").alias("_money"),
        _count_if(lvl == LEVEL_HIGH).alias("high_risk_projects"),
        _count_if(lvl == LEVEL_CAUTION).alias("medium_risk_projects"),
        _count_if(lvl == LEVEL_NORMAL).alias("low_risk_projects"),
        *[_count_if(F.col(f)).alias(f"{f}_count") for f in FLAGS],
    ]


def risk_rollup(scored: DataFrame, by: Sequence[Column | str]) -> DataFrame:
    """Grouped risk counts with money totals and the greenwashing rate."""
    n = F.col("total_projects")
    return (scored.groupBy(*by).agg(*risk_aggregates())
            .withColumn("total_investment", truncate("_money"))
            .withColumn("average_investment", truncate(F.col("_money") / n))
            .withColumn("greenwashing_rate",
                        percent1(F.col("high_risk_projects")
                                 + F.col("medium_risk_projects"), n))
            .drop("_money"))


def risk_distribution(scored: DataFrame) -> DataFrame:
    """Count and share of projects per risk level that occurs."""
    w = Window.partitionBy()
    counts = scored.groupBy("risk_level").agg(F.count(F.lit(1)).alias("count"))
    # the window runs over at most three rows (one per level)
    return counts.select("risk_level", "count",
                         percent1("count", F.sum("count").over(w)).alias("percentage"))


def donor_rollup(scored: DataFrame, params: Params = DEFAULT) -> DataFrame:
    """Risk profile per donor with a 0-100 risk score."""
    r = risk_rollup(scored, [F.col("DonorName").alias("donor")])
    n = F.col("total_projects")
    score = (F.lit(100.0) * F.col("high_risk_projects")
             + F.lit(50.0) * F.col("medium_risk_projects")) / n
    r = (r.withColumn("risk_score", F.rint(score * 10) / 10)
         .withColumn("high_risk_percentage", percent1("high_risk_projects", n)))
    high = round(params.high_cutoff * 100, 9)
    caution = round(params.caution_cutoff * 100, 9)
    level = (F.when(F.col("risk_score") >= high, LEVEL_HIGH)
             .when(F.col("risk_score") >= caution, LEVEL_CAUTION)
             .otherwise(LEVEL_NORMAL))
    return r.select(
        "donor", "risk_score", "high_risk_percentage",
        level.alias("overall_risk_level"), "total_projects", "total_investment",
        "average_investment", "high_risk_projects", "medium_risk_projects",
        "low_risk_projects", *[f"{f}_count" for f in FLAGS])


def yearly_trends(scored: DataFrame) -> DataFrame:
    """Risk trend per commitment year (null year is one group)."""
    return risk_rollup(scored, [F.col("Year").alias("year")]).select(
        "year", "greenwashing_rate", "total_projects", "total_investment",
        "average_investment", "high_risk_projects", "medium_risk_projects",
        "low_risk_projects", *[f"{f}_count" for f in FLAGS])


def yearly_trend_revisions(scored: DataFrame) -> DataFrame:
    """Each commitment year's risk figures as known at successive year-ends.

    ``scored`` carries the time at which each project was first reported.  The
    running sums go over one row for each pair of years.
    """
    gained = scored.groupBy(F.col("Year").alias("year"), F.year("reported_at").alias("as_of_year")).agg(
        F.count(F.lit(1)).alias("new_projects"), money_total("USD_Commitment").alias("money"),
        _count_if(F.col("risk_level") != LEVEL_NORMAL).alias("flagged"))
    so_far = Window.partitionBy("year").orderBy("as_of_year").rowsBetween(Window.unboundedPreceding, 0)
    return gained.select(
        "year", "as_of_year", "new_projects", F.sum("new_projects").over(so_far).alias("total_projects"),
        F.sum("money").over(so_far).alias("total_investment"),
        F.sum("flagged").over(so_far).alias("flagged_projects")).withColumn(
        "flagged_percentage", percent("flagged_projects", "total_projects"))


def donor_year_rollup(scored: DataFrame) -> DataFrame:
    """Risk counts per (donor, year)."""
    return risk_rollup(scored, [F.col("DonorName").alias("donor"),
                                F.col("Year").alias("year")]).select(
        "donor", "year", "total_projects", "total_investment",
        "high_risk_projects", "medium_risk_projects",
        *[f"{f}_count" for f in FLAGS], "greenwashing_rate")


def recipient_rollup(scored: DataFrame, recipients: DataFrame) -> DataFrame:
    """Risk counts per recipient code, named from the recipient list.

    ``scored`` carries recipient_code from the kept raw row.  The rollup is
    aggregated first and joined afterwards, so the lookup joins one row per
    recipient rather than one per project.
    """
    r = risk_rollup(scored, ["recipient_code"])
    look = recipients.select("recipient_code",
                             F.col("RecipientName").alias("recipient"),
                             F.col("RegionName").alias("region"),
                             F.col("IncomegroupName").alias("income_group"))
    return join_lookup(r, look, on="recipient_code").select(
        "recipient_code", "recipient", "region", "income_group",
        "total_projects", "total_investment", "high_risk_projects",
        "medium_risk_projects", *[f"{f}_count" for f in FLAGS],
        "greenwashing_rate")


def sector_rollup(scored: DataFrame, purposes: DataFrame) -> DataFrame:
    """Risk counts per sector; purpose codes map to sectors.

    Purposes are mapped through a checked broadcast of the purpose list, then
    grouped by sector.
    """
    look = purposes.select("purpose_code", "sector_code",
                           F.col("SectorName").alias("sector"))
    j = join_lookup(scored, look, on="purpose_code", how="left")
    return risk_rollup(j, ["sector_code", "sector"]).select(
        "sector_code", "sector", "total_projects", "total_investment",
        "high_risk_projects", "medium_risk_projects",
        *[f"{f}_count" for f in FLAGS], "greenwashing_rate")


def flow_type_rollup(scored: DataFrame) -> DataFrame:
    """Risk counts per flow type."""
    return risk_rollup(scored, [F.col("FlowName").alias("flow")]).select(
        "flow", "total_projects", "total_investment", "high_risk_projects",
        "medium_risk_projects", *[f"{f}_count" for f in FLAGS],
        "greenwashing_rate")


def pattern_analysis(scored: DataFrame) -> DataFrame:
    """One row per inconsistency pattern that occurs.

    All four patterns are counted in one pass with conditional aggregates and
    then unpivoted, instead of one scan per pattern.
    """
    patterns = {
        "text_inconsistency": F.col("text_inconsistency"),
        "investment_inconsistency": F.col("investment_inconsistency"),
        "excessive_markers": F.col("excessive_markers"),
        "multiple_issues": F.col("text_inconsistency")
        & F.col("investment_inconsistency"),
    }
    aggs = [F.count(F.lit(1)).alias("n")]
    for i, cond in enumerate(patterns.values()):
        aggs += [_count_if(cond).alias(f"c{i}"),
                 money_sum(F.when(cond, F.col("USD_Commitment")))
                 .alias(f"m{i}")]
    one = scored.agg(*aggs)
    rows = F.explode(F.array(*[
        F.struct(F.lit(name).alias("pattern_type"), F.col(f"c{i}").alias("count"),
                 F.col(f"m{i}").alias("money"))
        for i, name in enumerate(patterns)]))
    long = one.select("n", rows.alias("p")).select("n", "p.*")
    share = F.col("count") / F.col("n")
    severity = (F.when(F.col("pattern_type") == "multiple_issues", "매우 높음")
                .when((F.col("pattern_type") == "text_inconsistency") & (share > 0.10), "높음")
                .when((F.col("pattern_type") == "investment_inconsistency") & (share > 0.05), "높음")
                .when((F.col("pattern_type") == "excessive_markers") & (share > 0.02), "높음")
                .otherwise("보통"))
    return (long.filter(F.col("count") > 0)
            .select("pattern_type", "count",
                    percent1("count", "n").alias("percentage"),
                    truncate("money").alias("total_investment"),
                    truncate(F.col("money") / F.col("count")).alias("average_investment"),
                    severity.alias("severity")))


def top10_donors(donors: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` donors with the highest risk score, ranked 1..k.

    ``donors`` is the donor rollup (one row per donor); the ranking is a
    top-k (TakeOrderedAndProject), not a global sort of the rollup.
    """
    order = [F.desc("risk_score"), F.desc("total_projects"), F.asc("donor")]
    top = donors.orderBy(*order).limit(k)
    w = Window.orderBy(*order)
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "donor",
                      "risk_score", "total_projects", "high_risk_percentage",
                      "overall_risk_level")


def overall_stats(scored: DataFrame) -> DataFrame:
    """One-row overall statistics of the scored table.

    risk_distribution always lists the three levels (absent ones with zeros).
    The caller is expected to have checked that the table is not empty.
    """
    lvl = F.col("risk_level")
    aggs = [F.count(F.lit(1)).alias("n"), money_sum("USD_Commitment").alias("s")]
    for i, name in enumerate(RISK_LEVELS):
        aggs += [_count_if(lvl == name).alias(f"n{i}"),
                 money_sum(F.when(lvl == name, F.col("USD_Commitment")))
                 .alias(f"s{i}")]
    aggs += [_count_if(F.col(f)).alias(f) for f in FLAGS]
    one = scored.agg(*aggs)
    entries = []
    for i, name in enumerate(RISK_LEVELS):
        cnt = F.col(f"n{i}")
        inv = F.coalesce(truncate(F.col(f"s{i}")), F.lit(0).cast("bigint"))
        avg = F.when(cnt == 0, F.lit(0).cast("bigint")).otherwise(
            truncate(F.col(f"s{i}") / cnt))
        entries += [F.lit(name), F.struct(
            cnt.alias("count"), percent1(cnt, "n").alias("percentage"),
            inv.alias("investment"), avg.alias("avg_investment"))]
    return one.select(
        F.col("n").alias("total_projects"),
        truncate("s").alias("total_investment"),
        truncate(F.col("s") / F.col("n")).alias("average_investment"),
        F.create_map(*entries).alias("risk_distribution"),
        F.struct(*[F.col(f).alias(f) for f in FLAGS]).alias("pattern_statistics"),
        F.current_timestamp().alias("generated_at"))


# Reference SQL (DuckDB dialect) of the rollups, built on the scoring CTEs.
def _rollup_sql(group_exprs: str, group_names: str, source: str = "scored_full") -> str:
    return f"""
SELECT {group_exprs},
  count(*) AS total_projects,
  CAST(trunc(sum(CAST(USD_Commitment AS DECIMAL(38,10)))) AS BIGINT) AS total_investment,
  CAST(trunc(sum(CAST(USD_Commitment AS DECIMAL(38,10))) / count(*)) AS BIGINT) AS average_investment,
  count(*) FILTER (WHERE risk_level = '{LEVEL_HIGH}') AS high_risk_projects,
  count(*) FILTER (WHERE risk_level = '{LEVEL_CAUTION}') AS medium_risk_projects,
  count(*) FILTER (WHERE risk_level = '{LEVEL_NORMAL}') AS low_risk_projects,
  count(*) FILTER (WHERE text_inconsistency) AS text_inconsistency_count,
  count(*) FILTER (WHERE investment_inconsistency) AS investment_inconsistency_count,
  count(*) FILTER (WHERE excessive_markers) AS excessive_markers_count,
  round_even(100.0 * (count(*) FILTER (WHERE risk_level IN ('{LEVEL_HIGH}', '{LEVEL_CAUTION}'))) / count(*), 1)
    AS greenwashing_rate,
  round_even((100.0 * count(*) FILTER (WHERE risk_level = '{LEVEL_HIGH}')
    + 50.0 * count(*) FILTER (WHERE risk_level = '{LEVEL_CAUTION}')) / count(*), 1) AS risk_score,
  round_even(100.0 * (count(*) FILTER (WHERE risk_level = '{LEVEL_HIGH}')) / count(*), 1)
    AS high_risk_percentage
FROM {source} GROUP BY {group_names}
"""


def _scoring_sql() -> str:
    from claimcheck.operators.score import scoring_ctes
    return scoring_ctes()


RISK_DISTRIBUTION_SQL = "WITH " + _scoring_sql() + """
SELECT risk_level, count(*) AS count,
  round_even(100.0 * count(*) / sum(count(*)) OVER (), 1) AS percentage
FROM scored_full GROUP BY risk_level
"""

YEARLY_TREND_REVISIONS_SQL = "WITH " + _scoring_sql() + f""",
ends AS (SELECT DISTINCT year(reported_at) AS as_of_year FROM scored_full)
SELECT s.Year AS year, e.as_of_year,
  count(*) FILTER (WHERE year(s.reported_at) = e.as_of_year) AS new_projects, count(*) AS total_projects,
  sum(s.USD_Commitment) AS total_investment,
  count(*) FILTER (WHERE s.risk_level <> '{LEVEL_NORMAL}') AS flagged_projects,
  100.0 * count(*) FILTER (WHERE s.risk_level <> '{LEVEL_NORMAL}') / count(*) AS flagged_percentage
FROM scored_full s JOIN ends e ON year(s.reported_at) <= e.as_of_year
GROUP BY s.Year, e.as_of_year HAVING new_projects > 0
"""

DONOR_ROLLUP_SQL = "WITH " + _scoring_sql() + ", r AS (" + _rollup_sql(
    "DonorName AS donor", "DonorName") + f""")
SELECT donor, risk_score, high_risk_percentage,
  CASE WHEN risk_score >= 90 THEN '{LEVEL_HIGH}' WHEN risk_score >= 50 THEN '{LEVEL_CAUTION}'
       ELSE '{LEVEL_NORMAL}' END AS overall_risk_level,
  total_projects, total_investment, average_investment, high_risk_projects,
  medium_risk_projects, low_risk_projects, text_inconsistency_count,
  investment_inconsistency_count, excessive_markers_count
FROM r
"""

TOP10_DONORS_SQL = "WITH " + _scoring_sql() + ", r AS (" + _rollup_sql(
    "DonorName AS donor", "DonorName") + f""")
SELECT CAST(row_number() OVER (ORDER BY risk_score DESC, total_projects DESC, donor) AS INTEGER) AS rank,
  donor, risk_score, total_projects, high_risk_percentage,
  CASE WHEN risk_score >= 90 THEN '{LEVEL_HIGH}' WHEN risk_score >= 50 THEN '{LEVEL_CAUTION}'
       ELSE '{LEVEL_NORMAL}' END AS overall_risk_level
FROM r ORDER BY rank LIMIT 10
"""

YEARLY_TRENDS_SQL = "WITH " + _scoring_sql() + ", r AS (" + _rollup_sql(
    "Year AS year", "Year") + """)
SELECT year, greenwashing_rate, total_projects, total_investment, average_investment,
  high_risk_projects, medium_risk_projects, low_risk_projects, text_inconsistency_count,
  investment_inconsistency_count, excessive_markers_count
FROM r
"""

DONOR_YEAR_ROLLUP_SQL = "WITH " + _scoring_sql() + ", r AS (" + _rollup_sql(
    "DonorName AS donor, Year AS year", "DonorName, Year") + """)
SELECT donor, year, total_projects, total_investment, high_risk_projects,
  medium_risk_projects, text_inconsistency_count, investment_inconsistency_count,
  excessive_markers_count, greenwashing_rate
FROM r
"""

RECIPIENT_ROLLUP_SQL = "WITH " + _scoring_sql() + ", r AS (" + _rollup_sql(
    "recipient_code", "recipient_code") + """)
SELECT r.recipient_code, g.RecipientName AS recipient, g.RegionName AS region,
  g.IncomegroupName AS income_group, total_projects, total_investment,
  high_risk_projects, medium_risk_projects, text_inconsistency_count,
  investment_inconsistency_count, excessive_markers_count, greenwashing_rate
FROM r LEFT JOIN recipient_registry g ON r.recipient_code = g.recipient_code
"""

SECTOR_ROLLUP_SQL = "WITH " + _scoring_sql() + """,
j AS (SELECT s.*, p.sector_code, p.SectorName AS sector
      FROM scored_full s LEFT JOIN purpose_codes p ON s.purpose_code = p.purpose_code),
r AS (""" + _rollup_sql("sector_code, sector", "sector_code, sector", "j") + """)
SELECT sector_code, sector, total_projects, total_investment, high_risk_projects,
  medium_risk_projects, text_inconsistency_count, investment_inconsistency_count,
  excessive_markers_count, greenwashing_rate
FROM r
"""

FLOW_TYPE_ROLLUP_SQL = "WITH " + _scoring_sql() + ", r AS (" + _rollup_sql(
    "FlowName AS flow", "FlowName") + """)
SELECT flow, total_projects, total_investment, high_risk_projects, medium_risk_projects,
  text_inconsistency_count, investment_inconsistency_count, excessive_markers_count,
  greenwashing_rate
FROM r
"""

PATTERN_ANALYSIS_SQL = "WITH " + _scoring_sql() + """,
n AS (SELECT count(*) AS n FROM scored_full),
p AS (
  SELECT 'text_inconsistency' AS pattern_type, USD_Commitment FROM scored_full WHERE text_inconsistency
  UNION ALL SELECT 'investment_inconsistency', USD_Commitment FROM scored_full WHERE investment_inconsistency
  UNION ALL SELECT 'excessive_markers', USD_Commitment FROM scored_full WHERE excessive_markers
  UNION ALL SELECT 'multiple_issues', USD_Commitment FROM scored_full
    WHERE text_inconsistency AND investment_inconsistency)
SELECT pattern_type, count(*) AS count,
  round_even(100.0 * count(*) / any_value(n.n), 1) AS percentage,
  CAST(trunc(sum(CAST(USD_Commitment AS DECIMAL(38,10)))) AS BIGINT) AS total_investment,
  CAST(trunc(sum(CAST(USD_Commitment AS DECIMAL(38,10))) / count(*)) AS BIGINT) AS average_investment,
  CASE WHEN pattern_type = 'multiple_issues' THEN '매우 높음'
       WHEN pattern_type = 'text_inconsistency' AND count(*) > 0.10 * any_value(n.n) THEN '높음'
       WHEN pattern_type = 'investment_inconsistency' AND count(*) > 0.05 * any_value(n.n) THEN '높음'
       WHEN pattern_type = 'excessive_markers' AND count(*) > 0.02 * any_value(n.n) THEN '높음'
       ELSE '보통' END AS severity
FROM p, n GROUP BY pattern_type
"""

STREAM_DONOR_ROLLUP_SQL = "SELECT donor, total_projects, total_investment, average_investment, " \
    "risk_score, high_risk_projects, medium_risk_projects, low_risk_projects, " \
    "high_risk_percentage, text_inconsistency_count, investment_inconsistency_count, " \
    "excessive_markers_count, overall_risk_level FROM (" + DONOR_ROLLUP_SQL + ")"
