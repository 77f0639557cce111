"""Keyword usage analyses over cleaned projects.

A project matches a keyword when its raw title contains the keyword,
case-insensitively (no punctuation removal).  All keywords are counted in one
pass: one conditional count / sum per keyword inside a single grouped
aggregate, unpivoted afterwards into one row per keyword.  The shuffle
carries one partial row per group and map task, whatever the data size.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from claimcheck.config import DEFAULT, Params
from claimcheck.functions.numbers import percent
from claimcheck.operators.score import total_markers


def _count_if(cond: Column) -> Column:
    return F.count(F.when(cond, F.lit(1)))


LOWER_TITLE = "_title_lower"


def with_lower_title(df: DataFrame) -> DataFrame:
    """Adds the lower-cased raw title once, for all keyword tests."""
    return df.withColumn(LOWER_TITLE, F.lower(F.col("ProjectTitle")))


def keyword_hit(keyword: str) -> Column:
    """Lower-cased raw title (see ``with_lower_title``) contains the keyword."""
    return F.coalesce(F.col(LOWER_TITLE).contains(keyword.lower()), F.lit(False))


def any_keyword_raw(params: Params = DEFAULT) -> Column:
    """Raw title contains some keyword, case-insensitively (needs
    ``with_lower_title``)."""
    out = F.lit(False)
    for k in params.keywords:
        out = out | keyword_hit(k)
    return out


def keyword_usage(clean: DataFrame, by: Sequence[Column | str] = (),
                  params: Params = DEFAULT) -> DataFrame:
    """Long table (group..., keyword, keyword_index, total_usage,
    greenwashing_count, avg_investment, group_rows, group_any) with one row
    per group and keyword that matched at least once.
    """
    zero = total_markers() == 0
    aggs = [F.count(F.lit(1)).alias("group_rows"),
            _count_if(any_keyword_raw(params)).alias("group_any")]
    for i, k in enumerate(params.keywords):
        hit = keyword_hit(k)
        aggs += [_count_if(hit).alias(f"u{i}"),
                 _count_if(hit & zero).alias(f"g{i}"),
                 F.avg(F.when(hit, F.col("USD_Commitment"))).alias(f"a{i}")]
    grouped = with_lower_title(clean).groupBy(*by).agg(*aggs)
    group_cols = grouped.columns[:len(grouped.columns) - len(aggs)]
    entries = F.explode(F.array(*[
        F.struct(F.lit(k).alias("keyword"), F.lit(i).alias("keyword_index"),
                 F.col(f"u{i}").alias("total_usage"),
                 F.col(f"g{i}").alias("greenwashing_count"),
                 F.col(f"a{i}").alias("avg_investment"))
        for i, k in enumerate(params.keywords)]))
    return (grouped.select(*group_cols, "group_rows", "group_any", entries.alias("e"))
            .select(*group_cols, "group_rows", "group_any", "e.*")
            .filter(F.col("total_usage") > 0))


def _rate(part: str, whole: str) -> Column:
    return percent(part, whole)


def keyword_stats(clean: DataFrame, params: Params = DEFAULT) -> DataFrame:
    """Per keyword: usage, share of projects, zero-marker count and rate."""
    u = keyword_usage(clean, (), params)
    return u.select("keyword", "keyword_index", "total_usage",
                    _rate("total_usage", "group_rows").alias("usage_percentage"),
                    "greenwashing_count",
                    _rate("greenwashing_count", "total_usage").alias("greenwashing_rate"),
                    "avg_investment")




def keyword_abuse_ranking(stats: DataFrame) -> DataFrame:
    """Keywords ranked by zero-marker rate (one row per keyword, so the
    ranking window runs over at most the keyword list)."""
    w = Window.orderBy(F.desc("greenwashing_rate"), F.desc("total_usage"),
                       F.asc("keyword_index"))
    return stats.select(F.row_number().over(w).cast("int").alias("rank"),
                        "keyword", "total_usage", "greenwashing_rate",
                        "usage_percentage")


def keyword_summary(clean: DataFrame, params: Params = DEFAULT) -> DataFrame:
    """One row: projects, projects with any keyword, and the top abused one.

    Built from the same single aggregate as the keyword statistics.
    """
    zero = total_markers() == 0
    aggs = [F.count(F.lit(1)).alias("n"),
            _count_if(any_keyword_raw(params)).alias("any")]
    ranked = []
    for i, k in enumerate(params.keywords):
        hit = keyword_hit(k)
        aggs += [_count_if(hit).alias(f"u{i}"), _count_if(hit & zero).alias(f"g{i}")]
    one = with_lower_title(clean).agg(*aggs)
    for i, k in enumerate(params.keywords):
        u, g = F.col(f"u{i}"), F.col(f"g{i}")
        ranked.append(F.struct(
            (u > 0).alias("used"),
            F.try_divide(F.lit(100.0) * g, u.cast("double")).alias("rate"),
            u.alias("usage"), F.lit(-i).alias("neg_index"), F.lit(k).alias("keyword")))
    used = F.filter(F.array(*ranked), lambda s: s["used"])
    best = F.array_max(F.transform(used, lambda s: F.struct(
        s["rate"].alias("rate"), s["usage"].alias("usage"),
        s["neg_index"].alias("neg_index"), s["keyword"].alias("keyword"))))
    return one.select(
        F.col("n").alias("total_projects"),
        F.col("any").alias("projects_with_keywords"),
        F.coalesce(percent("any", "n"), F.lit(0.0)).alias("keyword_usage_rate"),
        F.size(used).cast("int").alias("analyzed_keywords"),
        best["keyword"].alias("most_abused_keyword"),
        F.coalesce(best["rate"], F.lit(0.0)).alias("highest_abuse_rate"))


def keyword_year_trends(clean: DataFrame, params: Params = DEFAULT) -> DataFrame:
    """Per (keyword, year): usage and zero-marker rate."""
    u = keyword_usage(clean, [F.col("Year").alias("year")], params)
    return u.select("keyword", "year", "total_usage", "greenwashing_count",
                    _rate("greenwashing_count", "total_usage").alias("greenwashing_rate"))


def donor_keyword_usage(clean: DataFrame, params: Params = DEFAULT) -> DataFrame:
    """Per (donor, keyword): usage, zero-marker count and rate, mean money."""
    u = keyword_usage(clean, [F.col("DonorName").alias("donor")], params)
    return u.select("donor", "keyword", "total_usage", "greenwashing_count",
                    _rate("greenwashing_count", "total_usage").alias("greenwashing_rate"),
                    "avg_investment")


# Reference SQL (DuckDB dialect): a theta join of projects with the keyword
# list, an independent formulation of the single-pass aggregates above.
def _keyword_values(params: Params = DEFAULT) -> str:
    return ", ".join(f"('{k}', {i})" for i, k in enumerate(params.keywords))


def _cleaned_sql() -> str:
    from claimcheck.operators.clean import cleaning_ctes
    return cleaning_ctes()


_KW_MATCH = f""",
kw(keyword, keyword_index) AS (VALUES {_keyword_values()}),
n AS (SELECT count(*) AS n FROM cleaned),
m AS (
  SELECT c.*, kw.keyword, kw.keyword_index,
    (ClimateMitigation + ClimateAdaptation + Environment + Biodiversity) = 0 AS zero
  FROM cleaned c JOIN kw ON contains(lower(c.ProjectTitle), kw.keyword))
"""

KEYWORD_STATS_SQL = "WITH " + _cleaned_sql() + _KW_MATCH + """,
s AS (
  SELECT keyword, CAST(any_value(keyword_index) AS INTEGER) AS keyword_index,
    count(*) AS total_usage, 100.0 * count(*) / any_value(n.n) AS usage_percentage,
    count(*) FILTER (WHERE zero) AS greenwashing_count,
    100.0 * count(*) FILTER (WHERE zero) / count(*) AS greenwashing_rate,
    avg(USD_Commitment) AS avg_investment
  FROM m, n GROUP BY keyword)
SELECT * FROM s
"""

KEYWORD_ABUSE_RANKING_SQL = KEYWORD_STATS_SQL.replace("SELECT * FROM s", """
SELECT CAST(row_number() OVER (ORDER BY greenwashing_rate DESC, total_usage DESC,
  keyword_index) AS INTEGER) AS rank, keyword, total_usage, greenwashing_rate, usage_percentage
FROM s
""")

KEYWORD_SUMMARY_SQL = KEYWORD_STATS_SQL.replace("SELECT * FROM s", """,
r AS (SELECT keyword, greenwashing_rate FROM s
      ORDER BY greenwashing_rate DESC, total_usage DESC, keyword_index LIMIT 1),
a AS (SELECT count(*) FILTER (WHERE EXISTS (SELECT 1 FROM kw
        WHERE contains(lower(c.ProjectTitle), kw.keyword))) AS any_hits
      FROM cleaned c)
SELECT n.n AS total_projects, a.any_hits AS projects_with_keywords,
  coalesce(100.0 * a.any_hits / nullif(n.n, 0), 0.0) AS keyword_usage_rate,
  CAST((SELECT count(*) FROM s) AS INTEGER) AS analyzed_keywords,
  (SELECT keyword FROM r) AS most_abused_keyword,
  coalesce((SELECT greenwashing_rate FROM r), 0.0) AS highest_abuse_rate
FROM n, a
""")

KEYWORD_YEAR_TRENDS_SQL = "WITH " + _cleaned_sql() + _KW_MATCH + """
SELECT keyword, Year AS year, count(*) AS total_usage,
  count(*) FILTER (WHERE zero) AS greenwashing_count,
  100.0 * count(*) FILTER (WHERE zero) / count(*) AS greenwashing_rate
FROM m GROUP BY keyword, Year
"""

DONOR_KEYWORD_USAGE_SQL = "WITH " + _cleaned_sql() + _KW_MATCH + """
SELECT DonorName AS donor, keyword, count(*) AS total_usage,
  count(*) FILTER (WHERE zero) AS greenwashing_count,
  100.0 * count(*) FILTER (WHERE zero) / count(*) AS greenwashing_rate,
  avg(USD_Commitment) AS avg_investment
FROM m GROUP BY DonorName, keyword
"""
