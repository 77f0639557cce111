"""What titles claim: words that the keyword list misses, and proof in the descriptions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimcheck.config import DEFAULT, Params
from claimcheck.functions.numbers import percent
from claimcheck.functions.text import unicode_normalise
from claimcheck.operators.clean import KEY, clean_activities, cleaning_ctes
from claimcheck.operators.score import total_markers
from claimcheck.operators.titles import with_keywords

# Projects that a word must occur in before it counts as typical.
LEAST_PROJECTS = 10


def keyword_candidates(clean: DataFrame, params: Params = DEFAULT, least: int = LEAST_PROJECTS) -> DataFrame:
    """Words typical of marked projects among those whose titles hold no known keyword.

    Titles are split into words of any script; a word counts once for each
    project.  ``lift`` tells how many times more often projects with the word
    are marked than all of these projects.
    """
    rows = (with_keywords(clean, params).filter(F.size("detected_keywords") == 0)
            .select("normalised_title", (total_markers() > 0).cast("int").alias("marked")))
    totals = rows.agg(F.count(F.lit(1)).alias("all_projects"), F.sum("marked").alias("all_marked"))
    words = (rows.select(F.explode(F.array_distinct(F.split("normalised_title", " "))).alias("word"), "marked")
             .filter("word != ''").groupBy("word")
             .agg(F.count(F.lit(1)).alias("projects"), F.sum("marked").alias("marked_projects"))
             .filter(F.col("projects") >= least))
    share = F.col("marked_projects") / F.col("projects")
    return (words.crossJoin(totals)
            .filter(F.col("marked_projects") * F.col("all_projects") > F.col("projects") * F.col("all_marked"))
            .select("word", "projects", "marked_projects", percent("marked_projects", "projects").alias("marked_percentage"),
                    (share / (F.col("all_marked") / F.col("all_projects"))).alias("lift")))


def claim_evidence(raw: DataFrame, params: Params = DEFAULT) -> DataFrame:
    """Whether the descriptions of projects whose titles hold a keyword hold one too.

    Descriptions are searched where they are read, so what is shuffled to find
    a project's kept row is a short list instead of a long text.  Titles are
    filtered last: an earlier filter would be moved to the scan and normalise
    every title once for each keyword.
    """
    claims = F.size("detected_keywords") > 0
    found = with_keywords(raw, params).withColumns({
        f"_{name}": unicode_normalise(F.when(claims, F.col(column)))
        for name, column in (("short", "ShortDescription"), ("long", "LongDescription"))})
    hits = F.array_compact(F.array(*[F.when(F.col("_short").contains(k) | F.col("_long").contains(k), F.lit(k))
                                     for k in params.keywords]))
    status = (F.when((F.col("_short") == "") & (F.col("_long") == ""), "no_description")
              .when(F.size("description_keywords") > 0, "backed").otherwise("unbacked"))
    judged = found.withColumn("description_keywords", hits).withColumn("status", status)
    return (clean_activities(judged, params, ("detected_keywords", "description_keywords", "status"))
            .filter(claims)
            .select(*KEY, F.col("detected_keywords").alias("title_keywords"), "description_keywords", "status"))


# Reference SQL (DuckDB dialect).
def normalised_sql(column: str) -> str:
    return (rf"trim(regexp_replace(regexp_replace(lower(coalesce({column}, '')), '[^\p{{L}}\p{{N}}_\s]', ' ', 'g'),"
            r" '\s+', ' ', 'g'))")


_KEYWORDS_SQL = "[" + ", ".join(f"'{k}'" for k in DEFAULT.keywords) + "]"
_TITLES_SQL = "WITH " + cleaning_ctes() + f""",
titled AS (
  SELECT *, {normalised_sql('ProjectTitle')} AS title, {normalised_sql('ShortDescription')} AS short,
    {normalised_sql('LongDescription')} AS long,
    ClimateMitigation + ClimateAdaptation + Environment + Biodiversity > 0 AS marked
  FROM cleaned),
found AS (SELECT *, list_filter({_KEYWORDS_SQL}, lambda k: contains(title, k)) AS title_keywords FROM titled)
"""

KEYWORD_CANDIDATES_SQL = _TITLES_SQL + f""",
rows AS (SELECT * FROM found WHERE len(title_keywords) = 0),
words AS (SELECT unnest(list_distinct(string_split(title, ' '))) AS word, marked FROM rows),
counted AS (
  SELECT word, count(*) AS projects, count(*) FILTER (WHERE marked) AS marked_projects
  FROM words WHERE word <> '' GROUP BY word HAVING count(*) >= {LEAST_PROJECTS}),
total AS (SELECT count(*) AS n, count(*) FILTER (WHERE marked) AS m FROM rows)
SELECT word, projects, marked_projects, 100.0 * marked_projects / projects AS marked_percentage,
  (marked_projects / projects) / (m / n) AS lift
FROM counted, total WHERE marked_projects * n > projects * m
"""

CLAIM_EVIDENCE_SQL = _TITLES_SQL + f""",
searched AS (
  SELECT *, list_filter({_KEYWORDS_SQL}, lambda k: contains(short, k) OR contains(long, k)) AS description_keywords
  FROM found WHERE len(title_keywords) > 0)
SELECT ProjectTitle, USD_Commitment, title_keywords, description_keywords,
  CASE WHEN short = '' AND long = '' THEN 'no_description'
       WHEN len(description_keywords) > 0 THEN 'backed' ELSE 'unbacked' END AS status
FROM searched
"""
