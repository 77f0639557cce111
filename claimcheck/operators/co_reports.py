"""Projects that two donors probably both reported, so that their money counts twice.

Titles of such reports differ in a few words and their amounts by a little.
Candidates are found by equi-joins: projects meet only if they share the
recipient, a range of amounts, neighbouring years and one of the words that
any two titles similar enough must have in common.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimcheck.functions.numbers import money_total
from claimcheck.functions.text import unicode_normalise
from claimcheck.operators.clean import KEY, cleaning_ctes
from claimcheck.operators.claims import normalised_sql
from claimcheck.operators.joins import join_large
from claimcheck.session import materialize

MOST_YEARS_APART = 1
LEAST_AMOUNT_SHARE = 0.95
LEAST_SIMILARITY = 0.6


def telling_words(words: Column, similarity: float) -> Column:
    """The first words of a set in the order of their hashes, as many as it can lack at most and one more.

    Two sets with at least this similarity share one of these words.
    """
    ordered = F.transform(F.sort_array(F.transform(words, lambda w: F.struct(F.xxhash64(w).alias("h"), w.alias("w")))), lambda s: s["w"])
    return F.slice(ordered, 1, (F.size(words) - F.ceil(F.size(words) * F.lit(similarity) - 1e-9) + 1).cast("int"))


def project_links(projects: DataFrame, years: int = MOST_YEARS_APART, share: float = LEAST_AMOUNT_SHARE,
                  similarity: float = LEAST_SIMILARITY) -> DataFrame:
    """(a, b, similarity): pairs of ids that look like one project reported by two donors.

    Similarity is the share of words in either title that both have.
    """
    # amounts within the share lie in the same range or in neighbouring ones
    rows = projects.withColumn("_range", F.floor(F.log("USD_Commitment") / -math.log(share - 0.001)))
    columns = ["id", "donor_code", "recipient_code", "Year", "USD_Commitment", "words", "_range",
               F.explode(telling_words(F.col("words"), similarity)).alias("_word")]
    right = rows.select(*columns)
    left = (rows.select(*columns).withColumn("Year", F.explode(F.sequence(F.col("Year") - years, F.col("Year") + years)))
            .withColumn("_range", F.explode(F.array("_range", F.col("_range") + 1))))
    pairs = join_large(left.alias("l"), right.alias("r"), ["recipient_code", "Year", "_range", "_word"])
    smaller, larger = F.col("l.USD_Commitment"), F.col("r.USD_Commitment")
    both = F.size(F.array_intersect("l.words", "r.words"))
    alike = both / (F.size("l.words") + F.size("r.words") - both)
    return (pairs.filter(F.col("l.donor_code") != F.col("r.donor_code"))
            .filter((smaller < larger) | (smaller == larger) & (F.col("l.id") < F.col("r.id")))
            .filter(smaller >= share * larger)
            .select(F.col("l.id").alias("a"), F.col("r.id").alias("b"), alike.alias("similarity"))
            .filter(F.col("similarity") >= similarity).distinct())


def linked_groups(links: DataFrame) -> DataFrame:
    """(id, group): every id in ``links`` with the smallest id that it is linked to, directly or through others.

    In each pass an id and the head of its group take the smallest group among
    the id's neighbours, and then that group's own group, so long chains need
    few passes.  Groups only ever fall, so their sum tells when none has changed.
    """
    both = materialize(links.select("a", "b").union(links.select("b", "a")))
    groups = materialize(both.groupBy(F.col("a").alias("id")).agg(F.least("a", F.min("b")).alias("group")))
    before = None
    while (now := groups.agg(F.sum(F.col("group").cast("decimal(38,0)"))).first()) != before:
        before = now
        near = join_large(both, groups, both["b"] == groups["id"]).groupBy("a").agg(F.min("group").alias("near"))
        lower = (join_large(groups, near, groups["id"] == near["a"])
                 .select(F.explode(F.array("id", "group")).alias("id"), F.least("group", "near").alias("low")))
        lower = materialize(lower.groupBy("id").agg(F.min("low").alias("low")))
        onward = lower.select(F.col("id").alias("low"), F.col("low").alias("group"))
        groups = materialize(join_large(lower, onward, "low").select("id", "group"))
    return groups


def co_reported_projects(clean: DataFrame) -> DataFrame:
    """One row for each project with a link: its group, the group's largest project, and the money beyond that one.

    ``clean`` has donor_code and recipient_code of the kept rows.  Projects
    without a year, or with a title without words, are linked to nothing.
    """
    words = F.array_distinct(F.filter(F.split(unicode_normalise("ProjectTitle"), " "), lambda w: w != ""))
    projects = materialize(clean.select(*KEY, "donor_code", "recipient_code", "Year", words.alias("words"),
                                        F.monotonically_increasing_id().alias("id")))
    links = materialize(project_links(projects))
    best = (links.select(F.col("a").alias("id"), "similarity").union(links.select("b", "similarity"))
            .groupBy("id").agg(F.max("similarity").alias("best_similarity")))
    members = materialize(join_large(join_large(projects.select("id", *KEY, "donor_code"), linked_groups(links), "id"), best, "id"))
    # the smallest title of the largest amount leads
    groups = members.groupBy("group").agg(
        F.count(F.lit(1)).alias("group_projects"), money_total("USD_Commitment").alias("_money"),
        F.min(F.struct((-F.col("USD_Commitment")).alias("less"), F.col("ProjectTitle").alias("title"))).alias("_lead"))
    return join_large(members, groups, "group").select(
        "group", *KEY, "donor_code", "best_similarity", "group_projects", F.col("_lead.title").alias("lead_title"),
        (-F.col("_lead.less")).alias("lead_commitment"), (F.col("_money") + F.col("_lead.less")).alias("excess_commitment"))


def counted_twice(members: DataFrame) -> DataFrame:
    """One row: groups, their projects, and the money that they count more than once."""
    groups = members.groupBy("group").agg(F.first("group_projects").alias("projects"), F.first("excess_commitment").alias("excess"))
    return groups.agg(F.count(F.lit(1)).alias("groups"), F.sum("projects").alias("projects"), money_total("excess").alias("excess_commitment"))


# Reference SQL (DuckDB dialect): all pairs of a recipient's projects, and groups by following links.
CO_REPORTED_PROJECTS_SQL = "WITH RECURSIVE " + cleaning_ctes() + f""",
p AS (
  SELECT ProjectTitle, USD_Commitment, donor_code, recipient_code, Year, row_number() OVER () AS id,
    list_filter(list_distinct(string_split({normalised_sql('ProjectTitle')}, ' ')), lambda w: w <> '') AS words
  FROM cleaned),
pairs AS (
  SELECT a.id AS a, b.id AS b, len(list_intersect(a.words, b.words)) AS common, len(a.words) + len(b.words) AS total
  FROM p a JOIN p b ON a.recipient_code = b.recipient_code AND a.donor_code <> b.donor_code AND abs(a.Year - b.Year) <= {MOST_YEARS_APART}
    AND least(a.USD_Commitment, b.USD_Commitment) >= {LEAST_AMOUNT_SHARE} * greatest(a.USD_Commitment, b.USD_Commitment)),
links AS (SELECT a, b, common / (total - common) AS similarity FROM pairs WHERE common > 0 AND common / (total - common) >= {LEAST_SIMILARITY}),
reach AS (SELECT a, b FROM links UNION SELECT r.a, l.b FROM reach r JOIN links l ON r.b = l.a),
member AS (SELECT a AS id, min(b) AS grp FROM reach GROUP BY a),
groups AS (
  SELECT grp, count(*) AS n, sum(USD_Commitment) AS money, max(USD_Commitment) AS lead,
    arg_min(ProjectTitle, struct_pack(less := -USD_Commitment, title := ProjectTitle)) AS title
  FROM member JOIN p USING (id) GROUP BY grp),
best AS (SELECT a AS id, max(similarity) AS similarity FROM links GROUP BY a)
SELECT ProjectTitle, USD_Commitment, donor_code, similarity AS best_similarity, n AS group_projects, title AS lead_title,
  lead AS lead_commitment, money - lead AS excess_commitment
FROM member JOIN p USING (id) JOIN groups USING (grp) JOIN best USING (id)
"""
