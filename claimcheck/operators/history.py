"""Full reporting history of every activity, as versions with their time of validity.

An activity is a pair of donor code and activity identifier.  Its reports are
ordered by time, then by their other columns; successive reports that differ
in nothing but their time make one version.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from claimcheck.sources.tables import RAW_SCHEMA

ACTIVITY = ("donor_code", "crs_id")
TIME = "reported_at"
#: What a report says, in table order.
CONTENT = tuple(c for c in RAW_SCHEMA.fieldNames() if c not in (*ACTIVITY, TIME))


def build_history(reports: DataFrame) -> DataFrame:
    """One row for each version, with all columns of its reports.

    ``report_times`` holds the time of every report that the version covers,
    which is what a late report in between needs to split it.
    """
    activity = Window.partitionBy(*ACTIVITY)
    in_order = activity.orderBy(TIME, *CONTENT)
    before = F.lag(F.struct(F.lit(True).alias("_known"), *CONTENT)).over(in_order)
    differs = F.array_compact(F.array(*[F.when(~F.col(c).eqNullSafe(F.col(f"_before.{c}")), F.lit(c)) for c in CONTENT]))
    first = F.col("_before").isNull()
    marked = (reports.withColumn("_before", before)
              .withColumn("changed_columns", F.when(first, F.array().cast("array<string>")).otherwise(differs))
              .withColumn("version", F.sum((first | (F.size("changed_columns") > 0)).cast("int")).over(in_order).cast("int"))
              .withColumn("_starts", first | (F.size("changed_columns") > 0))
              .withColumn("report_times", F.collect_list(TIME).over(Window.partitionBy(*ACTIVITY, "version"))))
    return (marked.filter("_starts").withColumn("valid_from", F.col(TIME))
            .withColumn("valid_to", F.lead(TIME).over(activity.orderBy("version")))
            .withColumn("reports", F.size("report_times").cast("bigint"))
            .select(*ACTIVITY, "version", "valid_from", "valid_to", "reports", "changed_columns", *CONTENT, "report_times"))


def add_reports(history: DataFrame, reports: DataFrame) -> DataFrame:
    """The history with further reports, late ones included; equal to one built from all reports.

    Only activities that the new reports name are built again.
    """
    named = reports.select(*ACTIVITY).distinct()
    known = [F.col(f"h.{c}").eqNullSafe(F.col(f"n.{c}")) for c in ACTIVITY]
    old = history.alias("h").join(named.alias("n"), known, "left_semi")
    again = old.select(*ACTIVITY, *CONTENT, F.explode("report_times").alias(TIME))
    return (history.alias("h").join(named.alias("n"), known, "left_anti")
            .unionByName(build_history(again.unionByName(reports.select(*again.columns)))))


def known_at(history: DataFrame, moment: datetime) -> DataFrame:
    """Every activity as its latest report up to ``moment`` describes it."""
    return history.filter((F.col("valid_from") <= F.lit(moment)) & (F.col("valid_to").isNull() | (F.col("valid_to") > F.lit(moment))))


# Reference SQL (DuckDB dialect).
ACTIVITY_HISTORY_SQL = f"""
WITH ordered AS (
  SELECT *, row_number() OVER activity AS place,
    lag(struct_pack({', '.join(f'{c} := {c}' for c in CONTENT)})) OVER activity AS before
  FROM aid_activities
  WINDOW activity AS (PARTITION BY donor_code, crs_id ORDER BY {', '.join(f'{c} NULLS FIRST' for c in (TIME, *CONTENT))})),
compared AS (
  SELECT *, CASE WHEN before IS NULL THEN [] ELSE list_filter(
    [{', '.join(f"CASE WHEN {c} IS DISTINCT FROM before.{c} THEN '{c}' END" for c in CONTENT)}], lambda c: c IS NOT NULL) END
    AS changed_columns
  FROM ordered),
versions AS (
  SELECT *, lead(place) OVER w AS next_place, lead(reported_at) OVER w AS valid_to, row_number() OVER w AS version
  FROM compared WHERE before IS NULL OR len(changed_columns) > 0
  WINDOW w AS (PARTITION BY donor_code, crs_id ORDER BY place)),
sizes AS (SELECT donor_code, crs_id, count(*) AS n FROM aid_activities GROUP BY ALL)
SELECT donor_code, crs_id, CAST(version AS INTEGER) AS version, reported_at AS valid_from, valid_to,
  coalesce(next_place, n + 1) - place AS reports, changed_columns, USD_Disbursement
FROM versions JOIN sizes USING (donor_code, crs_id)
"""
