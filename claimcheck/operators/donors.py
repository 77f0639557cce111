"""Donor reporting quality: how late activities are first reported, and how
donor names are spelled in the reports.

Both read the raw activity table: late first reports decide how much
published yearly rollups still move after publication, and name spellings
decide whether rollups by ``DonorName`` split one donor into several rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimcheck.config import DEFAULT, Params
from claimcheck.functions.numbers import money_total, percent, percent1
from claimcheck.operators.clean import cleaning_ctes, valid_rows
from claimcheck.operators.joins import join_lookup
from claimcheck.operators.score import total_markers

# first reports at least this many years after the commitment year count as late
LATE_AFTER_YEARS = 3


def first_reports(raw: DataFrame) -> DataFrame:
    """One row per activity (crs_id): its first report time, commitment year
    and donor code, with the number of reports it has."""
    return (raw.groupBy("crs_id")
            .agg(F.min("reported_at").alias("first_reported_at"),
                 F.min("Year").alias("Year"),
                 F.min("donor_code").alias("donor_code"),
                 F.count(F.lit(1)).alias("reports")))


def marker_delivery(raw: DataFrame, donors: DataFrame, params: Params = DEFAULT) -> DataFrame:
    """Money promised and paid out per donor, for activities with and without
    a policy marker.

    Only the latest valid report of an activity (donor_code, crs_id) counts;
    of equally late ones that with the largest disbursement, commitment and
    marker sum.  It is found by a ``max`` aggregate, which combines map-side.
    """
    latest = F.max(F.struct("reported_at", "USD_Disbursement", "USD_Commitment",
                            total_markers().alias("markers")))
    return (join_lookup(
        valid_rows(raw, params).groupBy("donor_code", "crs_id").agg(latest.alias("last"))
        .groupBy("donor_code", (F.col("last.markers") > 0).alias("marked"))
        .agg(F.count(F.lit(1)).alias("activities"),
             money_total("last.USD_Commitment").alias("committed"),
             money_total("last.USD_Disbursement").alias("disbursed"),
             F.count(F.when(F.col("last.USD_Disbursement") <= 0, 1)).alias("unpaid_activities")),
        donors.select("donor_code", F.col("DonorName").alias("donor")), on="donor_code", how="left")
        .select("donor_code", "marked", "donor", "activities", "committed", "disbursed",
                percent("disbursed", "committed").alias("paid_percentage"), "unpaid_activities"))


def reporting_lag(raw: DataFrame, donors: DataFrame,
                  late_after: int = LATE_AFTER_YEARS) -> DataFrame:
    """Per donor code: activities, reports and re-reports, and the years from
    commitment to first report (mean, max and a small histogram).

    Activities are grouped by crs_id first (a partial aggregate, so a donor
    holding most rows is combined map-side), then by donor code.
    """
    acts = first_reports(raw)
    lag = F.year("first_reported_at") - F.col("Year")
    dated = F.col("lag").isNotNull()

    def count_when(cond):
        return F.sum(F.when(cond, 1).otherwise(0)).cast("long")

    per = (acts.withColumn("lag", lag)
           .groupBy("donor_code")
           .agg(F.count(F.lit(1)).alias("activities"),
                F.sum("reports").cast("long").alias("reports"),
                count_when(dated).alias("dated_activities"),
                F.avg("lag").alias("mean_lag_years"),
                F.max("lag").alias("max_lag_years"),
                count_when(F.col("lag") < 0).alias("reported_before_year"),
                count_when(F.col("lag").between(0, 1)).alias("lag_0_1"),
                count_when(F.col("lag") == 2).alias("lag_2"),
                count_when(F.col("lag") == 3).alias("lag_3"),
                count_when(F.col("lag") >= 4).alias("lag_4_plus"),
                count_when(F.col("lag") >= late_after).alias("late_activities")))
    names = donors.select("donor_code", F.col("DonorName").alias("donor"))
    return (join_lookup(per, names, on="donor_code", how="left")
            .select("donor_code", "donor", "activities", "reports",
                    (F.col("reports") - F.col("activities")).alias("re_reports"),
                    "dated_activities", "mean_lag_years", "max_lag_years",
                    "reported_before_year", "lag_0_1", "lag_2", "lag_3", "lag_4_plus",
                    "late_activities",
                    F.when(F.col("dated_activities") > 0,
                           percent1("late_activities", "dated_activities"))
                    .alias("late_percentage")))


def donor_name_variants(raw: DataFrame, donors: DataFrame) -> DataFrame:
    """Per donor code: the registry name, every distinct reported spelling
    (sorted), how many of them differ from the registry name, and the rows
    reported under a differing or missing name.

    Spellings are made distinct per (code, name) first, so the list is
    collected over distinct names only, never over rows.
    """
    pairs = (raw.groupBy("donor_code", F.col("DonorName").alias("reported_name"))
             .agg(F.count(F.lit(1)).alias("rows")))
    reg = donors.select("donor_code", F.col("DonorName").alias("registry_name"))
    j = join_lookup(pairs, reg, on="donor_code", how="left")
    differs = F.col("reported_name").isNotNull() & (
        F.col("registry_name").isNull() | (F.col("reported_name") != F.col("registry_name")))
    return (j.groupBy("donor_code", "registry_name")
            .agg(F.sort_array(F.collect_list("reported_name")).alias("spellings"),
                 F.sum(F.when(differs, 1).otherwise(0)).cast("long").alias("variant_spellings"),
                 F.sum("rows").cast("long").alias("rows"),
                 F.sum(F.when(differs, F.col("rows")).otherwise(0)).cast("long")
                 .alias("rows_under_variant"),
                 F.sum(F.when(F.col("reported_name").isNull(), F.col("rows")).otherwise(0))
                 .cast("long").alias("rows_without_name")))


# Reference SQL (DuckDB dialect) of the two reports, used by the tests.
REPORTING_LAG_SQL = """
WITH acts AS (
  SELECT crs_id, min(reported_at) AS first_reported_at, min(Year) AS Year,
    min(donor_code) AS donor_code, count(*) AS reports
  FROM aid_activities GROUP BY crs_id),
lagged AS (SELECT *, year(first_reported_at) - Year AS lag FROM acts),
per AS (
  SELECT donor_code, count(*) AS activities, sum(reports) AS reports,
    count(lag) AS dated_activities, avg(lag) AS mean_lag_years, max(lag) AS max_lag_years,
    count(*) FILTER (WHERE lag < 0) AS reported_before_year,
    count(*) FILTER (WHERE lag BETWEEN 0 AND 1) AS lag_0_1,
    count(*) FILTER (WHERE lag = 2) AS lag_2,
    count(*) FILTER (WHERE lag = 3) AS lag_3,
    count(*) FILTER (WHERE lag >= 4) AS lag_4_plus,
    count(*) FILTER (WHERE lag >= 3) AS late_activities
  FROM lagged GROUP BY donor_code)
SELECT p.donor_code, d.DonorName AS donor, p.activities, CAST(p.reports AS BIGINT),
  CAST(p.reports AS BIGINT) - p.activities AS re_reports, p.dated_activities,
  p.mean_lag_years, p.max_lag_years, p.reported_before_year, p.lag_0_1, p.lag_2, p.lag_3,
  p.lag_4_plus, p.late_activities,
  CASE WHEN p.dated_activities > 0
       THEN round_even(100.0 * p.late_activities / p.dated_activities, 1) END
    AS late_percentage
FROM per p LEFT JOIN donor_registry d ON p.donor_code = d.donor_code
"""

DONOR_NAME_VARIANTS_SQL = """
WITH pairs AS (
  SELECT donor_code, DonorName AS reported_name, count(*) AS rows
  FROM aid_activities GROUP BY donor_code, DonorName),
j AS (
  SELECT p.*, d.DonorName AS registry_name,
    p.reported_name IS NOT NULL
      AND (d.DonorName IS NULL OR p.reported_name <> d.DonorName) AS differs
  FROM pairs p LEFT JOIN donor_registry d ON p.donor_code = d.donor_code)
SELECT donor_code, registry_name,
  coalesce(list_sort(list(reported_name) FILTER (WHERE reported_name IS NOT NULL)),
           []::VARCHAR[]) AS spellings,
  count(*) FILTER (WHERE differs) AS variant_spellings,
  sum(rows) AS rows,
  coalesce(sum(rows) FILTER (WHERE differs), 0) AS rows_under_variant,
  coalesce(sum(rows) FILTER (WHERE reported_name IS NULL), 0) AS rows_without_name
FROM j GROUP BY donor_code, registry_name
"""

MARKER_DELIVERY_SQL = "WITH " + cleaning_ctes() + """,
latest AS (
  SELECT *, ClimateMitigation + ClimateAdaptation + Environment + Biodiversity AS markers,
    row_number() OVER (PARTITION BY donor_code, crs_id ORDER BY reported_at DESC, USD_Disbursement DESC,
      USD_Commitment DESC, ClimateMitigation + ClimateAdaptation + Environment + Biodiversity DESC) AS nth
  FROM valid)
SELECT l.donor_code, markers > 0 AS marked, any_value(d.DonorName) AS donor, count(*) AS activities,
  sum(USD_Commitment) AS committed, sum(USD_Disbursement) AS disbursed,
  100.0 * sum(USD_Disbursement) / sum(USD_Commitment) AS paid_percentage,
  count(*) FILTER (WHERE USD_Disbursement <= 0) AS unpaid_activities
FROM latest l LEFT JOIN donor_registry d ON l.donor_code = d.donor_code
WHERE nth = 1 GROUP BY l.donor_code, markers > 0
"""
