"""Written histories and summaries take new reports as if all had been there at once."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import functions as F

from claimcheck.operators import history as H
from claimcheck.operators import quantiles as Q
from claimcheck.plans import jobs
from claimcheck.sources.tables import read_activities


def _rows(df):
    return sorted(map(str, df.select(sorted(df.columns)).collect()))


def test_late_reports_give_the_history_of_a_full_rebuild(spark, sf0001):
    reports = read_activities(spark, sf0001)
    reports = reports.unionByName(reports.filter("crs_id like '%1'").withColumn("reported_at", F.expr("reported_at + interval 9 days")))
    late = F.crc32(F.concat("crs_id", F.col("reported_at").cast("string")).cast("binary")) % 3 == 0
    whole = H.build_history(reports)
    grown = H.add_reports(H.build_history(reports.filter(~late)), reports.filter(late))
    assert _rows(grown) == _rows(whole)
    assert whole.agg(F.sum("reports")).first()[0] == reports.count()
    moment = datetime(2019, 6, 1)
    known = H.known_at(whole, moment)
    seen = reports.filter(F.col("reported_at") <= F.lit(moment)).select(*H.ACTIVITY).distinct().count()
    assert known.count() == known.select(*H.ACTIVITY).distinct().count() == seen > 0


def test_a_late_report_splits_a_version(spark):
    # reports made up for the test
    def report(day, paid, row=None):
        return spark.createDataFrame([(1, "a", datetime(2020, 1, day), paid)], "donor_code bigint, crs_id string, reported_at timestamp_ntz, "
                                     "USD_Disbursement string").withColumns({c: F.lit(None).cast("string") for c in H.CONTENT if c != "USD_Disbursement"})

    history = H.build_history(report(1, "5").unionByName(report(3, "5")))
    assert [(r.version, r.reports, r.valid_to) for r in history.collect()] == [(1, 2, None)]
    split = H.add_reports(history, report(2, None)).orderBy("version").collect()
    assert [(r.USD_Disbursement, r.reports, r.changed_columns) for r in split] == [
        ("5", 1, []), (None, 1, ["USD_Disbursement"]), ("5", 1, ["USD_Disbursement"])]


def _assert_within_bound(quantiles, clean):
    amounts = {}
    for r in clean.select("DonorName", "Year", "USD_Commitment").collect():
        for key in (("donor_year", r[0], r[1]), ("donor", r[0], None), ("year", None, r[1]), ("all", None, None)):
            amounts.setdefault(key, []).append(r[2])
    got = quantiles.collect()
    assert {(r["level"], r["donor"], r["year"]) for r in got} == set(amounts) and len(got) == len(amounts)
    for r in got:
        values = amounts[r["level"], r["donor"], r["year"]]
        n = r["projects"]
        assert n == len(values) and r["median"] <= r["p90"]
        for q, value in ((0.5, r["median"]), (0.9, r["p90"])):
            assert sum(v < value for v in values) <= (q + 0.01) * n + 1
            assert sum(v <= value for v in values) >= (q - 0.01) * n - 1
            assert min(values) <= value <= max(values)


def test_quantiles_from_merged_summaries_keep_their_bound(spark, sf001):
    clean = jobs.clean_activities(spark, sf001)
    _assert_within_bound(jobs.commitment_quantiles(spark, sf001), clean)
    early = F.crc32(F.col("ProjectTitle").cast("binary")) % 2 == 0
    both = Q.add_summaries(*[Q.commitment_summaries(clean.filter(part)) for part in (early, ~early)])
    _assert_within_bound(Q.commitment_quantiles(both), clean)
