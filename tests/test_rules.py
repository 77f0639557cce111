"""Row rules checked against hand-worked examples and exhaustively.

The project rows below are made up for the tests (demo-style titles with
chosen markers and amounts)."""

from __future__ import annotations

import itertools

from claimcheck.config import LEVEL_CAUTION, LEVEL_NORMAL
from claimcheck.functions.text import ascii_normalise, keyword_list, unicode_normalise
from claimcheck.operators import score as S
from claimcheck.functions.numbers import money_sum, money_total, parse_amount, truncate

CLEAN_SCHEMA = ("crs_id string, Year int, ProjectTitle string, ShortDescription string, "
                "DonorName string, USD_Commitment double, USD_Disbursement double, "
                "ClimateMitigation int, ClimateAdaptation int, Environment int, Biodiversity int")

DEMO = [
    # title, markers, commitment, detected, rule inconsistency score, level, rule risk score
    ("Solar lamps for clinics in the highlands", (1, 0, 0, 0), 1210000.0, ["solar"], 0, "MINIMAL", 0),
    ("Climate proof and sustainable river ports", (0, 0, 0, 0), 1130000.0, ["climate", "sustainable"],
     50, "MEDIUM", 40),
    ("Wind measuring masts along the coast", (0, 2, 0, 1), 2240000.0, ["wind"], 0, "MINIMAL", 0),
    ("Forest conservation for green corridors", (0, 0, 0, 0), 970000.0,
     ["green", "forest", "conservation"], 60, "HIGH", 40),
    ("Rural bridges and ferries", (0, 0, 0, 0), 6150000.0, [], 0, "MINIMAL", 0),
    ("Clean and green buses for a sustainable climate policy", (0, 0, 0, 0), 3420000.0,
     ["climate", "green", "sustainable", "clean"], 60, "HIGH", 40),
    ("Teacher colleges in four districts", (0, 0, 0, 0), 1270000.0, [], 0, "MINIMAL", 0),
    ("Renewable heat and wind for hospitals", (2, 1, 2, 0), 5530000.0, ["renewable", "wind"], 0,
     "MINIMAL", 25),
]


def _demo(spark):
    rows = [(f"id{i}", 2020, t, "", "Donor A", usd, 0.0, *m)
            for i, (t, m, usd, *_rest) in enumerate(DEMO)]
    return spark.createDataFrame(rows, CLEAN_SCHEMA)


def test_demo_rule_scores(spark):
    got = {r["ProjectTitle"]: r["risk_score"] for r in S.score_projects(_demo(spark)).collect()}
    for title, *_rest, r4 in DEMO:
        assert got[title] == r4, title


def test_substring_and_punctuation_traps(spark):
    df = spark.createDataFrame([("Environmental window cleaning",), ("Energy-efficiency upgrade",),
                                ("Proyecto café_2 Éco 녹색",), (None,), ("   ",)], "t string")
    rows = df.select("t", ascii_normalise("t").alias("a"), unicode_normalise("t").alias("u"),
                     keyword_list(unicode_normalise("t"), ["environment", "environmental",
                                                           "clean", "wind",
                                                           "energy efficiency"]).alias("k")
                     ).collect()
    got = {r["t"]: r for r in rows}
    assert list(got["Environmental window cleaning"]["k"]) == [
        "environment", "environmental", "clean", "wind"]
    assert list(got["Energy-efficiency upgrade"]["k"]) == ["energy efficiency"]
    assert got["Proyecto café_2 Éco 녹색"]["u"] == "proyecto café_2 éco 녹색"
    assert got["Proyecto café_2 Éco 녹색"]["a"] == "proyecto caf co"
    assert got[None]["a"] == "" and got[None]["u"] == ""
    assert got["   "]["u"] == ""


def test_all_marker_combinations(spark):
    """81 marker combinations x keyword / no keyword x low / high spend."""
    rows = []
    for i, m in enumerate(itertools.product(range(3), repeat=4)):
        for title in ("Green corridor works", "Road works"):
            for usd in (50000.0, 500000.0):
                rows.append((f"{i}-{title}-{usd}", 2020, title, "", "D", usd, 0.0, *m))
    scored = S.score_projects(spark.createDataFrame(rows, CLEAN_SCHEMA)).collect()
    seen = set()
    for r in scored:
        t = r["total_climate_score"]
        text = r["ProjectTitle"].startswith("Green") and t == 0
        inv = t >= 2 and r["USD_Commitment"] < 100000
        exc = t >= 4
        assert (r["text_inconsistency"], r["investment_inconsistency"],
                r["excessive_markers"]) == (text, inv, exc)
        assert r["risk_score"] == 40 * text + 35 * inv + 25 * exc
        assert r["risk_level"] == (LEVEL_CAUTION if r["risk_score"] >= 50 else LEVEL_NORMAL)
        seen.add(r["risk_score"])
    assert seen == {0, 25, 35, 40, 60}


def test_every_finite_amount_counts_and_harms_no_sum(spark):
    amounts = ["1e999", "-1e999", "1E+300", "12345678901234567890", "2500", "0.1", "0.2"]
    got = spark.createDataFrame([(a,) for a in amounts], "amount string").select(
        parse_amount("amount").alias("value"))
    assert [r.value for r in got.collect()] == [None, None, 1e300, 12345678901234567890.0, 2500.0, 0.1, 0.2]
    sums = [money_total("value").alias("total"), truncate(money_sum("value")).alias("whole")]
    assert tuple(got.agg(*sums).first()) == (1e300, 2 ** 63 - 1)
    assert tuple(got.filter("value < 1").agg(*sums).first()) == (0.3, 0)
    assert tuple(got.filter("value < 0").agg(*sums).first()) == (None, None)
