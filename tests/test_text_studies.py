"""Models fitted many at a time never learn from the rows that they judge."""

from __future__ import annotations

import os
import random

from pyspark.sql import functions as F

from claimcheck.config import MARKER_COLUMNS
from claimcheck.operators import models as M
from claimcheck.operators import text_studies as TS
from claimcheck.operators.text_vectors import vocabulary
from claimcheck.plans import studies

KEYS = "ProjectTitle string, USD_Commitment double"


def _texts(count, seed=1):
    """(title, amount, terms, whether the terms name a topic) made up for the tests."""
    rnd = random.Random(seed)
    for i in range(count):
        topic = rnd.random() < 0.4
        yield f"project {i}", float(i), rnd.sample("road school clinic port bridge".split(), 2) + ["solar"] * topic, topic


def test_own_markers_leave_own_probabilities_alone(spark):
    rows = [(*t[:3], int(t[3]), 0, 2 * int(not t[3]), i % 3) for i, t in enumerate(_texts(400))]
    schema = f"{KEYS}, terms array<string>, " + ", ".join(f"{m} int" for m in MARKER_COLUMNS)

    def judge(rows):
        judged = TS.marker_probabilities(spark.createDataFrame(rows, schema))
        return judged, {r["ProjectTitle"]: r for r in TS.marker_suggestions(judged).collect()}

    judged, first = judge(rows)
    changed = judge([(*rows[5][:3], 2, 2, 2, 2), *rows[:5], *rows[6:]])[1]
    for p in TS.PROBABILITIES:
        assert abs(first["project 5"][p] - changed["project 5"][p]) < 1e-6
    aucs = {r["marker"]: r["auc"] for r in TS.marker_aucs(judged).collect()}
    assert aucs["ClimateMitigation"] > 0.95 and aucs["Environment"] > 0.95 and aucs["ClimateAdaptation"] is None
    for r in judged.collect():
        likely = {m: r[p] >= 0.5 for m, p in zip(MARKER_COLUMNS, TS.PROBABILITIES)}
        told = first[r["ProjectTitle"]]
        assert told["missing_markers"] == [m for m in MARKER_COLUMNS if likely[m] and r[m] == 0]
        assert told["unsupported_markers"] == [m for m in MARKER_COLUMNS if not likely[m] and r[m] > 0]


def test_later_years_leave_a_year_alone(spark):
    rows = [(2015 + i % 4, int(t[3]) if i % 7 else 1, t[2]) for i, t in enumerate(_texts(600))]
    rows += [(None, 1, ["solar"])] * 5
    schema = "Year int, text_label int, terms array<string>"
    got = {r["test_year"]: r for r in TS.retraining_backtest(spark.createDataFrame(rows, schema)).collect()}
    other = [(y, 1 - label if y and y > 2016 else label, terms + ["new"] * bool(y and y > 2016)) for y, label, terms in rows]
    again = {r["test_year"]: r for r in TS.retraining_backtest(spark.createDataFrame(other, schema)).collect()}
    assert sorted(got) == [2016, 2017, 2018]
    assert got[2016] == again[2016] and got[2017]["auc"] > 0.5 > again[2017]["auc"]
    for year in (2016, 2017):
        assert got[year]["train_projects"] + got[year]["test_projects"] == got[year + 1]["train_projects"]


def test_yearly_models_share_one_set_of_vectors(spark, monkeypatch):
    rows = [(2015 + i % 3, int(topic), terms + [f"only{2015 + i % 3}"]) for i, (_, _, terms, topic) in enumerate(_texts(450))]
    docs = spark.createDataFrame(rows, "Year int, text_label int, terms array<string>")
    read, fit = [], M.label_counts
    monkeypatch.setattr(M, "label_counts", lambda df, label: read.append(df.columns) or fit(df, label))
    got = {r["test_year"]: r["auc"] for r in TS.retraining_backtest(docs).collect()}
    assert len(read) == 2 and not any("terms" in columns for columns in read)
    for year, auc in got.items():
        past = docs.filter(F.col("Year") < year)
        own = M.fit_text_model(past, vocabulary(past))
        assert abs(auc - M.evaluate_text_model(own, docs.filter(F.col("Year") == year))) < 1e-9


def test_each_sector_gets_its_model(spark, tmp_path):
    sectors = [(1, "A"), (2, "B"), (None, None)]
    rows = [(*t[:2], *sectors[min(i % 5, 2)], int(t[3]) if i % 5 else int(i == 0), t[2]) for i, t in enumerate(_texts(500))]
    docs = spark.createDataFrame(rows, f"{KEYS}, sector_code bigint, sector string, text_label int, terms array<string>")
    got = {r["sector_code"]: r for r in TS.sector_text_models(docs, str(tmp_path)).collect()}
    assert {c: r["projects"] for c, r in got.items()} == {1: 100, 2: 100, None: 300}
    assert not got[1]["trained"] and got[1]["general_auc"] is None
    assert got[2]["trained"] and got[2]["sector_auc"] == 1.0 == got[2]["general_auc"] and got[None]["trained"]
    assert sorted(os.listdir(tmp_path)) == ["sector=-1", "sector=2"]
    assert M.TextModel.load(str(tmp_path / "sector=2")).terms


def test_cutoffs_equal_direct_counts(spark):
    rnd = random.Random(3)
    rows = [(part, int(rnd.random() < 0.3), rnd.choice([0.0, 0.07, 0.5, 0.57, 0.58, 0.99, 1.0, rnd.random()]))
            for part in ("validation", "test") for _ in range(300)]
    got = TS.cutoff_table(spark.createDataFrame(rows, "part string, text_label int, probability double")).collect()
    assert len(got) == 198
    for r in got:
        mine = [x for x in rows if x[0] == r["part"]]
        flagged = [x for x in mine if x[2] >= r["cutoff_percent"] / 100]
        hits, positives = sum(x[1] for x in flagged), sum(x[1] for x in mine)
        assert (r["projects"], r["positives"], r["flagged"], r["hits"]) == (300, positives, len(flagged), hits)
        assert abs(r["f2"] - 5 * hits / (4 * positives + len(flagged))) < 1e-12


def test_each_project_is_scored_once_for_all_cutoffs(spark, monkeypatch, capsys):
    count = TS.cutoff_table

    def explained(scored):
        scored.explain()
        return count(scored)

    monkeypatch.setattr(TS, "cutoff_table", explained)
    rows = [(*t[:2], int(t[3]), t[2]) for t in _texts(200)]
    TS.flag_cutoff(spark.createDataFrame(rows, f"{KEYS}, text_label int, terms array<string>"))
    plan = capsys.readouterr().out
    assert "probability" in plan and "UDF" not in plan


def test_one_cutoff_is_chosen_by_validation(spark, sf001):
    table = studies.flag_cutoff(spark, sf001)
    best = table.filter("part = 'validation'").orderBy(F.desc("f2"), "cutoff_percent").first()["cutoff_percent"]
    assert [r["cutoff_percent"] for r in table.filter("chosen").collect()] == [best, best]
