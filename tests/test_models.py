"""Properties of the split, AUC, text model, isolation forest and flags."""

from __future__ import annotations

import json
import math
import random

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from claimcheck.config import DEFAULT
from claimcheck.operators import features as FE
from claimcheck.operators import isolation_forest as IF
from claimcheck.operators import models as M
from claimcheck.operators import selection as SEL
from claimcheck.plans import training
from claimcheck.session import read_text_file


def _brute_auc(pairs):
    pos = [s for s, y in pairs if y == 1]
    neg = [s for s, y in pairs if y != 1]
    if not pos or not neg:
        return None
    win = sum((p > n) + 0.5 * (p == n) for p in pos for n in neg)
    return win / (len(pos) * len(neg))


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_auc_matches_brute_force_with_ties(spark, seed):
    rnd = random.Random(seed)
    pairs = [(float(rnd.randint(0, 6)), rnd.randint(0, 1)) for _ in range(300)]
    df = spark.createDataFrame(pairs, "s double, y int")
    want = _brute_auc(pairs)
    assert math.isclose(M.grouped_auc(df, "s", "y").first()["auc"], want)
    assert math.isclose(M.binary_auc(df, "s", "y")[0], want)


def test_auc_perfect_constant_and_one_class(spark):
    perfect = spark.createDataFrame([(float(i), int(i >= 50)) for i in range(100)], "s double, y int")
    const = spark.createDataFrame([(0.5, i % 2) for i in range(100)], "s double, y int")
    one = spark.createDataFrame([(float(i), 1) for i in range(10)], "s double, y int")
    assert M.grouped_auc(perfect, "s", "y").first()["auc"] == 1.0
    assert M.grouped_auc(const, "s", "y").first()["auc"] == 0.5
    assert M.grouped_auc(one, "s", "y").first()["auc"] is None
    assert M.binary_auc(one, "s", "y")[0] is None


def test_stratified_split_counts(spark, sf001):
    split = training.stratified_split(spark, sf001)
    counts = {(r["text_label"], r["split"]): r["n"] for r in
              split.groupBy("text_label", "split").agg(F.count(F.lit(1)).alias("n")).collect()}
    total = split.count()
    tests = sum(v for (lab, s), v in counts.items() if s == "test")
    assert tests == math.ceil(0.2 * total)
    for lab in {k[0] for k in counts}:
        n = counts.get((lab, "test"), 0) + counts.get((lab, "train"), 0)
        assert counts.get((lab, "test"), 0) in (math.floor(0.2 * n), math.ceil(0.2 * n))
    again = training.stratified_split(spark, sf001)
    assert sorted(split.collect()) == sorted(again.collect())


def test_folds_balanced_per_label(spark, sf001):
    feats = FE.text_features(training.cleaned(spark, sf001))
    folded = M.assign_folds(feats)
    for lab in (0, 1):
        sizes = [r["n"] for r in folded.filter(F.col("text_label") == lab)
                 .groupBy("fold").agg(F.count(F.lit(1)).alias("n")).collect()]
        assert max(sizes) - min(sizes) <= 1


def test_text_model_learns_the_rule(spark, sf001):
    r = training.text_model_train(spark, sf001).first()
    assert r["train_rows"] + r["test_rows"] == training.cleaned(spark, sf001).count()
    assert r["auc"] is not None and r["auc"] > 0.9
    probs = training.text_model_scores(spark, sf001)
    lo_hi = probs.agg(F.min("probability"), F.max("probability")).first()
    assert 0.0 <= lo_hi[0] <= lo_hi[1] <= 1.0


def test_scoring_reads_the_vectors_of_the_fit(spark, sf0001, monkeypatch):
    training.text_model_train(spark, sf0001)
    direct = M.TextModel.load(training.model_dir(spark, sf0001, DEFAULT, "text")).probability(
        training.documents(spark, sf0001)).select(*training.KEY, "probability")
    want = {r[:2]: r[2] for r in direct.collect()}
    monkeypatch.setattr(training.TV, "with_terms", None)
    got = {r[:2]: r[2] for r in training.text_model_scores(spark, sf0001).collect()}
    assert got.keys() == want.keys() and all(math.isclose(got[k], want[k]) for k in want)


def test_isolation_forest_rate_and_repeatability(spark):
    rnd = random.Random(5)
    rows = [(f"k{i}", [rnd.gauss(0, 1) for _ in range(3)] + [rnd.choice([0.0, 1.0])])
            for i in range(1200)]
    rows += [(f"out{i}", [8.0 + i, -9.0, 7.0, 1.0]) for i in range(5)]
    df = spark.createDataFrame(rows, "k string, f array<double>")
    a, _ = IF.isolation_forest(df, ["k"], "f")
    b, _ = IF.isolation_forest(df, ["k"], "f")
    ra = {r["k"]: (r["anomaly_score"], r["prediction"]) for r in a.collect()}
    rb = {r["k"]: (r["anomaly_score"], r["prediction"]) for r in b.collect()}
    assert ra == rb
    n = len(rows)
    flagged = sum(1 for _, p in ra.values() if p == -1)
    assert abs(flagged - 0.05 * n) <= 1
    assert all(0.0 < s < 1.0 for s, _ in ra.values())
    assert all(ra[f"out{i}"][1] == -1 for i in range(5))


def test_tree_samples_have_the_requested_size(spark):
    df = spark.createDataFrame([(f"k{i}", [float(i)]) for i in range(3000)], "k string, f array<double>")
    sizes = {r["tree"]: r["n"] for r in IF.draw_samples(df, ["k"], "f")
             .groupBy("tree").agg(F.count(F.lit(1)).alias("n")).collect()}
    assert len(sizes) == 100 and set(sizes.values()) == {256}


def test_samples_are_the_rows_of_least_hash(spark):
    df = spark.createDataFrame([(f"k{i}", [float(i)]) for i in range(3000)], "k string, f array<double>")
    params = DEFAULT.but(forest_trees=7, forest_sample=20)
    drawn = IF.draw_samples(df, ["k"], "f", params)
    # rows that no tree takes go before their hashes are listed tree by tree
    assert "Filter exists(" in drawn._jdf.queryExecution().optimizedPlan().toString()
    got = {}
    for r in drawn.collect():
        got.setdefault(r["tree"], set()).add(r["f"][0])
    row = SEL.seeded_hash(["k"], params.seed)
    for tree in range(7):
        first = df.orderBy(F.xxhash64(row, F.lit(tree))).limit(20).collect()
        assert got[tree] == {r["f"][0] for r in first}


def test_forest_scores_equal_single_walks():
    rng = np.random.default_rng(3)
    points = rng.normal(size=(200, 3))
    nodes = pd.DataFrame([(tree, *node) for tree in range(5) for node in IF.grow_tree(points[tree * 30:tree * 30 + 40], rng, 6)],
                         columns=IF.NODE_SCHEMA.names)
    forest = IF.Forest(nodes, 40)

    def length(tree: int, point: np.ndarray) -> float:
        rows = nodes[nodes["tree"] == tree].set_index("node")
        at = rows.loc[0]
        while at["feature"] >= 0:
            at = rows.loc[at["left"] if point[int(at["feature"])] < at["threshold"] else at["right"]]
        return at["depth"] + float(IF.average_path(np.array([at["size"]]))[0])

    want = [2.0 ** (-sum(length(tree, p) for tree in range(5)) / 5 / forest.norm) for p in points]
    assert np.allclose(forest.scores(points), want, rtol=1e-12)


def test_training_rows_are_not_cached_twice(spark, sf0001, monkeypatch):
    """The optimiser keeps its own copy, so the rows that it gets come from no cache."""
    docs = M.materialize(training.documents(spark, sf0001).select(*training.KEY, "text_label", "terms"))
    seen = []

    def fit(train, *_):
        seen.append("InMemoryRelation" in train._jdf.queryExecution().withCachedData().toString())

    monkeypatch.setattr(M, "fit_text_model", fit)
    M.text_model_train(docs, training.TV.vocabulary(docs))
    assert seen == [False]


def test_approx_flag_error_bound(spark, sf001):
    clean = training.cleaned(spark, sf001)
    approx = FE.approx_low_investment_flag(clean)
    exact = FE.anomaly_features(clean).select("ProjectTitle", "USD_Commitment",
                                              "high_marker_low_investment")
    cut = approx.first()["cut"]
    n = clean.count()
    q = SEL.exact_quantile(clean, "USD_Commitment", 0.25)
    below = clean.filter(F.col("USD_Commitment") < cut).count()
    assert abs(below - 0.25 * (n - 1)) <= 0.001 * n + 1
    lo, hi = min(cut, q), max(cut, q)
    diff = (approx.join(exact, ["ProjectTitle", "USD_Commitment"])
            .filter(F.col("flag") != F.col("high_marker_low_investment")))
    assert diff.filter((F.col("USD_Commitment") < lo) | (F.col("USD_Commitment") > hi)).count() == 0


def test_model_led_scores_agree_with_probability(spark, sf001):
    rows = training.model_led_inconsistency(spark, sf001).collect()
    for r in rows:
        n = r["keyword_count"]
        if r["is_inconsistent"]:
            want = min(int(math.floor(100 * r["ml_probability"])) + min(5 * n, 20), 100)
        else:
            want = 0
        assert r["inconsistency_score"] == want
        assert 0.0 <= r["ml_probability"] <= 1.0


def test_ensemble_is_the_weighted_blend(spark, sf001):
    for r in training.ensemble_score(spark, sf001).limit(200).collect():
        blend = 0.4 * r["text_score"] + 0.3 * r["anomaly_score"] + 0.3 * r["inflation_score"]
        assert math.isclose(r["ensemble"], blend, abs_tol=1e-12)
        assert 0.0 <= r["ensemble"] <= 1.0


def test_donor_model_learns_the_fallback_label(spark, sf001):
    """No donor has the first label, so those with a wide gap are the positive ones."""
    donors = FE.donor_features(training.cleaned(spark, sf001))
    gaps = sorted(r["weighted_gap"] for r in donors.collect())
    at = 0.8 * (len(gaps) - 1)
    cut = gaps[int(at)] + (at % 1) * (gaps[int(at) + 1] - gaps[int(at)])
    labels = {r["donor"]: r["model_label"] for r in FE.with_model_label(donors).collect()}
    assert labels == {r["donor"]: int(r["weighted_gap"] > cut) for r in donors.collect()}
    got = training.donor_inflation_model(spark, sf001).first()
    assert got["trained"] and got["positives"] == sum(labels.values()) > 1 and 0 <= got["auc"] <= 1
    assert training.ensemble_score(spark, sf001).filter("inflation_score > 0").count() > 0


def test_rounds_end_after_idle_ones():
    assert M.rounds_needed([5.0, 4.0, 3.99995, 4.1, 3.0, 3.0, 3.0], 2) == 4
    assert M.rounds_needed([3.0, 2.0, 1.0], 2) == 3
    assert M.rounds_needed([1.0, 2.0, 3.0], 2) == 3


def test_tuning_saves_the_best_donor_model(spark, sf001):
    rows = {(r["model"], r["setting"]): r for r in training.tree_model_tuning(spark, sf001).collect()}
    assert len(rows) == 5 and all(r["trained"] for r in rows.values())
    assert [rows["anomaly", s]["rounds"] for s in ("default", "override")] == [100, 200]
    assert abs(rows["anomaly", "override"]["value"] - 0.03) < 0.001
    assert rows["inflation", "early_stopping"]["rounds"] <= 1000 and rows["inflation", "override"]["rounds"] == 200
    path = training.model_dir(spark, sf001, DEFAULT, "inflation-tuned")
    saved = json.loads(read_text_file(spark, f"{path}.json"))
    assert saved["fitted_rounds"] == rows["inflation", saved["setting"]]["rounds"]
    assert training.GBTClassificationModel.load(path).getNumTrees == saved["fitted_rounds"]


def test_reasons_add_up_and_name_the_odd_feature(spark):
    rnd = random.Random(7)
    rows = [(f"k{i}", [rnd.gauss(0, 1) for _ in range(3)] + [0.0]) for i in range(600)] + [("odd", [0.1, 50.0, -0.1, 0.0])]
    df = spark.createDataFrame(rows, "k string, f array<double>")
    scored, nodes = IF.isolation_forest(df, ["k"], "f")
    names = ("a", "b", "c", "fixed")
    got = IF.anomaly_reasons(scored.join(df, "k"), nodes, ["k"], names, len(rows), "f").collect()
    assert len(got) == len(rows)
    for r in got:
        assert math.isclose(sum(r.contributions.values()), r.base_length - r.path_length, abs_tol=1e-6)
        assert r.contributions["fixed"] == 0
        assert r.main_reason == max(names, key=r.contributions.get)
        assert math.isclose(r.anomaly_score, 2 ** (-r.path_length / IF.average_path([256])[0]))
    assert next(r for r in got if r.k == "odd").main_reason == "b"


def test_donor_model_learns_from_both_labels(spark, tmp_path):
    """Donors made up for the test: a high marker rate goes with the label."""
    rows = [{"donor": f"donor {i}", "inflation_label": int(i % 3 == 0), "weighted_gap": 0.0,
             **{c: float((i % 3 == 0) * 2 + i % 5 / 10) for c in M.INFLATION_FEATURES}} for i in range(60)]
    donors = spark.createDataFrame(rows)
    model, metrics = M.donor_inflation_model(donors)
    got = metrics.first()
    assert (got["donors"], got["positives"], got["trained"]) == (60, 20, True) and got["auc"] == 1.0
    model.write().save(str(tmp_path / "donors"))
    scores = M.donor_probabilities(model, donors).join(donors, "donor").collect()
    assert all((r["inflation_score"] > 0.5) == bool(r["inflation_label"]) for r in scores)


def test_train_models_reports_every_model(spark, sf001):
    rows = {(r["model"], r["metric"]): r for r in training.train_models(spark, sf001).collect()}
    flagged = training.isolation_forest_scores(spark, sf001).groupBy("prediction").count().collect()
    counts = {r["prediction"]: r["count"] for r in flagged}
    rate = training.anomaly_rate(spark, sf001).first()
    assert (rate["rows"], rate["anomalies"]) == (sum(counts.values()), counts[-1])
    assert rate["anomalies"] == round(DEFAULT.contamination * rate["rows"])
    assert rows["anomaly", "anomaly_rate"]["value"] == counts[-1] / sum(counts.values())
    assert {model for model, _ in rows} == {"text", "anomaly", "inflation"}


def test_fallback_threshold_is_the_percentile_of_the_gap(spark):
    donors = spark.createDataFrame([(float(i),) for i in range(11)], "marker_reality_gap double")
    assert tuple(FE.fallback_threshold(donors).first()) == (8.0, 11, 2, False)
    alike = spark.createDataFrame([(1.0,)] * 3, "marker_reality_gap double")
    assert tuple(FE.fallback_threshold(alike).first()) == (1.0, 3, 0, True)


def test_wide_features_hold_unit_text_vectors_and_codes(spark, sf001):
    wide = training.wide_features(spark, sf001)
    assert wide.count() == training.cleaned(spark, sf001).count()
    size = DEFAULT.title_features + DEFAULT.description_features + 2
    for row in wide.limit(20).collect():
        values = row["features"].toArray()
        assert len(values) == row["size"] == size
        for part in (values[:DEFAULT.title_features], values[DEFAULT.title_features:-2]):
            assert math.isclose(float(part @ part), 1.0, abs_tol=1e-9) or not part.any()
        assert all(code >= 0 and code == int(code) for code in values[-2:])
