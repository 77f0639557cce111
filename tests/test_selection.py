"""Exact order statistics and hash ranks against brute force."""

from __future__ import annotations

import math

import numpy as np
import pytest

from claimcheck.operators import selection as SEL


def test_kth_smallest_refines_to_exact_values(spark, monkeypatch):
    monkeypatch.setattr(SEL, "ACCURACY", 100)
    rng = np.random.default_rng(7)
    vals = np.concatenate([rng.lognormal(10, 2, 3000), np.full(500, 1234.5),
                           rng.normal(0, 1e-9, 200), [np.inf, np.inf, -np.inf]])
    df = spark.createDataFrame([(float(v),) for v in vals], "v double")
    s = np.sort(vals)
    for k in (0, 1, 499, 1500, 3000, 3699, 3700, 3702):
        assert SEL.kth_smallest(df, "v", k) == s[k]


def test_kth_smallest_between_two_heavy_values(spark):
    df = spark.createDataFrame([(float(i >= 300),) for i in range(601)] + [(None,)], "v double")
    assert [SEL.kth_smallest(df, "v", k) for k in (0, 299, 300, 600)] == [0.0, 0.0, 1.0, 1.0]
    with pytest.raises(ValueError):
        SEL.kth_smallest(df, "v", 601)


@pytest.mark.parametrize("q", [0.0, 0.25, 0.5, 0.8, 1.0])
def test_exact_quantile_is_linear_interpolation(spark, monkeypatch, q):
    monkeypatch.setattr(SEL, "ACCURACY", 50)
    vals = [float(x) for x in np.random.default_rng(3).integers(0, 90, 777)]
    df = spark.createDataFrame([(v,) for v in vals], "v double")
    assert math.isclose(SEL.exact_quantile(df, "v", q), float(np.quantile(vals, q)))


def test_hash_rank_is_a_permutation_per_group(spark):
    rows = [(i % 3, f"k{i}") for i in range(1000)]
    df = spark.createDataFrame(rows, "g int, key string")
    ranked = SEL.hash_rank(df, ["g"], ["key"], seed=42, bits=4).collect()
    for g in range(3):
        ranks = sorted(r["hash_rank"] for r in ranked if r["g"] == g)
        assert ranks == list(range(len(ranks)))


def test_hash_rank_ignores_partitioning(spark):
    rows = [(i % 2, f"k{i}") for i in range(500)]
    a = SEL.hash_rank(spark.createDataFrame(rows, "g int, key string").repartition(7),
                      ["g"], ["key"], seed=42)
    b = SEL.hash_rank(spark.createDataFrame(rows, "g int, key string").coalesce(1),
                      ["g"], ["key"], seed=42)
    assert sorted(a.collect()) == sorted(b.collect())


@pytest.mark.parametrize("bits", [2, 16])
def test_lowest_rows_are_those_of_the_lowest_ranks(spark, bits):
    df = spark.createDataFrame([(i % 3, f"k{i}") for i in range(600)], "g int, key string")
    quota = {0: 57, 1: 0, 2: 200}
    got = SEL.mark_lowest(df, "g", quota, ["key"], 42, "low", bits).filter("low").collect()
    ranked = SEL.hash_rank(df, ["g"], ["key"], seed=42).collect()
    assert sorted((r["g"], r["key"]) for r in got) == sorted((r["g"], r["key"]) for r in ranked if r["hash_rank"] < quota[r["g"]])
    twins = spark.createDataFrame([(0, "same")] * 10, "g int, key string")
    assert SEL.mark_lowest(twins, "g", {0: 4}, ["key"], 42, "low", bits).filter("low").count() == 4


@pytest.mark.parametrize("counts", [{0: 3621, 1: 206}, {0: 5, 1: 5}, {0: 1, 1: 1, 2: 1},
                                    {0: 7}])
def test_stratified_quotas(counts):
    q = SEL.stratified_quotas(counts, 0.2)
    assert sum(q.values()) == math.ceil(0.2 * sum(counts.values()))
    for c, n in counts.items():
        assert q[c] in (math.floor(0.2 * n), math.ceil(0.2 * n))
