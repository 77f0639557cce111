"""Exact order statistics and ranks without sorting all rows in one task.

``kth_smallest`` finds an exact order statistic: approximate percentiles
bracket the wanted rank, exact counts confirm the bracket, and only the values
inside it are looked at again.  Each pass leaves a few of every ten thousand
values, whatever their distribution, so a handful of passes over one column
replaces a global sort or a buffer holding every value.

``hash_rank`` ranks rows inside groups by a seeded hash of their key.  A
histogram of the hash's leading bits per group gives each bucket's offset;
rows are then numbered inside (group, bucket), which spreads the work evenly
over tasks because the hash is uniform.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

ACCURACY = 10_000


def kth_smallest(df: DataFrame, col: str | Column, k: int) -> float:
    """Exact k-th smallest (0-based) non-null value of ``col``, infinities included."""
    x = F.col(col) if isinstance(col, str) else col
    left = df.select(x.cast("double").alias("v")).filter(F.col("v").isNotNull())
    n = left.count()
    if not 0 <= k < n:
        raise ValueError(f"rank {k} outside {n} values")
    margin = 2 / ACCURACY
    while True:
        middle = (k + 0.5) / n
        shares = [max(0.0, middle - margin), min(1.0, middle + margin)]
        low, high = left.agg(F.percentile_approx("v", shares, ACCURACY)).first()[0]
        v = F.col("v")
        below, at_low, inside, at_high = left.agg(
            F.count_if(v < low), F.count_if(v == low), F.count_if((v > low) & (v < high)),
            F.count_if((v == high) & (v > low))).first()
        if below <= k < below + at_low:
            return float(low)
        if 0 <= k - below - at_low < inside:
            left = left.filter((v > low) & (v < high))
            k, n = k - below - at_low, inside
        elif 0 <= k - below - at_low - inside < at_high:
            return float(high)
        else:  # the approximation was off by more than the margin
            margin *= 4


def exact_quantile(df: DataFrame, col: str, q: float) -> float | None:
    """Quantile with linear interpolation between order statistics
    (the definition of numpy's default and DuckDB's quantile_cont)."""
    n = df.filter(F.col(col).isNotNull()).count()
    if n == 0:
        return None
    pos = q * (n - 1)
    lo_k, hi_k = math.floor(pos), math.ceil(pos)
    lo = kth_smallest(df, col, lo_k)
    if hi_k == lo_k:
        return lo
    hi = kth_smallest(df, col, hi_k)
    return lo + (pos - lo_k) * (hi - lo)


def seeded_hash(key_cols: Sequence[str], seed: int, salt: int = 0) -> Column:
    """64-bit hash of the key columns, the seed and a salt."""
    return F.xxhash64(*[F.col(c) for c in key_cols], F.lit(seed), F.lit(salt))


def hash_rank(df: DataFrame, by: Sequence[str], key_cols: Sequence[str], seed: int,
              bits: int = 16, out: str = "hash_rank") -> DataFrame:
    """0-based rank of each row within its ``by`` group, ordered by a seeded
    hash of ``key_cols`` (then the key itself).  The result depends only on
    the rows and the seed, not on partitioning.

    The bucket offsets table has at most (groups x 2^bits) rows and is
    broadcast; it is meant for few groups (labels, folds).
    """
    by = list(by)
    h = seeded_hash(key_cols, seed)
    tagged = df.withColumn("_h", h).withColumn("_b", F.shiftright(F.col("_h"), 64 - bits))
    hist = tagged.groupBy(*by, "_b").agg(F.count(F.lit(1)).alias("_c"))
    w = (Window.partitionBy(*by).orderBy("_b")
         .rowsBetween(Window.unboundedPreceding, -1))
    offsets = hist.select(*by, "_b", F.coalesce(F.sum("_c").over(w), F.lit(0)).alias("_off"))
    inner = Window.partitionBy(*by, "_b").orderBy("_h", *key_cols)
    ranked = tagged.withColumn("_r", F.row_number().over(inner))
    return (ranked.join(F.broadcast(offsets), on=[*by, "_b"], how="inner")
            .withColumn(out, (F.col("_off") + F.col("_r") - 1).cast("long"))
            .drop("_h", "_b", "_r", "_off"))


def mark_lowest(df: DataFrame, by: str, quota: dict, key_cols: Sequence[str], seed: int,
                out: str, bits: int = 16) -> DataFrame:
    """Adds ``out``: whether the row is among its group's first ``quota`` by ``hash_rank``.

    The hash's leading bits decide for nearly every row where it is read.  Only
    rows that share them with their group's last chosen row are shuffled and
    ranked.  ``df`` is read twice, and every group needs a quota.
    """
    h = seeded_hash(key_cols, seed)
    tagged = df.withColumn("_h", h).withColumn("_b", F.shiftright(F.col("_h"), 64 - bits))
    up_to = F.sum("_c").over(Window.partitionBy(by).orderBy("_b"))
    wanted = F.create_map(*[F.lit(x) for item in quota.items() for x in item])
    last = (tagged.groupBy(by, "_b").agg(F.count(F.lit(1)).alias("_c")).withColumn("_to", up_to)
            .withColumn("_left", wanted[F.col(by)] - F.col("_to") + F.col("_c"))
            .filter((F.col("_left") > 0) & (F.col("_left") <= F.col("_c"))).collect())
    edges = {group: (-(1 << bits), 0) for group in quota} | {r[by]: (r["_b"], r["_left"]) for r in last}
    edge, left = (F.create_map(*[F.lit(x) for group, e in edges.items() for x in (group, e[i])])[F.col(by)] for i in (0, 1))
    place = F.row_number().over(Window.partitionBy(by).orderBy("_h", *key_cols))
    return (tagged.filter(F.col("_b") != edge).withColumn(out, F.col("_b") < edge)
            .unionByName(tagged.filter(F.col("_b") == edge).withColumn(out, place <= left)).drop("_h", "_b"))


def stratified_quotas(counts: dict, share: float) -> dict:
    """Rows per class for a share of N: floor(share * n_c) each, the rest of
    ceil(share * N) handed to classes with the largest fractional parts
    (ties by class value).  Every class gets floor or ceil of its share."""
    total = sum(counts.values())
    want = math.ceil(round(share * total, 9))
    quota = {c: math.floor(round(share * n, 9)) for c, n in counts.items()}
    rest = want - sum(quota.values())
    frac = sorted(counts, key=lambda c: (-(share * counts[c] - quota[c]), c))
    for c in frac[:max(rest, 0)]:
        quota[c] += 1
    return quota
