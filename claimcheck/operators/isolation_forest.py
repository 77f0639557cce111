"""Isolation forest over an array-of-doubles feature column.

MLlib has no isolation forest, so it is composed from Spark pieces:

1. Sampling: tree t takes the ``sample`` rows with the smallest seeded hash
   h(key, seed, t).  Rows whose hash falls under a cut sized for about four
   times the sample pass a filter (one pass, a higher-order function over
   the tree ids); a window per tree then keeps the smallest ``sample``.
   At most trees x 4 x sample rows are shuffled, whatever N is.
2. Growing: ``applyInPandas`` grouped by tree id grows each tree from its
   sample with a numpy generator seeded by (seed, tree); each group holds at
   most ``sample`` rows.
3. Scoring: the forest (trees x at most 2 x sample nodes, bounded by the
   parameters) is shipped to the executors inside a ``mapInPandas``
   function that walks all trees for a whole Arrow batch at once.
4. Cut: the rows with the top share of scores are flagged.  The exact k-th
   score comes from ``selection.kth_smallest``; ties at the cut are broken by
   a seeded hash, so exactly round(contamination * N) rows are flagged.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from claimcheck.config import DEFAULT, Params
from claimcheck.operators.selection import kth_smallest, seeded_hash
from claimcheck.session import materialize

EULER = 0.5772156649015329

NODE_SCHEMA = T.StructType([
    T.StructField("tree", T.IntegerType()), T.StructField("node", T.IntegerType()),
    T.StructField("feature", T.IntegerType()), T.StructField("threshold", T.DoubleType()),
    T.StructField("left", T.IntegerType()), T.StructField("right", T.IntegerType()),
    T.StructField("size", T.IntegerType()), T.StructField("depth", T.IntegerType()),
])


def average_path(n) -> np.ndarray:
    """Expected path length of an unsuccessful search among n points."""
    n = np.asarray(n, dtype=float)
    out = np.zeros_like(n)
    big = n > 2
    out[big] = 2.0 * (np.log(n[big] - 1.0) + EULER) - 2.0 * (n[big] - 1.0) / n[big]
    out[n == 2] = 1.0
    return out


def grow_tree(points: np.ndarray, rng: np.random.Generator, limit: int) -> list[tuple]:
    """Nodes (node, feature, threshold, left, right, size, depth) of one tree.

    Leaves have feature -1.  A node splits on a random feature that is not
    constant in it, at a uniform value between its min and max.
    """
    nodes: list[list] = []
    stack = [(np.arange(len(points)), 0, -1, False)]
    while stack:
        idx, depth, parent, is_right = stack.pop()
        me = len(nodes)
        nodes.append([me, -1, 0.0, -1, -1, len(idx), depth])
        if parent >= 0:
            nodes[parent][4 if is_right else 3] = me
        if depth >= limit or len(idx) <= 1:
            continue
        sub = points[idx]
        lo, hi = sub.min(axis=0), sub.max(axis=0)
        usable = np.flatnonzero(hi > lo)
        if usable.size == 0:
            continue
        f = int(rng.choice(usable))
        thr = float(rng.uniform(lo[f], hi[f]))
        go_left = sub[:, f] < thr
        nodes[me][1], nodes[me][2] = f, thr
        stack.append((idx[~go_left], depth + 1, me, True))
        stack.append((idx[go_left], depth + 1, me, False))
    return [tuple(n) for n in nodes]


def _grower(seed: int, sample: int):
    limit = int(math.ceil(math.log2(max(sample, 2))))

    def grow(pdf: pd.DataFrame) -> pd.DataFrame:
        tree = int(pdf["tree"].iloc[0])
        pts = np.array(pdf["features"].tolist(), dtype=float)
        rng = np.random.default_rng([seed, tree])
        rows = grow_tree(pts, rng, limit)
        out = pd.DataFrame(rows, columns=["node", "feature", "threshold", "left", "right",
                                          "size", "depth"])
        out.insert(0, "tree", tree)
        return out.astype({"tree": "int32", "node": "int32", "feature": "int32",
                           "left": "int32", "right": "int32", "size": "int32",
                           "depth": "int32"})
    return grow


def draw_samples(df: DataFrame, key: list[str], features: str, params: Params = DEFAULT,
                 factor: float = 4.0) -> DataFrame:
    """(tree, features) rows: each tree's ``sample`` rows of smallest hash."""
    n = df.count()
    psi = min(params.forest_sample, n)
    share = min(1.0, factor * psi / max(n, 1))
    cut = int(-(2 ** 63) + share * (2 ** 64 - 1)) if share < 1.0 else 2 ** 63 - 1
    trees = F.sequence(F.lit(0), F.lit(params.forest_trees - 1))
    row_hash = F.array(seeded_hash(key, params.seed))
    # the key is hashed once for each row (as a lambda's argument), then mixed with every tree's number
    tagged = F.flatten(F.transform(row_hash, lambda row: F.transform(
        trees, lambda t: F.struct(t.alias("tree"), F.xxhash64(row, t).alias("h")))))
    # the least of a row's hashes tells whether any tree may take it: few rows of a large table need them one by one
    df = df.filter(F.exists(row_hash, lambda row: F.least(
        F.lit(2 ** 63 - 1), *[F.xxhash64(row, F.lit(t)) for t in range(params.forest_trees)]) <= F.lit(cut)))
    picked = F.filter(tagged, lambda s: s["h"] <= F.lit(cut))
    # explode_outer: a plain explode would infer a non-empty filter that
    # computes every tree hash a second time below the projection
    cand = (df.select(*key, features, F.explode_outer(picked).alias("s"))
            .filter(F.col("s").isNotNull())
            .select(F.col("s.tree").alias("tree"), F.col("s.h").alias("h"), *key, features))
    w = Window.partitionBy("tree").orderBy("h", *key)
    return (cand.withColumn("_r", F.row_number().over(w)).filter(F.col("_r") <= psi)
            .select("tree", features))


def fit_forest(df: DataFrame, key: list[str], features: str = "scaled_features",
               params: Params = DEFAULT) -> DataFrame:
    """Node table of the forest (tree, node, feature, threshold, ...)."""
    samples = draw_samples(df, key, features, params)
    grow = _grower(params.seed, params.forest_sample)
    return (samples.withColumnRenamed(features, "features")
            .groupBy("tree").applyInPandas(grow, NODE_SCHEMA))


class Forest:
    """Dense arrays of a node table, for vectorised traversal."""

    def __init__(self, nodes: pd.DataFrame, sample: int):
        nodes = nodes.sort_values(["tree", "node"])
        self.trees = sorted(nodes["tree"].unique().tolist())
        self.parts = []
        for t in self.trees:
            nd = nodes[nodes["tree"] == t]
            self.parts.append((nd["feature"].to_numpy(), nd["threshold"].to_numpy(),
                               nd["left"].to_numpy(), nd["right"].to_numpy(),
                               nd["depth"].to_numpy().astype(float),
                               average_path(nd["size"].to_numpy())))
        self.walks = [self._walk(*part) for part in self.parts]
        self.norm = float(average_path(np.array([sample]))[0]) or 1.0

    @staticmethod
    def _walk(feat, thr, left, right, depth, extra) -> tuple:
        """(feature, threshold, children, path length) by node, and the number of steps to the deepest leaf.

        The children of node i stand at 2i (right) and 2i + 1 (left).  A leaf is
        its own child, so all rows can take the same number of steps.
        """
        leaf, own = feat < 0, np.arange(len(feat))
        kids = np.stack([np.where(leaf, own, right), np.where(leaf, own, left)], axis=1).ravel()
        return np.where(leaf, 0, feat).astype(np.int64), thr, kids.astype(np.int64), depth + extra, int(depth.max())

    def scores(self, x: np.ndarray) -> np.ndarray:
        total = np.zeros(len(x))
        columns, rows = np.ascontiguousarray(x.T).ravel(), np.arange(len(x))
        for feat, thr, kids, length, steps in self.walks:
            start = feat * len(x)
            at = np.zeros(len(x), dtype=np.int64)
            for _ in range(steps):
                at = kids[2 * at + (columns[start[at] + rows] < thr[at])]
            total += length[at]
        mean = total / max(len(self.parts), 1)
        return np.power(2.0, -mean / self.norm)


class Explained(Forest):
    """A forest that tells how much each feature shortens a row's path.

    ``reach`` holds, for every node, the mean path length of the sampled rows
    below it.  A row starts with the root's; each split that it passes changes
    it, and the feature of the split is answerable for the change.
    """

    def __init__(self, nodes: pd.DataFrame, sample: int):
        super().__init__(nodes, sample)
        sizes = {t: part["size"].to_numpy() for t, part in nodes.sort_values(["tree", "node"]).groupby("tree")}
        self.reach = []
        for tree, (feat, _, left, right, depth, extra) in zip(self.trees, self.parts):
            size, mean = sizes[tree], depth + extra
            for at in np.flatnonzero(feat >= 0)[::-1]:  # nodes below have higher numbers
                below = [left[at], right[at]]
                mean[at] = (size[below] * mean[below]).sum() / size[at]
            self.reach.append(mean)

    def reasons(self, x: np.ndarray) -> tuple[np.ndarray, float]:
        """(shortening by row and feature, mean path length of the sampled rows), means over all trees."""
        gained, rows = np.zeros(x.shape), np.arange(len(x))
        for (feat, thr, left, right, _, _), reach in zip(self.parts, self.reach):
            at = np.zeros(len(x), np.int64)
            while (inner := feat[at] >= 0).any():
                r, here = rows[inner], at[inner]
                at[inner] = np.where(x[r, feat[here]] < thr[here], left[here], right[here])
                gained[r, feat[here]] += reach[here] - reach[at[inner]]
        return gained / len(self.parts), float(np.mean([reach[0] for reach in self.reach]))


def anomaly_reasons(flagged: DataFrame, nodes: DataFrame, key: list[str], names: tuple[str, ...], rows: int,
                    features: str = "scaled_features", params: Params = DEFAULT) -> DataFrame:
    """Why rows were isolated: path lengths, each feature's share in them, and the largest.

    ``flagged`` has the key, the features and ``anomaly_score``; ``rows`` is
    the number of rows that the forest was fitted on.
    """
    forest = Explained(nodes.toPandas(), min(params.forest_sample, max(rows, 1)))
    schema = T.StructType([*[flagged.schema[c] for c in (*key, "anomaly_score")], T.StructField("path_length", T.DoubleType()),
                           T.StructField("base_length", T.DoubleType()), T.StructField("_shares", T.ArrayType(T.DoubleType()))])

    def explain(batches):
        for pdf in batches:
            if len(pdf):
                shares, base = forest.reasons(np.array(pdf[features].tolist(), dtype=float))
                out = pdf[[*key, "anomaly_score"]].copy()
                out["path_length"], out["base_length"], out["_shares"] = base - shares.sum(axis=1), base, list(shares)
                yield out

    order = F.array(*[F.lit(n) for n in names])
    return (flagged.select(*key, "anomaly_score", features).mapInPandas(explain, schema)
            .withColumn("contributions", F.map_from_arrays(order, "_shares"))
            .withColumn("main_reason", F.element_at(order, F.array_position("_shares", F.array_max("_shares")).cast("int")))
            .drop("_shares"))


def score_rows(df: DataFrame, nodes: DataFrame, key: list[str],
               features: str = "scaled_features", params: Params = DEFAULT) -> DataFrame:
    """Adds ``anomaly_score`` in (0,1); larger means more isolated."""
    forest = Forest(nodes.toPandas(), min(params.forest_sample, max(df.count(), 1)))
    cols = [*key, features]
    out_schema = T.StructType([*[df.schema[c] for c in key],
                               T.StructField("anomaly_score", T.DoubleType())])

    def apply(batches):
        for pdf in batches:
            res = pdf[key].copy()
            res["anomaly_score"] = (forest.scores(np.concatenate(pdf[features].tolist()).astype(float).reshape(len(pdf), -1))
                                    if len(pdf) else np.zeros(0))
            yield res
    return df.select(*cols).mapInPandas(apply, out_schema)


def flag_top(scored: DataFrame, key: list[str], share: float, seed: int,
             score: str = "anomaly_score") -> DataFrame:
    """prediction -1 for exactly round(share * N) rows of highest score."""
    n = scored.count()
    k = int(round(share * n))
    if k <= 0:
        return scored.withColumn("prediction", F.lit(1))
    if k >= n:
        return scored.withColumn("prediction", F.lit(-1))
    v = kth_smallest(scored, score, n - k)
    need = k - scored.filter(F.col(score) > v).count()
    # ties are cut by a seeded hash, shortened so that a double holds it exactly
    order = F.shiftright(seeded_hash(key, seed), 12)
    cut = kth_smallest(scored.filter(F.col(score) == v), order, need - 1)
    top = (F.col(score) > v) | ((F.col(score) == v) & (order <= int(cut)))
    return scored.withColumn("prediction", F.when(top, -1).otherwise(1))


def isolation_forest(df: DataFrame, key: list[str], features: str = "scaled_features",
                     params: Params = DEFAULT) -> tuple[DataFrame, DataFrame]:
    """(scored rows with anomaly_score and prediction, forest node table)."""
    nodes = materialize(fit_forest(df, key, features, params))
    # several passes of the cut read the scores
    scored = materialize(score_rows(df, nodes, key, features, params))
    return flag_top(scored, key, params.contamination, params.seed), nodes


def anomaly_rate(flagged: DataFrame) -> DataFrame:
    one = flagged.agg(F.count(F.lit(1)).alias("rows"),
                      F.count(F.when(F.col("prediction") == -1, 1)).alias("anomalies"))
    return one.withColumn("anomaly_rate",
                          F.coalesce(F.try_divide(F.col("anomalies").cast("double"),
                                                  F.col("rows")), F.lit(0.0)))
