"""Connected components of a graph given as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimcheck.llm.hot_groups import join_groups
from claimcheck.session import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of ``edges`` (a, b); the component is
    its smallest node.

    Alternates two steps that keep components and shrink every one to a star
    around its smallest node: first each node hands its larger neighbours to
    its smallest one, then its smaller neighbours.  Nodes with very many neighbours
    get their smallest one by broadcast, so no task gathers their edges.  Each
    step is written to the shared folder, which also cuts the lineage.
    """
    links = materialize(edges.filter("a <> b")
                        .select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                        .distinct())
    before = None
    while True:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        lowest = both.groupBy("a").agg(F.least("a", F.min("b")).alias("low"), F.count_if(F.expr("b > a")).alias("larger"))
        wide = materialize(join_groups(both.filter("b > a"), lowest, "a", "larger")
                           .select(F.col("b").alias("a"), F.col("low").alias("b"))
                           .filter("a <> b").distinct())
        lowest = wide.groupBy("a").agg(F.min("b").alias("low"), F.count("*").alias("smaller"))
        links = materialize(join_groups(wide, lowest, "a", "smaller")
                            .select(F.explode(F.array("a", "b")).alias("a"), F.col("low").alias("b"))
                            .filter("a <> b").distinct())
        now = links.agg(F.count("*").alias("n"),
                        F.sum(F.xxhash64("a", "b").cast("decimal(38,0)")).alias("sum")).first()
        if now == before:
            break
        before = now
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
        links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
