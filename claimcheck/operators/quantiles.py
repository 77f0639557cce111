"""Quantiles of commitments from stored summaries.

A summary is a KLL sketch: a sample of bounded size whose quantiles are off by
a small share of the ranks.  Sketches can be merged without losing that bound,
so coarser groups and later projects never need the old rows again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Size of a sketch: quantiles are off by about 0.25 % of the ranks, and a sketch
# takes some 50 KB at most.  Groups with fewer projects than this are kept whole.
SKETCH_SIZE = 2000
LEVELS = {0: "donor_year", 1: "donor", 2: "year", 3: "all"}


def commitment_summaries(clean: DataFrame) -> DataFrame:
    """(DonorName, Year, projects, sketch): one summary for each donor and year."""
    return clean.groupBy("DonorName", "Year").agg(
        F.count(F.lit(1)).alias("projects"), F.kll_sketch_agg_double("USD_Commitment", F.lit(SKETCH_SIZE)).alias("sketch"))


def add_summaries(stored: DataFrame, more: DataFrame) -> DataFrame:
    """Summaries of the projects behind both tables."""
    return stored.unionByName(more).groupBy("DonorName", "Year").agg(
        F.sum("projects").alias("projects"), F.kll_merge_agg_double("sketch", F.lit(SKETCH_SIZE)).alias("sketch"))


def commitment_quantiles(summaries: DataFrame) -> DataFrame:
    """Median and 90th percentile per donor and year, donor, year, and overall."""
    level = F.create_map(*[F.lit(x) for pair in LEVELS.items() for x in pair])[F.grouping_id().cast("int")]
    merged = summaries.cube("DonorName", "Year").agg(
        level.alias("level"), F.sum("projects").alias("projects"),
        F.kll_merge_agg_double("sketch", F.lit(SKETCH_SIZE)).alias("sketch"))
    return merged.select("level", F.col("DonorName").alias("donor"), F.col("Year").alias("year"), "projects",
                         *[F.kll_sketch_get_quantile_double("sketch", F.lit(q)).alias(name)
                           for name, q in (("median", 0.5), ("p90", 0.9))])
