"""Joins with tables that are derived from other tables: small lookups, and tables as large as their input."""

from __future__ import annotations

from pyspark.sql import DataFrame

from claimcheck.session import materialize


def join_lookup(big: DataFrame, small: DataFrame, on, how: str = "left") -> DataFrame:
    """Join ``big`` with a lookup table, which is written once first.

    Spark then knows the lookup's size in bytes when it plans the join: it
    broadcasts a table below spark.sql.autoBroadcastJoinThreshold and shuffles
    a larger one.
    """
    return big.join(materialize(small), on=on, how=how)


def join_large(left: DataFrame, right: DataFrame, on, how: str = "inner") -> DataFrame:
    """Join two tables that both grow with the input, by a shuffle.

    Written ids and numbers take far less room than their rows in memory, so
    Spark would broadcast such a table through the driver by its file size.
    """
    return left.join(right.hint("merge"), on=on, how=how)
