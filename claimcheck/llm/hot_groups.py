"""Joins rows with a table of their groups where single groups are very large."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Groups with at least this part of all rows; there can't be more of them.
HOT_GROUPS = 1000


def join_groups(rows: DataFrame, groups: DataFrame, key: str, size: str) -> DataFrame:
    """``rows`` with the columns of their group; both are read more than once.

    ``groups`` has one row for each value of ``key`` and the number of its
    rows in ``size``.  The at most 1000 groups with a thousandth of the rows
    or more are broadcast, so none of them meets in one task; the others are
    joined by a shuffle.  Rows whose key is null or has no group are left out.
    """
    share = rows.count() / HOT_GROUPS
    hot = F.broadcast(groups.filter(F.col(size) >= share))
    return (rows.join(hot, key)
            .unionByName(rows.join(hot.select(key), key, "left_anti").join(groups.filter(F.col(size) < share), key)))
