"""Joins with one row per group that a group with most of the rows cannot overload."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: A table of so many groups, each a small row, may be broadcast.
BROADCAST_GROUPS = 50_000


def join_groups(
    rows: DataFrame, groups: DataFrame, key: str, size: str, total: int, few: bool = False
) -> DataFrame:
    """Join rows with one row per group, however many rows a group has.

    ``few`` says that the groups were counted and number BROADCAST_GROUPS at most: then
    all are broadcast.  Otherwise only large ones are.  ``size`` is the column of ``groups``
    that counts a group's rows among ``total``.  Fewer than 1,000 groups can hold over a
    thousandth of all rows each, so these are broadcast and their rows are not
    shuffled; all other groups are too small to overload a task of the shuffled join.
    ``key`` must not be null.
    """
    if few:
        return rows.join(F.broadcast(groups), key)
    hot = F.col(size) > F.lit(total / 1000)
    large = F.broadcast(groups.where(hot))
    small = rows.join(F.broadcast(groups.where(hot).select(key)), key, "left_anti").join(groups.where(~hot), key)
    return rows.join(large, key).unionByName(small)
