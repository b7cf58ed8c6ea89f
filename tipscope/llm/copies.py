"""Joining rows to a table of their groups when a few groups hold much of all rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: A group is large from this share of all rows on, so there are at most as many large groups as its inverse.
LARGE_SHARE = 1 / 500


def join_groups(rows: DataFrame, groups: DataFrame, key: str, size: str, total: int) -> DataFrame:
    """``rows`` with the columns of ``groups`` (one row for each ``key``), an inner join.

    ``size`` has the rows of each group, ``total`` those of all. The few large
    groups go to every task, so their rows stay where they are; only rows of
    the others are shuffled by ``key``.
    """
    is_large = F.col(size) >= max(1.0, total * LARGE_SHARE)
    large = F.broadcast(groups.where(is_large))
    rest = rows.join(F.broadcast(groups.where(is_large).select(key)), key, "left_anti")
    return rows.join(large, key).unionByName(rest.join(groups.where(~is_large), key))
