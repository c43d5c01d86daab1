"""Intermediate tables in the session's shared folder, and joins to groups of any size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spanwright.session import scratch_path

# A group with more than one in so many rows is large; there are never more large groups than this.
LARGE_GROUPS = 1000


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written as a Parquet table and read back.

    Like a checkpoint it cuts the lineage and survives lost executors; unlike
    one it also tells the planner the real size, which repeated joins need.
    """
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def join_groups(rows: DataFrame, groups: DataFrame, key: str, size: str) -> DataFrame:
    """``rows`` with the columns of the group they belong to, null where there is none.

    ``groups`` has one row for each ``key`` and in ``size`` its number of rows.
    Groups that hold over a thousandth of the rows are fewer than a thousand, so
    they are broadcast; the others are joined by a shuffle that they cannot skew.
    """
    least = rows.count() // LARGE_GROUPS
    large = groups.filter(F.col(size) > least)
    small = rows.join(F.broadcast(large.select(key)), key, "left_anti").join(
        groups.filter(F.col(size) <= least), key, "left")
    return rows.join(F.broadcast(large), key).unionByName(small)
