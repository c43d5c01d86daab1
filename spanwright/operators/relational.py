"""Relational building blocks shared by the loads, the publish and the reports.

Picks are ``row_number`` windows filtered to the first rows: Spark plans them
with a partial per-task group limit before the shuffle, so a key held by many
rows still sends at most ``n`` rows per map task across the network.
Aggregates use partial (map-side) aggregation.  No side is broadcast by a hint:
the planner broadcasts what its size limit allows and shuffles the rest.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spanwright.functions.columns import ColumnOrName, col

_RANK = "__rank"


def _order(order: Sequence[Column | str]) -> list[Column]:
    return [col(o) for o in order]


def keep_first(df: DataFrame, keys: Sequence[ColumnOrName], order: Sequence[Column | str]) -> DataFrame:
    """One surviving row per key: the first under ``order``."""
    return top_n(df, keys, order, 1)


def top_n(df: DataFrame, keys: Sequence[ColumnOrName], order: Sequence[Column | str], n: int,
          seq: str | None = None) -> DataFrame:
    """First ``n`` rows per key; ``seq`` names a column holding their 1-based position."""
    w = Window.partitionBy(*[col(k) for k in keys]).orderBy(*_order(order))
    name = seq or _RANK
    out = df.withColumn(name, F.row_number().over(w)).filter(F.col(name) <= n)
    return out if seq else out.drop(_RANK)


def collapse_max(df: DataFrame, keys: Sequence[str], cols: Iterable[str]) -> DataFrame:
    """One row per key made of independent column maxima (NULLs skipped)."""
    return df.groupBy(*keys).agg(*[F.max(c).alias(c) for c in cols])


def duplicate_keys(df: DataFrame, keys: Sequence[str], name: str = "count") -> DataFrame:
    """Keys held by more than one row, with how many rows hold them."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(name)).filter(F.col(name) > 1)


def null_orphans(df: DataFrame, column: str, dim: DataFrame, dim_key: str) -> DataFrame:
    """Keep every row, but NULL a key that the dimension does not hold.

    The dimension is de-duplicated on its key first, so the join cannot
    multiply rows.
    """
    known = dim.select(F.col(dim_key).alias("__known")).distinct()
    joined = df.join(known, df[column] == known["__known"], "left")
    return joined.withColumn(column, F.when(F.col("__known").isNotNull(), F.col(column))).drop("__known")


def scope_to_version(child: DataFrame, members: DataFrame,
                     child_key: str = "member_history_fact_key",
                     member_key: str = "source_member_version_key") -> DataFrame:
    """Child rows of the member version that won the snapshot."""
    versions = members.select(F.col(member_key).alias(child_key))
    return child.join(versions, child_key, "left_semi")


def semi_join(df: DataFrame, other: DataFrame, left: str, right: str | None = None) -> DataFrame:
    right = right or left
    return df.join(other.select(F.col(right).alias(left)).distinct(), left, "left_semi")


def attach_role(df: DataFrame, satellite: DataFrame, key: str, role: Column | None,
                cols: dict[str, ColumnOrName]) -> DataFrame:
    """Left-join one role of a satellite that is unique per ``key`` within the role."""
    right = satellite if role is None else satellite.filter(role)
    right = right.select(F.col(key), *[col(v).alias(k) for k, v in cols.items()])
    return df.join(right, key, "left")


def gather(df: DataFrame, key: str, *others: DataFrame) -> DataFrame:
    """Left-join frames that, like ``df``, hold one row per ``key`` at most, all in one aggregation.

    A chain of joins on one key runs as a single stage that keeps a sorted copy of every
    frame in memory; here each task sorts its rows once, however many frames there are.
    """
    parts = [f"__part{i}" for i in range(len(others) + 1)]
    rows = [frame.select(F.col(key), F.struct(F.lit(True).alias("__held"), *[
        F.col(c) for c in frame.columns if c != key]).alias(part)) for part, frame in zip(parts, (df, *others))]
    together = rows[0]
    for frame in rows[1:]:
        together = together.unionByName(frame, allowMissingColumns=True)
    found = together.groupBy(key).agg(*[F.first(part, ignorenulls=True).alias(part) for part in parts])
    return found.filter(F.col(parts[0]).isNotNull()).select(key, *[
        F.col(f"{part}.{c}") for part, frame in zip(parts, (df, *others)) for c in frame.columns if c != key])


def attach_latest(df: DataFrame, child: DataFrame, key: str, order: Sequence[Column | str],
                  cols: dict[str, ColumnOrName]) -> DataFrame:
    """Left-join the first child row per ``key`` under ``order``."""
    picked = keep_first(child, [key], order).select(
        F.col(key), *[col(v).alias(k) for k, v in cols.items()])
    return df.join(picked, key, "left")


def has_child(df: DataFrame, child: DataFrame, key: str, predicate: Column | None = None) -> DataFrame:
    """Rows with at least one child row that satisfies ``predicate``."""
    right = child if predicate is None else child.filter(predicate)
    return df.join(right.select(key), key, "left_semi")


def with_child_count(parent: DataFrame, child: DataFrame, keys: Sequence[str], name: str,
                     cast: str = "bigint") -> DataFrame:
    """Add the number of child rows per parent key (0 when there are none)."""
    counts = child.groupBy(*keys).agg(F.count(F.lit(1)).alias(name))
    out = parent.join(counts, list(keys), "left")
    return out.withColumn(name, F.coalesce(F.col(name), F.lit(0)).cast(cast))


def rows_per_entity(df: DataFrame, entity: str) -> DataFrame:
    """Rows, exact distinct entities and rows per entity."""
    return df.agg(F.count(F.lit(1)).alias("rows"),
                  F.count_distinct(entity).alias("entities")).withColumn(
        "rows_per_entity", F.try_divide(F.col("rows"), F.col("entities")))


def count_histogram(df: DataFrame, entity: str, held: str = "held", name: str = "entities") -> DataFrame:
    """How many entities hold exactly n rows, for each n."""
    per = df.groupBy(entity).agg(F.count(F.lit(1)).alias(held))
    return per.groupBy(held).agg(F.count(F.lit(1)).alias(name))


def union_labelled(frames: Iterable[DataFrame]) -> DataFrame:
    """UNION ALL by column name."""
    frames = list(frames)
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def stack_columns(df: DataFrame, table: str, columns: Sequence[str],
                  value: str = "value") -> DataFrame:
    """Turn date columns into ``(source_table, column_name, value)`` rows, keeping NULLs."""
    out = df.select(*columns).unpivot([], list(columns), "column_name", value)
    return out.select(F.lit(table).alias("source_table"), "column_name", value)


def spread_lookup(rows: DataFrame, lookup: DataFrame, key: str, spread_by: str,
                  parts: int = 16) -> DataFrame:
    """Left join on ``key`` that splits the rows of every key into ``parts`` by a hash.

    For lookups with few rows per key under keys that a large share of ``rows``
    may hold; each lookup row is repeated once per part.
    """
    split = rows.withColumn("__part", F.pmod(F.xxhash64(spread_by), F.lit(parts)).cast("int"))
    repeated = lookup.withColumn("__part", F.explode(F.sequence(F.lit(0), F.lit(parts - 1))))
    return split.join(repeated, [key, "__part"], "left").drop("__part")
