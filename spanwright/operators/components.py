"""Connected components of a bipartite entity-to-value relation.

Entities (members) are linked when they share a value (an identification
number).  A value's entities are paired with the smallest of them, so a value
emits no more pairs than it has entities, and one held by a single entity none.

The pairs are then contracted in rounds: every entity is replaced by the first
of itself and its neighbours, and pairs whose ends became equal are dropped.
The first round goes by the entities' own order, in which all entities of a
value fall together at once; later ones each by a new random order, which is
expected to leave at most three quarters of the entities whatever their links
look like.  All rounds together thus move a small multiple of the linked rows.
The representatives are looked up backwards at the end.  Every round is
checkpointed to cut the lineage.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spanwright.operators import relational as R


def connected_components(edges: DataFrame, entity: str, value: str) -> DataFrame:
    """``(entity, component)`` where ``component`` is the smallest entity of its component.

    ``edges`` holds one row per (entity, value) link; repeated links are harmless.
    """
    links = edges.select(F.col(entity).alias("e"), F.col(value).alias("v"))
    entities = links.select("e").distinct()
    pairs, rounds = shared_value_pairs(links).checkpoint(), []
    while not pairs.isEmpty():
        rounds.append(representatives(pairs, len(rounds)).checkpoint())
        pairs = contracted(pairs, rounds[-1]).checkpoint()
    if not rounds:
        return entities.select(F.col("e").alias(entity), F.col("e").alias("component"))
    linked = rounds.pop()
    while rounds:
        later = linked.select(F.col("e").alias("r"), F.col("r").alias("last"))
        linked = rounds.pop().join(later, "r", "left").select("e", F.coalesce("last", "r").alias("r"))
    linked = linked.checkpoint()
    smallest = linked.groupBy("r").agg(F.min("e").alias("component"))
    # A very large component is looked up in parts.
    labels = R.spread_lookup(linked, smallest, "r", "e").select("e", "component")
    return entities.join(labels, "e", "left").select(
        F.col("e").alias(entity), F.coalesce("component", "e").alias("component"))


def shared_value_pairs(links: DataFrame) -> DataFrame:
    """Each entity ``a`` of a value that others hold too, with the value's smallest entity ``b``."""
    shared = links.groupBy("v").agg(F.min("e").alias("b"), F.max("e").alias("last")).filter("b < last").drop("last")
    # A value that many entities share is looked up in parts.
    return R.spread_lookup(links, shared, "v", "e").filter("e > b").select(F.col("e").alias("a"), "b").distinct()


def representatives(pairs: DataFrame, number: int) -> DataFrame:
    """For every entity ``e`` in ``pairs``, the first (``r``) of itself and its neighbours in a round's order."""
    def place(entity: str) -> Column:
        order = F.xxhash64(F.lit(number), entity) if number else F.lit(0)
        return F.struct(order.alias("order"), F.col(entity).alias("e"))

    both = pairs.unionByName(pairs.select(F.col("b").alias("a"), F.col("a").alias("b")))
    first = both.groupBy("a").agg(F.min(place("b")).alias("neighbour"))
    return first.select(F.col("a").alias("e"), F.least("neighbour", place("a"))["e"].alias("r"))


def contracted(pairs: DataFrame, chosen: DataFrame) -> DataFrame:
    """The pairs between different representatives."""
    ends = pairs.join(chosen.select(F.col("e").alias("a"), F.col("r").alias("ra")), "a").join(
        chosen.select(F.col("e").alias("b"), F.col("r").alias("rb")), "b")
    return ends.filter("ra != rb").select(
        F.greatest("ra", "rb").alias("a"), F.least("ra", "rb").alias("b")).distinct()
