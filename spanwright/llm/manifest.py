"""Merkle manifest of a table: one digest for all rows, and a proof for each.

Every row is a leaf.  The leaves of one group (a language, say) are put in order
and hashed upwards, ``FANOUT`` neighbours at a time, to the group's root; the
groups' roots, in order of the group, are hashed upwards in the same way.  A row
is checked against the table's root from its own values and the hashes beside its
way up, without reading any other row.

A level is built by a pivot: conditional aggregates spread the children of a
parent into one column per slot.  All columns joined and hashed give the parent;
all columns but a child's own are its siblings.  A pivot spans ``LEVELS`` levels, so
that a table needs a shuffle for every fourth level only, each over a
sixteenth of the rows before it.

A hash is the SHA-256 of its joined inputs as lower-case hexadecimal digits.  Null
groups come first, rows without an order value come first in their group, and
rows with the same one are put in order of their hashes.  A row repeated in
full is two leaves.  An empty table has no rows and no root.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spanwright.llm.tables import stored

FANOUT = 2
LEVELS = 4
SLOTS = FANOUT ** LEVELS
# monotonically_increasing_id() counts a partition's rows below this bit.
ROW_BITS = 33


def leaf_hash(values: list[Column]) -> Column:
    """Hash of a row: each value as its length in bytes, a colon and its text; a dash for null."""
    texts = [v.cast("string") for v in values]
    return F.sha2(F.concat(*[
        F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def placed(nodes: DataFrame, order: str) -> DataFrame:
    """``nodes`` with their ``pos`` within their ``tree`` and the ``size`` of it.

    Rows are sorted in ranges; only one row for each range and tree is needed to
    carry the positions on, so a tree may hold any share of all rows.
    """
    by = ["tree", order, "hash"]
    rows = stored(nodes.repartitionByRange(*by).sortWithinPartitions(*by).withColumn(
        "row", F.monotonically_increasing_id()).withColumn("range", F.shiftright("row", ROW_BITS)), "ordered-nodes")
    in_tree = Window.partitionBy("tree")
    runs = rows.groupBy("tree", "range").agg(F.min("row").alias("first"), F.count(F.lit(1)).alias("n")).select(
        "tree", "range", F.sum("n").over(in_tree).alias("size"),
        (F.sum("n").over(in_tree.orderBy("range")) - F.col("n") - F.col("first")).alias("offset"))
    return rows.join(runs, ["tree", "range"]).withColumn("pos", F.col("row") + F.col("offset")).drop(
        "row", "range", "offset")


def _pivot(nodes: DataFrame, carried: list[str]) -> DataFrame:
    """One row for each ``block`` of ``SLOTS`` neighbours, each in a column of its own."""
    slot = F.col("pos") % SLOTS
    return nodes.groupBy("tree", "size", F.floor(F.col("pos") / SLOTS).alias("block")).agg(*[
        F.max(F.when(slot == s, F.struct("hash", *carried))).alias(f"slot{s}") for s in range(SLOTS)])


def _node(level: int, place: int) -> str:
    return f"node{level}_{place}"


def _levels(blocks: DataFrame) -> DataFrame:
    """``blocks`` with the hashes of each level inside and, as ``size<level>``, the tree's nodes there.

    A tree that is down to one node keeps it through the levels that are left.
    """
    out = blocks.withColumns({
        "size0": F.col("size"), **{_node(0, s): F.col(f"slot{s}.hash") for s in range(SLOTS)}})
    for level in range(1, LEVELS + 1):
        more = F.col(f"size{level - 1}") > 1
        new = {f"size{level}": F.ceil(F.col(f"size{level - 1}") / FANOUT)}
        for parent in range(SLOTS // FANOUT ** level):
            children = [F.col(_node(level - 1, parent * FANOUT + i)) for i in range(FANOUT)]
            new[_node(level, parent)] = F.when(
                more & children[0].isNotNull(), F.sha2(F.concat_ws("", *children), 256)).otherwise(children[0])
        out = out.withColumns(new)
    return out


def _beside(slot: int) -> Column:
    """The siblings on the way up from a slot through its block: hashes to the left and to the right."""
    steps = []
    for level in range(LEVELS):
        own = slot // FANOUT ** level
        first = own - own % FANOUT
        left = [F.col(_node(level, n)) for n in range(first, own)]
        right = [F.col(_node(level, n)) for n in range(own + 1, first + FANOUT)]
        steps.append(F.when(F.col(f"size{level}") > 1, F.struct(
            F.concat_ws("", *left).alias("left"), F.concat_ws("", *right).alias("right"))))
    return F.array_compact(F.array(*steps))


def _climb(nodes: DataFrame, carried: list[str]) -> tuple[list[DataFrame], DataFrame]:
    """The blocks of all levels, lowest first, and the root of every tree."""
    tallest = nodes.agg(F.max("size")).first()[0] or 1
    blocks = []
    while True:
        blocks.append(stored(_pivot(nodes, [] if blocks else carried), "manifest-blocks"))
        nodes = _levels(blocks[-1]).select(
            "tree", F.col(f"size{LEVELS}").alias("size"), F.col("block").alias("pos"),
            F.col(_node(LEVELS, 0)).alias("hash"))
        tallest = -(-tallest // SLOTS)
        if tallest == 1:
            return blocks, nodes.select("tree", "hash")


def _descend(blocks: list[DataFrame], tops: DataFrame, carried: list[str]) -> DataFrame:
    """The lowest nodes with their ``path``, which ends in that of their tree in ``tops``."""
    above = tops.withColumn("block", F.lit(0).cast("long"))
    above = above.withColumnRenamed("hash", "subroot")
    passed = [c for c in above.columns if c in ("subroot", "root")]
    for level, table in reversed(list(enumerate(blocks))):
        slots = F.array(*[F.struct(
            F.lit(s).alias("slot"), F.col(f"slot{s}").alias("node"), _beside(s).alias("beside"))
            for s in range(SLOTS)])
        # Whole blocks meet the paths above them; the nodes are spread out afterwards.
        below = _levels(table.join(above, ["tree", "block"])).select(
            "tree", "block", F.col("path").alias("onward"), *passed,
            F.inline(F.filter(slots, lambda x: x.node.isNotNull())))
        above = below.select(
            "tree", (F.col("block") * SLOTS + F.col("slot")).alias("block"), "node.hash",
            *[f"node.{c}" for c in carried if level == 0],
            F.concat("beside", "onward").alias("path"), *passed)
    return above.drop("block")


def proofs(nodes: DataFrame, order: str, carried: list[str]) -> DataFrame:
    """``hash``, ``path``, ``subroot`` and ``root`` of every node, and the ``carried`` columns.

    ``nodes`` has the text ``tree`` (never null), the column named in ``order``
    and ``hash``.  ``path`` lists the siblings from the node up to the root.
    """
    blocks, subroots = _climb(placed(nodes, order), carried)
    trees = placed(subroots.select(F.lit("").alias("tree"), F.col("tree").alias("name"), "hash"), "name")
    upper, root = _climb(trees, ["name"])
    none = F.array().cast("array<struct<left:string,right:string>>")
    tops = _descend(upper, root.select("tree", none.alias("path"), F.col("hash").alias("root")), ["name"]).select(
        F.col("name").alias("tree"), "path", "hash", "root")
    return _descend(blocks, tops, carried).drop("tree")


def folded(start: Column, path: Column) -> Column:
    """The root that follows from a leaf and the siblings on its way up."""
    return F.aggregate(path, start, lambda own, step: F.sha2(F.concat(step.left, own, step.right), 256))


def siblings_hash(path: Column) -> Column:
    """Hash of all siblings on the way up, each level from left to right."""
    return F.sha2(F.array_join(F.transform(path, lambda step: F.concat(step.left, step.right)), ""), 256)


def audit(documents: DataFrame, received: dict[str, str],
          columns: tuple[str, ...] = ("doc_id", "source", "lang", "n_chars", "text"),
          key: str = "doc_id", group: str = "lang") -> DataFrame:
    """Check a received copy of each row against the manifest of the table.

    ``received`` names, for columns that may differ, the column that holds the
    received value.  ``verified`` tells whether the received row, folded with the
    siblings of the original one, still gives the root.
    """
    own = leaf_hash([F.col(c) for c in columns])
    same = F.lit(True)
    for column, other in received.items():
        same = same & F.col(column).eqNullSafe(F.col(other))
    changed = F.when(~same, leaf_hash([F.col(received.get(c, c)) for c in columns]))
    leaves = stored(documents.select(
        F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit("")).alias("tree"),
        F.col(key).alias("key"), own.alias("hash"), changed.alias("changed")), "manifest-leaves")
    result = folded(F.coalesce("changed", "hash"), F.col("path"))
    return proofs(leaves, "key", ["key", "changed"]).select(
        F.col("key").alias(key), F.col("hash").alias("leaf"), "subroot", "root",
        siblings_hash(F.col("path")).alias("proof_sha256"), result.alias("folded_root")).withColumn(
        "verified", F.col("folded_root") == F.col("root"))
