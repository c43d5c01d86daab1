"""How quality filters overlap: what each would remove first, last or alone, in any order.

Five filters have 32 subsets.  A document becomes a 32-bit word with one bit for
each subset whose filters it all passes.  The words of one part of the table
are added up position by position: carry-save adders turn three words into a sum
and a carry word, so a batch is counted with a few operations on whole arrays.
The 32 totals say how many documents survive each subset, and every figure for
every order of the filters is a difference of two of them.

``short``: fewer than 200 words.  ``repetitive``: under half of the words are
distinct.  ``shouting``: over 2 % of the characters are capitals A to Z.
``symbols``: any of ``# $ % & * |``.  ``copied``: a smaller id has the same text.
Words are separated by ASCII white space.  A null text counts as empty; a
document without an id never counts as copied.  A null part counts as the empty
one.  Documents without a label count as neither good nor toxic.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import reduce
from itertools import permutations
from math import factorial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spanwright.llm.tables import join_groups, stored

# Letters of the filters in the order given above; a letter's place is its bit.
FILTERS = "ABCDE"
SUBSETS = 1 << len(FILTERS)
COPIED = 1 << FILTERS.index("E")
CAPITALS = bytes(range(ord("A"), ord("Z") + 1))
SYMBOLS = b"#$%&*|"
# For each set of failed filters, the word of the subsets that the document survives.
SURVIVAL_WORDS = np.array([sum(1 << subset for subset in range(SUBSETS) if not subset & failed)
                           for failed in range(SUBSETS)], np.uint32)
CLASSES = ("every", "good", "toxic")


def failed_by_text(text: bytes) -> int:
    """The filters a text fails by itself, as bits."""
    words = text.split()
    characters = len(text) if text.isascii() else len(text.decode())
    capitals = len(text) - len(text.translate(None, CAPITALS))
    return ((len(words) < 200)
            | (100 * len(set(words)) < 50 * len(words)) << 1
            | (100 * capitals > 2 * characters) << 2
            | (len(text.translate(None, SYMBOLS)) < len(text)) << 3)


def positional_counts(words: np.ndarray) -> np.ndarray:
    """For each of the 32 bits, how many words have it set."""
    counts = np.zeros(32, np.int64)
    bits = np.arange(32, dtype=np.uint32)
    weight = 1
    while len(words):
        carries = []
        while len(words) > 2:
            third = len(words) // 3
            a, b, c = words[:third], words[third:2 * third], words[2 * third:3 * third]
            both = a ^ b
            carries.append((a & b) | (both & c))
            words = np.concatenate([both ^ c, words[3 * third:]])
        counts += weight * ((words[:, None] >> bits) & 1).sum(axis=0, dtype=np.int64)
        words = np.concatenate(carries) if carries else words[:0]
        weight *= 2
    return counts


def judged(documents: DataFrame, part: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key``, ``part`` and ``failed``, the filters that each document fails, as bits."""
    rows = documents.select(F.col(key).alias("key"), F.coalesce(F.col(part).cast("string"), F.lit("")).alias("part"),
                            F.col(text).cast("binary").alias("text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [t or b"" for t in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_pydict({
                "key": batch.column("key"), "part": batch.column("part"),
                "failed": pa.array([failed_by_text(t) for t in texts], pa.int32()),
                "digest": pa.array([hashlib.sha256(t).digest() for t in texts], pa.binary())})

    kind = rows.schema["key"].dataType.simpleString()
    prints = stored(rows.mapInArrow(run, f"key {kind}, part string, failed int, digest binary"), "filter-results")
    copies = prints.groupBy("digest").agg(F.count(F.lit(1)).alias("n"), F.min("key").alias("first")).filter("n > 1")
    copied = F.coalesce(F.col("key") > F.col("first"), F.lit(False))
    return join_groups(prints, stored(copies, "copied-texts"), "digest", "n").select(
        "key", "part", F.when(copied, F.col("failed") + COPIED).otherwise(F.col("failed")).alias("failed"))


def survivors(documents: DataFrame) -> DataFrame:
    """For each ``part`` and ``class``, as ``s0`` to ``s31``, the documents that survive each subset.

    ``documents`` has ``part``, ``failed``, ``good`` and ``toxic``.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts = batch.column("part").dictionary_encode()
            of = parts.indices.to_numpy()
            order = np.argsort(of, kind="stable")
            names = parts.dictionary.to_pylist()
            cuts = np.searchsorted(of[order], np.arange(len(names) + 1))
            words = SURVIVAL_WORDS[batch.column("failed").to_numpy()][order]
            member = {"every": np.ones(len(words), bool), **{
                c: batch.column(c).to_numpy(zero_copy_only=False)[order] for c in CLASSES[1:]}}
            rows = [(name, c, positional_counts(words[a:b][member[c][a:b]]))
                    for name, a, b in zip(names, cuts, cuts[1:]) for c in CLASSES]
            totals = np.array([r[2] for r in rows], np.int64).reshape(-1, SUBSETS)
            yield pa.RecordBatch.from_arrays(
                [pa.array([r[0] for r in rows], pa.string()), pa.array([r[1] for r in rows], pa.string()),
                 *[pa.array(totals[:, s]) for s in range(SUBSETS)]],
                ["part", "class", *[f"s{s}" for s in range(SUBSETS)]])

    columns = [f"s{s}" for s in range(SUBSETS)]
    counted = documents.select("part", "failed", *CLASSES[1:]).mapInArrow(
        run, "part string, class string, " + ", ".join(f"{c} long" for c in columns))
    return counted.groupBy("part", "class").agg(*[F.sum(c).alias(c) for c in columns])


def interactions(every: np.ndarray, good: np.ndarray, toxic: np.ndarray) -> list[tuple]:
    """One row for each order of the filters and step in it, from the survivors of all subsets."""
    whole = SUBSETS - 1
    n = len(FILTERS)

    def removed(f: int, before: int) -> int:
        return int(every[before] - every[before | 1 << f])

    # In how many of all orders exactly the filters of a subset come before a given one.
    orders = [factorial(s.bit_count()) * factorial(max(0, n - 1 - s.bit_count())) for s in range(SUBSETS)]
    shapley = [sum(orders[s] * removed(f, s) for s in range(SUBSETS) if not s >> f & 1) for f in range(n)]
    rows = []
    for order in permutations(range(n)):
        name = "".join(FILTERS[f] for f in order)
        for step, f in enumerate(order):
            before = reduce(lambda s, g: s | 1 << g, order[:step], 0)
            after = before | 1 << f
            rows.append((name, step + 1, int(every[after]), removed(f, before),
                         removed(f, 0) - removed(f, before), removed(f, whole ^ 1 << f),
                         int(good[before] - good[after]), int(toxic[before] - toxic[after]), shapley[f]))
    return rows


REPORT = ("filter_order string, step int, kept long, removed long, redundant long, unique_fails long, "
          "good_lost long, toxic_lost long, shapley long")


def interaction_report(documents: DataFrame, labels: DataFrame, part: str = "source") -> DataFrame:
    """Documents kept and removed by each filter at each step of each order, for every part.

    ``labels`` holds ``quality`` and ``toxic`` (1 or 0) by ``doc_id``; several rows
    for one document count as one that is good or toxic if any of them is.
    """
    marks = labels.groupBy(F.col("doc_id").alias("key")).agg(
        F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic"))
    rows = judged(documents, part).join(marks, "key", "left").fillna(False, ["good", "toxic"])
    of_class = F.struct(*[f"s{s}" for s in range(SUBSETS)])
    parts = survivors(rows).groupBy("part").agg(*[
        F.max(F.when(F.col("class") == c, of_class)).alias(c) for c in CLASSES])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = [field.split()[0] for field in REPORT.split(", ")]
        for batch in batches:
            for row in batch.to_pylist():
                found = interactions(*[np.array(list(row[c].values()), np.int64) for c in CLASSES])
                columns = [pa.array(values) for values in zip(*found)]
                columns[1] = columns[1].cast(pa.int32())
                yield pa.RecordBatch.from_arrays(
                    [pa.array([row["part"]] * len(found), pa.string()), *columns], ["part", *names])

    return parts.mapInArrow(run, f"part string, {REPORT}")


def filter_report(spark: SparkSession, location: str) -> DataFrame:
    """The interactions of the five filters over all documents, by source."""
    return interaction_report(spark.read.parquet(f"{location}/documents.parquet"),
                              spark.read.parquet(f"{location}/labels.parquet"))
