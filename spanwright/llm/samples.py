"""Bounded samples of labelled documents to fit classifiers on."""

from __future__ import annotations

from collections import Counter
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def fold(key: str, folds: int) -> Column:
    """A document's fold: CRC-32 of its id as text, modulo ``folds``."""
    return F.crc32(F.col(key).cast("string").cast("binary")) % folds


def near_lowest(rows: DataFrame, group: str, key: str, per_group: int) -> Column:
    """A condition on ``group`` and ``key`` that keeps each group's ``per_group`` rows of lowest key hash.

    Rows are counted by the number of binary digits of their hash.  A number of
    digits holds about as many rows as all lower ones together, so some twice as
    many rows as asked for pass, however large the table is.
    """
    digits = F.length(F.bin(F.xxhash64(key).bitwiseXOR(F.lit(-1 << 63))))
    limits, held = {}, Counter()
    for value, level, count in rows.groupBy(group, digits.alias("digits")).count().orderBy("digits").collect():
        if held[value] < per_group:
            limits[value] = level
        held[value] += count
    return reduce(or_, [(F.col(group) == value) & (digits <= level) for value, level in limits.items()], F.lit(False))


def labelled_sample(documents: DataFrame, labels: DataFrame, label: str, per_label: int,
                    key: str = "doc_id", text: str = "text") -> list[tuple]:
    """(label, text) of at most ``per_label`` documents of each label, chosen by a hash of the id.

    ``labels`` holds the key and label of the documents that may be learned from.
    Only keys and labels are ranked; texts are read for the chosen rows alone.
    """
    order = Window.partitionBy("label").orderBy(F.xxhash64("key"), "key")
    learnable = labels.select(F.col(key).alias("key"), F.col(label).alias("label")).dropna()
    chosen = learnable.filter(near_lowest(learnable, "label", "key", per_label)).withColumn(
        "place", F.row_number().over(order)).filter(F.col("place") <= per_label).collect()
    of = {r.key: r.label for r in chosen}
    rows = documents.filter(F.col(key).isin(list(of))).select(F.col(key).alias("key"), F.col(text).alias("text"))
    return [(of[r.key], r.text or "") for r in sorted(rows.collect(), key=lambda r: (of[r.key], r.key))]
