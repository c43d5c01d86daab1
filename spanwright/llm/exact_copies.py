"""Exact copies among documents, found by exchanging compressed fingerprints.

Texts are equal when they are identical after lower-casing A to Z.  Whole texts
are moved only for documents that have a copy somewhere:

1. Every document is hashed once; its fingerprint is the front of the digest.
2. Rows are dealt to senders.  A sender sorts its fingerprints and sends each
   owner those of one hash range, Golomb-coded: a sorted fingerprint costs about
   as many bits as the logarithm of the gap to the next one.
3. An owner compares what all senders sent and answers each with one bit for
   every fingerprint: whether another sender has it too.
4. The texts of the documents so marked are grouped byte by byte, which turns
   away fingerprints that were equal by chance.

A null text counts as empty.  Of equal texts the one with the largest id stays;
a row without an id stays only if no equal text has one, and rows that repeat
both id and text stay or go together.  Every row is returned.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spanwright.llm.tables import join_groups, stored

# Rows a sender deals with, beyond the least number of senders; bounds its memory.
SENDER_ROWS = 1 << 22
# Fingerprint bits beyond the logarithm of the row count: one unique text in 4096 is marked by chance.
SPARE_BITS = 12
HASH_BITS = 63


def golomb_parameter(count: int, width: int) -> int:
    """Low bits written as they are, for ``count`` values spread over ``width``."""
    return max(0, (width // count).bit_length() - 1)


def golomb_encode(values: np.ndarray, width: int) -> bytes:
    """Sorted distinct values below ``width``: high bits of the gaps in unary, then their low bits."""
    k = golomb_parameter(len(values), width)
    gaps = np.diff(values, prepend=-1) - 1
    ends = np.cumsum((gaps >> k) + 1) - 1
    unary = np.zeros(int(ends[-1]) + 1, np.uint8)
    unary[ends] = 1
    low = (gaps[:, None] >> np.arange(k)) & 1
    return np.packbits(unary).tobytes() + np.packbits(low.astype(np.uint8)).tobytes()


def golomb_decode(code: bytes, count: int, width: int) -> np.ndarray:
    """The ``count`` values behind a code."""
    k = golomb_parameter(count, width)
    unary = np.frombuffer(code, np.uint8, len(code) - (count * k + 7) // 8)
    low = np.unpackbits(np.frombuffer(code, np.uint8)[len(unary):], count=count * k).reshape(count, k)
    high = np.diff(np.flatnonzero(np.unpackbits(unary)), prepend=-1) - 1
    return np.cumsum((high << k) + low.astype(np.int64) @ (1 << np.arange(k)) + 1) - 1


def _folded(documents: DataFrame, key: str, text: str, with_text: bool) -> DataFrame:
    """``key``, ``digest`` and ``hash`` of each lower-cased text, and on request its bytes."""
    rows = documents.select(F.col(key).alias("key"), F.col(text).cast("binary").alias("text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            # On bytes, lower() changes the letters A to Z alone.
            texts = [(t or b"").lower() for t in batch.column("text").to_pylist()]
            digests = [hashlib.sha256(t).digest() for t in texts]
            fronts = np.frombuffer(b"".join(d[:8] for d in digests), ">u8") >> np.uint64(64 - HASH_BITS)
            columns = {"key": batch.column("key"), "digest": pa.array(digests, pa.binary()),
                       "hash": pa.array(fronts.astype(np.int64))}
            if with_text:
                columns["text"] = pa.array(texts, pa.binary())
            yield pa.RecordBatch.from_pydict(columns)

    kind = rows.schema["key"].dataType.simpleString()
    return rows.mapInArrow(
        run, f"key {kind}, digest binary, hash long" + (", text binary" if with_text else ""))


def suspects(prints: DataFrame) -> DataFrame:
    """``key`` of the rows whose fingerprint another row has too.

    ``prints`` holds a number for each ``row``, its ``key`` and 63-bit ``hash``.
    """
    rows = prints.count()
    parts = max(int(prints.sparkSession.conf.get("spark.sql.shuffle.partitions")), rows // SENDER_ROWS + 1)
    bits = min(HASH_BITS, rows.bit_length() + SPARE_BITS)
    width = (1 << bits) // parts + 1
    dealt = prints.select(
        F.pmod(F.xxhash64("row"), F.lit(parts)).cast("int").alias("sender"), "key",
        F.shiftright("hash", HASH_BITS - bits).alias("mark"))

    def send(group: tuple, table: pa.Table) -> pa.Table:
        marks = np.unique(table.column("mark").to_numpy())
        cuts = np.searchsorted(marks, np.arange(parts + 1, dtype=np.int64) * width)
        owners = np.flatnonzero(np.diff(cuts))
        return pa.table({
            "sender": pa.array([group[0].as_py()] * len(owners), pa.int32()),
            "owner": pa.array(owners, pa.int32()),
            "count": pa.array(np.diff(cuts)[owners], pa.int32()),
            "code": pa.array([golomb_encode(marks[cuts[o]:cuts[o + 1]] - o * width, width)
                              for o in owners.tolist()], pa.binary())})

    def answer(table: pa.Table) -> pa.Table:
        sent = [golomb_decode(code, count, width) for code, count in zip(
            table.column("code").to_pylist(), table.column("count").to_pylist())]
        known, senders = np.unique(np.concatenate(sent), return_counts=True)
        several = senders > 1
        return pa.table({
            "sender": table.column("sender"), "owner": table.column("owner"),
            "count": table.column("count"),
            "bitmap": pa.array([np.packbits(several[np.searchsorted(known, marks)]).tobytes()
                                for marks in sent], pa.binary())})

    def marked(table: pa.Table, answers: pa.Table) -> pa.Table:
        _, place, copies = np.unique(table.column("mark").to_numpy(), return_inverse=True, return_counts=True)
        answers = answers.sort_by("owner")
        elsewhere = np.concatenate([
            np.unpackbits(np.frombuffer(bitmap, np.uint8), count=count) for bitmap, count in zip(
                answers.column("bitmap").to_pylist(), answers.column("count").to_pylist())])
        return table.select(["key"]).filter(pa.array(((copies > 1) | (elsewhere > 0))[place]))

    answers = dealt.groupBy("sender").applyInArrow(
        send, "sender int, owner int, count int, code binary").groupBy("owner").applyInArrow(
        answer, "sender int, owner int, count int, bitmap binary")
    return dealt.groupBy("sender").cogroup(answers.groupBy("sender")).applyInArrow(
        marked, f"key {prints.schema['key'].dataType.simpleString()}")


def exact_groups(documents: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key``, ``digest``, ``keep_id``, ``group_size`` and ``kept`` of every row.

    ``digest`` is the SHA-256 of the lower-cased text, ``keep_id`` the id of
    the equal text that stays and ``group_size`` the number of equal texts.
    """
    prints = stored(_folded(documents, key, text, False).withColumn(
        "row", F.monotonically_increasing_id()), "text-prints")
    found = suspects(prints).select(F.col("key").alias("suspect")).distinct()
    copies = documents.select(key, text).join(found, F.col(key).eqNullSafe(F.col("suspect")), "left_semi")
    groups = stored(_folded(copies, key, text, True).groupBy("digest", "text").agg(
        F.count(F.lit(1)).alias("group_size"), F.max("key").alias("keep_id")).filter(
        "group_size > 1").drop("text"), "equal-texts")
    alone = F.col("group_size").isNull()
    return join_groups(prints.select("key", "digest"), groups, "digest", "group_size").select(
        F.col("key").alias(key), "digest",
        F.when(alone, F.col("key")).otherwise(F.col("keep_id")).alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).alias("group_size"),
        (alone | F.col("key").eqNullSafe(F.col("keep_id"))).alias("kept"))


def exact_copy_report(spark: SparkSession, location: str) -> DataFrame:
    """Which document of each group of equal texts stays, for every document."""
    groups = exact_groups(spark.read.parquet(f"{location}/documents.parquet"))
    return groups.select("doc_id", "keep_id", "group_size", "kept",
                         F.lower(F.hex("digest")).alias("text_sha256"))
