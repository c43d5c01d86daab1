"""Comparing the hashed pieces of all documents without moving one row per piece.

Documents are dealt into chunks of similar size.  A chunk sends its hashes
packed into one row per hash range; a range compares what all chunks sent and
answers each chunk with the hashes it shares.  A hash costs four bytes on the
way, a key that occurs everywhere costs each chunk one entry, and nothing is
paired up.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spanwright.llm.words import Memo

# Documents read together by one task; bounds its memory.
CHUNK_DOCUMENTS = 2000
_MIX = np.uint64(0x9E3779B97F4A7C15)
_WORD_HASHES = Memo(lambda word: xxhash.xxh3_64_digest(word), 200_000)


def in_chunks(documents: DataFrame, key: str, text: str) -> DataFrame:
    """``chunk``, ``key`` and ``text``, dealt out by chunk."""
    chunks = documents.count() // CHUNK_DOCUMENTS + 1
    session = documents.sparkSession
    return documents.select(
        F.pmod(F.xxhash64(F.col(key)), F.lit(chunks)).cast("int").alias("chunk"),
        F.col(key).alias("key"), F.col(text).alias("text"),
    ).repartition(int(session.conf.get("spark.sql.shuffle.partitions")), "chunk")


def range_bits(documents: DataFrame) -> int:
    """Hash ranges as a power of two: at least four for every shuffle partition."""
    partitions = int(documents.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return max(4, (4 * partitions - 1).bit_length())


def word_hashes(words: Iterable[bytes]) -> np.ndarray:
    """64-bit hashes of words."""
    return np.frombuffer(b"".join(map(_WORD_HASHES.__getitem__, words)), "<u8")


def rolling(hashes: np.ndarray, size: int) -> np.ndarray:
    """Hash of every run of ``size`` consecutive values, by its start."""
    if len(hashes) < size:
        return np.empty(0, np.uint64)
    count = len(hashes) - size + 1
    out = hashes[:count].copy()
    for i in range(1, size):
        out *= _MIX
        out += hashes[i:count + i]
    out ^= out >> np.uint64(31)
    out *= np.uint64(0xBF58476D1CE4E5B9)
    out ^= out >> np.uint64(29)
    return out


def by_range(short: np.ndarray, bits: int) -> Iterator[tuple[int, int, int]]:
    """(range, start, end) of each hash range held by sorted ``bits + 32``-bit hashes."""
    ends = np.searchsorted(short, (np.arange(1 << bits, dtype=np.uint64) + np.uint64(1)) << np.uint64(32))
    start = 0
    for r, end in enumerate(ends.tolist()):
        if end > start:
            yield r, start, end
        start = end


def shorten(hashes: np.ndarray, bits: int) -> np.ndarray:
    """The top ``bits + 32`` bits: a range and 32 bits within it."""
    return hashes >> np.uint64(32 - bits)


def low(short: np.ndarray) -> bytes:
    return short.astype("<u4").tobytes()


def whole(table: pa.Table) -> np.ndarray:
    """Sorted short hashes of the answers a chunk got: columns ``range`` and ``keys``."""
    parts = [np.frombuffer(k, "<u4").astype(np.uint64) + (np.uint64(r) << np.uint64(32))
             for r, k in zip(table.column("range").to_pylist(), table.column("keys").to_pylist())]
    return np.sort(np.concatenate(parts)) if parts else np.empty(0, np.uint64)


def contained(values: np.ndarray, ordered: np.ndarray) -> np.ndarray:
    """Which ``values`` occur in the sorted array ``ordered``."""
    if not len(ordered):
        return np.zeros(len(values), bool)
    return ordered[np.minimum(np.searchsorted(ordered, values), len(ordered) - 1)] == values
