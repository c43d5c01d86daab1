"""Substring deduplication by fixed-block anchors.

A word is removed when it lies in a run of ``WINDOW`` (13) consecutive words
that also starts in a document with a smaller id, so every repeated passage of
13 words or more stays once, in its first document.

1. Every document is cut into non-overlapping blocks of seven words, the index.
   Any 13 consecutive words hold one whole block, so two documents that share a
   13-word run share a block of one of them.
2. Every rolling window of seven words probes the index.  Blocks that only
   their own document holds drop out here: most of a corpus.
3. Around the hits, runs are extended word by word to 13 and compared across
   documents by their 64-bit hashes; the smallest document id that holds a run
   keeps it.  Runs that overlap join up to maximal repeats.

Words are separated by ASCII white space and kept as they are.  A null text
has no words; a null id counts as larger than all others; documents with the
same id do not remove from each other.  Runs are judged on the input, not on
what is left of it.
"""

from __future__ import annotations

from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spanwright.llm import chunks as C

WINDOW = 13
BLOCK = (WINDOW + 1) // 2
LAST_ID = np.iinfo(np.int64).max


class _Words:
    """The words of a chunk's documents, in ascending order of document id."""

    def __init__(self, table: pa.Table) -> None:
        ids = table.column("key").to_pylist()
        texts = table.column("text").to_pylist()
        self.ids = np.array([LAST_ID if i is None else i for i in ids], np.int64)
        order = np.argsort(self.ids, kind="stable")
        self.ids = self.ids[order]
        self.keys = [ids[i] for i in order]
        self.words = [(texts[i] or "").encode().split() for i in order]
        self.sizes = np.array([len(w) for w in self.words], np.int64)
        self.hashes = np.concatenate(
            [C.word_hashes(w) for w in self.words] or [np.empty(0, np.uint64)])
        self.document = np.repeat(np.arange(len(ids)), self.sizes)
        ends = np.cumsum(self.sizes)
        self.at = np.arange(len(self.hashes)) - (ends - self.sizes)[self.document]
        self.left = self.sizes[self.document] - self.at

    def runs(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Starts and hashes of the runs of ``size`` words inside one document."""
        hashes = C.rolling(self.hashes, size)
        starts = np.flatnonzero(self.left[:len(hashes)] >= size)
        return starts, hashes[starts]

    def hit(self, shared: np.ndarray, bits: int) -> tuple[np.ndarray, np.ndarray]:
        """Starts and hashes of the 13-word runs that hold a block shared with a document."""
        starts, hashes = self.runs(BLOCK)
        short = C.shorten(hashes, bits)
        marks = np.zeros(len(self.hashes) + WINDOW + 1, np.int64)
        marks[starts[C.contained(short, shared)] + 1] = 1
        marks = np.cumsum(marks)
        starts, hashes = self.runs(WINDOW)
        near = marks[starts + WINDOW - BLOCK + 1] > marks[starts]
        return starts[near], hashes[near]


def _firsts(ordered: np.ndarray) -> np.ndarray:
    """Where each distinct value of a sorted array starts."""
    return np.flatnonzero(np.concatenate([[True], ordered[1:] != ordered[:-1]])) if len(
        ordered) else np.empty(0, np.int64)


def remove_repeats(documents: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key``, ``n_words``, ``n_removed`` and ``kept`` (the words left, one space between)."""
    bits = C.range_bits(documents)
    dealt = C.in_chunks(documents, key, text)

    def probes(group: tuple, table: pa.Table) -> pa.Table:
        words = _Words(table)
        starts, hashes = words.runs(BLOCK)
        short = C.shorten(hashes, bits)
        # A probe found in two documents of the chunk is sent twice: then it is shared.
        order = np.argsort(short, kind="stable")
        short, of = short[order], words.document[starts[order]]
        first = _firsts(short)
        last = np.append(first[1:], len(short)) - 1
        twice = of[first] != of[last]
        sent = np.sort(np.concatenate([short[first], short[first][twice]]))
        blocks = np.unique(short[(words.at[starts] % BLOCK == 0)[order]])
        rows = [(r, C.low(sent[a:b])) for r, a, b in C.by_range(sent, bits)]
        held = {r: C.low(blocks[a:b]) for r, a, b in C.by_range(blocks, bits)}
        return pa.table({
            "chunk": pa.array([group[0].as_py()] * len(rows), pa.int32()),
            "range": pa.array([r for r, _ in rows], pa.int32()),
            "probes": pa.array([k for _, k in rows], pa.binary()),
            "blocks": pa.array([held.get(r, b"") for r, _ in rows], pa.binary())})

    def shared(table: pa.Table) -> pa.Table:
        sent = [np.frombuffer(k, "<u4") for k in table.column("probes").to_pylist()]
        blocks = np.unique(np.concatenate(
            [np.frombuffer(k, "<u4") for k in table.column("blocks").to_pylist()]))
        probed = np.sort(np.concatenate(sent))
        again = np.unique(probed[1:][probed[1:] == probed[:-1]])
        hits = again[C.contained(again, blocks)]
        return pa.table({
            "chunk": table.column("chunk"), "range": table.column("range"),
            "keys": pa.array([hits[C.contained(hits, k)].tobytes() for k in map(np.unique, sent)],
                             pa.binary())})

    def extended(group: tuple, table: pa.Table, answers: pa.Table) -> pa.Table:
        words = _Words(table)
        starts, hashes = words.hit(C.whole(answers), bits)
        order = np.argsort(hashes, kind="stable")
        hashes, ids = hashes[order], words.ids[words.document[starts[order]]]
        first = _firsts(hashes)
        hashes, ids = hashes[first], ids[first]
        parts = list(C.by_range(C.shorten(hashes, bits), bits))
        return pa.table({
            "chunk": pa.array([group[0].as_py()] * len(parts), pa.int32()),
            "range": pa.array([r for r, _, _ in parts], pa.int32()),
            "runs": pa.array([hashes[a:b].tobytes() for _, a, b in parts], pa.binary()),
            "ids": pa.array([ids[a:b].tobytes() for _, a, b in parts], pa.binary())})

    def earlier(table: pa.Table) -> pa.Table:
        runs = [np.frombuffer(k, "<u8") for k in table.column("runs").to_pylist()]
        ids = [np.frombuffer(k, "<i8") for k in table.column("ids").to_pylist()]
        every, of = np.concatenate(runs), np.concatenate(ids)
        order = np.lexsort((of, every))
        first = order[_firsts(every[order])]
        known, least = every[first], of[first]
        return pa.table({
            "chunk": table.column("chunk"),
            "runs": pa.array([r[least[np.searchsorted(known, r)] < i].tobytes()
                              for r, i in zip(runs, ids)], pa.binary())})

    def kept(group: tuple, table: pa.Table, answers: pa.Table) -> pa.Table:
        words = _Words(table)
        starts, hashes = words.runs(WINDOW)
        known = np.sort(np.concatenate([np.empty(0, np.uint64)] + [
            np.frombuffer(k, "<u8") for k in answers.column("runs").to_pylist()]))
        repeated = C.contained(hashes, known)
        order = np.argsort(hashes, kind="stable")  # by id within a hash
        first = _firsts(hashes[order])
        ids = words.ids[words.document[starts[order]]]
        repeated[order] |= ids > np.repeat(ids[first], np.diff(np.append(first, len(order))))
        change = np.zeros(len(words.hashes) + 1, np.int64)
        np.add.at(change, starts[repeated], 1)
        np.add.at(change, starts[repeated] + WINDOW, -1)
        keep = np.cumsum(change)[:-1] == 0
        ends = np.cumsum(words.sizes)
        left = [keep[e - s:e] for s, e in zip(words.sizes, ends)]
        return pa.table({
            "key": pa.array(words.keys, table.schema.field("key").type),
            "n_words": pa.array(words.sizes),
            "n_removed": pa.array([len(k) - int(k.sum()) for k in left], pa.int64()),
            "kept": pa.array([b" ".join(compress(w, k.tolist())).decode()
                              for w, k in zip(words.words, left)], pa.string())})

    sent = dealt.groupBy("chunk").applyInArrow(
        probes, "chunk int, range int, probes binary, blocks binary")
    answers = sent.groupBy("range").applyInArrow(shared, "chunk int, range int, keys binary")
    runs = dealt.groupBy("chunk").cogroup(answers.groupBy("chunk")).applyInArrow(
        extended, "chunk int, range int, runs binary, ids binary")
    repeats = runs.groupBy("range").applyInArrow(earlier, "chunk int, runs binary")
    kind = documents.schema[key].dataType.simpleString()
    return dealt.groupBy("chunk").cogroup(repeats.groupBy("chunk")).applyInArrow(
        kept, f"key {kind}, n_words long, n_removed long, kept string").withColumnRenamed("key", key)


def repeat_report(spark: SparkSession, location: str) -> DataFrame:
    """Words removed from each document, and a digest of the words left."""
    cleaned = remove_repeats(spark.read.parquet(f"{location}/documents.parquet"))
    return cleaned.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
