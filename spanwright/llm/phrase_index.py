"""Benchmark decontamination with a positional inverted index of the corpus.

The corpus is indexed in shards of documents: for every word of a shard the
sorted list of positions at which it stands.  Shards are rows of a table, built
without a shuffle, stored once and searched for any number of benchmarks.

An item is searched by its windows of ``WINDOW`` (13) consecutive words, or as a
whole when it is shorter.  In each shard a window starts from the position list
of its rarest word; every further word's list, moved by the word's offset, is
intersected with what is left, so most windows end at a word the shard lacks.
What remains are exact phrases.  A document without the exact window is near it
when all the window's words stand within ``REACH`` words of one of them.

Words are runs of ASCII letters and digits and of all non-ASCII characters; A to
Z are lower-cased.  Words are compared by 64-bit hashes.  Null texts have no
words; an item without an id marks words but is not listed.  Repeated items and
documents give the same result each time.  Every document keeps its own row,
also when its id is null or repeated.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spanwright.llm.chunks import word_hashes
from spanwright.llm.tables import stored

WINDOW = 13
REACH = 40
# Positions left free between documents, so that no match runs across them.
GAP = REACH + 1
SHARD_WORDS = 500_000
# Benchmark text searched in one pass over the index; bounds what each task is sent.
PASS_CHARS = 32_000_000

_TO_WORDS = bytes(
    b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32
    for b in range(256))


def words(text: str | None) -> list[bytes]:
    return (text or "").encode().translate(_TO_WORDS).split()


def build_index(documents: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per shard: its documents and their word counts, words and position lists."""
    # Numbers run on within a partition: a shard needs only that of its first document.
    rows = documents.select(F.col(key).alias("key"), F.col(text).alias("text"),
                            F.monotonically_increasing_id().alias("number"))
    kind = rows.schema["key"].dataType.simpleString()

    def shard(first: int, keys: list, held: list[np.ndarray], key_type: pa.DataType) -> pa.RecordBatch:
        sizes = np.array([len(h) for h in held], np.int64)
        hashes = np.concatenate(held)
        at = np.arange(len(hashes)) + np.repeat(np.arange(len(held)) * GAP, sizes)
        order = np.argsort(hashes, kind="stable")
        known, starts = np.unique(hashes[order], return_index=True)
        return pa.RecordBatch.from_pydict({
            "first": pa.array([first], pa.int64()),
            "keys": pa.array([keys], pa.list_(key_type)),
            "sizes": pa.array([sizes.astype("<i4").tobytes()]),
            "words": pa.array([known.tobytes()]),
            "starts": pa.array([starts.astype("<i4").tobytes()]),
            "positions": pa.array([at[order].astype("<i4").tobytes()])})

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first, keys, held, size, key_type = 0, [], [], 0, pa.int64()
        for batch in batches:
            key_type = batch.schema.field("key").type
            for k, t, number in zip(*(batch.column(c).to_pylist() for c in ("key", "text", "number"))):
                hashes = word_hashes(words(t))
                first = first if keys else number
                keys.append(k)
                held.append(hashes)
                size += len(hashes)
                if size >= SHARD_WORDS:
                    yield shard(first, keys, held, key_type)
                    keys, held, size = [], [], 0
        if keys:
            yield shard(first, keys, held, key_type)

    return rows.mapInArrow(
        run, f"first long, keys array<{kind}>, sizes binary, words binary, starts binary, positions binary")


class _Shard:
    """Position lists of one shard's words."""

    def __init__(self, row: dict) -> None:
        self.words = np.frombuffer(row["words"], "<u8")
        self.starts = np.append(np.frombuffer(row["starts"], "<i4"), len(row["positions"]) // 4)
        self.positions = np.frombuffer(row["positions"], "<i4")
        self.sizes = np.frombuffer(row["sizes"], "<i4").astype(np.int64)
        self.begins = np.cumsum(self.sizes + GAP) - self.sizes - GAP

    def find(self, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each word's place in the shard's dictionary and how often it occurs."""
        if not len(self.words):
            return np.zeros(len(wanted), np.int64), np.zeros(len(wanted), np.int64)
        at = np.minimum(np.searchsorted(self.words, wanted), len(self.words) - 1)
        return at, np.where(self.words[at] == wanted, self.starts[at + 1] - self.starts[at], 0)

    def of(self, at: int) -> np.ndarray:
        return self.positions[self.starts[at]:self.starts[at + 1]]

    def phrase(self, at: np.ndarray, rare_first: np.ndarray) -> np.ndarray:
        """Where the words stand one after another."""
        begins = self.of(at[rare_first[0]]) - rare_first[0]
        for k in rare_first[1:]:
            listed = self.of(at[k])
            place = np.minimum(np.searchsorted(listed, begins + k), len(listed) - 1)
            begins = begins[listed[place] == begins + k]
            if not len(begins):
                break
        return begins

    def _surrounded(self, anchors: np.ndarray, at: np.ndarray, reach: int) -> np.ndarray:
        """The anchors that have every word within ``reach`` words."""
        for k in at:
            listed = self.of(k)
            place = np.searchsorted(listed, anchors - reach)
            anchors = anchors[(place < len(listed))
                              & (listed[np.minimum(place, len(listed) - 1)] - anchors <= reach)]
            if not len(anchors):
                break
        return anchors

    def documents(self, positions: np.ndarray) -> np.ndarray:
        """The documents in which positions lie."""
        return np.searchsorted(self.begins, positions, "right") - 1

    def near(self, at: np.ndarray, rare_first: np.ndarray, known: set[int]) -> set[int]:
        """Documents besides ``known`` in which one of the words has all others close to it."""
        at, rarest = at[rare_first], self.of(at[rare_first[0]])
        if known:
            rarest = rarest[~np.isin(self.documents(rarest), list(known))]
        # Around such a place the rarest word has all others within twice the reach.
        rarest = self._surrounded(rarest, at[1:], 2 * REACH)
        if not len(rarest):
            return set()
        around = []
        for k in np.unique(at):
            listed = self.of(k)
            place = np.searchsorted(rarest, listed - REACH)
            around.append(listed[(place < len(rarest))
                                 & (rarest[np.minimum(place, len(rarest) - 1)] - listed <= REACH)])
        return set(self.documents(self._surrounded(np.concatenate(around), at, REACH)).tolist())


def _compiled(items: list) -> list[tuple[str | None, np.ndarray]]:
    """(item id, its word hashes) of the items that have words; tasks cut the windows."""
    hashed = ((item, word_hashes(words(text))) for item, text in items)
    return [(item, hashes) for item, hashes in hashed if len(hashes)]


def _search_pass(index: DataFrame, items: list) -> DataFrame:
    """Matches of a bounded list of items in every shard, one row per document."""
    compiled = _compiled(items)
    kind = index.schema["keys"].dataType.elementType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                row = {c: batch.column(c)[i].as_py() for c in batch.schema.names if c != "keys"}
                keys = batch.column("keys")[i].values
                shard = _Shard(row)
                sizes, begins = shard.sizes, shard.begins
                change = np.zeros(int((sizes + GAP).sum()) + 1, np.int32)
                exact: list[set] = [set() for _ in range(len(sizes))]
                close: list[set] = [set() for _ in range(len(sizes))]
                for item, hashes in compiled:
                    beside: set[int] = set()
                    size = min(WINDOW, len(hashes))
                    at, counts = (np.lib.stride_tricks.sliding_window_view(a, size) for a in shard.find(hashes))
                    for w in np.flatnonzero(counts.min(axis=1) > 0):
                        rare_first = np.argsort(counts[w], kind="stable")
                        found = shard.phrase(at[w], rare_first)
                        np.add.at(change, found, 1)
                        np.add.at(change, found + size, -1)
                        holders = set(shard.documents(found).tolist())
                        for d in holders:
                            exact[d].add(item)
                        beside |= shard.near(at[w], rare_first, holders | beside)
                    for d in beside:
                        close[d].add(item)
                inside = np.cumsum(change) > 0
                edges = np.flatnonzero(np.diff(np.concatenate([[False], inside, [False]]).astype(np.int8)))
                spans: list[list] = [[] for _ in range(len(sizes))]
                for a, b in edges.reshape(-1, 2).tolist():
                    d = int(np.searchsorted(begins, a, "right")) - 1
                    spans[d].append({"from": a - int(begins[d]), "to": b - int(begins[d])})
                span = pa.struct([("from", pa.int32()), ("to", pa.int32())])
                yield pa.RecordBatch.from_pydict({
                    "document": pa.array(row["first"] + np.arange(len(sizes))),
                    "key": keys, "n_words": pa.array(sizes),
                    "hits": pa.array(spans, pa.list_(span)),
                    "items": pa.array([sorted(e - {None}) for e in exact], pa.list_(pa.string())),
                    "near_items": pa.array([sorted(c - {None}) for c in close],
                                           pa.list_(pa.string()))})

    return index.mapInArrow(run, f"document long, key {kind}, n_words long, hits array<struct<from:int,to:int>>, "
                                 "items array<string>, near_items array<string>")


def covered(hits: Column) -> Column:
    """Number of words inside at least one of the hits."""
    start = F.struct(F.lit(0).cast("long").alias("n"), F.lit(0).alias("end"))

    def add(done: Column, hit: Column) -> Column:
        new = F.greatest(F.lit(0), hit["to"] - F.greatest(hit["from"], done["end"]))
        return F.struct((done["n"] + new).alias("n"), F.greatest(done["end"], hit["to"]).alias("end"))

    return F.aggregate(F.array_sort(hits), start, add, lambda done: done["n"])


def _joined(hits: Column) -> Column:
    """Sorted hits with those that touch or overlap made one."""
    def add(done: Column, hit: Column) -> Column:
        last = F.get(done, F.size(done) - 1)
        longer = F.struct(last["from"].alias("from"), F.greatest(last["to"], hit["to"]).alias("to"))
        return F.when(last["to"] >= hit["from"], F.concat(
            F.slice(done, 1, F.greatest(F.lit(0), F.size(done) - 1)), F.array(longer))).otherwise(
            F.concat(done, F.array(hit)))

    return F.aggregate(F.array_sort(hits), F.array().cast("array<struct<from:int,to:int>>"), add)


def search(index: DataFrame, items: DataFrame, item: str = "item_id", text: str = "text") -> DataFrame:
    """``key``, ``n_words``, ``hits`` (word spans), ``items`` and ``near_items`` per document.

    A benchmark of any size is searched in passes of bounded text over the index,
    which has to be stored when there are several: they are merged by the
    documents' places in it.
    """
    wanted = items.select(F.col(item).cast("string").alias("item"), F.col(text).alias("text"))
    chars = wanted.agg(F.sum(F.length("text"))).first()[0] or 0
    passes = chars // PASS_CHARS + 1
    found = None
    for p in range(passes):
        rows = wanted.filter(F.pmod(F.xxhash64("text"), F.lit(passes)) == p).collect()
        part = _search_pass(index, [tuple(r) for r in rows])
        found = part if found is None else found.union(part)
    if passes == 1:
        return found.drop("document")
    return found.groupBy("document").agg(
        F.first("key").alias("key"), F.first("n_words").alias("n_words"),
        _joined(F.flatten(F.collect_list("hits"))).alias("hits"),
        *[F.array_sort(F.array_distinct(F.flatten(F.collect_list(c)))).alias(c) for c in ("items", "near_items")],
    ).drop("document")


def contaminated(n_hit: Column, n_words: Column) -> Column:
    """A document is contaminated when at least a twentieth of its words are benchmark text."""
    return (n_hit > 0) & (20 * n_hit >= n_words)


def contamination_report(spark: SparkSession, location: str) -> DataFrame:
    """How much of each document is benchmark text, and from which items."""
    index = stored(build_index(spark.read.parquet(f"{location}/documents.parquet")), "phrase-index")
    found = search(index, spark.read.parquet(f"{location}/benchmark.parquet"))
    n_hit = covered(F.col("hits"))
    return found.select(
        F.col("key").alias("doc_id"), "n_words", n_hit.alias("n_hit"),
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join(F.array_sort("items"), ","), 256).alias("items_sha256"),
        contaminated(n_hit, F.col("n_words")).alias("contaminated"),
        F.size("near_items").cast("long").alias("n_near_items"))
