"""Joining near-equal documents by the Jaccard similarity of their word shingles.

By default two documents link when at least 90 % of the distinct 3-word shingles
in either are in both; ``Rule`` sets other figures.  The join is exact:

1. All documents exchange packed shingle hashes, which gives every shingle its
   document count.  A document with too many shingles of its own drops out.
2. Documents with equal sets are taken together and one of them stands for all.
3. A set's shingles are ordered from rare to frequent.  A prefix long enough
   that a partner cannot lack all of it is indexed: rare shingles one by one,
   frequent ones in combinations of two, which few sets share by chance.  The
   prefix is extended so that a partner must still share one whole combination;
   classes by hash keep the combinations linear in the prefix.
4. Sets that share an index entry are verified on their whole sets.  First each
   is compared with leaders of its entries; only sets not yet known to be
   connected are compared further, and those once, so a large group of near copies
   is never paired up, and no link that joins two groups is missed.  Bitmaps of the sets
   turn away most pairs first: a shingle that one set lacks flips one bit, so
   two sets differ by at least as many shingles as their bitmaps do by bits.

Letters A to Z are lower-cased; words are separated by ASCII white space.  A
text shorter than a shingle is one; a null or empty text has none and
links with nothing.  A document without an id stays by itself.
"""

from __future__ import annotations

import math
from itertools import combinations
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from spanwright.llm import chunks as C
from spanwright.llm.tables import stored
from spanwright.llm.words import int_lists

# Shingles in at least 2^6 documents are indexed in combinations of two.
FREQUENT = 6
SINGLES_BELOW = 20
# Leaders that a set is compared with in each later round.
LEADERS = 8
# First entries that a set carries, to meet each other set once.
FIRSTS = 12
# 64-bit words in a set's bitmap.
BITMAP = 8
FACTS = ["n", "alone", *[f"bits{i}" for i in range(BITMAP)]]


class Rule(NamedTuple):
    """When two documents link: words in a shingle, and percent of all shingles in common."""

    words: int = 3
    percent: int = 90

    @property
    def level(self) -> float:
        """Sets this close in logarithm of size can link; each is indexed for two size levels."""
        return math.log(100 / self.percent * 1.001)


def shingles(text: str | None, size: int) -> np.ndarray:
    """Sorted distinct hashes of a text's shingles."""
    hashes = C.word_hashes((text or "").encode().lower().split())
    return np.unique(C.rolling(hashes, max(1, min(size, len(hashes)))))


def index_entries(ordered: np.ndarray, rare: int, rule: Rule) -> np.ndarray:
    """Hashes under which a set is indexed.

    ``ordered`` holds its shingles, rare to frequent; the first ``rare`` ones
    are indexed alone.  A partner lacks at most the share of the set that the rule
    leaves open, so entries that survive any such loss are enough.
    """
    needed = len(ordered) * (100 - rule.percent) // 100 + 1
    if rare >= needed:
        return ordered[:needed]
    entries = ordered[:rare].tolist()
    frequent = ordered[rare:]
    needed -= rare
    own_level = int(math.log(len(ordered)) / rule.level)
    for level in (own_level, own_level + 1):
        size = math.exp(level * rule.level)
        if size < SINGLES_BELOW:
            entries += frequent[:needed].tolist()
            continue
        # A class of m shingles still holds a pair after the loss of m - 2.
        of = (frequent >> np.uint64(7)) % np.uint64(int(size * (100 - rule.percent) / 400) + 1)
        new = np.zeros(len(of), np.int64)
        new[np.unique(of, return_index=True)[1]] = 1
        enough = np.arange(1, len(of) + 1) - np.cumsum(new) >= needed
        length = int(np.argmax(enough)) + 1 if enough.any() else len(of)
        for c in np.unique(of[:length]):
            for a, b in combinations(frequent[:length][of[:length] == c].tolist(), 2):
                entries.append(xxhash.xxh3_64_intdigest(b"%d %d %d" % (level, min(a, b), max(a, b))))
    return np.unique(np.array(entries, np.uint64))


def bitmap(hashes: np.ndarray) -> bytes:
    """One bit for each of 512 classes of shingles: whether the set holds an odd number."""
    odd = np.bincount((hashes >> np.uint64(9)) % np.uint64(64 * BITMAP), minlength=64 * BITMAP) & 1
    return np.packbits(odd.astype(np.uint8)).tobytes()


def _sets(documents: DataFrame, key: str, text: str, rule: Rule) -> DataFrame:
    """``key``, ``n`` and, where a link is possible, the set with its index entries."""
    bits = C.range_bits(documents)
    dealt = C.in_chunks(documents, key, text)

    def held(group: tuple, table: pa.Table) -> pa.Table:
        own = [shingles(t, rule.words) for t in table.column("text").to_pylist()]
        short = C.shorten(np.sort(np.concatenate(own)), bits)
        parts = list(C.by_range(short, bits))
        return pa.table({
            "chunk": pa.array([group[0].as_py()] * len(parts), pa.int32()),
            "range": pa.array([r for r, _, _ in parts], pa.int32()),
            "keys": pa.array([C.low(short[a:b]) for _, a, b in parts], pa.binary())})

    def counted(table: pa.Table) -> pa.Table:
        sent = [np.frombuffer(k, "<u4") for k in table.column("keys").to_pylist()]
        known, counts = np.unique(np.concatenate(sent), return_counts=True)
        known, counts = known[counts > 1], np.log2(counts[counts > 1]).astype(np.uint8)
        back = [np.flatnonzero(C.contained(known, s)) for s in sent]
        return pa.table({
            "chunk": table.column("chunk"), "range": table.column("range"),
            "keys": pa.array([known[b].tobytes() for b in back], pa.binary()),
            "counts": pa.array([counts[b].tobytes() for b in back], pa.binary())})

    def candidates(group: tuple, table: pa.Table, answers: pa.Table) -> pa.Table:
        answers = answers.sort_by("range")
        known = C.whole(answers)
        counts = np.frombuffer(b"".join(answers.column("counts").to_pylist()), np.uint8)
        rows = {"n": [], "alone": [], "digest": [], "set": [], "entries": [], "bits": []}
        for t in table.column("text").to_pylist():
            own = shingles(t, rule.words)
            short = C.shorten(own, bits)
            shared = C.contained(short, known)
            alone = len(own) - int(shared.sum())
            rows["n"].append(len(own))
            rows["alone"].append(alone)
            if not len(own) or 100 * alone > (100 - rule.percent) * len(own):
                rows["digest"].append(None)
                rows["set"].append(b"")
                rows["entries"].append(b"")
                rows["bits"].append(b"")
                continue
            count = np.zeros(len(own), np.uint8)
            count[shared] = counts[np.searchsorted(known, short[shared])]
            order = np.argsort(count, kind="stable")
            rows["digest"].append(xxhash.xxh3_128_digest(own.tobytes()))
            rows["set"].append(own.tobytes())
            rows["bits"].append(bitmap(own))
            rows["entries"].append(
                index_entries(own[order], int((count < FREQUENT).sum()), rule).tobytes())
        return pa.table({
            "key": table.column("key"), "n": pa.array(rows["n"], pa.int64()),
            "alone": pa.array(rows["alone"], pa.int64()),
            "digest": pa.array(rows["digest"], pa.binary()),
            "set": int_lists(rows["set"], "<i8"), "entries": int_lists(rows["entries"], "<i8"),
            "bits": int_lists(rows["bits"], "<i8")})

    sent = dealt.groupBy("chunk").applyInArrow(held, "chunk int, range int, keys binary")
    answers = sent.groupBy("range").applyInArrow(
        counted, "chunk int, range int, keys binary, counts binary")
    kind = documents.schema[key].dataType.simpleString()
    return dealt.groupBy("chunk").cogroup(answers.groupBy("chunk")).applyInArrow(
        candidates, f"key {kind}, n long, alone long, digest binary, set array<long>, "
                    "entries array<long>, bits array<long>")


def _can_link(other: str, percent: int) -> Column:
    """Whether a set and the one in the columns ending in ``other`` may still link."""
    size, other_size = F.col("n"), F.col(f"n{other}")
    common = F.least(size - F.col("alone"), other_size - F.col(f"alone{other}"))
    differ = sum((F.bit_count(F.col(f"bits{i}").bitwiseXOR(F.col(f"bits{i}{other}")))
                  for i in range(BITMAP)), F.lit(0))
    needed = percent * (size + other_size)
    return ((100 + percent) * common >= needed) & (
        (100 + percent) * (size + other_size - differ) >= 2 * needed)


def _verified(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs ``a``, ``b`` whose whole sets are similar enough."""
    left = sets.select(F.col("key").alias("a"), F.col("set").alias("set_a"))
    right = sets.select(F.col("key").alias("b"), F.col("set").alias("set_b"))
    common = F.size(F.array_intersect("set_a", "set_b"))
    return pairs.join(left, "a").join(right, "b").filter(
        (100 + percent) * common >= percent * (F.size("set_a") + F.size("set_b"))).select("a", "b")


def _hook(labels: DataFrame, links: DataFrame) -> DataFrame:
    """Labels after one merge along the links: equal labels always mean connected."""
    of_a = labels.select(F.col("key").alias("a"), F.col("label").alias("la"))
    of_b = labels.select(F.col("key").alias("b"), F.col("label").alias("lb"))
    hooks = stored(links.join(of_a, "a").join(of_b, "b").filter("la != lb").groupBy(
        F.greatest("la", "lb").alias("label")).agg(F.min(F.least("la", "lb")).alias("to")), "hooks")
    for _ in range(3):
        labels = labels.join(hooks, "label", "left").select(
            "key", F.coalesce("to", "label").alias("label"))
    return stored(labels, "labels")


def _settled(labels: DataFrame, links: DataFrame) -> DataFrame:
    """Labels merged along the links until every link joins equal labels."""
    while True:
        merged = _hook(labels, links)
        if merged.join(labels, ["key", "label"], "left_anti").isEmpty():
            return merged
        labels = merged


def _unconnected_pairs(named: DataFrame, rule: Rule) -> DataFrame:
    """``a`` and ``b``: sets that share an entry, may link and are not known to be connected.

    Alike sets share hundreds of entries but should meet once.  Each carries its first few
    entries; two sets that find a common one there do not meet under any later entry.
    """
    between = named.groupBy("entry").agg(F.min("label").alias("least"), F.max("label").alias("most")).filter(
        "least != most").select("entry")
    left = stored(named.join(between, "entry"), "open-entries")
    firsts = left.groupBy("key").agg(F.slice(F.sort_array(F.collect_list("entry")), 1, FIRSTS).alias("first"))
    left = left.join(firsts, "key")
    other = left.select("entry", *[F.col(c).alias(f"{c}_b") for c in ("key", "label", "first", *FACTS)])
    met = F.array_min(F.array_intersect("first", "first_b")) < F.col("entry")
    return left.join(other, "entry").filter(
        (F.col("key") < F.col("key_b")) & (F.col("label") != F.col("label_b")) & _can_link("_b", rule.percent)
        & ~F.coalesce(met, F.lit(False))).select(F.col("key").alias("a"), F.col("key_b").alias("b")).distinct()


def near_equal_groups(documents: DataFrame, key: str = "doc_id",
                      text: str = "text", rule: Rule = Rule()) -> DataFrame:
    """``key``, ``n_shingles`` and ``component_id``, the smallest id reachable by links."""
    every = stored(_sets(documents, key, text, rule), "sets")
    possible = every.filter("digest is not null and key is not null")
    sets = stored(possible.groupBy("digest").agg(
        F.min("key").alias("key"),
        F.min_by(F.struct("n", "alone", "set", "entries", "bits"), "key").alias("s"),
    ).select("key", "digest", "s.*"), "distinct-sets")
    entries = sets.select("key", "n", "alone", *[F.col("bits")[i].alias(f"bits{i}") for i in range(BITMAP)],
                          F.explode("entries").alias("entry"))
    common = entries.groupBy("entry").count().filter("count > 1").select("entry")
    entries = stored(entries.join(common, "entry"), "entries")
    labels = sets.select("key", F.col("key").alias("label"))
    links = sets.select(F.col("key").alias("a"), F.col("key").alias("b")).limit(0)
    few = sets.count() // 2000
    linked, turn = few + 1, 0
    # Each set meets the leaders with which it shares most entries, until that adds next to nothing.  At first
    # all entries of a group of copies have one leader; later each entry has its own, so that a set meets many.
    while linked > few:
        order = F.col("key") if turn == 0 else F.xxhash64("key", "entry", F.lit(turn))
        named = entries.join(labels, "key")
        leaders = named.groupBy("entry").agg(F.min_by(F.struct(
            *[F.col(c).alias(f"{c}_b") for c in ("key", "label", *FACTS)]), order).alias("leader"))
        pairs = named.join(leaders.select("entry", "leader.*"), "entry").filter(
            (F.col("label") != F.col("label_b")) & _can_link("_b", rule.percent)).groupBy(
            F.col("key").alias("a"), F.col("key_b").alias("b")).count().withColumn("place", F.row_number().over(
                Window.partitionBy("a").orderBy(F.desc("count"), "b"))).filter(
            F.col("place") <= (LEADERS if turn else 1)).select("a", "b")
        found = stored(_verified(pairs, sets, rule.percent), "links")
        links = links.union(found)
        labels = _hook(labels, found)
        linked, turn = found.count(), turn + 1
    pairs = _unconnected_pairs(entries.join(labels, "key"), rule)
    labels = _settled(labels, stored(links.union(_verified(pairs, sets, rule.percent)), "links"))
    of_digest = sets.join(labels, "key").select("digest", "label")
    smallest = possible.select("key", "digest").join(of_digest, "digest").select("key", "label").distinct()
    return every.select("key", "n").join(smallest, "key", "left").select(
        F.col("key").alias(key), F.col("n").alias("n_shingles"),
        F.coalesce("label", "key").alias("component_id"))


def near_equal_report(spark: SparkSession, location: str) -> DataFrame:
    """The group of near-equal documents each document belongs to."""
    return near_equal_groups(spark.read.parquet(f"{location}/documents.parquet"))
