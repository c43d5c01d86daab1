"""Exact copies, the manifest and the filter audit against brute force, on small rows with odd ones among them."""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter, defaultdict
from itertools import permutations

import numpy as np
import pytest

from spanwright.llm import exact_copies, filter_audit, manifest

SCHEMA = ("doc_id long, source string, lang string, n_chars long, text string, "
          "hash int, tree string, part int, digest int, pos string")
EXTRA = (1, "t", 2, 3, "p")


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


@pytest.fixture(scope="module")
def rows():
    """Null ids, groups, parts and texts, copies in other case, a repeated row and a repeated id."""
    rng = random.Random(5)
    texts = [None, "", "ABC def", "abc DEF", "Ünï", "ünï", "x $ y", " ".join(f"w{i}" for i in range(250)), "B " * 300]
    out = [(i, rng.choice(["a", "b", None]), rng.choice(["de", "en", "en", "en", None, "ф"]),
            rng.choice([None, 3, 40]), rng.choice(texts)) for i in range(150)]
    return [*out, out[7], (8, "a", "en", 1, "the same id again"), (None, "b", "lone", 2, "no id")]


@pytest.fixture(scope="module")
def documents(spark, rows):
    """Extra columns carry the names that the operators use for their own."""
    return spark.createDataFrame([(*r, *EXTRA) for r in rows], SCHEMA).repartition(4)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


@pytest.mark.parametrize("count, width", [(1, 1), (1, 10**12), (5, 5), (300, 1000), (2000, 1 << 40)])
def test_golomb_codes_round_trip(count, width):
    rng = random.Random(count)
    values = np.array(sorted(rng.sample(range(width), count)), np.int64)
    code = exact_copies.golomb_encode(values, width)
    assert exact_copies.golomb_decode(code, count, width).tolist() == values.tolist()
    assert len(code) <= count * (np.log2(width / count) + 3) / 8 + 2


def test_suspects_hold_every_row_with_a_copy(spark):
    rng = random.Random(1)
    hashes = [rng.getrandbits(63) for _ in range(500)]
    rows = [(i, i, h) for i, h in enumerate([*hashes, *hashes[:50], *hashes[:1] * 300])]
    found = {r.key for r in exact_copies.suspects(
        spark.createDataFrame(rows, "row long, key long, hash long")).collect()}
    copied = {h for h, n in Counter(h for _, _, h in rows).items() if n > 1}
    wanted = {i for i, _, h in rows if h in copied}
    assert wanted <= found and len(found) <= len(wanted) + 5


def test_exact_groups_equal_brute_force(rows, documents):
    def folded(text):
        return (text or "").encode().lower()

    groups = defaultdict(list)
    for r in rows:
        groups[folded(r[4])].append(r[0])
    expected = Counter()
    for r in rows:
        ids = groups[folded(r[4])]
        keep = max((i for i in ids if i is not None), default=None)
        expected[r[0], keep, len(ids), r[0] == keep, hashlib.sha256(folded(r[4])).hexdigest()] += 1
    got = exact_copies.exact_groups(documents).collect()
    assert Counter((r.doc_id, r.keep_id, r.group_size, r.kept, r.digest.hex()) for r in got) == expected


def levels(nodes):
    """All levels of a tree of pairs, leaves first."""
    out = [nodes]
    while len(out[-1]) > 1:
        out.append([sha("".join(out[-1][i:i + 2])) for i in range(0, len(out[-1]), 2)])
    return out


def beside(tree, place):
    """Siblings on the way up: hashes to the left and to the right at each level."""
    for level in tree[:-1]:
        first = place - place % 2
        yield "".join(level[first:place]), "".join(level[place + 1:first + 2])
        place //= 2


def test_manifest_equals_a_tree_built_by_hand(spark, rows, documents):
    def leaf(values):
        return sha("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))

    by_lang = defaultdict(list)
    for r in rows:
        by_lang[r[2]].append(((r[0] is not None, r[0] or 0), leaf(r), r))
    langs = sorted(by_lang, key=lambda lang: (lang is not None, (lang or "").encode()))
    trees = [levels([h for _, h, _ in sorted(by_lang[lang], key=lambda x: x[:2])]) for lang in langs]
    top = levels([tree[-1][0] for tree in trees])
    expected = Counter()
    for n, (lang, tree) in enumerate(zip(langs, trees)):
        for place, (_, own, row) in enumerate(sorted(by_lang[lang], key=lambda x: x[:2])):
            path = [*beside(tree, place), *beside(top, n)]
            # Made up for the test: every row whose length is 40 arrives with 41.
            result = leaf((*row[:3], 41, row[4])) if row[3] == 40 else own
            for left, right in path:
                result = sha(left + result + right)
            expected[row[0], own, tree[-1][0], top[-1][0], sha("".join(a + b for a, b in path)), result,
                     row[3] != 40] += 1
    received = documents.selectExpr("*", "if(n_chars = 40, 41, n_chars) as received")
    assert Counter(map(tuple, manifest.audit(received, {"n_chars": "received"}).collect())) == expected


def test_manifest_of_one_row_is_its_hash(spark):
    one = spark.createDataFrame([(1, "a", "en", 1, "x", 1)], "doc_id long, source string, lang string, n_chars long, "
                                                             "text string, now long")
    row = manifest.audit(one, {"n_chars": "now"}).first()
    assert row.leaf == row.subroot == row.root == row.folded_root and row.verified


def test_positional_counts_equal_bit_sums():
    rng = np.random.default_rng(2)
    for size in (0, 1, 2, 3, 100, 2187):
        words = rng.integers(0, 1 << 32, size, np.uint32)
        expected = [int(((words >> np.uint32(b)) & 1).sum()) for b in range(32)]
        assert filter_audit.positional_counts(words).tolist() == expected


def test_filter_interactions_equal_filters_applied_one_by_one(spark, rows, documents):
    labels = {i: (i % 3 == 0, i % 5 == 0) for i in range(0, 140, 2)}
    label_rows = [(i, int(good), int(toxic)) for i, (good, toxic) in labels.items()]
    smallest = {}
    for r in rows:
        if r[0] is not None:
            smallest[r[4] or ""] = min(r[0], smallest.get(r[4] or "", r[0]))
    judged = defaultdict(list)
    for r in rows:
        text = r[4] or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        failed = {name for name, fails in {
            "A": len(words) < 200, "B": 100 * len(set(words)) < 50 * len(words),
            "C": 100 * len(re.findall("[A-Z]", text)) > 2 * len(text), "D": re.search(r"[#$%&*|]", text),
            "E": r[0] is not None and smallest[text] < r[0]}.items() if fails}
        judged[r[1] or ""].append((failed, *labels.get(r[0], (False, False))))
    expected = {}
    for part, every in judged.items():
        removed_ever = Counter()
        for order in map("".join, permutations("ABCDE")):
            left = every
            for step, name in enumerate(order, 1):
                gone = [d for d in left if name in d[0]]
                left = [d for d in left if name not in d[0]]
                removed_ever[name] += len(gone)
                expected[part, order, step] = [
                    len(left), len(gone), sum(name in d[0] for d in every) - len(gone),
                    sum(d[0] == {name} for d in every), sum(d[1] for d in gone), sum(d[2] for d in gone)]
        for (of, order, step), values in expected.items():
            if of == part:
                values.append(removed_ever[order[step - 1]])
    got = filter_audit.interaction_report(
        documents, spark.createDataFrame(label_rows, "doc_id long, quality int, toxic int"))
    assert {tuple(r)[:3]: list(r)[3:] for r in got.collect()} == expected


def test_empty_tables_give_empty_results(spark, empty):
    assert exact_copies.exact_groups(empty).isEmpty()
    assert manifest.audit(empty.selectExpr("*", "n_chars as received"), {"n_chars": "received"}).isEmpty()
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert filter_audit.interaction_report(empty, labels).isEmpty()
