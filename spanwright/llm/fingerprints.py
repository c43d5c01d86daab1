"""Homomorphic fingerprints of documents: sums of wide vectors hashed from paragraphs.

A paragraph (a line of the text) hashes to a vector of 72 components; a
document's fingerprint is the component-wise sum over its paragraphs modulo
powers of two.  Sums do not depend on order, so two documents with the same
paragraphs in any order have equal fingerprints, and a paragraph is inserted
or deleted by adding or subtracting its vector, without reading the rest.

Eight components are 32-bit words hashed from the whole paragraph: they decide
equality.  The other 64 count the one-bits of hashes of the paragraph's short
word runs; read as +1/-1 sums they estimate how much two documents share.

A null text counts as empty; an empty text is one empty paragraph.  Repeated
paragraphs count each time.  Everything is built from DataFrame functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Independent 64-bit hashes of a paragraph, each giving two 32-bit words.
EQUALITY_HASHES = 4
WORD_MODULUS = 1 << 32
# A run of up to six words starts at every word, so an inserted word changes only the runs around it.
# Unbroken strings are cut so that one cannot be the whole text.
WORD_RUN = r"(?=(\S{1,64}(?:\s{1,16}\S{1,64}){0,5}))\S{1,64}"
# Bit 0 and bit 32: one shift of a hash yields two counters in a single sum.
TWO_LANES = 0x0000000100000001
LANES = 32


def _words(line: Column, first: Column) -> list[Column]:
    """Sums of the 32-bit words hashed from whole paragraphs."""
    out = []
    for i in range(EQUALITY_HASHES):
        # The number comes first: it seeds the hash of the whole line.
        h = F.xxhash64(F.lit(i), line)
        for word in (F.shiftrightunsigned(h, 32), h.bitwiseAND(F.lit(WORD_MODULUS - 1))):
            out.append(F.sum(F.when(first, word).otherwise(F.lit(0))))
    return out


def fingerprints(documents: DataFrame, keys: list[str], text: str = "text") -> DataFrame:
    """One fingerprint per document: the key columns, ``words``, ``runs`` and ``n_runs``.

    ``keys`` identify a document and may hold further columns that depend on it.
    ``words`` (8 values below 2^32) decides equality; ``runs`` packs 64 counters
    two to a value and ``n_runs`` is the number of word runs counted.
    """
    named = [F.col(k).alias(f"k{i}") for i, k in enumerate(keys)]
    own = [f"k{i}" for i in range(len(keys))]
    lines = documents.select(
        *named, F.explode(F.split(F.coalesce(F.col(text), F.lit("")), "\n", -1)).alias("line"))
    runs = lines.select(
        *own, "line", F.posexplode_outer(F.regexp_extract_all("line", F.lit(WORD_RUN), F.lit(1))).alias(
            "pos", "run"))
    first = F.coalesce(F.col("pos"), F.lit(0)) == 0
    hashed = F.coalesce(F.when(F.col("run").isNotNull(), F.xxhash64("run")), F.lit(0))
    lanes = [F.sum(F.shiftright("h", j).bitwiseAND(F.lit(TWO_LANES))) for j in range(LANES)]
    words = _words(F.col("line"), first)
    summed = runs.withColumn("h", hashed).groupBy(*own).agg(
        *[w.alias(f"w{i}") for i, w in enumerate(words)],
        *[s.alias(f"s{j}") for j, s in enumerate(lanes)],
        F.count("run").alias("n_runs"))
    return summed.select(
        *[F.col(o).alias(k) for o, k in zip(own, keys)],
        F.array(*[F.col(f"w{i}") % F.lit(WORD_MODULUS) for i in range(len(words))]).alias("words"),
        F.array(*[F.col(f"s{j}") for j in range(LANES)]).alias("runs"),
        "n_runs")


def insert_words(words: Column, added: Column) -> Column:
    """Equality words of a document after the paragraphs behind ``added`` are inserted."""
    return F.zip_with(words, added, lambda a, b: (a + b) % F.lit(WORD_MODULUS))


def delete_words(words: Column, removed: Column) -> Column:
    """Equality words of a document after the paragraphs behind ``removed`` are deleted."""
    return F.zip_with(words, removed, lambda a, b: (a - b + F.lit(WORD_MODULUS)) % F.lit(WORD_MODULUS))


def digest(words: Column) -> Column:
    """The equality words as 64 hexadecimal digits."""
    return F.lower(F.array_join(F.transform(words, lambda w: F.lpad(F.hex(w), 8, "0")), ""))


def _signed(runs: Column, n_runs: Column) -> Column:
    """The 64 counters as +1/-1 sums: ones minus zeros."""
    low = F.transform(runs, lambda s: F.lit(2) * s.bitwiseAND(F.lit(WORD_MODULUS - 1)) - n_runs)
    high = F.transform(runs, lambda s: F.lit(2) * F.shiftright(s, 32) - n_runs)
    return F.transform(F.concat(low, high), lambda x: x.cast("double"))


def likeness(runs_a: Column, n_a: Column, runs_b: Column, n_b: Column) -> Column:
    """Estimated share of word runs in common, 0 to 1; two texts without words are alike.

    Twice the inner product over the sum of the squared lengths: exactly 1 for
    equal fingerprints, about 0 (standard error 0.12) for unrelated texts.
    """
    a, b = _signed(runs_a, n_a), _signed(runs_b, n_b)
    zero = F.lit(0.0)

    def dot(x: Column, y: Column) -> Column:
        return F.aggregate(F.zip_with(x, y, lambda p, q: p * q), zero, lambda s, v: s + v)

    lengths = dot(a, a) + dot(b, b)
    return (F.when((n_a == 0) & (n_b == 0), F.lit(1.0))
            .when((n_a == 0) | (n_b == 0) | (lengths == 0), zero)
            .otherwise(F.greatest(zero, F.least(F.lit(1.0), F.lit(2.0) * dot(a, b) / lengths))))


def revision_report(revisions: DataFrame) -> DataFrame:
    """Compare each document with its edited text and with the next document.

    ``revisions`` has one row per document: ``doc_id``, ``text``, ``edited_text``
    and ``next_id``.  Returns per document its length in code points, the
    SHA-256 of the edited text, both fingerprints and both likenesses.
    """
    text, edited = (F.coalesce(F.col(c), F.lit("")) for c in ("text", "edited_text"))
    versions = F.array(
        F.struct(F.lit(0).alias("version"), text.alias("text"), F.lit("").alias("sha256")),
        F.struct(F.lit(1).alias("version"), edited.alias("text"), F.sha2(edited, 256).alias("sha256")))
    stacked = revisions.select("doc_id", "next_id", F.inline(versions)).withColumn(
        "n_chars", F.length("text").cast("long"))
    prints = fingerprints(stacked, ["doc_id", "next_id", "version", "sha256", "n_chars"])
    # Read three times below: written once to the shared checkpoint folder.
    prints = prints.checkpoint()

    def side(version: int, key: str, prefix: str, *more: str) -> DataFrame:
        return prints.filter(F.col("version") == version).select(
            F.col("doc_id").alias(key), *more,
            *[F.col(c).alias(f"{prefix}_{c}") for c in ("words", "runs", "n_runs")])

    own = side(0, "doc_id", "own", "next_id", "n_chars")
    changed = side(1, "doc_id", "edited", "sha256")
    following = side(0, "next_id", "next")
    joined = own.join(changed, "doc_id").join(following, "next_id", "left")

    def alike(other: str) -> Column:
        return likeness(F.col("own_runs"), F.col("own_n_runs"),
                        F.col(f"{other}_runs"), F.col(f"{other}_n_runs"))

    return joined.select(
        "doc_id", "n_chars", F.col("sha256").alias("edited_sha256"),
        digest(F.col("own_words")).alias("fingerprint"),
        digest(F.col("edited_words")).alias("edited_fingerprint"),
        alike("edited").alias("near_edited"), alike("next").alias("near_next"))
