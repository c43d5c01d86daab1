"""Secret scanning with patterns and a linear-chain conditional random field.

Three patterns find assigned passwords and keys, access keys and long
hexadecimal strings.  A conditional random field adds what they miss: it tags
every white-space token as the beginning, inside or outside of a secret from
the token's shape, the words next to it and a feature of the whole text, and
the best tag sequence is decoded by Viterbi.  It learns from sampled texts in
which the patterns found something, and from the same findings wrapped at white
space, so that a key broken over lines is one secret.  Pattern findings always
stay; a tagged secret that reaches beyond them is listed as well.

Most tokens are ordinary words whose score for "outside" no neighbour can
outweigh.  Such a token is outside on every best path, so the sequence splits
there and only the stretches between are decoded step by step: the result is
that of decoding the whole text.

A null text counts as empty.  Positions are code points, ends exclusive.
"""

from __future__ import annotations

import re
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spanwright.llm.samples import near_lowest
from spanwright.llm.words import Memo, with_results

ASSIGN = re.compile(
    r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.A)
ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
HEX = re.compile(r"[0-9a-f]{24,}")
KINDS = ("assign", "access", "hex")

SAMPLE = 400
CONTEXT = 12
STEPS = 150
OUTSIDE, BEGIN, INSIDE = 0, 1, 2
_CORE = re.compile(r"[A-Za-z0-9+/_.=-]+")
_KEYWORD = re.compile(r"(?i)pass|secret|token|key|auth|credential|pwd")
SHAPES, NEIGHBOURS, FILES = 48, 6, 3


def base_spans(text: str) -> list[tuple[int, int, str]]:
    """(start, end, kind) of what the patterns find, by start and then kind."""
    found = [(m.start(), m.end(), 0) for m in ASSIGN.finditer(text) if len(m[2]) >= 6]
    found += [(m.start(), m.end(), 1) for m in ACCESS.finditer(text)]
    found += [(m.start(), m.end(), 2) for m in HEX.finditer(text)]
    return [(a, b, KINDS[k]) for a, b, k in sorted(found, key=lambda s: (s[0], s[2]))]


def shape(token: str) -> int:
    """Length class, mix of letters and digits, and variety of a token's characters."""
    core = max(_CORE.findall(token), key=len, default="")
    length = (len(core) >= 8) + (len(core) >= 16) + (len(core) >= 24)
    digits = any(c.isdigit() for c in core)
    lower, upper = any(c.islower() for c in core), any(c.isupper() for c in core)
    mix = 0 if not digits else 1 if not (lower or upper) else 2 if not (lower and upper) else 3
    varied = 2 * (len(set(core)) >= 8) + bool(re.search(r"[:=]\S", token))
    return (length * 4 + mix) * 3 + min(varied, 2)


def neighbour(token: str) -> int:
    """What a token says about the one next to it, whatever signs trail it."""
    token = token.rstrip("!?#$%&*\"'") or token
    if _KEYWORD.search(token):
        return 1 + (token[-1] in ":=")
    return 3 if token in ("=", ":", ":=", "=>") else 4 if not _CORE.search(token) else 5


def _features(token: str) -> bytes:
    return bytes((shape(token), neighbour(token)))


class Field:
    """Scores of a linear-chain conditional random field, and its decoder."""

    def __init__(self, shapes, before, earlier, after, files, moves) -> None:
        self.tables = [np.asarray(t, float) for t in (shapes, before, earlier, after, files)]
        self.moves = np.asarray(moves, float)
        self.memo = Memo(_features)

    def features(self, tokens: list[str], file: int) -> np.ndarray:
        """Shape, previous, second previous and next word, and text feature of every token."""
        own = np.frombuffer(b"".join(map(self.memo.__getitem__, tokens)), np.uint8).reshape(-1, 2)
        out = np.zeros((len(tokens), 5), np.intp)
        out[:, 0] = own[:, 0]
        out[1:, 1], out[2:, 2], out[:-1, 3] = own[:-1, 1], own[:-2, 1], own[1:, 1]
        out[:, 4] = file
        return out

    def scores(self, features: np.ndarray) -> np.ndarray:
        return sum(t[features[..., i]] for i, t in enumerate(self.tables))

    def decode(self, scores: np.ndarray) -> np.ndarray:
        """The best tag sequence."""
        over = scores[:, 1:] - scores[:, :1]
        # What the moves to and from a tag add at most over those of "outside"; at the ends one is missing.
        enter, leave = (self.moves - self.moves[:, :1])[:, 1:], (self.moves - self.moves[:1])[1:].T
        most_in, most_out = np.maximum(0, enter.max(axis=0)), np.maximum(0, leave.max(axis=0))
        may = np.pad((over + (most_in + most_out)).max(axis=1) >= 0, 1, constant_values=True)
        open_ = np.flatnonzero(may[1:-1])
        # Next to a token that is outside for certain, only the moves from or to "outside" count.
        gain = (np.where(may[open_, None], most_in, enter[OUTSIDE])
                + np.where(may[open_ + 2, None], most_out, leave[OUTSIDE]))
        open_ = open_[(over[open_] + gain).max(axis=1) >= 0]
        tags = np.zeros(len(scores), np.int8)
        if len(open_):
            for run in np.split(open_, np.flatnonzero(np.diff(open_) > 1) + 1):
                first, last = max(run[0] - 1, 0), min(run[-1] + 2, len(scores))
                tags[first:last] = self._viterbi(scores[first:last], first < run[0], last > run[-1] + 1)
        return tags

    def _viterbi(self, scores: np.ndarray, fixed_first: bool, fixed_last: bool) -> np.ndarray:
        """Best tags of a stretch; a fixed end is known to be outside."""
        best, back = scores[0].tolist(), []
        if fixed_first:
            best[1:] = [-np.inf] * 2
        into = self.moves.T.tolist()
        # Plain numbers: arrays of three values cost far more than they save.
        for row in scores[1:].tolist():
            o, b, i = best
            way = []
            for tag, (from_o, from_b, from_i) in enumerate(into):
                x, y, z = o + from_o, b + from_b, i + from_i
                last = (OUTSIDE if x >= z else INSIDE) if x >= y else BEGIN if y >= z else INSIDE
                way.append(last)
                best[tag] = (x, y, z)[last] + row[tag]
            back.append(way)
        tags = [OUTSIDE if fixed_last else best.index(max(best))]
        for way in reversed(back):
            tags.append(way[tags[-1]])
        return np.array(tags[::-1], np.int8)

    def spans(self, text: str) -> list[tuple[int, int]]:
        """(start, end) of the secrets tagged in a text, without quotes and key names."""
        tokens = text.split()
        if not tokens:
            return []
        tags = self.decode(self.scores(self.features(tokens, file_feature(text))))
        if not tags.any():
            return []
        out: list[tuple[int, int]] = []
        at, joins = 0, False
        for i, token in enumerate(tokens):
            at = text.index(token, at)
            joins = joins and tags[i] == INSIDE
            if tags[i]:
                value = re.search(r"[:=]\S", token)
                core = max(_CORE.finditer(token, value.end() - 1 if value else 0),
                           key=lambda m: len(m[0]), default=None)
                if core:
                    begin, end = at + core.start(), at + core.end()
                    if joins:
                        out[-1] = (out[-1][0], end)
                    else:
                        out.append((begin, end))
                    joins = True
            at += len(token)
        return out


def file_feature(text: str) -> int:
    """Whether a text holds assignments, or braces and semicolons as code does."""
    return 2 if "{" in text or ";" in text else 1 if "=" in text else 0


def _wrapped(token: str, way: int) -> list[str]:
    """A token's secret as a key wrapped over lines: cut in half, or longer with a short last line."""
    core = max(_CORE.finditer(token), key=lambda m: len(m[0]))
    value = re.split(r"[:=](?=[^:=])", core[0])[-1]
    if len(value) < 16:
        return [token]
    before, after = token[:core.end() - len(value)], token[core.end():]
    if way % 4 > 1:
        # Keys in base 64 mix upper and lower case.
        value = "".join(c.upper() if i % 2 else c.lower() for i, c in enumerate(value))
    half = len(value) // 2
    lines = [value[:half], value[half:]] if way % 2 else [value] * (1 + way // 4 % 3) + [value[:half]]
    if not all(re.search("[0-9]", line) for line in lines):
        # Lines of letters alone would teach that long words are secrets.
        return [token]
    return [before + lines[0], *lines[1:-1], lines[-1] + after]


def _examples(texts: list[str], field: Field) -> tuple[np.ndarray, np.ndarray]:
    """Features and tags of the tokens around each finding, in rows of equal length."""
    features, tags = [], []
    for text in texts:
        tokens = text.split()
        if not tokens:
            continue
        starts, at = [], 0
        for token in tokens:
            at = text.index(token, at)
            starts.append(at)
            at += len(token)
        tag = np.zeros(len(tokens), np.int8)
        for _, end, _ in base_spans(text):
            tag[np.searchsorted(starts, end - 1, "right") - 1] = BEGIN
        own = field.features(tokens, file_feature(text))
        middles = [*np.flatnonzero(tag), len(tokens) // 2]
        for middle in middles:
            first = max(0, min(middle - CONTEXT, len(tokens) - 2 * CONTEXT))
            if first + 2 * CONTEXT <= len(tokens):
                features.append(own[first:first + 2 * CONTEXT])
                tags.append(tag[first:first + 2 * CONTEXT])
        for middle in middles[:-1]:
            lines = _wrapped(tokens[middle], len(features) // 2)
            first = max(0, min(middle - CONTEXT, len(tokens) + len(lines) - 1 - 2 * CONTEXT))
            if len(lines) > 1 and first + 2 * CONTEXT < len(tokens) + len(lines):
                near = slice(max(0, first - 2), first + 2 * CONTEXT + 1)
                broken = [*tokens[near.start:middle], *lines, *tokens[middle + 1:near.stop]]
                marks = [*tag[near.start:middle], BEGIN, *[INSIDE] * (len(lines) - 1), *tag[middle + 1:near.stop]]
                kept = slice(first - near.start, first - near.start + 2 * CONTEXT)
                features.append(field.features(broken, file_feature(text))[kept])
                tags.append(np.array(marks[kept], np.int8))
    return np.array(features), np.array(tags)


def fit(texts: list[str]) -> Field:
    """Maximum-likelihood scores from texts tagged by the patterns."""
    field = Field(np.zeros((SHAPES, 3)), *np.zeros((3, NEIGHBOURS, 3)), np.zeros((FILES, 3)), np.zeros((3, 3)))
    # Without examples, ordinary tokens are outside.
    field.tables[0][:, OUTSIDE] = 1.0
    features, tags = _examples(texts, field)
    if not len(features):
        return field
    rows, length = tags.shape
    sizes = [*map(np.zeros_like, field.tables), np.zeros((3, 3))]
    for _ in range(STEPS):
        scores, moves = field.scores(features), field.moves
        ahead, behind = np.zeros_like(scores), np.zeros_like(scores)
        ahead[:, 0] = scores[:, 0]
        for t in range(1, length):
            ahead[:, t] = scores[:, t] + np.logaddexp.reduce(ahead[:, t - 1, :, None] + moves, axis=1)
            b = length - 1 - t
            behind[:, b] = np.logaddexp.reduce(moves + (scores[:, b + 1] + behind[:, b + 1])[:, None], axis=2)
        total = np.logaddexp.reduce(ahead[:, -1], axis=1)
        error = np.eye(3)[tags] - np.exp(ahead + behind - total[:, None, None])
        pairs = np.exp(ahead[:, :-1, :, None] + moves + (scores + behind)[:, 1:, None] - total[:, None, None, None])
        steps = []
        for i, table in enumerate(field.tables):
            step = np.stack([np.bincount(features[..., i].ravel(), error[..., tag].ravel(), len(table))
                             for tag in range(3)], axis=1)
            steps.append(step / rows - 0.001 * table)
        seen = np.zeros((3, 3))
        np.add.at(seen, (tags[:, :-1].ravel(), tags[:, 1:].ravel()), 1)
        steps.append((seen - pairs.sum(axis=(0, 1))) / rows - 0.001 * moves)
        for values, size, step in zip([*field.tables, field.moves], sizes, steps):
            size += step ** 2
            values += 0.3 * step / np.sqrt(size + 1e-8)
    return field


@lru_cache(maxsize=2)
def _field(packed: bytes) -> Field:
    values = np.frombuffer(packed).reshape(-1, 3)
    ends = np.cumsum([SHAPES, NEIGHBOURS, NEIGHBOURS, NEIGHBOURS, FILES, 3])
    return Field(*np.split(values, ends[:-1]))


def learn(documents: DataFrame, text: str = "text", key: str = "doc_id") -> Field:
    """Fit the field on at most ``SAMPLE`` texts with findings, chosen by a hash of the key."""
    rows = documents.select(F.lit(1).alias("all"), F.col(key).alias("key"), F.col(text).alias("text"))
    found = F.col("text").rlike(
        r"(?i)(password|passwd|secret|token|api_?key)[\"']?\x20*[:=]|AKIA|[0-9a-f]{24}")
    few = near_lowest(rows.filter(found), "all", "key", SAMPLE)
    rows = rows.filter(few).filter(found).orderBy(F.xxhash64("key"), "text").limit(SAMPLE).collect()
    return fit([r.text for r in rows])


def secrets_of(text: str, field: Field) -> list[tuple[int, int, str]]:
    """(start, end, kind) of all findings: those of the patterns and what the field found beyond them."""
    found = base_spans(text)
    found += [(a, b, "tagged") for a, b in field.spans(text)
              if not any(start <= a and b <= end for start, end, _ in found)]
    return sorted(found, key=lambda s: (s[0], (*KINDS, "tagged").index(s[2])))


def _packed(field: Field) -> bytes:
    return np.concatenate([*field.tables, field.moves]).tobytes()


def scan(documents: DataFrame, field: Field, text: str = "text") -> DataFrame:
    """``documents`` with ``secrets``: (start, end, kind) of every finding in the whole text.

    ``kind`` is ``assign``, ``access``, ``hex`` or, for what only the field
    found as a whole, ``tagged``.
    """
    packed = _packed(field)
    span = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32()), ("kind", pa.string())]))

    def make():
        tagger = _field(packed)
        return lambda texts: [pa.array([
            [{"start": a, "end": b, "kind": k} for a, b, k in secrets_of(t, tagger)] for t in texts], span)]

    return with_results(documents, text, "secrets array<struct<start:int,end:int,kind:string>>", make)


def redact(documents: DataFrame, field: Field, text: str = "text", mark: str = "[SECRET]") -> DataFrame:
    """``documents`` with every secret in the text replaced by ``mark``."""
    packed = _packed(field)

    def without(text: str, tagger: Field) -> str:
        out, done = [], 0
        for start, end, _ in secrets_of(text, tagger):
            if start >= done:
                out += [text[done:start], mark]
            done = max(done, end)
        return "".join(out) + text[done:]

    def make():
        tagger = _field(packed)
        return lambda texts: [pa.array([without(t, tagger) for t in texts], pa.string())]

    return with_results(documents, text, f"`{text}` string", make)


def listed(secrets: Column) -> Column:
    """Findings as ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(secrets, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def secret_report(spark: SparkSession, location: str) -> DataFrame:
    """Secrets found in every document, by kind."""
    documents = spark.read.parquet(f"{location}/documents.parquet")
    found = scan(documents.select("doc_id", "text"), learn(documents)).drop("text")

    def count(kind: str) -> Column:
        return F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    base = F.filter("secrets", lambda s: s["kind"] != "tagged")
    return found.select(
        "doc_id", *map(count, KINDS),
        F.sha2(listed(base), 256).alias("base_sha256"), listed(F.col("secrets")).alias("spans"))
