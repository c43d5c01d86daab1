"""Toxicity scores from subword embeddings averaged into a linear softmax.

A word is the bag of itself and its character n-grams, each with a hashed
embedding; a text is the average over all its words, and a linear softmax turns
that into a score.  Embeddings and classifier are trained together in numpy.
Misspellings share most n-grams with the words they distort, so they score
alike without having been seen.

The model is fitted on at most ``SAMPLE`` documents of each label.  Since text
vectors are averages and the softmax is linear, a trained n-gram adds a fixed
amount to the score; scoring sums these amounts over all words of a whole text.
A null or empty text scores what the classifier gives an empty average.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from functools import lru_cache

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spanwright.llm.samples import fold, labelled_sample
from spanwright.llm.words import Memo, with_results

SAMPLE = 1500
BUCKETS = 1 << 17
SIZE = 8
NGRAMS = (4, 5)
# Small samples are read more often, so that every fit makes as many steps.
STEPS = 1000
BATCH = 16
RATE = 1.0
# N-grams of fewer sampled documents carry no weight: they would only learn label noise.
SEEN = 8
_WORD = re.compile(r"[^\W\d_]+")


def subwords(word: str) -> set[int]:
    """Buckets of a word and of its character n-grams."""
    marked = f"<{word}>"
    grams = {marked} | {marked[i:i + n] for n in NGRAMS for i in range(len(marked) - n + 1)}
    return {xxhash.xxh3_64_intdigest(g) % BUCKETS for g in grams}


def _bag(text: str, memo: Memo) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of a text and their weights, which add up to 1."""
    counts = Counter(_WORD.findall(text.lower()))
    if not counts:
        return np.empty(0, np.int64), np.empty(0)
    parts = [memo[w] for w in counts]
    sizes = np.array([len(p) for p in parts])
    each = np.array(list(counts.values())) / sizes / sum(counts.values())
    buckets, place = np.unique(np.concatenate(parts), return_inverse=True)
    return buckets, np.bincount(place, np.repeat(each, sizes))


def fit(samples: list[tuple[int, str]], seed: int = 7) -> tuple[np.ndarray, float]:
    """Score weight of every bucket and the bias, learned from (label, text) pairs."""
    memo = Memo(lambda word: np.array(sorted(subwords(word)), np.int64))
    bags = [(_bag(text, memo), int(label)) for label, text in samples]
    seen = np.zeros(BUCKETS, np.int64)
    for (buckets, _), _ in bags:
        seen[buckets] += 1
    bags = [((b[seen[b] >= SEEN], w[seen[b] >= SEEN]), y) for (b, w), y in bags]
    rng = np.random.default_rng(seed)
    vectors = rng.normal(0, 0.1, (BUCKETS, SIZE)) * (seen >= SEEN)[:, None]
    top, bias = rng.normal(0, 0.1, (SIZE, 2)), np.zeros(2)
    squares, top_squares, bias_squares = np.full(BUCKETS, 1e-8), np.full(top.shape, 1e-8), np.full(2, 1e-8)
    batches = max(1, len(bags) // BATCH)
    for _ in range(STEPS // batches + 1):
        for batch in np.array_split(rng.permutation(len(bags)), batches):
            rows = [bags[i] for i in batch]
            sizes = [len(b) for (b, _), _ in rows]
            if not sum(sizes):
                continue
            buckets = np.concatenate([b for (b, _), _ in rows])
            weights = np.concatenate([w for (_, w), _ in rows])
            of, labels = np.repeat(np.arange(len(rows)), sizes), np.array([y for _, y in rows])
            picked = vectors[buckets] * weights[:, None]
            mean = np.stack([np.bincount(of, picked[:, k], len(rows)) for k in range(SIZE)], axis=1)
            scores = mean @ top + bias
            chance = np.exp(scores - scores.max(axis=1, keepdims=True))
            chance /= chance.sum(axis=1, keepdims=True)
            error = (chance - np.eye(2)[labels]) / len(rows)
            back = (error @ top.T)[of] * weights[:, None]
            used, place = np.unique(buckets, return_inverse=True)
            step = np.stack([np.bincount(place, back[:, k]) for k in range(SIZE)], axis=1)
            squares[used] += (step ** 2).mean(axis=1)
            vectors[used] -= RATE * step / np.sqrt(squares[used])[:, None]
            down, down_bias = mean.T @ error, error.sum(axis=0)
            top_squares += down ** 2
            bias_squares += down_bias ** 2
            top -= RATE * down / np.sqrt(top_squares)
            bias -= RATE * down_bias / np.sqrt(bias_squares)
    return (vectors @ (top[:, 1] - top[:, 0])).astype(np.float32), float(bias[1] - bias[0])


class Scorer:
    """Scores texts with a fitted model; a word's share is looked up once known."""

    def __init__(self, weights: bytes, bias: float) -> None:
        self.weights, self.bias = np.frombuffer(weights, np.float32).tolist(), bias
        self.words = Memo(self._word)

    def _word(self, word: str) -> float:
        buckets = subwords(word.lower())
        return math.fsum(map(self.weights.__getitem__, buckets)) / len(buckets)

    def score(self, text: str) -> float:
        words = _WORD.findall(text)
        mean = sum(map(self.words.__getitem__, words)) / len(words) if words else 0.0
        return float(1 / (1 + np.exp(-np.clip(mean + self.bias, -60, 60))))


@lru_cache(maxsize=2)
def scorer(weights: bytes, bias: float) -> Scorer:
    return Scorer(weights, bias)


def score(documents: DataFrame, model: tuple[np.ndarray, float], text: str = "text") -> DataFrame:
    """``documents`` with the ``score`` (0 to 1) of every whole text."""
    weights, bias = model[0].tobytes(), model[1]

    def make():
        fitted = scorer(weights, bias).score
        return lambda texts: [pa.array([fitted(t) for t in texts], pa.float64())]

    return with_results(documents, text, "score double", make)


def toxicity_report(spark: SparkSession, location: str) -> DataFrame:
    """Toxicity of every document; a fifth of the labels is held out from learning."""
    documents = spark.read.parquet(f"{location}/documents.parquet")
    labels = spark.read.parquet(f"{location}/labels.parquet").filter(fold("doc_id", 5) != 0)
    model = fit(labelled_sample(documents, labels, "toxic", SAMPLE))
    return score(documents.select("doc_id", "text"), model).select(
        "doc_id", (fold("doc_id", 5) == 0).alias("held_out"), "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"))
