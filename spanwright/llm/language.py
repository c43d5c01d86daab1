"""Language identification by compression.

Every language has a zstandard dictionary of raw text.  A document is compressed
with each dictionary and gets the language that makes it smallest; it is
rejected when the runner-up comes close.  Long texts are compressed in pieces,
so that each piece leans on the dictionary and not on the text before it, and
the sizes are added up over the whole text.

Dictionaries are filled from at most ``SAMPLE`` documents of each language.
Texts that are null or hold no letter get ``und`` with score 0 and are rejected.
"""

from __future__ import annotations

import math
import re
from functools import lru_cache

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession

from spanwright.llm.samples import fold, labelled_sample
from spanwright.llm.words import with_results

SAMPLE = 64
DICTIONARY_BYTES = 32_000
PIECE = 2000
# Short matches tell languages apart: words share stems, not sentences.
SEARCH = zstandard.ZstdCompressionParameters(
    strategy=zstandard.STRATEGY_GREEDY, window_log=17, hash_log=15, chain_log=15, search_log=3,
    min_match=4, write_content_size=False)
# Share by which the runner-up must be larger.
MARGIN = 0.002
UNKNOWN = "und"
_OTHER = re.compile(r"[\W\d_]+")


def letters(text: str) -> bytes:
    """The words of a text in lower case: neither case nor signs belong to a language."""
    return _OTHER.sub(" ", text.lower()).strip().encode()


def fit(documents: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text",
        lang: str = "lang") -> dict[str, bytes]:
    """A dictionary for each language among ``labels`` (key and language of known documents)."""
    texts: dict[str, list[str]] = {}
    for label, sample in labelled_sample(documents, labels, lang, SAMPLE, key, text):
        texts.setdefault(label, []).append(sample)
    out = {}
    for label, samples in texts.items():
        share = DICTIONARY_BYTES // len(samples) + 1
        out[label] = b" ".join(letters(s)[:2 * share] for s in samples)[:DICTIONARY_BYTES]
    return out


class Classifier:
    """Compressors for a set of language dictionaries."""

    def __init__(self, dictionaries: tuple[tuple[str, bytes], ...]) -> None:
        self.compressors = []
        for label, content in dictionaries:
            data = zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
            data.precompute_compress(compression_params=SEARCH)
            self.compressors.append((label, zstandard.ZstdCompressor(
                compression_params=SEARCH, dict_data=data)))

    def classify(self, text: str) -> tuple[str, float, bool]:
        """(language, score, rejected) of a text."""
        raw = letters(text)
        # Fractions and raised digits are no letters, though they pass for word characters.
        if not self.compressors or not any(map(str.isalpha, text)):
            return UNKNOWN, 0.0, True
        pieces = [raw[i:i + PIECE] for i in range(0, len(raw), PIECE)]
        sizes = sorted((sum(len(c.compress(p)) for p in pieces), label)
                       for label, c in self.compressors)
        if len(sizes) == 1:
            return sizes[0][1], 1.0, False
        margin = 1 - sizes[0][0] / sizes[1][0]
        return sizes[0][1], 1 / (1 + math.exp(-30 * margin)), margin < MARGIN


@lru_cache(maxsize=2)
def classifier(dictionaries: tuple[tuple[str, bytes], ...]) -> Classifier:
    return Classifier(dictionaries)


def identify(documents: DataFrame, dictionaries: dict[str, bytes], text: str = "text") -> DataFrame:
    """``documents`` with ``lang_pred``, ``score`` (0 to 1) and ``rejected`` for every whole text."""
    frozen = tuple(sorted(dictionaries.items()))

    def make():
        known = classifier(frozen)

        def results(texts: list[str]) -> list[pa.Array]:
            found = [known.classify(t) for t in texts]
            return [pa.array([f[i] for f in found], kind)
                    for i, kind in enumerate((pa.string(), pa.float64(), pa.bool_()))]

        return results

    return with_results(documents, text, "lang_pred string, score double, rejected boolean", make)


def language_report(spark: SparkSession, location: str) -> DataFrame:
    """Predicted language of every document; a third of them is held out from learning."""
    documents = spark.read.parquet(f"{location}/documents.parquet")
    known = fit(documents, documents.filter(fold("doc_id", 3) != 1))
    return identify(documents.select("doc_id", "text"), known).withColumn("held_out", fold("doc_id", 3) == 1).select(
        "doc_id", "held_out", "lang_pred", "score", "rejected")
