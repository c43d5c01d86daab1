"""Prepares a training corpus: ``run`` takes raw documents through all ``STAGES``.

A stage is a function of (spark, documents, folder of tables).  Each stage's
result is written as Parquet to the session's shared folder and read back as the
next one's documents, so a stage can be inspected and lost executors cost little.
All stages but the last return the columns of ``documents``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spanwright.llm import language, phrase_index, piece_encoding, secret_scan, set_join
from spanwright.llm.tables import stored


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without a recognisable language."""
    dictionaries = language.fit(docs, docs)
    return language.identify(docs, dictionaries).filter(~F.col("rejected")).select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of each group that shares 80 % of its 5-word shingles."""
    groups = set_join.near_equal_groups(docs, rule=set_join.Rule(words=5, percent=80))
    return docs.join(groups.filter("component_id < doc_id").select("doc_id"), "doc_id", "left_anti").select(
        docs.columns)


def drop_benchmark_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents of which a twentieth or more is benchmark text.

    Every row is judged by its own text, also when its id is null or repeated.
    """
    row = F.struct("doc_id", F.sha2("text", 256).alias("sha256"))
    index = stored(phrase_index.build_index(docs.withColumn("row", row), "row"), "phrase-index")
    found = phrase_index.search(index, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
    dirty = phrase_index.contaminated(phrase_index.covered(F.col("hits")), F.col("n_words"))
    return docs.withColumn("row", row).join(
        found.filter(dirty).select(F.col("key").alias("row")), "row", "left_anti").select(docs.columns)


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace passwords, keys and tokens inside texts."""
    return secret_scan.redact(docs, secret_scan.learn(docs)).withColumn(
        "n_chars", F.length("text").cast("long")).select(docs.columns)


def encode_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add the token ids of every text."""
    return piece_encoding.encode(docs, os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))


STAGES = [
    ("language identification", identify_language),
    ("near-duplicate removal", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_text),
    ("secret redaction", redact_secrets),
    ("piece encoding", encode_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
