"""Bounded samples are the rows of lowest key hash, and a classifier fitted on one tells held-out rows."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from spanwright.llm import toxicity
from spanwright.llm.samples import labelled_sample, near_lowest


def test_sample_holds_the_lowest_hashes_of_every_label(spark):
    rows = spark.range(6000).select(
        F.col("id").alias("doc_id"), F.concat(F.lit("text "), "id").alias("text"),
        F.when(F.col("id") % 500 == 0, "rare").when(F.col("id") % 7 != 0, "common").alias("label"))
    expected = []
    for label in ("common", "rare"):
        of = rows.filter(F.col("label") == label).orderBy(F.xxhash64("doc_id")).limit(50)
        expected += [(label, r.text) for r in of.orderBy("doc_id").collect()]
    assert labelled_sample(rows, rows, "label", 50) == expected
    passed = {r["label"]: r["count"] for r in
              rows.filter(near_lowest(rows, "label", "doc_id", 50)).groupBy("label").count().collect()}
    assert passed["rare"] == 12 and 50 <= passed["common"] < 250


def test_sample_of_nothing_is_empty(spark):
    rows = spark.createDataFrame([(1, None, "a"), (None, "x", "b")], "doc_id long, label string, text string")
    assert labelled_sample(rows, rows, "label", 5) == []


def test_toxicity_is_told_on_held_out_labels(spark):
    location = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    scored = toxicity.toxicity_report(spark, location).filter("held_out")
    labels = spark.read.parquet(f"{location}/labels.parquet").select("doc_id", "toxic").dropna()
    got = [(r.predicted, r.toxic) for r in scored.join(labels, "doc_id").collect()]
    toxic = [p for p, t in got if t == 1]
    clean = [p for p, t in got if t == 0]
    assert sum(toxic) > 0.6 * len(toxic) > 0 and sum(clean) < 0.1 * len(clean)
