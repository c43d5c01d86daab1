"""Continuous versions of the member snapshot, the span table and the placeholder counts.

Source extracts arrive as Parquet files in a folder.  Each stream applies the
same row-level rules as the batch builders, then a streaming aggregate whose
result does not depend on arrival order or batching:

* member snapshot: the greatest (has start, start, version key) per member,
  which is the batch pick (latest start, NULL last, then highest key);
* spans: independent column maxima per span key, so a late closed row
  replaces an open end;
* placeholder counts: a count per placeholder date.

Aggregation state lives in the checkpoint; each micro-batch's changed keys
are appended to a keyed log (see ``keyed_log``), so a restart from the same
checkpoint neither loses nor doubles rows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from spanwright.functions import columns as C
from spanwright.functions import predicates as P
from spanwright.plans import entities as E
from spanwright.sources.tables import source_schema
from spanwright.streaming import keyed_log

MEMBER_STREAM_COLUMNS = ["member_identifier", "source_member_version_key", "member_status_code",
                         "hcp_number"]
SPAN_STREAM_COLUMNS = E.SPAN_KEY + ["member_benefit_plan_end_date", "source_member_version_key"]

MEMBER_TABLE = ("member_identifier string, source_member_version_key bigint, "
                "member_status_code string, hcp_number string")
SPAN_TABLE = ("member_identifier string, benefit_plan_identifier string, "
              "member_benefit_plan_start_date date, member_benefit_plan_end_date date, "
              "source_member_version_key bigint")
SENTINEL_TABLE = "sentinel_value date, rows bigint"

# Micro-batches between snapshots of a stream's table.
COMPACT_EVERY = 20


def read_stream(spark: SparkSession, location: str, table: str,
                files_per_batch: int | None = None) -> DataFrame:
    """Stream one extract from a folder: ``<table>*.parquet``, each a file or a folder of files."""
    reader = spark.readStream.schema(source_schema(table))
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(f"{location}/{table}*.parquet")


def _run(df: DataFrame, writer, checkpoint: str, name: str, mode: str = "update") -> StreamingQuery:
    query = (df.writeStream.outputMode(mode).foreachBatch(writer)
             .option("checkpointLocation", checkpoint).queryName(name)
             .trigger(availableNow=True).start())
    query.awaitTermination()
    return query


# --- member snapshot ---------------------------------------------------------------------

def member_snapshot_updates(stream: DataFrame, as_of: dt.date) -> DataFrame:
    """Per member, the best staged version seen so far."""
    staged = E.stage_members(stream, as_of)
    best = F.max(F.struct(
        F.col("enrollment_start_date").isNotNull().alias("has_start"),
        F.col("enrollment_start_date"),
        F.col("source_member_version_key"),
        F.col("member_status_code"),
        F.col("hcp_number"))).alias("best")
    picked = staged.groupBy("member_identifier").agg(best)
    return picked.select("member_identifier", "best.source_member_version_key",
                         "best.member_status_code", F.col("best.hcp_number").alias("raw_hcp"))


def member_snapshot_writer(log_path: str, hcp: DataFrame, compact_every: int = COMPACT_EVERY):
    """Appends changed members, with HCP numbers the dimension does not know nulled."""
    known = hcp.select(F.col("hcp_number").alias("__known"))

    def transform(batch: DataFrame) -> DataFrame:
        out = batch.join(known, batch["raw_hcp"] == known["__known"], "left")
        return out.select("member_identifier", "source_member_version_key", "member_status_code",
                          F.when(F.col("__known").isNotNull(), F.col("raw_hcp")).alias("hcp_number"))

    return keyed_log.upsert_writer(log_path, transform, ["member_identifier"],
                                   StructType.fromDDL(MEMBER_TABLE), compact_every)


def run_member_snapshot(spark: SparkSession, source_dir: str, hcp: DataFrame, log_path: str,
                        checkpoint: str, as_of: dt.date, files_per_batch: int | None = None,
                        compact_every: int = COMPACT_EVERY) -> DataFrame:
    """Process every member-version file that has arrived; return the current snapshot."""
    updates = member_snapshot_updates(read_stream(spark, source_dir, "member_version",
                                                  files_per_batch), as_of)
    _run(updates, member_snapshot_writer(log_path, hcp, compact_every), checkpoint,
         "member_snapshot")
    return current_member_snapshot(spark, log_path)


def current_member_snapshot(spark: SparkSession, log_path: str) -> DataFrame:
    return keyed_log.current(spark, log_path, ["member_identifier"],
                             StructType.fromDDL(MEMBER_TABLE))


# --- span upsert ---------------------------------------------------------------------------

def plan_span_updates(stream: DataFrame, members: DataFrame) -> DataFrame:
    """Per span key of snapshot members, the column maxima seen so far."""
    staged = E.stage_spans(stream)
    staged = staged.join(members.select("member_identifier"), "member_identifier", "left_semi")
    return staged.groupBy(*E.SPAN_KEY).agg(
        F.max("member_benefit_plan_end_date").alias("member_benefit_plan_end_date"),
        F.max("source_member_version_key").alias("source_member_version_key"))


def run_plan_span_upsert(spark: SparkSession, source_dir: str, members: DataFrame, log_path: str,
                         checkpoint: str, files_per_batch: int | None = None,
                         compact_every: int = COMPACT_EVERY) -> DataFrame:
    """Merge every plan-selection file that has arrived into the span table; return it."""
    updates = plan_span_updates(read_stream(spark, source_dir, "plan_selection", files_per_batch),
                                members)
    writer = keyed_log.upsert_writer(log_path, None, E.SPAN_KEY, StructType.fromDDL(SPAN_TABLE),
                                     compact_every)
    _run(updates, writer, checkpoint, "plan_span_upsert")
    return current_plan_spans(spark, log_path)


def current_plan_spans(spark: SparkSession, log_path: str) -> DataFrame:
    return keyed_log.current(spark, log_path, E.SPAN_KEY, StructType.fromDDL(SPAN_TABLE))


# --- placeholder counts -----------------------------------------------------------------------

def sentinel_count_updates(stream: DataFrame) -> DataFrame:
    """Running count of each placeholder plan end date over live rows."""
    d = C.as_date("member_plan_end_date")
    live = stream.filter(P.not_deleted()).select(d.alias("sentinel_value"))
    return (live.filter(C.is_placeholder_date("sentinel_value"))
            .groupBy("sentinel_value").agg(F.count(F.lit(1)).alias("rows")))


def run_sentinel_counts(spark: SparkSession, source_dir: str, log_path: str, checkpoint: str,
                        files_per_batch: int | None = None,
                        compact_every: int = COMPACT_EVERY) -> DataFrame:
    updates = sentinel_count_updates(read_stream(spark, source_dir, "plan_selection",
                                                 files_per_batch))
    writer = keyed_log.upsert_writer(log_path, None, ["sentinel_value"],
                                     StructType.fromDDL(SENTINEL_TABLE), compact_every)
    _run(updates, writer, checkpoint, "sentinel_counts")
    return current_sentinel_counts(spark, log_path)


def current_sentinel_counts(spark: SparkSession, log_path: str) -> DataFrame:
    return keyed_log.current(spark, log_path, ["sentinel_value"],
                             StructType.fromDDL(SENTINEL_TABLE))
