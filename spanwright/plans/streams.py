"""Streaming jobs over a folder of extracts: each runs its stream to completion.

Every call uses a new log folder and checkpoint under the session's
checkpoint folder; ``spanwright.streaming.enrollment`` takes explicit folders
for streams that are restarted from their checkpoint.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from spanwright import session as S
from spanwright.plans.model import DEFAULT_DATE, EnrollmentModel
from spanwright.streaming import enrollment as ST

ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def _prepare(spark: SparkSession) -> None:
    """Keep large aggregation state in RocksDB unless the session chose a provider."""
    key = "spark.sql.streaming.stateStore.providerClass"
    current = spark.conf.get(key, None)
    if not current or current.endswith("HDFSBackedStateStoreProvider"):
        spark.conf.set(key, ROCKSDB_PROVIDER)


def stream_member_snapshot(spark: SparkSession, location: str) -> DataFrame:
    """Member snapshot maintained from a stream of member-version files."""
    _prepare(spark)
    model = EnrollmentModel.at(spark, location, DEFAULT_DATE)
    run = S.scratch_path(spark, "member-snapshot")
    return ST.run_member_snapshot(spark, location, model.hcp, f"{run}/table", f"{run}/checkpoint",
                                  DEFAULT_DATE)


def stream_plan_span_upsert(spark: SparkSession, location: str) -> DataFrame:
    """Span table upserted from a stream of plan-selection files."""
    _prepare(spark)
    model = EnrollmentModel.at(spark, location, DEFAULT_DATE)
    run = S.scratch_path(spark, "plan-span-upsert")
    return ST.run_plan_span_upsert(spark, location, model.member, f"{run}/table",
                                   f"{run}/checkpoint")


def stream_sentinel_counts(spark: SparkSession, location: str) -> DataFrame:
    """Running counts of placeholder plan end dates from a stream of plan-selection files."""
    _prepare(spark)
    run = S.scratch_path(spark, "sentinel-counts")
    return ST.run_sentinel_counts(spark, location, f"{run}/table", f"{run}/checkpoint")


REFERENCE_SQL: dict[str, str] = {
}
