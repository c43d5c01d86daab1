"""Spark session settings and shared storage locations.

The jobs rely on a few session settings: a UTC session clock (source
timestamps carry no zone), ANSI arithmetic, adaptive execution with skew
handling, and Parquet timestamps without a zone read as ``TIMESTAMP_NTZ``.

Lineage is cut by writing tables or checkpointing into the shared folder the
cluster names in ``spark.checkpoint.dir``.  Only a local session without that
setting gets a private scratch folder.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

SESSION_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.parquet.inferTimestampNTZ.enabled": "true",
    "spark.sql.parquet.filterPushdown": "true",
    # The planner broadcasts a side below this size; the jobs give no hints.
    "spark.sql.autoBroadcastJoinThreshold": str(32 * 1024 * 1024),
}

WAREHOUSE_SETTING = "spanwright.warehouse.dir"


def build_session(master: str | None = None, app_name: str = "spanwright",
                  shuffle_partitions: int | None = None) -> SparkSession:
    """Return a session with the settings the jobs expect.

    On a cluster leave ``master`` as None so the launcher decides.  Every stage
    uses the same ``shuffle_partitions``: choose about one for each GiB of
    extracts; adaptive execution merges those that stay small.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    builder = builder.config("spark.ui.enabled", "false")
    for key, value in SESSION_SETTINGS.items():
        builder = builder.config(key, value)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    spark = builder.getOrCreate()
    apply_settings(spark)
    return spark


def apply_settings(spark: SparkSession) -> None:
    """Apply the runtime SQL settings to an existing session."""
    for key, value in SESSION_SETTINGS.items():
        spark.conf.set(key, value)


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session.

    A local session without one gets a fresh private folder; a cluster
    session must name a shared folder in ``spark.checkpoint.dir``.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get(
        "spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir must name a shared folder on a cluster")
        configured = tempfile.mkdtemp(prefix="spanwright-checkpoint-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def warehouse_dir(spark: SparkSession) -> str:
    """Root folder of the conformed, published and run-log tables.

    ``spanwright.warehouse.dir`` wins; otherwise a folder beside the
    session's checkpoints.
    """
    configured = spark.conf.get(WAREHOUSE_SETTING, None)
    if configured:
        return configured.rstrip("/")
    base = checkpoint_dir(spark).rstrip("/")
    path = f"{base}/spanwright-warehouse"
    spark.conf.set(WAREHOUSE_SETTING, path)
    return path


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new, unique folder name under the checkpoint folder for one run."""
    return f"{checkpoint_dir(spark).rstrip('/')}/{name}-{uuid.uuid4().hex[:12]}"
