"""A keyed table kept as an append-only log of micro-batch updates.

Each micro-batch writes the rows it changed into its own ``batch_id=N``
folder (overwriting only that folder, so a replayed batch is idempotent).
The current table is the newest row per key across the batches.  Writes cost
the size of the batch, not of the table; reads pick the newest row per key
with a partial per-task limit before their shuffle.

Every ``compact_every`` batches the writer also snapshots the current table
into ``_base/base_id=N`` (a hidden folder, skipped by plain folder reads).
Readers start from the newest complete snapshot and add only the batches
after it, so reads stay proportional to the table plus recent changes.
Nothing is deleted; older batches stay for audit and replay.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from spanwright.operators import relational as R
from spanwright.sources import sinks
from spanwright.sources.literal import empty_frame

BATCH = "batch_id"
BASE_FOLDER = "_base"
BASE = "base_id"


def append_batch(df: DataFrame, path: str, batch_id: int) -> None:
    """Write one micro-batch's changed rows into its own folder."""
    df.write.mode("overwrite").parquet(f"{path.rstrip('/')}/{BATCH}={batch_id}")


def _numbered(spark: SparkSession, folder: str, prefix: str) -> list[int]:
    """Numbers of the complete ``prefix=N`` sub-folders (those with a success marker)."""
    out = []
    for name in sinks.list_dirs(spark, folder):
        if name.startswith(f"{prefix}=") and sinks.exists(spark, f"{folder}/{name}/_SUCCESS"):
            out.append(int(name.split("=", 1)[1]))
    return sorted(out)


def current(spark: SparkSession, path: str, keys: Sequence[str], schema: StructType) -> DataFrame:
    """The newest row per key: the latest snapshot plus every batch written after it."""
    path = path.rstrip("/")
    bases = _numbered(spark, f"{path}/{BASE_FOLDER}", BASE)
    base_id = bases[-1] if bases else None
    batches = [b for b in _numbered(spark, path, BATCH) if base_id is None or b > base_id]
    frames = []
    if base_id is not None:
        frames.append(spark.read.schema(schema).parquet(f"{path}/{BASE_FOLDER}/{BASE}={base_id}")
                      .withColumn(BATCH, F.lit(base_id).cast("long")))
    if batches:
        with_batch = StructType(list(schema.fields) + [StructField(BATCH, LongType())])
        frames.append(spark.read.schema(with_batch).option("basePath", path)
                      .parquet(*[f"{path}/{BATCH}={b}" for b in batches]))
    if not frames:
        return empty_frame(spark, schema)
    log = frames[0] if len(frames) == 1 else frames[0].unionByName(frames[1])
    latest = R.keep_first(log, list(keys), [F.col(BATCH).desc()])
    return latest.drop(BATCH)


def snapshot(spark: SparkSession, path: str, keys: Sequence[str], schema: StructType,
             batch_id: int) -> None:
    """Write the current table as the snapshot taken after ``batch_id``."""
    path = path.rstrip("/")
    current(spark, path, keys, schema).write.mode("overwrite").parquet(
        f"{path}/{BASE_FOLDER}/{BASE}={batch_id}")


def upsert_writer(path: str, transform=None, keys: Sequence[str] | None = None,
                  schema: StructType | None = None, compact_every: int = 0):
    """A ``foreachBatch`` function that appends each batch (after ``transform``) to the log.

    With ``keys``, ``schema`` and ``compact_every`` set, every ``compact_every``-th
    batch is followed by a snapshot of the table.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        out = transform(batch) if transform is not None else batch
        append_batch(out, path, batch_id)
        if compact_every and keys and schema is not None and (batch_id + 1) % compact_every == 0:
            snapshot(batch.sparkSession, path, keys, schema, batch_id)
    return write
