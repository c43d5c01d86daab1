"""Merging of date intervals into continuous periods per entity (gaps and islands).

Intervals are ``[start, end)`` with a NULL end open.  Within an entity,
ordered by start, an interval opens a new period when it starts after the
greatest end of every interval before it (touching intervals chain).

The merge never puts one entity's intervals into a single task.  Intervals
are range-partitioned on (entity, start, ...), which cuts an entity holding
many intervals into contiguous chunks of bounded size.  Each chunk finds its
own gaps; a small table of per-chunk reaches (one row per entity and chunk)
carries the greatest end of the earlier chunks forward, so an interval starts
a period only if it clears both its chunk's running end and everything
before the chunk.  Period numbers are a per-chunk offset plus a running count
inside the chunk, and one partial aggregation per period gives its bounds.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spanwright.session import checkpoint_dir

OPEN_END = "9999-12-31"


def merge_periods(df: DataFrame, entity: str, start: str, end: str,
                  tie_breakers: Sequence[str] = (), chunks: int | None = None) -> DataFrame:
    """One row per continuous period: ``entity, period_start, period_end, spans``.

    ``period_end`` is the latest end, or NULL when any interval in it is open.
    ``chunks`` is the number of range partitions (default: the shuffle partitions).
    """
    spark = df.sparkSession
    checkpoint_dir(spark)
    chunks = chunks or int(spark.conf.get("spark.sql.shuffle.partitions"))
    reach_end = F.coalesce(F.col(end), F.lit(OPEN_END).cast("date"))
    order = [F.col(start), F.col(end).asc_nulls_last(), *[F.col(c) for c in tie_breakers]]

    rows = (df.select(entity, start, end, *tie_breakers)
            .repartitionByRange(chunks, F.col(entity), *order)
            .withColumn("__chunk", F.spark_partition_id())
            .withColumn("__row", F.monotonically_increasing_id()))
    # Chunk and row numbers are part of the data from here on; a checkpoint pins them,
    # and the row number makes the order total so every window pass sees the same order.
    rows = rows.checkpoint()
    order = [*order, F.col("__row")]

    in_chunk = Window.partitionBy(entity, "__chunk").orderBy(*order)
    before_in_chunk = in_chunk.rowsBetween(Window.unboundedPreceding, -1)
    rows = rows.withColumn("__local_reach", F.max(reach_end).over(before_in_chunk))

    per_chunk = rows.groupBy(entity, "__chunk").agg(F.max(reach_end).alias("__chunk_reach"))
    earlier = Window.partitionBy(entity).orderBy("__chunk").rowsBetween(
        Window.unboundedPreceding, -1)
    per_chunk = per_chunk.withColumn("__carry", F.max("__chunk_reach").over(earlier))

    reach = F.greatest(F.col("__local_reach"), F.col("__carry"))
    rows = rows.join(per_chunk.select(entity, "__chunk", "__carry"), [entity, "__chunk"])
    rows = rows.withColumn("__new", F.when(F.col(start) <= reach, F.lit(0)).otherwise(F.lit(1)))

    new_per_chunk = rows.groupBy(entity, "__chunk").agg(F.sum("__new").alias("__starts"))
    offsets = new_per_chunk.withColumn(
        "__offset", F.coalesce(F.sum("__starts").over(earlier), F.lit(0)))
    rows = rows.join(offsets.select(entity, "__chunk", "__offset"), [entity, "__chunk"])
    running = F.sum("__new").over(in_chunk.rowsBetween(Window.unboundedPreceding, 0))
    rows = rows.withColumn("__period", F.col("__offset") + running)

    return rows.groupBy(entity, "__period").agg(
        F.min(start).alias("period_start"),
        F.when(F.max(F.col(end).isNull().cast("int")) == 1, F.lit(None).cast("date"))
        .otherwise(F.max(end)).alias("period_end"),
        F.count(F.lit(1)).alias("spans")).drop("__period")
