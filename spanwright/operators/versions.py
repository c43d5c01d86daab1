"""Comparing each row of an entity with the one before it.

Rows are range-partitioned on (entity, order), which cuts an entity with very many
rows into parts of bounded size.  Within a part the row before is found by a
window; only the first row of a part takes it from the part before, through a
table of one row per part.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spanwright.session import checkpoint_dir


def with_previous(rows: DataFrame, entity: str, order: Sequence[str], columns: Sequence[str],
                  parts: int | None = None) -> DataFrame:
    """``rows`` with ``previous``: ``columns`` of the entity's row just before, NULL for its first.

    Rows are ordered by ``order``, NULLs first; ``parts`` is the number of range
    partitions (default: the shuffle partitions).
    """
    spark = rows.sparkSession
    checkpoint_dir(spark)
    parts = parts or int(spark.conf.get("spark.sql.shuffle.partitions"))
    # Part numbers are data from here on; the checkpoint pins them.
    cut = rows.repartitionByRange(parts, entity, *order).withColumn("__part", F.spark_partition_id()).checkpoint()
    values = F.struct(entity, *columns)
    last = cut.groupBy("__part").agg(F.max_by(values, F.struct(entity, *order)).alias("__last"))
    # One row per part.
    carried = last.select("__part", F.lag("__last").over(Window.orderBy("__part")).alias("__carried"))
    before = F.coalesce(F.lag(values).over(Window.partitionBy("__part").orderBy(entity, *order)), F.col("__carried"))
    found = cut.join(carried, "__part").withColumn("previous", before)
    return found.withColumn("previous", F.when(F.col(f"previous.{entity}") == F.col(entity), F.col("previous"))).drop(
        "__part", "__carried")
