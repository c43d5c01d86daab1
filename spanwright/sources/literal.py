"""Small DataFrames built from literal rows on the JVM side.

Run-log events, feed settings and empty tables are built from typed
literals, so creating them starts no Python worker and ships no pickled rows.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DateType, StructType, TimestampNTZType, TimestampType


def _schema(schema: StructType | str) -> StructType:
    return schema if isinstance(schema, StructType) else StructType.fromDDL(schema)


def _literal(value, data_type: DataType) -> Column:
    if value is None:
        return F.lit(None).cast(data_type)
    if isinstance(data_type, (TimestampNTZType, TimestampType)) and isinstance(value, dt.datetime):
        return F.lit(value.isoformat(sep=" ")).cast(data_type)
    if isinstance(data_type, DateType) and isinstance(value, dt.date):
        return F.lit(value.isoformat()).cast(data_type)
    return F.lit(value).cast(data_type)


def empty_frame(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """An empty DataFrame with the given schema."""
    struct = _schema(schema)
    return spark.range(0).select(*[F.lit(None).cast(f.dataType).alias(f.name)
                                   for f in struct.fields])


def literal_frame(spark: SparkSession, rows: Sequence[Sequence], schema: StructType | str) -> DataFrame:
    """A DataFrame holding a few literal rows (one projection per row, unioned)."""
    struct = _schema(schema)
    if not rows:
        return empty_frame(spark, struct)
    frames = [spark.range(1).select(*[_literal(v, f.dataType).alias(f.name)
                                      for v, f in zip(row, struct.fields)]) for row in rows]
    out = frames[0]
    for frame in frames[1:]:
        out = out.unionByName(frame)
    return out
