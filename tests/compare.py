"""Helpers that compare a Spark result with a DuckDB result row for row."""

from __future__ import annotations

import datetime as dt
import decimal
import os
from collections import Counter

import duckdb

SOURCE_TABLES = (
    "member_version", "plan_selection", "member_address", "member_language", "language_xwalk",
    "member_other_id", "member_provider", "provider_supplier", "member_udt", "member_compliance",
    "member_other_insurance", "member_ethnicity", "member_contact", "supplier_location", "county_xwalk",
    "publication_feed",
)


def duck_connection(location: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for table in SOURCE_TABLES:
        path = os.path.join(location, f"{table}.parquet")
        con.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(value):
    if isinstance(value, bool) or value is None:
        return value
    if isinstance(value, (dt.datetime, dt.date)):
        return value.isoformat()
    if isinstance(value, decimal.Decimal):
        return str(value.normalize()) if value == value.to_integral() else str(value)
    if isinstance(value, float):
        return round(value, 9)
    return value


def normalise(rows) -> Counter:
    return Counter(tuple(_norm(v) for v in row) for row in rows)


def duck_rows(con, sql: str):
    rel = con.sql(sql)
    return rel.columns, rel.fetchall()


def spark_rows(df):
    return df.columns, [tuple(r) for r in df.collect()]


def diff(spark_result, duck_result, limit: int = 5) -> str | None:
    s_cols, s_rows = spark_result
    d_cols, d_rows = duck_result
    if list(s_cols) != list(d_cols):
        return f"columns differ: spark={s_cols} duck={d_cols}"
    s, d = normalise(s_rows), normalise(d_rows)
    if s == d:
        return None
    only_s = list((s - d).elements())[:limit]
    only_d = list((d - s).elements())[:limit]
    return (f"rows differ: spark={sum(s.values())} duck={sum(d.values())}\n"
            f"  only spark: {only_s}\n  only duck: {only_d}")
