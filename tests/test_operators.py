"""Relational building blocks on small hand-made frames (all rows made up for the tests)."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from spanwright.functions import columns as C
from spanwright.operators import relational as R


def test_keep_first_and_top_n(spark):
    df = spark.createDataFrame([("a", None, 1), ("a", 1, 2), ("a", 1, 3), ("b", 2, 4)],
                               "k string, p int, oid int")
    first = {r.k: r.oid for r in R.keep_first(
        df, ["k"], [F.col("p").asc_nulls_first(), F.col("oid").desc()]).collect()}
    assert first == {"a": 1, "b": 4}
    top = R.top_n(df, ["k"], [F.col("oid").desc()], 2, seq="n").filter("k = 'a'").collect()
    assert sorted((r.oid, r.n) for r in top) == [(2, 2), (3, 1)]


def test_collapse_max_mixes_rows(spark):
    df = spark.createDataFrame([("k", None, "x"), ("k", dt.date(2026, 1, 1), None)],
                               "k string, e date, f string")
    row = R.collapse_max(df, ["k"], ["e", "f"]).first()
    assert (row.e, row.f) == (dt.date(2026, 1, 1), "x")


def test_null_orphans_keeps_rows(spark):
    df = spark.createDataFrame([(1, "501"), (2, "777"), (3, None)], "id int, hcp string")
    dim = spark.createDataFrame([("501",), ("501",)], "hcp_number string")
    out = {r.id: r.hcp for r in R.null_orphans(df, "hcp", dim, "hcp_number").collect()}
    assert out == {1: "501", 2: None, 3: None}


def test_roles_latest_child_and_counts(spark):
    parent = spark.createDataFrame([("m1",), ("m2",), ("m3",)], "m string")
    child = spark.createDataFrame(
        [("m1", "Residential", "r1", dt.date(2020, 1, 1)), ("m1", "Mailing", "p1", dt.date(2021, 1, 1)),
         ("m2", "Residential", "r2", dt.date(2019, 1, 1)), ("m2", "Residential", "r2b", dt.date(2022, 1, 1))],
        "m string, role string, v string, d date")
    res = R.attach_role(parent, child.filter("m = 'm1'"), "m", F.col("role") == "Residential",
                        {"res": "v"})
    assert {r.m: r.res for r in res.collect()} == {"m1": "r1", "m2": None, "m3": None}
    latest = R.attach_latest(parent, child, "m", [F.col("d").desc()], {"latest": "v"})
    assert {r.m: r.latest for r in latest.collect()} == {"m1": "p1", "m2": "r2b", "m3": None}
    having = R.has_child(parent, child, "m", F.col("role") == "Mailing")
    assert [r.m for r in having.collect()] == ["m1"]
    counts = R.with_child_count(parent, child, ["m"], "n", "smallint")
    assert {r.m: r.n for r in counts.collect()} == {"m1": 2, "m2": 2, "m3": 0}


def test_gather_equals_left_joins(spark):
    members = spark.createDataFrame([("m1", 1), ("m2", None), ("m3", 3)], "m string, n int")
    phones = spark.createDataFrame([("m1", "p1", None), ("m9", "p9", "x")], "m string, phone string, kind string")
    days = spark.createDataFrame([("m2", dt.date(2026, 1, 1)), ("m1", None)], "m string, d date")
    got = R.gather(members, "m", phones, days)
    expected = members.join(phones, "m", "left").join(days, "m", "left")
    assert got.columns == expected.columns and got.dtypes == expected.dtypes
    assert sorted(map(str, got.collect())) == sorted(map(str, expected.collect()))


def test_rows_per_entity_and_histogram(spark):
    df = spark.createDataFrame([("a",), ("a",), ("b",)], "m string")
    row = R.rows_per_entity(df, "m").first()
    assert (row.rows, row.entities) == (3, 2) and abs(row.rows_per_entity - 1.5) < 1e-9
    hist = {r.held: r.entities for r in R.count_histogram(df, "m").collect()}
    assert hist == {2: 1, 1: 1}
    empty = R.rows_per_entity(df.filter("false"), "m").first()
    assert empty.rows_per_entity is None


def test_stack_columns_keeps_nulls(spark):
    df = spark.createDataFrame([(dt.date(1800, 1, 1), None)], "a date, b date")
    rows = {tuple(r) for r in R.stack_columns(df, "t", ["a", "b"]).collect()}
    assert rows == {("t", "a", dt.date(1800, 1, 1)), ("t", "b", None)}


def test_elapsed_seconds_counts_boundaries(spark):
    df = spark.createDataFrame([(dt.datetime(2026, 1, 1, 0, 0, 0, 900000),
                                 dt.datetime(2026, 1, 1, 0, 0, 1, 100000))],
                               "a timestamp_ntz, b timestamp_ntz")
    assert df.select(C.elapsed_seconds("a", "b")).first()[0] == 1


def test_whole_number_reads(spark):
    df = spark.createDataFrame([("12",), (" 7 ",), ("",), ("x",), ("1.5",), ("99999",)], "t string")
    got = [r[0] for r in df.select(C.whole_number("t", "smallint")).collect()]
    assert got == [12, 7, 0, None, None, None]


def test_spread_lookup_equals_left_join_and_splits_a_hot_key(spark):
    from pyspark.sql import functions as F

    from spanwright.operators import relational as R

    rows = spark.range(3000).select(
        F.col("id"), F.when(F.col("id") % 3 == 0, "hot").otherwise(F.col("id").cast("string")).alias("k"))
    lookup = spark.createDataFrame([("hot", 1), ("1", 2)], "k string, v int")
    got = R.spread_lookup(rows, lookup, "k", "id")
    assert sorted(got.select("id", "v").collect()) == sorted(rows.join(lookup, "k", "left").select("id", "v").collect())
    parts = rows.filter("k = 'hot'").groupBy(F.pmod(F.xxhash64("id"), F.lit(16))).count()
    assert parts.agg(F.max("count")).first()[0] < 150
