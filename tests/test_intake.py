"""A full load accounts for every source row, lists what it rejects, and changes all tables or none."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from compare import diff, duck_connection, duck_rows, spark_rows
from spanwright.plans import audit as A
from spanwright.plans import intake as I
from spanwright.plans import pipeline as PL
from spanwright.sources import sinks
from spanwright.sources.tables import Sources, source_schema

REF = dt.date(2026, 9, 1)


@pytest.fixture(scope="module")
def loaded(spark, odd_dir):
    wh = PL.fresh_warehouse(spark)
    return wh, I.load_all_into(wh, odd_dir)


def test_every_source_row_has_one_outcome(spark, odd_dir, loaded):
    _, outcomes = loaded
    sources = Sources(spark, odd_dir)
    assert {s: sum(n.values()) for s, n in outcomes.items()} == {s: sources.table(s).count() for s in outcomes}
    assert min(n for counts in outcomes.values() for n in counts.values()) >= 0


def test_tables_equal_those_of_separate_loads(spark, odd_dir, loaded):
    wh, _ = loaded
    other = PL.fresh_warehouse(spark)
    PL.load_core_into(other, odd_dir)
    PL.load_satellites_into(other, odd_dir)
    for table in (*PL.CORE_TABLES, *PL.SATELLITE_TABLES, PL.PROFILE_TABLE):
        # Struct and date columns print alike in both.
        assert diff(spark_rows(wh.read(table).drop("insert_batch_id")),
                    spark_rows(other.read(table).drop("insert_batch_id"))) is None, table


def test_quarantine_names_rows_and_conditions(spark, odd_dir, loaded):
    wh, outcomes = loaded
    held = spark.read.parquet(I.quarantine_location(wh, REF))
    assert {"source_table", "source_key", "failed_condition"} <= set(held.columns)
    assert held.filter("failed_condition is null").isEmpty()
    counts = {r.source_table: r["count"] for r in held.groupBy("source_table").count().collect()}
    assert counts == {s: n[I.REJECTED] for s, n in outcomes.items() if n[I.REJECTED]}
    runs = {r.entity_name: r for r in wh.log().runs().collect()}
    assert runs["ctl.quarantine"].rows_loaded_count == held.count()
    assert {r.status_code for r in runs.values()} == {A.SUCCEEDED}


def test_conditions_are_judged_in_order(spark):
    day = dt.datetime(2026, 1, 1)
    late = dt.datetime(2026, 2, 1)
    # (key, member, plan, start, end, deleted) and what the row must end as; all rows are made up for the test.
    cases = [
        ((1, " M1 ", "P", day, late, None), (None, None)),
        ((2, "M1", "P", day, late, " y "), (I.DELETED, None)),
        ((3, None, "P", None, None, None), (I.REJECTED, "member id is present")),
        ((4, "M1", None, None, None, "N"), (I.REJECTED, "plan id is present")),
        ((5, "M1", "P", None, None, None), (I.REJECTED, "start date is present")),
        ((6, "M9", "P", late, day, None), (I.REJECTED, "end is not before start")),
        ((7, "M9", "P", day, None, None), (I.REJECTED, I.UNKNOWN_MEMBER)),
        ((8, "M1", "P", day, dt.datetime(1800, 1, 1), None), (None, None)),
        ((None, None, None, None, None, None), (I.REJECTED, "member id is present")),
    ]
    names = ("member_plan_sel_hist_fact_key", "member_hcc_id", "benefit_plan_hcc_id", "member_plan_start_date",
             "member_plan_end_date", "deleted_flag")
    schema = source_schema("plan_selection")
    rows = spark.createDataFrame(
        [tuple(dict(zip(names, row)).get(f) for f in schema.names) for row, _ in cases], schema)
    members = spark.createDataFrame([("M1", 10)], "member_identifier string, source_member_version_key bigint")
    rule = next(i for i in I.intakes(REF) if i.source == "plan_selection")
    judged = {r.source_key: r for r in I.judge(rows, rule, members).collect()}
    assert len(judged) == len(cases)
    for row, (outcome, condition) in cases:
        assert judged[row[0]].outcome == outcome, row
        if outcome == I.REJECTED:
            assert judged[row[0]].failed_condition == condition, row


def test_a_failed_load_changes_nothing(spark, small_dir, loaded, monkeypatch):
    wh, _ = loaded
    tables = (*PL.CORE_TABLES, *PL.SATELLITE_TABLES)
    before = {t: wh.read(t).count() for t in tables}
    write = sinks.TableSwitch.write

    def failing(self, df, path):
        if "source_table=member_udt" in path:
            raise OSError("made-up disk error for the test")
        write(self, df, path)

    with monkeypatch.context() as patch:
        patch.setattr(sinks.TableSwitch, "write", failing)
        with pytest.raises(OSError, match="made-up"):
            I.load_all_into(wh, small_dir)
    assert {t: wh.read(t).count() for t in tables} == before
    failed = wh.log().runs().filter(F.col("status_code") == A.FAILED).collect()
    assert {r.entity_name for r in failed} == {"ctl.quarantine"}
