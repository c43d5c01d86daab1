"""Loads and publishes write the right tables, audit every write and republish idempotently."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from compare import diff, duck_connection, duck_rows, spark_rows
from spanwright.plans import audit as A
from spanwright.plans import jobs
from spanwright.plans import pipeline as PL
from spanwright.plans import publish as PB
from spanwright.plans import quality as Q
from spanwright.sources import sinks

REF = dt.date(2026, 9, 1)


@pytest.fixture(scope="module")
def loaded(spark, small_dir):
    """Core and satellite loads plus two publishes into one new warehouse."""
    wh = PL.fresh_warehouse(spark)
    core = PL.load_core_into(wh, small_dir)
    sats = PL.load_satellites_into(wh, small_dir)
    PL.publish_into(wh, small_dir, "ALL")
    PL.publish_into(wh, small_dir, "DIRECT")
    return wh, core, sats


def test_core_diagnostics_count_duplicates_and_zero_day_spans(spark, small_dir, loaded):
    wh, _, _ = loaded
    kept = {r.check_name: r.rows for r in spark.read.parquet(PL.core_report_location(wh, REF)).collect()}
    assert kept == {
        "members_with_several_current_versions": jobs.duplicate_current_versions(spark, small_dir).count(),
        "zero_day_spans": jobs.zero_day_spans(spark, small_dir).count()}


def test_conformed_rows_carry_their_load_run(spark, loaded):
    wh, _, _ = loaded
    runs = {r.entity_name: r.run_identifier for r in wh.log().runs().collect()}
    for table in PL.CORE_TABLES + PL.SATELLITE_TABLES:
        df = wh.read(table)
        assert {"source_member_version_key", "insert_batch_id"} <= set(df.columns)
        ids = {r[0] for r in df.select("insert_batch_id").distinct().collect()}
        assert ids <= {runs[f"odm.{table}"]}
    hcp = wh.read("enrollment_hcp")
    assert hcp.filter("source_member_version_key is not null").count() == 0


def test_every_write_is_audited(spark, loaded):
    wh, core, sats = loaded
    runs = wh.log().runs().collect()
    assert all(r.status_code == A.SUCCEEDED for r in runs)
    loads = {r.entity_name: r.rows_loaded_count for r in runs if r.entity_name.startswith("odm.")}
    assert loads == {f"odm.{k}": v for k, v in {**core, **sats}.items()}
    assert len(runs) == len(core) + len(sats) + 2 * 4
    assert sorted(r.run_identifier for r in runs) == list(range(1, len(runs) + 1))


def test_published_spans_equal_population_with_inclusive_end(spark, small_dir, loaded):
    wh, _, _ = loaded
    published = sinks.read_partition(spark, wh.root, "member_benefit_plan_span", REF, "ALL")
    expected = jobs.population_all_spans(spark, small_dir)
    got = published.select("member_identifier", "benefit_plan_identifier",
                           "member_benefit_plan_start_date", "member_benefit_plan_end_date")
    assert diff(spark_rows(got), spark_rows(expected)) is None
    assert published.columns == PB.SPAN_COLUMNS


def test_published_record_equals_the_direct_build(spark, small_dir, loaded):
    wh, _, _ = loaded
    published = sinks.read_partition(spark, wh.root, "member_benefit_plan_span", REF, "ALL")
    direct = jobs.publish_spans(spark, small_dir)
    assert diff(spark_rows(published.drop("insert_batch_id")),
                spark_rows(direct.drop("insert_batch_id"))) is None


def test_children_follow_published_spans(spark, loaded):
    wh, _, _ = loaded
    spans = sinks.read_partition(spark, wh.root, "member_benefit_plan_span", REF, "ALL")
    ins = sinks.read_partition(spark, wh.root, "member_other_insurance", REF, "ALL")
    lang = sinks.read_partition(spark, wh.root, "member_language", REF, "ALL")
    key = ["member_identifier", "benefit_plan_identifier", "member_benefit_plan_start_date"]
    assert ins.join(spans, key, "left_anti").count() == 0
    assert lang.join(spans, key, "left_anti").count() == 0
    assert ins.groupBy(*key).count().agg(F.max("count")).first()[0] <= 5
    assert lang.groupBy(*key).count().agg(F.max("count")).first()[0] <= 2
    counted = ins.groupBy(*key).agg(F.count(F.lit(1)).alias("n"))
    joined = spans.join(counted, key, "left").select(
        F.coalesce("n", F.lit(0)).alias("n"), "cob_carrier_count")
    assert joined.filter(F.col("n") != F.col("cob_carrier_count")).count() == 0


def test_republish_replaces_one_partition_only(spark, small_dir, loaded):
    wh, _, _ = loaded
    before = {(r.table_name, r.feed_code): r.rows
              for r in PL.partition_counts(wh, REF).collect()}
    PL.publish_into(wh, small_dir, "DIRECT")
    after = {(r.table_name, r.feed_code): r.rows for r in PL.partition_counts(wh, REF).collect()}
    assert before == after
    assert after[("member_benefit_plan_span", "ALL")] > after[("member_benefit_plan_span", "DIRECT")]


def test_empty_population_clears_its_partition(spark, small_dir, loaded):
    wh, _, _ = loaded
    before = {(r.table_name, r.feed_code): r.rows for r in PL.partition_counts(wh, REF).collect()}
    assert before[("member_benefit_plan_span", "DIRECT")] > 0
    rows = [r.asDict() for r in wh.feeds().collect()]
    for row in rows:
        if row["feed_code"] == "DIRECT":
            row["benefit_plan_filter"] = "NO-SUCH-PLAN"
    spark.createDataFrame(rows, PL.FEED_SCHEMA).write.mode("overwrite").parquet(wh.feeds_path)
    PL.publish_into(wh, small_dir, "DIRECT")
    after = {(r.table_name, r.feed_code): r.rows for r in PL.partition_counts(wh, REF).collect()}
    assert not [k for k in after if k[1] == "DIRECT"]
    assert {k: v for k, v in after.items() if k[1] == "ALL"} == {
        k: v for k, v in before.items() if k[1] == "ALL"}
    for table in PL.PUBLISHED_TABLES:
        assert sinks.exists(spark, sinks.partition_location(wh.root, table, REF, "DIRECT"))


def test_checks_refuse_before_writing(spark, small_dir):
    wh = PL.fresh_warehouse(spark)
    with pytest.raises(Q.InputCheckError) as err:
        PL.load_core_into(wh, small_dir, reference_date=dt.date(2025, 1, 1))
    assert err.value.code == 50002
    assert not wh.has("enrollment_member")
    with pytest.raises(Q.InputCheckError) as err:
        PL.load_satellites_into(wh, small_dir)
    assert err.value.code == 50010
    with pytest.raises(Q.InputCheckError) as err:
        PL.load_core_into(wh, small_dir, feed_code="NO-SUCH-FEED")
    assert err.value.code == 50001
    with pytest.raises(Q.InputCheckError) as err:
        PL.read_feed(wh.feeds(), "OFF")
    assert err.value.code == 50020


def test_failed_load_marks_open_runs(spark, small_dir):
    wh = PL.fresh_warehouse(spark)
    log = wh.log()
    with pytest.raises(ValueError):
        with log.batch():
            log.start("odm.enrollment_member", REF, None)
            raise ValueError("made-up failure for the test")
    runs = log.runs().collect()
    assert [r.status_code for r in runs] == [A.FAILED]
    assert runs[0].halt_reason.startswith("ValueError: made-up failure")


def test_stale_runs_become_abandoned(spark):
    wh = PL.fresh_warehouse(spark)
    start = dt.datetime(2026, 9, 1, 8, 0)
    log = wh.log(clock=lambda: start)
    log.start("odm.enrollment_member", REF, None)
    log.start("odm.enrollment_hcp", REF, None).finish(5)
    # Exactly four hours later the running load counts as abandoned.
    later = wh.log(clock=lambda: start + dt.timedelta(hours=4))
    restated = later.expire_stale().collect()
    assert [(r.run_identifier, r.status_code) for r in restated] == [(1, A.ABANDONED)]
    states = {r.run_identifier: r.status_code for r in later.runs().collect()}
    assert states == {1: A.ABANDONED, 2: A.SUCCEEDED}


def test_volume_drift_and_report(spark):
    wh = PL.fresh_warehouse(spark)
    t = dt.datetime(2026, 9, 1, 8, 0)
    log = wh.log(clock=lambda: t)
    log.start("odm.enrollment_member", REF, None).finish(1000)
    log.start("odm.enrollment_member", REF, None)
    log.start("odm.enrollment_member", REF, None).finish(1486890)
    report = {r.run_identifier: r for r in A.run_report(log.runs()).collect()}
    assert report[1].rows_previous_run_count is None
    assert report[3].rows_previous_run_count == 1000
    assert str(report[3].pct_change) == "148589.0000"
    assert [r for r in A.run_report(log.runs(), last_n=1).collect()][0].run_identifier == 3


def test_cycle_dates_default_to_month_start_and_today():
    today = dt.date(2026, 9, 17)
    assert PL.cycle_dates(today=today) == (dt.date(2026, 9, 1), today)
    assert PL.cycle_dates(REF, REF, today) == (REF, REF)


def test_run_cycle_reports(spark, small_dir):
    wh = PL.fresh_warehouse(spark)
    reports = PL.run_cycle_into(wh, small_dir, REF, REF)
    summary = {r.feed_code: r for r in reports["feed_summary"].collect()}
    assert set(summary) == {"ALL", "RECENT", "STRICT", "CAP", "DIRECT", "NULLS"}
    assert summary["ALL"].rows_published == jobs.population_all_spans(spark, small_dir).count()
    held = reports["spans_per_member"].filter("feed_code = 'ALL'").agg(
        F.sum(F.col("spans_held") * F.col("members"))).first()[0]
    assert held == summary["ALL"].rows_published
    assert {r.spans_held for r in reports["spans_per_member"].filter("feed_code = 'RECENT'")
            .collect()} == {1}
    statuses = {r.status_code for r in reports["run_report"].collect()}
    assert statuses == {A.SUCCEEDED}


def test_command_line_runs_a_publish(spark, small_dir, tmp_path, capsys):
    from spanwright.__main__ import main

    root = str(tmp_path / "warehouse")
    common = ["--extracts", small_dir, "--warehouse", root,
              "--reference-date", "2026-09-01", "--as-of", "2026-09-01"]
    assert main(["load-core", *common], stop=False) == 0
    assert main(["load-satellites", *common], stop=False) == 0
    assert main(["publish", "--feed", "DIRECT", *common], stop=False) == 0
    printed = capsys.readouterr().out
    assert "member_benefit_plan_span" in printed
    spans = sinks.read_partition(spark, root, "member_benefit_plan_span", REF, "DIRECT")
    assert spans.count() == jobs.population_direct_only(spark, small_dir).count()


def test_core_reload_clears_dependents(spark, small_dir):
    wh = PL.fresh_warehouse(spark)
    PL.load_core_into(wh, small_dir)
    PL.load_satellites_into(wh, small_dir)
    PL.publish_into(wh, small_dir, "ALL")
    PL.load_core_into(wh, small_dir)
    counts = {r.table_name: r.rows for r in PL.table_counts(wh, PL.SATELLITE_TABLES).collect()}
    assert set(counts.values()) == {0}
    assert "insert_batch_id" in wh.read("enrollment_address").columns
    assert PL.partition_counts(wh, REF).count() == 0
    assert wh.read(PL.PROFILE_TABLE).count() == 0


def stored_tables(wh):
    """Rows of every conformed and published table."""
    return (spark_rows(PL.table_counts(wh, PL.CORE_TABLES + PL.SATELLITE_TABLES)),
            spark_rows(PL.partition_counts(wh, REF).orderBy("table_name", "feed_code")))


def test_failed_writes_leave_all_tables_as_they_were(spark, small_dir, loaded, monkeypatch):
    wh, _, _ = loaded
    before = stored_tables(wh)

    def failing(table):
        write = sinks.TableSwitch.write

        def run(self, df, path):
            if table in path:
                raise OSError("made-up disk error for the test")
            write(self, df, path)
        return run

    for table, load in (
            ("enrollment_benefit_plan_span", lambda: PL.load_core_into(wh, small_dir)),
            ("enrollment_provider", lambda: PL.load_satellites_into(wh, small_dir)),
            ("member_other_insurance", lambda: PL.publish_into(wh, small_dir, "ALL"))):
        with monkeypatch.context() as patch:
            patch.setattr(sinks.TableSwitch, "write", failing(table))
            with pytest.raises(OSError, match="made-up"):
                load()
        assert stored_tables(wh) == before
    failed = wh.log().runs().filter(F.col("status_code") == A.FAILED).collect()
    assert {r.entity_name for r in failed} == {
        "odm.enrollment_benefit_plan_span", "odm.enrollment_provider", "pub.member_other_insurance"}


def test_a_half_done_exchange_is_finished(spark, tmp_path):
    root = str(tmp_path / "w")
    for value in (1, 2):
        switch = sinks.TableSwitch(spark, root)
        switch.write(spark.range(value), f"{root}/odm/t")
        switch.commit()
    # As a driver leaves it that stops right after the first rename.
    sinks._rename(spark, f"{root}/odm/t", f"{root}/spare/odm/t.leaving")
    switch = sinks.TableSwitch(spark, root)
    switch.write(spark.range(3), f"{root}/odm/t")
    assert spark.read.parquet(f"{root}/odm/t").count() == 2
    switch.commit()
    assert spark.read.parquet(f"{root}/odm/t").count() == 3
    assert switch.read(f"{root}/odm/t").count() == 2


def test_one_failed_feed_leaves_the_others_alone(spark, small_dir, loaded, monkeypatch):
    wh, _, _ = loaded
    write = sinks.TableSwitch.write_partition

    def failing(self, df, table, reference_date, feed_code):
        if feed_code == "RECENT":
            raise OSError("made-up disk error for the test")
        write(self, df, table, reference_date, feed_code)

    top = wh.log().runs().agg(F.max("run_identifier")).first()[0]
    monkeypatch.setattr(sinks.TableSwitch, "write_partition", failing)
    with pytest.raises(OSError, match="made-up"):
        PL.publish_all_into(wh, small_dir)
    runs = wh.log().runs().filter(F.col("run_identifier") > top).collect()
    assert {r.feed_code for r in runs if r.status_code == A.FAILED} == {"RECENT"}
    assert {r.feed_code for r in runs if r.status_code == A.SUCCEEDED} == {"ALL", "STRICT", "CAP", "DIRECT", "NULLS"}


def test_languages_and_policies_are_picked_once_for_all_feeds(spark, small_dir, loaded, monkeypatch):
    wh, _, _ = loaded
    picked = []
    for name in ("member_language_codes", "member_other_insurance_top5"):
        def pick(*args, name=name, build=getattr(PB, name)):
            picked.append(name)
            return build(*args)
        monkeypatch.setattr(PB, name, pick)
    feeds = [feed for feed in PL.active_feeds(wh.feeds()) if feed.feed_code in ("ALL", "DIRECT")]
    assert len(PL.publish_feeds_into(wh, small_dir, feeds)) == 2
    assert sorted(picked) == ["member_language_codes", "member_other_insurance_top5"]


def test_two_batches_at_once_get_different_run_ids(spark):
    wh = PL.fresh_warehouse(spark)
    first, second = wh.log(), wh.log()
    ids = [log.start("odm.enrollment_member", REF, None).run_identifier for log in (first, second, first, second)]
    assert sorted(ids) == [1, 2, 3, 4]
    second.fail_open("made-up failure for the test")
    states = {r.run_identifier: r.status_code for r in first.runs().collect()}
    assert [states[i] for i in ids] == [A.RUNNING, A.FAILED] * 2


def test_the_log_shows_spans_lost_between_selection_and_publish(spark, small_dir):
    wh = PL.fresh_warehouse(spark)
    PL.load_core_into(wh, small_dir)
    PL.load_satellites_into(wh, small_dir)
    # One member is taken out of the details for the test.
    switch, path = wh.switch(), wh.conformed(PL.PROFILE_TABLE)
    lost = jobs.population_all_spans(spark, small_dir).select("member_identifier").first()[0]
    switch.write(wh.read(PL.PROFILE_TABLE).filter(F.col("member_identifier") != lost), path)
    switch.commit()
    PL.publish_into(wh, small_dir, "ALL")
    rows = {r.entity_name: r.rows_loaded_count for r in wh.log().runs().filter("feed_code = 'ALL'").collect()}
    spans = jobs.population_all_spans(spark, small_dir)
    assert rows["pub.feed_population"] == spans.count()
    assert rows["pub.feed_population"] - rows["pub.member_benefit_plan_span"] == spans.filter(
        F.col("member_identifier") == lost).count() > 0


def test_carrier_counts_change_one_published_partition(spark, small_dir):
    wh = PL.fresh_warehouse(spark)
    PL.load_core_into(wh, small_dir)
    PL.load_satellites_into(wh, small_dir)
    PL.publish_into(wh, small_dir, "ALL")
    PL.publish_into(wh, small_dir, "RECENT")

    def published(feed):
        return sinks.read_partition(spark, wh.root, "member_benefit_plan_span", REF, feed)

    other = spark_rows(published("RECENT"))
    before = spark_rows(published("ALL").drop("cob_carrier_count"))
    # Every policy but the newest is withdrawn for the test.
    switch, path = wh.switch(), wh.conformed("enrollment_other_insurance")
    policies = wh.read("enrollment_other_insurance")
    newest = policies.agg(F.max("cob_policy_identifier")).first()[0]
    switch.write(policies.filter(F.col("cob_policy_identifier") == newest), path)
    switch.commit()
    holders = {r[0] for r in wh.read("enrollment_other_insurance").select("member_identifier").collect()}
    PL.update_carrier_counts_into(wh, small_dir, "ALL")
    assert diff(spark_rows(published("ALL").drop("cob_carrier_count")), before) is None
    assert diff(spark_rows(published("RECENT")), other) is None
    assert all(r.cob_carrier_count == int(r.member_identifier in holders) for r in published("ALL").collect())


def test_carrier_counts_of_coverage(spark, small_dir):
    top5 = {}
    for r in jobs.member_other_insurance_top5(spark, small_dir).collect():
        top5[r.member_identifier] = top5.get(r.member_identifier, 0) + 1
    expected = {tuple(r)[1:4]: top5.get(r.member_identifier, 0)
                for r in jobs.coverage_on_date(spark, small_dir).collect()}
    assert {tuple(r)[:3]: r[3] for r in PL.covered_span_carrier_count(spark, small_dir).collect()} == expected


def test_closing_reports_agree_with_each_other(spark, small_dir):
    rows = {tuple(r)[:3]: r.amount for r in PL.cycle_reports(spark, small_dir).collect()}
    feeds = {f for _, f, _ in rows}
    assert len(feeds) == 9
    for feed in feeds:
        held = {int(i): n for (report, f, i), n in rows.items() if report == "spans_held" and f == feed}
        assert sum(held.values()) == rows["summary", feed, "members"]
        total = sum(spans * n for spans, n in held.items())
        assert total == rows["summary", feed, "rows_published"] == rows["runs", feed, "spans"]
        assert total == rows["runs", feed, "population"]


def test_core_load_report_compares_two_months(spark, small_dir):
    rows = {r.entity_name: r for r in PL.core_load_report(spark, small_dir).collect()}
    assert set(rows) == set(PL.CORE_TABLES)
    for r in rows.values():
        assert r.rows_loaded_count == r.rows_found and r.seconds >= 0 and r.rows_previous_run_count > 0
