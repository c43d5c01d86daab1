"""Hand-made rows for the rules that are easy to misread.

All rows are made up for the tests; the snapshot and reference date is 2026-09-01.
"""

from __future__ import annotations

import datetime as dt
import types
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from compare import diff, spark_rows
from spanwright.functions import columns as C
from spanwright.functions import predicates as P
from spanwright.plans import eligibility as EL
from spanwright.plans import entities as E
from spanwright.plans import publish as PB
from spanwright.plans import quality as Q
from spanwright.sources.tables import read_source, source_schema

REF = dt.date(2026, 9, 1)


def ts(y, m, d, hh=0, mm=0):
    return dt.datetime(y, m, d, hh, mm)


def table(spark, name, rows):
    schema = source_schema(name)
    full = [tuple(r.get(f.name) for f in schema.fields) for r in rows]
    return spark.createDataFrame(full, schema)


def county(spark):
    return table(spark, "county_xwalk", [
        {"state_hcp_num": "501", "county_name": "A County", "county_code": "01", "county_no": "1",
         "program": "Managed Care"},
        {"state_hcp_num": " 501", "county_name": "B County", "county_code": "01X", "county_no": "x",
         "program": "Wellness and Recovery"},
        {"state_hcp_num": "", "county_name": "Blank", "county_code": "99", "county_no": ""},
        {"state_hcp_num": "502", "county_name": "C County", "county_code": "02", "county_no": " "},
    ])


def test_hcp_maxima_mix_rows_and_blank_number_is_zero(spark):
    rows = {r.hcp_number: r for r in E.build_hcp(county(spark)).collect()}
    assert set(rows) == {"501", "502"}
    assert rows["501"].hcp_name == "B County"
    assert rows["501"].county_code == "01"
    assert rows["501"].county_number == 1
    assert rows["501"].county_program_name == "Wellness and Recovery"
    assert rows["502"].county_number == 0


def members(spark, rows):
    base = {"member_status": "A", "deleted_flag": None}
    return table(spark, "member_version", [{**base, **r} for r in rows])


def test_snapshot_bounds_and_version_pick(spark):
    mv = members(spark, [
        # Starts on the date: kept.  Expires on the date: dropped.
        {"member_history_fact_key": 1, "member_hcc_id": "M1", "version_eff_date": ts(2026, 9, 1)},
        {"member_history_fact_key": 2, "member_hcc_id": "M2", "version_exp_date": ts(2026, 9, 1)},
        # Two current versions with the same effective date: the higher key wins.
        {"member_history_fact_key": 3, "member_hcc_id": "M3", "member_effective_date": ts(2020, 1, 1),
         "hcp_number": "501"},
        {"member_history_fact_key": 4, "member_hcc_id": " M3 ", "member_effective_date": ts(2020, 1, 1),
         "hcp_number": "777"},
        # Deleted in lower case.
        {"member_history_fact_key": 5, "member_hcc_id": "M5", "deleted_flag": " y"},
    ])
    out = {r.member_identifier: r for r in E.build_member(mv, E.build_hcp(county(spark)), REF).collect()}
    assert set(out) == {"M1", "M3"}
    assert out["M3"].source_member_version_key == 4
    assert out["M3"].hcp_number is None  # unknown HCP nulled, member kept


def test_spans_closed_duplicate_beats_open_and_zero_day_kept(spark):
    mv = members(spark, [{"member_history_fact_key": 1, "member_hcc_id": "M1"}])
    ps = table(spark, "plan_selection", [
        {"member_plan_sel_hist_fact_key": 1, "member_hcc_id": "M1", "benefit_plan_hcc_id": "P ",
         "member_plan_start_date": ts(2026, 1, 1), "member_plan_end_date": ts(3000, 1, 1)},
        {"member_plan_sel_hist_fact_key": 2, "member_hcc_id": "M1", "benefit_plan_hcc_id": "P",
         "member_plan_start_date": ts(2026, 1, 1), "member_plan_end_date": ts(2026, 6, 1)},
        {"member_plan_sel_hist_fact_key": 3, "member_hcc_id": "M1", "benefit_plan_hcc_id": "Z",
         "member_plan_start_date": ts(2026, 2, 1), "member_plan_end_date": ts(2026, 2, 1)},
        {"member_plan_sel_hist_fact_key": 4, "member_hcc_id": "M1", "benefit_plan_hcc_id": "N",
         "member_plan_start_date": ts(2026, 2, 1), "member_plan_end_date": ts(2026, 1, 1)},
        {"member_plan_sel_hist_fact_key": 5, "member_hcc_id": "M9", "benefit_plan_hcc_id": "P",
         "member_plan_start_date": ts(2026, 2, 1)},
    ])
    member = E.build_member(mv, E.build_hcp(county(spark)), REF)
    spans = {r.benefit_plan_identifier: r for r in E.build_plan_span(ps, member).collect()}
    assert set(spans) == {"P", "Z"}
    assert spans["P"].member_benefit_plan_end_date == dt.date(2026, 6, 1)
    assert spans["P"].source_member_version_key == 2
    assert spans["Z"].member_benefit_plan_end_date == dt.date(2026, 2, 1)


def test_sentinel_policies(spark):
    df = spark.createDataFrame([(ts(2999, 1, 1),), (ts(3000, 1, 1),), (ts(2100, 1, 1, 8),),
                                (ts(2100, 1, 1),)], "d timestamp_ntz")
    rows = df.select(C.null_listed_dates("d").alias("listed"),
                     C.null_implausible_dates("d").alias("ranged")).collect()
    assert rows[0].listed == dt.date(2999, 1, 1) and rows[0].ranged is None
    assert rows[1].listed is None
    assert rows[2].ranged is None  # tested with its time of day
    assert rows[3].ranged == dt.date(2100, 1, 1)


def test_packed_company_name_parts(spark):
    df = spark.createDataFrame([("ACME_A001_M",), ("A_B",), ("St. X_B_C",), ("A_B_C_D_E",)], "n string")
    rows = df.select(*[C.part_from_right("n", k).alias(f"p{k}") for k in (3, 2, 1)]).collect()
    assert tuple(rows[0]) == ("ACME", "A001", "M")
    assert tuple(rows[1]) == (None, "A", "B")
    assert tuple(rows[2]) == (" X", "B", "C")
    assert tuple(rows[3]) == (None, None, None)


def test_address_null_priority_wins(spark):
    mv = members(spark, [{"member_history_fact_key": 1, "member_hcc_id": "M1", "hcp_number": "501"}])
    member = E.build_member(mv, E.build_hcp(county(spark)), REF)
    addr = table(spark, "member_address", [
        {"address_oid": 1, "member_hcc_id": "M1", "member_history_fact_key": 1,
         "member_address_type_name": "Residential", "priority": 1, "address_line": "one"},
        {"address_oid": 2, "member_hcc_id": "M1", "member_history_fact_key": 1,
         "member_address_type_name": "Residential", "priority": None, "address_line": "two",
         "zip_code": "-", "state_code": "Calif"},
    ])
    out = E.build_address(addr, member, E.build_hcp(county(spark))).collect()
    assert len(out) == 1
    assert out[0].address_line_1_text == "two"
    assert out[0].zip_code is None and out[0].state_code is None
    assert out[0].county_2char_code == "01"


def test_lookback_and_inclusive_end(spark):
    df = spark.createDataFrame([(dt.date(2026, 1, 1), dt.date(2026, 9, 1)),
                                (dt.date(2025, 1, 1), dt.date(2025, 9, 1)),
                                (dt.date(2025, 1, 1), dt.date(2025, 8, 31))], "s date, e date")
    # Without a lookback setting the window starts on the reference date itself.
    plain = df.filter(EL.eligibility_window(REF, C.lookback_from(REF, None, None), "s", "e")).count()
    # A known unit with no count gives no lookback date: only running spans pass.
    unknown = df.filter(EL.eligibility_window(REF, None, "s", "e")).count()
    year = df.filter(EL.eligibility_window(REF, C.lookback_from(REF, 12, "MONTH"), "s", "e")).count()
    assert (plain, unknown, year) == (1, 0, 2)
    assert df.select(C.inclusive_end("e")).first()[0] == dt.date(2026, 8, 31)


def test_lookback_units():
    assert C.lookback_from(REF, 12, "MONTH") == dt.date(2025, 9, 1)
    assert C.lookback_from(dt.date(2026, 3, 31), 1, "MONTH") == dt.date(2026, 2, 28)
    assert C.lookback_from(REF, 2, "YEAR") == dt.date(2024, 9, 1)
    assert C.lookback_from(REF, 10, "DAY") == dt.date(2026, 8, 22)
    assert C.lookback_from(REF, 3, "WEEK") == REF
    assert C.lookback_from(REF, None, "DAY") is None


def test_list_rules(spark):
    df = spark.createDataFrame([("A",), ("",), (None,), ("a ",)], "v string")
    assert df.filter(P.in_list("v", "")).count() == 1          # empty list matches the empty value
    assert df.filter(P.in_list("v", "A, B")).count() == 2       # case-blind, NULL fails
    assert df.filter(P.not_in_list("v", "A")).count() == 2      # NULL passes
    assert P.in_list("v", None) is None


def test_pct_change(spark):
    df = spark.createDataFrame([(1486890, 1000), (5, 0), (5, None)], "cur long, prev long")
    rows = [r[0] for r in df.select(C.pct_change("cur", "prev")).collect()]
    assert rows == [Decimal("148589.0000"), None, None]


def test_direct_flag_and_rule_with_null_location(spark):
    provider = spark.createDataFrame(
        [("M1", "PCP", dt.date(2026, 1, 1), None, 1, "S1"),
         ("M2", "pcp", dt.date(2026, 1, 1), "PSEUDO-9", 2, "S1"),
         ("M3", "CAP", dt.date(2026, 1, 1), "L1", 3, "S1")],
        "member_identifier string, provider_relationship string, effective_date date, "
        "supplier_location_identifier string, source_member_version_key long, supplier_identifier string")
    members_df = spark.createDataFrame([("M1",), ("M2",), ("M3",)], "member_identifier string")
    flags = {r[0]: r[1] for r in EL.direct_member_flags(members_df, provider).collect()}
    assert flags == {"M1": "N", "M2": "Y", "M3": "Y"}
    presence = members_df.join(EL.pcp_presence(provider), "member_identifier", "left")
    kept = {s: {r[0] for r in presence.filter(EL.direct_members_rule(s)).collect()}
            for s in ("Y", "N", "O", "X")}
    assert kept == {"Y": {"M1", "M2", "M3"}, "N": set(), "O": {"M2", "M3"}, "X": set()}


def test_top_five_policies_open_first(spark):
    rows = [("M1", k, None if k in (3, 6) else dt.date(2026, 1, k), "C") for k in range(1, 8)]
    oi = spark.createDataFrame(rows, "member_identifier string, cob_policy_identifier long, "
                                     "termination_date date, coverage_scope_code string").withColumns({
        "effective_date": F.lit(None).cast("date"), "carrier_name": F.lit("X"),
        "source_member_version_key": F.lit(None).cast("long")})
    top = PB.member_other_insurance_top5(oi).orderBy("carrier_sequence").collect()
    assert [r.cob_policy_identifier for r in top] == ["6", "3", "7", "5", "4"]
    count = PB.carrier_counts(PB.member_other_insurance_top5(oi)).first()
    assert count.cob_carrier_count == 5


def test_phone_needs_area_code(spark):
    contact = spark.createDataFrame(
        [("M1", "Home phone number", None, "5550100"), ("M1", "Mobile", "707", "5550101")],
        "member_identifier string, phone_type_name string, phone_area_code string, phone_number string")
    assert PB.preferred_phone(contact).first().phone_number is None


@pytest.mark.parametrize("flag,expected", [("Y", True), (None, True), ("N", False)])
def test_null_flag_switches_rule_on(flag, expected):
    assert P.flag_on(flag) is expected


def brute_force_provider_dated(spans, providers, most_recent, scoped_networks=None):
    """All (span, provider) pairs, one per member, plan and provider start, then the span policy."""
    pairs = []
    for m, plan, start, end in spans:
        rows = [p for p in providers if p[0] == m]
        if scoped_networks is not None:
            rows = [p for p in rows if p[3] in scoped_networks]
        if not rows and scoped_networks is None:
            rows = [(m, None, None, None)]
        pairs += [(m, plan, start, end, p[1], p[2]) for p in rows]

    def later(a, b):
        # Order: plan start desc, then provider end desc with NULL last.
        return (a[2], a[5] is not None, a[5] or dt.date.min) > (b[2], b[5] is not None, b[5] or dt.date.min)

    best = {}
    for row in pairs:
        key = (row[0], row[1], row[4])
        if key not in best or later(row, best[key]):
            best[key] = row
    out = list(best.values())
    if most_recent:
        top = {}
        for row in out:
            rank = (row[2], [-ord(c) for c in row[1]], row[4] is not None, row[4] or dt.date.min,
                    row[5] is not None, row[5] or dt.date.min)
            if row[0] not in top or rank > top[row[0]][0]:
                top[row[0]] = (rank, row)
        out = [r for _, r in top.values()]
    return sorted((r[0], r[1], r[2], r[4]) for r in out)


@pytest.mark.parametrize("most_recent", [False, True])
@pytest.mark.parametrize("scoped", [False, True])
def test_provider_dated_population_matches_all_pairs(spark, most_recent, scoped):
    from spanwright.plans.model import EnrollmentModel
    from spanwright.settings import FeedConfig
    from spanwright.sources.tables import Sources

    d = dt.date
    spans = [("m1", "A", d(2026, 1, 1), None), ("m1", "A", d(2025, 1, 1), d(2027, 1, 1)),
             ("m1", "B", d(2026, 3, 1), None), ("m2", "A", d(2026, 2, 1), None),
             ("m3", "B", d(2024, 1, 1), None)]
    providers = [("m1", d(2026, 1, 5), d(2026, 12, 1), "N1"), ("m1", d(2026, 1, 5), None, "N1"),
                 ("m1", d(2025, 6, 1), d(2026, 10, 1), "N2"), ("m2", d(2026, 2, 2), None, "N2")]
    model = EnrollmentModel(Sources(spark, "/nonexistent"))
    model.__dict__["plan_span"] = spark.createDataFrame(
        [(m, p, s, e, None, "Y", "N", 1) for m, p, s, e in spans],
        "member_identifier string, benefit_plan_identifier string, "
        "member_benefit_plan_start_date date, member_benefit_plan_end_date date, aid_code string, "
        "full_scope_flag string, share_of_cost_flag string, source_member_version_key long")
    model.__dict__["member"] = spark.createDataFrame(
        [(m, "A", None, None) for m in ("m1", "m2", "m3")],
        "member_identifier string, member_status_code string, death_date date, hcp_number string")
    model.__dict__["provider"] = spark.createDataFrame(
        [(m, "CAP", s, e, n, "S1") for m, s, e, n in providers],
        "member_identifier string, provider_relationship string, effective_date date, "
        "expiration_date date, supplier_network_identifier string, supplier_identifier string")
    feed = FeedConfig(feed_code="T", eligibility_date_source="CAP",
                      span_policy="MOST_RECENT_SPAN" if most_recent else "ALL_SPANS",
                      capitation_network_scope="N1" if scoped else None)
    got = sorted(tuple(r) for r in EL.select_population(model, feed, REF).select(
        "member_identifier", "benefit_plan_identifier", "member_benefit_plan_start_date",
        "pub_start_date").collect())
    assert got == brute_force_provider_dated(spans, providers, most_recent,
                                             {"N1"} if scoped else None)


def test_member_snapshot_refuses_an_empty_stage(spark, tmp_path):
    from spanwright.plans import jobs
    from spanwright.plans.quality import InputCheckError

    # Every version is deleted, so nothing is staged.
    members(spark, [{"member_history_fact_key": 1, "member_hcc_id": "M1", "deleted_flag": "Y"}]) \
        .write.parquet(str(tmp_path / "member_version.parquet"))
    county(spark).write.parquet(str(tmp_path / "county_xwalk.parquet"))
    with pytest.raises(InputCheckError) as err:
        jobs.build_member(spark, str(tmp_path))
    assert err.value.code == 50003


def test_language_codes_of_members_and_their_spans(spark):
    xwalk = table(spark, "language_xwalk", [
        {"lang_hrp_code": "1", "lang_description": "Spanish", "lang_x12_code": "SPA ", "end_date": ts(2030, 1, 1)},
        {"lang_hrp_code": "2", "lang_description": "Spanish", "lang_x12_code": "ES", "end_date": ts(2030, 1, 1)},
        {"lang_hrp_code": "3", "lang_description": "Hmong", "lang_x12_code": " ", "end_date": ts(2030, 1, 1)},
        {"lang_hrp_code": "4", "lang_description": "Hmong", "lang_x12_code": "HMN", "end_date": ts(2026, 9, 1)},
        {"lang_hrp_code": "5", "lang_description": "Farsi", "lang_x12_code": "FAS", "end_date": None},
    ])
    assert [tuple(r) for r in PB.language_x12_mapping(xwalk, REF).collect()] == [("Spanish", "ES")]
    language = spark.createDataFrame([
        ("M1", "SPOKEN", "Spanish", 2, 10), ("M1", "SPOKEN", "Hmong", 3, 10), ("M1", "WRITTEN", "Hmong", None, 10),
        ("M1", "WRITTEN", "Spanish", 1, 10), ("M2", "SPOKEN", "Farsi", 1, 11), ("M2", "SPOKEN", "Spanish", 1, 11),
    ], "member_identifier string, language_use string, language_code string, priority int, "
       "source_member_version_key long")
    codes = PB.member_language_codes(language, xwalk, REF)
    assert sorted(tuple(r)[:3] for r in codes.collect()) == [("M1", "6", None), ("M1", "7", "ES"), ("M2", "7", None)]
    # Spans repeat their member's rows; a member without languages has none.
    model = types.SimpleNamespace(language=language, now=REF, sources=types.SimpleNamespace(language_xwalk=xwalk))
    spans = spark.createDataFrame([(REF, "F", m, p, REF) for m, p in (("M1", "A"), ("M1", "B"), ("M2", "A"), ("M3", "A"))],
                                  "reference_date date, feed_code string, member_identifier string, "
                                  "benefit_plan_identifier string, member_benefit_plan_start_date date")
    children = PB.publish_languages(spans, model).collect()
    assert sorted((r.member_identifier, r.benefit_plan_identifier, r.language_use_indicator) for r in children) == [
        ("M1", "A", "6"), ("M1", "A", "7"), ("M1", "B", "6"), ("M1", "B", "7"), ("M2", "A", "7")]


def test_provider_location_is_matched_without_outer_spaces(spark):
    rows = [{"member_provider_oid": 1, "member_hcc_id": "M1", "member_history_fact_key": 1,
             "member_provider_relationship": "PCP", "supplier_location_hcc_id": " L1 ",
             "member_provider_current_flag": "Y", "member_provider_effective_date": ts(2026, 1, 1)}]
    members = spark.createDataFrame([("M1", 1)], "member_identifier string, source_member_version_key long")
    practice = spark.createDataFrame(
        [(7, "1 Main Street", None, "Town", "CA", "90001")],
        "supplier_loc_hist_fact_key long, address_line_1_text string, address_line_2_text string, city_name string, "
        "state_code string, zip_code string")
    found = E.build_provider(table(spark, "member_provider", rows), members, table(spark, "provider_supplier", []),
                             table(spark, "supplier_location", [{"supplier_loc_hist_fact_key": 7,
                                                                 "supplier_location_hcc_id": "L1  "}]), practice, REF)
    assert found.first().provider_address_line_1_text == "1 Main Street"


def test_counted_pick_equals_the_windowed_pick(spark, odd_dir):
    staged = E.stage_members(read_source(spark, odd_dir, "member_version"), REF)
    counted = E.count_member_versions(staged)
    assert diff(spark_rows(counted.drop("current_versions")), spark_rows(E.pick_member_versions(staged))) is None
    assert counted.agg(F.sum("current_versions")).first()[0] == staged.count()


def test_declared_rules_count_what_breaks_them(spark):
    def broken(name, rows):
        found = Q.broken_rules(table(spark, name, rows), name, Q.DECLARED_RULES[name]).collect()
        return {(r.rule_name, r.column_name): r.violations for r in found if r.violations}

    udt = {"udt_oid": 1, "member_hcc_id": "M1", "member_history_fact_key": 1, "udt_name": "a"}
    assert broken("member_udt", [udt, udt]) == {}
    assert broken("member_udt", [udt, {**udt, "udt_name": "b"}, {**udt, "udt_oid": None, "member_hcc_id": None}]) == {
        ("same_key_same_row", "udt_oid"): 1, ("never_null", "udt_oid"): 1, ("never_null", "member_hcc_id"): 1}
    county_row = {"county_name": "A County", "state_hcp_num": "501"}
    assert broken("county_xwalk", [county_row, {**county_row, "program": "x"}]) == {}
    assert broken("county_xwalk", [county_row, county_row]) == {("row_unique", None): 1}
    feed = {"feed_code": "A", "active_flag": "Y", "eligibility_timeframe_count": 0}
    assert broken("publication_feed", [feed, {**feed, "active_flag": "N"}]) == {("value_unique", "feed_code"): 1}
    assert broken("publication_feed", []) == {}
