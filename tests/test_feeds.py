"""Feed settings against reference SQL, and on hand-made rows where each setting turns one span away."""

from __future__ import annotations

import datetime as dt
import types

import pytest

from compare import diff, duck_connection, duck_rows, spark_rows
from spanwright.functions import columns as C
from spanwright.plans import feeds
from spanwright.plans import quality as Q
from spanwright.settings import EXCLUSION_FLAGS, FeedConfig

REF = dt.date(2026, 9, 1)


@pytest.mark.parametrize("folder", ["small", "odd"])
@pytest.mark.parametrize("name", sorted(feeds.REFERENCE_SQL))
def test_feed_report_matches_reference_sql(spark, small_dir, odd_dir, folder, name):
    location = small_dir if folder == "small" else odd_dir
    got = getattr(feeds, name)(spark, location)
    assert diff(spark_rows(got), duck_rows(duck_connection(location), feeds.REFERENCE_SQL[name])) is None


def test_comparing_feeds_is_symmetric_and_needs_active_ones(spark, small_dir):
    one = feeds.feed_population_diff(spark, small_dir, ("MONTHLY_A", "FULL_SCOPE"))
    other = feeds.feed_population_diff(spark, small_dir, ("FULL_SCOPE", "MONTHLY_A"))
    assert one.count() > 0 and diff(spark_rows(one), spark_rows(other)) is None
    assert feeds.feed_population_diff(spark, small_dir, ("MONTHLY_A", "MONTHLY_A")).isEmpty()
    with pytest.raises(Q.InputCheckError) as err:
        feeds.feed_population_diff(spark, small_dir, ("MONTHLY_A", "RETIRED"))
    assert err.value.code == 50020


@pytest.fixture(scope="module")
def model(spark):
    """Five made-up members with one span each: counties 01 to 04, the last two of a wellness programme."""
    start = dt.date(2026, 1, 1)
    rows = [("M1", "501", "01"), ("M2", "502", "02"), ("M3", "503", "03"), ("M4", "503", "04"), ("M5", None, None)]

    def frame(values, schema):
        return spark.createDataFrame(values, schema)

    return types.SimpleNamespace(
        spark=spark,
        member=frame([(m, "a" if m == "M1" else "P", None, h) for m, h, _ in rows],
                     "member_identifier string, member_status_code string, death_date date, hcp_number string"),
        hcp=frame([("501", None), ("502", "Managed Care"), ("503", "County Wellness and recovery")],
                  "hcp_number string, county_program_name string"),
        address=frame([(m, "Residential", "", c) for m, _, c in rows if c] + [("M5", "Residential", "PO Box Address", "01")],
                      "member_identifier string, address_type_name string, address_type string, county_2char_code string"),
        attribute=frame([("M2", "newborn", "true"), ("M3", "Newborn", "FALSE")],
                        "member_identifier string, attribute_name string, attribute_value string"),
        identifier=frame([("M1", "IT011", "1"), ("M2", "it011", " ")],
                         "member_identifier string, id_type_code string, identification_number string"),
        provider=frame([("M1", "PCP", "L1", "N1", "S1", start, None), ("M2", "pcp", "PSEUDO", "N2", "S1", start, None),
                        ("M3", "PCP", None, "N1", "S2", start, None)],
                       "member_identifier string, provider_relationship string, supplier_location_identifier string, "
                       "supplier_network_identifier string, supplier_identifier string, effective_date date, "
                       "expiration_date date"),
        plan_span=frame([(m, "MCAL011" if m == "M4" else "MCAL001", start, None, None, "Y", "N", 1) for m, _, _ in rows],
                        "member_identifier string, benefit_plan_identifier string, member_benefit_plan_start_date date, "
                        "member_benefit_plan_end_date date, aid_code string, full_scope_flag string, "
                        "share_of_cost_flag string, source_member_version_key long"))


@pytest.mark.parametrize("settings, kept", [
    ({}, "M1 M2 M3 M4 M5"),
    ({"member_status_filter": "A, X"}, "M1"),
    ({"county_filter": "01, 03"}, "M1 M3"),
    ({"exclude_wellrec_only_flag": "y"}, "M1 M2 M5"),
    ({"exclude_wellrec_only_flag": None, "wellrec_county_exception": "04, 09"}, "M1 M2 M4 M5"),
    ({"exclude_newborn_flag": "Y"}, "M1 M3 M4 M5"),
    ({"require_cin_extended_flag": "Y"}, "M1"),
    ({"exclude_unmet_soc_flag": "Y"}, "M1 M2 M3 M5"),
    ({"exclude_hcp_list": "501,502"}, "M3 M4 M5"),
    ({"include_direct_members_flag": "n"}, "M1"),
    ({"include_direct_members_flag": "O"}, "M2 M4 M5"),
    ({"include_direct_members_flag": None}, ""),
    ({"eligibility_date_source": "pcp", "capitation_network_scope": "n1"}, "M1 M3"),
    # Network and supplier must be listed on the same provider row.
    ({"eligibility_date_source": "PCP", "capitation_network_scope": "N2", "capitation_supplier_scope": "S2"}, ""),
])
def test_each_setting_keeps_the_right_members(model, settings, kept):
    feed = FeedConfig(feed_code="T").with_settings(**settings)
    judged = feeds.judged_spans(model, [FeedConfig(feed_code="OTHER"), feed], REF)
    found = feeds.select_populations(judged, model.provider, [feed])["T"]
    assert " ".join(sorted(r.member_identifier for r in found.collect())) == kept


def test_exclusion_report_counts_each_setting_by_itself(model):
    feed = FeedConfig(feed_code="T", county_filter="01", exclude_hcp_list="501",
                      eligibility_timeframe_qualifier="day").with_settings(**{f: "N" for f in EXCLUSION_FLAGS})
    rows = {r.setting_name: r.rejected_spans for r in feeds.exclusion_report(model, [feed], REF).collect()}
    assert rows == {name: 0 for name in feeds.SETTINGS} | {"county_filter": 4, "exclude_hcp_list": 1}


def test_lookback_unit_in_any_case():
    assert C.lookback_from(REF, 90, "day") == C.lookback_from(REF, 90, "DAY") == dt.date(2026, 6, 3)
    assert C.lookback_from(REF, 1, "Year") == dt.date(2025, 9, 1)
    assert C.lookback_from(REF, 5, "week") == REF
