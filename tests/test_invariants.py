"""Invariants over the sample extracts: keys, laws, rule effects and partitioning."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from compare import diff, spark_rows
from spanwright import settings
from spanwright.plans import eligibility as EL
from spanwright.plans import jobs
from spanwright.plans.model import DEFAULT_DATE
from spanwright.settings import FeedConfig

KEYS = {
    "build_hcp": ["hcp_number"],
    "build_member": ["member_identifier"],
    "build_plan_span": ["member_identifier", "benefit_plan_identifier",
                        "member_benefit_plan_start_date"],
    "build_address": ["member_identifier", "address_type_name", "address_type"],
    "build_language": ["member_identifier", "language_use", "language_code"],
    "build_identifier": ["member_identifier", "id_type_code", "effective_start_date"],
    "build_practice_address": ["supplier_loc_hist_fact_key"],
    "build_provider": ["member_identifier", "provider_relationship", "effective_date"],
    "build_attribute": ["member_identifier", "attribute_name"],
    "build_compliance": ["member_identifier", "compliance_program_name", "effective_date"],
    "build_other_insurance": ["member_identifier", "cob_policy_identifier"],
    "coverage_on_date": ["member_identifier"],
    "member_language_codes": ["member_identifier", "language_use_indicator"],
    "member_other_insurance_top5": ["member_identifier", "carrier_sequence"],
}


@pytest.fixture(scope="module")
def mid_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.mark.parametrize("name", sorted(KEYS))
def test_keys_are_unique(spark, odd_dir, name):
    df = getattr(jobs, name)(spark, odd_dir)
    assert df.groupBy(*KEYS[name]).count().filter("count > 1").count() == 0


def test_profile_law(spark, odd_dir):
    for r in jobs.profile_placeholder_dates(spark, odd_dir).collect():
        assert r.null_rows + r.real_rows + r.sentinel_rows == r.total_rows


def test_published_end_is_conformed_end_minus_one_day(spark, small_dir):
    spans = jobs.build_plan_span(spark, small_dir)
    pop = jobs.population_all_spans(spark, small_dir).withColumnRenamed(
        "member_benefit_plan_end_date", "published_end")
    key = ["member_identifier", "benefit_plan_identifier", "member_benefit_plan_start_date"]
    joined = pop.join(spans, key)
    assert joined.count() == pop.count()
    bad = joined.filter(~F.date_sub("member_benefit_plan_end_date", 1).eqNullSafe(
        F.col("published_end")))
    assert bad.count() == 0


RULE_SETTINGS = {
    "member_status_filter": "A",
    "benefit_plan_filter": "MCAL001,MCAL011",
    "exclude_hcp_list": "509,511",
    "exclude_benefit_plan_list": "MCAL002",
    "exclude_deceased_flag": "Y",
    "exclude_newborn_flag": "Y",
    "exclude_duplicate_flag": "Y",
    "exclude_non_full_scope_flag": "Y",
    "exclude_unmet_soc_flag": "Y",
    "exclude_wellrec_only_flag": "Y",
    "require_cin_extended_flag": "Y",
    "include_direct_members_flag": "N",
    "span_policy": settings.SPAN_POLICY_MOST_RECENT,
}


def test_every_rule_removes_some_spans_and_keeps_some(spark, mid_dir):
    model = jobs.model_at(spark, mid_dir, materialize=("member", "provider"))
    base = FeedConfig(feed_code="ALL")
    everyone = EL.select_population(model, base, DEFAULT_DATE).count()
    for setting, value in RULE_SETTINGS.items():
        kept = EL.select_population(model, base.with_settings(**{setting: value}),
                                    DEFAULT_DATE).count()
        assert 0 < kept < everyone, (setting, kept, everyone)


def test_results_do_not_depend_on_partitioning(spark, small_dir):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        three = spark_rows(jobs.publish_spans(spark, small_dir).drop("insert_batch_id"))
        spark.conf.set("spark.sql.shuffle.partitions", "17")
        seventeen = spark_rows(jobs.publish_spans(spark, small_dir).drop("insert_batch_id"))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert diff(three, seventeen) is None
