"""Published feed tables: the span record and its language and other-insurance children.

Every published table starts with the span key ``reference_date, feed_code,
member_identifier, benefit_plan_identifier, member_benefit_plan_start_date``
and ends with the lineage columns.  All member details are reduced to one
row per member first and gathered in one aggregation, so the population is
shuffled once and joined once.  The carrier
count is derived per member from the same top-five ranking as the child
table, so the span record is complete before it is written.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spanwright import settings
from spanwright.functions import columns as C
from spanwright.operators import relational as R
from spanwright.plans import eligibility as EL
from spanwright.plans import entities as E
from spanwright.plans.model import EnrollmentModel
from spanwright.settings import FeedConfig

SPAN_KEY = ["reference_date", "feed_code", "member_identifier", "benefit_plan_identifier",
            "member_benefit_plan_start_date"]

SPAN_COLUMNS = SPAN_KEY + [
    "member_benefit_plan_end_date", "member_status_code", "medicare_status_code",
    "maintenance_type_code", "cin_identifier", "aid_code", "afs_format_code",
    "last_name", "first_name", "middle_name", "name_prefix", "name_suffix",
    "birth_date", "death_date", "gender_code", "primary_ethnicity_code",
    "native_american_alaskan_flag",
    "address_line_1_text", "address_line_2_text", "city_name", "state_code", "zip_code",
    "county_code",
    "mailing_address_line_1_text", "mailing_address_line_2_text", "mailing_city_name",
    "mailing_state_code", "mailing_zip_code",
    "phone_number", "hcp_number", "full_scope_flag", "share_of_cost_flag",
    "ccs_flag", "ccs_start_date", "ccs_end_date",
    "pcp_organisation_name", "pcp_npi", "pcp_address_line_1_text", "pcp_address_line_2_text",
    "pcp_city_name", "pcp_state_code", "pcp_zip_code", "pcp_phone_number",
    "employment_status_code", "direct_member_flag", "wellrec_scope",
    "cob_carrier_count", "source_member_version_key", "insert_batch_id",
]

LANGUAGE_COLUMNS = SPAN_KEY[:] + ["language_use_indicator", "language_code",
                                  "source_member_version_key", "insert_batch_id"]

INSURANCE_COLUMNS = SPAN_KEY[:] + [
    "carrier_sequence", "payer_responsibility_code", "cob_policy_identifier",
    "coordination_of_benefits_code", "coverage_scope_code", "cob_effective_date",
    "cob_termination_date", "carrier_name", "source_member_version_key", "insert_batch_id"]


# --- member-level details ----------------------------------------------------

def primary_pcp_details(provider: DataFrame, keep_location: bool = False) -> DataFrame:
    """The published PCP columns of each member's primary PCP.

    ``keep_location`` adds the PCP's location and a presence marker for the
    direct-member flag.
    """
    extra = ([F.col("supplier_location_identifier").alias("__pcp_location"),
              F.lit(True).alias("__has_pcp")] if keep_location else [])
    return EL.primary_pcp(provider).select(
        "member_identifier", *extra,
        C.clip("provider_organisation_name", 60).alias("pcp_organisation_name"),
        F.col("provider_npi").alias("pcp_npi"),
        C.clip("provider_address_line_1_text", 55).alias("pcp_address_line_1_text"),
        C.clip("provider_address_line_2_text", 55).alias("pcp_address_line_2_text"),
        C.clip("provider_city_name", 30).alias("pcp_city_name"),
        F.col("provider_state_code").alias("pcp_state_code"),
        C.clip("provider_zip_code", 5).alias("pcp_zip_code"),
        C.clip("provider_phone_number", 20).alias("pcp_phone_number"),
    )


def primary_ethnicity(ethnicity: DataFrame) -> DataFrame:
    """One ethnicity per member: lowest priority (NULL first), then smallest code."""
    picked = R.keep_first(ethnicity, ["member_identifier"], [
        F.col("priority").asc_nulls_first(), F.col("ethnicity_code").asc()])
    return picked.select("member_identifier",
                         C.clip("ethnicity_code", 10).alias("primary_ethnicity_code"), "ethnicity_name")


def preferred_phone(contact: DataFrame) -> DataFrame:
    """One phone per member by type preference (home, mobile, work, other), then type name."""
    picked = R.keep_first(contact, ["member_identifier"], [
        C.preference_rank("phone_type_name", settings.PHONE_PREFERENCE),
        F.col("phone_type_name").asc()])
    return picked.select(
        "member_identifier", "phone_type_name",
        C.clip(C.concat_strict("phone_area_code", "phone_number"), 20).alias("phone_number"))


def language_x12_mapping(language_xwalk: DataFrame, now: dt.date) -> DataFrame:
    """One X12 code per language description from the active crosswalk rows (minimum raw code)."""
    rows = E.active_language_xwalk(language_xwalk, now).filter(
        C.clean("lang_x12_code").isNotNull())
    return rows.groupBy("lang_description").agg(F.min("lang_x12_code").alias("lang_x12_code"))


def member_language_codes(language: DataFrame, language_xwalk: DataFrame,
                          now: dt.date) -> DataFrame:
    """At most one spoken and one written language per member, with indicator and X12 code."""
    picked = R.keep_first(language, ["member_identifier", "language_use"], [
        F.col("priority").asc_nulls_first(), F.col("language_code").asc()])
    mapping = language_x12_mapping(language_xwalk, now).select(
        F.col("lang_description").alias("__desc"), F.col("lang_x12_code").alias("__x12"))
    out = picked.join(mapping, picked["language_code"] == mapping["__desc"], "left")
    return out.select(
        "member_identifier",
        C.decode("language_use", settings.LANGUAGE_USE_CODES).alias("language_use_indicator"),
        C.clean("__x12").alias("language_code"),
        "source_member_version_key",
    )


def member_other_insurance_top5(other_insurance: DataFrame) -> DataFrame:
    """Each member's top policies in carrier order: open-ended first, latest end, highest policy."""
    ranked = R.top_n(other_insurance, ["member_identifier"], [
        F.col("termination_date").isNotNull().cast("int"),
        F.col("termination_date").desc_nulls_last(),
        F.col("cob_policy_identifier").desc()], settings.MAX_PUBLISHED_POLICIES, seq="__seq")
    return ranked.select(
        "member_identifier",
        F.col("__seq").cast("smallint").alias("carrier_sequence"),
        F.lit(settings.PAYER_RESPONSIBILITY_CODE).alias("payer_responsibility_code"),
        C.clip(F.col("cob_policy_identifier").cast("string"), 50).alias("cob_policy_identifier"),
        F.lit(settings.COORDINATION_OF_BENEFITS_CODE).alias("coordination_of_benefits_code"),
        "coverage_scope_code",
        F.col("effective_date").alias("cob_effective_date"),
        F.col("termination_date").alias("cob_termination_date"),
        C.clip("carrier_name", 60).alias("carrier_name"),
        "source_member_version_key",
    )


def carrier_counts(top5: DataFrame) -> DataFrame:
    """Published carriers per member."""
    return top5.groupBy("member_identifier").agg(
        F.count(F.lit(1)).cast("smallint").alias("cob_carrier_count"))


# --- published tables --------------------------------------------------------

MEMBER_DETAIL_COLUMNS = [
    "medicare_status_code", "afs_format_code", "last_name", "first_name", "middle_name",
    "name_prefix", "name_suffix", "birth_date", "death_date", "gender_code",
    "native_american_alaskan_flag", "hcp_number", "ccs_flag", "ccs_start_date", "ccs_end_date",
    "employment_status_code"]


def member_profile(model: EnrollmentModel) -> DataFrame:
    """Every published detail that depends on the member alone, one row per snapshot member.

    Identifiers, ethnicity, addresses, phone, primary care provider, direct and
    wellness flags and the carrier count do not depend on the feed or the date,
    so a load can write this once and every feed's publish joins it once.
    """
    m = model.member
    pcp = primary_pcp_details(model.provider, keep_location=True)
    direct = EL.direct_flag(F.col("__has_pcp").isNotNull(), F.col("__pcp_location"))
    details = R.gather(
        m.select("member_identifier", *MEMBER_DETAIL_COLUMNS), "member_identifier",
        EL.published_cin(model.identifier),
        primary_ethnicity(model.ethnicity).drop("ethnicity_name"),
        *EL.street_addresses(model.address),
        preferred_phone(model.contact).drop("phone_type_name"),
        pcp,
        EL.wellrec_scopes(m, model.hcp, model.compliance),
        carrier_counts(member_other_insurance_top5(model.other_insurance)))
    return (
        details
        .withColumn("direct_member_flag", direct)
        .withColumn("cob_carrier_count",
                    F.coalesce(F.col("cob_carrier_count"), F.lit(0).cast("smallint")))
        .drop("__has_pcp", "__pcp_location")
    )


def publish_spans(population: DataFrame, model: EnrollmentModel, feed: FeedConfig,
                  reference_date: dt.date, batch_id: int | None = None,
                  profile: DataFrame | None = None) -> DataFrame:
    """The 53-column span record for a population, plus its carrier count.

    ``profile`` is a written ``member_profile``; without it the profile is built
    from the model.
    """
    maintenance = (settings.FULL_FILE_MAINTENANCE_TYPE if (feed.file_type or "").upper() == "FULL" else None)
    details = profile if profile is not None else member_profile(model)
    out = population.join(details, "member_identifier", "inner")
    return out.select(
        F.lit(reference_date).cast("date").alias("reference_date"),
        F.lit(feed.feed_code).alias("feed_code"),
        "member_identifier", "benefit_plan_identifier",
        F.col("pub_start_date").alias("member_benefit_plan_start_date"),
        C.inclusive_end("pub_end_date").alias("member_benefit_plan_end_date"),
        F.lit(settings.PUBLISHED_STATUS_CODE).alias("member_status_code"),
        "medicare_status_code",
        F.lit(maintenance).cast("string").alias("maintenance_type_code"),
        "cin_identifier", "aid_code", "afs_format_code",
        C.clip("last_name", 60).alias("last_name"),
        C.clip("first_name", 35).alias("first_name"),
        C.clip("middle_name", 25).alias("middle_name"),
        C.clip("name_prefix", 10).alias("name_prefix"),
        C.clip("name_suffix", 10).alias("name_suffix"),
        "birth_date", "death_date", "gender_code", "primary_ethnicity_code",
        "native_american_alaskan_flag",
        "address_line_1_text", "address_line_2_text", "city_name", "state_code", "zip_code",
        "county_code",
        "mailing_address_line_1_text", "mailing_address_line_2_text", "mailing_city_name",
        "mailing_state_code", "mailing_zip_code",
        "phone_number", "hcp_number", "full_scope_flag",
        F.coalesce(F.col("share_of_cost_flag"), F.lit("N")).alias("share_of_cost_flag"),
        "ccs_flag", "ccs_start_date", "ccs_end_date",
        "pcp_organisation_name", "pcp_npi", "pcp_address_line_1_text", "pcp_address_line_2_text",
        "pcp_city_name", "pcp_state_code", "pcp_zip_code", "pcp_phone_number",
        "employment_status_code", "direct_member_flag", "wellrec_scope",
        F.coalesce(F.col("cob_carrier_count"), F.lit(0).cast("smallint")).alias("cob_carrier_count"),
        "source_member_version_key",
        F.lit(batch_id).cast("int").alias("insert_batch_id"),
    )


def publish_languages(spans: DataFrame, model: EnrollmentModel,
                      batch_id: int | None = None, codes: DataFrame | None = None) -> DataFrame:
    """Each published span repeated with its member's published languages.

    ``codes`` is a written ``member_language_codes``; without it they are picked from the model.
    """
    if codes is None:
        codes = member_language_codes(model.language, model.sources.language_xwalk, model.now)
    out = spans.select(*SPAN_KEY).join(codes, "member_identifier", "inner")
    return out.select(*SPAN_KEY, "language_use_indicator", "language_code",
                      "source_member_version_key",
                      F.lit(batch_id).cast("int").alias("insert_batch_id"))


def publish_other_insurance(spans: DataFrame, model: EnrollmentModel,
                            batch_id: int | None = None, top5: DataFrame | None = None) -> DataFrame:
    """Each published span repeated with its member's top five policies.

    ``top5`` is a written ``member_other_insurance_top5``; without it they are picked from the model.
    """
    if top5 is None:
        top5 = member_other_insurance_top5(model.other_insurance)
    out = spans.select(*SPAN_KEY).join(top5, "member_identifier", "inner")
    return out.select(*INSURANCE_COLUMNS[:-1],
                      F.lit(batch_id).cast("int").alias("insert_batch_id"))
