"""Conformed member-centred tables built from the source extracts.

Each builder is a pure function from DataFrames to a DataFrame.  Member
satellites keep only rows of the member version that won the snapshot
(a semi-join on the version key), clean their fields, and keep one row per
de-duplication key.  The key is always the *output* key (trimmed and clipped),
so leading spaces in the extract cannot produce duplicate keys.

Joins to the member snapshot shuffle on the member keys; the planner broadcasts
the county dimension and the language crosswalk, fixed code lists, by their size.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spanwright import settings
from spanwright.functions import columns as C
from spanwright.functions import predicates as P
from spanwright.operators import relational as R


def member_id(c: str = "member_hcc_id"):
    """Business member key: trimmed, case kept."""
    return F.trim(F.col(c))


# --- core ------------------------------------------------------------------

def build_hcp(county_xwalk: DataFrame) -> DataFrame:
    """County health-care-plan dimension, one row per trimmed HCP number.

    Every column is an independent maximum, so a row may mix crosswalk rows.
    """
    hcp = F.trim(F.col("state_hcp_num"))
    staged = county_xwalk.filter(C.clean("state_hcp_num").isNotNull()).select(
        hcp.alias("hcp_number"),
        F.col("county_name").alias("hcp_name"),
        C.clip("county_code", 2).alias("county_code"),
        C.whole_number("county_no", "smallint").alias("county_number"),
        C.clip("program", 30).alias("county_program_name"),
    )
    return R.collapse_max(staged, ["hcp_number"],
                          ["hcp_name", "county_code", "county_number", "county_program_name"])


def stage_members(member_version: DataFrame, as_of: dt.date) -> DataFrame:
    """Live member versions valid at ``as_of`` with an id and a status, cleaned."""
    return clean_versions(member_version.filter(
        P.valid_at("version_eff_date", "version_exp_date", as_of))).drop("version_eff_date")


def clean_versions(member_version: DataFrame) -> DataFrame:
    """Live member versions of any time with an id and a status, cleaned, with their start."""
    live = member_version.filter(
        P.not_deleted()
        & F.col("member_hcc_id").isNotNull()
        & F.col("member_status").isNotNull())
    return live.select(
        member_id().alias("member_identifier"),
        F.col("member_history_fact_key").alias("source_member_version_key"),
        C.clean("member_last_name").alias("last_name"),
        C.clean("member_first_name").alias("first_name"),
        C.clean("member_middle_name").alias("middle_name"),
        C.clean("member_name_prefix").alias("name_prefix"),
        C.clean("member_name_suffix").alias("name_suffix"),
        C.as_date("member_birth_date").alias("birth_date"),
        C.as_date("member_death_date").alias("death_date"),
        C.clip("member_gender_code", 1).alias("gender_code"),
        C.clip("marital_status_code", 1).alias("marital_status_code"),
        C.clip("is_native_american_alaskan", 1).alias("native_american_alaskan_flag"),
        C.clip("member_status", 1).alias("member_status_code"),
        C.clean("hcp_number").alias("hcp_number"),
        C.as_date("member_effective_date").alias("enrollment_start_date"),
        C.null_listed_dates("member_termination_date").alias("enrollment_end_date"),
        C.clean("employment_status_code").alias("employment_status_code"),
        "version_eff_date",
    )


def limit_staged(staged: DataFrame, row_limit: int) -> DataFrame:
    """Trial-run cap on staged rows, before de-duplication; 0 means no cap.

    The cap is a global top-N on (member id, version key), which Spark runs as
    per-task top-N followed by one final merge of at most N rows per task.
    """
    if not row_limit:
        return staged
    return staged.orderBy("member_identifier", "source_member_version_key").limit(row_limit)


def pick_member_versions(staged: DataFrame) -> DataFrame:
    """One version per member: latest enrollment start (NULL last), then highest version key."""
    return R.keep_first(staged, ["member_identifier"], [
        F.col("enrollment_start_date").desc_nulls_last(),
        F.col("source_member_version_key").desc()])


def count_member_versions(staged: DataFrame) -> DataFrame:
    """The pick of ``pick_member_versions`` with how many ``current_versions`` it was made from.

    One aggregate for loads that write every column; where only some are read, the
    other form lets the scan skip the rest.
    """
    latest = F.struct("enrollment_start_date", "source_member_version_key")
    picked = staged.groupBy("member_identifier").agg(
        F.max_by(F.struct(*staged.columns), latest).alias("version"),
        F.count(F.lit(1)).alias("current_versions"))
    return picked.select("version.*", "current_versions")


def build_member(member_version: DataFrame, hcp: DataFrame, as_of: dt.date,
                 row_limit: int = 0) -> DataFrame:
    """Point-in-time member snapshot with HCP numbers the dimension does not know nulled."""
    return snapshot(pick_member_versions(limit_staged(stage_members(member_version, as_of), row_limit)), hcp)


def snapshot(picked: DataFrame, hcp: DataFrame) -> DataFrame:
    """Picked member versions as snapshot rows: unknown HCP numbers nulled, fixed columns added."""
    out = R.null_orphans(picked, "hcp_number", hcp, "hcp_number")
    return out.withColumns({
        "medicare_status_code": F.lit(None).cast("string"),
        "ccs_flag": F.lit("N"),
        "afs_format_code": F.lit(None).cast("string"),
        "ccs_start_date": F.lit(None).cast("date"),
        "ccs_end_date": F.lit(None).cast("date"),
    })


def stage_spans(plan_selection: DataFrame) -> DataFrame:
    """Live plan selections with member, plan and start, cleaned; negative spans dropped."""
    live = plan_selection.filter(
        P.not_deleted()
        & F.col("member_hcc_id").isNotNull()
        & F.col("benefit_plan_hcc_id").isNotNull()
        & F.col("member_plan_start_date").isNotNull())
    staged = live.select(
        member_id().alias("member_identifier"),
        C.clip(F.trim(F.col("benefit_plan_hcc_id")), 50).alias("benefit_plan_identifier"),
        C.as_date("member_plan_start_date").alias("member_benefit_plan_start_date"),
        C.null_listed_dates("member_plan_end_date").alias("member_benefit_plan_end_date"),
        C.clip("is_fullscope", 1).alias("full_scope_flag"),
        C.clip("is_soc", 1).alias("share_of_cost_flag"),
        C.clean("member_terminate_reason_name").alias("terminate_reason_name"),
        C.clean("disenroll_reason").alias("disenroll_reason"),
        F.col("member_plan_sel_hist_fact_key").alias("source_member_version_key"),
    )
    return staged.filter(P.valid_span("member_benefit_plan_start_date",
                                      "member_benefit_plan_end_date", allow_empty=True))


SPAN_KEY = ["member_identifier", "benefit_plan_identifier", "member_benefit_plan_start_date"]


def collapse_spans(staged: DataFrame) -> DataFrame:
    """One span per key from independent column maxima (a closed end beats an open one)."""
    return R.collapse_max(staged, SPAN_KEY, [
        "member_benefit_plan_end_date", "full_scope_flag", "share_of_cost_flag",
        "terminate_reason_name", "disenroll_reason", "source_member_version_key"])


def build_plan_span(plan_selection: DataFrame, members: DataFrame) -> DataFrame:
    """Coverage spans per member, plan and start of snapshot members.

    Selections are first collapsed per key (partial aggregation shrinks
    re-sent rows before the shuffle); the member semi-join then drops orphans.
    """
    spans = collapse_spans(stage_spans(plan_selection))
    return R.semi_join(spans, members, "member_identifier").withColumn(
        "aid_code", F.lit(None).cast("string"))


# --- satellites ------------------------------------------------------------

def _scoped(child: DataFrame, members: DataFrame) -> DataFrame:
    """Live child rows of the winning member versions."""
    return R.scope_to_version(child.filter(P.not_deleted()), members)


def _in_members(df: DataFrame, members: DataFrame) -> DataFrame:
    return R.semi_join(df, members, "member_identifier")


def stage_addresses(address: DataFrame, members: DataFrame) -> DataFrame:
    """Address candidates of the winning member versions, cleaned, before the pick."""
    rows = _scoped(address, members)
    type_name = F.coalesce(C.clean("member_address_type_name"),
                           F.lit(settings.UNKNOWN_ADDRESS_TYPE_NAME))
    po_box = F.when(F.trim(F.col("address_type")) == settings.PO_BOX_ADDRESS_TYPE,
                    F.lit(settings.PO_BOX_ADDRESS_TYPE)).otherwise(F.lit(""))
    staged = rows.select(
        member_id().alias("member_identifier"),
        type_name.alias("address_type_name"),
        po_box.alias("address_type"),
        C.clip("rec_type", 50).alias("rec_type"),
        C.clean("address_line").alias("address_line_1_text"),
        C.clean("address_line_2").alias("address_line_2_text"),
        C.clean("address_line_3").alias("address_line_3_text"),
        C.clean("city_name").alias("city_name"),
        C.exact_length("state_code", 2).alias("state_code"),
        C.clean("zip_code", ["-"]).alias("zip_code"),
        C.clean("zip_4_code").alias("zip_plus4"),
        C.clean("county_code", ["-"]).alias("county_fips_code"),
        C.clean("country_code").alias("country_code"),
        C.null_implausible_dates("eff_date").alias("effective_date"),
        C.null_implausible_dates("end_date").alias("end_date"),
        F.col("priority"),
        F.col("member_history_fact_key").alias("source_member_version_key"),
        F.col("address_oid"),
    )
    return _in_members(staged, members)


ADDRESS_KEY = ["member_identifier", "address_type_name", "address_type"]


def build_address(address: DataFrame, members: DataFrame, hcp: DataFrame) -> DataFrame:
    """One address per member, type name and PO-box marker: lowest priority (NULL first), newest row.

    County number and code come from the member's HCP, not from the address.
    """
    picked = R.keep_first(stage_addresses(address, members), ADDRESS_KEY, [
        F.col("priority").asc_nulls_first(), F.col("address_oid").desc()]).drop("address_oid")
    county = members.select("member_identifier", "hcp_number").join(
        hcp.select("hcp_number", "county_number", F.col("county_code").alias("county_2char_code")),
        "hcp_number", "left").drop("hcp_number")
    return picked.join(county, "member_identifier", "left")


def active_language_xwalk(language_xwalk: DataFrame, now: dt.date) -> DataFrame:
    """Crosswalk rows whose end date is after ``now`` (a NULL end never matches)."""
    return language_xwalk.filter(P.unexpired("end_date", now, null_is_open=False))


def build_language(language: DataFrame, members: DataFrame, language_xwalk: DataFrame,
                   now: dt.date) -> DataFrame:
    """One language per member, use and name.

    Use is SPOKEN when a spoken name is present, else WRITTEN.  The name is the
    active crosswalk description of the domain code, else the raw name.
    """
    return pick_languages(language, members, language_xwalk, now).drop("source_row")


def pick_languages(language: DataFrame, members: DataFrame, language_xwalk: DataFrame,
                   now: dt.date) -> DataFrame:
    """``build_language`` with the ``source_row`` each language came from.

    A row whose code has several crosswalk descriptions may give several languages.
    Exact copies of a row share one ``source_row``.
    """
    spoken, written = C.clean("spoken_lang"), C.clean("written_lang")
    rows = _scoped(language, members).filter(spoken.isNotNull() | written.isNotNull()).withColumn(
        "source_row", F.struct("language_oid", F.xxhash64(*language.columns).alias("content")))
    xwalk = active_language_xwalk(language_xwalk, now).select(
        F.col("lang_hrp_code").alias("__code"), F.col("lang_description").alias("__desc"))
    rows = rows.join(xwalk, F.trim(rows["language_domain_code"]) == xwalk["__code"], "left")
    staged = rows.select(
        member_id().alias("member_identifier"),
        F.when(spoken.isNotNull(), F.lit("SPOKEN")).otherwise(F.lit("WRITTEN")).alias("language_use"),
        C.clip(F.coalesce(F.col("__desc"), spoken, written), 50).alias("language_code"),
        F.col("priority"),
        C.clip("lang_source", 15).alias("language_source"),
        F.col("member_history_fact_key").alias("source_member_version_key"),
        "source_row",
    )
    return R.keep_first(staged, ["member_identifier", "language_use", "language_code"], [
        F.col("priority").asc_nulls_first(), F.col("source_row").desc()])


def build_ethnicity(ethnicity: DataFrame, members: DataFrame) -> DataFrame:
    """One ethnicity per member and code: lowest priority (NULL first), then newest row."""
    rows = _scoped(ethnicity, members).filter(C.clean("ethnicity_code").isNotNull())
    staged = rows.select(
        member_id().alias("member_identifier"),
        F.trim(F.col("ethnicity_code")).alias("ethnicity_code"),
        C.clip("ethnicity_name", 50).alias("ethnicity_name"),
        F.col("priority"),
        F.col("member_history_fact_key").alias("source_member_version_key"),
        F.col("ethnicity_oid"),
    )
    picked = R.keep_first(staged, ["member_identifier", "ethnicity_code"], [
        F.col("priority").asc_nulls_first(), F.col("ethnicity_oid").desc()])
    return picked.drop("ethnicity_oid")


def build_identifier(other_id: DataFrame, members: DataFrame) -> DataFrame:
    """Identifiers of types starting ``IT``: one per member, type and start date, newest row."""
    type_code = F.trim(F.col("id_type_code"))
    rows = _scoped(other_id, members).filter(
        type_code.startswith(settings.IDENTIFIER_TYPE_PREFIX)
        & F.col("effective_start_date").isNotNull()
        & C.clean("identification_number").isNotNull())
    staged = rows.select(
        member_id().alias("member_identifier"),
        type_code.alias("id_type_code"),
        C.as_date("effective_start_date").alias("effective_start_date"),
        C.clip("id_type_name", 50).alias("id_type_name"),
        F.trim(F.col("identification_number")).alias("identification_number"),
        C.null_implausible_dates("effective_end_date").alias("effective_end_date"),
        C.clean("state_code").alias("state_code"),
        C.clean("country_code").alias("country_code"),
        F.col("member_history_fact_key").alias("source_member_version_key"),
        F.col("member_other_id_oid"),
    )
    picked = R.keep_first(staged, ["member_identifier", "id_type_code", "effective_start_date"],
                          [F.col("member_other_id_oid").desc()])
    return picked.drop("member_other_id_oid")


def build_contact(contact: DataFrame, members: DataFrame) -> DataFrame:
    """One phone per member and phone type, newest row; rows without a phone or type dropped."""
    rows = _scoped(contact, members).filter(
        C.clean("phone_nbr").isNotNull() & C.clean("phone_type_name").isNotNull())
    staged = rows.select(
        member_id().alias("member_identifier"),
        F.trim(F.col("phone_type_name")).alias("phone_type_name"),
        C.clean("phone_country_cd").alias("phone_country_code"),
        C.clean("phone_area_cd").alias("phone_area_code"),
        F.trim(F.col("phone_nbr")).alias("phone_number"),
        C.clean("phone_ext_nbr").alias("phone_extension"),
        C.clean("contact_info_email_addr_txt").alias("email_address"),
        F.col("member_history_fact_key").alias("source_member_version_key"),
        F.col("contact_info_oid"),
    )
    picked = R.keep_first(staged, ["member_identifier", "phone_type_name"],
                          [F.col("contact_info_oid").desc()])
    return picked.drop("contact_info_oid")


def practice_candidates(address: DataFrame) -> DataFrame:
    """Live supplier practice address rows that name a location key."""
    return address.filter(
        P.not_deleted()
        & (F.col("rec_type") == settings.PRACTICE_REC_TYPE)
        & F.col("supplier_loc_hist_fact_key").isNotNull())


def build_practice_address(address: DataFrame) -> DataFrame:
    """One practice address per supplier location key: a NULL address type first, then newest row."""
    picked = R.keep_first(practice_candidates(address), ["supplier_loc_hist_fact_key"], [
        F.col("address_type").isNotNull().cast("int"), F.col("address_oid").desc()])
    return picked.select(
        "supplier_loc_hist_fact_key",
        C.clean("address_line").alias("address_line_1_text"),
        C.clean("address_line_2").alias("address_line_2_text"),
        C.clean("city_name").alias("city_name"),
        C.exact_length("state_code", 2).alias("state_code"),
        C.clean("zip_code", ["-"]).alias("zip_code"),
    )


def live_suppliers(supplier: DataFrame, as_of: dt.date) -> DataFrame:
    """One live, unexpired version per supplier: earliest expiry (NULL last), then smallest values."""
    rows = supplier.filter(P.not_deleted() & P.unexpired("version_exp_date", as_of, null_is_open=True))
    staged = rows.select(
        F.col("supplier_hcc_id"),
        C.clip("supplier_name", 150).alias("provider_organisation_name"),
        C.clean("supplier_npi").alias("provider_npi"),
        C.clip("supplier_contact_name", 500).alias("provider_contact_name"),
        C.clip(C.clean("telephone_number"), 34).alias("provider_phone_number"),
        C.clip(C.clean("telephone_extension"), 7).alias("provider_phone_extension"),
        F.col("version_exp_date"),
    )
    return R.keep_first(staged, ["supplier_hcc_id"], [
        F.col("version_exp_date").asc_nulls_last(),
        F.col("provider_organisation_name").asc_nulls_first(),
        F.col("provider_npi").asc_nulls_first(),
        F.col("provider_phone_number").asc_nulls_first(),
        F.col("provider_contact_name").asc_nulls_first(),
        F.col("provider_phone_extension").asc_nulls_first(),
    ]).drop("version_exp_date")


def live_locations(location: DataFrame, as_of: dt.date) -> DataFrame:
    """One live, unexpired location version per location id: earliest expiry (NULL last), smallest key."""
    rows = location.filter(P.not_deleted() & P.unexpired(
        "version_exp_date", as_of, null_is_open=True)).withColumn(
        "supplier_location_hcc_id", F.trim("supplier_location_hcc_id"))
    return R.keep_first(rows, ["supplier_location_hcc_id"], [
        F.col("version_exp_date").asc_nulls_last(),
        F.col("supplier_loc_hist_fact_key").asc_nulls_first(),
    ]).select("supplier_location_hcc_id", "supplier_loc_hist_fact_key")


PROVIDER_KEY = ["member_identifier", "provider_relationship", "effective_date"]


def pick_assignments(provider: DataFrame, members: DataFrame) -> DataFrame:
    """Current provider assignments, one per member, relationship and effective date.

    ``__supplier`` and ``__location`` are the keys that details are looked up by.
    """
    rows = _scoped(provider, members).filter(
        (F.upper("member_provider_current_flag") == "Y")
        & F.col("member_provider_effective_date").isNotNull())
    staged = rows.select(
        member_id().alias("member_identifier"),
        C.clip(F.trim(F.col("member_provider_relationship")), 50).alias("provider_relationship"),
        C.as_date("member_provider_effective_date").alias("effective_date"),
        C.null_implausible_dates("member_provider_expiration_date").alias("expiration_date"),
        C.clean("supplier_location_hcc_id").alias("supplier_location_identifier"),
        C.clean("supplier_hcc_id").alias("supplier_identifier"),
        C.clean("supplier_network_hcc_id").alias("supplier_network_identifier"),
        C.clip("auto_assigned", 1).alias("auto_assigned_flag"),
        C.clip("provider_selection_reason_name", 50).alias("selection_reason_name"),
        F.col("member_history_fact_key").alias("source_member_version_key"),
        F.col("supplier_hcc_id").alias("__supplier"),
        F.trim(F.col("supplier_location_hcc_id")).alias("__location"),
        F.col("member_provider_oid"),
    )
    picked = R.keep_first(staged, PROVIDER_KEY, [F.col("member_provider_oid").desc()])
    return picked.drop("member_provider_oid")


def build_provider(provider: DataFrame, members: DataFrame, supplier: DataFrame,
                   location: DataFrame, practice: DataFrame, as_of: dt.date) -> DataFrame:
    """Current provider assignments with supplier details and the practice address.

    Many assignments share one placeholder supplier or location.  Both lookups
    spread the assignments of a key over several tasks and repeat the small side
    in each, so no such key ends up in one task.
    """
    picked = pick_assignments(provider, members)
    suppliers = live_suppliers(supplier, as_of).withColumnRenamed("supplier_hcc_id", "__supplier")
    out = R.spread_lookup(picked, suppliers, "__supplier", "member_identifier")

    addresses = live_locations(location, as_of).join(practice, "supplier_loc_hist_fact_key", "inner")
    addresses = addresses.select(
        F.col("supplier_location_hcc_id").alias("__location"),
        F.col("address_line_1_text").alias("provider_address_line_1_text"),
        F.col("address_line_2_text").alias("provider_address_line_2_text"),
        F.col("city_name").alias("provider_city_name"),
        F.col("state_code").alias("provider_state_code"),
        F.col("zip_code").alias("provider_zip_code"),
    )
    out = R.spread_lookup(out, addresses, "__location", "member_identifier")
    return out.drop("__supplier", "__location")


def build_attribute(udt: DataFrame, members: DataFrame) -> DataFrame:
    """Name/value attributes: one per member and attribute name, newest row."""
    name = C.clip(F.trim(F.col("udt_attr_name")), 150)
    rows = _scoped(udt, members).filter(F.nullif(name, F.lit("")).isNotNull())
    staged = rows.select(
        member_id().alias("member_identifier"),
        name.alias("attribute_name"),
        C.clean("udt_attr_value").alias("attribute_value"),
        C.clip("udt_name", 20).alias("attribute_source"),
        F.col("member_history_fact_key").alias("source_member_version_key"),
        F.col("udt_oid"),
    )
    picked = R.keep_first(staged, ["member_identifier", "attribute_name"], [F.col("udt_oid").desc()])
    return picked.drop("udt_oid")


def build_compliance(program: DataFrame, members: DataFrame) -> DataFrame:
    """Current compliance programme enrolments: one per member, programme and start, newest row."""
    rows = _scoped(program, members).filter(
        P.is_current("member_compl_prog_current_flag")
        & F.col("member_compl_prog_eff_date").isNotNull())
    staged = rows.select(
        member_id().alias("member_identifier"),
        C.clip(F.trim(F.col("program_name")), 255).alias("compliance_program_name"),
        C.as_date("member_compl_prog_eff_date").alias("effective_date"),
        C.null_implausible_dates("member_compl_prog_term_date").alias("termination_date"),
        C.whole_number("priority", "int").alias("priority"),
        C.clean("compliance_code").alias("compliance_code"),
        C.clean("compl_prog_status").alias("status_code"),
        C.clip("member_compl_prog_current_flag", 1).alias("current_flag"),
        F.col("member_history_fact_key").alias("source_member_version_key"),
        F.col("compliance_program_oid"),
    )
    picked = R.keep_first(staged, ["member_identifier", "compliance_program_name", "effective_date"],
                          [F.col("compliance_program_oid").desc()])
    return picked.drop("compliance_program_oid")


def build_other_insurance(insurance: DataFrame, members: DataFrame, as_of: dt.date) -> DataFrame:
    """Other-insurance policies valid at ``as_of``: one per member and policy.

    The latest raw effective date (NULL last) wins, then the newest row.  The
    packed company name holds carrier, carrier code and coverage scope.
    """
    rows = insurance.filter(
        P.not_deleted()
        & P.valid_at("version_eff_date", "version_exp_date", as_of)
        & F.col("other_insurance_company_name").isNotNull())
    name = F.col("other_insurance_company_name")
    staged = rows.select(
        member_id().alias("member_identifier"),
        F.col("cob_policy_key").alias("cob_policy_identifier"),
        F.lit(1).cast("smallint").alias("cob_span_sequence"),
        C.clip(C.part_from_right(name, 3), 107).alias("carrier_name"),
        C.clip(C.part_from_right(name, 2), 4).alias("carrier_code"),
        C.clip(C.part_from_right(name, 1), 4).alias("coverage_scope_code"),
        C.clip("cob_policy_id_alias", 300).alias("policy_alias_identifier"),
        C.clean("plan_id").alias("plan_identifier"),
        C.clean("plan_name").alias("plan_name"),
        C.clean("benefit_plan_type_code").alias("benefit_plan_type_code"),
        C.clip("other_ins_priority_code", 2).alias("priority_code"),
        C.clip("is_primary", 1).alias("primary_payer_flag"),
        C.clip("is_secondary", 1).alias("secondary_payer_flag"),
        C.null_implausible_dates("effective_date").alias("effective_date"),
        C.null_implausible_dates("termination_date").alias("termination_date"),
        C.clip("subscriber_name", 200).alias("subscriber_name"),
        C.as_date("subscriber_dob").alias("subscriber_birth_date"),
        C.clip("subscriber_gender_code", 1).alias("subscriber_gender_code"),
        F.lit(None).cast("bigint").alias("source_member_version_key"),
        F.col("effective_date").alias("__raw_effective"),
        F.col("member_other_insurance_oid"),
    )
    staged = _in_members(staged, members)
    picked = R.keep_first(staged, ["member_identifier", "cob_policy_identifier"], [
        F.col("__raw_effective").desc_nulls_last(), F.col("member_other_insurance_oid").desc()])
    return picked.drop("__raw_effective", "member_other_insurance_oid")
