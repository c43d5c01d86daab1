"""Runnable jobs over one folder of source extracts.

Each function takes a session and the folder holding the extracts, and
returns a lazy DataFrame.  The snapshot date, reference date and clock are
2026-09-01.  Jobs that read a shared table many times checkpoint it first
(``EnrollmentModel.materialize``).  Loads and publishes that write tables are
in ``spanwright.plans.pipeline``.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spanwright import settings
from spanwright.functions import columns as C
from spanwright.plans import eligibility as EL
from spanwright.plans import entities as E
from spanwright.plans import publish as PB
from spanwright.plans import quality as Q
from spanwright.plans.model import DEFAULT_DATE, EnrollmentModel
from spanwright.settings import FeedConfig

REFERENCE_DATE = DEFAULT_DATE
TRIAL_ROW_LIMIT = 10000


def model_at(spark: SparkSession, location: str, row_limit: int = 0,
             materialize: tuple[str, ...] = ()) -> EnrollmentModel:
    model = EnrollmentModel.at(spark, location, as_of=REFERENCE_DATE, now=REFERENCE_DATE,
                               row_limit=row_limit)
    return model.materialize(*materialize) if materialize else model


# --- conformed tables ---------------------------------------------------------

def build_hcp(spark: SparkSession, location: str) -> DataFrame:
    """County health-care-plan dimension, one row per HCP number."""
    return model_at(spark, location).hcp


MEMBER_COLUMNS = ["member_identifier", "source_member_version_key", "last_name", "first_name",
                  "birth_date", "death_date", "gender_code", "member_status_code",
                  "enrollment_end_date", "hcp_number"]


def build_member(spark: SparkSession, location: str) -> DataFrame:
    """Point-in-time member snapshot at the reference date; fails (50003) when no member is staged."""
    model = model_at(spark, location)
    Q.require(model.staged_members.isEmpty(), 50003)
    return model.member.select(*MEMBER_COLUMNS)


def build_plan_span(spark: SparkSession, location: str) -> DataFrame:
    """Coverage spans per member, plan and start from collapsed plan selections."""
    return model_at(spark, location).plan_span.select(
        *E.SPAN_KEY, "member_benefit_plan_end_date", "full_scope_flag", "share_of_cost_flag",
        "source_member_version_key")


def build_address(spark: SparkSession, location: str) -> DataFrame:
    """Member addresses, one per member, type name and PO-box marker."""
    return model_at(spark, location).address.select(
        "member_identifier", "address_type_name", "address_type", "address_line_1_text",
        "city_name", "state_code", "zip_code", "effective_date", "end_date", "priority",
        "county_2char_code", "source_member_version_key")


def build_language(spark: SparkSession, location: str) -> DataFrame:
    """Member languages, one per member, use and language name."""
    return model_at(spark, location).language.select(
        "member_identifier", "language_use", "language_code", "priority",
        "source_member_version_key")


def build_ethnicity(spark: SparkSession, location: str) -> DataFrame:
    """Member ethnicities, one per member and code (empty without an ethnicity extract)."""
    return model_at(spark, location).ethnicity


def build_contact(spark: SparkSession, location: str) -> DataFrame:
    """Member phone numbers, one per member and phone type (empty without a contact extract)."""
    return model_at(spark, location).contact


def build_identifier(spark: SparkSession, location: str) -> DataFrame:
    """Member identifiers of types starting IT, one per member, type and start."""
    return model_at(spark, location).identifier.select(
        "member_identifier", "id_type_code", "effective_start_date", "identification_number",
        "effective_end_date", "source_member_version_key")


def build_practice_address(spark: SparkSession, location: str) -> DataFrame:
    """One practice address per supplier location key."""
    return model_at(spark, location).practice_address


def build_provider(spark: SparkSession, location: str) -> DataFrame:
    """Current provider assignments with supplier name, NPI and phone."""
    return model_at(spark, location).provider.select(
        "member_identifier", "provider_relationship", "effective_date", "expiration_date",
        "supplier_location_identifier", "supplier_identifier", "supplier_network_identifier",
        "provider_organisation_name", "provider_npi", "provider_phone_number",
        "source_member_version_key")


def build_attribute(spark: SparkSession, location: str) -> DataFrame:
    """Member name/value attributes, one per member and attribute name."""
    return model_at(spark, location).attribute.select(
        "member_identifier", "attribute_name", "attribute_value", "attribute_source",
        "source_member_version_key")


def build_compliance(spark: SparkSession, location: str) -> DataFrame:
    """Current compliance programme enrolments."""
    return model_at(spark, location).compliance.select(
        "member_identifier", "compliance_program_name", "effective_date", "termination_date",
        "priority", "status_code", "source_member_version_key")


def build_other_insurance(spark: SparkSession, location: str) -> DataFrame:
    """Other-insurance policies valid at the snapshot date, one per member and policy."""
    return model_at(spark, location).other_insurance.select(
        "member_identifier", "cob_policy_identifier", "cob_span_sequence", "carrier_name",
        "carrier_code", "coverage_scope_code", "effective_date", "termination_date")


def load_core_trial(spark: SparkSession, location: str) -> DataFrame:
    """Member snapshot over the first staged rows only, for timing runs."""
    model = model_at(spark, location, row_limit=TRIAL_ROW_LIMIT)
    return model.member.select("member_identifier", "source_member_version_key",
                               "member_status_code", "hcp_number")


# --- coverage -------------------------------------------------------------------

def _inclusive(df: DataFrame) -> DataFrame:
    return df.withColumn("member_benefit_plan_end_date",
                         C.inclusive_end("member_benefit_plan_end_date"))


def coverage_on_date(spark: SparkSession, location: str) -> DataFrame:
    """Most recent eligible span per member on the reference date, end shown inclusive."""
    feed = FeedConfig(feed_code="COVERAGE", span_policy=settings.SPAN_POLICY_MOST_RECENT)
    pop = EL.select_population(model_at(spark, location), feed, REFERENCE_DATE)
    return _inclusive(pop).select(
        F.lit(REFERENCE_DATE).cast("date").alias("reference_date"), *E.SPAN_KEY,
        "member_benefit_plan_end_date")


def eligible_spans_lookback(spark: SparkSession, location: str) -> DataFrame:
    """Every span eligible on the reference date with a 12-month lookback."""
    lookback = C.lookback_from(REFERENCE_DATE, 12, "MONTH")
    spans = EL.eligible_spans(model_at(spark, location), REFERENCE_DATE, lookback)
    return _inclusive(spans).select(*E.SPAN_KEY, "member_benefit_plan_end_date")


def _population(spark: SparkSession, location: str, feed: FeedConfig) -> DataFrame:
    # Rule checks read the member snapshot several times; build it once.
    return EL.select_population(model_at(spark, location, materialize=("member",)), feed,
                                REFERENCE_DATE)


def _feed(code: str) -> FeedConfig:
    return next(f for f in settings.standard_feeds() if f.feed_code == code)


def population_all_spans(spark: SparkSession, location: str) -> DataFrame:
    """Permissive feed: every eligible span, no exclusions, direct members included."""
    pop = _population(spark, location, _feed("ALL"))
    return _inclusive(pop).select(*E.SPAN_KEY, "member_benefit_plan_end_date")


def population_strict(spark: SparkSession, location: str) -> DataFrame:
    """Strict feed: every exclusion rule switched on, status A."""
    return _population(spark, location, _feed("STRICT")).select(*E.SPAN_KEY)


def population_null_flags(spark: SparkSession, location: str) -> DataFrame:
    """Feed whose exclusion flags are all NULL, which act as switched on."""
    return _population(spark, location, _feed("NULLS")).select(*E.SPAN_KEY)


def population_direct_only(spark: SparkSession, location: str) -> DataFrame:
    """Feed of direct members only (no PCP, or a placeholder one)."""
    return _population(spark, location, _feed("DIRECT")).select(*E.SPAN_KEY)


def population_capitation(spark: SparkSession, location: str) -> DataFrame:
    """Capitation feed: spans dated by the capitation provider, scoped to networks and suppliers."""
    pop = _population(spark, location, _feed("CAP"))
    return pop.select(*E.SPAN_KEY, "pub_start_date",
                      C.inclusive_end("pub_end_date").alias("pub_end_date"))


def population_custom_feed(spark: SparkSession, location: str,
                           feed: FeedConfig | None = None) -> DataFrame:
    """Population of any feed configuration; by default the most-recent-span feed."""
    feed = feed or _feed("RECENT")
    pop = _population(spark, location, feed)
    return pop.select(F.lit(feed.feed_code).alias("feed_code"), *E.SPAN_KEY,
                      "pub_start_date", C.inclusive_end("pub_end_date").alias("pub_end_date"))


# --- member-level publish details --------------------------------------------------

def direct_member_flag(spark: SparkSession, location: str) -> DataFrame:
    """Direct-member flag per snapshot member."""
    model = model_at(spark, location)
    return EL.direct_member_flags(model.member, model.provider)


def wellrec_scope(spark: SparkSession, location: str) -> DataFrame:
    """Wellness-and-recovery scope per snapshot member."""
    model = model_at(spark, location)
    return EL.wellrec_scopes(model.member, model.hcp, model.compliance)


def member_published_cin(spark: SparkSession, location: str) -> DataFrame:
    """Latest client index number per snapshot member."""
    return EL.published_cin(model_at(spark, location).identifier)


def member_primary_pcp(spark: SparkSession, location: str) -> DataFrame:
    """Primary care provider per snapshot member."""
    pcp = PB.primary_pcp_details(model_at(spark, location).provider)
    return pcp.select("member_identifier", "pcp_organisation_name", "pcp_npi", "pcp_phone_number")


def member_pcp_practice_address(spark: SparkSession, location: str) -> DataFrame:
    """Practice address of each member's primary care provider; NULL columns without one."""
    pcp = PB.primary_pcp_details(model_at(spark, location).provider)
    return pcp.select("member_identifier", "pcp_address_line_1_text", "pcp_address_line_2_text",
                      "pcp_city_name", "pcp_state_code", "pcp_zip_code")


def member_primary_ethnicity(spark: SparkSession, location: str) -> DataFrame:
    """The published ethnicity of each member that has one."""
    return PB.primary_ethnicity(model_at(spark, location).ethnicity)


def member_published_phone(spark: SparkSession, location: str) -> DataFrame:
    """The published phone number of each member, by preference of phone type."""
    return PB.preferred_phone(model_at(spark, location).contact)


def member_residential_mailing(spark: SparkSession, location: str) -> DataFrame:
    """Residential and mailing street address per snapshot member."""
    model = model_at(spark, location)
    out = EL.residential_mailing(model.member, model.address)
    return out.select("member_identifier", "address_line_1_text", "city_name", "state_code",
                      "zip_code", "county_code", "mailing_address_line_1_text",
                      "mailing_city_name", "mailing_state_code", "mailing_zip_code")


def language_x12_mapping(spark: SparkSession, location: str) -> DataFrame:
    """One X12 code per language description from the active crosswalk."""
    model = model_at(spark, location)
    return PB.language_x12_mapping(model.sources.language_xwalk, model.now)


def member_language_codes(spark: SparkSession, location: str) -> DataFrame:
    """Published spoken and written language per member."""
    model = model_at(spark, location)
    codes = PB.member_language_codes(model.language, model.sources.language_xwalk, model.now)
    return codes.select("member_identifier", "language_use_indicator", "language_code")


def covered_span_languages(spark: SparkSession, location: str) -> DataFrame:
    """Reference-date coverage repeated with each member's published languages."""
    coverage = coverage_on_date(spark, location)
    model = model_at(spark, location)
    codes = PB.member_language_codes(model.language, model.sources.language_xwalk, model.now)
    out = coverage.join(codes, "member_identifier", "inner")
    return out.select("reference_date", *E.SPAN_KEY, "language_use_indicator", "language_code")


def member_other_insurance_top5(spark: SparkSession, location: str) -> DataFrame:
    """Each member's top five other-insurance policies in carrier order."""
    top5 = PB.member_other_insurance_top5(model_at(spark, location).other_insurance)
    return top5.drop("source_member_version_key")


def publish_spans(spark: SparkSession, location: str) -> DataFrame:
    """The published 53-column span record of the permissive feed (not written)."""
    model = model_at(spark, location, materialize=("member", "provider"))
    feed = _feed("ALL")
    pop = EL.select_population(model, feed, REFERENCE_DATE)
    return PB.publish_spans(pop, model, feed, REFERENCE_DATE)


# --- reports ------------------------------------------------------------------------

def duplicate_current_versions(spark: SparkSession, location: str) -> DataFrame:
    """Members with several versions valid at the snapshot date."""
    return Q.duplicate_current_versions(model_at(spark, location))


def zero_day_spans(spark: SparkSession, location: str) -> DataFrame:
    """Conformed zero-day spans."""
    return Q.zero_day_spans(model_at(spark, location))


def members_unknown_hcp(spark: SparkSession, location: str) -> DataFrame:
    """Snapshot members whose HCP number the county dimension lacks."""
    return Q.members_unknown_hcp(model_at(spark, location))


def address_key_conflicts(spark: SparkSession, location: str) -> DataFrame:
    """Address keys held by several candidate rows before the pick."""
    return Q.address_key_conflicts(model_at(spark, location))


def practice_locations_multi_address(spark: SparkSession, location: str) -> DataFrame:
    """Supplier locations with more than one practice address row."""
    return Q.practice_locations_multi_address(model_at(spark, location))


def layer_counts(spark: SparkSession, location: str) -> DataFrame:
    """Row count of every conformed table."""
    return Q.layer_counts(model_at(spark, location, materialize=("member",)))


def source_row_counts(spark: SparkSession, location: str) -> DataFrame:
    """Total, live and deleted rows of every source table."""
    return Q.source_row_counts(model_at(spark, location))


def probe_date_sentinels(spark: SparkSession, location: str) -> DataFrame:
    """Out-of-range date values per source table and column."""
    return Q.probe_date_sentinels(model_at(spark, location, materialize=("member",)))


def profile_placeholder_dates(spark: SparkSession, location: str) -> DataFrame:
    """Profile of plan end and member termination dates."""
    return Q.profile_placeholder_dates(model_at(spark, location, materialize=("member",)))


def constraint_violations(spark: SparkSession, location: str) -> DataFrame:
    """Violations of the declared keys and date rules of the extracts."""
    return Q.constraint_violations(model_at(spark, location))


def declared_rule_violations(spark: SparkSession, location: str) -> DataFrame:
    """Violations of every declared key and never-null rule, per extract and column."""
    return Q.declared_rule_violations(model_at(spark, location).sources)


def validate_inputs(spark: SparkSession, location: str,
                    reference_date: dt.date = REFERENCE_DATE) -> DataFrame:
    """Which pre-flight checks fail for the given reference date and extracts."""
    return Q.check_conditions(model_at(spark, location), reference_date)


def feed_summary(spark: SparkSession, location: str) -> DataFrame:
    """Reconciliation summary of the permissive feed's population."""
    return Q.feed_summary(population_all_spans(spark, location))


def spans_per_member_histogram(spark: SparkSession, location: str) -> DataFrame:
    """Members by number of eligible spans held."""
    return Q.spans_per_member_histogram(population_all_spans(spark, location))
