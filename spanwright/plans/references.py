"""Which reference SQL states the result of which job.

Jobs absent here have results that SQL cannot state exactly (approximate
sketches, streams checked by round trip, jobs that write tables); their
tests use brute-force or round-trip checks instead.
"""

from __future__ import annotations

from spanwright.plans import oracle as O

REFERENCE_SQL: dict[str, str] = {
    "build_hcp": O.HCP_DIMENSION,
    "build_member": O.MEMBER_SNAPSHOT,
    "build_plan_span": O.PLAN_SPANS,
    "build_address": O.MEMBER_ADDRESSES,
    "build_language": O.MEMBER_LANGUAGES,
    "build_identifier": O.MEMBER_IDENTIFIERS,
    "build_practice_address": O.PRACTICE_ADDRESSES,
    "build_provider": O.MEMBER_PROVIDERS,
    "build_attribute": O.MEMBER_ATTRIBUTES,
    "build_compliance": O.MEMBER_COMPLIANCE,
    "build_other_insurance": O.MEMBER_OTHER_INSURANCE,
    "load_core_trial": O.TRIAL_MEMBER_SNAPSHOT,
    "coverage_on_date": O.COVERAGE_ON_DATE,
    "eligible_spans_lookback": O.ELIGIBLE_SPANS_LOOKBACK,
    "population_all_spans": O.POPULATION_ALL_SPANS,
    "population_strict": O.POPULATION_STRICT,
    "population_null_flags": O.POPULATION_STRICT,
    "population_direct_only": O.POPULATION_DIRECT_ONLY,
    "population_capitation": O.POPULATION_CAPITATION,
    "direct_member_flag": O.DIRECT_MEMBER_FLAGS,
    "wellrec_scope": O.WELLREC_SCOPES,
    "member_published_cin": O.PUBLISHED_CIN,
    "member_primary_pcp": O.PRIMARY_PCP,
    "member_pcp_practice_address": O.PCP_PRACTICE_ADDRESS,
    "member_primary_ethnicity": O.PRIMARY_ETHNICITY,
    "member_published_phone": O.PUBLISHED_PHONE,
    "member_residential_mailing": O.RESIDENTIAL_MAILING,
    "duplicate_current_versions": O.DUPLICATE_CURRENT_VERSIONS,
    "zero_day_spans": O.ZERO_DAY_SPANS,
    "members_unknown_hcp": O.MEMBERS_UNKNOWN_HCP,
    "address_key_conflicts": O.ADDRESS_KEY_CONFLICTS,
    "practice_locations_multi_address": O.PRACTICE_LOCATIONS_MULTI_ADDRESS,
    "source_row_counts": O.SOURCE_ROW_COUNTS,
    "layer_counts": O.LAYER_COUNTS,
    "probe_date_sentinels": O.PROBE_DATE_SENTINELS,
    "profile_placeholder_dates": O.PROFILE_PLACEHOLDER_DATES,
    "constraint_violations": O.CONSTRAINT_VIOLATIONS,
    "validate_inputs": O.VALIDATE_INPUTS,
    "feed_summary": O.FEED_SUMMARY,
    "spans_per_member_histogram": O.SPANS_PER_MEMBER_HISTOGRAM,
}
