"""Domain constants and feed configuration.

The values below are the enrollment system's own codes and limits; changing
them changes which rows are loaded and published.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, fields, replace

# Placeholder dates the core load turns into NULL (end and termination dates).
LISTED_SENTINEL_DATES = (dt.date(3000, 1, 1), dt.date(1800, 1, 1))

# Inclusive range of plausible source dates; anything outside is a placeholder.
PLAUSIBLE_FROM = dt.date(1900, 1, 1)
PLAUSIBLE_TO = dt.date(2100, 1, 1)

# Reference dates a load or publish accepts: [from, to).
REFERENCE_DATE_FROM = dt.date(2026, 8, 1)
REFERENCE_DATE_TO = dt.date(2028, 1, 1)

# Hours after which a run still marked RUNNING is taken as abandoned.
STALE_HOURS = 4

# Independent table writes (satellites, feeds) submitted at the same time.
CONCURRENT_WRITES = 4

# Plan codes used by the scope rules.
FULL_SCOPE_PLAN = "MCAL001"
UNMET_SHARE_OF_COST_PLANS = ("MCAL011", "WR002")

# Identifier type codes: client index number and extended client index number.
CIN_ID_TYPE = "IT002"
CIN_EXTENDED_ID_TYPE = "IT011"
IDENTIFIER_TYPE_PREFIX = "IT"

# Attribute names used as exclusion flags.
NEWBORN_ATTRIBUTE = "Newborn"
DUPLICATE_ATTRIBUTE = "Duplicate Invalid Record"

# Program text that marks a wellness-and-recovery county or enrolment.
WELLREC_PROGRAM_TEXT = "Wellness and Recovery"

# Prefix of placeholder supplier locations (members treated as direct).
PSEUDO_LOCATION_PREFIX = "Pseudo"

# Provider relationship of the primary care provider.
PCP_RELATIONSHIP = "PCP"

# Address roles used in the published record.
RESIDENTIAL_TYPE_NAME = "Residential"
MAILING_TYPE_NAME = "Correspondence Override"
PO_BOX_ADDRESS_TYPE = "PO Box Address"
UNKNOWN_ADDRESS_TYPE_NAME = "UNKNOWN"
PRACTICE_REC_TYPE = "SUPPLIER_LOCATION_PRACTICE"

# Phone types in order of preference for the published phone number.
PHONE_PREFERENCE = ("Home phone number", "Mobile", "Work Phone Number")

# Language use codes in the published language rows.
LANGUAGE_USE_CODES = {"SPOKEN": "7", "WRITTEN": "6"}

# Other-insurance policies published per span, and their fixed codes.
MAX_PUBLISHED_POLICIES = 5
PAYER_RESPONSIBILITY_CODE = "P"
COORDINATION_OF_BENEFITS_CODE = "1"

# Maintenance type code of full files.
FULL_FILE_MAINTENANCE_TYPE = "030"

# Published member status.
PUBLISHED_STATUS_CODE = "A"

# Lookback units a feed may name.
LOOKBACK_UNITS = ("DAY", "MONTH", "YEAR")

# Suppliers of the standard capitation feed: ten contracted suppliers.
CAPITATION_SUPPLIERS = ",".join(f"S{n:010d}" for n in range(1000, 1010))

SPAN_POLICY_ALL = "ALL_SPANS"
SPAN_POLICY_MOST_RECENT = "MOST_RECENT_SPAN"
DATE_SOURCE_PLAN = "PLAN"


@dataclass(frozen=True)
class FeedConfig:
    """One feed's settings, as held in the feed configuration table.

    List settings are comma-separated text (spaces ignored).  A list of None
    switches its rule off; an empty text matches only an empty value.
    Exclusion flags are on when ``Y`` or None.  ``include_direct_members_flag``
    is ``Y`` (everyone), ``N`` (members with a real PCP) or ``O`` (direct
    members only).
    """

    feed_code: str
    active_flag: str = "Y"
    span_policy: str | None = SPAN_POLICY_ALL
    eligibility_date_source: str | None = DATE_SOURCE_PLAN
    eligibility_timeframe_count: int | None = None
    eligibility_timeframe_qualifier: str | None = None
    member_status_filter: str | None = None
    county_filter: str | None = None
    benefit_plan_filter: str | None = None
    capitation_network_scope: str | None = None
    capitation_supplier_scope: str | None = None
    include_direct_members_flag: str | None = "Y"
    exclude_deceased_flag: str | None = "N"
    exclude_newborn_flag: str | None = "N"
    exclude_non_full_scope_flag: str | None = "N"
    exclude_unmet_soc_flag: str | None = "N"
    exclude_wellrec_only_flag: str | None = "N"
    wellrec_county_exception: str | None = None
    exclude_duplicate_flag: str | None = "N"
    exclude_hcp_list: str | None = None
    require_cin_extended_flag: str | None = "N"
    exclude_benefit_plan_list: str | None = None
    file_type: str | None = "FULL"

    def with_settings(self, **changes) -> "FeedConfig":
        return replace(self, **changes)

    @classmethod
    def column_names(cls) -> list[str]:
        return [f.name for f in fields(cls)]

    @classmethod
    def from_row(cls, row) -> "FeedConfig":
        data = row.asDict() if hasattr(row, "asDict") else dict(row)
        names = set(cls.column_names())
        return cls(**{k: v for k, v in data.items() if k in names})


EXCLUSION_FLAGS = (
    "exclude_deceased_flag",
    "exclude_newborn_flag",
    "exclude_non_full_scope_flag",
    "exclude_unmet_soc_flag",
    "exclude_wellrec_only_flag",
    "exclude_duplicate_flag",
    "require_cin_extended_flag",
)


def standard_feeds() -> list[FeedConfig]:
    """A set of feed configurations covering the common publication shapes.

    ``ALL`` publishes every eligible span; ``RECENT`` the most recent one per
    member; ``STRICT`` switches every exclusion on; ``CAP`` dates spans by the
    capitation provider and scopes networks and suppliers; ``DIRECT`` keeps
    direct members only; ``NULLS`` leaves every exclusion flag NULL; ``OFF`` is
    inactive.
    """
    base = FeedConfig(feed_code="ALL")
    strict_flags = {name: "Y" for name in EXCLUSION_FLAGS}
    null_flags = {name: None for name in EXCLUSION_FLAGS}
    return [
        base,
        base.with_settings(feed_code="RECENT", span_policy=SPAN_POLICY_MOST_RECENT),
        base.with_settings(feed_code="STRICT", member_status_filter="A",
                           **strict_flags),
        base.with_settings(feed_code="CAP", eligibility_date_source="CAP",
                           eligibility_timeframe_count=12,
                           eligibility_timeframe_qualifier="MONTH",
                           capitation_network_scope="NET-CAP-NORTH,NET-CAP-SOUTH",
                           capitation_supplier_scope=CAPITATION_SUPPLIERS),
        base.with_settings(feed_code="DIRECT", include_direct_members_flag="O"),
        base.with_settings(feed_code="NULLS", member_status_filter="A", **null_flags),
        base.with_settings(feed_code="OFF", active_flag="N"),
    ]
