"""Feed population: which spans a feed publishes on a reference date.

A population starts from the conformed spans of snapshot members, applies
the eligibility window and the feed's rules, then the span policy.  Only the
joins that the feeds' switched-on rules need are added to the plan.  Member
level facts (PCP, attributes, identifiers, address, programmes) are reduced
to one row per member before they meet the spans, so no join multiplies span
rows except the date-source provider, whose dates are published.

Each setting of a feed is one condition.  One feed filters by all of its
conditions; for many feeds the spans are read once and every span gets a word
per feed with one bit for each setting that turns it away.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spanwright import settings
from spanwright.functions import columns as C
from spanwright.functions import predicates as P
from spanwright.operators import relational as R
from spanwright.plans.model import EnrollmentModel
from spanwright.settings import FeedConfig


# --- member-level facts ------------------------------------------------------

def pcp_rows(provider: DataFrame) -> DataFrame:
    """Provider rows whose relationship is PCP (case-blind)."""
    return provider.filter(P.equals_folded("provider_relationship", settings.PCP_RELATIONSHIP))


def primary_pcp(provider: DataFrame) -> DataFrame:
    """One PCP row per member: latest effective date, highest version key, smallest supplier and location."""
    return R.keep_first(pcp_rows(provider), ["member_identifier"], [
        F.col("effective_date").desc_nulls_last(),
        F.col("source_member_version_key").desc_nulls_last(),
        F.col("supplier_identifier").asc_nulls_first(),
        F.col("supplier_location_identifier").asc_nulls_first()])


def _is_pseudo(location: Column) -> Column:
    return P.starts_with(location, settings.PSEUDO_LOCATION_PREFIX)


def direct_flag(has_pcp: Column, location: Column) -> Column:
    """``Y`` without a PCP or with a placeholder location, else ``N`` (a NULL location is ``N``)."""
    direct = ~has_pcp | F.coalesce(_is_pseudo(location), F.lit(False))
    return F.when(direct, F.lit("Y")).otherwise(F.lit("N"))


def direct_member_flags(members: DataFrame, provider: DataFrame) -> DataFrame:
    """``Y`` when a member has no PCP or its primary PCP's location is a placeholder, else ``N``."""
    pcp = primary_pcp(provider).select(
        "member_identifier", F.col("supplier_location_identifier").alias("__loc"),
        F.lit(True).alias("__has"))
    out = members.select("member_identifier").join(pcp, "member_identifier", "left")
    flag = direct_flag(F.col("__has").isNotNull(), F.col("__loc"))
    return out.select("member_identifier", flag.alias("direct_member_flag"))


def pcp_presence(provider: DataFrame) -> DataFrame:
    """Per member with a PCP: whether any PCP row is real, and whether any is a placeholder.

    A PCP row with a NULL location is neither.
    """
    rows = pcp_rows(provider)
    loc = F.col("supplier_location_identifier")
    return rows.groupBy("member_identifier").agg(
        F.max(F.coalesce(~_is_pseudo(loc), F.lit(False))).alias("has_real_pcp"),
        F.max(F.coalesce(_is_pseudo(loc), F.lit(False))).alias("has_pseudo_pcp"))


def wellrec_scopes(members: DataFrame, hcp: DataFrame, compliance: DataFrame) -> DataFrame:
    """``ONLY`` for a wellness-and-recovery county programme, else ``BOTH`` with such an enrolment, else ``NONE``."""
    text = settings.WELLREC_PROGRAM_TEXT
    county = members.select("member_identifier", "hcp_number").join(
        hcp.select("hcp_number", "county_program_name"), "hcp_number", "left")
    enrolled = compliance.filter(P.contains("compliance_program_name", text)).select(
        "member_identifier").distinct().withColumn("__enrolled", F.lit(True))
    out = county.join(enrolled, "member_identifier", "left")
    scope = (F.when(F.coalesce(P.contains("county_program_name", text), F.lit(False)), F.lit("ONLY"))
             .when(F.col("__enrolled").isNotNull(), F.lit("BOTH"))
             .otherwise(F.lit("NONE")))
    return out.select("member_identifier", scope.alias("wellrec_scope"))


def published_cin(identifier: DataFrame) -> DataFrame:
    """Client index number per member: the IT002 row with the greatest start, expired or not."""
    rows = identifier.filter(P.equals_folded("id_type_code", settings.CIN_ID_TYPE))
    picked = R.keep_first(rows, ["member_identifier"], [
        F.col("effective_start_date").desc_nulls_last(),
        F.col("identification_number").asc_nulls_last()])
    return picked.select("member_identifier", F.col("identification_number").alias("cin_identifier"))


def street_addresses(address: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Each member's residential and each member's mailing street address (PO boxes never used)."""
    def of_type(name: str, cols: dict[str, Column | str]) -> DataFrame:
        rows = address.filter((F.col("address_type") == "") & (F.col("address_type_name") == name))
        return rows.select("member_identifier", *[C.col(v).alias(k) for k, v in cols.items()])

    residential = of_type(settings.RESIDENTIAL_TYPE_NAME, {
        "address_line_1_text": C.clip("address_line_1_text", 55),
        "address_line_2_text": C.clip("address_line_2_text", 55),
        "city_name": C.clip("city_name", 30),
        "state_code": "state_code",
        "zip_code": C.clip("zip_code", 5),
        "county_code": "county_2char_code"})
    mailing = of_type(settings.MAILING_TYPE_NAME, {
        "mailing_address_line_1_text": C.clip("address_line_1_text", 55),
        "mailing_address_line_2_text": C.clip("address_line_2_text", 55),
        "mailing_city_name": C.clip("city_name", 30),
        "mailing_state_code": "state_code",
        "mailing_zip_code": C.clip("zip_code", 5)})
    return residential, mailing


def residential_mailing(members: DataFrame, address: DataFrame) -> DataFrame:
    """Residential and mailing street addresses per member (PO boxes never used)."""
    return R.gather(members.select("member_identifier"), "member_identifier", *street_addresses(address))


def attribute_flags(attribute: DataFrame) -> DataFrame:
    """Per member with attributes: ``newborn`` and ``duplicate``, true if every such row says ``TRUE``."""
    def always_true(name: str) -> Column:
        named = P.equals_folded("attribute_name", name)
        return F.coalesce(F.min(F.when(named, C.is_true("attribute_value"))), F.lit(False))

    return attribute.groupBy("member_identifier").agg(
        always_true(settings.NEWBORN_ATTRIBUTE).alias("newborn"),
        always_true(settings.DUPLICATE_ATTRIBUTE).alias("duplicate"))


def residential_county(address: DataFrame) -> DataFrame:
    """County code of each member's residential street address."""
    return address.filter((F.col("address_type_name") == settings.RESIDENTIAL_TYPE_NAME)
                          & (F.col("address_type") == "")).select(
        "member_identifier", F.col("county_2char_code").alias("county_2char"))


# --- rules -------------------------------------------------------------------

def eligibility_window(reference_date: dt.date, lookback: dt.date | None,
                       start: str = "member_benefit_plan_start_date",
                       end: str = "member_benefit_plan_end_date") -> Column:
    """R1 and R2: at least one day long (or open) and inside the window on the plan dates."""
    return (P.valid_span(start, end, allow_empty=False)
            & P.span_in_window(start, end, reference_date, lookback))


def feed_lookback(feed: FeedConfig, reference_date: dt.date) -> dt.date | None:
    return C.lookback_from(reference_date, feed.eligibility_timeframe_count,
                           feed.eligibility_timeframe_qualifier)


def eligible_spans(model: EnrollmentModel, reference_date: dt.date,
                   lookback: dt.date | None = None) -> DataFrame:
    """Conformed spans of snapshot members inside the eligibility window."""
    return model.plan_span.filter(eligibility_window(reference_date, lookback))


def direct_members_rule(setting: str | None) -> Column:
    """R17 over the PCP presence columns."""
    has_pcp = F.col("has_real_pcp").isNotNull()
    real = F.coalesce(F.col("has_real_pcp"), F.lit(False))
    pseudo = F.coalesce(F.col("has_pseudo_pcp"), F.lit(False))
    setting = (setting or "").upper()
    if setting == "Y":
        return F.lit(True)
    if setting == "N":
        return real
    if setting == "O":
        return ~has_pcp | pseudo
    return F.lit(False)


def member_facts(model: EnrollmentModel, feeds: Sequence[FeedConfig]) -> DataFrame:
    """One row per snapshot member with the facts that the rules of ``feeds`` look at."""
    def any_on(flag: str) -> bool:
        return any(P.flag_on(getattr(feed, flag)) for feed in feeds)

    def attach(facts: DataFrame, *flags: str) -> DataFrame:
        joined = out.join(facts, "member_identifier", "left")
        return joined.fillna(False, list(flags)) if flags else joined

    out = model.member.select("member_identifier", "member_status_code", "death_date", "hcp_number")
    if any_on("exclude_wellrec_only_flag"):
        out = out.join(model.hcp.select("hcp_number", "county_program_name"), "hcp_number", "left")
    if any(feed.county_filter is not None or feed.wellrec_county_exception is not None for feed in feeds):
        out = attach(residential_county(model.address))
    if any_on("exclude_newborn_flag") or any_on("exclude_duplicate_flag"):
        out = attach(attribute_flags(model.attribute), "newborn", "duplicate")
    if any_on("require_cin_extended_flag"):
        extended = model.identifier.filter(
            P.equals_folded("id_type_code", settings.CIN_EXTENDED_ID_TYPE)
            & C.clean("identification_number").isNotNull())
        out = attach(extended.select("member_identifier").distinct().withColumn("cin_extended", F.lit(True)),
                     "cin_extended")
    if any((feed.include_direct_members_flag or "").upper() != "Y" for feed in feeds):
        out = attach(pcp_presence(model.provider))
    return out


def setting_rules(feed: FeedConfig) -> dict[str, Column]:
    """For each setting of a feed that is switched on, whether a span passes it (never NULL).

    Reads the columns of a span and of its ``member_facts``.
    """
    rules = {
        "member_status_filter": P.in_list("member_status_code", feed.member_status_filter),
        "county_filter": P.in_list("county_2char", feed.county_filter),
        "benefit_plan_filter": P.in_list("benefit_plan_identifier", feed.benefit_plan_filter),
        "exclude_hcp_list": P.not_in_list("hcp_number", feed.exclude_hcp_list),
        "exclude_benefit_plan_list": P.not_in_list(
            "benefit_plan_identifier", feed.exclude_benefit_plan_list),
    }
    if (feed.include_direct_members_flag or "").upper() != "Y":
        rules["include_direct_members_flag"] = direct_members_rule(feed.include_direct_members_flag)
    flagged = {
        "exclude_deceased_flag": F.col("death_date").isNull(),
        "exclude_newborn_flag": ~F.col("newborn"),
        "exclude_duplicate_flag": ~F.col("duplicate"),
        "exclude_non_full_scope_flag": P.equals_folded(
            "benefit_plan_identifier", settings.FULL_SCOPE_PLAN),
        "exclude_unmet_soc_flag": ~C.fold("benefit_plan_identifier").isin(
            [p.upper() for p in settings.UNMET_SHARE_OF_COST_PLANS]),
        "require_cin_extended_flag": F.col("cin_extended"),
    }
    rules |= {flag: rule for flag, rule in flagged.items() if P.flag_on(getattr(feed, flag))}
    if P.flag_on(feed.exclude_wellrec_only_flag):
        passes = ~F.coalesce(P.contains("county_program_name", settings.WELLREC_PROGRAM_TEXT), F.lit(False))
        if feed.wellrec_county_exception is not None:
            passes = passes | P.in_list("county_2char", feed.wellrec_county_exception)
        rules["exclude_wellrec_only_flag"] = passes
    return {name: rule for name, rule in rules.items() if rule is not None}


def select_population(model: EnrollmentModel, feed: FeedConfig,
                      reference_date: dt.date) -> DataFrame:
    """Spans a feed publishes on ``reference_date``, after its rules and span policy.

    Output: span key, plan end (exclusive), published start and end (plan
    dates, or the date-source provider's), flags and lineage.
    """
    spans = eligible_spans(model, reference_date, feed_lookback(feed, reference_date))
    passing = spans.join(member_facts(model, [feed]), "member_identifier").filter(
        P.all_of(*setting_rules(feed).values()))
    return published_spans(passing, model.provider, feed)


def published_spans(pop: DataFrame, provider: DataFrame, feed: FeedConfig) -> DataFrame:
    """The spans that passed a feed's rules, dated by its date source and picked by its span policy."""
    # Date-source provider: publishes its dates and carries the capitation scope.
    # Only its rows depend on the scope rules, so the passing (span, provider)
    # pairs are all passing spans times all passing provider rows of a member.
    # Per member, plan and published start only the latest span and the provider
    # row with the latest end survive, so both sides are reduced first and the
    # join emits at most (plans of the member) rows per provider start.
    date_source = None if feed.eligibility_date_source is None else feed.eligibility_date_source.upper()
    uses_plan_dates = date_source == settings.DATE_SOURCE_PLAN
    scoped = feed.capitation_network_scope is not None or feed.capitation_supplier_scope is not None
    src_start, src_end = F.col("__src_start"), F.col("__src_end")
    if not uses_plan_dates or scoped:
        sources = provider.filter(
            C.fold("provider_relationship") == F.lit(date_source)).filter(
            P.all_of(P.in_list("supplier_network_identifier", feed.capitation_network_scope),
                     P.in_list("supplier_identifier", feed.capitation_supplier_scope))).select(
            "member_identifier",
            F.col("effective_date").alias("__src_start"),
            F.col("expiration_date").alias("__src_end"))
    if uses_plan_dates:
        if scoped:
            pop = pop.join(sources.select("member_identifier"), "member_identifier", "left_semi")
        # Spans are unique per member, plan and start, so each is its own group.
        pop = pop.withColumns({"pub_start_date": F.col("member_benefit_plan_start_date"),
                               "pub_end_date": F.col("member_benefit_plan_end_date"),
                               "__src_start": F.lit(None).cast("date"),
                               "__src_end": F.lit(None).cast("date")})
    else:
        latest = R.keep_first(pop, ["member_identifier", "benefit_plan_identifier"],
                              [F.col("member_benefit_plan_start_date").desc()])
        dated = R.keep_first(sources, ["member_identifier", "__src_start"],
                             [src_end.desc_nulls_last()])
        # Without scope rules a member with no such provider keeps its spans, undated.
        pop = latest.join(dated, "member_identifier", "inner" if scoped else "left")
        pop = pop.withColumns({"pub_start_date": src_start, "pub_end_date": src_end})

    if (feed.span_policy or "").upper() == settings.SPAN_POLICY_MOST_RECENT:
        rn = Window.partitionBy("member_identifier").orderBy(
            F.col("member_benefit_plan_start_date").desc(), F.col("benefit_plan_identifier").asc(),
            src_start.desc_nulls_last(), src_end.desc_nulls_last())
        pop = pop.withColumn("__rn", F.row_number().over(rn)).filter(F.col("__rn") == 1)

    return pop.select(
        "member_identifier", "benefit_plan_identifier", "member_benefit_plan_start_date",
        "member_benefit_plan_end_date", "pub_start_date", "pub_end_date", "aid_code",
        "full_scope_flag", "share_of_cost_flag", "source_member_version_key")
