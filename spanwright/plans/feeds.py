"""All feeds at once: settings read from the configuration, one pass over the spans for every feed.

Each span is judged for every feed in the same scan: per feed whose eligibility
window holds the span it gets a word with one bit for each setting that turns
the span away.  A word of zero means that the feed selects the span; the bits tell
how much each setting costs a feed, whatever the other settings do.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spanwright.functions import columns as C
from spanwright.functions import predicates as P
from spanwright.operators import relational as R
from spanwright.plans import eligibility as EL
from spanwright.plans import quality as Q
from spanwright.plans.model import DEFAULT_DATE, EnrollmentModel
from spanwright.settings import FeedConfig
from spanwright.sources.literal import literal_frame

# Settings that can turn a span away; a setting's place is its bit.
SETTINGS = (
    "member_status_filter", "county_filter", "benefit_plan_filter", "exclude_hcp_list",
    "exclude_benefit_plan_list", "capitation_network_scope", "capitation_supplier_scope",
    "exclude_unmet_soc_flag", "exclude_deceased_flag", "exclude_newborn_flag",
    "exclude_duplicate_flag", "exclude_non_full_scope_flag", "require_cin_extended_flag",
    "exclude_wellrec_only_flag", "include_direct_members_flag")
# Scope settings and the provider column that each one lists.
SCOPES = {"capitation_network_scope": "supplier_network_identifier",
          "capitation_supplier_scope": "supplier_identifier"}

SPAN_COLUMNS = ("member_identifier", "benefit_plan_identifier", "member_benefit_plan_start_date",
                "member_benefit_plan_end_date", "aid_code", "full_scope_flag", "share_of_cost_flag",
                "source_member_version_key")

# The two monthly feeds whose settings are compared before the newer one replaces the older.
COMPARED_FEEDS = ("MONTHLY_A", "MONTHLY_B")


def read_feed(feeds: DataFrame, feed_code: str, active_only: bool = True) -> FeedConfig:
    """One feed's settings; fails with 50001 (unknown) or 50020 (not active)."""
    rows = feeds.filter(F.col("feed_code") == feed_code).limit(2).collect()
    Q.require(not rows, 50001)
    row = rows[0]
    Q.require(active_only and (row.active_flag or "").upper() != "Y", 50020)
    return FeedConfig.from_row(row)


def active_feeds(feeds: DataFrame) -> list[FeedConfig]:
    """Settings of every active feed (the configuration table is small)."""
    return [FeedConfig.from_row(r) for r in feeds.filter(F.upper("active_flag") == "Y")
            .orderBy("feed_code").collect()]


# --- one pass over the spans -----------------------------------------------------

def scope_facts(provider: DataFrame, feeds: Sequence[FeedConfig]) -> DataFrame | None:
    """Per member, for each scope setting of each feed, whether one of its providers is listed.

    Only providers of the feed's date source count.  Columns are named by the
    setting and the feed's place.  None when no feed has a scope.
    """
    found = []
    for n, feed in enumerate(feeds):
        of_source = C.fold("provider_relationship") == F.lit((feed.eligibility_date_source or "").upper())
        for name, column in SCOPES.items():
            listed = P.in_list(column, getattr(feed, name))
            if listed is not None:
                found.append(F.max(F.coalesce(of_source, F.lit(False)) & listed).alias(f"{name}{n}"))
    return provider.groupBy("member_identifier").agg(*found) if found else None


def rejection_word(feed: FeedConfig, place: int) -> Column:
    """The settings of a feed that turn a span away, as bits."""
    rules = EL.setting_rules(feed)
    for name in SCOPES:
        if getattr(feed, name) is not None:
            rules[name] = F.coalesce(F.col(f"{name}{place}"), F.lit(False))
    return sum((F.when(~rule, F.lit(1 << SETTINGS.index(name))).otherwise(F.lit(0))
                for name, rule in rules.items()), F.lit(0))


def judged_spans(model: EnrollmentModel, feeds: Sequence[FeedConfig], reference_date: dt.date) -> DataFrame:
    """Every conformed span once for each feed whose window holds it, with the ``rejected`` word."""
    windows = [EL.eligibility_window(reference_date, EL.feed_lookback(feed, reference_date)) for feed in feeds]
    facts = EL.member_facts(model, feeds)
    scopes = scope_facts(model.provider, feeds)
    if scopes is not None:
        facts = facts.join(scopes, "member_identifier", "left")
    verdicts = F.array_compact(F.array(*[
        F.when(window, F.struct(F.lit(feed.feed_code).alias("feed_code"),
                                rejection_word(feed, n).alias("rejected")))
        for n, (feed, window) in enumerate(zip(feeds, windows))]))
    return model.plan_span.filter(reduce(or_, windows)).join(facts, "member_identifier").select(
        *SPAN_COLUMNS, F.inline(verdicts))


def select_populations(judged: DataFrame, provider: DataFrame,
                       feeds: Sequence[FeedConfig]) -> dict[str, DataFrame]:
    """The population of each feed, from spans judged for all of them.

    ``judged`` is read once for each feed: pass a written or checkpointed table.
    """
    return {feed.feed_code: EL.published_spans(
        judged.filter((F.col("feed_code") == feed.feed_code) & (F.col("rejected") == 0)).drop(
            "feed_code", "rejected"), provider, feed) for feed in feeds}


# --- reports -------------------------------------------------------------------------

def exclusion_report(model: EnrollmentModel, feeds: Sequence[FeedConfig],
                     reference_date: dt.date) -> DataFrame:
    """Per feed and setting, how many spans eligible by date the setting turns away by itself."""
    judged = judged_spans(model, feeds, reference_date)
    counts = judged.groupBy("feed_code").agg(*[
        F.count_if(F.col("rejected").bitwiseAND(F.lit(1 << bit)) != 0).alias(name)
        for bit, name in enumerate(SETTINGS)])
    codes = literal_frame(model.spark, [(feed.feed_code,) for feed in feeds], "feed_code string")
    return codes.join(counts, "feed_code", "left").fillna(0).unpivot(
        ["feed_code"], list(SETTINGS), "setting_name", "rejected_spans")


def population_difference(model: EnrollmentModel, feeds: Sequence[FeedConfig],
                          reference_date: dt.date) -> DataFrame:
    """Spans that exactly one of two feeds publishes, by member, plan and published start.

    Two open starts are equal; ends are not compared.
    """
    judged = judged_spans(model, feeds, reference_date).filter("rejected = 0").checkpoint()
    populations = select_populations(judged, model.provider, feeds)
    published = R.union_labelled([
        population.select(F.lit(code).alias("feed_code"), "member_identifier", "benefit_plan_identifier",
                          F.col("pub_start_date").alias("member_benefit_plan_start_date"))
        for code, population in populations.items()])
    return published.groupBy("member_identifier", "benefit_plan_identifier", "member_benefit_plan_start_date").agg(
        F.min("feed_code").alias("published_by"), F.max("feed_code").alias("other")).filter(
        F.lit(len(populations) > 1) & (F.col("published_by") == F.col("other"))).select(
        "published_by", "member_identifier", "benefit_plan_identifier", "member_benefit_plan_start_date")


# --- jobs ------------------------------------------------------------------------------

def feed_exclusion_report(spark: SparkSession, location: str) -> DataFrame:
    """What each setting of each active feed turns away on the reference date."""
    model = EnrollmentModel.at(spark, location).materialize("member", "provider")
    return exclusion_report(model, active_feeds(model.sources.publication_feed), DEFAULT_DATE)


def feed_population_diff(spark: SparkSession, location: str,
                         codes: tuple[str, str] = COMPARED_FEEDS) -> DataFrame:
    """Spans that one of the two monthly feeds publishes and the other does not.

    Fails with 50020 when a feed has no active row.
    """
    model = EnrollmentModel.at(spark, location)
    active = {feed.feed_code: feed for feed in active_feeds(model.sources.publication_feed)}
    Q.require(not set(codes) <= set(active), 50020)
    model.materialize("member", "provider")
    return population_difference(model, [active[code] for code in dict.fromkeys(codes)], DEFAULT_DATE)


REFERENCE_SQL: dict[str, str] = {
}
