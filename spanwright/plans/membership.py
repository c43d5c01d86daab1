"""Membership reports for planning, churn and coordination of benefits.

Each function takes a session and the folder holding the extracts.  All reports
read the conformed spans of the snapshot at the reference date.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from spanwright import settings
from spanwright.operators import relational as R
from spanwright.operators.versions import with_previous
from spanwright.plans import analytics, jobs
from spanwright.plans import eligibility as EL
from spanwright.plans import entities as E
from spanwright.plans.model import EnrollmentModel
from spanwright.settings import FeedConfig

GAP_DAYS_OVER = 45
TREND_MONTHS = 13
PREVIOUS_DATE = dt.date(2026, 8, 1)
YEAR_START, YEAR_END = dt.date(2025, 9, 1), dt.date(2026, 8, 31)

# Details whose changes from one member version to the next are kept for disputes.
TRACKED_DETAILS = ("last_name", "first_name", "birth_date", "death_date", "gender_code",
                   "member_status_code", "hcp_number")


def _day(date: dt.date) -> Column:
    return F.lit(date).cast("date")


def coverage(model: EnrollmentModel, date: dt.date) -> DataFrame:
    """The most recent span of every member covered on ``date``."""
    feed = FeedConfig(feed_code="COVERAGE", span_policy=settings.SPAN_POLICY_MOST_RECENT)
    return EL.select_population(model, feed, date).select("member_identifier", "benefit_plan_identifier")


def member_span_gaps(spark: SparkSession, location: str) -> DataFrame:
    """Uncovered stretches of more than 45 days between a member's continuous periods."""
    periods = analytics.continuous_enrollment_periods(spark, location).filter(
        ~F.col("period_end").eqNullSafe(F.col("period_start")))
    following = F.lead("period_start").over(
        Window.partitionBy("member_identifier").orderBy("period_start"))
    gaps = periods.withColumn("next_start", following).withColumn(
        "gap_days", F.datediff("next_start", "period_end"))
    return gaps.filter(F.col("gap_days") > GAP_DAYS_OVER).select(
        "member_identifier", F.col("period_end").alias("gap_start"),
        F.date_sub("next_start", 1).alias("gap_end"), "gap_days")


def monthly_plan_membership(spark: SparkSession, location: str) -> DataFrame:
    """Members per plan on each month start of a year, with those who joined and left.

    Spans are reduced to one row per member and plan before months are counted,
    so a member's overlapping spans count once.
    """
    last = jobs.REFERENCE_DATE
    numbers = [last.year * 12 + last.month - 1 - back for back in range(TREND_MONTHS, -1, -1)]
    months = [dt.date(n // 12, n % 12 + 1, 1) for n in numbers]
    start, end = F.col("member_benefit_plan_start_date"), F.col("member_benefit_plan_end_date")
    held = jobs.model_at(spark, location).plan_span.groupBy(
        "member_identifier", "benefit_plan_identifier").agg(*[
            F.bool_or((start <= _day(m)) & (end.isNull() | (end > _day(m)))).alias(f"on_{i}")
            for i, m in enumerate(months)])
    each = F.explode(F.array(*[
        F.struct(_day(months[i]).alias("month_start"), F.col(f"on_{i}").alias("now"),
                 F.col(f"on_{i - 1}").alias("before")) for i in range(1, len(months))]))
    return held.select("benefit_plan_identifier", each.alias("m")).select(
        "benefit_plan_identifier", "m.*").filter("now OR before").groupBy(
        "month_start", "benefit_plan_identifier").agg(
        F.count_if("now").alias("members"),
        F.count_if(F.col("now") & ~F.col("before")).alias("joined"),
        F.count_if(F.col("before") & ~F.col("now")).alias("left_plan"))


def enrollment_changes(spark: SparkSession, location: str) -> DataFrame:
    """Members who gained coverage, lost it or changed plan since the month before."""
    model = jobs.model_at(spark, location)
    before = coverage(model, PREVIOUS_DATE).select(
        "member_identifier", F.col("benefit_plan_identifier").alias("previous_plan"))
    now = coverage(model, jobs.REFERENCE_DATE).select(
        "member_identifier", F.col("benefit_plan_identifier").alias("current_plan"))
    change = (F.when(F.col("previous_plan").isNull(), "ADDED")
              .when(F.col("current_plan").isNull(), "ENDED").otherwise("PLAN_CHANGED"))
    return before.join(now, "member_identifier", "full").filter(
        ~F.col("previous_plan").eqNullSafe(F.col("current_plan"))).select(
        "member_identifier", change.alias("change"), "previous_plan", "current_plan")


def pcp_panel_size(spark: SparkSession, location: str) -> DataFrame:
    """Covered members and their plans per primary care supplier; NULL for members without one."""
    model = jobs.model_at(spark, location, materialize=("member",))
    pcp = EL.primary_pcp(model.provider).select("member_identifier", "supplier_identifier")
    return coverage(model, jobs.REFERENCE_DATE).join(pcp, "member_identifier", "left").groupBy(
        "supplier_identifier").agg(
        F.count(F.lit(1)).alias("members"), F.count_distinct("benefit_plan_identifier").alias("plans"))


def other_insurance_overlap(spark: SparkSession, location: str) -> DataFrame:
    """Days of a year on which a member had both plan coverage and another policy.

    Continuous periods never overlap, so days under several spans count once.
    """
    periods = analytics.continuous_enrollment_periods(spark, location)
    policies = jobs.model_at(spark, location).other_insurance.select(
        "member_identifier", "cob_policy_identifier", "carrier_name", "effective_date", "termination_date")
    # NULL bounds are open: greatest and least skip them.
    both = policies.join(periods, "member_identifier").select(
        "member_identifier", "cob_policy_identifier", "carrier_name",
        F.greatest("period_start", "effective_date", _day(YEAR_START)).alias("first_day"),
        F.least(F.date_sub("period_end", 1), "termination_date", _day(YEAR_END)).alias("last_day"))
    return both.filter("first_day <= last_day").groupBy(
        "member_identifier", "cob_policy_identifier", "carrier_name").agg(
        F.sum(F.datediff("last_day", "first_day") + 1).cast("int").alias("overlap_days"),
        F.min("first_day").alias("first_day"), F.max("last_day").alias("last_day"))


def _paid_first() -> list[Column]:
    """Of several assignments in force on a day, the first in this order is paid for it."""
    return [F.col("effective_date").desc(), F.col("source_member_version_key").desc(),
            F.col("supplier_identifier").asc_nulls_first(),
            F.col("supplier_network_identifier").asc_nulls_first()]


def assigned_stretches(periods: DataFrame, assignments: DataFrame, first: dt.date, end: dt.date) -> DataFrame:
    """The covered days from ``first`` up to ``end`` as stretches within one month and under one assignment.

    Continuous periods are cut at month starts and wherever an assignment begins or
    ends, so each assignment holds for all of a stretch or none of it.  Assignments in
    force over the same days of the time asked for are reduced to one beforehand: a
    member has no more of them than there are pairs of days, whatever its history.
    Stretches without an assignment have NULLs in its columns.
    """
    force, lapse = F.col("force_day"), F.col("lapse_day")
    held = assignments.select(
        "member_identifier", "effective_date", "source_member_version_key", "supplier_identifier",
        "supplier_network_identifier", F.greatest("effective_date", _day(first)).alias("force_day"),
        F.least("expiration_date", _day(end)).alias("lapse_day")).filter(force < lapse)
    held = R.keep_first(held, ["member_identifier", "force_day", "lapse_day"], _paid_first())
    cuts = held.select("member_identifier", F.explode(F.array(force, lapse)).alias("cut")).groupBy(
        "member_identifier").agg(F.collect_set("cut").alias("cuts"))

    start, stop = F.col("start_day"), F.col("end_day")
    covered = periods.select(
        "member_identifier", F.greatest("period_start", _day(first)).alias("start_day"),
        F.least("period_end", _day(end)).alias("end_day")).filter(start < stop)
    months = F.sequence(_day(first), _day(end), F.expr("interval 1 month"))
    inner = F.filter(F.concat(F.coalesce("cuts", F.array().cast("array<date>")), months),
                     lambda day: (day > start) & (day < stop))
    bounds = F.col("bounds")
    stretches = covered.join(cuts, "member_identifier", "left").select(
        "member_identifier", F.array_sort(F.array_distinct(F.concat(F.array(start, stop), inner))).alias("bounds")
    ).select("member_identifier", F.inline(F.transform(
        F.slice(bounds, F.lit(1), F.size(bounds) - 1),
        lambda day, i: F.struct(day.alias("start_day"), F.get(bounds, i + 1).alias("end_day")))))

    of = held.withColumnRenamed("member_identifier", "assigned")
    found = stretches.join(of, (F.col("member_identifier") == F.col("assigned"))
                           & (force <= start) & (lapse >= stop), "left")
    return R.keep_first(found, ["member_identifier", "start_day"], _paid_first()).drop(
        "assigned", "force_day", "lapse_day")


def capitation_member_days(spark: SparkSession, location: str) -> DataFrame:
    """Covered members and days per month, network and primary care supplier: what capitation pays for.

    Days without a supplier in force count under NULLs, so a month adds up to its covered days.
    """
    model = jobs.model_at(spark, location)
    pcp = EL.pcp_rows(E.pick_assignments(model.sources.member_provider, model.member))
    periods = analytics.continuous_enrollment_periods(spark, location)
    stretches = assigned_stretches(periods, pcp, YEAR_START, YEAR_END + dt.timedelta(days=1))
    return stretches.groupBy(
        F.trunc("start_day", "month").alias("month_start"), "supplier_network_identifier",
        "supplier_identifier").agg(
        F.count_distinct("member_identifier").alias("members"),
        F.sum(F.datediff("end_day", "start_day")).alias("member_days"))


def member_detail_history(spark: SparkSession, location: str) -> DataFrame:
    """Every detail that differs between one version of a member and the next, with both values.

    Copies of a version stand next to each other and differ in nothing.
    """
    versions = E.clean_versions(jobs.model_at(spark, location).sources.member_version)
    rows = with_previous(versions.select(
        "member_identifier", "version_eff_date", "source_member_version_key", *TRACKED_DETAILS),
        "member_identifier", ["version_eff_date", "source_member_version_key"], TRACKED_DETAILS)
    details = F.array(*[F.struct(
        F.lit(name).alias("field_name"), F.col(f"previous.{name}").cast("string").alias("old_value"),
        F.col(name).cast("string").alias("new_value")) for name in TRACKED_DETAILS])
    changed = F.filter(details, lambda d: ~d["old_value"].eqNullSafe(d["new_value"]))
    return rows.filter(F.col("previous").isNotNull()).select(
        "member_identifier", "source_member_version_key",
        F.to_date("version_eff_date").alias("changed_on"), F.inline(changed))
