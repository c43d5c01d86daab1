"""Profiling, data-quality checks and reconciliation reports.

Every report is a distributed aggregate that returns a handful of rows; the
only values pulled to the driver are the single booleans of the pre-flight
checks.
"""

from __future__ import annotations

import datetime as dt
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spanwright import settings
from spanwright.functions import columns as C
from spanwright.functions import predicates as P
from spanwright.operators import relational as R
from spanwright.plans import entities as E
from spanwright.plans.model import EnrollmentModel
from spanwright.sources.tables import FLAGGED_SOURCES, Sources


class InputCheckError(RuntimeError):
    """A load or publish refused to start; ``code`` names the failed check."""

    def __init__(self, code: int, message: str):
        super().__init__(f"{code}: {message}")
        self.code = code


# --- placeholder dates ------------------------------------------------------

def _snapshot_members(model: EnrollmentModel) -> DataFrame:
    return model.member.select("member_identifier")


def probe_scopes(model: EnrollmentModel) -> list[tuple[str, DataFrame, list[str]]]:
    """Each source table's probe scope and its date columns.

    The scopes are looser than the loads: no required fields and no
    de-duplication, only liveness, the snapshot and the member scope.
    """
    s = model.sources
    as_of = model.as_of
    members = _snapshot_members(model)
    versions = model.member.select(F.col("source_member_version_key").alias("member_history_fact_key"))

    def by_member(df: DataFrame) -> DataFrame:
        keyed = df.withColumn("member_identifier", E.member_id())
        return keyed.join(members, "member_identifier", "left_semi")

    def by_version(df: DataFrame) -> DataFrame:
        return df.join(versions, "member_history_fact_key", "left_semi")

    live = P.not_deleted()
    return [
        ("member_version",
         s.member_version.filter(live & P.valid_at("version_eff_date", "version_exp_date", as_of)),
         ["member_birth_date", "member_death_date", "member_effective_date",
          "member_termination_date"]),
        ("plan_selection", by_member(s.plan_selection.filter(live)),
         ["member_plan_start_date", "member_plan_end_date"]),
        ("member_other_insurance",
         by_member(s.member_other_insurance.filter(
             live & P.valid_at("version_eff_date", "version_exp_date", as_of))),
         ["effective_date", "termination_date"]),
        ("member_address", by_version(s.member_address.filter(live)), ["eff_date", "end_date"]),
        ("member_other_id",
         by_version(s.member_other_id.filter(
             live & P.starts_with("id_type_code", settings.IDENTIFIER_TYPE_PREFIX))),
         ["effective_start_date", "effective_end_date"]),
        ("member_provider",
         by_version(s.member_provider.filter(live & P.is_current("member_provider_current_flag"))),
         ["member_provider_effective_date", "member_provider_expiration_date"]),
        ("member_compliance",
         by_version(s.member_compliance.filter(
             live & P.is_current("member_compl_prog_current_flag"))),
         ["member_compl_prog_eff_date", "member_compl_prog_term_date"]),
    ]


def stacked_dates(scopes: list[tuple[str, DataFrame, list[str]]]) -> DataFrame:
    """``(source_table, column_name, value)`` rows of every probed date, time dropped."""
    frames = [R.stack_columns(df.select(*[C.as_date(c).alias(c) for c in cols]), table, cols)
              for table, df, cols in scopes]
    return R.union_labelled(frames)


def probe_date_sentinels(model: EnrollmentModel) -> DataFrame:
    """Rows per table, column and out-of-range date value, repeated rows included."""
    dates = stacked_dates(probe_scopes(model))
    return (dates.filter(C.is_placeholder_date("value"))
            .groupBy("source_table", "column_name", F.col("value").alias("sentinel_value"))
            .agg(F.count(F.lit(1)).alias("rows")))


def date_profile(frames: list[tuple[str, DataFrame, str]]) -> DataFrame:
    """Per column: total, NULL, real and placeholder counts, and the real range."""
    out = []
    for table, df, column in frames:
        d = C.as_date(column)
        real = d.between(C.date_lit(settings.PLAUSIBLE_FROM), C.date_lit(settings.PLAUSIBLE_TO))
        out.append(df.agg(
            F.count(F.lit(1)).alias("total_rows"),
            F.count_if(d.isNull()).alias("null_rows"),
            F.count_if(real).alias("real_rows"),
            F.count_if(C.is_placeholder_date(d)).alias("sentinel_rows"),
            F.min(F.when(real, d)).alias("earliest_real"),
            F.max(F.when(real, d)).alias("latest_real"),
        ).select(F.lit(table).alias("source_table"), F.lit(column).alias("column_name"), "*"))
    return R.union_labelled(out)


def profile_placeholder_dates(model: EnrollmentModel) -> DataFrame:
    """Profile of plan end dates and member termination dates in their probe scopes."""
    scopes = {t: df for t, df, _ in probe_scopes(model)}
    return date_profile([
        ("plan_selection", scopes["plan_selection"], "member_plan_end_date"),
        ("member_version", scopes["member_version"], "member_termination_date"),
    ])


# --- load diagnostics --------------------------------------------------------

def duplicate_current_versions(model: EnrollmentModel) -> DataFrame:
    """Members with more than one version valid at the snapshot date, and how many."""
    return R.duplicate_keys(model.staged_members, ["member_identifier"], "versions")


def duplicate_keys_count(df: DataFrame, keys: list[str]) -> DataFrame:
    """Number of keys held by more than one row, as one ``rows`` value."""
    return R.duplicate_keys(df, keys).agg(F.count(F.lit(1)).alias("rows"))


def zero_day_spans(model: EnrollmentModel) -> DataFrame:
    """Conformed spans whose end equals their start: loaded, never published."""
    return model.plan_span.filter(
        F.col("member_benefit_plan_end_date") == F.col("member_benefit_plan_start_date")
    ).select(*E.SPAN_KEY)


def members_unknown_hcp(model: EnrollmentModel) -> DataFrame:
    """Snapshot members whose non-blank HCP number the county dimension does not hold."""
    picked = E.pick_member_versions(model.staged_members).select(
        "member_identifier", F.col("hcp_number").alias("raw_hcp_number"))
    known = model.hcp.select(F.col("hcp_number").alias("raw_hcp_number"))
    return picked.filter(F.col("raw_hcp_number").isNotNull()).join(
        known, "raw_hcp_number", "left_anti").select("member_identifier", "raw_hcp_number")


def address_key_conflicts(model: EnrollmentModel) -> DataFrame:
    """Address de-duplication keys held by more than one candidate row."""
    staged = E.stage_addresses(model.sources.member_address, model.member)
    return R.duplicate_keys(staged, E.ADDRESS_KEY, "candidates")


def practice_locations_multi_address(model: EnrollmentModel) -> DataFrame:
    """Supplier location keys with more than one distinct practice address row."""
    rows = E.practice_candidates(model.sources.member_address)
    return (rows.groupBy("supplier_loc_hist_fact_key")
            .agg(F.count_distinct("address_oid").alias("address_rows"))
            .filter(F.col("address_rows") > 1))


def count_rows(frames: dict[str, DataFrame], label: str = "table_name",
               name: str = "rows") -> DataFrame:
    """One row per labelled table with its row count."""
    return R.union_labelled([
        df.agg(F.count(F.lit(1)).alias(name)).select(F.lit(t).alias(label), name)
        for t, df in frames.items()])


def layer_counts(model: EnrollmentModel) -> DataFrame:
    """Row counts of every conformed table, labelled by the builder that makes it."""
    return count_rows({
        "build_hcp": model.hcp,
        "build_member": model.member,
        "build_plan_span": model.plan_span,
        "build_address": model.address,
        "build_language": model.language,
        "build_identifier": model.identifier,
        "build_provider": model.provider,
        "build_attribute": model.attribute,
        "build_compliance": model.compliance,
        "build_other_insurance": model.other_insurance,
    })


def source_row_counts(model: EnrollmentModel) -> DataFrame:
    """Total, live and deleted rows of every flagged source table."""
    frames = []
    for table in FLAGGED_SOURCES:
        df = model.sources.table(table)
        deleted = F.upper(F.trim(F.col("deleted_flag"))) == "Y"
        frames.append(df.agg(
            F.count(F.lit(1)).alias("total_rows"),
            F.count_if(~F.coalesce(deleted, F.lit(False))).alias("live_rows"),
            F.count_if(F.coalesce(deleted, F.lit(False))).alias("deleted_rows"),
        ).select(F.lit(table).alias("source_table"), "*"))
    return R.union_labelled(frames)


# --- declared rules ------------------------------------------------------------

def constraint_violations(model: EnrollmentModel) -> DataFrame:
    """Violation counts of the declared keys and date rules of the source extracts."""
    s = model.sources
    lo, hi = C.ts_lit(settings.PLAUSIBLE_FROM), C.ts_lit(settings.PLAUSIBLE_TO)

    def out_of_range(c: str) -> Column:
        return F.col(c).isNotNull() & ~F.col(c).between(lo, hi)

    key = "member_history_fact_key"
    repeated = (s.member_version.groupBy(key).agg(F.count(F.lit(1)).alias("n"))
                .filter("n > 1").agg(F.coalesce(F.sum("n"), F.lit(0)).alias("violations")))
    known = s.member_version.select(E.member_id().alias("__id")).filter(
        F.col("__id").isNotNull()).distinct()
    spans = s.plan_selection.select(E.member_id().alias("__id"))
    orphans = spans.join(known, spans["__id"] == known["__id"], "left_anti").agg(
        F.count(F.lit(1)).alias("violations"))
    dates = {"ohi_effective_out_of_range": "effective_date", "ohi_termination_out_of_range": "termination_date"}
    ohi = s.member_other_insurance.agg(*[F.count_if(out_of_range(c)).alias(rule) for rule, c in dates.items()])
    address = s.member_address.agg(F.count_if(
        ~F.coalesce(F.col("rec_type") == settings.PRACTICE_REC_TYPE, F.lit(False))
        & F.col("priority").isNull()).alias("violations"))
    return R.union_labelled([
        repeated.select(F.lit("version_key_repeated").alias("rule_name"),
                        F.col("violations").cast("bigint").alias("violations")),
        orphans.select(F.lit("span_orphan").alias("rule_name"), "violations"),
        ohi.unpivot([], list(dates), "rule_name", "violations"),
        address.select(F.lit("address_priority_null").alias("rule_name"), "violations"),
    ])


class TableRules(NamedTuple):
    """What an extract promises: columns that are never NULL, and one of three key rules.

    ``copies``: rows with the same value there are copies of one row.  ``unique``: no value
    occurs twice.  Without either, no whole row occurs twice.
    """

    never_null: tuple[str, ...]
    copies: str | None = None
    unique: str | None = None


_CHILD = ("member_hcc_id", "member_history_fact_key")
DECLARED_RULES = {
    "member_version": TableRules(("member_history_fact_key",), copies="member_history_fact_key"),
    "plan_selection": TableRules(("member_plan_sel_hist_fact_key",), copies="member_plan_sel_hist_fact_key"),
    "member_address": TableRules(("address_oid",), copies="address_oid"),
    "member_language": TableRules(("language_oid", *_CHILD), copies="language_oid"),
    "language_xwalk": TableRules(("lang_description", "lang_hrp_code")),
    "member_other_id": TableRules(("member_other_id_oid", *_CHILD), copies="member_other_id_oid"),
    "member_provider": TableRules(("member_provider_oid", *_CHILD), copies="member_provider_oid"),
    "provider_supplier": TableRules(("supplier_hcc_id",)),
    "member_udt": TableRules(("udt_oid", *_CHILD), copies="udt_oid"),
    "member_compliance": TableRules(("compliance_program_oid", *_CHILD), copies="compliance_program_oid"),
    "member_other_insurance": TableRules(
        ("cob_policy_key", "member_hcc_id", "member_other_insurance_oid"), copies="member_other_insurance_oid"),
    "county_xwalk": TableRules(("county_name",)),
    "member_ethnicity": TableRules(("ethnicity_oid", *_CHILD), copies="ethnicity_oid"),
    "member_contact": TableRules(("contact_info_oid", *_CHILD), copies="contact_info_oid"),
    "supplier_location": TableRules(
        ("supplier_loc_hist_fact_key", "supplier_location_hcc_id"), copies="supplier_loc_hist_fact_key"),
    "publication_feed": TableRules(
        ("active_flag", "eligibility_timeframe_count", "feed_code"), unique="feed_code"),
}


def broken_rules(df: DataFrame, table: str, rules: TableRules) -> DataFrame:
    """``source_table``, ``rule_name``, ``column_name`` and ``violations`` of every rule, from one scan.

    NULLs are counted in rows, key rules in keys (or whole rows) that break them.
    """
    row = F.xxhash64(*df.columns)
    # Without a key, a row is known by two hashes of all its columns.
    key = [F.col(rules.copies or rules.unique)] if rules.copies or rules.unique else [
        row, F.xxhash64(F.lit(table), *df.columns)]
    nulls = {f"n{i}": F.count_if(F.col(c).isNull()) for i, c in enumerate(rules.never_null)}
    keys = df.groupBy(*[k.alias(f"key{i}") for i, k in enumerate(key)]).agg(
        F.count(F.lit(1)).alias("rows"), (F.min(row) != F.max(row)).alias("differ"),
        *[count.alias(name) for name, count in nulls.items()])
    broken = F.col("differ") if rules.copies else F.col("rows") > 1
    # A NULL key is reported as such.
    counted = keys.agg(F.count_if(broken & F.col("key0").isNotNull()).alias("keys"),
                       *[F.coalesce(F.sum(name), F.lit(0)).alias(name) for name in nulls])
    kind = "same_key_same_row" if rules.copies else "value_unique" if rules.unique else "row_unique"
    found = F.array(
        F.struct(F.lit(kind).alias("rule_name"), F.lit(rules.copies or rules.unique).alias("column_name"),
                 F.col("keys").alias("violations")),
        *[F.struct(F.lit("never_null").alias("rule_name"), F.lit(c).alias("column_name"),
                   F.col(name).alias("violations")) for name, c in zip(nulls, rules.never_null)])
    return counted.select(F.lit(table).alias("source_table"), F.inline(found))


def declared_rule_violations(sources: Sources) -> DataFrame:
    """How often each extract breaks each of its declared rules."""
    return R.union_labelled([broken_rules(sources.table(table), table, rules)
                             for table, rules in DECLARED_RULES.items()])


# --- pre-flight checks -----------------------------------------------------------

def reference_date_ok(reference_date: dt.date) -> bool:
    return settings.REFERENCE_DATE_FROM <= reference_date < settings.REFERENCE_DATE_TO


def check_conditions(model: EnrollmentModel, reference_date: dt.date) -> DataFrame:
    """One row per check code with whether it fails, evaluated in one distributed job."""
    spark = model.spark
    date_failed = not reference_date_ok(reference_date)

    def empty(df: DataFrame) -> DataFrame:
        return df.limit(1).agg((F.count(F.lit(1)) == 0).alias("failed"))

    rows = [
        spark.range(1).select(F.lit(50002).alias("code"), F.lit(date_failed).alias("failed")),
        empty(model.member).select(F.lit(50003).alias("code"), "failed"),
        empty(model.plan_span).select(F.lit(50021).alias("code"), "failed"),
        empty(model.provider).select(F.lit(50022).alias("code"), "failed"),
    ]
    return R.union_labelled(rows).select(F.col("code").cast("int"), "failed")


MESSAGES = {
    50001: "unknown feed",
    50002: "reference date outside the accepted range",
    50003: "no members were staged",
    50010: "the member table is empty",
    50020: "no active configuration row for the feed",
    50021: "the span table is empty",
    50022: "the provider table is empty",
}


def require(condition_failed: bool, code: int) -> None:
    """Raise the check's error when its condition holds."""
    if condition_failed:
        raise InputCheckError(code, MESSAGES[code])


# --- reconciliation ---------------------------------------------------------------

def feed_summary(population: DataFrame) -> DataFrame:
    """Rows, members, spans per member and date range of a published population.

    ``population`` holds the span key and the inclusive end date.
    """
    agg = population.agg(
        F.count(F.lit(1)).alias("rows_published"),
        F.count_distinct("member_identifier").alias("members"),
        F.min("member_benefit_plan_start_date").alias("earliest_start"),
        F.max("member_benefit_plan_end_date").alias("latest_end"))
    ratio = F.try_divide(F.col("rows_published").cast("decimal(20,0)"),
                         F.nullif(F.col("members"), F.lit(0)).cast("decimal(20,0)"))
    return agg.select(
        "rows_published", "members",
        F.round(ratio, 2).cast("decimal(9,2)").alias("spans_per_member"),
        "earliest_start", "latest_end")


def spans_per_member_histogram(population: DataFrame) -> DataFrame:
    """How many members hold exactly n spans, for each n."""
    return R.count_histogram(population, "member_identifier", "spans_held", "members")

