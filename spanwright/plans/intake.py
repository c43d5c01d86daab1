"""A full load that accounts for every source row and quarantines what it turns away.

Each extract row ends in the first outcome that fits: it is ``DELETED`` at the
source, ``OUT_OF_SCOPE`` (not valid or current on the snapshot date, or of a member
version that did not win the snapshot), ``REJECTED`` because it breaks a condition
of its table, ``REPLACED`` by another row of its key, or ``LOADED``.  Rejected rows
are listed under ``ctl/quarantine`` with their key and the condition they broke, so
that the source can be mended.

One pass over an extract judges its rows, counts them and writes the rejected ones.
It reads only the columns that conditions need and never sorts or groups rows.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spanwright import settings
from spanwright.functions import columns as C
from spanwright.functions import predicates as P
from spanwright.plans import audit as A
from spanwright.plans import entities as E
from spanwright.plans import pipeline as PL
from spanwright.plans import quality as Q
from spanwright.plans.model import DEFAULT_DATE, EnrollmentModel
from spanwright.session import checkpoint_dir
from spanwright.sources import sinks
from spanwright.sources.literal import literal_frame
from spanwright.sources.tables import Sources

DELETED, OUT_OF_SCOPE, REJECTED, REPLACED, LOADED = OUTCOMES = (
    "DELETED", "OUT_OF_SCOPE", "REJECTED", "REPLACED", "LOADED")
UNKNOWN_MEMBER = "member is in the snapshot"
# Rows without a member or version key are spread over this many tasks.
KEYLESS_PARTS = 1000


@dataclass(frozen=True)
class Intake:
    """What a row of an extract must meet to be a candidate for its table.

    ``conditions`` are checked in order, ``of_member`` last; a row without a
    definite answer breaks a condition.
    """

    source: str
    target: str
    row_key: str
    conditions: dict[str, Column] = field(default_factory=dict)
    in_scope: Column | None = None
    of_version: bool = True
    of_member: bool = False


def present(c: str) -> Column:
    return C.clean(c).isNotNull()


def intakes(as_of: dt.date) -> list[Intake]:
    """The rules of every member extract, as the builders in ``entities`` apply them."""
    valid = P.valid_at("version_eff_date", "version_exp_date", as_of)
    return [
        Intake("member_version", "enrollment_member", "member_history_fact_key", {
            "member id is present": F.col("member_hcc_id").isNotNull(),
            "member status is present": F.col("member_status").isNotNull(),
        }, in_scope=valid, of_version=False),
        Intake("plan_selection", "enrollment_benefit_plan_span", "member_plan_sel_hist_fact_key", {
            "member id is present": F.col("member_hcc_id").isNotNull(),
            "plan id is present": F.col("benefit_plan_hcc_id").isNotNull(),
            "start date is present": F.col("member_plan_start_date").isNotNull(),
            "end is not before start": P.valid_span(
                C.as_date("member_plan_start_date"), C.null_listed_dates("member_plan_end_date"), allow_empty=True),
        }, of_version=False, of_member=True),
        Intake("member_address", "enrollment_address", "address_oid", of_member=True),
        Intake("member_language", "enrollment_language", "language_oid", {
            "a language is present": present("spoken_lang") | present("written_lang")}),
        Intake("member_ethnicity", "enrollment_ethnicity", "ethnicity_oid", {
            "ethnicity code is present": present("ethnicity_code")}),
        Intake("member_other_id", "enrollment_identifier", "member_other_id_oid", {
            "type is a member identifier": F.trim("id_type_code").startswith(settings.IDENTIFIER_TYPE_PREFIX),
            "start date is present": F.col("effective_start_date").isNotNull(),
            "number is present": present("identification_number")}),
        Intake("member_contact", "enrollment_contact", "contact_info_oid", {
            "phone type is present": present("phone_type_name"),
            "phone number is present": present("phone_nbr")}),
        Intake("member_provider", "enrollment_provider", "member_provider_oid", {
            "effective date is present": F.col("member_provider_effective_date").isNotNull(),
        }, in_scope=F.upper("member_provider_current_flag") == "Y"),
        Intake("member_udt", "enrollment_member_attribute", "udt_oid", {
            "attribute name is present": present("udt_attr_name")}),
        Intake("member_compliance", "enrollment_compliance_program", "compliance_program_oid", {
            "effective date is present": F.col("member_compl_prog_eff_date").isNotNull(),
        }, in_scope=P.is_current("member_compl_prog_current_flag")),
        Intake("member_other_insurance", "enrollment_other_insurance", "member_other_insurance_oid", {
            "company name is present": F.col("other_insurance_company_name").isNotNull(),
        }, in_scope=valid, of_version=False, of_member=True),
    ]


def _holds(condition: Column) -> Column:
    return F.coalesce(condition, F.lit(False))


def _mark_known(rows: DataFrame, key: Column, row_key: str, known: DataFrame, mark: str) -> DataFrame:
    """Add ``mark``: whether ``key`` is among the values of the one column of ``known``."""
    part = F.when(key.isNull(), 1 + F.pmod(F.xxhash64(row_key), F.lit(KEYLESS_PARTS))).otherwise(F.lit(0))
    values = known.toDF("__key").filter("__key is not null").distinct().select(
        "__key", F.lit(0).cast("long").alias("__part"), F.lit(True).alias(mark))
    return rows.withColumns({"__key": key, "__part": part.cast("long")}).join(
        values, ["__key", "__part"], "left").drop("__key", "__part")


def judge(rows: DataFrame, intake: Intake, members: DataFrame) -> DataFrame:
    """``source_key``, ``outcome`` and ``failed_condition`` of every row of an extract.

    Candidates for the table have no outcome yet: which of them are kept is for the
    table's builder to say.
    """
    of_version = of_member = F.lit(True)
    # Conditions first, so that only their results and the keys travel to the joins.
    broken = F.coalesce(*[F.when(~_holds(c), F.lit(name)) for name, c in intake.conditions.items()],
                        F.lit(None).cast("string"))
    versioned = [F.col("member_history_fact_key").alias("version_key")] if intake.of_version else []
    out = rows.select(
        F.col(intake.row_key).alias("source_key"), F.trim("member_hcc_id").alias("member_identifier"), *versioned,
        P.not_deleted().alias("live"),
        _holds(F.lit(True) if intake.in_scope is None else intake.in_scope).alias("in_scope"),
        broken.alias("broken"))
    if intake.of_version:
        out = _mark_known(out, F.col("version_key"), "source_key",
                          members.select("source_member_version_key"), "won")
        of_version = F.col("won").isNotNull()
    if intake.of_member:
        out = _mark_known(out, F.col("member_identifier"), "source_key",
                          members.select(F.col("member_identifier").alias("id")), "member")
        of_member = F.col("member").isNotNull()
    failed = F.coalesce("broken", F.when(~of_member, F.lit(UNKNOWN_MEMBER)))
    outcome = (F.when(~F.col("live"), DELETED).when(~(F.col("in_scope") & of_version), OUT_OF_SCOPE)
               .when(failed.isNotNull(), REJECTED))
    return out.select("source_key", "member_identifier", outcome.alias("outcome"), failed.alias("failed_condition"))


def quarantine_location(wh: PL.Warehouse, reference_date: dt.date) -> str:
    """Rejected rows of a date's load, one folder per source table."""
    return (f"{sinks.table_location(wh.root, sinks.CONTROL, 'quarantine')}"
            f"/reference_date={reference_date.isoformat()}")


def outcomes_location(wh: PL.Warehouse, reference_date: dt.date) -> str:
    """Rows of each source table by outcome for a date's load."""
    return (f"{sinks.table_location(wh.root, sinks.CONTROL, 'source_outcomes')}"
            f"/reference_date={reference_date.isoformat()}")


def _quarantine(wh: PL.Warehouse, switch: sinks.TableSwitch, model: EnrollmentModel, intake: Intake,
                reference_date: dt.date) -> dict[str, int]:
    """Write an extract's rejected rows; how many of its rows have each outcome that ``judge`` gives."""
    judged = judge(model.sources.table(intake.source), intake, model.member)
    path = f"{quarantine_location(wh, reference_date)}/source_table={intake.source}"
    counts: dict[str, int] = {}

    def write(counted: DataFrame) -> None:
        switch.write(counted.filter(F.col("outcome") == REJECTED).drop("outcome"), path)

    counts.update(A.write_observed(judged, write, **{
        o: F.count_if(F.col("outcome") == o) for o in (DELETED, OUT_OF_SCOPE, REJECTED)}))
    return counts


def load_all_into(wh: PL.Warehouse, location: str, reference_date: dt.date = DEFAULT_DATE,
                  as_of: dt.date | None = None, now: dt.date | None = None,
                  stale_hours: int = settings.STALE_HOURS, clock=dt.datetime.now) -> dict[str, dict[str, int]]:
    """Load core tables and satellites together; rows per source table and outcome.

    All tables, the quarantine and the counts are put in place at the end or, when
    anything fails, not at all.  Published partitions of the date are emptied, as
    they no longer follow from the tables.
    """
    as_of = as_of or reference_date
    Q.require(not Q.reference_date_ok(reference_date), 50002)
    model = EnrollmentModel(Sources(wh.spark, location), as_of, now or as_of)
    log, switch = wh.log(clock), wh.switch()
    log.expire_stale(stale_hours)
    checkpoint_dir(wh.spark)
    with log.batch():
        written = PL.write_core(wh, model, log, switch, reference_date)
        languages = E.pick_languages(model.sources.member_language, model.member,
                                     model.sources.language_xwalk, model.now).checkpoint()
        model.__dict__["language"] = languages.drop("source_row")
        written |= PL.write_satellites(wh, location, model, log, switch, reference_date, PL.CORE_TABLES)
        # One row may give several languages.
        written["enrollment_language"] = languages.select("source_row").distinct().count()
        run = log.start("ctl.quarantine", reference_date, None)
        rules = intakes(as_of)
        judged = PL.run_concurrently({rule.source: (
            lambda rule=rule: _quarantine(wh, switch, model, rule, reference_date)) for rule in rules})
        outcomes = {}
        for rule in rules:
            counts = judged[rule.source]
            total, loaded = counts.pop("rows"), written[rule.target]
            outcomes[rule.source] = counts | {
                REPLACED: total - loaded - sum(counts.values()), LOADED: loaded}
        rows = [(source, outcome, n) for source, counts in outcomes.items() for outcome, n in counts.items() if n]
        switch.write(literal_frame(wh.spark, rows, "source_table string, outcome string, rows bigint").coalesce(1),
                     outcomes_location(wh, reference_date))
        PL.clear_published(wh, reference_date, switch)
        switch.commit()
        run.finish(sum(counts[REJECTED] for counts in outcomes.values()))
    wh.seed_feeds()
    return outcomes


def load_with_quarantine(spark: SparkSession, location: str) -> DataFrame:
    """Full load into a new warehouse; every source row by table and outcome, read back from it."""
    wh = PL.fresh_warehouse(spark)
    load_all_into(wh, location)
    return spark.read.parquet(outcomes_location(wh, DEFAULT_DATE))


REFERENCE_SQL: dict[str, str] = {}
