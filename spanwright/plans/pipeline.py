"""Load and publish pipelines over a warehouse folder.

``load_core`` rebuilds the HCP, member and span tables; ``load_satellites``
rebuilds the nine member satellites from the written member snapshot;
``publish`` selects feed populations and writes each feed's published
partitions; ``run_cycle`` chains them for every active feed and reports.

Every stage records one audit run per table written, and on error marks its open
runs failed.  A stage writes all of its tables beside the current ones and puts them
in place together at its end, so a failed stage changes no table.  Stages hand
over through written tables, which also cuts the lineage between them: a lost
executor re-runs work from the last written table, never from the sources.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from spanwright import session as S
from spanwright import settings
from spanwright.functions import columns as C
from spanwright.operators import relational as R
from spanwright.plans import audit as A
from spanwright.plans import entities as E
from spanwright.plans import publish as PB
from spanwright.plans import quality as Q
from spanwright.plans.feeds import active_feeds, judged_spans, read_feed, select_populations
from spanwright.plans.model import DEFAULT_DATE, EnrollmentModel
from spanwright.settings import FeedConfig
from spanwright.sources import sinks
from spanwright.sources.literal import empty_frame, literal_frame
from spanwright.sources.tables import SOURCE_SCHEMAS, Sources

CORE_TABLES = ("enrollment_hcp", "enrollment_member", "enrollment_benefit_plan_span")
SATELLITE_TABLES = ("enrollment_address", "enrollment_language", "enrollment_ethnicity",
                    "enrollment_identifier", "enrollment_contact", "enrollment_provider",
                    "enrollment_member_attribute", "enrollment_compliance_program",
                    "enrollment_other_insurance")
PUBLISHED_TABLES = ("member_benefit_plan_span", "member_language", "member_other_insurance")
# The spans that a feed selected, before any detail is joined to them.
POPULATION_TABLE = "feed_population"
# Feed-independent published details per member, written by the satellite load.
PROFILE_TABLE = "enrollment_member_profile"

# Satellites reported by the satellite load (optional extracts are written but not reported).
REPORTED_SATELLITES = ("enrollment_address", "enrollment_language", "enrollment_identifier",
                       "enrollment_provider", "enrollment_member_attribute",
                       "enrollment_compliance_program", "enrollment_other_insurance")

# The month before the default reference date.
PREVIOUS_DATE = dt.date(2026, 8, 1)

FEED_SCHEMA = SOURCE_SCHEMAS["publication_feed"]


class Warehouse:
    """Table locations under one warehouse root."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    @classmethod
    def for_session(cls, spark: SparkSession) -> "Warehouse":
        """The session's warehouse: ``spanwright.warehouse.dir``, else beside the checkpoints."""
        return cls(spark, S.warehouse_dir(spark))

    def conformed(self, table: str) -> str:
        return sinks.table_location(self.root, sinks.CONFORMED, table)

    def read(self, table: str) -> DataFrame:
        return self.spark.read.parquet(self.conformed(table))

    def has(self, table: str) -> bool:
        return sinks.exists(self.spark, self.conformed(table))

    @property
    def feeds_path(self) -> str:
        return sinks.table_location(self.root, sinks.CONFIG, "publication_feed")

    def feeds(self) -> DataFrame:
        """The feed configuration table, or the standard feeds while there is none."""
        if sinks.exists(self.spark, self.feeds_path):
            return self.spark.read.schema(FEED_SCHEMA).parquet(self.feeds_path)
        rows = [tuple(getattr(f, c) for c in FeedConfig.column_names())
                for f in settings.standard_feeds()]
        return literal_frame(self.spark, rows, FEED_SCHEMA)

    def seed_feeds(self) -> None:
        """Write the standard feeds as the configuration table where there is none."""
        if not sinks.exists(self.spark, self.feeds_path):
            self.feeds().coalesce(1).write.parquet(self.feeds_path)

    def configure_feeds(self, feeds: DataFrame) -> None:
        """Replace the feed configuration table."""
        switch = self.switch()
        switch.write(feeds.select(*FeedConfig.column_names()).coalesce(1), self.feeds_path)
        switch.commit()

    def log(self, clock=dt.datetime.now) -> A.RunLog:
        return A.RunLog(self.spark, self.root, clock)

    def switch(self) -> sinks.TableSwitch:
        return sinks.TableSwitch(self.spark, self.root)


def warehouse_model(wh: Warehouse, location: str, as_of: dt.date, now: dt.date,
                    tables: tuple[str, ...], switch: sinks.TableSwitch | None = None,
                    switched: tuple[str, ...] = ()) -> EnrollmentModel:
    """A model whose named conformed tables come from the warehouse instead of the sources.

    Those named in ``switched`` are read as ``switch`` has just written them.
    """
    model = EnrollmentModel(Sources(wh.spark, location), as_of, now)
    names = {"enrollment_hcp": "hcp", "enrollment_member": "member",
             "enrollment_benefit_plan_span": "plan_span", "enrollment_address": "address",
             "enrollment_language": "language", "enrollment_ethnicity": "ethnicity",
             "enrollment_identifier": "identifier", "enrollment_contact": "contact",
             "enrollment_provider": "provider", "enrollment_member_attribute": "attribute",
             "enrollment_compliance_program": "compliance",
             "enrollment_other_insurance": "other_insurance"}
    for table in tables:
        written = switch.read(wh.conformed(table)) if table in switched else wh.read(table)
        model.__dict__[names[table]] = written.drop("insert_batch_id")
    return model


# --- stages -----------------------------------------------------------------------

def run_concurrently(tasks: dict[str, Callable[[], object]],
                     workers: int = settings.CONCURRENT_WRITES) -> dict[str, object]:
    """Submit independent Spark jobs from a few threads; the first error is re-raised.

    Independent table writes are small jobs that leave most cores idle when
    run one after another; the scheduler interleaves concurrent jobs.
    """
    if workers <= 1 or len(tasks) <= 1:
        return {name: task() for name, task in tasks.items()}
    with ThreadPoolExecutor(max_workers=min(workers, len(tasks))) as pool:
        futures = {name: pool.submit(task) for name, task in tasks.items()}
        return {name: future.result() for name, future in futures.items()}


def clear_dependents_of(wh: Warehouse, model: EnrollmentModel, reference_date: dt.date,
                        switch: sinks.TableSwitch) -> None:
    """Empty every satellite and the reference date's published partitions of every feed."""
    # A written table keeps its own schema (with lineage); an unwritten one gets the builder's.
    targets = {wh.conformed(table): (wh.read(table).schema if wh.has(table) else df.schema)
               for table, df in model.satellites().items()}
    if wh.has(PROFILE_TABLE):
        targets[wh.conformed(PROFILE_TABLE)] = wh.read(PROFILE_TABLE).schema
    _clear(targets, switch)
    clear_published(wh, reference_date, switch)


def clear_published(wh: Warehouse, reference_date: dt.date, switch: sinks.TableSwitch) -> None:
    """Empty the reference date's published partitions of every feed."""
    targets = {}
    for table in (POPULATION_TABLE, *PUBLISHED_TABLES):
        base = (f"{sinks.table_location(wh.root, sinks.PUBLISHED, table)}"
                f"/reference_date={reference_date.isoformat()}")
        for folder in sinks.list_dirs(wh.spark, base):
            if folder.startswith("feed_code="):
                feed_code = folder[len("feed_code="):]
                path = sinks.partition_location(wh.root, table, reference_date, feed_code)
                targets[path] = wh.spark.read.parquet(path).schema
    _clear(targets, switch)


def _clear(targets: dict[str, StructType], switch: sinks.TableSwitch) -> None:
    run_concurrently({path: (lambda p=path, s=schema: switch.clear(s, p))
                      for path, schema in targets.items()})


def load_core_into(wh: Warehouse, location: str, reference_date: dt.date = DEFAULT_DATE,
                   feed_code: str | None = None, as_of: dt.date | None = None,
                   stale_hours: int = settings.STALE_HOURS, row_limit: int = 0,
                   clock=dt.datetime.now) -> dict[str, int]:
    """Core load: the HCP, member and span tables, with every table that depends on them emptied.

    ``feed_code`` names a feed that must be configured.  Nothing is put in place when
    no member is staged (50003) or a write fails.
    """
    as_of = as_of or reference_date
    Q.require(not Q.reference_date_ok(reference_date), 50002)
    if feed_code is not None:
        read_feed(wh.feeds(), feed_code, active_only=False)
    model = EnrollmentModel(Sources(wh.spark, location), as_of, as_of, row_limit)
    log, switch = wh.log(clock), wh.switch()
    log.expire_stale(stale_hours)
    with log.batch():
        counts = write_core(wh, model, log, switch, reference_date)
        clear_dependents_of(wh, model, reference_date, switch)
        switch.commit()
    wh.seed_feeds()
    return counts


def write_core(wh: Warehouse, model: EnrollmentModel, log: A.RunLog, switch: sinks.TableSwitch,
               reference_date: dt.date) -> dict[str, int]:
    """Write the next HCP, member and span tables; ``model`` reads them from then on."""
    def write(table: str, df: DataFrame, *unwritten: str, **metrics: Column) -> dict[str, int]:
        return A.audited_write(log, f"odm.{table}", reference_date, None, df,
                               lambda d: switch.write(d.drop(*unwritten), wh.conformed(table)), **metrics)

    def written(table: str) -> DataFrame:
        return switch.read(wh.conformed(table)).drop("insert_batch_id")

    hcp = write("enrollment_hcp", model.hcp)
    model.__dict__["hcp"] = written("enrollment_hcp")
    # The versions behind each pick are counted in the aggregate that picks.
    picked = E.count_member_versions(E.limit_staged(model.staged_members, model.row_limit))
    member = write("enrollment_member", E.snapshot(picked, model.hcp), "current_versions",
                   several=F.count_if(F.col("current_versions") > 1))
    Q.require(not member["rows"], 50003)
    model.__dict__["member"] = written("enrollment_member")
    span = write("enrollment_benefit_plan_span", model.plan_span, zero_day=F.count_if(
        F.col("member_benefit_plan_end_date") == F.col("member_benefit_plan_start_date")))
    report = [("members_with_several_current_versions", member["several"]),
              ("zero_day_spans", span["zero_day"])]
    switch.write(literal_frame(wh.spark, report, "check_name string, rows bigint").coalesce(1),
                 core_report_location(wh, reference_date))
    return {"enrollment_hcp": hcp["rows"], "enrollment_member": member["rows"],
            "enrollment_benefit_plan_span": span["rows"]}


def core_report_location(wh: Warehouse, reference_date: dt.date) -> str:
    """Diagnostics of the core load: members that had several current versions before the pick,
    of which the latest was kept, and spans that are zero days long (loaded, never published)."""
    return (f"{sinks.table_location(wh.root, sinks.CONTROL, 'core_load_report')}"
            f"/reference_date={reference_date.isoformat()}")


def load_satellites_into(wh: Warehouse, location: str, reference_date: dt.date = DEFAULT_DATE,
                         feed_code: str | None = None, as_of: dt.date | None = None,
                         now: dt.date | None = None, stale_hours: int = settings.STALE_HOURS,
                         clock=dt.datetime.now) -> dict[str, int]:
    """Satellite load from the written member snapshot; no satellite reads another."""
    as_of = as_of or reference_date
    if feed_code is not None:
        read_feed(wh.feeds(), feed_code, active_only=False)
    Q.require(not wh.has("enrollment_member") or wh.read("enrollment_member").isEmpty(), 50010)
    log, switch = wh.log(clock), wh.switch()
    log.expire_stale(stale_hours)
    model = warehouse_model(wh, location, as_of, now or as_of,
                            ("enrollment_hcp", "enrollment_member"))

    with log.batch():
        counts = write_satellites(wh, location, model, log, switch, reference_date)
        switch.commit()
    return counts


def write_satellites(wh: Warehouse, location: str, model: EnrollmentModel, log: A.RunLog,
                     switch: sinks.TableSwitch, reference_date: dt.date,
                     switched: tuple[str, ...] = ()) -> dict[str, int]:
    """Write the next satellites and member profile; ``switched`` core tables are read from ``switch``."""
    def write(table: str, df: DataFrame) -> int:
        return A.audited_write(log, f"odm.{table}", reference_date, None, df,
                               lambda d: switch.write(d, wh.conformed(table)))["rows"]

    counts = run_concurrently({t: (lambda t=t, df=df: write(t, df)) for t, df in model.satellites().items()})
    # The feed-independent publish details, built once from the written satellites.
    written = warehouse_model(wh, location, model.as_of, model.now,
                              CORE_TABLES + SATELLITE_TABLES, switch, SATELLITE_TABLES + switched)
    counts[PROFILE_TABLE] = write(PROFILE_TABLE, PB.member_profile(written))
    return counts


def publish_feeds_into(wh: Warehouse, location: str, feeds: list[FeedConfig],
                       reference_date: dt.date = DEFAULT_DATE, now: dt.date | None = None,
                       stale_hours: int = settings.STALE_HOURS,
                       clock=dt.datetime.now) -> dict[str, dict[str, int]]:
    """Publish feeds for a date; rows written per feed and table.

    One pass over the spans judges them for all feeds, and each member's languages and
    policies are picked once for all of them.  Feeds are then published side by side;
    one that fails leaves its own partitions as they were and the others alone, and its
    error is raised once all have ended.
    """
    Q.require(not wh.has("enrollment_benefit_plan_span")
              or wh.read("enrollment_benefit_plan_span").isEmpty(), 50021)
    Q.require(not wh.has("enrollment_provider") or wh.read("enrollment_provider").isEmpty(), 50022)
    Q.require(not Q.reference_date_ok(reference_date), 50002)
    wh.log(clock).expire_stale(stale_hours)
    if not feeds:
        return {}
    model = warehouse_model(wh, location, reference_date, now or reference_date,
                            CORE_TABLES + SATELLITE_TABLES)
    selected = S.scratch_path(wh.spark, "selected-spans")
    shared = run_concurrently({
        "spans": lambda: judged_spans(model, feeds, reference_date).filter("rejected = 0").write.partitionBy(
            "feed_code").parquet(selected),
        "languages": lambda: PB.member_language_codes(
            model.language, model.sources.language_xwalk, model.now).checkpoint(),
        "policies": lambda: PB.member_other_insurance_top5(model.other_insurance).checkpoint()})
    judged = wh.spark.read.schema(SELECTED_SCHEMA).parquet(selected)
    populations = select_populations(judged, model.provider, feeds)
    return run_concurrently({feed.feed_code: (lambda feed=feed: _publish_population(
        wh, model, feed, populations[feed.feed_code], shared["languages"], shared["policies"],
        reference_date, clock)) for feed in feeds})


# Spans with the feed that selected them, as ``judged_spans`` returns them.
SELECTED_SCHEMA = (
    "member_identifier string, benefit_plan_identifier string, member_benefit_plan_start_date date, "
    "member_benefit_plan_end_date date, aid_code string, full_scope_flag string, "
    "share_of_cost_flag string, source_member_version_key bigint, rejected int, feed_code string")


def _publish_population(wh: Warehouse, model: EnrollmentModel, feed: FeedConfig, population: DataFrame,
                        languages: DataFrame, policies: DataFrame, reference_date: dt.date,
                        clock) -> dict[str, int]:
    """Write one feed's population, its span record and both child tables, and put them in place.

    The population is counted as it was selected, the span record after all details are
    joined: the run log shows both, so rows lost in between are seen.
    """
    log, switch = wh.log(clock), wh.switch()
    counts: dict[str, int] = {}

    def write(table: str, build: Callable[[int], DataFrame]) -> DataFrame:
        run = log.start(f"pub.{table}", reference_date, feed.feed_code)
        counts[table] = A.write_observed(build(run.run_identifier), lambda d: switch.write_partition(
            d, table, reference_date, feed.feed_code))["rows"]
        run.finish(counts[table])
        return switch.read(sinks.partition_location(wh.root, table, reference_date, feed.feed_code))

    with log.batch():
        chosen = write(POPULATION_TABLE, lambda run: population.withColumn("insert_batch_id", F.lit(run)))
        profile = (wh.read(PROFILE_TABLE).drop("insert_batch_id", "source_member_version_key")
                   if wh.has(PROFILE_TABLE) else None)
        spans = write(PUBLISHED_TABLES[0], lambda run: PB.publish_spans(
            chosen.drop("insert_batch_id"), model, feed, reference_date, run, profile)).select(
            F.lit(reference_date).alias("reference_date"), F.lit(feed.feed_code).alias("feed_code"), "*")
        write(PUBLISHED_TABLES[1], lambda run: PB.publish_languages(spans, model, run, languages))
        write(PUBLISHED_TABLES[2], lambda run: PB.publish_other_insurance(spans, model, run, policies))
        switch.commit()
    return counts


def publish_into(wh: Warehouse, location: str, feed_code: str,
                 reference_date: dt.date = DEFAULT_DATE, now: dt.date | None = None,
                 stale_hours: int = settings.STALE_HOURS, clock=dt.datetime.now) -> dict[str, int]:
    """Publish one feed for a date; fails with 50001 or 50020 when it is unknown or not active."""
    feed = read_feed(wh.feeds(), feed_code)
    return publish_feeds_into(wh, location, [feed], reference_date, now, stale_hours, clock)[feed_code]


def publish_all_into(wh: Warehouse, location: str, reference_date: dt.date = DEFAULT_DATE,
                     now: dt.date | None = None, clock=dt.datetime.now) -> dict[str, dict[str, int]]:
    """Publish every active feed for a date, one partition per feed."""
    return publish_feeds_into(wh, location, active_feeds(wh.feeds()), reference_date, now, clock=clock)


def update_carrier_counts_into(wh: Warehouse, location: str, feed_code: str,
                               reference_date: dt.date = DEFAULT_DATE, clock=dt.datetime.now) -> int:
    """Count the other-insurance carriers anew on the published spans of one date and feed.

    For policies that arrive after a publish: only that partition is rewritten, and all
    its other columns stay.  Returns its rows.
    """
    model = warehouse_model(wh, location, reference_date, reference_date, ("enrollment_other_insurance",))
    policies = PB.member_other_insurance_top5(model.other_insurance)
    path = sinks.partition_location(wh.root, PUBLISHED_TABLES[0], reference_date, feed_code)
    published = wh.spark.read.parquet(path)
    counted = R.with_child_count(published.drop("cob_carrier_count"), policies, ["member_identifier"],
                                 "cob_carrier_count", "smallint").select(published.columns)
    log, switch = wh.log(clock), wh.switch()
    with log.batch():
        run = log.start(f"pub.{PUBLISHED_TABLES[0]}.cob_carrier_count", reference_date, feed_code)
        rows = A.write_observed(counted, lambda d: switch.write(d, path))["rows"]
        switch.commit()
        run.finish(rows)
    return rows


# --- reports over the warehouse --------------------------------------------------------

def partition_counts(wh: Warehouse, reference_date: dt.date) -> DataFrame:
    """Rows per published table and feed for one reference date, read from the files."""
    frames = []
    for table in PUBLISHED_TABLES:
        path = sinks.table_location(wh.root, sinks.PUBLISHED, table)
        if not sinks.exists(wh.spark, path):
            continue
        df = sinks.read_published(wh.spark, wh.root, table).filter(
            F.col("reference_date") == F.lit(reference_date))
        frames.append(df.groupBy("feed_code").agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(table).alias("table_name"), "feed_code", "rows"))
    if not frames:
        return empty_frame(wh.spark, "table_name string, feed_code string, rows bigint")
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def table_counts(wh: Warehouse, tables: tuple[str, ...]) -> DataFrame:
    """Rows of written conformed tables, read back from the files."""
    return Q.count_rows({t: wh.read(t) for t in tables})


def closing_counts(wh: Warehouse, reference_date: dt.date) -> DataFrame:
    """Totals per feed, and per feed and number of spans held, from one read of the published spans.

    ``spans_held`` is NULL in the rows for a whole feed.
    """
    spans = sinks.read_published(wh.spark, wh.root, "member_benefit_plan_span").filter(
        F.col("reference_date") == F.lit(reference_date))
    members = spans.groupBy("feed_code", "member_identifier").agg(
        F.count(F.lit(1)).alias("spans_held"),
        F.min("member_benefit_plan_start_date").alias("earliest_start"),
        F.max("member_benefit_plan_end_date").alias("latest_end"))
    return members.groupingSets(
        [["feed_code"], ["feed_code", "spans_held"]], "feed_code", "spans_held").agg(
        F.sum(members["spans_held"]).alias("rows_published"), F.count(F.lit(1)).alias("members"),
        F.min("earliest_start").alias("earliest_start"), F.max("latest_end").alias("latest_end"))


def feed_reconciliation(counts: DataFrame) -> DataFrame:
    """Per published feed: rows, members, spans per member, earliest start, latest end."""
    ratio = F.try_divide(F.col("rows_published").cast("decimal(20,0)"), F.col("members").cast("decimal(20,0)"))
    return counts.filter("spans_held is null").select(
        "feed_code", "rows_published", "members", F.round(ratio, 2).cast("decimal(9,2)").alias("spans_per_member"),
        "earliest_start", "latest_end")


def spans_held_per_feed(counts: DataFrame) -> DataFrame:
    """Per published feed, how many members hold exactly n spans."""
    return counts.filter("spans_held is not null").select("feed_code", "spans_held", "members")


def cycle_dates(reference_date: dt.date | None = None, as_of: dt.date | None = None,
                today: dt.date | None = None) -> tuple[dt.date, dt.date]:
    """The dates of a cycle: the reference date defaults to the first of the current month,
    the snapshot date to today."""
    today = today or dt.date.today()
    return reference_date or C.month_start(today), as_of or today


def run_cycle_into(wh: Warehouse, location: str, reference_date: dt.date | None = None,
                   as_of: dt.date | None = None, feed_code: str | None = None,
                   clock=dt.datetime.now) -> dict[str, DataFrame]:
    """Core load, satellite load and every active feed's publish with one set of dates.

    Returns the reconciliation reports: per-feed summary, spans held per member,
    and the run report of the cycle's own runs.
    """
    reference_date, as_of = cycle_dates(reference_date, as_of)
    first = (A.current_runs(A.read_events(wh.spark, wh.root))
             .agg(F.max("run_identifier")).first()[0] or 0)
    load_core_into(wh, location, reference_date, feed_code, as_of, clock=clock)
    load_satellites_into(wh, location, reference_date, feed_code, as_of, clock=clock)
    publish_all_into(wh, location, reference_date, as_of, clock=clock)
    runs = wh.log(clock).runs().filter(F.col("run_identifier") > F.lit(first))
    closing = closing_counts(wh, reference_date).checkpoint()
    return {
        "feed_summary": feed_reconciliation(closing),
        "spans_per_member": spans_held_per_feed(closing),
        "run_report": A.run_report(runs),
    }


# --- jobs over a fresh warehouse ------------------------------------------------------------

def fresh_warehouse(spark: SparkSession) -> Warehouse:
    """A new warehouse folder under the session's checkpoint folder, for one run."""
    return Warehouse(spark, S.scratch_path(spark, "warehouse"))


def load_core(spark: SparkSession, location: str) -> DataFrame:
    """Core load into a new warehouse; rows written per table, read back from the files."""
    wh = fresh_warehouse(spark)
    load_core_into(wh, location)
    return table_counts(wh, CORE_TABLES)


def load_satellites(spark: SparkSession, location: str) -> DataFrame:
    """Core and satellite loads into a new warehouse; rows written per satellite table."""
    wh = fresh_warehouse(spark)
    load_core_into(wh, location)
    load_satellites_into(wh, location)
    return table_counts(wh, REPORTED_SATELLITES)


def publish_feed(spark: SparkSession, location: str) -> DataFrame:
    """Loads, then the permissive feed's publish; returns its written span partition."""
    wh = fresh_warehouse(spark)
    load_core_into(wh, location)
    load_satellites_into(wh, location)
    publish_into(wh, location, "ALL")
    return sinks.read_partition(spark, wh.root, "member_benefit_plan_span", DEFAULT_DATE, "ALL")


def publish_active_feeds(spark: SparkSession, location: str) -> DataFrame:
    """Loads, then every active feed's publish; rows per published table and feed."""
    wh = fresh_warehouse(spark)
    load_core_into(wh, location)
    load_satellites_into(wh, location)
    publish_all_into(wh, location)
    return partition_counts(wh, DEFAULT_DATE)


def republish_partition(spark: SparkSession, location: str) -> DataFrame:
    """Publishes the direct-members feed twice; the second run replaces the partition wholly.

    Returns the partition's row counts after the republish, which equal those
    of a single publish.
    """
    wh = fresh_warehouse(spark)
    load_core_into(wh, location)
    load_satellites_into(wh, location)
    publish_into(wh, location, "DIRECT")
    publish_into(wh, location, "DIRECT")
    return partition_counts(wh, DEFAULT_DATE)


def clear_dependents(spark: SparkSession, location: str) -> DataFrame:
    """Loads and publishes, then a core reload; satellites and the date's partitions end empty.

    Returns the row counts of every satellite and published partition after
    the reload.
    """
    wh = fresh_warehouse(spark)
    load_core_into(wh, location)
    load_satellites_into(wh, location)
    publish_into(wh, location, "ALL")
    load_core_into(wh, location)
    satellites = table_counts(wh, SATELLITE_TABLES).select(
        "table_name", F.lit(None).cast("string").alias("feed_code"), "rows")
    return satellites.unionByName(partition_counts(wh, DEFAULT_DATE))


# Run-log names of a feed's stages, and the items they are in the closing report.
STAGE_ITEMS = {f"pub.{table}": item for table, item in zip(
    (POPULATION_TABLE, *PUBLISHED_TABLES), ("population", "spans", "languages", "other_insurance"))}


def closing_report(reports: dict[str, DataFrame], feeds: DataFrame) -> DataFrame:
    """A cycle's reports as rows of report, feed, item and amount, for every feed in ``feeds``.

    A feed that published nothing has a summary of zeros, without spans per member.
    """
    runs = reports["run_report"].join(feeds, "feed_code").select(
        F.lit("runs").alias("report"), "feed_code", C.decode("entity_name", STAGE_ITEMS).alias("item"),
        F.col("rows_loaded_count").alias("amount"))
    summary = feeds.join(reports["feed_summary"], "feed_code", "left").fillna(0, ["rows_published", "members"])
    amounts = ("rows_published", "members", "spans_per_member")
    summary = summary.select("feed_code", *[F.col(c).cast("decimal(18,2)") for c in amounts]).unpivot(
        ["feed_code"], list(amounts), "item", "amount").select(F.lit("summary").alias("report"), "*")
    held = reports["spans_per_member"].join(feeds, "feed_code").select(
        F.lit("spans_held").alias("report"), "feed_code", F.col("spans_held").cast("string").alias("item"),
        F.col("members").alias("amount"))
    return R.union_labelled([part.withColumn("amount", F.col("amount").cast("decimal(18,2)"))
                             for part in (runs, summary, held)])


def configured_warehouse(spark: SparkSession, location: str) -> Warehouse:
    """A new warehouse whose feeds are those configured in the extracts."""
    wh = fresh_warehouse(spark)
    wh.configure_feeds(Sources(spark, location).publication_feed)
    return wh


def cycle_reports(spark: SparkSession, location: str) -> DataFrame:
    """Full cycle for every configured feed; its runs, summary and spans held per member."""
    wh = configured_warehouse(spark, location)
    reports = run_cycle_into(wh, location, DEFAULT_DATE, DEFAULT_DATE)
    return closing_report(reports, wh.feeds().filter(F.upper("active_flag") == "Y").select("feed_code"))


def publish_feed_counts(spark: SparkSession, location: str) -> DataFrame:
    """Loads, then the publish of every configured feed; rows written to each published table."""
    wh = configured_warehouse(spark, location)
    load_core_into(wh, location)
    load_satellites_into(wh, location)
    written = publish_all_into(wh, location)
    return literal_frame(spark, [(code, *[counts[t] for t in PUBLISHED_TABLES]) for code, counts in written.items()],
                         "feed_code string, span_rows bigint, language_rows bigint, other_insurance_rows bigint")


def covered_span_carrier_count(spark: SparkSession, location: str) -> DataFrame:
    """Publishes the most recent span of every member, then counts carriers on the published rows."""
    wh = fresh_warehouse(spark)
    feed = FeedConfig(feed_code="COVERAGE", span_policy=settings.SPAN_POLICY_MOST_RECENT)
    wh.configure_feeds(literal_frame(spark, [tuple(getattr(feed, c) for c in FeedConfig.column_names())], FEED_SCHEMA))
    load_core_into(wh, location)
    load_satellites_into(wh, location)
    publish_into(wh, location, feed.feed_code)
    update_carrier_counts_into(wh, location, feed.feed_code)
    return sinks.read_partition(spark, wh.root, PUBLISHED_TABLES[0], DEFAULT_DATE, feed.feed_code).select(
        *E.SPAN_KEY, "cob_carrier_count")


def core_load_report(spark: SparkSession, location: str) -> DataFrame:
    """Core loads of two successive months; the closing report of the second one.

    Per table its load time, rows, change against the month before and the rows found in
    the stored table.
    """
    wh = fresh_warehouse(spark)
    load_core_into(wh, location, PREVIOUS_DATE)
    load_core_into(wh, location, DEFAULT_DATE)
    runs = A.run_report(wh.log().runs()).filter(F.col("reference_date") == F.lit(DEFAULT_DATE)).withColumn(
        "entity_name", F.regexp_replace("entity_name", "^odm[.]", ""))
    found = table_counts(wh, CORE_TABLES).select(
        F.col("table_name").alias("entity_name"), F.col("rows").alias("rows_found"))
    return runs.join(found, "entity_name").select(
        "entity_name", "seconds", "rows_loaded_count", "rows_previous_run_count", "pct_change",
        "status_code", "rows_found")


def run_cycle(spark: SparkSession, location: str) -> DataFrame:
    """Full cycle for the reference date, then reconciliation per published feed."""
    wh = fresh_warehouse(spark)
    return run_cycle_into(wh, location, DEFAULT_DATE, DEFAULT_DATE)["feed_summary"]


def audit_load(spark: SparkSession, location: str) -> DataFrame:
    """Core and satellite loads; the run log they recorded, one row per table load."""
    wh = fresh_warehouse(spark)
    load_core_into(wh, location)
    load_satellites_into(wh, location)
    return wh.log().runs().orderBy("run_identifier")


def volume_drift(spark: SparkSession, location: str) -> DataFrame:
    """Loads of two successive months; each run with its previous success and change."""
    wh = fresh_warehouse(spark)
    for month in (PREVIOUS_DATE, DEFAULT_DATE):
        load_core_into(wh, location, month)
        load_satellites_into(wh, location, month)
    runs = A.with_volume_drift(wh.log().runs())
    return runs.select("run_identifier", "entity_name", "status_code", "rows_loaded_count",
                       "rows_previous_run_count", "pct_change").orderBy("run_identifier")


def run_report(spark: SparkSession, location: str) -> DataFrame:
    """Full cycle for every active feed; the report of the last runs in id order."""
    wh = fresh_warehouse(spark)
    load_core_into(wh, location)
    load_satellites_into(wh, location)
    publish_all_into(wh, location)
    return A.run_report(wh.log().runs(), last_n=4)


REFERENCE_SQL: dict[str, str] = {
}
