"""Load-run log: one row per entity load, kept as an append-only event table.

Every state change of a run (started, finished, failed, abandoned) appends
an event; a run's current state is its latest event.  Appends are small and
never rewrite earlier files, so concurrent readers always see a consistent
log and a lost task only re-runs its own append.
"""

from __future__ import annotations

import datetime as dt
import threading
import uuid
from contextlib import contextmanager
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F

from spanwright import settings
from spanwright.functions import columns as C
from spanwright.sources import sinks
from spanwright.sources.literal import empty_frame, literal_frame

RUN_EVENT_SCHEMA = (
    "run_identifier int, entity_name string, reference_date date, feed_code string, "
    "status_code string, halt_reason string, started_at timestamp_ntz, "
    "finished_at timestamp_ntz, rows_loaded_count bigint, event_at timestamp_ntz, "
    "event_seq bigint")

RUNNING, SUCCEEDED, FAILED, ABANDONED = "RUNNING", "SUCCEEDED", "FAILED", "ABANDONED"
ABANDON_REASON = "Still running past the stale limit; taken as interrupted."
REASON_WIDTH = 400


def log_location(root: str) -> str:
    return sinks.table_location(root, sinks.CONTROL, "load_run")


def read_events(spark: SparkSession, root: str) -> DataFrame:
    path = log_location(root)
    if not sinks.exists(spark, path):
        return empty_frame(spark, RUN_EVENT_SCHEMA)
    return spark.read.schema(RUN_EVENT_SCHEMA).option("recursiveFileLookup", "true").parquet(path)


def current_runs(events: DataFrame) -> DataFrame:
    """The latest state of every run."""
    w = Window.partitionBy("run_identifier").orderBy(F.col("event_seq").desc())
    latest = events.withColumn("__n", F.row_number().over(w)).filter("__n = 1").drop("__n")
    return latest.drop("event_at", "event_seq")


def with_volume_drift(runs: DataFrame, keys: tuple[str, ...] = ("entity_name",)) -> DataFrame:
    """Previous successful row count per entity and the percentage change against it."""
    w = (Window.partitionBy(*keys).orderBy("run_identifier")
         .rowsBetween(Window.unboundedPreceding, -1))
    ok = F.col("status_code") == SUCCEEDED
    prev = F.last(F.when(ok, F.col("rows_loaded_count")), ignorenulls=True).over(w)
    return runs.withColumn("rows_previous_run_count", prev).withColumn(
        "pct_change", C.pct_change("rows_loaded_count", "rows_previous_run_count"))


def run_report(runs: DataFrame, last_n: int | None = None) -> DataFrame:
    """Runs in id order with duration, rows, change against the previous success and reason.

    ``last_n`` keeps ids above ``max(id) - last_n`` (an id range, not a row count).
    """
    runs = with_volume_drift(runs)
    if last_n is not None:
        top = runs.agg(F.max("run_identifier")).first()[0] or 0
        runs = runs.filter(F.col("run_identifier") > F.lit(top - last_n))
    return runs.select(
        "run_identifier", "entity_name", "reference_date", "feed_code",
        C.elapsed_seconds("started_at", "finished_at").alias("seconds"),
        "rows_loaded_count", "rows_previous_run_count", "pct_change", "status_code",
        "halt_reason").orderBy("run_identifier")


def abandoned_updates(runs: DataFrame, now: dt.datetime,
                      stale_hours: int = settings.STALE_HOURS) -> DataFrame:
    """RUNNING runs started at or before ``now - stale_hours``, restated as ABANDONED."""
    cutoff = C.ts_lit(now - dt.timedelta(hours=stale_hours))
    stale = runs.filter((F.col("status_code") == RUNNING) & (F.col("started_at") <= cutoff))
    return stale.withColumns({
        "status_code": F.lit(ABANDONED),
        "finished_at": C.ts_lit(now),
        "halt_reason": F.lit(ABANDON_REASON),
    })


@dataclass
class RunLog:
    """Appends run events for one batch of loads under a warehouse root.

    Loads of one batch may run in several threads, and several batches or drivers
    may write to one log: a run's id belongs to whoever creates its id file.
    """

    spark: SparkSession
    root: str
    clock: callable = field(default=dt.datetime.now)
    # Each batch appends to a folder of its own: two writers in one would disturb each other.
    name: str = field(default_factory=lambda: f"batch-{uuid.uuid4().hex}")
    _next_id: int | None = None
    _seq: int = 0
    # Runs of this batch that have not ended.
    _open: dict[int, "Run"] = field(default_factory=dict, repr=False)
    _lock: threading.RLock = field(default_factory=threading.RLock, repr=False)

    def _append(self, rows: list[tuple]) -> None:
        if not rows:
            return
        with self._lock:
            df = literal_frame(self.spark, rows, RUN_EVENT_SCHEMA)
            df.coalesce(1).write.mode("append").parquet(f"{log_location(self.root)}/{self.name}")

    def _new_id(self) -> int:
        with self._lock:
            if self._next_id is None:
                top = read_events(self.spark, self.root).agg(F.max("run_identifier")).first()[0]
                self._next_id = (top or 0) + 1
            ids = sinks.table_location(self.root, sinks.CONTROL, "load_run_ids")
            while not sinks.claim(self.spark, f"{ids}/{self._next_id}"):
                self._next_id += 1
            self._next_id += 1
            return self._next_id - 1

    def _event_seq(self) -> int:
        with self._lock:
            self._seq += 1
            return int(self.clock().timestamp() * 1_000_000) * 1000 + self._seq

    def start(self, entity: str, reference_date: dt.date | None, feed_code: str | None) -> "Run":
        run = Run(self, self._new_id(), entity, reference_date, feed_code, self.clock())
        with self._lock:
            self._open[run.run_identifier] = run
        self._append([run.event(RUNNING, None, None, None)])
        return run

    def expire_stale(self, stale_hours: int = settings.STALE_HOURS) -> DataFrame:
        """Mark stale RUNNING runs ABANDONED; returns the restated runs."""
        now = self.clock()
        stale = abandoned_updates(current_runs(read_events(self.spark, self.root)), now,
                                  stale_hours).collect()
        rows = [(r.run_identifier, r.entity_name, r.reference_date, r.feed_code, ABANDONED,
                 ABANDON_REASON, r.started_at, now, r.rows_loaded_count, now, self._event_seq())
                for r in stale]
        self._append(rows)
        return literal_frame(self.spark, rows, RUN_EVENT_SCHEMA).drop("event_at", "event_seq")

    def fail_open(self, reason: str) -> None:
        """Mark the runs that this batch started and did not finish FAILED, with a clipped reason."""
        with self._lock:
            runs, self._open = list(self._open.values()), {}
        now = self.clock()
        self._append([run.event(FAILED, reason[:REASON_WIDTH], now, None) for run in runs])

    @contextmanager
    def batch(self):
        """Run a batch of loads; on error mark its open runs failed and re-raise."""
        try:
            yield self
        except Exception as exc:
            self.fail_open(f"{type(exc).__name__}: {exc}")
            raise

    def runs(self) -> DataFrame:
        return current_runs(read_events(self.spark, self.root))


@dataclass
class Run:
    log: RunLog
    run_identifier: int
    entity: str
    reference_date: dt.date | None
    feed_code: str | None
    started_at: dt.datetime

    def event(self, status: str, reason: str | None, finished: dt.datetime | None,
              rows: int | None) -> tuple:
        return (self.run_identifier, self.entity, self.reference_date, self.feed_code, status,
                reason, self.started_at, finished, rows, self.log.clock(), self.log._event_seq())

    def finish(self, rows: int) -> None:
        self.log._append([self.event(SUCCEEDED, None, self.log.clock(), rows)])
        with self.log._lock:
            self.log._open.pop(self.run_identifier, None)


def write_observed(df: DataFrame, write, **metrics: Column) -> dict[str, int]:
    """Write ``df`` with ``write(df)``; the ``rows`` written and further metrics, counted during the write."""
    # A unique name per write: concurrent writes must not share observed metrics.
    obs = Observation(f"rows_written_{uuid.uuid4().hex}")
    write(df.observe(obs, F.count(F.lit(1)).alias("rows"), *[m.alias(name) for name, m in metrics.items()]))
    return {name: int(value or 0) for name, value in obs.get.items()}


def with_lineage(df: DataFrame, batch_id: int) -> DataFrame:
    """Stamp the load's run id, and a NULL source version where a table has none."""
    if "source_member_version_key" not in df.columns:
        df = df.withColumn("source_member_version_key", F.lit(None).cast("bigint"))
    return df.withColumn("insert_batch_id", F.lit(batch_id).cast("int"))


def audited_write(log: RunLog, entity: str, reference_date: dt.date | None,
                  feed_code: str | None, df: DataFrame, write, **metrics: Column) -> dict[str, int]:
    """Open a run, write ``df`` stamped with the run id, close the run with the rows written."""
    run = log.start(entity, reference_date, feed_code)
    counts = write_observed(with_lineage(df, run.run_identifier), write, **metrics)
    run.finish(counts["rows"])
    return counts
