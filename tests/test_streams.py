"""Streams end equal to the batch builders whatever the order, batching and restarts."""

from __future__ import annotations

import os
import tempfile

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from compare import diff, duck_rows, spark_rows
from spanwright.plans import jobs, streams
from spanwright.plans.model import DEFAULT_DATE, EnrollmentModel
from spanwright.streaming import enrollment as ST


def split_extract(source_dir: str, table: str, target: str, parts: int) -> list[str]:
    """Shuffle an extract's rows, add repeated rows, and write it as several files."""
    data = pq.read_table(os.path.join(source_dir, f"{table}.parquet"))
    order = list(range(data.num_rows))
    order = order[1::2] + order[::2][::-1]
    shuffled = data.take(pa.array(order))
    repeated = data.slice(0, max(1, data.num_rows // 10))
    chunks = [shuffled.slice(i * (shuffled.num_rows // parts),
                             (shuffled.num_rows // parts) if i < parts - 1 else shuffled.num_rows)
              for i in range(parts)] + [repeated]
    names = []
    for i, chunk in enumerate(chunks):
        name = os.path.join(target, f"{table}-{i:03d}.parquet")
        pq.write_table(chunk, name)
        names.append(name)
    return names


def stage_folder(names: list[str], folder: str, count: int) -> None:
    for name in names[:count]:
        dest = os.path.join(folder, os.path.basename(name))
        if not os.path.exists(dest):
            os.link(name, dest)


def test_member_snapshot_survives_restart(spark, small_dir):
    work = tempfile.mkdtemp(prefix="stream-member-")
    files, incoming = os.path.join(work, "files"), os.path.join(work, "incoming")
    os.makedirs(files)
    os.makedirs(incoming)
    names = split_extract(small_dir, "member_version", files, 4)
    hcp = EnrollmentModel.at(spark, small_dir).hcp
    log, checkpoint = os.path.join(work, "table"), os.path.join(work, "checkpoint")
    stage_folder(names, incoming, 2)
    ST.run_member_snapshot(spark, incoming, hcp, log, checkpoint, DEFAULT_DATE, files_per_batch=1,
                           compact_every=2)
    stage_folder(names, incoming, len(names))
    result = ST.run_member_snapshot(spark, incoming, hcp, log, checkpoint, DEFAULT_DATE,
                                    files_per_batch=1, compact_every=2)
    expected = jobs.build_member(spark, small_dir).select(*ST.MEMBER_STREAM_COLUMNS)
    assert diff(spark_rows(result.select(*ST.MEMBER_STREAM_COLUMNS)), spark_rows(expected)) is None
    batches = [d for d in os.listdir(log) if d.startswith("batch_id=")]
    assert len(batches) == len(names)
    # Snapshots after every second batch; the read starts from the newest one.
    assert sorted(os.listdir(os.path.join(log, "_base"))) == ["base_id=1", "base_id=3"]


def test_plan_span_upsert_matches_batch(spark, small_dir):
    work = tempfile.mkdtemp(prefix="stream-span-")
    files = os.path.join(work, "files")
    os.makedirs(files)
    split_extract(small_dir, "plan_selection", files, 3)
    members = EnrollmentModel.at(spark, small_dir).member
    result = ST.run_plan_span_upsert(spark, files, members, os.path.join(work, "table"),
                                     os.path.join(work, "checkpoint"), files_per_batch=1)
    expected = jobs.build_plan_span(spark, small_dir).select(*ST.SPAN_STREAM_COLUMNS)
    assert diff(spark_rows(result.select(*ST.SPAN_STREAM_COLUMNS)), spark_rows(expected)) is None


def test_streams_read_extracts_that_are_folders(spark, small_dir, tmp_path):
    """An extract written by Spark is a folder of files; every stream equals its batch result."""
    for table in ("member_version", "plan_selection", "county_xwalk"):
        spark.read.parquet(f"{small_dir}/{table}.parquet").repartition(3).write.parquet(
            str(tmp_path / f"{table}.parquet"))
    for job in (streams.stream_member_snapshot, streams.stream_plan_span_upsert, streams.stream_sentinel_counts):
        folder, files = job(spark, str(tmp_path)), job(spark, small_dir)
        assert folder.count() > 0
        assert sorted(map(str, folder.collect())) == sorted(map(str, files.collect()))
