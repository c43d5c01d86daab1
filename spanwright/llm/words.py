"""Small helpers for per-batch work on texts inside Spark tasks."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import types as T


class Memo(dict):
    """Remembers ``make(key)`` for repeated keys; starts afresh at ``limit`` entries.

    Words of a corpus repeat, so most lookups are plain dictionary reads, and
    the limit bounds the memory of a task however many words it meets.
    """

    def __init__(self, make: Callable, limit: int = 500_000) -> None:
        super().__init__()
        self.make, self.limit = make, limit

    def __missing__(self, key):
        if len(self) >= self.limit:
            self.clear()
        value = self[key] = self.make(key)
        return value


def texts_of(batch: pa.RecordBatch, column: str) -> list[str]:
    """The text column of an Arrow batch, nulls as empty strings."""
    return ["" if t is None else t for t in batch.column(column).to_pylist()]


def cut(batches: Iterable[pa.RecordBatch], at_once: int | None) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of at most ``at_once``."""
    for batch in batches:
        for start in range(0, batch.num_rows, at_once or batch.num_rows):
            yield batch.slice(start, at_once)


def of_size(batch: pa.RecordBatch, column: str, size: int) -> Iterator[pa.RecordBatch]:
    """The same rows in batches with about ``size`` bytes of text each, or one longer text."""
    ends = np.cumsum(pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(), dtype=np.int64)
    cuts = [0, *(np.flatnonzero(np.diff(ends // size)) + 1).tolist(), batch.num_rows]
    for start, end in zip(cuts, cuts[1:]):
        yield batch.slice(start, end - start)


def int_lists(parts: Iterable[bytes], kind: str = "<i4") -> pa.ListArray:
    """A list column from little-endian packed integers, one value per row."""
    parts = list(parts)
    width = np.dtype(kind).itemsize
    offsets = np.zeros(len(parts) + 1, np.int64)
    np.cumsum([len(p) // width for p in parts], out=offsets[1:])
    values = pa.array(np.frombuffer(b"".join(parts), kind))
    return pa.ListArray.from_arrays(pa.array(offsets.astype(np.int32)), values)


def with_results(documents: DataFrame, text: str, fields: str,
                 make: Callable[[], Callable[[list[str]], list[pa.Array]]],
                 at_once: int | None = None) -> DataFrame:
    """``documents`` with columns computed from a text column, batch by batch.

    ``fields`` declares the new columns; existing columns of those names are
    replaced.  ``make`` runs once in each task and returns the function that
    turns a batch of texts into one array for each new column.  ``at_once`` cuts
    batches to so many texts, for results much larger than their texts.
    """
    new = T.StructType.fromDDL(fields)
    rows = documents.select(*[c for c in documents.columns if c not in new.names or c == text])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        results = make()
        for batch in cut(batches, at_once):
            found = results(texts_of(batch, text))
            kept = [(n, c) for n, c in zip(batch.schema.names, batch.columns) if n not in new.names]
            yield pa.RecordBatch.from_arrays(
                [c for _, c in kept] + found, [n for n, _ in kept] + new.names)

    return rows.mapInArrow(run, T.StructType(
        [f for f in rows.schema.fields if f.name not in new.names] + new.fields))
