"""Scalar column expressions used by the loads and the publish.

Every function maps Columns to a Column built from Spark built-ins, so the
expressions stay inside whole-stage code generation.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from spanwright import settings

ColumnOrName = Column | str


def col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def date_lit(d: dt.date | str) -> Column:
    return F.lit(d if isinstance(d, str) else d.isoformat()).cast("date")


def ts_lit(d: dt.date | dt.datetime | str) -> Column:
    """A zone-less timestamp literal (midnight for a date)."""
    if isinstance(d, dt.datetime):
        text = d.isoformat(sep=" ")
    elif isinstance(d, dt.date):
        text = d.isoformat() + " 00:00:00"
    else:
        text = d
    return F.lit(text).cast("timestamp_ntz")


def clean(c: ColumnOrName, placeholders: Iterable[str] = ()) -> Column:
    """Trim spaces; blank, or any listed placeholder, becomes NULL."""
    trimmed = F.trim(col(c))
    out = F.nullif(trimmed, F.lit(""))
    for value in placeholders:
        out = F.nullif(out, F.lit(value))
    return out


def clip(c: ColumnOrName, n: int) -> Column:
    """First ``n`` characters."""
    return F.left(col(c), F.lit(n))


def exact_length(c: ColumnOrName, n: int) -> Column:
    """Trimmed value only if it has exactly ``n`` characters."""
    trimmed = F.trim(col(c))
    return F.when(F.length(trimmed) == n, trimmed)


def fold(c: ColumnOrName) -> Column:
    """Case-blind, trailing-space-blind form for comparisons."""
    return F.upper(F.rtrim(col(c)))


def is_true(c: ColumnOrName) -> Column:
    """``TRUE`` in any case; NULL counts as false."""
    return F.coalesce(F.upper(col(c)) == F.lit("TRUE"), F.lit(False))


def concat_strict(*cols: ColumnOrName) -> Column:
    """String concatenation that is NULL when any part is NULL."""
    return F.concat(*[col(c) for c in cols])


def part_from_right(c: ColumnOrName, n: int, max_parts: int = 4) -> Column:
    """The ``n``-th part from the right of a name split at ``_`` or ``.``.

    Missing or empty parts give NULL; a name with more than ``max_parts``
    parts gives NULL for every part.
    """
    parts = F.split(col(c), r"[_.]")
    picked = F.try_element_at(parts, F.lit(-n))
    return F.when(F.size(parts) <= max_parts, F.nullif(picked, F.lit("")))


def list_tokens(csv: str | None) -> list[str] | None:
    """Tokens of a comma list with every space removed; None stays None."""
    if csv is None:
        return None
    return csv.replace(" ", "").split(",")


def whole_number(c: ColumnOrName, type_name: str = "int") -> Column:
    """Lenient integer read: blank text is 0, a non-integer text is NULL."""
    text = F.trim(col(c))
    return (F.when(text == "", F.lit(0).cast(type_name))
            .when(text.rlike(r"^[+-]?[0-9]+$"), text.try_cast(type_name)))


def as_date(c: ColumnOrName) -> Column:
    """Date part of a timestamp."""
    return col(c).cast("date")


def null_listed_dates(c: ColumnOrName,
                      sentinels: Iterable[dt.date] = settings.LISTED_SENTINEL_DATES) -> Column:
    """Date part, with the listed placeholder dates turned into NULL."""
    d = as_date(c)
    return F.when(~d.isin([date_lit(s) for s in sentinels]), d)


def null_implausible_dates(c: ColumnOrName, lo: dt.date = settings.PLAUSIBLE_FROM,
                           hi: dt.date = settings.PLAUSIBLE_TO) -> Column:
    """Date part if the timestamp lies in ``[lo, hi]`` (tested with its time), else NULL."""
    ts = col(c)
    return F.when(ts.between(ts_lit(lo), ts_lit(hi)), ts.cast("date"))


def is_placeholder_date(d: ColumnOrName, lo: dt.date = settings.PLAUSIBLE_FROM,
                        hi: dt.date = settings.PLAUSIBLE_TO) -> Column:
    """A non-NULL date outside the plausible range."""
    d = col(d)
    return d.isNotNull() & ~d.between(date_lit(lo), date_lit(hi))


def inclusive_end(c: ColumnOrName) -> Column:
    """Exclusive end date to the last covered day; NULL stays NULL."""
    return F.date_sub(col(c), 1)


def lookback_from(reference_date: dt.date, count: int | None, unit: str | None) -> dt.date | None:
    """Start of the lookback window, as in the feed settings.

    ``DAY``, ``MONTH`` and ``YEAR``, in any case, step back ``count`` units (months
    clamp to the month end); any other unit gives the reference date itself; a
    known unit with no count gives None.
    """
    unit = (unit or "").strip().upper()
    if unit not in settings.LOOKBACK_UNITS:
        return reference_date
    if count is None:
        return None
    if unit == "DAY":
        return reference_date - dt.timedelta(days=count)
    months = count * (12 if unit == "YEAR" else 1)
    total = reference_date.year * 12 + (reference_date.month - 1) - months
    year, month = divmod(total, 12)
    month += 1
    last_day = (dt.date(year + (month // 12), month % 12 + 1, 1) - dt.timedelta(days=1)).day
    return dt.date(year, month, min(reference_date.day, last_day))


def month_start(d: dt.date) -> dt.date:
    return d.replace(day=1)


def decode(c: ColumnOrName, mapping: Mapping[str, str], default=None) -> Column:
    """Simple CASE over literal values."""
    c = col(c)
    out = None
    for key, value in mapping.items():
        out = (F.when(c == key, F.lit(value)) if out is None
               else out.when(c == key, F.lit(value)))
    if out is None:
        return F.lit(default)
    return out.otherwise(F.lit(default)) if default is not None else out


def preference_rank(c: ColumnOrName, preference: Iterable[str]) -> Column:
    """Position of a value in a preference list (1-based, case-blind); unlisted values last."""
    c = F.lower(col(c))
    items = [value.lower() for value in preference]
    out = None
    for i, value in enumerate(items, start=1):
        out = F.when(c == value, F.lit(i)) if out is None else out.when(c == value, F.lit(i))
    return out.otherwise(F.lit(len(items) + 1))


def elapsed_seconds(start: ColumnOrName, finish: ColumnOrName) -> Column:
    """Second boundaries crossed between two timestamps."""
    return F.timestamp_diff(
        "SECOND", F.date_trunc("second", col(start)), F.date_trunc("second", col(finish)))


def pct_change(current: ColumnOrName, previous: ColumnOrName) -> Column:
    """``(current - previous) * 100 / previous`` as decimal(18,4); NULL when previous is NULL or 0."""
    cur = col(current).cast("decimal(20,0)")
    prev = col(previous).cast("decimal(20,0)")
    ratio = F.try_divide((cur - prev) * F.lit(100), F.nullif(prev, F.lit(0).cast("decimal(20,0)")))
    return F.round(ratio, 4).cast("decimal(18,4)")
