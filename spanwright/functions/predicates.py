"""Row predicates: deletion, point-in-time validity, spans and list settings.

Date bounds are written as ``IS NULL OR comparison`` so the comparisons reach
the Parquet scan as pushed filters.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from spanwright.functions.columns import ColumnOrName, col, date_lit, fold, list_tokens, ts_lit


def not_deleted(flag: ColumnOrName = "deleted_flag") -> Column:
    """Live rows: the flag, trimmed and upper-cased, is not ``Y`` (NULL is live)."""
    return ~F.upper(F.trim(col(flag))).eqNullSafe("Y")


def valid_at(eff: ColumnOrName, exp: ColumnOrName, as_of: dt.date | dt.datetime) -> Column:
    """Point-in-time validity on ``[eff, exp)`` with NULL bounds open."""
    at = ts_lit(as_of)
    eff, exp = col(eff), col(exp)
    return (eff.isNull() | (eff <= at)) & (exp.isNull() | (exp > at))


def unexpired(exp: ColumnOrName, at: dt.date | dt.datetime, null_is_open: bool) -> Column:
    """End bound only: after ``at``; a NULL end passes only if ``null_is_open``."""
    exp = col(exp)
    later = exp > ts_lit(at)
    return (exp.isNull() | later) if null_is_open else (exp.isNotNull() & later)


def is_current(flag: ColumnOrName) -> Column:
    """Currency by flag: ``Y`` in any case."""
    return F.coalesce(fold(flag) == F.lit("Y"), F.lit(False))


def valid_span(start: ColumnOrName, end: ColumnOrName, allow_empty: bool) -> Column:
    """Open spans pass; closed ones need ``end >= start`` (or ``>`` when empty spans are not allowed)."""
    start, end = col(start), col(end)
    return end.isNull() | ((end >= start) if allow_empty else (end > start))


def span_in_window(start: ColumnOrName, end: ColumnOrName, reference_date: dt.date,
                   lookback: dt.date | None) -> Column:
    """Started on or before the reference date and open, running, or ended on or after the lookback date.

    The end is exclusive, yet compared with ``>=`` against the lookback date, so
    a span whose last day is the day before the window still qualifies.
    """
    start, end = col(start), col(end)
    ref = date_lit(reference_date)
    still = end.isNull() | (end > ref)
    if lookback is not None:
        still = still | (end >= date_lit(lookback))
    return (start <= ref) & still


def in_list(c: ColumnOrName, csv: str | None) -> Column | None:
    """Include-list rule: None when the list is off; a NULL value fails.

    Tokens have every space removed and match whole values, case-blind.  An
    empty list text matches only an empty value.
    """
    tokens = list_tokens(csv)
    if tokens is None:
        return None
    return F.coalesce(fold(c).isin([t.upper() for t in tokens]), F.lit(False))


def not_in_list(c: ColumnOrName, csv: str | None) -> Column | None:
    """Exclude-list rule: None when the list is off; a NULL value passes."""
    tokens = list_tokens(csv)
    if tokens is None:
        return None
    return F.coalesce(~fold(c).isin([t.upper() for t in tokens]), F.lit(True))


def flag_on(flag: str | None) -> bool:
    """An exclusion flag is on when ``Y`` in either case or NULL (a NULL flag never lets a row through)."""
    return flag is None or flag.upper() == "Y"


def starts_with(c: ColumnOrName, prefix: str) -> Column:
    """Case-blind prefix test; NULL stays NULL."""
    return F.upper(col(c)).startswith(prefix.upper())


def contains(c: ColumnOrName, text: str) -> Column:
    """Case-blind infix test; NULL stays NULL."""
    return F.upper(col(c)).contains(text.upper())


def equals_folded(c: ColumnOrName, value: str) -> Column:
    """Case-blind, trailing-space-blind equality with a literal."""
    return fold(c) == F.lit(value.upper().rstrip())


def all_of(*conditions: Column | None) -> Column:
    """AND of the conditions that are switched on."""
    out = None
    for c in conditions:
        if c is None:
            continue
        out = c if out is None else (out & c)
    return out if out is not None else F.lit(True)
