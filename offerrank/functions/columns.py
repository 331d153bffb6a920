"""Column expressions shared by the operators. All are JVM built-ins."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86_400

# Invoice dates on or before this day are placeholders for "unknown".
PLACEHOLDER_LAST_DAY = dt.date(1900, 12, 31)

QUARTILES = (0.25, 0.5, 0.75)


def date_literal(value: str | dt.date) -> Column:
    """An ISO date text or ``datetime.date`` as a typed date literal."""
    if isinstance(value, str):
        value = dt.date.fromisoformat(value)
    return F.lit(value)


def utc_instant(value: str | dt.datetime) -> Column:
    """A timestamp literal for a UTC instant, independent of the session time zone.

    Built from epoch seconds so it folds to a constant and still reaches the
    Parquet scan as a pushed filter.
    """
    if isinstance(value, str):
        value = dt.datetime.fromisoformat(value)
    if value.tzinfo is None:
        value = value.replace(tzinfo=dt.timezone.utc)
    return F.timestamp_seconds(F.lit(int(value.timestamp())))


def in_window(date_col: str, start: dt.date, end: dt.date) -> Column:
    """``start <= date_col <= end``, both ends included."""
    return F.col(date_col).between(date_literal(start), date_literal(end))


def quarters_back_start(day: dt.date, quarters: int) -> dt.date:
    """First day of the last ``quarters`` calendar quarters up to ``day``.

    ``quarters_back_start(date(2025, 12, 31), 2)`` is 2025-07-01: the quarter
    holding ``day`` and the one before it.
    """
    if quarters < 1:
        raise ValueError("quarters must be at least 1")
    months = day.year * 12 + (day.month - 1) // 3 * 3 - 3 * (quarters - 1)
    return dt.date(months // 12, months % 12 + 1, 1)


def canonical_item(col: str | Column) -> Column:
    """Upper-cased, blank-trimmed form of an item code."""
    c = F.col(col) if isinstance(col, str) else col
    return F.upper(F.trim(c))


def has_edge_whitespace(col: str) -> Column:
    """True when the value differs from itself with edge white space removed."""
    c = F.col(col)
    return c != F.regexp_replace(c, r"^\s+|\s+$", "")


def days_after_invoice(loaded_col: str = "loaded_at", date_col: str = "invoice_date") -> Column:
    """Seconds between the invoice day's 00:00 UTC and the load instant."""
    return F.unix_seconds(F.col(loaded_col)) - F.unix_date(F.col(date_col)).cast("long") * SECONDS_PER_DAY


def is_late_load(days: int = 30, loaded_col: str = "loaded_at", date_col: str = "invoice_date") -> Column:
    """Loaded more than ``days`` after the invoice day (placeholder dates excluded)."""
    return (F.col(date_col) > date_literal(PLACEHOLDER_LAST_DAY)) & (
        days_after_invoice(loaded_col, date_col) > F.lit(days * SECONDS_PER_DAY)
    )


def delay_days(loaded_col: str = "loaded_at", date_col: str = "invoice_date") -> Column:
    """Whole days from the invoice date to the UTC date of the load instant."""
    load_day = F.floor(F.unix_seconds(F.col(loaded_col)) / F.lit(SECONDS_PER_DAY))
    return (load_day - F.unix_date(F.col(date_col))).cast("int")


def share_of_max(value: str, maximum: Column) -> Column:
    """``value / maximum`` in double precision."""
    return F.col(value).cast("double") / maximum.cast("double")


def weighted_blend(item: str | Column, category: str | Column, item_weight: float, category_weight: float) -> Column:
    """``w_i * item + w_c * category``, a missing signal counting as 0.

    Each product is taken on the unrounded double before the sum, and the
    weights are used as given (never derived as ``1 - w``), so equal inputs
    always give bit-identical scores.
    """
    return F.lit(float(item_weight)) * F.coalesce(item, F.lit(0.0)) + F.lit(
        float(category_weight)
    ) * F.coalesce(category, F.lit(0.0))


def quartile_columns(value: str, approximate: bool = False, accuracy: int = 10_000) -> Column:
    """Aggregates for the 25th, 50th and 75th percentiles of ``value``.

    The exact form interpolates linearly between neighbours (position
    ``q * (n - 1)``). Its buffer is a value-to-count map, so it stays small
    when the values are ranks. The approximate form returns values of the
    column whose rank is within ``n / accuracy`` of the exact position.
    """
    if approximate:
        return F.percentile_approx(F.col(value), list(QUARTILES), accuracy)
    return F.percentile(F.col(value), F.array(*[F.lit(q) for q in QUARTILES]))


def explode_quartiles(arr_col: str, prefix: str = "score") -> list[Column]:
    """The three quartiles of an array column as ``<prefix>_25th``, ``_50th`` and ``_75th``."""
    names = ("25th", "50th", "75th")
    return [F.col(arr_col)[i].cast("double").alias(f"{prefix}_{n}") for i, n in enumerate(names)]
