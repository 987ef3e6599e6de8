"""Day-first transaction dates and the month label used by scoring."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

from pinstrain.functions.text import _col, strip_text
from pinstrain.settings import DATE_LAYOUTS


def parse_dayfirst_date(c: Column | str, layouts: list[tuple[str, str]] = DATE_LAYOUTS) -> Column:
    """Calendar date of a day-first text; null when no layout fits or the date is impossible.

    Each layout is a shape regex plus a parse pattern, tried in order, so
    '31-02-2025', two-digit years and junk give null instead of an error.
    """
    text = strip_text(c)
    parsed = [F.when(text.rlike(shape), F.try_to_date(text, pattern)) for shape, pattern in layouts]
    return F.coalesce(*parsed) if len(parsed) > 1 else parsed[0]


def month_label(date: Column | str) -> Column:
    """Full English month name of a date (the year is dropped)."""
    return F.date_format(_col(date), "MMMM")


def year_month(date: Column | str) -> Column:
    """'yyyy-MM' of a date, keeping the same month of different years apart."""
    return F.date_format(_col(date), "yyyy-MM")


def utc_date(ts: Column | str) -> Column:
    """UTC calendar date of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(_col(ts)) / 86400).cast("int"))


def utc_instant(moment: str | datetime) -> Column:
    """Timestamp literal of an instant given as ISO text or datetime, read as UTC when naive."""
    value = datetime.fromisoformat(moment) if isinstance(moment, str) else moment
    if value.tzinfo is None:
        value = value.replace(tzinfo=timezone.utc)
    return F.timestamp_seconds(F.lit(value.timestamp()))
