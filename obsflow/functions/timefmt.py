"""Time parsing and rendering as Spark column expressions.

These assume a UTC session (see :func:`obsflow.session.ensure_utc`).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def parse_event_time(text: Column) -> Column:
    """ISO-8601 text to an instant. ``Z`` or an offset gives that instant, no
    offset is read as UTC, ``2026-03`` is its first instant and unreadable text
    is null, and so is a clock time without a date, which would otherwise be
    today's. ``try_to_timestamp`` never throws, so one bad message cannot stop a
    stream under ANSI mode."""
    return F.when(text.rlike(r"^\s*[0-9]{4}"), F.try_to_timestamp(text))


def _micro_text(ts: Column, pattern: str) -> Column:
    # Six fraction digits, dropped when they are all zero (Python's rule).
    return F.regexp_replace(F.date_format(ts, pattern), r"\.000000$", "")


def python_time_text(ts: Column, null_text: str | None = "None") -> Column:
    """``str(datetime)`` of a UTC instant: ``yyyy-MM-dd HH:mm:ss`` plus
    ``.ffffff`` unless the fraction is zero; a null time renders as
    ``null_text``."""
    text = _micro_text(ts, "yyyy-MM-dd HH:mm:ss.SSSSSS")
    return text if null_text is None else F.coalesce(text, F.lit(null_text))


def wire_time_text(ts: Column) -> Column:
    """``datetime.isoformat()`` of a UTC instant, as the wire document carries
    it: ``T`` separator, the same fraction rule and a ``+00:00`` offset."""
    return F.concat(_micro_text(ts, "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"), F.lit("+00:00"))


def utc_date(ts: Column) -> Column:
    return F.to_date(ts)


def seconds_between(later: Column, earlier: Column) -> Column:
    """Difference of two instants in seconds, with microsecond precision."""
    return (F.unix_micros(later) - F.unix_micros(earlier)) / F.lit(1_000_000.0)
