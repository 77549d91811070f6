"""Time helpers shared by batch and streaming jobs.

* Minute bounds are text ``year-month-day-hour-minute`` read as UTC, with one- or
  two-digit fields, such as ``2025-06-04-06-30`` or ``2025-6-4-6-0``.
* Window starts and processing times print as ``yyyy-MM-dd HH:mm:ss.000`` in UTC,
  whole seconds with a literal ``.000``.

All of these are built-in Spark expressions and assume a UTC session time zone,
which :func:`scorewright.session.ensure_utc` sets.
"""

from __future__ import annotations

import datetime as _dt
import re

from pyspark.sql import Column
from pyspark.sql import functions as F

DEFAULT_START_MIN = "1970-01-01-00-00"
DEFAULT_STOP_MIN = "2100-01-01-00-00"
DEFAULT_WINDOW_MINUTES = 60

# Exact shape of a minute bound: four-digit year, then 1-2 digit fields joined by single dashes.
MINUTE_BOUND_TEXT = r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}-[0-9]{1,2}-[0-9]{1,2}\z"
WINDOW_LABEL_FORMAT = "yyyy-MM-dd HH:mm:ss'.000'"


def minute_bound(text: Column) -> Column:
    """TIMESTAMP of a minute bound, or NULL when the text is malformed or names no real minute."""
    parts = F.split(text, "-")
    ts = F.try_make_timestamp(
        parts[0].cast("int"),
        parts[1].cast("int"),
        parts[2].cast("int"),
        parts[3].cast("int"),
        parts[4].cast("int"),
        F.lit(0),
        F.lit("UTC"),
    )
    return F.when(text.rlike(MINUTE_BOUND_TEXT), ts)


def parse_minute_bound(text: str) -> _dt.datetime:
    """Check of a job parameter before the job runs; raises ValueError on a malformed bound."""
    if not re.fullmatch(MINUTE_BOUND_TEXT.replace("\\z", "$"), text):
        raise ValueError(f"bad minute bound {text!r}; expected year-month-day-hour-minute")
    y, mo, d, h, mi = (int(p) for p in text.split("-"))
    return _dt.datetime(y, mo, d, h, mi, tzinfo=_dt.timezone.utc)


def window_label(ts: Column) -> Column:
    """Print a window start as ``yyyy-MM-dd HH:mm:ss.000`` (UTC)."""
    return F.date_format(ts, WINDOW_LABEL_FORMAT)


def processing_time_label() -> Column:
    """Wall clock of the query or micro-batch, cut to whole seconds, printed like a window start."""
    return F.date_format(F.current_timestamp(), WINDOW_LABEL_FORMAT)


def _window_micros(minutes: int | Column) -> Column:
    return (F.lit(minutes) if isinstance(minutes, int) else minutes).cast("bigint") * F.lit(60_000_000)


def window_start(ts: Column, minutes: int | Column) -> Column:
    """Start of the epoch-aligned ``[start, end)`` window of ``minutes`` that holds ``ts``.

    Works for any time, before 1970 included, and for a per-row window length.
    """
    us = F.unix_micros(ts)
    return F.timestamp_micros(us - F.pmod(us, _window_micros(minutes)))


def window_end(ts: Column, minutes: int | Column) -> Column:
    """End (exclusive) of the window that :func:`window_start` gives."""
    us = F.unix_micros(ts)
    size = _window_micros(minutes)
    return F.timestamp_micros(us - F.pmod(us, size) + size)
