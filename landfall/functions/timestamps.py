"""Instants, batch ids and schedule intervals as built-in Spark expressions."""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted event-time text: date, 'T' or a space, time, an optional fraction of
# 1 to 6 digits and an optional 'Z' or +HH:MM / -HH:MM offset. No zone means UTC.
INSTANT_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?(Z|[+-][0-9]{2}:[0-9]{2})?$"

BATCH_ID_FORMAT = "yyyyMMdd'T'HHmmss"
EPOCH = datetime(1970, 1, 1, tzinfo=timezone.utc)


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_instant_text(c) -> Column:
    """True when the text has the accepted form (not yet checked as a real instant)."""
    return _col(c).rlike(INSTANT_PATTERN)


def parse_instant(c) -> Column:
    """Event-time text to a UTC instant, or null when the text is not accepted.

    The form is checked by a regular expression; the cast then rejects dates
    and times that do not exist (30 February, 24:00:00). Text without a zone
    is read as UTC whatever the session time zone.
    """
    s = _col(c)
    # In text of that form only an offset has a sign six characters before the end.
    has_zone = s.endswith("Z") | F.substring(s, -6, 1).isin("+", "-")
    zoned = F.when(has_zone, s).otherwise(F.concat(s, F.lit("Z")))
    return F.when(s.rlike(INSTANT_PATTERN), zoned.try_cast("timestamp"))


def to_instant(value) -> datetime:
    """Parse a parameter such as ``2026-02-23T00:00Z`` to an aware UTC datetime.

    Whole numbers are microseconds since 1970. Instants collected from a
    DataFrame come in this form (``unix_micros``), because a collected
    timestamp is in the local time of the machine that collects it.
    """
    if isinstance(value, int):
        return EPOCH + timedelta(microseconds=value)
    if isinstance(value, datetime):
        return value.astimezone(timezone.utc) if value.tzinfo else value.replace(tzinfo=timezone.utc)
    text = str(value).strip().replace("Z", "+00:00")
    dt = datetime.fromisoformat(text)
    return dt.astimezone(timezone.utc) if dt.tzinfo else dt.replace(tzinfo=timezone.utc)


def micros(dt: datetime) -> int:
    return (to_instant(dt) - EPOCH) // timedelta(microseconds=1)


def batch_id(c) -> Column:
    """Compact batch id of an interval start, ``yyyyMMdd'T'HHmmss``.

    Rendered in the session time zone, which :func:`landfall.session.configure`
    sets to UTC.
    """
    return F.date_format(_col(c), BATCH_ID_FORMAT)


def batch_id_text(ts: datetime) -> str:
    return to_instant(ts).astimezone(timezone.utc).strftime("%Y%m%dT%H%M%S")


def interval_start(c, step_us, anchor_us: int = 0) -> Column:
    """Start of the schedule interval holding instant ``c``.

    Intervals are ``[anchor + k*step, anchor + (k+1)*step)``; an instant exactly
    on a boundary starts a new interval. ``step_us`` may be a column, so one
    expression serves sources with different schedules.
    """
    step = step_us if isinstance(step_us, Column) else F.lit(step_us)
    us = F.unix_micros(_col(c))
    return F.timestamp_micros(us - F.pmod(us - F.lit(anchor_us), step))
