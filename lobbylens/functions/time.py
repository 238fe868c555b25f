"""Time functions that do not depend on the session time zone."""

from __future__ import annotations

import datetime as dt
from zoneinfo import ZoneInfo

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86_400


def utc_date(ts: Column) -> Column:
    """Calendar date of an instant in UTC, whatever the session time zone.

    Epoch seconds stay far below 2^53, so the division is exact in a double.
    """
    days = F.floor(F.unix_seconds(ts) / F.lit(SECONDS_PER_DAY))
    return F.date_from_unix_date(days.cast("int"))


def local_midnight(day: dt.date, tz: str) -> dt.datetime:
    """The instant at which ``day`` starts in time zone ``tz``, as an aware datetime."""
    return dt.datetime.combine(day, dt.time(0, 0), tzinfo=ZoneInfo(tz))


def day_window(day: dt.date, tz: str) -> tuple[dt.datetime, dt.datetime]:
    """Start (inclusive) and end (exclusive) instants of ``day`` in ``tz``."""
    return local_midnight(day, tz), local_midnight(day + dt.timedelta(days=1), tz)


def as_date(value) -> dt.date:
    """Accept a ``date`` or an ISO ``YYYY-MM-DD`` string."""
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value))
