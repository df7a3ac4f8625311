"""Date and time expressions that give the same answer whatever the session time zone.

Calendar fields are taken from UTC epoch arithmetic (``unix_seconds`` and
``date_from_unix_date``) instead of ``hour(ts)`` and friends, which follow the
session time zone.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

DATE_PATTERN = "yyyy-MM-dd"
DATE_REGEX = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"
# ISO-8601 date-time with seconds and a Z or +HH:mm / -HH:mm offset.
ISO_TS_PATTERN = "yyyy-MM-dd'T'HH:mm:ssXXX"
ISO_TS_REGEX = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(Z|[+-][0-9]{2}:[0-9]{2})$"
SECONDS_PER_DAY = 86400


def valid_date(text: Column) -> Column:
    """The date written as ``yyyy-MM-dd`` in ``text``; null when null or malformed."""
    return F.when(text.rlike(DATE_REGEX), F.try_to_date(text, DATE_PATTERN))


def iso_timestamp(text: Column) -> Column:
    """An ISO-8601 date-time with seconds and an offset, as a UTC instant; null otherwise."""
    return F.when(text.rlike(ISO_TS_REGEX), F.try_to_timestamp(text, F.lit(ISO_TS_PATTERN)))


def utc_date(ts: Column) -> Column:
    """The UTC calendar date of an instant."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(ts) / SECONDS_PER_DAY).cast("int"))


def utc_hour(ts: Column) -> Column:
    """The UTC hour (0-23) of an instant."""
    return F.floor(F.pmod(F.unix_seconds(ts), F.lit(SECONDS_PER_DAY)) / 3600).cast("int")


def calendar_fields(ts: Column) -> dict[str, Column]:
    """Hour, weekday (1 = Sunday), day of month, month and ISO week of an instant, in UTC."""
    day = utc_date(ts)
    return {
        "sched_hour": utc_hour(ts),
        "sched_dayofweek": F.dayofweek(day),
        "sched_dayofmonth": F.dayofmonth(day),
        "sched_month": F.month(day),
        "sched_weekofyear": F.weekofyear(day),
    }


def as_date(value: str | dt.date) -> dt.date:
    """Accept a date or its ``yyyy-MM-dd`` text."""
    return value if isinstance(value, dt.date) else dt.date.fromisoformat(value)


def utc_midnight_epoch(day: str | dt.date) -> int:
    """Epoch seconds of 00:00 UTC on ``day``."""
    d = as_date(day)
    return int(dt.datetime(d.year, d.month, d.day, tzinfo=dt.timezone.utc).timestamp())
