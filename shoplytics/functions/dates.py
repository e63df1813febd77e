"""UTC calendar helpers.

Timestamps are instants. Calendar days, months and years are taken in UTC
whatever the session time zone is: the day number is derived from the epoch
microseconds, so ``23:59`` to ``00:01`` of the next day is one day apart.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

_MICROS_PER_DAY = 86_400_000_000


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def today() -> dt.date:
    """The current UTC date."""
    return dt.datetime.now(dt.timezone.utc).date()


def utc_date(ts: Column | str) -> Column:
    """The UTC calendar date of a timestamp (NULL stays NULL)."""
    micros = F.unix_micros(_col(ts))
    days = F.floor(micros / F.lit(_MICROS_PER_DAY))
    return F.date_from_unix_date(days.cast("int"))


def utc_month(ts: Column | str) -> Column:
    """First day of the UTC month of a timestamp."""
    return F.trunc(utc_date(ts), "month")


def utc_year(ts: Column | str) -> Column:
    """UTC calendar year of a timestamp, as bigint."""
    return F.year(utc_date(ts)).cast("bigint")


def days_between(start_ts: Column | str, end_ts: Column | str) -> Column:
    """Calendar days from the UTC date of ``start_ts`` to that of ``end_ts``."""
    return F.datediff(utc_date(end_ts), utc_date(start_ts)).cast("bigint")


def days_until(ts: Column | str, as_of: dt.date | str) -> Column:
    """Calendar days from the UTC date of ``ts`` to the date ``as_of``."""
    return F.datediff(date_literal(as_of), utc_date(ts)).cast("bigint")


def date_literal(value: dt.date | str) -> Column:
    """A DATE literal from a ``date`` or an ISO ``YYYY-MM-DD`` string."""
    if isinstance(value, str):
        value = dt.date.fromisoformat(value)
    return F.lit(value)


def months_apart(start_month: Column, end_month: Column) -> Column:
    """Whole months between two month-start dates, as bigint."""
    return (
        (F.year(end_month) - F.year(start_month)) * 12
        + F.month(end_month)
        - F.month(start_month)
    ).cast("bigint")
