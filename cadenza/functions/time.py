"""Reporting clock and the three time windows the reports use.

Every report takes an explicit ``as_of`` instead of the wall clock, so a
rerun over the same data gives the same answer.

* ``rolling(days)``: ``as_of - days <= ts <= as_of``
* ``calendar(days)``: UTC date ``>= date(as_of) - days`` (``days + 1`` dates)
  and ``ts <= as_of``
* ``dates_ending(days)``: the ``days`` UTC dates ending with ``date(as_of)``
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

AS_OF = dt.datetime(2026, 3, 31, 23, 59, 59, tzinfo=dt.timezone.utc)

# Named reporting periods and their length in days.
PERIOD_DAYS = {"day": 1, "week": 7, "month": 30, "year": 365}


def period_days(period: str | int) -> int:
    """Days of a named period; whole numbers of days are accepted as is."""
    if isinstance(period, int):
        if period <= 0:
            raise ValueError(f"period must be positive: {period}")
        return period
    try:
        return PERIOD_DAYS[period]
    except KeyError:
        raise ValueError(f"unknown period {period!r}; use one of {sorted(PERIOD_DAYS)}")


def as_utc(ts: dt.datetime | str) -> dt.datetime:
    """A timezone-aware UTC datetime from a datetime or an ISO string."""
    if isinstance(ts, str):
        ts = dt.datetime.fromisoformat(ts)
    if ts.tzinfo is None:
        ts = ts.replace(tzinfo=dt.timezone.utc)
    return ts.astimezone(dt.timezone.utc)


def ts_lit(ts: dt.datetime | str) -> Column:
    """A timestamp literal for an instant (independent of the session zone)."""
    return F.lit(as_utc(ts))


def date_lit(d: dt.date | str) -> Column:
    if isinstance(d, str):
        d = dt.date.fromisoformat(d)
    return F.lit(d)


def as_of_date(as_of: dt.datetime | str) -> dt.date:
    return as_utc(as_of).date()


def rolling(ts: Column, as_of, days: float) -> Column:
    """``as_of - days <= ts <= as_of``."""
    end = as_utc(as_of)
    return ts.between(ts_lit(end - dt.timedelta(days=days)), ts_lit(end))


def rolling_minutes(ts: Column, as_of, minutes: int) -> Column:
    end = as_utc(as_of)
    return ts.between(ts_lit(end - dt.timedelta(minutes=minutes)), ts_lit(end))


def calendar(ts: Column, as_of, days: int) -> Column:
    """UTC date on or after ``date(as_of) - days`` and ``ts <= as_of``.

    Expressed as a timestamp range (midnight of the first date) so that the
    predicate is pushed to the Parquet scan as a plain min/max filter.
    """
    end = as_utc(as_of)
    first = dt.datetime.combine(end.date() - dt.timedelta(days=days), dt.time(),
                                tzinfo=dt.timezone.utc)
    return ts.between(ts_lit(first), ts_lit(end))


def dates_ending(as_of, days: int) -> Column:
    """Array of the ``days`` UTC dates that end with ``date(as_of)``."""
    last = as_of_date(as_of)
    first = last - dt.timedelta(days=days - 1)
    return F.sequence(date_lit(first), date_lit(last), F.expr("interval 1 day"))


def month_key(date_col: Column) -> Column:
    """yyyyMM of a date as an integer."""
    return (F.year(date_col) * 100 + F.month(date_col)).cast("int")


def sql_ts(ts) -> str:
    """A DuckDB TIMESTAMPTZ literal for an instant."""
    return f"TIMESTAMPTZ '{as_utc(ts).strftime('%Y-%m-%d %H:%M:%S')}+00'"
