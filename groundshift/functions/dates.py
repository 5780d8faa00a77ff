"""Date helpers: strict year-month-day parsing, seasons, baselines and lookback windows."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

YMD = r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}$"

# Meteorological seasons by month, northern convention; hemisphere is ignored.
SEASON_MONTHS = (((12, 1, 2), "Winter"), ((3, 4, 5), "Spring"), ((6, 7, 8), "Summer"), ((9, 10, 11), "Fall"))
UNDATED_SEASON = "annual"

# Temporal baseline used when either acquisition date does not parse.
DEFAULT_BASELINE_DAYS = 12


def parse_ymd(text: Column) -> Column:
    """A date when the whole text is year-month-day (month and day one or two digits) and exists, else NULL."""
    return F.when(text.rlike(YMD), F.try_to_date(text, "yyyy-M-d"))


def date_prefix(text: Column) -> Column:
    """The first 10 characters of a timestamp text."""
    return F.substring(text, 1, 10)


def baseline_days(ref_date: Column, sec_date: Column, default: int = DEFAULT_BASELINE_DAYS) -> Column:
    """Absolute whole days between two date texts, ``default`` when either does not parse."""
    d0, d1 = parse_ymd(ref_date), parse_ymd(sec_date)
    return F.coalesce(F.abs(F.datediff(d1, d0)), F.lit(default)).cast("int")


def season_of(text: Column) -> Column:
    """Meteorological season of the date in the first 10 characters of ``text``; 'annual' when it does not parse."""
    month = F.month(parse_ymd(date_prefix(text)))
    expr = F.lit(UNDATED_SEASON)
    for months, name in SEASON_MONTHS:
        expr = F.when(month.isin(*months), F.lit(name)).otherwise(expr)
    return expr


def as_date(value) -> dt.date:
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value)[:10])


def lookback_bounds(as_of, days_back: int = 90) -> tuple[dt.datetime, dt.datetime]:
    """From 00:00:00 ``days_back`` days before ``as_of`` to 23:59:59 on ``as_of``, both inclusive."""
    day = as_date(as_of)
    start = dt.datetime.combine(day - dt.timedelta(days=days_back), dt.time(0, 0, 0))
    end = dt.datetime.combine(day, dt.time(23, 59, 59))
    return start, end


def utc_stamp(as_of) -> str:
    """ISO text in UTC to the second with a trailing Z."""
    if isinstance(as_of, dt.datetime):
        moment = as_of
    else:
        moment = dt.datetime.combine(as_date(as_of), dt.time(0, 0, 0))
    return moment.strftime("%Y-%m-%dT%H:%M:%SZ")
