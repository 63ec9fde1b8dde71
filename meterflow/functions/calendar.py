"""Calendar helpers: month windows, zone-less literals and derived parts."""

from __future__ import annotations

from datetime import date, datetime, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F


def month_bounds(any_day: date) -> tuple[datetime, datetime]:
    """Half-open wall-clock window [first instant of the month, first instant of the next).

    Any day of the month selects that month; December rolls into January of
    the next year.
    """
    start = datetime(any_day.year, any_day.month, 1)
    if any_day.month == 12:
        end = datetime(any_day.year + 1, 1, 1)
    else:
        end = datetime(any_day.year, any_day.month + 1, 1)
    return start, end


def ntz_literal(value: datetime) -> Column:
    """A zone-less timestamp literal, independent of session and process time zones."""
    return F.lit(value.strftime("%Y-%m-%d %H:%M:%S.%f")).cast("timestamp_ntz")


def utc_instant_literal(value: datetime) -> Column:
    """The instant whose UTC wall clock is the naive ``value``."""
    return F.lit(value.replace(tzinfo=timezone.utc))


def first_day_of_month(ts: Column) -> Column:
    """Date of the first day of the timestamp's month (NULL stays NULL)."""
    return F.trunc(ts, "month")


def hour_of_day(ts: Column) -> Column:
    """Hour 0-23 of a zone-less timestamp."""
    return F.hour(ts)


def month_label(d: Column) -> Column:
    """A date written as 'yyyy-MM'."""
    return F.date_format(d, "yyyy-MM")
