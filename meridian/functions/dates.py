"""Date expressions for the flight and player tables."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def flight_date(year="Year", month="Month", day="DayofMonth") -> Column:
    """Calendar date of a flight; NULL when the three fields do not form a valid date."""
    z = F.lit(0)
    ts = F.try_make_timestamp_ntz(F.col(year), F.col(month), F.col(day), z, z, z)
    return ts.cast("date")


def date_text(d) -> Column:
    """A date as ``yyyy-MM-dd`` text."""
    return F.date_format(F.col(d) if isinstance(d, str) else d, "yyyy-MM-dd")


def epoch_ms_month(ms) -> Column:
    """UTC calendar month of epoch milliseconds, as ``yyyy-MM`` (independent of session zone)."""
    c = F.col(ms) if isinstance(ms, str) else ms
    days = F.floor(c / F.lit(86_400_000)).cast("int")
    return F.date_format(F.date_from_unix_date(days), "yyyy-MM")


def scheduled_departure(date_col, hhmm="CRSDepTime") -> Column:
    """Scheduled departure as a timestamp: the flight date plus the ``hhmm`` clock, in UTC.

    Built from epoch seconds, so it does not depend on the session time zone.  ``2400``
    means midnight at the end of the day; a NULL date or clock gives NULL.
    """
    d = F.col(date_col) if isinstance(date_col, str) else date_col
    c = F.col(hhmm)
    minutes = F.floor(c / 100) * 60 + F.pmod(c, F.lit(100))
    return F.timestamp_seconds(F.unix_date(d).cast("bigint") * 86400 + minutes.cast("bigint") * 60)
