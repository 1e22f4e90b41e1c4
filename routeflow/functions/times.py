"""UTC days and hours of timestamps, whatever the session's time zone."""

from __future__ import annotations

import calendar
import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

from routeflow.functions.text import ColumnLike, col


def utc_date(c: ColumnLike) -> Column:
    """The UTC date that holds the timestamp."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(col(c)) / 86400).cast("int"))


def utc_hour(c: ColumnLike) -> Column:
    """The start of the UTC hour that holds the timestamp."""
    seconds = F.unix_seconds(col(c))
    return F.timestamp_seconds(seconds - F.pmod(seconds, F.lit(3600)))


def utc_midnight(day: datetime.date) -> Column:
    """The instant at which ``day`` begins in UTC."""
    return F.timestamp_seconds(F.lit(calendar.timegm(day.timetuple())))
