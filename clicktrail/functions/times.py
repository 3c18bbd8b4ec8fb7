"""Calendar days and weeks (UTC) of times in seconds since 1970."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def utc_day(seconds: Column) -> Column:
    return F.date_from_unix_date(F.floor(seconds / 86400).cast("int"))


def week_start(seconds: str) -> Column:
    """Monday of the week that holds the time."""
    days = F.floor(F.col(seconds) / 86400).cast("int")
    return F.date_from_unix_date(days - F.pmod(days + 3, F.lit(7)))
