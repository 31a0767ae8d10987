"""Arithmetic on assessment years and local timestamps (`timestamp_ntz`).

Spark's `date_trunc` and `unix_timestamp` convert through the session time zone, where a daylight
saving transition would shift or skip an hour. These expressions avoid time zone conversion.
"""

from pyspark.sql import Column, WindowSpec
from pyspark.sql import functions as F


def previous_year_value(column: str, window: WindowSpec) -> Column:
    """Return the value for `ano` - 1, or null if missing. Assumes one row per year and series."""
    by_year = window.orderBy("ano")
    return F.when(
        F.lag("ano").over(by_year) + 1 == F.col("ano"), F.lag(column).over(by_year)
    )


def next_year_value(column: str, window: WindowSpec) -> Column:
    """Return the value for `ano` + 1, or null if missing. Assumes one row per year and series."""
    by_year = window.orderBy("ano")
    return F.when(
        F.lead("ano").over(by_year) - 1 == F.col("ano"), F.lead(column).over(by_year)
    )


def seconds_between(start: Column, end: Column) -> Column:
    """Return the seconds from `start` to `end`, rounded down; negative if `end` is earlier."""
    return F.floor((end - start).cast("decimal(18,6)")).cast("bigint")


def local_epoch_seconds(timestamp: Column) -> Column:
    """Return the seconds since 1970-01-01 in local time."""
    return seconds_between(F.lit("1970-01-01").cast("timestamp_ntz"), timestamp)


def truncate_to_hour(timestamp: Column) -> Column:
    """Truncate a local timestamp to the start of its hour."""
    return F.make_timestamp_ntz(
        F.year(timestamp),
        F.month(timestamp),
        F.day(timestamp),
        F.hour(timestamp),
        F.lit(0),
        F.lit(0),
    )
