"""UTC calendar arithmetic that does not depend on the session's time zone."""

from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F


def to_micros(duration: timedelta) -> int:
    """Convert a duration to microseconds."""
    return duration // timedelta(microseconds=1)


def time_bucket(time: Column | str, interval: timedelta) -> Column:
    """Return the index of a timestamp's fixed-width bucket, counted from the Unix epoch."""
    epoch_micros = F.unix_micros(time)
    interval_micros = F.lit(to_micros(interval))
    return F.call_function(
        "div", epoch_micros - F.pmod(epoch_micros, interval_micros), interval_micros
    )


def utc_date(time: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(time_bucket(time, timedelta(days=1)).cast("int"))


def utc_month(time: Column | str) -> Column:
    """Return the UTC month of a timestamp as ``YYYY-MM``."""
    return F.date_format(utc_date(time), "yyyy-MM")


def utc_quarter(time: Column | str) -> Column:
    """Return the first day of a timestamp's UTC calendar quarter."""
    return F.trunc(utc_date(time), "quarter")
