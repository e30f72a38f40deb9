"""Date and time arithmetic in UTC, independent of the session time zone."""

from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

_MICROSECOND = timedelta(microseconds=1)


def utc_date(instant: Column | str) -> Column:
    micros = F.unix_micros(instant)
    micros_per_day = timedelta(days=1) // _MICROSECOND
    return F.date_from_unix_date(
        ((micros - F.pmod(micros, micros_per_day)) / micros_per_day).cast("int")
    )


def utc_week_start(instant: Column | str) -> Column:
    """Return the Monday of the UTC week containing ``instant``."""
    date = utc_date(instant)
    return F.date_sub(date, F.weekday(date))


def epoch_days(instant: Column | str) -> Column:
    """Return fractional days since the Unix epoch."""
    return F.unix_micros(instant) / (timedelta(days=1) // _MICROSECOND)


def later_by_more_than(
    end_ts: Column | str, start_ts: Column | str, threshold: timedelta
) -> Column:
    return F.unix_micros(end_ts) - F.unix_micros(start_ts) > threshold // _MICROSECOND
