"""UTC date arithmetic on epoch seconds, independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from ratewise.functions.numeric import floor_divide

SECONDS_PER_DAY = 86_400
SECONDS_PER_WEEK = 7 * SECONDS_PER_DAY
LAST_SECOND_OF_2099 = 4_102_444_799


def is_valid_timestamp(epoch_seconds: Column) -> Column:
    """Check that a timestamp is in range, rejecting the zero and millisecond values that some clients send."""
    return epoch_seconds.between(1, LAST_SECOND_OF_2099)


def utc_date(epoch_seconds: Column) -> Column:
    return F.date_from_unix_date(
        floor_divide(epoch_seconds, SECONDS_PER_DAY).cast("int")
    )


def utc_week_start(epoch_seconds: Column) -> Column:
    return F.trunc(utc_date(epoch_seconds), "week")


def epoch_week(epoch_seconds: Column) -> Column:
    return floor_divide(epoch_seconds, SECONDS_PER_WEEK)


def received_seconds() -> Column:
    return F.unix_seconds("received_at")


def received_month() -> Column:
    return F.trunc(utc_date(received_seconds()), "month")


def received_week() -> Column:
    return utc_week_start(received_seconds())
