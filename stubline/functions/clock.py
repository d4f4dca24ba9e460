"""Column expressions for durations and times of day (stored as microseconds since midnight)."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    col,
    lit,
    make_dt_interval,
    pmod,
    substring,
    when,
)

SECOND_US = 1_000_000
MINUTE_US = 60 * SECOND_US
DAY_US = 24 * 60 * MINUTE_US

# HH:MM:SS from 00:00:00 to 23:59:59.
_TIME_PATTERN = r"\A([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]\z"


def parse_time_of_day(col_name: str) -> Column:
    """Parse a strict HH:MM:SS column into microseconds since midnight, or null if invalid."""
    hour, minute, second = (
        substring(col_name, pos, 2).try_cast("long") for pos in (1, 4, 7)
    )
    seconds = (hour * 60 + minute) * 60 + second
    return when(col(col_name).rlike(_TIME_PATTERN), seconds * SECOND_US)


def floor_div(value: Column, divisor: int) -> Column:
    """Divide using exact integer arithmetic, rounding towards negative infinity."""
    return call_function("div", value - pmod(value, lit(divisor)), lit(divisor))


def minutes_between(start_us: str, end_us: str) -> Column:
    """Count the minute boundaries crossed between two times of day.

    10:00:59 to 10:01:00 is one minute. Times have no date, so a span across midnight is negative.
    """
    return floor_div(col(end_us), MINUTE_US) - floor_div(col(start_us), MINUTE_US)


def minutes(count: int) -> Column:
    """Return an interval of ``count`` minutes."""
    return make_dt_interval(mins=lit(count))


def whole_seconds_between(earlier: Column, later: Column) -> Column:
    """Return whole seconds between two TIMESTAMP_NTZ values, regardless of session time zone."""
    return (later - earlier).cast("long")
