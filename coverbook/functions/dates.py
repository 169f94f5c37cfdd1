"""Date and timestamp expressions that are independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    concat,
    date_format,
    date_from_unix_date,
    date_sub,
    datediff,
    dayofweek,
    dayofyear,
    expr,
    floor,
    from_utc_timestamp,
    get,
    lit,
    regexp_extract_all,
    sequence,
    timestamp_micros,
    timestamp_seconds,
    trunc,
    try_to_timestamp,
    unix_date,
    unix_micros,
    unix_seconds,
    when,
)

from coverbook.settings import UTC

SECONDS_PER_HOUR = 3_600
SECONDS_PER_DAY = 86_400

TIME_GRAINS = ("day", "week", "month", "quarter", "year")

# Contract exports format timestamps as M/d/yyyy H:mm.
_EXPORT_TIMESTAMP_PATTERN = (
    r"^\p{IsWhite_Space}*(\d\d?/\d\d?/(?!0000)\d{4} \d\d?:\d\d)\p{IsWhite_Space}*\z"
)
_YEAR_MONTH_PATTERN = r"^\d{4}-(0[1-9]|1[0-2])\z"


def utc_date(timestamp: Column | str) -> Column:
    return date_from_unix_date(
        floor(unix_seconds(timestamp) / SECONDS_PER_DAY).cast("int")
    )


def local_date(timestamp: Column | str, time_zone: str) -> Column:
    """Return the local date in `time_zone`, accounting for daylight saving time."""
    return utc_date(
        timestamp if time_zone == UTC else from_utc_timestamp(timestamp, time_zone)
    )


def utc_midnight(day: Column | str) -> Column:
    return timestamp_seconds(unix_date(day).cast("bigint") * SECONDS_PER_DAY)


def epoch_hour(timestamp: Column | str) -> Column:
    """Return the number of whole hours since the Unix epoch."""
    return floor(unix_seconds(timestamp) / SECONDS_PER_HOUR)


def add_hours(timestamp: Column | str, hours: int) -> Column:
    """Add elapsed hours. Unlike a day interval, this is unaffected by DST transitions in the session time zone."""
    return timestamp_micros(
        unix_micros(timestamp) + hours * SECONDS_PER_HOUR * 1_000_000
    )


def parse_export_timestamp(text: Column | str) -> Column:
    """Parse an M/d/yyyy H:mm export timestamp as UTC. Return null for other formats and invalid dates or times."""
    timestamp_str = get(regexp_extract_all(text, lit(_EXPORT_TIMESTAMP_PATTERN), 1), 0)
    return try_to_timestamp(concat(timestamp_str, lit("Z")), lit("M/d/yyyy H:mmX"))


def month_start(day: Column | str) -> Column:
    return trunc(day, "month")


def utc_month(timestamp: Column | str) -> Column:
    return month_start(utc_date(timestamp))


def month_sequence(start: Column | str, end: Column | str) -> Column:
    """Return the first day of each month from `start` through `end`. The end month must not precede the start month."""
    first_month = month_start(start)
    return sequence(first_month, month_start(end), expr("INTERVAL 1 MONTH"))


def format_year_month(day: Column | str) -> Column:
    """Format a date as 'YYYY-MM'. Formatting is slow, so group by `month_start` and format after aggregating."""
    return date_format(day, "yyyy-MM")


def parse_year_month(col_name: str) -> Column:
    """Parse a strict 'YYYY-MM' string to the first day of the month. Return null for any other format."""
    return when(
        col(col_name).rlike(_YEAR_MONTH_PATTERN), col(col_name).try_cast("date")
    )


def period_start(day: Column, grain: str) -> Column:
    """Truncate `day` to the given time grain. Weeks start on Monday."""
    return day if grain == "day" else trunc(day, grain)


def sunday_week_number(day: Column | str) -> Column:
    """Return the week of the year, from 0 to 53. Days before the first Sunday are in week 0."""
    return floor((dayofyear(day) + 7 - dayofweek(day)) / 7)


def sunday_week_start(day: Column | str) -> Column:
    return date_sub(day, dayofweek(day) - 1)


def count_days_inclusive(start: Column | str, end: Column | str) -> Column:
    """Count the days from `start` to `end`, inclusive."""
    return datediff(end, start) + 1


def day_bitmask(start: Column | str, end: Column | str) -> Column:
    """Encode the days from `start` through `end` within one month as a bitmask, where bit n represents day n."""
    one = lit(1).cast("bigint")
    return call_function("shiftleft", one, F.day(end) + 1) - call_function(
        "shiftleft", one, F.day(start)
    )
