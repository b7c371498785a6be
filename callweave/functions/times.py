"""UTC date and timestamp expressions that do not depend on the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    date_from_unix_date,
    floor,
    timestamp_seconds,
    unix_date,
    unix_seconds,
    when,
)

SECONDS_PER_DAY = 86_400

_TIME_OF_DAY_PATTERN = "(?:[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]"
_DATE_PATTERN = "(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"


def is_time_of_day(text: Column) -> Column:
    """Check whether a string exactly matches 24-hour ``HH:mm:ss``; null for null input."""
    return text.rlike(rf"\A{_TIME_OF_DAY_PATTERN}\z")


def make_utc_timestamp(day: Column, time_of_day: Column) -> Column:
    """Build a timestamp from a UTC date and ``HH:mm:ss``; null if either is null or the time is malformed."""
    hours, minutes, seconds = (
        time_of_day.substr(position, 2).try_cast("int") for position in (1, 4, 7)
    )
    midnight_seconds = unix_date(day).cast("bigint") * SECONDS_PER_DAY
    timestamp = timestamp_seconds(
        midnight_seconds + hours * 3600 + minutes * 60 + seconds
    )
    return when(is_time_of_day(time_of_day), timestamp)


def parse_instant(text: Column) -> Column:
    """Read text like ``2020-03-31T23:30:00Z``; null for other forms and impossible dates."""
    return when(
        text.rlike(rf"\A{_DATE_PATTERN}T{_TIME_OF_DAY_PATTERN}Z\z"),
        text.try_cast("timestamp"),
    )


def utc_date(timestamp: Column) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(
        floor(unix_seconds(timestamp) / SECONDS_PER_DAY).cast("int")
    )


def calendar_period(timestamp: Column) -> dict[str, Column]:
    """Return the UTC ``year`` and ``quarter`` of a timestamp as a mapping for ``withColumns``."""
    day = utc_date(timestamp)
    return {"year": F.year(day), "quarter": F.quarter(day)}


def quarter_number(year: Column, quarter: Column) -> Column:
    """Return a sequential quarter index across years, for computing differences between quarters."""
    return year * 4 + quarter
