"""Expressions for a comment's posting time and playback position.

Calendar fields are computed arithmetically from Unix seconds, so they are independent of the
session time zone. Zero and negative timestamps are valid.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    date_from_unix_date,
    floor,
    from_utc_timestamp,
    hour,
    lit,
    minute,
    pmod,
    second,
    timestamp_seconds,
    unix_date,
    unix_seconds,
    when,
)

UTC = "UTC"
SECONDS_PER_HOUR = 3_600
SECONDS_PER_DAY = 86_400
MS_PER_MINUTE = 60_000

# Accepted timestamp formats: yyyy-MM-dd, optionally followed by HH:mm:ss.
TIMESTAMP_PATTERN = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2})?"

# Front-end display labels for Monday through Sunday.
WEEKDAY_LABELS = ("周一", "周二", "周三", "周四", "周五", "周六", "周日")

_EPOCH_WEEKDAY = 3


def _local_epoch_seconds(timezone: str) -> Column:
    seconds = col("create_time")
    if timezone == UTC:
        return seconds
    return unix_seconds(from_utc_timestamp(timestamp_seconds(seconds), timezone))


def post_day(timezone: str = UTC) -> Column:
    """Return the posting date as days since 1970-01-01."""
    return floor(_local_epoch_seconds(timezone) / SECONDS_PER_DAY).cast("int")


def post_date(timezone: str = UTC) -> Column:
    """Return the calendar date on which the comment was posted."""
    return date_from_unix_date(post_day(timezone))


def post_hour(timezone: str = UTC) -> Column:
    """Return the posting hour, from 0 to 23."""
    return floor(
        pmod(_local_epoch_seconds(timezone), SECONDS_PER_DAY) / SECONDS_PER_HOUR
    ).cast("int")


def post_weekday(timezone: str = UTC) -> Column:
    """Return the posting weekday, from 0 (Monday) to 6 (Sunday)."""
    return pmod(post_day(timezone) + _EPOCH_WEEKDAY, 7)


def post_week_start(timezone: str = UTC) -> Column:
    """Truncate the posting date to the Monday of its week."""
    return date_from_unix_date(post_day(timezone) - post_weekday(timezone))


def post_hour_start() -> Column:
    """Truncate the posting timestamp to the UTC hour."""
    return timestamp_seconds(
        floor(col("create_time") / SECONDS_PER_HOUR) * SECONDS_PER_HOUR
    )


def weekday_label(weekday: Column) -> Column:
    """Return the display label for a weekday number."""
    return lit(list(WEEKDAY_LABELS))[weekday]


def playback_bin(width_ms: int = MS_PER_MINUTE) -> Column:
    """Return the bin index of the playback position, rounded down: offset -1 is in bin -1."""
    return floor(col("time_offset") / width_ms).cast("int")


def parse_unix_seconds(text: Column) -> Column:
    """Parse a UTC date or datetime to Unix seconds, or null if invalid. Dates use midnight."""
    timestamp = when(
        text.rlike(rf"\A{TIMESTAMP_PATTERN}\z"), text.try_cast("timestamp_ntz")
    )
    midnight = unix_date(timestamp.cast("date")).cast("bigint") * SECONDS_PER_DAY
    return (
        midnight
        + hour(timestamp) * SECONDS_PER_HOUR
        + minute(timestamp) * 60
        + second(timestamp)
    )
