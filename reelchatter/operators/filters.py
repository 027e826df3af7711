"""Filter comments by episode and posting time.

Bounds are converted to Unix seconds up front to allow predicate pushdown to the Parquet scan.
Malformed arguments raise ``ValueError``.
"""

import re
from datetime import datetime, time, timedelta
from zoneinfo import ZoneInfo, ZoneInfoNotFoundError

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, timestamp_seconds

from reelchatter.functions.clock import TIMESTAMP_PATTERN, UTC
from reelchatter.functions.text import has_text, parse_strict_int
from reelchatter.schemas import ALL_EPISODES

EPISODE_PATTERN = "[0-9]{1,9}"


def filter_by_episode(
    comments: DataFrame, episode: int | str | None = ALL_EPISODES
) -> DataFrame:
    """Filter comments by episode number. ``None`` and ``"all"`` keep every episode."""
    if episode is None or episode == ALL_EPISODES:
        return comments
    if not re.fullmatch(EPISODE_PATTERN, str(episode)):
        raise ValueError(
            f"episode must be a number or {ALL_EPISODES!r}, not {episode!r}"
        )
    return comments.where(col("episode") == int(episode))


def filter_by_date_range(
    comments: DataFrame,
    start: str | None = None,
    end: str | None = None,
    zone: str = UTC,
) -> DataFrame:
    """Return comments posted within an inclusive date range. ``None`` means unbounded."""
    tz = _parse_time_zone(zone)
    if start is not None:
        comments = comments.where(
            col("create_time") >= _midnight_epoch_seconds(start, tz)
        )
    if end is not None:
        comments = comments.where(
            col("create_time") < _midnight_epoch_seconds(end, tz, days_later=1)
        )
    return comments


def filter_by_time_range(
    comments: DataFrame,
    start: str | None = None,
    end: str | None = None,
    zone: str = UTC,
) -> DataFrame:
    """Return comments posted within an inclusive time range. A date-only bound means midnight."""
    tz = _parse_time_zone(zone)
    if start is not None:
        comments = comments.where(
            col("create_time") >= int(_parse_datetime(start, tz).timestamp())
        )
    if end is not None:
        comments = comments.where(
            col("create_time") <= int(_parse_datetime(end, tz).timestamp())
        )
    return comments


def filter_by_timestamp(
    comments: DataFrame, timestamp: str, zone: str = UTC
) -> DataFrame:
    """Return comments posted at the given timestamp, to the second."""
    epoch_seconds = int(_parse_datetime(timestamp, _parse_time_zone(zone)).timestamp())
    return comments.where(col("create_time") == epoch_seconds)


def filter_non_empty_content(comments: DataFrame) -> DataFrame:
    """Drop comments with null or empty content. Whitespace-only content is kept."""
    return comments.where(has_text("content"))


def with_posting_time(df: DataFrame) -> DataFrame:
    """Add the timestamp ``posted_at``, dropping rows whose ``create_time`` is not Unix seconds."""
    epoch_seconds = parse_strict_int(col("create_time").cast("string"))
    return df.withColumn("posted_at", timestamp_seconds(epoch_seconds)).dropna(
        subset="posted_at"
    )


def _parse_time_zone(name: str) -> ZoneInfo:
    try:
        return ZoneInfo(name)
    except (ZoneInfoNotFoundError, OSError, TypeError) as error:
        raise ValueError(f"unknown time zone {name!r}") from error


def _parse_datetime(text: str, tz: ZoneInfo) -> datetime:
    if not re.fullmatch(TIMESTAMP_PATTERN, str(text)):
        raise ValueError(f"expected yyyy-MM-dd or yyyy-MM-dd HH:mm:ss, not {text!r}")
    return datetime.fromisoformat(str(text)).replace(tzinfo=tz)


def _midnight_epoch_seconds(text: str, tz: ZoneInfo, days_later: int = 0) -> int:
    # Clamp the date so that adding a day cannot overflow; no comment is posted that late anyway.
    day = min(_parse_datetime(text, tz).date(), datetime.max.date() - timedelta(days=1))
    return int(
        datetime.combine(day + timedelta(days=days_later), time.min, tz).timestamp()
    )
