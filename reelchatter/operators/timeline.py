"""Aggregate comment activity by calendar time and by episode playback position."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count_if,
    explode,
    lag,
    least,
    lit,
    map_from_entries,
    sequence,
    struct,
    try_element_at,
    when,
    zeroifnull,
)

from reelchatter.functions import clock
from reelchatter.functions.clock import MS_PER_MINUTE, UTC
from reelchatter.functions.text import has_text
from reelchatter.operators.filters import filter_non_empty_content
from reelchatter.operators.ordering import top_k
from reelchatter.schemas import EPISODE_KEY_COLUMNS, TITLE_KEY_COLUMNS

HISTOGRAM_BINS = 30


def _count_by(comments: DataFrame, *keys: Column | str) -> DataFrame:
    return comments.groupBy(*keys).agg(F.count("*").alias("comment_count"))


def zero_fill(
    counts: DataFrame, by: Sequence[str], bucket_col: str, num_buckets: int
) -> DataFrame:
    """Return each group's ``comment_count`` for buckets ``[0, num_buckets)``, filling gaps with 0.

    Rows with a null bucket are not counted, but their group still appears in the output.
    """
    observed = when(col(bucket_col).isNotNull(), struct(bucket_col, "comment_count"))
    return (
        counts.groupBy(*by)
        .agg(map_from_entries(collect_list(observed)).alias("observed"))
        .withColumn(bucket_col, explode(sequence(lit(0), lit(num_buckets - 1))))
        .withColumn("comment_count", zeroifnull(try_element_at("observed", bucket_col)))
        .drop("observed")
    )


def count_by_day(
    comments: DataFrame, by: Sequence[str] = TITLE_KEY_COLUMNS, zone: str = UTC
) -> DataFrame:
    """Count comments per ``post_date``, omitting days with no comments."""
    return _count_by(comments, *by, clock.post_date(zone).alias("post_date"))


def hourly_counts(
    comments: DataFrame,
    by: Sequence[str] = TITLE_KEY_COLUMNS,
    zone: str = UTC,
    dense: bool = False,
) -> DataFrame:
    """Count comments per ``hour`` of the day. If ``dense``, include all 24 hours."""
    counts = _count_by(comments, *by, clock.post_hour(zone).alias("hour"))
    return zero_fill(counts, by, "hour", 24) if dense else counts


def count_by_weekday(
    comments: DataFrame,
    by: Sequence[str] = TITLE_KEY_COLUMNS,
    zone: str = UTC,
    dense: bool = False,
) -> DataFrame:
    """Count comments per ``weekday`` (Monday is 0), with a ``label``. If ``dense``, include all 7."""
    counts = _count_by(comments, *by, clock.post_weekday(zone).alias("weekday"))
    return add_weekday_labels(
        zero_fill(counts, by, "weekday", 7) if dense else counts, by
    )


def add_weekday_labels(counts: DataFrame, by: Sequence[str]) -> DataFrame:
    """Add a ``label`` column with each weekday's display name."""
    label = clock.weekday_label(col("weekday")).alias("label")
    return counts.select(*by, "weekday", label, "comment_count")


def build_weekday_hour_heatmap(
    comments: DataFrame, by: Sequence[str] = TITLE_KEY_COLUMNS, zone: str = UTC
) -> DataFrame:
    """Count comments per weekday and hour, with each cell's ``share`` of its group total."""
    cells = _count_by(
        comments,
        *by,
        clock.post_weekday(zone).alias("weekday"),
        clock.post_hour(zone).alias("hour"),
    )
    total = F.sum("comment_count").over(Window.partitionBy(*by))
    return cells.withColumn("share", col("comment_count") / total)


def count_by_playback_minute(
    comments: DataFrame, by: Sequence[str] = EPISODE_KEY_COLUMNS
) -> DataFrame:
    """Count comments per playback ``minute`` over an unbounded range, omitting empty minutes."""
    return _count_by(comments, *by, clock.playback_bin().alias("minute"))


def histogram_bin(bins: int = HISTOGRAM_BINS, width_ms: int = MS_PER_MINUTE) -> Column:
    """Return a comment's bin, or null if out of range. The last bin includes its upper edge."""
    in_range = col("time_offset").between(0, bins * width_ms)
    return when(in_range, least(clock.playback_bin(width_ms), lit(bins - 1)))


def build_playback_histogram(
    comments: DataFrame,
    by: Sequence[str] = EPISODE_KEY_COLUMNS,
    bins: int = HISTOGRAM_BINS,
    width_ms: int = MS_PER_MINUTE,
) -> DataFrame:
    """Count comments in a fixed number of bins from the start of playback, including empty bins."""
    counts = _count_by(comments, *by, histogram_bin(bins, width_ms).alias("minute"))
    return zero_fill(counts, by, "minute", bins)


def repeats(comments: DataFrame, by: Sequence[Column | str]) -> DataFrame:
    """Return the count (``repeats``) and lowest ID (``first_id``) per group and exact text."""
    return comments.groupBy(*by, "content").agg(
        F.count("*").alias("repeats"), F.min("id").alias("first_id")
    )


def most_repeated_text() -> Column:
    """Aggregate ``repeats`` rows to the most frequent non-empty text, breaking ties by lowest ID.

    The result is a struct with ``content`` and ``repeats``, or null.
    """
    ranked = struct((-col("repeats")).alias("rank"), "first_id", "content", "repeats")
    return F.min(when(has_text("content"), ranked))


def find_highlights(
    comments: DataFrame, segment_ms: int = 30_000, k: int = 3
) -> DataFrame:
    """Return each episode's top ``k`` activity peaks, with the most frequent text in each.

    A peak has more comments than the previous segment and at least as many as the next.
    """
    text_counts = repeats(
        comments.where(col("time_offset") >= 0),
        [*EPISODE_KEY_COLUMNS, clock.playback_bin(segment_ms).alias("segment")],
    )
    segments = text_counts.groupBy(*EPISODE_KEY_COLUMNS, "segment").agg(
        F.sum("repeats").alias("comment_count"), most_repeated_text().alias("top")
    )
    window = Window.partitionBy(*EPISODE_KEY_COLUMNS).orderBy("segment")
    count = col("comment_count")
    prev_count = zeroifnull(F.sum(count).over(window.rangeBetween(-1, -1)))
    next_count = zeroifnull(F.sum(count).over(window.rangeBetween(1, 1)))
    peaks = segments.withColumn(
        "is_peak", (count > prev_count) & (count >= next_count)
    ).where("is_peak")
    return top_k(peaks, EPISODE_KEY_COLUMNS, [count.desc(), "segment"], k).select(
        *EPISODE_KEY_COLUMNS,
        "rank",
        (col("segment").cast("bigint") * segment_ms).alias("start_ms"),
        "comment_count",
        col("top.content").alias("top_comment"),
        zeroifnull("top.repeats").alias("top_count"),
    )


def find_repeat_bursts(
    comments: DataFrame, max_gap_ms: int = 5_000, min_size: int = 3
) -> DataFrame:
    """Sessionize identical comments in an episode into bursts with gaps of at most ``max_gap_ms``.

    Comments within one time slice of that width always belong to the same burst, so they are
    pre-aggregated before the shuffle. The window then processes one row per slice, even for very
    frequent texts.
    """
    group_keys = [*EPISODE_KEY_COLUMNS, "content"]
    aggregations = [
        F.min("start_ms").alias("start_ms"),
        F.max("end_ms").alias("end_ms"),
        F.sum("comment_count").alias("comment_count"),
    ]
    offset = col("time_offset").cast("bigint")
    slices = (
        filter_non_empty_content(comments)
        .withColumns({"start_ms": offset, "end_ms": offset, "comment_count": lit(1)})
        .groupBy(*group_keys, clock.playback_bin(max_gap_ms + 1).alias("slice"))
        .agg(*aggregations)
    )
    window = Window.partitionBy(*group_keys).orderBy("slice")
    gap = col("start_ms") - lag("end_ms").over(window)
    return (
        slices.withColumn("opens_burst", gap > max_gap_ms)
        .withColumn("burst", count_if("opens_burst").over(window))
        .groupBy(*group_keys, "burst")
        .agg(*aggregations)
        .where(col("comment_count") >= min_size)
        .drop("burst")
    )
