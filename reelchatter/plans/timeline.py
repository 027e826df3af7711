"""Plans that analyze comments by posting time and playback position."""

from pyspark.sql import DataFrame, SparkSession

from reelchatter.functions.clock import UTC
from reelchatter.operators import clustering, filters, sketches, timeline
from reelchatter.plans import inputs
from reelchatter.scratch import new_scratch_path


def filter_episode(
    spark: SparkSession, data_dir: str, episode: int | str = 1
) -> DataFrame:
    """Filter comments by episode number across all titles."""
    return filters.filter_by_episode(inputs.comments(spark, data_dir), episode)


def filter_date_range(
    spark: SparkSession,
    data_dir: str,
    start: str = "2024-03-01",
    end: str = "2024-06-30",
    zone: str = UTC,
) -> DataFrame:
    """Return comments posted between two dates, including the entire end date."""
    return filters.filter_by_date_range(
        inputs.comments(spark, data_dir), start, end, zone
    )


def filter_episode_dates(
    spark: SparkSession,
    data_dir: str,
    episode: int | str = 1,
    start: str = "2024-03-01",
    end: str = "2024-06-30",
    zone: str = UTC,
) -> DataFrame:
    """Filter comments by episode number (or "all") and posting date range."""
    return filters.filter_by_date_range(
        filter_episode(spark, data_dir, episode), start, end, zone
    )


def filter_timestamp_range(
    spark: SparkSession,
    data_dir: str,
    start: str = "2024-03-01 12:00:00",
    end: str = "2024-06-30",
    zone: str = UTC,
) -> DataFrame:
    """Return comments posted between two timestamps; a date without a time means midnight."""
    return filters.filter_by_time_range(
        inputs.comments(spark, data_dir), start, end, zone
    )


def filter_exact_instant(
    spark: SparkSession,
    data_dir: str,
    instant: str = "1970-01-01 00:00:00",
    zone: str = UTC,
) -> DataFrame:
    """Return comments posted in the given second; the default matches unset timestamps."""
    return filters.filter_by_timestamp(inputs.comments(spark, data_dir), instant, zone)


def daily_counts(spark: SparkSession, data_dir: str, zone: str = UTC) -> DataFrame:
    """Count comments by title and calendar day."""
    return timeline.count_by_day(inputs.comments(spark, data_dir), zone=zone)


def hourly_counts(spark: SparkSession, data_dir: str, zone: str = UTC) -> DataFrame:
    """Count comments by title and hour of day, omitting hours with no comments."""
    return timeline.hourly_counts(inputs.comments(spark, data_dir), zone=zone)


def hourly_counts_dense(
    spark: SparkSession, data_dir: str, zone: str = UTC
) -> DataFrame:
    """Count comments by title and hour of day, zero-filling to cover all 24 hours."""
    return timeline.hourly_counts(
        inputs.comments(spark, data_dir), zone=zone, dense=True
    )


def weekday_counts(spark: SparkSession, data_dir: str, zone: str = UTC) -> DataFrame:
    """Count comments by title and day of week, omitting days with no comments."""
    return timeline.count_by_weekday(inputs.comments(spark, data_dir), zone=zone)


def weekday_counts_dense(
    spark: SparkSession, data_dir: str, zone: str = UTC
) -> DataFrame:
    """Count comments by title and day of week, zero-filling to cover all seven days."""
    return timeline.count_by_weekday(
        inputs.comments(spark, data_dir), zone=zone, dense=True
    )


def weekday_hour_heatmap(
    spark: SparkSession, data_dir: str, zone: str = "Asia/Shanghai"
) -> DataFrame:
    """Build a weekday-by-hour comment heatmap for each title in the viewers' time zone."""
    return timeline.build_weekday_hour_heatmap(
        inputs.comments(spark, data_dir), zone=zone
    )


def playback_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count comments in each of the first 30 playback minutes of every episode."""
    return timeline.build_playback_histogram(inputs.comments(spark, data_dir))


def playback_minute_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count comments per playback minute over the full length of every episode."""
    return timeline.count_by_playback_minute(inputs.comments(spark, data_dir))


def playback_highlights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each episode's top three comment peaks and the most frequent comment in each."""
    return timeline.find_highlights(inputs.comments(spark, data_dir))


def repeat_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find bursts of identical comments at nearby playback positions."""
    return timeline.find_repeat_bursts(inputs.comments(spark, data_dir))


def approx_playback_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the p25, p50, p75 and p90 playback positions of each episode's comments."""
    return sketches.estimate_playback_quantiles(inputs.comments(spark, data_dir))


def episode_shape_clusters(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Group episodes into five clusters by playback histogram shape and save the centroids."""
    shapes = clustering.playback_shapes(inputs.comments(spark, data_dir))
    clusters = clustering.cluster_shapes(shapes)
    clusters.means.write.parquet(output or new_scratch_path(spark, "mean-shapes"))
    return clusters.episodes
