"""Plans for each stage of parsing raw crawled pages and comment segment payloads."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import isnull

from reelchatter.operators import aliases, pages, segments
from reelchatter.schemas import CATALOG_FIELDS, VIDEO_KEY_COLUMNS
from reelchatter.scratch import new_scratch_path, materialize
from reelchatter.sources.tables import read_table, write_and_read_back


def _read_raw_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "video_pages")


def _read_raw_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "comment_segments")


def page_state_script(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's script count and the script containing its state."""
    return pages.scan_pages(_read_raw_pages(spark, data_dir)).drop("images")


def page_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's title, video IDs and catalog fields, or its rejection reason."""
    return pages.parse_pages(_read_raw_pages(spark, data_dir)).drop("cover_url")


def page_title_video_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the title and video IDs of each accepted page."""
    accepted_df = page_fields(spark, data_dir).where(pages.is_accepted())
    return accepted_df.select("page_id", "title", "video_ids")


def page_metadata(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the catalog metadata of each accepted page."""
    accepted_df = page_fields(spark, data_dir).where(pages.is_accepted())
    return accepted_df.select("page_id", "title", *CATALOG_FIELDS)


def page_image_urls(
    spark: SparkSession, data_dir: str, cover_prefix: str = pages.COVER_PREFIX
) -> DataFrame:
    """Extract each page's cover image URLs in document order."""
    return pages.extract_cover_images(_read_raw_pages(spark, data_dir), cover_prefix)


def cover_manifest(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    cover_prefix: str = pages.COVER_PREFIX,
) -> DataFrame:
    """Write a download manifest with each title's cover URL and target file name."""
    manifest_df = pages.covers(
        pages.parse_pages(_read_raw_pages(spark, data_dir), cover_prefix)
    )
    return write_and_read_back(manifest_df, output or new_scratch_path(spark, "covers"))


def episode_numbering(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the title and episode number of every video on each page."""
    return pages.episodes(page_fields(spark, data_dir))


def title_alias_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group titles linked directly or transitively by a shared video or storage key."""
    return aliases.find_alias_groups(page_fields(spark, data_dir))


def segment_flatten(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Flatten segment payloads into typed comment rows and quarantine malformed payloads."""
    fetches_df = segments.deduplicate_fetches(_read_raw_segments(spark, data_dir))
    parsed_df = materialize(segments.parse_segments(fetches_df))
    segments.unreadable(parsed_df).write.parquet(
        output or new_scratch_path(spark, "rejected-payloads")
    )
    return segments.flatten(parsed_df).select(
        "fetch_id",
        "position",
        *VIDEO_KEY_COLUMNS,
        "segment_index",
        "time_offset",
        "create_time",
        "content",
        isnull("reject_reason").alias("valid"),
    )


def segments_until_empty(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag whether each segment precedes its video's first empty segment."""
    return segments.flag_segments_before_cutoff(
        segments.parse_segments(_read_raw_segments(spark, data_dir))
    )


def segment_fetch_plan(
    spark: SparkSession, data_dir: str, output: str | None = None, lookahead: int = 1
) -> DataFrame:
    """Write the playback ranges that each crawl still needs to fetch."""
    parsed_df = segments.parse_segments(_read_raw_segments(spark, data_dir))
    plan_df = segments.fetch_plan(
        episode_numbering(spark, data_dir), parsed_df, lookahead=lookahead
    )
    return write_and_read_back(plan_df, output or new_scratch_path(spark, "fetch-plan"))
