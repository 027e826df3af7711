"""Plans that load data into a store seeded with the comments and catalog from ``data_dir``.

``output`` is the store path. Loads are idempotent: rerunning a plan on the same store adds no rows.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull

from reelchatter.jobs import crawl_load, feed_load, summary_refresh
from reelchatter.operators import copies, feeds, filters, pages, segments
from reelchatter.operators.joins import union_by_name
from reelchatter.operators.ordering import build_range_predicates, number_rows
from reelchatter.plans import inputs
from reelchatter.schemas import COMMENT_COLUMNS, EPISODE_KEY_COLUMNS
from reelchatter.scratch import new_scratch_path, materialize
from reelchatter.sources import catalog_store, comment_store
from reelchatter.sources.catalog_store import diff_catalogs, read_catalog
from reelchatter.sources.comment_store import read_comments
from reelchatter.sources.tables import read_table


def _read_comment_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "comment_feed")


def schema_conform(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Cast raw comments to the store schema; write accepted rows and rejected rows with reasons."""
    output = output or new_scratch_path(spark, "conformed")
    conformed_df = materialize(
        feeds.conform_comments(_read_comment_feed(spark, data_dir).distinct())
    )
    feeds.select_valid_comments(conformed_df).write.parquet(f"{output}/accepted")
    feeds.filter_rejected(conformed_df).write.parquet(f"{output}/rejected")
    return conformed_df.select(
        "ingest_seq",
        *EPISODE_KEY_COLUMNS,
        "time_offset",
        "create_time",
        "content",
        "reject_reason",
    )


def drop_invalid_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse raw comments' posting times as timestamps, dropping rows with invalid times."""
    timestamped_df = filters.with_posting_time(_read_comment_feed(spark, data_dir))
    return timestamped_df.select("ingest_seq", *EPISODE_KEY_COLUMNS, "posted_at")


def assign_row_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign consecutive IDs to valid feed rows in ingestion order, after the maximum stored ID."""
    max_id = inputs.comments(spark, data_dir).agg(F.max("id")).first()[0] or 0
    valid_df = feeds.select_valid_comments(
        feeds.conform_comments(_read_comment_feed(spark, data_dir))
    )
    distinct_df = valid_df.select("ingest_seq", *EPISODE_KEY_COLUMNS).distinct()
    numbered = number_rows(distinct_df, ["ingest_seq"], "id", first=max_id + 1)
    return numbered.rows.select("ingest_seq", "id", *EPISODE_KEY_COLUMNS)


def union_comment_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the valid incoming comments from the crawls and the feed, keeping duplicates."""
    episodes_df = pages.episodes(
        pages.parse_pages(read_table(spark, data_dir, "video_pages"))
    )
    parsed_df = materialize(
        segments.parse_segments(read_table(spark, data_dir, "comment_segments"))
    )
    crawled_df = segments.comments(parsed_df, episodes_df).drop(
        "segment_index", "fetch_id", "position"
    )
    feed_df = feeds.select_valid_comments(
        feeds.conform_comments(_read_comment_feed(spark, data_dir))
    )
    return union_by_name([feed_df, crawled_df])


def title_partitioned_sink(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    title_key: str | None = None,
) -> DataFrame:
    """Write comments partitioned by title and read them back, optionally for a single title."""
    store = inputs.store(spark, data_dir, output, comment_store.TABLE)
    return read_comments(store, title_key).select(*COMMENT_COLUMNS)


def comments_insert_ignore(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run the feed load, returning the earliest row for each natural key not yet stored."""
    valid_df = feeds.select_valid_comments(
        feeds.conform_comments(_read_comment_feed(spark, data_dir))
    )
    existing_df = comment_store.add_lookup_keys(inputs.comments(spark, data_dir))
    return comment_store.filter_new_comments(
        valid_df, ["ingest_seq"], existing_df
    ).select(*valid_df.columns)


def load_comment_feed(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Append the feed's new comments to the store, and return them as stored."""
    store = inputs.store(spark, data_dir, output, comment_store.TABLE)
    with store.commit() as commit:
        feed_load.load_comments(commit, _read_comment_feed(spark, data_dir))
    added_df = read_comments(store).where(isnotnull("ingest_seq"))
    return added_df.select("ingest_seq", *COMMENT_COLUMNS)


def catalog_upsert(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Upsert the catalog feed by title, and return each title with its merge action."""
    store = inputs.store(spark, data_dir, output, catalog_store.TABLE)
    previous_catalog_df = read_catalog(store)
    with store.commit() as commit:
        feed_load.load_titles(commit, read_table(spark, data_dir, "title_feed"))
    return diff_catalogs(previous_catalog_df, read_catalog(store))


def ingest_catalog_pages(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Upsert titles from crawled pages, and return each title with its merge action."""
    store = inputs.store(spark, data_dir, output, catalog_store.TABLE)
    previous_catalog_df = read_catalog(store)
    parsed_df = materialize(
        pages.parse_pages(read_table(spark, data_dir, "video_pages"))
    )
    with store.commit() as commit:
        crawl_load.load_pages(commit, parsed_df)
    return diff_catalogs(previous_catalog_df, read_catalog(store))


def ingest_crawls(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    cover_prefix: str = pages.COVER_PREFIX,
) -> DataFrame:
    """Load the catalog, covers and comments from raw crawls, and return the added comments."""
    store = inputs.build_store_with_crawls(
        spark, data_dir, output, cover_prefix=cover_prefix
    )
    return (
        read_comments(store)
        .where(isnotnull("page_id"))
        .select(*COMMENT_COLUMNS, "page_id")
    )


def ingest_resume(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Run a partial crawl load, resume it from persisted state, and return per-episode totals."""
    store = inputs.build_store_with_crawls(
        spark, data_dir, output, waves=2, stop_after=1
    )
    store = inputs.build_store_with_crawls(spark, data_dir, store.root)
    stored_count = (col("comment_count") - col("added_count")).alias("stored_count")
    totals_df = summary_refresh.episode_totals(read_comments(store))
    return totals_df.select(
        *EPISODE_KEY_COLUMNS, stored_count, "added_count", "total_length"
    )


def recrawl_copy_audit(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load the crawls, then count comments duplicated across episodes or titles."""
    store = inputs.build_store_with_crawls(spark, data_dir, output)
    return copies.count_duplicates_by_origin(read_comments(store))


def refresh_episode_summary(
    spark: SparkSession, data_dir: str, output: str | None = None, batches: int = 2
) -> DataFrame:
    """Load the feed in batches, merging each into the stored per-episode summary."""
    store = inputs.store(spark, data_dir, output, comment_store.TABLE)
    summary_refresh.refresh_summary(store)
    feed_df = _read_comment_feed(spark, data_dir)
    for batch_predicate in build_range_predicates(feed_df, "ingest_seq", batches):
        with store.commit() as commit:
            feed_load.load_comments(commit, feed_df.where(batch_predicate))
        summary_refresh.refresh_summary(store)
    return summary_refresh.read_summary(store)
