"""Streaming ingestion into the store.

None of these queries uses a watermark. Crawls return comments in playback order, so one posted
months ago is normal and must not be dropped as late data. Rows are deduplicated against the store.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import concat, isnotnull, isnull, lit, when
from pyspark.sql.streaming import StreamingQuery

from reelchatter.functions.text import has_text
from reelchatter.jobs import crawl_load, feed_load
from reelchatter.operators import pages, segments
from reelchatter.operators.joins import semi_join_keys, skew_join, union_by_name
from reelchatter.parallel import run_concurrently
from reelchatter.schemas import VIDEO_KEY_COLUMNS
from reelchatter.scratch import materialize
from reelchatter.sources import comment_store
from reelchatter.sources.dataset import Commit, Dataset
from reelchatter.streaming.runner import start

KNOWN_PAGES = "known_pages"
WAITING_SEGMENTS = "waiting_segments"
ORPHANED_SEGMENTS = "orphaned_segments"

_FETCH_SCHEMA = "fetch_id bigint, page_id bigint, video_code string, segment_index int"


def ingest_comments(
    feed: DataFrame, store_path: str, interval: str | None = None
) -> StreamingQuery:
    """Append a stream of raw comment rows to the store, deduplicated by natural key."""
    return start(feed, store_path, "comment_ingest", feed_load.load_comments, interval)


def ingest_titles(
    feed: DataFrame, store_path: str, interval: str | None = None
) -> StreamingQuery:
    """Upsert a stream of rows into the catalog. Rows may arrive out of order."""
    return start(feed, store_path, "catalog_upsert", feed_load.load_titles, interval)


def ingest_crawls(
    landed_pages: DataFrame,
    landed_segments: DataFrame,
    store_path: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Join streaming segments to their pages, in either arrival order, and store their comments.

    A stream-stream join without a watermark would keep every payload in state indefinitely. Here
    only segments still waiting for their page are buffered. There is no cutoff at an empty
    segment, since later segments may already have been stored by the time it arrives.
    """
    video_lists = pages.parse_pages(landed_pages).select(*pages.VIDEO_LIST_COLUMNS)
    pages_and_segments = union_by_name(
        [video_lists, segments.parse_segments(landed_segments)]
    )
    return start(
        pages_and_segments, store_path, "crawl_ingest", _attach_segments, interval
    )


def read_unmatched_segments(store: Dataset) -> DataFrame:
    """Return the fetches whose comments could not be stored, each with a ``reason``."""
    waiting = _filter_missing_page(
        store.read(WAITING_SEGMENTS, _FETCH_SCHEMA),
        store.read(KNOWN_PAGES, "page_id bigint"),
    ).withColumn("reason", lit("no_page_yet"))
    orphaned = store.read(ORPHANED_SEGMENTS, f"{_FETCH_SCHEMA}, reason string")
    return waiting.distinct().unionByName(orphaned)


def _attach_segments(commit: Commit, batch: DataFrame) -> None:
    """Join segments to their pages and store their comments for one micro-batch.

    Waiting segments are append-only and are reprocessed when their page arrives.
    """
    store = commit.dataset
    new_pages = batch.where(isnull("fetch_id")).select(*pages.VIDEO_LIST_COLUMNS)
    new_segments = batch.where(isnotnull("fetch_id")).drop(
        "status", "title", "video_ids"
    )
    buffered_segments = store.read(WAITING_SEGMENTS, new_segments.schema)
    candidate_segments = new_segments.unionByName(
        semi_join_keys(buffered_segments, new_pages.select("page_id"), ["fetch_id"])
    )
    all_pages = new_pages.unionByName(store.read(KNOWN_PAGES, new_pages.schema))
    matched_pages = materialize(
        semi_join_keys(all_pages, batch.select("page_id"), ["page_id"]).distinct()
    )
    waiting = _filter_missing_page(new_segments, matched_pages)

    def drop_matched_segments(merged: DataFrame) -> DataFrame:
        return _filter_missing_page(merged, all_pages).hint("rebalance")

    comments = segments.comments(
        candidate_segments, pages.episodes(matched_pages), stop_at_empty=False
    )
    run_concurrently(
        store.spark,
        lambda: comment_store.append_new_comments(
            commit, comments, segments.CRAWL_ORDER
        ),
        lambda: commit.append(KNOWN_PAGES, new_pages),
        lambda: commit.append(WAITING_SEGMENTS, waiting, merge=drop_matched_segments),
        lambda: commit.append_missing(
            ORPHANED_SEGMENTS,
            _find_orphaned_fetches(candidate_segments, matched_pages),
            ["fetch_id"],
        ),
        lambda: crawl_load.quarantine_segments(commit, new_segments),
    )


def _filter_missing_page(fetches: DataFrame, known_pages: DataFrame) -> DataFrame:
    unmatched = skew_join(
        fetches, known_pages.select("page_id"), ["page_id"], ["fetch_id"], "anti"
    )
    return unmatched.select(*fetches.columns)


def _find_orphaned_fetches(
    candidate_segments: DataFrame, matched_pages: DataFrame
) -> DataFrame:
    """Return the fetches whose page has arrived but does not map them to a title."""
    fetches = candidate_segments.select("fetch_id", *VIDEO_KEY_COLUMNS, "segment_index")
    statuses = matched_pages.select("page_id", "status")
    videos = pages.episodes(matched_pages).select(*VIDEO_KEY_COLUMNS, "title_key")
    reason = (
        when(~pages.is_accepted(), concat(lit("page_"), "status"))
        .when(isnull("title_key"), "video_not_listed")
        .otherwise("no_title_key")
    )
    fetches_with_status = skew_join(fetches, statuses, ["page_id"], ["fetch_id"])
    return (
        skew_join(fetches_with_status, videos, VIDEO_KEY_COLUMNS, ["fetch_id"], "left")
        .where(~has_text("title_key"))
        .select(*fetches.columns, reason.alias("reason"))
    )
