"""End-to-end crawl load: raw pages and segment payloads into the catalog, covers and comments."""

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from reelchatter import schemas
from reelchatter.operators import feeds, pages, segments
from reelchatter.operators.joins import semi_join_keys, union_by_name
from reelchatter.operators.ordering import build_range_predicates
from reelchatter.parallel import run_concurrently
from reelchatter.scratch import discarding_steps, materialize
from reelchatter.sources import catalog_store, comment_store
from reelchatter.sources.dataset import Commit, Dataset

COVERS = "covers"
REJECTED_PAGES = "rejected_pages"
REJECTED_PAYLOADS = "rejected_payloads"
REJECTED_ENTRIES = "rejected_entries"
LOADED_PAGES = "loaded_pages"
LOADED_CRAWLS = "loaded_crawls"

_PAGE_SCHEMA = "page_id bigint, status string, title string, video_ids array<string>"
_COVER_SCHEMA = "title string, page_id bigint, cover_url string, file_name string"


class CrawlReport(NamedTuple):
    """Counts for one run, and whether all landed crawls are now loaded."""

    titles_written: int
    crawls_loaded: int
    comments_added: int
    finished: bool


def load_crawls(
    spark: SparkSession,
    pages_path: str,
    segments_path: str,
    store_path: str,
    cover_prefix: str = pages.COVER_PREFIX,
    waves: int = 1,
    stop_after: int | None = None,
) -> CrawlReport:
    """Load landed crawls into the store, creating it if absent.

    New pages are committed first. Comments are then committed in crawl order, in up to ``waves``
    batches, each with a checkpoint of the crawls it completes. A run that fails, or stops early
    because of ``stop_after``, can be resumed by calling this again. Pages are parsed only once. A
    checkpointed crawl's payloads are reparsed only if more of them have landed since.
    """
    store = Dataset(spark, store_path)
    raw_pages = spark.read.schema(schemas.PAGES).parquet(pages_path)
    raw_segments = spark.read.schema(schemas.SEGMENTS).parquet(segments_path)

    with discarding_steps(spark):
        titles_written = _load_new_pages(store, raw_pages, cover_prefix)
        parsed_pages = store.read(LOADED_PAGES, _PAGE_SCHEMA)
        pending = materialize(_find_pending_crawls(store, raw_segments, parsed_pages))
        # Earlier crawls must be committed first, because the first write of a comment wins.
        wave_predicates = build_range_predicates(pending, "page_id", waves)
        wave_counts = []
        for predicate in wave_predicates[:stop_after]:
            with discarding_steps(spark):
                wave_inputs = (
                    df.where(predicate) for df in (pending, raw_segments, parsed_pages)
                )
                wave_counts.append(_load_wave(store, *wave_inputs))
    return CrawlReport(
        titles_written=titles_written,
        crawls_loaded=sum(crawl_count for crawl_count, _ in wave_counts),
        comments_added=sum(comment_count for _, comment_count in wave_counts),
        finished=len(wave_counts) == len(wave_predicates),
    )


def _load_new_pages(store: Dataset, raw_pages: DataFrame, cover_prefix: str) -> int:
    """Commit new pages' catalog rows, covers and video lists. Return the written title count."""
    if LOADED_PAGES in store.parts:
        loaded_pages = store.read(LOADED_PAGES, _PAGE_SCHEMA)
        new_page_ids = raw_pages.select("page_id").join(loaded_pages, "page_id", "anti")
        if new_page_ids.isEmpty():
            return 0
        raw_pages = semi_join_keys(raw_pages, new_page_ids, ["page_id"])
    parsed = materialize(pages.parse_pages(raw_pages, cover_prefix))
    with store.commit() as commit:
        titles_written, _, _ = run_concurrently(
            store.spark,
            lambda: load_pages(commit, parsed),
            lambda: _update_covers(commit, parsed),
            lambda: commit.append(
                LOADED_PAGES, parsed.select(*pages.VIDEO_LIST_COLUMNS)
            ),
        )
    return titles_written


def _load_wave(
    store: Dataset, crawls: DataFrame, raw_segments: DataFrame, parsed_pages: DataFrame
) -> tuple[int, int]:
    """Commit the comments for one wave of crawls. Return the crawl and added comment counts."""
    parsed = materialize(
        segments.parse_segments(
            semi_join_keys(raw_segments, crawls.select("page_id"), ["fetch_id"])
        )
    )
    comments = segments.comments(parsed, pages.episodes(parsed_pages))
    with store.commit() as commit:
        crawls_loaded, comments_added, _ = run_concurrently(
            store.spark,
            lambda: commit.append(LOADED_CRAWLS, crawls),
            lambda: comment_store.append_new_comments(
                commit, comments, segments.CRAWL_ORDER
            ),
            lambda: quarantine_segments(commit, parsed),
        )
    return crawls_loaded, comments_added


def load_pages(commit: Commit, parsed: DataFrame) -> int:
    """Upsert accepted pages into the catalog, quarantine the rest and count the titles written."""
    rejected = parsed.where(~pages.is_accepted()).select(
        "page_id", col("status").alias("reject_reason")
    )
    commit.append_missing(REJECTED_PAGES, rejected, ["page_id"])
    return catalog_store.upsert_catalog(
        commit, parsed.where(pages.is_accepted()), "page_id"
    )


def quarantine_segments(commit: Commit, parsed: DataFrame) -> None:
    """Quarantine unreadable payloads and invalid entries with their raw data and reject reasons."""
    commit.append_missing(REJECTED_PAYLOADS, segments.unreadable(parsed), ["fetch_id"])
    invalid = feeds.filter_rejected(segments.flatten(parsed)).select(
        "fetch_id",
        "position",
        *schemas.VIDEO_KEY_COLUMNS,
        "segment_index",
        "raw.*",
        "reject_reason"
    )
    commit.append_missing(REJECTED_ENTRIES, invalid, ["fetch_id", "position"])


def _update_covers(commit: Commit, parsed: DataFrame) -> None:
    stored = commit.dataset.read(COVERS, _COVER_SCHEMA)
    merged = pages.covers(union_by_name([stored, parsed]))
    if COVERS not in commit.parts or not merged.subtract(stored).isEmpty():
        commit.replace(COVERS, merged)


def _find_pending_crawls(
    store: Dataset, raw_segments: DataFrame, parsed_pages: DataFrame
) -> DataFrame:
    """Return crawls that are new or have changed since they were loaded. Reads no payloads."""
    state = (
        raw_segments.groupBy("page_id")
        .agg(count("*").alias("fetch_count"), F.max("fetch_id").alias("last_fetch_id"))
        .join(parsed_pages.select("page_id", "status"), "page_id", "left")
        .fillna("no_page", ["status"])
    )
    return state.join(store.read(LOADED_CRAWLS, state.schema), state.columns, "anti")
