"""Validation and deduplication of raw crawl records before they are saved."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    greatest,
    isnull,
    length,
    lit,
    sha2,
    struct,
    substr,
    substring,
    to_json,
    unhex,
    when,
)

from reelchatter.functions.text import has_text, parse_strict_int
from reelchatter.schemas import CATALOG_FIELDS, MISSING_VALUE

# Character limits for the content prefix used in deduplication and for short catalog fields.
CONTENT_KEY_LENGTH = 255
MAX_FIELD_LENGTH = 255
SHORT_FIELDS = ("title", "type", "nation", "popularity", "update_time")

NATURAL_KEY = ("title_key", "episode", "time_offset", "create_time", "content_key")


def comment_reject_reason() -> Column:
    """Return the reject reason for a comment's parsed times and content, or null if valid."""
    return (
        when(isnull("time_offset"), "bad_time_offset")
        .when(isnull("create_time"), "bad_create_time")
        .when(isnull("content"), "no_content")
    )


def conform_comments(feed: DataFrame) -> DataFrame:
    """Parse both time columns and add ``reject_reason``, which is null for valid rows.

    The original values are preserved in ``raw_time_offset`` and ``raw_create_time``.
    """
    time_columns = ("time_offset", "create_time")
    reason = (
        when(~has_text("title_key"), "no_title_key")
        .when(isnull("episode"), "no_episode")
        .otherwise(comment_reject_reason())
    )
    return (
        feed.withColumnsRenamed({name: f"raw_{name}" for name in time_columns})
        .withColumns(
            {name: parse_strict_int(col(f"raw_{name}")) for name in time_columns}
        )
        .withColumn("reject_reason", reason)
    )


def select_valid_comments(conformed: DataFrame) -> DataFrame:
    """Return the valid rows from ``conform_comments``, with the column types used in storage."""
    return conformed.where(isnull("reject_reason")).select(
        "ingest_seq", "title_key", "episode", "time_offset", "create_time", "content"
    )


def filter_rejected(conformed: DataFrame) -> DataFrame:
    """Return the rows that have a ``reject_reason``."""
    return conformed.dropna(subset="reject_reason")


def exceeds_catalog_limit() -> Column:
    """Check whether the title or a short field exceeds the catalog's length limit."""
    return greatest(*(length(name) for name in SHORT_FIELDS)) > MAX_FIELD_LENGTH


def conform_titles(feed: DataFrame) -> DataFrame:
    """Add ``reject_reason`` and fill missing catalog fields in valid rows with a placeholder."""
    reason = when(~has_text("title"), "no_title").when(
        exceeds_catalog_limit(), "too_long"
    )
    is_valid = isnull("reject_reason")
    return feed.withColumn("reject_reason", reason).withColumns(
        {
            name: when(is_valid & ~has_text(name), MISSING_VALUE).otherwise(col(name))
            for name in CATALOG_FIELDS
        }
    )


def with_content_key(comments: DataFrame) -> DataFrame:
    """Add ``content_key``, the content prefix used as the last column of ``NATURAL_KEY``."""
    return comments.withColumn(
        "content_key", substring("content", 1, CONTENT_KEY_LENGTH)
    )


def key_digest(key: Sequence[str] = NATURAL_KEY) -> Column:
    """Hash the key columns into a surrogate key, using SHA-256 truncated to 128 bits."""
    return substring(unhex(sha2(to_json(struct(*key)), 256)), 1, 16)


def deduplicate_comments(comments: DataFrame, order: Sequence[str]) -> DataFrame:
    """Keep the first comment by ``order`` for each natural key, preserving its full content."""
    order = [name for name in order if name not in NATURAL_KEY]
    # The key already contains the content prefix, so only the suffix is shuffled alongside it.
    content_suffix = substr("content", lit(CONTENT_KEY_LENGTH + 1)).alias("rest")
    return (
        with_content_key(comments)
        .groupBy(*NATURAL_KEY)
        .agg(F.min(struct(*order, content_suffix)).alias("first"))
        .select(*NATURAL_KEY, "first.*")
        .withColumn("content", concat("content_key", "rest"))
        .drop("rest")
    )
