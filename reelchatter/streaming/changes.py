"""Stateful operators that turn a stream with duplicates into a changelog.

A duplicate comment can arrive at any time, so keys never expire. The state is one digest per key,
which ``runner.start`` keeps in RocksDB.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import base64, length, lit, sha2, struct, to_json, unhex
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from reelchatter.operators import feeds
from reelchatter.schemas import EPISODE_KEY_COLUMNS

_CHANGE_COLUMNS = ["title_key", "episode", "ingest_seq", "content", "weight"]
_CHANGE_SCHEMA = (
    "title_key string, episode int, ingest_seq bigint, content string, weight int"
)


def deduplicate_by_key(stream: DataFrame, key: str) -> DataFrame:
    """Keep one row per ``key``, from the first micro-batch that contains it."""
    return _deduplicate_before_shuffle(stream, key, key).dropDuplicates([key])


def deduplicate_comments(feed: DataFrame) -> DataFrame:
    """Return the title and posting time of each valid comment, deduplicated by natural key."""
    return deduplicate_by_key(
        _add_dedup_key(feed).select("key", "title_key", "create_time"), "key"
    ).drop("key")


def build_text_changelog(feed: DataFrame) -> DataFrame:
    """Build a changelog that tracks the text with the lowest ``ingest_seq`` per natural key.

    A ``weight`` of 1 inserts a text and -1 retracts one. A short text is fully contained in its
    key, so its first arrival is final. Only a long text can be superseded, by an earlier write with
    a different suffix, so only long texts are kept in state.
    """
    comments = _add_dedup_key(feed).select(
        "key", *EPISODE_KEY_COLUMNS, "ingest_seq", "content"
    )
    is_long = length("content") >= feeds.CONTENT_KEY_LENGTH
    short_text_changes = deduplicate_by_key(comments.where(~is_long), "key").withColumn(
        "weight", lit(1)
    )
    long_text_changes = (
        _deduplicate_before_shuffle(comments.where(is_long), "key", "ingest_seq")
        .groupBy(*EPISODE_KEY_COLUMNS, "key")
        .applyInPandasWithState(
            _track_first_write,
            _CHANGE_SCHEMA,
            "ingest_seq bigint, content string",
            "append",
            GroupStateTimeout.NoTimeout,
        )
    )
    return short_text_changes.select(*_CHANGE_COLUMNS).unionByName(long_text_changes)


def _add_dedup_key(feed: DataFrame) -> DataFrame:
    comments = feeds.with_content_key(
        feeds.select_valid_comments(feeds.conform_comments(feed))
    )
    digest = unhex(sha2(to_json(struct(*feeds.NATURAL_KEY)), 224))
    return comments.withColumn("key", base64(digest))


def _deduplicate_before_shuffle(stream: DataFrame, key: str, order: str) -> DataFrame:
    """Deduplicate map-side, which Spark's stateful operators do not do themselves."""
    return stream.mapInArrow(
        partial(_first_per_key, key=key, order=order), stream.schema
    )


def _first_per_key(
    batches: Iterator[pa.RecordBatch], key: str, order: str
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sorted_batch = batch.sort_by(order)
        _, first_indices = np.unique(
            sorted_batch[key].dictionary_encode().indices, return_index=True
        )
        yield sorted_batch.take(first_indices)


def _track_first_write(
    key: tuple, frames: Iterator[pd.DataFrame], state: GroupState
) -> Iterator[pd.DataFrame]:
    title_key, episode, _ = key
    earliest = min(
        min(zip(frame["ingest_seq"].tolist(), frame["content"])) for frame in frames
    )
    previous = state.getOption
    if previous is None or earliest[0] < previous[0]:
        state.update(earliest)
        changes = (
            [(*earliest, 1)] if previous is None else [(*previous, -1), (*earliest, 1)]
        )
        rows = [(title_key, episode, *change) for change in changes]
        yield pd.DataFrame(rows, columns=_CHANGE_COLUMNS)
