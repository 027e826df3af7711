"""The append-only comment table of a dataset, bucketed by title and unique on its natural key.

Titles are hashed into a fixed number of partitions, and each file in a partition holds a range of
titles. This lets single-title reads skip other titles, spreads a skewed title's writes across many
tasks, and keeps the number and names of partitions independent of the titles.

Each comment is stored with a digest of its natural key, so loads can deduplicate against the table
without reading any stored text.
"""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    lit,
    pmod,
    raise_error,
    xxhash64,
)

from reelchatter import schemas
from reelchatter.functions.columns import isin_literals
from reelchatter.operators.feeds import (
    deduplicate_comments,
    key_digest,
    with_content_key,
)
from reelchatter.operators.ordering import number_rows
from reelchatter.scratch import materialize
from reelchatter.sources.dataset import Commit, Dataset

TABLE = "comments"
TITLE_BUCKETS = 16
MAX_BROADCAST_HASHES = 2_000_000
MAX_FILTER_EPISODES = 50_000

# Provenance columns for crawled and feed comments. Both are null for imported comments.
_ORIGINS = ("page_id", "ingest_seq")
_LOOKUP_KEYS = ("episode_hash", "key_digest", "title_bucket")
_SCHEMA = (
    f"{schemas.COMMENTS}, page_id bigint, ingest_seq bigint, "
    "episode_hash bigint, key_digest binary, title_bucket int"
)
_HIGHEST_ID = "highest_comment_id"
_BUCKETS = "title_buckets"
_HAS_LOOKUP_KEYS = "comments_have_lookup_keys"


def title_bucket(title_key: Column, buckets: int = TITLE_BUCKETS) -> Column:
    """Return the hash bucket for a title."""
    return pmod(xxhash64(title_key), buckets).cast("int")


def get_max_id(store: Dataset) -> int:
    """Return the maximum comment id, or 0 for an empty store. Ids increase monotonically."""
    return store.notes.get(_HIGHEST_ID, 0)


def set_title_buckets(store: Dataset, buckets: int) -> None:
    """Set the bucket count for all load types. It cannot change once the table exists."""
    if buckets < 1 or (TABLE in store.parts and buckets != store.notes[_BUCKETS]):
        raise ValueError(f"{store.root} cannot have {buckets} folders")
    with store.commit() as commit:
        commit.notes[_BUCKETS] = buckets


def read_comments(store: Dataset, title_key: str | None = None) -> DataFrame:
    """Read the stored comments, optionally filtered to one title."""
    comments = store.read(TABLE, _SCHEMA)
    if title_key is not None:
        bucket = title_bucket(lit(title_key), store.notes.get(_BUCKETS, TITLE_BUCKETS))
        comments = comments.where(col("title_bucket") == bucket)
        comments = comments.where(col("title_key") == title_key)
    return comments.drop(*_LOOKUP_KEYS)


def import_comments(commit: Commit, comments: DataFrame) -> int:
    """Initialize the table from comments that already have ids and return the row count."""
    if TABLE in commit.parts:
        raise ValueError(f"{commit.dataset.root} has comments already")
    commit.notes[_HIGHEST_ID] = comments.agg(F.max("id")).first()[0] or 0
    return _append(commit, comments)


def append_new_comments(
    commit: Commit, candidates: DataFrame, order: Sequence[str]
) -> int:
    """Append candidates with a new natural key, once per commit, and return the number appended.

    Keeps the first row per key according to ``order`` and assigns increasing ids in that order.
    """
    store = commit.dataset
    if commit.parts.get(TABLE) != store.parts.get(TABLE):
        raise ValueError("a commit can add only one batch of comments")
    buckets = store.notes.get(_BUCKETS, TITLE_BUCKETS)
    stored = store.read(TABLE, _SCHEMA)
    if not store.notes.get(_HAS_LOOKUP_KEYS):
        stored = add_lookup_keys(stored, buckets)
    new_comments = filter_new_comments(candidates, order, stored, buckets)
    numbered = number_rows(new_comments, order, "id", first=get_max_id(store) + 1)
    commit.notes[_HIGHEST_ID] = get_max_id(store) + numbered.size
    return _append(commit, numbered.rows)


def add_lookup_keys(comments: DataFrame, buckets: int = TITLE_BUCKETS) -> DataFrame:
    """Add the columns that ``filter_new_comments`` uses to look up stored rows."""
    episode_hash = xxhash64("title_key", col("episode").cast("int"))
    key_exprs = episode_hash, key_digest(), title_bucket(col("title_key"), buckets)
    keyed_df = with_content_key(comments).withColumns(
        dict(zip(_LOOKUP_KEYS, key_exprs))
    )
    return keyed_df.drop("content_key")


def filter_new_comments(
    candidates: DataFrame,
    order: Sequence[str],
    stored: DataFrame,
    buckets: int = TITLE_BUCKETS,
) -> DataFrame:
    """Return the first candidate by ``order`` for each natural key not already in ``stored``.

    Only digests are compared. For a small batch, its digests are broadcast to find the stored
    duplicates, so the rest of the table is not shuffled.
    """
    batch = materialize(
        add_lookup_keys(deduplicate_comments(candidates, order), buckets)
    )
    return batch.join(possible_twins(stored, batch), "key_digest", "anti").drop(
        *_LOOKUP_KEYS
    )


def possible_twins(stored: DataFrame, batch: DataFrame) -> DataFrame:
    """Return stored digests that may match the batch, pruned by bucket, episode and posting time.

    These filters follow the file sort order, which enables data skipping. A batch with more than
    ``MAX_FILTER_EPISODES`` episodes is treated as a bulk load and is not filtered by episode.
    """
    agg_exprs = F.min("create_time"), F.max("create_time"), count("*")
    filter_cols = ["title_bucket", "episode_hash"]
    batch_stats = (
        batch.groupBy(*filter_cols).agg(*agg_exprs).take(MAX_FILTER_EPISODES + 1)
    )
    if not batch_stats:
        return batch.select("key_digest")
    if len(batch_stats) > MAX_FILTER_EPISODES:
        filter_cols = ["title_bucket"]
        batch_stats = batch.groupBy(*filter_cols).agg(*agg_exprs).collect()
    *filter_values, min_times, max_times, row_counts = zip(*batch_stats)
    stored = stored.where(col("create_time").between(min(min_times), max(max_times)))
    for name, values in zip(filter_cols, filter_values):
        stored = stored.where(isin_literals(name, set(values)))
    if sum(row_counts) <= MAX_BROADCAST_HASHES:
        stored = stored.join(
            broadcast(batch.select("key_digest")), "key_digest", "semi"
        )
    return stored.select("key_digest")


def _append(commit: Commit, comments: DataFrame) -> int:
    # For a table created without lookup keys, the keys are computed on demand.
    commit.notes.setdefault(_HAS_LOOKUP_KEYS, TABLE not in commit.parts)
    layout = partial(
        _to_storage_layout, buckets=commit.notes.setdefault(_BUCKETS, TITLE_BUCKETS)
    )
    return commit.append(TABLE, layout(comments), ["title_bucket"], merge=layout)


def _to_storage_layout(comments: DataFrame, buckets: int) -> DataFrame:
    """Apply the storage schema and sort order. A null in a required column fails the write."""
    required_cols = [
        coalesce(name, raise_error(f"a stored comment needs a {name}")).alias(name)
        for name in schemas.COMMENT_COLUMNS
    ]
    origin_cols = [
        (col(name) if name in comments.columns else lit(None))
        .cast("bigint")
        .alias(name)
        for name in _ORIGINS
    ]
    bucket = title_bucket(col("title_key"), buckets)
    sort_cols = ["title_bucket", "title_key", "episode", "create_time", "id"]
    df = comments.select(*required_cols, *origin_cols, bucket.alias("title_bucket"))
    keyed_df = add_lookup_keys(
        df.repartitionByRange(*sort_cols).drop("title_bucket"), buckets
    )
    return keyed_df.sortWithinPartitions(*sort_cols)
