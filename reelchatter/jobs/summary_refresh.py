"""A materialized per-episode summary, refreshed incrementally from the comment store."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, length

from reelchatter.schemas import EPISODE_KEY_COLUMNS
from reelchatter.sources import comment_store
from reelchatter.sources.dataset import Dataset
from reelchatter.sources.rolling import RollingTable

SUMMARY = RollingTable(
    "episode_summary",
    "title_key string, episode int, comment_count bigint, added_count bigint, total_length bigint",
    EPISODE_KEY_COLUMNS,
    {"comment_count": F.sum, "added_count": F.sum, "total_length": F.sum},
)

_LAST_SUMMARISED_ID_KEY = "summarised_comment_id"


def episode_totals(stored_comments: DataFrame) -> DataFrame:
    """Aggregate per episode: comment count, count added since the import, and total length."""
    return stored_comments.groupBy(*EPISODE_KEY_COLUMNS).agg(
        count("*").alias("comment_count"),
        count(coalesce("page_id", "ingest_seq")).alias("added_count"),
        F.sum(length("content")).alias("total_length"),
    )


def refresh_summary(store: Dataset) -> None:
    """Merge in the comments stored since the last refresh; the first refresh reads all of them.

    Ids increase monotonically, and the highest processed id is committed with the summary as a
    watermark. This prevents double counting and lets id statistics prune files from earlier loads.
    """
    watermark = store.notes.get(_LAST_SUMMARISED_ID_KEY)
    max_id = comment_store.get_max_id(store)
    if watermark == max_id:
        return
    comments = comment_store.read_comments(store)
    if watermark is not None:
        comments = comments.where(col("id") > watermark)
    with store.commit() as commit:
        SUMMARY.add(commit, episode_totals(comments))
        commit.notes[_LAST_SUMMARISED_ID_KEY] = max_id


def read_summary(store: Dataset) -> DataFrame:
    """Read per-episode ``comment_count``, ``added_count`` and ``avg_length`` as last refreshed."""
    avg_length = col("total_length") / col("comment_count")
    return SUMMARY.read(store).withColumn("avg_length", avg_length).drop("total_length")
