"""Detect comments duplicated across episodes after a video list shifted or a title was renamed."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from reelchatter.operators.feeds import key_digest, with_content_key
from reelchatter.operators.joins import lookup_join
from reelchatter.schemas import EPISODE_KEY_COLUMNS
from reelchatter.scratch import materialize

_DUPLICATE_KEY = ("time_offset", "create_time", "content_key")
_ORIGIN_KEY = ("original_key", "original_episode")


def count_duplicates_by_origin(comments: DataFrame) -> DataFrame:
    """Compute ``copy_count`` and ``copy_share`` for each pair of episode and origin episode.

    Comments are duplicates if their natural keys match, ignoring title and episode. The one with
    the lowest id was stored first and is the original. Only digests are shuffled, not comment text.
    """
    digest = key_digest(_DUPLICATE_KEY).alias("posting")
    digests = with_content_key(comments).select("id", *EPISODE_KEY_COLUMNS, digest)
    duplicate_groups = materialize(
        digests.groupBy("posting")
        .agg(F.min("id").alias("original_id"), count("*").alias("stored"))
        .where(col("stored") > 1)
    )
    group_members = materialize(
        lookup_join(digests, duplicate_groups, ["posting"], ["id"]).drop("posting")
    )
    is_original = col("id") == col("original_id")
    originals = (
        group_members.where(is_original)
        .select("id", *EPISODE_KEY_COLUMNS)
        .toDF("original_id", *_ORIGIN_KEY)
    )
    comment_counts = comments.groupBy(*EPISODE_KEY_COLUMNS).agg(
        count("*").alias("comment_count")
    )
    return (
        lookup_join(
            group_members.where(~is_original), originals, ["original_id"], ["id"]
        )
        .groupBy(*EPISODE_KEY_COLUMNS, *_ORIGIN_KEY)
        .agg(count("*").alias("copy_count"))
        .join(comment_counts, list(EPISODE_KEY_COLUMNS))
        .withColumn("copy_share", col("copy_count") / col("comment_count"))
    )
