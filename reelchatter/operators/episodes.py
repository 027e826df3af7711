"""Comment statistics and scope filters for episodes and titles."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    bit_get,
    bit_or,
    col,
    collect_list,
    count,
    explode,
    expr,
    length,
    lit,
    shiftright,
    sort_array,
    when,
)

from reelchatter.operators.joins import semi_join_keys, lookup_join
from reelchatter.schemas import ALL_EPISODES, EPISODE_KEY_COLUMNS, TITLE_KEY_COLUMNS
from reelchatter.scratch import materialize

SCOPE_KEY = ("title_key", "scope")

MAX_UNPACKED_SCOPES = 50_000

# Sentinel for a title-level scope, outside the range of 32-bit episode numbers.
_ALL_EPISODES_ID = 2**32


def summary(
    comments: DataFrame, group_cols: Sequence[str] = EPISODE_KEY_COLUMNS
) -> DataFrame:
    """Compute ``comment_count`` and ``avg_length`` (in characters) per group in a single scan."""
    return comments.groupBy(*group_cols).agg(
        count("*").alias("comment_count"), avg(length("content")).alias("avg_length")
    )


def episode_lists(comments: DataFrame) -> DataFrame:
    """Return each title's ``episodes`` that have comments, in ascending order."""
    return (
        comments.select(*EPISODE_KEY_COLUMNS)
        .distinct()
        .groupBy(*TITLE_KEY_COLUMNS)
        .agg(sort_array(collect_list("episode")).alias("episodes"))
    )


def length_histogram(
    comments: DataFrame, group_cols: Sequence[str] = TITLE_KEY_COLUMNS
) -> DataFrame:
    """Count comments by ``content_length`` and add the ``cumulative_share`` within each group."""
    counts = comments.groupBy(
        *group_cols, length("content").alias("content_length")
    ).agg(count("*").alias("comment_count"))
    window = Window.partitionBy(*group_cols)
    cumulative_count = F.sum("comment_count").over(window.orderBy("content_length"))
    return counts.withColumn(
        "cumulative_share", cumulative_count / F.sum("comment_count").over(window)
    )


def explode_scopes(df: DataFrame) -> DataFrame:
    """Emit each row twice: once with its episode number as ``scope`` and once with ``"all"``.

    Grouping by ``SCOPE_KEY`` then aggregates at both episode and title level in one pass.
    """
    scopes = array(col("episode").cast("string"), lit(ALL_EPISODES))
    return df.withColumn("scope", explode(scopes))


def filter_comments_by_scopes(comments: DataFrame, scopes: DataFrame) -> DataFrame:
    """Return the comments that match any episode or title in ``scopes``, without duplicating them."""
    is_title_scope = col("scope") == ALL_EPISODES
    disjoint_scopes = (
        scopes.select(*SCOPE_KEY)
        .distinct()
        .withColumn(
            "wholly", F.max(is_title_scope).over(Window.partitionBy(*TITLE_KEY_COLUMNS))
        )
        .where(is_title_scope == col("wholly"))
    )
    return semi_join_scopes(explode_scopes(comments), disjoint_scopes).select(
        *comments.columns
    )


def semi_join_scopes(
    df: DataFrame, scopes: DataFrame, salt_cols: Sequence[str] = ("id",)
) -> DataFrame:
    """Return the rows of ``df`` whose ``SCOPE_KEY`` is in ``scopes``.

    Large scope sets are packed into bitmaps of 64 consecutive episodes each, so that millions of
    scopes can still be broadcast, avoiding a shuffle of ``df``.
    """
    if scopes.count() <= MAX_UNPACKED_SCOPES:
        return semi_join_keys(df, scopes.select(*SCOPE_KEY), salt_cols)
    is_title_scope = col("scope") == ALL_EPISODES
    episode = col("scope").try_cast("int")
    scope_id = when(is_title_scope, _ALL_EPISODES_ID).otherwise(episode)
    bitmap_columns = {
        "_block": shiftright(scope_id, 6),
        "_bit": scope_id.bitwiseAND(63).cast("int"),
    }
    join_keys = [*TITLE_KEY_COLUMNS, "_block"]
    bitmaps = materialize(
        scopes.where(is_title_scope | (episode.cast("string") == col("scope")))
        .withColumns(bitmap_columns)
        .groupBy(*join_keys)
        .agg(bit_or(expr("shiftleft(1L, _bit)")).alias("_bits"))
    )
    joined = lookup_join(df.withColumns(bitmap_columns), bitmaps, join_keys, salt_cols)
    return joined.where(bit_get("_bits", "_bit") == 1).select(*df.columns)
