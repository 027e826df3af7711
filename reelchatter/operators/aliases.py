"""Group titles whose comments overlap because they share videos or a storage key."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, lit

from reelchatter.functions.text import has_text, storage_key
from reelchatter.operators import pages
from reelchatter.operators.components import connected_components
from reelchatter.operators.joins import skew_join
from reelchatter.scratch import materialize


def find_alias_groups(parsed: DataFrame) -> DataFrame:
    """Return each accepted title's ``group_title`` (the group's minimum title) and ``group_size``.

    Titles that share a video or storage key are linked to their minimum title rather than pairwise.
    """
    accepted = materialize(
        parsed.where(pages.is_accepted()).select("title", "video_ids")
    )
    videos = accepted.select("title", lit("video").alias("kind"), explode("video_ids"))
    keys = accepted.select(
        "title", lit("key").alias("kind"), storage_key("title").alias("item")
    )
    title_items = keys.where(has_text("item")).union(videos).distinct()
    min_titles = title_items.groupBy("kind", "item").agg(F.min("title").alias("root"))
    edges = skew_join(title_items, min_titles, ["kind", "item"], ["title"])

    components = connected_components(edges.select(col("title").alias("node"), "root"))
    groups = (
        accepted.select(col("title").alias("node"), col("title").alias("root"))
        .unionByName(components)
        .groupBy(col("node").alias("title"))
        .agg(F.min("root").alias("group_title"))
    )
    group_sizes = groups.groupBy("group_title").agg(count("*").alias("group_size"))
    return skew_join(groups, group_sizes, ["group_title"], ["title"]).select(
        "title", "group_title", "group_size"
    )
