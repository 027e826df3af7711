"""Reports on the catalog and its consistency with the comments."""

from pyspark.sql import DataFrame, SparkSession

from reelchatter.operators import catalog, search
from reelchatter.plans import inputs


def title_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each title's storage key, flagging collisions and invalid table names."""
    return catalog.title_keys(inputs.catalog(spark, data_dir))


def catalog_search_by_type(
    spark: SparkSession, data_dir: str, keyword: str = "第_季", genre: str = "动漫"
) -> DataFrame:
    """Run a wildcard search within one genre. Defaults to numbered seasons of animated titles."""
    return search.search(inputs.catalog(spark, data_dir), keyword, genre)


def title_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each title's comment volume, busiest episode, peak hour and most frequent comment."""
    return catalog.dashboard(
        inputs.catalog(spark, data_dir), inputs.comments(spark, data_dir)
    )


def catalog_store_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report orphaned comments, titles without comments, key collisions and missing episodes."""
    return catalog.store_audit(
        inputs.catalog(spark, data_dir), inputs.comments(spark, data_dir)
    )


def category_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return title count, comment count and mean comment length by genre and region.

    Includes subtotals and a grand total.
    """
    titles = inputs.catalog(spark, data_dir)
    return catalog.category_rollup(titles, inputs.comments(spark, data_dir))
