"""Comment volume, length and cardinality metrics per episode and title."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import to_json

from reelchatter.operators import episodes, fingerprints, sketches
from reelchatter.plans import inputs
from reelchatter.scratch import new_scratch_path
from reelchatter.sources import exports


def episode_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the comment count and mean comment length per episode."""
    return episodes.summary(inputs.comments(spark, data_dir))


def episode_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count comments per episode without reading the comment text."""
    return episode_summary(spark, data_dir).drop("avg_length")


def episode_avg_length(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each episode's mean comment length in characters."""
    return episode_summary(spark, data_dir).drop("comment_count")


def episode_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each title's episodes that have comments."""
    return episodes.episode_lists(inputs.comments(spark, data_dir))


def episode_counts_export(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Export each title's episode counts as JSON records, and read them back."""
    return _export_json_records(
        episode_counts(spark, data_dir), exports.EPISODE_COUNT_FIELDS, output
    )


def json_records_export(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Export each title's episode summaries with public field names, and read the values back."""
    summaries_df = episode_summary(spark, data_dir)
    return _export_json_records(
        summaries_df, exports.EPISODE_SUMMARY_FIELDS, output
    ).drop("record")


def _export_json_records(
    df: DataFrame, field_mapping: dict[str, str], output: str | None
) -> DataFrame:
    path = output or new_scratch_path(df.sparkSession, "episode-export")
    exported_df = exports.export_by_title(
        df, path, exports.public_record(field_mapping), ["episode"]
    )
    value_columns = exports.record_values(field_mapping)
    return exported_df.select(
        "title_key", *value_columns, to_json("record").alias("record")
    )


def comment_length_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the full distribution of comment lengths per title."""
    return episodes.length_histogram(inputs.comments(spark, data_dir))


def corpus_fingerprint(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute an MD5 hash of each episode's texts in ID order to detect stale stored results."""
    return fingerprints.ordered_fingerprints(inputs.comments(spark, data_dir))


def set_fingerprint(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute an order-independent fingerprint per episode, so large ones can span partitions."""
    return fingerprints.set_fingerprints(inputs.texts(spark, data_dir))


def approx_distinct_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct comment texts per title and month, and overall."""
    return sketches.estimate_distinct_texts_per_month(inputs.comments(spark, data_dir))


def approx_frequent_comments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return texts that make up more than 0.1% of all comments, with estimated counts."""
    return sketches.find_frequent_texts(inputs.comments(spark, data_dir))
