"""Comment sentiment analysis using the supplied sequence model."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, least, lit, size

from reelchatter.jobs.report_cache import refresh_reports
from reelchatter.jobs.sentiment_reporting import export_reports
from reelchatter.operators import filters, sentiment
from reelchatter.operators.encoding import (
    TRAINING_LENGTH,
    CharacterEncoder,
    pad_or_truncate,
)
from reelchatter.operators.sequence_model import get_model_vocabulary
from reelchatter.plans import inputs
from reelchatter.schemas import EPISODE_KEY_COLUMNS, TITLE_KEY_COLUMNS
from reelchatter.scratch import new_scratch_path
from reelchatter.sources.tables import read_table


def _score_comments(spark: SparkSession, data_dir: str) -> DataFrame:
    return inputs.model(spark, data_dir).classify(inputs.comments(spark, data_dir))


def _build_encoder(spark: SparkSession, data_dir: str) -> CharacterEncoder:
    return CharacterEncoder(
        get_model_vocabulary(read_table(spark, data_dir, "sentiment_weights"))
    )


def sentiment_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the non-empty comment texts used to compute sentiment shares."""
    return filters.filter_non_empty_content(inputs.comments(spark, data_dir)).select(
        "id", "content"
    )


def encode_chars_serve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each comment's last 100 in-vocabulary characters as a left-padded ID sequence."""
    char_ids = _build_encoder(spark, data_dir).for_serving("content")
    return inputs.comments(spark, data_dir).select("id", char_ids.alias("char_ids"))


def encode_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each comment's last 180 tokens as a right-padded ID sequence, using 0 for unknowns."""
    tokenized_df = inputs.tokenizer(spark, data_dir).with_tokens(
        inputs.texts(spark, data_dir)
    )
    token_ids = _build_encoder(spark, data_dir).tokens("tokens")
    return tokenized_df.select("id", token_ids.alias("ids")).select(
        "id",
        pad_or_truncate(col("ids"), TRAINING_LENGTH).alias("word_ids"),
        least(size("ids"), lit(TRAINING_LENGTH)).alias("token_count"),
    )


def score_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each comment's predicted class and positive-class probability."""
    scored_df = inputs.load_sequence_model(spark, data_dir).score(
        inputs.comments(spark, data_dir)
    )
    return scored_df.select("id", "sentiment", "positive_probability")


def sentiment_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count positive, negative and unknown comments per title."""
    return sentiment.class_counts(_score_comments(spark, data_dir))


def sentiment_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the shares of positive and negative comments per title."""
    return sentiment.class_ratios(_score_comments(spark, data_dir), TITLE_KEY_COLUMNS)


def top_comments_by_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each title's 20 most frequent positive and negative comments, with their counts."""
    return sentiment.top_comments(_score_comments(spark, data_dir))


def sentiment_report(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return sentiment shares and top comments per episode and title, and export them as JSON."""
    output = output or new_scratch_path(spark, "sentiment-reports")
    return export_reports(
        inputs.comments(spark, data_dir), inputs.get_model_path(data_dir), output
    )


def sentiment_report_cached(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    earlier_run: str = "2024-08-31",
) -> DataFrame:
    """Cache reports as of ``earlier_run``, then refresh them, rescoring only changed episodes."""
    cache_path = output or new_scratch_path(spark, "report-cache")
    comments_df = inputs.comments(spark, data_dir)
    model = inputs.model(spark, data_dir)
    refresh_reports(
        filters.filter_by_date_range(comments_df, end=earlier_run), model, cache_path
    )
    return refresh_reports(comments_df, model, cache_path).select(
        *EPISODE_KEY_COLUMNS,
        "from_cache",
        "positive_share",
        "negative_share",
        "top_positive",
        "top_negative"
    )


def sentiment_playback_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate sentiment by episode and playback minute."""
    return sentiment.compute_playback_curve(_score_comments(spark, data_dir))


def sentiment_word_clouds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a word cloud for each title and sentiment class."""
    tokenizer = inputs.tokenizer(spark, data_dir, stop_words=True)
    return sentiment.word_clouds(_score_comments(spark, data_dir), tokenizer)


def vocabulary_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure out-of-vocabulary and truncated text per title, as a check on sentiment results."""
    comments_df = inputs.comments(spark, data_dir)
    return sentiment.compute_vocabulary_coverage(
        comments_df, inputs.load_sequence_model(spark, data_dir)
    )
