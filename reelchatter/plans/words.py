"""Plans for tokenization, word clouds and other text analysis of comments."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, desc

from reelchatter.operators import similarity, topics, word_graph, words
from reelchatter.plans import inputs
from reelchatter.schemas import EPISODE_KEY_COLUMNS, TITLE_KEY_COLUMNS
from reelchatter.scratch import new_scratch_path
from reelchatter.sources import exports
from reelchatter.sources.tables import write_and_read_back


def _count_words(spark: SparkSession, data_dir: str, by: Sequence[str]) -> DataFrame:
    tokenizer = inputs.tokenizer(spark, data_dir, stop_words=True)
    return words.word_counts(inputs.texts(spark, data_dir), tokenizer, by)


def tokenize_comments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokenize each comment by longest match against the lexicon."""
    tokenizer = inputs.tokenizer(spark, data_dir)
    return tokenizer.with_tokens(inputs.texts(spark, data_dir)).select("id", "tokens")


def tokenize_most_likely(spark: SparkSession, data_dir: str) -> DataFrame:
    """Segment each comment's Chinese text into its most probable words by lexicon frequency."""
    tokenizer = inputs.tokenizer(spark, data_dir)
    segmented_df = tokenizer.with_most_likely_words(inputs.texts(spark, data_dir))
    return segmented_df.select("id", "words", "log_probability")


def word_frequencies(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Export word counts per title, excluding stop words, punctuation and single characters."""
    exported_df = exports.export_by_title(
        _count_words(spark, data_dir, TITLE_KEY_COLUMNS),
        output or new_scratch_path(spark, "word-clouds"),
        exports.public_record(exports.WORD_FIELDS),
        [desc("occurrences"), "word"],
    )
    return exported_df.select("title_key", *exports.record_values(exports.WORD_FIELDS))


def top_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each episode's 100 most frequent tokens, including stop words and punctuation."""
    counts = words.token_counts(
        inputs.texts(spark, data_dir), inputs.tokenizer(spark, data_dir)
    )
    return words.most_frequent(counts, EPISODE_KEY_COLUMNS)


def episode_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each episode's top ten keywords by TF-IDF."""
    tokenizer = inputs.tokenizer(spark, data_dir, stop_words=True)
    return words.keywords(inputs.texts(spark, data_dir), tokenizer)


def trending_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each week's top 20 words by week-over-week count increase, across all titles."""
    tokenizer = inputs.tokenizer(spark, data_dir, stop_words=True)
    return words.trending(inputs.texts(spark, data_dir), tokenizer)


def new_word_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find out-of-vocabulary words, such as names and slang, that the word clouds miss."""
    tokenizer = inputs.tokenizer(spark, data_dir)
    return words.new_word_candidates(inputs.texts(spark, data_dir), tokenizer)


def word_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each title's words by their centrality in the co-occurrence graph (TextRank)."""
    tokenizer = inputs.tokenizer(spark, data_dir, stop_words=True)
    edges = word_graph.build_cooccurrence_edges(
        inputs.texts(spark, data_dir), tokenizer
    )
    return word_graph.compute_word_rank(edges)


def similar_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the five most similar titles for each title, based on comment word counts."""
    return similarity.find_similar_titles(
        _count_words(spark, data_dir, TITLE_KEY_COLUMNS)
    )


def episode_topics(
    spark: SparkSession, data_dir: str, output: str | None = None, k: int = 10
) -> DataFrame:
    """Fit and save ``k`` topics, then return each episode's topic distribution with top words."""
    model = topics.fit_topics(_count_words(spark, data_dir, EPISODE_KEY_COLUMNS), k)
    topic_words = write_and_read_back(
        model.words, output or new_scratch_path(spark, "topics")
    )
    # Safe to broadcast: there are only k topics.
    topic_shares = model.mixes.join(broadcast(topic_words), "topic")
    return topic_shares.select(*EPISODE_KEY_COLUMNS, "topic", "share", "top_words")
