"""Statistics that follow a stream of raw comment rows. Late comments correct old figures."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct
from pyspark.sql.streaming import StreamingQuery

from reelchatter.functions import clock
from reelchatter.operators import sentiment, words
from reelchatter.operators.filters import filter_non_empty_content
from reelchatter.operators.joins import semi_join_keys
from reelchatter.operators.sequence_model import SequenceModel
from reelchatter.operators.tokens import Tokenizer
from reelchatter.schemas import EPISODE_KEY_COLUMNS, TITLE_KEY_COLUMNS
from reelchatter.scratch import materialize
from reelchatter.sources.dataset import Commit, Dataset
from reelchatter.sources.rolling import RollingTable
from reelchatter.streaming import changes
from reelchatter.streaming.runner import start

HOURLY_COUNTS = RollingTable(
    "hourly_counts",
    "title_key string, hour_start timestamp, comment_count bigint",
    ("title_key", "hour_start"),
    {"comment_count": F.sum},
)
SENTIMENT_COUNTS = RollingTable(
    "sentiment_counts",
    "title_key string, episode int, positive_count bigint, negative_count bigint",
    EPISODE_KEY_COLUMNS,
    {"positive_count": F.sum, "negative_count": F.sum},
)
TOKEN_COUNTS = RollingTable(
    "token_counts",
    "title_key string, word string, occurrences bigint",
    ("title_key", "word"),
    {"occurrences": F.sum},
)
WORD_CLOUDS = RollingTable(
    "word_clouds",
    "title_key string, rank int, entry struct<version int, word string, occurrences bigint>",
    ("title_key", "rank"),
    {"entry": F.max},
)


def count_hours(
    feed: DataFrame, store_path: str, interval: str | None = None
) -> StreamingQuery:
    """Keep ``HOURLY_COUNTS`` current: distinct comments per title and UTC hour of posting."""

    def add(commit: Commit, comments: DataFrame) -> None:
        one_each = {"hour_start": clock.post_hour_start(), "comment_count": lit(1)}
        HOURLY_COUNTS.add(commit, comments.withColumns(one_each))

    return start(
        changes.deduplicate_comments(feed), store_path, "hourly_counts", add, interval
    )


def count_sentiment(
    feed: DataFrame, model: SequenceModel, store_path: str, interval: str | None = None
) -> StreamingQuery:
    """Score comments as they arrive, and keep ``read_sentiment`` current.

    Counts of different models do not add up, so a store stays with the model that it began with.
    """

    def add(commit: Commit, texts: DataFrame) -> None:
        if (
            commit.notes.setdefault("sentiment_model", model.fingerprint)
            != model.fingerprint
        ):
            raise ValueError(f"the counts in {store_path} were made with another model")
        scored = model.classify(texts, spread_by=["ingest_seq"])
        SENTIMENT_COUNTS.add(
            commit, sentiment.class_ratios(scored, EPISODE_KEY_COLUMNS, col("weight"))
        )

    return start(
        changes.build_text_changelog(filter_non_empty_content(feed)),
        store_path,
        "sentiment",
        add,
        interval,
    )


def read_sentiment(store: Dataset) -> DataFrame:
    """Each episode's positive and negative counts and shares."""
    return sentiment.with_shares(SENTIMENT_COUNTS.read(store))


def count_words(
    feed: DataFrame, tokenizer: Tokenizer, store_path: str, interval: str | None = None
) -> StreamingQuery:
    """Keep ``read_word_clouds`` current. Only the titles that a batch touches are ranked again.

    All token counts are kept, so a word that climbs into a cloud arrives with its exact count.
    """

    def add(commit: Commit, texts: DataFrame) -> None:
        store = commit.dataset
        gains = materialize(
            words.token_counts(texts, tokenizer, TITLE_KEY_COLUMNS, col("weight"))
        )
        touched = gains.select(*TITLE_KEY_COLUMNS)
        earlier = semi_join_keys(
            store.read(TOKEN_COUNTS.name, TOKEN_COUNTS.schema), touched, ["word"]
        )
        clouds = words.most_frequent(
            TOKEN_COUNTS.fold(earlier.unionByName(gains)), TITLE_KEY_COLUMNS
        )
        entry = struct(lit(store.version).alias("version"), "word", "occurrences")
        WORD_CLOUDS.add(commit, clouds.withColumn("entry", entry))
        TOKEN_COUNTS.add(commit, gains)

    return start(
        changes.build_text_changelog(feed), store_path, "word_clouds", add, interval
    )


def read_word_clouds(store: Dataset) -> DataFrame:
    """Each title's 100 most frequent tokens."""
    clouds = WORD_CLOUDS.read(store).select(
        "title_key", "rank", "entry.word", "entry.occurrences"
    )
    return clouds.where(col("occurrences") > 0)
