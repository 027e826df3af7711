"""Input loaders shared across plans."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from reelchatter.jobs import crawl_load
from reelchatter.jobs.sentiment_reporting import load_model
from reelchatter.operators.sentiment import Classifier
from reelchatter.operators.sequence_model import SequenceModel
from reelchatter.operators.tokens import Tokenizer
from reelchatter.parallel import repartition_if_small
from reelchatter.schemas import CATALOG_COLUMNS, COMMENT_COLUMNS
from reelchatter.scratch import new_scratch_path
from reelchatter.sources import catalog_store, comment_store
from reelchatter.sources.dataset import Dataset
from reelchatter.sources.tables import read_table, table_path


@dataclass(frozen=True)
class Sources:
    """Input paths that any plan accepts as ``data_dir`` to override the store or model location.

    When set, ``store`` supplies the comments and catalog written by batch or streaming loads, and
    ``model`` supplies the sentiment model saved by either training job. All other tables are read
    from ``folder``.
    """

    folder: str
    store: str | None = None
    model: str | None = None

    def __str__(self) -> str:
        return str(self.folder)

    @classmethod
    def of(cls, data_dir: "Sources | str") -> "Sources":
        """Convert ``data_dir`` to ``Sources``. A plain path has no store or model override."""
        return data_dir if isinstance(data_dir, cls) else cls(data_dir)


def _load_dataset(spark: SparkSession, data_dir: str) -> Dataset | None:
    path = Sources.of(data_dir).store
    dataset = Dataset(spark, path) if path else None
    if dataset and not dataset.version:
        raise FileNotFoundError(f"there is no store at {path}")
    return dataset


def comments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the stored comments for all titles."""
    if dataset := _load_dataset(spark, data_dir):
        return comment_store.read_comments(dataset).select(*COMMENT_COLUMNS)
    return read_table(spark, data_dir, "timed_comments")


def texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read comments for character-level processing, repartitioning if needed to use all cores."""
    return repartition_if_small(comments(spark, data_dir), "id")


def catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the stored catalog."""
    if dataset := _load_dataset(spark, data_dir):
        return catalog_store.read_catalog(dataset).select(*CATALOG_COLUMNS)
    return read_table(spark, data_dir, "title_info")


def tokenizer(
    spark: SparkSession, data_dir: str, stop_words: bool = False
) -> Tokenizer:
    """Build a tokenizer from the lexicon and, optionally, the stop words in ``data_dir``."""
    stop_words_df = read_table(spark, data_dir, "stop_words") if stop_words else None
    return Tokenizer(read_table(spark, data_dir, "word_lexicon"), stop_words_df)


def get_model_path(data_dir: str) -> str:
    """Return the sentiment model path, defaulting to the weights table in ``data_dir``."""
    return Sources.of(data_dir).model or table_path(data_dir, "sentiment_weights")


def model(spark: SparkSession, data_dir: str) -> Classifier:
    """Load the sentiment model and validate that it is complete."""
    return load_model(spark, get_model_path(data_dir))


def load_sequence_model(spark: SparkSession, data_dir: str) -> SequenceModel:
    """Load the sentiment model for plans that require an LSTM's probabilities or vocabulary."""
    classifier = model(spark, data_dir)
    if not isinstance(classifier, SequenceModel):
        raise ValueError(f"{get_model_path(data_dir)} is not a sequence model")
    return classifier


def store(
    spark: SparkSession, data_dir: str, path: str | None, *tables: str
) -> Dataset:
    """Open the store at ``path``, importing any missing ``tables`` from ``data_dir``."""
    dataset = Dataset(spark, path or new_scratch_path(spark, "store"))
    missing_tables = set(tables) - set(dataset.parts)
    with dataset.commit() as commit:
        if comment_store.TABLE in missing_tables:
            comment_store.import_comments(commit, comments(spark, data_dir))
        if catalog_store.TABLE in missing_tables:
            catalog_store.import_catalog(commit, catalog(spark, data_dir))
    return dataset


def build_store_with_crawls(
    spark: SparkSession, data_dir: str, path: str | None, **options
) -> Dataset:
    """Open a store with comments and a catalog, then load the crawls from ``data_dir`` into it."""
    root = store(spark, data_dir, path, comment_store.TABLE, catalog_store.TABLE).root
    crawl_paths = (
        table_path(data_dir, name) for name in ("video_pages", "comment_segments")
    )
    crawl_load.load_crawls(spark, *crawl_paths, root, **options)
    return Dataset(spark, root)
