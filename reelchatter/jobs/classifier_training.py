"""Train, save, evaluate and apply the character-level classifier."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnull, lit, when

from reelchatter.functions.text import has_text
from reelchatter.operators import classifier, encoding, splits
from reelchatter.operators.sequence_model import UNKNOWN
from reelchatter.parallel import run_concurrently, repartition_if_small
from reelchatter.schemas import EPISODE_KEY_COLUMNS
from reelchatter.scratch import discarding_steps
from reelchatter.sources import labelled_csv
from reelchatter.sources.tables import write_and_read_back


@dataclass(frozen=True)
class SavedClassifier:
    """Adapter that lets a saved pipeline classify comments in place of a ``SequenceModel``."""

    pipeline: PipelineModel

    @property
    def fingerprint(self) -> str:
        """Return the pipeline UID, which is unique to each training run."""
        return self.pipeline.uid

    def classify(self, df: DataFrame, spread_by: Sequence[str] = ("id",)) -> DataFrame:
        """Add a ``sentiment`` column predicted from ``content``."""
        df = repartition_if_small(df, *spread_by) if spread_by else df
        return classify_comments(self.pipeline, df).drop("model_id")


def fit_and_reload(examples: DataFrame, output_dir: str) -> PipelineModel:
    """Fit and save ``model`` and its ``characters`` vocabulary; reload it as later jobs would."""
    texts = examples.select(classifier.model_text().alias("evaluation"))
    run_concurrently(
        examples.sparkSession,
        lambda: classifier.fit(examples).save(f"{output_dir}/model"),
        lambda: encoding.build_character_vocabulary(texts).write.parquet(
            f"{output_dir}/characters"
        ),
    )
    return PipelineModel.load(f"{output_dir}/model")


def train_from_csv(files: DataFrame, output_dir: str) -> DataFrame:
    """Run the full training job and return every valid record with its split and prediction.

    ``files`` is a DataFrame of CSV files, e.g. from ``labelled_csv.read_files``. Writes
    ``model``, ``characters``, ``predictions``, ``accuracy``, ``rejected_files`` and
    ``rejected_records`` under ``output_dir``.
    """
    spark = files.sparkSession
    key = ["file_id", "record_no"]
    reject_reason = when(~has_text("evaluation"), "no_text").when(
        ~has_text("label"), "no_label"
    )
    with discarding_steps(spark):
        records = splits.hold_out(
            labelled_csv.parse_records(files), key, among=reject_reason.isNull()
        )
        rejected = records.where(isnull("split")).withColumn(
            "reject_reason", reject_reason
        )
        model, _, _ = run_concurrently(
            spark,
            lambda: fit_and_reload(
                records.where(col("split") == splits.TRAIN), output_dir
            ),
            lambda: rejected.drop("split").write.parquet(
                f"{output_dir}/rejected_records"
            ),
            lambda: labelled_csv.find_invalid_files(files).write.parquet(
                f"{output_dir}/rejected_files"
            ),
        )
        predictions = classifier.predict(model, records.dropna(subset="split")).select(
            *key,
            classifier.model_text().alias("model_text"),
            "label",
            "split",
            "predicted",
        )
        predictions = write_and_read_back(predictions, f"{output_dir}/predictions")
    classifier.accuracy(predictions, "split").write.json(f"{output_dir}/accuracy")
    return predictions


def predict_held_out(
    labelled_df: DataFrame, key: Sequence[str] = ("row_id",)
) -> DataFrame:
    """Return predictions for a 10% holdout of the valid rows, from a model trained on the rest."""
    examples = splits.hold_out(splits.usable(labelled_df), key)
    model = classifier.fit(examples.where(col("split") == splits.TRAIN))
    return classifier.predict(
        model, examples.where(col("split") == splits.TEST)
    ).select(*key, classifier.model_text().alias("model_text"), "label", "predicted")


def classify_comments(model: PipelineModel, comments: DataFrame) -> DataFrame:
    """Add ``sentiment`` and ``model_id`` columns. Null or empty content is labelled ``UNKNOWN``."""
    sentiment = when(has_text("content"), col("predicted")).otherwise(UNKNOWN)
    return (
        classifier.predict(model, comments, "content")
        .withColumns({"sentiment": sentiment, "model_id": lit(model.uid)})
        .drop("predicted")
    )


def retrain_and_score(
    labelled_df: DataFrame, comments: DataFrame, output_dir: str
) -> DataFrame:
    """Train on all valid rows, classify every comment, and save the model and ``scores``."""
    with discarding_steps(labelled_df.sparkSession):
        model = fit_and_reload(splits.usable(labelled_df), output_dir)
    scores = classify_comments(model, comments).select(
        "id", *EPISODE_KEY_COLUMNS, "sentiment", "model_id"
    )
    return write_and_read_back(scores, f"{output_dir}/scores")
