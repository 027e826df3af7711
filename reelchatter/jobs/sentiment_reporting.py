"""Build sentiment reports from a saved model, for a whole store or a batch of requests."""

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, coalesce, col, lit, when

from reelchatter import schemas
from reelchatter.jobs.classifier_training import SavedClassifier
from reelchatter.jobs.report_cache import cached_reports
from reelchatter.operators import requests, sentiment
from reelchatter.operators.sentiment import Classifier
from reelchatter.operators.sequence_model import SequenceModel
from reelchatter.scratch import materialize_with_cleanup
from reelchatter.sources import exports, files
from reelchatter.sources.comment_store import read_comments
from reelchatter.sources.dataset import Dataset


def load_model(spark: SparkSession, path: str) -> Classifier:
    """Load the model at ``path``: the output of either training job, or a weights table."""
    if files.exists(spark, f"{path}/model/metadata"):
        return SavedClassifier(PipelineModel.load(f"{path}/model"))
    if files.exists(spark, f"{path}/weights"):
        path = f"{path}/weights"
    return SequenceModel.load(spark.read.schema(schemas.WEIGHTS).parquet(path))


def export_reports(comments: DataFrame, model_path: str, output_path: str) -> DataFrame:
    """Write and return one report per episode and one per title (``episode`` set to "all")."""
    spark = comments.sparkSession
    model = load_model(spark, model_path)
    reports = materialize_with_cleanup(
        spark, lambda: sentiment.build_reports(comments, model)
    )
    reports = reports.withColumnRenamed("scope", "episode")
    exports.export_by_title(
        reports,
        output_path,
        exports.public_sentiment_report(),
        order=[col("episode").try_cast("int")],
        labels=["episode"],
    )
    return reports


def build_request_reports(
    valid_requests: DataFrame,
    comments: DataFrame,
    model: Classifier,
    cache_path: str | None,
) -> DataFrame:
    """Return a report per accepted request, with zeros and empty lists where not ``found``."""
    reports = cached_reports(valid_requests, comments, model, cache_path)
    reports = reports.withColumn("found", lit(True))
    empty_array = array().cast("array<string>")
    top_lists = {
        name: coalesce(name, empty_array) for name in ("top_positive", "top_negative")
    }
    return (
        requests.hand_out(valid_requests, reports, "left")
        .fillna(0)
        .fillna(False)
        .withColumns(top_lists)
    )


def serve_requests(
    raw_requests: DataFrame,
    store_path: str,
    model_path: str,
    cache_path: str,
    output_path: str,
    use_cache: bool = True,
) -> DataFrame:
    """Process a batch's valid sentiment requests and write the JSON responses to ``output_path``.

    Only scopes whose comments or model have changed since they were cached are scored. If
    ``use_cache`` is false, the cache is neither read nor written.
    """
    spark = raw_requests.sparkSession
    valid_requests = requests.accepted(raw_requests, "sentiment")
    model = load_model(spark, model_path)
    comments = read_comments(Dataset(spark, store_path))
    responses = build_request_reports(
        valid_requests, comments, model, cache_path if use_cache else None
    )
    responses.select(
        "request_id",
        when(col("found"), exports.public_sentiment_report()).alias("record"),
        when(~col("found"), exports.NOT_FOUND["sentiment"]).alias("error"),
    ).write.json(output_path, encoding="UTF-8")
    return responses.drop("found")
