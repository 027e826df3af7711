"""A character-level sentiment classifier built as an MLlib pipeline.

The model is multinomial naive Bayes over hashed character unigrams and bigrams. It trains in one
pass, needs no vocabulary cutoff, supports any number of classes, and scores inside the JVM. A saved
pipeline is self-contained: it includes the preprocessing, weights and label names.
"""

from functools import partial

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, IndexToString, SQLTransformer, StringIndexer
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import avg, coalesce, col, count, lit, right

from reelchatter.operators.encoding import TRAINING_LENGTH
from reelchatter.operators.joins import union_by_name
from reelchatter.operators.splits import with_folds
from reelchatter.parallel import run_concurrently, repartition_if_small
from reelchatter.scratch import materialize

# Each class has one weight per hashed feature, so use fewer features when there are many classes.
NUM_HASHED_FEATURES = 2**18
MAX_MODEL_WEIGHTS = 2**22

_NGRAMS_SQL = f"""
SELECT *, concat(
    split(right(_text, {TRAINING_LENGTH}), ''),
    regexp_extract_all(right(_text, {TRAINING_LENGTH}), '(?s)(?=(..)).')
) AS _grams
FROM __THIS__
"""


def model_text(text_col: str = "evaluation") -> Column:
    """Return the classifier's input: the last ``TRAINING_LENGTH`` characters of the text."""
    return right(text_col, lit(TRAINING_LENGTH))


def fit(examples: DataFrame) -> PipelineModel:
    """Fit on rows with a non-empty ``evaluation`` and ``label``. Each distinct label is a class."""
    indexer = StringIndexer(
        inputCol="label", outputCol="_class", stringOrderType="alphabetAsc"
    )
    indexer_model = indexer.fit(examples)
    classes = indexer_model.labels
    if not classes:
        raise ValueError("there are no labelled texts to learn from")
    num_features = max(1, min(NUM_HASHED_FEATURES, MAX_MODEL_WEIGHTS // len(classes)))
    stages = [
        SQLTransformer(statement=_NGRAMS_SQL),
        HashingTF(inputCol="_grams", outputCol="features", numFeatures=num_features),
        NaiveBayes(labelCol="_class", probabilityCol="", rawPredictionCol=""),
        IndexToString(inputCol="prediction", outputCol="predicted", labels=classes),
    ]
    prepared = indexer_model.transform(
        repartition_if_small(examples).select(col("evaluation").alias("_text"), "label")
    )
    return Pipeline(stages=stages).fit(prepared)


def predict(
    model: PipelineModel, df: DataFrame, text_col: str = "evaluation"
) -> DataFrame:
    """Add the most likely label as ``predicted``.

    A text made up of unseen characters gets the most frequent label.
    """
    prepared = df.withColumn("_text", coalesce(text_col, lit("")))
    return model.transform(prepared).select(*df.columns, "predicted")


def accuracy(predictions: DataFrame, *group_cols: str) -> DataFrame:
    """Compute ``row_count`` and classification ``accuracy`` for each group."""
    return predictions.groupBy(*group_cols).agg(
        count("*").alias("row_count"),
        avg((col("label") == col("predicted")).cast("int")).alias("accuracy"),
    )


def confusion_matrix(predictions: DataFrame) -> DataFrame:
    """Count rows per true and predicted label, and add the overall ``accuracy`` to each pair."""
    return (
        predictions.groupBy("label", "predicted")
        .agg(count("*").alias("row_count"))
        .withColumn("accuracy", accuracy(predictions).select("accuracy").scalar())
    )


def cross_validate(examples: DataFrame, num_folds: int = 5) -> DataFrame:
    """Run k-fold cross-validation, adding ``fold`` and the out-of-fold ``predicted`` label."""
    examples_with_folds = materialize(with_folds(examples, num_folds))

    def predict_fold(fold: int) -> DataFrame:
        is_held_out = col("fold") == fold
        return predict(
            fit(examples_with_folds.where(~is_held_out)),
            examples_with_folds.where(is_held_out),
        )

    fold_jobs = (partial(predict_fold, fold) for fold in range(num_folds))
    return union_by_name(run_concurrently(examples.sparkSession, *fold_jobs))
