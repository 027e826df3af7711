"""Serialize a character-level LSTM as a weights table and use it to score comments."""

import hashlib
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_size, arrow_udf, col, greatest, lit, when

from reelchatter import schemas
from reelchatter.functions.codepoints import TextBatch, lookup_indices
from reelchatter.functions.lstm import Weights, predict_logits
from reelchatter.operators.encoding import SERVING_LENGTH
from reelchatter.parallel import num_tasks_for_cpu_bound_work

POSITIVE = "positive"
NEGATIVE = "negative"
UNKNOWN = "unknown"

# Every task needs the full model. This limit fits a 20-dimensional embedding for all of Unicode.
MAX_PARAMETERS = 25_000_000


@dataclass(frozen=True)
class SequenceModel:
    """An LSTM's weights and vocabulary, with ``characters`` in embedding row order."""

    characters: str
    weights: Weights

    @classmethod
    def load(
        cls, weights_df: DataFrame, max_parameters: int = MAX_PARAMETERS
    ) -> "SequenceModel":
        """Load a ``schemas.WEIGHTS`` table. Raises ``ValueError`` if it is incomplete or invalid."""
        num_parameters = (
            weights_df.agg(F.sum(greatest(array_size("weights"), lit(1)))).first()[0]
            or 0
        )
        if num_parameters > max_parameters:
            raise ValueError(
                f"the model has {num_parameters} parameters, above {max_parameters}"
            )
        rows = weights_df.toArrow().sort_by("row_index")
        layers = {
            name: rows.filter(pc.field("layer") == name) for name in Weights._fields
        }
        weights = Weights(
            **{
                name: _build_weight_matrix(name, layer)
                for name, layer in layers.items()
            }
        )
        _check_shapes(weights)
        tokens = layers["embedding"]["token"].to_pylist()
        # Only single-character tokens can be looked up, so drop all other embedding rows.
        valid_indexes = [
            index for index, token in enumerate(tokens) if len(token or "") == 1
        ]
        characters = "".join(tokens[index] for index in valid_indexes)
        if len(set(characters)) < len(characters):
            raise ValueError("a character has several embedding rows")
        return cls(
            characters, weights._replace(embedding=weights.embedding[valid_indexes])
        )

    def to_table(self, spark: SparkSession) -> DataFrame:
        """Serialize the model to the table format read by ``load``."""
        layers = []
        for name, matrix in self.weights._asdict().items():
            tokens = (
                list(self.characters) if name == "embedding" else [None] * len(matrix)
            )
            columns = {
                "layer": [name] * len(matrix),
                "row_index": _expected_row_indexes(name, len(matrix)),
                "token": pa.array(tokens, pa.string()),
                "weights": list(matrix.astype(np.float64)),
            }
            layers.append(pa.table(columns))
        return spark.createDataFrame(pa.concat_tables(layers), schemas.WEIGHTS)

    @property
    def fingerprint(self) -> str:
        """A SHA-256 digest of the vocabulary and weights."""
        digest = hashlib.sha256(self.characters.encode())
        for matrix in self.weights:
            digest.update(repr(matrix.shape).encode() + matrix.tobytes())
        return digest.hexdigest()

    def score(self, df: DataFrame, spread_by: Sequence[str] = ("id",)) -> DataFrame:
        """Add ``sentiment`` and ``positive_probability``; empty ``content`` is ``UNKNOWN``.

        Inference costs far more per row than a shuffle, so rows are first sorted by text. Duplicates
        and common prefixes then share a batch and are computed once, without joining results back.
        ``spread_by`` breaks ties, so a very frequent text is still distributed across many tasks.
        If ``spread_by`` is empty, the input is assumed to come from ``sort_by_content`` and is not
        shuffled.
        """

        def probabilities(texts: pa.Array) -> pa.Array:
            return self.probabilities(texts)

        probability = col("positive_probability")
        sentiment = (
            when(probability > 0.5, POSITIVE)
            .when(probability.isNotNull(), NEGATIVE)
            .otherwise(UNKNOWN)
        )
        df = sort_by_content(df, spread_by) if spread_by else df
        scored = df.withColumn(
            "positive_probability", arrow_udf(probabilities, "double")("content")
        )
        return scored.withColumn("sentiment", sentiment)

    def classify(self, df: DataFrame, spread_by: Sequence[str] = ("id",)) -> DataFrame:
        """Add only the ``sentiment`` column from ``score``."""
        return self.score(df, spread_by).drop("positive_probability")

    def probabilities(self, texts: pa.Array) -> pa.Array:
        """Return the positive-class probability of each text in a batch, or null for empty text."""
        batch = TextBatch.of(texts)
        embedding_indexes = lookup_indices(
            batch.points, TextBatch.of(pa.array([self.characters])).points
        )
        in_vocab_positions = np.flatnonzero(embedding_indexes >= 0)
        bounds = np.searchsorted(in_vocab_positions, batch.bounds)
        lengths = np.minimum(np.diff(bounds), SERVING_LENGTH)
        logits = predict_logits(
            self.weights,
            embedding_indexes[in_vocab_positions],
            bounds[1:] - lengths,
            lengths,
        )
        with np.errstate(over="ignore"):
            return pa.array(1 / (1 + np.exp(-logits)), mask=np.diff(batch.bounds) == 0)


def sort_by_content(df: DataFrame, spread_by: Sequence[str]) -> DataFrame:
    """Sort by ``content`` and then ``spread_by``, with enough partitions to use all cores."""
    num_partitions = num_tasks_for_cpu_bound_work(df)
    sort_keys = ("content", *spread_by)
    df = (
        df.repartitionByRange(num_partitions, *sort_keys)
        if num_partitions
        else df.repartitionByRange(*sort_keys)
    )
    return df.sortWithinPartitions(*sort_keys)


def get_model_vocabulary(weights_df: DataFrame) -> DataFrame:
    """Return the ``token`` and ``token_id`` of each vocabulary entry in a weights table."""
    return weights_df.where(col("layer") == "embedding").select(
        "token", col("row_index").alias("token_id")
    )


def _expected_row_indexes(layer: str, num_rows: int) -> np.ndarray:
    """Return 0-based row indexes, or 1-based for the embedding, which reserves id 0 for padding."""
    return np.arange(num_rows, dtype=np.int32) + (layer == "embedding")


def _build_weight_matrix(name: str, rows: pa.Table) -> np.ndarray:
    if not rows.num_rows:
        raise ValueError(f"layer {name!r} is missing")
    if not np.array_equal(
        rows["row_index"].to_numpy(), _expected_row_indexes(name, rows.num_rows)
    ):
        raise ValueError(f"layer {name!r} has missing or repeated rows")
    if len(pc.list_value_length(rows["weights"]).unique()) != 1:
        raise ValueError(f"layer {name!r} has rows of different lengths")
    matrix = pc.list_flatten(rows["weights"]).to_numpy().reshape(rows.num_rows, -1)
    if not np.isfinite(matrix).all():
        raise ValueError(f"layer {name!r} has values that are not finite")
    return matrix


def _check_shapes(weights: Weights) -> None:
    embedding_dim = weights.embedding.shape[1]
    units = len(weights.recurrent)
    expected_shapes = {
        "kernel": (embedding_dim, 4 * units),
        "recurrent": (units, 4 * units),
        "bias": (1, 4 * units),
        "dense": (units, 2),
        "dense_bias": (1, 2),
    }
    for name, shape in expected_shapes.items():
        if (actual_shape := getattr(weights, name).shape) != shape:
            raise ValueError(f"layer {name!r} has shape {actual_shape}, not {shape}")
