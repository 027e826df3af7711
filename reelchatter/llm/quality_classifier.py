"""A fastText-style text quality classifier using learned word and subword embeddings.

Each text is represented by the mean embedding of its hashed words, word bigrams and character
n-grams, which feeds a softmax layer (Joulin et al., "Bag of Tricks for Efficient Text
Classification", 2016). The model is trained with SGD on a bounded sample of the labelled rows. It
has a fixed size, so it is serialized with the tasks, and scoring takes one pass without a shuffle.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    col,
    crc32,
    lit,
    octet_length,
    xxhash64,
)

from reelchatter.llm.arrays import (
    GOLDEN_RATIO_64,
    Ragged,
    hash_spans,
    limit_arrow_batch_size,
    mix,
    concat_ranges,
    release_memory,
    slices,
    expand_indices,
    word_spans,
)
from reelchatter.llm.columns import text_or_empty
from reelchatter.parallel import repartition_if_small
from reelchatter.scratch import discarding_steps, materialize

_NGRAM_SIZES = (2, 3)
_WORD_BOUNDARY = 0x110000


@dataclass(frozen=True)
class TrainingConfig:
    """Model size, sample limits and training hyperparameters.

    Labelled rows are sampled in a seeded random order, up to ``max_rows`` rows or ``max_bytes`` of
    untruncated text. This bounds training memory regardless of corpus size. Training runs ``steps``
    updates in shuffled epochs over the sample. Embeddings use a higher learning rate because each
    example updates the whole output layer, while each embedding gets a fraction of the gradient.
    """

    max_rows: int = 6_000
    max_bytes: int = 24 * 2**20
    buckets: int = 2**17
    dimensions: int = 8
    steps: int = 20_000
    embedding_rate: float = 16.0
    output_rate: float = 0.1
    seed: int = 0


class _Features(NamedTuple):
    """Texts as dictionary-encoded words, with hash buckets for each distinct word and each bigram."""

    words: Ragged
    of_word: Ragged
    of_pair: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, buckets: int) -> "_Features":
        """Extract hashed features from a batch of texts, computing subwords once per distinct word."""
        utf8 = Ragged.of_bytes(texts)
        starts, lengths = word_spans(utf8)
        hashes = hash_spans(utf8.values, starts.values, lengths)
        encoded = pa.array(hashes).dictionary_encode()
        word_ids = encoded.indices.to_numpy()
        unique_idx = np.zeros(len(encoded.dictionary), np.int64)
        unique_idx[word_ids] = np.arange(len(word_ids))
        word_bytes = utf8.values[
            concat_ranges(starts.values[unique_idx], lengths[unique_idx])
        ]
        subwords = _subword_hashes(
            Ragged.of_sizes(word_bytes, lengths[unique_idx]), hashes[unique_idx]
        )

        prev_hashes = np.append(np.uint64(0), hashes)
        prev_hashes[starts.bounds] = 0
        # All repeated-word bigrams share one feature, so the model learns repetition for any word.
        bigrams = np.where(
            prev_hashes[:-1] == hashes,
            GOLDEN_RATIO_64,
            prev_hashes[:-1] * GOLDEN_RATIO_64 + hashes,
        )
        return cls(
            Ragged(word_ids, starts.bounds),
            Ragged(_hash_to_bucket(subwords.values, buckets), subwords.bounds),
            _hash_to_bucket(bigrams, buckets),
        )

    def means(self, bucket_values: np.ndarray) -> np.ndarray:
        """Average ``bucket_values`` over each text's features, returning 0 if it has none."""
        word_ids, bounds = self.words
        word_sums = Ragged(
            bucket_values[self.of_word.values], self.of_word.bounds
        ).sums()
        text_sums = Ragged(
            word_sums[word_ids] + bucket_values[self.of_pair], bounds
        ).sums()
        return text_sums / np.maximum(
            Ragged(self.of_word.sizes[word_ids] + 1, bounds).sums(), 1
        )

    def bags(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield each text's distinct feature buckets and their relative frequencies."""
        subwords = expand_indices(self.words, self.of_word)
        bigrams = Ragged(self.of_pair, self.words.bounds)
        for text_idx in range(len(self.words.sizes)):
            features = np.append(subwords.at(text_idx), bigrams.at(text_idx))
            buckets, counts = np.unique(features, return_counts=True)
            yield buckets, (counts / max(len(features), 1)).astype(np.float32)


def _hash_to_bucket(hashes: np.ndarray, buckets: int) -> np.ndarray:
    return (((mix(hashes) >> 32) * buckets) >> 32).astype(np.int32)


def _subword_hashes(words: Ragged, word_hashes: np.ndarray) -> Ragged:
    """Return each word's hash and character n-gram hashes, with boundary markers at both ends."""
    bounds = np.searchsorted(
        np.flatnonzero((words.values & 0xC0) != 0x80), words.bounds
    )
    code_points = np.frombuffer(
        words.values.tobytes().decode().encode("utf-32-le"), "<u4"
    )
    padded = np.insert(code_points, bounds, _WORD_BOUNDARY).astype(np.uint64)
    word_starts = bounds[:-1] + np.arange(len(word_hashes))
    lengths = np.diff(bounds) + 2

    ngram_counts = [np.maximum(lengths - size + 1, 0) for size in _NGRAM_SIZES]
    sizes = 1 + sum(ngram_counts)
    subwords = Ragged.of_sizes(np.repeat(word_hashes, sizes), sizes)
    write_offsets = subwords.bounds[:-1] + 1
    for size, count in zip(_NGRAM_SIZES, ngram_counts):
        starts = concat_ranges(word_starts, count)
        ngram_hashes = np.full(len(starts), size, np.uint64)
        for shift in range(size):
            ngram_hashes = (ngram_hashes + padded[shift:][starts]) * GOLDEN_RATIO_64
        subwords.values[concat_ranges(write_offsets, count)] = ngram_hashes
        write_offsets += count
    return subwords


class QualityModel(NamedTuple):
    """Binary classifier with one embedding per hash bucket and a softmax over labels 0 and 1."""

    embeddings: np.ndarray
    output: np.ndarray
    bias: np.ndarray

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        """Return the probability of label 1 for each text."""
        # Mean pooling and the output layer are both linear, so apply the layer before pooling.
        margins = self.embeddings.astype(np.float64) @ (
            self.output[:, 1] - self.output[:, 0]
        )
        logits = np.full(len(texts), self.bias[1] - self.bias[0], np.float64)
        for row_slice in slices(pc.binary_length(texts)):
            logits[row_slice] += _Features.of(texts[row_slice], len(margins)).means(
                margins
            )
        return (1 + np.tanh(logits / 2)) / 2

    def score(self, text: Column) -> Column:
        """Apply ``probabilities`` to a text column using an Arrow UDF."""

        @arrow_udf("double")
        def quality(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for texts in batches:
                yield pa.array(self.probabilities(texts))
            release_memory()

        return quality(text)

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the weights as a new Parquet table."""
        layers = {
            "layer": list(self._fields),
            "shape": [layer.shape for layer in self],
            "weights": [layer.ravel() for layer in self],
        }
        spark.createDataFrame(pa.table(layers)).write.parquet(path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "QualityModel":
        """Load a model written by ``save``."""
        rows = spark.read.parquet(path).take(len(cls._fields))
        return cls(
            **{row.layer: np.float32(row.weights).reshape(row.shape) for row in rows}
        )


def is_held_out() -> Column:
    """Check whether ``doc_id`` is in the one-third holdout split. Null ids are never held out."""
    return (crc32(col("doc_id").cast("string")) % 3).eqNullSafe(1)


def train(
    docs: DataFrame, labels: DataFrame, config: TrainingConfig = TrainingConfig()
) -> QualityModel:
    """Fit a model to the ``quality`` labels of the documents that are not held out.

    Labels other than 0 and 1 and labels with no matching document are ignored. An id with
    conflicting labels is treated as 0, and an id with several texts uses the first in sort order.
    If there are no labelled documents, every score is 0.5.
    """
    with discarding_steps(docs.sparkSession):
        model = _fit(_sample_training_data(docs, labels, config), config)
    release_memory()
    return model


def _fit(sample: pa.Table, config: TrainingConfig) -> QualityModel:
    texts = sample["text"].combine_chunks()
    feature_bags = [
        bag
        for row_slice in slices(pc.binary_length(texts), 2**20)
        for bag in _Features.of(texts[row_slice], config.buckets).bags()
    ]
    return _run_sgd(feature_bags, sample["quality"].to_pylist(), config)


def score_documents(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Return ``doc_id``, the ``held_out`` flag, ``score`` and ``predicted`` label for each row.

    The score depends only on the full text, so identical texts get identical scores. Null or blank
    texts are scored from the bias alone. A score of exactly 0.5 predicts 1. Empty input returns no
    rows, and other columns are ignored.
    """
    limit_arrow_batch_size(docs.sparkSession)
    scored = repartition_if_small(docs.select("doc_id", "text")).select(
        "doc_id",
        is_held_out().alias("held_out"),
        model.score(text_or_empty()).alias("score"),
    )
    return scored.withColumn("predicted", (col("score") >= 0.5).cast("int"))


def filter_by_quality(
    docs: DataFrame, model: QualityModel, min_score: float = 0.5
) -> DataFrame:
    """Return the documents that score at least ``min_score``.

    Empty input returns no rows, and other columns pass through.
    """
    limit_arrow_batch_size(docs.sparkSession)
    return docs.where(model.score(text_or_empty()) >= min_score)


def _sample_training_data(
    docs: DataFrame, labels: DataFrame, config: TrainingConfig
) -> pa.Table:
    sample_key = xxhash64(lit(config.seed), "doc_id").alias("draw")
    sampled_labels = (
        labels.where(col("quality").isin(0, 1) & ~is_held_out())
        .groupBy("doc_id")
        .agg(F.min("quality").cast("int").alias("quality"))
        .join(docs.select("doc_id"), "doc_id", "semi")
        .select("*", sample_key)
        .orderBy("draw")
        .limit(config.max_rows)
    )
    examples = materialize(
        docs.select("doc_id", text_or_empty().alias("text"))
        .where(octet_length("text") <= config.max_bytes)
        .join(broadcast(sampled_labels), "doc_id")
        .groupBy("draw", "quality")
        .agg(F.min("text").alias("text"))
    )
    sizes = (
        examples.select("draw", octet_length("text").alias("size"))
        .toArrow()
        .sort_by("draw")
    )
    over_limit_keys = sizes["draw"].to_numpy()[
        np.cumsum(sizes["size"].to_numpy()) > config.max_bytes
    ]
    if len(over_limit_keys):
        examples = examples.where(col("draw") < int(over_limit_keys[0]))
    return examples.toArrow().sort_by("draw")


def _run_sgd(
    feature_bags: list[tuple[np.ndarray, np.ndarray]],
    labels: list[int],
    config: TrainingConfig,
) -> QualityModel:
    """Minimize log loss with per-example SGD, decaying the learning rates linearly to zero."""
    rng = np.random.default_rng(config.seed)
    embeddings = np.zeros((config.buckets, config.dimensions), np.float32)
    output_weights = rng.standard_normal((config.dimensions, 2), np.float32)
    bias = np.zeros(2, np.float32)
    epochs = (rng.permutation(len(feature_bags)) for _ in range(config.steps))
    for step, text_idx in zip(range(config.steps), chain.from_iterable(epochs)):
        buckets, frequencies = feature_bags[text_idx]
        vectors = embeddings.take(buckets, axis=0)
        mean_embedding = frequencies @ vectors
        logits = mean_embedding @ output_weights + bias
        grad = np.exp(logits - logits.max())
        grad /= grad.sum()
        grad[labels[text_idx]] -= 1
        grad *= 1 - step / config.steps
        embeddings[buckets] = vectors - np.outer(
            frequencies, config.embedding_rate * output_weights @ grad
        )
        output_weights -= config.output_rate * np.outer(mean_embedding, grad)
        bias -= config.output_rate * grad
    return QualityModel(embeddings, output_weights, bias)
