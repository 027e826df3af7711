"""Topic modelling with latent Dirichlet allocation (LDA) over per-episode word counts.

The model is fitted by expectation maximization (Asuncion et al., "On Smoothing and Inference for
Topic Models", 2009). Episodes and their topic mixtures stay in their partitions throughout. Only
the fixed-size matrix of topics by hashed words is transferred between iterations.
"""

from collections.abc import Iterable, Iterator
from functools import partial
from math import ceil
from operator import add, attrgetter
from typing import NamedTuple

import numpy as np
from pyspark import Broadcast, StorageLevel
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    collect_list,
    desc,
    lit,
    log,
    pmod,
    posexplode,
    sort_array,
    struct,
    xxhash64,
)

from reelchatter.operators.joins import lookup_join
from reelchatter.operators.ordering import top_k
from reelchatter.operators.splits import SEED
from reelchatter.parallel import num_tasks_for_small_input
from reelchatter.schemas import EPISODE_KEY_COLUMNS
from reelchatter.scratch import materialize
from reelchatter.sources.tables import empty_table

NUM_HASH_FEATURES = 2**16
EPISODE_PRIOR, TOPIC_PRIOR = 1.1, 1.001
ENTRIES_PER_TASK = 4_000_000

_ENTRIES_PER_BLOCK = 50_000
_FITTED_SCHEMA = "title_key string, episode int, mix array<double>"
_TOPIC_SCHEMA = "topic int, top_words array<string>, word_weights array<double>"
_TOPIC_SHARE_SCHEMA = "title_key string, episode int, topic int, share double"


class Topics(NamedTuple):
    """Each topic's ``top_words`` with their weights, and each episode's ``share`` of each topic."""

    words: DataFrame
    mixes: DataFrame


class _Block(NamedTuple):
    """Concatenated sparse episode vectors, with expected counts by topic and episode in ``mixes``.

    Each episode has ``sizes`` entries, whose ``columns`` index into ``slots``, the block's distinct
    hash buckets.
    """

    episodes: list[tuple]
    sizes: np.ndarray
    slots: np.ndarray
    columns: np.ndarray
    occurrences: np.ndarray
    mixes: np.ndarray


class _PartitionState(NamedTuple):
    """One partition's episode blocks, and their ``occurrences`` by topic and hash bucket."""

    blocks: list[_Block]
    occurrences: np.ndarray | None = None


def fit_topics(
    counts: DataFrame,
    k: int = 10,
    num_features: int = NUM_HASH_FEATURES,
    iterations: int = 30,
    words_per_topic: int = 10,
) -> Topics:
    """Fit ``k`` topics to per-episode word counts.

    Every iteration uses all episodes and all occurrences. Words are hashed into ``num_features``
    buckets, which bounds the size of the model and episode vectors without dropping any words.
    """
    spark = counts.sparkSession
    counts = materialize(counts)
    if counts.isEmpty():
        return Topics(
            empty_table(spark, _TOPIC_SCHEMA), empty_table(spark, _TOPIC_SHARE_SCHEMA)
        )
    documents = build_episode_vectors(counts, num_features)
    cores = spark.sparkContext.defaultParallelism
    tasks_per_core = ceil(counts.count() / (cores * ENTRIES_PER_TASK))
    documents = documents.repartition(
        tasks_per_core * (num_tasks_for_small_input(documents) or cores),
        *EPISODE_KEY_COLUMNS,
    )
    mixtures = _fit_topic_mixtures(documents, k, num_features, iterations)
    return Topics(
        _rank_topic_words(counts, mixtures, k, words_per_topic),
        mixtures.select(
            *EPISODE_KEY_COLUMNS, posexplode("mix").alias("topic", "share")
        ),
    )


def build_episode_vectors(
    counts: DataFrame, num_features: int = NUM_HASH_FEATURES
) -> DataFrame:
    """Build a sparse ``features`` vector of hashed term frequencies for each episode."""
    entries = sort_array(collect_list(struct("slot", "occurrences")))
    # No SQL expression builds a sparse vector, so write its struct and read it back as a VectorUDT.
    vector_struct = struct(
        lit(0).cast("tinyint").alias("type"),
        lit(num_features).alias("size"),
        entries["slot"].alias("indices"),
        entries["occurrences"].cast("array<double>").alias("values"),
    )
    documents = (
        counts.groupBy(
            *EPISODE_KEY_COLUMNS,
            pmod(xxhash64("word"), num_features).cast("int").alias("slot"),
        )
        .agg(F.sum("occurrences").alias("occurrences"))
        .groupBy(*EPISODE_KEY_COLUMNS)
        .agg(vector_struct.alias("features"))
    )
    return materialize(
        documents,
        documents.select(*EPISODE_KEY_COLUMNS).schema.add("features", VectorUDT()),
    )


def _fit_topic_mixtures(
    documents: DataFrame, k: int, num_features: int, iterations: int
) -> DataFrame:
    """Fit each episode's topic mixture (``mix``).

    Only the topics are randomly initialized, so the result does not depend on partitioning.
    """
    spark = documents.sparkSession
    storage_level = StorageLevel.MEMORY_AND_DISK
    topic_word_counts = np.random.default_rng(SEED).gamma(4, size=(k, num_features))
    broadcasts = []
    states = prev_states = documents.rdd.mapPartitions(
        lambda rows: [_PartitionState(list(_iter_blocks(rows, k)))]
    )
    try:
        for _ in range(iterations):
            broadcasts.append(spark.sparkContext.broadcast(topic_word_counts))
            prev_states, states = states, states.map(
                partial(_run_em_step, model=broadcasts[-1])
            ).persist(storage_level)
            topic_word_counts = states.map(attrgetter("occurrences")).treeReduce(add)
            prev_states.unpersist()
        return materialize(
            spark.createDataFrame(states.flatMap(_iter_topic_mixtures), _FITTED_SCHEMA)
        )
    finally:
        prev_states.unpersist()
        states.unpersist()
        for model in broadcasts:
            model.destroy()


def _iter_blocks(documents: Iterable[Row], k: int) -> Iterator[_Block]:
    pending, num_entries = [], 0
    for document in documents:
        pending.append(document)
        num_entries += len(document.features.indices)
        if num_entries >= _ENTRIES_PER_BLOCK:
            yield _block(pending, k)
            pending, num_entries = [], 0
    if pending:
        yield _block(pending, k)


def _block(documents: list[Row], k: int) -> _Block:
    vectors = [document.features for document in documents]
    indices = np.concatenate([vector.indices for vector in vectors])
    slots, columns = np.unique(indices, return_inverse=True)
    return _Block(
        episodes=[(document.title_key, document.episode) for document in documents],
        sizes=np.array([len(vector.indices) for vector in vectors]),
        slots=slots,
        columns=columns.astype(np.min_scalar_type(len(slots))),
        occurrences=np.concatenate([vector.values for vector in vectors]),
        mixes=np.zeros((k, len(documents))),
    )


def _run_em_step(part: _PartitionState, model: Broadcast) -> _PartitionState:
    """Allocate word counts to topics in proportion to topic-word weights and episode mixtures."""
    topics = model.value + (TOPIC_PRIOR - 1)
    topics /= topics.sum(axis=1, keepdims=True)
    blocks = []
    topic_word_counts = np.zeros_like(topics)
    for block in part.blocks:
        columns = block.columns.astype(np.intp)
        expected_counts = topics.take(block.slots, axis=1).take(columns, axis=1)
        expected_counts *= np.repeat(
            block.mixes + (EPISODE_PRIOR - 1), block.sizes, axis=1
        )
        expected_counts *= block.occurrences / expected_counts.sum(axis=0)
        for topic_counts, entry_counts in zip(topic_word_counts, expected_counts):
            topic_counts[block.slots] += np.bincount(columns, entry_counts)
        starts = np.cumsum(block.sizes) - block.sizes
        blocks.append(
            block._replace(mixes=np.add.reduceat(expected_counts, starts, axis=1))
        )
    return _PartitionState(blocks, topic_word_counts)


def _iter_topic_mixtures(part: _PartitionState) -> Iterator[tuple]:
    for block in part.blocks:
        smoothed = block.mixes + EPISODE_PRIOR
        for episode, mixture in zip(
            block.episodes, (smoothed / smoothed.sum(axis=0)).T.tolist()
        ):
            yield *episode, mixture


def _rank_topic_words(
    counts: DataFrame, mixtures: DataFrame, k: int, words_per_topic: int
) -> DataFrame:
    """Return the words that contribute most to each topic's KL divergence from the corpus.

    An episode's word counts are allocated by its topic mixture, so a word that is common across
    the corpus has the same weight in every topic and ranks highly in none.
    """
    counts_by_topic = array(
        *(F.sum(col("occurrences") * col("mix")[topic]) for topic in range(k))
    )
    words = materialize(
        lookup_join(counts, mixtures, EPISODE_KEY_COLUMNS, ["word"])
        .groupBy("word")
        .agg(
            F.sum("occurrences").alias("everywhere"),
            counts_by_topic.alias("shared_out"),
        )
        .select("word", "everywhere", posexplode("shared_out").alias("topic", "here"))
    )
    # Safe to broadcast: there are only k topics.
    topic_totals = broadcast(words.groupBy("topic").agg(F.sum("here").alias("size")))
    weight = col("here") / col("size")
    corpus_weight = col("everywhere") / words.agg(F.sum("here")).first()[0]
    order = [desc(weight * log(weight / corpus_weight)), "word"]
    ranked = sort_array(collect_list(struct("rank", "word", weight.alias("weight"))))
    return (
        top_k(words.join(topic_totals, "topic"), ["topic"], order, words_per_topic)
        .groupBy("topic")
        .agg(ranked["word"].alias("top_words"), ranked["weight"].alias("word_weights"))
    )
