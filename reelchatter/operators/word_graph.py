"""TextRank (Mihalcea and Tarau, 2004): score words by PageRank on their co-occurrence graph."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    col,
    count,
    greatest,
    inline,
    least,
    lit,
    size,
)

from reelchatter.operators.joins import broadcast_if_small, skew_join
from reelchatter.operators.tokens import Tokenizer
from reelchatter.schemas import TITLE_KEY_COLUMNS
from reelchatter.scratch import materialize, materialize_with_cleanup

DAMPING = 0.85
MAX_TASK_EDGES = 2_000_000

_NODE_KEY = ("title_key", "word")
_SCORE_SCHEMA = "title_key string, word string, score double"


def build_cooccurrence_edges(comments: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Count adjacent word pairs per title as undirected edges.

    Each edge has ``word`` < ``other``, and its count as ``weight``.
    """
    words = col("words")
    next_words = F.slice(words, 2, size(words)).alias("following")
    return (
        tokenizer.with_words(comments.select(*TITLE_KEY_COLUMNS, "content"))
        .select(
            *TITLE_KEY_COLUMNS,
            inline(arrays_zip(words, next_words)).alias("one", "next"),
        )
        .where(col("one") != col("next"))
        .groupBy(
            *TITLE_KEY_COLUMNS,
            least("one", "next").alias("word"),
            greatest("one", "next").alias("other"),
        )
        .agg(count("*").alias("weight"))
    )


def compute_word_rank(
    edges: DataFrame, iterations: int = 10, max_task_edges: int = MAX_TASK_EDGES
) -> DataFrame:
    """Compute the TextRank ``score`` of every word with an edge. Scores average 1 per title.

    A title with at most ``max_task_edges`` edges is shuffled once, and a single task runs all its
    iterations. Larger graphs stay distributed and need one join per iteration. Both strategies
    produce the same scores.
    """

    def rank_title(graph: pa.Table) -> pa.Table:
        return _pagerank_in_memory(graph, iterations)

    def compute() -> DataFrame:
        valid_edges = materialize(edges.dropna(subset=TITLE_KEY_COLUMNS))
        edge_counts = valid_edges.groupBy(*TITLE_KEY_COLUMNS).count()
        large_titles = materialize(
            edge_counts.where(col("count") > max_task_edges).select(*TITLE_KEY_COLUMNS)
        )
        large_titles = broadcast_if_small(large_titles)
        small_graphs = valid_edges.join(
            large_titles, list(TITLE_KEY_COLUMNS), "anti"
        ).groupBy(*TITLE_KEY_COLUMNS)
        scores = small_graphs.applyInArrow(rank_title, _SCORE_SCHEMA)
        if large_titles.isEmpty():
            return scores
        large_graphs = materialize(
            valid_edges.join(large_titles, list(TITLE_KEY_COLUMNS), "semi")
        )
        return scores.unionByName(_pagerank_with_joins(large_graphs, iterations))

    return materialize_with_cleanup(edges.sparkSession, compute)


def _pagerank_in_memory(graph: pa.Table, iterations: int) -> pa.Table:
    endpoints = pa.concat_arrays(
        [*graph["word"].chunks, *graph["other"].chunks]
    ).dictionary_encode()
    src = endpoints.indices.to_numpy().astype(np.int64)
    dst = np.roll(src, graph.num_rows)
    weights = np.tile(graph["weight"].to_numpy(), 2)
    transition_probs = weights / np.bincount(src, weights)[src]
    scores = np.ones(len(endpoints.dictionary))
    for _ in range(iterations):
        scores = (
            1 - DAMPING + DAMPING * np.bincount(dst, transition_probs * scores[src])
        )
    title_keys = pa.repeat(graph["title_key"][0], len(scores))
    return pa.table(
        {"title_key": title_keys, "word": endpoints.dictionary, "score": scores}
    )


def _pagerank_with_joins(edges: DataFrame, iterations: int) -> DataFrame:
    reversed_edges = edges.select(
        *TITLE_KEY_COLUMNS,
        col("other").alias("word"),
        col("word").alias("other"),
        "weight",
    )
    directed_edges = edges.unionByName(reversed_edges)
    weighted_degrees = directed_edges.groupBy(*_NODE_KEY).agg(
        F.sum("weight").alias("strength")
    )
    transition_probs = materialize(
        skew_join(directed_edges, weighted_degrees, _NODE_KEY, ["other"]).select(
            *_NODE_KEY, "other", (col("weight") / col("strength")).alias("flow")
        )
    )
    scores = materialize(weighted_degrees.select(*_NODE_KEY, lit(1.0).alias("score")))
    incoming_score = F.sum(col("flow") * col("score"))
    # Both join sides are materialized, so AQE can split partitions skewed by high-degree words.
    for _ in range(iterations):
        scores = materialize(
            transition_probs.join(broadcast_if_small(scores), list(_NODE_KEY))
            .groupBy(*TITLE_KEY_COLUMNS, col("other").alias("word"))
            .agg((1 - DAMPING + DAMPING * incoming_score).alias("score"))
        )
    return scores
