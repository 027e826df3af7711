"""Tests for the blockwise cosine similarity search over titles."""

import numpy as np
import pytest

from reelchatter.operators import similarity
from reelchatter.operators.ordering import top_k
from tests.support import assert_rows, table


@pytest.mark.parametrize("holders", [3, 100])
def test_blocks_emit_only_top_k_similar_titles(spark, monkeypatch, holders):
    rng = np.random.default_rng(3)
    occurrences = np.zeros((300, 600), int)
    for word_counts in occurrences.T:
        word_counts[rng.choice(300, holders, replace=False)] = rng.integers(
            1, 10**6, holders
        )
    counts = [
        (str(t), f"w{w}", int(occurrences[t, w])) for t, w in np.argwhere(occurrences)
    ]
    vectors = occurrences / np.maximum(
        np.linalg.norm(occurrences, axis=1, keepdims=True), 1
    )
    similarities = vectors @ vectors.T * (1 - np.eye(300))
    expected = [
        (str(title), rank, str(neighbor), scores[neighbor])
        for title, scores in enumerate(similarities)
        for rank, neighbor in enumerate(np.argsort(-scores)[:2], start=1)
        if scores[neighbor] > 0
    ]
    candidate_counts = []

    def spy_top_k(df, *args):
        candidate_counts.append(df.count())
        return top_k(df, *args)

    monkeypatch.setattr(similarity, "top_k", spy_top_k)
    counts = table(spark, "title_key string, word string, occurrences bigint", counts)
    assert_rows(similarity.find_similar_titles(counts, 2, 100), expected)
    num_blocks = max(3, (2 * spark.sparkContext.defaultParallelism) ** 0.5)
    assert sum(candidate_counts) <= 300 * 2 * num_blocks
