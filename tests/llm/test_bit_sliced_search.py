"""Test that bit-sliced search exactly matches brute-force search."""

import math
from random import Random

import pytest

from reelchatter.llm import queries
from reelchatter.llm.bit_sliced_search import quantize, search
from reelchatter.llm.queries_sql import NEAREST_VECTORS
from tests.support import assert_matches_sql, assert_rows, physical_plan, table


def make_quantized_vectors(spark, rows):
    schema = "vec_id bigint, embedding array<double>, levels string, block string, score string"
    return quantize(table(spark, schema, rows))


def brute_force_top_k(rows, k):
    quantized = [
        (vec_id, [math.floor(256 * x) for x in vector]) for vec_id, vector in rows
    ]
    for query_id, query_vector in dict(quantized).items():
        scores = [
            (-sum(map(math.prod, zip(query_vector, vector))), other_id)
            for other_id, vector in quantized
            if other_id != query_id
        ]
        for rank, (score, vec_id) in enumerate(sorted(scores)[:k], start=1):
            yield query_id, rank, vec_id, -score


def test_sample_matches_sql_without_join(spark, data_dir, corpus_duck):
    actual = queries.nearest_vectors(spark, data_dir)
    assert "Join" not in physical_plan(actual)
    assert_matches_sql(actual, corpus_duck, NEAREST_VECTORS)


@pytest.mark.parametrize("magnitude", [0.005, 1, 1e6])
def test_handles_ties_signs_and_unequal_lengths_across_blocks(spark, magnitude):
    rng = Random(1)
    rows = [
        (n - 20, [rng.uniform(-magnitude, magnitude) for _ in range(rng.randint(0, 5))])
        for n in range(200)
    ]
    rows += [(1_000 + n, [magnitude] * 5) for n in range(100)] + rows[:3]
    vectors = make_quantized_vectors(spark, rows)
    actual = search(vectors, vectors, k=7, rows_per_block=100, queries_per_block=128)
    assert_rows(actual, brute_force_top_k(rows, 7))


def test_skips_invalid_vectors_and_allows_fewer_than_k_results(spark):
    valid_rows = [(0, [0.5, -0.001]), (1, [0.0, 0.0]), (2, [-1.0, 1.0])]
    invalid_vectors = [
        None,
        [1.0, None],
        [math.nan, 1.0],
        [math.inf],
        [-math.inf],
        [1e300],
    ]
    vectors = make_quantized_vectors(
        spark, [*valid_rows, *enumerate(invalid_vectors, start=3), (None, [9.0, 9.0])]
    )
    assert_rows(search(vectors, vectors), brute_force_top_k(valid_rows, 5))


def test_returns_no_rows_without_candidates_or_queries(spark):
    single = make_quantized_vectors(spark, [(0, [1.0])])
    empty = make_quantized_vectors(spark, [])
    for vectors, query_vectors in ((single, single), (single, empty), (empty, single)):
        assert_rows(search(vectors, query_vectors), [])


def test_raises_on_score_overflow(spark):
    large_vectors = make_quantized_vectors(spark, [(0, [1e12]), (1, [1e12])])
    with pytest.raises(Exception, match="exceed 62 bits"):
        search(large_vectors, large_vectors).collect()
