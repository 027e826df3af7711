"""Shards are evenly sized, preserve every row, and follow a uniform random permutation."""

from collections import Counter
from itertools import permutations
from zlib import crc32

import numpy as np
import pytest

from reelchatter.llm import queries, sharding
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    documents,
    edge_case_documents,
    edge_case_rows,
)
from tests.support import assert_rows, physical_plan, collect_rows


def expected_shard_positions(n_rows, n_shards):
    return sorted((index % n_shards, index // n_shards) for index in range(n_rows))


def test_communication_matrix_matches_uniform_permutation_distribution():
    source_sizes = np.array([3, 1, 2])
    target_sizes = np.array([2, 2, 2])
    row_offsets = 3 * np.repeat(range(3), source_sizes)
    exact_counts = Counter(
        tuple(np.bincount(row_offsets + assignment, minlength=9))
        for assignment in permutations(np.repeat(range(3), target_sizes))
    )
    sampled_counts = Counter(
        tuple(
            sharding.sample_communication_matrix(
                source_sizes, target_sizes, seed
            ).ravel()
        )
        for seed in range(4_000)
    )
    assert set(sampled_counts) == set(exact_counts)
    assert all(
        sampled_counts[matrix] / 4_000
        == pytest.approx(exact_counts[matrix] / 720, abs=0.02)
        for matrix in exact_counts
    )


def test_communication_matrix_has_exact_marginals_for_billions_of_rows():
    source_sizes = np.full(2_400, 10**7)
    target_sizes = np.full(24, 10**9)
    counts = sharding.sample_communication_matrix(source_sizes, target_sizes, 0)
    assert (counts.sum(axis=1) == source_sizes).all() and (
        counts.sum(axis=0) == target_sizes
    ).all()
    assert counts.std() == pytest.approx((10**7 / 24 * 23 / 24) ** 0.5, rel=0.03)


def test_sample_manifest_uses_single_shuffle(spark, data_dir, sample_texts):
    manifest_df = queries.shard_manifest(spark, data_dir)
    plan = physical_plan(manifest_df)
    assert plan.count("Exchange hashpartitioning") == 1
    assert not any(name in plan for name in ("Python", "Arrow", "RDD"))
    assert collect_rows(manifest_df, "shard", "slot") == expected_shard_positions(
        len(sample_texts), 24
    )
    expected = [
        (doc_id, len(text.encode()) + 8, crc32(text.encode()), "rows", None)
        for doc_id, text in sample_texts.items()
    ]
    assert_rows(manifest_df.drop("shard", "slot"), expected)


def test_shuffle_is_random_and_reproducible_by_seed(spark, as_if_large):
    def get_assignments(seed):
        return np.array(
            collect_rows(sharding.shuffle_into_shards(spark.range(5_000), 3, seed))
        )

    assignments = get_assignments(1)
    assert sorted(map(tuple, assignments[:, 1:])) == expected_shard_positions(5_000, 3)
    assert np.abs(np.corrcoef(assignments.T)[0, 1:]).max() < 0.05
    assert (assignments == get_assignments(1)).all()
    assert (assignments[:, 1] == get_assignments(2)[:, 1]).mean() == pytest.approx(
        1 / 3, abs=0.05
    )


def test_writes_edge_case_rows_unchanged(spark, tmp_path):
    docs = edge_case_documents(spark).selectExpr("*", "'old' AS shard", "'old' AS slot")
    sharding.write_shards(sharding.shuffle_into_shards(docs, 5), f"{tmp_path}/out")
    written_df = spark.read.parquet(f"{tmp_path}/out")
    assert_rows(
        written_df.drop("shard", "slot"),
        [(*row, *CONFLICTING_COLUMNS) for row in edge_case_rows()],
    )
    assert collect_rows(written_df, "shard", "slot") == expected_shard_positions(
        len(edge_case_rows()), 5
    )


def test_handles_empty_input_and_rejects_zero_shards(spark):
    assert_rows(sharding.shuffle_into_shards(documents(spark, [])), [])
    with pytest.raises(ValueError):
        sharding.shuffle_into_shards(spark.range(1), 0)
