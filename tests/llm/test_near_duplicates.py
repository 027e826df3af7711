"""Test that near-duplicate groups match a brute-force pairwise comparison."""

from itertools import combinations
from random import Random

import numpy as np
import pytest

from reelchatter.llm import near_duplicates, queries, superminhash
from reelchatter.llm.arrays import GOLDEN_RATIO_64, Ragged, mix
from reelchatter.llm.near_duplicates import Options
from reelchatter.llm.queries_sql import NEAR_DUPLICATE_GROUPS
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    documents,
    edge_case_documents,
    edge_case_rows,
    random_text,
    words,
)
from tests.support import assert_matches_sql, assert_rows


def shingles(text):
    tokens = (text or "").encode().lower().split()
    return {
        tuple(tokens[start : start + 5])
        for start in range(max(len(tokens) - 4, bool(tokens)))
    }


def brute_force_duplicate_groups(texts):
    shingle_sets, group_ids = list(map(shingles, texts)), list(range(len(texts)))
    for i, j in combinations(range(len(texts)), 2):
        if shingle_sets[i] and 100 * len(shingle_sets[i] & shingle_sets[j]) >= 75 * len(
            shingle_sets[i] | shingle_sets[j]
        ):
            low, high = sorted((group_ids[i], group_ids[j]))
            group_ids = [
                low if group_id == high else group_id for group_id in group_ids
            ]
    return [
        (n, len(shingle_sets[n]), group_ids[n], group_ids[n] == n)
        for n in range(len(texts))
    ]


def mutate_text(base_words, num_edits, seed):
    rng, mutated = Random(seed), list(base_words)
    for word in words(seed, num_edits):
        mutated[rng.randrange(len(mutated))] = word
    return " ".join(mutated)


def random_sets(sizes, seed=0):
    values = np.random.default_rng(seed).integers(0, 2**64, sum(sizes), np.uint64)
    return Ragged.of_sizes(values, sizes)


def test_early_stopping_matches_full_permutation_signatures():
    sets = random_sets([1, 0, 3, 200])
    signature_size = 16
    expected = np.full((4, signature_size), 2**64 - 1, np.uint64)
    for set_index, element in zip(sets.owners(), sets.values):
        slots = list(range(signature_size))
        draws = mix(
            element
            + np.arange(1, signature_size + 1, dtype=np.uint64) * GOLDEN_RATIO_64
        ).tolist()
        for rank, draw in enumerate(draws):
            swap_index = rank + (draw % 2**32 * (signature_size - rank) >> 32)
            slots[rank], slots[swap_index] = slots[swap_index], slots[rank]
            candidate = rank << 32 | draw >> 32
            expected[set_index, slots[rank]] = min(
                expected[set_index, slots[rank]], candidate
            )
    assert (superminhash.compute_signatures(sets, signature_size) == expected).all()


def test_estimates_are_unbiased_with_lower_variance_than_minhash():
    unions = random_sets([40] * 2_000)
    positions = np.arange(len(unions.values)) % 40
    left, right = (
        superminhash.compute_signatures(unions.where(mask), 128)
        for mask in (positions < 35, positions >= 5)
    )
    estimates = (left == right).mean(axis=1)
    assert estimates.mean() == pytest.approx(0.75, abs=0.003)
    assert estimates.var() < 0.65 * (0.75 * 0.25 / 128)
    assert (
        (
            superminhash.compute_band_keys(left, 32)
            == superminhash.compute_band_keys(right, 32)
        )
        .any(axis=1)
        .all()
    )


def test_sample_matches_sql(spark, data_dir, corpus_duck):
    actual = queries.near_duplicate_groups(spark, data_dir)
    assert_matches_sql(actual, corpus_duck, NEAR_DUPLICATE_GROUPS)


def test_similarity_threshold_case_folding_and_short_texts(spark):
    texts = [
        random_text(1, 104),
        random_text(1, 79),
        random_text(2, 104),
        random_text(2, 78),
    ]
    texts += ["A b\tC", "a  B c\n", "a b", "É", "é", "a\u00a0b", "", "", None, " "]
    expected = brute_force_duplicate_groups(texts)
    assert [row[2] for row in expected] == [0, 0, 2, 3, 4, 4, *range(6, 14)]
    assert_rows(
        near_duplicates.find_duplicate_groups(documents(spark, texts)), expected
    )


def test_large_clusters_transitive_matches_and_shared_passages_with_small_cells(
    spark, as_if_large
):
    base_words = words(1, 60)
    passage = random_text(2, 60)
    chain_words = words(3, 400)
    texts = [" ".join(base_words)] * 30 + [
        mutate_text(base_words, 1 + n % 3, 100 + n) for n in range(240)
    ]
    texts += [f"{passage} {random_text(500 + n, 6 + n % 25)}" for n in range(120)]
    texts += [" ".join(chain_words[start : start + 80]) for start in range(0, 320, 8)]
    texts += [mutate_text(words(4, 70), 1 + n % 2, 900 + n) for n in range(60)]
    Random(0).shuffle(texts)
    actual = near_duplicates.find_duplicate_groups(
        documents(spark, texts), Options(cell_shingles=3_000)
    )
    assert_rows(actual, brute_force_duplicate_groups(texts))


def test_handles_edge_case_rows(spark):
    expected = [
        (
            doc_id,
            len(shingles(text)),
            50 if doc_id is None else doc_id,
            doc_id is not None,
        )
        for doc_id, text, *_ in edge_case_rows()
    ]
    assert_rows(
        near_duplicates.find_duplicate_groups(edge_case_documents(spark)), expected
    )
    expected_deduplicated = {
        (*row, *CONFLICTING_COLUMNS) for row in edge_case_rows() if row[0] is not None
    }
    assert_rows(
        near_duplicates.drop_near_duplicates(edge_case_documents(spark)),
        expected_deduplicated,
    )


def test_handles_empty_input_and_rejects_invalid_options(spark):
    assert_rows(near_duplicates.find_duplicate_groups(documents(spark, [])), [])
    with pytest.raises(ValueError):
        Options(percent=0)
