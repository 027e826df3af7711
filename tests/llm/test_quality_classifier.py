"""The classifier uses only training-split labels and scores the full text of each document."""

from zlib import crc32

import numpy as np
import pyarrow as pa
import pytest

from reelchatter.llm import quality_classifier, queries
from reelchatter.llm.quality_classifier import QualityModel, TrainingConfig
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    documents,
    edge_case_documents,
    edge_case_rows,
    random_text,
)
from tests.support import assert_rows, read_input_rows, collect_rows, table

FAST_TRAINING = TrainingConfig(steps=1_000, buckets=2**12)
LABELS_SCHEMA = "doc_id bigint, quality int"


def is_held_out(doc_id):
    return crc32(str(doc_id).encode()) % 3 == 1


def make_text(quality, seed, length=30):
    """Generate random, non-recurring words. The two quality classes differ only in their alphabet."""
    return random_text(seed, length, letters="aeilnorst" if quality else "aqxzjkwvy")


@pytest.fixture(scope="module")
def docs(spark):
    return documents(spark, [make_text(doc_id % 2, doc_id) for doc_id in range(60)])


@pytest.fixture(scope="module")
def model(spark, docs):
    labels = table(spark, LABELS_SCHEMA, [(n, n % 2) for n in range(60)])
    return quality_classifier.train(docs, labels, FAST_TRAINING)


def test_held_out_accuracy_on_sample(spark, data_dir, sample_texts):
    scored_rows = collect_rows(queries.quality_scores(spark, data_dir))
    assert [row[:2] for row in scored_rows] == [
        (n, is_held_out(n)) for n in sorted(sample_texts)
    ]
    assert all(
        0 <= score <= 1 and predicted == (score >= 0.5)
        for *_, score, predicted in scored_rows
    )
    labels = {
        row["doc_id"]: row["quality"] for row in read_input_rows(data_dir, "labels")
    }
    for quality in (0, 1):
        is_correct = [
            row[3] == quality
            for row in scored_rows
            if row[1] and labels.get(row[0]) == quality
        ]
        assert np.mean(is_correct) >= 0.9


def test_generalizes_to_unseen_words_and_scores_without_truncation(model):
    mostly_low_quality = f"{make_text(1, 102, 2_000)} {make_text(0, 103, 40_000)}"
    scores = model.probabilities(
        pa.array([make_text(1, 100), make_text(0, 101), mostly_low_quality])
    )
    assert (scores > 0.5).tolist() == [True, False, False]


def test_training_ignores_held_out_invalid_and_duplicate_labels(spark, docs, model):
    labels = [(n, (n + is_held_out(n)) % 2) for n in range(60)] * 2
    labels += [(None, 0), (2, None), (3, 7), (999, 0)]
    retrained = quality_classifier.train(
        docs.repartition(5), table(spark, LABELS_SCHEMA, labels), FAST_TRAINING
    )
    assert all(map(np.array_equal, model, retrained))


@pytest.mark.parametrize("bound", [{"max_rows": 2}, {"max_bytes": 500}])
def test_training_sample_respects_size_limits(spark, docs, model, bound):
    labels = table(spark, LABELS_SCHEMA, [(n, n % 2) for n in range(60)])
    limited_model = quality_classifier.train(
        docs, labels, TrainingConfig(steps=50, buckets=2**12, **bound)
    )
    assert (
        0
        < limited_model.embeddings.any(axis=1).sum()
        < model.embeddings.any(axis=1).sum() / 3
    )


def test_model_save_load_round_trip(spark, model, tmp_path):
    model.save(spark, f"{tmp_path}/model")
    assert all(
        map(np.array_equal, model, QualityModel.load(spark, f"{tmp_path}/model"))
    )


def test_batch_scores_match_individual_scores_on_edge_cases(spark, model):
    expected_scores = [
        model.probabilities(pa.array([row[1] or ""])).item() for row in edge_case_rows()
    ]
    scores_df = quality_classifier.score_documents(edge_case_documents(spark), model)
    assert_rows(
        scores_df.select("doc_id", "score"),
        zip((row[0] for row in edge_case_rows()), expected_scores),
    )
    passing_rows = [
        (*row, *CONFLICTING_COLUMNS)
        for row, score in zip(edge_case_rows(), expected_scores)
        if score >= 0.5
    ]
    assert_rows(
        quality_classifier.filter_by_quality(edge_case_documents(spark), model),
        passing_rows,
    )


def test_handles_empty_labels_and_documents(spark, docs, model):
    untrained = quality_classifier.train(docs, table(spark, LABELS_SCHEMA, []))
    scores_df = quality_classifier.score_documents(docs, untrained)
    assert set(collect_rows(scores_df, "score", "predicted")) == {(0.5, 1)}
    assert_rows(quality_classifier.score_documents(documents(spark, []), model), [])
