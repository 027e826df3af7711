"""Tests for parsing, splitting and encoding labelled text, and for training both model types."""

import json
import math
from collections import Counter

import numpy as np
import pytest
from pyspark.ml import PipelineModel

from reelchatter import schemas
from reelchatter.functions import lstm
from reelchatter.jobs import classifier_training
from reelchatter.operators import classifier, encoding
from reelchatter.operators.encoding import CharacterEncoder
from reelchatter.plans import sentiment
from reelchatter.sources import labelled_csv
from reelchatter.sources.tables import read_table
from tests import brute_force
from tests.support import assert_rows, comments, read_input_rows, collect_rows, table

# Synthetic CSV files, each covering different parsing edge cases.
CSV_BODIES = [
    '\ufeff"label",x,evaluation\r\n\r\npos,1,"a,""b""\r\n\r\nc\\"\r\nneg\r\n"",, \r\n',
    '\n\nevaluation,label\n5" disk,neg,extra\n""\n,\n"x"y,pos',
    f'evaluation,label\n"{"long, " * 20_000}",pos\n',
    "Evaluation,label\na,b\n",
    "",
]


def compute_majority_class_share(labels):
    counts = Counter(labels)
    return max(counts.values()) / counts.total()


@pytest.fixture(scope="module")
def usable(data_dir):
    rows = read_input_rows(data_dir, "labelled_reviews")
    return [row for row in rows if row["evaluation"] and row["label"]]


@pytest.fixture(scope="module")
def csv_records(data_dir):
    return list(
        brute_force.parse_csv_records(read_input_rows(data_dir, "review_files"))
    )


def test_csv_parsing_edge_cases(spark):
    rows = [
        {"file_id": file_id, "body": body} for file_id, body in enumerate(CSV_BODIES)
    ]
    files_df = table(spark, schemas.CSV_FILES, rows)
    assert_rows(
        labelled_csv.parse_records(files_df), brute_force.parse_csv_records(rows)
    )
    assert collect_rows(
        labelled_csv.find_invalid_files(files_df), "file_id", "reject_reason"
    ) == [
        (3, "no_evaluation_column"),
        (4, "no_evaluation_column,no_label_column"),
    ]


def test_encoder_handles_padding_truncation_and_unknown_characters(spark):
    encoder = CharacterEncoder(
        table(spark, "token string, token_id int", [("a", 1), ("🎂", 2)])
    )
    texts_df = table(spark, "text string", zip(["ax🎂", "aa🎂a🎂xx", "", None]))
    actual_df = texts_df.select(
        "text", encoder.for_training("text", 4), encoder.for_serving("text", 4)
    )
    expected = [
        ("ax🎂", [1, 0, 2, 0], [0, 0, 1, 2]),
        ("aa🎂a🎂xx", [1, 2, 0, 0], [1, 2, 1, 2]),
        ("", [0] * 4, [0] * 4),
        (None, [0] * 4, [0] * 4),
    ]
    assert_rows(actual_df, expected)


def test_held_out_predictions_contain_truncated_model_input(spark):
    rows = [(row_id, f"{row_id}{'好' * 179}🎂", "good") for row_id in range(20)]
    actual_df = classifier_training.predict_held_out(
        table(spark, schemas.LABELLED_TEXT, rows)
    )
    assert_rows(actual_df.drop("row_id"), [("好" * 179 + "🎂", "good", "good")] * 2)


def test_encoding_and_training_support_over_1000_labels(spark):
    rows = [(n, chr(0x4E00 + n) * 3, f"class {n}") for n in range(1_001)]
    labelled_df = table(spark, schemas.LABELLED_TEXT, rows)
    encoded_df = encoding.with_one_hot(
        labelled_df, encoding.build_label_index(labelled_df)
    )
    assert np.array_equal([row[-1] for row in collect_rows(encoded_df)], np.eye(1_001))
    predictions_df = classifier.predict(classifier.fit(labelled_df), labelled_df)
    assert classifier.accuracy(predictions_df).first().accuracy > 0.99


def test_saved_scores_include_model_uid(spark, tmp_path):
    labelled_df = table(
        spark, schemas.LABELLED_TEXT, [(1, "好", "good"), (2, "差", "bad")]
    )
    classifier_training.retrain_and_score(
        labelled_df, comments(spark, "差"), str(tmp_path)
    )
    saved_model = PipelineModel.load(f"{tmp_path}/model")
    assert_rows(
        spark.read.parquet(f"{tmp_path}/scores"), [(1, "t", 1, "bad", saved_model.uid)]
    )


def test_classifier_handles_empty_unseen_and_long_text(spark):
    examples = [(1, "好", "good"), (2, "好\n🎂", "good"), (3, "差", "bad")]
    model = classifier.fit(table(spark, schemas.LABELLED_TEXT, examples))
    comments_df = comments(spark, "", "unseen", "差差", "差" * 999 + "好" * 180)
    actual = collect_rows(
        classifier_training.classify_comments(model, comments_df), "id", "sentiment"
    )
    assert [label for _, label in actual] == ["unknown", "good", "bad", "good"]


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(1)
    shapes = [(4, 2), (2, 12), (3, 12), (1, 12), (3, 2), (1, 2)]
    weights = lstm.Weights(*map(rng.standard_normal, shapes))
    batch = np.array([[1, 0], [4, 0], [1, 2]]), np.array([1, 0]), rng.random((2, 3))
    _, gradients = lstm.loss_and_gradients(weights, *batch)
    for matrix, gradient in zip(weights, gradients):
        for idx in np.ndindex(matrix.shape):
            losses, value = [], matrix[idx]
            for matrix[idx] in (value + 1e-6, value - 1e-6):
                losses.append(lstm.loss_and_gradients(weights, *batch)[0])
            matrix[idx] = value
            assert gradient[idx] == pytest.approx(
                (losses[0] - losses[1]) / 2e-6, abs=1e-7
            )
