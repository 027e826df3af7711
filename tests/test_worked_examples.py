"""Tests for plans on small tables with hand-computed expected values."""

import math
from datetime import date

import pytest

from reelchatter import schemas
from reelchatter.cli import get_plans
from reelchatter.sources.tables import table_path
from tests.support import assert_rows, make_feed_row, collect_rows, segment, table

PLANS = get_plans()
MONDAY, WEEK = 1_704_067_200, 7 * 86_400
FIELDS = ("1", "2", "about")

TABLES = {
    "timed_comments": [
        (1, "A", 1, 0, MONDAY + 3_600, "ab"),
        (2, "A", 1, 1, MONDAY + 3_601, "c"),
        (3, "A", 3, 0, MONDAY + WEEK, "ab ab"),
        (4, "B", 2, 0, MONDAY + WEEK, "c de"),
    ],
    "title_info": [(1, "A", "x", "n", *FIELDS), (2, "B", "x", "m", *FIELDS)],
    "labelled_reviews": [
        (1, "ba", "no"),
        (2, "a", "yes"),
        (3, "🎂", None),
        (4, None, "no"),
    ],
    "sentiment_weights": [("embedding", 1, "x", [0.0]), ("embedding", 2, "c", [0.0])],
    "word_lexicon": [],
    "stop_words": [],
    "comment_feed": [make_feed_row(1), make_feed_row(2, create_time="soon")],
    "api_requests": [
        {"request_id": 1, "route": "list"},
        {"request_id": 2, "route": "info"},
    ],
    "comment_segments": [segment(1, 1, 0, "good", None), segment(2, 1, 1, payload="{")],
}


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = tmp_path_factory.mktemp("tables")
    for name, rows in TABLES.items():
        table(spark, schemas.TABLES[name], rows).coalesce(1).write.parquet(
            table_path(path, name)
        )
    return str(path)


def test_set_fingerprint(spark, folder):
    actual = collect_rows(PLANS["set_fingerprint"](spark, folder))
    assert actual[0] == ("A", 1, 2, "759efd0414016241802a781c37e448a4")


def test_schema_conform_writes_accepted_and_rejected_rows(spark, folder, tmp_path):
    PLANS["schema_conform"](spark, folder, str(tmp_path))
    assert_rows(spark.read.parquet(f"{tmp_path}/accepted"), [(1, "t", 1, 0, 0, "x")])
    rejected_df = spark.read.parquet(f"{tmp_path}/rejected")
    assert collect_rows(rejected_df, "raw_create_time", "reject_reason") == [
        ("soon", "bad_create_time")
    ]


def test_segment_flatten_writes_unreadable_payloads(spark, folder, tmp_path):
    flattened_df = PLANS["segment_flatten"](spark, folder, f"{tmp_path}/out")
    assert collect_rows(flattened_df, "position", "valid") == [(1, True), (2, False)]
    assert_rows(
        spark.read.parquet(f"{tmp_path}/out"),
        [(2, 1, "v1", 1, "{", "unreadable_payload")],
    )
