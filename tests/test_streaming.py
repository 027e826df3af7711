"""Streaming jobs handle late and duplicate rows, and restart without data loss or duplication."""

import pytest

from reelchatter import schemas
from reelchatter.jobs import feed_load
from reelchatter.operators.tokens import Tokenizer
from reelchatter.plans import inputs
from reelchatter.sources import files
from reelchatter.sources.catalog_store import read_catalog
from reelchatter.sources.comment_store import read_comments
from reelchatter.sources.dataset import Dataset
from reelchatter.streaming import ingest, progress, statistics
from reelchatter.streaming.runner import read_landing_stream
from tests import brute_force
from tests.support import (
    make_feed_row,
    read_input_rows,
    make_page,
    collect_rows,
    segment,
    table,
)

LONG_PADDING = " " * 255


@pytest.fixture
def deliver(spark, tmp_path):
    """Provide a helper that appends landing rows, runs a job on them and returns the store."""

    def run(job, *args, **rows_by_table):
        streams = []
        for name, rows in rows_by_table.items():
            path = f"{tmp_path}/{name}"
            schema = schemas.TABLES[name]
            table(spark, schema, rows).coalesce(1).write.parquet(path, mode="append")
            streams.append(read_landing_stream(spark, path, schema))
        job(*streams, *args, f"{tmp_path}/store").awaitTermination()
        return Dataset(spark, f"{tmp_path}/store")

    return run


def test_late_comments_are_stored_exactly_once(deliver):
    invalid_row = make_feed_row(7, episode=None)
    deliver(
        ingest.ingest_comments,
        comment_feed=[make_feed_row(5, LONG_PADDING + "a"), invalid_row],
    )
    late_rows = [
        make_feed_row(1, LONG_PADDING + "b"),
        make_feed_row(2, "old", create_time="-9"),
        invalid_row,
    ]
    store = deliver(ingest.ingest_comments, comment_feed=late_rows)
    assert collect_rows(read_comments(store), "id", "content") == [
        (1, LONG_PADDING + "a"),
        (2, "old"),
    ]
    assert collect_rows(store.read(feed_load.REJECTED_COMMENTS), "reject_reason") == [
        ("no_episode",)
    ]


def test_catalog_upsert_ignores_stale_rows(deliver):
    def make_row(ingest_seq, title):
        return {"ingest_seq": ingest_seq, "title": title, "type": str(ingest_seq)}

    deliver(ingest.ingest_titles, title_feed=[make_row(5, "A"), make_row(6, "B")])
    store = deliver(
        ingest.ingest_titles, title_feed=[make_row(1, "A"), make_row(7, "B")]
    )
    actual = collect_rows(read_catalog(store), "id", "title", "type", "last_seq")
    assert actual == [(1, "A", "5", 5), (2, "B", "7", 7)]


def test_segments_are_buffered_until_page_arrives(deliver):
    early_segments = [
        segment(1, 1, 0),
        segment(2, 1, 1, "a"),
        segment(3, 3, 0, "x"),
        segment(4, 9, 0, "x"),
    ]
    store = deliver(
        ingest.ingest_crawls,
        video_pages=[make_page(2, "B")],
        comment_segments=early_segments,
    )
    assert collect_rows(read_comments(store)) == []

    store = deliver(
        ingest.ingest_crawls,
        video_pages=[make_page(1, "A"), {"page_id": 3}],
        comment_segments=[
            segment(5, 2, 0, "b"),
            segment(6, 2, 0, "x", video="v9"),
            early_segments[1],
        ],
    )
    assert collect_rows(read_comments(store), "title_key", "content") == [
        ("A", "a"),
        ("B", "b"),
    ]
    assert collect_rows(
        ingest.read_unmatched_segments(store), "fetch_id", "reason"
    ) == [
        (3, "page_no_script"),
        (4, "no_page_yet"),
        (6, "video_not_listed"),
    ]


def test_late_retry_fills_gap_in_crawl(deliver):
    fetched = [segment(index, 1, index, "x") for index in range(63) if index != 32]
    first_batch = [
        *fetched,
        segment(32, 1, 32, payload=None),
        segment(63, 1, 63),
        segment(64, 2, -1),
    ]
    store = deliver(progress.track_crawls, comment_segments=first_batch)
    unchanged_row = (2, "v1", 1, 0, 0, False, 64)
    assert collect_rows(progress.PROGRESS.read(store)) == [
        (1, "v1", 64, 1, 32, False, 63),
        unchanged_row,
    ]

    store = deliver(
        progress.track_crawls,
        comment_segments=[segment(70, 1, 32, "x"), first_batch[0]],
    )
    assert collect_rows(progress.PROGRESS.read(store)) == [
        (1, "v1", 65, 1, 64, True, 70),
        unchanged_row,
    ]


@pytest.mark.parametrize(
    "published", [False, True], ids=["before_commit", "after_commit"]
)
def test_crashed_batch_is_counted_exactly_once(deliver, monkeypatch, published):
    original_create = files.create_document

    def failing_create(*args):
        if published:
            original_create(*args)
        raise OSError("made-up outage")

    with monkeypatch.context() as patch, pytest.raises(
        Exception, match="made-up outage"
    ):
        patch.setattr(files, "create_document", failing_create)
        deliver(
            statistics.count_hours,
            comment_feed=[make_feed_row(1, "a"), make_feed_row(2, "b")],
        )
    second_batch = [
        make_feed_row(3, "a"),
        make_feed_row(4, "c"),
        make_feed_row(5, create_time="-1"),
    ]
    counts_df = statistics.HOURLY_COUNTS.read(
        deliver(statistics.count_hours, comment_feed=second_batch)
    )
    actual = counts_df.selectExpr("unix_seconds(hour_start)", "comment_count")
    assert collect_rows(actual) == [(-3_600, 1), (0, 3)]


def test_running_stream_commits_each_micro_batch(spark, tmp_path):
    landing_path = f"{tmp_path}/landing"
    store_path = f"{tmp_path}/store"
    df = table(
        spark, schemas.COMMENT_FEED, [make_feed_row(n, str(n % 4)) for n in range(9)]
    )
    df.coalesce(1).write.option("maxRecordsPerFile", 3).parquet(landing_path)
    stream = read_landing_stream(
        spark, landing_path, schemas.COMMENT_FEED, maxFilesPerTrigger=1
    )
    query = statistics.count_hours(stream, store_path, interval="100 milliseconds")
    try:
        query.processAllAvailable()
    finally:
        query.stop()
    store = Dataset(spark, store_path)
    assert store.version == 3
    assert collect_rows(statistics.HOURLY_COUNTS.read(store), "comment_count") == [(4,)]


def test_store_rejects_stream_with_lost_checkpoint(spark, deliver, tmp_path):
    with Dataset(spark, f"{tmp_path}/store").commit() as commit:
        commit.notes["progress_of_catalog_upsert"] = {
            "query": "an earlier one",
            "batch": 0,
        }
    with pytest.raises(Exception, match="does not match"):
        deliver(ingest.ingest_titles, title_feed=[{"ingest_seq": 1, "title": "A"}])


def test_earlier_write_retracts_word_counts_of_later_duplicate(spark, deliver):
    tokenizer = Tokenizer(table(spark, schemas.LEXICON, []))
    first_batch = [
        make_feed_row(5, LONG_PADDING + "late late too"),
        make_feed_row(6, "wow"),
    ]
    store = deliver(statistics.count_words, tokenizer, comment_feed=first_batch)
    assert collect_rows(statistics.read_word_clouds(store))[0] == ("t", 1, "late", 2)

    second_batch = [
        make_feed_row(1, LONG_PADDING + "early wow"),
        make_feed_row(9, LONG_PADDING + "latest"),
        make_feed_row(2, "wow"),
    ]
    store = deliver(statistics.count_words, tokenizer, comment_feed=second_batch)
    assert collect_rows(statistics.read_word_clouds(store)) == [
        ("t", 1, "wow", 2),
        ("t", 2, "early", 1),
    ]


def test_earlier_write_retracts_sentiment_of_later_duplicate(spark, data_dir, deliver):
    scorer = brute_force.make_scorer(read_input_rows(data_dir, "sentiment_weights"))
    texts = [
        LONG_PADDING + row["content"]
        for row in read_input_rows(data_dir, "timed_comments")[:100]
    ]
    negative = min(texts, key=scorer)
    positive = max(texts, key=scorer)
    model = inputs.model(spark, data_dir)

    store = deliver(
        statistics.count_sentiment, model, comment_feed=[make_feed_row(5, negative)]
    )
    assert collect_rows(statistics.read_sentiment(store)) == [("t", 1, 0, 1, 0.0, 1.0)]
    late_rows = [make_feed_row(1, positive), make_feed_row(2, "")]
    store = deliver(statistics.count_sentiment, model, comment_feed=late_rows)
    assert collect_rows(statistics.read_sentiment(store)) == [("t", 1, 1, 0, 1.0, 0.0)]
