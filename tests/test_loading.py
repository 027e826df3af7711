"""Loads are atomic, idempotent and restartable."""

from concurrent.futures import ThreadPoolExecutor
from pathlib import Path
from threading import Barrier

import pytest
from pyspark.sql import functions as F

from reelchatter import schemas
from reelchatter.jobs import crawl_load, feed_load, summary_refresh
from reelchatter.operators import feeds
from reelchatter.scratch import get_scratch_dir
from reelchatter.sources import catalog_store, comment_store, dataset, files
from reelchatter.sources.catalog_store import read_catalog
from reelchatter.sources.comment_store import read_comments
from reelchatter.sources.dataset import Dataset
from reelchatter.sources.rolling import RollingTable
from tests.support import (
    comments,
    make_feed_row,
    make_page,
    physical_plan,
    collect_rows,
    segment,
    table,
)

MAX_LENGTH_TEXT = "长" * 255


@pytest.fixture
def store(spark, tmp_path):
    return Dataset(spark, f"{tmp_path}/store")


def load_comments(store, *rows):
    with store.commit() as commit:
        return feed_load.load_comments(
            commit, table(store.spark, schemas.COMMENT_FEED, rows)
        )


def load_titles(store, *rows):
    records = [dict(zip(("ingest_seq", "title", "type"), row)) for row in rows]
    with store.commit() as commit:
        return feed_load.load_titles(
            commit, table(store.spark, schemas.TITLE_FEED, records)
        )


def inject_publish_failure(monkeypatch, version):
    """Patch document creation to raise OSError just before the given version is published."""
    original_create = files.create_document

    def failing_create(spark, path, document):
        if int(Path(path).stem) == version:
            raise OSError("made-up outage")
        original_create(spark, path, document)

    monkeypatch.setattr(files, "create_document", failing_create)


def test_time_offsets_must_be_plain_int32_strings(spark):
    cases = {"007": 7, "-2147483648": -(2**31), "0" * 30 + "1": 1}
    cases |= dict.fromkeys(
        ["2147483648", "+1", " 1", "1\n", "1.0", "1e3", "１", "-", "", None]
    )
    feed = table(
        spark,
        schemas.COMMENT_FEED,
        [make_feed_row(1, time_offset=text) for text in cases],
    )
    assert (
        dict(
            collect_rows(feeds.conform_comments(feed), "raw_time_offset", "time_offset")
        )
        == cases
    )


def test_comment_load_keeps_first_write_and_is_idempotent(spark, store):
    with store.commit() as commit:
        comment_store.import_comments(
            commit, comments(spark, {"id": 40, "content": "old"})
        )
    feed = [
        make_feed_row(9, MAX_LENGTH_TEXT + "late"),
        make_feed_row(3, MAX_LENGTH_TEXT + "early"),
        make_feed_row(3, MAX_LENGTH_TEXT + "early"),
        make_feed_row(1, "old", time_offset="000"),
        make_feed_row(2, "Old"),
        make_feed_row(4, "", title_key="007"),
        make_feed_row(5, None),
        make_feed_row(5, None),
    ]
    assert load_comments(store, *feed) == (3, 2, 1)
    assert collect_rows(read_comments(store), "id", "title_key", "content") == [
        (40, "t", "old"),
        (41, "t", "Old"),
        (42, "t", MAX_LENGTH_TEXT + "early"),
        (43, "007", ""),
    ]
    rejected = store.read(feed_load.REJECTED_COMMENTS)
    assert collect_rows(rejected, "ingest_seq", "reject_reason") == [(5, "no_content")]

    version = store.version
    assert load_comments(store, *feed) == (0, 5, 1)
    assert Dataset(spark, store.root).version == version


def test_single_title_read_prunes_partitions_after_compaction(
    spark, store, monkeypatch
):
    monkeypatch.setattr(dataset, "MAX_PARTS", 2)
    load_comments(store)
    load_comments(
        store, *(make_feed_row(n, title_key=f"{MAX_LENGTH_TEXT}{n}") for n in range(20))
    )
    load_comments(store, make_feed_row(20, "more", title_key=f"{MAX_LENGTH_TEXT}7"))
    title_df = read_comments(store, f"{MAX_LENGTH_TEXT}7")
    assert collect_rows(title_df, "id", "ingest_seq") == [(8, 7), (21, 20)]
    assert "PartitionFilters: [isnotnull(title_bucket" in physical_plan(title_df)
    assert list(store.parts[comment_store.TABLE].values()) == [20, 1]


@pytest.mark.parametrize("other_titles", [0, 1_500])
def test_duplicate_lookup_skips_content_and_other_episodes(
    spark, store, monkeypatch, other_titles
):
    hot_rows = [
        {"title_key": "hot", "episode": n % 5, "content": str(n)} for n in range(50)
    ]
    with store.commit() as commit:
        comment_store.import_comments(commit, comments(spark, *hot_rows))
    lookups = []
    original_lookup = comment_store.possible_twins

    def spy_lookup(stored, batch):
        lookups.append(original_lookup(stored, batch))
        return lookups[-1]

    monkeypatch.setattr(comment_store, "possible_twins", spy_lookup)
    monkeypatch.setattr(comment_store, "MAX_BROADCAST_HASHES", 0)
    other_feed = [
        make_feed_row(n, title_key=f"t{n}", episode=n % 5) for n in range(other_titles)
    ]
    hot_feed = [
        make_feed_row(-1, "6", title_key="hot"),
        make_feed_row(-2, "new", title_key="hot"),
    ]
    assert load_comments(store, *hot_feed, *other_feed) == (other_titles + 1, 1, 0)
    assert lookups[0].count() == 10
    plan = physical_plan(lookups[0])
    assert "In(episode_hash" in plan or "EqualTo(episode_hash" in plan
    assert "content" not in plan


def test_bulk_load_skips_existing_keys_and_cleans_up_scratch_files(
    spark, store, monkeypatch
):
    monkeypatch.setattr(comment_store, "MAX_FILTER_EPISODES", 1)
    scratch_dir = Path(
        get_scratch_dir(spark).removeprefix("file:"), spark.sparkContext.applicationId
    )
    steps_before = set(scratch_dir.glob("step-*"))
    comment_store.set_title_buckets(store, 2)
    rows = [make_feed_row(n, title_key=f"t{n}") for n in range(20)]
    assert load_comments(store, *rows[:15]) == (15, 0, 0)
    assert load_comments(store, *rows) == (5, 15, 0)
    assert len({path.name for path in Path(store.root).rglob("title_bucket=*")}) == 2
    assert scratch_dir.is_dir() and set(scratch_dir.glob("step-*")) == steps_before
    with pytest.raises(ValueError):
        comment_store.set_title_buckets(store, 3)


def test_store_rejects_null_content(spark, store):
    with pytest.raises(Exception, match="needs a content"), store.commit() as commit:
        comment_store.import_comments(commit, comments(spark, {"content": None}))
    assert Dataset(spark, store.root).version == 0


def test_catalog_upsert_keeps_last_write_and_preserves_ids(spark, store):
    existing_df = table(spark, schemas.CATALOG, [(7, "A", "old", "x", "x", "x", "x")])
    with store.commit() as commit:
        catalog_store.import_catalog(commit, existing_df)
    feed = [
        (5, "A", ""),
        (4, "A", "t4"),
        (3, "a", "t3"),
        (1, "A ", "t1"),
        (6, "A ", "t6"),
    ]
    feed += [(7, "A", "x" * 256), (8, "", "t8")]
    assert load_titles(store, *feed) == 3
    assert collect_rows(read_catalog(store), "id", "title", "type", "nation") == [
        (7, "A", "无", "无"),
        (8, "A ", "t6", "无"),
        (9, "a", "t3", "无"),
    ]
    rejected = collect_rows(
        store.read(feed_load.REJECTED_TITLES), "ingest_seq", "reject_reason"
    )
    assert rejected == [(7, "too_long"), (8, "no_title")]

    version = store.version
    assert load_titles(store, *feed, (2, "A", "late")) == 0
    assert store.version == version


def test_failed_write_preserves_previous_catalog(spark, store, monkeypatch):
    load_titles(store, (1, "A", "first"))
    inject_publish_failure(monkeypatch, version=2)
    with pytest.raises(OSError):
        load_titles(store, (2, "A", "second"))
    assert collect_rows(read_catalog(Dataset(spark, store.root)), "id", "type") == [
        (1, "first")
    ]


def test_stale_writer_fails_to_commit(spark, store):
    stale_store = Dataset(spark, store.root)
    for i in range(5):
        with store.commit() as commit:
            commit.notes["turn"] = i
        assert Dataset(spark, store.root).notes == {"turn": i}
    with pytest.raises(FileExistsError), stale_store.commit() as commit:
        commit.notes["turn"] = "stale"


def test_exactly_one_concurrent_writer_publishes(spark, tmp_path):
    barrier = Barrier(8)

    def publish(path, writer):
        barrier.wait()
        files.create_document(spark, path, {"writer": writer})

    with ThreadPoolExecutor(8) as pool:
        for path in (f"{tmp_path}/{attempt}.json" for attempt in range(20)):
            futures = [pool.submit(publish, path, writer) for writer in range(8)]
            winners = [
                writer
                for writer, future in enumerate(futures)
                if not future.exception()
            ]
            assert winners == [files.read_json_document(spark, path)["writer"]]


def test_crawl_load_resumes_after_crash(spark, tmp_path, monkeypatch):
    paths = [f"{tmp_path}/{name}" for name in ("pages", "segments", "store")]
    pages = [
        make_page(1, "A B", ["v1", "v1"], '<img src="c/1">'),
        make_page(2, "A B"),
        {"page_id": 3},
    ]
    table(spark, schemas.PAGES, pages).write.parquet(paths[0])
    fetches = [
        segment(1, 1, 0, MAX_LENGTH_TEXT + "first", None),
        segment(2, 1, 1),
        segment(3, 1, 2, "behind the end"),
        segment(4, 2, 0, MAX_LENGTH_TEXT + "second", "new"),
        segment(5, 2, 1, payload="<html>502</html>"),
    ]
    table(spark, schemas.SEGMENTS, fetches).write.parquet(paths[1])

    def read_stored_rows():
        df = read_comments(Dataset(spark, paths[2]))
        return collect_rows(df, "id", "episode", "content", "page_id")

    with monkeypatch.context() as patch, pytest.raises(OSError):
        inject_publish_failure(patch, version=3)
        crawl_load.load_crawls(spark, *paths, "c/", waves=2)
    first_batch = [
        (1, 1, MAX_LENGTH_TEXT + "first", 1),
        (2, 2, MAX_LENGTH_TEXT + "first", 1),
    ]
    assert read_stored_rows() == first_batch

    assert crawl_load.load_crawls(spark, *paths, "c/") == (0, 1, 1, True)
    assert read_stored_rows() == [*first_batch, (3, 1, "new", 2)]
    store = Dataset(spark, paths[2])
    assert collect_rows(store.read(crawl_load.COVERS)) == [("A B", 1, "c/1", "A B.jpg")]
    reasons = {
        crawl_load.REJECTED_PAGES: "no_script",
        crawl_load.REJECTED_PAYLOADS: "unreadable_payload",
        crawl_load.REJECTED_ENTRIES: "no_content",
    }
    for name, reason in reasons.items():
        assert collect_rows(store.read(name), "reject_reason") == [(reason,)]

    assert crawl_load.load_crawls(spark, *paths, "c/") == (0, 0, 0, True)
    assert Dataset(spark, store.root).version == store.version

    retry_df = table(spark, schemas.SEGMENTS, [segment(6, 2, 1, "retried")])
    retry_df.write.parquet(paths[1], mode="append")
    assert crawl_load.load_crawls(spark, *paths, "c/") == (0, 1, 1, True)


def test_summary_refresh_counts_each_batch_once(spark, store):
    with store.commit() as commit:
        comment_store.import_comments(
            commit, comments(spark, {"id": -3, "content": "abc"})
        )
    for _ in range(2):
        summary_refresh.refresh_summary(store)
        load_comments(store, make_feed_row(1, "a"), make_feed_row(2, "abc"))
        summary_refresh.refresh_summary(store)
        assert collect_rows(summary_refresh.read_summary(store)) == [
            ("t", 1, 2, 1, 2.0)
        ]


def test_rolling_table_compacts_parts(spark, store, monkeypatch):
    monkeypatch.setattr(dataset, "MAX_PARTS", 2)
    totals = RollingTable("totals", "key string, n bigint", ["key"], {"n": F.sum})
    for amount in (1, 2, 4):
        with store.commit() as commit:
            totals.add(commit, table(spark, totals.schema, [("a", amount), ("a", 10)]))
    assert collect_rows(totals.read(store)) == [("a", 37)]
    assert list(store.parts["totals"].values()) == [1, 1]
