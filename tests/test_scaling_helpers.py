"""Tests for salted joins, distributed row numbering and the shared scratch directory."""

from itertools import accumulate
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import expr, spark_partition_id

from reelchatter import scratch
from reelchatter.operators import joins, ordering
from reelchatter.operators.components import connected_components
from reelchatter.parallel import run_concurrently
from reelchatter.sources import files
from tests.support import assert_rows, collect_rows, table


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_salted_join_equals_plain_join(spark, as_if_large, how):
    keys = ["hot"] * 40 + ["lost"] * 10 + [None] * 10 + ["cold"]
    df = table(spark, "id int, key string", enumerate(keys))
    lookup_df = table(
        spark, "key string, value int", [("hot", 1), ("hot", 2), ("cold", 3), (None, 4)]
    )
    salted_df = joins.skew_join(df, lookup_df, ["key"], ["id"], how)
    assert_rows(salted_df, collect_rows(df.join(lookup_df, "key", how)))


def test_skewed_key_is_split_across_partitions(spark, as_if_large, monkeypatch):
    monkeypatch.setattr(joins, "MAX_SALTS", 64)
    df = spark.range(30_000).withColumn("key", expr("if(id % 3 = 0, 0, id)"))
    joined_df = joins.skew_join(df, df.groupBy("key").count(), ["key"], ["id"])
    sizes = collect_rows(
        joined_df.select(spark_partition_id().alias("task")).groupBy("task").count()
    )
    assert max(size for _, size in sizes) < 6_000


@pytest.mark.parametrize(
    "limits", [(9, 9), (1, 9), (1, 1)], ids=["filter", "broadcast", "join"]
)
def test_semi_join_strategies_return_same_rows(spark, monkeypatch, limits):
    monkeypatch.setattr(joins, "MAX_FILTER_VALUES", limits[0])
    monkeypatch.setattr(joins, "MAX_BROADCAST_KEYS", limits[1])
    keys = ["", "it's \\ 🎂", None, "other"]
    df = table(spark, "id int, key string", enumerate(keys))
    single_key_df = table(spark, "key string", zip(keys[:3] * 2))
    composite_key_df = table(spark, "id int, key string", [(0, ""), (3, "")])
    assert collect_rows(joins.semi_join_keys(df, single_key_df), "id") == [(0,), (1,)]
    assert collect_rows(joins.semi_join_keys(df, composite_key_df), "id") == [(0,)]
    assert collect_rows(joins.semi_join_keys(df, single_key_df.limit(0))) == []


def test_row_numbers_are_consecutive_across_ranges(spark, as_if_large):
    keys = [-(2**62), *range(0, 3000, 7), 2**62]
    numbered = ordering.number_rows(
        table(spark, "key bigint", zip(keys[::-1])), ["key"], "n", 5
    )
    assert numbered.size == len(keys)
    assert collect_rows(numbered.rows, "n", "key") == list(enumerate(keys, start=5))


def test_row_numbering_handles_empty_input(spark):
    numbered = ordering.number_rows(table(spark, "key bigint", []), ["key"], "n")
    assert (numbered.size, collect_rows(numbered.rows)) == (0, [])


def test_running_total_accumulates_across_blocks(spark):
    positions = [-(2**31), -65_537, -1, 0, 65_535, 65_536, 2**31 - 1]
    rows = [
        (group, pos, amount)
        for group in "ab"
        for amount, pos in enumerate(positions, start=1)
    ]
    df = table(spark, "key string, at int, amount int", rows)
    totals_df = ordering.with_running_total(df, ["key"], "at", "amount")
    expected = list(zip(positions, accumulate(range(1, 8))))
    assert collect_rows(totals_df.where("key = 'b'"), "at", "total") == expected


def test_range_predicates_cover_each_row_once_in_order(spark):
    df = table(spark, "n bigint", zip([1, 1, 1, 2, 50, 2**60]))
    parts = [
        collect_rows(df.where(predicate))
        for predicate in ordering.build_range_predicates(df, "n", 4)
    ]
    assert len(parts) > 1
    assert sum(parts, []) == collect_rows(df)
    assert ordering.build_range_predicates(df.limit(0), "n", 2) == []


def test_connected_components_resolve_long_unordered_chains(spark):
    chain = [(17 * step + 5) % 41 for step in range(41)]
    edges = [*zip(chain, chain[1:]), (100, 101), (101, 100), (200, 200)]
    actual = connected_components(table(spark, "node int, root int", edges))
    assert_rows(actual, [*((node, 0) for node in range(1, 41)), (101, 100)])


def test_scratch_cleanup_deletes_only_files_written_inside_context(spark):
    def write_scratch_file():
        return scratch.materialize(spark.range(1)).inputFiles()[0]

    outer_path = write_scratch_file()
    with scratch.discarding_steps(spark):
        inner_paths = run_concurrently(spark, write_scratch_file, write_scratch_file)
    assert [files.exists(spark, path) for path in (outer_path, *inner_paths)] == [
        True,
        False,
        False,
    ]


def _make_fake_session(master, checkpoint_dir):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    return SimpleNamespace(
        sparkContext=context, conf={"spark.checkpoint.dir": checkpoint_dir}
    )


def test_scratch_dir_uses_configured_checkpoint_dir():
    assert (
        scratch.get_scratch_dir(_make_fake_session("yarn", "hdfs:///shared/"))
        == "hdfs:///shared"
    )


def test_cluster_requires_checkpoint_dir():
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_scratch_dir(_make_fake_session("yarn", None))
