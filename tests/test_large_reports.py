"""Sentiment report optimizations apply to large inputs without changing the results.

All comments and weights are synthetic.
"""

import hashlib
from collections import Counter, defaultdict
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, lit, when

from reelchatter import parallel
from reelchatter.functions import lstm
from reelchatter.operators import episodes, joins, sentiment
from reelchatter.operators.sequence_model import sort_by_content
from tests.support import assert_rows, comments, physical_plan, collect_rows, table


class ParityClassifier:
    def classify(self, df, spread_by=("id",)):
        is_even = col("content").cast("int") % 2 == 0
        return df.withColumn(
            "sentiment", when(is_even, "positive").otherwise("negative")
        )


@pytest.fixture
def tiny_batches(spark):
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    yield
    spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")


def test_large_input_partition_count_is_multiple_of_cores(spark, monkeypatch):
    cores = spark.sparkContext.defaultParallelism
    df = spark.range(10_000).withColumn("content", col("id").cast("string"))
    monkeypatch.setattr(parallel, "input_bytes", lambda _: cores * 20 * 2**20)
    assert sort_by_content(df, ["id"]).rdd.getNumPartitions() == 3 * cores


def test_task_count_is_none_for_unknown_input_size(spark):
    df = spark.createDataFrame(
        spark.sparkContext.parallelize([("a",)]), "content string"
    )
    assert parallel.num_tasks_for_cpu_bound_work(df) is None


def test_filtering_by_many_scopes_avoids_shuffle(spark, monkeypatch):
    monkeypatch.setattr(joins, "MAX_BROADCAST_KEYS", 0)
    numbers = [-(2**31), -65, -1, 0, 1, 2, 63, 64, 65, 2**31 - 1, None]
    rows = [(title, number) for title in ("a", "b", "c", None) for number in numbers]
    df = table(spark, "title_key string, episode int", rows).withColumn("id", lit(1))
    selected = [-(2**31), -1, 0, 63, 65, 2**31 - 1]
    scope_rows = [("a", str(number)) for number in [*selected, 0, "02", "x", 2**32]]
    scope_rows += [("b", "all"), ("b", "1"), ("c", None), (None, "all")]
    unmatched_df = spark.range(60_000).select(lit("d"), col("id").cast("string"))
    scopes_df = table(spark, "title_key string, scope string", scope_rows).union(
        unmatched_df
    )
    actual = episodes.filter_comments_by_scopes(df, scopes_df)
    assert "Exchange hashpartitioning" not in physical_plan(actual)
    expected = [
        *(("a", number) for number in selected),
        *(("b", number) for number in numbers),
    ]
    assert Counter(collect_rows(actual, "title_key", "episode")) == Counter(expected)


def test_reports_shuffle_once_and_aggregate_across_batches(spark, tiny_batches):
    rng = Random(1)
    schema = "id bigint, title_key string, episode int, content string"
    rows = [
        (row_id, rng.choice("aaab"), rng.choice([1, 1, 2]), str(rng.randrange(150)))
        for row_id in range(900)
    ]
    rows += [(900, "c", 1, "2")]
    text_counts = defaultdict(lambda: (Counter(), Counter()))
    for _, title, episode, text in rows:
        for scope in (str(episode), "all"):
            text_counts[title, scope][int(text) % 2][text] += 1
    expected = []
    for scope, class_counters in text_counts.items():
        counts = [counter.total() for counter in class_counters]
        top_texts = [
            [text for text, _ in counter.most_common(3)] for counter in class_counters
        ]
        expected.append(
            (*scope, *counts, *(count / sum(counts) for count in counts), *top_texts)
        )
    actual = sentiment.build_reports(
        table(spark, schema, rows), ParityClassifier(), k=3
    )
    assert physical_plan(actual).count("Exchange") == 1
    assert_rows(actual, expected)


def test_task_emits_only_top_k_texts_regardless_of_scope_size():
    group = {
        "stretch": 0,
        "title_key": "t",
        "scope": "1",
        "sentiment": "positive",
        "repeats": 1,
    }
    ids = [*range(50, 0, -1), None, *range(51, 100)]
    rows = [
        group | {"entry": {"rank": -1, "first_id": id_, "content": str(id_)}}
        for id_ in ids
    ]
    batches = pa.Table.from_pylist(rows).to_batches(max_chunksize=9)
    actual = pa.Table.from_batches(
        sentiment._top_k_texts_per_class(iter(batches), 3)
    ).to_pylist()
    assert sum(row["repeats"] for row in actual) == 100
    assert [entry["first_id"] for row in actual for entry in row["leaders"] or []] == [
        None,
        1,
        2,
    ]


@pytest.mark.filterwarnings("error")
@pytest.mark.parametrize("size", [1, 10_000])
def test_logits_match_reference_lstm_even_with_saturated_gates(size):
    rng = np.random.default_rng(1)
    shapes = [(9, 3), (3, 20), (5, 20), (1, 20), (5, 2), (1, 2)]
    weights = lstm.Weights(*map(rng.standard_normal, shapes))
    weights = weights._replace(embedding=weights.embedding * size)
    token_ids = rng.integers(9, size=(130, 6))
    hidden = cell = np.zeros((130, 5))
    for step in token_ids.T:
        gates = (
            weights.embedding[step] @ weights.kernel
            + hidden @ weights.recurrent
            + weights.bias
        )
        input_gate, forget_gate, _, output_gate = np.hsplit(
            (1 + np.tanh(gates / 2)) / 2, 4
        )
        cell = forget_gate * cell + input_gate * np.tanh(gates[:, 10:15])
        hidden = output_gate * np.tanh(cell)
    expected = np.diff(hidden @ weights.dense + weights.dense_bias).ravel()
    actual = lstm.predict_logits(
        weights, token_ids.ravel(), np.arange(130) * 6, np.full(130, 6)
    )
    assert actual == pytest.approx(expected, abs=1e-12)
