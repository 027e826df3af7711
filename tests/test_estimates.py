"""Sketch and clustering results stay within their error bounds of the exact values."""

from collections import Counter, defaultdict
from datetime import UTC, datetime

import numpy as np
import pytest

from reelchatter.operators import clustering, sketches
from reelchatter.plans import episodes, timeline
from tests.support import assert_rows, comments, read_input_rows, collect_rows


@pytest.fixture(scope="module")
def stored(data_dir):
    return read_input_rows(data_dir, "timed_comments")


def test_distinct_text_estimates_are_within_five_percent(spark, data_dir, stored):
    texts = defaultdict(list)
    for row in stored:
        for month in (
            f"{datetime.fromtimestamp(row['create_time'], UTC):%Y-%m}",
            "all",
        ):
            texts[row["title_key"], month].append(row["content"])
    estimates = collect_rows(episodes.approx_distinct_texts(spark, data_dir))
    assert [row[:2] for row in estimates] == sorted(texts)
    for title, month, count, estimate in estimates:
        assert count == len(texts[title, month])
        assert estimate == pytest.approx(len(set(texts[title, month])), rel=0.05, abs=2)


def test_empty_text_counts_as_distinct_value(spark):
    estimates = sketches.estimate_distinct_texts_per_month(comments(spark, "", "", "a"))
    assert_rows(estimates, [("t", "1970-01", 3, 2), ("t", "all", 3, 2)])


def test_quantile_rank_error_is_within_one_percent(spark, data_dir, stored):
    offsets = defaultdict(list)
    for row in stored:
        offsets[row["title_key"], row["episode"]].append(row["time_offset"])
    actual = collect_rows(timeline.approx_playback_quantiles(spark, data_dir))
    assert len(actual) == len(offsets)
    for title, episode, count, *quantiles in actual:
        values = np.array(offsets[title, episode])
        assert count == len(values) and quantiles == sorted(quantiles)
        for prob, quantile in zip((0.25, 0.5, 0.75, 0.9), quantiles):
            assert quantile in values
            assert (
                (values < quantile).mean() - 0.01
                <= prob
                <= (values <= quantile).mean() + 0.01
            )


def test_finds_all_heavy_hitters_within_error_bound(spark, data_dir, stored):
    exact_counts = Counter(row["content"] for row in stored if row["content"])
    max_error = exact_counts.total() / 2_000
    estimates = dict(collect_rows(episodes.approx_frequent_comments(spark, data_dir)))
    assert {
        text for text, count in exact_counts.items() if count > 2 * max_error
    } <= set(estimates)
    for text, estimate in estimates.items():
        assert (
            exact_counts[text] >= max_error
            and 0 <= exact_counts[text] - estimate <= max_error
        )


def test_episodes_are_assigned_to_nearest_centroid(spark, data_dir, stored, tmp_path):
    bins = defaultdict(lambda: np.zeros(30))
    for row in stored:
        if 0 <= row["time_offset"] <= 1_800_000:
            bins[row["title_key"], row["episode"]][
                min(row["time_offset"] // 60_000, 29)
            ] += 1
    actual = collect_rows(
        timeline.episode_shape_clusters(spark, data_dir, f"{tmp_path}/means")
    )
    sizes = [
        (*episode, counts.sum())
        for episode, counts in bins.items()
        if counts.sum() >= 20
    ]
    assert [row[:3] for row in actual] == sorted(sizes)

    shapes = np.array([bins[row[:2]] / row[2] for row in actual])
    labels = np.array([row[3] for row in actual])
    centroids = np.array([shapes[labels == label].mean(axis=0) for label in range(5)])
    distances = np.linalg.norm(shapes[:, None] - centroids, axis=2)
    assert [row[4] for row in actual] == pytest.approx(
        distances[np.arange(len(actual)), labels]
    )
    assert (distances.argmin(axis=1) == labels).mean() >= 0.95
    saved = collect_rows(
        spark.read.parquet(f"{tmp_path}/means"), "cluster", "mean_shape"
    )
    assert np.allclose([shape for _, shape in saved], centroids)


@pytest.mark.parametrize("distinct_shapes", [0, 1, 2])
def test_few_distinct_shapes_get_one_cluster_each(spark, distinct_shapes):
    rows = [
        {"episode": episode, "time_offset": episode // 2 * 60_000}
        for episode in range(2 * distinct_shapes)
    ]
    shapes = clustering.playback_shapes(comments(spark, *rows), min_comments=1)
    actual = collect_rows(
        clustering.cluster_shapes(shapes).episodes, "cluster", "distance"
    )
    assert actual == [(episode // 2, 0.0) for episode in range(2 * distinct_shapes)]
