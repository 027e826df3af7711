"""Physical plans push down predicates, prune columns and avoid unnecessary shuffles."""

import pytest

from reelchatter.plans import catalog, crawls, episodes, sentiment, timeline, words
from tests.support import physical_plan


def test_episode_and_date_filters_are_pushed_down(spark, data_dir, capsys):
    timeline.filter_episode_dates(spark, data_dir).explain("formatted")
    pushed_filters = (
        capsys.readouterr().out.partition("PushedFilters")[2].splitlines()[0]
    )
    assert "EqualTo(episode,1)" in pushed_filters
    assert "GreaterThanOrEqual(create_time,1709251200)" in pushed_filters
    assert "LessThan(create_time,1719792000)" in pushed_filters


@pytest.mark.parametrize(
    "plan",
    [
        episodes.episode_counts,
        timeline.hourly_counts_dense,
        timeline.playback_histogram,
    ],
)
def test_counts_prune_content_column(spark, data_dir, plan):
    assert "content" not in physical_plan(plan(spark, data_dir))


def test_summary_uses_one_scan_and_one_shuffle(spark, data_dir):
    plan = physical_plan(episodes.episode_summary(spark, data_dir))
    assert (plan.count("FileScan"), plan.count("Exchange")) == (1, 1)


@pytest.mark.parametrize(
    "plan",
    [
        words.top_words,
        words.trending_words,
        words.new_word_candidates,
        words.tokenize_most_likely,
        sentiment.encode_chars_serve,
        sentiment.score_sentiment,
        sentiment.sentiment_playback_curve,
        sentiment.sentiment_word_clouds,
    ],
)
def test_text_plans_use_single_arrow_udf_pass(spark, data_dir, plan):
    plan_text = physical_plan(plan(spark, data_dir))
    assert plan_text.count("ArrowEvalPython") == 1
    assert "BatchEvalPython" not in plan_text


def test_fingerprints_use_one_shuffle(spark, data_dir):
    plan = physical_plan(episodes.corpus_fingerprint(spark, data_dir))
    assert (plan.count("Exchange"), plan.count("MapInArrow")) == (1, 1)


def test_top_k_applies_partial_limit_before_shuffle(spark, data_dir):
    assert "row_number(), 100, Partial" in physical_plan(
        words.top_words(spark, data_dir)
    )


def test_pages_are_parsed_once_without_python_udfs(spark, data_dir):
    plan = physical_plan(crawls.episode_numbering(spark, data_dir))
    assert plan.count("<!--") == 1
    assert "Python" not in plan


@pytest.mark.parametrize(
    "plan",
    [
        catalog.category_rollup,
    ],
)
def test_plans_use_only_equi_joins(spark, data_dir, as_if_large, plan):
    plan_text = physical_plan(plan(spark, data_dir))
    assert "CartesianProduct" not in plan_text
    assert "NestedLoop" not in plan_text
