"""Edge case tests for filters, calendar buckets and playback statistics."""

import hashlib
from datetime import date

import pytest

from reelchatter.operators import episodes, filters, timeline
from tests.support import assert_rows, comments, collect_rows, table

NEW_YEAR_EPOCH_SECONDS = 1_704_067_200
SECONDS_PER_DAY = 86_400


def make_comments_at_create_times(spark, *epoch_seconds):
    return comments(spark, *({"create_time": timestamp} for timestamp in epoch_seconds))


def make_comments_at_offsets(spark, *offset_text_pairs):
    return comments(
        spark,
        *(
            {"time_offset": offset, "content": text}
            for offset, text in offset_text_pairs
        ),
    )


def test_date_range_includes_end_day_but_time_range_stops_at_midnight(spark):
    df = make_comments_at_create_times(
        spark,
        NEW_YEAR_EPOCH_SECONDS - 1,
        NEW_YEAR_EPOCH_SECONDS,
        NEW_YEAR_EPOCH_SECONDS + SECONDS_PER_DAY - 1,
        NEW_YEAR_EPOCH_SECONDS + SECONDS_PER_DAY,
    )
    day = "2024-01-01"
    assert collect_rows(filters.filter_by_date_range(df, day, day), "id") == [
        (2,),
        (3,),
    ]
    assert collect_rows(
        filters.filter_by_date_range(df, day, day, "Asia/Shanghai"), "id"
    ) == [(1,), (2,)]
    assert collect_rows(filters.filter_by_time_range(df, end=day), "id") == [(1,), (2,)]
    assert collect_rows(filters.filter_by_timestamp(df, f"{day} 23:59:59"), "id") == [
        (3,)
    ]
    assert filters.filter_by_date_range(df, "0001-01-01", "9999-12-31").count() == 4


@pytest.mark.parametrize(
    "arguments",
    [
        {"start": "2024-02-30"},
        {"end": "20240101"},
        {"start": ""},
        {"zone": "Mars/Olympus"},
    ],
)
def test_rejects_invalid_dates_and_time_zones(spark, arguments):
    with pytest.raises(ValueError):
        filters.filter_by_date_range(
            make_comments_at_create_times(spark, 0), **arguments
        )


@pytest.mark.parametrize("episode", ["", "ALL", "1.5", -1, True, "١", "1\n"])
def test_rejects_invalid_episodes(spark, episode):
    with pytest.raises(ValueError):
        filters.filter_by_episode(make_comments_at_create_times(spark, 0), episode)


def test_drops_rows_with_invalid_create_time(spark):
    df = table(spark, "create_time string", zip([None, "abc", str(10**18), " 1", "-1"]))
    assert collect_rows(filters.with_posting_time(df), "create_time") == [("-1",)]


def test_buckets_handle_negative_and_int32_boundary_timestamps(spark):
    df = make_comments_at_create_times(spark, -1, 2**31 - 1, -(2**31))
    days = [date(1969, 12, 31), date(2038, 1, 19), date(1901, 12, 13)]
    assert_rows(timeline.count_by_day(df, by=()), [(day, 1) for day in days])
    assert_rows(timeline.hourly_counts(df, by=()), [(23, 1), (3, 1), (20, 1)])


def test_buckets_use_given_time_zone(spark):
    df = make_comments_at_create_times(spark, NEW_YEAR_EPOCH_SECONDS - 1)
    assert_rows(timeline.count_by_weekday(df, by=()), [(6, "周日", 1)])
    assert_rows(
        timeline.build_weekday_hour_heatmap(df, (), "Asia/Shanghai"), [(0, 7, 1, 1.0)]
    )


def test_dense_counts_are_zero_filled_for_empty_input(spark):
    counts_df = timeline.hourly_counts(
        make_comments_at_create_times(spark), by=(), dense=True
    )
    assert_rows(counts_df, [(hour, 0) for hour in range(24)])


def test_last_histogram_bin_is_inclusive_and_minute_counts_are_unbounded(spark):
    offsets = [-1, 0, 59_999, 60_000, 1_799_999, 1_800_000, 1_800_001]
    df = make_comments_at_offsets(spark, *((offset, "") for offset in offsets))
    bins = {0: 2, 1: 1, 29: 2}
    assert_rows(
        timeline.build_playback_histogram(df, by=()),
        [(m, bins.get(m, 0)) for m in range(30)],
    )
    minute_counts = {-1: 1, 0: 2, 1: 1, 29: 1, 30: 2}
    assert_rows(timeline.count_by_playback_minute(df, by=()), minute_counts.items())


def test_episode_with_only_out_of_range_offsets_has_zero_filled_bins(spark):
    histogram = timeline.build_playback_histogram(
        make_comments_at_offsets(spark, (-5, "x"))
    )
    assert_rows(histogram, [("t", 1, minute, 0) for minute in range(30)])


def test_highlights_peak_at_plateau_start_and_count_but_never_select_empty_texts(spark):
    df = make_comments_at_offsets(
        spark, (0, "b"), (1, "a"), (30_000, "c"), (30_001, "c"), (90_000, ""), (-1, "z")
    )
    expected = [("t", 1, 1, 0, 2, "b", 1), ("t", 1, 2, 90_000, 1, None, 0)]
    assert_rows(timeline.find_highlights(df), expected)


def test_burst_gap_limit_is_inclusive(spark):
    offsets = [-(2**31), -5_000, 0, 5_000, 10_001, 10_001, 15_001, 2**31 - 1]
    df = make_comments_at_offsets(
        spark, *((offset, "go") for offset in offsets), (0, "Go"), *[(0, "")] * 3
    )
    expected = [("t", 1, "go", -5_000, 5_000, 3), ("t", 1, "go", 10_001, 15_001, 3)]
    assert_rows(timeline.find_repeat_bursts(df), expected)


def test_lengths_are_in_code_points(spark):
    assert_rows(episodes.summary(comments(spark, "好看", "🎂", "")), [("t", 1, 3, 1.0)])
