"""Approximate aggregations with mergeable sketches: bounded memory, no shuffle of raw comments."""

from collections.abc import Iterator, Sequence
from functools import partial
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    left,
    lit,
    percentile_approx,
    trunc,
    xxhash64,
)

from reelchatter.functions import clock
from reelchatter.operators.filters import filter_non_empty_content
from reelchatter.schemas import EPISODE_KEY_COLUMNS, TITLE_KEY_COLUMNS
from reelchatter.scratch import materialize


def estimate_distinct_texts_per_month(
    comments: DataFrame, by: Sequence[str] = TITLE_KEY_COLUMNS, precision_bits: int = 14
) -> DataFrame:
    """Estimate ``distinct_texts`` per UTC ``month`` and overall (``"all"``) with HyperLogLog.

    The default precision has a standard error below 1%. The overall estimate merges the monthly
    sketches. Texts are hashed first, because the sketch would skip the empty string.
    """
    month = trunc(clock.post_date(), "month").alias("first_day")
    monthly = comments.groupBy(*by, month).agg(
        count("*").alias("comment_count"),
        hll_sketch_agg(xxhash64("content"), precision_bits).alias("sketch"),
    )
    periods = array(left(col("first_day").cast("string"), lit(7)), lit("all"))
    return (
        monthly.withColumn("month", explode(periods))
        .groupBy(*by, "month")
        .agg(
            F.sum("comment_count").alias("comment_count"),
            hll_sketch_estimate(hll_union_agg("sketch")).alias("distinct_texts"),
        )
    )


def estimate_playback_quantiles(
    comments: DataFrame,
    by: Sequence[str] = EPISODE_KEY_COLUMNS,
    percentiles: Sequence[int] = (25, 50, 75, 90),
    accuracy: int = 1_000,
) -> DataFrame:
    """Estimate playback offset percentiles as columns ``p25``, ``p50`` and so on.

    The relative rank error is at most ``1 / accuracy``.
    """
    quantiles = percentile_approx(
        "time_offset", [p / 100 for p in percentiles], accuracy
    )
    return comments.groupBy(*by).agg(
        count("*").alias("comment_count"),
        *(quantiles[index].alias(f"p{p}") for index, p in enumerate(percentiles)),
    )


def find_frequent_texts(comments: DataFrame, min_share: float = 0.001) -> DataFrame:
    """Find all heavy hitters in one pass: non-empty texts above ``min_share`` of non-empty comments.

    Each task keeps a Misra-Gries summary of ``2 / min_share`` counters. ``estimated_count`` never
    overcounts, and undercounts by at most ``min_share / 2`` of the comments. Texts with a share
    below ``min_share / 2`` are not reported.
    """
    if not 0 < min_share <= 1:
        raise ValueError(f"min_share must be above 0 and at most 1, not {min_share}")
    summaries = materialize(
        filter_non_empty_content(comments)
        .select("content")
        .mapInArrow(
            partial(_build_misra_gries_summary, counters=ceil(2 / min_share)),
            "content string, count bigint",
        )
    )
    total = summaries.agg(F.sum("count")).scalar()
    return (
        filter_non_empty_content(summaries)
        .groupBy("content")
        .agg(F.sum("count").alias("estimated_count"))
        .where(col("estimated_count") >= total * (min_share / 2))
    )


def _build_misra_gries_summary(
    batches: Iterator[pa.RecordBatch], counters: int
) -> Iterator[pa.RecordBatch]:
    """Yield a partition's counters, plus a null-content row with the total count decremented."""
    texts = pa.array([], pa.string())
    counts = np.zeros(0, np.int64)
    num_rows = 0
    for batch in batches:
        num_rows += batch.num_rows
        encoded = pa.concat_arrays(
            [texts, batch["content"].cast(pa.string())]
        ).dictionary_encode()
        weights = np.append(counts, np.ones(batch.num_rows))
        counts = np.bincount(encoded.indices.to_numpy(), weights).astype(np.int64)
        if len(counts) > counters:
            counts -= np.partition(counts, -counters - 1)[-counters - 1]
        texts = encoded.dictionary.filter(counts > 0)
        counts = counts[counts > 0]
    yield pa.record_batch(
        {
            "content": pa.concat_arrays([texts, pa.nulls(1, pa.string())]),
            "count": np.append(counts, num_rows - counts.sum()),
        }
    )
