"""Ranks, row numbers and running totals that avoid a single-partition sort."""

from collections.abc import Sequence
from itertools import accumulate, pairwise
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    monotonically_increasing_id,
    percentile_approx,
    row_number,
    shiftright,
    zeroifnull,
)

from reelchatter.functions.columns import collection_literal
from reelchatter.scratch import materialize

# monotonically_increasing_id stores the position within a partition in this many low bits.
_POSITION_BITS = 33
_BLOCK_BITS = 16


def top_k(
    df: DataFrame, group_by: Sequence[str], order: Sequence[Column | str], k: int
) -> DataFrame:
    """Return the first ``k`` rows of each group, with a 1-based ``rank``.

    Spark applies the limit before the shuffle too, so each task emits at most ``k`` rows per group.
    """
    rank = row_number().over(Window.partitionBy(*group_by).orderBy(*order))
    return df.withColumn("rank", rank).where(col("rank") <= k)


class NumberedRows(NamedTuple):
    """A DataFrame with row numbers, and its row count."""

    rows: DataFrame
    size: int


def number_rows(
    df: DataFrame, order: Sequence[Column | str], output_column: str, first: int = 1
) -> NumberedRows:
    """Assign consecutive row numbers by ``order``, which must not have ties.

    Each range partition is numbered independently and materialized. Only the partition sizes are
    collected, to offset each partition by the number of preceding rows.
    """
    indexed_df = materialize(
        df.repartitionByRange(*order)
        .sortWithinPartitions(*order)
        .withColumn(output_column, monotonically_increasing_id())
    )
    partition_id = shiftright(output_column, _POSITION_BITS).cast("int")
    sizes = dict(indexed_df.groupBy(partition_id).count().collect())
    ordered_sizes = (sizes.get(index, 0) for index in range(max(sizes, default=0)))
    offsets = collection_literal(
        list(accumulate(ordered_sizes, initial=first)), "array<bigint>"
    )
    position = col(output_column).bitwiseAND(2**_POSITION_BITS - 1)
    numbered_df = indexed_df.withColumn(output_column, offsets[partition_id] + position)
    return NumberedRows(numbered_df, sum(sizes.values()))


def build_range_predicates(df: DataFrame, column: str, num_ranges: int) -> list[Column]:
    """Build predicates for up to ``num_ranges`` ascending quantile ranges of an integer column."""
    if num_ranges < 1:
        raise ValueError(f"at least one part is needed, not {num_ranges}")
    fractions = [index / num_ranges for index in range(1, num_ranges + 1)]
    min_value, max_value, quantiles = df.agg(
        F.min(column), F.max(column), percentile_approx(column, fractions)
    ).first()
    if min_value is None:
        return []
    bounds = [min_value - 1, *sorted({*quantiles[:-1], max_value})]
    return [col(column).between(low + 1, high) for low, high in pairwise(bounds)]


def with_running_total(
    df: DataFrame, group_by: Sequence[str], order_by: str, value_column: str
) -> DataFrame:
    """Add ``total``, the cumulative sum of ``value_column`` per group, ordered by ``order_by``.

    ``order_by`` must be a 32-bit integer column with few rows per value. Its range is split into
    blocks that are summed independently and then offset by the totals of preceding blocks, so
    neither window spans more than 65,536 values.
    """
    block_keys = [*group_by, "_block"]
    df = df.withColumn("_block", shiftright(order_by, _BLOCK_BITS)).repartition(
        *block_keys
    )
    preceding_blocks = (
        Window.partitionBy(*group_by)
        .orderBy("_block")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    block_offsets = (
        df.groupBy(*block_keys)
        .agg(F.sum(value_column).alias("_sum"))
        .select(
            *block_keys,
            zeroifnull(F.sum("_sum").over(preceding_blocks)).alias("_carried"),
        )
    )
    block_running_total = F.sum(value_column).over(
        Window.partitionBy(*block_keys).orderBy(order_by)
    )
    return (
        df.withColumn("total", block_running_total)
        .join(block_offsets, block_keys)
        .withColumn("total", zeroifnull("total") + col("_carried"))
        .drop("_block", "_carried")
    )
