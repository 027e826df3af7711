"""Skew-aware joins and other helpers for combining DataFrames."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    least,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from reelchatter.functions.columns import isin_literals
from reelchatter.parallel import input_bytes

MIN_SALTED_BYTES = 2**19
ROWS_PER_SALT = 5_000
MAX_SALTS = 2_048
MAX_HOT_KEYS = 10_000
MAX_BROADCAST_KEYS = 500_000
MAX_BROADCAST_BYTES = 16 * 2**20
MAX_FILTER_VALUES = 1_000


def skew_join(
    df: DataFrame,
    lookup_df: DataFrame,
    join_keys: Sequence[str],
    spread_by: Sequence[str],
    how: str = "inner",
    rows_per_salt: int | None = None,
) -> DataFrame:
    """Perform an inner, left, semi or anti join, salting the hot keys of ``df`` to reduce skew.

    Each hot key gets salts in proportion to its row count, assigned by hashing ``spread_by``. Only
    lookup rows for hot keys are replicated. At most ``MAX_HOT_KEYS`` hot keys are broadcast; any
    beyond that limit hold less than ``1 / MAX_HOT_KEYS`` of the rows each and are joined unsalted.
    Adaptive query execution cannot handle this skew when ``lookup_df`` is an aggregate on the join
    keys, which is the usual case here.

    The key columns of ``df`` are read twice, so materialize it if it is expensive to compute.
    Inputs under ``MIN_SALTED_BYTES`` are too small to overload a task and are joined unsalted.
    """
    join_keys = list(join_keys)
    if input_bytes(df) < MIN_SALTED_BYTES:
        return df.join(lookup_df, join_keys, how)
    rows_per_salt = rows_per_salt or ROWS_PER_SALT
    hot_keys = broadcast(
        df.groupBy(*join_keys)
        .agg(count("*").alias("_rows"))
        .where(col("_rows") > rows_per_salt)
        .orderBy(desc("_rows"), *join_keys)
        .limit(MAX_HOT_KEYS)
    )
    num_salts = least(ceil(coalesce("_rows", lit(1)) / rows_per_salt), lit(MAX_SALTS))
    salted_df = df.join(hot_keys, join_keys, "left").select(
        *df.columns, pmod(xxhash64(*spread_by), num_salts).alias("_salt")
    )
    replicated_lookup_df = lookup_df.join(hot_keys, join_keys, "left").select(
        *lookup_df.columns, explode(sequence(lit(0), num_salts - 1)).alias("_salt")
    )
    return salted_df.join(replicated_lookup_df, [*join_keys, "_salt"], how).drop(
        "_salt"
    )


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint to a materialized table if its files fit in ``MAX_BROADCAST_BYTES``."""
    return broadcast(df) if input_bytes(df) <= MAX_BROADCAST_BYTES else df


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    join_keys: Sequence[str],
    spread_by: Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Broadcast-join a materialized table if its files are small; otherwise use ``skew_join``."""
    if input_bytes(lookup_df) <= MAX_BROADCAST_BYTES:
        return df.join(broadcast(lookup_df), list(join_keys), how)
    return skew_join(df, lookup_df, join_keys, spread_by, how)


def is_broadcastable(keys_df: DataFrame) -> bool:
    """Check whether a table of keys is small enough to broadcast. Triggers a count."""
    return keys_df.count() <= MAX_BROADCAST_KEYS


def semi_join_keys(
    df: DataFrame, keys_df: DataFrame, spread_by: Sequence[str] = ("id",)
) -> DataFrame:
    """Semi-join ``df`` on all columns of ``keys_df``, which must be strings or integers.

    Large key sets use a salted join. Small ones are broadcast to avoid shuffling ``df``. If the
    first column has very few distinct values, they are also pushed down as a filter so that the
    scan skips the files of other titles.
    """
    keys_df, first_column = keys_df.dropna().distinct(), keys_df.columns[0]
    values = (
        keys_df.select(first_column)
        .limit(MAX_BROADCAST_KEYS + 1)
        .toArrow()[first_column]
    )
    if len(values) > MAX_BROADCAST_KEYS:
        return skew_join(df, keys_df, keys_df.columns, spread_by, "semi")
    if len(values.unique()) <= MAX_FILTER_VALUES:
        df = df.where(isin_literals(first_column, values.unique().to_pylist()))
        if keys_df.columns == [first_column]:
            return df
    return df.join(broadcast(keys_df), keys_df.columns, "semi")


def union_by_name(dfs: Sequence[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates and filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)
