"""Uniformly shuffle rows into equal-sized shards with a single exchange of the row data.

The number of rows each input partition sends to each shard is sampled up front from the
multivariate hypergeometric distribution of a uniform permutation (Gustedt, "Randomized permutations
in a coarse grained parallel environment", 2003). Each partition then permutes its rows and assigns
them to shards by these counts, and each shard permutes the rows it receives. Rows are processed
with built-in expressions only.
"""

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    element_at,
    get,
    lit,
    monotonically_increasing_id,
    raise_error,
    row_number,
    shiftright,
    size,
    spark_partition_id,
    when,
    xxhash64,
    zeroifnull,
)

from reelchatter.llm.columns import pack_row
from reelchatter.operators.joins import broadcast_if_small
from reelchatter.scratch import new_scratch_path, materialize
from reelchatter.sources.files import write_json_lines

_SLICES_PER_TASK = 8


def shuffle_into_shards(
    df: DataFrame, num_shards: int = 24, seed: int = 0, from_files: bool = False
) -> DataFrame:
    """Assign each row a ``shard`` and a contiguous, zero-based ``slot`` within that shard.

    Shard sizes differ by at most one. Assignment is independent of row values, so null, long and
    duplicate rows get no special treatment. Existing ``shard`` and ``slot`` columns are replaced.
    The result is deterministic for a given seed and input partitioning. Empty input returns no
    rows.

    The input is scanned twice, once only for row counts, and must be partitioned identically both
    times. It is therefore materialized to the shared scratch directory first, unless ``from_files``
    indicates that it is read directly from files.
    """
    if num_shards < 1:
        raise ValueError(f"at least one shard is needed, not {num_shards}")
    spark = df.sparkSession
    packed = df.drop("shard", "slot").select(pack_row())
    numbered = packed.withColumn("origin", monotonically_increasing_id())
    partition_id = spark_partition_id().alias("part")
    # monotonically_increasing_id stores the position within a partition in its low 33 bits.
    row_index = monotonically_increasing_id().bitwiseAND(2**33 - 1).alias("turn")
    permuted = numbered.sortWithinPartitions(xxhash64(lit(seed), "origin"), "origin")
    permuted = permuted.select("row", partition_id, row_index)
    count_input = packed.select(partition_id)
    if not from_files:
        # Persist the row indices with the rows: equal-sized files can be read back in any order.
        permuted = count_input = materialize(permuted)
    partition_sizes = dict(sorted(count_input.groupBy("part").count().collect()))
    quotas = _build_quota_table(spark, partition_sizes, num_shards, seed)

    joined = permuted.join(broadcast_if_small(quotas), "part", "left")
    global_index = (col("turn") + get("shifts", "shard")) * num_shards + col("shard")
    indexed = joined.withColumn("shard", _target_shard()).select(
        "row", global_index.alias("ticket")
    )
    shuffled = _shuffle_within_shards(
        indexed, sum(partition_sizes.values()), num_shards, seed
    )
    return shuffled.select("row.*", "shard", "slot")


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write Parquet partitioned by shard, with each file sorted by slot. ``path`` must not exist."""
    sharded.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        path
    )


def sample_communication_matrix(
    row_sums: np.ndarray, column_sums: np.ndarray, seed: int
) -> np.ndarray:
    """Sample a count matrix with the given marginals, distributed as under a uniform permutation.

    Each cell is a hypergeometric draw conditioned on the cells above it and to its left, so a whole
    antidiagonal can be sampled at once.
    """
    # Unlike NumPy's newer Generator, RandomState supports populations of over a billion.
    rng = np.random.RandomState(seed % 2**32)
    counts = np.zeros((len(row_sums), len(column_sums)), np.int64)
    unassigned = row_sums.copy()
    capacity = column_sums.copy()
    capacity_to_right = np.cumsum(row_sums[::-1])[::-1]
    for diagonal in range(len(row_sums) + len(column_sums) - 1):
        row = np.arange(
            max(0, diagonal - len(column_sums) + 1), min(len(row_sums), diagonal + 1)
        )
        capacity_to_right[row] -= capacity[diagonal - row]
        row = row[unassigned[row] > 0]
        column = diagonal - row
        samples = rng.hypergeometric(
            capacity[column], capacity_to_right[row], unassigned[row]
        )
        counts[row, column] = samples
        unassigned[row] -= samples
        capacity[column] -= samples
    return counts


def _build_quota_table(
    spark: SparkSession, partition_sizes: dict[int, int], num_shards: int, seed: int
) -> DataFrame:
    """Sample the communication matrix and return it with one row per input partition.

    ``ends[s]`` is the exclusive upper bound of the row indices (``turn``) assigned to shard ``s``.
    Adding ``shifts[s]`` to such an index gives the row's position among all rows of that shard.
    """
    row_counts = np.array(list(partition_sizes.values()), np.int64)
    shard_sizes = row_counts.sum() // num_shards + (
        np.arange(num_shards) < row_counts.sum() % num_shards
    )
    counts = sample_communication_matrix(row_counts, shard_sizes, seed)
    ends = counts.cumsum(axis=1)
    records = (
        {
            "part": partition_id,
            "ends": partition_ends.tolist(),
            "shifts": partition_shifts.tolist(),
        }
        for partition_id, partition_ends, partition_shifts in zip(
            partition_sizes, ends, counts.cumsum(axis=0) - ends
        )
    )
    path = f"{new_scratch_path(spark, 'quotas')}/matrix.json"
    write_json_lines(spark, path, records)
    return spark.read.schema("part int, ends array<bigint>, shifts array<bigint>").json(
        path
    )


def _target_shard() -> Column:
    shard = size(F.filter("ends", lambda end: end <= col("turn")))
    partitioning_error = raise_error(
        "the input was not split as when it was counted; unset from_files"
    )
    return when(col("turn") < element_at("ends", -1), shard).otherwise(
        partitioning_error
    )


def _shuffle_within_shards(
    indexed: DataFrame, total_rows: int, num_shards: int, seed: int
) -> DataFrame:
    """Order each shard by a hash of ``ticket``, a global row index in ``[0, total_rows)``.

    Each shard is split into hash-range slices that are sorted independently. Slice offsets are
    computed from the index range alone, which avoids rescanning the data.
    """
    spark = indexed.sparkSession
    num_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    slice_bits = max(1, (_SLICES_PER_TASK * num_partitions // num_shards).bit_length())
    sort_key = xxhash64(lit(seed), lit("arrival"), "ticket")
    slice_columns = {
        "shard": (col("ticket") % num_shards).cast("int"),
        "slice": shiftright(sort_key, 64 - slice_bits),
    }
    preceding_slices = Window.partitionBy("shard").orderBy("slice")
    preceding_slices = preceding_slices.rowsBetween(Window.unboundedPreceding, -1)
    slice_offsets = materialize(
        spark.range(total_rows)
        .toDF("ticket")
        .withColumns(slice_columns)
        .groupBy(*slice_columns)
        .count()
        .select(
            *slice_columns,
            zeroifnull(F.sum("count").over(preceding_slices)).alias("first_slot"),
        )
    )
    index_in_slice = (
        row_number().over(
            Window.partitionBy(*slice_columns).orderBy(sort_key, "ticket")
        )
        - 1
    )
    return (
        indexed.withColumns(slice_columns)
        .withColumn("slot", index_in_slice)
        .join(broadcast_if_small(slice_offsets), list(slice_columns))
        .withColumn("slot", col("first_slot") + col("slot"))
    )
