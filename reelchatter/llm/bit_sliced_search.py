"""Exact top-k search by integer inner product, over a bit-sliced index.

For each block of rows, the index stores one bitmap per dimension and bit. Query scores are also
accumulated as bitmaps, 64 rows per machine word, and the top rows are selected from the most
significant slice down (Rinfret, O'Neil and O'Neil, "Bit-Sliced Index Arithmetic", 2001). Queries
are partitioned into blocks as well. Each task processes one block from each side and emits ``k``
rows per query, so neither side is broadcast and task size is independent of table size.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    explode,
    floor,
    forall,
    lit,
    pmod,
    sequence,
    transform,
    xxhash64,
)

from reelchatter.operators.ordering import top_k

_MAX_MAGNITUDE = 2.0**62
_ALL_ROWS_MASK = np.uint64(2**64 - 1)


def quantize(vectors: DataFrame, scale: int = 256) -> DataFrame:
    """Return ``vec_id`` and ``levels``: ``floor(scale * x)`` for each ``x`` in ``embedding``.

    Rows are dropped if the id or vector is null, or if any component is null, non-finite or
    exceeds 62 bits after scaling. Other columns are ignored.
    """
    scaled = transform("embedding", lambda x: x.cast("double") * scale)
    is_valid = col("vec_id").isNotNull() & forall(
        scaled, lambda x: F.abs(x) < _MAX_MAGNITUDE
    )
    levels = transform(scaled, lambda x: floor(x)).alias("levels")
    return vectors.where(is_valid).select(col("vec_id").cast("bigint"), levels)


def build_index(vectors: DataFrame, num_blocks: int) -> DataFrame:
    """Build one row per ``block`` of quantized vectors, with ascending ``ids`` and bit slices."""

    def index_block(key: tuple, block: pa.Table) -> pa.Table:
        block = block.sort_by("vec_id")
        levels = _to_padded_matrix(block["levels"]).T
        max_abs = np.abs(levels).max(axis=1)
        planes = [
            _pack_bits((levels >> bit) & 1)
            for bit in range(_signed_bit_width(max_abs.max()))
        ]
        return pa.table(
            {
                "block": [key[0].as_py()],
                "ids": [block["vec_id"].to_numpy()],
                "peaks": [max_abs],
                "slices": [np.stack(planes, axis=1).tobytes()],
            }
        )

    schema = "block bigint, ids array<bigint>, peaks array<bigint>, slices binary"
    blocked = vectors.withColumn("block", _block_id(num_blocks))
    return blocked.groupBy("block").applyInArrow(index_block, schema)


def search(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 5,
    rows_per_block: int = 8192,
    queries_per_block: int = 512,
) -> DataFrame:
    """Return each query's top ``k`` as ``query_id``, 1-based ``rank``, ``vec_id`` and ``score``.

    Both inputs must come from ``quantize``. A query never matches its own id, ties are broken by
    ascending id, and a query with fewer than ``k`` candidates returns them all. Shorter vectors are
    zero-padded. Duplicate rows are separate candidates, and queries with the same id share one
    ranking. The result is empty if either input is. Scores that could exceed 62 bits raise an error.
    """
    if min(k, rows_per_block, queries_per_block) < 1:
        raise ValueError("k and the sizes of the blocks must be positive")
    queries = queries.select("vec_id", "levels").distinct()
    num_row_blocks = vectors.count() // rows_per_block + 1
    num_query_blocks = queries.count() // queries_per_block + 1

    def search_block(index_block: pa.Table, query_block: pa.Table) -> pa.Table:
        matches = [np.zeros(0, np.int64)] * 3
        if len(index_block) and len(query_block):
            matches = _search_block(
                index_block,
                query_block["vec_id"].to_numpy(),
                _to_padded_matrix(query_block["levels"]),
                k,
            )
        return pa.table(matches, ["query_id", "vec_id", "score"])

    index = build_index(vectors.select("vec_id", "levels"), num_row_blocks)
    index = index.withColumn("batch", _explode_block_ids(num_query_blocks))
    blocked_queries = queries.withColumn("batch", _block_id(num_query_blocks))
    blocked_queries = blocked_queries.withColumn(
        "block", _explode_block_ids(num_row_blocks)
    )
    # Blocks are small but compute-heavy, so AQE must not coalesce their partitions by size.
    num_partitions = int(vectors.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    index, blocked_queries = (
        df.repartition(num_partitions, "block", "batch").groupBy("block", "batch")
        for df in (index, blocked_queries)
    )
    schema = "query_id bigint, vec_id bigint, score bigint"
    matches = index.cogroup(blocked_queries).applyInArrow(search_block, schema)
    top_matches = top_k(matches, ["query_id"], [desc("score"), "vec_id"], k)
    return top_matches.select("query_id", "rank", "vec_id", "score")


def _block_id(num_blocks: int) -> Column:
    return pmod(xxhash64("vec_id"), lit(num_blocks))


def _explode_block_ids(num_blocks: int) -> Column:
    return explode(sequence(lit(0), lit(num_blocks - 1).cast("bigint")))


def _to_padded_matrix(lists: pa.ChunkedArray) -> np.ndarray:
    """Return one matrix row per list, zero-padded to the longest list (at least one column)."""
    lists = lists.combine_chunks()
    lengths = lists.value_lengths().to_numpy()
    matrix = np.zeros((len(lists), lengths.max(initial=1)), np.int64)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = lists.flatten().to_numpy()
    return matrix


def _signed_bit_width(magnitude: float) -> int:
    """Return the two's complement bit width needed for values up to ``magnitude``."""
    return int(magnitude).bit_length() + 1


def _pack_bits(flags: np.ndarray) -> np.ndarray:
    padded = np.pad(flags.astype(bool), [(0, 0), (0, -flags.shape[1] % 64)])
    return np.ascontiguousarray(np.packbits(padded, axis=1, bitorder="little")).view(
        "<u8"
    )


def _unpack_bits(bitmaps: np.ndarray) -> np.ndarray:
    return np.unpackbits(bitmaps.view(np.uint8), axis=1, bitorder="little").view(bool)


def _search_block(
    index: pa.Table, query_ids: np.ndarray, weights: np.ndarray, k: int
) -> list[np.ndarray]:
    ids, max_abs = (index[name][0].values.to_numpy() for name in ("ids", "peaks"))
    shape = len(max_abs), _signed_bit_width(max_abs.max()), -1
    slices = np.frombuffer(index["slices"][0].as_py(), "<u8").reshape(shape)
    dimensions = min(len(max_abs), weights.shape[1])
    weights = weights[:, :dimensions]
    max_abs = max_abs[:dimensions]
    if (np.abs(weights) @ max_abs.astype(np.float64)).max() >= _MAX_MAGNITUDE:
        raise OverflowError(
            "inner products could exceed 62 bits; quantize with a smaller scale"
        )

    width = _signed_bit_width((np.abs(weights) @ max_abs).max())
    scores = np.zeros((width, len(weights), slices.shape[2]), np.uint64)
    for attribute, column in zip(slices, weights.T):
        factors, factor_idx = np.unique(column, return_inverse=True)
        _add(
            scores,
            (
                plane[factor_idx]
                for plane in _multiply_bit_slices(attribute, factors, width)
            ),
        )

    query_idx, row_idx = np.nonzero(
        _top_k_mask(scores, _pack_bits(ids != query_ids[:, None]), k)
    )
    bits = (scores[:, query_idx, row_idx // 64].view(np.int64) >> (row_idx % 64)) & 1
    place_values = 1 << np.arange(width)
    place_values[-1] *= -1
    return [query_ids[query_idx], ids[row_idx], place_values @ bits]


def _add(total: np.ndarray, addend, carry: np.ndarray | int = 0) -> None:
    """Ripple-carry add a bit-sliced ``addend`` to ``total`` in place, lowest slice first."""
    carry = np.zeros_like(total[0]) | carry
    for sums, plane in zip(total, addend):
        carry_out = sums & plane
        sums ^= plane
        carry_out |= sums & carry
        sums ^= carry
        carry = carry_out


def _multiply_bit_slices(
    attribute: np.ndarray, factors: np.ndarray, width: int
) -> np.ndarray:
    """Shift-and-add multiply a bit-sliced attribute by each factor: ``[slice, factor, word]``."""
    sign_extended = attribute[np.minimum(np.arange(width), len(attribute) - 1)]
    products = np.zeros((width, len(factors), attribute.shape[1]), np.uint64)
    sign_mask = (factors < 0)[:, None] * _ALL_ROWS_MASK
    # For a negative factor, negate the attribute in two's complement: invert it and carry in 1.
    signed = sign_extended[:, None, :] ^ sign_mask
    for shift in range(min(width, int(np.abs(factors).max()).bit_length())):
        bit_mask = ((np.abs(factors) >> shift) & 1).astype(bool)[
            :, None
        ] * _ALL_ROWS_MASK
        _add(
            products[shift:],
            (plane & bit_mask for plane in signed),
            sign_mask & bit_mask,
        )
    return products


def _top_k_mask(scores: np.ndarray, candidates: np.ndarray, k: int) -> np.ndarray:
    """Return a ``[query, row]`` mask of the top ``k`` candidates, breaking ties by row order."""
    selected = np.zeros_like(candidates)
    tied = candidates
    for plane in (~scores[-1], *scores[:-1][::-1]):
        tentative = selected | (tied & plane)
        exceeds_k = (np.bitwise_count(tentative).sum(axis=1) > k)[:, None]
        selected = np.where(exceeds_k, selected, tentative)
        tied = tied & np.where(exceeds_k, plane, ~plane)
    selected = _unpack_bits(selected)
    tied = _unpack_bits(tied)
    remaining_slots = k - selected.sum(axis=1, keepdims=True)
    return selected | (
        tied & (np.cumsum(tied, axis=1, dtype=np.int32) <= remaining_slots)
    )
