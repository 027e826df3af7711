"""Pack documents into training sequences, placing similar documents next to each other.

Each document is tokenized once. Its hashed bag of tokens is projected to a few dimensions and
mapped to a Hilbert curve index. Only these keys and the token counts are range-partitioned and
sorted. The documents form one token stream in that order, split into fixed-length sequences.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    col,
    collect_list,
    concat,
    lit,
    monotonically_increasing_id,
    rpad,
    sort_array,
    spark_partition_id,
    struct,
    zeroifnull,
)

from reelchatter.llm.arrays import (
    GOLDEN_RATIO_64,
    Ragged,
    map_text_batches,
    mix,
    concat_ranges,
    release_memory,
    slices,
)
from reelchatter.llm.token_counts import ByteBpe
from reelchatter.operators.joins import broadcast_if_small
from reelchatter.scratch import materialize, materialize_with_cleanup

_HASH_BUCKETS = 512
_KEY_BITS = 60
_PIECE_COLUMNS = ("start", "length", "doc_tokens", "sequence_id", "offset")


def pack(
    docs: DataFrame,
    tokenizer: ByteBpe,
    sequence_length: int = 1024,
    end_id: int = 0,
    dimensions: int = 6,
) -> DataFrame:
    """Return one row per document piece, with its token ``ids`` encoded as little-endian uint32.

    Each document consists of its tokens followed by ``end_id``, ``doc_tokens`` in total. A piece
    holds ``length`` tokens beginning at ``start`` and is placed at ``offset`` in ``sequence_id``.
    Every sequence except the last is full. A null or empty text produces only ``end_id``, long
    texts span multiple sequences, and duplicate rows are packed separately. Documents with the same
    key are ordered by ``doc_id``, nulls first, and may span range partitions, so a group of
    duplicates never has to fit in one task. Empty input returns no rows, and other columns are
    ignored.
    """
    if sequence_length < 1 or not 2 <= dimensions <= _KEY_BITS:
        raise ValueError(
            f"sequences need a positive length, the curve 2 to {_KEY_BITS} dimensions"
        )
    max_token_id = max(end_id, *tokenizer.tokenizer.get_vocab().values())
    token_dtype = "<u2" if max_token_id < 2**16 else "<u4"

    def encode_batch(texts: pa.Array) -> list:
        tokens = tokenizer.encode(texts)
        ids = np.insert(tokens.values.astype(token_dtype), tokens.bounds[1:], end_id)
        ids_with_eos = Ragged.of_sizes(ids, tokens.sizes + 1)
        return [
            compute_hilbert_keys(tokens, dimensions),
            ids_with_eos.sizes,
            ids_with_eos.to_binary(),
        ]

    def split_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in slices(batch["doc_tokens"]):
                yield _split_into_pieces(batch[row_slice], token_dtype, sequence_length)
        release_memory()

    encoded_schema = "key bigint, doc_tokens bigint, ids binary"
    encoded = map_text_batches(
        docs.select("doc_id", "text"), encode_batch, encoded_schema
    )
    encoded = materialize(encoded.withColumn("entry", monotonically_increasing_id()))
    positions = materialize_with_cleanup(
        docs.sparkSession, lambda: _compute_token_offsets(encoded.drop("ids"))
    )
    piece_schema = ", ".join(f"{name} bigint" for name in _PIECE_COLUMNS)
    return (
        encoded.join(broadcast_if_small(positions), "entry")
        .select("doc_id", "doc_tokens", "position", "ids")
        .mapInArrow(
            split_documents,
            f"{encoded.select('doc_id').schema.toDDL()}, {piece_schema}, ids binary",
        )
    )


def sequences(
    pieces: DataFrame, sequence_length: int = 1024, pad_id: int = 0
) -> DataFrame:
    """Assemble the pieces from ``pack`` into one row per sequence, padded to ``sequence_length``.

    ``offsets`` and ``doc_ids`` mark where each document begins, for building attention masks.
    """
    sorted_pieces = sort_array(collect_list(struct("offset", "doc_id", "ids")))
    token_ids = aggregate("parts.ids", lit(b""), lambda acc, ids: concat(acc, ids))
    return (
        pieces.groupBy("sequence_id")
        .agg(F.sum("length").alias("n_tokens"), sorted_pieces.alias("parts"))
        .select(
            "sequence_id",
            "n_tokens",
            col("parts.offset").alias("offsets"),
            col("parts.doc_id").alias("doc_ids"),
            rpad(
                token_ids, 4 * sequence_length, lit(pad_id.to_bytes(4, "little"))
            ).alias("ids"),
        )
    )


def compute_hilbert_keys(tokens: Ragged, dimensions: int) -> np.ndarray:
    """Compute a Hilbert key from each document's hashed, log-scaled, normalized token counts."""
    vocabulary = np.arange(tokens.values.max(initial=0) + 1, dtype=np.uint64)
    token_buckets = (mix(vocabulary + GOLDEN_RATIO_64) % _HASH_BUCKETS).astype(np.int16)
    flat_indices = tokens.owners()
    flat_indices *= _HASH_BUCKETS
    flat_indices += token_buckets[tokens.values]
    counts = np.bincount(flat_indices, minlength=len(tokens.sizes) * _HASH_BUCKETS)
    # Integer weights and signs keep the sums exact, so keys do not depend on batching.
    weights = np.frexp(counts.reshape(-1, _HASH_BUCKETS))[1].astype(np.float64)
    sign_bits = (
        mix(
            np.arange(1, _HASH_BUCKETS * dimensions + 1, dtype=np.uint64)
            * GOLDEN_RATIO_64
        )
        >> 63
    )
    projected = weights @ (2.0 * sign_bits.reshape(_HASH_BUCKETS, dimensions) - 1)
    projected /= np.maximum(np.linalg.norm(weights, axis=1, keepdims=True), 1)

    bits = _KEY_BITS // dimensions
    unit_coords = (1 + projected / (1 + np.abs(projected))) / 2
    return hilbert_index((unit_coords * 2**bits).astype(np.int64), bits)


def hilbert_index(points: np.ndarray, bits: int) -> np.ndarray:
    """Return the Hilbert curve index of each row of ``bits``-bit coordinates.

    Based on Skilling, "Programming the Hilbert curve" (2004).
    """
    axes = points.T.copy()
    for level in range(bits - 1, 0, -1):
        low_mask = (1 << level) - 1
        for axis in axes:
            is_set = ((axis >> level) & 1).astype(bool)
            swap_mask = np.where(is_set, 0, (axes[0] ^ axis) & low_mask)
            axes[0] ^= np.where(is_set, low_mask, swap_mask)
            axis ^= swap_mask

    index = np.zeros(len(points), np.int64)
    for level in reversed(range(bits)):
        for axis in axes:
            index = (index << 1) | (((axis >> level) ^ index) & 1)
    return index


def _compute_token_offsets(doc_sizes: DataFrame) -> DataFrame:
    """Compute the starting token ``position`` of each ``entry`` with a distributed prefix sum."""
    sort_columns = ("key", "doc_id", "entry")
    partitioned = doc_sizes.repartitionByRange(*sort_columns)
    partitioned = materialize(partitioned.withColumn("part", spark_partition_id()))
    preceding_rows = Window.rowsBetween(Window.unboundedPreceding, -1)
    token_sum = F.sum("doc_tokens")
    # One row per shuffle partition, regardless of the number of documents.
    partition_totals = partitioned.groupBy("part").agg(token_sum.alias("doc_tokens"))
    partition_offset = zeroifnull(token_sum.over(preceding_rows.orderBy("part"))).alias(
        "carried"
    )
    local_offset = zeroifnull(
        token_sum.over(preceding_rows.partitionBy("part").orderBy(*sort_columns))
    )
    return partitioned.join(
        broadcast(partition_totals.select("part", partition_offset)), "part"
    ).select("entry", (col("carried") + local_offset).alias("position"))


def _split_into_pieces(
    docs: pa.RecordBatch, token_dtype: str, sequence_length: int
) -> pa.RecordBatch:
    ids = Ragged.of_bytes(docs["ids"], token_dtype)
    doc_starts = docs["position"].to_numpy()
    doc_ends = doc_starts + ids.sizes
    piece_counts = (doc_ends - 1) // sequence_length - doc_starts // sequence_length + 1
    sequence_ids = concat_ranges(doc_starts // sequence_length, piece_counts)
    doc_idx = np.repeat(np.arange(len(docs)), piece_counts)
    piece_starts = np.maximum(doc_starts[doc_idx], sequence_ids * sequence_length)
    lengths = (
        np.minimum(doc_ends[doc_idx], (sequence_ids + 1) * sequence_length)
        - piece_starts
    )
    columns = (
        piece_starts - doc_starts[doc_idx],
        lengths,
        ids.sizes[doc_idx],
        sequence_ids,
        piece_starts % sequence_length,
    )
    payload = Ragged.of_sizes(ids.values.astype("<u4"), lengths).to_binary()
    return pa.record_batch(
        [docs["doc_id"].take(doc_idx), *columns, payload],
        ["doc_id", *_PIECE_COLUMNS, "ids"],
    )
