"""Batches of texts and lists as flat NumPy arrays, for operators that run Python on executors."""

from collections.abc import Callable, Iterator, Sequence
from itertools import pairwise
from math import ceil
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from reelchatter.llm.columns import text_or_empty
from reelchatter.parallel import repartition_if_small

SLICE_BYTES = 3 * 2**20
_BYTES_PER_ROW = 512
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_LOW_BYTE_MASKS = np.array([2 ** (8 * count) - 1 for count in range(9)], np.uint64)


class Ragged(NamedTuple):
    """A ragged array in a flat buffer: list ``i`` is ``values[bounds[i]:bounds[i + 1]]``."""

    values: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of_sizes(cls, values: np.ndarray, sizes: Sequence[int]) -> "Ragged":
        """Split ``values`` into lists of the given sizes."""
        return cls(values, np.append(0, np.cumsum(sizes, dtype=np.int64)))

    @classmethod
    def of_bytes(cls, strings: pa.Array, dtype: str = "u1") -> "Ragged":
        """View the bytes of Arrow strings or binaries as ``dtype``. Nulls become empty lists."""
        strings = strings.cast(pa.large_binary()).fill_null(b"")
        _, offsets, data = strings.buffers()
        bounds = np.frombuffer(offsets, np.int64, len(strings) + 1, 8 * strings.offset)
        values = np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]].view(
            dtype
        )
        return cls(values, (bounds - bounds[0]) // values.itemsize)

    @property
    def sizes(self) -> np.ndarray:
        """The length of each list."""
        return np.diff(self.bounds)

    def owners(self) -> np.ndarray:
        """Return the parent list index of each value."""
        return np.repeat(np.arange(len(self.bounds) - 1), self.sizes)

    def at(self, index: int) -> np.ndarray:
        """Return a zero-copy view of the list at ``index``."""
        return self.values[self.bounds[index] : self.bounds[index + 1]]

    def take(self, indices: np.ndarray) -> "Ragged":
        """Return the lists at ``indices``, in that order."""
        sizes = self.sizes[indices]
        return Ragged.of_sizes(
            self.values[concat_ranges(self.bounds[indices], sizes)], sizes
        )

    def where(self, mask: np.ndarray) -> "Ragged":
        """Filter the values in each list by a boolean ``mask``."""
        indices = np.flatnonzero(mask)
        return Ragged(self.values[indices], np.searchsorted(indices, self.bounds))

    def sums(self) -> np.ndarray:
        """Return the sum of each list, or 0 for an empty list."""
        non_empty = self.sizes > 0
        sums = np.zeros(len(non_empty), np.result_type(self.values, np.int64))
        sums[non_empty] = np.add.reduceat(
            self.values, self.bounds[:-1][non_empty], dtype=sums.dtype
        )
        return sums

    def to_lists(self) -> pa.Array:
        """Convert to an Arrow list array."""
        return pa.ListArray.from_arrays(pa.array(self.bounds, pa.int32()), self.values)

    def to_binary(self) -> pa.Array:
        """Convert to an Arrow binary array with one element per list, sharing the values buffer."""
        offsets = pa.array(self.bounds * self.values.itemsize, pa.int32()).buffers()[1]
        buffers = [None, offsets, pa.py_buffer(np.ascontiguousarray(self.values))]
        return pa.Array.from_buffers(pa.binary(), len(self.bounds) - 1, buffers)


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(start, start + size)`` for each start and size pair."""
    result = np.repeat(starts - np.cumsum(sizes) + sizes, sizes)
    result += np.arange(len(result))
    return result


def dictionary_encode_parts(
    texts: Ragged, starts: np.ndarray
) -> tuple[pa.Array, Ragged]:
    """Split texts at ``starts``. Return the distinct parts and each text as indices into them."""
    parts = Ragged(texts.values, np.append(starts, len(texts.values))).to_binary()
    encoded = parts.dictionary_encode()
    return encoded.dictionary, Ragged(
        encoded.indices.to_numpy(), np.searchsorted(starts, texts.bounds)
    )


def expand_indices(indices: Ragged, entries: Ragged) -> Ragged:
    """Replace each index with the values of the entry it refers to."""
    expanded = entries.take(indices.values)
    return Ragged(expanded.values, expanded.bounds[indices.bounds])


def word_spans(texts: Ragged) -> tuple[Ragged, np.ndarray]:
    """Return the start offsets and lengths of each text's words, split on ASCII whitespace."""
    in_word = (texts.values != 0x20) & ((texts.values < 0x09) | (texts.values > 0x0D))
    continues_word = np.zeros(len(in_word) + 1, bool)
    continues_word[1:-1] = in_word[1:] & in_word[:-1]
    continues_word[texts.bounds] = False
    starts = np.flatnonzero(in_word & ~continues_word[:-1])
    ends = np.flatnonzero(in_word & ~continues_word[1:]) + 1
    return Ragged(starts, np.searchsorted(starts, texts.bounds)), ends - starts


def mix(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to unsigned 64-bit integers."""
    mixed = values ^ (values >> 30)
    mixed *= 0xBF58476D1CE4E5B9
    mixed ^= mixed >> 27
    mixed *= 0x94D049BB133111EB
    mixed ^= mixed >> 31
    return mixed


def hash_spans(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash of each byte span, reading eight bytes at a time."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    u64_view = np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))
    hashes = mix(u64_view[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)])

    long_spans = np.flatnonzero(lengths > 8)
    extra_chunks = (lengths[long_spans] - 1) // 8
    span_idx = np.repeat(long_spans, extra_chunks)
    offsets = 8 * concat_ranges(np.ones_like(extra_chunks), extra_chunks)
    chunks = (
        u64_view[starts[span_idx] + offsets]
        & _LOW_BYTE_MASKS[np.minimum(lengths[span_idx] - offsets, 8)]
    )
    chunks = mix(mix(chunks) + offsets.astype(np.uint64) * GOLDEN_RATIO_64)
    hashes[long_spans] += np.add.reduceat(
        chunks, np.cumsum(extra_chunks) - extra_chunks
    )
    return mix(hashes + lengths.astype(np.uint64) * GOLDEN_RATIO_64)


def slices(sizes: pa.Array, target_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Split rows into contiguous slices of about ``target_bytes`` to bound per-task memory."""
    row_bytes = sizes.fill_null(0).to_numpy().astype(np.int64) + _BYTES_PER_ROW
    total = max(row_bytes.sum(), 1)
    slice_ids = (np.cumsum(row_bytes) - row_bytes) * ceil(total / target_bytes) // total
    bounds = [*np.flatnonzero(np.diff(slice_ids, prepend=-1)).tolist(), len(slice_ids)]
    return (slice(start, stop) for start, stop in pairwise(bounds))


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Set a small Arrow batch size unless the session already configures one.

    Spark's default suits short rows. With whole documents, every task would hold several off-heap
    copies of a 64 MB batch.
    """
    config_key = "spark.sql.execution.arrow.maxBytesPerBatch"
    spark.conf.set(config_key, spark.conf.get(config_key, "1m"))


def release_memory() -> None:
    """Release unused Arrow memory to the OS; a reused worker would otherwise never return it."""
    for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
        pool.release_unused()


def _coalesce_batches(
    batches: Iterator[pa.RecordBatch], max_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Concatenate consecutive batches while their combined size stays within ``max_bytes``."""
    buffered = []
    for batch in batches:
        if buffered and sum(part.nbytes for part in (*buffered, batch)) > max_bytes:
            yield pa.concat_batches(buffered)
            buffered = []
        buffered.append(batch)
    if buffered:
        yield pa.concat_batches(buffered)


def map_text_batches(
    df: DataFrame,
    func: Callable[[pa.Array], Sequence[pa.Array | np.ndarray]],
    output_ddl: str,
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Apply ``func`` to each slice of texts, replacing ``text`` with the ``output_ddl`` columns."""
    limit_arrow_batch_size(df.sparkSession)
    schema = StructType([*df.drop("text").schema, *StructType.fromDDL(output_ddl)])

    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _coalesce_batches(batches, slice_bytes * 3 // 4):
            for row_slice in slices(pc.binary_length(batch["text"]), slice_bytes):
                passthrough = batch[row_slice].drop_columns("text").columns
                yield pa.record_batch(
                    [*passthrough, *func(batch["text"][row_slice])], schema.names
                )
            release_memory()

    return repartition_if_small(df.withColumn("text", text_or_empty())).mapInArrow(
        map_partition, schema
    )
