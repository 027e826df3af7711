"""Represent text batches as flat NumPy arrays so Arrow UDFs avoid per-row loops."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

NUM_CODE_POINTS = 0x110000


class TextBatch(NamedTuple):
    """Concatenated texts, where text ``i`` has code points ``points[bounds[i]:bounds[i + 1]]``."""

    points: np.ndarray
    bounds: np.ndarray
    utf8: pa.Buffer

    @classmethod
    def of(cls, texts: pa.Array) -> "TextBatch":
        """Build a batch from Arrow strings, treating nulls as empty strings."""
        texts = texts.cast(pa.string()).fill_null("")
        joined = pc.binary_join(pa.ListArray.from_arrays([0, len(texts)], texts), "")[0]
        code_points = np.frombuffer(joined.as_py().encode("utf-32-le"), "<u4").astype(
            np.int64
        )
        offsets = np.append(
            0, np.cumsum(pc.utf8_length(texts).to_numpy(), dtype=np.int64)
        )
        return cls(code_points, offsets, joined.as_buffer())

    def text_ends(self) -> np.ndarray:
        """Return the end offset of the text containing each position."""
        return np.repeat(self.bounds[1:], np.diff(self.bounds))

    def pieces(self, starts: np.ndarray) -> pa.Array:
        """Return zero-copy substrings from each offset in the sorted ``starts`` to the next."""
        is_first_byte = (np.frombuffer(self.utf8, np.uint8) & 0xC0) != 0x80
        offsets = np.append(
            np.flatnonzero(is_first_byte)[starts], self.utf8.size
        ).astype(np.int32)
        return pa.StringArray.from_buffers(
            len(starts), pa.py_buffer(offsets), self.utf8
        )

    def per_text(self, positions: np.ndarray, values: pa.Array) -> pa.Array:
        """Group ``values`` into one list per text by their ``positions``, which must be sorted."""
        offsets = np.searchsorted(positions, self.bounds).astype(np.int32)
        return pa.ListArray.from_arrays(offsets, values)


def lookup_indices(
    values: np.ndarray | pa.Array, value_set: np.ndarray | pa.Array
) -> np.ndarray:
    """Return the index of each value in ``value_set``, or -1 if not found."""
    return (
        pc.index_in(pa.array(values), pa.array(value_set))
        .fill_null(-1)
        .to_numpy()
        .astype(np.int64)
    )
