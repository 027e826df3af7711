"""Shingle sets, their SuperMinHash signatures, and exact comparison of the sets of one task."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from reelchatter.llm.arrays import (
    GOLDEN_RATIO_64,
    Ragged,
    hash_spans,
    mix,
    concat_ranges,
    word_spans,
)

_UNSET = np.iinfo(np.uint64).max


def compute_shingle_sets(texts: pa.Array, width: int) -> Ragged:
    """The sorted 64-bit hashes of each text's distinct runs of ``width`` words, A-Z lower-cased.

    A text with fewer words has one shingle of them all, and a text without words has none.
    """
    utf8 = Ragged.of_bytes(pc.ascii_lower(texts))
    starts, lengths = word_spans(utf8)
    # Zeros after every text keep its shingles from reaching into the next.
    firsts = starts.bounds + (width - 1) * np.arange(len(starts.bounds))
    words = np.zeros(firsts[-1] + width - 1, np.uint64)
    words[concat_ranges(firsts[:-1], starts.sizes)] = hash_spans(
        utf8.values, starts.values, lengths
    )
    rolled = np.zeros(firsts[-1], np.uint64)
    for shift in range(width):
        rolled *= GOLDEN_RATIO_64
        rolled += words[shift : shift + len(rolled)]

    counts = np.maximum(starts.sizes - width + 1, starts.sizes > 0)
    shingles = Ragged.of_sizes(rolled[concat_ranges(firsts[:-1], counts)], counts)
    for text in np.flatnonzero(counts > 1):
        shingles.at(text).sort()
    is_new = np.ones(len(shingles.values) + 1, bool)
    is_new[1:-1] = shingles.values[1:] != shingles.values[:-1]
    is_new[shingles.bounds] = True
    return shingles.where(is_new[:-1])


def compute_signatures(sets: Ragged, size: int) -> np.ndarray:
    """One row of ``size`` values per set, after Ertl, "SuperMinHash" (2017).

    Every element shuffles the slots in its own way, and offers the slot of rank ``j`` a value
    between ``j`` and ``j + 1``; a slot keeps its smallest offer. All elements advance rank by rank.
    A set stops once each of its slots has had an offer, as no later one could be smaller.
    """
    signature = np.full((len(sets.sizes), size), _UNSET)
    running = np.flatnonzero(sets.sizes)
    counts = sets.sizes[running]
    elements = sets.values
    rows = sets.owners() * size
    shuffles = np.tile(
        np.arange(size, dtype=np.min_scalar_type(size - 1)), len(elements)
    )
    bases = np.arange(len(elements)) * size
    for rank in range(size):
        elements = elements + GOLDEN_RATIO_64
        draws = mix(elements)
        swapped = (
            bases + rank + (((draws & 0xFFFFFFFF) * (size - rank)) >> 32).view(np.int64)
        )
        slots = shuffles[swapped]
        shuffles[swapped] = shuffles[bases + rank]
        np.minimum.at(signature.reshape(-1), rows + slots, (draws >> 32) | (rank << 32))

        unfinished = signature[running].max(axis=1) == _UNSET
        if not unfinished.any():
            break
        if not unfinished.all():
            stays = np.repeat(unfinished, counts)
            elements = elements[stays]
            rows = rows[stays]
            bases = bases[stays]
            running = running[unfinished]
            counts = counts[unfinished]
    return signature


def compute_band_keys(signature: np.ndarray, bands: int) -> np.ndarray:
    """One 64-bit key per row and band, of the band's number and its values."""
    keys = np.tile(
        np.arange(1, bands + 1, dtype=np.uint64) * GOLDEN_RATIO_64, (len(signature), 1)
    )
    for values in np.split(signature, signature.shape[1] // bands, axis=1):
        keys = mix(keys + values)
    return keys.view(np.int64)


def union_similar_sets(sets: Ragged, roots: np.ndarray, percent: int) -> np.ndarray:
    """Union-find over non-empty sets: join the groups of any two that are ``percent`` alike.

    ``roots`` names the groups so far, and the result names each by its smallest root. Two sets are
    compared only if they are not yet in one group and each shares enough with some other set here.
    """
    codes = pa.array(sets.values).dictionary_encode().indices.to_numpy()
    holders = np.bincount(codes)
    common = Ragged(codes, sets.bounds).where(holders[codes] > 1)
    sizes = sets.sizes
    shared = common.sizes
    roots = roots.copy()

    def reach_threshold(
        one: int, others: np.ndarray, overlaps: np.ndarray
    ) -> np.ndarray:
        return others[
            100 * overlaps >= percent * (sizes[one] + sizes[others] - overlaps)
        ]

    hopeful = np.flatnonzero(100 * shared >= percent * sizes)
    marked_by = np.full(len(holders), -1, np.int32)
    for done, one in enumerate(hopeful[:-1], start=1):
        others = hopeful[done:][roots[hopeful[done:]] != roots[one]]
        others = reach_threshold(one, others, np.minimum(shared[one], shared[others]))
        if len(others):
            marked_by[common.at(one)] = one
            theirs = common.take(others)
            overlaps = Ragged(marked_by[theirs.values] == one, theirs.bounds).sums()
            united = roots[np.append(reach_threshold(one, others, overlaps), one)]
            roots[np.isin(roots, united)] = united.min()
    return roots
