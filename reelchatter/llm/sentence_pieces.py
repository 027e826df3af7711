"""SentencePiece encoding and decoding, using a Viterbi search vectorized over batches of words.

Each task splits its texts at boundaries that no piece can span and segments each distinct word
once. Words of equal length are processed together: their substring hashes are looked up in the
sorted piece keys, and one vectorized argmax per position yields the backpointers.

A unigram model selects the path with the highest total score. A BPE encoding is instead the unique
path on which every pair of adjacent pieces, when encoded in isolation, yields the same two pieces.
For BPE models the search therefore disallows all other transitions, which produces the same ids as
applying the merges. No shuffle is required.
"""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from sentencepiece import SentencePieceProcessor

from reelchatter.llm.arrays import (
    GOLDEN_RATIO_64,
    Ragged,
    dictionary_encode_parts,
    map_text_batches,
    slices,
    expand_indices,
)
from reelchatter.llm.tokenizer_files import SENTENCEPIECE_FILE, read_tokenizer_file

_SPACE_MARKER = "▁"
_UNKNOWN_PENALTY = 10.0
_TABLE_BITS = 20
# Larger slices have a lower proportion of distinct words, so relatively fewer need a search.
_SLICE_BYTES = 6 * 2**20
_INVALID_BYTE_REPLACEMENTS = dict.fromkeys(range(0xDC80, 0xDD00), "\ufffd")


class _SortedKeyMap:
    """A map from 64-bit keys to values. A bitmap filter skips the binary search for most misses."""

    def __init__(self, entries: dict[int, float], default: np.generic):
        self.keys = np.array(sorted(entries), np.uint64)
        self.values = np.array([entries[key] for key in sorted(entries)], default.dtype)
        self.absent = default
        self.occupied = np.zeros(2**_TABLE_BITS, bool)
        self.occupied[_table_slot(self.keys)] = True

    def probe(self, keys: np.ndarray) -> np.ndarray:
        """Look up each key, preserving the input shape. Missing keys get the default value."""
        result = np.full(keys.shape, self.absent)
        maybe_present = self.occupied[_table_slot(keys)]
        candidates = keys[maybe_present]
        indices = np.minimum(np.searchsorted(self.keys, candidates), len(self.keys) - 1)
        result[maybe_present] = np.where(
            self.keys[indices] == candidates, self.values[indices], self.absent
        )
        return result


def _table_slot(keys: np.ndarray) -> np.ndarray:
    return ((keys * GOLDEN_RATIO_64) >> (64 - _TABLE_BITS)).view(np.int64)


def _piece_key(piece: str) -> int:
    key = 1
    for character in piece:
        key = ((key ^ (key >> 32)) + ord(character)) * int(GOLDEN_RATIO_64) % 2**64
    return key


class _MergeOrder:
    """Determines which pieces of a BPE model can be adjacent.

    Each piece has a merge history: the merges that build it from its characters, with its first and
    last symbols before each merge. Two pieces can be adjacent if, when both histories are replayed
    in score order, the merge across their boundary is never the highest-scoring candidate.
    """

    def __init__(self, ids: dict[str, int], scores: np.ndarray):
        self.size = len(scores)
        piece_scores = {
            piece: float(scores[piece_id]) for piece, piece_id in ids.items()
        }
        merges = {
            ids[piece[:split]] * self.size + ids[piece[split:]]: score
            for piece, score in piece_scores.items()
            for split in range(1, len(piece))
            if piece[:split] in ids and piece[split:] in ids
        }
        self.merges = _SortedKeyMap(merges, np.float32(-np.inf))
        self.reachable = {}
        histories = [[(-np.inf, piece_id, piece_id)] for piece_id in range(self.size)]
        for piece, piece_id in ids.items():
            steps = self._history(piece, piece_scores)
            if steps is not None:
                self.reachable[piece] = piece_id
                histories[piece_id][:0] = [
                    (score, *map(ids.get, ends)) for score, *ends in steps
                ]
        self.begins = np.cumsum([0, *map(len, histories)])
        next_score, heads, tails = zip(
            *(step for history in histories for step in history)
        )
        self.next_score = np.array(next_score, np.float32)
        self.heads = np.array(heads, np.uint32)
        self.tails = np.array(tails, np.uint32)
        self.recent = None

    @staticmethod
    def _history(
        piece: str, piece_scores: dict[str, float]
    ) -> list[tuple[float, str, str]] | None:
        """Return the merges that build ``piece`` from its characters, or None if unreachable."""
        if any(character not in piece_scores for character in piece):
            return None
        symbols, steps = list(piece), []
        while len(symbols) > 1:
            merge_scores = [
                piece_scores.get(left + right, -np.inf)
                for left, right in pairwise(symbols)
            ]
            index = merge_scores.index(max(merge_scores))
            if merge_scores[index] == -np.inf:
                return None
            steps.append((merge_scores[index], symbols[0], symbols[-1]))
            symbols[index : index + 2] = [symbols[index] + symbols[index + 1]]
        return steps

    def allows(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return whether each pair can be adjacent, using a fixed-size cache of recent results."""
        if self.recent is None:
            self.recent = np.full(2**_TABLE_BITS, -1, np.int64)
        pair_keys = left.astype(np.int64) * self.size + right
        slots = _table_slot(pair_keys.view(np.uint64))
        cache_entries = self.recent[slots]
        misses = np.flatnonzero(cache_entries >> 1 != pair_keys)
        if len(misses):
            cache_entries[misses] = 2 * pair_keys[misses] + self._replay(
                left[misses], right[misses]
            )
            self.recent[slots[misses]] = cache_entries[misses]
        return (cache_entries & 1).astype(bool)

    def _replay(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        allowed = np.ones(len(left), bool)
        pending = np.arange(len(left))
        left = self.begins[left]
        right = self.begins[right]
        while len(pending):
            boundary_score = self.merges.probe(
                self.tails[left] * np.uint64(self.size) + self.heads[right]
            )
            left_score = self.next_score[left]
            right_score = self.next_score[right]
            # Break ties in favour of the leftmost merge.
            boundary_merged = (boundary_score > left_score) & (
                boundary_score >= right_score
            )
            allowed[pending[boundary_merged]] = False
            active = ~boundary_merged & (np.maximum(left_score, right_score) > -np.inf)
            left = left + (left_score >= right_score)
            right = right + (left_score < right_score)
            left = left[active]
            right = right[active]
            pending = pending[active]
        return allowed


class PieceModel:
    """Lookup tables for a unigram or BPE model without user-defined symbols.

    The ``sentencepiece`` library parses the model file and normalizes text, but does not segment it.
    """

    def __init__(self, processor: SentencePieceProcessor):
        self.processor = processor
        self.unknown = processor.unk_id()
        all_ids = list(range(processor.get_piece_size()))
        pieces = processor.id_to_piece(all_ids)
        ids, byte_ids, surfaces = {}, {}, []
        for piece_id, piece in enumerate(pieces):
            if processor.is_byte(piece_id):
                byte_ids[int(piece[1:-1], 16)] = piece_id
                surfaces.append(bytes.fromhex(piece[3:-1]))
            elif processor.is_control(piece_id) or processor.is_unknown(piece_id):
                surfaces.append(processor.decode([piece_id]).encode())
            else:
                surfaces.append(piece.replace(_SPACE_MARKER, " ").encode())
                if not processor.is_unused(piece_id):
                    ids[piece] = piece_id
        self.surfaces = Ragged.of_bytes(pa.array(surfaces, pa.binary()))
        self.byte_ids = np.array(
            [byte_ids[byte] for byte in sorted(byte_ids)], np.int32
        )
        adds_dummy_prefix = processor.normalize("a").startswith(_SPACE_MARKER)
        self.has_added_space = np.array(
            [adds_dummy_prefix and piece[0] == _SPACE_MARKER for piece in pieces]
        )

        self.scores = np.array(processor.get_score(all_ids))
        self.merge_order = (
            None if _is_unigram(processor) else _MergeOrder(ids, self.scores)
        )
        self.scores[self.unknown] = (
            self.scores[list(ids.values())].min() - _UNKNOWN_PENALTY
        )
        ids = self.merge_order.reachable if self.merge_order else ids
        self.keys = _SortedKeyMap(
            {_piece_key(piece): ids[piece] for piece in ids}, np.int32(-1)
        )
        self.longest = max(map(len, ids))
        self.may_join = np.zeros((256, 256), bool)
        self.may_join[:, 0x80:0xC0] = True
        for pair in {pair for piece in ids for pair in pairwise(piece.encode())}:
            self.may_join[pair] = True

    @classmethod
    def load(cls, path: str | None = None) -> "PieceModel":
        """Read a SentencePiece model file."""
        return cls(
            SentencePieceProcessor(
                model_proto=read_tokenizer_file(path, SENTENCEPIECE_FILE)
            )
        )

    def encode(self, texts: pa.Array) -> Ragged:
        """Encode each text as piece ids."""
        normalized = [
            self.processor.normalize(text or "") for text in texts.to_pylist()
        ]
        utf8 = Ragged.of_bytes(pa.array(normalized, pa.large_string()))
        is_word_start = np.ones(len(utf8.values) + 1, bool)
        byte_pairs = (utf8.values[:-1].astype(np.uint16) << 8) | utf8.values[1:]
        is_word_start[1:-1] = ~self.may_join.ravel()[byte_pairs]
        is_word_start[utf8.bounds] = True
        words, word_indices = dictionary_encode_parts(
            utf8, np.flatnonzero(is_word_start[:-1])
        )
        ids = expand_indices(word_indices, self._encode_words(Ragged.of_bytes(words)))
        if len(self.byte_ids):
            return ids
        # Without byte fallback, consecutive unknown characters collapse into one unknown piece.
        is_unknown = ids.values == self.unknown
        follows_unknown = np.append(False, is_unknown)
        follows_unknown[ids.bounds] = False
        return ids.where(~(is_unknown & follows_unknown[:-1]))

    def decode(self, ids: Ragged) -> pa.Array:
        """Decode each list of piece ids to text."""
        in_range = (ids.values >= 0) & (ids.values < len(self.scores))
        ids = Ragged(np.where(in_range, ids.values, self.unknown), ids.bounds)
        ids = ids.where((self.surfaces.sizes > 0)[ids.values])
        utf8 = expand_indices(ids, self.surfaces)
        has_prefix = ids.sizes > 0
        has_prefix[has_prefix] = self.has_added_space[
            ids.values[ids.bounds[:-1][has_prefix]]
        ]
        trimmed = np.delete(utf8.values, utf8.bounds[:-1][has_prefix])
        encoded = Ragged.of_sizes(trimmed, utf8.sizes - has_prefix).to_binary()
        try:
            return encoded.cast(pa.string())
        except pa.ArrowInvalid:
            texts = (
                text.decode(errors="surrogateescape") for text in encoded.to_pylist()
            )
            return pa.array(
                [text.translate(_INVALID_BYTE_REPLACEMENTS) for text in texts],
                pa.string(),
            )

    def _encode_words(self, words: Ragged) -> Ragged:
        char_offsets = np.flatnonzero((words.values & 0xC0) != 0x80)
        code_points = np.frombuffer(
            words.values.tobytes().decode().encode("utf-32-le"), "<u4"
        )
        bounds = np.searchsorted(char_offsets, words.bounds)
        lengths = np.diff(bounds)
        ids_by_end = np.empty(len(code_points), np.int32)
        for length in np.unique(lengths):
            indices = bounds[:-1][lengths == length] + np.arange(length)[:, None]
            ids_by_end[indices] = self._best_paths(self._lattice(code_points[indices]))

        ids = np.full(len(words.values), -1, np.int32)
        ids[char_offsets] = ids_by_end
        if len(self.byte_ids):
            is_unknown = np.repeat(
                ids_by_end == self.unknown, np.diff(char_offsets, append=len(ids))
            )
            ids[is_unknown] = self.byte_ids[words.values[is_unknown]]
        return Ragged(ids, words.bounds).where(ids >= 0)

    def _lattice(self, code_points: np.ndarray) -> np.ndarray:
        """Build the piece id lattice, indexed by ``[end position, word, length - 1]`` (-1 if none)."""
        lattice = np.full(
            (*code_points.shape, min(self.longest, len(code_points))), -1, np.int32
        )
        keys = np.ones((len(code_points) + 1, code_points.shape[1]), np.uint64)
        for offset in range(lattice.shape[2]):
            keys = (
                (keys[:-1] ^ (keys[:-1] >> 32)) + code_points[offset:]
            ) * GOLDEN_RATIO_64
            lattice[offset:, :, offset] = self.keys.probe(keys)
        single_char_ids = lattice[:, :, 0]
        single_char_ids[single_char_ids < 0] = self.unknown
        return lattice

    def _best_paths(self, lattice: np.ndarray) -> np.ndarray:
        """Return the Viterbi paths' piece ids, indexed by ``[end position, word]`` (-1 if none)."""
        length, n_words, max_piece_length = lattice.shape
        all_words = np.arange(n_words)
        best_scores = np.zeros((length + 1, n_words))
        last_piece = np.full((length + 1, n_words), self.unknown, np.int32)
        backpointers = np.zeros((length + 1, n_words), np.int32)
        for position, candidates in enumerate(lattice):
            word, offset = np.nonzero(candidates >= 0)
            piece = candidates[word, offset]
            start = position - offset
            score = best_scores[start, word] + self.scores[piece]
            if self.merge_order:
                score[~self.merge_order.allows(last_piece[start, word], piece)] = (
                    -np.inf
                )
            totals = np.full(candidates.shape, -np.inf)
            totals[word, offset] = score
            best_offset = max_piece_length - 1 - totals[:, ::-1].argmax(axis=1)
            best_scores[position + 1], last_piece[position + 1] = (
                totals[all_words, best_offset],
                candidates[all_words, best_offset],
            )
            backpointers[position + 1] = position - best_offset

        path = np.full((length + 1, n_words), -1, np.int32)
        word, end = all_words, np.full(n_words, length)
        while len(word):
            path[end, word] = last_piece[end, word]
            end = backpointers[end, word]
            word, end = word[end > 0], end[end > 0]
        return path[1:]


def _is_unigram(processor: SentencePieceProcessor) -> bool:
    """Detect a unigram model by trying n-best encoding, which only unigram models support."""
    try:
        return bool(processor.nbest_encode("a", nbest_size=2))
    except RuntimeError:
        return False


def encode(docs: DataFrame, model: PieceModel) -> DataFrame:
    """Encode each row, returning ``doc_id``, ``piece_ids``, ``n_pieces`` and ``round_trips``.

    No BOS or EOS token is added. Null or empty text has no pieces, long text is not truncated, and
    duplicate rows are each encoded. A text does not round-trip if normalization changes it, if it
    has an out-of-vocabulary character and the model has no byte fallback, or if it contains the
    space marker U+2581. Empty input returns no rows, and other columns are ignored.
    """

    def encode_batch(texts: pa.Array) -> list:
        ids = model.encode(texts)
        return [ids.to_lists(), ids.sizes, pc.equal(model.decode(ids), texts)]

    output_schema = "piece_ids array<int>, n_pieces bigint, round_trips boolean"
    return map_text_batches(
        docs.select("doc_id", "text"), encode_batch, output_schema, _SLICE_BYTES
    )


def decode(encoded: DataFrame, model: PieceModel) -> DataFrame:
    """Decode each row's ``piece_ids``, returning ``doc_id`` and ``text``.

    Null lists and control pieces decode to the empty string. Null or out-of-range ids decode as
    the unknown piece, and each invalid UTF-8 byte is replaced with U+FFFD.
    """

    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = pc.list_value_length(batch["piece_ids"]).fill_null(0)
            for row_slice in slices(sizes, 2**20):
                values = (
                    batch["piece_ids"][row_slice].flatten().fill_null(-1).to_numpy()
                )
                texts = model.decode(
                    Ragged.of_sizes(values, sizes[row_slice].to_numpy())
                )
                yield pa.record_batch(
                    [batch["doc_id"][row_slice], texts], ["doc_id", "text"]
                )

    schema = f"{encoded.select('doc_id').schema.toDDL()}, text string"
    return encoded.select("doc_id", "piece_ids").mapInArrow(decode_batches, schema)
