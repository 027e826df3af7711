"""Dictionary-based word segmentation for Arrow batches of text.

Each token starts where the previous one ends, which no built-in expression can evaluate against
tens of thousands of words. These helpers are vectorized across all texts in a batch.
"""

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import regex

from reelchatter.functions.codepoints import NUM_CODE_POINTS, TextBatch, lookup_indices

SPACE, HAN_LETTER, HAN_SYMBOL, LETTER, OTHER = range(5)
_CHAR_CLASS_PATTERNS = (
    r"\p{White_Space}",
    r"[\p{Han}&&[\p{L}\p{N}]]",
    r"[\p{Han}--[\p{L}\p{N}]]",
    r"[[\p{L}\p{N}_]--\p{Han}]",
    r"[^\p{White_Space}\p{Han}\p{L}\p{N}_]",
)


@cache
def character_kinds() -> np.ndarray:
    """Return every code point's character class, run-length encoded as (class, length) rows."""
    run_pattern = regex.compile(
        "|".join(f"({pattern}+)" for pattern in _CHAR_CLASS_PATTERNS), regex.V1
    )
    all_chars = (
        np.arange(NUM_CODE_POINTS, dtype="<u4")
        .tobytes()
        .decode("utf-32-le", "surrogatepass")
    )
    return np.array(
        [(run.lastindex - 1, len(run[0])) for run in run_pattern.finditer(all_chars)]
    )


class Dictionary:
    """An array-backed trie of lexicon words, with one level per character, plus stop words.

    ``entries`` has the columns ``word`` and ``frequency``; a null frequency marks a stop word.
    """

    def __init__(
        self, entries: pa.Table, total_frequency: float, kind_runs: np.ndarray
    ):
        self.kind_runs = kind_runs
        self.stop_words = entries.filter(entries["frequency"].is_null())[
            "word"
        ].combine_chunks()
        self.unknown_score = -np.log(total_frequency)
        lexicon = entries.drop_null()
        scores = np.log(lexicon["frequency"].to_numpy() / total_frequency)
        words = TextBatch.of(lexicon["word"].combine_chunks())
        lengths = np.diff(words.bounds)
        nodes = np.zeros(len(lengths), np.int64)
        self.levels = []
        for depth in range(lengths.max(initial=0)):
            active = lengths > depth
            terminal = lengths == depth + 1
            transitions = (
                nodes[active] * NUM_CODE_POINTS
                + words.points[words.bounds[:-1][active] + depth]
            )
            edges, nodes[active] = np.unique(transitions, return_inverse=True)
            node_scores = np.full(len(edges), -np.inf)
            node_scores[nodes[terminal]] = scores[terminal]
            self.levels.append((edges, node_scores))

    def kinds(self, batch: TextBatch) -> np.ndarray:
        """Return the character class of each code point in the batch."""
        char_classes, run_lengths = self.kind_runs.T
        return np.repeat(char_classes.astype(np.int8), run_lengths)[batch.points]

    def matches(self, batch: TextBatch, max_ends: np.ndarray) -> Iterator[tuple]:
        """Yield ``(length, starts, scores)`` for matches within ``max_ends``, shortest first."""
        starts = np.arange(len(batch.points))
        nodes = np.zeros_like(starts)
        for depth, (edges, node_scores) in enumerate(self.levels):
            next_chars = batch.points.take(starts + depth, mode="clip")
            nodes = lookup_indices(nodes * NUM_CODE_POINTS + next_chars, edges)
            active = np.flatnonzero((nodes >= 0) & (starts + depth < max_ends[starts]))
            starts, nodes = starts[active], nodes[active]
            terminal = np.flatnonzero(np.isfinite(node_scores[nodes]))
            if len(terminal):
                yield depth + 1, starts[terminal], node_scores[nodes[terminal]]


def _is_han(char_classes: np.ndarray) -> np.ndarray:
    return (char_classes == HAN_LETTER) | (char_classes == HAN_SYMBOL)


def _run_bounds(batch: TextBatch, values: np.ndarray) -> np.ndarray:
    """Return the boundary offsets of runs of equal values. Runs never cross text boundaries."""
    is_boundary = np.ones(len(values) + 1, bool)
    is_boundary[1:-1] = values[1:] != values[:-1]
    is_boundary[batch.bounds] = True
    return np.flatnonzero(is_boundary)


def _run_ends(batch: TextBatch, values: np.ndarray) -> np.ndarray:
    bounds = _run_bounds(batch, values)
    return np.repeat(bounds[1:], np.diff(bounds))


def _find_safe_boundaries(token_ends: np.ndarray) -> np.ndarray:
    """Return the offsets greater than 0 that no candidate token crosses."""
    return (
        np.flatnonzero(
            np.maximum.accumulate(token_ends) == np.arange(1, len(token_ends) + 1)
        )
        + 1
    )


def _find_token_starts(token_ends: np.ndarray) -> np.ndarray:
    """Return token start offsets, given the end of the candidate token at each position.

    An offset that no candidate crosses is always a start, so traversal begins at all such offsets.
    """
    visited = np.zeros(len(token_ends) + 1, bool)
    visited[0] = visited[_find_safe_boundaries(token_ends)] = True
    frontier = np.flatnonzero(visited[:-1])
    while len(frontier):
        next_starts = token_ends[frontier]
        frontier = next_starts[~visited[next_starts]]
        visited[frontier] = True
    return np.flatnonzero(visited[:-1])


class LongestMatchSegmenter:
    """Segment by forward maximum matching, falling back to a Han character or a same-class run."""

    def __init__(self, texts: pa.Array, dictionary: Dictionary):
        self.batch = batch = TextBatch.of(texts)
        self.stop_words = dictionary.stop_words
        char_classes = dictionary.kinds(batch)
        ends = np.where(
            _is_han(char_classes),
            np.arange(len(char_classes)) + 1,
            _run_ends(batch, char_classes),
        )
        in_lexicon = np.zeros(len(char_classes), bool)
        max_ends = np.where(char_classes == SPACE, 0, batch.text_ends())
        for length, starts, _ in dictionary.matches(batch, max_ends):
            ends[starts], in_lexicon[starts] = starts + length, True
        self.starts = _find_token_starts(ends)
        self.lengths = ends[self.starts] - self.starts
        self.kinds = char_classes[self.starts]
        self.in_lexicon = in_lexicon[self.starts]

    def tokens(self, min_length: int) -> pa.Array:
        """Return each text's tokens with at least ``min_length`` characters."""
        mask = (self.kinds != SPACE) & (self.lengths >= min_length)
        return self.batch.per_text(
            self.starts[mask], self.batch.pieces(self.starts).filter(mask)
        )

    def words(self) -> pa.Array:
        """Return each text's tokens, excluding single characters, punctuation and stop words."""
        mask = (self.lengths > 1) & (
            (self.kinds == HAN_LETTER) | (self.kinds == LETTER)
        )
        words = self.batch.pieces(self.starts).filter(mask)
        is_content_word = lookup_indices(words, self.stop_words) < 0
        return self.batch.per_text(
            self.starts[mask][is_content_word], words.filter(is_content_word)
        )

    def leftover_runs(self) -> pa.Array:
        """Return each text's maximal runs of Han characters not matched by a lexicon word."""
        is_unmatched = np.repeat(_is_han(self.kinds) & ~self.in_lexicon, self.lengths)
        starts = _run_bounds(self.batch, is_unmatched)[:-1]
        mask = is_unmatched[starts]
        return self.batch.per_text(starts[mask], self.batch.pieces(starts).filter(mask))


def most_likely_split(texts: pa.Array, dictionary: Dictionary) -> pa.Array:
    """Return the Viterbi split of each text's Han runs, as ``words`` and ``log_probability``."""
    batch = TextBatch.of(texts)
    is_han = _is_han(dictionary.kinds(batch))
    positions = np.arange(len(is_han))
    scores = {1: np.where(is_han, dictionary.unknown_score, 0.0)}
    match_ends = positions + 1
    max_ends = np.where(is_han, _run_ends(batch, is_han), 0)
    for length, starts, word_scores in dictionary.matches(batch, max_ends):
        scores.setdefault(length, np.full(len(positions), -np.inf))[
            starts
        ] = word_scores
        match_ends[starts] = starts + length
    lengths = np.array(list(scores))
    score_matrix = np.stack(list(scores.values()), axis=1)

    # Offsets that no word crosses are boundaries in every segmentation, so the spans between them
    # are independent. Solve all spans in one backward pass, with a score of 0 at each span's end.
    boundaries = _find_safe_boundaries(match_ends)
    remaining = np.repeat(boundaries, np.diff(boundaries, prepend=0)) - positions
    best_scores = np.zeros(len(positions) + lengths.max())
    backpointers = np.zeros(len(positions), np.int64)
    for indices in np.split(
        np.argsort(remaining), np.cumsum(np.bincount(remaining))[1:-1]
    ):
        suffix_scores = np.where(
            lengths < remaining[indices, None],
            best_scores[indices[:, None] + lengths],
            0.0,
        )
        path_scores = score_matrix[indices] + suffix_scores
        backpointers[indices], best_scores[indices] = path_scores.argmax(
            axis=1
        ), path_scores.max(axis=1)

    starts = _find_token_starts(positions + lengths[backpointers])
    words = batch.pieces(starts).filter(is_han[starts])
    starts = starts[is_han[starts]]
    text_indices = np.searchsorted(batch.bounds, starts, side="right") - 1
    log_probabilities = np.bincount(
        text_indices,
        weights=score_matrix[starts, backpointers[starts]],
        minlength=len(texts),
    )
    return pa.StructArray.from_arrays(
        [batch.per_text(starts, words), pa.array(log_probabilities, pa.float64())],
        ["words", "log_probability"],
    )
