"""Find titles with the most similar comment vocabulary, by cosine similarity of TF-IDF vectors.

Common words occur in nearly every title, so a self-join on words would shuffle many rows for each
pair of titles. Instead, the vectors are materialized once, in blocks of bounded size. Each task
multiplies a pair of blocks and emits only the top-k neighbours of each title. The search is exact.
Computation is quadratic in the number of titles, but the all-pairs table is never materialized.
"""

from collections.abc import Iterator
from functools import partial
from math import ceil, isqrt
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, desc, pmod, struct, xxhash64

from reelchatter.functions.codepoints import lookup_indices
from reelchatter.operators.ordering import top_k
from reelchatter.operators.words import tf_idf
from reelchatter.schemas import TITLE_KEY_COLUMNS
from reelchatter.scratch import materialize, materialize_with_cleanup

_BLOCK_SCHEMA = (
    "block int, titles array<string>, words array<string>, "
    "sizes binary, holders binary, weights binary"
)
_PAIR_SCHEMA = "title_key string, other_key string, similarity double"
# Dense multiplication is cheaper for a word shared by over this fraction of two blocks' title pairs.
_DENSE_SHARE = 1 / 200
_WORDS_AT_ONCE = 256


class _Block(NamedTuple):
    """L2-normalised title vectors, stored as a sparse matrix grouped by word.

    Each word has ``sizes`` consecutive entries in ``holders`` (title indices) and ``weights``.
    """

    titles: pa.Array
    words: pa.Array
    sizes: np.ndarray
    holders: np.ndarray
    weights: np.ndarray

    @classmethod
    def of(cls, row: pa.StructScalar) -> "_Block":
        dtypes = {"sizes": np.int64, "holders": np.int32, "weights": np.float64}
        arrays = (
            np.frombuffer(row[name].as_buffer(), dtype)
            for name, dtype in dtypes.items()
        )
        return cls(row["titles"].values, row["words"].values, *arrays)

    def starts(self, words: np.ndarray) -> np.ndarray:
        return np.cumsum(self.sizes)[words] - self.sizes[words]

    def entries(self, words: np.ndarray) -> np.ndarray:
        return _concat_ranges(self.starts(words), self.sizes[words])

    def dense(self, words: np.ndarray) -> np.ndarray:
        matrix = np.zeros((len(words), len(self.titles)))
        entries = self.entries(words)
        rows = np.repeat(np.arange(len(words)), self.sizes[words])
        matrix[rows, self.holders[entries]] = self.weights[entries]
        return matrix


def find_similar_titles(
    counts: DataFrame,
    k: int = 5,
    titles_per_block: int = 2_048,
    entries_per_block: int = 1_000_000,
) -> DataFrame:
    """Return each title's ``k`` nearest neighbours and their exact ``similarity``, from word counts.

    ``titles_per_block`` and ``entries_per_block`` (title-word pairs) set the average block size.
    They control task memory usage, and affect the result only in how ties are broken.
    """
    spark = counts.sparkSession

    def compute() -> DataFrame:
        scored = materialize(
            tf_idf(counts, TITLE_KEY_COLUMNS)
            .where(col("score") > 0)
            .dropna(subset=TITLE_KEY_COLUMNS)
        )
        num_titles, num_entries = scored.agg(
            count_distinct(*TITLE_KEY_COLUMNS), F.count("*")
        ).first()
        blocks_for_size = ceil(
            max(num_titles / titles_per_block, num_entries / entries_per_block)
        )
        blocks_for_parallelism = isqrt(2 * spark.sparkContext.defaultParallelism)
        blocks = materialize(
            _build_title_blocks(
                scored,
                min(max(blocks_for_size, blocks_for_parallelism), num_titles or 1),
            )
        )
        left, right = (
            blocks.select(struct("*").alias(name)) for name in ("one", "other")
        )
        candidates = left.join(
            right.hint("shuffle_replicate_nl"), col("one.block") <= col("other.block")
        ).mapInArrow(partial(_generate_candidates, k=k), _PAIR_SCHEMA)
        ranked = top_k(
            candidates, TITLE_KEY_COLUMNS, [desc("similarity"), "other_key"], k
        )
        return ranked.select("title_key", "rank", "other_key", "similarity")

    return materialize_with_cleanup(spark, compute)


def _build_title_blocks(scored: DataFrame, count: int) -> DataFrame:
    """Hash titles into ``count`` blocks, each packed into one row in its own partition."""
    block = pmod(xxhash64(*TITLE_KEY_COLUMNS), count).cast("int").alias("block")
    return (
        scored.select(
            block,
            *TITLE_KEY_COLUMNS,
            "word",
            "score",
            (col("holders") > 1).alias("is_shared"),
        )
        .repartitionById(count, "block")
        .groupBy("block")
        .applyInArrow(_pack_block, _BLOCK_SCHEMA)
    )


def _pack_block(rows: pa.Table) -> pa.Table:
    """Normalise a block's vectors and serialize them into one row.

    Words unique to one title contribute to its L2 norm and are then dropped.
    """
    titles = rows["title_key"].unique().sort()
    words = rows["word"].filter(rows["is_shared"]).unique()
    title_indices = lookup_indices(rows["title_key"].combine_chunks(), titles)
    scores = rows["score"].to_numpy()
    weights = scores / np.sqrt(np.bincount(title_indices, scores**2))[title_indices]
    word_indices = lookup_indices(rows["word"].combine_chunks(), words)
    order = np.lexsort((title_indices, word_indices))[
        np.count_nonzero(word_indices < 0) :
    ]
    return pa.table(
        {
            "block": rows["block"][:1],
            "titles": pa.ListArray.from_arrays([0, len(titles)], titles),
            "words": pa.ListArray.from_arrays([0, len(words)], words),
            "sizes": [np.bincount(word_indices[order]).astype(np.int64).tobytes()],
            "holders": [title_indices[order].astype(np.int32).tobytes()],
            "weights": [weights[order].tobytes()],
        }
    )


def _generate_candidates(
    batches: Iterator[pa.RecordBatch], k: int
) -> Iterator[pa.RecordBatch]:
    """For each pair of blocks, yield every title's ``k`` nearest neighbours in the other block."""
    for batch in batches:
        for left_row, right_row in zip(batch["one"], batch["other"]):
            left = _Block.of(left_row)
            right = _Block.of(right_row)
            cosines = _compute_cosine_matrix(left, right)
            if left_row["block"] == right_row["block"]:
                np.fill_diagonal(cosines, 0)
            else:
                yield from _pop_top_k_neighbours(
                    cosines.T.copy(), right.titles, left.titles, k
                )
            yield from _pop_top_k_neighbours(cosines, left.titles, right.titles, k)


def _compute_cosine_matrix(left: _Block, right: _Block) -> np.ndarray:
    cosines = np.zeros((len(left.titles), len(right.titles)))
    left_to_right = lookup_indices(left.words, right.words)
    shared = np.flatnonzero(left_to_right >= 0)
    is_dense = (
        left.sizes[shared] * right.sizes[left_to_right[shared]]
        > _DENSE_SHARE * cosines.size
    )
    for words in _chunk_words(shared[is_dense]):
        cosines += left.dense(words).T @ right.dense(left_to_right[words])
    for words in _chunk_words(shared[~is_dense]):
        left_entries = left.entries(words)
        repeats = np.repeat(right.sizes[left_to_right[words]], left.sizes[words])
        right_entries = _concat_ranges(
            np.repeat(right.starts(left_to_right[words]), left.sizes[words]), repeats
        )
        row_offsets = np.repeat(
            left.holders[left_entries].astype(np.int64) * len(right.titles), repeats
        )
        products = (
            np.repeat(left.weights[left_entries], repeats)
            * right.weights[right_entries]
        )
        np.add.at(
            cosines.reshape(-1), row_offsets + right.holders[right_entries], products
        )
    return cosines


def _pop_top_k_neighbours(
    cosines: np.ndarray, titles: pa.Array, other_titles: pa.Array, k: int
) -> Iterator[pa.RecordBatch]:
    """Yield each row's top ``k`` positive cosines, zeroing them in place.

    Ties are broken by the lowest column index.
    """
    rows = np.arange(len(titles))
    for _ in range(min(k, len(other_titles))):
        nearest = cosines.argmax(axis=1)
        scores, cosines[rows, nearest] = cosines[rows, nearest], 0
        pairs = {
            "title_key": titles,
            "other_key": other_titles.take(nearest),
            "similarity": scores,
        }
        yield pa.record_batch(pairs).filter(scores > 0)


def _chunk_words(words: np.ndarray) -> Iterator[np.ndarray]:
    return (words[i : i + _WORDS_AT_ONCE] for i in range(0, len(words), _WORDS_AT_ONCE))


def _concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the ranges ``[start, start + size)`` for each start and size."""
    return np.repeat(starts - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())
