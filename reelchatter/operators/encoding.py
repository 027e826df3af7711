"""Build character vocabularies and label indexes, and encode text as fixed-length id sequences."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_insert,
    array_remove,
    array_repeat,
    arrow_udf,
    col,
    concat,
    count,
    explode,
    greatest,
    lit,
    size,
    split,
)

from reelchatter.functions.codepoints import NUM_CODE_POINTS, TextBatch
from reelchatter.functions.text import has_text
from reelchatter.operators.joins import lookup_join
from reelchatter.operators.ordering import number_rows

# Training uses a text's last 180 characters. Serving uses its last 100 in-vocabulary characters.
TRAINING_LENGTH = 180
SERVING_LENGTH = 100


def build_character_vocabulary(
    texts: DataFrame, text_col: str = "evaluation"
) -> DataFrame:
    """Return each character as a ``token`` with ``occurrences`` and a 1-based id in Unicode order."""
    counts = (
        texts.where(has_text(text_col))
        .select(explode(split(text_col, "")).alias("token"))
        .groupBy("token")
        .agg(count("*").alias("occurrences"))
    )
    return number_rows(counts, ["token"], "token_id").rows.select(
        "token", col("token_id").cast("int"), "occurrences"
    )


def build_label_index(labelled: DataFrame) -> DataFrame:
    """Assign each non-empty label a 0-based ``label_id`` in order of first appearance."""
    labels = (
        labelled.where(has_text("label"))
        .groupBy("label")
        .agg(F.min("row_id").alias("row_id"))
    )
    numbered = number_rows(labels, ["row_id"], "label_id", first=0)
    return numbered.rows.select("label", col("label_id").cast("int"))


def with_one_hot(labelled: DataFrame, label_index: DataFrame) -> DataFrame:
    """Add ``label_one_hot`` from a ``build_label_index`` table, dropping rows with unknown labels."""
    label_id = col("label_id")
    num_labels = label_index.count()
    one_hot = array_insert(array_repeat(lit(0), num_labels - 1), label_id + 1, 1)
    indexed = lookup_join(labelled, label_index, ["label"], ["row_id"])
    return indexed.select(*labelled.columns, one_hot.alias("label_one_hot"))


def pad_or_truncate(ids: Column, length: int, pad_left: bool = False) -> Column:
    """Keep the last ``length`` ids, zero-padding shorter sequences to that length."""
    truncated = F.slice(ids, greatest(size(ids) - length + 1, lit(1)), length)
    padding = array_repeat(lit(0), length - size(ids))
    return concat(padding, truncated) if pad_left else concat(truncated, padding)


class CharacterEncoder:
    """Maps characters to ids using a vocabulary table of ``token`` and ``token_id``.

    The vocabulary size is bounded by Unicode, so every task gets a copy. Lookups use Arrow UDFs
    because Spark map lookups are linear scans, and Chinese has thousands of characters.
    """

    def __init__(self, vocabulary: DataFrame):
        entries = (
            vocabulary.select("token", "token_id").limit(NUM_CODE_POINTS + 1).toArrow()
        )
        if entries.num_rows > NUM_CODE_POINTS:
            raise ValueError("a character dictionary cannot be larger than Unicode")
        self._tokens = entries["token"].combine_chunks()
        self._ids = entries["token_id"].combine_chunks()

    @property
    def alphabet(self) -> str:
        """All vocabulary characters, ordered by id."""
        return "".join(self._tokens.take(pc.sort_indices(self._ids)).to_pylist())

    def characters(self, text: Column | str) -> Column:
        """Encode a text as character ids, using 0 for out-of-vocabulary characters."""

        def encode(texts: pa.Array) -> pa.Array:
            batch = TextBatch.of(texts)
            positions = np.arange(len(batch.points))
            return batch.per_text(positions, self._look_up(batch.pieces(positions)))

        return arrow_udf(encode, "array<int>")(text)

    def for_training(self, text: Column | str, length: int = TRAINING_LENGTH) -> Column:
        """Encode the last ``length`` characters, right-padded with zeros."""
        return pad_or_truncate(self.characters(text), length)

    def for_serving(self, text: Column | str, length: int = SERVING_LENGTH) -> Column:
        """Encode the last ``length`` in-vocabulary characters, left-padded with zeros."""
        return pad_or_truncate(
            array_remove(self.characters(text), 0), length, pad_left=True
        )

    def tokens(self, tokens: Column | str) -> Column:
        """Encode an array of tokens as ids, using 0 for out-of-vocabulary tokens."""

        def encode(token_lists: pa.Array) -> pa.Array:
            return pa.ListArray.from_arrays(
                token_lists.offsets, self._look_up(token_lists.values)
            )

        return arrow_udf(encode, "array<int>")(tokens)

    def _look_up(self, tokens: pa.Array) -> pa.Array:
        return self._ids.take(pc.index_in(tokens, self._tokens)).fill_null(0)
