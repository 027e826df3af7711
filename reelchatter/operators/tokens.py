"""Tokenize the ``content`` column into tokens or words using a lexicon table."""

from collections.abc import Callable, Collection, Iterable

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    arrow_udf,
    col,
    collect_set,
    explode,
    left,
    lit,
    monotonically_increasing_id,
    regexp_extract_all,
    sequence,
    sha2,
    struct,
    unhex,
)

from reelchatter.functions.segmentation import (
    Dictionary,
    LongestMatchSegmenter,
    character_kinds,
    most_likely_split,
)
from reelchatter.operators.joins import skew_join
from reelchatter.scratch import materialize

MAX_BROADCAST_CHARACTERS = 5_000_000

_TokenizeFn = Callable[[pa.Array, Dictionary], pa.Array]


class Tokenizer:
    """Adds a column of tokens to any DataFrame with a ``content`` column.

    Text is scanned left to right, skipping whitespace. In order of precedence, a token is the
    longest lexicon match, a single Han character, a run of other letters, numbers and underscores,
    or a run of any other characters. Case is preserved and no normalisation is applied.

    The strategy depends on dictionary size. A dictionary of at most ``max_broadcast`` characters is
    sent to every task, so tokenization needs no shuffle. A larger one is joined to the texts'
    substrings, and each text is tokenized using only the matching entries. Both strategies produce
    the same tokens.
    """

    def __init__(
        self,
        lexicon: DataFrame,
        stop_words: DataFrame | None = None,
        max_broadcast: int = MAX_BROADCAST_CHARACTERS,
    ):
        entries = lexicon.select("word", "frequency")
        if stop_words is not None:
            entries = entries.unionByName(
                stop_words.select("word"), allowMissingColumns=True
            )
        length = F.length("word")
        total_chars, max_word_length, total_frequency = entries.agg(
            F.sum(length), F.max(length), F.sum(col("frequency").cast("decimal(38,0)"))
        ).first()
        self._entries = entries
        self._longest = max_word_length or 1
        self._total_frequency = float(total_frequency or 1)
        self._dictionary = None
        if (total_chars or 0) <= max_broadcast:
            self._dictionary = Dictionary(
                entries.toArrow(), self._total_frequency, character_kinds()
            )

    def with_tokens(self, df: DataFrame, min_length: int = 1) -> DataFrame:
        """Add ``tokens``: all tokens of at least ``min_length`` characters, in text order."""
        return self._add(
            df,
            "tokens",
            lambda texts, dictionary: LongestMatchSegmenter(texts, dictionary).tokens(
                min_length
            ),
        )

    def with_words(self, df: DataFrame) -> DataFrame:
        """Add ``words``: the tokens, excluding single characters, punctuation and stop words."""
        return self._add(
            df,
            "words",
            lambda texts, dictionary: LongestMatchSegmenter(texts, dictionary).words(),
        )

    def with_leftovers(self, df: DataFrame) -> DataFrame:
        """Add ``leftovers``: the maximal runs of Han characters not matched by any lexicon word."""
        return self._add(
            df,
            "leftovers",
            lambda texts, dictionary: LongestMatchSegmenter(
                texts, dictionary
            ).leftover_runs(),
        )

    def with_most_likely_words(self, df: DataFrame) -> DataFrame:
        """Add the most probable segmentation of the Han text as ``words`` and ``log_probability``.

        A word's probability is its relative frequency in the lexicon, and an out-of-vocabulary
        character has frequency 1. This resolves overlaps that longest matching gets wrong.
        """
        return_type = "struct<words array<string>, log_probability double>"
        return self._add(df, "split", most_likely_split, return_type).select(
            *df.columns, "split.*"
        )

    def _add(
        self,
        df: DataFrame,
        output_col: str,
        tokenize: _TokenizeFn,
        return_type: str = "array<string>",
    ) -> DataFrame:
        dictionary = self._dictionary
        total_frequency = self._total_frequency
        char_classes = character_kinds()

        def tokenize_with_full_dictionary(texts: pa.Array) -> pa.Array:
            return tokenize(texts, dictionary)

        def tokenize_with_matched_entries(
            texts: pa.Array, entries: pa.Array
        ) -> pa.Array:
            matched_entries = pa.Table.from_struct_array(entries.flatten())
            return tokenize(
                texts, Dictionary(matched_entries, total_frequency, char_classes)
            )

        if dictionary is not None:
            return df.withColumn(
                output_col,
                arrow_udf(tokenize_with_full_dictionary, return_type)("content"),
            )
        return (
            self._with_occurring_entries(df)
            .withColumn(
                output_col,
                arrow_udf(tokenize_with_matched_entries, return_type)(
                    "content", "_entries"
                ),
            )
            .select(*df.columns, output_col)
        )

    def _with_occurring_entries(self, df: DataFrame) -> DataFrame:
        df = materialize(
            df.withColumns(
                {
                    "_text": unhex(sha2("content", 256)),
                    "_row": monotonically_increasing_id(),
                }
            )
        )
        windows = regexp_extract_all(
            "content", lit(f"(?s)(?=(.{{1,{self._longest}}}))."), 1
        )
        substrings = (
            df.select("_text", "content")
            .distinct()
            .select("_text", explode(array_distinct(windows)).alias("window"))
            .withColumn("size", explode(sequence(lit(1), F.length("window"))))
            .select("_text", left("window", "size").alias("word"))
        )
        matched_entries = (
            skew_join(substrings, self._entries, ["word"], ["_text"])
            .groupBy("_text")
            .agg(collect_set(struct("word", "frequency")).alias("_entries"))
        )
        return skew_join(df, matched_entries, ["_text"], ["_row"], "left")


class CustomTokenizer:
    """A replacement for ``Tokenizer`` in the word analyses that uses a user-supplied segmenter.

    ``segment`` is any function that maps a text to its tokens and can run on the executors.
    """

    def __init__(
        self, segment: Callable[[str], Iterable[str]], stop_words: Collection[str] = ()
    ):
        def tokenize(texts: pa.Array) -> pa.Array:
            encoded = texts.fill_null("").dictionary_encode()
            token_lists = [
                list(segment(text)) if text else []
                for text in encoded.dictionary.to_pylist()
            ]
            return pa.array(token_lists, pa.list_(pa.string())).take(encoded.indices)

        self._cut = arrow_udf(tokenize, "array<string>")
        self._stop_words = list(stop_words)

    def with_tokens(self, df: DataFrame, min_length: int = 1) -> DataFrame:
        """Add ``tokens``: all tokens of at least ``min_length`` characters, in text order."""
        tokens = F.filter(
            self._cut("content"), lambda token: F.length(token) >= min_length
        )
        return df.withColumn("tokens", tokens)

    def with_words(self, df: DataFrame) -> DataFrame:
        """Add ``words``: the tokens, excluding single characters, punctuation and stop words."""
        words = F.filter(
            self._cut("content"),
            lambda token: token.rlike(r"(?s)\A[\p{L}\p{N}_].")
            & ~token.isin(self._stop_words),
        )
        return df.withColumn("words", words)
