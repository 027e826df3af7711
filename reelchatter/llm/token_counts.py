"""Byte-level BPE encoding and token counting, with a fast path for single-token pre-tokens.

Before any job runs, BPE merges are applied to every vocabulary entry. Entries that encode to exactly
their own token are *whole tokens*. Tasks then pre-tokenize texts, look up each distinct pre-token
among the whole tokens, and apply merges only to the misses. No shuffle is required.
"""

import json
import re
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from tokenizers import Tokenizer

from reelchatter.llm.arrays import (
    Ragged,
    dictionary_encode_parts,
    map_text_batches,
    expand_indices,
)
from reelchatter.llm.tokenizer_files import BYTE_BPE_FILE, read_tokenizer_file

# Each task caches merged pre-tokens and resets the cache once it exceeds this many token ids.
MAX_REMEMBERED_IDS = 2**21

_LETTER, _NUMBER, _OTHER, _BLANK = range(4)
# Contraction suffixes that byte-level BPE splits off after an apostrophe.
_CONTRACTIONS = (b"s", b"t", b"re", b"ve", b"m", b"ll", b"d")


def _byte_alphabet() -> np.ndarray:
    """Map each byte to a code point: itself if printable, otherwise one from U+0100 upward."""
    byte = np.arange(256)
    is_unprintable = (byte <= 0x20) | ((byte >= 0x7F) & (byte <= 0xA0)) | (byte == 0xAD)
    return np.where(is_unprintable, 0xFF + np.cumsum(is_unprintable), byte).astype(
        "<u2"
    )


_ALPHABET = _byte_alphabet()


class ByteBpe:
    """A byte-level BPE tokenizer with a lookup table of byte strings that encode to one token."""

    def __init__(
        self,
        tokenizer: Tokenizer,
        whole_tokens: dict[bytes, int],
        special_tokens: dict[bytes, int],
    ):
        self.tokenizer = tokenizer
        self.whole_tokens = pa.array(list(whole_tokens | special_tokens), pa.binary())
        ids = np.array(list((whole_tokens | special_tokens).values()), np.int32)
        self.whole_ids = Ragged(ids, np.arange(len(ids) + 1))
        longest_first = sorted(special_tokens, key=len, reverse=True)
        self.specials = re.compile(b"|".join(map(re.escape, longest_first)) or b"(?!)")
        self._known = self.whole_tokens, self.whole_ids

    @classmethod
    def load(cls, path: str | None = None) -> "ByteBpe":
        """Load a ``tokenizers`` file and find the vocabulary entries that encode to one token."""
        config_json = read_tokenizer_file(path, BYTE_BPE_FILE).decode()
        _validate_byte_level_bpe(json.loads(config_json))
        tokenizer = Tokenizer.from_str(config_json)
        tokenize = tokenizer.model.tokenize
        char_to_byte = dict(zip(_ALPHABET.tolist(), range(256)))
        whole_tokens = {
            token_text.translate(char_to_byte).encode("latin-1"): token_id
            for token_text, token_id in tokenizer.get_vocab(
                with_added_tokens=False
            ).items()
            if [token.id for token in tokenize(token_text)] == [token_id]
        }
        added_tokens = tokenizer.get_added_tokens_decoder()
        special_tokens = {
            token.content.encode(): token_id for token_id, token in added_tokens.items()
        }
        return cls(tokenizer, whole_tokens, special_tokens)

    def count_each(self, texts: pa.Array) -> np.ndarray:
        """Return the token count of each text."""
        pre_tokens, tokens = self._look_up(texts)
        return Ragged(tokens.sizes[pre_tokens.values], pre_tokens.bounds).sums()

    def encode(self, texts: pa.Array) -> Ragged:
        """Return the token ids of each text."""
        return expand_indices(*self._look_up(texts))

    def _look_up(self, texts: pa.Array) -> tuple[Ragged, Ragged]:
        """Return each text's pre-token indices and the table of token id lists they refer to.

        Whole tokens come first in the table.
        """
        utf8 = Ragged.of_bytes(texts)
        distinct, pre_tokens = dictionary_encode_parts(
            utf8, self._pre_token_starts(utf8)
        )
        cache_keys, table = self._known
        # Build the hash table from this batch's pre-tokens, since there are fewer than in the cache.
        positions = pc.index_in(cache_keys, distinct).fill_null(-1).to_numpy()
        table_indices = np.full(len(distinct), -1, np.int32)
        table_indices[positions[positions >= 0]] = np.flatnonzero(positions >= 0)
        misses = np.flatnonzero(table_indices < 0)
        table_indices[misses] = len(cache_keys) + np.arange(len(misses))
        merged = self._merge(Ragged.of_bytes(distinct.take(misses)))
        bounds = np.append(table.bounds[:-1], len(table.values) + merged.bounds)
        table = Ragged(np.append(table.values, merged.values), bounds)
        if len(table.values) <= MAX_REMEMBERED_IDS:
            self._known = pa.concat_arrays([cache_keys, distinct.take(misses)]), table
        else:
            self._known = self.whole_tokens, self.whole_ids
        return Ragged(table_indices[pre_tokens.values], pre_tokens.bounds), table

    def _merge(self, pre_tokens: Ragged) -> Ragged:
        # The byte alphabet contains no space, so a space is a safe delimiter.
        code_points = np.insert(
            _ALPHABET[pre_tokens.values], pre_tokens.bounds[1:], 0x20
        )
        words = code_points.tobytes().decode("utf-16-le").split(" ")[:-1]
        ids, sizes = [], []
        for tokens in map(self.tokenizer.model.tokenize, words):
            sizes.append(len(tokens))
            ids += [token.id for token in tokens]
        return Ragged.of_sizes(np.array(ids, np.int32), sizes)

    def _pre_token_starts(self, texts: Ragged) -> np.ndarray:
        """Return the byte offsets where the byte-level pre-tokenizer regex would start a match."""
        data = texts.values
        char_classes = self._kinds(texts.values)
        special_spans = [
            match.span()
            for start, end in pairwise(texts.bounds.tolist())
            for match in self.specials.finditer(data.data, start, end)
        ]
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[texts.bounds] = is_boundary[np.array(special_spans, np.int64)] = (
            True
        )

        is_start = is_boundary.copy()
        is_start[1:-1] |= char_classes[1:] != char_classes[:-1]
        # Split off the last whitespace character before a word. If it is a space, it joins the word.
        last_whitespace = np.flatnonzero(
            (char_classes[:-1] == _BLANK)
            & (char_classes[1:] != _BLANK)
            & ~is_boundary[1:-1]
        )
        is_start[last_whitespace[data[last_whitespace] == 0x20] + 1] = False
        while (is_continuation := (data[last_whitespace] & 0xC0) == 0x80).any():
            last_whitespace -= is_continuation
        is_start[last_whitespace] = True

        apostrophes = np.flatnonzero((data == ord("'")) & is_start[:-1])
        for suffix in _CONTRACTIONS:
            positions = apostrophes
            for offset, byte in enumerate(suffix, start=1):
                positions = positions[~is_boundary[positions + offset]]
                positions = positions[data[positions + offset] == byte]
            is_start[positions + 1], is_start[positions + 1 + len(suffix)] = False, True
        for start, end in special_spans:
            is_start[start + 1 : end] = False
        return np.flatnonzero(is_start[:-1])

    def _kinds(self, data: np.ndarray) -> np.ndarray:
        """Classify each byte by its character: letter, number, whitespace or other."""
        char_classes = np.array(
            [self._kind(code_point) for code_point in range(128)], np.uint8
        )[data & 0x7F]
        non_ascii = np.flatnonzero(data >= 0x80)
        encoded = data[non_ascii]
        code_points = np.frombuffer(
            encoded.tobytes().decode().encode("utf-32-le"), "<u4"
        )
        distinct, inverse = np.unique(code_points, return_inverse=True)
        non_ascii_classes = np.array(
            [self._kind(code_point) for code_point in distinct], np.uint8
        )[inverse]
        char_classes[non_ascii] = non_ascii_classes[np.cumsum(encoded >= 0xC0) - 1]
        return char_classes

    def _kind(self, code_point: int) -> int:
        """Classify a code point with the tokenizer, whose Unicode tables may differ from Python's."""
        pre_tokenize = self.tokenizer.pre_tokenizer.pre_tokenize_str
        for char_class, example in ((_LETTER, "a"), (_NUMBER, "1"), (_OTHER, "!")):
            if len(pre_tokenize(example + chr(code_point))) == 1:
                return char_class
        return _BLANK


def _validate_byte_level_bpe(config: dict) -> None:
    pre_tokenizer = config["pre_tokenizer"] or {}
    unsupported_options = ("lstrip", "rstrip", "single_word")
    if (
        config["model"].get("type") != "BPE"
        or config["model"].get("dropout")
        or config["normalizer"]
        or pre_tokenizer.get("type") != "ByteLevel"
        or pre_tokenizer["add_prefix_space"]
        or not pre_tokenizer.get("use_regex", True)
        or any(
            token[option]
            for token in config["added_tokens"]
            for option in unsupported_options
        )
    ):
        raise ValueError(
            "only byte-level BPE with the standard split and no normalizer is read"
        )


def count_tokens(docs: DataFrame, tokenizer: ByteBpe, limit: int = 512) -> DataFrame:
    """Return ``doc_id``, ``n_bytes``, ``n_tokens`` and an ``over_limit`` flag for each row.

    Counts match the ``tokenizers`` library without added special tokens. A special token that occurs
    in the text counts as one token. Null or empty texts have zero bytes and tokens. Long texts are
    not truncated, and duplicate rows are counted separately. Empty input returns no rows, and other
    columns are ignored.
    """

    def count_batch(texts: pa.Array) -> list:
        return [pc.binary_length(texts).cast(pa.int64()), tokenizer.count_each(texts)]

    counts = map_text_batches(
        docs.select("doc_id", "text"), count_batch, "n_bytes bigint, n_tokens bigint"
    )
    return counts.withColumn("over_limit", col("n_tokens") > limit)
