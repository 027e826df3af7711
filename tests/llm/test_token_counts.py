"""Token counts and IDs match the tokenizers library."""

import json
import os

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from reelchatter.llm import queries, token_counts
from reelchatter.llm.token_counts import ByteBpe, count_tokens
from tests.llm.corpus import (
    documents,
    random_concatenations,
    edge_case_documents,
    edge_case_rows,
    random_text,
)
from tests.support import assert_rows, physical_plan

TEXT_FRAGMENTS = [
    "'",
    "s",
    "re",
    "ll",
    " ",
    "  ",
    "\n",
    "\u00a0",
    "\u3000",
    "\x1c",
    "the",
    "1",
    "é",
    "中",
]
TEXT_FRAGMENTS += ["🎂", "!", "\u0301", "<|endoftext|>", "<|endof", "text|>"]


def expected_row(doc_id, text, library_ids):
    n_tokens = len(library_ids(text))
    return doc_id, len((text or "").encode()), n_tokens, n_tokens > 512


def test_sample_report_matches_library_without_join(
    spark, data_dir, sample_texts, library_ids
):
    result_df = queries.token_report(spark, data_dir)
    assert "Join" not in physical_plan(result_df)
    assert_rows(
        result_df, [expected_row(*row, library_ids) for row in sample_texts.items()]
    )


def test_encodes_whitespace_contractions_and_special_tokens(byte_bpe, library_ids):
    texts = random_concatenations(TEXT_FRAGMENTS, 10_000, 10)
    assert byte_bpe.encode(pa.array(texts)).to_lists().to_pylist() == list(
        map(library_ids, texts)
    )


@settings(deadline=None)
@given(st.lists(st.text(), max_size=5))
def test_counts_match_library_on_arbitrary_unicode(byte_bpe, library_ids, texts):
    counts = byte_bpe.count_each(pa.array(["ignored", *texts])[1:])
    assert counts.tolist() == [len(library_ids(text)) for text in texts]


def test_whole_tokens_exclude_vocabulary_entries_unreachable_by_merges(
    byte_bpe, tmp_path
):
    config = json.loads(byte_bpe.tokenizer.to_str())
    config["added_tokens"] = []
    config["model"]["vocab"] = {
        token: n for n, token in enumerate(["a", "b", "c", "ab", "bc", "abc"])
    }
    config["model"]["merges"] = [["a", "b"], ["b", "c"], ["a", "bc"]]
    (tmp_path / "tiny.json").write_text(json.dumps(config))
    tiny_bpe = ByteBpe.load(f"{tmp_path}/tiny.json")
    assert sorted(tiny_bpe.whole_tokens.to_pylist()) == [b"a", b"ab", b"b", b"bc", b"c"]
    assert tiny_bpe.count_each(pa.array(["abc", "bc"])).tolist() == [2, 1]


def test_pre_token_cache_eviction_does_not_affect_encoding(
    byte_bpe, library_ids, monkeypatch
):
    monkeypatch.setattr(
        token_counts, "MAX_REMEMBERED_IDS", len(byte_bpe.whole_tokens) + 500
    )
    for text in (random_text(seed % 5, 60) for seed in range(20)):
        assert byte_bpe.encode(pa.array([text])).values.tolist() == library_ids(text)


def test_rejects_non_byte_level_tokenizers():
    with pytest.raises(ValueError, match="byte-level"):
        ByteBpe.load(f"{os.environ['TOKENIZER_DIR']}/word_bpe_49k.json")


def test_handles_edge_cases_and_empty_input(spark, byte_bpe, library_ids):
    expected = [
        expected_row(doc_id, text, library_ids) for doc_id, text, *_ in edge_case_rows()
    ]
    assert_rows(count_tokens(edge_case_documents(spark), byte_bpe), expected)
    assert_rows(count_tokens(documents(spark, []), byte_bpe), [])
