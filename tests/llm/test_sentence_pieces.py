"""Encoding and decoding match the sentencepiece library for BPE and unigram models."""

import struct
from random import Random

import pyarrow as pa
import pytest
from sentencepiece import SentencePieceProcessor

from reelchatter.llm import queries, sentence_pieces
from reelchatter.llm.sentence_pieces import PieceModel
from tests.llm.corpus import (
    documents,
    random_concatenations,
    edge_case_documents,
    edge_case_rows,
)
from tests.support import assert_rows, table

UNIGRAM, BPE = 1, 2


@pytest.fixture(scope="module")
def model():
    return PieceModel.load()


def build_model_file(model_type, scores):
    """Build a PieceModel from a hand-encoded protobuf with the given pieces and scores."""

    def encode_field(field_number, payload):
        return bytes([field_number << 3 | 2, len(payload)]) + payload

    def encode_piece(text, score, piece_type=1):
        return encode_field(
            1,
            encode_field(1, text.encode())
            + struct.pack("<Bf2B", 0x15, score, 0x18, piece_type),
        )

    pieces = encode_piece("<unk>", 0, piece_type=2) + b"".join(
        encode_piece(*entry) for entry in scores.items()
    )
    specs = encode_field(2, bytes([0x18, model_type])) + encode_field(
        3, encode_field(1, b"identity") + b"\x20\x00"
    )
    return PieceModel(SentencePieceProcessor(model_proto=pieces + specs))


def assert_matches_sentencepiece(model, texts):
    actual = model.encode(pa.array(texts))
    expected = model.processor.encode(texts)
    assert actual.to_lists().to_pylist() == expected
    assert model.decode(actual).to_pylist() == [
        model.processor.decode(ids) for ids in expected
    ]


def test_sample_encode_decode_round_trip(spark, data_dir, sample_texts, model):
    encoded_df = queries.piece_encodings(spark, data_dir)
    ids_by_doc = {
        doc_id: model.processor.encode(text) for doc_id, text in sample_texts.items()
    }
    assert_rows(
        encoded_df,
        [(doc_id, ids, len(ids), True) for doc_id, ids in ids_by_doc.items()],
    )
    assert_rows(sentence_pieces.decode(encoded_df, model), sample_texts.items())


def test_handles_repeated_spaces_and_out_of_vocabulary_characters(model):
    fragments = [
        " ",
        "   ",
        "\n",
        "a",
        "aa",
        "the",
        "ing",
        "-",
        "=",
        "1",
        "é",
        "中",
        "𠮷",
        "\0",
        "<s>",
    ]
    assert_matches_sentencepiece(
        model, [*random_concatenations(fragments, 5_000, 14), " " * 99, "=" * 333]
    )


@pytest.mark.parametrize("kind", [UNIGRAM, BPE])
@pytest.mark.parametrize("seed", range(5))
def test_random_models_with_unsorted_scores_match_library(kind, seed):
    rng = Random(seed)
    pieces = sorted(
        {"▁", "▁a", "▁ab", "a", "b", "c", *random_concatenations("abc", 60, 4, seed)}
        - {""}
    )
    sample_score = (
        (lambda: -rng.randrange(6)) if kind == BPE else (lambda: -rng.uniform(1, 9))
    )
    model = build_model_file(kind, {piece: sample_score() for piece in pieces})
    texts = random_concatenations("aaabbbcc ?", 500, 14, seed)
    if kind == BPE:
        assert_matches_sentencepiece(model, texts)
    else:
        # Ignore order: permutations of the same pieces tie, and the library's rounding may pick any.
        actual = model.encode(pa.array(texts)).to_lists().to_pylist()
        assert list(map(sorted, actual)) == list(
            map(sorted, model.processor.encode(texts))
        )


def test_handles_edge_cases_and_empty_input(spark, model):
    expected = [
        (
            doc_id,
            ids := model.processor.encode(text or ""),
            len(ids),
            "▁" not in (text or ""),
        )
        for doc_id, text, *_ in edge_case_rows()
    ]
    assert_rows(sentence_pieces.encode(edge_case_documents(spark), model), expected)
    assert_rows(sentence_pieces.encode(documents(spark, []), model), [])


def test_decodes_null_control_and_invalid_ids(spark, model):
    word_id, lead_byte_id = model.processor.piece_to_id(["▁the", "<0xE4>"])
    id_lists = [
        None,
        [],
        [1, word_id, word_id, 2],
        [word_id, lead_byte_id, lead_byte_id],
        [word_id, None, 99_999],
    ]
    encoded_df = table(
        spark, "doc_id bigint, piece_ids array<int>", enumerate(id_lists)
    )
    expected_texts = ["", "", "the the", "the\ufffd\ufffd", "the ⁇  ⁇ "]
    assert_rows(sentence_pieces.decode(encoded_df, model), enumerate(expected_texts))
