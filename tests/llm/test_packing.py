"""Test that packing fills sequences, round-trips every document and groups similar documents."""

from collections import defaultdict
from itertools import pairwise, product
from zlib import crc32

import numpy as np
import pytest

from reelchatter.llm import packing, queries
from tests.llm.corpus import documents, edge_case_documents, edge_case_rows, words
from tests.support import assert_rows, collect_rows


def unpack_documents(chunks, sequence_length):
    """Reassemble documents in packed order, asserting that the chunks have no gaps or overlaps."""
    unpacked, position = [], 0
    for chunk in sorted(
        chunks.collect(), key=lambda row: (row.sequence_id, row.offset)
    ):
        assert divmod(position, sequence_length) == (chunk.sequence_id, chunk.offset)
        assert 0 < chunk.length == len(chunk.ids) // 4 <= sequence_length - chunk.offset
        if chunk.start == 0:
            unpacked.append((chunk.doc_id, chunk.doc_tokens, []))
        assert (chunk.doc_id, chunk.start) == (unpacked[-1][0], len(unpacked[-1][2]))
        unpacked[-1][2].extend(np.frombuffer(chunk.ids, "<u4").tolist())
        position += chunk.length
    assert all(token_count == len(ids) for _, token_count, ids in unpacked)
    return [(doc_id, ids) for doc_id, _, ids in unpacked]


@pytest.mark.parametrize(("dimensions", "bits"), [(2, 4), (3, 3), (6, 2)])
def test_hilbert_curve_visits_every_cell_in_unit_steps(dimensions, bits):
    cells = np.array(list(product(range(2**bits), repeat=dimensions)))
    index = packing.hilbert_index(cells, bits)
    assert sorted(index) == list(range(len(cells)))
    assert (np.abs(np.diff(cells[np.argsort(index)], axis=0)).sum(axis=1) == 1).all()


def test_manifest_covers_every_sample_token(spark, data_dir, sample_texts, library_ids):
    ids_by_doc = {
        n: np.array([*library_ids(text), 0], "<u4") for n, text in sample_texts.items()
    }
    tokens_per_doc = defaultdict(int)
    tokens_per_sequence = defaultdict(int)
    for doc_id, start, length, checksum, doc_tokens, sequence_id, _ in collect_rows(
        queries.packing_manifest(spark, data_dir)
    ):
        assert (start, doc_tokens) == (tokens_per_doc[doc_id], len(ids_by_doc[doc_id]))
        assert checksum == crc32(ids_by_doc[doc_id][start : start + length].tobytes())
        tokens_per_doc[doc_id] += length
        tokens_per_sequence[sequence_id] += length
    assert tokens_per_doc == {doc_id: len(ids) for doc_id, ids in ids_by_doc.items()}
    assert all(
        tokens_per_sequence[sequence_id] == 1024
        for sequence_id in range(len(tokens_per_sequence) - 1)
    )


def test_groups_documents_by_topic_regardless_of_partitioning(
    spark, byte_bpe, as_if_large
):
    rng = np.random.default_rng(0)
    texts = [" ".join(rng.choice(words(n % 4, 30), 200)) for n in range(200)]
    docs = documents(spark, texts)
    order = [
        doc_id for doc_id, _ in unpack_documents(packing.pack(docs, byte_bpe), 1024)
    ]
    assert sum(left % 4 == right % 4 for left, right in pairwise(order)) >= 0.9 * len(
        order
    )
    repartitioned = unpack_documents(packing.pack(docs.repartition(3), byte_bpe), 1024)
    assert [doc_id for doc_id, _ in repartitioned] == order


def test_handles_edge_case_rows_and_empty_input(spark, byte_bpe, library_ids):
    actual = unpack_documents(
        packing.pack(edge_case_documents(spark), byte_bpe, sequence_length=100), 100
    )
    expected = [
        (doc_id, [*library_ids(text), 0]) for doc_id, text, *_ in edge_case_rows()
    ]
    assert sorted(actual, key=repr) == sorted(expected, key=repr)
    assert_rows(packing.pack(documents(spark, []), byte_bpe), [])


def test_sequences_are_concatenated_and_padded(spark, byte_bpe, library_ids):
    chunks = packing.pack(documents(spark, ["a b", "a b"]), byte_bpe, 4, end_id=70_000)
    actual = collect_rows(packing.sequences(chunks, 4, pad_id=9))
    a, b = library_ids("a b")
    assert [(*row[:4], np.frombuffer(row[4], "<u4").tolist()) for row in actual] == [
        (0, 4, [0, 3], [0, 1], [a, b, 70_000, a]),
        (1, 2, [0], [1], [b, 70_000, 9, 9]),
    ]
