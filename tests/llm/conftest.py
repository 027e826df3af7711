"""LLM test fixtures. Set TOKENIZER_DIR to the directory containing the vocabulary files."""

import duckdb
import pytest

from reelchatter.llm.token_counts import ByteBpe
from reelchatter.sources.tables import table_path
from tests.support import read_input_rows


@pytest.fixture(scope="session")
def corpus_duck(data_dir):
    with duckdb.connect() as connection:
        for name in ("documents", "embeddings"):
            connection.read_parquet(table_path(data_dir, name)).create_view(name)
        yield connection


@pytest.fixture(scope="session")
def sample_texts(data_dir):
    return {
        row["doc_id"]: row["text"] or ""
        for row in read_input_rows(data_dir, "documents")
    }


@pytest.fixture(scope="session")
def byte_bpe():
    return ByteBpe.load()


@pytest.fixture(scope="session")
def library_ids(byte_bpe):
    """Return a function that encodes a text to token IDs with the ``tokenizers`` library."""
    return lambda text: byte_bpe.tokenizer.encode(
        text or "", add_special_tokens=False
    ).ids
