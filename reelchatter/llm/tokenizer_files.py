"""Locate and read the vocabulary files of public tokenizers."""

import os
from pathlib import Path

BYTE_BPE_FILE = "byte_bpe_50k.json"
SENTENCEPIECE_FILE = "piece_bpe_32k.model"


def read_tokenizer_file(path: str | None, default_name: str) -> bytes:
    """Read the file at ``path``, defaulting to ``default_name`` under ``$TOKENIZER_DIR``.

    Only the driver needs the file: the tokenizer built from it is serialized with the tasks.
    """
    return Path(path or Path(os.environ["TOKENIZER_DIR"], default_name)).read_bytes()
