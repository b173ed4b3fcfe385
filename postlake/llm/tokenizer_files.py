"""Locate and read the vocabulary files of trained tokenizers."""

import os

from postlake.llm import storage

BYTE_BPE = "byte_bpe_50k.json"
PIECE_BPE = "piece_bpe_32k.model"

# Vocabularies are broadcast to every executor. The largest public ones are about 35 MB.
MAX_FILE_BYTES = 128 * 2**20


def tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a vocabulary file in ``directory`` (default: ``$TOKENIZER_DIR``)."""
    return f"{directory or os.environ['TOKENIZER_DIR']}/{name}"


def read_tokenizer_file(path: str) -> bytes:
    """Read a vocabulary file, raising ``ValueError`` if it is too large to broadcast."""
    with storage.open_file(path) as file:
        if file.size() > MAX_FILE_BYTES:
            raise ValueError(f"{path} has more than {MAX_FILE_BYTES} bytes.")
        return file.read()
