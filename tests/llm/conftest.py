import os

import pytest
from tokenizers import Tokenizer

from postlake.llm.tokenizer_files import BYTE_BPE, tokenizer_path
from tests.llm import corpora


@pytest.fixture(scope="session")
def tokenizer_dir() -> str:
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR does not name a folder of vocabularies.")
    return os.environ["TOKENIZER_DIR"]


@pytest.fixture(scope="session")
def byte_bpe(tokenizer_dir: str) -> str:
    return tokenizer_path(BYTE_BPE, tokenizer_dir)


@pytest.fixture(scope="session")
def library(byte_bpe: str) -> Tokenizer:
    return Tokenizer.from_file(byte_bpe)


@pytest.fixture(scope="session")
def training_ids(byte_bpe: str):
    """Return a reference encoder for training token IDs, built on the tokenizers library."""
    tokenizer = Tokenizer.from_file(byte_bpe)
    tokenizer.encode_special_tokens = True
    return lambda text: [
        *tokenizer.encode(text or "", add_special_tokens=False).ids,
        50256,
    ]


@pytest.fixture(scope="session")
def odd_corpus_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return corpora.write(
        tmp_path_factory.mktemp("odd-corpus"), corpora.make_edge_case_datasets()
    )


@pytest.fixture(scope="session")
def empty_corpus_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return corpora.write(tmp_path_factory.mktemp("empty-corpus"), {})


@pytest.fixture(params=["typical", "odd_corpus", "empty_corpus"])
def corpus_dir(request: pytest.FixtureRequest) -> str:
    return request.getfixturevalue(f"{request.param}_dir")
