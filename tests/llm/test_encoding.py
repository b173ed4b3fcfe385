"""Tests for byte-level BPE, using the tokenizers library as the reference."""

import random
import string
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from postlake.llm.arrays import to_list_array
from postlake.llm.byte_bpe import ByteBpe
from postlake.llm.encoding import decode_documents, encode_documents
from postlake.sources.datasets import create_literal_df
from tests.llm.corpora import make_docs_df, make_edge_case_rows
from tests.support import in_order, collect_sorted_rows

EDGE_CASE_FRAGMENTS = [
    *"'stdm a1!é😀\n\t 　\x1c\x85\x00²",
    "re",
    "ve",
    "ll",
    "<|endoftext|>",
    "<|",
]


@pytest.fixture(scope="module")
def bpe(byte_bpe):
    return ByteBpe(Path(byte_bpe).read_bytes())


def assert_encoding_matches(reference, bpe, texts):
    ids, offsets = bpe.encode(pa.array(texts, pa.string()))
    expected = [
        encoding.ids
        for encoding in reference.encode_batch(texts, add_special_tokens=False)
    ]
    assert to_list_array(ids, offsets).to_pylist() == expected
    assert bpe.decode(ids, offsets).to_pylist() == texts


@settings(deadline=None, database=None)
@given(st.lists(st.text(), min_size=1))
def test_encode_matches_reference(library, bpe, texts):
    assert_encoding_matches(library, bpe, texts)


def test_contractions_whitespace_and_special_tokens_respect_text_boundaries(
    library, bpe
):
    rng = random.Random(1)
    texts = [
        "".join(rng.choices(EDGE_CASE_FRAGMENTS, k=rng.randrange(9)))
        for _ in range(20_000)
    ]
    assert_encoding_matches(library, bpe, [*texts, "<|endof", "text|>", "it'", "s"])


def test_encodes_very_long_words_and_character_runs(library, bpe):
    long_word = "".join(random.Random(2).choices(string.ascii_lowercase, k=300_000))
    assert_encoding_matches(
        library, bpe, [long_word, "a" * 100_001, "=" * 70_003, " " * 5000, "0" * 999]
    )


@settings(deadline=None, database=None)
@given(st.lists(st.integers(0, 300) | st.integers(50_200, 50_300)))
def test_decode_matches_reference(library, bpe, ids):
    decoded = bpe.decode(np.array(ids, int), np.array([0, len(ids)]))
    assert decoded.to_pylist() == [library.decode(ids, skip_special_tokens=False)]


def test_rejects_unsupported_tokenizer(tokenizer_dir):
    with pytest.raises(ValueError, match="Only byte-level BPE"):
        ByteBpe(Path(tokenizer_dir, "word_bpe_49k.json").read_bytes())


def test_edge_case_documents_round_trip(spark, byte_bpe, library):
    rows = make_edge_case_rows(random.Random(3))
    decoded = decode_documents(
        encode_documents(make_docs_df(spark, rows), byte_bpe), byte_bpe
    )
    expected = [
        (doc_id, library.encode(text or "").ids, text or "") for doc_id, text in rows
    ]
    assert collect_sorted_rows(decoded) == in_order(expected)


def test_special_tokens_can_be_encoded_as_plain_text(spark, byte_bpe, training_ids):
    encoded = encode_documents(
        make_docs_df(spark, [(1, "a<|endoftext|>")]), byte_bpe, special=False
    )
    assert collect_sorted_rows(encoded) == [(1, training_ids("a<|endoftext|>")[:-1])]


def test_decode_skips_null_and_unknown_ids(spark, byte_bpe):
    rows = [(1, None), (2, []), (3, [64, None, -5, 10**6, 65]), (4, [127])]
    encoded = create_literal_df(spark, rows, "doc_id long, token_ids array<int>")
    texts = collect_sorted_rows(decode_documents(encoded, byte_bpe), "doc_id", "text")
    assert texts == [(1, ""), (2, ""), (3, "ab"), (4, "�")]
