"""Tests comparing chunked token counts with full-text tokenization."""

import random

import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from postlake.llm.token_counts import count_tokens
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_docs_df,
    make_edge_case_rows,
    generate_text,
)
from tests.support import in_order, collect_sorted_rows


def make_reference_token_counter(path):
    if path.endswith(".model"):
        sp_tokenizer = SentencePieceProcessor(model_file=path)
        return lambda text: len(sp_tokenizer.encode(text))
    hf_tokenizer = Tokenizer.from_file(path)
    return lambda text: len(hf_tokenizer.encode(text, add_special_tokens=False))


def expected_counts(rows, path):
    token_counter = make_reference_token_counter(path)
    return in_order(
        (n, len((text or "").encode()), token_counter(text or "")) for n, text in rows
    )


@pytest.mark.parametrize(
    "name", ["piece_bpe_32k.model", "byte_bpe_50k.json", "word_bpe_49k.json"]
)
def test_chunked_counts_match_full_text_for_any_chunk_boundary(
    spark, tokenizer_dir, name
):
    rng = random.Random(1)
    runs = [" " * 40, "-" * 45, "日本語の文章" * 6, "𐀀" * 30, "<|endoftext|>" * 9]
    parts = [*filter(None, EDGE_CASE_TEXTS), *runs]
    mixed_texts = [
        "".join(rng.choices(parts, k=rng.randrange(3, 60))) for _ in range(150)
    ]
    boundary_texts = [
        generate_text(rng, 200)[:n] for n in (199, 200, 201, 300, 301, 400, 401)
    ]
    rows = make_edge_case_rows(rng) + list(
        enumerate(mixed_texts + boundary_texts, start=100)
    )
    path = f"{tokenizer_dir}/{name}"
    counts_df = count_tokens(
        make_docs_df(spark, rows), path, chunk_chars=200, overlap_chars=100
    )
    assert collect_sorted_rows(
        counts_df, "doc_id", "n_bytes", "n_tokens"
    ) == expected_counts(rows, path)


def test_overlap_increases_only_for_texts_with_misaligned_chunks(spark, tokenizer_dir):
    rng = random.Random(2)
    path = f"{tokenizer_dir}/piece_bpe_32k.model"
    text = generate_text(rng, 3000)[:20_000]
    rows = [
        (1, text),
        (2, text[:10_001] + "=" * 600 + text[:9_399]),
        (3, "x" + "=" * 19_999),
    ]
    counts_df = count_tokens(
        make_docs_df(spark, rows), path, chunk_chars=301, overlap_chars=101
    )
    assert collect_sorted_rows(
        counts_df, "doc_id", "n_bytes", "n_tokens"
    ) == expected_counts(rows, path)
    (_, n_plain), (_, n_with_run), (_, n_run_only) = collect_sorted_rows(
        counts_df, "doc_id", "n_chunks"
    )
    assert n_plain == 100 > n_with_run > n_run_only == 1


def test_rejects_overlap_larger_than_half_chunk_size(spark):
    with pytest.raises(ValueError, match="overlap_chars"):
        count_tokens(
            make_docs_df(spark, []), "never read", chunk_chars=100, overlap_chars=51
        )
