"""Tests comparing suffix arrays and repetition filters with brute-force implementations."""

import os
import random
import re
from bisect import bisect_left
from collections import Counter
from itertools import pairwise

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from postlake.llm.repetition import RepetitionRules, drop_repetitive, measure_repetition
from postlake.llm.suffix_arrays import suffix_array
from tests.llm.corpora import make_docs_df, make_edge_case_rows, generate_text
from tests.support import assert_same_rows, get_final_plan, collect_sorted_rows


def find_repeated_ngram_starts(words, n):
    ngrams = [tuple(words[start : start + n]) for start in range(len(words) - n + 1)]
    counts = Counter(ngrams)
    return [start for start, ngram in enumerate(ngrams) if counts[ngram] > 1]


def find_repeated_positions(words, n):
    return {
        start + offset
        for start in find_repeated_ngram_starts(words, n)
        for offset in range(n)
    }


def expected_metrics(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [line for line in text.split("\n") if line.strip(" \t\r\x0b\x0c")]
    n_trigram_words = len(find_repeated_positions(words, 3))
    covered = find_repeated_positions(words, 5)
    n_chars = sum(map(len, words))
    fraction = sum(len(words[pos]) for pos in covered) / max(n_chars, 1)
    ngram_sizes = range(1, len(words)) if covered else []
    longest = bisect_left(
        ngram_sizes, True, key=lambda n: not find_repeated_ngram_starts(words, n)
    )
    base_failed = len(words) < 50 or 2 * n_trigram_words > len(words)
    starts = sorted(pos for pos in covered if pos - 1 not in covered)
    ends = sorted(pos + 1 for pos in covered if pos + 1 not in covered)
    return (
        *(
            len(words),
            n_chars,
            len(re.findall("[#*$%&|<>]", text)),
            len(lines) - len(set(lines)),
        ),
        *(
            n_trigram_words,
            base_failed,
            not base_failed and fraction <= 0.3 and longest <= 100,
        ),
        *(fraction, longest, list(zip(starts, ends))),
    )


@settings(deadline=None, database=None)
@given(st.lists(st.integers(1, 3), max_size=70))
def test_suffix_and_lcp_arrays_match_brute_force(symbols):
    symbols = [*symbols, 0]
    order, lcp = suffix_array(np.array(symbols))
    assert order.tolist() == sorted(
        range(len(symbols)), key=lambda start: symbols[start:]
    )
    expected = [
        len(os.path.commonprefix([symbols[a:], symbols[b:]]))
        for a, b in pairwise(order)
    ]
    assert lcp.tolist() == [0, *expected]


def test_repetition_metrics_match_brute_force(spark):
    rng = random.Random(1)
    rows = make_edge_case_rows(rng)
    for n in range(100, 400):
        words = generate_text(rng, rng.choice([2, 3, 5, 40])).split()
        rows.append(
            (n, "".join(rng.choice(words) + rng.choice("  \n") for _ in range(n % 130)))
        )
    actual = measure_repetition(make_docs_df(spark, rows).coalesce(2)).collect()
    assert_same_rows(
        actual, [(doc_id, *expected_metrics(text or "")) for doc_id, text in rows]
    )


@pytest.mark.parametrize(
    ("own_words", "repeat_words", "is_kept"),
    [(50, 0, True), (49, 0, False), (140, 30, True), (139, 30, False)]
    + [(2000, 100, True), (2000, 101, False)],
)
def test_filter_threshold_boundaries(spark, own_words, repeat_words, is_kept):
    unique = [f"a{n:04}" for n in range(own_words)]
    repeated = [f"b{n:04}" for n in range(repeat_words)]
    docs_df = make_docs_df(spark, [(1, " ".join(repeated + unique + repeated))])
    assert collect_sorted_rows(drop_repetitive(docs_df)) == (
        collect_sorted_rows(docs_df) if is_kept else []
    )


def test_long_single_word_repeat_is_fully_measured_without_shuffle(spark):
    docs_df = make_docs_df(spark, [(1, "no " * 500_000)])
    metrics_df = measure_repetition(docs_df, RepetitionRules(max_window_percent=100))
    assert collect_sorted_rows(metrics_df, "longest_repeat", "base_failed", "kept") == [
        (499_999, False, False)
    ]
    assert "Exchange" not in get_final_plan(metrics_df)
