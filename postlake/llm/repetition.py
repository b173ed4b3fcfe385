"""Quality filters that reject short or repetitive documents.

Words are split on ASCII whitespace and compared exactly. A word-level suffix array finds every
maximal repeat of any length, so there is no list of n-gram sizes to configure. No shuffle is
required.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf

from postlake.llm.arrays import (
    to_list_array,
    lengths_to_offsets,
    flatten_bytes,
    dictionary_encode_words,
    parent_indices,
    text_slices,
    totals,
)
from postlake.llm.suffix_arrays import maximal_repeats
from postlake.llm.workers import prepare_workers, sanitise_text

# Characters typical of markup, tables and spam.
_SYMBOLS = b"#*$%&|<>"
_IS_SYMBOL = bytes(byte in _SYMBOLS for byte in range(256))

_METRICS_SCHEMA = """
    n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long,
    base_failed boolean, kept boolean, covered_fraction double, longest_repeat long,
    repeated_spans array<struct<start: long, end: long>>
"""


@dataclass(frozen=True)
class RepetitionRules:
    """Thresholds that a document must satisfy to pass the filter."""

    # Base rules: the minimum word count, and the maximum percentage of words covered by n-grams of
    # length ``window_words`` that occur more than once.
    min_words: int = 50
    window_words: int = 3
    max_window_percent: int = 50
    # Repeats of at least ``min_repeat_words`` may cover up to ``max_covered_fraction`` of the word
    # characters, first occurrences included, and none may be longer than ``max_repeat_words``.
    min_repeat_words: int = 5
    max_covered_fraction: float = 0.3
    max_repeat_words: int = 100


def measure_repetition(
    docs: DataFrame, rules: RepetitionRules = RepetitionRules()
) -> DataFrame:
    """Compute repetition metrics and the pass/fail flag ``kept`` for each ``(doc_id, text)`` row.

    - ``n_words``, ``word_chars``, ``n_symbols``: words, their code points, symbols like # and |.
    - ``n_dup_lines``: non-blank lines that duplicate an earlier line.
    - ``n_repeat_words``, ``base_failed``: words in repeated n-grams, and whether a base rule fails.
    - ``repeated_spans``: the union of the maximal repeats, as ranges of zero-based word indices.
    - ``covered_fraction``, ``longest_repeat``: the fraction of ``word_chars`` in those spans, and
      the word count of the longest repeat.

    Repeats may overlap themselves. Each row is evaluated independently, so duplicate rows and null
    ids get no special handling. Null or empty text scores 0 on every metric and fails the length
    check. Text is never truncated, and takes O(n log^2 n) time in the worst case.
    """
    metrics = docs.select("doc_id", _metrics_column(docs, rules).alias("measures"))
    return metrics.select("doc_id", "measures.*")


def drop_repetitive(
    docs: DataFrame, rules: RepetitionRules = RepetitionRules()
) -> DataFrame:
    """Filter to the rows that ``measure_repetition`` flags as ``kept``, preserving all columns."""
    return docs.filter(_metrics_column(docs, rules)["kept"])


def _metrics_column(docs: DataFrame, rules: RepetitionRules) -> Column:
    prepare_workers(docs.sparkSession)

    @arrow_udf(_METRICS_SCHEMA)
    def compute_repetition(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [_compute_metrics(texts[chunk], rules) for chunk in text_slices(texts)]
        )

    return compute_repetition(sanitise_text("text"))


def _compute_metrics(texts: pa.Array, rules: RepetitionRules) -> pa.StructArray:
    word_ids, offsets, vocabulary = dictionary_encode_words(texts)
    char_offsets = lengths_to_offsets(pc.utf8_length(vocabulary).to_numpy()[word_ids])
    n_words = np.diff(offsets)
    word_chars = np.diff(char_offsets[offsets])
    starts, ends = _find_repeats(
        word_ids, offsets, min(rules.window_words, rules.min_repeat_words)
    )

    span_starts, span_ends, span_offsets = _merge_repeat_spans(
        starts, ends, rules.window_words, offsets
    )
    n_repeat_words = totals(span_ends - span_starts, span_offsets)
    base_failed = (n_words < rules.min_words) | (
        100 * n_repeat_words > rules.max_window_percent * n_words
    )

    span_starts, span_ends, span_offsets = _merge_repeat_spans(
        starts, ends, rules.min_repeat_words, offsets
    )
    coverage = totals(
        char_offsets[span_ends] - char_offsets[span_starts], span_offsets
    ) / np.maximum(word_chars, 1)
    longest = np.zeros(len(texts), np.int64)
    np.maximum.at(longest, np.searchsorted(offsets, starts, "right") - 1, ends - starts)
    longest[longest < rules.min_repeat_words] = 0
    within_limits = (coverage <= rules.max_covered_fraction) & (
        longest <= rules.max_repeat_words
    )

    doc_starts = offsets[parent_indices(span_offsets)]
    spans = pa.StructArray.from_arrays(
        [span_starts - doc_starts, span_ends - doc_starts], ["start", "end"]
    )
    metrics = {
        "n_words": n_words,
        "word_chars": word_chars,
        "n_symbols": _symbol_counts(texts),
        "n_dup_lines": _duplicate_line_counts(texts),
        "n_repeat_words": n_repeat_words,
        "base_failed": base_failed,
        "kept": within_limits & ~base_failed,
        "covered_fraction": coverage,
        "longest_repeat": longest,
        "repeated_spans": to_list_array(spans, span_offsets),
    }
    return pa.record_batch(metrics).to_struct_array()


def _find_repeats(
    word_ids: np.ndarray, offsets: np.ndarray, min_words: int
) -> tuple[np.ndarray, ...]:
    """Find repeats in all texts at once, giving each text a disjoint alphabet and a sentinel."""
    terminated = np.insert(word_ids + 1, offsets[1:], 0)
    doc_indices = parent_indices(offsets + np.arange(len(offsets)))
    starts, ends = maximal_repeats(
        doc_indices * (terminated.max() + 1) + terminated, min_words
    )
    return starts - doc_indices[starts], ends - doc_indices[starts]


def _merge_repeat_spans(
    starts: np.ndarray, ends: np.ndarray, min_words: int, offsets: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Merge repeats of at least ``min_words``; return span starts, ends and per-text offsets."""
    long_enough = ends - starts >= min_words
    starts = starts[long_enough]
    ends = ends[long_enough]
    is_boundary = np.ones(len(starts) + 1, bool)
    is_boundary[1:-1] = starts[1:] > ends[:-1]
    is_boundary[np.searchsorted(starts, offsets)] = True
    starts = starts[is_boundary[:-1]]
    ends = ends[is_boundary[1:]]
    return starts, ends, np.searchsorted(starts, offsets)


def _symbol_counts(texts: pa.Array) -> np.ndarray:
    data, offsets = flatten_bytes(texts)
    positions = np.flatnonzero(
        np.frombuffer(data.tobytes().translate(_IS_SYMBOL), bool)
    )
    return np.diff(np.searchsorted(positions, offsets))


def _duplicate_line_counts(texts: pa.Array) -> np.ndarray:
    split = pc.split_pattern(texts, "\n")
    lines = split.flatten().dictionary_encode()
    has_word = (
        pc.binary_length(pc.ascii_trim_whitespace(lines.dictionary)).to_numpy() > 0
    )
    line_ids = lines.indices.to_numpy()
    doc_indices = parent_indices(split.offsets.to_numpy())
    keys = np.sort((doc_indices * len(has_word) + line_ids)[has_word[line_ids]])
    return np.bincount(
        keys[1:][keys[1:] == keys[:-1]] // len(has_word), minlength=len(texts)
    )
