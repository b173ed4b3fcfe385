"""Tests for best-fit packing into sequences of multiple lengths."""

import random
from collections import Counter, defaultdict

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from postlake.llm.packing import (
    SEQUENCE_COSTS,
    pack_best_fit,
    pack_documents,
    pack_lengths,
)
from postlake.sources.datasets import create_literal_df
from tests.llm.corpora import (
    make_docs_df,
    make_edge_case_rows,
    with_conflicting_columns,
)
from tests.support import in_order, collect_sorted_rows


def assert_valid_packing(placements, capacities):
    """Assert that chunks are contiguous and each sequence has the smallest capacity that fits.

    Each placement is ``(length, sequence, capacity, position)``.
    """
    sequences = defaultdict(list)
    for length, sequence, capacity, position in placements:
        sequences[sequence].append((position, length, capacity))
    for chunks in sequences.values():
        used_tokens = 0
        for position, length, _ in sorted(chunks):
            assert position == used_tokens
            used_tokens += length
        assert {chunk[2] for chunk in chunks} == {
            min(c for c in capacities if c >= used_tokens)
        }


def get_capacities(placements):
    return list({sequence: capacity for sequence, capacity, _ in placements}.values())


def make_lengths_df(spark, rows):
    return with_conflicting_columns(
        create_literal_df(spark, rows, "doc_id long, n_tokens long")
    )


@settings(deadline=None, database=None)
@given(st.lists(st.integers(1, 32)))
def test_packing_is_valid_for_arbitrary_lengths(lengths):
    lengths, costs = sorted(lengths, reverse=True), {8: 10, 16: 18, 32: 35}
    assert_valid_packing(
        [
            (n, *placement)
            for n, placement in zip(lengths, pack_best_fit(lengths, costs))
        ],
        costs,
    )


def test_uses_best_fit_rather_than_first_fit():
    assert pack_best_fit([7, 4, 4, 2], {10: 1}) == [
        (0, 10, 0),
        (1, 10, 0),
        (1, 10, 4),
        (1, 10, 8),
    ]


def test_new_sequence_uses_capacity_with_lowest_cost_per_token():
    assert get_capacities(pack_best_fit([5] * 6, {8: 8, 16: 17})) == [16, 16]
    assert get_capacities(pack_best_fit([4] * 8, {8: 8, 16: 17})) == [8] * 4
    assert get_capacities(pack_best_fit([4] * 8, {8: 9, 16: 17})) == [16, 16]


def test_sequence_shrinks_when_expected_chunks_are_packed_elsewhere():
    assert pack_best_fit([12, 7, 4], {8: 12, 16: 16}) == [
        (0, 16, 0),
        (1, 8, 0),
        (0, 16, 12),
    ]


def test_mixed_capacities_cost_less_than_max_capacity_only():
    rng = random.Random(1)
    lengths = sorted(
        (min(8192, int(rng.lognormvariate(6.5, 1)) + 1) for _ in range(5000))
    )[::-1]
    mixed = get_capacities(pack_best_fit(lengths, SEQUENCE_COSTS))
    fixed = get_capacities(pack_best_fit(lengths, {8192: 1}))
    assert set(mixed) == set(SEQUENCE_COSTS)
    assert sum(lengths) > 0.995 * sum(mixed)
    assert sum(map(SEQUENCE_COSTS.get, mixed)) < 0.9 * sum(
        map(SEQUENCE_COSTS.get, fixed)
    )


def test_packs_edge_case_documents_without_losing_tokens(spark, byte_bpe, training_ids):
    rows = make_edge_case_rows(random.Random(2))
    placements = pack_documents(make_docs_df(spark, rows), byte_bpe).collect()
    expected = [
        (doc_id, start // 8192, start, min(8192, length - start))
        for doc_id, length in (
            (doc_id, len(training_ids(text))) for doc_id, text in rows
        )
        for start in range(0, length, 8192)
    ]
    assert in_order(row[:4] for row in placements) == in_order(expected)
    assert_valid_packing([row[3:] for row in placements], SEQUENCE_COSTS)


def test_duplicates_are_balanced_across_pools_regardless_of_partitioning(spark):
    rng, costs = random.Random(3), {16: 16, 32: 33}
    rows = [(n, rng.randint(1, 70)) for n in range(200)] + [(7, 5)] * 150
    placements = collect_sorted_rows(
        pack_lengths(make_lengths_df(spark, rows).coalesce(1), costs, 100)
    )
    repartitioned = make_lengths_df(spark, rows[::-1]).repartition(6)
    assert collect_sorted_rows(pack_lengths(repartitioned, costs, 100)) == placements
    assert_valid_packing([row[3:] for row in placements], costs)
    n_pools = -(-len(placements) // 100)
    assert max(Counter(row[4] % n_pools for row in placements).values()) <= 100


def test_rows_without_tokens_get_no_sequence(spark):
    placements = pack_lengths(make_lengths_df(spark, [(1, None), (2, 0), (3, -4)]))
    assert collect_sorted_rows(placements) == [
        (n, 0, 0, 0, None, None, None) for n in (1, 2, 3)
    ]
    with pytest.raises(ValueError, match="At least one length"):
        pack_lengths(make_lengths_df(spark, []), {})
