"""Tests for top-k inner product search against a brute-force reference."""

import numpy as np
import pytest

from postlake.llm import inner_products
from postlake.llm.inner_products import SearchConfig, top_inner_products
from postlake.llm.pruned_search import NO_SCORE, Vectors, search
from postlake.sources.datasets import create_literal_df
from tests.llm.corpora import with_conflicting_columns
from tests.support import collect_sorted_rows

SMALL_TILES = SearchConfig(block_rows=90, lane_rows=12)


def make_vectors_df(spark, rows):
    return with_conflicting_columns(
        create_literal_df(spark, rows, "vec_id long, vector array<long>")
    )


def brute_force_top_k(queries, candidates, k):
    top_k = []
    for query_id, query in sorted(queries):
        scored = sorted(
            (-sum(a * b for a, b in zip(query, vector)), vec_id)
            for vec_id, vector in candidates
            if vec_id != query_id
        )
        top_k += [
            (query_id, rank, n, -neg_score)
            for rank, (neg_score, n) in enumerate(scored[:k], start=1)
        ]
    return top_k


def make_vectors_with_varied_norms(rng, count, dim):
    directions = rng.normal(size=(count, 3)) @ rng.normal(size=(3, dim))
    noisy = directions + 0.3 * rng.normal(size=(count, dim))
    return (20 * rng.lognormal(size=(count, 1)) * noisy).astype(np.int64)


@pytest.mark.parametrize("kind", ["varied", "ties", "opposed", "huge"])
def test_search_is_exact_across_many_tiles(spark, kind):
    rng = np.random.default_rng(1)
    matrix = {
        "varied": make_vectors_with_varied_norms(rng, 600, 12),
        "ties": np.vstack([rng.integers(-1, 2, (400, 4)), np.ones((200, 4), int)]),
        "opposed": rng.integers(1, 50, (600, 5)),
        "huge": 2**29 + rng.integers(0, 3, (600, 8)),
    }[kind]
    candidates = list(zip(rng.permutation(600).tolist(), matrix.tolist()))
    sign = -1 if kind == "opposed" else 1
    queries = [(n, [sign * x for x in vector]) for n, vector in candidates[::20]]
    result = top_inner_products(
        make_vectors_df(spark, queries),
        make_vectors_df(spark, candidates),
        7,
        layout=SMALL_TILES,
    )
    assert collect_sorted_rows(result) == brute_force_top_k(queries, candidates, 7)


def test_pruning_skips_full_scoring_for_most_pairs():
    matrix = make_vectors_with_varied_norms(np.random.default_rng(2), 20_000, 32)
    axes = np.linalg.svd(matrix, full_matrices=False)[2][:3].T
    vectors = Vectors.of(np.arange(len(matrix)), matrix, axes)
    hits = search(vectors[:50], np.full(50, NO_SCORE), vectors, 10, skip_own=False)
    assert (
        hits.scores.reshape(50, 10) == -np.sort(-matrix[:50] @ matrix.T)[:, :10]
    ).all()
    assert hits.n_scored < 0.01 * 50 * len(matrix)


def test_queries_skip_low_norm_blocks(spark, monkeypatch):
    query_counts = []
    original_hits = inner_products._hits

    def spy_hits(queries, *args):
        query_counts.append(queries.count())
        return original_hits(queries, *args)

    monkeypatch.setattr(inner_products, "_hits", spy_hits)
    rows = list(
        enumerate(
            make_vectors_with_varied_norms(np.random.default_rng(3), 1800, 8).tolist()
        )
    )
    dfs = make_vectors_df(spark, rows[:30]), make_vectors_df(spark, rows)
    top_inner_products(*dfs, 3, layout=SMALL_TILES)
    assert query_counts[0] == 30 > query_counts[1]


def test_duplicate_rows_do_not_skew_block_sizes(spark, monkeypatch):
    block_sizes = []
    original_hits = inner_products._hits

    def spy_hits(queries, candidates, *args):
        block_sizes.extend(
            row["count"] for row in candidates.groupBy("block").count().collect()
        )
        return original_hits(queries, candidates, *args)

    monkeypatch.setattr(inner_products, "_hits", spy_hits)
    rows = list(
        enumerate(
            make_vectors_with_varied_norms(np.random.default_rng(4), 1200, 8).tolist()
        )
    )
    rows += [rows[0]] * 600
    dfs = make_vectors_df(spark, rows[:10]), make_vectors_df(spark, rows)
    result = top_inner_products(*dfs, 3, layout=SMALL_TILES)
    assert collect_sorted_rows(result) == brute_force_top_k(rows[:10], rows, 3)
    assert max(block_sizes) < 2 * SMALL_TILES.block_rows


def test_handles_edge_case_vectors(spark):
    invalid_rows = [(1, None), (2, [1, None]), (None, [9, 9])]
    valid_rows = [
        (3, []),
        (4, [0, 0]),
        (5, [2]),
        (6, [1, -3, 4]),
        (6, [1, -3, 4]),
        (-7, [-1, 1]),
    ]
    df = make_vectors_df(spark, invalid_rows + valid_rows)
    result = top_inner_products(df, df, 2000, layout=SearchConfig(block_rows=2))
    assert collect_sorted_rows(result) == brute_force_top_k(
        dict(valid_rows).items(), valid_rows, 2000
    )


def test_raises_if_scores_could_overflow(spark):
    df = make_vectors_df(spark, [(1, [2**40]), (2, [2**40])])
    with pytest.raises(ValueError, match="64 bits"):
        top_inner_products(df, df, 1)
