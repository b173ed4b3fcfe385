"""Tests for near-duplicate clustering against an all-pairs reference."""

import random
import re
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast

from postlake.llm import set_links
from postlake.llm.chosen_path import ChosenPathForest
from postlake.llm.near_duplicates import (
    NearDuplicateConfig,
    drop_near_duplicates,
    cluster_near_duplicates,
)
from postlake.llm.set_links import BlockSize
from postlake.llm.shingles import shingle_sets, signature
from postlake.operators import joins
from postlake.session import settings
from tests.llm.corpora import make_docs_df, edited, make_edge_case_rows, generate_text
from tests.support import in_order, collect_sorted_rows

# Fail any broadcast above this limit. Even a single-row table can allocate a 64 MB memory page.
SMALL_BROADCASTS = {"spark.sql.maxBroadcastTableSize": "80m"}


def get_shingles(text, width):
    words = re.findall(rb"\S+", (text or "").encode().lower())
    return {
        tuple(words[n : n + width])
        for n in range(max(len(words) - width + 1, bool(words)))
    }


def expected_clusters(rows, width=5, threshold_percent=80):
    doc_shingles = [(doc_id, get_shingles(text, width)) for doc_id, text in rows]
    labels = {doc_id: doc_id for doc_id, _ in rows}
    for (a, left), (b, right) in combinations(
        [row for row in doc_shingles if row[0] is not None], 2
    ):
        overlap = len(left & right)
        if overlap and 100 * overlap >= threshold_percent * (
            len(left) + len(right) - overlap
        ):
            if (low := min(labels[a], labels[b])) != (
                high := max(labels[a], labels[b])
            ):
                labels = {
                    n: low if label == high else label for n, label in labels.items()
                }
    return in_order(
        (n, len(shingles), labels[n], labels[n] == n) for n, shingles in doc_shingles
    )


def test_signatures_estimate_jaccard_similarity():
    rng, errors = random.Random(1), []
    for _ in range(300):
        text = generate_text(rng, 200)
        shingles, offsets = shingle_sets(pa.array([text, edited(rng, text, 6)]), 3)
        left, right = np.split(shingles, offsets[1:-1])
        signatures = [
            np.frombuffer(signature(shingle_set), "<u2")
            for shingle_set in (left, right)
        ]
        similarity = len(np.intersect1d(left, right)) / len(np.union1d(left, right))
        errors.append(np.equal(*signatures).mean() - similarity)
    assert abs(np.mean(errors)) < 0.006
    assert np.std(errors) == pytest.approx((0.84 * 0.16 / 128) ** 0.5, rel=0.15)


def test_higher_recall_requires_more_paths():
    forests = [ChosenPathForest(0.8, recall) for recall in (0.9, 0.999, 0.99999)]
    low, medium, high = (forest.trees * forest.branches for forest in forests)
    assert low < medium < high


@pytest.mark.parametrize(("width", "percent"), [(5, 80), (3, 85), (1, 100)])
def test_clusters_edge_cases_chains_and_near_threshold_pairs(spark, width, percent):
    rng = random.Random(2)
    texts = [generate_text(rng, 150)]
    for _ in range(40):
        texts.append(edited(rng, texts[-1], 3))
    for _ in range(100):
        texts += [text := generate_text(rng, 120), edited(rng, text, rng.randrange(6))]
    rng.shuffle(texts)
    rows = [*make_edge_case_rows(rng), *enumerate(texts, start=100), (None, texts[0])]
    rows += [(50, texts[1]), (50, texts[2]), (51, edited(rng, rows[12][1], 500))]
    clusters = cluster_near_duplicates(
        make_docs_df(spark, rows), NearDuplicateConfig(width, percent)
    )
    assert collect_sorted_rows(clusters) == expected_clusters(rows, width, percent)


def test_matches_all_pairs_at_threshold_and_none_below(spark):
    def make_text(pair_id, n_words):
        return " ".join(f"w{pair_id}x{n}" for n in range(n_words))

    rows = [(2 * n, make_text(n, 104)) for n in range(1000)]
    rows += [(2 * n + 1, make_text(n, 84 - n % 2)) for n in range(1000)]
    dropped = cluster_near_duplicates(make_docs_df(spark, rows)).filter("not kept")
    assert collect_sorted_rows(dropped, "doc_id", "component_id") == [
        (n + 1, n) for n in range(0, 2000, 4)
    ]


def test_oversized_buckets_of_mixed_similarity_are_split_and_clustered_exactly(spark):
    rng = random.Random(3)
    base_text = generate_text(rng, 150)
    variant = edited(rng, base_text, 4)
    texts = [edited(rng, base_text, rng.randrange(9)) for _ in range(250)]
    texts += [edited(rng, variant, rng.randrange(1, 4)) for _ in range(120)]
    texts += [edited(rng, text, 1) for text in texts[::6]] + [
        base_text[:900],
        base_text[100:],
    ]
    rows = list(enumerate(texts + [generate_text(rng, 50) for _ in range(100)]))
    config = NearDuplicateConfig(leaf_size=8, block=BlockSize(sets=24))
    assert collect_sorted_rows(
        cluster_near_duplicates(make_docs_df(spark, rows), config)
    ) == expected_clusters(rows)


@pytest.fixture
def tiles(monkeypatch):
    """Record the number of sets in each tile compared during the test."""
    sizes = []
    original_links_in_tiles = set_links._links_in_tiles

    def spy_links_in_tiles(sets, percent):
        sizes.extend(size for _, size in sets.groupBy("tile").count().collect())
        return original_links_in_tiles(sets, percent)

    monkeypatch.setattr(set_links, "_links_in_tiles", spy_links_in_tiles)
    return sizes


def test_heavily_edited_copies_are_compared_only_where_edits_overlap(spark, tiles):
    rng = random.Random(6)
    words = generate_text(rng, 400).split()
    edit_sets = [
        set(rng.sample(range(400), rng.choice([1, 2, 14]))) for _ in range(1200)
    ]
    texts = [
        " ".join("x" if n in edits else word for n, word in enumerate(words))
        for edits in edit_sets
    ]
    config = NearDuplicateConfig(leaf_size=16, block=BlockSize(sets=20))
    clusters = cluster_near_duplicates(make_docs_df(spark, enumerate(texts)), config)
    n_heavily_edited = sum(len(edits) == 14 for edits in edit_sets)
    assert 300 < clusters.filter("kept").count() <= 1 + n_heavily_edited
    block_join_cost = (
        n_heavily_edited * 1200 / 20 + (1200 - n_heavily_edited) * n_heavily_edited / 20
    )
    assert sum(tiles) < block_join_cost / 2


@pytest.mark.parametrize("own_words", [2, 14])
def test_cost_is_linear_when_a_third_of_corpus_shares_a_template(
    spark, tiles, own_words
):
    rng = random.Random(4)
    template = generate_text(rng, 100)
    texts = [
        f"{template} {edited(rng, 'x ' * own_words, own_words)}" for _ in range(1500)
    ]
    docs = make_docs_df(
        spark, enumerate(texts + [generate_text(rng, 20) for _ in range(3000)])
    )
    clusters = cluster_near_duplicates(
        docs, NearDuplicateConfig(leaf_size=16, block=BlockSize(50))
    )
    assert clusters.filter("kept").count() == (3001 if own_words == 2 else 4500)
    assert sum(tiles) <= 3 * 1500 and max(tiles) < 100


def test_paths_of_many_documents_are_not_broadcast(spark):
    docs = make_docs_df(spark, [(n, f"text {n % 40_000}") for n in range(40_001)])
    with settings(spark, SMALL_BROADCASTS):
        clusters = cluster_near_duplicates(docs)
    assert clusters.count() == 40_001
    assert collect_sorted_rows(clusters.filter("not kept")) == [(40_000, 1, 0, False)]


def test_shingles_of_many_near_duplicates_are_not_broadcast(spark):
    rng = random.Random(7)
    template = generate_text(rng, 1500)
    docs = make_docs_df(
        spark, [(n, f"{template} {generate_text(rng, 120)}") for n in range(1000)]
    )
    with settings(spark, SMALL_BROADCASTS):
        clusters = cluster_near_duplicates(docs)
    assert collect_sorted_rows(clusters) == [(n, 1616, 0, n == 0) for n in range(1000)]


def test_duplicates_and_candidates_over_filter_capacity_are_found_but_not_broadcast(
    spark, monkeypatch
):
    rng = random.Random(8)
    broadcast_sizes = []
    original_broadcast = broadcast
    texts = [generate_text(rng, 40) for _ in range(300)]
    rows = list(
        enumerate(texts + texts[:100] + [f"{text} more" for text in texts[50:200]])
    )

    def spy_broadcast(df):
        broadcast_sizes.append(df.count())
        return original_broadcast(df)

    monkeypatch.setattr(F, "broadcast", spy_broadcast)
    monkeypatch.setattr(joins, "_FILTER_WORDS", 4, raising=False)
    assert collect_sorted_rows(
        cluster_near_duplicates(make_docs_df(spark, rows))
    ) == expected_clusters(rows)
    assert broadcast_sizes == [4]


def test_keeps_one_row_per_cluster_with_all_columns(spark):
    text = generate_text(random.Random(5), 100)
    rows = [
        (3, text),
        (2, text + " more"),
        (2, text + " more"),
        (None, text),
        (8, ""),
        (9, None),
    ]
    deduplicated = drop_near_duplicates(make_docs_df(spark, rows))
    assert deduplicated.columns == make_docs_df(spark, []).columns
    assert collect_sorted_rows(deduplicated) == collect_sorted_rows(
        make_docs_df(spark, rows[2:])
    )
