"""Tests for the flat array helpers."""

from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from postlake.llm import arrays


@settings(deadline=None, database=None)
@given(st.lists(st.integers(0, 6)), st.lists(st.integers(0, 30)))
def test_rebatch_by_key_never_splits_groups(keys, split_points):
    source_batch = pa.record_batch({"key": pa.array(sorted(keys), pa.int64())})
    batches = [
        source_batch[start:end]
        for start, end in pairwise([0, *sorted(split_points), len(keys) + 30])
    ]
    rebatched = [
        batch["key"].to_pylist() for batch in arrays.rebatch_by_key(batches, "key")
    ]
    groups = [list(group) for batch in rebatched for _, group in groupby(batch)]
    assert groups == [list(group) for _, group in groupby(sorted(keys))]
    assert all(rebatched)


@settings(deadline=None, database=None)
@given(st.lists(st.tuples(st.integers(0, 15), st.integers(0, 15))))
def test_component_label_is_min_node_id(edges):
    expected = list(range(16))
    for src, dst in edges:
        low, high = sorted([expected[src], expected[dst]])
        expected = [low if label == high else label for label in expected]
    assert (
        arrays.component_labels(16, *np.array(edges, int).reshape(-1, 2).T).tolist()
        == expected
    )


def test_slices_cover_all_items_without_splitting_oversized_item():
    assert list(arrays.slices(np.array([4, 4, 4, 25, 0, 1]), 10)) == [
        slice(0, 3),
        slice(3, 4),
        slice(4, 6),
    ]
    assert not list(arrays.slices(np.array([], int)))
