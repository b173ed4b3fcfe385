"""Executor-side ``mapInArrow`` functions for the topic model.

A ``model`` has one row per hashed term and one column per topic. Each post is a bag of words over
those terms, stored in the list columns ``term_ids`` and ``counts``.
"""

import sys
from collections.abc import Iterator
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, cloudpickle

# Pickle these functions by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

Batches = Iterator[pa.RecordBatch]

# An approximate topic mixture is enough for training; final inference runs more iterations.
_TRAINING_STEPS = 5
_INFERENCE_STEPS = 10
_DOC_TOPIC_PRIOR = np.float32(0.05)

# Small enough for the term weights to stay in the CPU cache between iterations.
_TERM_BATCH_SIZE = 8192


class _BagOfWordsBatch(NamedTuple):
    """Equal-sized bags of words: batch indices in ``rows``, and one row of ids and counts each."""

    rows: np.ndarray
    ids: np.ndarray
    counts: np.ndarray


def encode(vocabulary: Broadcast, batches: Batches) -> Batches:
    """Replace each post's ``features`` with term ids and counts, dropping out-of-vocabulary ones."""
    vocab_size = max(len(vocabulary.value), 1)
    for batch in batches:
        post_indices = pc.list_parent_indices(batch["features"])
        ids = (
            pc.index_in(batch["features"].flatten(), vocabulary.value)
            .fill_null(-1)
            .to_numpy()
        )
        flat_indices, counts = np.unique(
            (post_indices.to_numpy() * vocab_size + ids)[ids >= 0], return_counts=True
        )
        offsets = np.searchsorted(flat_indices // vocab_size, np.arange(len(batch) + 1))
        encoded = batch.drop_columns("features")
        for name, values in {
            "term_ids": flat_indices % vocab_size,
            "counts": counts,
        }.items():
            list_array = pa.ListArray.from_arrays(offsets, values.astype(np.int32))
            encoded = encoded.append_column(name, list_array)
        yield encoded


def sum_received(
    model: Broadcast, subject_names: list[str], batches: Batches
) -> Batches:
    """Sum the expected counts per term ``id`` and topic over all posts in a partition."""
    topic_term_counts = np.zeros(model.value.shape)
    topic_ids = np.arange(len(subject_names))
    for bags in chain.from_iterable(map(_group_bags_by_size, batches)):
        expected_counts = _allocate_term_counts(bags, model.value, _TRAINING_STEPS)
        flat_indices = bags.ids[..., None] * len(topic_ids) + topic_ids
        np.add.at(
            topic_term_counts.reshape(-1),
            flat_indices.ravel(),
            expected_counts.ravel().astype(np.float64),
        )
    seen_ids = np.flatnonzero(topic_term_counts.any(axis=1))
    yield pa.record_batch(
        [seen_ids, *topic_term_counts[seen_ids].T], ["id", *subject_names]
    )


def find_mixes(model: Broadcast, batches: Batches) -> Batches:
    """Replace each post's bag of words with its inferred ``topic_mix``; null if the bag is empty."""
    for batch in batches:
        mixtures = np.zeros((len(batch), model.value.shape[1]))
        for bags in _group_bags_by_size(batch):
            topic_counts = _allocate_term_counts(
                bags, model.value, _INFERENCE_STEPS
            ).sum(axis=1, dtype=np.float64)
            topic_counts += _topic_prior(bags, model.value)
            mixtures[bags.rows] = topic_counts / topic_counts.sum(axis=1, keepdims=True)
        n_topics = (mixtures > 0).sum(axis=1)
        offsets = np.append(0, n_topics.cumsum())
        list_array = pa.ListArray.from_arrays(
            offsets, mixtures[mixtures > 0], mask=pa.array(n_topics == 0)
        )
        yield batch.drop_columns(["term_ids", "counts"]).append_column(
            "topic_mix", list_array
        )


def _group_bags_by_size(batch: pa.RecordBatch) -> Iterator[_BagOfWordsBatch]:
    """Group non-empty bags of words by size so that they can be processed as dense matrices."""
    ids = batch["term_ids"].flatten().to_numpy()
    counts = batch["counts"].flatten().to_numpy().astype(np.float32)
    sizes = batch["term_ids"].value_lengths().to_numpy()
    offsets = sizes.cumsum() - sizes
    for size in np.unique(sizes[sizes > 0]):
        matching_rows = np.flatnonzero(sizes == size)
        chunk_size = 1 + _TERM_BATCH_SIZE // size
        for rows in np.split(
            matching_rows, range(chunk_size, len(matching_rows), chunk_size)
        ):
            flat_indices = offsets[rows, None] + np.arange(size)
            yield _BagOfWordsBatch(rows, ids[flat_indices], counts[flat_indices])


def _allocate_term_counts(
    bags: _BagOfWordsBatch, model: np.ndarray, n_iterations: int
) -> np.ndarray:
    """Return the expected term counts per topic (the E-step), with axes (post, term, topic).

    Alternates between allocating counts by each post's topic mixture and re-estimating the
    mixture from those counts.
    """
    weights = model[bags.ids]
    counts = bags.counts[:, None, :]
    mixtures = prior = _topic_prior(bags, model)[:, None, :]
    for _ in range(n_iterations - 1):
        mixtures = mixtures * (counts / (mixtures @ weights.mT) @ weights) + prior
    return (counts / (mixtures @ weights.mT)).mT * mixtures * weights


def _topic_prior(bags: _BagOfWordsBatch, model: np.ndarray) -> np.ndarray:
    """Return each post's topic prior: uniform over its language's topics and zero elsewhere."""
    return _DOC_TOPIC_PRIOR * (model[bags.ids[:, 0]] > 0)
