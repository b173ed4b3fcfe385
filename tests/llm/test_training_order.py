"""Tests for token ID shards: ordering, binary contents and resuming reads from any slot."""

import random
import zlib

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from postlake.llm import storage
from postlake.llm.feistel import FeistelPermutation
from postlake.llm.training_order import TrainingOrder, write_training_order
from tests.llm.corpora import make_docs_df, make_edge_case_rows, generate_text
from tests.support import in_order


@settings(deadline=None, database=None)
@given(st.integers(0, 1100), st.text())
def test_permutation_is_invertible_for_any_size_and_key(size, key):
    permutation = FeistelPermutation(size, key)
    indices = np.arange(size)
    assert sorted(permutation.forward(indices)) == list(range(size))
    assert (permutation.backward(permutation.forward(indices)) == indices).all()


def test_consecutive_indices_map_uniformly_over_large_range():
    size, indices = 10**12 + 39, np.arange(20_000)
    permuted = FeistelPermutation(size, "key").forward(indices)
    assert np.bincount(permuted * 10 // size) == pytest.approx([2000] * 10, rel=0.1)
    assert abs(np.corrcoef(permuted[1:], permuted[:-1])[0, 1]) < 0.03
    with pytest.raises(ValueError, match="must lie in"):
        FeistelPermutation(5, "key").forward(np.array([5]))


def test_shards_contain_every_token_exactly_once(
    spark, byte_bpe, training_ids, tmp_path
):
    rows = make_edge_case_rows(random.Random(1))[:-1]
    path = str(tmp_path / "it's 100% odd")
    docs_df = make_docs_df(spark, rows).repartition(5)
    index = write_training_order(
        docs_df, byte_bpe, path, sequence_tokens=64, shard_sequences=100
    )
    index, order = index.orderBy("slot").collect(), TrainingOrder.open(path)
    sequences = np.array(list(order.sequences()))

    stream = [
        (doc_id, token)
        for doc_id, text in in_order(rows)
        for token in training_ids(text)
    ]
    unshuffled = sequences[np.argsort([row.sequence for row in index])].ravel().tolist()
    assert unshuffled == [token for _, token in stream] + [50256] * (-len(stream) % 64)
    assert [row.slot for row in index] == list(range(order.n_sequences))
    assert sum(row.slot == row.sequence for row in index) < 10
    for row in index:
        segment = stream[64 * row.sequence :][:64]
        assert (row.n_tokens, set(row.doc_ids)) == (
            len(segment),
            {doc_id for doc_id, _ in segment},
        )
        with open(order.shard_path(row.shard), "rb") as shard:
            shard.seek(row.byte_offset)
            assert zlib.crc32(shard.read(128)) == row.crc32

    for slot in (
        1,
        100,
        257,
        order.n_sequences - 1,
        order.n_sequences,
        order.n_sequences + 500,
    ):
        assert [s.tolist() for s in order.sequences(slot)] == sequences[slot:].tolist()


def test_shard_bytes_depend_on_key_but_not_partitioning(spark, byte_bpe, tmp_path):
    rng = random.Random(2)
    rows = [(rng.choice([None, 7, n]), generate_text(rng, 30)) for n in range(60)]

    def build_shards(name, docs_df, key):
        write_training_order(docs_df, byte_bpe, str(tmp_path / name), key, 16, 50)
        return [path.read_bytes() for path in sorted((tmp_path / name).glob("*.bin"))]

    baseline = build_shards("first", make_docs_df(spark, rows).coalesce(1), "a")
    assert (
        build_shards("dealt", make_docs_df(spark, rows[::-1]).repartition(7), "a")
        == baseline
    )
    assert build_shards("other", make_docs_df(spark, rows), "b") != baseline


def test_does_not_overwrite_existing_directory(spark, byte_bpe, tmp_path):
    with pytest.raises(FileExistsError):
        write_training_order(make_docs_df(spark, [(1, "a")]), byte_bpe, str(tmp_path))
    assert not list(tmp_path.iterdir())


def test_file_writes_are_atomic_and_idempotent(tmp_path):
    path = tmp_path / "shard.bin"
    with pytest.raises(InterruptedError), storage.new_file(str(path)) as file:
        file.write(b"half")
        raise InterruptedError
    assert not path.exists()
    for _ in range(2):
        with storage.new_file(f"file:{path}") as file:
            file.write(b"whole")
    assert path.read_bytes() == b"whole"
