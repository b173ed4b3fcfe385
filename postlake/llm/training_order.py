"""Write token ids in training order, so that trainers only need sequential reads.

Documents are concatenated into one stream in id order, each followed by the end token. The stream
is split into fixed-length sequences, and a keyed permutation assigns each sequence a slot. A shard
stores a range of slots as raw little-endian integers, so a slot's byte offset can be computed
directly, and a training job only has to checkpoint the next slot number to resume.

Texts are encoded once and tokens are shuffled once. Stream offsets come from a cumulative sum of
document lengths and are grouped by staged token file, so attaching them does not move the tokens.
"""

import json
import zlib
from collections.abc import Callable, Iterator
from dataclasses import asdict, dataclass
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, spark_partition_id, xxhash64

from postlake.llm import storage
from postlake.llm.arrays import (
    to_binary_array,
    to_list_array,
    lengths_to_offsets,
    flatten_bytes,
    parent_indices,
    concat_ranges,
    run_offsets,
    split_text_batches,
    totals,
    rebatch_by_key,
)
from postlake.llm.encoding import select_id_and_text, broadcast_vocabulary
from postlake.llm.feistel import FeistelPermutation
from postlake.llm.workers import Batches, map_batches, get_shuffle_partitions
from postlake.scratch import ScratchDirectory
from postlake.sources import filesystem

_MANIFEST_FILE = "order.json"
# Staged tokens, shuffle files and output shards all occupy disk at the same time.
_ZSTD_LEVEL = 7
_STAGING_OPTIONS = {
    "compression": "zstd",
    "parquet.compression.codec.zstd.level": str(_ZSTD_LEVEL),
    "maxRecordsPerFile": "1000000",
}
# One row per document batch and shard. A fragment is the part of a document within one sequence.
_BUNDLE_SCHEMA = """
    shard long, tokens binary,
    fragments array<struct<slot: long, position: long, length: long, doc_id: long>>
"""
_INDEX_SCHEMA = """
    slot long, sequence long, shard long, byte_offset long, n_tokens long, doc_ids array<long>,
    crc32 long
"""


@dataclass(frozen=True)
class TrainingOrder:
    """The layout of a shard directory, readable without a Spark session."""

    path: str
    key: str
    n_tokens: int
    sequence_tokens: int
    shard_sequences: int
    token_type: str
    end_token: int

    @classmethod
    def open(cls, path: str) -> Self:
        """Load a directory's manifest. It is written last, so incomplete output has none."""
        with storage.open_file(f"{path}/{_MANIFEST_FILE}") as file:
            return cls(**json.load(file) | {"path": path})

    @property
    def n_sequences(self) -> int:
        return -(-self.n_tokens // self.sequence_tokens)

    @property
    def n_shards(self) -> int:
        return -(-self.n_sequences // self.shard_sequences)

    @property
    def token_bytes(self) -> int:
        return np.dtype(self.token_type).itemsize

    @property
    def stride(self) -> int:
        """The size of one sequence in bytes."""
        return self.sequence_tokens * self.token_bytes

    @property
    def permutation(self) -> FeistelPermutation:
        """The permutation that maps a sequence's stream index to its slot."""
        return FeistelPermutation(self.n_sequences, self.key)

    def shard_path(self, shard: int) -> str:
        return f"{self.path}/shard-{shard:08d}.bin"

    def sequences(self, first_slot: int = 0) -> Iterator[np.ndarray]:
        """Yield sequences in training order, seeking directly to ``first_slot``."""
        first_shard, n_skipped = divmod(first_slot, self.shard_sequences)
        for shard in range(first_shard, self.n_shards):
            with storage.open_file(self.shard_path(shard)) as file:
                file.seek(
                    min(n_skipped * self.stride, file.size())
                    if shard == first_shard
                    else 0
                )
                while block := file.read(1024 * self.stride):
                    tokens = np.frombuffer(block, self.token_type)
                    yield from tokens.reshape(-1, self.sequence_tokens)


def write_training_order(
    docs: DataFrame,
    tokenizer_path: str,
    path: str,
    key: str = "epoch 0",
    sequence_tokens: int = 2048,
    shard_sequences: int = 8192,
    end_token: str = "<|endoftext|>",
) -> DataFrame:
    """Tokenize ``(doc_id, text)`` and write the shards to the new directory ``path``.

    Returns the index stored alongside the shards, with one row per sequence: ``slot``, stream
    index (``sequence``), ``shard``, ``byte_offset``, ``n_tokens``, ``doc_ids`` and the ``crc32``
    of its bytes. Only the last sequence in the stream can be short; it is padded with end tokens.
    The output bytes depend on the input rows and ``key``, never on partitioning.

    Null or empty text produces only the end token. An end token string inside a text is encoded as
    ordinary text. Long texts span multiple sequences. Rows are not deduplicated. Null ids sort
    first, and ties on id are broken by text hash. Empty input produces no shards.
    """
    if min(sequence_tokens, shard_sequences) < 1:
        raise ValueError("Sequences and shards must have a positive size.")
    spark = docs.sparkSession
    vocabulary = broadcast_vocabulary(spark, tokenizer_path)
    token_type = "<u2" if vocabulary.value.size <= 2**16 else "<u4"
    end_id = vocabulary.value.special_ids[end_token.encode()]
    path = storage.create_folder(spark, path)

    with ScratchDirectory(spark, "tokens") as scratch:
        staging_path = filesystem.qualify_path(spark, f"{scratch.path}/tokens")
        encoded_docs = map_batches(
            select_id_and_text(docs).withColumn("text_hash", xxhash64("text")),
            _encode_batches,
            "doc_id long, text_hash long, n_tokens long, tokens binary",
            vocabulary=vocabulary,
            token_type=token_type,
            end_id=end_id,
        )
        encoded_docs.write.options(**_STAGING_OPTIONS).parquet(staging_path)
        staged_docs = spark.read.schema(encoded_docs.schema).parquet(staging_path)
        stream_offsets, n_tokens = _compute_stream_offsets(staged_docs, scratch)
        order = TrainingOrder(
            path, key, n_tokens, sequence_tokens, shard_sequences, token_type, end_id
        )

        by_file = stream_offsets.repartition(
            get_shuffle_partitions(spark), "file"
        ).groupBy("file")
        bundles = by_file.applyInArrow(
            _make_bundler(staging_path, order), _BUNDLE_SCHEMA
        )
        # Slots are dense, so balanced range partitions can be computed without sampling.
        n_partitions = max(1, min(order.n_shards, get_shuffle_partitions(spark)))
        partition_id = expr(
            f"cast(shard * {n_partitions} div {max(1, order.n_shards)} as int)"
        )
        by_shard = bundles.repartitionById(
            n_partitions, partition_id
        ).sortWithinPartitions("shard")
        map_batches(by_shard, _write_shards, _INDEX_SCHEMA, order=order).write.parquet(
            f"{path}/index"
        )

    filesystem.write_text(
        spark, f"{path}/{_MANIFEST_FILE}", json.dumps(asdict(order), indent=2)
    )
    return spark.read.schema(_INDEX_SCHEMA).parquet(f"{path}/index")


def _compute_stream_offsets(
    staged_docs: DataFrame, scratch: ScratchDirectory
) -> tuple[DataFrame, int]:
    """Return each staged row's stream offset as ``(file, row, start)``, and the total token count."""
    sort_cols = ("doc_id", "text_hash", "file", "row")
    lengths = staged_docs.withColumns(
        {"file": col("_metadata.file_name"), "row": col("_metadata.row_index")}
    ).select(*sort_cols, "n_tokens")
    partitioned, n_tokens = scratch.settle_measured(
        lengths.repartitionByRange(*sort_cols).withColumn(
            "slice", spark_partition_id()
        ),
        F.sum("n_tokens"),
    )
    preceding_tokens = F.sum("tokens").over(Window.orderBy("slice")) - col("tokens")
    partition_offsets = (
        partitioned.groupBy("slice")
        .agg(F.sum("n_tokens").alias("tokens"))
        .select("slice", preceding_tokens.alias("slice_start"))
    )
    running_total = F.sum("n_tokens").over(
        Window.partitionBy("slice").orderBy(*sort_cols)
    )
    start = (col("slice_start") + running_total - col("n_tokens")).alias("start")
    return (
        partitioned.join(partition_offsets, "slice").select("file", "row", start),
        n_tokens or 0,
    )


def _encode_batches(
    batches: Batches, vocabulary: Broadcast, token_type: str, end_id: int
) -> Batches:
    for batch in split_text_batches(batches, "text"):
        ids, offsets = vocabulary.value.encode(batch["text"], special=False)
        ids = np.insert(ids, offsets[1:], end_id).astype(token_type)
        lengths = np.diff(offsets) + 1
        tokens = to_binary_array(ids, lengths_to_offsets(lengths) * ids.itemsize).cast(
            pa.binary()
        )
        batch = batch.drop_columns("text").append_column("n_tokens", pa.array(lengths))
        yield batch.append_column("tokens", tokens)


def _make_bundler(staging_path: str, order: TrainingOrder) -> Callable[..., Batches]:
    def bundle_file(group_key: tuple[pa.Scalar], offset_batches: Batches) -> Batches:
        starts = (
            pa.Table.from_batches(offset_batches).sort_by("row")["start"].to_numpy()
        )
        with storage.open_file(f"{staging_path}/{group_key[0].as_py()}") as source:
            for docs in pq.ParquetFile(source).iter_batches(8192, use_threads=False):
                yield _build_bundles(docs, starts[: len(docs)], order)
                starts = starts[len(docs) :]

    return bundle_file


def _build_bundles(
    docs: pa.RecordBatch, starts: np.ndarray, order: TrainingOrder
) -> pa.RecordBatch:
    """Split documents at sequence boundaries and group the fragments by shard."""
    seq_len = order.sequence_tokens
    ends = starts + docs["n_tokens"].to_numpy()
    counts = (ends - 1) // seq_len - starts // seq_len + 1
    doc_idx = parent_indices(lengths_to_offsets(counts))
    seq_idx = concat_ranges(starts // seq_len, counts)
    positions = np.maximum(starts[doc_idx] - seq_idx * seq_len, 0)
    lengths = np.minimum(ends[doc_idx] - seq_idx * seq_len, seq_len) - positions
    slots = order.permutation.forward(seq_idx)
    fragments = pa.StructArray.from_arrays(
        [slots, positions, lengths, docs["doc_id"].take(doc_idx)],
        ["slot", "position", "length", "doc_id"],
    )
    tokens = to_binary_array(
        flatten_bytes(docs["tokens"])[0],
        lengths_to_offsets(lengths) * order.token_bytes,
    )

    sort_indices = np.argsort(slots, kind="stable")
    shards = slots[sort_indices] // order.shard_sequences
    shard_offsets = run_offsets(shards)
    data, offsets = flatten_bytes(tokens.take(sort_indices))
    codec = pa.Codec("zstd", _ZSTD_LEVEL)
    payloads = np.split(data, offsets[shard_offsets[1:-1]])
    return pa.record_batch(
        {
            "shard": shards[shard_offsets[:-1]],
            "tokens": [codec.compress(payload, asbytes=True) for payload in payloads],
            "fragments": to_list_array(fragments.take(sort_indices), shard_offsets),
        }
    )


def _write_shards(batches: Batches, order: TrainingOrder) -> Batches:
    for batch in rebatch_by_key(batches, "shard"):
        shard_offsets = run_offsets(batch["shard"].to_numpy()).tolist()
        for start, end in zip(shard_offsets, shard_offsets[1:]):
            yield _write_shard(batch[start:end], order)


def _write_shard(bundles: pa.RecordBatch, order: TrainingOrder) -> pa.RecordBatch:
    """Assemble a shard from all its bundles, write it, and return its index rows."""
    shard = bundles["shard"][0].as_py()
    first_slot = shard * order.shard_sequences
    slots = np.arange(
        first_slot, min(first_slot + order.shard_sequences, order.n_sequences)
    )
    sequences = np.full(
        (len(slots), order.sequence_tokens), order.end_token, order.token_type
    )
    for compressed, metadata in zip(bundles["tokens"], bundles["fragments"]):
        slot, position, length = (
            column.to_numpy() for column in metadata.values.flatten()[:3]
        )
        tokens = pa.decompress(
            compressed.as_buffer(), length.sum() * order.token_bytes, "zstd"
        )
        flat_indices = concat_ranges(
            (slot - first_slot) * order.sequence_tokens + position, length
        )
        sequences.put(flat_indices, np.frombuffer(tokens, order.token_type))
    with storage.new_file(order.shard_path(shard)) as file:
        file.write(sequences.reshape(-1))

    fragments = pa.RecordBatch.from_struct_array(bundles["fragments"].flatten())
    fragments = fragments.sort_by([("slot", "ascending"), ("position", "ascending")])
    slot_offsets = run_offsets(fragments["slot"].to_numpy())
    return pa.record_batch(
        {
            "slot": slots,
            "sequence": order.permutation.backward(slots),
            "shard": np.full(len(slots), shard),
            "byte_offset": (slots - first_slot) * order.stride,
            "n_tokens": totals(fragments["length"].to_numpy(), slot_offsets),
            "doc_ids": to_list_array(fragments["doc_id"], slot_offsets),
            "crc32": np.array(
                [zlib.crc32(sequence) for sequence in sequences], np.int64
            ),
        }
    )
