"""Encode documents to token IDs and decode them with byte-level BPE. No shuffle is required."""

from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from postlake.llm.arrays import (
    SLICE_BYTES,
    to_list_array,
    lengths_to_offsets,
    slices,
    split_text_batches,
)
from postlake.llm.byte_bpe import ByteBpe
from postlake.llm.tokenizer_files import read_tokenizer_file
from postlake.llm.workers import Batches, map_batches, sanitise_text


def broadcast_vocabulary(spark: SparkSession, tokenizer_path: str) -> Broadcast:
    """Load a ``ByteBpe`` from ``tokenizer_path`` and broadcast it to the executors."""
    return spark.sparkContext.broadcast(
        _load_vocabulary(read_tokenizer_file(tokenizer_path))
    )


def select_id_and_text(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` as a long and the sanitised ``text``, as the batch functions expect."""
    return docs.select(col("doc_id").cast("long"), sanitise_text("text").alias("text"))


def encode_documents(
    docs: DataFrame, tokenizer_path: str, special: bool = True
) -> DataFrame:
    """Encode ``(doc_id, text)`` as ``(doc_id, token_ids)``, one output row per input row.

    Token IDs match the tokenizers library's output for ``tokenizer_path``; no extra tokens are
    added. Special token strings map to their IDs unless ``special`` is false. Null or empty text
    produces no tokens, and long text is never truncated. Null and duplicate ``doc_id`` values are
    passed through.
    """
    vocabulary = broadcast_vocabulary(docs.sparkSession, tokenizer_path)
    schema = "doc_id long, token_ids array<int>"
    return map_batches(
        select_id_and_text(docs),
        _encode_batches,
        schema,
        vocabulary=vocabulary,
        special=special,
    )


def decode_documents(encoded: DataFrame, tokenizer_path: str) -> DataFrame:
    """Decode ``(doc_id, token_ids)`` as ``(doc_id, token_ids, text)``, one row per input row.

    Special tokens are kept in the text. A null or empty list decodes to an empty string, null and
    unknown token IDs are skipped, and incomplete UTF-8 sequences become U+FFFD.
    """
    vocabulary = broadcast_vocabulary(encoded.sparkSession, tokenizer_path)
    inputs = encoded.select(
        col("doc_id").cast("long"), col("token_ids").cast("array<int>")
    )
    schema = "doc_id long, token_ids array<int>, text string"
    return map_batches(inputs, _decode_batches, schema, vocabulary=vocabulary)


def count_training_tokens(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Count the training tokens of each ``(doc_id, text)`` row, returning ``(doc_id, n_tokens)``.

    The count includes one end-of-document token. Special token strings are treated as plain text.
    """
    vocabulary = broadcast_vocabulary(docs.sparkSession, tokenizer_path)
    schema = "doc_id long, n_tokens long"
    return map_batches(
        select_id_and_text(docs), _count_batch_tokens, schema, vocabulary=vocabulary
    )


@lru_cache(maxsize=2)
def _load_vocabulary(file_content: bytes) -> ByteBpe:
    return ByteBpe(file_content)


def _encode_batches(batches: Batches, vocabulary: Broadcast, special: bool) -> Batches:
    for batch in split_text_batches(batches, "text"):
        token_ids = to_list_array(*vocabulary.value.encode(batch["text"], special))
        yield pa.record_batch({"doc_id": batch["doc_id"], "token_ids": token_ids})


def _decode_batches(batches: Batches, vocabulary: Broadcast) -> Batches:
    for batch in batches:
        lengths = pc.list_value_length(batch["token_ids"]).fill_null(0).to_numpy()
        for row_slice in slices(lengths, SLICE_BYTES // 4):
            ids = batch["token_ids"][row_slice].flatten().fill_null(-1).to_numpy()
            texts = vocabulary.value.decode(ids, lengths_to_offsets(lengths[row_slice]))
            yield batch[row_slice].append_column("text", texts)


def _count_batch_tokens(batches: Batches, vocabulary: Broadcast) -> Batches:
    for batch in split_text_batches(batches, "text"):
        _, offsets = vocabulary.value.encode(batch["text"], special=False)
        yield pa.record_batch(
            {"doc_id": batch["doc_id"], "n_tokens": np.diff(offsets) + 1}
        )
