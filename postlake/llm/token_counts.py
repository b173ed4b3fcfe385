"""Exact token counts, with large documents split into overlapping chunks and encoded in parallel.

Adjacent chunks are aligned on a *unit* that both contain at the same offsets, away from the chunk
edges. That boundary provably matches the tokenization of the full text:

- For a SentencePiece BPE model, a unit is a token. A merge across either end of the shared token
  would also have been the best merge in the chunk containing that end, where it did not occur.
- For a Hugging Face tokenizer, a unit is a pre-tokenizer word. The left chunk is split like the
  full text up to that word, the right chunk from that word onward, and no token spans words.

If an overlap contains no such unit (e.g. inside a long run of one character), the document is
rechunked with larger overlaps. In the worst case, retries stop once it fits in a single chunk.
"""

from dataclasses import dataclass
from functools import cached_property, reduce
from itertools import groupby

import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    array_position,
    char_length,
    col,
    count_if,
    every,
    first,
    get,
    isnotnull,
    isnull,
    lit,
    octet_length,
    sha2,
    struct,
    when,
)
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from postlake.llm.arrays import split_text_batches
from postlake.llm.encoding import select_id_and_text
from postlake.llm.tokenizer_files import read_tokenizer_file
from postlake.llm.workers import Batches, map_batches, get_shuffle_partitions
from postlake.operators.joins import join_lookup
from postlake.scratch import ScratchDirectory

# A unit this close to a chunk edge may be part of a truncated special token or word.
_MARGIN_CHARS = 32
_GROWTH_FACTOR = 8

# A unit's start offset, end offset and cumulative token count within its chunk.
TokenSpan = tuple[int, int, int]


@dataclass
class _SentencePieceModel:
    content: bytes

    @cached_property
    def _library(self) -> SentencePieceProcessor:
        return SentencePieceProcessor(model_proto=self.content)

    def count(self, text: str) -> int:
        return len(self._library.encode(text))

    def units(self, text: str) -> tuple[int, list[TokenSpan]]:
        """Return the token count and the non-empty token spans.

        The dummy prefix space and all but the last byte of a byte-fallback character have empty spans.
        """
        spans = self._library.encode_as_offset_mapping(text)["offsets"]
        return len(spans), [
            (*span, n) for n, span in enumerate(spans, 1) if span[0] < span[1]
        ]


@dataclass
class _HuggingFaceModel:
    content: bytes

    @cached_property
    def _library(self) -> Tokenizer:
        tokenizer = Tokenizer.from_buffer(self.content)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    def count(self, text: str) -> int:
        return len(self._library.encode(text, add_special_tokens=False))

    def units(self, text: str) -> tuple[int, list[TokenSpan]]:
        encoding = self._library.encode(text, add_special_tokens=False)
        spans = encoding.offsets
        units = []
        token_start = 0
        for _, tokens in groupby(encoding.word_ids):
            token_end = token_start + len(list(tokens))
            units.append((spans[token_start][0], spans[token_end - 1][1], token_end))
            token_start = token_end
        return len(spans), [unit for unit in units if unit[0] < unit[1]]


def count_tokens(
    docs: DataFrame,
    tokenizer_path: str,
    chunk_chars: int = 32_768,
    overlap_chars: int = 256,
) -> DataFrame:
    """Count tokens in ``(doc_id, text)`` and return ``(doc_id, n_bytes, n_tokens, n_chunks)``.

    ``tokenizer_path`` points to a SentencePiece BPE ``.model`` or a Hugging Face ``.json`` file.
    Counts match encoding the full text with that library, without adding special tokens, for any
    chunk and overlap size. Null text is treated as empty (0 tokens). Each input row produces one
    output row, even with a null or duplicate id. Duplicate texts longer than ``chunk_chars`` are
    encoded only once.
    """
    if not 0 < overlap_chars <= chunk_chars // 2:
        raise ValueError(
            "overlap_chars must be positive and at most half of chunk_chars."
        )
    spark = docs.sparkSession
    model_cls = (
        _SentencePieceModel if tokenizer_path.endswith(".model") else _HuggingFaceModel
    )
    model = spark.sparkContext.broadcast(model_cls(read_tokenizer_file(tokenizer_path)))

    n_bytes = octet_length("text").cast("long")
    is_long = (n_bytes > chunk_chars) & (char_length("text") > chunk_chars)
    texts = select_id_and_text(docs).withColumns(
        {"n_bytes": n_bytes, "digest": when(is_long, sha2("text", 256))}
    )
    scratch = ScratchDirectory(spark, "token-counts")
    schema = "doc_id long, n_bytes long, digest string, n_tokens long"
    short_texts = texts.withColumn("text", when(is_long, "").otherwise(col("text")))
    counts, n_pending = scratch.settle_measured(
        map_batches(short_texts, _count_unchunked_tokens, schema, model=model),
        F.count("digest"),
    )
    results = [
        counts.filter(isnull("digest")).withColumn("n_chunks", lit(1).cast("long"))
    ]

    long_texts = texts.filter(is_long).select("digest", "text")
    while n_pending:
        long_counts, n_pending = scratch.settle_measured(
            _count_chunked_tokens(long_texts, model, chunk_chars, overlap_chars),
            count_if(isnull("n_tokens")),
        )
        results.append(
            join_lookup(counts.drop("n_tokens"), long_counts.dropna(), ["digest"])
        )
        long_texts = long_texts.join(
            long_counts.filter(isnull("n_tokens")), "digest", "left_semi"
        )
        overlap_chars *= _GROWTH_FACTOR
        chunk_chars = max(chunk_chars, 4 * overlap_chars)
    return reduce(DataFrame.unionByName, results).drop("digest")


def _count_chunked_tokens(
    texts: DataFrame, model: Broadcast, size: int, overlap: int
) -> DataFrame:
    """Return ``(digest, n_tokens, n_chunks)``; ``n_tokens`` is null if any chunks fail to align."""
    schema = "digest string, start long, last boolean, text string"
    raw_chunks = map_batches(
        texts, _split_into_chunks, schema, size=size, overlap=overlap
    )
    chunks = raw_chunks.dropDuplicates(["digest", "start"]).repartition(
        get_shuffle_partitions(texts.sparkSession)
    )
    schema = "digest string, seam long, is_left boolean, spans array<long>, tokens array<long>"
    overlap_spans = map_batches(
        chunks, _encode_chunks, schema, model=model, overlap=overlap
    )

    span_struct = struct("spans", "tokens")
    boundaries = overlap_spans.groupBy("digest", "seam").agg(
        first(when(col("is_left"), span_struct), ignorenulls=True).alias("left"),
        first(when(~col("is_left"), span_struct), ignorenulls=True).alias("right"),
    )
    shared_span = get(array_intersect("left.spans", "right.spans"), 0)
    left_count, right_count = (
        get(
            f"{side}.tokens",
            array_position(f"{side}.spans", shared_span).cast("int") - 1,
        )
        for side in ("left", "right")
    )
    # Each chunk contributes its cumulative token count at its right boundary minus that at its left.
    return (
        boundaries.select("digest", (left_count - right_count).alias("gain"))
        .groupBy("digest")
        .agg(
            when(every(isnotnull("gain")), F.sum("gain")).alias("n_tokens"),
            F.count("*").alias("n_chunks"),
        )
    )


def _count_unchunked_tokens(batches: Batches, model: Broadcast) -> Batches:
    for batch in split_text_batches(batches, "text"):
        counts = pa.array(map(model.value.count, batch["text"].to_pylist()), pa.int64())
        yield batch.drop_columns("text").append_column("n_tokens", counts)


def _split_into_chunks(batches: Batches, size: int, overlap: int) -> Batches:
    for batch in split_text_batches(batches, "text"):
        yield pa.RecordBatch.from_pylist(
            [
                {
                    "digest": digest,
                    "start": start,
                    "last": start + size >= len(text),
                    "text": text[start : start + size],
                }
                for digest, text in zip(*batch.to_pydict().values())
                for start in range(0, max(1, len(text) - overlap), size - overlap)
            ]
        )


def _encode_chunks(batches: Batches, model: Broadcast, overlap: int) -> Batches:
    """Emit the units in each chunk's overlaps, keyed by the overlap's start offset (``seam``)."""
    list_type = pa.list_(pa.int64())
    fields = {"digest": pa.string(), "seam": pa.int64(), "is_left": pa.bool_()}
    row_type = pa.struct(fields | {"spans": list_type, "tokens": list_type})
    for batch in split_text_batches(batches, "text"):
        rows = []
        for digest, start, is_last, text in zip(*batch.to_pydict().values()):
            n_tokens, units = model.value.units(text)
            if start:
                rows.append(
                    (
                        digest,
                        start,
                        False,
                        *_spans_in_overlap(units[:overlap], 0, overlap),
                    )
                )
            if is_last:
                # Add a sentinel end-of-text boundary that always aligns, with 0 tokens on its right.
                rows += [
                    (digest, -1, True, [0], [n_tokens]),
                    (digest, -1, False, [0], [0]),
                ]
            else:
                tail = len(text) - overlap
                rows.append(
                    (
                        digest,
                        start + tail,
                        True,
                        *_spans_in_overlap(units[-overlap:], tail, overlap),
                    )
                )
        yield pa.RecordBatch.from_struct_array(pa.array(rows, row_type))


def _spans_in_overlap(
    units: list[TokenSpan], offset: int, overlap: int
) -> tuple[list[int], list[int]]:
    """Return integer-encoded spans and cumulative token counts of units within the overlap margins."""
    low = offset + _MARGIN_CHARS
    high = offset + overlap - _MARGIN_CHARS
    interior_units = [unit for unit in units if low <= unit[0] and unit[1] <= high]
    spans = [
        (start - offset) * overlap + end - offset for start, end, _ in interior_units
    ]
    return spans, [n_tokens for _, _, n_tokens in interior_units]
