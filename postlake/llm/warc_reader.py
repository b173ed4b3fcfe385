"""Splittable reader for gzipped WARC archives that needs no index.

Each task scans a byte range for the gzip magic number and accepts a candidate that decompresses to
complete records with valid headers and a correct checksum. A task owns the gzip members that start
in its range, and reads past the end of the range to finish the last one.

A payload may itself be an archive, whose nested members gzip then stores verbatim. A stored block
holds at most 65,535 bytes, so a candidate is confirmed as top-level once contiguous members extend
beyond that length or to the end of the file. Otherwise, the task rescans from an earlier offset.
"""

import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lit, sequence
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from postlake.llm import storage
from postlake.llm.arrays import SLICE_BYTES
from postlake.llm.warc_records import GZIP_WBITS, Record, parse_records, sha1_base32
from postlake.llm.workers import Batches, map_batches

# The record type assigned to a corrupt byte range with no readable record.
DAMAGED = "damaged"

_RECORD_SCHEMA = """
    path string, offset long, stored_bytes long, record_type string, target_uri string,
    headers map<string, string>, http_headers map<string, string>,
    payload binary, payload_digest string
"""
_GZIP_MAGIC = b"\x1f\x8b\x08"
_MAX_STORED_BYTES = 65_535
_WINDOW_BYTES = 2**20


def read_warc(
    spark: SparkSession, path: str, range_bytes: int | None = None
) -> DataFrame:
    """Read the ``.warc.gz`` files at ``path``, which may be a file, directory or glob pattern.

    Returns one row per record: the file ``path``, the ``offset`` and ``stored_bytes`` of its gzip
    member, ``record_type``, ``target_uri``, ``headers`` and ``http_headers`` keyed by lowercase
    name, ``payload``, and the payload's Base32 SHA-1. For revisit records, ``payload_digest`` is
    the digest declared in the header.

    Each corrupt byte range produces a row of type 'damaged', and reading resumes after it. Empty
    files and directories produce no rows. Results do not depend on ``range_bytes``, which defaults
    to a quarter of ``spark.sql.files.maxPartitionBytes`` because data expands when decompressed.
    """
    if range_bytes is None:
        range_bytes = (
            spark._jsparkSession.sessionState().conf().filesMaxPartitionBytes() // 4
        )
    if range_bytes < 1:
        raise ValueError("range_bytes must be positive.")
    listing = (
        spark.read.format("binaryFile").option("pathGlobFilter", "*.warc.gz").load(path)
    )
    files = listing.select("path", "length").where(col("length") > 0)
    starts = sequence(lit(0), col("length") - 1, lit(range_bytes))
    ranges = files.select("path", explode(starts).alias("start"))
    n_partitions = 1 + (files.agg(F.sum("length")).first()[0] or 0) // range_bytes
    row_type = to_arrow_type(StructType.fromDDL(_RECORD_SCHEMA))
    ranges = ranges.repartition(n_partitions)
    return map_batches(
        ranges, _read, _RECORD_SCHEMA, size=range_bytes, row_type=row_type
    )


@dataclass(frozen=True)
class GzipMember:
    """A gzip member and its records, or a corrupt byte range with no records."""

    start: int
    end: int
    records: list[Record]


class WarcArchive:
    """A gzipped WARC file that can be read from any byte offset."""

    def __init__(self, file: pa.NativeFile) -> None:
        self._file, self._size = file, file.size()
        self._window_start, self._window = 0, b""

    def members_in(self, start: int, end: int) -> Iterator[GzipMember]:
        """Yield the members that start in the range, plus any corrupt range following each one."""
        position = self._genuine_start(start, end)
        is_owned = start == 0
        while position < self._size and (is_owned or position < end):
            member = self._member_at(position)
            if member and member.start >= end:
                return
            if member:
                is_owned = member.start >= start
            else:
                member = GzipMember(
                    position, self._next_candidate(position + 1, self._size), []
                )
            if is_owned:
                yield member
            position = member.end

    def _genuine_start(self, start: int, end: int) -> int:
        """Find an offset from which a sequential read reaches every member in the range."""
        lookback = 0
        while lookback < start:
            candidate = self._next_candidate(start - lookback, end)
            if candidate == self._size or self._is_genuine(candidate):
                return candidate
            lookback = 2 * (lookback + _MAX_STORED_BYTES)
        return 0

    def _is_genuine(self, candidate: int) -> bool:
        position = candidate
        while position < self._size and position - candidate <= _MAX_STORED_BYTES:
            member = self._member_at(position)
            if not member:
                return False
            position = member.end
        return True

    def _next_candidate(self, position: int, limit: int) -> int:
        """Return the next valid member's offset, or the file size if none starts before ``limit``."""
        while position < min(limit, self._size):
            chunk = self._read(position, 2**14 + len(_GZIP_MAGIC) - 1)
            magic_idx = chunk.find(_GZIP_MAGIC)
            if (
                magic_idx >= 0
                and position + magic_idx < limit
                and self._member_at(position + magic_idx)
            ):
                return position + magic_idx
            position += magic_idx + 1 if magic_idx >= 0 else 2**14
        return self._size

    def _member_at(self, start: int) -> GzipMember | None:
        decompressor = zlib.decompressobj(GZIP_WBITS)
        content = bytearray()
        position, read_size = start, 4096
        while not decompressor.eof:
            chunk = self._read(position, read_size)
            try:
                content += decompressor.decompress(chunk)
            except zlib.error:
                return None
            if not chunk or not b"WARC/".startswith(content[:5]):
                return None
            position = position + len(chunk)
            read_size = min(2 * read_size, _WINDOW_BYTES)
        records = parse_records(bytes(content))
        return (
            GzipMember(start, position - len(decompressor.unused_data), records)
            if records
            else None
        )

    def _read(self, position: int, length: int) -> bytes:
        offset = position - self._window_start
        length = min(length, self._size - position)
        if offset < 0 or offset + length > len(self._window):
            self._window_start, offset = position, 0
            self._window = self._file.read_at(_WINDOW_BYTES, position)
        return self._window[offset : offset + length]


def _read(batches: Batches, size: int, row_type: pa.StructType) -> Batches:
    rows, buffered_bytes = [], 0
    for path, start in (row.values() for batch in batches for row in batch.to_pylist()):
        with storage.open_file(path) as file:
            for member in WarcArchive(file).members_in(start, start + size):
                location = (path, member.start, member.end - member.start)
                rows += [
                    (*location, *_record_to_row(record))
                    for record in member.records or [None]
                ]
                buffered_bytes += sum(
                    1024 + len(record.block) for record in member.records
                )
                if buffered_bytes >= SLICE_BYTES:
                    yield pa.RecordBatch.from_struct_array(pa.array(rows, row_type))
                    rows, buffered_bytes = [], 0
    if rows:
        yield pa.RecordBatch.from_struct_array(pa.array(rows, row_type))


def _record_to_row(record: Record | None) -> tuple:
    if record is None:
        return DAMAGED, None, None, None, None, None
    headers, (http_headers, payload) = record.headers, record.http_parts()
    if headers["warc-type"] == "revisit":
        digest = (
            headers.get("warc-payload-digest", "").partition(":")[2].upper() or None
        )
    else:
        digest = sha1_base32(payload)
    uri = headers.get("warc-target-uri")
    return headers["warc-type"], uri, headers, http_headers, payload, digest
