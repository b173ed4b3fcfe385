"""Write pages to WARC archives with payload deduplication."""

import re
import uuid
from datetime import UTC, datetime
from itertools import chain

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    isnotnull,
    lit,
    make_valid_utf8,
    octet_length,
    sha2,
    unhex,
    when,
)

from postlake.llm import storage
from postlake.llm.arrays import split_text_batches
from postlake.llm.warc_records import gzipped_record, sha1_base32
from postlake.llm.workers import Batches, map_batches
from postlake.operators.joins import MAX_BROADCAST_KEYS, broadcast_if_small, join_lookup
from postlake.scratch import ScratchDirectory
from postlake.sources import filesystem

# Custom WARC headers, which other readers ignore.
PAGE_ID = "Page-ID"
REFERS_TO_PAGE_ID = "Refers-To-Page-ID"

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_HEAD = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
_INVALID_URI_CHARS = re.compile(r"[\x00-\x20\x7f]")


def write_warc(
    pages: DataFrame,
    path: str,
    min_revisit_bytes: int = 0,
    captured_at: datetime | None = None,
    compression_level: int = 4,
) -> int:
    """Write one WARC record per ``(page_id, url, html)`` row to the new directory ``path``.

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the lowest
    id becomes a response record, and the rest become revisit records that reference it. Each task
    writes one ``.warc.gz`` file, and ``_SUCCESS`` marks the output as complete. Returns the number
    of records written.

    The payload is the untruncated HTML in UTF-8, with null treated as empty. A null or empty URL is
    written as ``about:blank``, and spaces and control characters in URLs are percent-encoded.
    Duplicates of a response row are also written as responses. A row with a null id is always a
    response and is never referenced by a revisit.
    """
    spark = pages.sparkSession
    path = storage.create_folder(spark, path)
    payload = coalesce(col("html").cast("binary"), lit(b""))
    can_deduplicate = (octet_length(payload) >= min_revisit_bytes) & isnotnull(
        "page_id"
    )
    hashed_pages = pages.select(
        col("page_id").cast("long"),
        make_valid_utf8(col("url").cast("string")).alias("url"),
        payload.alias("payload"),
        when(can_deduplicate, unhex(sha2(payload, 256))).alias("content"),
    )
    with ScratchDirectory(spark, "payloads") as scratch:
        originals, n_originals = scratch.settle_counted(
            hashed_pages.groupBy("content")
            .agg(
                F.min("page_id").alias("original_id"), F.max("page_id").alias("last_id")
            )
            .filter(col("original_id") < col("last_id"))
            .drop("last_id")
        )
        originals = broadcast_if_small(originals, n_originals, MAX_BROADCAST_KEYS // 2)
        record_counts = map_batches(
            join_lookup(hashed_pages, originals, ["content"], "left").drop("content"),
            _write_archive,
            "records long",
            folder=path,
            date=f"{(captured_at or datetime.now(UTC)).astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}",
            level=compression_level,
        )
        n_records = record_counts.agg(F.sum("records")).first()[0] or 0
    filesystem.write_text(spark, f"{path}/_SUCCESS", "")
    return n_records


def _write_archive(batches: Batches, folder: str, date: str, level: int) -> Batches:
    pages = (
        page
        for batch in split_text_batches(batches, "payload")
        for page in batch.to_pylist()
    )
    if first_page := next(pages, None):
        file_name = f"part-{TaskContext.get().partitionId():06d}.warc.gz"
        n_records = 0
        with storage.new_file(f"{folder}/{file_name}") as file:
            for page in chain([first_page], pages):
                file.write(_record(**page, date=date, level=level))
                n_records += 1
        yield pa.record_batch({"records": [n_records]})


def _record(
    page_id: int | None,
    url: str | None,
    payload: bytes,
    original_id: int | None,
    date: str,
    level: int,
) -> bytes:
    digest = sha1_base32(payload)
    is_revisit = original_id not in (None, page_id)
    headers = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": _record_id(page_id, digest),
        "WARC-Date": date,
        "WARC-Target-URI": _INVALID_URI_CHARS.sub(
            lambda m: f"%{ord(m[0]):02X}", url or "about:blank"
        ),
        "WARC-Payload-Digest": f"sha1:{digest}",
        "Content-Type": "application/http; msgtype=response",
        PAGE_ID: page_id,
    }
    if is_revisit:
        headers["WARC-Profile"] = _REVISIT_PROFILE
        headers["WARC-Refers-To"] = _record_id(original_id, digest)
        headers[REFERS_TO_PAGE_ID] = original_id
    block = _HTTP_HEAD % len(payload) + (b"" if is_revisit else payload)
    return gzipped_record(headers, block, level)


def _record_id(page_id: int | None, digest: str) -> str:
    """Build a deterministic record id, so a revisit can reference its response without a lookup."""
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{page_id} {digest}').urn}>"
