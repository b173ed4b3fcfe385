"""Tests for WARC writes and byte-range reads, including deliberately corrupted archives."""

import gzip
import random
from datetime import UTC, datetime
from itertools import accumulate

import pyarrow as pa
import pytest

from postlake.llm.warc_reader import WarcArchive, read_warc
from postlake.llm.warc_records import gzipped_record
from postlake.llm.warc_writer import write_warc
from tests.llm.corpora import EDGE_CASE_TEXTS, make_pages_df, generate_text
from tests.support import in_order, collect_sorted_rows


def member(block, level=6):
    return gzipped_record({"WARC-Type": "resource"}, block, level)


def read_in_ranges(content, range_bytes):
    return [
        (gz_member.start, gz_member.end, [record.block for record in gz_member.records])
        for start in range(0, len(content), range_bytes)
        for gz_member in WarcArchive(pa.BufferReader(content)).members_in(
            start, start + range_bytes
        )
    ]


@pytest.mark.parametrize("size", [1, 2, 3, 50, 77, 10**6])
def test_each_record_is_read_exactly_once_for_any_range_size(size):
    blocks = [
        b"",
        b"\x1f\x8b\x08" * 9,
        gzip.compress(b"zip"),
        member(b"inner"),
        b"\r\n\r\n",
        b"x",
    ]
    members = [member(block, level=0) for block in blocks]
    offsets = [0, *accumulate(map(len, members))]
    expected = [
        (start, end, [block]) for start, end, block in zip(offsets, offsets[1:], blocks)
    ]
    assert read_in_ranges(b"".join(members), size) == expected


@pytest.mark.parametrize("size", [9_001, 70_000, 250_000])
def test_nested_archive_records_are_not_read_as_top_level_records(size):
    rng = random.Random(1)
    nested_archive = b"".join(member(rng.randbytes(900)) for _ in range(300))
    blocks = [
        *(rng.randbytes(3000) for _ in range(60)),
        nested_archive,
        b"after",
        nested_archive,
    ]
    actual = read_in_ranges(b"".join(member(block, level=0) for block in blocks), size)
    assert [block for _, _, (block,) in actual] == blocks


@pytest.mark.parametrize("size", [1, 13, 100, 10**6])
def test_corruption_is_reported_once_and_reading_continues(size):
    wrong_length = gzip.compress(
        b"WARC/1.1\r\nWARC-Type: x\r\nContent-Length: 9\r\n\r\nab\r\n\r\n"
    )
    wrong_checksum = member(b"flipped", level=0).replace(b"flipped", b"flopped")
    parts = [
        b"junk",
        member(b"a"),
        wrong_checksum,
        member(b"b"),
        wrong_length,
        member(b"c"),
    ]
    parts.append(member(b"cut off")[:-9])
    offsets = [0, *accumulate(map(len, parts))]
    blocks = [[], [b"a"], [], [b"b"], [], [b"c"], []]
    assert read_in_ranges(b"".join(parts), size) == list(
        zip(offsets, offsets[1:], blocks)
    )


def test_edge_case_pages_round_trip_and_payloads_are_deduplicated(spark, tmp_path):
    rng = random.Random(2)
    path = str(tmp_path / "it's 100% odd")
    payloads = [
        *EDGE_CASE_TEXTS,
        generate_text(rng, 100_000),
        *["<p>a much copied page"] * 20,
        "one",
    ]
    rows = [(n, f"http://example.org/{n}", html) for n, html in enumerate(payloads)]
    rows += [rows[13], rows[14], (None, "http://example.org/", payloads[13])]
    pages_df = make_pages_df(spark, rows).repartition(3)
    assert write_warc(pages_df, path, min_revisit_bytes=4) == len(rows)

    expected = [
        (
            ("revisit", url, b"", "13")
            if page_id in range(14, 33)
            else ("response", url, (html or "").encode(), None)
        )
        for page_id, url, html in rows
    ]
    unsplit_df = read_warc(spark, path)
    split_df = read_warc(spark, path, range_bytes=9000)
    columns = ("record_type", "target_uri", "payload", "headers.refers-to-page-id")
    assert (
        collect_sorted_rows(unsplit_df, *columns)
        == collect_sorted_rows(split_df, *columns)
        == in_order(expected)
    )
    referenced_ids = set(
        collect_sorted_rows(
            unsplit_df.filter("record_type = 'revisit'"), "headers.warc-refers-to"
        )
    )
    original_df = unsplit_df.filter("headers['page-id'] = 13")
    assert referenced_ids == set(
        collect_sorted_rows(original_df, "headers.warc-record-id")
    )


def test_written_records_conform_to_warc_spec(spark, tmp_path):
    pages_df = make_pages_df(
        spark, [(1, "http://example.org/a b\r\nX: y", "é"), (2, None, None)]
    )
    captured_at = datetime(2020, 1, 2, tzinfo=UTC)
    write_warc(pages_df.coalesce(1), str(tmp_path / "out"), captured_at=captured_at)
    (archive,) = (tmp_path / "out").glob("*.warc.gz")
    first, second = (
        gzip.decompress(archive.read_bytes()).decode().split("WARC/1.1\r\n")[1:]
    )
    assert first.startswith("WARC-Type: response\r\nWARC-Record-ID: <urn:uuid:")
    assert "WARC-Date: 2020-01-02T00:00:00Z\r\n" in first
    assert "WARC-Target-URI: http://example.org/a%20b%0D%0AX:%20y\r\n" in first
    assert "Content-Length: 80\r\n\r\nHTTP/1.1 200 OK\r\n" in first
    assert first.endswith("Content-Length: 2\r\n\r\né\r\n\r\n")
    assert "WARC-Target-URI: about:blank\r\n" in second
    assert "WARC-Payload-Digest: sha1:3I42H3S6NNFQ2MSVX7XZKYAYSCX5QBYJ\r\n" in second
    with pytest.raises(FileExistsError):
        write_warc(pages_df, str(tmp_path / "out"))


def test_reads_third_party_archives(spark, tmp_path):
    header = b"WARC/1.0\r\nwarc-type:warcinfo\r\nNote: a\r\n\tb\r\nCONTENT-LENGTH: 2"
    record = header + b"\r\n\r\nhi\r\n\r\n"
    (tmp_path / "two.warc.gz").write_bytes(gzip.compress(2 * record) + b"junk")
    (tmp_path / "empty.warc.gz").touch()
    (tmp_path / "notes.txt").write_text("no archive")
    assert collect_sorted_rows(
        read_warc(spark, str(tmp_path)), "record_type", "headers.note", "payload"
    ) == [
        ("damaged", None, None),
        *[("warcinfo", "a b", b"hi")] * 2,
    ]
