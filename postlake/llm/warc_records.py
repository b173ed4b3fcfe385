"""Parse and serialise individual WARC 1.1 records (ISO 28500)."""

import base64
import hashlib
import re
import zlib
from collections.abc import Mapping
from dataclasses import dataclass

# The zlib wbits value for a single gzip member.
GZIP_WBITS = 31

_VERSION_LINE = re.compile(rb"WARC/\d+\.\d+\r\n")
_BLANK_LINE = b"\r\n\r\n"
_HEADER_CONTINUATION = re.compile(r"\r\n[ \t]+")


@dataclass(frozen=True)
class Record:
    """A WARC record's headers, keyed by lowercase name, and its content block."""

    headers: dict[str, str]
    block: bytes

    def http_parts(self) -> tuple[dict[str, str], bytes]:
        """Return the HTTP headers and payload. For non-HTTP records, the payload is the whole block."""
        if not self.headers.get("content-type", "").startswith("application/http"):
            return {}, self.block
        raw_headers, _, payload = self.block.partition(_BLANK_LINE)
        return _parse_headers(raw_headers), payload


def sha1_base32(content: bytes) -> str:
    """Return the Base32-encoded SHA-1 digest used in WARC files."""
    return base64.b32encode(hashlib.sha1(content).digest()).decode()


def gzipped_record(headers: Mapping[str, object], block: bytes, level: int) -> bytes:
    """Serialise a record as a standalone gzip member, omitting headers whose value is None."""
    fields = "".join(
        f"{name}: {value}\r\n" for name, value in headers.items() if value is not None
    )
    raw_headers = f"WARC/1.1\r\n{fields}Content-Length: {len(block)}".encode()
    return zlib.compress(
        b"".join([raw_headers, _BLANK_LINE, block, _BLANK_LINE]), level, GZIP_WBITS
    )


def parse_records(content: bytes) -> list[Record]:
    """Parse ``content`` into records, returning an empty list if any part of it is malformed."""
    records, position = [], 0
    while position < len(content):
        header_end = content.find(_BLANK_LINE, position)
        if header_end < 0 or not _VERSION_LINE.match(content, position):
            return []
        headers = _parse_headers(content[position:header_end])
        length = headers.get("content-length", "")
        if "warc-type" not in headers or not (length.isdecimal() and len(length) < 20):
            return []
        start = header_end + len(_BLANK_LINE)
        end = start + int(length)
        if not content.startswith(_BLANK_LINE, min(end, len(content))):
            return []
        records.append(Record(headers, content[start:end]))
        position = end + len(_BLANK_LINE)
    return records


def _parse_headers(raw_headers: bytes) -> dict[str, str]:
    """Parse the header fields after the first line, keeping the last value of duplicate fields."""
    lines = _HEADER_CONTINUATION.sub(" ", raw_headers.decode(errors="replace")).split(
        "\r\n"
    )[1:]
    parts = (line.partition(":") for line in lines)
    return {name.lower(): value.strip(" \t") for name, _, value in parts}
