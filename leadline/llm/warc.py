"""Serialize and parse WARC 1.1 records and their CDXJ index lines, and resolve file locations."""

import json
import re
import zlib
from collections.abc import Mapping
from urllib.parse import quote

from pyarrow.fs import FileSystem

GZIP_WINDOW_BITS = 16 + zlib.MAX_WBITS
PAGE_ID_FIELD = "WARC-Page-ID"

_GZIP_MAGIC = b"\x1f\x8b"
_BLANK_LINE = b"\r\n\r\n"
_URL_PATTERN = re.compile(r"https?://(?:www\.)?([^/?#:]+)([^#]*)")
_BASE32_HEX_ALPHABET = "0123456789ABCDEFGHIJKLMNOPQRSTUV"
_BASE32_ALPHABET = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"


def locate(location: str) -> tuple[FileSystem, str]:
    """Resolve a Spark-style path or URI to a PyArrow file system and path."""
    uri = (
        f"file:{location}"
        if location.startswith("/")
        else re.sub(r"^s3[an]:", "s3:", location)
    )
    return FileSystem.from_uri(quote(uri, safe="/:@"))


def sha1_base32(payload: str) -> str:
    """Return SQL for WARC's Base32 SHA-1 digest. Every 10 hex digits map to 8 Base32 digits."""
    chunk = "lpad(conv(substring(hex, 10 * n + 1, 10), 16, 32), 8, '0')"
    digits = f"array_join(transform(array_repeat(sha1({payload}), 4), (hex, n) -> {chunk}), '')"
    return f"translate({digits}, '{_BASE32_HEX_ALPHABET}', '{_BASE32_ALPHABET}')"


def serialize_record(
    fields: Mapping[str, object], block: bytes, compression_level: int
) -> bytes:
    """Serialize a record as a standalone gzip member, omitting fields whose value is ``None``."""
    lines = (f"{name}: {value}" for name, value in fields.items() if value is not None)
    header = "\r\n".join(["WARC/1.1", *lines, f"Content-Length: {len(block)}"]).encode()
    return zlib.compress(
        _BLANK_LINE.join([header, block, b""]), compression_level, GZIP_WINDOW_BITS
    )


def parse_record(data: bytes) -> tuple[dict[str, str], bytes]:
    """Return a record's fields, keyed by lowercase name, and its payload without HTTP headers."""
    if data.startswith(_GZIP_MAGIC):
        data = zlib.decompress(data, GZIP_WINDOW_BITS)
    header, _, body = data.partition(_BLANK_LINE)
    version, *lines = re.sub(r"\r\n[ \t]+", " ", header.decode(errors="replace")).split(
        "\r\n"
    )
    split_lines = (line.partition(":") for line in lines)
    fields = {name.lower(): value.strip() for name, _, value in split_lines}
    length = int(fields.get("content-length", -1))
    if not version.startswith("WARC/") or not 0 <= length <= len(body):
        raise ValueError("the bytes are not a whole WARC record")
    if fields.get("content-type", "").startswith("application/http"):
        return fields, body[:length].partition(_BLANK_LINE)[2]
    return fields, body[:length]


def format_index_line(url: str, timestamp: str, **fields: object) -> str:
    """Format a CDXJ line that sorts by reversed hostname, path and timestamp."""
    parts = _URL_PATTERN.match(url.lower())
    key = (
        f"{','.join(reversed(parts[1].split('.')))}){parts[2] or '/'}"
        if parts
        else quote(url)
    )
    return f"{key} {timestamp} {json.dumps({'url': url, **fields})}\n"


def read_index_line(line: bytes) -> dict:
    """Parse a CDXJ line into its JSON fields plus ``timestamp``."""
    _, timestamp, fields = line.split(b" ", 2)
    return {**json.loads(fields), "timestamp": timestamp.decode()}
