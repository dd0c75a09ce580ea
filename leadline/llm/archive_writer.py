"""Write web pages to ZIP-packaged web archives (WACZ), deduplicating identical payloads."""

import hashlib
import json
import uuid
import zipfile
from collections.abc import Iterator
from dataclasses import dataclass
from datetime import datetime
from itertools import chain
from posixpath import basename, dirname
from string import punctuation
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from leadline.functions.sql import exprs
from leadline.llm import warc
from leadline.llm.corpus import Columns, map_batches
from leadline.operators.joins import lookup
from leadline.session import checkpoint
from leadline.storage.files import HadoopFolder

_ARCHIVE_NAME = "data.warc.gz"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_HEADER_TEMPLATE = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
_ROWS_PER_BATCH = 256
# Pages are shuffled only if the table of duplicate payloads is too large to broadcast.
_BROADCAST_BYTES, _ROW_BYTES = 64 << 20, 128


@dataclass(frozen=True)
class PackageConfig:
    """Capture time (UTC), minimum payload size to deduplicate, package limits and gzip level."""

    captured_at: datetime = datetime(1980, 1, 1)
    min_revisit_bytes: int = 0
    package_bytes: int = 1 << 30
    package_records: int = 200_000
    gzip_level: int = 1


def write_packages(
    pages: DataFrame, folder: str, config: PackageConfig = PackageConfig()
) -> DataFrame:
    """Write one record per ``page_id``, ``url`` and ``html`` row and return the package manifest.

    Among pages with identical payloads, the one with the lowest ID is written as a response record
    and the rest as revisit records. Rows tied on that ID are all responses, and null IDs sort last.
    Null HTML is written as an empty payload, and long HTML is never truncated. A null or empty URL
    becomes ``about:blank``. Other columns are ignored.

    Each task attempt writes its own files, and only files from successful attempts are listed in
    the manifest. The manifest is also saved as the Parquet table ``manifest`` in ``folder``; the
    write fails if that table already exists. Empty input produces an empty manifest.
    """
    root = HadoopFolder(pages.sparkSession, folder).path

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        rows = (
            row
            for batch in batches
            for offset in range(0, len(batch), _ROWS_PER_BATCH)
            for row in batch.slice(offset, _ROWS_PER_BATCH).to_pylist()
        )
        for first_row in rows:
            path = f"{root}/{uuid.uuid4().hex}.wacz"
            yield [path], [_write_package(path, chain([first_row], rows), config)]

    records = _mark_duplicate_payloads(pages, config.min_revisit_bytes)
    map_batches(records, "path STRING, records BIGINT", write_partition).write.parquet(
        f"{root}/manifest"
    )
    return pages.sparkSession.read.parquet(f"{root}/manifest")


def _mark_duplicate_payloads(pages: DataFrame, min_bytes: int) -> DataFrame:
    """Return each page with its payload digest and, for duplicates, the ``original`` page."""
    captures = pages.selectExpr(
        "bigint(page_id) AS page_id",
        "make_valid_utf8(coalesce(nullif(string(url), ''), 'about:blank')) AS url",
        "CAST(coalesce(html, '') AS BINARY) AS payload",
    ).selectExpr("*", "unhex(sha2(payload, 256)) AS content")
    first_page = "min(struct(page_id IS NULL AS unnamed, page_id, url)) AS first"
    duplicates = checkpoint(
        captures.filter(f"length(payload) >= {min_bytes}")
        .groupBy("content")
        .agg(*exprs(first_page, "count(*) AS n"))
        .filter("n > 1")
        .drop("n")
    )
    estimated_bytes = (
        duplicates.selectExpr(f"sum(octet_length(first.url) + {_ROW_BYTES})").first()[0]
        or 0
    )
    if estimated_bytes <= _BROADCAST_BYTES:
        joined = captures.join(broadcast(duplicates), "content", "left")
    else:
        joined = lookup(captures, duplicates, ["content"])
    return joined.selectExpr(
        *captures.columns,
        f"concat('sha1:', {warc.sha1_base32('payload')}) AS digest",
        "if(first.page_id <=> page_id, NULL, first) AS original",
    )


def _write_package(path: str, rows: Iterator[dict], config: PackageConfig) -> int:
    """Write rows until the package reaches its size or record limit, and return the count."""
    filesystem, fs_path = warc.locate(path)
    filesystem.create_dir(dirname(fs_path))
    timestamp = f"{config.captured_at:%Y%m%d%H%M%S}"
    index_lines = []
    size = 0
    hasher = hashlib.sha256()
    with (
        filesystem.open_output_stream(fs_path, buffer_size=1 << 20) as file,
        zipfile.ZipFile(file, "w") as package,
    ):
        with package.open(f"archive/{_ARCHIVE_NAME}", "w", force_zip64=True) as archive:
            for row in rows:
                url = _escape_url(row["url"])
                record = _serialize_record(row, url, config)
                location = {
                    "filename": _ARCHIVE_NAME,
                    "offset": size,
                    "length": len(record),
                }
                mime = "warc/revisit" if row["original"] else "text/html"
                metadata = {"mime": mime, "status": 200, "digest": row["digest"]}
                index_lines.append(
                    warc.format_index_line(url, timestamp, **metadata, **location)
                )
                size += archive.write(record)
                hasher.update(record)
                if (
                    size >= config.package_bytes
                    or len(index_lines) >= config.package_records
                ):
                    break
        index = "".join(sorted(index_lines)).encode()
        package.writestr("indexes/index.cdxj", index, zipfile.ZIP_DEFLATED)
        resources = [
            _resource_descriptor(f"archive/{_ARCHIVE_NAME}", size, hasher.hexdigest()),
            _resource_descriptor(
                "indexes/index.cdxj", len(index), hashlib.sha256(index).hexdigest()
            ),
        ]
        descriptor = {
            "profile": "data-package",
            "wacz_version": "1.1.1",
            "resources": resources,
        }
        package.writestr("datapackage.json", json.dumps(descriptor))
    return len(index_lines)


def _serialize_record(row: dict, url: str, config: PackageConfig) -> bytes:
    original = row["original"]
    date = f"{config.captured_at:%Y-%m-%dT%H:%M:%SZ}"
    warc_headers = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": _record_id(row, row["content"], date),
        "WARC-Date": date,
        "WARC-Target-URI": url,
        warc.PAGE_ID_FIELD: row["page_id"],
        "WARC-Payload-Digest": row["digest"],
        "Content-Type": "application/http; msgtype=response",
    }
    http_header = _HTTP_HEADER_TEMPLATE % len(row["payload"])
    if not original:
        return warc.serialize_record(
            warc_headers, http_header + row["payload"], config.gzip_level
        )
    warc_headers |= {
        "WARC-Profile": _REVISIT_PROFILE,
        "WARC-Refers-To": _record_id(original, row["content"], date),
        "WARC-Refers-To-Target-URI": _escape_url(original["url"]),
        "WARC-Refers-To-Date": date,
    }
    return warc.serialize_record(warc_headers, http_header, config.gzip_level)


def _record_id(page: dict, content: bytes, date: str) -> str:
    """Return a deterministic record ID, so a task writing a revisit can derive the response's ID.

    Identical rows get the same ID.
    """
    name = f"{page['url']} {page['page_id']} {content.hex()} {date}"
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, name).urn}>"


def _escape_url(url: str) -> str:
    """Percent-encode characters that could terminate a header line or an index field."""
    return quote(url, safe=punctuation)


def _resource_descriptor(path: str, size: int, digest: str) -> dict:
    return {
        "name": basename(path),
        "path": path,
        "bytes": size,
        "hash": f"sha256:{digest}",
    }
