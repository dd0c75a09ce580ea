"""Tests for reading and writing WACZ packages. All pages and corrupt packages are synthetic."""

import gzip
import hashlib
import json
import zipfile
from base64 import b32encode
from collections import Counter, defaultdict
from pathlib import Path

import pyarrow as pa
import pytest
from pyspark.errors import AnalysisException, PythonException

from leadline.llm import archive_writer, queries
from leadline.llm.archive_reader import list_packages, read_index, read_records
from leadline.llm.archive_writer import PackageConfig, write_packages
from leadline.llm.zip_members import read_directory
from tests.llm.corpora import (
    collect_multiset,
    random_text,
    stored,
    table,
    with_conflicting_columns,
)

PAGES_SCHEMA = "page_id BIGINT, url STRING, html STRING"
EDGE_CASE_PAGES = [
    (
        5,
        "http://a.example/ü ?q=1\r\nWARC-Type: x",
        "\r\n\r\nWARC/1.1\r\n\r\nPK\x05\x06é😀",
    ),
    (4, None, None),
    (3, "", ""),
    (6, "http://b.example/", random_text(0, 500_000)),
    *[(7, "http://c.example/", "twice")] * 2,
    (7, "http://d.example/", "same id"),
    (None, "http://e.example/", "twice"),
    (None, "mailto:nobody", "no id"),
    *((100 + n, f"http://hot.example/{n}", "hot") for n in range(300)),
]


def reference_audit(pages):
    ids_by_html = defaultdict(list)
    for page_id, _, html in pages:
        ids_by_html[html or ""] += [] if page_id is None else [page_id]
    for page_id, _, html in pages:
        payload = (html or "").encode()
        canonical_id = min(ids_by_html[html or ""], default=None)
        type_and_ref = (
            ("response", None) if page_id == canonical_id else ("revisit", canonical_id)
        )
        yield page_id, len(payload), b32encode(
            hashlib.sha1(payload).digest()
        ).decode(), *type_and_ref


def write_third_party_package(
    path, method=zipfile.ZIP_STORED, index_name="indexes/index.cdx.gz"
):
    """Write a third-party-style package with a plain WARC, a gzipped WARC and a ZIP comment."""
    index_lines = [b'!meta 0 {"format": "cdxj"}\n']
    with zipfile.ZipFile(path, "w") as package:
        package.comment = b"PK\x05\x06 looks like the end record, but is a comment"
        package.writestr("pages/päges.jsonl", "{}", zipfile.ZIP_DEFLATED)
        for name, encode in (("a.warc", bytes), ("b.warc.gz", gzip.compress)):
            data = b""
            for body in ("one", "two"):
                url = f"http://{name}/{body}"
                header = (
                    f"WARC/1.0\r\nwarc-type: resource\r\nWARC-Target-URI:\r\n {url}\r\n"
                )
                record = encode(
                    f"{header}Content-Length: 3\r\n\r\n{body}\r\n\r\n".encode()
                )
                location = {
                    "offset": str(len(data)),
                    "length": str(len(record)),
                    "filename": name,
                }
                index_lines.append(
                    f"key 2026 {json.dumps({'url': url, **location})}\n".encode()
                )
                data += record
            package.writestr(f"archive/{name}", data, method)
        package.writestr(index_name, b"".join(map(gzip.compress, index_lines)))


@pytest.mark.parametrize("broadcast_bytes", [0, 1 << 20])
@pytest.mark.parametrize("pages", [EDGE_CASE_PAGES, []], ids=["odd", "none"])
def test_pages_round_trip(spark, tmp_path, monkeypatch, pages, broadcast_bytes):
    monkeypatch.setattr(archive_writer, "_BROADCAST_BYTES", broadcast_bytes)
    with_conflicting_columns(table(spark, pages, PAGES_SCHEMA)).write.parquet(
        str(tmp_path / "pages.parquet")
    )
    assert collect_multiset(queries.archived_pages(spark, str(tmp_path))) == Counter(
        reference_audit(pages)
    )


def test_sample_pages_round_trip(spark, sample):
    pages = stored(sample, "pages", "page_id", "url", "html")
    assert collect_multiset(queries.archived_pages(spark, sample)) == Counter(
        reference_audit(pages)
    )


def test_packages_roll_over_and_are_readable_by_standard_tools(spark, tmp_path):
    pages = table(spark, EDGE_CASE_PAGES, PAGES_SCHEMA).coalesce(1)
    output_dir = str(tmp_path / "web archive")
    manifest = write_packages(
        pages, output_dir, PackageConfig(min_revisit_bytes=4, package_records=200)
    )
    assert sorted(row.records for row in manifest.collect()) == [
        len(EDGE_CASE_PAGES) - 200,
        200,
    ]
    revisit_count = 0
    for path in Path(output_dir).glob("*.wacz"):
        with zipfile.ZipFile(path) as package:
            for resource in json.loads(package.read("datapackage.json"))["resources"]:
                content = package.read(resource["path"])
                assert (
                    resource["hash"] == f"sha256:{hashlib.sha256(content).hexdigest()}"
                )
            records = gzip.decompress(package.read("archive/data.warc.gz"))
            revisit_count += records.count(b"\r\nWARC-Type: revisit\r\n")
    assert revisit_count == 1
    with pytest.raises(AnalysisException, match="already exists"):
        write_packages(pages, output_dir)


@pytest.mark.parametrize("zip64_limit", [zipfile.ZIP64_LIMIT, 150, 0])
def test_reads_third_party_packages_by_byte_range(
    spark, tmp_path, monkeypatch, zip64_limit
):
    monkeypatch.setattr(zipfile, "ZIP64_LIMIT", zip64_limit)
    write_third_party_package(tmp_path / "foreign.wacz")
    assert (b"PK\x06\x06" in (tmp_path / "foreign.wacz").read_bytes()) == (
        zip64_limit < 1000
    )
    packages = list_packages(spark, str(tmp_path))
    index = read_index(
        packages.union(packages).union(table(spark, [(None,)], "path STRING"))
    )
    assert index.count() == 4
    assert sorted(
        collect_multiset(
            read_records(index.filter("url LIKE '%two'")), "url", "payload"
        )
    ) == [
        ("http://a.warc/two", b"two"),
        ("http://b.warc.gz/two", b"two"),
    ]


@pytest.mark.parametrize(
    ("flaw", "message"),
    [
        ({"method": zipfile.ZIP_DEFLATED}, "no stored member"),
        ({"index_name": "x"}, "no index"),
    ],
)
def test_range_read_error_includes_package_name(spark, tmp_path, flaw, message):
    write_third_party_package(tmp_path / "flawed.wacz", **flaw)
    with pytest.raises(PythonException, match=f"flawed.wacz.*{message}"):
        read_index(list_packages(spark, str(tmp_path))).collect()


@pytest.mark.parametrize("kept", [slice(0), slice(10), slice(-60), slice(40, None)])
def test_truncated_package_raises(tmp_path, kept):
    write_third_party_package(tmp_path / "whole.wacz")
    with pytest.raises(ValueError, match="ZIP"):
        list(
            read_directory(
                pa.BufferReader((tmp_path / "whole.wacz").read_bytes()[kept])
            )
        )
