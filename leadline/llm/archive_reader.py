"""Read ZIP-packaged web archives (WACZ) without extracting them.

``read_index`` parses each package's central directory and streams its CDXJ indexes into a
DataFrame of byte ranges, which can be filtered like any other. ``read_records`` repartitions those
rows by file region, so a large package is read by many tasks, and fetches only the indexed ranges.
"""

import struct
import zlib
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from itertools import batched, chain, groupby
from operator import itemgetter
from posixpath import basename

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from leadline.llm import warc
from leadline.llm.corpus import Columns, map_batches
from leadline.llm.zip_members import STORED, inflate, read_directory
from leadline.operators.joins import lookup
from leadline.session import checkpoint, get_shuffle_partitions

_INDEX_SCHEMA = "path STRING, url STRING, timestamp STRING, mime STRING, offset BIGINT, length BIGINT"
_INDEX_SUFFIXES = (".cdx", ".cdxj", ".cdx.gz", ".cdxj.gz")
_RECORD_FIELDS = {
    "record_type": "warc-type",
    "record_id": "warc-record-id",
    "refers_to_record": "warc-refers-to",
    "url": "warc-target-uri",
    "date": "warc-date",
    "page_id": warc.PAGE_ID_FIELD.lower(),
    "declared_digest": "warc-payload-digest",
}
_ROWS_PER_BATCH = 10_000
_REGION_BYTES = 1 << 20


def list_packages(
    spark: SparkSession, folder: str, pattern: str = "*.wacz"
) -> DataFrame:
    """Recursively list the ``path`` of every package in a folder, without reading any content."""
    reader = spark.read.format("binaryFile")
    return reader.load(folder, pathGlobFilter=pattern, recursiveFileLookup=True).select(
        "path"
    )


def read_index(packages: DataFrame) -> DataFrame:
    """Return one row per indexed record in each ``path``, with its file ``offset`` and ``length``.

    Null paths are skipped, duplicate paths are read once, and other columns are ignored. A package
    that is corrupt, has no index, or has ZIP-compressed archive members fails the job with an
    error that includes its path.
    """

    def scan_indexes(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            for path in batch["path"].to_pylist():
                for rows in batched(_iter_index_rows(path), _ROWS_PER_BATCH):
                    yield list(zip(*rows, strict=True))

    paths = packages.select("path").dropna()
    unique_paths = paths.repartition(
        get_shuffle_partitions(packages.sparkSession), "path"
    ).distinct()
    return map_batches(unique_paths, _INDEX_SCHEMA, scan_indexes)


def read_records(index: DataFrame) -> DataFrame:
    """Read the record for each ``read_index`` row: its location, main headers and ``payload``.

    Missing headers are null, and revisit records have an empty payload.
    """

    def fetch_records(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        rows = (
            row
            for batch in batches
            for row in zip(*batch.to_pydict().values(), strict=True)
        )
        for path, file_rows in groupby(rows, itemgetter(0)):
            with _opened(path) as file:
                for _, region_rows in groupby(file_rows, itemgetter(1)):
                    records = _read_region_records(
                        file, [row[2:] for row in region_rows]
                    )
                    yield list(
                        zip(*((path, *record) for record in records), strict=True)
                    )

    regions = (
        index.selectExpr(
            "path", f"offset div {_REGION_BYTES} AS region", "offset", "length"
        )
        .repartition(get_shuffle_partitions(index.sparkSession), "path", "region")
        .sortWithinPartitions("path", "offset")
    )
    fields = ", ".join(f"{name} STRING" for name in _RECORD_FIELDS)
    return map_batches(
        regions, f"path STRING, offset BIGINT, {fields}, payload BINARY", fetch_records
    )


def resolve_revisits(records: DataFrame, *columns: str) -> DataFrame:
    """Add an ``original`` struct with ``columns`` from the record that each revisit refers to.

    Other records get their own values. The struct is null if the referenced record is not in
    ``records``. The input is checkpointed and shuffled, so drop the payload unless it is needed.
    """
    checkpointed = checkpoint(records.drop("original"))
    is_revisit = col("record_type").eqNullSafe("revisit")
    originals = (
        checkpointed.filter(~is_revisit)
        .select(
            col("record_id").alias("refers_to_record"),
            F.struct(*columns).alias("original"),
        )
        .dropDuplicates(["refers_to_record"])
    )
    # Force a sort-merge join: Spark would estimate the records' size from the small upstream
    # package list and broadcast them.
    return lookup(
        checkpointed, originals.hint("merge"), ["refers_to_record"]
    ).withColumn(
        "original", when(is_revisit, col("original")).otherwise(F.struct(*columns))
    )


@contextmanager
def _opened(path: str) -> Iterator[pa.NativeFile]:
    filesystem, fs_path = warc.locate(path)
    with filesystem.open_input_file(fs_path) as file:
        try:
            yield file
        except (ValueError, KeyError, struct.error, zlib.error) as error:
            raise ValueError(
                f"{path} is not a readable web archive: {error}"
            ) from error


def _iter_index_rows(path: str) -> Iterator[tuple]:
    with _opened(path) as file:
        members = list(read_directory(file))
        archives = {
            basename(member.name): (member.data_offset(file), member.length)
            for member in members
            if member.name.startswith("archive/") and member.method == STORED
        }
        indexes = [
            member for member in members if member.name.endswith(_INDEX_SUFFIXES)
        ]
        if not indexes:
            raise ValueError("it has no index")
        for index in indexes:
            chunks = index.stream(file)
            decompressed = (
                inflate(chunks, warc.GZIP_WINDOW_BITS)
                if index.name.endswith(".gz")
                else chunks
            )
            for entry in map(warc.read_index_line, _iter_entry_lines(decompressed)):
                name, offset, length = (
                    entry["filename"],
                    int(entry["offset"]),
                    int(entry["length"]),
                )
                start, size = archives.get(basename(name), (0, 0))
                if not 0 <= offset < offset + length <= size:
                    raise ValueError(
                        f"no stored member {name} holds a record at {offset}"
                    )
                capture = entry["url"], entry["timestamp"], entry.get("mime")
                yield path, *capture, start + offset, length


def _iter_entry_lines(chunks: Iterable[bytes]) -> Iterator[bytes]:
    """Yield the lines of an index, skipping blank lines and ``!`` metadata lines."""
    remainder = b""
    for chunk in chain(chunks, [b"\n"]):
        *lines, remainder = (remainder + chunk).split(b"\n")
        yield from (
            line for line in lines if line.strip() and not line.startswith(b"!")
        )


def _read_region_records(
    file: pa.NativeFile, ranges: list[tuple[int, int]]
) -> Iterator[tuple]:
    """Parse the records at sorted, nearby ``(offset, length)`` ranges using a single read."""
    start = ranges[0][0]
    data = file.read_at(max(map(sum, ranges)) - start, start)
    for offset, length in ranges:
        headers, payload = warc.parse_record(
            data[offset - start : offset - start + length]
        )
        yield offset, *map(headers.get, _RECORD_FIELDS.values()), payload
