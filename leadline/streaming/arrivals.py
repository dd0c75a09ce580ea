"""Streaming Parquet file sources with per-file schema validation.

A stream reads a missing column as null, so the problem is only visible in the file footer. An
aggregated micro-batch no longer has its source file paths, so they are unioned into the job's
stream, one row per file, and a single Spark job reads all the footers before the batch is applied.
Files that PyArrow cannot access are also validated in bulk, using Spark's own reader.
"""

from collections import defaultdict
from collections.abc import Iterable, Iterator, Mapping, Sequence
from datetime import date, datetime
from math import ceil
from urllib.parse import unquote

import pyarrow as pa
import pyarrow.parquet as pq
from py4j.protocol import Py4JJavaError
from pyarrow.fs import FileSystem
from pyspark.errors import PySparkException, PySparkTypeError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import from_arrow_type
from pyspark.sql.types import StructType

from leadline.functions.sql import literal
from leadline.operators.rows import union_by_name
from leadline.sources.schemas import SchemaError, SourceSchema

# A file URI and the serialized Arrow schema from its footer.
Footer = tuple[str, bytes | None]

_FOOTERS = pa.schema({"uri": pa.string(), "footer": pa.binary()})
_FOOTERS_PER_TASK = 16
# Bulk validation in Spark takes about as many jobs as checking this many files individually.
_MAX_INDIVIDUAL_CHECKS = 5
# An arbitrary non-null value for each non-numeric type.
_PLACEHOLDER_VALUES = {
    "string": "",
    "boolean": False,
    "date": date(2000, 1, 1),
    "timestamp_ntz": datetime(2000, 1, 1),
}


class ParquetInbox:
    """A streaming source for Parquet files that land anywhere under ``<inbox>/<table>/``."""

    def __init__(
        self,
        spark: SparkSession,
        inbox: str,
        tables: Sequence[SourceSchema],
        files_per_batch: int,
    ) -> None:
        self._spark = spark
        self._inbox = inbox
        self._files_per_batch = files_per_batch
        self._tables = {table.name: table for table in tables}
        self._streams: dict[SourceSchema, DataFrame] = {}

    def rows(self, table: SourceSchema) -> DataFrame:
        """Return a table's stream with file metadata. Callers share one source and its batches."""
        if table not in self._streams:
            reader = self._spark.readStream.schema(table.ddl).options(
                maxFilesPerTrigger=self._files_per_batch, recursiveFileLookup=True
            )
            self._streams[table] = reader.parquet(
                f"{self._inbox}/{table.name}"
            ).selectExpr(
                "*", "_metadata.file_path AS _file", "_metadata.row_index AS _row"
            )
        return self._streams[table]

    def with_files(self, changes: DataFrame) -> DataFrame:
        """Union a job's stream with one marker row per non-empty source file."""
        file_markers = (
            self.rows(table)
            .where("_row = 0")
            .selectExpr(f"{literal(name)} AS _table", "_file")
            for name, table in self._tables.items()
        )
        return union_by_name([changes, *file_markers])

    def checked(self, batch: DataFrame) -> DataFrame:
        """Drop a batch's marker rows. Raise if a source file has a missing or mistyped column."""
        file_to_table = dict(
            batch.where("_file IS NOT NULL").select("_file", "_table").collect()
        )
        fallback_paths = defaultdict(list)
        for uri, footer in _read_distinct_footers(batch.sparkSession, file_to_table):
            table = self._tables[file_to_table[uri]]
            path = unquote(uri)
            if footer:
                _validate_schema(table, path, _parse_column_types(footer))
            else:
                fallback_paths[table].append(path)
        for table, paths in fallback_paths.items():
            for path in _find_suspect_files(self._spark, table, paths):
                _validate_schema(table, path, self._spark.read.parquet(path).dtypes)
        return batch.where("_file IS NULL").drop("_file", "_table")


def _validate_schema(
    table: SourceSchema, path: str, dtypes: Iterable[tuple[str, str]]
) -> None:
    if errors := table.problems(dict(dtypes)):
        raise SchemaError(f"{path}: {errors}")


def _find_suspect_files(
    spark: SparkSession, table: SourceSchema, paths: list[str]
) -> Iterator[str]:
    """Yield the files to validate individually, by bisecting groups that fail bulk validation."""
    if len(paths) <= _MAX_INDIVIDUAL_CHECKS:
        yield from paths
    elif not _all_match_schema(spark, table, paths):
        mid = len(paths) // 2
        yield from _find_suspect_files(spark, table, paths[:mid])
        yield from _find_suspect_files(spark, table, paths[mid:])


def _all_match_schema(
    spark: SparkSession, table: SourceSchema, paths: list[str]
) -> bool:
    """Return whether all non-empty files match the table's schema, in a constant number of jobs.

    Schema merging detects a wrong type, but not a column missing from only some files. Spark fills
    such a column with its default, so its non-null count is higher with a default than without.
    """
    try:
        merged_df = spark.read.parquet(*paths, mergeSchema=True)
    except (PySparkException, Py4JJavaError):
        return False
    if table.problems(dict(merged_df.dtypes)):
        return False
    schema_with_defaults = StructType.fromDDL(table.ddl)
    for field in schema_with_defaults:
        field.metadata["EXISTS_DEFAULT"] = literal(
            _PLACEHOLDER_VALUES.get(table.columns[field.name], 0)
        )
    filled_df = spark.read.schema(schema_with_defaults).parquet(*paths)
    count_exprs = [f"count({column})" for column in table.columns]
    return (
        merged_df.selectExpr(*count_exprs).first()
        == filled_df.selectExpr(*count_exprs).first()
    )


def _read_distinct_footers(
    spark: SparkSession, file_to_table: Mapping[str, str]
) -> list[Footer]:
    """Read the files' footers, deduplicated by table and schema within each task.

    Files on a file system that only Spark can access are returned without a schema. Fewer than
    ``_FOOTERS_PER_TASK`` files are read on the driver, which is faster than launching a task.
    """

    def read_footer(uri: str) -> bytes | None:
        try:
            filesystem, path = FileSystem.from_uri(uri.replace("s3a://", "s3://", 1))
            schema = pq.read_schema(path, filesystem=filesystem)
        except (OSError, pa.ArrowException):
            return None
        return schema.remove_metadata().serialize().to_pybytes()

    def read_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        distinct_footers = {}
        for file in (row for batch in batches for row in batch.to_pylist()):
            footer = read_footer(file["uri"])
            distinct_footers[file["table"], footer or file["uri"]] = {
                **file,
                "footer": footer,
            }
        yield pa.RecordBatch.from_pylist(list(distinct_footers.values()), _FOOTERS)

    file_listing = pa.table(
        {"uri": list(file_to_table), "table": list(file_to_table.values())}
    )
    if len(file_to_table) < _FOOTERS_PER_TASK:
        [footers] = read_partition(file_listing.to_batches())
    else:
        files_df = spark.createDataFrame(file_listing).coalesce(
            ceil(len(file_to_table) / _FOOTERS_PER_TASK)
        )
        footers = files_df.mapInArrow(
            read_partition, "uri STRING, footer BINARY"
        ).toArrow()
    return [(row["uri"], row["footer"]) for row in footers.to_pylist()]


def _parse_column_types(footer: bytes) -> Iterator[tuple[str, str]]:
    """Yield each column's name and Spark type, or its Arrow type if Spark has no equivalent."""
    for field in pa.ipc.read_schema(pa.py_buffer(footer)):
        # Arrow reads the timezone-aware INT96 timestamps of legacy writers as naive nanoseconds.
        prefer_timestamp_ntz = getattr(field.type, "unit", None) != "ns"
        try:
            yield field.name, from_arrow_type(
                field.type, prefer_timestamp_ntz
            ).simpleString()
        except PySparkTypeError:
            yield field.name, str(field.type)
