"""Shared utilities for document operators: batched text processing and document keys.

A document table has a ``text`` column and, for most operators, an integer ``doc_id``. Both may be
null or duplicated. Null text is treated as empty, and invalid UTF-8 bytes become replacement
characters. Operators that add columns overwrite input columns with the same names. Text is never
truncated, and empty input produces empty output.
"""

from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, arrow_udf, expr, inline
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from leadline.operators.joins import sparse_join
from leadline.session import checkpoint


def sanitize_text(column: str) -> str:
    """Return a SQL expression that converts a column to a non-null, valid UTF-8 string."""
    return f"make_valid_utf8(coalesce(CAST({column} AS STRING), ''))"


TEXT = sanitize_text("text")
# Rows with the same key are the same document. Struct comparison is null-safe, and the key sorts
# by id with null ids last.
DOCUMENT_KEY = (
    "named_struct('unnamed', doc_id IS NULL, 'doc_id', CAST(doc_id AS BIGINT), "
    "'text_hash', xxhash64(CAST(text AS STRING)))"
)

Columns = Sequence[np.ndarray | pa.Array | list]

# Bytes of text a task processes at a time. A larger document is still processed whole.
_BATCH_BYTES = 1 << 19
_TRANSFER_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_TRANSFER_BYTES = 4 << 20


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Read the named Parquet table from a source directory."""
    return spark.read.parquet(f"{source_dir}/{name}.parquet")


def annotate(
    docs: DataFrame,
    schema: str,
    batch_fn: Callable[[pa.Array], Columns],
    batch_bytes: int = _BATCH_BYTES,
) -> DataFrame:
    """Add the columns in ``schema``, computed by applying ``batch_fn`` to each batch of texts."""
    text_udf = make_text_udf(docs.sparkSession, schema, batch_fn, batch_bytes)
    output_cols = StructType.fromDDL(schema).names
    # Inside a generator, the UDF runs once per row even if later filters reference its fields.
    return docs.drop(*output_cols).select("*", inline(array(text_udf(expr(TEXT)))))


def make_text_udf(
    spark: SparkSession,
    schema: str,
    batch_fn: Callable[[pa.Array], Columns],
    batch_bytes: int = _BATCH_BYTES,
) -> Callable[[Column], Column]:
    """Wrap ``batch_fn`` as an Arrow UDF from ``sanitize_text`` output to a ``schema`` struct."""
    _limit_arrow_batch_size(spark)
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    @arrow_udf(spark_schema)
    def text_udf(texts: pa.Array) -> pa.Array:
        row_slices = iter_batch_slices(texts, batch_bytes)
        results = [
            to_record_batch(batch_fn(texts[rows]), arrow_schema) for rows in row_slices
        ]
        return pa.concat_batches(results).to_struct_array()

    return text_udf


def map_batches(
    df: DataFrame,
    schema: str,
    partition_fn: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
) -> DataFrame:
    """Map each partition's Arrow batches to any number of rows with the given ``schema``."""
    _limit_arrow_batch_size(df.sparkSession)
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)
    return df.mapInArrow(
        lambda batches: (
            to_record_batch(columns, arrow_schema) for columns in partition_fn(batches)
        ),
        spark_schema,
    )


def split_text_batches(
    batches: Iterable[pa.RecordBatch], batch_bytes: int = _BATCH_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split record batches so that each holds roughly ``batch_bytes`` of ``text``."""
    for batch in batches:
        for rows in iter_batch_slices(batch["text"], batch_bytes):
            yield batch[rows]


def iter_batch_slices(texts: pa.Array, batch_bytes: int) -> Iterator[slice]:
    """Yield consecutive row slices, each covering roughly ``batch_bytes`` of text."""
    sizes = pc.binary_length(texts).to_numpy()
    batch_ids = (np.cumsum(sizes) - sizes) // batch_bytes
    boundaries = [0, *(np.flatnonzero(np.diff(batch_ids)) + 1).tolist(), len(texts)]
    yield from map(slice, boundaries, boundaries[1:])
    # A Python worker lives as long as its executor and would otherwise retain its peak memory.
    pa.default_memory_pool().release_unused()


def to_record_batch(columns: Columns, arrow_schema: pa.Schema) -> pa.RecordBatch:
    """Build a record batch, casting the columns to the types Spark expects."""
    arrays = [
        column.cast(dtype) if isinstance(column, pa.Array) else pa.array(column, dtype)
        for column, dtype in zip(columns, arrow_schema.types, strict=True)
    ]
    return pa.RecordBatch.from_arrays(arrays, schema=arrow_schema)


def keyed(docs: DataFrame) -> DataFrame:
    """Nest each row in a ``doc`` struct to avoid column name collisions, and add its ``key``."""
    return docs.selectExpr("struct(*) AS doc", f"{DOCUMENT_KEY} AS key")


def exclude_documents(docs: DataFrame, keys: DataFrame) -> DataFrame:
    """Return the documents whose key is not in the ``key`` column of ``keys``."""
    excluded_keys = checkpoint(keys.select("key").distinct())
    return sparse_join(keyed(docs), excluded_keys, ["key"], "left_anti").select("doc.*")


def _limit_arrow_batch_size(spark: SparkSession) -> None:
    """Cap the size of Arrow batches sent to Python, unless the session already configures it.

    Spark's default suits numeric data. With text, the JVM and Python copies take hundreds of MB
    per task.
    """
    if spark.conf.get(_TRANSFER_SETTING, None) is None:
        spark.conf.set(_TRANSFER_SETTING, _TRANSFER_BYTES)
