"""Small test corpora and related helpers. All text here is synthetic."""

import random
import zlib
from collections import Counter
from collections.abc import Iterable
from importlib import resources
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tests.comparison import assert_same_rows

# Names that collide with the operators' intermediate or output columns, or that need quoting.
CONFLICTING_COLUMNS = [
    *"doc key row node value findings score lang_pred n_words n_tokens kept length piece".split(),
    *"offset sequence_id first size part wide original content line gap n".split(),
    "odd name.with dots",
]
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\r\x0b\x0c",
    "word",
    "12 345 !?",
    "\ufeffİstanbul ΟΔΟΣ e\u0301 J\u030c 😀\u00a0nbsp\u2028\x00 nul\x1f\x85",
    "<|endoftext|> it's <|ENDOFTEXT|>a<|startoftext|>b",
    "x" * 40_000,
]


def random_text(seed: int, num_words: int, vocabulary: int = 5000) -> str:
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(num_words))


def edge_case_rows() -> list[tuple]:
    """Return (id, text) rows with nulls, duplicate rows, duplicate IDs and a very long text."""
    duplicate_text = random_text(1, 30)
    return [
        *enumerate(EDGE_CASE_TEXTS, 900),
        (950, random_text(2, 150_000)),
        *[(951, duplicate_text)] * 2,
        (951, random_text(3, 30)),
        (None, duplicate_text),
        *[(None, random_text(4, 30))] * 2,
        (None, None),
        (-(2**63), random_text(5, 30)),
    ]


def table(spark: SparkSession, rows: Iterable[tuple], schema: str) -> DataFrame:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [dict(zip(arrow_schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, arrow_schema))


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Create a DataFrame from (id, text) rows and add every column in ``CONFLICTING_COLUMNS``."""
    return with_conflicting_columns(table(spark, rows, "doc_id BIGINT, text STRING"))


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.selectExpr(
        "*", *(f"map('mine', 1) AS `{name}`" for name in CONFLICTING_COLUMNS)
    )


def stored(source_dir: str, table_name: str, *columns: str) -> list[tuple]:
    arrow_table = pq.read_table(
        Path(source_dir, f"{table_name}.parquet"), columns=list(columns)
    )
    return list(zip(*arrow_table.to_pydict().values(), strict=True))


def collect_multiset(df: DataFrame, *columns: str) -> Counter:
    return Counter(map(tuple, (df.selectExpr(*columns) if columns else df).collect()))


def assert_matches_reference_sql(
    result: DataFrame, query_name: str, source_dir: str
) -> None:
    """Assert that the result matches the named DuckDB query in the package's SQL directory."""
    with duckdb.connect() as connection:
        for table_name in ("documents", "benchmark", "labels"):
            connection.read_parquet(f"{source_dir}/{table_name}.parquet").create_view(
                table_name
            )
        connection.create_function("crc32", _crc32, ["VARCHAR"], "BIGINT", type="arrow")
        expected = connection.sql(
            resources.read_text("leadline.llm", f"sql/{query_name}.sql")
        )
        assert result.columns == expected.columns
        assert_same_rows(result.collect(), expected.fetchall())


def _crc32(texts: pa.ChunkedArray) -> pa.Array:
    return pa.array(
        [zlib.crc32(text.encode()) for text in texts.to_pylist()], pa.int64()
    )
