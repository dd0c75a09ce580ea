"""Lossless CSV and JSON export and import of the source tables.

The reports depend on distinctions that Spark's default options lose: an empty ID counts as
tracked while a null ID does not, and names are grouped without trimming whitespace.
"""

import uuid

from pyspark.sql import DataFrame, SparkSession

from leadline.functions.sql import literal
from leadline.sources.schemas import SourceSchema

# Multiline CSV files are not splittable (one task reads each), so cap the file size.
_RECORDS_PER_FILE = 1_000_000
_TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"
_FORMAT_OPTIONS = {
    "csv": {
        "header": True,
        "escape": '"',
        "lineSep": "\n",
        "multiLine": True,
        "enforceSchema": False,
        "ignoreLeadingWhiteSpace": False,
        "ignoreTrailingWhiteSpace": False,
        "unescapedQuoteHandling": "RAISE_ERROR",
    },
    "json": {"ignoreNullFields": False},
}
FORMATS = tuple(_FORMAT_OPTIONS)
_QUOTED_TYPES = ("string", "date", "timestamp_ntz")
_UNQUOTED_TYPES = r"BOOLEAN|BIGINT|DOUBLE|DECIMAL\(\d+,\d+\)"
_JSON_STRING_PATTERN = r'"(?:[^"\\]++|\\.)*+"'
_JSON_UNQUOTED_PATTERN = r"true|false|-?\d++(?:\.\d++)?"


def write_extract(rows: DataFrame, folder: str, file_format: str) -> None:
    """Write the rows to a new folder as UTF-8 CSV with a header, or as JSON Lines."""
    rows.write.save(
        folder,
        format=file_format,
        timestampNTZFormat=_TIMESTAMP_FORMAT,
        maxRecordsPerFile=_RECORDS_PER_FILE,
        **_FORMAT_OPTIONS[file_format],
    )


def read_extract(
    spark: SparkSession, folder: str, file_format: str, schema: SourceSchema
) -> DataFrame:
    """Read an extract using the declared schema. Any record that violates it fails the job."""
    reader = {"csv": _read_csv, "json": _read_json}[file_format]
    df = reader(spark, folder, schema)
    required_not_null = " AND ".join(
        f"{column} IS NOT NULL" for column in schema.required
    )
    message = f"a record of {schema.name} lacks one of {', '.join(schema.required)}"
    return df.filter(f"assert_true({required_not_null}, {literal(message)}) IS NULL")


def _read_csv(spark: SparkSession, folder: str, schema: SourceSchema) -> DataFrame:
    # Use a random nullValue that matches no data, so only unquoted empty fields are read as null.
    options = {
        "mode": "FAILFAST",
        "nullValue": uuid.uuid4().hex,
        **_FORMAT_OPTIONS["csv"],
    }
    return spark.read.load(folder, "csv", schema.ddl, **options)


def _read_json(spark: SparkSession, folder: str, schema: SourceSchema) -> DataFrame:
    """Read JSON Lines with strict schema validation.

    Spark's reader treats missing fields as null and coerces any value to a string, so both are
    checked first. Lines in the format produced by ``write_extract`` are validated by regex; other
    lines are parsed to check their schema.
    """
    matches_schema = (
        f"schema_of_variant(parse_json(value)) RLIKE {literal(_record_shape(schema))}"
    )
    is_valid = (
        f"value RLIKE {literal(_canonical_line_pattern(schema))} OR {matches_schema}"
    )
    message = literal(
        f"a record of {schema.name} has a missing, unknown or mistyped field"
    )
    validated_line = f"if({is_valid}, value, raise_error({message}))"
    record = (
        f"from_json({validated_line}, {literal(schema.ddl)}, map('mode', 'FAILFAST'))"
    )
    lines = spark.read.text(folder).filter("trim(value) <> ''")
    return lines.selectExpr(f"inline(array({record}))")


def _canonical_line_pattern(schema: SourceSchema) -> str:
    """Build a regex for valid JSON lines with fields in schema order and no extra whitespace."""
    fields = ",".join(
        f'"{column}":(?:null|{_JSON_STRING_PATTERN if dtype in _QUOTED_TYPES else _JSON_UNQUOTED_PATTERN})'
        for column, dtype in schema.columns.items()
    )
    return rf"^\{{{fields}\}}\z"


def _record_shape(schema: SourceSchema) -> str:
    """Build a regex for the variant schema of valid records, whose fields Spark sorts by name."""
    fields = (
        f"{column}: (VOID|{'STRING' if dtype in _QUOTED_TYPES else _UNQUOTED_TYPES})"
        for column, dtype in sorted(schema.columns.items())
    )
    return f"^OBJECT<{', '.join(fields)}>$"
