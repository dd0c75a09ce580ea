"""Publish reports as JSON, partitioned by tenant.

Reports are paginated, one JSON line per page, so that no task holds a large tenant's full arrays.
Each page is a document with the report's schema, and its ``first_position`` partition value is the
position at which its paginated arrays resume. ``stream_document`` reassembles the pages into one
document.
"""

import json
from collections.abc import Callable, Collection, Iterator, Mapping
from dataclasses import dataclass, replace

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame, Observation, SparkSession

from leadline.functions.sql import checksum, exprs, literal
from leadline.operators.rows import filter_by_values, union_by_name
from leadline.session import run_concurrently, get_shuffle_partitions
from leadline.storage.store import TableStore, Table

_PAGE_KEY = ("tenant", "first_position")
_PAGE_DDL = "tenant STRING, first_position INT"


@dataclass(frozen=True)
class ReportTable(Table):
    """A table of report pages. ``paged`` lists the array columns that are split across pages."""

    paged: tuple[str, ...] = ()


def report(name: str, schema: str, paged: Collection[str] = ()) -> ReportTable:
    """Define a report table from the DDL schema of its documents."""
    return ReportTable(
        name,
        partition_by=("tenant",),
        nested_by=("first_position",),
        file_format="json",
        schema=f"{schema}, {_PAGE_DDL}",
        paged=tuple(paged),
    )


def publish(
    spark: SparkSession,
    root: str,
    builders: Mapping[Table, Callable[[], DataFrame]],
    partial: bool = False,
) -> bool:
    """Build the reports concurrently and publish them atomically; return whether any changed.

    With ``partial``, only the tenants present in the new documents are overwritten. On failure the
    error propagates and the previous reports stay in place.

    New pages are checksummed during the write and never read back. Previous pages are checksummed
    from their raw lines, so that a corrupt report counts as changed and is replaced.
    """
    previous_store = TableStore(spark, root)
    staging_store = TableStore(spark, root)
    stage = staging_store.replace_partitions if partial else staging_store.replace
    all_published = all(map(previous_store.has, builders))
    observations = {table: Observation() for table in builders}

    def write_report(table: Table) -> None:
        pages = _to_single_page(builders[table]())
        if all_published:
            pages = pages.observe(
                observations[table], *_checksum_aggregates(pages, partial)
            )
        stage(table, pages)

    try:
        run_concurrently(spark, write_report, builders)
        if all_published and all(
            _matches_stored_pages(previous_store, table, **observations[table].get)
            for table in builders
        ):
            return False
        staging_store.commit()
        return True
    finally:
        staging_store.discard()


def read_report(
    spark: SparkSession, root: str, table: Table, tenants: Collection[str] | None = None
) -> DataFrame:
    """Read the documents of a report's latest published version, including the tenant column."""
    return _validate_documents(
        filter_by_values(TableStore(spark, root).read(table), tenant=tenants), table
    )


def stream_document(
    spark: SparkSession, root: str, table: ReportTable, tenant: str
) -> Iterator[str]:
    """Yield a tenant's report as chunks of one JSON document, fetching a page at a time."""
    pages = read_report(spark, root, table, [tenant])
    fields = pages.drop("tenant", "first_position").columns

    def to_json_expr(field: str) -> str:
        array_expr = f"`{field}`" if field in table.paged else f"array(`{field}`)"
        return f"to_json({array_expr}, map('ignoreNullFields', 'false'))"

    first_page = (
        pages.filter("first_position = 1")
        .selectExpr(*map(to_json_expr, fields))
        .first()
    )
    if first_page is None:
        raise LookupError(f"{table.name} has not been published for {tenant}")
    for field_index, (field, json_array) in enumerate(
        zip(fields, first_page, strict=True)
    ):
        yield f"{',' if field_index else '{'}{json.dumps(field)}:"
        if field not in table.paged:
            yield json_array[1:-1]
            continue
        yield "["
        non_empty_pages = pages.filter(f"size({field}) > 0").sort("first_position")
        for page_index, page in enumerate(
            non_empty_pages.selectExpr(to_json_expr(field)).toLocalIterator()
        ):
            yield f"{',' if page_index else ''}{page[0][1:-1]}"
        yield "]"
    yield "}"


def read_report_file(
    spark: SparkSession, path: str, table: Table, tenant: str
) -> DataFrame:
    """Read one tenant's documents from a standalone JSON file, such as an archived report."""
    documents = _validate_documents(
        spark.read.json(path, schema=table.schema, mode="FAILFAST"), table
    )
    return documents.selectExpr("* EXCEPT (tenant)", f"{literal(tenant)} AS tenant")


def group_into_documents(
    entries: DataFrame, keys: list[str], *agg_exprs: str
) -> DataFrame:
    """Aggregate entries into one row per document, distributing documents across write tasks."""
    repartitioned = entries.repartition(
        get_shuffle_partitions(entries.sparkSession), *keys
    )
    return repartitioned.groupBy(*keys).agg(*exprs(*agg_exprs))


def collect_sorted_list(entry: str, condition: str, order_by: str) -> str:
    """Return a SQL aggregate that collects ``entry`` from matching rows, sorted by ``order_by``."""
    collect_expr = (
        f"collect_list(struct({order_by}, {entry} AS entry)) FILTER (WHERE {condition})"
    )
    return f"sort_array({collect_expr}).entry"


def select_struct_fields(struct: str, field_to_column: Mapping[str, str]) -> list[str]:
    """Return expressions that alias a struct's published fields to their column names."""
    return [
        f"{struct}.`{field}` AS {column}" for field, column in field_to_column.items()
    ]


def page_start(page_size: int) -> str:
    """Return a SQL expression for the ``first_position`` of the page containing ``position``."""
    return f"position - (position - 1) % {literal(page_size)} AS first_position"


def paginate(headers: DataFrame, entries: DataFrame, page_size: int) -> DataFrame:
    """Split each tenant's entries into pages ordered by id, repeating the header on every page.

    ``entries`` has ``tenant``, a struct ``entry`` with a unique ``id``, and a ``position`` that
    increases with the id and may have gaps. ``headers`` has one row per tenant, with the maximum
    possible position as ``size``. Every tenant gets at least one page.
    """
    paged_entries = entries.selectExpr("tenant", "entry", page_start(page_size))
    page_starts = f"explode(sequence(1, int(greatest(size, 1)), {literal(page_size)}))"
    page_headers = headers.selectExpr(
        "tenant", "struct(*) AS header", f"{page_starts} AS first_position"
    )
    id_comparator = (
        "(a, b) -> CASE WHEN a.id < b.id THEN -1 WHEN a.id > b.id THEN 1 ELSE 0 END"
    )
    return group_into_documents(
        union_by_name([paged_entries, page_headers]),
        ["tenant", "first_position"],
        "any_value(header, true) AS header",
        f"array_sort(collect_list(entry), {id_comparator}) AS entries",
    ).select("header.*", "first_position", "entries")


def _to_single_page(documents: DataFrame) -> DataFrame:
    """Add ``first_position = 1`` to documents that are not already paginated."""
    is_paginated = "first_position" in documents.columns
    return (
        documents if is_paginated else documents.selectExpr("*", "1 AS first_position")
    )


def _validate_documents(documents: DataFrame, table: Table) -> DataFrame:
    """Fail on null array fields, so that JSON with another schema is not read as an empty report."""

    def require_non_null(field: str) -> str:
        message = literal(f"a document of {table.name} lacks {field}")
        return f"coalesce({field}, raise_error({message})) AS {field}"

    return documents.selectExpr(
        *(
            require_non_null(name) if dtype.startswith("array") else name
            for name, dtype in documents.dtypes
        )
    )


def _checksum_aggregates(pages: DataFrame, partial: bool) -> list[Column]:
    """Return aggregates for the JSON lines' checksum and, if ``partial``, the small tenant set."""
    fields = ", ".join(
        f"`{field}`" for field in pages.columns if field not in _PAGE_KEY
    )
    json_line = (
        f"coalesce(to_json(struct({fields}), map('ignoreNullFields', 'false')), '')"
    )
    tenants = "to_json(collect_set(tenant))" if partial else "'null'"
    return exprs(
        f"{checksum([*_PAGE_KEY, json_line])} AS digest", f"{tenants} AS tenants"
    )


def _matches_stored_pages(
    store: TableStore, table: Table, digest: str, tenants: str
) -> bool:
    """Return whether the stored pages match the checksum. Unreadable pages count as a mismatch."""
    if not store.partitions(table):
        return digest == "0"
    text_table = replace(table, file_format="text", schema=f"value STRING, {_PAGE_DDL}")
    try:
        lines = filter_by_values(store.read(text_table), tenant=json.loads(tenants))
        return lines.selectExpr(checksum([*_PAGE_KEY, "value"])).first()[0] == digest
    except (PySparkException, Py4JJavaError):
        return False
