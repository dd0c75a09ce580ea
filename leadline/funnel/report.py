"""Funnel report: one document per tenant containing the daily funnel."""

from pyspark.sql import DataFrame

from leadline.functions.sql import literal, record
from leadline.operators.rows import union_by_name
from leadline.settings import Settings
from leadline.storage.reports import (
    select_struct_fields,
    group_into_documents,
    report,
    collect_sorted_list,
)

FUNNEL_REPORT = report(
    "funnel",
    """updated_at DATE, start DATE, end DATE,
    rows ARRAY<STRUCT<data: DATE, produto: STRING, aval: BIGINT, comp: BIGINT, pct_comp: DOUBLE,
        fech: BIGINT, pct_vend: DOUBLE, fatur: DECIMAL(28,2)>>""",
)

# Maps the field names the dashboards read to internal column names.
_ROW_FIELDS = {
    "data": "day",
    "produto": "product",
    "aval": "evaluations",
    "comp": "attended",
    "pct_comp": "attendance_pct",
    "fech": "closed",
    "pct_vend": "conversion_pct",
    "fatur": "revenue",
}


def funnel_documents(
    funnel: DataFrame, tenants: DataFrame, settings: Settings
) -> DataFrame:
    """Build one funnel document per tenant, with rows sorted by day and product.

    Tenants with no data get an empty ``rows`` array.
    """
    period = settings.funnel_period
    rows_agg = collect_sorted_list(
        record(_ROW_FIELDS), "day IS NOT NULL", "day, product IS NULL, product"
    )
    return group_into_documents(
        union_by_name([funnel, tenants]), ["tenant"], f"{rows_agg} AS rows"
    ).selectExpr(
        "tenant",
        f"{literal(settings.as_of)} AS updated_at",
        f"{literal(period.start)} AS start",
        f"{literal(period.end)} AS end",
        "rows",
    )


def funnel_rows(documents: DataFrame) -> DataFrame:
    """Flatten the report documents back into daily funnel rows."""
    entries = documents.selectExpr("tenant", "explode(rows) AS entry")
    return entries.selectExpr("tenant", *select_struct_fields("entry", _ROW_FIELDS))
