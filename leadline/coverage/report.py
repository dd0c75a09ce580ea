"""Coverage report: one document per tenant with daily and monthly coverage and untracked causes."""

from pyspark.sql import DataFrame

from leadline.functions.sql import literal, record
from leadline.operators.rows import union_by_name
from leadline.settings import Settings
from leadline.storage.reports import group_into_documents, report, collect_sorted_list

COVERAGE_REPORT = report(
    "coverage",
    """updated_at DATE,
    dias ARRAY<STRUCT<dia: DATE, leads: BIGINT, com_lastro: BIGINT, pct: DOUBLE>>,
    meses ARRAY<STRUCT<mes: STRING, leads: BIGINT, com_lastro: BIGINT, pct: DOUBLE>>,
    causas_30d ARRAY<STRUCT<causa: STRING, leads: BIGINT>>""",
)

# Mappings between internal sections and columns and the array and field names the dashboards read.
SECTIONS = {"day": "dias", "month": "meses", "cause": "causas_30d"}
_SECTION_FIELDS = {
    "day": {
        "dia": "label",
        "leads": "leads",
        "com_lastro": "tracked",
        "pct": "coverage_pct",
    },
    "month": {
        "mes": "label",
        "leads": "leads",
        "com_lastro": "tracked",
        "pct": "coverage_pct",
    },
    "cause": {"causa": "label", "leads": "leads"},
}
_SECTION_SORT_KEYS = {"day": "label", "month": "label", "cause": "-leads, label"}
_COLUMN_TYPES = {
    "label": "STRING",
    "leads": "BIGINT",
    "tracked": "BIGINT",
    "coverage_pct": "DOUBLE",
}


def coverage_documents(
    sections: DataFrame, tenants: DataFrame, settings: Settings
) -> DataFrame:
    """Build one coverage document per tenant.

    Days and months are sorted ascending, and causes by descending lead count. Tenants with no
    leads get empty arrays.
    """
    section_aggs = (
        f"{collect_sorted_list(record(_SECTION_FIELDS[section]), f'section = {literal(section)}', _SECTION_SORT_KEYS[section])} AS {alias}"
        for section, alias in SECTIONS.items()
    )
    return group_into_documents(
        union_by_name([sections, tenants]), ["tenant"], *section_aggs
    ).selectExpr(
        "tenant", f"{literal(settings.as_of)} AS updated_at", *SECTIONS.values()
    )


def coverage_rows(documents: DataFrame) -> DataFrame:
    """Flatten the three section arrays into rows with ``section`` and ``label`` columns."""
    return documents.selectExpr(
        "tenant", f"inline(concat({', '.join(map(_parse_section_expr, SECTIONS))}))"
    )


def _parse_section_expr(section: str) -> str:
    source_fields = {
        column: f"entry.{field}" for field, column in _SECTION_FIELDS[section].items()
    }
    columns = {
        name: f"CAST({source_fields.get(name, 'NULL')} AS {data_type})"
        for name, data_type in _COLUMN_TYPES.items()
    }
    struct_expr = record({"section": literal(section), **columns})
    return f"transform({SECTIONS[section]}, entry -> {struct_expr})"
