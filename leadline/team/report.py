"""Team report: an ordered roster for each of the three roles, with monthly records per person."""

from pyspark.sql import DataFrame

from leadline.functions.sql import literal, record
from leadline.operators.rows import union_by_name
from leadline.settings import Settings
from leadline.storage.reports import (
    group_into_documents,
    page_start,
    report,
    collect_sorted_list,
)
from leadline.team.roster import EVALUATOR, MEASURE_TYPES, SDR, SELLER, Role

TEAM_REPORT = report(
    "team",
    """updated_at DATE, start DATE, end DATE,
    vendedores ARRAY<STRUCT<nome: STRING, meses: ARRAY<STRUCT<
        mes: STRING, vendas: BIGINT, faturamento: DECIMAL(28,2), clientes: BIGINT>>>>,
    sdrs ARRAY<STRUCT<nome: STRING, meses: ARRAY<STRUCT<
        mes: STRING, leads: BIGINT, agendou: BIGINT, compareceu: BIGINT, convertidos: BIGINT>>>>,
    avaliadores ARRAY<STRUCT<nome: STRING, meses: ARRAY<STRUCT<
        mes: STRING, avaliacoes: BIGINT, compareceram: BIGINT, converteram: BIGINT,
        faturamento: DECIMAL(28,2)>>>>""",
    paged=["vendedores", "sdrs", "avaliadores"],
)

# Section and field names used by the dashboards, and their mapping to roles and measures.
SECTIONS = {SELLER: "vendedores", SDR: "sdrs", EVALUATOR: "avaliadores"}
_MONTH_FIELDS = {
    SELLER: {"vendas": "sales", "faturamento": "revenue", "clientes": "customers"},
    SDR: {
        "leads": "leads",
        "agendou": "booked",
        "compareceu": "attended",
        "convertidos": "converted",
    },
    EVALUATOR: {
        "avaliacoes": "evaluations",
        "compareceram": "attended",
        "converteram": "converted",
        "faturamento": "revenue",
    },
}


def build_team_documents(
    roster: DataFrame, tenants: DataFrame, settings: Settings
) -> DataFrame:
    """Build paginated report documents from the roster.

    A tenant with no qualified staff gets one document with empty rosters.
    """
    paged_staff = roster.selectExpr("*", page_start(settings.page_size))
    pages = union_by_name(
        [paged_staff, tenants.selectExpr("tenant", "1 AS first_position")]
    )
    roster_exprs = (
        f"{_serialize_roster_expr(role)} AS {section}"
        for role, section in SECTIONS.items()
    )
    period = settings.history_period
    return group_into_documents(
        pages, ["tenant", "first_position"], *roster_exprs
    ).selectExpr(
        "tenant",
        f"{literal(settings.as_of)} AS updated_at",
        f"{literal(period.start)} AS start",
        f"{literal(period.end)} AS end",
        "first_position",
        *SECTIONS.values(),
    )


def parse_team_staff(documents: DataFrame) -> DataFrame:
    """Parse team documents into staff rows for the leaderboards, including roster ``position``."""
    staff_expr = f"concat({', '.join(map(_parse_roster_expr, SECTIONS))})"
    staff = documents.selectExpr("tenant", f"inline({staff_expr})")
    return staff.selectExpr("*", "-position AS standing")


def parse_team_records(documents: DataFrame) -> DataFrame:
    """Flatten team documents to one row per monthly record, with the person's role and position."""
    return parse_team_staff(documents).selectExpr(
        "tenant", "role", "position", "name", "inline(months)"
    )


def _serialize_roster_expr(role: Role) -> str:
    fields = {field: f"m.{measure}" for field, measure in _MONTH_FIELDS[role].items()}
    month_struct = record({"mes": "date_format(m.month, 'yyyy-MM')", **fields})
    person_struct = record(
        {"nome": "name", "meses": f"transform(months, m -> {month_struct})"}
    )
    return collect_sorted_list(
        person_struct, f"role = {literal(role.name)}", "position"
    )


def _parse_roster_expr(role: Role) -> str:
    measures = {
        measure: f"CAST(NULL AS {dtype})" for measure, dtype in MEASURE_TYPES.items()
    }
    measures |= {
        measure: f"m.{field}" for field, measure in _MONTH_FIELDS[role].items()
    }
    month_struct = record({"month": "date(m.mes)", **measures})
    person_fields = {
        "role": literal(role.name),
        "position": "coalesce(first_position, 1) + index",
        "name": "person.nome",
        "months": f"transform(person.meses, m -> {month_struct})",
    }
    return f"transform({SECTIONS[role]}, (person, index) -> {record(person_fields)})"
