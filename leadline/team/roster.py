"""Role definitions and selection of the staff who meet each role's reporting threshold."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import asc, desc

from leadline.functions.sql import exprs, literal, to_money, record
from leadline.functions.text import strip
from leadline.operators.ordering import with_row_numbers
from leadline.operators.rows import union_by_name
from leadline.settings import Settings, TeamRules
from leadline.sources.schemas import APPOINTMENTS, DEALS, SALES_ORDERS
from leadline.sources.tables import Tables
from leadline.team import monthly

# SQL types of the measures across all roles. Measures that do not apply to a role are null.
MEASURE_TYPES = {
    "sales": "BIGINT",
    "customers": "BIGINT",
    "leads": "BIGINT",
    "booked": "BIGINT",
    "evaluations": "BIGINT",
    "attended": "BIGINT",
    "converted": "BIGINT",
    "revenue": "DECIMAL(28,2)",
}


@dataclass(frozen=True)
class Role:
    """A staff role and the measures used for its eligibility, roster sort order and ranking."""

    name: str
    admitted_by: str
    floor: Callable[[TeamRules], int]
    listed_by: str
    ranked_by: str


SELLER = Role(
    "seller", "revenue", lambda rules: rules.min_seller_revenue, "revenue", "revenue"
)
SDR = Role("sdr", "leads", lambda rules: rules.min_sdr_leads, "leads", "booked")
EVALUATOR = Role(
    "evaluator",
    "attended",
    lambda rules: rules.min_evaluator_attended,
    "converted",
    "converted",
)
ROLES = (SELLER, SDR, EVALUATOR)


def qualified_staff(records: DataFrame, role: Role, settings: Settings) -> DataFrame:
    """Return one row per person who meets the role's threshold, with a sorted ``months`` array.

    Records are grouped by trimmed name. Those whose names match only after trimming are not
    merged, so a person can have several records for one month. ``standing`` is the roster sort key.
    """
    measures = {
        measure: measure if measure in records.columns else f"CAST(NULL AS {dtype})"
        for measure, dtype in MEASURE_TYPES.items()
    }
    group_keys = ["tenant", f"{literal(role.name)} AS role", f"{strip('name')} AS name"]
    return (
        records.groupBy(*exprs(*group_keys))
        .agg(
            *exprs(
                f"sum({role.admitted_by}) >= {literal(role.floor(settings.team))} AS qualifies",
                f"{to_money(f'sum({role.listed_by})')} AS standing",
                f"sort_array(collect_list({record({'month': 'month', **measures})})) AS months",
            )
        )
        .filter("qualifies")
        .drop("qualifies")
    )


def all_qualified_staff(tables: Tables, settings: Settings) -> DataFrame:
    """Return the union of the qualified staff of all three roles."""
    orders, deals, appointments = (
        tables.during(table, settings.history_period)
        for table in (SALES_ORDERS, DEALS, APPOINTMENTS)
    )
    records_by_role = {
        SELLER: monthly.seller_monthly(orders, settings),
        SDR: monthly.sdr_monthly(deals, settings),
        EVALUATOR: monthly.evaluator_monthly(
            appointments, tables.sales_orders, settings
        ),
    }
    return union_by_name(
        qualified_staff(df, role, settings) for role, df in records_by_role.items()
    )


def roster_order() -> list[Column]:
    """Return the roster sort order, which is also the tiebreaker for every ranking."""
    return [desc("standing"), asc("name")]


def build_roster(staff: DataFrame) -> DataFrame:
    """Add each person's ``position`` within their tenant and role."""
    return with_row_numbers(staff, ["tenant", "role"], roster_order())
