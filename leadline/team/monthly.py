"""Monthly metrics per person. Names are grouped as stored, without trimming whitespace."""

from pyspark.sql import DataFrame

from leadline.crm import (
    LEAD_BOOKED,
    LEAD_SOLD,
    ORDER_KEY,
    lead_attended,
    order_live,
    order_valid,
    valid_orders,
    visit_attended,
)
from leadline.functions.sql import exprs, to_money, sums
from leadline.functions.text import contains_any
from leadline.operators.bitmaps import count_distinct_per_word
from leadline.operators.joins import lookup
from leadline.operators.rows import union_by_name
from leadline.settings import Patterns, Settings

MONTH_KEY = ["tenant", "name", "month"]
SDR_MEASURES = ["leads", "booked", "attended", "converted"]


def seller_orders(sales_orders: DataFrame, settings: Settings) -> DataFrame:
    """Return valid orders attributed to a seller, adding ``name`` and ``month`` columns."""
    orders = valid_orders(sales_orders, settings)
    return _filter_attributed_rows(
        orders, "seller_name", "created_at", settings.team.house_sellers, settings
    )


def seller_monthly(sales_orders: DataFrame, settings: Settings) -> DataFrame:
    """Aggregate distinct orders, revenue and distinct customers per seller and month."""
    orders = seller_orders(sales_orders, settings)
    partial_aggs = [
        count_distinct_per_word(
            orders, MONTH_KEY, "order_id", "sales", "sum(total_price) AS revenue"
        ),
        count_distinct_per_word(orders, MONTH_KEY, "customer_id", "customers"),
    ]
    return (
        union_by_name(partial_aggs)
        .groupBy(*MONTH_KEY)
        .agg(*exprs(*sums("sales", "revenue", "customers")))
    )


def sdr_leads(deals: DataFrame, settings: Settings) -> DataFrame:
    """Return leads attributed to an SDR, adding ``name``, ``month`` and a 0/1 flag per stage."""
    leads = _filter_attributed_rows(
        deals, "employee_name", "created_at", settings.team.house_sdrs, settings
    )
    return leads.selectExpr(
        "*",
        "1L AS leads",
        f"bigint({LEAD_BOOKED}) AS booked",
        f"bigint({lead_attended(settings)}) AS attended",
        f"bigint({LEAD_SOLD}) AS converted",
    )


def sdr_monthly(deals: DataFrame, settings: Settings) -> DataFrame:
    """Count leads and their outcomes per SDR and lead creation month, regardless of outcome date."""
    return (
        sdr_leads(deals, settings).groupBy(*MONTH_KEY).agg(*exprs(*sums(*SDR_MEASURES)))
    )


def join_visit_orders(
    visits: DataFrame, sales_orders: DataFrame, settings: Settings
) -> DataFrame:
    """Join each visit to its order, pre-aggregated so that duplicate order rows do not fan out.

    ``pairs`` counts the order's rows, or is 1 if there are none; ``valid_pairs`` counts the rows
    that are valid sales; ``live_revenue`` sums the non-void rows, including refunds.
    """
    order_totals = sales_orders.groupBy(*ORDER_KEY).agg(
        *exprs(
            "count(*) AS pairs",
            f"count_if({order_valid(settings)}) AS valid_pairs",
            f"sum(total_price) FILTER (WHERE {order_live(settings)}) AS live_revenue",
        )
    )
    return lookup(visits, order_totals, ORDER_KEY).fillna(
        {"pairs": 1, "valid_pairs": 0}
    )


def evaluator_monthly(
    appointments: DataFrame, sales_orders: DataFrame, settings: Settings
) -> DataFrame:
    """Aggregate quote visits, attendance, conversions and order revenue per evaluator and month.

    Every (visit, order row) pair is counted, so an order with two visits counts twice.
    """
    quote_visits = appointments.filter("service_budget")
    visits = _filter_attributed_rows(
        quote_visits, "employee_name", "start_date", (), settings
    ).selectExpr(*MONTH_KEY, "order_id", f"{visit_attended(settings)} AS came")
    return (
        join_visit_orders(visits, sales_orders, settings)
        .groupBy(*MONTH_KEY)
        .agg(
            *exprs(
                "sum(pairs) AS evaluations",
                "sum(if(came, pairs, 0)) AS attended",
                "sum(if(came, valid_pairs, 0)) AS converted",
                f"{to_money('sum(live_revenue) FILTER (WHERE came)')} AS revenue",
            )
        )
    )


def _filter_attributed_rows(
    df: DataFrame,
    name_column: str,
    date_column: str,
    house_accounts: Patterns,
    settings: Settings,
) -> DataFrame:
    """Keep rows in the history period that have a name, excluding house accounts."""
    return (
        df.filter(settings.history_period.contains(date_column))
        .filter(f"NOT {contains_any(name_column, house_accounts)}")
        .selectExpr(
            "*", f"{name_column} AS name", f"trunc({date_column}, 'month') AS month"
        )
    )
