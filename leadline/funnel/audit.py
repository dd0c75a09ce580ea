"""Funnel audits for double counting, discrepancies with other reports and stale results."""

from pyspark.sql import DataFrame

from leadline.crm import (
    CUSTOMER_KEY,
    LEAD_BOOKED,
    lead_attended,
    valid_orders,
    visit_attended,
)
from leadline.functions.sql import array_of, exprs, label, to_money
from leadline.funnel.daily import FUNNEL_KEY, VISIT_KEY
from leadline.operators.rows import union_by_name
from leadline.settings import Settings


def compare_deduplicated_closings(
    attributed: DataFrame, settings: Settings
) -> DataFrame:
    """Compare reported closings and revenue with the same metrics deduplicated by deal.

    Deduplication keeps each deal's latest day, then its highest-precedence product, at the
    maximum price.
    """
    product_precedence = array_of(
        [*settings.funnel.product_names, settings.funnel.other_product]
    )
    order_by = f"ORDER BY day DESC, array_position({product_precedence}, product)"
    return (
        attributed.groupBy(*FUNNEL_KEY, "deal_id")
        .agg(
            *exprs(
                "sum(total_price * matches) AS reported", "max(total_price) AS price"
            )
        )
        .selectExpr(
            "*", f"row_number() OVER (PARTITION BY tenant, deal_id {order_by}) AS place"
        )
        .groupBy(*FUNNEL_KEY)
        .agg(
            *exprs(
                "count(*) AS reported_closed",
                f"{to_money('sum(reported)')} AS reported_revenue",
                "count_if(place = 1) AS closed",
                f"{to_money('sum(price) FILTER (WHERE place = 1)')} AS revenue",
            )
        )
        .selectExpr("*", f"{to_money('reported_revenue - revenue')} AS overstated")
    )


def diff_closings(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return the days and products whose closings or revenue differ between two funnel versions."""
    metric_columns = [
        "closed_before",
        "closed_after",
        "revenue_before",
        "revenue_after",
    ]
    combined = union_by_name(
        df.selectExpr(
            *FUNNEL_KEY, f"closed AS closed_{version}", f"revenue AS revenue_{version}"
        )
        for version, df in (("before", before), ("after", after))
    )
    change_type = label(
        ("closed_before IS NULL", "added"),
        ("closed_after IS NULL", "removed"),
        ("closed_before <> closed_after OR revenue_before <> revenue_after", "changed"),
    )
    return (
        combined.groupBy(*FUNNEL_KEY)
        .agg(*exprs(*(f"max({column}) AS {column}" for column in metric_columns)))
        .selectExpr(*FUNNEL_KEY, f"{change_type} AS change", *metric_columns)
        .filter("change IS NOT NULL")
    )


def revenue_reconciliation(
    deals: DataFrame, sales_orders: DataFrame, settings: Settings
) -> DataFrame:
    """Return the customers whose closed-deal revenue differs from their valid-order revenue."""
    period = settings.history_period
    closed_deals = deals.filter(period.contains("converted_at"))
    orders = valid_orders(sales_orders, settings).filter(period.contains("created_at"))
    revenue_dfs = [
        closed_deals.selectExpr(*CUSTOMER_KEY, "coalesce(total_price, 0) AS sold"),
        orders.selectExpr(*CUSTOMER_KEY, "total_price AS ordered"),
    ]
    mismatch_type = label(
        ("ordered IS NULL", "deals_only"),
        ("sold IS NULL", "orders_only"),
        otherwise="amounts_differ",
    )
    return (
        union_by_name(revenue_dfs)
        .groupBy(*CUSTOMER_KEY)
        .agg(*exprs("sum(sold) AS sold", "sum(ordered) AS ordered"))
        .selectExpr(
            *CUSTOMER_KEY,
            f"{mismatch_type} AS kind",
            f"{to_money('sold')} AS deal_revenue",
            f"{to_money('ordered')} AS order_revenue",
        )
        .selectExpr("*", f"{to_money('deal_revenue - order_revenue')} AS difference")
        .filter("difference <> 0")
    )


def attendance_reconciliation(
    deals: DataFrame, appointments: DataFrame, settings: Settings
) -> DataFrame:
    """Count booked leads per month, split by whether their attendance matches the calendar."""
    bookings = deals.filter(LEAD_BOOKED).selectExpr(
        *CUSTOMER_KEY,
        "date(customer_appointment_date) AS visit_day",
        f"{lead_attended(settings)} AS on_lead",
    )
    visits = appointments.filter(
        "service_budget AND customer_id IS NOT NULL"
    ).selectExpr(
        *CUSTOMER_KEY,
        "date(start_date) AS visit_day",
        f"{visit_attended(settings)} AS on_calendar",
    )
    customer_days = (
        union_by_name([bookings, visits])
        .groupBy(*VISIT_KEY)
        .agg(
            *exprs(
                "count(on_lead) AS leads",
                "count_if(on_lead) AS claimed",
                "bool_or(on_calendar) AS on_calendar",
            )
        )
    )
    return (
        customer_days.filter("leads > 0")
        .groupBy(*exprs("tenant", "trunc(visit_day, 'month') AS month"))
        .agg(
            *exprs(
                "sum(leads) AS booked",
                "sum(if(on_calendar IS NULL, leads, 0)) AS no_visit",
                "sum(if(on_calendar, claimed, 0)) AS both_attended",
                "sum(if(NOT on_calendar, claimed, 0)) AS lead_only",
                "sum(if(on_calendar, leads - claimed, 0)) AS calendar_only",
                "sum(if(NOT on_calendar, leads - claimed, 0)) AS neither",
            )
        )
    )
