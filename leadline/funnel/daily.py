"""Daily funnel aggregation. Visits are grouped by appointment date and closings by sale date."""

from pyspark.sql import DataFrame

from leadline.crm import CUSTOMER_KEY, visit_attended, visit_missed
from leadline.functions.ratios import Rounding, percent
from leadline.functions.sql import exprs, literal, to_money, sums
from leadline.functions.text import classify, contains_any
from leadline.operators.bloom import BloomFilter, is_worth_filtering
from leadline.operators.joins import lookup
from leadline.operators.rows import repeat_rows, union_by_name
from leadline.settings import Settings

FUNNEL_KEY = ["tenant", "day", "product"]
MEASURES = ["evaluations", "attended", "closed", "revenue"]
VISIT_KEY = ["tenant", "customer_id", "visit_day"]


def product_of_service(settings: Settings) -> str:
    """Build an expression mapping ``service_name`` to a product; null if no rule matches."""
    return classify("service_name", settings.funnel.products)


def evaluation_visits(appointments: DataFrame, settings: Settings) -> DataFrame:
    """Return the quote visits that are product evaluations."""
    is_evaluation = contains_any("service_name", settings.funnel.evaluations)
    return appointments.filter(f"service_budget AND {is_evaluation}")


def product_visits(appointments: DataFrame, settings: Settings) -> DataFrame:
    """Return the quote visits used for attribution: evaluations and ``other_product_visits``."""
    rules = settings.funnel
    is_product_visit = contains_any(
        "service_name", rules.evaluations + rules.other_product_visits
    )
    return appointments.filter(f"service_budget AND {is_product_visit}")


def attendance_daily(appointments: DataFrame, settings: Settings) -> DataFrame:
    """Evaluations, attendances and no-shows per day and product, the unknown product included."""
    period_appointments = appointments.filter(
        settings.funnel_period.contains("start_date")
    )
    product_expr = product_of_service(settings)
    return (
        evaluation_visits(period_appointments, settings)
        .selectExpr(
            "tenant",
            "date(start_date) AS day",
            f"{product_expr} AS product",
            "status_id",
        )
        .groupBy(*FUNNEL_KEY)
        .agg(
            *exprs(
                "count(*) AS evaluations",
                f"count_if({visit_attended(settings)}) AS attended",
                f"count_if({visit_missed(settings)}) AS no_shows",
            )
        )
    )


def converted_deals(deals: DataFrame, settings: Settings) -> DataFrame:
    """Return the deal rows converted in the funnel period, with sale and booked visit dates."""
    return deals.filter(settings.funnel_period.contains("converted_at")).selectExpr(
        "tenant",
        "deal_id",
        "customer_id",
        "date(customer_appointment_date) AS visit_day",
        "date(converted_at) AS day",
        "total_price",
    )


def attribute_deals(
    converted: DataFrame,
    appointments: DataFrame,
    settings: Settings,
    per_visit: bool = False,
) -> DataFrame:
    """Attribute each converted deal row to the products of its customer's visits on the booked day.

    The full visit history is read, since a deal can close long after its visit. Few visits match a
    deal that closed in the period, so unless the table is very small, a Bloom filter on the deals'
    join keys prunes the rest during the scan.
    """
    if is_worth_filtering(appointments):
        bloom_filter = BloomFilter(converted, VISIT_KEY)
        appointments = appointments.filter(
            bloom_filter.may_hold(*CUSTOMER_KEY, "date(start_date)")
        )
    return match_visits(converted, appointments, settings, per_visit)


def match_visits(
    converted: DataFrame,
    appointments: DataFrame,
    settings: Settings,
    per_visit: bool = False,
) -> DataFrame:
    """Join converted deals to prefiltered visits; this is the join step of ``attribute_deals``.

    Each output row represents ``matches`` deal-visit pairs: visits are aggregated before the join
    to avoid fan-out when both sides have duplicate keys. If ``per_visit`` is true, visits are also
    grouped by start time, which is returned as ``visit_at``.
    """
    visits = product_visits(appointments, settings).selectExpr(
        "tenant",
        "customer_id",
        "date(start_date) AS visit_day",
        f"{product_of_service(settings)} AS product",
        *(["start_date AS visit_at"] if per_visit else []),
    )
    visits = visits.groupBy(*visits.columns).agg(*exprs("count(*) AS matches"))
    return lookup(converted, visits, VISIT_KEY).selectExpr(
        "* EXCEPT (product, matches)",
        f"coalesce(product, {literal(settings.funnel.other_product)}) AS product",
        "coalesce(matches, 1) AS matches",
    )


def deal_visit_pairs(
    deals: DataFrame, appointments: DataFrame, settings: Settings
) -> DataFrame:
    """Return one row per converted deal row and matching visit; unmatched deal rows appear once."""
    attributed = attribute_deals(
        converted_deals(deals, settings), appointments, settings, True
    )
    columns = [
        "tenant",
        "deal_id",
        "day",
        "visit_at",
        "product",
        "total_price",
        "matches",
    ]
    return repeat_rows(attributed.selectExpr(*columns), "matches")


def closings_daily(attributed: DataFrame) -> DataFrame:
    """Aggregate distinct deals and revenue per day and product; a price counts once per match."""
    return attributed.groupBy(*FUNNEL_KEY).agg(
        *exprs(
            "count(DISTINCT deal_id) AS closed",
            f"{to_money('sum(total_price * matches)')} AS revenue",
        )
    )


def join_funnel_stages(attendance: DataFrame, closings: DataFrame) -> DataFrame:
    """Combine attendance and closings into one row per day and product in either input, with rates.

    Rows with a null product are kept, but their measures are zero. The conversion rate is null on
    days with no closings, and can exceed 100 because the two inputs use different date columns.
    """
    return (
        union_by_name([attendance, closings])
        .groupBy(*FUNNEL_KEY)
        .agg(*exprs(*sums(*MEASURES, where="product IS NOT NULL")))
        .selectExpr(
            *FUNNEL_KEY,
            "evaluations",
            "attended",
            f"{percent('attended', 'evaluations', Rounding.HALF_UP)} AS attendance_pct",
            "closed",
            f"{percent('nullif(closed, 0)', 'attended', Rounding.HALF_UP)} AS conversion_pct",
            "revenue",
        )
    )


def build_daily_funnel(
    appointments: DataFrame,
    converted: DataFrame,
    settings: Settings,
    recent_appointments: DataFrame | None = None,
) -> DataFrame:
    """Build the daily funnel from the output of ``converted_deals``.

    Deal attribution needs the full visit history, but attendance only needs the funnel period.
    Pass that subset as ``recent_appointments`` if it can be read without a full scan, as in a
    data lake.
    """
    attributed = attribute_deals(converted, appointments, settings)
    attendance = attendance_daily(
        appointments if recent_appointments is None else recent_appointments, settings
    )
    return join_funnel_stages(attendance, closings_daily(attributed))


def daily_funnel(
    appointments: DataFrame,
    deals: DataFrame,
    settings: Settings,
    recent_appointments: DataFrame | None = None,
) -> DataFrame:
    """Evaluations, attendance, closings and revenue per tenant, day and product."""
    return build_daily_funnel(
        appointments, converted_deals(deals, settings), settings, recent_appointments
    )
