"""Named funnel queries. Each reads a directory of source tables and returns a DataFrame."""

from collections.abc import Mapping
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from leadline.funnel import audit, daily, views
from leadline.operators.rows import filter_by_values
from leadline.periods import Period, calendar_presets
from leadline.settings import DEFAULTS, Settings
from leadline.sources.changes import apply_updates
from leadline.sources.schemas import APPOINTMENTS
from leadline.sources.tables import Tables

# Sample custom date range, clamped along with the presets when the caller passes no periods.
_SAMPLE_CUSTOM_PERIOD = Period.spanning(date(2026, 6, 15), date(2026, 3, 1))


def daily_funnel(
    spark: SparkSession, source: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Evaluations, attendance, closings and revenue per day and product."""
    tables = Tables.open(spark, source, settings)
    return daily.daily_funnel(tables.appointments, tables.deals, settings)


def attendance_daily(
    spark: SparkSession, source: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count evaluation visits, attendances and no-shows per day and product."""
    visits = Tables.open(spark, source, settings).during(
        APPOINTMENTS, settings.funnel_period
    )
    return daily.attendance_daily(visits, settings)


def deal_product_attribution(
    spark: SparkSession, source: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Attribute each closed deal to the product of every visit by its customer on the booked day."""
    tables = Tables.open(spark, source, settings)
    return daily.deal_visit_pairs(tables.deals, tables.appointments, settings)


def closings_daily(
    spark: SparkSession, source: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Aggregate closed deals and revenue per sale date and product."""
    return daily.closings_daily(_load_attributed_deals(spark, source, settings))


def closings_counted_once(
    spark: SparkSession, source: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Measure how much duplicate rows and same-day visits inflate closings and revenue."""
    return audit.compare_deduplicated_closings(
        _load_attributed_deals(spark, source, settings), settings
    )


def funnel_period_kpis(
    spark: SparkSession,
    source: str,
    settings: Settings = DEFAULTS,
    product: str | None = None,
) -> DataFrame:
    """Compute graded KPIs for each calendar preset, optionally filtered to one product."""
    funnel = filter_by_values(daily_funnel(spark, source, settings), product=product)
    return views.period_kpis(funnel, calendar_presets(settings.as_of), settings)


def funnel_clamped_periods(
    spark: SparkSession,
    source: str,
    settings: Settings = DEFAULTS,
    periods: Mapping[str, Period] | None = None,
) -> DataFrame:
    """Clamp the requested periods to each tenant's funnel date range and compute their totals."""
    periods = periods or {
        **calendar_presets(settings.as_of),
        "custom": _SAMPLE_CUSTOM_PERIOD,
    }
    return views.clamped_totals(daily_funnel(spark, source, settings), periods)


def product_summary(
    spark: SparkSession,
    source: str,
    settings: Settings = DEFAULTS,
    period: Period | None = None,
) -> DataFrame:
    """Summarize volume, rates and ticket size for each configured product."""
    funnel = daily_funnel(spark, source, settings)
    return views.product_summary(funnel, period or settings.view_period, settings)


def funnel_day_totals(
    spark: SparkSession,
    source: str,
    settings: Settings = DEFAULTS,
    period: Period | None = None,
) -> DataFrame:
    """Return daily closings and revenue per product, with each day's totals across products."""
    return views.day_totals(
        daily_funnel(spark, source, settings), period or settings.view_period
    )


def funnel_week_subtotals(
    spark: SparkSession,
    source: str,
    settings: Settings = DEFAULTS,
    period: Period | None = None,
) -> DataFrame:
    """Aggregate the funnel by product and week of month, with attendance and conversion bands."""
    funnel = daily_funnel(spark, source, settings)
    return views.week_subtotals(funnel, period or settings.view_period, settings)


def revenue_pivot(
    spark: SparkSession,
    source: str,
    settings: Settings = DEFAULTS,
    period: Period | None = None,
) -> DataFrame:
    """Pivot daily revenue by product."""
    funnel = daily_funnel(spark, source, settings)
    return views.revenue_pivot(funnel, period or settings.view_period, settings)


def stage_funnel(
    spark: SparkSession,
    source: str,
    settings: Settings = DEFAULTS,
    period: Period | None = None,
) -> DataFrame:
    """Count how many evaluations reach the attendance and closing stages."""
    funnel = daily_funnel(spark, source, settings)
    return views.stage_funnel(funnel, period or settings.view_period, settings)


def funnel_restatement(
    spark: SparkSession, source: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return funnel metrics changed by late deal updates; if empty, no republish is needed."""
    tables = Tables.open(spark, source, settings)
    select_converted = partial(daily.converted_deals, settings=settings)
    before, after = (
        daily.build_daily_funnel(tables.appointments, deals, settings)
        for deals in (
            select_converted(tables.deals),
            apply_updates(tables.deals, tables.deal_updates, select_converted),
        )
    )
    return audit.diff_closings(before, after)


def revenue_reconciliation(
    spark: SparkSession, source: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the customers whose funnel (deal) revenue differs from seller (order) revenue."""
    tables = Tables.open(spark, source, settings)
    return audit.revenue_reconciliation(tables.deals, tables.sales_orders, settings)


def attendance_reconciliation(
    spark: SparkSession, source: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Reconcile lead attendance (used to evaluate ads) with the calendar (used by the funnel)."""
    tables = Tables.open(spark, source, settings)
    return audit.attendance_reconciliation(tables.deals, tables.appointments, settings)


def _load_attributed_deals(
    spark: SparkSession, source: str, settings: Settings
) -> DataFrame:
    tables = Tables.open(spark, source, settings)
    converted = daily.converted_deals(tables.deals, settings)
    return daily.attribute_deals(converted, tables.appointments, settings)
