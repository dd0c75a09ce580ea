"""Aggregations of the daily funnel by period, week, product and stage.

The daily funnel has only a few rows per tenant and day, so these queries do not scale with the
fact tables. Rates are always ratios of sums, never averages of daily rates.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame

from leadline.functions.ratios import band, grade, percent, ratio
from leadline.functions.sql import (
    array_of,
    exprs,
    explode_variants,
    literal,
    to_money,
    sums,
)
from leadline.funnel.daily import MEASURES
from leadline.operators.calendar import (
    IN_PERIOD,
    PERIOD_COLUMNS,
    clamp_periods,
    with_run_ids,
    period_totals,
)
from leadline.periods import Period
from leadline.settings import Settings

# Weeks 1-3 are days 1-7, 8-14 and 15-21; week 4 is the rest of the month.
_WEEK_OF_MONTH = "int(least((dayofmonth(day) + 6) div 7, 4))"
_ATTENDANCE_PCT = percent("attended", "evaluations")
_CONVERSION_PCT = percent("closed", "attended")
_AVG_TICKET = ratio("revenue", "closed")
_DATE_RANGE_AGGS = ["min(day) AS first_day", "max(day) AS last_day"]
_DAY_WINDOW = "OVER (PARTITION BY tenant, day)"


def with_rates(totals: DataFrame) -> DataFrame:
    """Add attendance rate, conversion rate and average ticket, each null on a zero denominator."""
    return totals.selectExpr(
        "*",
        f"{_ATTENDANCE_PCT} AS attendance_pct",
        f"{_CONVERSION_PCT} AS conversion_pct",
        f"{_AVG_TICKET} AS avg_ticket",
    )


def with_bands(rates: DataFrame, settings: Settings) -> DataFrame:
    """Classify the attendance and conversion rates as low, middle or high."""
    return rates.selectExpr(
        "*",
        f"{band('attendance_pct', settings.funnel.attendance_band)} AS attendance_band",
        f"{band('conversion_pct', settings.funnel.conversion_band)} AS conversion_band",
    )


def period_kpis(
    funnel: DataFrame, periods: Mapping[str, Period], settings: Settings
) -> DataFrame:
    """Return headline KPIs per tenant and period, with both rates graded good or bad."""
    thresholds = (("good", settings.funnel.good_headline_pct),)
    totals = period_totals(funnel, ["tenant"], MEASURES, periods, keep_empty=True)
    return with_rates(totals).selectExpr(
        "*",
        f"{grade('attendance_pct', thresholds, 'bad')} AS attendance_band",
        f"{grade('conversion_pct', thresholds, 'bad')} AS conversion_band",
    )


def clamped_totals(funnel: DataFrame, periods: Mapping[str, Period]) -> DataFrame:
    """Return active days and revenue for each period, clamped to the tenant's date range."""
    daily_revenue = funnel.groupBy("tenant", "day").agg(*exprs(*sums("revenue")))
    return (
        clamp_periods(daily_revenue, ["tenant"], periods)
        .groupBy("tenant", *PERIOD_COLUMNS, "clamped")
        .agg(
            *exprs(
                f"count_if({IN_PERIOD}) AS active_days",
                *sums("revenue", where=IN_PERIOD),
            )
        )
    )


def product_summary(funnel: DataFrame, period: Period, settings: Settings) -> DataFrame:
    """Return totals and rates per configured product, with zero totals if it has no rows."""
    condition = f"product = named AND {period.contains('day')}"
    totals = (
        funnel.selectExpr(
            "*", f"explode({array_of(settings.funnel.product_names)}) AS named"
        )
        .groupBy("tenant", "named")
        .agg(*exprs(*sums(*MEASURES, where=condition)))
    )
    return with_rates(totals.withColumnRenamed("named", "product"))


def day_totals(funnel: DataFrame, period: Period) -> DataFrame:
    """Return each product's daily closed deals and revenue, plus the totals across products."""
    return funnel.filter(
        f"product IS NOT NULL AND {period.contains('day')}"
    ).selectExpr(
        "tenant",
        "product",
        "day",
        "closed",
        "revenue",
        f"sum(closed) {_DAY_WINDOW} AS day_closed",
        f"{to_money(f'sum(revenue) {_DAY_WINDOW}')} AS day_revenue",
    )


def with_week_groups(funnel: DataFrame, keys: list[str]) -> DataFrame:
    """Add the ``week`` of the month and a ``run`` ID that changes only when the week does.

    On sparse data, the same week number in two different months can therefore share a run ID.
    """
    return with_run_ids(
        funnel.selectExpr("*", f"{_WEEK_OF_MONTH} AS week"), keys, "day", "week"
    )


def week_subtotals(funnel: DataFrame, period: Period, settings: Settings) -> DataFrame:
    """Return totals per product and week of the month, with both rates and their bands."""
    filtered = funnel.filter(f"product IS NOT NULL AND {period.contains('day')}")
    totals = (
        with_week_groups(filtered, ["tenant", "product"])
        .groupBy("tenant", "product", "run")
        .agg(*exprs(*_DATE_RANGE_AGGS, "min(week) AS week", *sums(*MEASURES)))
    )
    return with_bands(with_rates(totals.drop("run")), settings)


def rollup(funnel: DataFrame, period: Period, product: str | None = None) -> DataFrame:
    """Return detail rows, daily totals, weekly subtotals and the period total in one DataFrame.

    If ``product`` is given, only days with a row for that product are kept. Daily totals still
    cover all products, to show its share of the day; the other levels cover only that product.
    """
    product_filter = "true" if product is None else f"product <=> {literal(product)}"
    df = funnel.filter(period.contains("day")).selectExpr(
        "*", f"{product_filter} AS chosen"
    )
    if product is not None:
        df = df.selectExpr("*", f"bool_or(chosen) {_DAY_WINDOW} AS shown").filter(
            "shown"
        )
    levels = [
        {
            "level": "'detail'",
            "of_run": "run",
            "of_day": "day",
            "of_product": "product",
        },
        {"level": "'day'", "of_run": "run", "of_day": "day", "of_product": "NULL"},
        {"level": "'week'", "of_run": "run", "of_day": "NULL", "of_product": "NULL"},
        {"level": "'total'", "of_run": "NULL", "of_day": "NULL", "of_product": "NULL"},
    ]
    rate_aggs = [
        "max(attendance_pct) AS attendance_pct",
        "max(conversion_pct) AS conversion_pct",
    ]
    return (
        with_week_groups(df, ["tenant"])
        .selectExpr("*", explode_variants(levels))
        .filter("chosen OR level = 'day'")
        .groupBy("tenant", *levels[0])
        .agg(*exprs(*_DATE_RANGE_AGGS, *sums(*MEASURES), *rate_aggs))
        .selectExpr(
            "tenant",
            "level",
            "first_day",
            "last_day",
            "of_product AS product",
            *MEASURES,
            f"if(level = 'detail', attendance_pct, {_ATTENDANCE_PCT}) AS attendance_pct",
            f"if(level = 'detail', conversion_pct, {_CONVERSION_PCT}) AS conversion_pct",
            f"{_AVG_TICKET} AS avg_ticket",
        )
    )


def revenue_pivot(funnel: DataFrame, period: Period, settings: Settings) -> DataFrame:
    """Pivot revenue, rounded to whole units, to a row per active day and a column per product."""
    products = [*settings.funnel.product_names, settings.funnel.other_product]
    pivot_aggs = (
        f"sum(if(product = {literal(name)}, bigint(floor(revenue + 0.5)), 0)) AS `{name.lower()}`"
        for name in products
    )
    return (
        funnel.filter(period.contains("day"))
        .groupBy("tenant", "day")
        .agg(*exprs(*pivot_aggs))
    )


def stage_funnel(funnel: DataFrame, period: Period, settings: Settings) -> DataFrame:
    """Evaluations, attendances and closings of the named products, as shares of evaluations."""
    condition = f"product <> {literal(settings.funnel.other_product)} AND {period.contains('day')}"
    stages = ["evaluations", "attended", "closed"]
    stage_rows = (
        {"stage": literal(stage), "position": literal(position), "total": stage}
        for position, stage in enumerate(stages, start=1)
    )
    pct_expr = percent("total", "greatest(evaluations, 1)")
    return (
        funnel.groupBy("tenant")
        .agg(*exprs(*sums(*stages, where=condition)))
        .selectExpr("*", explode_variants(stage_rows))
        .selectExpr("tenant", "stage", "position", "total", f"{pct_expr} AS pct")
    )
