"""Detection of week-over-week coverage drops, which indicate a broken integration.

For a given run date, the current week is that day plus the seven days before it. The previous
week is the seven days before that.
"""

from datetime import timedelta
from decimal import Decimal

from pyspark.sql import DataFrame

from leadline.coverage.rates import daily_counts
from leadline.crm import LEAD_TRACKED
from leadline.functions.ratios import Rounding, percent
from leadline.functions.sql import exprs, literal
from leadline.operators.joins import with_group_totals
from leadline.operators.rows import union_by_name
from leadline.periods import Period
from leadline.session import checkpoint
from leadline.settings import Settings

_CURRENT_DAYS_BACK = 7
_PREVIOUS_DAYS_BACK = 14
_COMPARISON_COLUMNS = ["current_leads", "previous_leads", "current_pct", "previous_pct"]

# Alert message shown on the dashboards. The placeholders are the previous and current coverage.
_ALERT_TEMPLATE = "REGRESSAO: cobertura caiu de %s%% para %s%% — investigar integracao"


def comparison_period(settings: Settings) -> Period:
    """Return the period spanning the run date's current and previous weeks."""
    return Period.days_back(settings.as_of, _PREVIOUS_DAYS_BACK)


def regression_history(
    deals: DataFrame, run_dates: Period, settings: Settings, keep_empty: bool = True
) -> DataFrame:
    """Run the regression check for every tenant and run date, including weeks with no leads.

    If ``keep_empty`` is false, rows with no leads in either week are omitted, which saves a scan.
    """
    scan_period = Period(
        run_dates.start - timedelta(_PREVIOUS_DAYS_BACK), run_dates.end
    )
    daily = _explode_run_dates(
        daily_counts(deals.filter(scan_period.contains("created_at")))
    )
    daily = daily.filter(run_dates.contains("run_date"))
    if not keep_empty:
        return _compare_weeks(daily, settings)
    run_date_expr = (
        f"explode(sequence({literal(run_dates.start)}, {literal(run_dates.end)}))"
    )
    date_spine = (
        deals.select("tenant")
        .distinct()
        .selectExpr("tenant", f"{run_date_expr} AS run_date")
    )
    return _compare_weeks(union_by_name([daily, date_spine]), settings)


def check_regression(
    deals: DataFrame, settings: Settings, keep_empty: bool = True
) -> DataFrame:
    """Return one row per tenant for the run date, with ``alert`` set if coverage regressed."""
    run_period = Period(settings.as_of, settings.as_of)
    alert_expr = f"format_string({literal(_ALERT_TEMPLATE)}, string(previous_pct), string(current_pct))"
    return regression_history(deals, run_period, settings, keep_empty).selectExpr(
        "tenant", *_COMPARISON_COLUMNS, f"if(regressed, {alert_expr}, NULL) AS alert"
    )


def regression_alerts(daily: DataFrame, settings: Settings) -> DataFrame:
    """Return the run dates on which coverage regressed, up to each tenant's latest lead."""
    with_latest_day = daily.selectExpr(
        "*", "max(day) OVER (PARTITION BY tenant) AS latest"
    )
    checks = _compare_weeks(
        _explode_run_dates(with_latest_day).filter("run_date <= latest"), settings
    )
    return checks.filter("regressed").select(
        "tenant", "run_date", "current_pct", "previous_pct"
    )


def drop_by_origin(deals: DataFrame, settings: Settings) -> DataFrame:
    """Break down the week-over-week coverage drop by origin; ``points_lost`` sums to the drop."""
    both_weeks = comparison_period(settings)
    in_current_week = Period.days_back(settings.as_of, _CURRENT_DAYS_BACK).contains(
        "created_at"
    )
    origin_counts = checkpoint(
        deals.filter(both_weeks.contains("created_at"))
        .groupBy(*exprs("tenant", "deal_origin_name AS origin"))
        .agg(
            *exprs(
                f"count_if({in_current_week}) AS current",
                f"count_if(NOT {in_current_week}) AS previous",
                f"count_if({in_current_week} AND NOT {LEAD_TRACKED}) AS current_untracked",
                f"count_if(NOT {in_current_week} AND NOT {LEAD_TRACKED}) AS previous_untracked",
            )
        )
    )
    total_aggs = ["sum(current) AS current_leads", "sum(previous) AS previous_leads"]
    current_untracked_pct = percent("current_untracked", "current_leads")
    previous_untracked_pct = percent("previous_untracked", "previous_leads")
    return (
        with_group_totals(origin_counts, ["tenant"], "origin", *total_aggs)
        .filter("current_leads > 0 AND previous_leads > 0")
        .filter("current_untracked + previous_untracked > 0")
        .selectExpr(
            "tenant",
            "origin",
            "current_untracked",
            "previous_untracked",
            f"{current_untracked_pct} - {previous_untracked_pct} AS points_lost",
        )
    )


def _explode_run_dates(daily: DataFrame) -> DataFrame:
    """Explode each day into one row per run date whose comparison period includes it."""
    run_dates = f"sequence(day, date_add(day, {_PREVIOUS_DAYS_BACK}))"
    return daily.selectExpr("*", f"explode({run_dates}) AS run_date")


def _compare_weeks(daily: DataFrame, settings: Settings) -> DataFrame:
    """Compare both weeks' coverage per tenant and ``run_date``, given the exploded daily counts."""
    age_days = "datediff(run_date, day)"
    week_filters = {
        "current": f"{age_days} BETWEEN 0 AND {_CURRENT_DAYS_BACK}",
        "previous": f"{age_days} BETWEEN {_CURRENT_DAYS_BACK + 1} AND {_PREVIOUS_DAYS_BACK}",
    }
    total_aggs = (
        f"sum(if({predicate}, {measure}, 0)) AS {week}_{measure}"
        for week, predicate in week_filters.items()
        for measure in ("leads", "tracked")
    )
    rate_exprs = (
        f"{percent(f'{week}_tracked', f'{week}_leads', Rounding.HALF_EVEN)} AS {week}_pct"
        for week in week_filters
    )
    # Cast to decimal to avoid floating-point error: as doubles, 64.4 - 54.4 is slightly above 10.
    drop_points = "CAST(previous_pct - current_pct AS DECIMAL(4,1))"
    threshold = literal(Decimal(str(settings.coverage.regression_points)))
    return (
        daily.groupBy("tenant", "run_date")
        .agg(*exprs(*total_aggs))
        .selectExpr("*", *rate_exprs)
        .selectExpr(
            "tenant",
            "run_date",
            *_COMPARISON_COLUMNS,
            f"({drop_points} > {threshold}) IS TRUE AS regressed",
        )
    )
