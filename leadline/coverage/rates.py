"""Tracking coverage (the share of leads with an ad or click ID) and causes of untracked leads."""

from typing import Literal

from pyspark.sql import DataFrame

from leadline.crm import LEAD_TRACKED
from leadline.functions.ratios import Rounding, grade, zero_if_null, percent
from leadline.functions.sql import exprs, explode_variants, label, literal, is_in, sums
from leadline.operators.calendar import with_run_ids, with_recency_rank
from leadline.periods import Period
from leadline.settings import Settings

LEAD_COUNT_AGGS = ["count(*) AS leads", f"count_if({LEAD_TRACKED}) AS tracked"]
COVERAGE_PCT = percent("tracked", "leads", Rounding.HALF_EVEN)


def untracked_cause_expr(settings: Settings) -> str:
    """Build an expression mapping an untracked lead's origin to a cause; null for tracked leads."""
    rules = settings.coverage
    return label(
        (LEAD_TRACKED, None),
        ("deal_origin_name IS NULL", rules.no_origin_cause),
        *(
            (is_in("deal_origin_name", origins), cause)
            for cause, origins in rules.causes
        ),
        otherwise=rules.other_cause,
    )


def below_alert(settings: Settings) -> str:
    """Build a predicate for unrounded coverage below the alert threshold."""
    return f"(100 * tracked < {literal(settings.coverage.alert_pct)} * leads)"


def daily_counts(deals: DataFrame) -> DataFrame:
    """Count total and tracked leads per tenant and creation day; undated leads have a null day."""
    return deals.groupBy(*exprs("tenant", "date(created_at) AS day")).agg(
        *exprs(*LEAD_COUNT_AGGS)
    )


def coverage_by(
    grain: Literal["day", "month"], deals: DataFrame, period: Period
) -> DataFrame:
    """Compute daily or monthly coverage for the leads created in the period."""
    grain_expr = {"day": "date(created_at)", "month": "trunc(created_at, 'month')"}[
        grain
    ]
    return (
        deals.filter(period.contains("created_at"))
        .groupBy(*exprs("tenant", f"{grain_expr} AS {grain}"))
        .agg(*exprs(*LEAD_COUNT_AGGS))
        .selectExpr("*", f"{COVERAGE_PCT} AS coverage_pct")
    )


def coverage_sections(deals: DataFrame, settings: Settings) -> DataFrame:
    """Aggregate leads by recent day, month of the year and recent untracked cause in one scan.

    ``section`` is ``day``, ``month`` or ``cause``. Cause rows have a lead count but null coverage.
    """
    recent = settings.coverage_period
    history = settings.history_period
    scan_filter = f"{recent.contains('created_at')} OR {history.contains('created_at')}"
    sections = [
        {
            "section": "'day'",
            "label": f"if({recent.contains('day')}, string(day), NULL)",
        },
        {
            "section": "'month'",
            "label": f"if({history.contains('day')}, left(day, 7), NULL)",
        },
        {"section": "'cause'", "label": f"if({recent.contains('day')}, cause, NULL)"},
    ]
    return (
        deals.filter(scan_filter)
        .groupBy(
            *exprs(
                "tenant",
                "date(created_at) AS day",
                f"{untracked_cause_expr(settings)} AS cause",
            )
        )
        .agg(*exprs(*LEAD_COUNT_AGGS))
        .selectExpr("*", explode_variants(sections))
        .filter("label IS NOT NULL")
        .groupBy("tenant", "section", "label")
        .agg(
            *exprs(
                *sums("leads"),
                "sum(tracked) FILTER (WHERE section <> 'cause') AS tracked",
            )
        )
        .selectExpr("*", f"{COVERAGE_PCT} AS coverage_pct")
    )


def untracked_causes(deals: DataFrame, settings: Settings) -> DataFrame:
    """Count recent untracked leads per cause, with each cause's share and rank (largest first)."""
    tenant_leads = "sum(leads) OVER (PARTITION BY tenant)"
    return (
        deals.filter(
            f"{settings.coverage_period.contains('created_at')} AND NOT {LEAD_TRACKED}"
        )
        .groupBy(*exprs("tenant", f"{untracked_cause_expr(settings)} AS cause"))
        .agg(*exprs("count(*) AS leads"))
        .selectExpr(
            "tenant",
            "cause",
            "row_number() OVER (PARTITION BY tenant ORDER BY leads DESC, cause) AS position",
            "leads",
            f"100 * leads / {tenant_leads} AS share_pct",
        )
    )


def coverage_kpis(sections: DataFrame, settings: Settings) -> DataFrame:
    """Compute coverage KPIs for the last week, the recent days, the latest month and the year.

    All periods except the year are graded. The last week is the seven days with leads before the
    latest one, which is excluded because its data is still incomplete.
    """
    period_filters = {
        "last_7": "section = 'day' AND recency BETWEEN 1 AND 7",
        "last_30": "section = 'day'",
        "latest_month": "section = 'month' AND recency = 0",
        "year": "section = 'month'",
    }
    membership_expr = explode_variants(
        {"period": literal(name), "member": predicate}
        for name, predicate in period_filters.items()
    )
    unrounded_pct = zero_if_null(percent("tracked", "leads"))
    thresholds = (
        ("green", settings.coverage.green_pct),
        ("yellow", settings.coverage.yellow_pct),
    )
    grade_expr = grade("coverage_pct", thresholds, "red")
    return (
        with_recency_rank(sections, ["tenant", "section"], "label")
        .selectExpr("*", membership_expr)
        .groupBy("tenant", "period")
        .agg(*exprs(*sums("leads", "tracked", where="member")))
        .selectExpr(
            "*",
            f"if(period = 'latest_month', {COVERAGE_PCT}, {unrounded_pct}) AS coverage_pct",
        )
        .selectExpr("*", f"if(period = 'year', NULL, {grade_expr}) AS band")
    )


def find_alert_streaks(daily: DataFrame, settings: Settings) -> DataFrame:
    """Find streaks of consecutive days with coverage below the alert threshold.

    ``shortfall`` is the number of additional tracked leads a streak needed to reach the target.
    """
    alert_days = daily.filter(f"day IS NOT NULL AND {below_alert(settings)}")
    required_tracked = f"ceil({literal(settings.coverage.target_pct)} * leads / 100)"
    return (
        with_run_ids(alert_days, ["tenant"], "day", "unix_date(day)", step=1)
        .groupBy("tenant", "run")
        .agg(
            *exprs(
                "min(day) AS first_day",
                "max(day) AS last_day",
                "int(count(*)) AS days",
                *sums("leads", "tracked"),
            )
        )
        .selectExpr(
            "* EXCEPT (run)",
            f"{percent('tracked', 'leads')} AS coverage_pct",
            f"{required_tracked} - tracked AS shortfall",
        )
    )
