"""Aggregate daily ad measures into totals and unit costs, and assign each ad a verdict.

All calculations are relative to a ``run_date`` column, so one pass can evaluate many run dates.
"""

from collections.abc import Iterable, Sequence
from datetime import date

from pyspark.sql import DataFrame

from leadline.ads.series import ACTIVE_DAY, MEASURES
from leadline.crm import AD_KEY
from leadline.functions.ratios import Rounding, percent, unit_cost
from leadline.functions.sql import array_of, case_when, exprs, label, literal, sums
from leadline.settings import AdRules, Settings

# Verdict values used by the dashboards: cut, fix tracking, scale, hold, still learning.
CUT = "vermelho"
BROKEN = "tracking"
SCALE = "verde"
HOLD = "amarelo"
LEARNING = "graca"
VERDICTS_BY_URGENCY = (CUT, BROKEN, SCALE, HOLD, LEARNING)

RATES = [
    "booking_pct",
    "attendance_pct",
    "coverage_pct",
    "cost_per_lead",
    "cost_per_attendance",
]
METRICS = [*MEASURES, "recent_spend", "age_days", *RATES]

# Dashboard action text for rules 1 to 8. The format arguments are age, leads and coverage.
_ACTION_TEMPLATES = (
    "EM APRENDIZADO (%1$sd / %2$s leads) — nao julgar",
    "COBERTURA %3$s%% — corrigir tracking antes de julgar",
    "ESCALAR +20%%",
    "MANTER",
    "CORTAR 50%% (pausar se 2a semana vermelha)",
    "ZERO comparecimentos com gasto relevante — cortar/pausar",
    "Amostra insuficiente — observar",
    "Gasto recente apenas (fora da janela) — aguardar maturacao",
)


def explode_run_dates(
    daily_df: DataFrame, run_dates: Iterable[date], settings: Settings
) -> DataFrame:
    """Replicate each daily row for every run date whose matured or recent window contains it."""
    return daily_df.selectExpr(
        "*", f"explode({array_of(run_dates)}) AS run_date"
    ).filter(
        f"datediff(run_date, day) BETWEEN 0 AND {literal(settings.ads.window_days_back)}"
    )


def window_totals(
    daily_df: DataFrame,
    settings: Settings,
    day_filter: str | None = None,
    extra_keys: Sequence[str] = (),
) -> DataFrame:
    """Sum each active ad's measures over days matching ``day_filter`` (default: matured window).

    ``recent_spend`` always covers the recent window, regardless of the filter. ``extra_keys``
    lists additional grouping columns, such as ad attributes.
    """
    recent_days = settings.ads.recent_days_back
    window_days = settings.ads.window_days_back
    days_ago = "datediff(run_date, day)"
    day_filter = day_filter or f"{days_ago} BETWEEN {recent_days + 1} AND {window_days}"
    return (
        daily_df.groupBy(*AD_KEY, "run_date", *extra_keys)
        .agg(
            *exprs(
                *sums(*MEASURES, where=day_filter),
                f"sum(if({days_ago} BETWEEN 0 AND {recent_days}, spend, 0)) AS recent_spend",
                f"bool_or({ACTIVE_DAY}) AS active",
            )
        )
        .filter("active")
        .drop("active")
    )


def with_metrics(
    totals_df: DataFrame, rounding: Rounding, has_coverage: str = "true"
) -> DataFrame:
    """Add ad age, stage conversion rates and unit costs.

    ``coverage_pct`` is leads per hundred conversations, or null unless ``has_coverage`` is true.
    """
    return totals_df.selectExpr(
        "*",
        "coalesce(datediff(run_date, first_spend_day), 0) AS age_days",
        f"{percent('booked', 'leads', rounding)} AS booking_pct",
        f"{percent('attended', 'booked', rounding)} AS attendance_pct",
        f"if({has_coverage}, {percent('leads', 'conversations', rounding)}, NULL) AS coverage_pct",
        f"{unit_cost('spend', 'leads', rounding)} AS cost_per_lead",
        f"{unit_cost('spend', 'attended', rounding, digits=0)} AS cost_per_attendance",
    )


def with_verdict(metrics_df: DataFrame, settings: Settings) -> DataFrame:
    """Add the number of the first matching ``rule``, with its ``verdict`` and ``action``."""
    conditions, verdicts = zip(*_verdict_conditions(settings.ads), strict=True)
    rule_expr = label(
        *((condition, number) for number, condition in enumerate(conditions, start=1))
    )
    action_cases = (
        (
            f"rule = {number}",
            f"format_string({literal(template)}, age_days, leads, coverage_pct)",
        )
        for number, template in enumerate(_ACTION_TEMPLATES, start=1)
    )
    return metrics_df.selectExpr("*", f"{rule_expr} AS rule").selectExpr(
        "*",
        f"element_at({array_of(verdicts)}, rule) AS verdict",
        f"{case_when(*action_cases)} AS action",
    )


def _verdict_conditions(rules: AdRules) -> list[tuple[str, str]]:
    """Return ``(condition, verdict)`` pairs in evaluation order."""
    is_new = f"age_days < {literal(rules.learning_days)}"
    has_few_leads = f"leads < {literal(rules.learning_leads)}"
    has_low_coverage = f"coverage_pct < {literal(rules.broken_coverage_pct)}"
    has_enough_conversations = (
        f"conversations >= {literal(rules.broken_coverage_conversations)}"
    )
    return [
        (f"{is_new} AND {has_few_leads}", LEARNING),
        (f"{has_low_coverage} AND {has_enough_conversations}", BROKEN),
        (f"cost_per_attendance < {literal(rules.scale_below)}", SCALE),
        (f"cost_per_attendance <= {literal(rules.cut_above)}", HOLD),
        ("cost_per_attendance IS NOT NULL", CUT),
        (f"spend > {literal(rules.wasted_spend)} AND attended = 0", CUT),
        ("spend > 0", HOLD),
        ("true", LEARNING),
    ]
