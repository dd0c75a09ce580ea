"""Weekly scoreboard for calibrated accounts, its history, and the resulting budget decisions."""

from collections.abc import Sequence
from datetime import date, timedelta
from itertools import batched

from pyspark.sql import DataFrame, SparkSession

from leadline.ads import verdicts
from leadline.ads.series import AdData
from leadline.ads.verdicts import CUT, SCALE
from leadline.crm import AD_KEY
from leadline.functions.ratios import Rounding, unit_cost
from leadline.functions.sql import exprs, label, literal, sums
from leadline.operators.calendar import with_run_ids
from leadline.operators.rows import union_by_name
from leadline.periods import Period
from leadline.settings import Settings
from leadline.storage.store import TableStore, Table

HISTORY_TABLE = Table("scoreboard_history", partition_by=("run_date",))
HISTORY_COLUMNS = [
    "tenant",
    "run_date",
    "source_id",
    "spend",
    "recent_spend",
    "leads",
    "attended",
    "age_days",
    "cost_per_attendance",
    "rule",
    "verdict",
]


def compute_ad_verdicts(ad_data: AdData) -> DataFrame:
    """Compute matured-window metrics and a verdict for every active ad in the listed accounts."""
    daily_df = ad_data.days(ad_data.settings.retained_period)
    return _assign_verdicts(
        daily_df.selectExpr("*", f"{literal(ad_data.settings.as_of)} AS run_date"),
        ad_data,
    )


def recent_verdicts(ad_data: AdData, run_dates: Sequence[date]) -> DataFrame:
    """Compute verdicts for each run date, for the ads active since that date's window began.

    Unlike ``compute_ad_verdicts``, this reads only the days that can affect a verdict.
    """
    first_day = min(run_dates) - timedelta(ad_data.settings.ads.window_days_back)
    daily_df = ad_data.days(Period(first_day, max(run_dates)))
    return _assign_verdicts(
        verdicts.explode_run_dates(daily_df, run_dates, ad_data.settings), ad_data
    )


def snapshots(ad_data: AdData, run_dates: Sequence[date]) -> DataFrame:
    """Build each run date's scoreboard: ads in calibrated accounts that exceed a spend threshold."""
    rules = ad_data.settings.ads
    has_material_spend = (
        f"recent_spend > {literal(rules.material_recent_spend)}"
        f" OR spend > {literal(rules.material_spend)}"
    )
    return recent_verdicts(ad_data, run_dates).filter(
        f"calibrated AND ({has_material_spend})"
    )


def backfill(
    spark: SparkSession,
    ad_data: AdData,
    path: str,
    run_dates: Sequence[date],
    overwrite: bool = False,
    dates_per_commit: int = 53,
) -> list[date]:
    """Write scoreboards for the run dates missing from the history and return the dates written.

    With ``overwrite``, the given dates are rewritten even if stored. Other dates are never touched.
    """
    store = TableStore(spark, path)
    store.pin(tenants=ad_data.settings.tenants)
    stored_dates = set(store.notes.get("run_dates", []))
    dates_to_write = sorted(
        {day for day in run_dates if overwrite or day.isoformat() not in stored_dates}
    )
    for batch in batched(dates_to_write, dates_per_commit):
        batch_df = (
            snapshots(ad_data, batch)
            .selectExpr(*HISTORY_COLUMNS)
            .hint("rebalance", "run_date")
        )
        store.replace_partitions(
            HISTORY_TABLE, batch_df, tuple(f"run_date={day}" for day in batch)
        )
        stored_dates.update(day.isoformat() for day in batch)
        store.commit(run_dates=sorted(stored_dates))
    return dates_to_write


def read_history(spark: SparkSession, path: str) -> DataFrame:
    """Read the stored scoreboards. Filtering on ``run_date`` enables partition pruning."""
    return TableStore(spark, path).read(HISTORY_TABLE).selectExpr(*HISTORY_COLUMNS)


def cut_verdict_streaks(history_df: DataFrame) -> DataFrame:
    """Return each ad's ``CUT`` (red) weeks with the running streak length.

    The decision is to cut in the first week of a streak and to pause in any later week.
    """
    cut_df = _with_previous_verdict(history_df).filter(f"verdict = {literal(CUT)}")
    streak_window = "OVER (PARTITION BY tenant, source_id, run ORDER BY run_date)"
    return with_run_ids(
        cut_df, AD_KEY, "run_date", "unix_date(run_date)", step=7
    ).selectExpr(
        *AD_KEY,
        "run_date",
        f"row_number() {streak_window} AS red_weeks",
        f"min(run_date) {streak_window} AS red_since",
        "previous_verdict",
        "if(previous_verdict <=> verdict, 'pause', 'cut') AS decision",
        "recent_spend",
    )


def daily_budget_expr(settings: Settings) -> str:
    """Return a SQL expression for an ad's average daily spend over the recent window."""
    return f"(greatest(recent_spend, 0) / {settings.ads.recent_days_back + 1})"


def budget_plan(ad_data: AdData) -> DataFrame:
    """Plan each scoreboard ad's daily budget: raise, hold, cut, or pause.

    An ad is paused after two consecutive ``CUT`` verdicts.
    """
    settings = ad_data.settings
    snapshots_df = snapshots(ad_data, [settings.as_of - timedelta(7), settings.as_of])
    factor_expr = label(
        (f"verdict = {literal(SCALE)}", settings.ads.scale_factor),
        (f"verdict = {literal(CUT)} AND previous_verdict = verdict", 0.0),
        (f"verdict = {literal(CUT)}", settings.ads.cut_factor),
        otherwise=1.0,
    )
    return (
        _with_previous_verdict(snapshots_df)
        .filter(f"run_date = {literal(settings.as_of)}")
        .selectExpr(
            *AD_KEY,
            "verdict",
            "previous_verdict",
            f"{factor_expr} AS factor",
            f"{daily_budget_expr(settings)} AS current_daily",
        )
        .selectExpr("*", "current_daily * factor AS planned_daily")
    )


def compute_verdict_follow_up(ad_data: AdData) -> DataFrame:
    """Compare the week before each decision with the week after it, aggregated per rule.

    Only decisions whose following week has matured are included.
    """
    settings = ad_data.settings
    cutoff_date = settings.matured_period.end - timedelta(7)
    mondays = settings.history_period.mondays() or [settings.as_of]
    decisions_df = snapshots(ad_data, mondays).filter(
        f"run_date <= {literal(cutoff_date)}"
    )
    decision_columns = [
        "rule",
        "verdict",
        "spend AS judged_spend",
        "attended AS judged_attended",
    ]
    nearby_mondays_expr = (
        "sequence(next_day(day - 8, 'Monday'), day + 7, INTERVAL 7 DAYS)"
    )
    daily_df = ad_data.days(Period(mondays[0] - timedelta(7), settings.as_of))
    after_measures = ["spend", "leads", "attended", "sales"]
    comparison_columns = [
        "spend_before",
        *(f"{measure}_after" for measure in after_measures),
    ]
    change_operators = {"raised": ">", "lowered": "<", "unchanged": "="}
    return (
        union_by_name(
            [
                decisions_df.selectExpr(*AD_KEY, "run_date", *decision_columns),
                daily_df.selectExpr("*", f"explode({nearby_mondays_expr}) AS run_date"),
            ]
        )
        .groupBy(*AD_KEY, "run_date")
        .agg(
            *exprs(
                "max(rule) AS rule",
                "max(verdict) AS verdict",
                *sums("judged_spend", "judged_attended"),
                "sum(if(day < run_date, spend, 0)) AS spend_before",
                *(
                    f"sum(if(day > run_date, {measure}, 0)) AS {measure}_after"
                    for measure in after_measures
                ),
            )
        )
        .filter("rule IS NOT NULL")
        .groupBy("tenant", "rule", "verdict")
        .agg(
            *exprs(
                "count(*) AS decisions",
                "count(DISTINCT source_id) AS ads",
                "count_if(spend_after <= 0) AS stopped",
                *(
                    f"count_if(spend_after > 0 AND spend_after {operator} spend_before) AS {name}"
                    for name, operator in change_operators.items()
                ),
                *sums(*comparison_columns),
                f"{unit_cost('sum(judged_spend)', 'sum(judged_attended)')} AS judged_cost",
            )
        )
        .selectExpr("*", f"{unit_cost('spend_after', 'attended_after')} AS cost_after")
    )


def _assign_verdicts(daily_df: DataFrame, ad_data: AdData) -> DataFrame:
    totals_df = verdicts.window_totals(daily_df, ad_data.settings).join(
        ad_data.ads, AD_KEY
    )
    return verdicts.with_verdict(
        verdicts.with_metrics(totals_df, Rounding.HALF_EVEN), ad_data.settings
    )


def _with_previous_verdict(history_df: DataFrame) -> DataFrame:
    window = "OVER (PARTITION BY tenant, source_id ORDER BY run_date)"
    previous_expr = f"if(datediff(run_date, lag(run_date) {window}) = 7, lag(verdict) {window}, NULL)"
    return history_df.selectExpr("*", f"{previous_expr} AS previous_verdict")
