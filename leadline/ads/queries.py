"""Named ad queries. Each reads a folder of source tables and returns a DataFrame."""

from collections.abc import Sequence
from dataclasses import replace
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from leadline.ads import board, families, insights, series, weekly
from leadline.ads.board import DEFAULT_VIEW, ScoreboardView
from leadline.ads.catalog import filter_listed_spend
from leadline.ads.incremental import IncrementalSeriesStore
from leadline.ads.series import DAY_KEY, MEASURES, AdData, ad_presets
from leadline.ads.verdicts import METRICS
from leadline.crm import AD_KEY
from leadline.operators.calendar import compact_days, period_totals
from leadline.session import new_scratch_folder
from leadline.settings import DEFAULTS, Settings
from leadline.sources.schemas import AD_SPEND, DEALS
from leadline.sources.tables import Tables


def ad_dimension(
    spark: SparkSession, source: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each ad in the listed accounts with its name, campaign, account and spend dates."""
    return AdData.open(spark, source, settings).ads.drop("creative_key", "funnel_type")


def ad_labels(
    spark: SparkSession, source: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each ad's creative key, which its copies share, and its funnel type."""
    return AdData.open(spark, source, settings).ads.select(
        *AD_KEY, "creative_key", "funnel_type"
    )


def media_daily(
    spark: SparkSession, source: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return exact and whole-unit spend and conversations per listed ad and retained day."""
    data = AdData.open(spark, source, settings)
    spend = data.tables.during(AD_SPEND, settings.retained_period)
    return series.media_daily(filter_listed_spend(spend, data.accounts))


def lead_cohorts_daily(
    spark: SparkSession, source: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return lead cohorts per ad id and retained day, with their bookings, visits and sales."""
    deals = Tables.open(spark, source, settings).during(DEALS, settings.retained_period)
    return series.lead_cohorts(
        series.lead_outcomes(deals, settings.retained_period, settings)
    )


def ad_daily_series(
    spark: SparkSession, source: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each active ad's daily spend, conversations, leads and those leads' outcomes."""
    return AdData.open(spark, source, settings).series().selectExpr(*DAY_KEY, *MEASURES)


def ad_period_totals(
    spark: SparkSession, source: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each ad's spend and lead outcomes for every scoreboard date preset."""
    daily_df = AdData.open(spark, source, settings).series()
    presets = ad_presets(settings)
    compacted_df = compact_days(daily_df, AD_KEY, MEASURES, presets.values())
    return period_totals(compacted_df, AD_KEY, MEASURES, presets)


def ad_series_incremental(
    spark: SparkSession,
    source: str,
    settings: Settings = DEFAULTS,
    output: str | None = None,
) -> DataFrame:
    """Refresh the stored ad series to the run date, applying late deal updates, and return it.

    If no series is stored yet, it is first bootstrapped as of the previous week.
    """
    tables = Tables.open(spark, source, settings)
    store = IncrementalSeriesStore(
        spark, output or new_scratch_folder(spark, "ad-series")
    )
    if not store.exists():
        store.advance(
            AdData(tables, replace(settings, as_of=settings.as_of - timedelta(7)))
        )
    store.advance(AdData(tables, settings), with_updates=True)
    return store.read()


def ad_window_metrics(
    spark: SparkSession, source: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each active ad's matured-window totals, stage rates, unit costs, coverage and age."""
    return weekly.compute_ad_verdicts(AdData.open(spark, source, settings)).selectExpr(
        *AD_KEY, *METRICS
    )


def ad_verdicts(
    spark: SparkSession, source: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each active ad's verdict and action, flagged directional in uncalibrated accounts."""
    return weekly.compute_ad_verdicts(AdData.open(spark, source, settings)).selectExpr(
        *AD_KEY, "rule", "verdict", "action", "NOT calibrated AS directional"
    )


def creative_scoreboard(
    spark: SparkSession,
    source: str,
    settings: Settings = DEFAULTS,
    view: ScoreboardView = DEFAULT_VIEW,
) -> DataFrame:
    """Return a verdict per creative, aggregating its copies across campaigns and accounts."""
    view = replace(view, by_creative=True)
    return (
        _board(spark, source, settings, view).selectExpr(*view.columns).drop("action")
    )


def scoreboard_verdict_totals(
    spark: SparkSession,
    source: str,
    settings: Settings = DEFAULTS,
    view: ScoreboardView = DEFAULT_VIEW,
) -> DataFrame:
    """Return ad counts, spend, outcomes and blended cost per attendance for each verdict."""
    data = AdData.open(spark, source, settings)
    totals = board.ad_totals(data, view.days(settings))
    scoreboard_df = board.scoreboard(totals, settings, replace(view, verdict=None))
    return board.verdict_totals(
        scoreboard_df, data.tables.ad_accounts.select("tenant"), view.verdict
    )


def scoreboard_slices(
    spark: SparkSession,
    source: str,
    settings: Settings = DEFAULTS,
    view: ScoreboardView = DEFAULT_VIEW,
) -> DataFrame:
    """Summarise the creative scoreboard for every combination of account and funnel type filters."""
    totals = board.ad_totals(AdData.open(spark, source, settings), view.days(settings))
    return board.slices(totals, settings, view.min_spend)


def scoreboard_rankings(
    spark: SparkSession,
    source: str,
    settings: Settings = DEFAULTS,
    view: ScoreboardView = DEFAULT_VIEW,
) -> DataFrame:
    """Rank each scoreboard ad by every sortable measure, ascending and descending."""
    return board.rank_by_all_sort_keys(_board(spark, source, settings, view))


def scoreboard_backfill(
    spark: SparkSession,
    source: str,
    settings: Settings = DEFAULTS,
    output: str | None = None,
    rebuild_dates: Sequence[date] = (),
) -> DataFrame:
    """Backfill the stored verdict history for every Monday of the year and return it.

    If ``rebuild_dates`` is given, those run dates are rebuilt instead, whether stored or not.
    """
    output = output or new_scratch_folder(spark, "scoreboard-history")
    run_dates = rebuild_dates or settings.history_period.mondays()
    weekly.backfill(
        spark,
        AdData.open(spark, source, settings),
        output,
        run_dates,
        bool(rebuild_dates),
    )
    return weekly.read_history(spark, output)


def two_red_weeks_pause(
    spark: SparkSession, source: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each ad's weekly cut verdicts, escalating to a pause from a streak's second week."""
    data = AdData.open(spark, source, settings)
    return weekly.cut_verdict_streaks(
        weekly.snapshots(data, settings.history_period.mondays())
    )


def verdict_follow_up(
    spark: SparkSession, source: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Report per rule whether spend followed its verdicts, and the next week's cost per visit."""
    return weekly.compute_verdict_follow_up(AdData.open(spark, source, settings))


def budget_plan(
    spark: SparkSession, source: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Convert this week's verdicts into a daily budget per ad."""
    return weekly.budget_plan(AdData.open(spark, source, settings))


def cost_per_lead_band(
    spark: SparkSession,
    source: str,
    settings: Settings = DEFAULTS,
    view: ScoreboardView = DEFAULT_VIEW,
) -> DataFrame:
    """Return ads whose cost per lead is outside the normal range, a sign of broken tracking."""
    return insights.cost_per_lead_outliers(
        _board(spark, source, settings, view), settings
    )


def cost_per_attendance_interval(
    spark: SparkSession,
    source: str,
    settings: Settings = DEFAULTS,
    view: ScoreboardView = DEFAULT_VIEW,
) -> DataFrame:
    """Return 90% confidence intervals for cost per attendance, to flag small-sample verdicts."""
    return insights.cost_intervals(_board(spark, source, settings, view), settings)


def account_cost_distribution(
    spark: SparkSession, source: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Summarise each account's costs per attendance relative to the verdict thresholds."""
    data = AdData.open(spark, source, settings)
    verdicts_df = weekly.recent_verdicts(data, [settings.as_of])
    return insights.cost_distribution(verdicts_df, data.tables.ad_accounts, settings)


def campaign_revenue_return(
    spark: SparkSession, source: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute monthly return on ad spend per campaign, attributing revenue to the lead's month."""
    return insights.campaign_return(AdData.open(spark, source, settings))


def creative_fatigue(
    spark: SparkSession, source: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each creative's cost per lead and per attendance by age, to detect fatigue."""
    return insights.creative_fatigue(AdData.open(spark, source, settings))


def creative_families(
    spark: SparkSession, source: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Group ads across copies and renames, so that a renamed creative keeps its history."""
    return families.creative_families(
        Tables.open(spark, source, settings).ad_spend, settings
    )


def approx_top_ads(
    spark: SparkSession, source: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the ads that generate the largest share of each tenant's leads."""
    return insights.top_lead_sources(Tables.open(spark, source, settings).deals)


def _board(
    spark: SparkSession, source: str, settings: Settings, view: ScoreboardView
) -> DataFrame:
    totals = board.ad_totals(AdData.open(spark, source, settings), view.days(settings))
    return board.scoreboard(totals, settings, view)
