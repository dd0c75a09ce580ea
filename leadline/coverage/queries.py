"""Named coverage queries. Each reads a directory of source tables and returns a DataFrame."""

from pyspark.sql import DataFrame, SparkSession

from leadline.coverage import links, rates, regression
from leadline.periods import Period
from leadline.settings import DEFAULTS, Settings
from leadline.sources.schemas import DEALS
from leadline.sources.tables import Tables


def coverage_daily(
    spark: SparkSession,
    source: str,
    settings: Settings = DEFAULTS,
    period: Period | None = None,
) -> DataFrame:
    """Compute the share of leads attributable to an ad for each recent day."""
    period = period or settings.coverage_period
    deals_df = Tables.open(spark, source, settings).during(DEALS, period)
    return rates.coverage_by("day", deals_df, period)


def coverage_monthly(
    spark: SparkSession,
    source: str,
    settings: Settings = DEFAULTS,
    period: Period | None = None,
) -> DataFrame:
    """Compute the share of leads attributable to an ad for each month."""
    period = period or settings.history_period
    deals_df = Tables.open(spark, source, settings).during(DEALS, period)
    return rates.coverage_by("month", deals_df, period)


def untracked_causes(
    spark: SparkSession, source: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Break down recent untracked leads by cause, with the share of each cause."""
    deals_df = Tables.open(spark, source, settings).during(
        DEALS, settings.coverage_period
    )
    return rates.untracked_causes(deals_df, settings)


def lead_tracking_labels(
    spark: SparkSession, source: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Label each lead with its ad attribution level and, if untracked, the cause."""
    tables = Tables.open(spark, source, settings)
    return links.lead_tracking_labels(
        tables.deals, tables.ad_spend, tables.ad_accounts, settings
    )


def unknown_ad_leads(
    spark: SparkSession, source: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """List ad ids whose leads are missing from the scoreboard, with their outcomes and the reason."""
    tables = Tables.open(spark, source, settings)
    return links.unknown_ad_leads(
        tables.deals, tables.ad_spend, tables.ad_accounts, settings
    )


def coverage_regression(
    spark: SparkSession, source: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compare coverage week over week, with an alert where the drop exceeds the threshold."""
    return regression.check_regression(
        Tables.open(spark, source, settings).deals, settings
    )


def coverage_regression_history(
    spark: SparkSession,
    source: str,
    settings: Settings = DEFAULTS,
    period: Period | None = None,
) -> DataFrame:
    """Replay the regression check for every day of the year to find when integrations broke."""
    deals_df = Tables.open(spark, source, settings).deals
    return regression.regression_history(
        deals_df, period or settings.history_period, settings
    )


def coverage_drop_by_origin(
    spark: SparkSession, source: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Break down the week-over-week coverage change by lead origin to show where to investigate."""
    return regression.drop_by_origin(
        Tables.open(spark, source, settings).deals, settings
    )


def coverage_alert_runs(
    spark: SparkSession, source: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Find streaks of days below the alert threshold, with their shortfall against the target."""
    daily_df = rates.daily_counts(Tables.open(spark, source, settings).deals)
    return rates.find_alert_streaks(daily_df, settings)
