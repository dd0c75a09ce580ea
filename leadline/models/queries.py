"""Named queries that fit a model and return its predictions or estimates.

Classifiers are saved to ``output``, which must not already exist, or to a new scratch directory,
and are reloaded from there for scoring.
"""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from leadline.ads import board
from leadline.ads.series import AdData
from leadline.funnel import daily
from leadline.models import (
    ad_quality,
    budget,
    forecast,
    open_quotes,
    outcomes,
    recovery,
    sdr_skill,
)
from leadline.periods import Period, calendar_presets
from leadline.session import checkpoint, new_scratch_folder
from leadline.settings import DEFAULTS, Settings
from leadline.sources.tables import Tables


def lead_attendance_model(
    spark: SparkSession,
    source: str,
    settings: Settings = DEFAULTS,
    output: str | None = None,
    cutoff: date | None = None,
) -> DataFrame:
    """Predict attendance for leads since the start of last month, training on earlier leads."""
    cutoff = cutoff or calendar_presets(settings.as_of)["last_month"].start
    output = output or new_scratch_folder(spark, "lead-attendance-model")
    leads = checkpoint(
        outcomes.leads(Tables.open(spark, source, settings).deals, settings)
    )
    outcomes.train_lead_attendance(leads, cutoff, output)
    return outcomes.score_lead_attendance(leads, cutoff, output)


def no_show_model(
    spark: SparkSession,
    source: str,
    settings: Settings = DEFAULTS,
    output: str | None = None,
    cutoff: date | None = None,
) -> DataFrame:
    """Predict the no-show probability of each quote visit since the start of last month."""
    cutoff = cutoff or calendar_presets(settings.as_of)["last_month"].start
    output = output or new_scratch_folder(spark, "no-show-model")
    visits = outcomes.get_quote_visits(
        Tables.open(spark, source, settings).appointments, settings
    )
    outcomes.train_no_show(visits, cutoff, output, settings)
    return outcomes.score_no_show(visits, cutoff, output, settings)


def closing_product_model(
    spark: SparkSession,
    source: str,
    settings: Settings = DEFAULTS,
    output: str | None = None,
    cutoff: date | None = None,
) -> DataFrame:
    """Predict the product of unlabelled closed deals, and of this month's deals as a holdout."""
    cutoff = cutoff or calendar_presets(settings.as_of)["this_month"].start
    output = output or new_scratch_folder(spark, "closing-product-model")
    tables = Tables.open(spark, source, settings)
    converted = daily.converted_deals(tables.deals, settings)
    attributed = daily.attribute_deals(converted, tables.appointments, settings)
    closed_deals = checkpoint(outcomes.get_closed_deals(attributed, settings))
    outcomes.train_product(closed_deals, cutoff, output, settings)
    return outcomes.score_product(closed_deals, cutoff, output, settings)


def ad_attendance_estimate(
    spark: SparkSession, source: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Estimate each ad's attendance rate, with data-driven shrinkage for small samples."""
    return ad_quality.estimate_attendance_rates(
        Tables.open(spark, source, settings).deals, settings
    )


def spend_response_fit(
    spark: SparkSession, source: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Fit how each ad's daily leads respond to spend, and project the effect of scaling it."""
    return ad_quality.fit_spend_response(
        AdData.open(spark, source, settings).series(), settings
    )


def sdr_adjusted_booking(
    spark: SparkSession, source: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Estimate each SDR's booking performance, adjusted for the quality of their leads' ads."""
    return sdr_skill.fit_booking_factors(
        Tables.open(spark, source, settings).deals, settings
    )


def lead_volume_forecast(
    spark: SparkSession,
    source: str,
    settings: Settings = DEFAULTS,
    last_known_day: date | None = None,
) -> DataFrame:
    """Forecast each tenant's daily leads for a week, by default the one ending on the run date."""
    deals = Tables.open(spark, source, settings).deals
    return forecast.forecast_leads(
        deals, last_known_day or settings.as_of - timedelta(7)
    )


def budget_reallocation(
    spark: SparkSession, source: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Reallocate each account's daily budget across its active ads to maximise visits."""
    data = AdData.open(spark, source, settings)
    elasticity = budget.fit_elasticity(data.days(settings.retained_period), settings)
    return budget.reallocate_budgets(
        budget.summarize_ad_performance(data), elasticity, settings
    )


def account_threshold_calibration(
    spark: SparkSession, source: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Derive scale and cut thresholds for each uncalibrated account from its costs and revenue."""
    data = AdData.open(spark, source, settings)
    ad_performance = budget.summarize_ad_performance(data)
    return budget.calibrate_thresholds(
        ad_performance, data.tables.ad_accounts, settings
    )


def untracked_lead_recovery(
    spark: SparkSession,
    source: str,
    settings: Settings = DEFAULTS,
    period: Period | None = None,
) -> DataFrame:
    """Attribute untracked paid leads to the ads that most likely generated them."""
    return recovery.recover_leads(AdData.open(spark, source, settings), period)


def recovered_ad_costs(
    spark: SparkSession, source: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each ad's matured unit costs before and after attributing untracked leads."""
    data = AdData.open(spark, source, settings)
    return recovery.compute_corrected_costs(board.ad_totals(data), data)


def open_quote_forecast(
    spark: SparkSession, source: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Estimate the closing probability and expected revenue of each attended but unsold lead."""
    return open_quotes.forecast_open_quotes(
        Tables.open(spark, source, settings).deals, settings
    )
