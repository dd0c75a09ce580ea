"""Named customer journey queries. Each reads a folder of source tables and returns a DataFrame."""

from pyspark.sql import DataFrame, SparkSession

from leadline.ads.series import AdData
from leadline.journeys import last_touch, markov, no_shows, payback, timing
from leadline.settings import DEFAULTS, Settings
from leadline.sources.tables import Tables


def order_ad_attribution(
    spark: SparkSession, source: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Attribute every valid order, including repeat purchases, to the customer's last-touch ad."""
    tables = Tables.open(spark, source, settings)
    return last_touch.attribute_orders(tables.sales_orders, tables.deals, settings)


def acquisition_payback(
    spark: SparkSession, source: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compare cumulative revenue with ad spend for each account's acquisition cohorts."""
    return payback.compute_cohort_payback(AdData.open(spark, source, settings))


def origin_markov_attribution(
    spark: SparkSession, source: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute each origin's removal effect on conversion probability over full lead sequences."""
    return markov.origin_removal_effects(Tables.open(spark, source, settings).deals)


def lead_maturation_curve(
    spark: SparkSession, source: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return monthly cohorts' visit and sale rates by age, to validate the scoreboard's lag."""
    return timing.maturation_curve(Tables.open(spark, source, settings).deals, settings)


def sales_cycle_percentiles(
    spark: SparkSession, source: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return percentiles of the days between lead, visit and sale for each origin."""
    return timing.cycle_percentiles(
        Tables.open(spark, source, settings).deals, settings
    )


def approx_ad_sale_percentiles(
    spark: SparkSession, source: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return approximate percentiles of time to sale and sale value per ad, over all history."""
    return timing.ad_sale_percentiles(Tables.open(spark, source, settings).deals)


def no_show_follow_up(
    spark: SparkSession, source: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the outcome of each missed quote visit, flagging customers who still need a call."""
    return no_shows.track_no_shows(
        Tables.open(spark, source, settings).appointments, settings
    )
