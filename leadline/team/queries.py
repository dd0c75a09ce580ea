"""Named team queries that read a folder of source tables and return a DataFrame."""

from pyspark.sql import DataFrame, SparkSession

from leadline.periods import Period
from leadline.session import new_scratch_folder
from leadline.settings import DEFAULTS, Settings
from leadline.sources.schemas import APPOINTMENTS, DEALS, SALES_ORDERS
from leadline.sources.tables import Tables
from leadline.storage.store import TableStore
from leadline.team import customers, leaderboards, monthly
from leadline.team.roster import (
    EVALUATOR,
    SDR,
    SELLER,
    all_qualified_staff,
    qualified_staff,
)


def seller_monthly(
    spark: SparkSession, source: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each seller's valid orders, revenue and customers per month."""
    orders = Tables.open(spark, source, settings).during(
        SALES_ORDERS, settings.history_period
    )
    return monthly.seller_monthly(orders, settings)


def sdr_monthly(
    spark: SparkSession, source: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each SDR's leads and their outcomes by lead creation month."""
    deals = Tables.open(spark, source, settings).during(DEALS, settings.history_period)
    return monthly.sdr_monthly(deals, settings)


def evaluator_monthly(
    spark: SparkSession, source: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each evaluator's quote visits, attendance, conversions and order revenue per month."""
    tables = Tables.open(spark, source, settings)
    visits = tables.during(APPOINTMENTS, settings.history_period)
    return monthly.evaluator_monthly(visits, tables.sales_orders, settings)


def seller_leaderboard(
    spark: SparkSession,
    source: str,
    settings: Settings = DEFAULTS,
    period: Period | None = None,
) -> DataFrame:
    """Rank qualified sellers by revenue."""
    staff = qualified_staff(seller_monthly(spark, source, settings), SELLER, settings)
    return leaderboards.seller_leaderboard(
        staff, period or settings.view_period, settings
    )


def sdr_leaderboard(
    spark: SparkSession,
    source: str,
    settings: Settings = DEFAULTS,
    period: Period | None = None,
) -> DataFrame:
    """Rank qualified SDRs by bookings and assign attendance and conversion rate bands."""
    staff = qualified_staff(sdr_monthly(spark, source, settings), SDR, settings)
    return leaderboards.sdr_leaderboard(staff, period or settings.view_period, settings)


def evaluator_leaderboard(
    spark: SparkSession,
    source: str,
    settings: Settings = DEFAULTS,
    period: Period | None = None,
) -> DataFrame:
    """Rank qualified evaluators by conversions and assign a conversion rate band."""
    staff = qualified_staff(
        evaluator_monthly(spark, source, settings), EVALUATOR, settings
    )
    return leaderboards.evaluator_leaderboard(
        staff, period or settings.view_period, settings
    )


def monthly_podium(
    spark: SparkSession, source: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the top three performers per role and month, with their previous month's rank."""
    staff = all_qualified_staff(Tables.open(spark, source, settings), settings)
    return leaderboards.monthly_podium(staff, settings)


def approx_unique_customers(
    spark: SparkSession,
    source: str,
    settings: Settings = DEFAULTS,
    output: str | None = None,
) -> DataFrame:
    """Estimate distinct customers across months and sellers from stored monthly sketches."""
    sales_orders = Tables.open(spark, source, settings).sales_orders
    store = TableStore(spark, output or new_scratch_folder(spark, "customer-sketches"))
    store.replace(
        customers.CUSTOMER_SKETCHES, customers.customer_sketches(sales_orders, settings)
    )
    store.commit()
    return customers.estimate_unique_customers(store.read(customers.CUSTOMER_SKETCHES))
