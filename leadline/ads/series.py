"""Daily time series per ad: spend, and the outcomes of the leads created on each day."""

from functools import cached_property
from typing import Self

from pyspark.sql import DataFrame, SparkSession

from leadline.ads import catalog
from leadline.crm import AD_KEY, LEAD_BOOKED, LEAD_SOLD, lead_attended
from leadline.functions.sql import exprs, to_money, sums
from leadline.operators.joins import broadcast_if_small
from leadline.operators.rows import union_by_name
from leadline.periods import Period, calendar_presets
from leadline.session import checkpoint
from leadline.settings import Settings
from leadline.sources.schemas import AD_SPEND, DEALS
from leadline.sources.tables import Tables

DAY_KEY = [*AD_KEY, "day"]
MEDIA_MEASURES = ["spend", "conversations"]
LEAD_MEASURES = ["leads", "booked", "attended", "sales"]
MEASURES = [*MEDIA_MEASURES, *LEAD_MEASURES]
PERIOD_COLUMNS = ["period", "start_day", "end_day"]

# An ad is active if any of its days matches this predicate. Conversations alone do not count.
ACTIVE_DAY = "(spend > 0 OR leads > 0)"

# Spend is rounded to whole units once, per ad and day, and is not rounded again downstream.
_MEDIA_TOTALS = [
    "bigint(round(coalesce(sum(total_spent), 0))) AS spend",
    *sums("conversations"),
]
_LEAD_TOTALS = sums(*LEAD_MEASURES, "revenue")


def media_rows(spend_df: DataFrame) -> DataFrame:
    """Select the media columns from the spend rows with a non-null date."""
    return spend_df.filter("date IS NOT NULL").selectExpr(
        *AD_KEY, "date AS day", "total_spent", "started_messages AS conversations"
    )


def media_daily(spend_df: DataFrame) -> DataFrame:
    """Aggregate exact spend, rounded spend and conversations per ad and day."""
    exact_spend_expr = f"{to_money('sum(total_spent)')} AS exact_spend"
    return (
        media_rows(spend_df)
        .groupBy(*DAY_KEY)
        .agg(*exprs(exact_spend_expr, *_MEDIA_TOTALS))
    )


def lead_outcomes(deals_df: DataFrame, period: Period, settings: Settings) -> DataFrame:
    """Return the period's leads that have an ad id, dated by creation, with 0/1 stage flags."""
    return deals_df.filter(
        f"source_id IS NOT NULL AND {period.contains('created_at')}"
    ).selectExpr(
        *AD_KEY,
        "deal_id",
        "date(created_at) AS day",
        "1L AS leads",
        f"bigint({LEAD_BOOKED}) AS booked",
        f"bigint({lead_attended(settings)}) AS attended",
        f"bigint({LEAD_SOLD}) AS sales",
        f"if({LEAD_SOLD}, total_price, NULL) AS revenue",
    )


def lead_cohorts(outcomes_df: DataFrame) -> DataFrame:
    """Aggregate leads and their outcomes per ad and day."""
    return outcomes_df.groupBy(*DAY_KEY).agg(*exprs(*_LEAD_TOTALS))


def aggregate_ad_days(media_df: DataFrame, outcomes_df: DataFrame) -> DataFrame:
    """Union spend and leads and aggregate once, giving a row per ad and day in either input."""
    return (
        union_by_name([media_df, outcomes_df])
        .groupBy(*DAY_KEY)
        .agg(*exprs(*_MEDIA_TOTALS, *_LEAD_TOTALS))
    )


def filter_active_ads(daily_df: DataFrame) -> DataFrame:
    """Keep all daily rows of the ads that have spend or a lead on at least one day."""
    active_expr = f"bool_or({ACTIVE_DAY}) OVER (PARTITION BY tenant, source_id)"
    return (
        daily_df.selectExpr("*", f"{active_expr} AS active")
        .filter("active")
        .drop("active")
    )


def ad_presets(settings: Settings) -> dict[str, Period]:
    """Return the ad views' period presets. Unlike the funnel's, ``last_7`` spans eight dates."""
    shared_presets = calendar_presets(settings.as_of)
    return {
        "matured": settings.matured_period,
        **{
            name: shared_presets[name]
            for name in ("today", "yesterday", "this_month", "last_month")
        },
        **{
            f"last_{days}": Period.days_back(settings.as_of, days)
            for days in (7, 14, 30, 90)
        },
        "maximum": settings.retained_period,
    }


class AdData:
    """Shared inputs of every ad job: the ad catalog and daily measures for one run.

    If a stored ``name_history_df`` is given, the catalog is built without scanning spend history.
    """

    def __init__(
        self,
        tables: Tables,
        settings: Settings,
        name_history_df: DataFrame | None = None,
    ) -> None:
        self.tables = tables
        self.settings = settings
        self._namings = name_history_df

    @classmethod
    def open(cls, spark: SparkSession, source: str, settings: Settings) -> Self:
        """Create an instance from a directory of source tables."""
        return cls(Tables.open(spark, source, settings), settings)

    @cached_property
    def accounts(self) -> DataFrame:
        """The listed accounts, with a broadcast hint if the table is small enough."""
        return broadcast_if_small(self.tables.ad_accounts)

    @cached_property
    def listed(self) -> DataFrame:
        """The spend rows of the listed accounts."""
        return catalog.filter_listed_spend(self.tables.ad_spend, self.accounts)

    @cached_property
    def ads(self) -> DataFrame:
        """The ad dimension: every known ad with its attributes and labels."""
        history_df = (
            catalog.build_name_history(self.tables.ad_spend)
            if self._namings is None
            else self._namings
        )
        return catalog.with_labels(
            catalog.ad_dimension(history_df, self.accounts), self.settings
        )

    def checkpoint_ads(self) -> None:
        """Materialize ``ads`` to avoid rescanning the full history each time it is used."""
        self.ads = checkpoint(self.ads)

    def days(self, period: Period) -> DataFrame:
        """Return the period's daily measures and ``revenue`` per ad id, including unknown ids."""
        spend_df, deals_df = (
            self.tables.during(table, period) for table in (AD_SPEND, DEALS)
        )
        media_df = media_rows(catalog.filter_listed_spend(spend_df, self.accounts))
        return aggregate_ad_days(
            media_df, lead_outcomes(deals_df, period, self.settings)
        )

    def series(self, ads_df: DataFrame | None = None) -> DataFrame:
        """Return daily rows over the retention period for the active ads in ``ads_df``.

        ``ads_df`` defaults to all known ads. Its extra columns are passed through.
        """
        ads_df = catalog.known_ads(self.listed) if ads_df is None else ads_df
        return filter_active_ads(self.days(self.settings.retained_period)).join(
            ads_df, AD_KEY
        )
