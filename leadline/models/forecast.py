"""Forecast each tenant's daily leads one week ahead."""

from datetime import date

from pyspark.sql import DataFrame

from leadline.functions.sql import exprs, literal
from leadline.session import checkpoint

# A tenant's share of leads changes within days, while weekly seasonality is far more stable.
_SHARE_HALF_LIFE_DAYS = 4
_SHAPE_HALF_LIFE_WEEKS = 8
# Fraction of last week's growth that is expected to continue.
_TREND_DAMPING = 0.5


def forecast_leads(deals: DataFrame, last_known_day: date) -> DataFrame:
    """Forecast the seven days after ``last_known_day``, with actuals and a seasonal naive baseline.

    Most tenants are too small to show a pattern, so weekly seasonality and trend are estimated
    across all tenants. Each tenant's forecast is its share of that pooled forecast. The full
    history is used, with exponentially more weight on recent days.
    """
    last_day_sql = literal(last_known_day)
    daily = checkpoint(
        deals.filter("created_at IS NOT NULL")
        .groupBy(*exprs("tenant", f"datediff({last_day_sql}, created_at) AS age"))
        .agg(*exprs("count(*) AS leads"))
    )
    recent_leads = (
        f"sum(if(age >= 0, leads * pow(0.5, age / {_SHARE_HALF_LIFE_DAYS}), 0))"
    )
    pooled = daily.filter("age >= 0").selectExpr(_pooled_forecast(per=recent_leads))
    return (
        daily.selectExpr("*", "explode(sequence(1, 7)) AS ahead")
        .groupBy("tenant", "ahead")
        .agg(
            *exprs(
                "sum(if(age = -ahead, leads, 0)) AS actual_leads",
                "sum(if(age = 7 - ahead, leads, 0)) AS naive_leads",
                f"{recent_leads} AS recent_leads",
                "max(age) >= 0 AS has_history",
            )
        )
        .filter("has_history")
        .withColumn("pooled", pooled.scalar())
        .selectExpr(
            "tenant",
            f"date_add({last_day_sql}, ahead) AS day",
            "actual_leads",
            "naive_leads",
            "coalesce(recent_leads * element_at(pooled, ahead), 0D) AS forecast_leads",
        )
    )


def _pooled_forecast(per: str) -> str:
    """Build a SQL aggregate of all tenants' daily forecasts, divided by the aggregate ``per``."""
    last_week = "sum(if(age < 7, leads, 0))"
    week_before = "sum(if(age BETWEEN 7 AND 13, leads, 0))"
    growth = f"least(greatest(({last_week} + 1) / ({week_before} + 1), 0.5D), 2D)"
    next_week = f"{last_week} * pow({growth}, {_TREND_DAMPING})"
    decayed = f"leads * pow(0.5, (age div 7) / {_SHAPE_HALF_LIFE_WEEKS})"
    daily_forecasts = (
        f"try_divide({next_week} * sum(if(age % 7 = {lag}, {decayed}, 0)), sum({decayed}) * {per})"
        for lag in reversed(range(7))
    )
    return f"array({', '.join(daily_forecasts)})"
