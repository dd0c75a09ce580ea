"""Time-to-visit and time-to-sale metrics for leads."""

from pyspark.sql import DataFrame

from leadline.crm import AD_KEY, lead_attended
from leadline.functions.ratios import percent
from leadline.functions.sql import exprs, explode_variants, literal
from leadline.settings import Settings

# The relative rank error of approx_percentile is at most 1 / accuracy.
_PERCENTILE_ACCURACY = 1000
# Quantile sketches store doubles, which keep cent precision only below this price.
_EXACT_PRICE_LIMIT = 10**13


def maturation_curve(
    deals: DataFrame, settings: Settings, max_age: int = 30
) -> DataFrame:
    """Return cumulative attended and converted lead counts by monthly cohort and age in days.

    A lead is counted only at ages it has already reached, so recent cohorts are not understated.
    """

    def age_at(event_col: str, condition: str = "true") -> str:
        age = f"datediff({event_col}, created_at)"
        return f"if({condition} AND {age} <= {max_age}, greatest({age}, 0), NULL)"

    # Pre-aggregate leads with the same current, visit and sale ages before exploding by age.
    histogram = (
        deals.filter(f"date(created_at) <= {literal(settings.as_of)}")
        .groupBy(
            *exprs(
                "tenant",
                "trunc(created_at, 'month') AS month",
                f"least(datediff({literal(settings.as_of)}, created_at), {max_age}) AS reached",
                f"{age_at('customer_appointment_date', lead_attended(settings))} AS visit_age",
                f"{age_at('converted_at')} AS sale_age",
            )
        )
        .agg(*exprs("count(*) AS size"))
    )
    return (
        histogram.selectExpr("*", "explode(sequence(0, reached)) AS age_days")
        .groupBy("tenant", "month", "age_days")
        .agg(
            *exprs(
                "sum(size) AS leads",
                "sum(if(visit_age <= age_days, size, 0)) AS attended",
                "sum(if(sale_age <= age_days, size, 0)) AS converted",
            )
        )
        .selectExpr(
            "*",
            f"{percent('attended', 'leads')} AS attended_pct",
            f"{percent('converted', 'leads')} AS converted_pct",
        )
    )


def cycle_percentiles(deals: DataFrame, settings: Settings) -> DataFrame:
    """Compute exact percentiles of days between stages per origin, from a whole-day histogram."""

    def if_attended(days: str) -> str:
        return f"if({lead_attended(settings)}, {days}, NULL)"

    stages = {
        "lead_to_visit": if_attended("datediff(customer_appointment_date, created_at)"),
        "visit_to_sale": if_attended(
            "datediff(converted_at, customer_appointment_date)"
        ),
        "lead_to_sale": "datediff(converted_at, created_at)",
    }
    durations = explode_variants(
        {"stage": literal(stage), "days": days} for stage, days in stages.items()
    )
    partition_by = "PARTITION BY tenant, origin, stage"
    mean = "sum(days * size) / sum(size) AS mean_days"
    percentiles = (
        f"min(days) FILTER (WHERE 100 * up_to_here >= {p} * total) AS p{p}_days"
        for p in (50, 75, 90)
    )
    return (
        deals.selectExpr("tenant", "deal_origin_name AS origin", durations)
        .filter("days >= 0")
        .groupBy("tenant", "origin", "stage", "days")
        .agg(*exprs("count(*) AS size"))
        .selectExpr(
            "*",
            f"sum(size) OVER ({partition_by} ORDER BY days) AS up_to_here",
            f"sum(size) OVER ({partition_by}) AS total",
        )
        .groupBy("tenant", "origin", "stage")
        .agg(*exprs("sum(size) AS cases", mean, *percentiles))
    )


def ad_sale_percentiles(deals: DataFrame) -> DataFrame:
    """Estimate percentiles of hours to sale and sale value per ad, using bounded-size sketches.

    Every estimate is an observed value for that ad. Prices too large to keep cent precision as
    doubles are recovered by joining back to the sales.
    """
    hours = "bigint(converted_at - created_at) div 3600"
    sales = deals.filter("converted_at >= created_at AND total_price > 0")
    ad_struct = f"struct({', '.join(AD_KEY)}) AS ad"
    estimates = (
        sales.groupBy(*AD_KEY)
        .agg(
            *exprs(
                "count(*) AS sales",
                f"approx_percentile({hours}, array(0.5, 0.75), {_PERCENTILE_ACCURACY}) AS hours",
                f"approx_percentile(double(total_price), array(0.5, 0.9), {_PERCENTILE_ACCURACY}) AS prices",
            )
        )
        .selectExpr("*", ad_struct, "prices[0] AS p50", "prices[1] AS p90")
    )
    large_prices = (
        sales.filter(f"total_price >= {_EXACT_PRICE_LIMIT}")
        .groupBy(*exprs(ad_struct, "double(total_price) AS near"))
        .max("total_price")
    )
    price_exprs = []
    for name in ("p50", "p90"):
        estimates = estimates.join(
            large_prices.toDF("ad", name, f"exact_{name}"), ["ad", name], "left"
        )
        price_exprs.append(
            f"coalesce(exact_{name}, CAST({name} AS DECIMAL(18,2))) AS {name}_price"
        )
    return estimates.selectExpr(
        *AD_KEY, "sales", "hours[0] AS p50_hours", "hours[1] AS p75_hours", *price_exprs
    )
