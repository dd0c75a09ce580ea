"""Estimate the probability that an attended but unsold lead closes, from historical time to sale.

Uses a Kaplan-Meier estimator per tenant. Open quotes are treated as right-censored rather than
lost: they only show that no sale occurred in the days elapsed so far.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import coalesce, col, desc, lit, product

from leadline.crm import DEAL_KEY, lead_attended
from leadline.functions.sql import exprs, literal
from leadline.operators.bloom import BloomFilter
from leadline.operators.joins import lookup
from leadline.periods import ALL_DAYS, Period
from leadline.session import checkpoint
from leadline.settings import Settings
from leadline.sources.changes import deduplicate_deals


def build_quotes(deals: DataFrame, settings: Settings) -> DataFrame:
    """Return one row per deal attended by the run date, with ``sold`` and ``wait`` as of that date.

    ``wait`` is the number of days from the visit to the sale, or to the run date if unsold. It is
    0 if the sale preceded the visit.
    """
    observed_period = Period(ALL_DAYS.start, settings.as_of)
    is_quoted = f"{lead_attended(settings)} AND {observed_period.contains('customer_appointment_date')}"
    # Deduplication needs all of a deal's rows, since any may be the most advanced, but few deals
    # have a quoted row, so prefilter by key. The two dropped columns only break ties between rows
    # that match on every column needed here.
    candidates = deals.filter(BloomFilter(deals.filter(is_quoted), DEAL_KEY).may_hold())
    is_sold = f"{observed_period.contains('converted_at')} IS TRUE"
    end_date = f"if({is_sold}, date(converted_at), {literal(settings.as_of)})"
    wait_days = f"greatest(datediff({end_date}, customer_appointment_date), 0)"
    return (
        deduplicate_deals(candidates.drop("click_id", "deal_origin_name"))
        .filter(is_quoted)
        .selectExpr(
            *DEAL_KEY,
            "source_id",
            "total_price",
            f"{is_sold} AS sold",
            f"{wait_days} AS wait",
        )
    )


def fit_closing_curve(quotes: DataFrame) -> DataFrame:
    """Return the ``probability`` of a later sale and the average ticket per tenant and ``wait``.

    Each window partition has at most one row per day, however many quotes the tenant has.
    """
    priced_filter = "FILTER (WHERE sold AND total_price > 0)"
    over_tenant = "OVER (PARTITION BY tenant)"
    window = Window.partitionBy("tenant").orderBy(desc("wait"))
    survival = product(1 - col("rate")).over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        quotes.groupBy("tenant", "wait")
        .agg(
            *exprs(
                "count(*) AS ended",
                "count_if(sold) AS sales",
                f"count(*) {priced_filter} AS tickets",
                f"sum(total_price) {priced_filter} AS revenue",
            )
        )
        .selectExpr(
            "tenant",
            "wait",
            "sales / sum(ended) OVER (PARTITION BY tenant ORDER BY wait DESC) AS rate",
            f"try_divide(double(sum(revenue) {over_tenant}), sum(tickets) {over_tenant}) AS avg_ticket",
        )
        .withColumn("probability", 1 - coalesce(survival, lit(1.0)))
    )


def forecast_open_quotes(deals: DataFrame, settings: Settings) -> DataFrame:
    """Return each open quote's closing probability and expected revenue.

    Expected revenue is null for tenants with no priced sales.
    """
    quotes = checkpoint(build_quotes(deals, settings))
    open_quotes = quotes.filter("NOT sold").select(*DEAL_KEY, "source_id", "wait")
    return lookup(
        open_quotes, fit_closing_curve(quotes), ["tenant", "wait"], "inner"
    ).selectExpr(
        *DEAL_KEY,
        "source_id",
        "wait AS days_open",
        "probability",
        "avg_ticket",
        "probability * avg_ticket AS expected_revenue",
    )
