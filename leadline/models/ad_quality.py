"""Estimate each ad's underlying attendance rate and how its leads respond to spend."""

from pyspark.sql import DataFrame

from leadline.ads.series import lead_outcomes
from leadline.crm import AD_KEY
from leadline.functions.sql import exprs, literal, sums
from leadline.functions.statistics import log_gamma
from leadline.operators.joins import with_group_totals
from leadline.periods import Period
from leadline.session import checkpoint, get_shuffle_partitions
from leadline.settings import Settings

# Log-spaced search grid for the prior strength: 1 to 1000, in steps of about 1%.
_MAX_PRIOR_STRENGTH = 1000
_PRIOR_STRENGTH_STEPS = 700


def estimate_attendance_rates(deals: DataFrame, settings: Settings) -> DataFrame:
    """Estimate each ad's attendance rate, shrinking small samples towards the tenant's rate.

    Rates have a beta prior centered on the tenant's rate. Its ``strength``, the prior's effective
    sample size in leads, is fitted across all ads by maximum likelihood.
    """
    matured_period = Period(settings.retained_period.start, settings.matured_period.end)
    counts = checkpoint(
        lead_outcomes(deals, matured_period, settings)
        .groupBy(*AD_KEY)
        .agg(*exprs(*sums("leads", "attended")))
    )
    prior_rate = "(sum(attended) + 1) / (sum(leads) + 2) AS prior_rate"
    ads = with_group_totals(counts, ["tenant"], "source_id", prior_rate)
    return ads.withColumn("strength", _fit_prior_strength(ads).scalar()).selectExpr(
        "*", "(attended + strength * prior_rate) / (leads + strength) AS estimated_rate"
    )


def fit_spend_response(
    series: DataFrame, settings: Settings, min_days: int = 14
) -> DataFrame:
    """Fit a linear regression of daily leads on spend per ad and predict leads at scaled spend."""
    scaled_spend = f"{literal(settings.ads.scale_factor)} * mean_spend"
    return (
        series.filter("spend > 0")
        .groupBy(*AD_KEY)
        .agg(
            *exprs(
                "count(*) AS days",
                "avg(spend) AS mean_spend",
                "avg(leads) AS mean_leads",
                "regr_slope(leads, spend) AS slope",
                "regr_intercept(leads, spend) AS intercept",
                "min(spend) < max(spend) AS varied",
            )
        )
        .filter(f"days >= {literal(min_days)} AND varied")
        .selectExpr(
            "* EXCEPT (varied)", f"intercept + slope * {scaled_spend} AS scaled_leads"
        )
    )


def _fit_prior_strength(ads: DataFrame) -> DataFrame:
    """Grid-search the strength in one pass over distinct outcomes, which are far fewer than ads."""

    def log_rising_factorial(x: str, n: str) -> str:
        return f"({log_gamma(f'{x} + {n}')} - {log_gamma(x)})"

    log_likelihood = (
        f"{log_rising_factorial('strength * prior_rate', 'attended')}"
        f" + {log_rising_factorial('strength * (1 - prior_rate)', 'leads - attended')}"
        f" - {log_rising_factorial('strength', 'leads')}"
    )
    return (
        ads.groupBy("prior_rate", "leads", "attended")
        .agg(*exprs("count(*) AS ads"))
        .repartition(get_shuffle_partitions(ads.sparkSession), "prior_rate", "leads")
        .selectExpr("*", f"explode(sequence(0, {_PRIOR_STRENGTH_STEPS})) AS step")
        .selectExpr(
            "*",
            f"pow({_MAX_PRIOR_STRENGTH}, step / {_PRIOR_STRENGTH_STEPS}) AS strength",
        )
        .selectExpr("strength", f"ads * ({log_likelihood}) AS likelihood")
        .groupBy("strength")
        .agg(*exprs("sum(likelihood) AS likelihood"))
        .selectExpr("max_by(strength, struct(round(likelihood, 6), strength))")
    )
