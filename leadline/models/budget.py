"""Optimize each account's budget allocation and calibrate its scale and cut thresholds."""

from math import copysign

from pyspark.sql import DataFrame

from leadline.ads.catalog import ACCOUNT_KEY
from leadline.ads.series import AdData
from leadline.ads.weekly import daily_budget_expr
from leadline.crm import AD_KEY
from leadline.functions.ratios import ratio, unit_cost
from leadline.functions.sql import exprs, label, literal, sums
from leadline.operators.joins import broadcast_if_small, with_group_totals
from leadline.operators.rows import union_by_name
from leadline.session import checkpoint
from leadline.settings import Settings

# Prior weights, in attended visits, for shrinking an ad towards its account's average and an
# account towards its tenant's benchmark.
_AD_PRIOR_VISITS = 3
_ACCOUNT_PRIOR_VISITS = 30
_MIN_ADS_FOR_MEDIAN = 5
# Each search pass splits the bracket into this many intervals and keeps one.
_SEARCH_STEPS = 64
_TOLERANCE = 1e-9


def summarize_ad_performance(data: AdData) -> DataFrame:
    """Aggregate each known ad's results over all matured, retained days, plus its recent spend."""
    settings = data.settings
    is_matured = f"day <= {literal(settings.matured_period.end)}"
    return (
        data.days(settings.retained_period)
        .groupBy(*AD_KEY)
        .agg(
            *exprs(
                *sums("spend", "attended", "revenue", where=is_matured),
                f"avg(spend) FILTER (WHERE {is_matured} AND spend > 0) AS usual_daily",
                f"sum(if({is_matured}, 0, spend)) AS recent_spend",
            )
        )
        .join(data.ads.select(*AD_KEY, "account_id"), AD_KEY)
    )


def fit_elasticity(ad_days: DataFrame, settings: Settings) -> float:
    """Estimate the elasticity of daily leads with respect to spend, from all ads' matured days.

    Uses a Poisson regression with a fixed effect per ad, so only within-ad variation in spend
    contributes. Returns the configured lower limit if there is no such variation.
    """
    lower, upper = settings.ads.elasticity_limits
    matured = ad_days.filter(
        f"spend > 0 AND day <= {literal(settings.matured_period.end)}"
    )
    observations = checkpoint(matured.selectExpr(*AD_KEY, "leads", "ln(spend) AS x"))
    elasticity, step = lower, 1.0
    while abs(step) > 1e-4:
        weight = f"exp({literal(elasticity)} * x)"
        moments = (
            f"sum({weight} * pow(x, {n})) / sum({weight}) AS moment{n}" for n in (1, 2)
        )
        gradient, curvature = (
            observations.groupBy(*AD_KEY)
            .agg(*exprs("sum(leads) AS leads", "sum(leads * x) AS seen", *moments))
            .selectExpr(
                "sum(seen - leads * moment1)",
                "sum(leads * (moment2 - pow(moment1, 2)))",
            )
            .first()
        )
        if (curvature or 0) < _TOLERANCE:
            break
        # Cap the Newton step below the previous one so that the iteration cannot cycle.
        step = copysign(min(abs(gradient / curvature), 0.9 * abs(step)), gradient)
        step = min(max(elasticity + step, lower), upper) - elasticity
        elasticity += step
    return elasticity


def reallocate_budgets(
    performance: DataFrame, elasticity: float, settings: Settings
) -> DataFrame:
    """Compute the daily budgets that maximize each account's visits at its current total spend.

    An ad's visits scale as its budget to the power ``elasticity``, so the optimum equalizes
    marginal returns across ads. ``held_at`` names the binding limit, if any. Each optimal budget is
    a per-account ``level`` times a per-ad weight. A bracket around that level is narrowed until no
    ad reaches a limit inside it, after which the solution is found by linear interpolation.
    """
    limits = settings.ads.budget_limits
    if not (0 < elasticity < 1 and 0 < limits[0] <= 1 <= limits[1]):
        raise ValueError("elasticity must lie between 0 and 1, and the limits around 1")
    ads = checkpoint(_build_response_curves(performance, settings, elasticity, limits))
    bracket = ads.groupBy(*ACCOUNT_KEY).agg(
        *exprs(
            "sum(current_daily) AS budget",
            "min(ln(lowest) - log_weight) - 1 AS low",
            "max(ln(highest) - log_weight) + 1 AS high",
        )
    )
    has_breakpoint = " OR ".join(
        f"ln({limit}) - log_weight BETWEEN low AND high"
        for limit in ("lowest", "highest")
    )
    while True:
        bracket = checkpoint(_narrow_bracket(ads, bracket))
        bracketed = ads.join(broadcast_if_small(bracket), ACCOUNT_KEY)
        if bracketed.filter(
            f"high - low > {_TOLERANCE} AND ({has_breakpoint})"
        ).isEmpty():
            break
    # The budget lies between the totals at the bracket's endpoints, so interpolating every ad by
    # the same fraction spends it exactly.
    fraction = "coalesce(try_divide(budget - low_total, high_total - low_total), 0)"
    planned = f"{_budget_at('low')} + {fraction} * ({_budget_at('high')} - {_budget_at('low')})"
    held_at = label(
        ("planned_daily <= lowest", "lower"), ("planned_daily >= highest", "upper")
    )
    return bracketed.selectExpr("*", f"{planned} AS planned_daily").selectExpr(
        *ACCOUNT_KEY,
        "source_id",
        "current_daily",
        "planned_daily",
        f"scale * pow(current_daily, {literal(elasticity)}) AS current_visits",
        f"scale * pow(planned_daily, {literal(elasticity)}) AS planned_visits",
        f"{literal(elasticity)} AS elasticity",
        "lowest AS lowest_daily",
        "highest AS highest_daily",
        f"{held_at} AS held_at",
    )


def calibrate_thresholds(
    performance: DataFrame, ad_accounts: DataFrame, settings: Settings
) -> DataFrame:
    """Compute scale and cut thresholds for accounts that the standard ones were not tuned on.

    The acceptable cost per visit depends on revenue per visit. The standard thresholds suit the
    tenant's calibrated accounts, so they are multiplied by an account's revenue per visit relative
    to those accounts, or to the whole tenant if it has none. Accounts with few visits are shrunk
    towards that benchmark. The scale threshold is also capped at the account's median cost, if the
    account has enough ads.
    """
    cost = f"rint({unit_cost('spend', 'attended')})"
    accounts = (
        union_by_name([performance.selectExpr("*", f"{cost} AS cost"), ad_accounts])
        .groupBy(*ACCOUNT_KEY)
        .agg(
            *exprs(
                "bool_or(calibrated) AS calibrated",
                "count(cost) AS ads",
                *sums("spend", "attended", "revenue"),
                "median(cost) AS median_cost",
            )
        )
    )

    def revenue_per_visit(condition: str) -> str:
        revenue, visits = (
            f"sum(if({condition}, {measure}, 0)) OVER (PARTITION BY tenant)"
            for measure in ("revenue", "attended")
        )
        return f"if({revenue} > 0, {ratio(revenue, visits)}, NULL)"

    prior = _ACCOUNT_PRIOR_VISITS
    visit_value = (
        f"(double(greatest(revenue, 0)) + {prior} * benchmark) / (attended + {prior})"
    )
    multiplier = f"coalesce({visit_value} / benchmark, 1)"
    cost_cap = f"if(ads >= {_MIN_ADS_FOR_MEDIAN}, median_cost, NULL)"
    basis = label(
        ("of_calibrated IS NOT NULL", "calibrated_accounts"),
        ("of_tenant IS NOT NULL", "all_accounts"),
        otherwise="standard",
    )
    return (
        accounts.selectExpr(
            "*",
            f"{revenue_per_visit('calibrated')} AS of_calibrated",
            f"{revenue_per_visit('true')} AS of_tenant",
        )
        .filter("NOT calibrated")
        .selectExpr("*", "coalesce(of_calibrated, of_tenant) AS benchmark")
        .selectExpr(
            *ACCOUNT_KEY,
            "ads",
            "spend",
            "attended",
            "revenue",
            "median_cost",
            f"{visit_value} AS visit_value",
            "benchmark AS benchmark_value",
            f"{basis} AS benchmark_basis",
            f"least({literal(settings.ads.scale_below)} * {multiplier}, {cost_cap}) AS scale_below",
            f"{literal(settings.ads.cut_above)} * {multiplier} AS cut_above",
        )
    )


def _build_response_curves(
    performance: DataFrame,
    settings: Settings,
    elasticity: float,
    limits: tuple[float, float],
) -> DataFrame:
    """Return each active ad's limits and the ``scale`` in visits = scale * budget ^ elasticity."""
    performance = checkpoint(
        performance.selectExpr("* EXCEPT (spend)", "greatest(spend, 0) AS spend")
    )
    account_cost = (
        f"(sum(spend) + {literal(settings.ads.cut_above)}) / (sum(attended) + 1)"
    )
    efficiency = (
        f"(attended + {_AD_PRIOR_VISITS}) / (spend + {_AD_PRIOR_VISITS} * account_cost)"
    )
    exponent = literal(1 - elasticity)
    return (
        with_group_totals(
            performance, ACCOUNT_KEY, "source_id", f"{account_cost} AS account_cost"
        )
        .selectExpr("*", f"{daily_budget_expr(settings)} AS current_daily")
        .filter("current_daily > 0")
        .selectExpr(
            *ACCOUNT_KEY,
            "source_id",
            "current_daily",
            f"current_daily * {literal(limits[0])} AS lowest",
            f"current_daily * {literal(limits[1])} AS highest",
            f"{efficiency} * pow(coalesce(usual_daily, current_daily), {exponent}) AS scale",
        )
        .selectExpr("*", f"ln(scale) / {exponent} AS log_weight")
    )


def _budget_at(log_level: str) -> str:
    return f"least(greatest(exp({log_level} + log_weight), lowest), highest)"


def _narrow_bracket(ads: DataFrame, bracket: DataFrame) -> DataFrame:
    """Evaluate evenly spaced levels and keep the adjacent pair whose totals bracket the budget."""
    is_upper_bound = f"(step = {_SEARCH_STEPS} OR step > 0 AND total >= budget)"
    return (
        ads.join(broadcast_if_small(bracket), ACCOUNT_KEY)
        .selectExpr("*", f"explode(sequence(0, {_SEARCH_STEPS})) AS step")
        .selectExpr("*", f"low + (high - low) * step / {_SEARCH_STEPS} AS level")
        .groupBy(*ACCOUNT_KEY, "budget", "step", "level")
        .agg(*exprs(f"sum({_budget_at('level')}) AS total"))
        .groupBy(*ACCOUNT_KEY, "budget")
        .agg(
            *exprs(
                f"max(level) FILTER (WHERE NOT {is_upper_bound}) AS low",
                f"max(total) FILTER (WHERE NOT {is_upper_bound}) AS low_total",
                f"min(level) FILTER (WHERE {is_upper_bound}) AS high",
                f"min(total) FILTER (WHERE {is_upper_bound}) AS high_total",
            )
        )
    )
