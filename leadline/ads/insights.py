"""Verdict diagnostics: outliers, distributions, intervals, ROAS, fatigue and lead concentration."""

from pyspark.sql import DataFrame

from leadline.ads.catalog import ACCOUNT_KEY
from leadline.ads.series import AdData
from leadline.crm import AD_KEY
from leadline.functions.ratios import ratio, unit_cost
from leadline.functions.sql import exprs, label, literal, sums
from leadline.functions.statistics import gamma_quantile
from leadline.operators.joins import with_group_totals
from leadline.session import checkpoint
from leadline.settings import Settings


def cost_per_lead_outliers(board: DataFrame, settings: Settings) -> DataFrame:
    """Return ads with an abnormal cost per lead, alongside that of the funnel's other ads."""
    low, high = map(literal, settings.ads.normal_cost_per_lead)
    side_expr = label(
        ("cost_per_lead IS NULL", "no_leads"),
        (f"cost_per_lead < {low}", "below"),
        (f"cost_per_lead > {high}", "above"),
    )
    output_cols = [*AD_KEY, "funnel_type", "side", "spend", "leads", "cost_per_lead"]
    ads = checkpoint(
        board.selectExpr("*", f"{side_expr} AS side").selectExpr(
            *output_cols, "verdict"
        )
    )
    agg_exprs = ["sum(spend) AS all_spend", "sum(leads) AS all_leads"]
    peer_cost = ratio("all_spend - spend", "all_leads - leads")
    return (
        with_group_totals(ads, ["tenant", "funnel_type"], "source_id", *agg_exprs)
        .filter("side IS NOT NULL")
        .selectExpr(*output_cols, f"{peer_cost} AS peer_cost_per_lead", "verdict")
    )


def cost_distribution(
    verdicts_df: DataFrame, ad_accounts: DataFrame, settings: Settings
) -> DataFrame:
    """Summarise each account's costs per attendance relative to the scale and cut thresholds.

    Costs are whole currency units, so exact percentiles need only a small histogram.
    """
    scale_threshold = settings.ads.scale_below
    cut_threshold = settings.ads.cut_above
    account_stats = (
        verdicts_df.filter("cost_per_attendance IS NOT NULL")
        .groupBy(*ACCOUNT_KEY)
        .agg(
            *exprs(
                "count(*) AS ads",
                f"count_if(cost_per_attendance < {literal(scale_threshold)}) AS below",
                f"count_if(cost_per_attendance > {literal(cut_threshold)}) AS above",
                "percentile(cost_per_attendance, array(0.25, 0.5, 0.75)) AS quartiles",
            )
        )
    )
    return ad_accounts.join(account_stats, ACCOUNT_KEY, "left").selectExpr(
        *ACCOUNT_KEY,
        "calibrated",
        "coalesce(ads, 0) AS ads",
        f"coalesce(below, 0) AS below_{scale_threshold:.0f}",
        f"coalesce(above, 0) AS above_{cut_threshold:.0f}",
        "quartiles[0] AS p25",
        "quartiles[1] AS p50",
        "quartiles[2] AS p75",
    )


def cost_intervals(
    board: DataFrame, settings: Settings, confidence: float = 0.9
) -> DataFrame:
    """Compute a confidence interval for each ad's cost per attendance, modelling visits as Poisson.

    ``evidence`` is ``unclear`` unless the entire interval lies beyond the scale or cut threshold.
    """
    tail_prob = (1 - confidence) / 2
    evidence = label(
        (f"cost_high < {literal(settings.ads.scale_below)}", "scale"),
        (f"cost_low > {literal(settings.ads.cut_above)}", "cut"),
        otherwise="unclear",
    )
    return board.selectExpr(
        *AD_KEY,
        "spend",
        "attended",
        "verdict",
        f"spend / {gamma_quantile('attended + 1', 1 - tail_prob)} AS cost_low",
        f"spend / {gamma_quantile('attended', tail_prob)} AS cost_high",
    ).selectExpr("*", f"{evidence} AS evidence")


def campaign_return(data: AdData) -> DataFrame:
    """Compute monthly return on ad spend per campaign, attributing revenue to the lead's month."""
    return (
        data.series(data.ads.select(*AD_KEY, "account_id", "campaign"))
        .groupBy(*exprs(*ACCOUNT_KEY, "campaign", "trunc(day, 'month') AS month"))
        .agg(*exprs(*sums("spend", "leads", "attended", "sales", "revenue")))
        .selectExpr(
            "*",
            f"{ratio('revenue', 'spend')} AS return_on_spend",
            f"{unit_cost('spend', 'sales')} AS cost_per_sale",
        )
    )


def creative_fatigue(data: AdData) -> DataFrame:
    """Compute each creative's unit costs by week since launch, indexed to its first cost per lead."""
    creative_cols = ["tenant", "creative_key"]
    ads = checkpoint(data.ads.select(*AD_KEY, "creative_key", "first_spend_day"))
    ads_with_launch = with_group_totals(
        ads, creative_cols, "source_id", "min(first_spend_day) AS launch"
    )
    age_window = "OVER (PARTITION BY tenant, creative_key ORDER BY age_week)"
    return (
        data.series(ads_with_launch)
        .filter("day >= launch")
        .groupBy(*exprs(*creative_cols, "int(datediff(day, launch) div 7) AS age_week"))
        .agg(*exprs(*sums("spend", "leads", "attended")))
        .selectExpr(
            "*",
            f"{unit_cost('spend', 'leads')} AS cost_per_lead",
            f"{unit_cost('spend', 'attended')} AS cost_per_attendance",
        )
        .selectExpr(
            "*",
            f"cost_per_lead / first(cost_per_lead, true) {age_window} AS cost_index",
        )
    )


def top_lead_sources(deals: DataFrame, min_pct: float = 1) -> DataFrame:
    """Return ad ids with at least ``min_pct`` percent of their tenant's all-time attributed leads.

    Counts are exact rather than estimated, since that takes only one scan and a shuffle of one row
    per id and task.
    """
    lead_counts = checkpoint(
        deals.filter("source_id IS NOT NULL")
        .groupBy(*AD_KEY)
        .agg(*exprs("count(*) AS estimated_leads"))
    )
    return (
        with_group_totals(
            lead_counts, ["tenant"], "source_id", "sum(estimated_leads) AS tenant_leads"
        )
        .filter(f"100 * estimated_leads >= {literal(min_pct)} * tenant_leads")
        .select(*AD_KEY, "tenant_leads", "estimated_leads")
    )
