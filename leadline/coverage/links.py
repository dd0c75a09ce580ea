"""Match leads to known ads. Even a tracked lead can be missing from the scoreboard."""

from pyspark.sql import DataFrame

from leadline.ads.catalog import known_ads, filter_listed_spend
from leadline.ads.series import LEAD_MEASURES, lead_outcomes
from leadline.coverage.rates import untracked_cause_expr
from leadline.crm import AD_KEY, LEAD_TRACKED
from leadline.functions.sql import exprs, label, sums
from leadline.operators.joins import KeySet, broadcast_if_small
from leadline.operators.rows import union_by_name
from leadline.settings import Settings


def lead_tracking_labels(
    deals_df: DataFrame,
    ad_spend_df: DataFrame,
    ad_accounts_df: DataFrame,
    settings: Settings,
) -> DataFrame:
    """Label each lead with its attribution level (``link``) and, if untracked, the ``cause``."""
    leads_df = deals_df.selectExpr(
        *AD_KEY,
        "deal_id",
        "created_at",
        f"{LEAD_TRACKED} AS tracked",
        f"{untracked_cause_expr(settings)} AS cause",
    )
    known_ad_keys = KeySet(
        known_ads(filter_listed_spend(ad_spend_df, broadcast_if_small(ad_accounts_df)))
    )
    link_expr = label(
        ("known", "ad"),
        ("source_id IS NOT NULL", "unknown_ad"),
        ("tracked", "click_only"),
        otherwise="none",
    )
    return known_ad_keys.mark(leads_df, "known").selectExpr(
        "tenant", "deal_id", "created_at", "tracked", f"{link_expr} AS link", "cause"
    )


def unknown_ad_leads(
    deals_df: DataFrame,
    ad_spend_df: DataFrame,
    ad_accounts_df: DataFrame,
    settings: Settings,
) -> DataFrame:
    """Aggregate lead outcomes in the retention period for ad ids not in any listed account."""
    ad_account_pairs_df = ad_spend_df.select(*AD_KEY, "account_id").distinct()
    input_dfs = [
        lead_outcomes(deals_df, settings.retained_period, settings),
        ad_account_pairs_df.selectExpr(*AD_KEY, "false AS listed"),
        filter_listed_spend(
            ad_account_pairs_df, broadcast_if_small(ad_accounts_df)
        ).selectExpr(*AD_KEY, "true AS listed"),
    ]
    reason_expr = "if(listed IS NULL, 'no_spend_record', 'unlisted_account')"
    return (
        union_by_name(input_dfs)
        .groupBy(*AD_KEY)
        .agg(*exprs("bool_or(listed) AS listed", *sums(*LEAD_MEASURES)))
        .filter("leads > 0 AND listed IS NOT TRUE")
        .selectExpr(*AD_KEY, f"{reason_expr} AS reason", *LEAD_MEASURES)
    )
