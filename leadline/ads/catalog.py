"""Ad catalog: known ads with their names, creative keys and funnel types."""

from pyspark.sql import DataFrame

from leadline.crm import AD_KEY
from leadline.functions.sql import exprs, label, literal
from leadline.functions.text import remove_matches, strip
from leadline.settings import Patterns, Settings

ACCOUNT_KEY = ["tenant", "account_id"]


def filter_listed_spend(ad_spend: DataFrame, ad_accounts: DataFrame) -> DataFrame:
    """Keep spend rows that have an ad id and a listed account, adding the account's columns."""
    return ad_spend.filter("source_id IS NOT NULL").join(ad_accounts, ACCOUNT_KEY)


def known_ads(listed_spend: DataFrame) -> DataFrame:
    """Return the distinct ads that have at least one spend row in a listed account."""
    return listed_spend.select(*AD_KEY).distinct()


def build_name_history(ad_spend: DataFrame, *group_exprs: str) -> DataFrame:
    """Return each ad's (account, name, campaign) combinations with their first and last spend day.

    Histories built from different rows, such as per month via ``group_exprs``, can be unioned.
    Pre-aggregating the days also avoids a sort-based string ``max`` over the raw rows.
    """
    return (
        ad_spend.filter("source_id IS NOT NULL")
        .groupBy(
            *AD_KEY, "account_id", "ad_name", "ad_campaign_name", *exprs(*group_exprs)
        )
        .agg(
            *exprs(
                "min(date) FILTER (WHERE total_spent > 0) AS first_day",
                "max(date) FILTER (WHERE total_spent > 0) AS last_day",
            )
        )
    )


def ad_dimension(name_history: DataFrame, ad_accounts: DataFrame) -> DataFrame:
    """Build one row per known ad from the full ``build_name_history`` output.

    An ad that moved between accounts uses the account with the highest id. Its name and campaign
    are the maximum values within that account, so the result does not depend on row order.
    """
    account_cols = ["account_id", "account_name", "calibrated"]

    def max_in_highest_account(value_expr: str) -> str:
        return f"max(struct(account_id, {value_expr} AS value)).value"

    listed_df = filter_listed_spend(name_history, ad_accounts)
    return listed_df.groupBy(*AD_KEY).agg(
        *exprs(
            *(
                f"{max_in_highest_account(column)} AS {column}"
                for column in (*account_cols, "ad_name")
            ),
            f"{max_in_highest_account('ad_campaign_name')} AS campaign",
            f"date_from_unix_date(-{max_in_highest_account('-unix_date(first_day)')}) AS first_spend_day",
            f"{max_in_highest_account('last_day')} AS last_spend_day",
        )
    )


def creative_key(settings: Settings) -> str:
    """Return SQL for the key shared by ad copies: the code in ``ad_name``, else the name's stem."""
    rules = settings.ads
    code = f"regexp_substr(ad_name, {literal(rules.creative_code)})"
    cleaned_name = strip(
        remove_matches(
            remove_matches("ad_name", rules.file_extension), rules.copy_suffix
        )
    )
    stem = f"nullif(left({cleaned_name}, {literal(rules.creative_key_length)}), '')"
    return f"coalesce({code}, {stem}, {literal(rules.unnamed_creative)})"


def funnel_type(settings: Settings) -> str:
    """Return SQL that classifies ``campaign`` as a form, chat or other funnel."""

    def contains_any(markers: Patterns) -> str:
        conditions = (
            f"contains(upper(campaign), {literal(marker.upper())})"
            for marker in markers
        )
        return " OR ".join(conditions) or "false"

    rules = (
        (contains_any(markers), name) for name, markers in settings.ads.funnel_types
    )
    return label(*rules, otherwise=settings.ads.other_funnel)


def with_labels(ads: DataFrame, settings: Settings) -> DataFrame:
    """Add each ad's ``creative_key`` and ``funnel_type``."""
    return ads.selectExpr(
        "*",
        f"{creative_key(settings)} AS creative_key",
        f"{funnel_type(settings)} AS funnel_type",
    )
