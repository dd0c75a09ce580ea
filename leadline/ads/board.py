"""Interactive scoreboard by ad or creative, filterable by period, account and funnel type.

It differs from the weekly scoreboard in three ways: ads must have spend in the period, ratios
round half up, and coverage applies only to chat funnels, since forms start no conversations.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import DataFrame

from leadline.ads import verdicts
from leadline.ads.series import MEASURES, PERIOD_COLUMNS, AdData, ad_presets
from leadline.ads.verdicts import VERDICTS_BY_URGENCY, CUT, SCALE
from leadline.crm import AD_KEY
from leadline.functions.ratios import Rounding, ratio
from leadline.functions.sql import array_of, exprs, explode_variants, literal, sums
from leadline.operators.joins import broadcast_if_small
from leadline.operators.ordering import with_row_numbers
from leadline.operators.rows import filter_by_values, union_by_name
from leadline.periods import Period
from leadline.settings import Settings

# Sort expression per sortable column. Ads with no attended visits sort as the most expensive.
SORT_VALUES = {
    **{name: name for name in ("spend", "recent_spend", "leads", "attended", "sales")},
    "cost_per_attendance": "coalesce(cost_per_attendance, double('inf'))",
    "cost_per_lead": "coalesce(cost_per_lead, -1)",
    "coverage_pct": "coalesce(coverage_pct, -1)",
}
_URGENCY_RANK = f"array_position({array_of(VERDICTS_BY_URGENCY)}, verdict)"
_SUMMARY_MEASURES = ["spend", "leads", "attended", "sales"]
_BLENDED_COST = f"{ratio('spend', 'attended')} AS cost_per_attendance"


@dataclass(frozen=True)
class ScoreboardView:
    """Scoreboard filter and sort options. ``None`` means no filter, or the matured period.

    A ``preset`` selects a named period instead of explicit dates, relative to the data's run date.
    """

    period: Period | None = None
    preset: str | None = None
    account_id: str | None = None
    funnel_type: str | None = None
    min_spend: float = 100
    verdict: str | None = None
    by_creative: bool = False
    sort_key: str = "spend"
    descending: bool = True

    def days(self, settings: Settings) -> Period | None:
        """Return the selected period, resolving a preset against the run date in ``settings``."""
        return ad_presets(settings)[self.preset] if self.preset else self.period

    @property
    def row_id(self) -> str:
        """The column that uniquely identifies a scoreboard row within a tenant."""
        return "creative_key" if self.by_creative else "source_id"

    @property
    def columns(self) -> list[str]:
        """The scoreboard's output columns."""
        creative_cols = ["creative_key", "instances"]
        ad_cols = ["source_id", "creative_key"]
        attribute_cols = ["funnel_type", "ad_name", "campaign", "account_id"]
        verdict_cols = [*verdicts.METRICS, "rule", "verdict", "action"]
        return [
            "tenant",
            *(creative_cols if self.by_creative else ad_cols),
            *attribute_cols,
            *verdict_cols,
        ]


DEFAULT_VIEW = ScoreboardView()


def ad_totals(data: AdData, period: Period | None = None) -> DataFrame:
    """Compute per-ad totals from the source tables and join them to the labelled ad dimension."""
    settings = data.settings
    period = period or settings.matured_period
    first_day = min(
        period.start, settings.as_of - timedelta(settings.ads.recent_days_back)
    )
    daily_df = data.days(
        Period(max(first_day, settings.retained_period.start), settings.as_of)
    )
    dated_df = daily_df.selectExpr("*", f"{literal(settings.as_of)} AS run_date")
    return verdicts.window_totals(dated_df, settings, period.contains("day")).join(
        data.ads, AD_KEY
    )


def scoreboard(
    totals: DataFrame, settings: Settings, view: ScoreboardView = DEFAULT_VIEW
) -> DataFrame:
    """Return the unsorted scoreboard rows for a view, with their verdicts."""
    ads = filter_by_values(
        totals, account_id=view.account_id, funnel_type=view.funnel_type
    )
    ads = ads.filter("spend > 0")
    df = aggregate_by_creative(ads, settings) if view.by_creative else ads
    return filter_by_values(
        _assign_verdicts(df, view.min_spend, settings), verdict=view.verdict
    )


def aggregate_by_creative(
    ads: DataFrame, settings: Settings, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Aggregate ads by creative, taking descriptive columns from the ad with the lowest id."""
    mixed_funnel = literal(settings.ads.mixed_funnel)
    return ads.groupBy("tenant", "run_date", *group_cols, "creative_key").agg(
        *exprs(
            "count(*) AS instances",
            f"if(min(funnel_type) = max(funnel_type), min(funnel_type), {mixed_funnel}) AS funnel_type",
            *(
                f"min_by({c}, source_id) AS {c}"
                for c in ("ad_name", "campaign", "account_id")
            ),
            "min(first_spend_day) AS first_spend_day",
            *sums(*MEASURES, "recent_spend"),
        )
    )


def with_sort_position(
    board: DataFrame, view: ScoreboardView = DEFAULT_VIEW
) -> DataFrame:
    """Add each row's ``position`` by the view's sort key, breaking ties by most urgent verdict."""
    sort_expr = _sort_expr(view.sort_key, view.descending)
    keyed_df = board.selectExpr(
        "*", f"{sort_expr} AS sort_value", f"{_URGENCY_RANK} AS urgency"
    )
    ranked_df = with_row_numbers(
        keyed_df, ["tenant"], ["sort_value", "urgency", view.row_id]
    )
    return ranked_df.drop("sort_value", "urgency")


def rank_by_all_sort_keys(board: DataFrame) -> DataFrame:
    """Rank each ad by every sort key, ascending and descending, using a single sort."""
    sort_variants = (
        {
            "sort_key": literal(key),
            "downward": literal(descending),
            "value": _sort_expr(key, descending),
        }
        for key in SORT_VALUES
        for descending in (True, False)
    )
    keyed_df = board.selectExpr(
        *AD_KEY, f"{_URGENCY_RANK} AS urgency", explode_variants(sort_variants)
    )
    return (
        with_row_numbers(
            keyed_df,
            ["tenant", "sort_key", "downward"],
            ["value", "urgency", "source_id"],
        )
        .groupBy(*AD_KEY, "sort_key")
        .agg(
            *exprs(
                "max(position) FILTER (WHERE downward) AS descending_position",
                "max(position) FILTER (WHERE NOT downward) AS ascending_position",
            )
        )
    )


def verdict_totals(
    board: DataFrame, tenants: DataFrame, selected_verdict: str | None = None
) -> DataFrame:
    """Aggregate row counts, spend and outcomes for every tenant and verdict, plus an ``all`` row.

    ``selected_verdict`` filters only the ``all`` row, so the other verdicts' totals stay visible.
    """
    verdict_filter = (
        f"verdict = {literal(selected_verdict)}" if selected_verdict else "true"
    )
    sum_filter = f"shown = verdict OR shown = 'all' AND {verdict_filter}"
    return (
        union_by_name(
            [
                board.selectExpr("tenant", "verdict", "1L AS ads", *_SUMMARY_MEASURES),
                tenants,
            ]
        )
        .selectExpr("*", f"explode({array_of([*VERDICTS_BY_URGENCY, 'all'])}) AS shown")
        .groupBy("tenant", "shown")
        .agg(*exprs(*sums("ads", *_SUMMARY_MEASURES, where=sum_filter)))
        .selectExpr(
            "tenant", "shown AS verdict", "ads", *_SUMMARY_MEASURES, _BLENDED_COST
        )
    )


def slices(totals: DataFrame, settings: Settings, min_spend: float) -> DataFrame:
    """Summarise the creative scoreboard for every combination of account and funnel type filters.

    Creatives are aggregated and evaluated separately in each slice, so slices are not additive.
    Verdicts are ``directional`` unless the slice covers a single calibrated account.
    """
    grouping_sets = (
        {"of_account": account, "of_funnel": funnel, "directional": directional}
        for account, directional in (("account_id", "NOT calibrated"), ("NULL", "true"))
        for funnel in ("funnel_type", "NULL")
    )
    slice_cols = ["of_account", "of_funnel", "directional"]
    exploded_df = totals.filter("spend > 0").selectExpr(
        "*", explode_variants(grouping_sets)
    )
    return (
        _assign_verdicts(
            aggregate_by_creative(exploded_df, settings, slice_cols),
            min_spend,
            settings,
        )
        .groupBy("tenant", *slice_cols)
        .agg(
            *exprs(
                "count(*) AS creatives",
                f"count_if(verdict = {literal(SCALE)}) AS to_scale",
                f"count_if(verdict = {literal(CUT)}) AS to_cut",
                *sums(*_SUMMARY_MEASURES),
            )
        )
        .withColumnsRenamed({"of_account": "account_id", "of_funnel": "funnel_type"})
        .selectExpr("* EXCEPT (directional)", _BLENDED_COST, "directional")
    )


def build_all_views(
    totals: DataFrame, settings: Settings, min_spend: float
) -> DataFrame:
    """Build a ranked scoreboard per period, for each ``selected_account`` and for all accounts."""
    exploded_df = _assign_verdicts(
        totals.filter("spend > 0"), min_spend, settings
    ).selectExpr(
        "*",
        f"{_URGENCY_RANK} AS urgency",
        "explode(array(account_id, NULL)) AS selected_account",
    )
    keyed_df = exploded_df.selectExpr(
        "*", "-spend AS sort_value", "struct(selected_account) AS choice"
    )
    sort_cols = ["sort_value", "urgency", "source_id"]
    return with_row_numbers(
        keyed_df, ["tenant", *PERIOD_COLUMNS, "choice"], sort_cols
    ).drop(*sort_cols[:2], "choice")


def with_directional_flag(df: DataFrame, ad_accounts: DataFrame | None) -> DataFrame:
    """Add a ``directional`` flag that is true unless the ``selected_account`` is calibrated."""
    if ad_accounts is None:
        return df.selectExpr("*", "true AS directional")
    account_flags = ad_accounts.selectExpr(
        "tenant", "account_id AS selected_account", "NOT calibrated AS directional"
    )
    joined_df = df.join(
        broadcast_if_small(account_flags), ["tenant", "selected_account"], "left"
    )
    return joined_df.selectExpr(
        *df.columns, "coalesce(directional, true) AS directional"
    )


def _assign_verdicts(df: DataFrame, min_spend: float, settings: Settings) -> DataFrame:
    eligible_df = df.filter(f"spend >= {literal(min_spend)} OR leads > 0")
    is_chat = f"funnel_type = {literal(settings.ads.chat_funnel)}"
    return verdicts.with_verdict(
        verdicts.with_metrics(eligible_df, Rounding.HALF_UP, is_chat), settings
    )


def _sort_expr(key: str, descending: bool) -> str:
    return f"{'-' if descending else ''}double({SORT_VALUES[key]})"
