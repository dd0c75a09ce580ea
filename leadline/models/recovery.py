"""Probabilistic attribution of untracked paid leads to ads."""

from pyspark.sql import DataFrame

from leadline.ads.catalog import known_ads
from leadline.ads.series import AdData
from leadline.crm import AD_KEY, DEAL_KEY, LEAD_TRACKED, lead_attended
from leadline.functions.ratios import unit_cost
from leadline.functions.sql import array_of, exprs, literal, sums
from leadline.functions.text import match_canonical_spelling
from leadline.operators.joins import lookup, with_group_totals
from leadline.operators.rows import union_by_name
from leadline.periods import ALL_DAYS, Period
from leadline.session import checkpoint

_POOL_KEY = ["tenant", "day", "origin"]
# Pseudo-count of leads used to smooth an ad's rate towards its tenant's average.
_PRIOR_LEADS = 5


def recover_leads(data: AdData, period: Period | None = None) -> DataFrame:
    """Return each untracked paid lead with its most likely ad and that ad's ``probability``.

    Without a period, all leads are included, even undated ones. Candidates are the ads with spend
    on the day the lead was created. Leads with no candidate get a null ad.
    """
    best_matches = (
        _build_candidates(data, period)
        .groupBy(*_POOL_KEY)
        .agg(
            *exprs(
                "min_by(source_id, struct(-weight, source_id)) AS source_id",
                "max(weight) / sum(weight) AS probability",
            )
        )
    )
    return lookup(_get_untracked_leads(data, period), best_matches, _POOL_KEY).select(
        *DEAL_KEY, "created_at", "origin", "attended", "source_id", "probability"
    )


def compute_corrected_costs(totals: DataFrame, data: AdData) -> DataFrame:
    """Compute each ad's unit costs over the matured period, with and without recovered leads.

    Assigning every lead to its most likely ad would understate that ad's costs. Instead, each
    candidate gets fractional credit equal to its probability, which sums to one per lead.
    """
    period = data.settings.matured_period
    untracked = _get_untracked_leads(data, period).groupBy(*_POOL_KEY)
    pool_counts = untracked.agg(
        *exprs("count(*) AS lost", "count_if(attended) AS came")
    )
    candidates = checkpoint(
        union_by_name(
            [_build_candidates(data).filter(period.contains("day")), pool_counts]
        )
    )
    per_weight = (
        f"sum({name}) / sum(weight) AS {name}_per_weight" for name in ("lost", "came")
    )
    recovered = with_group_totals(
        candidates, _POOL_KEY, "source_id", *per_weight
    ).selectExpr(
        *AD_KEY,
        "weight * lost_per_weight AS recovered_leads",
        "weight * came_per_weight AS recovered_attended",
    )
    measures = ["spend", "leads", "attended"]
    all_leads = "leads + recovered_leads"
    all_attended = "attended + recovered_attended"
    return (
        union_by_name([totals.selectExpr(*AD_KEY, *measures), recovered])
        .groupBy(*AD_KEY)
        .agg(*exprs(*sums(*measures, "recovered_leads", "recovered_attended")))
        .filter("spend > 0 OR recovered_leads > 0")
        .selectExpr(
            "*",
            f"{unit_cost('spend', 'leads')} AS cost_per_lead",
            f"{unit_cost('spend', all_leads)} AS corrected_cost_per_lead",
            f"{unit_cost('spend', 'attended')} AS cost_per_attendance",
            f"{unit_cost('spend', all_attended)} AS corrected_cost_per_attendance",
        )
    )


def _leads(data: AdData, period: Period | None) -> DataFrame:
    """Return deals with their canonical paid ``origin``, or null for any other origin."""
    deals = data.tables.deals.filter(
        period.contains("created_at") if period else "true"
    )
    origin = match_canonical_spelling(
        "deal_origin_name", data.settings.coverage.paid_origins
    )
    return deals.selectExpr("*", f"string({origin}) AS origin")


def _get_untracked_leads(data: AdData, period: Period | None) -> DataFrame:
    return (
        _leads(data, period)
        .filter(f"NOT {LEAD_TRACKED} AND origin IS NOT NULL")
        .selectExpr(
            *DEAL_KEY,
            "created_at",
            "date(created_at) AS day",
            "origin",
            f"{lead_attended(data.settings)} AS attended",
        )
    )


def _build_candidates(data: AdData, period: Period | None = None) -> DataFrame:
    """Compute an integer attribution ``weight`` for each ad, day with spend and paid origin.

    An ad's expected daily leads are estimated from its spend or conversations. The weight is that
    estimate plus any shortfall in tracked leads, split across origins in proportion to the ad's
    tracked leads.
    """
    spend_days = (
        data.days(period or ALL_DAYS)
        .filter("spend > 0")
        .join(known_ads(data.listed), AD_KEY)
    )
    ad_days = checkpoint(
        spend_days.select(*AD_KEY, "day", "spend", "conversations", "leads")
    )
    origins = data.settings.coverage.paid_origins
    expected = "greatest(spend * leads_per_unit, conversations * leads_per_chat)"
    origin_share = f"(coalesce(by_origin[index], 0) + 0.5) / (coalesce(tracked, 0) + {len(origins)})"
    weight = f"ceil(1000 * {origin_share} * (expected + greatest(expected - leads, 0)))"
    return (
        ad_days.join(
            _estimate_lead_rates(ad_days).join(
                _count_leads_by_origin(data, period), AD_KEY, "left"
            ),
            AD_KEY,
        )
        .selectExpr(
            "*",
            f"{expected} AS expected",
            f"posexplode({array_of(origins)}) AS (index, origin)",
        )
        .selectExpr(*_POOL_KEY, "source_id", f"{weight} AS weight")
    )


def _estimate_lead_rates(ad_days: DataFrame) -> DataFrame:
    """Estimate each ad's smoothed leads per unit spend and its tenant's leads per conversation."""
    ad_totals = ad_days.groupBy(*AD_KEY).agg(
        *exprs(*sums("spend", "conversations", "leads"))
    )
    tenant_cost = "sum(spend) / (sum(leads) + 1) AS tenant_cost"
    chat_leads = "sum(leads) FILTER (WHERE conversations > 0)"
    chat_rate = f"try_divide({chat_leads}, sum(conversations)) AS leads_per_chat"
    return with_group_totals(
        ad_totals, ["tenant"], "source_id", tenant_cost, chat_rate
    ).selectExpr(
        *AD_KEY,
        f"(leads + {_PRIOR_LEADS}) / (spend + {_PRIOR_LEADS} * tenant_cost) AS leads_per_unit",
        "leads_per_chat",
    )


def _count_leads_by_origin(data: AdData, period: Period | None) -> DataFrame:
    """Count each ad's leads, in total and per paid origin."""
    counts = (
        f"count_if(origin = {literal(o)})" for o in data.settings.coverage.paid_origins
    )
    return (
        _leads(data, period)
        .groupBy(*AD_KEY)
        .agg(*exprs("count(*) AS tracked", f"array({', '.join(counts)}) AS by_origin"))
    )
