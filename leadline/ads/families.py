"""Creative families: connected components of ads linked by shared creative keys and renames."""

from pyspark.sql import DataFrame

from leadline.ads.catalog import creative_key
from leadline.crm import AD_KEY
from leadline.functions.sql import exprs, literal, to_money
from leadline.operators.components import connected_components
from leadline.operators.joins import lookup, with_group_totals
from leadline.session import checkpoint
from leadline.settings import Settings


def creative_families(ad_spend: DataFrame, settings: Settings) -> DataFrame:
    """Return each ad with its family's lowest ad id, ad count, creative key count and total spend.

    The graph's vertices are creative keys rather than ads, and each ad connects the keys it has
    had. Copies of a creative therefore add no edges, and only renames need to be traversed.
    """
    key_expr = (
        f"nullif({creative_key(settings)}, {literal(settings.ads.unnamed_creative)})"
    )
    spend_by_name = checkpoint(
        ad_spend.filter("source_id IS NOT NULL")
        .groupBy(*AD_KEY, "ad_name")
        .agg(*exprs("sum(total_spent) AS spend"))
        .selectExpr(*AD_KEY, f"{key_expr} AS peer", "spend")
    )
    edges = with_group_totals(spend_by_name, AD_KEY, "peer", "min(peer) AS node")
    components = connected_components(edges.select("tenant", "node", "peer"))
    # An ad that never had a creative key forms a singleton family.
    family_expr = "coalesce('key ' || coalesce(component, node), 'ad ' || source_id)"
    members = checkpoint(
        lookup(edges, components, ["tenant", "node"]).selectExpr(
            "*", f"{family_expr} AS family"
        )
    )
    family_totals = members.groupBy("tenant", "family").agg(
        *exprs(
            "min(source_id) AS family_id",
            "count(DISTINCT source_id) AS family_ads",
            "count(DISTINCT peer) AS family_keys",
            f"{to_money('sum(spend)')} AS family_spend",
        )
    )
    ads = members.select(*AD_KEY, "family").distinct()
    return lookup(ads, family_totals, ["tenant", "family"]).drop("family")
