"""Approximate distinct customer counts across sellers and months, from mergeable sketches."""

from pyspark.sql import DataFrame

from leadline.functions.sql import exprs
from leadline.functions.text import strip
from leadline.settings import Settings
from leadline.storage.store import Table
from leadline.team.monthly import seller_orders

CUSTOMER_SKETCHES = Table("customer_sketches")

# 2^14 registers: at most 16 KB per sketch, with a standard error of about 0.8%.
_LOG2_REGISTERS = 14


def customer_sketches(sales_orders: DataFrame, settings: Settings) -> DataFrame:
    """Build a HyperLogLog sketch of customer IDs and a row count for each seller and month."""
    return (
        seller_orders(sales_orders, settings)
        .filter("customer_id IS NOT NULL")
        .groupBy(*exprs("tenant", f"{strip('name')} AS name", "month"))
        .agg(
            *exprs(
                "count(*) AS order_rows",
                f"hll_sketch_agg(customer_id, {_LOG2_REGISTERS}) AS sketch",
            )
        )
    )


def estimate_unique_customers(sketches: DataFrame) -> DataFrame:
    """Estimate distinct customers per seller and month, per seller, per month and overall.

    A null name or month marks a rollup over that column.
    """
    grouping_sets = [
        ["tenant", "name", "month"],
        ["tenant", "name"],
        ["tenant", "month"],
        ["tenant"],
    ]
    return sketches.groupingSets(grouping_sets, *grouping_sets[0]).agg(
        *exprs(
            "sum(order_rows) AS order_rows",
            "hll_sketch_estimate(hll_union_agg(sketch)) AS customers",
        )
    )
