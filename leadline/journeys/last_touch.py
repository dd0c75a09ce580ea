"""Last-touch attribution of orders to ads."""

from pyspark.sql import DataFrame

from leadline.crm import CUSTOMER_KEY, valid_orders
from leadline.operators.ordering import as_of_join
from leadline.operators.rows import union_by_name
from leadline.settings import Settings

_HAS_CUSTOMER_AND_TIMESTAMP = "(customer_id IS NOT NULL AND created_at IS NOT NULL)"


def attribute_orders(
    sales_orders: DataFrame, deals: DataFrame, settings: Settings
) -> DataFrame:
    """Attribute each valid order to the customer's latest prior lead with an ad ID, if any."""
    orders = valid_orders(sales_orders, settings).selectExpr(
        *CUSTOMER_KEY, "order_id", "created_at", "total_price"
    )
    leads = deals.filter(
        f"source_id IS NOT NULL AND {_HAS_CUSTOMER_AND_TIMESTAMP}"
    ).selectExpr(
        *CUSTOMER_KEY,
        "created_at",
        "struct(deal_id, source_id, date(created_at) AS day) AS lead",
    )
    attributed = as_of_join(
        orders.filter(_HAS_CUSTOMER_AND_TIMESTAMP),
        leads,
        CUSTOMER_KEY,
        "created_at",
        "lead",
    )
    return union_by_name(
        [attributed, orders.filter(f"NOT {_HAS_CUSTOMER_AND_TIMESTAMP}")]
    ).selectExpr(
        "tenant",
        "order_id",
        "created_at",
        "total_price",
        "lead.deal_id",
        "lead.source_id",
        "datediff(created_at, lead.day) AS days_since_lead",
    )
