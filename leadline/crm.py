"""CRM keys and business rules shared by all reports."""

from pyspark.sql import DataFrame

from leadline.functions.sql import literal, is_in
from leadline.settings import Settings

DEAL_KEY = ["tenant", "deal_id"]
CUSTOMER_KEY = ["tenant", "customer_id"]
ORDER_KEY = ["tenant", "order_id"]
AD_KEY = ["tenant", "source_id"]

# Lead stages are independent: the CRM allows a sale or a visit without a booking.
LEAD_BOOKED = "(customer_appointment_date IS NOT NULL)"
LEAD_SOLD = "(converted_at IS NOT NULL)"
LEAD_TRACKED = "(source_id IS NOT NULL OR click_id IS NOT NULL)"


def lead_attended(settings: Settings) -> str:
    """Build a null-safe predicate for leads that record an attended visit."""
    return f"(customer_appointment_status_id <=> {literal(settings.crm.attended)})"


def visit_attended(settings: Settings) -> str:
    """Build a null-safe predicate for attended appointments."""
    return f"(status_id <=> {literal(settings.crm.attended)})"


def visit_missed(settings: Settings) -> str:
    """Build a predicate for no-show appointments."""
    return is_in("status_id", settings.crm.no_show)


def order_live(settings: Settings) -> str:
    """Build a predicate for orders whose status is neither null nor void."""
    return f"(NOT {is_in('status', settings.crm.void_orders)})"


def order_valid(settings: Settings) -> str:
    """Build a predicate for orders that count as sales: a non-void status and a positive price."""
    return f"({order_live(settings)} AND total_price > 0)"


def valid_orders(sales_orders: DataFrame, settings: Settings) -> DataFrame:
    """Return the orders that count as sales."""
    return sales_orders.filter(order_valid(settings))
