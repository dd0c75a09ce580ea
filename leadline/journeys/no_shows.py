"""Track whether customers who missed a quote visit returned, rebooked or missed again."""

from pyspark.sql import DataFrame

from leadline.crm import CUSTOMER_KEY, visit_attended, visit_missed
from leadline.functions.sql import exprs, label, literal
from leadline.settings import Settings


def track_no_shows(appointments: DataFrame, settings: Settings) -> DataFrame:
    """Return one row per day on which a customer missed a quote visit and attended none.

    Visits are first aggregated by day, with all future days collapsed into one. This bounds each
    window partition by the number of calendar days, even for a skewed catch-all customer ID.
    """
    today = literal(settings.as_of)
    daily_visits = (
        appointments.filter(
            "service_budget AND customer_id IS NOT NULL AND start_date IS NOT NULL"
        )
        .groupBy(*CUSTOMER_KEY, *exprs(f"least(date(start_date), {today} + 1) AS day"))
        .agg(
            *exprs(
                f"bool_or({visit_attended(settings)}) AS came",
                f"count_if({visit_missed(settings)}) > 0 AS stayed_away",
            )
        )
        .selectExpr("*", f"day <= {today} AND stayed_away AND NOT came AS missed")
    )
    by_customer = f"PARTITION BY {', '.join(CUSTOMER_KEY)}"
    lookahead_window = f"OVER ({by_customer} ORDER BY day DESC)"
    outcome = label(
        ("returned_day IS NOT NULL", "returned"),
        ("misses_since > 1", "missed_again"),
        (f"last_day > {today}", "rebooked"),
        otherwise="call_back",
    )
    return (
        daily_visits.selectExpr(
            "*",
            f"count_if(missed) OVER ({by_customer}) AS misses",
            f"count_if(missed) {lookahead_window} AS misses_since",
            f"min(if(came AND day <= {today}, day, NULL)) {lookahead_window} AS returned_day",
            f"max(day) {lookahead_window} AS last_day",
        )
        .filter("missed")
        .selectExpr(
            *CUSTOMER_KEY,
            "day AS missed_day",
            "int(misses - misses_since + 1) AS miss_number",
            "returned_day",
            f"{outcome} AS outcome",
            f"datediff(coalesce(returned_day, {today}), day) AS days_waited",
        )
    )
