"""Rankings and totals for qualified staff.

Records have a monthly grain, so any month that overlaps a period is included in full. Distinct
customer counts are not additive, so their sum is named ``customer_months``. Undefined rates are
reported as zero.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc

from leadline.functions.ratios import band, zero_if_null, percent, ratio
from leadline.functions.sql import case_when, exprs, literal, to_money
from leadline.operators.ordering import with_row_numbers
from leadline.periods import Period
from leadline.settings import Settings
from leadline.team.monthly import SDR_MEASURES
from leadline.team.roster import (
    EVALUATOR,
    MEASURE_TYPES,
    ROLES,
    SDR,
    SELLER,
    Role,
    roster_order,
)

_RANK_COLUMNS = ["tenant", "name", "position", "podium"]
_TOTAL_AGGREGATES = [
    f"CAST(sum({measure}) AS {data_type}) AS {'customer_months' if measure == 'customers' else measure}"
    for measure, data_type in MEASURE_TYPES.items()
]
_AVG_TICKET = zero_if_null(ratio("revenue", "sales"))
_BOOKING_PCT = zero_if_null(percent("booked", "leads"))
_ATTENDANCE_PCT = zero_if_null(percent("attended", "coalesce(booked, evaluations)"))
_CONVERSION_PCT = zero_if_null(percent("converted", "attended"))


def seller_leaderboard(
    staff: DataFrame, period: Period, settings: Settings
) -> DataFrame:
    """Rank sellers by revenue."""
    return _rank_staff(staff, SELLER, period, settings).selectExpr(
        *_RANK_COLUMNS,
        "sales",
        "revenue",
        "customer_months",
        f"{_AVG_TICKET} AS avg_ticket",
        "share_of_leader",
    )


def sdr_leaderboard(staff: DataFrame, period: Period, settings: Settings) -> DataFrame:
    """Rank SDRs by bookings and assign attendance and conversion rate bands."""
    team_settings = settings.team
    return _rank_staff(staff, SDR, period, settings).selectExpr(
        *_RANK_COLUMNS,
        *SDR_MEASURES,
        f"{_ATTENDANCE_PCT} AS attendance_pct",
        f"{_CONVERSION_PCT} AS conversion_pct",
        f"{band(_ATTENDANCE_PCT, team_settings.sdr_attendance_band)} AS attendance_band",
        f"{band(_CONVERSION_PCT, team_settings.sdr_conversion_band)} AS conversion_band",
        "share_of_leader",
    )


def evaluator_leaderboard(
    staff: DataFrame, period: Period, settings: Settings
) -> DataFrame:
    """Rank evaluators by conversions and assign a conversion rate band."""
    return _rank_staff(staff, EVALUATOR, period, settings).selectExpr(
        *_RANK_COLUMNS,
        "evaluations",
        "attended",
        "converted",
        "revenue",
        f"{_CONVERSION_PCT} AS conversion_pct",
        f"{band(_CONVERSION_PCT, settings.team.evaluator_conversion_band)} AS conversion_band",
        "share_of_leader",
    )


def team_totals(records: DataFrame, period: Period) -> DataFrame:
    """Aggregate headcount, totals and rates per role; measures that do not apply are null."""
    return (
        records.filter(period.whole_months().contains("month"))
        .groupBy("tenant", "role")
        .agg(*exprs("count(DISTINCT name) AS people", *_TOTAL_AGGREGATES))
        .selectExpr(
            "*",
            f"nvl2(sales, {_AVG_TICKET}, NULL) AS avg_ticket",
            f"nvl2(leads, {_BOOKING_PCT}, NULL) AS booking_pct",
            f"nvl2(attended, {_ATTENDANCE_PCT}, NULL) AS attendance_pct",
            f"nvl2(attended, {_CONVERSION_PCT}, NULL) AS conversion_pct",
        )
    )


def monthly_podium(staff: DataFrame, settings: Settings) -> DataFrame:
    """Return the top performers per role and month, with their previous month's rank.

    The previous rank covers everyone in the role, not just that month's top performers.
    """
    score_expr = case_when(
        *((f"role = {literal(role.name)}", role.ranked_by) for role in ROLES)
    )
    scores = (
        staff.selectExpr("tenant", "role", "name", "standing", "inline(months)")
        .groupBy("tenant", "role", "name", "standing", "month")
        .agg(*exprs(f"{to_money(f'sum({score_expr})')} AS score"))
    )
    ranked = with_row_numbers(
        scores, ["tenant", "role", "month"], [desc("score"), *roster_order()]
    )
    person_window = "OVER (PARTITION BY tenant, role, name ORDER BY month)"
    previous_position = f"if(lag(month) {person_window} = add_months(month, -1), lag(position) {person_window}, NULL)"
    return (
        ranked.selectExpr("*", f"{previous_position} AS previous_position")
        .filter(f"position <= {literal(settings.team.podium)}")
        .selectExpr(
            "tenant",
            "role",
            "date_format(month, 'yyyy-MM') AS month",
            "position",
            "name",
            "score",
            "previous_position",
        )
    )


def _rank_staff(
    staff: DataFrame, role: Role, period: Period, settings: Settings
) -> DataFrame:
    """Return period totals for each person in a role, with their rank and ratio to the top score."""
    totals = (
        staff.filter(f"role = {literal(role.name)}")
        .selectExpr("tenant", "role", "name", "standing", "inline(months)")
        .filter(period.whole_months().contains("month"))
        .groupBy("tenant", "role", "name", "standing")
        .agg(*exprs(*_TOTAL_AGGREGATES))
    )
    order_by = [desc(role.ranked_by), *roster_order()]
    return with_row_numbers(
        totals, ["tenant"], order_by, greatest=role.ranked_by
    ).selectExpr(
        "*",
        f"position <= {literal(settings.team.podium)} AS podium",
        f"{zero_if_null(ratio(role.ranked_by, 'greatest'))} AS share_of_leader",
    )
