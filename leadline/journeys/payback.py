"""Customer acquisition cost payback by ad account and monthly cohort."""

from pyspark.sql import DataFrame

from leadline.ads.catalog import ACCOUNT_KEY
from leadline.ads.series import AdData
from leadline.crm import AD_KEY, CUSTOMER_KEY, valid_orders
from leadline.functions.sql import exprs, literal, to_money, sums
from leadline.operators.joins import lookup
from leadline.operators.rows import union_by_name
from leadline.periods import ALL_DAYS, Period
from leadline.session import checkpoint
from leadline.sources.schemas import AD_SPEND, DEALS, SALES_ORDERS

COHORT_KEY = [*ACCOUNT_KEY, "cohort_month"]


def first_leads(deals: DataFrame) -> DataFrame:
    """Return the timestamp (``acquired_at``) and ``source_id`` of each customer's first lead.

    Ties are broken by the lowest deal ID, then the lowest ad ID, with null ad IDs last.
    """
    earliest = "min(struct(created_at, deal_id, source_id IS NULL AS untracked, source_id)) AS lead"
    return (
        deals.dropna(subset=["customer_id", "created_at"])
        .groupBy("customer_id", "tenant")
        .agg(*exprs(earliest))
        .selectExpr(*CUSTOMER_KEY, "lead.created_at AS acquired_at", "lead.source_id")
    )


def compute_cohort_payback(data: AdData) -> DataFrame:
    """Compute payback per listed account, monthly cohort and cohort age, up to the run date.

    A cohort is the customers whose first-ever lead came from one of the account's ads in that
    month; empty cohorts are included. ``buyers`` and ``revenue`` are cumulative over valid orders
    placed at or after that lead. ``spend`` is the account's total spend in the cohort month.
    """
    settings, tables = data.settings, data.tables
    period = Period(settings.history_period.whole_months().start, settings.as_of)
    members = checkpoint(_cohort_members(data, period))
    orders = valid_orders(tables.during(SALES_ORDERS, period), settings)
    spend = tables.during(AD_SPEND, period).selectExpr(
        *ACCOUNT_KEY, "trunc(date, 'month') AS cohort_month", "total_spent AS spend"
    )
    acquisition = union_by_name(
        [spend, members.selectExpr(*COHORT_KEY, "1L AS customers")]
    )
    events = [
        acquisition.selectExpr("*", "0 AS age_months"),
        _purchases_by_age(orders, members),
    ]
    cumulative_window = (
        f"OVER (PARTITION BY {', '.join(COHORT_KEY)} ORDER BY age_months)"
    )
    return (
        union_by_name([_build_cohort_age_grid(tables.ad_accounts, period), *events])
        .groupBy(*COHORT_KEY, "age_months")
        .agg(
            *exprs(
                *sums("customers", "spend", "buyers", "revenue"),
                "bool_or(listed) AS listed",
            )
        )
        .filter("listed")
        .selectExpr(
            *COHORT_KEY,
            "age_months",
            f"sum(customers) {cumulative_window} AS customers",
            f"{to_money(f'sum(spend) {cumulative_window}')} AS spend",
            f"sum(buyers) {cumulative_window} AS buyers",
            f"{to_money(f'sum(revenue) {cumulative_window}')} AS revenue",
        )
        .selectExpr(
            "*",
            "if(spend > 0, try_divide(double(spend), buyers), NULL) AS cost_per_buyer",
            "if(spend > 0, try_divide(double(revenue), double(spend)), NULL) AS payback",
        )
    )


def _cohort_members(data: AdData, period: Period) -> DataFrame:
    """Return the customers whose first-ever lead came from a known ad during the period."""
    leads = first_leads(data.tables.during(DEALS, Period(ALL_DAYS.start, period.end)))
    acquired = checkpoint(
        leads.filter(period.contains("acquired_at")).dropna(subset="source_id")
    )
    joined = lookup(acquired, data.ads.select(*AD_KEY, "account_id"), AD_KEY, "inner")
    return joined.selectExpr(
        "* EXCEPT (source_id)", "trunc(acquired_at, 'month') AS cohort_month"
    )


def _purchases_by_age(orders: DataFrame, members: DataFrame) -> DataFrame:
    """Return ``revenue`` per member and cohort age; ``buyers`` is 1 at the first order's age."""
    purchases = orders.select(*CUSTOMER_KEY, "created_at", "total_price").dropna(
        subset="customer_id"
    )
    age = "int(months_between(trunc(created_at, 'month'), cohort_month)) AS age_months"
    is_first_purchase = (
        "bigint(age_months = min(age_months) OVER (PARTITION BY customer_id, tenant))"
    )
    return (
        lookup(purchases, members, CUSTOMER_KEY, "inner")
        .filter("created_at >= acquired_at")
        .groupBy("customer_id", *COHORT_KEY, *exprs(age))
        .agg(*exprs("sum(total_price) AS revenue"))
        .selectExpr(
            *COHORT_KEY, "age_months", "revenue", f"{is_first_purchase} AS buyers"
        )
    )


def _build_cohort_age_grid(accounts: DataFrame, period: Period) -> DataFrame:
    first_month = literal(period.start)
    last_month = literal(period.end.replace(day=1))
    months = f"explode(sequence({first_month}, {last_month}, INTERVAL 1 MONTH)) AS cohort_month"
    ages = f"explode(sequence(0, int(months_between({last_month}, cohort_month)))) AS age_months"
    return accounts.selectExpr(*ACCOUNT_KEY, months).selectExpr(
        "*", ages, "true AS listed"
    )
