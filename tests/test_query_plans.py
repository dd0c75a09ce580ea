"""Test the physical plan properties that determine whether a query scales."""

import random
import re

import pytest

from leadline import catalog
from tests.plans import count_shuffled_rows
from tests.rows import deal, order, values, visit


@pytest.fixture
def plan_of(uncoalesced, sample, capsys):
    def explain(query_name: str) -> str:
        catalog.named_queries()[query_name](uncoalesced, sample).explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize(
    "name",
    [
        "funnel_period_kpis",
        "funnel_restatement",
        "evaluator_monthly",
        "coverage_regression_history",
        "lead_tracking_labels",
        "ad_period_totals",
        "scoreboard_slices",
        "two_red_weeks_pause",
        "lead_maturation_curve",
    ],
)
def test_plan_has_no_python_udfs_or_cartesian_joins(plan_of, name):
    assert not re.search(
        "EvalPython|InPandas|CartesianProduct|NestedLoopJoin", plan_of(name)
    )


@pytest.mark.parametrize(
    ("name", "pushed"),
    [
        ("daily_funnel", "GreaterThanOrEqual(converted_at,2026-04-22"),
        ("daily_funnel", "EqualTo(service_budget,true)"),
        ("seller_monthly", "GreaterThanOrEqual(created_at,2026-01-01"),
        ("ad_daily_series", "GreaterThanOrEqual(date,2026-03-13"),
        ("creative_scoreboard", "GreaterThanOrEqual(created_at,2026-06-30"),
    ],
)
def test_filters_are_pushed_down_to_scan(plan_of, name, pushed):
    assert any(
        pushed in line for line in plan_of(name).splitlines() if "PushedFilters" in line
    )


@pytest.mark.parametrize("name", ["daily_funnel", "sdr_monthly", "ad_verdicts"])
def test_widest_column_is_pruned_when_unused(plan_of, name):
    assert "click_id" not in plan_of(name)


def test_unmatched_visits_are_filtered_before_shuffle(uncoalesced, source):
    closed_deals = [deal(n, booked="07-01", sold="07-02") for n in range(2000)]
    rng = random.Random(0)
    visits = [visit(n, employee_name=rng.randbytes(100).hex()) for n in range(20_000)]
    tables = source(deals=closed_deals, appointments=visits)
    attribution_df = catalog.named_queries()["deal_product_attribution"](
        uncoalesced, tables
    )
    assert 2000 <= count_shuffled_rows(attribution_df, "visit_at") < 2050
    assert [row.product for row in attribution_df.collect()] == ["Lentes"] * 2000


def test_multiple_distinct_counts_avoid_expand_operator(plan_of, spark, source):
    assert "Expand" not in plan_of("seller_monthly")
    ids = [-(2**63), -65, -64, -1, 0, 1, 63, 64, 2**63 - 1]
    orders = [order(n, customer_id=c) for n in ids for c in (None, *ids[:4])]
    monthly_df = catalog.named_queries()["seller_monthly"](
        spark, source(sales_orders=orders)
    )
    assert values(monthly_df, "sales", "revenue", "customers") == [(9, 4500, 4)]
