"""Tests for SCD Type 2 deal history, payback and open quote forecasts, with hand-computed cases."""

import pytest

from leadline import Tables
from leadline.journeys.queries import acquisition_payback
from leadline.models.queries import open_quote_forecast
from leadline.sources.history import DealHistory
from tests.rows import account, at, day, deal, order, spend, update, values


def test_late_updates_merge_in_event_order_and_reevaluate_no_op_updates(
    spark, source, output
):
    updates = [
        update(1, deal(1, price=1), "07-27"),
        update(2, deal(2), "07-26", deleted=True),
        update(3, deal(3, price=7), "07-25"),
        update(4, deal(1, price=5), "07-26"),
        update(5, deal(2, price=2), "07-25"),
        update(6, deal(3, price=3), "07-25"),
        update(7, deal(2, price=2), "07-28"),
    ]
    snapshot_rows = [deal(1, price=1), deal(1, price=0), deal(3, price=3)]
    tables = Tables.open(spark, source(deals=snapshot_rows, deal_updates=updates * 2))
    columns = [
        "deal_id",
        "version",
        "total_price",
        "update_id",
        "valid_from",
        "valid_to",
    ]
    history = DealHistory(spark, output)
    history.load(tables.deals)
    history.merge(tables.deal_updates.filter("update_id <= 3"))
    assert values(history.read(), *columns) == [
        (1, 1, 1, None, None, None),
        (3, 1, 3, None, None, at("07-25")),
        (3, 2, 7, 3, at("07-25"), None),
    ]
    for batch_filter in ("update_id > 3", "update_id <= 4"):
        history.load(tables.deals)
        history.merge(tables.deal_updates.filter(batch_filter))
    assert values(history.read(), *columns) == [
        (1, 1, 1, None, None, at("07-26")),
        (1, 2, 5, 4, at("07-26"), at("07-27")),
        (1, 3, 1, 1, at("07-27"), None),
        (2, 1, 2, 5, at("07-25"), at("07-26")),
        (2, 2, 2, 7, at("07-28"), None),
        (3, 1, 3, None, None, None),
    ]
    for as_of, prices in (
        ("07-24", [1, 3]),
        ("07-25 23:59", [1, 2, 3]),
        ("07-26", [3, 5]),
    ):
        assert values(history.deals_at(at(as_of)), "total_price") == prices


def test_cohort_payback_compares_monthly_spend_to_orders_since_first_lead(
    spark, source
):
    def make_lead(deal_id, customer_id, created, source_id="a"):
        return deal(deal_id, created, customer_id=customer_id, source_id=source_id)

    def make_order(customer_id, created, price, **overrides):
        return order(1, created, price, customer_id=customer_id, **overrides)

    tables = source(
        ad_accounts=[account("1"), account("2")],
        ad_spend=[
            spend("a", "05-01", 60),
            spend(None, "05-31", 40),
            spend("a", "07-22", 9),
        ],
        deals=[
            *[
                make_lead(1, 1, "05-10"),
                make_lead(1, 1, "05-10", None),
                make_lead(2, 2, "05-31 23:59"),
            ],
            *[
                make_lead(3, 3, "04-01", None),
                make_lead(4, 3, "05-02"),
                make_lead(5, None, "05-02"),
            ],
        ],
        sales_orders=[
            *[
                make_order(1, "05-09", 999),
                make_order(1, "05-10", 10),
                make_order(1, "07-01", 20),
            ]
            * 2,
            *[
                make_order(2, "06-01", 5, status="CANCELED"),
                make_order(2, "07-21 23:00", 90),
            ],
            *[make_order(2, "07-22", 999), make_order(3, "05-03", 999)],
        ],
    )
    cohorts = values(acquisition_payback(spark, tables))
    assert len(cohorts) == 2 * 28
    assert [row[1:] for row in cohorts if any(row[4:])] == [
        ("1", day("05-01"), 0, 2, 100, 1, 20, 100, 0.2),
        ("1", day("05-01"), 1, 2, 100, 1, 20, 100, 0.2),
        ("1", day("05-01"), 2, 2, 100, 2, 150, 50, 1.5),
    ]


def test_forecast_right_censors_open_quotes_at_current_age(spark, source):
    def make_quote(deal_id, visit_day, sold=None, **overrides):
        return deal(deal_id, booked=visit_day, status=5, sold=sold, **overrides)

    deals = [
        make_quote(1, "07-01", "06-30", price=0),
        make_quote(2, "07-01 23:00", "07-03", price=100),
        make_quote(3, "07-01", "07-06", price=200),
        *[make_quote(4, "07-21 18:00")] * 2,
        make_quote(5, "07-19", "07-22", price=900),
        make_quote(6, "07-11"),
        make_quote(7, "07-22"),
        make_quote(8, "07-01"),
        deal(8, booked="07-02"),
        make_quote(1, "07-20", tenant="no sales"),
    ]
    # One of the four quotes at risk on day 2 converts that day, as does one of the two on day 5.
    assert values(
        open_quote_forecast(spark, source(deals=deals)).drop("source_id")
    ) == [
        ("main", 4, 0, pytest.approx(1 - 3 / 4 / 2), 150, pytest.approx(93.75)),
        ("main", 5, 2, 0.5, 150, 75),
        ("main", 6, 10, 0, 150, 0),
        ("no sales", 1, 1, 0, None, None),
    ]
