"""Test funnel, team, coverage and timing queries against small, hand-calculated examples."""

from pytest import approx

from leadline.coverage import queries as coverage
from leadline.funnel import queries as funnel
from leadline.journeys import queries as journeys
from leadline.team import queries as team
from tests.rows import day, deal, order, values, visit


def test_period_kpis_at_period_and_band_boundaries(spark, source):
    tables = source(
        appointments=[
            visit(1, "07-19"),
            visit(2, "07-21 23:59", status=6),
            visit(3, "07-18"),
        ],
        deals=[deal(1, sold="07-20", price=30), deal(2, sold="07-20", price=10)],
    )
    kpis_df = funnel.funnel_period_kpis(spark, tables)
    by_period = {row[1]: row[2:] for row in values(kpis_df)}
    assert len(by_period) == 11
    assert by_period["this_week"][:2] == (day("07-19"), day("07-21"))
    assert by_period["this_week"][2:] == (2, 1, 2, 40, 50, 200, 20, "good", "good")
    assert by_period["last_week"][2:] == (1, 1, 0, 0, 100, 0, None, "good", "bad")
    assert by_period["yesterday"][2:] == (0, 0, 2, 40, None, None, 20, "bad", "bad")
    assert by_period["last_month"][:6] == (day("06-01"), day("06-30"), 0, 0, 0, 0)


def test_product_summary_zero_fills_all_four_products_per_tenant(spark, source):
    tables = source(
        appointments=[
            visit(1, "04-23"),
            visit(2, "04-22"),
            visit(3, service="Avaliação Implante"),
        ],
        deals=[
            deal(1, booked="04-23", sold="07-02", price=9),
            deal(sold="07-02", tenant="bare"),
        ],
    )
    empty_kpis = (0, 0, 0, 0, None, None, None)
    assert values(funnel.product_summary(spark, tables)) == [
        *(
            ("bare", product, *empty_kpis)
            for product in ("HOF", "Implante", "Lentes", "Protocolo")
        ),
        ("main", "HOF", *empty_kpis),
        ("main", "Implante", 1, 1, 0, 0, 100, 0, None),
        ("main", "Lentes", 1, 1, 1, 9, 100, 100, 9),
        ("main", "Protocolo", *empty_kpis),
    ]


def test_day_totals_count_a_deal_under_each_of_its_products(spark, source):
    services = ["Avaliação Lentes", "Avaliação Implante"]
    other_visits = [
        visit(2, "07-02", "Avaliação Protocolo"),
        visit(3, "07-02", "Avaliação Harmoniz."),
    ]
    tables = source(
        appointments=[
            *(visit(1, "01-05", service) for service in services),
            *other_visits,
        ],
        deals=[
            deal(1, booked="01-05", sold="07-02", price=10),
            deal(4, sold="07-02", price=1),
        ],
    )
    assert values(funnel.funnel_day_totals(spark, tables).drop("tenant", "day")) == [
        ("Implante", 1, 10, 3, 21),
        ("Lentes", 1, 10, 3, 21),
        ("Outros", 1, 1, 3, 21),
        ("Protocolo", 0, 0, 3, 21),
    ]


def test_revenue_is_reconciled_per_customer_with_null_ids_grouped_together(
    spark, source
):
    prices = [(1, 100), (2, 50), (2, 50), (3, None), (4, 7), (None, 5)]
    tables = source(
        deals=[
            deal(customer_id=customer, sold="07-02", price=price)
            for customer, price in prices
        ],
        sales_orders=[
            *map(order, (1, 2, 3, 5)),
            order(4, status="CANCELED"),
            order(6, customer_id=None),
            order(7, "07-22"),
        ],
    )
    assert values(funnel.revenue_reconciliation(spark, tables).drop("tenant")) == [
        (None, "amounts_differ", 5, 100, -95),
        (3, "amounts_differ", 0, 100, -100),
        (4, "deals_only", 7, 0, 7),
        (5, "orders_only", 0, 100, -100),
    ]


def test_each_booked_lead_has_exactly_one_attendance_category(spark, source):
    deal_statuses = {1: 5, 2: 5, 3: None, 4: 6, 5: 5, None: 5}
    visit_statuses = [(1, 5), (1, 6), (2, None), (3, 5), (4, 8), (None, 5)]
    leads = [
        deal(customer_id=cid, booked="07-01", status=status)
        for cid, status in deal_statuses.items()
    ]
    tables = source(
        deals=[*leads, leads[0], deal(9)],
        appointments=[
            *(visit(cid, status=status) for cid, status in visit_statuses),
            visit(5, "07-02"),
        ],
    )
    counts_df = funnel.attendance_reconciliation(spark, tables)
    assert values(counts_df) == [("main", day("07-01"), 7, 2, 2, 1, 1, 1)]


def test_evaluator_bands_use_exact_rates_and_ties_follow_roster_order(spark, source):
    def visits(name, attended, converted, date="07-01"):
        order_ids = [1] * converted + [None] * (attended - converted)
        return [
            visit(start=date, employee_name=name, order_id=order_id)
            for order_id in order_ids
        ]

    rows = [*visits("Ana", 20, 7), *visits("Bia", 20, 11), *visits("Caio", 19, 7)]
    rows += [
        *visits("Caio", 1, 1, "03-31"),
        *visits("Davi", 5, 0),
        *visits("Eva", 4, 4),
    ]
    ranked_df = team.evaluator_leaderboard(
        spark, source(appointments=rows, sales_orders=[order()])
    )
    columns = [
        "position",
        "name",
        "podium",
        "revenue",
        "conversion_band",
        "share_of_leader",
    ]
    assert values(ranked_df, *columns) == [
        (1, "Bia", True, 1100, "high", 1),
        (2, "Caio", True, 700, "middle", approx(7 / 11)),
        (3, "Ana", True, 700, "low", approx(7 / 11)),
        (4, "Davi", False, 0, "low", 0),
    ]


def test_podium_previous_position_includes_ranks_outside_top_three(spark, source):
    sales = {"05-01": {"E": 60}, "06-01": {"A": 90, "B": 80, "C": 70, "D": 60}}
    sales["07-01"] = {"E": 50, "D": 51, "B": 51}
    orders = [
        order(1, month, 1000 * amount, name)
        for month, amount_by_seller in sales.items()
        for name, amount in amount_by_seller.items()
    ]
    podium_df = team.monthly_podium(spark, source(sales_orders=orders)).filter(
        "month > '2026-05'"
    )
    assert values(podium_df, "month", "position", "name", "previous_position") == [
        *(("2026-06", position, name, None) for position, name in enumerate("ABC", 1)),
        ("2026-07", 1, "B", 2),
        ("2026-07", 2, "D", 4),
        ("2026-07", 3, "E", None),
    ]


def test_coverage_drop_of_exactly_ten_points_is_not_a_regression(spark, source):
    tracked = [deal(created="07-01", click_id="")] + [
        deal(created="07-09", source_id="a")
    ] * 9
    rows = [
        *tracked,
        deal(created="07-09"),
        deal(created="07-10"),
        deal(1, None, tenant="idle"),
    ]
    history_df = coverage.coverage_regression_history(spark, source(deals=rows))
    checks = {row[:2]: row[2:] for row in values(history_df)}
    assert len(checks) == 2 * 202
    assert checks["main", day("07-08")] == (1, 0, 100, None, False)
    assert checks["main", day("07-09")] == (10, 1, 90, 100, False)
    assert (
        checks["main", day("07-10")]
        == checks["main", day("07-15")]
        == (11, 1, 81.8, 100, True)
    )
    assert checks["main", day("07-16")] == (11, 0, 81.8, None, False)
    assert checks["idle", day("01-01")] == (0, 0, None, None, False)


def test_maturation_curve_counts_leads_only_up_to_their_current_age(spark, source):
    rows = [
        deal(1, "07-18 23:00", booked="07-20 01:00", status=5),
        deal(2, "07-19", status=5, sold="07-01"),
        *[deal(3, "07-21", booked="07-21", status=6)] * 2,
    ]
    curve_df = journeys.lead_maturation_curve(spark, source(deals=rows)).drop(
        "tenant", "month"
    )
    assert values(curve_df) == [
        (0, 4, 0, 1, 0, 25),
        (1, 2, 0, 1, 0, 50),
        (2, 2, 1, 1, 50, 50),
        (3, 1, 1, 0, 100, 0),
    ]


def test_sales_cycle_percentiles_are_not_interpolated(spark, source):
    rows = [deal(sold=f"07-{1 + days:02d}") for days in (0, 2, 4, 10)]
    rows += [
        deal(sold="06-30"),
        deal(booked="07-05", status=5, sold="07-04", deal_origin_name="x"),
    ]
    assert values(
        journeys.sales_cycle_percentiles(spark, source(deals=rows)).drop("tenant")
    ) == [
        (None, "lead_to_sale", 4, 4, 2, 4, 10),
        ("x", "lead_to_sale", 1, 3, 3, 3, 3),
        ("x", "lead_to_visit", 1, 4, 4, 4, 4),
    ]


def test_each_no_show_has_a_follow_up_outcome(spark, source):
    history = {
        1: [
            ("06-01", 6),
            ("06-01", 8),
            ("06-03", 8),
            ("06-05", 6),
            ("06-05", 5),
            ("07-20", 6),
        ],
        2: [("07-01", 6), ("07-11", 6), ("07-12", None), ("07-22", 5)],
        3: [("07-22", 6)],
        None: [("07-01", 6)],
    }
    rows = [
        visit(cid, date, None, status)
        for cid, visits in history.items()
        for date, status in visits
    ]
    rows.append(visit(1, "07-21", service_budget=False))
    assert values(
        journeys.no_show_follow_up(spark, source(appointments=rows)).drop("tenant")
    ) == [
        (1, day("06-01"), 1, day("06-05"), "returned", 4),
        (1, day("06-03"), 2, day("06-05"), "returned", 2),
        (1, day("07-20"), 3, None, "call_back", 1),
        (2, day("07-01"), 1, None, "missed_again", 20),
        (2, day("07-11"), 2, None, "rebooked", 10),
    ]
