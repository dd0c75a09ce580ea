from collections import defaultdict

from leadline import Period, Settings, Tables
from leadline.team import customers, queries
from leadline.team.monthly import seller_orders
from tests.rows import day, deal, order, values, visit


def test_seller_names_are_normalized_before_applying_revenue_threshold(spark, source):
    orders = [
        order(1, "06-01", 30_000, "Ana"),
        order(2, "06-02", 20_000, "Ana\u00a0"),
        order(3, "06-03", "49999.99", "Bia"),
    ]
    ranked_df = queries.seller_leaderboard(spark, source(sales_orders=orders))
    assert values(ranked_df, "name", "sales", "revenue", "avg_ticket") == [
        ("Ana", 2, 50_000, 25_000)
    ]


def test_sales_exclude_void_orders_and_house_accounts(spark, source):
    orders = [
        order(1, status=None),
        order(2, status="CANCELED"),
        order(3, price=0),
        order(4, seller="Clara Monica"),
        order(5, seller=None),
        order(6, status="canceled"),
    ]
    assert values(
        queries.seller_monthly(spark, source(sales_orders=orders)), "sales"
    ) == [1]


def test_period_covers_whole_months_and_sums_monthly_customer_counts(spark, source):
    days = ["05-31", "06-01", "07-20"]
    orders = [order(n, date, 30_000, customer_id=1) for n, date in enumerate(days)]
    period = Period(day("06-30"), day("07-01"))
    ranked_df = queries.seller_leaderboard(
        spark, source(sales_orders=orders), period=period
    )
    assert values(ranked_df, "sales", "customer_months") == [(2, 2)]


def test_refund_reduces_evaluator_revenue_and_is_not_a_conversion(spark, source):
    tables = source(
        appointments=[visit(order_id=n, employee_name="Eva") for n in (1, 2, None)],
        sales_orders=[order(1, price=100), order(2, price=-20)],
    )
    monthly_df = queries.evaluator_monthly(spark, tables)
    assert values(monthly_df, "evaluations", "attended", "converted", "revenue") == [
        (3, 3, 1, 80)
    ]


def test_sdr_leaderboard_breaks_booking_ties_by_lead_count(spark, source):
    lead_counts = {"Ana": 5, "Bia": 6, "Caio": 5, "Davi": 1}
    deals = [
        deal(employee_name=name)
        for name, count in lead_counts.items()
        for _ in range(count)
    ]
    ranked_df = queries.sdr_leaderboard(spark, source(deals=deals))
    assert values(ranked_df, "position", "name", "share_of_leader") == [
        (1, "Bia", 0.0),
        (2, "Ana", 0.0),
        (3, "Caio", 0.0),
    ]


def test_approx_unique_customers_are_close_to_exact_counts(spark, sample):
    ids_by_group = defaultdict(list)
    orders_df = seller_orders(Tables.open(spark, sample).sales_orders, Settings())
    for row in orders_df.filter("customer_id IS NOT NULL").collect():
        for name in (row.name.strip(), None):
            for month in (row.month, None):
                ids_by_group[row.tenant, name, month].append(row.customer_id)
    estimates = queries.approx_unique_customers(spark, sample).collect()
    assert len(estimates) == len(ids_by_group)
    for row in estimates:
        ids = ids_by_group[row.tenant, row.name, row.month]
        assert row.order_rows == len(ids)
        assert abs(row.customers - len(set(ids))) <= max(2, 0.03 * len(set(ids)))


def test_sketches_stay_small_and_accurate_at_high_cardinality(spark):
    orders_df = spark.range(600_000).selectExpr(
        "'t' AS tenant",
        "id % 200000 AS customer_id",
        "string(id div 300000) AS seller_name",
        "TIMESTAMP_NTZ'2026-07-01' AS created_at",
        "'PAID' AS status",
        "1 AS total_price",
    )
    sketches_df = customers.customer_sketches(orders_df, Settings())
    assert max(values(sketches_df, "length(sketch)")) < 17_000
    for estimate in values(
        customers.estimate_unique_customers(sketches_df), "customers"
    ):
        assert abs(estimate - 200_000) <= 6000
