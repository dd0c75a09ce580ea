from dataclasses import replace
from decimal import Decimal

from leadline import Period, Settings
from leadline.funnel import queries, views
from leadline.settings import FunnelRules
from tests.rows import day, deal, update, values, visit

VISITS = [
    visit(1, "07-01 09:00", "Avaliação Lentes"),
    visit(1, "07-01 15:00", "Avaliação Lentes e Protocolo"),
    visit(2, "07-01 23:59", "AVALIAÇÃO LENTES", status=6),
    visit(3, "07-02 10:00", "Avaliação Harmoniz."),
    visit(4, "03-01 10:00", "Cirurgia Implante", status=1),
    visit(5, "07-04 10:00", "Avaliação Protocolo"),
    visit(6, "07-01 10:00", "Avaliação Lentes", tenant="other"),
]
DEALS = [
    deal(1, booked="07-01 00:00", sold="07-03 12:00", price="1000.50"),
    deal(4, booked="03-01 08:00", sold="07-03 12:00", price=500),
    deal(6, booked="07-01 10:00", sold="07-03 12:00", price=200),
    deal(5, booked="07-04 10:00", sold="07-04 12:00", price=300),
]
MAIN_TENANT_SETTINGS = Settings(tenants=("main",))


def test_daily_funnel_matches_hand_computed_values(spark, source):
    funnel_df = queries.daily_funnel(
        spark, source(appointments=VISITS, deals=DEALS), MAIN_TENANT_SETTINGS
    )
    assert values(funnel_df.drop("tenant")) == [
        (day("07-01"), "Lentes", 3, 2, 66.7, 0, None, 0),
        (day("07-02"), None, 0, 0, None, 0, None, 0),
        (day("07-03"), "Implante", 0, 0, None, 1, None, 500),
        (day("07-03"), "Lentes", 0, 0, None, 1, None, 2001),
        (day("07-03"), "Outros", 0, 0, None, 1, None, 200),
        (day("07-04"), "Protocolo", 1, 1, 100.0, 1, 100.0, 300),
    ]


def test_deal_with_two_visits_overstates_revenue_by_its_price(spark, source):
    closings_df = queries.closings_counted_once(
        spark, source(appointments=VISITS, deals=DEALS)
    )
    overstated = values(
        closings_df.filter("overstated <> 0"), "product", "revenue", "overstated"
    )
    assert overstated == [("Lentes", Decimal("1000.50"), Decimal("1000.50"))]


def test_products_and_run_date_are_configurable(spark, source):
    products = (("Braces", ("brace",)),)
    rules = FunnelRules(lookback_days=1, products=products, evaluations=("consult",))
    visits = [
        visit(1, start, "Consultation: BRACES") for start in ("02-01", "02-02", "02-04")
    ]
    settings = replace(MAIN_TENANT_SETTINGS, as_of=day("02-03"), funnel=rules)
    pivot_df = queries.revenue_pivot(spark, source(appointments=visits), settings)
    assert pivot_df.columns == ["tenant", "day", "braces", "outros"]
    assert values(pivot_df, "day") == [day("02-02")]


def test_week_subtotals_merge_same_week_number_across_sparse_months(spark, source):
    visits = [visit(1, start) for start in ("05-03", "06-05", "06-30")]
    weeks_df = queries.funnel_week_subtotals(spark, source(appointments=visits))
    assert values(weeks_df, "first_day", "last_day", "week") == [
        (day("05-03"), day("06-05"), 1),
        (day("06-30"), day("06-30"), 4),
    ]


def test_rollup_product_filter_does_not_affect_day_totals(spark, source):
    funnel_df = queries.daily_funnel(
        spark, source(appointments=VISITS, deals=DEALS), MAIN_TENANT_SETTINGS
    )
    rollup_df = views.rollup(funnel_df, Period(day("07-02"), day("07-31")), "Implante")
    assert values(rollup_df, "level", "closed", "revenue") == [
        ("day", 3, 2701),
        ("detail", 1, 500),
        ("total", 1, 500),
        ("week", 1, 500),
    ]


def test_out_of_range_period_is_clamped_to_nearest_day(spark, source):
    periods = {
        "later": Period(day("07-10"), day("07-20")),
        "inside": Period(day("07-01"), day("07-02")),
    }
    tables = source(appointments=VISITS, deals=DEALS)
    assert values(
        queries.funnel_clamped_periods(
            spark, tables, MAIN_TENANT_SETTINGS, periods
        ).drop("tenant")
    ) == [
        ("inside", day("07-01"), day("07-02"), False, 2, 0),
        ("later", day("07-04"), day("07-04"), True, 1, 300),
    ]


def test_backdated_sale_is_restated_on_both_days(spark, source):
    tables = source(
        deals=[deal(1, sold="07-03", price=5), deal(2, sold="07-09", price=1)],
        deal_updates=[update(1, deal(1, sold="07-02", price=5))],
    )
    assert values(
        queries.funnel_restatement(spark, tables), "day", "change", "revenue_after"
    ) == [
        (day("07-02"), "added", 5),
        (day("07-03"), "removed", None),
    ]
