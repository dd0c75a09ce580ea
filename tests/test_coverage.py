import pytest

from leadline import Settings
from leadline.coverage import queries, rates
from tests.rows import account, day, deal, spend, values


def leads(created, num_tracked, num_untracked, **overrides):
    tracked_leads = [deal(created=created, click_id="", **overrides)] * num_tracked
    return tracked_leads + [deal(created=created, **overrides)] * num_untracked


def test_alerts_only_when_coverage_drops_more_than_ten_points(spark, source):
    deals = [
        *leads("07-13", 644, 356, tenant="exactly ten"),
        *leads("07-14", 544, 456, tenant="exactly ten"),
        *leads("07-07", 800, 200, tenant="more"),
        *leads("07-21", 699, 301, tenant="more"),
        *leads("07-06", 5, 0, tenant="no previous week"),
        *leads("07-20", 0, 5, tenant="no previous week"),
    ]
    assert values(
        queries.coverage_regression(spark, source(deals=deals)), "tenant", "alert"
    ) == [
        ("exactly ten", None),
        (
            "more",
            "REGRESSAO: cobertura caiu de 80.0% para 69.9% — investigar integracao",
        ),
        ("no previous week", None),
    ]


def test_points_lost_by_origin_sum_to_total_coverage_drop(spark, source):
    deals = [
        *leads("07-10", 8, 2, deal_origin_name="form"),
        *leads("07-20", 5, 1, deal_origin_name="form"),
        *leads("07-20", 0, 4),
    ]
    drop_df = queries.coverage_drop_by_origin(spark, source(deals=deals))
    assert values(drop_df, "origin", "points_lost") == [(None, 40.0), ("form", -10.0)]


def test_alert_run_ends_on_day_without_leads_or_at_threshold(spark, source):
    deals = [*leads("07-01", 1, 9), *leads("07-02", 6, 4)]
    deals += [*leads("07-04", 0, 1), *leads("07-05", 7, 3)]
    runs_df = queries.coverage_alert_runs(spark, source(deals=deals))
    assert values(runs_df, "first_day", "days", "shortfall") == [
        (day("07-01"), 2, 10),
        (day("07-04"), 1, 1),
    ]


def test_last_7_kpi_uses_row_based_window_excluding_latest_day(spark):
    days = [("t", "day", f"2026-07-{2 * n:02d}", 10, n) for n in range(1, 11)]
    months = [("t", "month", "2026-06", 84, 84), ("t", "month", "2026-07", 16, 1)]
    schema = "tenant STRING, section STRING, label STRING, leads BIGINT, tracked BIGINT"
    kpis_df = rates.coverage_kpis(
        spark.createDataFrame(days + months, schema), Settings()
    )
    assert values(kpis_df, "period", "leads", "coverage_pct", "band") == [
        ("last_30", 100, pytest.approx(55), "red"),
        ("last_7", 70, pytest.approx(60), "yellow"),
        ("latest_month", 16, 6.2, "red"),
        ("year", 100, pytest.approx(85), None),
    ]


def test_reports_tracked_leads_missing_from_scoreboard(spark, source):
    ids = ["listed", "unlisted", "another tenant's"]
    tables = source(
        deals=[deal(n, source_id=source_id) for n, source_id in enumerate(ids)],
        ad_spend=[
            spend(ids[0]),
            spend(ids[1], account_id="2"),
            spend(ids[2], tenant="other"),
        ],
        ad_accounts=[account("1"), account("2", tenant="other")],
    )
    assert values(queries.unknown_ad_leads(spark, tables), "source_id", "reason") == [
        ("another tenant's", "no_spend_record"),
        ("unlisted", "unlisted_account"),
    ]
