"""Test that reports are published atomically, only on change, and with their JSON field names."""

import json
import re
from pathlib import Path

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException

from leadline import Settings, Tables
from leadline.ads.board import ScoreboardView
from leadline.ads.reports import AD_DATASET, SNAPSHOT_REPORT
from leadline.coverage.report import COVERAGE_REPORT, coverage_rows
from leadline.funnel.report import FUNNEL_REPORT
from leadline.plans import queries
from leadline.plans.dashboards import Dashboards
from leadline.plans.refresh import refresh_commercial, refresh_scoreboard
from leadline.sources.schemas import SchemaError
from leadline.storage.reports import publish, read_report, read_report_file, report
from leadline.storage.store import TableStore
from leadline.team.report import TEAM_REPORT
from tests.rows import TENANT, account, day, deal, order, spend, values, visit

JOB_FAILURE_ERRORS = (PySparkException, Py4JJavaError)


def documents(spark, output, table, tenant=TENANT):
    [table_path] = TableStore(spark, output).paths(table)
    files = Path(table_path.removeprefix("file:"), f"tenant={tenant}").glob("*/*.json")
    return [json.loads(file.read_text(encoding="utf-8")) for file in files]


def test_commercial_refresh_writes_expected_documents(spark, source, output):
    tables = source(
        appointments=[
            visit(1, "07-02", "Avaliação Harmoniz."),
            visit(2, "07-02"),
            visit(3),
        ],
        deals=[
            deal(1, click_id="c"),
            deal(2),
            deal(3),
            deal(4, deal_origin_name="Outros"),
        ],
        sales_orders=[order(price="50000.10"), order(tenant="orders only")],
    )
    assert refresh_commercial(spark, tables, output, Settings())

    [funnel] = documents(spark, output, FUNNEL_REPORT)
    first, *rest = funnel.pop("rows")
    assert funnel == {
        "updated_at": "2026-07-21",
        "start": "2026-04-22",
        "end": "2026-07-21",
    }
    assert first == {
        "data": "2026-07-01",
        "produto": "Lentes",
        "aval": 1,
        "comp": 1,
        "pct_comp": 100.0,
        "fech": 0,
        "pct_vend": None,
        "fatur": 0,
    }
    assert [row["produto"] for row in rest] == ["Lentes", None]

    [team] = documents(spark, output, TEAM_REPORT)
    month = {"mes": "2026-07", "vendas": 1, "faturamento": 50000.1, "clientes": 1}
    assert (team["vendedores"], team["sdrs"]) == (
        [{"nome": "Ana", "meses": [month]}],
        [],
    )

    [coverage] = documents(spark, output, COVERAGE_REPORT)
    assert coverage["dias"] == [
        {"dia": "2026-07-01", "leads": 4, "com_lastro": 1, "pct": 25.0}
    ]
    assert [cause["leads"] for cause in coverage["causas_30d"]] == [2, 1]
    [file] = Path(output).glob(f"coverage/*/tenant={TENANT}/first_position=1/*.json")
    assert "Orgânico" in file.read_text(encoding="utf-8")
    assert documents(spark, output, FUNNEL_REPORT, "orders only")[0]["rows"] == []


def test_scoreboard_refresh_publishes_and_alerts_and_ignores_row_order(
    spark, source, output
):
    inputs = {
        "ad_accounts": [account("1"), account("2", calibrated=False)],
        "ad_spend": [
            spend("b", "03-22"),
            spend("a", "07-01", 400, 3),
            spend("a", "03-22", 41),
        ],
        "deals": [deal(1, "07-08", source_id="a"), deal(2, "07-20")],
    }
    result = refresh_scoreboard(spark, source(**inputs), output, Settings())
    alert = "REGRESSAO: cobertura caiu de 100.0% para 0.0% — investigar integracao"
    assert (result.published, result.alerts) == (True, {TENANT: alert})

    [dataset] = documents(spark, output, AD_DATASET)
    assert (dataset["base"], dataset["retain"]) == ("2026-03-13", 130)
    assert dataset["accounts"] == [
        {"id": "1", "nome": "Conta 1"},
        {"id": "2", "nome": "Conta 2"},
    ]
    assert list(dataset["ads"][0]["d"].items()) == [
        ("9", [41, 0, 0, 0, 0, 0]),
        ("110", [400, 3, 0, 0, 0, 0]),
        ("117", [0, 0, 1, 0, 0, 0]),
    ]
    [snapshot] = documents(spark, output, SNAPSHOT_REPORT)
    assert snapshot["janela"] == {"inicio": "2026-06-30", "fim": "2026-07-13"}
    assert (
        snapshot["resumo"]["ads_no_placar"],
        snapshot["resumo"]["gasto_janela"],
    ) == (1, 400)
    assert snapshot["anuncios"][0]["custo_comp"] is None

    files_before = set(Path(output).rglob("*"))
    reordered = source(**{name: rows[::-1] for name, rows in inputs.items()})
    rerun_result = refresh_scoreboard(spark, reordered, output, Settings())
    assert (rerun_result.published, rerun_result.alerts) == (False, {TENANT: alert})
    assert set(Path(output).rglob("*")) == files_before


def test_failed_publish_rolls_back_all_reports_and_retry_succeeds(spark, output):
    first = report("first", "n INT")
    second = report("second", "n INT")

    def make_builder(expr):
        return lambda: spark.range(1).selectExpr("'t' AS tenant", f"int({expr}) AS n")

    def read_published():
        return [
            values(read_report(spark, output, table), "n") for table in (first, second)
        ]

    publish(spark, output, {first: make_builder(1), second: make_builder(1)})
    with pytest.raises(JOB_FAILURE_ERRORS, match="disk full"):
        publish(
            spark,
            output,
            {first: make_builder(2), second: make_builder("raise_error('disk full')")},
        )
    assert read_published() == [[1], [1]]
    assert TableStore(spark, output).unlisted_paths() == []
    assert publish(spark, output, {first: make_builder(1), second: make_builder(2)})
    assert read_published() == [[1], [2]]


def test_empty_tables_are_published_once(spark, source, output):
    published = [
        refresh_commercial(spark, source(), output, Settings()) for _ in range(2)
    ]
    assert published == [True, False]


def test_partial_refresh_preserves_other_tenants(spark, source, output):
    def get_leads_per_tenant():
        coverage_df = coverage_rows(read_report(spark, output, COVERAGE_REPORT))
        return values(coverage_df.filter("section = 'day'"), "tenant", "leads")

    deals = [deal(tenant=tenant) for tenant in "abc"]
    queries.coverage_refresh(spark, source(deals=deals), output=output)
    partial_settings = Settings(tenants=("a", "c"))
    queries.coverage_refresh(
        spark, source(deals=deals[:2] * 2), partial_settings, output
    )
    assert get_leads_per_tenant() == [("a", 2), ("b", 1)]
    queries.coverage_refresh(spark, source(deals=deals[2:]), output=output)
    assert get_leads_per_tenant() == [("c", 1)]


def test_missing_column_fails_before_any_write(spark, source, output, tmp_path):
    spark.read.parquet(f"{source()}/deals.parquet").drop("click_id").write.parquet(
        str(tmp_path / "broken" / "deals.parquet")
    )
    with pytest.raises(SchemaError, match="click_id is missing"):
        queries.coverage_refresh(spark, str(tmp_path / "broken"), output=output)
    assert not Path(output).exists()


# Synthetic corrupt documents: one truncated and one with the wrong schema.
@pytest.mark.parametrize("damage", ['{"rows": [{"data": ', '{"error": "not found"}'])
def test_reading_missing_or_corrupt_report_fails_until_refreshed(
    spark, source, output, damage
):
    dashboards = Dashboards(spark, output)
    with pytest.raises(FileNotFoundError):
        dashboards.funnel()
    tables = source(appointments=[visit()])
    queries.funnel_refresh(spark, tables, output=output)
    [partition_dir] = Path(output).glob("funnel/*/tenant=*")
    (partition_dir / "damaged.json").write_text(damage)
    with pytest.raises(JOB_FAILURE_ERRORS):
        dashboards.funnel().collect()
    queries.funnel_refresh(spark, tables, output=output)
    assert values(dashboards.funnel(), "level") == ["day", "detail", "total", "week"]


def test_scoreboard_uses_run_date_from_dataset(spark, source, output):
    spend_rows = [spend(on="05-01"), spend(on="05-19", amount=7)]
    tables = source(ad_accounts=[account()], ad_spend=spend_rows)
    queries.ad_dataset_refresh(spark, tables, Settings(as_of=day("05-20")), output)
    scoreboard_df = Dashboards(spark, output, Settings(as_of=day("07-21"))).scoreboard()
    assert values(scoreboard_df, "spend", "recent_spend", "age_days") == [(100, 7, 19)]
    yesterday_df = Dashboards(spark, output).scoreboard(
        ScoreboardView(preset="yesterday", min_spend=0)
    )
    assert values(yesterday_df, "spend") == [7]


def test_scoreboard_is_directional_unless_filtered_to_calibrated_account(
    spark, source, output
):
    accounts = [account("1"), account("2", calibrated=False)]
    tables = source(
        ad_accounts=accounts, ad_spend=[spend("a"), spend("b", account_id="2")]
    )
    queries.ad_dataset_refresh(spark, tables, output=output)
    dashboards = Dashboards(
        spark, output, ad_accounts=Tables.open(spark, tables).ad_accounts
    )
    for account_id, expected in (("1", [False]), ("2", [True]), (None, [True, True])):
        assert (
            values(
                dashboards.scoreboard(ScoreboardView(account_id=account_id)),
                "directional",
            )
            == expected
        )


def test_reads_archived_report_file(spark, tmp_path):
    month = {"mes": "2026-07", "leads": 8, "com_lastro": 6, "pct": 75.0}
    path = tmp_path / "archived.json"
    path.write_text(json.dumps({"dias": [], "meses": [month], "causas_30d": []}))
    coverage_df = coverage_rows(
        read_report_file(spark, str(path), COVERAGE_REPORT, "old")
    )
    assert values(coverage_df) == [("old", "month", "2026-07", 8, 6, 75.0)]


def test_lake_reports_match_source_reports(spark, awkward, output):
    totals_df = queries.lake_report_refresh(spark, awkward, output=output)
    assert not refresh_commercial(spark, awkward, output, Settings())
    assert not refresh_scoreboard(spark, awkward, output, Settings()).published
    totals = {row[1:3]: row[3:] for row in values(totals_df) if row[0] == TENANT}
    [team], [dataset] = (
        documents(spark, output, table) for table in (TEAM_REPORT, AD_DATASET)
    )
    assert list(team) == [
        "updated_at",
        "start",
        "end",
        "vendedores",
        "sdrs",
        "avaliadores",
    ]
    total_leads = sum(month["leads"] for sdr in team["sdrs"] for month in sdr["meses"])
    total_spend = sum(
        measures[0] for ad in dataset["ads"] for measures in ad["d"].values()
    )
    assert totals["team", "sdrs"] == (len(team["sdrs"]), total_leads)
    assert totals["ad_dataset", "ads"] == (len(dataset["ads"]), total_spend)
    assert len(totals) == 9 and ("snapshot", "anuncios") in totals


def test_change_detection_reads_only_previously_published_pages(
    spark, output, monkeypatch
):
    table = report("notes", "n INT, note STRING")
    original_read = TableStore.read
    paths_read = set()

    def run(partial=False, **tenant_values):
        values_sql = ", ".join(
            f"('{tenant}+é/', {n})" for tenant, n in tenant_values.items()
        )
        pages_df = spark.sql(
            f"SELECT *, string(NULL) AS note FROM VALUES {values_sql} AS t(tenant, n)"
        )
        return publish(spark, output, {table: lambda: pages_df}, partial)

    def spy_read(store, requested_table):
        paths_read.update(store.paths(requested_table))
        return original_read(store, requested_table)

    assert run(a=1, b=2)
    initial_paths = TableStore(spark, output).paths(table)
    monkeypatch.setattr(TableStore, "read", spy_read)
    assert [run(a=1, b=2), run(partial=True, b=2), run(a=2, b=1)] == [
        False,
        False,
        True,
    ]
    assert paths_read == set(initial_paths)
    assert [run(partial=True, c=1), run(a=2, b=1), run(a=2, b=1)] == [True, True, False]


def test_funnel_report_scans_deals_once(spark, source, plans_run):
    deals = [
        *[deal(1, "01-05", booked="07-01", sold="07-02", price=10)] * 2,
        deal(2, None, booked="07-01", sold="04-22", customer_id=None),
        deal(3, sold="07-21 23:59:59", price=5),
        *(
            deal(4, sold=sold_at, price=7)
            for sold_at in (None, "04-21 23:59:59", "07-22")
        ),
    ]
    tables = source(deals=deals, appointments=[visit(1)])
    settings = Settings(tenants=(TENANT,))
    closed_df = queries.funnel_refresh(spark, tables, settings).filter("closed > 0")
    assert values(closed_df, "day", "product", "closed", "revenue") == [
        (day("04-22"), "Outros", 1, 0),
        (day("07-02"), "Lentes", 1, 20),
        (day("07-21"), "Outros", 1, 5),
    ]
    assert (
        len(
            re.findall(
                r"(?:Relation|FileScan parquet) \[deal_id#", "\n".join(plans_run)
            )
        )
        == 1
    )
