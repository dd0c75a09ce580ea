import json

import pytest

from leadline import cli
from leadline.sources.schemas import DEALS
from leadline.streaming.jobs import CoverageDaily
from tests.rows import account, deal, order, spend, values, visit, write_table

AS_OF = ["--as-of", "2026-07-21"]


@pytest.fixture
def run(spark, capsys, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda: spark)

    def run_cli(*args: str) -> str:
        cli.main(args)
        return capsys.readouterr().out

    return run_cli


def test_list_prints_query_names_and_descriptions(run):
    assert "daily_funnel: Evaluations, attendance" in run("list")


def test_commercial_refresh_publishes_readable_reports(run, source, output):
    orders = [order(1, "06-15", 60_000, "Ana"), order(2, "07-15", 60_000, "Bia")]
    tables = source(appointments=[visit(), visit(tenant="other")], sales_orders=orders)
    refresh_args = [
        "commercial-refresh",
        "--source",
        tables,
        "--output",
        output,
        *AS_OF,
    ]
    assert run(*refresh_args, "--tenants", "main") == "published\n"
    document = run("document", "funnel", "--reports", output, "--tenant", "main")
    assert len(json.loads(document)["rows"]) == 1
    stdout = run(
        "dashboard", "funnel", "--reports", output, "--product", "Lentes", *AS_OF
    )
    assert "main" in stdout and "other" not in stdout
    seller_args = ["dashboard", "team", "--reports", output, "--role", "seller", *AS_OF]
    stdout = run(*seller_args, "--preset", "last_month")
    assert "Ana" in stdout and "Bia" not in stdout
    with pytest.raises(SystemExit, match="the presets of team are"):
        run(*seller_args, "--preset", "matured")


def test_scoreboard_refresh_prints_alerts(run, source, output):
    deals = [deal(1, "07-08", source_id="a"), deal(2, "07-20")]
    tables = source(
        deals=deals, ad_spend=[spend(ad_name="[77]")], ad_accounts=[account()]
    )
    stdout = run("scoreboard-refresh", "--source", tables, "--output", output, *AS_OF)
    assert stdout.startswith("published\nmain: REGRESSAO")
    assert "[77]" in run(
        "dashboard", "ads", "--reports", output, "--by-creative", *AS_OF
    )


def test_query_saves_result_with_custom_settings_and_period(
    run, spark, source, output, tmp_path
):
    rules_path = tmp_path / "rules.toml"
    rules_path.write_text("[crm]\nattended = 9")
    tables = source(
        appointments=[visit(status=9), visit(status=5), visit(start="07-09", status=9)]
    )
    args = [
        "query",
        "stage_funnel",
        "--source",
        tables,
        "--settings",
        str(rules_path),
        *AS_OF,
    ]
    run(*args, "--period", "2026-07-02", "2026-07-01", "--save", output)
    assert values(spark.read.parquet(output), "position", "total") == [
        (1, 2),
        (2, 1),
        (3, 0),
    ]
    with pytest.raises(SystemExit, match="takes no --output"):
        run(*args, "--output", output)


def test_stream_processes_available_files(run, spark, output, tmp_path):
    inbox = tmp_path / "inbox"
    write_table(inbox / "deals" / "first.parquet", DEALS, [deal()])
    run("stream", "coverage-daily", "--inbox", str(inbox), "--output", output, *AS_OF)
    assert values(CoverageDaily(spark, str(inbox), output).read(), "leads") == [1]
