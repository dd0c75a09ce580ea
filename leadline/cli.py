"""Command-line interface. A failed job reports its error and exits with a non-zero status."""

import argparse
import inspect
from collections.abc import Callable, Sequence
from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame

from leadline.ads.board import SORT_VALUES, ScoreboardView
from leadline.ads.series import ad_presets
from leadline.ads.verdicts import VERDICTS_BY_URGENCY
from leadline.catalog import named_queries
from leadline.periods import Period, calendar_presets
from leadline.plans.dashboards import LEADERBOARDS, Dashboards
from leadline.plans.refresh import (
    AD_REPORTS,
    COMMERCIAL_REPORTS,
    refresh_commercial,
    refresh_scoreboard,
)
from leadline.plans.sync import sync
from leadline.session import build_session
from leadline.settings import Settings
from leadline.sources import lake, warehouse
from leadline.sources.tables import Tables
from leadline.storage.reports import stream_document
from leadline.streaming import corrections, jobs

_REPORTS = {report.name: report for report in (*COMMERCIAL_REPORTS, *AD_REPORTS)}
_STREAMS = {
    "deal-landing": jobs.DealLanding,
    "visit-conversions": jobs.VisitConversions,
    "coverage-daily": jobs.CoverageDaily,
    "coverage-alerts": jobs.CoverageAlerts,
    "ad-spend-daily": jobs.AdSpendDaily,
    "seller-monthly": corrections.SellerMonthly,
    "daily-funnel": corrections.DailyFunnel,
    "sdr-cohorts": corrections.SdrCohorts,
}
_SOURCE_HELP = "a lake, or a folder that holds <table>.parquet for each source table"


def main(argv: Sequence[str] | None = None) -> None:
    """Parse ``argv`` (the process arguments by default) and run the selected command."""
    options = _build_parser().parse_args(argv)
    options.run(options)


def _list(options: argparse.Namespace) -> None:
    """List the named queries."""
    for name, query in sorted(named_queries().items()):
        print(f"{name}: {inspect.getdoc(query).splitlines()[0]}")


def _commercial_refresh(options: argparse.Namespace) -> None:
    """Publish the funnel, team and coverage reports if they changed."""
    spark = build_session()
    settings = _settings(options)
    changed = refresh_commercial(spark, options.source, options.output, settings)
    print("published" if changed else "unchanged")


def _scoreboard_refresh(options: argparse.Namespace) -> None:
    """Publish the ad dataset and the weekly scoreboard if they changed, and print any alerts."""
    spark = build_session()
    settings = _settings(options)
    result = refresh_scoreboard(spark, options.source, options.output, settings)
    print("published" if result.published else "unchanged")
    for tenant, alert in sorted(result.alerts.items()):
        print(f"{tenant}: {alert}")


def _dashboard(options: argparse.Namespace) -> None:
    """Compute a dashboard's table from the published reports."""
    settings = _settings(options)
    presets = (
        ad_presets(settings)
        if options.name == "ads"
        else calendar_presets(settings.as_of)
    )
    if options.preset and options.preset not in presets:
        raise SystemExit(f"the presets of {options.name} are {', '.join(presets)}")
    period = presets[options.preset] if options.preset else _parse_period(options)
    spark = build_session()
    accounts_df = (
        Tables.open(spark, options.source, settings).ad_accounts
        if options.source
        else None
    )
    dashboards = Dashboards(spark, options.reports, settings, accounts_df)
    match options.name:
        case "funnel":
            result_df = dashboards.funnel(period, options.product).sort(
                "tenant", "level", "first_day"
            )
        case "team" if options.role:
            result_df = dashboards.leaderboard(options.role, period).sort(
                "tenant", "position"
            )
        case "team":
            result_df = dashboards.team(period).sort("tenant", "role")
        case "coverage":
            result_df = dashboards.coverage().sort("tenant", "period")
        case _:
            result_df = dashboards.scoreboard(_parse_view(options)).sort(
                "tenant", "position"
            )
    _output_result(result_df, options)


def _document(options: argparse.Namespace) -> None:
    """Print a tenant's published report as a single JSON document."""
    report = _REPORTS[options.name]
    for chunk in stream_document(
        build_session(), options.reports, report, options.tenant
    ):
        print(chunk, end="")
    print()


def _ingest(options: argparse.Namespace) -> None:
    """Ingest the source tables into a data lake that other commands can use as --source."""
    spark = build_session()
    tables = Tables.open(spark, options.source, _settings(options))
    lake.ingest(spark, tables, options.output, lake.offered(spark, options.source))


def _sync(options: argparse.Namespace) -> None:
    """Sync a data lake with the source, refresh all reports from it, and print what changed."""
    spark = build_session()
    settings = _settings(options)
    source_tables = Tables.open(spark, options.source, settings)
    changes_df = sync(spark, source_tables, options.lake, options.output, settings)
    for table, change, count in sorted(
        changes_df.groupBy("table_name", "change").count().collect()
    ):
        print(f"{table}: {count} {change}")


def _query(options: argparse.Namespace) -> None:
    """Run a named query."""
    query = named_queries()[options.name]
    kwargs = {"output": options.output, "period": _parse_period(options)}
    kwargs = {name: value for name, value in kwargs.items() if value is not None}
    for name in kwargs.keys() - inspect.signature(query).parameters.keys():
        raise SystemExit(f"{options.name} takes no --{name}")
    _output_result(
        query(build_session(), options.source, _settings(options), **kwargs), options
    )


def _extract(options: argparse.Namespace) -> None:
    """Extract the fact tables from the warehouse configured by the LEADLINE_WAREHOUSE_* variables."""
    connection = warehouse.Warehouse.from_environment()
    spark = build_session()
    tables = connection.tables(spark, _parse_period(options), _settings(options))
    warehouse.extract(spark, tables, options.output)


def _stream(options: argparse.Namespace) -> None:
    """Run a streaming job until it has caught up or, with --interval, until it is stopped."""
    spark = build_session()
    settings = _settings(options)
    static_tables = (
        Tables.open(spark, options.source, settings) if options.source else None
    )
    job = _STREAMS[options.name](
        spark, options.inbox, options.output, settings, static_tables
    )
    job.start(options.interval).awaitTermination()


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="leadline")
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, handler: Callable, *option_adders: Callable
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for add_options in option_adders:
            add_options(subparser)
        return subparser

    add_command("list", _list)

    for name, handler in (
        ("commercial", _commercial_refresh),
        ("scoreboard", _scoreboard_refresh),
    ):
        refresh_parser = add_command(f"{name}-refresh", handler, _add_run_options)
        refresh_parser.add_argument("--source", required=True, help=_SOURCE_HELP)
        refresh_parser.add_argument(
            "--output", required=True, help="folder of the published reports"
        )

    dashboard_parser = add_command(
        "dashboard",
        _dashboard,
        _add_run_options,
        _add_result_options,
        _add_view_options,
    )
    dashboard_parser.add_argument("name", choices=["funnel", "team", "coverage", "ads"])
    dashboard_parser.add_argument(
        "--reports", required=True, help="folder of the published reports"
    )

    ingest_parser = add_command("ingest", _ingest, _add_run_options)
    ingest_parser.add_argument(
        "--source", required=True, help="folder of the tables to land"
    )
    ingest_parser.add_argument("--output", required=True, help="folder of the lake")

    sync_parser = add_command("sync", _sync, _add_run_options)
    sync_parser.add_argument(
        "--source", required=True, help="folder of the whole source tables"
    )
    sync_parser.add_argument("--lake", required=True, help="folder of the lake")
    sync_parser.add_argument(
        "--output", required=True, help="folder of the published reports"
    )

    document_parser = add_command("document", _document)
    document_parser.add_argument("name", choices=_REPORTS)
    document_parser.add_argument(
        "--reports", required=True, help="folder of the published reports"
    )
    document_parser.add_argument("--tenant", required=True)

    query_parser = add_command("query", _query, _add_run_options, _add_result_options)
    query_parser.add_argument(
        "name", choices=named_queries(), metavar="name", help="see the list command"
    )
    query_parser.add_argument("--source", required=True, help=_SOURCE_HELP)
    query_parser.add_argument(
        "--output", help="folder for what the query stores, if it stores anything"
    )

    extract_parser = add_command("extract", _extract, _add_run_options)
    _add_period_option(extract_parser, required=True)
    extract_parser.add_argument(
        "--output", required=True, help="new folder for the source tables"
    )

    stream_parser = add_command("stream", _stream, _add_run_options)
    stream_parser.add_argument("name", choices=_STREAMS)
    stream_parser.add_argument(
        "--inbox", required=True, help="folder with a subfolder of files per table"
    )
    stream_parser.add_argument(
        "--output", required=True, help="folder of the checkpoint and the result"
    )
    stream_parser.add_argument(
        "--source", help="folder of the source tables that do not stream"
    )
    stream_parser.add_argument(
        "--interval", help="time between batches, such as '1 minute'"
    )
    return parser


def _add_run_options(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--as-of", required=True, type=date.fromisoformat, help="the run date"
    )
    parser.add_argument("--tenants", nargs="+", help="only these tenants")
    parser.add_argument("--settings", help="TOML file that overrides business rules")


def _add_result_options(parser: argparse.ArgumentParser) -> None:
    _add_period_option(parser, required=False)
    parser.add_argument(
        "--save", help="new folder for the result as Parquet, instead of a preview"
    )


def _add_period_option(parser: argparse.ArgumentParser, required: bool) -> None:
    parser.add_argument(
        "--period",
        nargs=2,
        type=date.fromisoformat,
        metavar=("START", "END"),
        required=required,
    )


def _add_view_options(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--preset", help="a named period such as last_month, instead of --period"
    )
    parser.add_argument_group("funnel").add_argument("--product")
    parser.add_argument_group("team").add_argument("--role", choices=LEADERBOARDS)
    ads_group = parser.add_argument_group("ads")
    ads_group.add_argument("--account")
    ads_group.add_argument(
        "--source", help="tables that say which ad accounts are calibrated"
    )
    ads_group.add_argument("--funnel-type")
    ads_group.add_argument("--min-spend", type=float, default=ScoreboardView.min_spend)
    ads_group.add_argument("--verdict", choices=VERDICTS_BY_URGENCY)
    ads_group.add_argument("--by-creative", action="store_true")
    ads_group.add_argument(
        "--sort", choices=SORT_VALUES, default=ScoreboardView.sort_key
    )
    ads_group.add_argument("--ascending", action="store_true")


def _settings(options: argparse.Namespace) -> Settings:
    base_settings = (
        Settings.from_toml(options.settings) if options.settings else Settings()
    )
    tenants = tuple(options.tenants) if options.tenants else base_settings.tenants
    return replace(base_settings, as_of=options.as_of, tenants=tenants)


def _parse_period(options: argparse.Namespace) -> Period | None:
    return Period.spanning(*options.period) if options.period else None


def _parse_view(options: argparse.Namespace) -> ScoreboardView:
    return ScoreboardView(
        period=_parse_period(options),
        preset=options.preset,
        account_id=options.account,
        funnel_type=options.funnel_type,
        min_spend=options.min_spend,
        verdict=options.verdict,
        by_creative=options.by_creative,
        sort_key=options.sort,
        descending=not options.ascending,
    )


def _output_result(result_df: DataFrame, options: argparse.Namespace) -> None:
    if options.save:
        result_df.write.parquet(options.save)
    else:
        result_df.show(truncate=40)
