"""The two scheduled refresh jobs, and a generic refresh for any set of reports."""

from collections.abc import Callable, Iterable
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from leadline.ads import reports as ad_reports
from leadline.ads import weekly
from leadline.ads.incremental import refresh_name_history
from leadline.ads.reports import AD_DATASET, SNAPSHOT_REPORT
from leadline.ads.series import AdData
from leadline.coverage.rates import coverage_sections
from leadline.coverage.regression import comparison_period, check_regression
from leadline.coverage.report import COVERAGE_REPORT, coverage_documents
from leadline.crm import DEAL_KEY
from leadline.funnel.daily import daily_funnel
from leadline.funnel.report import FUNNEL_REPORT, funnel_documents
from leadline.periods import Period
from leadline.session import checkpoint
from leadline.settings import Settings
from leadline.sources.schemas import (
    AD_ACCOUNTS,
    AD_SPEND,
    APPOINTMENTS,
    DEALS,
    SALES_ORDERS,
    SourceSchema,
)
from leadline.sources.tables import Tables
from leadline.storage.reports import publish, read_report
from leadline.storage.store import Table
from leadline.team.report import TEAM_REPORT, build_team_documents
from leadline.team.roster import all_qualified_staff, build_roster

COMMERCIAL_REPORTS = (FUNNEL_REPORT, TEAM_REPORT, COVERAGE_REPORT)
AD_REPORTS = (AD_DATASET, SNAPSHOT_REPORT)

_SALES_ORDER_COLUMNS = (
    "customer_id",
    "customer_appointment_date",
    "converted_at",
    "total_price",
)


@dataclass(frozen=True)
class ScoreboardOutcome:
    """Result of the ad refresh: whether it published anything, and coverage alerts by tenant."""

    published: bool
    alerts: dict[str, str]


def refresh_commercial(
    spark: SparkSession, source: str, output: str, settings: Settings
) -> bool:
    """Publish the funnel, team and coverage reports together; return whether anything changed."""
    tables = Tables.open(spark, source, settings)
    return refresh(spark, tables, output, settings, COMMERCIAL_REPORTS)


def refresh_scoreboard(
    spark: SparkSession, source: str, output: str, settings: Settings
) -> ScoreboardOutcome:
    """Publish the ad dataset and the weekly scoreboard together, and report coverage alerts."""
    published = refresh(
        spark, Tables.open(spark, source, settings), output, settings, AD_REPORTS
    )
    snapshots_df = read_report(spark, output, SNAPSHOT_REPORT, settings.tenants)
    alerts_df = ad_reports.snapshot_summaries(snapshots_df).filter("alert IS NOT NULL")
    return ScoreboardOutcome(
        published, dict(alerts_df.select("tenant", "alert").collect())
    )


def refresh(
    spark: SparkSession,
    tables: Tables,
    output: str,
    settings: Settings,
    reports: Iterable[Table],
) -> bool:
    """Build the reports and publish them atomically; return whether anything changed.

    Every tenant found in any input gets every report. A run limited to specific tenants leaves
    other tenants' reports untouched. When reading from a lake, the ad name history is stored
    alongside the reports and updated incrementally, so months before the retention window are
    re-read only if they changed.
    """
    specs = {report: _REPORT_SPECS[report] for report in reports}
    input_schemas = dict.fromkeys(
        schema for spec in specs.values() for schema in spec.inputs
    )
    tenants_df = tables.tenants(*input_schemas)
    if len(specs) > 1:
        tenants_df = checkpoint(tenants_df)
    is_incremental = tables.by_month and AD_SPEND in input_schemas
    name_history = (
        refresh_name_history(spark, f"{output}/ad_catalog", tables)
        if is_incremental
        else None
    )
    context = _RefreshContext(
        tables, AdData(tables, settings, name_history), tenants_df, settings
    )
    if specs.keys() >= set(AD_REPORTS):
        context.ad_data.checkpoint_ads()
    builders = {report: partial(spec.build, context) for report, spec in specs.items()}
    return publish(spark, output, builders, partial=settings.tenants is not None)


@dataclass(frozen=True)
class _RefreshContext:
    """Shared inputs for one refresh, with one method per report to build its documents."""

    tables: Tables
    ad_data: AdData
    tenants: DataFrame
    settings: Settings

    def funnel(self) -> DataFrame:
        # Checkpoint because the funnel scans its deals three times, and no lake month can be
        # pruned: a deal from any month may convert late.
        sales_df = self.tables.deals.filter(
            self.settings.funnel_period.contains("converted_at")
        )
        sales_df = checkpoint(
            sales_df.select(*DEAL_KEY, *_SALES_ORDER_COLUMNS).hint("rebalance")
        )
        recent_appointments_df = self.tables.during(
            APPOINTMENTS, self.settings.funnel_period
        )
        funnel_df = daily_funnel(
            self.tables.appointments, sales_df, self.settings, recent_appointments_df
        )
        return funnel_documents(funnel_df, self.tenants, self.settings)

    def team(self) -> DataFrame:
        roster_df = build_roster(all_qualified_staff(self.tables, self.settings))
        return build_team_documents(roster_df, self.tenants, self.settings)

    def coverage(self) -> DataFrame:
        recent = self.settings.coverage_period
        history = self.settings.history_period
        deals_df = self.tables.during(
            DEALS, Period.spanning(recent.start, history.start, history.end)
        )
        sections_df = coverage_sections(deals_df, self.settings)
        return coverage_documents(sections_df, self.tenants, self.settings)

    def dataset(self) -> DataFrame:
        return ad_reports.dataset_documents(self.ad_data, self.tenants)

    def snapshot(self) -> DataFrame:
        snapshot_df = weekly.snapshots(self.ad_data, [self.settings.as_of])
        deals_df = self.tables.during(DEALS, comparison_period(self.settings))
        coverage_df = check_regression(deals_df, self.settings, keep_empty=False)
        return ad_reports.snapshot_documents(
            snapshot_df, coverage_df, self.tenants, self.settings
        )


@dataclass(frozen=True)
class _ReportSpec:
    inputs: tuple[SourceSchema, ...]
    build: Callable[[_RefreshContext], DataFrame]


_REPORT_SPECS = {
    FUNNEL_REPORT: _ReportSpec((APPOINTMENTS, DEALS), _RefreshContext.funnel),
    TEAM_REPORT: _ReportSpec((SALES_ORDERS, DEALS, APPOINTMENTS), _RefreshContext.team),
    COVERAGE_REPORT: _ReportSpec((DEALS,), _RefreshContext.coverage),
    AD_DATASET: _ReportSpec((AD_SPEND, AD_ACCOUNTS, DEALS), _RefreshContext.dataset),
    SNAPSHOT_REPORT: _ReportSpec(
        (AD_SPEND, AD_ACCOUNTS, DEALS), _RefreshContext.snapshot
    ),
}
