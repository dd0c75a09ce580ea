"""Idempotent job that syncs a source to its lake and refreshes all five reports."""

from pyspark.sql import DataFrame, SparkSession

from leadline.coverage.report import COVERAGE_REPORT, coverage_rows
from leadline.functions.sql import exprs, literal
from leadline.operators.rows import filter_by_values, union_by_name
from leadline.plans.refresh import AD_REPORTS, COMMERCIAL_REPORTS, refresh
from leadline.settings import Settings
from leadline.sources.lake import SLICE_KEY, control_totals, mirror
from leadline.sources.schemas import DEALS, FACT_TABLES
from leadline.sources.tables import Tables
from leadline.storage.reports import read_report


def sync(
    spark: SparkSession, source: Tables, lake: str, output: str, settings: Settings
) -> DataFrame:
    """Mirror the source to the lake, refresh the reports from it, and return the lake's changes.

    Reports are refreshed even if the lake was already up to date, in case a previous run stopped
    between the two steps.
    """
    changes_df = mirror(spark, source, lake)
    lake_tables = Tables.open(spark, lake, settings)
    for reports in (COMMERCIAL_REPORTS, AD_REPORTS):
        refresh(spark, lake_tables, output, settings, reports)
    return changes_df


def audit_sync(
    spark: SparkSession,
    changes_df: DataFrame,
    lake: str,
    output: str,
    settings: Settings,
) -> DataFrame:
    """Reconcile a sync's fact table changes against the current lake and published reports.

    ``rows_after`` and ``amount`` are computed from the lake. ``reported_leads`` is the month's lead
    count in the published coverage report, if the report includes that month.
    """
    fact_changes_df = filter_by_values(
        changes_df, table_name=[schema.name for schema in FACT_TABLES]
    )
    coverage_df = coverage_rows(
        read_report(spark, output, COVERAGE_REPORT, settings.tenants)
    )
    reported_df = coverage_df.filter("section = 'month'").selectExpr(
        f"{literal(DEALS.name)} AS table_name",
        "tenant",
        "date(label) AS month",
        "leads",
    )
    agg_exprs = [
        "max(change) AS change",
        "max(rows_before) AS rows_before",
        "coalesce(max(row_count), 0) AS rows_after",
        "max(inserted) AS inserted",
        "max(deleted) AS deleted",
        "max(amount) AS amount",
        "max(leads) AS reported_leads",
    ]
    lake_totals_df = control_totals(Tables.open(spark, lake, settings))
    return (
        union_by_name([fact_changes_df, lake_totals_df, reported_df])
        .groupBy(*SLICE_KEY)
        .agg(*exprs(*agg_exprs))
    )
