"""Named queries that replay the source tables through a streaming job and return its stored result.

The job's inbox, checkpoint and result are written to ``output``, or to a new scratch folder.
"""

from dataclasses import replace
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from leadline.functions.sql import literal
from leadline.operators.rows import union_by_name
from leadline.session import run_concurrently, new_scratch_folder
from leadline.settings import DEFAULTS, Settings
from leadline.streaming import corrections, jobs
from leadline.streaming.replay import replay

_DATED_JOBS = {
    "funnel": corrections.DailyFunnel,
    "seller": corrections.SellerMonthly,
    "sdr": corrections.SdrCohorts,
}


def stream_deal_landing(
    spark: SparkSession,
    source: str,
    settings: Settings = DEFAULTS,
    output: str | None = None,
) -> DataFrame:
    """Ingest incoming lead rows into a table, dropping duplicates."""
    return replay(jobs.DealLanding, spark, source, settings, output)


def stream_coverage_daily(
    spark: SparkSession,
    source: str,
    settings: Settings = DEFAULTS,
    output: str | None = None,
) -> DataFrame:
    """Update daily tracking coverage as leads arrive, to detect broken integrations the same day."""
    return replay(jobs.CoverageDaily, spark, source, settings, output)


def stream_coverage_alerts(
    spark: SparkSession,
    source: str,
    settings: Settings = DEFAULTS,
    output: str | None = None,
) -> DataFrame:
    """Raise regression alerts as leads arrive, and retract any that late leads invalidate."""
    return replay(jobs.CoverageAlerts, spark, source, settings, output)


def stream_ad_spend_daily(
    spark: SparkSession,
    source: str,
    settings: Settings = DEFAULTS,
    output: str | None = None,
) -> DataFrame:
    """Update each ad's daily spend and conversations as spend rows and credits arrive."""
    return replay(jobs.AdSpendDaily, spark, source, settings, output)


def stream_seller_monthly(
    spark: SparkSession,
    source: str,
    settings: Settings = DEFAULTS,
    output: str | None = None,
) -> DataFrame:
    """Update each seller's monthly orders, revenue and customers as orders arrive."""
    return replay(corrections.SellerMonthly, spark, source, settings, output)


def stream_visit_conversions(
    spark: SparkSession,
    source: str,
    settings: Settings = DEFAULTS,
    output: str | None = None,
) -> DataFrame:
    """Emit each evaluator conversion once both its attended visit and its order have arrived."""
    return replay(jobs.VisitConversions, spark, source, settings, output)


def stream_daily_funnel(
    spark: SparkSession,
    source: str,
    settings: Settings = DEFAULTS,
    output: str | None = None,
) -> DataFrame:
    """Update the daily funnel from the appointment and deal streams."""
    return replay(corrections.DailyFunnel, spark, source, settings, output)


def stream_sdr_cohorts(
    spark: SparkSession,
    source: str,
    settings: Settings = DEFAULTS,
    output: str | None = None,
) -> DataFrame:
    """Update each SDR's monthly lead outcomes, handling reassignments and deletions."""
    return replay(corrections.SdrCohorts, spark, source, settings, output)


def stream_day_rollover(
    spark: SparkSession,
    source: str,
    settings: Settings = DEFAULTS,
    output: str | None = None,
    days: int = 2,
) -> DataFrame:
    """Run the funnel, seller and SDR streaming jobs, resuming them on each successive run date.

    The input is spread over ``days`` run dates, and the result is as of the following day.
    """
    output = output or new_scratch_folder(spark, "streams")
    column_renames = {
        "day": "period",
        "month": "period",
        "product": "label",
        "name": "label",
    }
    results = {}

    def run_rollover(report: str) -> None:
        job_class = _DATED_JOBS[report]
        folder = f"{output}/{report}"
        last_run_date = (
            job_class(spark, f"{folder}/inbox", folder, settings).stored_period().end
        )
        for day_offset in range(days + 1):
            run_settings = replace(
                settings,
                as_of=max(settings.as_of + timedelta(day_offset), last_run_date),
            )
            instalment = min(day_offset + 1, days), days
            report_df = replay(
                job_class,
                spark,
                source,
                run_settings,
                folder,
                batches=2,
                instalment=instalment,
            )
        results[report] = report_df.selectExpr(f"{literal(report)} AS report", "*")

    run_concurrently(spark, run_rollover, _DATED_JOBS)
    stage_columns = [
        "leads",
        "booked",
        "evaluations",
        "attended",
        "converted",
        "closed",
    ]
    metric_columns = [
        "sales",
        "customers",
        "revenue",
        "attendance_pct",
        "conversion_pct",
    ]
    reports = union_by_name(
        df.withColumnsRenamed(column_renames) for df in results.values()
    )
    return reports.select(
        "report", "tenant", "period", "label", *stage_columns, *metric_columns
    )
