"""Named jobs that publish reports, then read them back and return the result.

Each job publishes to ``output``, which defaults to a new scratch folder.
"""

from collections.abc import Iterable
from dataclasses import replace
from datetime import timedelta
from itertools import starmap

from pyspark.sql import DataFrame, SparkSession

from leadline.ads import reports as ad_reports
from leadline.ads.board import DEFAULT_VIEW, ScoreboardView
from leadline.ads.reports import AD_DATASET, SNAPSHOT_REPORT
from leadline.ads.series import MEASURES
from leadline.ads.verdicts import METRICS
from leadline.coverage import report as coverage_report
from leadline.coverage.report import COVERAGE_REPORT
from leadline.crm import AD_KEY
from leadline.functions.sql import exprs, explode_variants, literal, to_money
from leadline.funnel.report import FUNNEL_REPORT, funnel_rows
from leadline.operators.rows import union_by_name
from leadline.periods import Period
from leadline.plans.dashboards import Dashboards
from leadline.plans.refresh import (
    COMMERCIAL_REPORTS,
    refresh,
    refresh_commercial,
    refresh_scoreboard,
)
from leadline.plans.sync import sync
from leadline.session import new_scratch_folder
from leadline.settings import DEFAULTS, Settings
from leadline.sources.tables import Tables
from leadline.storage.store import Table
from leadline.team import report as team_report
from leadline.team.report import TEAM_REPORT
from leadline.team.roster import MEASURE_TYPES

# Each report's array sections, mapped to the values summed for their control totals.
_REPORT_SECTIONS = {
    FUNNEL_REPORT: {"rows": "rows.fatur"},
    TEAM_REPORT: {
        "vendedores": "flatten(vendedores.meses).faturamento",
        "sdrs": "flatten(sdrs.meses).leads",
        "avaliadores": "flatten(avaliadores.meses).faturamento",
    },
    COVERAGE_REPORT: {
        name: f"{name}.leads" for name in coverage_report.SECTIONS.values()
    },
    AD_DATASET: {
        "ads": "transform(flatten(transform(ads, ad -> map_values(ad.d))), d -> d[0])"
    },
    SNAPSHOT_REPORT: {"anuncios": "anuncios.gasto_janela"},
}


def commercial_refresh(
    spark: SparkSession,
    source: str,
    settings: Settings = DEFAULTS,
    output: str | None = None,
    runs: int = 2,
) -> DataFrame:
    """Run the commercial refresh repeatedly, and count the published entries after each run.

    The refresh is idempotent: a run on unchanged input publishes nothing, as ``published`` shows.
    """
    output = output or new_scratch_folder(spark, "reports")
    run_results = []
    for run in range(1, runs + 1):
        published = refresh_commercial(spark, source, output, settings)
        totals_df = _section_totals(
            Dashboards(spark, output, settings), COMMERCIAL_REPORTS
        )
        counts_df = totals_df.drop("total")
        run_results.append(
            counts_df.selectExpr(
                f"{run} AS run", "*", f"{literal(published)} AS published"
            )
        )
    return union_by_name(run_results)


def scoreboard_refresh(
    spark: SparkSession,
    source: str,
    settings: Settings = DEFAULTS,
    output: str | None = None,
) -> DataFrame:
    """Run the weekly ad refresh, and return each tenant's published summary and coverage alert."""
    output = output or new_scratch_folder(spark, "reports")
    refresh_scoreboard(spark, source, output, settings)
    dashboards = Dashboards(spark, output, settings)
    dataset_df = dashboards.documents(AD_DATASET)
    ad_counts_df = dataset_df.groupBy("tenant").agg(
        *exprs("sum(size(ads)) AS dataset_ads")
    )
    summary_df = ad_reports.snapshot_summaries(dashboards.documents(SNAPSHOT_REPORT))
    leading_cols = ["tenant", "window_start", "window_end", "dataset_ads"]
    return summary_df.join(ad_counts_df, "tenant").selectExpr(
        *dict.fromkeys(leading_cols + summary_df.columns)
    )


def lake_report_refresh(
    spark: SparkSession,
    source: str,
    settings: Settings = DEFAULTS,
    output: str | None = None,
    lake: str | None = None,
) -> DataFrame:
    """Mirror the source to a lake, run both refreshes from the lake, and return section totals."""
    output = output or new_scratch_folder(spark, "reports")
    lake = lake or new_scratch_folder(spark, "lake")
    sync(spark, Tables.open(spark, source, settings), lake, output, settings)
    totals_df = _section_totals(Dashboards(spark, output, settings), _REPORT_SECTIONS)
    return totals_df.replace(SNAPSHOT_REPORT.name, "snapshot", "report")


def funnel_refresh(
    spark: SparkSession,
    source: str,
    settings: Settings = DEFAULTS,
    output: str | None = None,
) -> DataFrame:
    """Publish the funnel report: visits, closings and revenue by day and product."""
    dashboards = _publish(spark, source, settings, output, FUNNEL_REPORT)
    return funnel_rows(dashboards.documents(FUNNEL_REPORT))


def team_refresh(
    spark: SparkSession,
    source: str,
    settings: Settings = DEFAULTS,
    output: str | None = None,
) -> DataFrame:
    """Publish the team report: ordered rosters of sellers, SDRs and evaluators, by month."""
    dashboards = _publish(spark, source, settings, output, TEAM_REPORT)
    month_expr = "date_format(month, 'yyyy-MM') AS month"
    return team_report.parse_team_records(dashboards.documents(TEAM_REPORT)).selectExpr(
        "tenant", "role", "position", "name", month_expr, *MEASURE_TYPES
    )


def coverage_refresh(
    spark: SparkSession,
    source: str,
    settings: Settings = DEFAULTS,
    output: str | None = None,
) -> DataFrame:
    """Publish the coverage report: traceable leads by day and month, and why the rest are not."""
    dashboards = _publish(spark, source, settings, output, COVERAGE_REPORT)
    return coverage_report.coverage_rows(dashboards.documents(COVERAGE_REPORT))


def ad_dataset_refresh(
    spark: SparkSession,
    source: str,
    settings: Settings = DEFAULTS,
    output: str | None = None,
) -> DataFrame:
    """Publish every active ad with its labels and packed series, returning the series as JSON."""
    dashboards = _publish(spark, source, settings, output, AD_DATASET)
    return ad_reports.dataset_ads(dashboards.documents(AD_DATASET)).selectExpr(
        *AD_KEY,
        "account_id",
        "account_name",
        "ad_name",
        "campaign",
        "creative_key",
        "first_spend_day",
        "last_spend_day",
        "to_json(series) AS series",
    )


def ad_series_unpack(
    spark: SparkSession,
    source: str,
    settings: Settings = DEFAULTS,
    output: str | None = None,
) -> DataFrame:
    """Publish the ad dataset and read it back flattened to one row per ad and day."""
    dashboards = _publish(spark, source, settings, output, AD_DATASET)
    daily_df = ad_reports.unpack_series(
        ad_reports.dataset_ads(dashboards.documents(AD_DATASET))
    )
    return daily_df.selectExpr(
        *AD_KEY, "account_id", "creative_key", "day_offset", "day", *MEASURES
    )


def scoreboard_snapshot(
    spark: SparkSession,
    source: str,
    settings: Settings = DEFAULTS,
    output: str | None = None,
) -> DataFrame:
    """Publish the weekly scoreboard: whether to scale, hold or cut each material ad."""
    dashboards = _publish(spark, source, settings, output, SNAPSHOT_REPORT)
    return ad_reports.snapshot_ads(dashboards.documents(SNAPSHOT_REPORT))


def funnel_dashboard(
    spark: SparkSession,
    source: str,
    settings: Settings = DEFAULTS,
    output: str | None = None,
    period: Period | None = None,
    product: str | None = None,
) -> DataFrame:
    """Publish the funnel report and return its detail rows and daily, weekly and grand totals."""
    rollup_df = _publish(spark, source, settings, output, FUNNEL_REPORT).funnel(
        period, product
    )
    return rollup_df.drop("attendance_band", "conversion_band")


def team_dashboard(
    spark: SparkSession,
    source: str,
    settings: Settings = DEFAULTS,
    output: str | None = None,
    period: Period | None = None,
) -> DataFrame:
    """Publish the team report and return each role's summary totals and rates."""
    return _publish(spark, source, settings, output, TEAM_REPORT).team(period)


def coverage_dashboard(
    spark: SparkSession,
    source: str,
    settings: Settings = DEFAULTS,
    output: str | None = None,
) -> DataFrame:
    """Publish the coverage report and return its graded KPIs."""
    return _publish(spark, source, settings, output, COVERAGE_REPORT).coverage()


def scoreboard_dashboard(
    spark: SparkSession,
    source: str,
    settings: Settings = DEFAULTS,
    output: str | None = None,
    view: ScoreboardView = DEFAULT_VIEW,
) -> DataFrame:
    """Publish the ad dataset and recompute a view's sorted scoreboard from it."""
    scoreboard_df = _publish(spark, source, settings, output, AD_DATASET).scoreboard(
        view
    )
    id_cols = dict.fromkeys(
        ["tenant", view.row_id, "position", "creative_key", "funnel_type"]
    )
    return scoreboard_df.selectExpr(*id_cols, *METRICS, "rule", "verdict")


def archived_scoreboard_views(
    spark: SparkSession,
    source: str,
    settings: Settings = DEFAULTS,
    output: str | None = None,
    days_old: int = 7,
) -> DataFrame:
    """Publish the ad dataset for an earlier date, and evaluate every view as of that date."""
    output = output or new_scratch_folder(spark, "reports")
    backdated_settings = replace(settings, as_of=settings.as_of - timedelta(days_old))
    _publish(spark, source, backdated_settings, output, AD_DATASET)
    ad_accounts = Tables.open(spark, source, settings).ad_accounts
    views_df = Dashboards(spark, output, settings, ad_accounts).scoreboard_views()
    key_cols = ["tenant", "period", "selected_account", "source_id"]
    date_cols = ["run_date AS dataset_date", "start_day", "end_day"]
    measure_cols = ["spend", "recent_spend", "leads", "attended", "sales", "age_days"]
    verdict_cols = [
        "coverage_pct",
        "cost_per_attendance",
        "rule",
        "verdict",
        "directional",
    ]
    return views_df.selectExpr(
        *key_cols, *date_cols, "position", *measure_cols, *verdict_cols
    )


def _publish(
    spark: SparkSession,
    source: str,
    settings: Settings,
    output: str | None,
    report: Table,
) -> Dashboards:
    output = output or new_scratch_folder(spark, "reports")
    refresh(spark, Tables.open(spark, source, settings), output, settings, [report])
    return Dashboards(spark, output, settings)


def _section_totals(dashboards: Dashboards, reports: Iterable[Table]) -> DataFrame:
    def summarize_section(name: str, values_expr: str) -> dict[str, str]:
        total_expr = f"aggregate({values_expr}, {to_money('0')}, (total, value) -> {to_money('total + value')})"
        return {
            "section": literal(name),
            "entries": f"size({name})",
            "total": total_expr,
        }

    sections_df = union_by_name(
        dashboards.documents(report).selectExpr(
            "tenant",
            f"{literal(report.name)} AS report",
            explode_variants(
                starmap(summarize_section, _REPORT_SECTIONS[report].items())
            ),
        )
        for report in reports
    )
    agg_exprs = exprs("sum(entries) AS entries", f"{to_money('sum(total)')} AS total")
    return sections_df.groupBy("tenant", "report", "section").agg(*agg_exprs)
