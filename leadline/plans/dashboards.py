"""Views for the four dashboards, computed solely from a folder of published reports."""

from pyspark.sql import DataFrame, SparkSession

from leadline.ads import board
from leadline.ads.board import DEFAULT_VIEW, ScoreboardView
from leadline.ads.reports import AD_DATASET, dataset_totals, preset_totals
from leadline.ads.series import ad_presets
from leadline.coverage.rates import coverage_kpis
from leadline.coverage.report import COVERAGE_REPORT, coverage_rows
from leadline.functions.sql import literal
from leadline.funnel.report import FUNNEL_REPORT, funnel_rows
from leadline.funnel.views import rollup, with_bands
from leadline.periods import Period
from leadline.settings import DEFAULTS, Settings
from leadline.storage.reports import read_report
from leadline.storage.store import Table
from leadline.team import leaderboards
from leadline.team.report import TEAM_REPORT, parse_team_records, parse_team_staff
from leadline.team.roster import EVALUATOR, SDR, SELLER

LEADERBOARDS = {
    SELLER.name: leaderboards.seller_leaderboard,
    SDR.name: leaderboards.sdr_leaderboard,
    EVALUATOR.name: leaderboards.evaluator_leaderboard,
}


class Dashboards:
    """Views over the latest published reports. A missing or corrupt report raises an error.

    Reports do not record which accounts are calibrated, so without ``ad_accounts`` every
    scoreboard is flagged as directional only.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        settings: Settings = DEFAULTS,
        ad_accounts: DataFrame | None = None,
    ) -> None:
        self._spark = spark
        self._folder = folder
        self._settings = settings
        self._ad_accounts = ad_accounts

    def documents(self, report: Table) -> DataFrame:
        """Read a report's published documents."""
        return read_report(self._spark, self._folder, report, self._settings.tenants)

    def funnel(
        self, period: Period | None = None, product: str | None = None
    ) -> DataFrame:
        """Return a period's detail rows and daily, weekly and grand totals, with rate bands."""
        funnel_df = funnel_rows(self.documents(FUNNEL_REPORT))
        rollup_df = rollup(funnel_df, period or self._settings.view_period, product)
        return with_bands(rollup_df, self._settings)

    def team(self, period: Period | None = None) -> DataFrame:
        """Return each role's summary totals and rates for the months overlapping a period."""
        records_df = parse_team_records(self.documents(TEAM_REPORT))
        return leaderboards.team_totals(
            records_df, period or self._settings.view_period
        )

    def leaderboard(self, role: str, period: Period | None = None) -> DataFrame:
        """Rank the staff in a role for the months overlapping a period."""
        staff_df = parse_team_staff(self.documents(TEAM_REPORT))
        return LEADERBOARDS[role](
            staff_df, period or self._settings.view_period, self._settings
        )

    def coverage(self) -> DataFrame:
        """Return graded coverage KPIs for the last week, last 30 days, latest month and year."""
        return coverage_kpis(
            coverage_rows(self.documents(COVERAGE_REPORT)), self._settings
        )

    def scoreboard(self, view: ScoreboardView = DEFAULT_VIEW) -> DataFrame:
        """Return a view's scoreboard with each row's ``position``, as of the dataset's run date."""
        dataset_df = self.documents(AD_DATASET)
        settings = self._settings
        if view.preset:
            totals_df = preset_totals(dataset_df, settings, [view.preset])
        else:
            totals_df = dataset_totals(dataset_df, settings, view.period)
        scoreboard_df = board.scoreboard(totals_df, settings, view).selectExpr(
            *view.columns, f"string({literal(view.account_id)}) AS selected_account"
        )
        flagged_df = board.with_directional_flag(
            board.with_sort_position(scoreboard_df, view), self._ad_accounts
        )
        return flagged_df.drop("selected_account")

    def scoreboard_views(self, min_spend: float = DEFAULT_VIEW.min_spend) -> DataFrame:
        """Return scoreboards for every preset and account filter, as of the dataset's run date."""
        presets = list(ad_presets(self._settings))
        totals_df = preset_totals(self.documents(AD_DATASET), self._settings, presets)
        views_df = board.build_all_views(totals_df, self._settings, min_spend)
        return board.with_directional_flag(views_df, self._ad_accounts)
