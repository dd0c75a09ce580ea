"""Streaming jobs that retract and correct previously aggregated results.

Spark's stateful operators do not support retractions, so these jobs keep their state in tables that
are committed atomically with the result.
"""

from functools import cached_property

from pyspark.sql import DataFrame

from leadline.crm import DEAL_KEY
from leadline.functions.sql import exprs, explode_variants, literal, to_money, sums
from leadline.funnel import daily
from leadline.funnel.daily import FUNNEL_KEY, VISIT_KEY
from leadline.operators.rows import union_by_name
from leadline.periods import Period
from leadline.session import checkpoint
from leadline.sources.changes import VERSION, get_latest_updates
from leadline.sources.schemas import APPOINTMENTS, DEAL_UPDATES, DEALS, SALES_ORDERS
from leadline.storage.clustering import Clustering
from leadline.storage.store import TableStore, Table
from leadline.streaming.runtime import RunDateJob
from leadline.team.monthly import MONTH_KEY, SDR_MEASURES, sdr_leads, seller_orders

_IS_VISIT = "deal_id IS NULL"
_IS_DEAL = "deal_id IS NOT NULL"
_PERSON_DAY = (*MONTH_KEY, "day")
_PERSON_DAY_DDL = "tenant STRING, name STRING, month DATE, day DATE"


class DailyFunnel(RunDateJob):
    """Incrementally maintains the daily funnel from the appointment and deal streams.

    Quote visits and closed deals are stored by customer. For each customer and day in a batch, the
    deals' previous contributions are retracted and their current contributions are added. These
    deltas are stored by deal, to determine whether a deal already counts as closed on that day.
    """

    streamed = (APPOINTMENTS, DEALS)
    result = Table(
        "daily_funnel",
        key=("tenant", "day"),
        schema="""tenant STRING, day DATE, product STRING, evaluations BIGINT, attended BIGINT,
            attendance_pct DOUBLE, closed BIGINT, conversion_pct DOUBLE, revenue DECIMAL(28,2)""",
        clustering=Clustering.by_day(),
    )

    @cached_property
    def _facts(self) -> Table:
        schema = """tenant STRING, customer_id BIGINT, visit_day DATE, start_date TIMESTAMP_NTZ,
            service_name STRING, service_budget BOOLEAN, status_id INT, deal_id BIGINT, day DATE,
            total_price DECIMAL(18,2)"""
        return Table("facts", schema=schema, clustering=self.by_id("customer_id"))

    @cached_property
    def _movements(self) -> Table:
        schema = "tenant STRING, deal_id BIGINT, day DATE, product STRING, pairs BIGINT"
        return Table("movements", schema=schema, clustering=self.by_id("deal_id"))

    def period(self) -> Period:
        return self.settings.funnel_period

    def changes(self) -> DataFrame:
        visits = daily.product_visits(
            self.arriving.appointments, self.settings
        ).selectExpr(
            "* EXCEPT (order_id, employee_name)", "date(start_date) AS visit_day"
        )
        deals = daily.converted_deals(self.arriving.deals, self.settings.open_ended())
        return union_by_name([visits, deals])

    def apply(self, store: TableStore, batch: DataFrame) -> None:
        joinable_facts = batch.dropna(subset=VISIT_KEY)
        stored_facts = checkpoint(
            self.held(store, self._facts, joinable_facts.select(*VISIT_KEY))
        )
        deltas = checkpoint(
            union_by_name(
                [
                    self._pairs(union_by_name([stored_facts, batch]), 1),
                    self._pairs(stored_facts, -1),
                ]
            )
            .groupBy(*FUNNEL_KEY, "deal_id")
            .agg(*exprs(*sums("pairs", "revenue")))
            .filter(
                f"(pairs <> 0 OR revenue <> 0) AND day >= {literal(self.period().start)}"
            )
        )
        attendance = checkpoint(
            daily.attendance_daily(batch, self.settings.open_ended())
        )
        stored_funnel = self.held(
            store,
            self.result,
            union_by_name([attendance, deltas]).select("tenant", "day"),
        )
        funnel = daily.join_funnel_stages(
            union_by_name([stored_funnel, attendance]), self._closings(store, deltas)
        )
        store.merge(
            self.result,
            funnel.filter("evaluations > 0 OR closed > 0 OR product IS NULL"),
        )
        store.append(self._facts, joinable_facts)
        store.append(self._movements, deltas.drop("revenue"))

    def _pairs(self, facts: DataFrame, sign: int) -> DataFrame:
        deals = facts.filter(_IS_DEAL).select(
            *VISIT_KEY, "deal_id", "day", "total_price"
        )
        return daily.match_visits(
            deals, facts.filter(_IS_VISIT), self.settings
        ).selectExpr(
            *FUNNEL_KEY,
            "deal_id",
            f"{sign} * matches AS pairs",
            f"{to_money(f'{sign} * matches * total_price')} AS revenue",
        )

    def _closings(self, store: TableStore, deltas: DataFrame) -> DataFrame:
        """Return the changes in closed count and revenue for each deal.

        A deal counts as closed for a day and product while it has at least one matching visit.
        """
        stored_deltas = self.held(store, self._movements, deltas.select(*DEAL_KEY))
        closed_delta_expr = "bigint(had + pairs > 0) - bigint(had > 0) AS closed"
        return (
            union_by_name([deltas, stored_deltas.withColumnRenamed("pairs", "had")])
            .groupBy(*FUNNEL_KEY, "deal_id")
            .agg(*exprs(*sums("pairs", "had", "revenue")))
            .selectExpr(*FUNNEL_KEY, closed_delta_expr, "revenue")
        )


class SellerMonthly(RunDateJob):
    """Incrementally maintains each seller's monthly orders, revenue and customers.

    Distinct counts are not additive, so each order or customer is counted on its first-seen day per
    seller and month. That day is stored by ID, and the count moves if a late row has an earlier one.
    """

    streamed = (SALES_ORDERS,)
    result = Table(
        "seller_days",
        key=_PERSON_DAY,
        schema=f"{_PERSON_DAY_DDL}, sales BIGINT, revenue DECIMAL(28,2), customers BIGINT",
        clustering=Clustering.by_day(),
    )

    @cached_property
    def _first_days(self) -> Table:
        schema = f"{_PERSON_DAY_DDL}, is_order BOOLEAN, id BIGINT"
        return Table("first_days", schema=schema, clustering=self.by_id("id"))

    def period(self) -> Period:
        return self.settings.history_period

    def prepare(self, store: TableStore) -> None:
        start = self.period().start
        if start != self.stored_period().start and start.day > 1:
            raise ValueError(
                "distinct counts can move their start only to the first of a month"
            )
        super().prepare(store)

    def changes(self) -> DataFrame:
        orders = seller_orders(self.arriving.sales_orders, self.settings.open_ended())
        return orders.selectExpr("*", "date(created_at) AS day")

    def apply(self, store: TableStore, batch: DataFrame) -> None:
        key_columns = [*MONTH_KEY, "is_order", "id"]
        id_variants = [
            {"is_order": "true", "id": "order_id"},
            {"is_order": "false", "id": "customer_id"},
        ]
        batch_ids = batch.selectExpr(
            *_PERSON_DAY, explode_variants(id_variants)
        ).filter("id IS NOT NULL")
        stored_first_days = self.held(
            store, self._first_days, batch_ids.select(key_columns)
        )
        new_first_days = checkpoint(
            union_by_name(
                [batch_ids, stored_first_days.withColumnRenamed("day", "counted_on")]
            )
            .groupBy(key_columns)
            .agg(*exprs("min(day) AS day", "min(counted_on) AS counted_on"))
            .filter("counted_on IS NULL OR day < counted_on")
        )
        delta_variants = [
            {"on": "day", "sign": "1L"},
            {"on": "counted_on", "sign": "-1L"},
        ]
        count_deltas = new_first_days.selectExpr(
            *key_columns, explode_variants(delta_variants)
        ).selectExpr(
            *MONTH_KEY,
            "`on` AS day",
            "if(is_order, sign, 0) AS sales",
            "if(is_order, 0, sign) AS customers",
        )
        revenue = batch.selectExpr(*_PERSON_DAY, "total_price AS revenue")
        self.add_to_result(
            store, union_by_name([count_deltas.filter("day IS NOT NULL"), revenue])
        )
        store.append(self._first_days, new_first_days.drop("counted_on"))

    def read(self) -> DataFrame:
        daily_totals = super().read()
        return daily_totals.groupBy(*MONTH_KEY).agg(
            *exprs(*sums("sales", "revenue", "customers"))
        )


class SdrCohorts(RunDateJob):
    """Incrementally maintains each SDR's monthly lead outcomes from the deal change feed.

    The job bootstraps from the static ``deals`` table and stores each deal's contribution per SDR
    and day. A newer update retracts that contribution and adds the new one, so only deltas are
    written.
    """

    streamed = (DEAL_UPDATES,)
    result = Table(
        "sdr_days",
        key=_PERSON_DAY,
        schema=f"{_PERSON_DAY_DDL}, leads BIGINT, booked BIGINT, attended BIGINT, converted BIGINT",
        clustering=Clustering.by_day(),
    )

    @cached_property
    def _contributions(self) -> Table:
        return Table(
            "contributions", key=tuple(DEAL_KEY), clustering=self.by_id("deal_id")
        )

    def period(self) -> Period:
        return self.settings.history_period

    def prepare(self, store: TableStore) -> None:
        super().prepare(store)
        if not store.has(self.result):
            initial = _sum_sdr_measures(
                self._counted(self.fixed.deals), *_PERSON_DAY, "deal_id"
            ).selectExpr(
                "*",
                "CAST(NULL AS STRUCT<updated_at: TIMESTAMP_NTZ, update_id: BIGINT>) AS version",
            )
            store.replace(self._contributions, initial)
            store.replace(
                self.result,
                _sum_sdr_measures(store.read(self._contributions), *_PERSON_DAY),
            )

    def changes(self) -> DataFrame:
        return self.arriving.deal_updates

    def apply(self, store: TableStore, batch: DataFrame) -> None:
        stored_contributions = self.held(
            store, self._contributions, batch.select(*DEAL_KEY)
        )
        deltas = checkpoint(
            self._movements(stored_contributions, checkpoint(get_latest_updates(batch)))
        )
        unexpired_deltas = deltas.filter(f"day >= {literal(self.period().start)}")
        signed_measures = (f"sign * {measure} AS {measure}" for measure in SDR_MEASURES)
        self.add_to_result(
            store, unexpired_deltas.selectExpr(*_PERSON_DAY, *signed_measures)
        )
        store.merge(
            self._contributions,
            deltas.filter("sign > 0").selectExpr(*stored_contributions.columns),
        )

    def read(self) -> DataFrame:
        return _sum_sdr_measures(super().read(), *MONTH_KEY).filter("leads > 0")

    def _counted(self, deals: DataFrame, *extra_columns: str) -> DataFrame:
        leads = sdr_leads(deals, self.settings.open_ended())
        leads_with_day = leads.selectExpr("*", "date(created_at) AS day")
        return leads_with_day.select(
            *_PERSON_DAY, "deal_id", *extra_columns, *SDR_MEASURES
        )

    def _movements(
        self, stored_contributions: DataFrame, latest_updates: DataFrame
    ) -> DataFrame:
        """Return the old (``sign`` -1) and new (+1) contributions of deals with a newer update.

        A deal that belongs to no cohort still gets a tombstone row that records its version.
        """
        latest_updates = latest_updates.selectExpr("*", f"{VERSION} AS version")
        contributions = self._counted(latest_updates.filter("NOT deleted"), "version")
        additions = union_by_name(
            [contributions, latest_updates.select(*DEAL_KEY, "version")]
        ).selectExpr("*", "1 AS sign")
        retractions = stored_contributions.selectExpr("*", "-1 AS sign")
        deal_window = "OVER (PARTITION BY deal_id, tenant)"
        version_exprs = [
            f"max(if(sign > 0, version, NULL)) {deal_window} AS offered",
            f"max(if(sign < 0, version, NULL)) {deal_window} AS held",
        ]
        return (
            union_by_name([retractions, additions])
            .selectExpr(
                "*",
                *version_exprs,
                f"count_if(sign > 0 AND leads > 0) {deal_window} AS cohorts",
            )
            .filter("(held IS NULL OR offered > held) AND (leads > 0 OR cohorts = 0)")
        )


def _sum_sdr_measures(df: DataFrame, *keys: str) -> DataFrame:
    return df.groupBy(*keys).agg(*exprs(*sums(*SDR_MEASURES)))
