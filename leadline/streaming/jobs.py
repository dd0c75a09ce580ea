"""Incremental streaming jobs: deduplicated ingestion, stream-stream joins and running totals."""

from functools import cached_property

from pyspark.sql import DataFrame

from leadline.ads.catalog import filter_listed_spend
from leadline.ads.series import DAY_KEY, media_daily
from leadline.coverage.rates import COVERAGE_PCT, below_alert, daily_counts
from leadline.coverage.regression import regression_alerts
from leadline.crm import DEAL_KEY, ORDER_KEY, valid_orders, visit_attended
from leadline.functions.sql import exprs
from leadline.operators.joins import broadcast_if_small, lookup
from leadline.operators.rows import repeat_rows, union_by_name
from leadline.session import checkpoint
from leadline.sources.schemas import AD_SPEND, APPOINTMENTS, DEALS, SALES_ORDERS
from leadline.storage.store import TableStore, Table
from leadline.streaming.runtime import StreamJob


class DealLanding(StreamJob):
    """Ingests deal rows and drops exact duplicates, no matter how late they arrive."""

    streamed = (DEALS,)
    output_mode = "append"

    @cached_property
    def result(self) -> Table:
        return Table("landed", schema=DEALS.ddl, clustering=self.by_id("deal_id"))

    def changes(self) -> DataFrame:
        return self.arriving.deals

    def apply(self, store: TableStore, batch: DataFrame) -> None:
        stored_deals = self.held(store, self.result, batch.select(*DEAL_KEY))
        grouped = union_by_name(
            [batch, stored_deals.selectExpr("*", "true AS landed")]
        ).groupBy(*DEALS.columns)
        new_deals = grouped.agg(*exprs("count(landed) = 0 AS is_new")).filter("is_new")
        store.append(self.result, new_deals.drop("is_new"))


class VisitConversions(StreamJob):
    """Joins attended quote visits to their valid orders, emitting each pair once both have arrived.

    Both sides of the join are stored as distinct rows with counts. New visits are joined to all
    orders, and new orders to previously stored visits only.
    """

    streamed = (APPOINTMENTS, SALES_ORDERS)
    output_mode = "append"
    result = Table(
        "conversions",
        schema="""tenant STRING, order_id BIGINT, employee_name STRING, start_date TIMESTAMP_NTZ,
            created_at TIMESTAMP_NTZ, total_price DECIMAL(18,2)""",
    )

    @cached_property
    def _sides(self) -> Table:
        schema = f"{self.result.schema}, copies BIGINT"
        return Table("sides", schema=schema, clustering=self.by_id("order_id"))

    def changes(self) -> DataFrame:
        visits = self.arriving.appointments.filter(
            f"service_budget AND {visit_attended(self.settings)}"
            " AND employee_name IS NOT NULL AND order_id IS NOT NULL"
        ).select(*ORDER_KEY, "employee_name", "start_date")
        orders = valid_orders(self.arriving.sales_orders, self.settings)
        return union_by_name(
            [visits, orders.select(*ORDER_KEY, "created_at", "total_price")]
        )

    def apply(self, store: TableStore, batch: DataFrame) -> None:
        def select_visits(df: DataFrame) -> DataFrame:
            visits = df.filter("employee_name IS NOT NULL")
            return visits.selectExpr(
                *ORDER_KEY, "employee_name", "start_date", "copies AS visits"
            )

        def select_orders(df: DataFrame) -> DataFrame:
            orders = df.filter("employee_name IS NULL")
            return orders.selectExpr(
                *ORDER_KEY, "created_at", "total_price", "copies AS orders"
            )

        new_rows = checkpoint(
            batch.groupBy(*batch.columns).agg(*exprs("count(*) AS copies"))
        )
        stored_rows = self.held(store, self._sides, new_rows.select(*ORDER_KEY))
        pairs = union_by_name(
            [
                lookup(
                    select_visits(new_rows),
                    select_orders(union_by_name([stored_rows, new_rows])),
                    ORDER_KEY,
                    "inner",
                ),
                lookup(
                    select_visits(stored_rows),
                    select_orders(new_rows),
                    ORDER_KEY,
                    "inner",
                ),
            ]
        ).selectExpr(*batch.columns, "visits * orders AS copies")
        store.append(self.result, repeat_rows(pairs, "copies"))
        store.append(self._sides, new_rows)


class CoverageDaily(StreamJob):
    """Maintains daily tracking coverage and flags days below the alert threshold."""

    streamed = (DEALS,)
    result = Table(
        "coverage_daily",
        key=("tenant", "day"),
        schema="""tenant STRING, day DATE, leads BIGINT, tracked BIGINT, coverage_pct DOUBLE,
            below_alert BOOLEAN""",
    )

    def changes(self) -> DataFrame:
        return daily_counts(
            self.arriving.deals.filter("created_at IS NOT NULL")
        ).selectExpr(
            "*",
            f"{COVERAGE_PCT} AS coverage_pct",
            f"{below_alert(self.settings)} AS below_alert",
        )


class CoverageAlerts(StreamJob):
    """Maintains week-over-week regression alerts, retracting any that late leads invalidate.

    The state has only one row per tenant and day, so every batch recomputes the alerts from the
    full state. Only changed alerts are written.
    """

    streamed = (DEALS,)
    output_mode = "complete"
    result = Table(
        "coverage_alerts",
        key=("tenant", "run_date"),
        schema="tenant STRING, run_date DATE, current_pct DOUBLE, previous_pct DOUBLE",
    )

    def changes(self) -> DataFrame:
        return daily_counts(self.arriving.deals.filter("created_at IS NOT NULL"))

    def apply(self, store: TableStore, batch: DataFrame) -> None:
        current_alerts = checkpoint(regression_alerts(batch, self.settings))
        stored_alerts = self.held(store, self.result)
        store.merge(
            self.result,
            current_alerts.subtract(stored_alerts),
            removed=stored_alerts.subtract(current_alerts),
        )


class AdSpendDaily(StreamJob):
    """Maintains each ad's daily spend and conversations as spend rows and late credits arrive."""

    streamed = (AD_SPEND,)
    result = Table(
        "ad_spend_daily",
        key=tuple(DAY_KEY),
        schema="""tenant STRING, source_id STRING, day DATE, exact_spend DECIMAL(28,2),
            spend BIGINT, conversations BIGINT""",
    )

    def changes(self) -> DataFrame:
        accounts = broadcast_if_small(self.fixed.ad_accounts)
        return media_daily(filter_listed_spend(self.arriving.ad_spend, accounts))
