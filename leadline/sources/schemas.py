"""Schema definitions for the source tables."""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame


class SchemaError(ValueError):
    """Raised when a declared column is missing or has the wrong type."""


@dataclass(frozen=True, eq=False)
class SourceSchema:
    """A source table's column types, non-nullable columns, and date and amount columns."""

    name: str
    columns: Mapping[str, str]
    required: tuple[str, ...]
    date_column: str | None = None
    amount_column: str | None = None

    @property
    def ddl(self) -> str:
        """The schema as a Spark DDL string."""
        return ", ".join(
            f"`{column}` {dtype}" for column, dtype in self.columns.items()
        )

    def problems(self, actual_types: Mapping[str, str]) -> str:
        """Describe any missing columns and type mismatches, or return an empty string if none."""
        return "; ".join(
            f"{column} is {actual_types.get(column, 'missing')}, expected {dtype}"
            for column, dtype in self.columns.items()
            if actual_types.get(column) != dtype
        )

    def conform(self, df: DataFrame) -> DataFrame:
        """Select the declared columns in order. Mismatches raise ``SchemaError``; nothing is cast."""
        if mismatches := self.problems(dict(df.dtypes)):
            raise SchemaError(f"{self.name}: {mismatches}")
        return df.selectExpr(*self.columns)


DEALS = SourceSchema(
    "deals",
    {
        "deal_id": "bigint",
        "tenant": "string",
        "customer_id": "bigint",
        "created_at": "timestamp_ntz",
        "customer_appointment_date": "timestamp_ntz",
        "customer_appointment_status_id": "int",
        "converted_at": "timestamp_ntz",
        "total_price": "decimal(18,2)",
        "employee_name": "string",
        "source_id": "string",
        "click_id": "string",
        "deal_origin_name": "string",
    },
    required=("deal_id", "tenant"),
    date_column="created_at",
    amount_column="total_price",
)

DEAL_UPDATES = SourceSchema(
    "deal_updates",
    {
        "update_id": "bigint",
        "updated_at": "timestamp_ntz",
        "deleted": "boolean",
        **DEALS.columns,
    },
    required=("update_id", "updated_at", "deleted", *DEALS.required),
    date_column="updated_at",
)

APPOINTMENTS = SourceSchema(
    "appointments",
    {
        "tenant": "string",
        "customer_id": "bigint",
        "order_id": "bigint",
        "start_date": "timestamp_ntz",
        "service_name": "string",
        "service_budget": "boolean",
        "status_id": "int",
        "employee_name": "string",
    },
    required=("tenant",),
    date_column="start_date",
)

SALES_ORDERS = SourceSchema(
    "sales_orders",
    {
        "order_id": "bigint",
        "tenant": "string",
        "customer_id": "bigint",
        "created_at": "timestamp_ntz",
        "seller_name": "string",
        "status": "string",
        "total_price": "decimal(18,2)",
    },
    required=("order_id", "tenant"),
    date_column="created_at",
    amount_column="total_price",
)

AD_SPEND = SourceSchema(
    "ad_spend",
    {
        "tenant": "string",
        "source_id": "string",
        "account_id": "string",
        "ad_name": "string",
        "ad_campaign_name": "string",
        "date": "date",
        "total_spent": "decimal(18,2)",
        "started_messages": "bigint",
    },
    required=("tenant",),
    date_column="date",
    amount_column="total_spent",
)

AD_ACCOUNTS = SourceSchema(
    "ad_accounts",
    {
        "account_id": "string",
        "tenant": "string",
        "account_name": "string",
        "calibrated": "boolean",
    },
    required=("account_id", "tenant", "account_name", "calibrated"),
)

FACT_TABLES = (APPOINTMENTS, DEALS, SALES_ORDERS, AD_SPEND)
SOURCE_TABLES = (*FACT_TABLES, DEAL_UPDATES, AD_ACCOUNTS)
