"""Data quality checks that quarantine rows which would otherwise silently distort reports."""

from pyspark.sql import DataFrame, SparkSession

from leadline.crm import DEAL_KEY, LEAD_BOOKED, ORDER_KEY, lead_attended
from leadline.functions.sql import exprs, label, literal
from leadline.operators.joins import KeySet
from leadline.operators.rows import repeat_rows, union_by_name
from leadline.session import run_concurrently
from leadline.settings import Settings
from leadline.sources.schemas import (
    AD_SPEND,
    APPOINTMENTS,
    DEALS,
    FACT_TABLES,
    SALES_ORDERS,
    SourceSchema,
)
from leadline.sources.tables import Tables
from leadline.storage.store import TableStore, Table

_PRIMARY_KEYS = {DEALS: DEAL_KEY, SALES_ORDERS: ORDER_KEY}


def validate(
    spark: SparkSession, tables: Tables, folder: str, settings: Settings
) -> None:
    """Split each fact table into accepted and quarantined rows, overwriting any previous output.

    Identical rows are validated and written once. Their duplicates, which are always quarantined,
    are appended in a cheap second pass so that no single task has to hold every copy of a row.
    """
    store = TableStore(spark, folder)

    def validate_table(schema: SourceSchema) -> None:
        table = _output_table(schema)
        store.replace(table, _apply_rules(tables, schema, settings))
        duplicates = (
            store.read(table)
            .filter("surplus > 0")
            .selectExpr(
                *schema.columns,
                "array_append(broken_rules, 'repeated_row') AS broken_rules",
                "surplus",
                "'quarantined' AS outcome",
            )
        )
        store.append(table, repeat_rows(duplicates, "surplus"))

    run_concurrently(spark, validate_table, FACT_TABLES)
    store.commit()


def read_accepted(spark: SparkSession, folder: str, schema: SourceSchema) -> DataFrame:
    """Read the rows of a table that passed validation."""
    df = TableStore(spark, folder).read(_output_table(schema))
    return df.filter("outcome = 'accepted'").selectExpr(*schema.columns)


def read_quarantine(
    spark: SparkSession, folder: str, schema: SourceSchema
) -> DataFrame:
    """Read a table's quarantined rows, one per rejected source row, with their ``broken_rules``."""
    df = TableStore(spark, folder).read(_output_table(schema))
    return df.filter("outcome = 'quarantined'").selectExpr(
        *schema.columns, "broken_rules"
    )


def count_violations(spark: SparkSession, folder: str) -> DataFrame:
    """Count quarantined rows per tenant, table and violated rule."""
    violations = union_by_name(
        read_quarantine(spark, folder, schema).selectExpr(
            "tenant",
            f"{literal(schema.name)} AS table_name",
            "explode(broken_rules) AS rule",
        )
        for schema in FACT_TABLES
    )
    return violations.groupBy("tenant", "table_name", "rule").agg(
        *exprs("count(*) AS bad_rows")
    )


def _rule_conditions(schema: SourceSchema, settings: Settings) -> dict[str, str]:
    """Map each rule to the SQL predicate that flags a violation. A null result is not a violation."""
    rules = {"missing_date": f"{schema.date_column} IS NULL"}
    if schema.amount_column:
        rules["negative_amount"] = f"{schema.amount_column} < 0"
    if schema in _PRIMARY_KEYS:
        rules["conflicting_id"] = "conflicting"
    if schema is DEALS:
        rules["converted_before_created"] = "converted_at < created_at"
        rules["attended_unbooked"] = f"{lead_attended(settings)} AND NOT {LEAD_BOOKED}"
    if schema is APPOINTMENTS:
        rules["unknown_order"] = "dangling"
    if schema is AD_SPEND:
        rules["missing_id"] = "source_id IS NULL OR account_id IS NULL"
    return rules


def _apply_rules(tables: Tables, schema: SourceSchema, settings: Settings) -> DataFrame:
    """Return each distinct row with its violated rules, duplicate count and validation outcome."""
    df = tables[schema]
    if schema in _PRIMARY_KEYS:
        df = KeySet(_find_conflicting_ids(df, _PRIMARY_KEYS[schema])).mark(
            df, "conflicting"
        )
    if schema is APPOINTMENTS:
        df = KeySet(_find_orphan_order_ids(df, tables.sales_orders)).mark(
            df, "dangling"
        )
    rule_exprs = ", ".join(
        label((condition, rule))
        for rule, condition in _rule_conditions(schema, settings).items()
    )
    return (
        df.groupBy(*df.columns)
        .agg(*exprs("count(*) - 1 AS surplus"))
        .selectExpr(
            *schema.columns,
            f"array_compact(array({rule_exprs})) AS broken_rules",
            "surplus",
        )
        .selectExpr(
            "*", "if(size(broken_rules) = 0, 'accepted', 'quarantined') AS outcome"
        )
    )


def _find_conflicting_ids(df: DataFrame, key_columns: list[str]) -> DataFrame:
    """Return keys with multiple distinct rows, compared by 64-bit hash to reduce shuffle size."""
    # xxhash64 skips nulls, so also hash a null indicator for each column.
    fingerprint = f"xxhash64({', '.join(f'{c}, {c} IS NULL' for c in df.columns)})"
    return (
        df.selectExpr(*key_columns, f"{fingerprint} AS fingerprint")
        .groupBy(*key_columns)
        .agg(*exprs("min(fingerprint) <> max(fingerprint) AS conflicting"))
        .filter("conflicting")
        .select(*key_columns)
    )


def _find_orphan_order_ids(
    appointments: DataFrame, sales_orders: DataFrame
) -> DataFrame:
    """Return the order IDs referenced by appointments but missing from sales orders.

    This set is small, unlike the set of valid order IDs.
    """
    referenced_keys = appointments.filter("order_id IS NOT NULL").selectExpr(
        *ORDER_KEY, "false AS known"
    )
    return (
        union_by_name(
            [referenced_keys, sales_orders.selectExpr(*ORDER_KEY, "true AS known")]
        )
        .groupBy(*ORDER_KEY)
        .agg(*exprs("bool_or(known) AS known"))
        .filter("NOT known")
        .select(*ORDER_KEY)
    )


def _output_table(schema: SourceSchema) -> Table:
    return Table(schema.name, partition_by=("outcome",))
