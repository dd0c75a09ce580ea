"""Source row factories with sensible defaults. Dates are written "07-01" and timestamps "07-01 09:00", in 2026."""

from collections.abc import Iterable
from datetime import date, datetime
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

from leadline.sources.schemas import SOURCE_TABLES, SourceSchema

TENANT = "main"

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "string": pa.string(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    "decimal(18,2)": pa.decimal128(18, 2),
}


def at(text: str) -> datetime:
    return datetime.fromisoformat(f"2026-{text}")


def day(text: str) -> date:
    return at(text).date()


def deal(
    deal_id=1,
    created="07-01",
    *,
    booked=None,
    status=None,
    sold=None,
    price=None,
    **other,
):
    return {
        "tenant": TENANT,
        "deal_id": deal_id,
        "customer_id": deal_id,
        "created_at": created,
        "customer_appointment_date": booked,
        "customer_appointment_status_id": status,
        "converted_at": sold,
        "total_price": price,
        **other,
    }


def update(update_id, changed_deal, updated="07-25", deleted=False):
    return {
        "update_id": update_id,
        "updated_at": updated,
        "deleted": deleted,
        **changed_deal,
    }


def visit(
    customer_id=1, start="07-01 09:00", service="Avaliação Lentes", status=5, **other
):
    return {
        "tenant": TENANT,
        "customer_id": customer_id,
        "start_date": start,
        "service_name": service,
        "service_budget": True,
        "status_id": status,
        **other,
    }


def order(order_id=1, created="07-01", price=100, seller="Ana", **other):
    return {
        "tenant": TENANT,
        "order_id": order_id,
        "customer_id": order_id,
        "created_at": created,
        "seller_name": seller,
        "status": "PAID",
        "total_price": price,
        **other,
    }


def spend(source_id="a", on="07-01", amount=100, chats=None, **other):
    return {
        "tenant": TENANT,
        "source_id": source_id,
        "account_id": "1",
        "date": on,
        "total_spent": amount,
        "started_messages": chats,
        **other,
    }


def account(account_id="1", calibrated=True, tenant=TENANT):
    return {
        "account_id": account_id,
        "tenant": tenant,
        "account_name": f"Conta {account_id}",
        "calibrated": calibrated,
    }


def write_table(path: Path, schema: SourceSchema, rows: Iterable[dict]) -> None:
    arrow_schema = pa.schema(
        (name, _ARROW_TYPES[dtype]) for name, dtype in schema.columns.items()
    )
    typed_rows = [
        {
            name: _convert_value(value, schema.columns[name])
            for name, value in row.items()
        }
        for row in rows
    ]
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(typed_rows, arrow_schema), path)


def write_source(source_dir: Path, **tables: Iterable[dict]) -> str:
    for schema in SOURCE_TABLES:
        write_table(
            source_dir / f"{schema.name}.parquet", schema, tables.pop(schema.name, [])
        )
    assert not tables, f"unknown tables: {list(tables)}"
    return str(source_dir)


def values(rows: DataFrame, *columns: str) -> list:
    """Collect the rows as sorted tuples (nulls first), or as sorted scalars if one column is given."""
    collected_rows = (rows.selectExpr(*columns) if columns else rows).collect()
    sorted_rows = sorted(
        map(tuple, collected_rows), key=lambda row: [(v is not None, v) for v in row]
    )
    return [row[0] for row in sorted_rows] if len(columns) == 1 else sorted_rows


def _convert_value(value, dtype: str):
    if value is None or isinstance(value, date):
        return value
    converters = {
        "timestamp_ntz": at,
        "date": day,
        "decimal(18,2)": lambda v: Decimal(str(v)),
    }
    return converters[dtype](value) if dtype in converters else value
