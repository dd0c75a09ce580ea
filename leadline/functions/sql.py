"""SQL expression builders for literals, conditionals and aggregates."""

from collections.abc import Iterable, Mapping
from datetime import date, datetime
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql.functions import expr

Value = str | int | float | bool | Decimal | date | None


def literal(value: Value) -> str:
    """Quote a Python value for use in a Spark SQL expression."""
    match value:
        case None:
            return "NULL"
        case bool() | int():
            return str(value)
        case float():
            return f"{value!r}D"
        case Decimal():
            return f"{value}BD"
        case datetime():
            return f"TIMESTAMP_NTZ'{value.isoformat()}'"
        case date():
            return f"DATE'{value.isoformat()}'"
        case str():
            # Spark substitutes ${...} before parsing, even inside quotes.
            escaped = (
                value.replace("\\", "\\\\").replace("'", "\\'").replace("${", "$\\{")
            )
            return f"'{escaped}'"
    raise TypeError(f"cannot write {type(value).__name__} as a SQL literal")


def array_of(values: Iterable[Value]) -> str:
    """Build an array literal from the values."""
    return f"array({', '.join(map(literal, values))})"


def is_in(expression: str, values: Iterable[Value]) -> str:
    """Build an ``IN`` predicate over the values; null if the expression is null."""
    in_list = ", ".join(map(literal, values))
    return (
        f"({expression} IN ({in_list}))"
        if in_list
        else f"({expression} <> {expression})"
    )


def case_when(*branches: tuple[str, str], otherwise: str = "NULL") -> str:
    """Build a ``CASE`` expression from ``(condition, result)`` branches; the first match wins."""
    when_clauses = " ".join(
        f"WHEN {condition} THEN {result}" for condition, result in branches
    )
    return f"CASE {when_clauses} ELSE {otherwise} END" if branches else otherwise


def label(*branches: tuple[str, Value], otherwise: Value = None) -> str:
    """Build a ``CASE`` expression like ``case_when``, quoting each result as a literal."""
    quoted_branches = ((condition, literal(result)) for condition, result in branches)
    return case_when(*quoted_branches, otherwise=literal(otherwise))


def record(fields: Mapping[str, str]) -> str:
    """Build a ``named_struct`` from a mapping of field names to expressions."""
    struct_args = ", ".join(
        f"{literal(name)}, {expression}" for name, expression in fields.items()
    )
    return f"named_struct({struct_args})"


def explode_variants(variants: Iterable[Mapping[str, str]]) -> str:
    """Build a generator that explodes each row once per variant, adding the variant's columns."""
    return f"inline(array({', '.join(map(record, variants))}))"


def to_money(amount: str) -> str:
    """Cast an amount to the decimal type used for all monetary totals; null becomes zero."""
    return f"CAST(coalesce({amount}, 0) AS DECIMAL(28,2))"


def sums(*measures: str, where: str | None = None) -> list[str]:
    """Build a ``sum`` aggregate for each measure, aliased to its name and defaulting to zero.

    ``revenue`` is cast with ``to_money`` so its type stays the same across repeated aggregations.
    """
    aggs = []
    for measure in measures:
        sum_expr = f"sum({measure})" + (f" FILTER (WHERE {where})" if where else "")
        coalesced = (
            to_money(sum_expr) if measure == "revenue" else f"coalesce({sum_expr}, 0)"
        )
        aggs.append(f"{coalesced} AS {measure}")
    return aggs


def row_hash(columns: Iterable[str]) -> str:
    """Build a 64-bit hash of the column values and their null flags."""
    hash_args = ", ".join(f"{column}, {column} IS NULL" for column in columns)
    return f"xxhash64({hash_args})"


def checksum(columns: Iterable[str]) -> str:
    """Build an order-independent checksum aggregate: the sum of the row hashes, as a string."""
    return f"string(coalesce(sum(CAST({row_hash(columns)} AS DECIMAL(28,0))), 0))"


def exprs(*expressions: str) -> list[Column]:
    """Convert SQL expressions to ``Column`` objects for ``groupBy`` and ``agg``."""
    return [expr(expression) for expression in expressions]
