"""Helpers for filtering, unioning and repeating rows."""

from collections.abc import Collection, Iterable
from functools import reduce

from pyspark.sql import DataFrame

from leadline.functions.sql import is_in
from leadline.session import get_shuffle_partitions

_COPIES_PER_CHUNK = 10_000


def filter_by_values(
    df: DataFrame, **filters: str | Collection[str] | None
) -> DataFrame:
    """Filter each named column by a value or collection of values; ``None`` skips that filter."""
    for column, allowed in filters.items():
        if allowed is not None:
            df = df.filter(
                is_in(column, [allowed] if isinstance(allowed, str) else allowed)
            )
    return df


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union the DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def repeat_rows(df: DataFrame, count_col: str) -> DataFrame:
    """Repeat each row by its positive count in ``count_col``, and drop that column.

    Large counts are split into chunks that separate tasks expand, and duplicate rows are spread
    across partitions.
    """
    columns = [column for column in df.columns if column != count_col]
    return (
        df.selectExpr(
            "*", f"explode(sequence(0L, {count_col} - 1, {_COPIES_PER_CHUNK})) AS _done"
        )
        .selectExpr("*", "spark_partition_id() AS _origin")
        .repartition(
            get_shuffle_partitions(df.sparkSession), *columns, "_done", "_origin"
        )
        .selectExpr(
            *columns, f"int(least({count_col} - _done, {_COPIES_PER_CHUNK})) AS _chunk"
        )
        .selectExpr(*columns, "explode(array_repeat(true, _chunk)) AS _copy")
        .drop("_copy")
    )
