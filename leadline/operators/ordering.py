"""Ordered calculations over groups too large for one task.

A window function sorts each group in a single task. These operators range-partition the rows
instead, so that a large group spans many partitions (slices), and then combine the results using
one summary row per group and slice. Group columns must not be null.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import expr, last

from leadline.functions.sql import exprs
from leadline.operators.skew import KeyHistogram
from leadline.session import checkpoint, get_shuffle_partitions

SortOrder = Sequence[Column | str]

_PRECEDING_ROWS_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"


def range_partition_sorted(
    df: DataFrame, order_by: SortOrder, num_partitions: int | None = None
) -> DataFrame:
    """Sort rows into balanced range partitions, splitting ties across partitions if needed."""
    partition_args = [num_partitions] if num_partitions else []
    return (
        df.selectExpr("*", "spark_partition_id() AS _origin")
        .repartitionByRange(*partition_args, *order_by, "_origin")
        .drop("_origin")
        .sortWithinPartitions(*order_by)
    )


def with_row_numbers(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: SortOrder,
    greatest: str | None = None,
    position_type: str = "INT",
) -> DataFrame:
    """Add ``position``, the 1-based row number within each group. Ties get distinct numbers.

    If ``greatest`` names a column, its maximum over the group is added as ``greatest``.
    """
    sliced_df = _sort_into_slices(df, group_cols, order_by)
    partition_by = f"PARTITION BY {', '.join(group_cols)}"
    slice_aggs = ["count(*) AS _size", "min(_row) AS _first"]
    window_exprs = [
        f"sum(_size) OVER ({partition_by} ORDER BY _slice) - _size - _first + 1 AS _shift"
    ]
    if greatest:
        slice_aggs.append(f"max({greatest}) AS _greatest")
        window_exprs.append(f"max(_greatest) OVER ({partition_by}) AS greatest")
    keys = [*group_cols, "_slice"]
    summary_df = (
        sliced_df.groupBy(*keys)
        .agg(*exprs(*slice_aggs))
        .selectExpr(*keys, *window_exprs)
    )
    return sliced_df.join(summary_df, keys).selectExpr(
        "* EXCEPT (_slice, _row, _shift)",
        f"CAST(_row + _shift AS {position_type}) AS position",
    )


def forward_fill(
    df: DataFrame, group_cols: Sequence[str], order_by: SortOrder, column: str
) -> DataFrame:
    """Add ``previous``: the last non-null value of the column in the group's preceding rows.

    Only skewed groups are range-partitioned. The rest, usually nearly all, use a regular window.
    """
    sized_df = KeyHistogram(df, group_cols).with_shares(df)
    small_df, skewed_df = (
        sized_df.filter(cond).drop("_shares") for cond in ("_shares = 1", "_shares > 1")
    )
    sliced_df = _sort_into_slices(
        skewed_df, group_cols, order_by, get_shuffle_partitions(df.sparkSession)
    )
    return small_df.withColumn(
        "previous", _last_non_null_before(column, group_cols, order_by)
    ).unionByName(_forward_fill_across_slices(sliced_df, group_cols, column))


def as_of_join(
    left_df: DataFrame,
    history_df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    column: str,
) -> DataFrame:
    """Add to each left row the latest history value of ``column`` for its key as of ``time_col``.

    The match is inclusive, and ties between history rows resolve to the greatest value. Both sides
    are unioned and sorted once, which avoids row explosion when a key has many rows on both sides.
    """
    combined_df = history_df.selectExpr(
        *keys, time_col, column, "false AS _probe"
    ).unionByName(left_df.selectExpr("*", "true AS _probe"), allowMissingColumns=True)
    return (
        forward_fill(combined_df, keys, [time_col, "_probe", column], column)
        .filter("_probe")
        .selectExpr(*left_df.columns, f"previous AS {column}")
    )


def _sort_into_slices(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: SortOrder,
    num_slices: int | None = None,
) -> DataFrame:
    """Sort the rows, adding ``_slice`` (the partition ID) and ``_row`` (consecutive within it).

    Range bounds are sampled, so the checkpoint is required for all consumers and retries to see
    the same slices.
    """
    numbered_df = range_partition_sorted(
        df, [*_hash_prefixed_order(group_cols), *order_by], num_slices
    ).selectExpr(
        "*", "spark_partition_id() AS _slice", "monotonically_increasing_id() AS _row"
    )
    return checkpoint(numbered_df)


def _forward_fill_across_slices(
    sliced_df: DataFrame, group_cols: Sequence[str], column: str
) -> DataFrame:
    keys = [*group_cols, "_slice"]
    carryover_df = (
        sliced_df.groupBy(*keys)
        .agg(
            *exprs(
                f"max_by({column}, _row) FILTER (WHERE {column} IS NOT NULL) AS _last"
            )
        )
        .select(
            *keys,
            _last_non_null_before("_last", group_cols, ["_slice"]).alias("_inherited"),
        )
    )
    last_in_slice = f"last({column}, true) OVER (PARTITION BY {', '.join(keys)} ORDER BY _row {_PRECEDING_ROWS_FRAME})"
    return sliced_df.join(carryover_df, keys).selectExpr(
        "* EXCEPT (_slice, _row, _inherited)",
        f"coalesce({last_in_slice}, _inherited) AS previous",
    )


def _last_non_null_before(
    column: str, group_cols: Sequence[str], order_by: SortOrder
) -> Column:
    window = Window.partitionBy(*_hash_prefixed_order(group_cols)).orderBy(*order_by)
    return last(column, ignorenulls=True).over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )


def _hash_prefixed_order(group_cols: Sequence[str]) -> SortOrder:
    """Prefix the group columns with their hash, so most sort comparisons stop at the first key."""
    return [expr(f"hash({', '.join(group_cols)})"), *group_cols]
