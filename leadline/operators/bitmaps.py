"""Exact distinct counts of integer IDs using bitmaps.

For two distinct counts in one aggregation, Spark expands every row into three and shuffles one row
per ID. Here each group's IDs are stored as bits of 64-bit words, which are merged before the
shuffle. Spark's built-in bitmaps take 4 KB each, which is wasteful for the few IDs that one person
and month have within a bitmap's range.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from leadline.functions.sql import exprs


def count_distinct_per_word(
    df: DataFrame, keys: Sequence[str], id_column: str, alias: str, *aggregates: str
) -> DataFrame:
    """Count distinct IDs per key and 64-ID range as ``alias``, along with any other aggregates.

    Summing a key's counts gives its distinct count. Negative IDs are counted and nulls are ignored.
    """
    word = f"bit_or(shiftleft(1L, int({id_column} & 63)))"
    return (
        df.groupBy(*keys, *exprs(f"shiftright({id_column}, 6) AS _run"))
        .agg(*exprs(f"bigint(bit_count({word})) AS {alias}", *aggregates))
        .drop("_run")
    )
