"""Skew detection: find hot keys with too many rows for a single task."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from leadline.session import get_shuffle_partitions

_MIN_SHARES = 256
_BUCKETS_PER_SHARE = 4


def share_count(rows: DataFrame) -> int:
    """Return the number of equal logical splits (shares): at least two per shuffle partition."""
    return max(2 * get_shuffle_partitions(rows.sparkSession), _MIN_SHARES)


class KeyHistogram:
    """Histogram of rows per key hash bucket, measured in shares (equal fractions of the table).

    Counting buckets rather than keys keeps the histogram small regardless of key cardinality, and
    costs one scan of the key columns with minimal shuffle. Counts are exact rather than sampled,
    so the result is deterministic across uses and retries.
    """

    def __init__(self, rows: DataFrame, keys: Sequence[str]) -> None:
        self.shares = share_count(rows)
        self._bucket = (
            f"pmod(hash({', '.join(keys)}), {_BUCKETS_PER_SHARE * self.shares})"
        )
        bucket_sizes = "map_from_entries(collect_list(struct(bucket, `count`)))"
        bucket_shares = (
            f"transform_values(sizes, (bucket, size) -> size * {self.shares} div total)"
        )
        self._crowded = (
            rows.selectExpr(f"{self._bucket} AS bucket")
            .groupBy("bucket")
            .count()
            .selectExpr(f"{bucket_sizes} AS sizes", "sum(`count`) AS total")
            .selectExpr(f"map_filter({bucket_shares}, (bucket, shares) -> shares > 1)")
            .scalar()
        )

    def with_shares(self, rows: DataFrame) -> DataFrame:
        """Add ``_shares``: the number of shares in the row's key bucket, or 1 if not skewed."""
        shares_expr = (
            f"coalesce(try_element_at(_crowded, {self._bucket}), 1) AS _shares"
        )
        return rows.withColumn("_crowded", self._crowded).selectExpr(
            "* EXCEPT (_crowded)", shares_expr
        )
