"""Skew-resistant joins.

The salt is always the first join key. Spark's sort compares a prefix of the first key before
comparing whole rows, which does not help if that key is the low-cardinality tenant column.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from leadline.functions.sql import exprs
from leadline.operators.bloom import MAX_USEFUL_KEYS, BloomFilter
from leadline.operators.skew import KeyHistogram, share_count
from leadline.session import checkpoint

BROADCAST_ROW_LIMIT = 1_000_000


def broadcast_if_small(
    rows: DataFrame, row_limit: int = BROADCAST_ROW_LIMIT
) -> DataFrame:
    """Add a broadcast hint to a narrow table if it has at most ``row_limit`` rows.

    Larger tables are returned unchanged and use a shuffle join. The count triggers a Spark job,
    so use this on stored or checkpointed tables.
    """
    return broadcast(rows) if rows.count() <= row_limit else rows


class KeySet:
    """A set of distinct keys, held in ``rows``, for filtering much larger tables.

    Spark would shuffle the large table before finding out that the key set is small, so the keys
    are counted up front and broadcast if they are within ``row_limit``. Above the limit, only the
    rows that may match are shuffled, using a salted join.
    """

    def __init__(self, keys: DataFrame, row_limit: int = BROADCAST_ROW_LIMIT) -> None:
        self.rows = checkpoint(keys.distinct())
        self.size = self.rows.count()
        self._row_limit = row_limit

    def keep(self, rows: DataFrame) -> DataFrame:
        """Return the rows whose key is in the set (left semi join)."""
        return self._join(rows, self.rows, "left_semi")

    def drop(self, rows: DataFrame) -> DataFrame:
        """Return the rows whose key is not in the set (left anti join)."""
        return self._join(rows, self.rows, "left_anti")

    def mark(self, rows: DataFrame, flag_col: str) -> DataFrame:
        """Add a boolean column indicating whether each row's key is in the set."""
        flagged_keys = self.rows.selectExpr("*", f"true AS {flag_col}")
        return self._join(rows, flagged_keys, "left").fillna({flag_col: False})

    def _join(self, rows: DataFrame, table: DataFrame, how: str) -> DataFrame:
        if self.size <= self._row_limit:
            return rows.join(broadcast(table), self.rows.columns, how)
        return _bloom_filtered_join(
            lookup, rows, table, self.rows.columns, how, self.size
        )


def sparse_join(
    rows: DataFrame, table: DataFrame, keys: list[str], how: str
) -> DataFrame:
    """Join wide rows to a narrow, stored table that most of them do not match.

    The table is broadcast if it is within the broadcast limit. Otherwise only the rows that may
    match are shuffled, at the cost of a second scan if the join also returns unmatched rows.
    """
    table_size = table.count()
    if table_size <= BROADCAST_ROW_LIMIT:
        return rows.join(broadcast(table), keys, how)
    return _bloom_filtered_join(type(rows).join, rows, table, keys, how, table_size)


def lookup(
    facts: DataFrame, table: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join facts, whose keys may be heavily skewed, to a lookup table with few rows per key.

    Hot keys are salted in proportion to their row count, and only the lookup rows that they can
    match are replicated, so the table grows by a small fraction regardless of skew. Facts with a
    null key cannot match, so they are salted without any replication.

    The salt depends only on a row's values and its input partition, so it is deterministic across
    task retries. Filter the facts and select their columns first: Spark cannot push predicates or
    projections below the salt.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(f"a {how} join would return replicated table rows")
    keys_not_null = " AND ".join(f"{key} IS NOT NULL" for key in keys)
    histogram = KeyHistogram(facts.filter(keys_not_null), keys)
    base_salt = f"bigint(hash({', '.join(keys)}))"
    row_hash = f"xxhash64(spark_partition_id(), {', '.join(facts.columns)})"
    salt = f"{base_salt} + pmod({row_hash}, if({keys_not_null}, _shares, {histogram.shares}))"
    salted_df = histogram.with_shares(facts).selectExpr(
        "* EXCEPT (_shares)", f"{salt} AS _salt"
    )
    exploded_salts = (
        f"explode(sequence({base_salt}, {base_salt} + _shares - 1)) AS _salt"
    )
    replicated_df = histogram.with_shares(table).selectExpr(
        "* EXCEPT (_shares)", exploded_salts
    )
    return salted_df.join(replicated_df, ["_salt", *keys], how).drop("_salt")


def with_group_totals(
    rows: DataFrame, keys: Sequence[str], salt_expr: str, *aggregates: str
) -> DataFrame:
    """Add group aggregates to each row, like a window but without holding a group in one task.

    ``salt_expr`` is an expression that distinguishes rows within a group. Each group's aggregates
    are replicated only for the salts that its rows use. Keys must not be null. The input is
    evaluated twice, so checkpoint it if it is expensive to compute.
    """
    salted_df = rows.selectExpr(
        "*", f"pmod(xxhash64({salt_expr}), {share_count(rows)}) AS _salt"
    )
    totals_df = (
        salted_df.groupBy(*keys)
        .agg(*exprs(*aggregates, "collect_set(_salt) AS _salts"))
        .selectExpr("* EXCEPT (_salts)", "explode(_salts) AS _salt")
    )
    return salted_df.join(totals_df, ["_salt", *keys]).drop("_salt")


def _bloom_filtered_join(
    join_fn: Callable,
    rows: DataFrame,
    table: DataFrame,
    keys: list[str],
    how: str,
    table_size: int,
) -> DataFrame:
    """Prefilter the join with a Bloom filter on the table's keys, unless it would be saturated."""
    if table_size > MAX_USEFUL_KEYS:
        return join_fn(rows, table, keys, how)
    might_match = BloomFilter(table, keys, table_size, keys_per_cell=2).may_hold()
    joined_df = join_fn(rows.filter(might_match), table, keys, how)
    if how in ("inner", "left_semi"):
        return joined_df
    return joined_df.unionByName(rows.filter(~might_match), allowMissingColumns=True)
