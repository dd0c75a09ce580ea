"""Apply the deal change data capture (CDC) feed, on read or by upserting into a stored table."""

from collections.abc import Callable
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession

from leadline.crm import DEAL_KEY
from leadline.functions.sql import array_of, exprs, literal
from leadline.operators.bloom import BloomFilter, is_worth_filtering
from leadline.operators.joins import KeySet
from leadline.session import checkpoint
from leadline.settings import StorageLayout
from leadline.sources.schemas import DEAL_UPDATES, DEALS
from leadline.storage.clustering import Clustering
from leadline.storage.store import TableStore, Table

# Orders a deal's updates: the greater version is the newer one.
VERSION = "struct(updated_at, update_id)"


def deduplicate_deals(deals: DataFrame) -> DataFrame:
    """Return one row per deal, keeping the one furthest along the funnel.

    The rows have no version to order them by. For large tables, only the keys and the rows of
    possible duplicates are shuffled.
    """
    progress_columns = "converted_at", "customer_appointment_date"
    if not is_worth_filtering(deals):
        return _max_row_per_deal(deals, *progress_columns)
    key_hash = f"xxhash64({', '.join(DEAL_KEY)})"
    key_counts = (
        deals.selectExpr(f"{key_hash} AS key").repartition("key").groupBy("key").count()
    )
    duplicate_keys = checkpoint(key_counts.filter("`count` > 1").select("key"))
    maybe_duplicate = BloomFilter(
        duplicate_keys, ["key"], duplicate_keys.count()
    ).may_hold(key_hash)
    return _max_row_per_deal(
        deals.filter(maybe_duplicate), *progress_columns
    ).unionByName(deals.filter(~maybe_duplicate))


def get_latest_updates(updates: DataFrame) -> DataFrame:
    """Return the latest update for each deal, including deletes."""
    return _max_row_per_deal(updates, "updated_at", "update_id")


def apply_updates(
    deals: DataFrame,
    updates: DataFrame,
    transform: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> DataFrame:
    """Replace all rows of each updated deal with its latest state, dropping deleted deals.

    ``transform`` is a row-wise filter and projection that must preserve the deal key. It is
    applied before the join, so only the data the caller needs is shuffled.
    """
    unchanged = KeySet(updates.select(*DEAL_KEY)).drop(transform(deals))
    changed = (
        get_latest_updates(updates).filter("NOT deleted").selectExpr(*DEALS.columns)
    )
    return transform(changed).unionByName(unchanged)


def split_into_batches(updates: DataFrame, num_batches: int) -> list[DataFrame]:
    """Split the updates by time range into batches of roughly equal size, oldest first."""
    quantiles = array_of(i / num_batches for i in range(num_batches))
    start_times = (
        updates.selectExpr(f"approx_percentile(updated_at, {quantiles})").first()[0]
        or []
    )
    cutoffs = [
        f"updated_at < {literal(start)}" for start in sorted(set(start_times))[1:]
    ]
    return [
        updates.filter(f"{before_end} AND NOT {before_start}")
        for before_start, before_end in pairwise(["false", *cutoffs, "true"])
    ]


class CurrentDeals:
    """A stored table with one row per deal, maintained by upserting batches of updates.

    Each row records the version that produced it, and deleted deals are kept as tombstones.
    Merges are therefore idempotent and order-independent: an older update never overwrites a
    newer one. The table is clustered by key, so a batch reads only the pages around its keys.
    """

    def __init__(
        self, spark: SparkSession, folder: str, layout: StorageLayout = StorageLayout()
    ) -> None:
        self._spark = spark
        self._folder = folder
        self._layout = layout
        self._table = Table(
            "current_deals",
            key=tuple(DEAL_KEY),
            schema=DEAL_UPDATES.ddl,
            clustering=Clustering.by_id("deal_id", layout),
        )

    def load(self, deals: DataFrame) -> None:
        """Initialize the table from the deduplicated deals, unless it already exists."""
        store = self._store_to_write()
        if store.has(self._table):
            return
        store.replace(self._table, deduplicate_deals(deals))
        store.commit()

    def merge(self, updates: DataFrame) -> None:
        """Upsert each deal's latest update if it is newer than the stored version."""
        store = self._store_to_write()
        stored = store.read(self._table, KeySet(updates.select(*DEAL_KEY)))
        stored_versions = stored.filter("update_id IS NOT NULL").selectExpr(
            *DEAL_KEY, f"{VERSION} AS held"
        )
        newer_updates = (
            get_latest_updates(updates)
            .join(stored_versions, DEAL_KEY, "left")
            .filter(f"held IS NULL OR {VERSION} > held")
        )
        store.merge(self._table, newer_updates.drop("held"))
        store.commit()

    def read(self) -> DataFrame:
        """Return the current deals, excluding tombstones."""
        stored = TableStore(self._spark, self._folder).read(self._table)
        return stored.filter("deleted IS NOT TRUE").selectExpr(*DEALS.columns)

    def _store_to_write(self) -> TableStore:
        store = TableStore(self._spark, self._folder)
        store.pin(layout=self._layout)
        return store


def _max_row_per_deal(df: DataFrame, *order_by: str) -> DataFrame:
    """Return each deal's maximum row by ``order_by``, breaking ties on the remaining columns."""
    tiebreakers = [
        column for column in df.columns if column not in (*DEAL_KEY, *order_by)
    ]
    # This is a sort-based aggregation, which is much faster with deal_id as the leading key.
    return (
        df.groupBy("deal_id", "tenant")
        .agg(*exprs(f"max(struct({', '.join([*order_by, *tiebreakers])})) AS greatest"))
        .selectExpr(*DEAL_KEY, "greatest.*")
        .selectExpr(*df.columns)
    )
