"""Deal history as a type 2 slowly changing dimension (SCD2), maintained from the change feed."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc

from leadline.crm import DEAL_KEY
from leadline.functions.sql import exprs, literal
from leadline.operators.joins import KeySet
from leadline.operators.ordering import forward_fill, with_row_numbers
from leadline.operators.rows import union_by_name
from leadline.session import checkpoint
from leadline.settings import StorageLayout
from leadline.sources.changes import deduplicate_deals
from leadline.sources.schemas import DEALS
from leadline.storage.clustering import Clustering
from leadline.storage.store import TableStore, Table

# ``moment`` is the event time in epoch microseconds. The initial snapshot sorts before all updates.
_MIN_MOMENT = -(1 << 62)
_EPOCH = literal(datetime(1970, 1, 1))
_EVENT_KEY = (*DEAL_KEY, "moment")
_VALUE_COLUMNS = [column for column in DEALS.columns if column not in DEAL_KEY]
_EVENT_COLUMNS = ["update_id", "valid_from", "deleted", *_VALUE_COLUMNS]
_SCHEMA = f"""{DEALS.ddl}, moment BIGINT, deleted BOOLEAN, version INT, update_id BIGINT,
    valid_from TIMESTAMP_NTZ, valid_to TIMESTAMP_NTZ"""


class DealHistory:
    """A stored SCD2 table of deal versions. Each merge reads only the deals in its batch.

    No-op updates and deletes do not create a version. They are still stored, with a null
    ``version``, because a late-arriving update may precede them and make them effective. Merges
    are therefore idempotent and order-independent.
    """

    def __init__(
        self, spark: SparkSession, folder: str, layout: StorageLayout = StorageLayout()
    ) -> None:
        self._spark = spark
        self._folder = folder
        self._layout = layout
        clustering = Clustering.by_id("deal_id", layout)
        self._table = Table(
            "deal_events", key=_EVENT_KEY, schema=_SCHEMA, clustering=clustering
        )

    def load(self, deals: DataFrame) -> None:
        """Initialize the history from the deduplicated deals, unless the table already exists."""
        store = self._store_to_write()
        if not store.has(self._table):
            initial_columns = [
                f"{_MIN_MOMENT} AS moment",
                "false AS deleted",
                "1 AS version",
            ]
            store.replace(
                self._table, deduplicate_deals(deals).selectExpr("*", *initial_columns)
            )
            store.commit()

    def merge(self, updates: DataFrame) -> None:
        """Recompute the updated deals' versions in event-time order and upsert the changed events."""
        store = self._store_to_write()
        stored = checkpoint(store.read(self._table, KeySet(updates.select(*DEAL_KEY))))
        incoming = updates.withColumnRenamed("updated_at", "valid_from").selectExpr(
            "*", f"timestampdiff(MICROSECOND, {_EPOCH}, valid_from) AS moment"
        )
        events = _with_versions(_deduplicate_events(union_by_name([stored, incoming])))
        store.merge(self._table, events.select(*stored.columns).exceptAll(stored))
        store.commit()

    def read(self) -> DataFrame:
        """Return one row per version, numbered from 1 and valid over ``[valid_from, valid_to)``.

        Versions from the initial snapshot have a null ``valid_from`` and ``update_id``. Current
        versions have a null ``valid_to``.
        """
        versions = (
            TableStore(self._spark, self._folder)
            .read(self._table)
            .filter("version IS NOT NULL")
        )
        return versions.select(
            *DEALS.columns, "version", "update_id", "valid_from", "valid_to"
        )

    def deals_at(self, as_of: datetime) -> DataFrame:
        """Return a point-in-time snapshot of the deals, including updates made exactly at ``as_of``."""
        has_started = f"valid_from IS NULL OR valid_from <= {literal(as_of)}"
        not_expired = f"valid_to IS NULL OR valid_to > {literal(as_of)}"
        return (
            self.read().filter(has_started).filter(not_expired).select(*DEALS.columns)
        )

    def _store_to_write(self) -> TableStore:
        store = TableStore(self._spark, self._folder)
        store.pin(layout=self._layout)
        return store


def _deduplicate_events(events: DataFrame) -> DataFrame:
    """Keep the event with the highest ``update_id`` for each deal and timestamp."""
    latest_event = f"max(struct({', '.join(_EVENT_COLUMNS)})) AS last"
    grouped = events.groupBy("deal_id", "tenant", "moment").agg(*exprs(latest_event))
    return checkpoint(grouped.selectExpr(*_EVENT_KEY, "last.*"))


def _with_versions(events: DataFrame) -> DataFrame:
    """Add ``version`` and ``valid_to``. Skewed deals with many events are split across tasks."""
    state_expr = f"struct(if(deleted, NULL, struct({', '.join(_VALUE_COLUMNS)})) AS deal) AS state"
    with_previous = forward_fill(
        events.selectExpr("*", state_expr), DEAL_KEY, ["moment"], "state"
    )
    effect_expr = "if(state.deal <=> previous.deal, NULL, struct(valid_from)) AS effect"
    flagged = checkpoint(with_previous.selectExpr(*events.columns, effect_expr))
    state_changes = flagged.filter("effect IS NOT NULL")
    with_next = forward_fill(
        state_changes, DEAL_KEY, [desc("moment")], "effect"
    ).filter("NOT deleted")
    intervals = with_next.selectExpr(*events.columns, "previous.valid_from AS valid_to")
    versions = with_row_numbers(intervals, DEAL_KEY, ["moment"]).withColumnRenamed(
        "position", "version"
    )
    return union_by_name([versions, flagged.filter("effect IS NULL OR deleted")])
