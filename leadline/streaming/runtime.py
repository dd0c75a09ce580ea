"""Shared runtime for streaming jobs: file ingestion, checkpoints and exactly-once commits.

Late data is never dropped, so there are no watermarks. Spark keeps small aggregates in RocksDB.
State that grows with the input is stored in tables clustered by key, so that a batch reads only the
pages it needs. Batch size is bounded by ``files_per_batch``.
"""

import threading
from abc import ABC, abstractmethod
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from datetime import date
from typing import ClassVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from leadline.functions.sql import literal
from leadline.operators.joins import KeySet
from leadline.periods import Period
from leadline.session import SHUFFLE_PARTITIONS, get_shuffle_partitions
from leadline.settings import DEFAULTS, Settings
from leadline.sources.schemas import SourceSchema
from leadline.sources.tables import Tables
from leadline.storage.clustering import Clustering
from leadline.storage.store import TableStore, Table
from leadline.streaming.arrivals import ParquetInbox

_STATE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
_QUERY_START_LOCK = threading.Lock()


class StreamJob(ABC):
    """Base class for jobs that stream Parquet files from ``<inbox>/<table>/``.

    ``folder`` holds the checkpoint and the result; a new job on the same folder resumes where the
    previous one stopped. ``static_tables`` supplies the non-streaming tables, if the job needs any.

    Commits are idempotent: each batch's changes are committed with its batch ID, so a batch that
    Spark replays after a restart is not applied twice. A file with a missing or mistyped declared
    column fails its batch before anything is committed.
    """

    streamed: ClassVar[tuple[SourceSchema, ...]]
    output_mode: ClassVar[str] = "update"
    result: Table

    def __init__(
        self,
        spark: SparkSession,
        inbox: str,
        folder: str,
        settings: Settings = DEFAULTS,
        static_tables: Tables | None = None,
        files_per_batch: int = 1000,
    ) -> None:
        self.spark = spark
        self.folder = folder
        self.settings = settings
        self._fixed = static_tables
        self._arrivals = ParquetInbox(spark, inbox, self.streamed, files_per_batch)
        self.arriving = Tables(self._arrivals.rows, settings)

    @property
    def fixed(self) -> Tables:
        """The static (non-streaming) tables."""
        if self._fixed is None:
            raise ValueError(
                f"{type(self).__name__} also needs tables that do not stream"
            )
        return self._fixed

    def start(self, interval: str | None = None) -> StreamingQuery:
        """Start the query, polling for new files every ``interval``, such as ``"1 minute"``.

        Without an interval, the query processes the available files and stops.
        """
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        store = self.store()
        previous_metadata = dict(store.notes)
        self.prepare(store)
        if store.notes != previous_metadata:
            store.commit()
        stream = self._arrivals.with_files(self.changes())
        writer = stream.writeStream.outputMode(self.output_mode).foreachBatch(
            self._commit
        )
        writer = writer.option("checkpointLocation", f"{self.folder}/checkpoint")
        defaults = {
            **_STATE_DEFAULTS,
            SHUFFLE_PARTITIONS: str(get_shuffle_partitions(self.spark)),
        }
        with _session_defaults(self.spark, defaults):
            return writer.trigger(**trigger).start()

    def catch_up(self) -> None:
        """Process all available files, then stop."""
        self.start().awaitTermination()

    @abstractmethod
    def changes(self) -> DataFrame:
        """Return the streaming DataFrame whose micro-batches are passed to ``apply``."""

    def prepare(self, store: TableStore) -> None:
        """Stage the table changes and metadata required before the next batch."""
        store.pin(layout=self.settings.layout)

    def apply(self, store: TableStore, batch: DataFrame) -> None:
        """Stage a batch's changes. By default, upsert its rows into the result table by key."""
        store.merge(self.result, batch)

    def read(self) -> DataFrame:
        """Return the result as of the last committed batch."""
        return self.held(self.store(), self.result)

    def held(
        self, store: TableStore, table: Table, keys: DataFrame | None = None
    ) -> DataFrame:
        """Read a stored table, optionally filtered by ``keys``; empty before its first write."""
        if not store.has(table):
            return self.spark.createDataFrame([], table.schema).limit(0)
        return store.read(table, None if keys is None else KeySet(keys))

    def by_id(self, column: str) -> Clustering:
        """Return the clustering for a stored table that batches look up by tenant and ID."""
        return Clustering.by_id(column, self.settings.layout)

    def store(self) -> TableStore:
        """Open the latest version of the job's table store."""
        return TableStore(self.spark, f"{self.folder}/result")

    def _commit(self, batch: DataFrame, batch_id: int) -> None:
        store = self.store()
        if batch_id <= store.notes.get("batch", -1):
            # An already committed batch must still run so its stateful operators save their state.
            batch.write.format("noop").mode("append").save()
            return
        batch.persist()
        try:
            self.apply(store, self._arrivals.checked(batch))
        finally:
            batch.unpersist()
        store.commit(batch=batch_id)


class RunDateJob(StreamJob):
    """Base class for jobs whose reporting period rolls forward with the run date.

    The result is stored by ``day``, from the start of the period onward. Days after the run date
    are stored but hidden. Resuming with a later run date exposes the days that are now in the
    period and deletes the expired ones.
    """

    output_mode = "append"

    @abstractmethod
    def period(self) -> Period:
        """Return the reporting period for the job's settings."""

    def prepare(self, store: TableStore) -> None:
        super().prepare(store)
        start = self.period().start
        end = self.period().end
        stored_start = store.notes.get("start", start.isoformat())
        if stored_start > start.isoformat():
            raise ValueError(
                f"{self.folder} no longer holds the days before {stored_start}"
            )
        if stored_start < start.isoformat() and store.has(self.result):
            expired = store.read(self.result).filter(f"day < {literal(start)}")
            store.merge(self.result, expired.limit(0), removed=expired)
        store.notes.update(start=start.isoformat(), end=end.isoformat())

    def stored_period(self) -> Period:
        """Return the period saved when the job last started, falling back to ``period()``."""
        metadata = self.store().notes
        if "start" not in metadata:
            return self.period()
        return Period(
            date.fromisoformat(metadata["start"]), date.fromisoformat(metadata["end"])
        )

    def read(self) -> DataFrame:
        return super().read().filter(self.stored_period().contains("day"))

    def add_to_result(self, store: TableStore, deltas: DataFrame) -> None:
        """Add deltas, which may be negative, to the stored measures with the same keys.

        This can leave multiple rows per key, so use it only in jobs whose ``read`` sums them.
        """
        store.accumulate(self.result, deltas)


@contextmanager
def _session_defaults(
    spark: SparkSession, defaults: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply defaults for unset session configs, so a starting query inherits them."""
    with _QUERY_START_LOCK:
        unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
        for key in unset_keys:
            spark.conf.set(key, defaults[key])
        try:
            yield
        finally:
            for key in unset_keys:
                spark.conf.unset(key)
