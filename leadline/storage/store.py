"""A versioned table store with atomic multi-table commits.

Overwriting in place exposes partial writes to readers and loses the old data if the job fails.
Instead, every write goes to a new directory, and a small commit file lists each table's paths::

    <root>/_commits/0000000007.json
    <root>/<table>/write=0000000012-<id>/[tenant=.../]part-*.parquet

Committed data is never modified or deleted, so readers keep a consistent snapshot while a job runs
and a failed job leaves only orphaned directories. A store supports one writer at a time: the second
of two concurrent writers fails on commit.
"""

import json
from bisect import bisect_left
from collections import ChainMap
from collections.abc import Collection
from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from leadline.functions.sql import exprs, sums
from leadline.operators.joins import KeySet, sparse_join
from leadline.operators.rows import union_by_name
from leadline.storage.clustering import Clustering, KeySelection
from leadline.storage.files import HadoopFolder

# Maximum number of appends or change sets a table may have before they are compacted.
MAX_PIECES = 16
# Above this size, a bucketed table's changes are compacted early if write amplification is low.
_MAX_CHANGE_BYTES = 32 << 20
# Use a full scan for large key sets with at most this many stored bytes (about a page) per key.
_MANY_KEYS, _DENSE_BYTES = 10_000, 2 << 10


@dataclass(frozen=True)
class Table:
    """The storage layout of a table.

    ``key`` is required only for ``merge`` and ``accumulate``, and its columns must not be null.
    Without an explicit ``schema`` (DDL), a table is read with the schema it was written with. With
    a ``clustering``, key lookups prune the buckets and pages that cannot contain the keys.
    """

    name: str
    partition_by: tuple[str, ...] = ()
    key: tuple[str, ...] = ()
    file_format: str = "parquet"
    schema: str | None = None
    clustering: Clustering | None = None
    # Subpartition columns. Subpartitions are overwritten together with their parent partition.
    nested_by: tuple[str, ...] = ()

    @property
    def bucket(self) -> str | None:
        """The SQL expression that buckets rows by id, or None if the table is unbucketed."""
        return self.clustering and self.clustering.bucket

    @property
    def partition_columns(self) -> tuple[str, ...]:
        """The columns that identify a partition."""
        return ("_bucket",) if self.bucket else self.partition_by


class TableStore:
    """The latest snapshot of a directory of tables, plus the changes staged by this instance."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self._spark = spark
        self._folder = HadoopFolder(spark, root)
        self.version = _find_latest_version(self._folder)
        manifest = (
            json.loads(self._folder.read_text(_commit(self.version)))
            if self.version
            else {}
        )
        self._tables: dict[str, dict[str, Any]] = manifest.get("tables", {})
        self.notes: dict[str, Any] = manifest.get("notes", {})

    def has(self, table: Table) -> bool:
        """Return whether the table has ever been written."""
        return table.name in self._tables

    def paths(self, table: Table) -> list[str]:
        """Return the data paths for non-Spark tools. Only valid for never-merged tables."""
        return [self._folder.resolve(path) for path in self._entry(table)["paths"]]

    def partitions(self, table: Table) -> dict[str, str]:
        """Map partition names to paths. Only valid for overwrite-only tables."""
        return dict(
            ChainMap(*(self._partitions(table, p) for p in self._entry(table)["paths"]))
        )

    def read(self, table: Table, keys: KeySet | None = None) -> DataFrame:
        """Read the table, optionally filtered to the given keys.

        A missing table raises immediately; a corrupt file raises only when it is scanned.
        """
        selection = keys and self._selection(table, keys)
        return self._read(table, selection and selection.buckets, selection)

    def replace(self, table: Table, rows: DataFrame) -> None:
        """Stage a full overwrite of the table."""
        path = self._write(table, rows)
        self._tables[table.name].update(
            schema=rows.schema.toDDL(), paths=[path], changes=[]
        )

    def append(self, table: Table, rows: DataFrame) -> DataFrame:
        """Stage an append and return the appended rows, read back from storage.

        Beyond ``MAX_PIECES`` earlier appends, the smaller half of them is compacted into one.
        """
        path = self._write(table, rows)
        paths = self._tables[table.name]["paths"]
        if len(paths) > MAX_PIECES:
            paths.sort(key=self._folder.size, reverse=True)
            compacted_df = (
                self._scan(table, paths[MAX_PIECES // 2 :])
                .drop("write")
                .hint("rebalance")
            )
            paths[MAX_PIECES // 2 :] = [self._write(table, compacted_df)]
        paths.append(path)
        return self._scan(table, [path]).drop("write")

    def accumulate(self, table: Table, increments: DataFrame) -> None:
        """Stage increments to each key's measures without reading the stored values.

        A key then has one row per append, which the reader must sum. When there are too many
        appends they are compacted into one, or into the base data if they are large relative to it.
        """
        entry = self._tables.get(table.name)
        # Compact pending merge changes first, as they would mask later increments to their keys.
        if entry and (entry["changes"] or len(entry["paths"]) > MAX_PIECES):
            self._compact_gains(table)
        self.append(table, _sum_by_key(increments, table))

    def replace_partitions(
        self, table: Table, rows: DataFrame, emptied: tuple[str, ...] = ()
    ) -> None:
        """Stage a dynamic partition overwrite, replacing only the partitions present in ``rows``.

        ``emptied`` lists partitions, like ``day=2026-01-05``, to drop even if they get no new rows.
        """
        path = self._write(table, rows)
        entry = self._tables[table.name]
        replaced = (
            {*self._partitions(table, path), *emptied} if entry["paths"] else set()
        )
        retained_paths = []
        for old_path in entry["paths"]:
            partitions = self._partitions(table, old_path)
            remaining = [
                folder for name, folder in partitions.items() if name not in replaced
            ]
            retained_paths += (
                [old_path]
                if remaining and len(remaining) == len(partitions)
                else remaining
            )
        entry["paths"] = [*retained_paths, path]

    def merge(
        self, table: Table, rows: DataFrame, removed: DataFrame | None = None
    ) -> None:
        """Stage an upsert that replaces all stored rows sharing a key with ``rows``.

        Stored rows with keys in ``removed`` are deleted. This is merge-on-read: only the changes
        are written, and ``read`` applies them. Accumulated changes are compacted into the affected
        buckets. For an unbucketed table they are compacted into one change set, or into the base
        data if they are large relative to it.
        """
        if not self.has(table):
            self.replace(table, rows)
            return
        changes = [rows.selectExpr("*", "false AS _removed")]
        if removed is not None:
            changes.append(removed.selectExpr(*table.key, "true AS _removed"))
        entry = self._tables[table.name]
        entry["changes"].append(self._write(table, union_by_name(changes)))
        if len(entry["changes"]) > MAX_PIECES or table.bucket and self._outgrown(table):
            self._compact_changes(table)

    def pin(self, **choices: Any) -> None:
        """Record settings that the stored data depends on; fail if an earlier run used others."""
        for name, value in json.loads(json.dumps(choices, default=str)).items():
            pinned = self.notes.setdefault(name, value)
            if pinned != value:
                raise ValueError(
                    f"{self._folder.path} is kept for {pinned or 'all'} {name}"
                )

    def commit(self, **notes: Any) -> None:
        """Atomically commit all staged changes, along with metadata such as a batch number."""
        version = self.version + 1
        notes = {**self.notes, **notes}
        manifest = {"version": version, "notes": notes, "tables": self._tables}
        # A commit with an unknown outcome may reference the staged directories, so keep them.
        self._folder.keep_new_subfolders()
        self._folder.create_text(_commit(version), json.dumps(manifest, indent=1))
        self.version, self.notes = version, notes

    def discard(self) -> None:
        """Delete this instance's uncommitted writes. Open a new store to continue afterwards."""
        self._folder.remove_new_subfolders()

    def unlisted_paths(self) -> list[str]:
        """Return the directories this version does not reference, for a retention policy to expire.

        Expire only old ones: recent ones may belong to a running job or still have readers.
        """
        referenced = {
            "/".join(path.split("/")[:2])
            for entry in self._tables.values()
            for path in (*entry["paths"], *entry["changes"])
        }
        unreferenced = (
            path for path in self._folder.glob("*/write=*") if path not in referenced
        )
        return [self._folder.resolve(path) for path in unreferenced]

    def _entry(self, table: Table) -> dict[str, Any]:
        if not self.has(table):
            raise FileNotFoundError(
                f"{self._folder.path} has no committed {table.name}"
            )
        return self._tables[table.name]

    def _selection(self, table: Table, keys: KeySet) -> KeySelection:
        """Plan a key lookup. Skip range filters if most pages have a key, as they don't pay off."""
        entry = self._entry(table)
        all_paths = entry["paths"] + entry["changes"]
        is_dense = (
            keys.size >= _MANY_KEYS
            and self._size(all_paths) <= keys.size * _DENSE_BYTES
        )
        return (
            table.clustering.locate(keys)
            if table.clustering and not is_dense
            else KeySelection(keys)
        )

    def _read(
        self, table: Table, buckets: Collection | None, selection: KeySelection | None
    ) -> DataFrame:
        entry = self._entry(table)
        base_df = self._scan(table, entry["paths"], buckets).drop("write", "_removed")
        if not entry["changes"]:
            return selection.keep(base_df) if selection else base_df
        changes = self._scan(table, entry["changes"], buckets)
        if selection:
            # Treat base rows as the oldest changes so that a single shuffle resolves every key.
            base_changes = base_df.selectExpr("*", "'' AS write", "false AS _removed")
            return _resolve_current_rows(
                selection.keep(changes.unionByName(base_changes)), table
            )
        join = sparse_join if table.bucket else type(base_df).join
        unchanged_df = join(
            base_df, changes.select(*table.key), list(table.key), "left_anti"
        )
        return _resolve_current_rows(changes, table).unionByName(unchanged_df)

    def _outgrown(self, table: Table) -> bool:
        """Return whether the changes are large and at least half the size of the affected buckets.

        A size threshold alone would trigger a full rewrite of a large table on every batch.
        """
        entry = self._entry(table)
        change_bytes = self._size(entry["changes"])
        if change_bytes <= _MAX_CHANGE_BYTES:
            return False
        affected = self._touched(table)
        partitions = (
            item
            for path in entry["paths"]
            for item in self._partitions(table, path).items()
        )
        return 2 * change_bytes >= self._size(
            [folder for name, folder in partitions if name in affected]
        )

    def _touched(self, table: Table) -> set[str]:
        change_paths = self._entry(table)["changes"]
        return {name for path in change_paths for name in self._partitions(table, path)}

    def _compact_changes(self, table: Table) -> None:
        entry = self._entry(table)
        if table.bucket:
            affected = self._touched(table)
            merged_df = self._read(
                table, [name.removeprefix("_bucket=") for name in affected], None
            )
            self.replace_partitions(table, merged_df, emptied=tuple(affected))
            entry["changes"] = []
        elif 4 * self._size(entry["changes"]) >= self._size(entry["paths"]):
            self.replace(table, self.read(table).hint("rebalance"))
        else:
            latest_changes = _newest(self._scan(table, entry["changes"]), table)
            entry["changes"] = [self._write(table, latest_changes)]

    def _compact_gains(self, table: Table) -> None:
        entry = self._entry(table)
        base_path, *increment_paths = entry["paths"]
        if entry["changes"] or 4 * self._size(increment_paths) >= self._size(
            [base_path]
        ):
            self.replace(table, _sum_by_key(self.read(table), table))
        else:
            increments = self._scan(table, increment_paths).drop("write", "_removed")
            entry["paths"] = [
                base_path,
                self._write(table, _sum_by_key(increments, table)),
            ]

    def _write(self, table: Table, rows: DataFrame) -> str:
        """Write to a new directory and return its path. A table's paths sort in write order."""
        entry = self._tables.get(table.name)
        entry = entry or {
            "schema": rows.schema.toDDL(),
            "writes": 0,
            "paths": [],
            "changes": [],
        }
        entry["writes"] += 1
        path = self._folder.new_subfolder(f"{table.name}/write={entry['writes']:010d}")
        writer = table.clustering.writer(rows) if table.clustering else rows.write
        writer = writer.partitionBy(*table.partition_columns, *table.nested_by)
        writer.save(
            self._folder.resolve(path), table.file_format, ignoreNullFields=False
        )
        self._tables[table.name] = entry
        return path

    def _scan(
        self, table: Table, paths: list[str], buckets: Collection | None = None
    ) -> DataFrame:
        if buckets is not None:
            paths = [
                folder
                for path in paths
                for folder in self._bucket_folders(path, buckets)
            ]
        schema = f"{table.schema or self._entry(table)['schema']}, write STRING"
        if table.key:
            schema += ", _removed BOOLEAN"
        df = self._spark.read.load(
            [self._folder.resolve(path) for path in paths],
            format=table.file_format,
            schema=schema,
            basePath=self._folder.resolve(table.name),
            mode="FAILFAST",
        ).drop("_bucket")
        # Spark stores an empty partition value as null. Tenants are never null, so restore it.
        return df.fillna("", ["tenant"]) if "tenant" in table.partition_by else df

    def _bucket_folders(self, path: str, buckets: Collection) -> list[str]:
        """Return the directories of the given buckets at or under a manifest path."""
        bucket_ids = sorted(map(str, buckets))
        if bucket_ids and _is_full_write(path):
            return self._folder.glob(f"{path}/_bucket={{{','.join(bucket_ids)}}}")
        return [path] if path.rpartition("=")[2] in bucket_ids else []

    def _partitions(self, table: Table, path: str) -> dict[str, str]:
        """Return the partition directories at or under a manifest path, keyed by partition name."""
        pattern = path + "/*=*" * len(table.partition_columns)
        folders = self._folder.glob(pattern) if _is_full_write(path) else [path]
        return {folder.split("/", 2)[2]: folder for folder in folders}

    def _size(self, paths: list[str]) -> int:
        return sum(map(self._folder.size, paths))


def _commit(version: int) -> str:
    return f"_commits/{version:010d}.json"


def _find_latest_version(folder: HadoopFolder) -> int:
    """Find the latest version by exponential search. Versions have no gaps, so need no listing."""
    upper_bound = 1
    while folder.exists(_commit(upper_bound)):
        upper_bound *= 2
    lower_bound = upper_bound // 2
    candidates = range(lower_bound + 1, upper_bound)
    return lower_bound + bisect_left(
        candidates, True, key=lambda n: not folder.exists(_commit(n))
    )


def _is_full_write(path: str) -> bool:
    return path.count("/") == 1


def _sum_by_key(rows: DataFrame, table: Table) -> DataFrame:
    measures = (column for column in rows.columns if column not in table.key)
    return rows.groupBy(*table.key).agg(*exprs(*sums(*measures)))


def _resolve_current_rows(changes: DataFrame, table: Table) -> DataFrame:
    return _newest(changes, table).filter("NOT _removed").drop("_removed")


def _newest(changes: DataFrame, table: Table) -> DataFrame:
    """Return each key's rows from its latest write. A leading hash sorts faster than a tenant."""
    key_columns = ", ".join(table.key)
    latest_write = (
        f"max(write) OVER (PARTITION BY hash({key_columns}), {key_columns}) AS _newest"
    )
    return (
        changes.selectExpr("*", latest_write)
        .filter("write = _newest")
        .drop("write", "_newest")
    )
