"""Cluster tables by key so that key lookups benefit from Parquet data skipping.

Files are sorted by tenant and then by an id or a day, and use small pages. A read converts its keys
into a bounded number of range predicates. Spark pushes these down to the scan, where Parquet
statistics prune the other row groups and pages. If there are more tenants than ranges, tenants with
nearby keys share a range. Large id spaces are also partitioned into bucket directories, so that a
read does not have to open every file footer.
"""

import heapq
from bisect import bisect_right
from collections.abc import Iterator
from dataclasses import dataclass
from datetime import date
from itertools import batched, groupby, pairwise
from typing import NamedTuple, Self

from pyspark.sql import DataFrame, DataFrameWriter

from leadline.functions.sql import exprs, literal, is_in
from leadline.operators.joins import KeySet
from leadline.settings import StorageLayout

# A single-key lookup reads the key's page plus the two pages at its tenant's boundaries.
PAGE_ROWS = 256
_ROW_GROUP_BYTES = 16 << 20
# Capped because range predicates are evaluated on every row of the pages that are not pruned.
MAX_RANGES = 64
# Page pruning checks each value of an IN list up to this size, but only the min/max of longer ones.
_MAX_IN_LIST_SIZE = 10
_MAX_POOLED_VALUES = _MAX_IN_LIST_SIZE * MAX_RANGES
# Keys are aggregated into progressively wider cells until there are few enough to collect.
_MAX_CELLS = 20_000
_CELL_WIDTH_FACTORS = (1, 1 << 6, 1 << 12, 1 << 24, 1 << 62)


class KeyRange(NamedTuple):
    """An inclusive range of one tenant's keys, from ``low`` to ``high``."""

    tenant: str
    low: int | date
    high: int | date


@dataclass(frozen=True)
class KeySelection:
    """A key set, a pushdown predicate covering it, and its buckets if the table is bucketed."""

    keys: KeySet
    condition: str = "true"
    buckets: set[int] | None = None

    def keep(self, rows: DataFrame) -> DataFrame:
        """Return the rows that match one of the keys."""
        return self.keys.keep(rows.filter(self.condition))


@dataclass(frozen=True)
class Clustering:
    """The sort order of a table's files: by ``tenant``, then by ``column``.

    ``cell`` is a SQL expression that bins the column's values into cells of roughly one page each.
    """

    column: str
    cell: str
    layout: StorageLayout | None = None

    @classmethod
    def by_id(cls, column: str, layout: StorageLayout) -> Self:
        """Cluster by an id column, for tables that grow with the fact data."""
        return cls(column, f"{column} div {PAGE_ROWS}", layout)

    @classmethod
    def by_day(cls) -> Self:
        """Cluster by day, for daily aggregates that are small enough not to need bucketing."""
        return cls("day", "unix_date(day)")

    @property
    def bucket(self) -> str | None:
        """The SQL expression that assigns a row to a bucket, or None if unbucketed."""
        return self.layout and self.layout.bucket_of(self.column)

    def writer(self, rows: DataFrame) -> DataFrameWriter:
        """Return a writer for the sorted rows. Rebalancing splits large tenants across tasks."""
        if self.bucket:
            rows = rows.selectExpr("*", f"{self.bucket} AS _bucket")
        shuffle_keys = ["_bucket", "tenant"] if self.bucket else ["tenant"]
        sorted_df = rows.hint("rebalance", *shuffle_keys).sortWithinPartitions(
            *shuffle_keys, self.column
        )
        options = {
            "parquet.page.row.count.limit": PAGE_ROWS,
            "parquet.block.size": _ROW_GROUP_BYTES,
        }
        return sorted_df.write.options(**options)

    def locate(self, keys: KeySet) -> KeySelection:
        """Return the predicate and buckets for the keys. Skip pruning if tenants are too many."""
        cells = self._cells(keys)
        if cells is None:
            return KeySelection(keys)
        buckets = self.layout and {
            bucket
            for _, low, high in cells
            for bucket in self.layout.buckets_between(low, high)
        }
        return KeySelection(keys, self._condition(cells), buckets)

    def _cells(self, keys: KeySet) -> list[KeyRange] | None:
        non_null_keys = keys.rows.dropna(subset=["tenant", self.column])
        bounds = exprs(f"min({self.column})", f"max({self.column})")
        for width in _CELL_WIDTH_FACTORS:
            grouped = non_null_keys.groupBy(
                "tenant", *exprs(f"{self.cell} div {width} AS cell")
            )
            cell_bounds = grouped.agg(*bounds).drop("cell").take(_MAX_CELLS + 1)
            if len(cell_bounds) <= _MAX_CELLS:
                return sorted(map(KeyRange._make, cell_bounds))
        return None

    def _condition(self, cells: list[KeyRange]) -> str:
        if not cells:
            return "false"
        has_few_tenants = len({cell.tenant for cell in cells}) <= MAX_RANGES
        ranges = list(
            merge_ranges(cells, MAX_RANGES if has_few_tenants else _MAX_POOLED_VALUES)
        )
        if len(ranges) > _MAX_POOLED_VALUES or not _is_range_filter_worthwhile(ranges):
            return self._shared_range(ranges, len(ranges))
        if has_few_tenants:
            return " OR ".join(self._per_tenant(ranges))
        pools = pooled(ranges, MAX_RANGES)
        return " OR ".join(
            self._shared_range(pool, _MAX_IN_LIST_SIZE) for pool in pools
        )

    def _per_tenant(self, ranges: list[KeyRange]) -> Iterator[str]:
        for tenant, tenant_ranges in groupby(ranges, lambda r: r.tenant):
            range_predicate = " OR ".join(
                self._between(low, high) for _, low, high in tenant_ranges
            )
            yield f"tenant = {literal(tenant)} AND ({range_predicate})"

    def _shared_range(self, ranges: list[KeyRange], in_list_size: int) -> str:
        tenants, lows, highs = zip(*ranges, strict=True)
        in_lists = (
            is_in("tenant", chunk)
            for chunk in batched(sorted({*tenants}), in_list_size)
        )
        return f"{self._between(min(lows), max(highs))} AND ({' OR '.join(in_lists)})"

    def _between(self, low: int | date, high: int | date) -> str:
        return f"({self.column} >= {literal(low)} AND {self.column} <= {literal(high)})"


def merge_ranges(cells: list[KeyRange], limit: int) -> Iterator[KeyRange]:
    """Merge sorted ranges across their smallest gaps, down to ``limit`` or one per tenant."""
    boundaries, gaps = [0, len(cells)], []
    for index, (previous, current) in enumerate(pairwise(cells), 1):
        if previous.tenant == current.tenant:
            gaps.append((current.low - previous.high, index))
        else:
            boundaries.append(index)
    gap_boundaries = [
        index for _, index in heapq.nlargest(limit + 1 - len(boundaries), gaps)
    ]
    for start, end in pairwise(sorted({*boundaries, *gap_boundaries})):
        yield cells[start]._replace(high=cells[end - 1].high)


def pooled(ranges: list[KeyRange], limit: int) -> list[list[KeyRange]]:
    """Group nearby ranges, regardless of tenant, into at most ``limit`` pools.

    Every tenant in a pool is scanned over the pool's whole key range. The pool with the greatest
    size times spread is therefore split first, which quickly isolates a large tenant's high ids.
    """

    def to_heap_entry(pool: list[KeyRange]) -> tuple[int, list[KeyRange]]:
        return -len(pool) * (_range_midpoint(pool[-1]) - _range_midpoint(pool[0])), pool

    heap = [to_heap_entry(sorted(ranges, key=_range_midpoint))]
    while len(heap) < limit and heap[0][0] < 0:
        _, pool = heapq.heappop(heap)
        split_index = bisect_right(
            pool,
            (_range_midpoint(pool[0]) + _range_midpoint(pool[-1])) // 2,
            key=_range_midpoint,
        )
        heapq.heappush(heap, to_heap_entry(pool[:split_index]))
        heapq.heappush(heap, to_heap_entry(pool[split_index:]))
    return sorted(pool for _, pool in heap)


def _is_range_filter_worthwhile(ranges: list[KeyRange]) -> bool:
    """Return whether the sorted ranges prune enough data to beat a single enclosing range.

    Evaluating ``MAX_RANGES`` predicates on a row is assumed to cost as much as reading the row.
    """
    min_key = min(_key_to_int(r.low) for r in ranges)
    enclosing_span = sum(
        {r.tenant: _key_to_int(r.high) - min_key for r in ranges}.values()
    )
    selected_span = sum(_key_to_int(r.high) - _key_to_int(r.low) for r in ranges)
    return selected_span * (1 + len(ranges) / MAX_RANGES) <= enclosing_span


def _range_midpoint(keys: KeyRange) -> int:
    return (_key_to_int(keys.low) + _key_to_int(keys.high)) // 2


def _key_to_int(key: int | date) -> int:
    return key.toordinal() if isinstance(key, date) else key
