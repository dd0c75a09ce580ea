"""Change detection for source tables based on file metadata, without reading file contents.

A manifest maps each month of a table to a digest. Lake files are immutable and folder names are
never reused, so a month's folder names identify its contents. Other sources do not expose which
months a file contains, so they have a single digest for the whole table.
"""

import hashlib
import json
from collections import defaultdict
from collections.abc import Mapping
from datetime import date
from typing import NamedTuple, Self
from urllib.parse import unquote

from pyspark.sql import DataFrame

from leadline.functions.sql import checksum

Manifest = dict[str, str]
ALL_MONTHS = "*"

# The folder name Spark uses for a null or empty partition value.
_HIVE_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


class TenantMonth(NamedTuple):
    """A tenant and month partition key. ``month`` is ``None`` for undated rows."""

    tenant: str
    month: date | None

    @classmethod
    def named(cls, partition: str) -> Self:
        """Parse a partition path such as ``tenant=north/month=2026-07-01``."""
        pairs = (segment.split("=", 1) for segment in partition.split("/"))
        values = {
            column: unquote(value)
            for column, value in pairs
            if value != _HIVE_NULL_PARTITION
        }
        month = values.get("month")
        return cls(values.get("tenant", ""), month and date.fromisoformat(month))


def month_partition(month: date | None) -> str:
    """Return a month's partition folder name, which is also its manifest key."""
    return f"month={month or _HIVE_NULL_PARTITION}"


def build_lake_manifest(folders: Mapping[TenantMonth, str]) -> Manifest:
    """Build a lake table's manifest from its partition folders."""
    folders_by_month = defaultdict(list)
    for partition, folder in folders.items():
        folders_by_month[month_partition(partition.month)].append(folder)
    return {month: _digest(sorted(names)) for month, names in folders_by_month.items()}


def build_folder_manifest(
    df: DataFrame, path: str, tenants: tuple[str, ...] | None
) -> Manifest:
    """Build a manifest from the tenant filter and the files' paths, sizes and modification times."""
    listing = df.sparkSession.read.load(path, "binaryFile", recursiveFileLookup=True)
    listing_checksum = listing.selectExpr(
        checksum(["path", "length", "modificationTime"])
    ).first()[0]
    # The DataFrame's file listing may be stale. Include it so newer files do not count as read.
    return {ALL_MONTHS: _digest([listing_checksum, sorted(df.inputFiles()), tenants])}


def changed_months(
    previous: Manifest | None, current: Manifest
) -> set[date | None] | None:
    """Return the added, removed or modified months, or ``None`` if any month may have changed."""
    changed_keys = {month for month, _ in (previous or {}).items() ^ current.items()}
    if previous is None or ALL_MONTHS in changed_keys:
        return None
    return {TenantMonth.named(month).month for month in changed_keys}


def _digest(value: list) -> str:
    return hashlib.sha256(json.dumps(value).encode()).hexdigest()[:32]
