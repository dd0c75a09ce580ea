"""Materialized ad catalog and daily ad series, refreshed incrementally from source changes."""

from collections.abc import Iterable, Sequence
from datetime import date
from itertools import groupby
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from leadline.ads import catalog
from leadline.ads.series import (
    DAY_KEY,
    MEASURES,
    AdData,
    filter_active_ads,
    lead_outcomes,
    media_rows,
    aggregate_ad_days,
)
from leadline.crm import AD_KEY
from leadline.functions.sql import checksum, exprs
from leadline.operators.rows import union_by_name
from leadline.periods import Period, in_periods
from leadline.sources.changes import apply_updates
from leadline.sources.manifest import Manifest, changed_months, month_partition
from leadline.sources.schemas import AD_SPEND, DEAL_UPDATES, DEALS
from leadline.sources.tables import Tables
from leadline.storage.store import TableStore, Table

AD_DAYS = Table("ad_days", partition_by=("day",))
AD_NAMINGS = Table("ad_namings", partition_by=("month",))
_KNOWN_ADS = Table("known_ads")


def refresh_name_history(spark: SparkSession, folder: str, tables: Tables) -> DataFrame:
    """Return the full ``catalog.build_name_history`` output, recomputing only changed months.

    The history is stored in ``folder``, partitioned by month. The months can be merged into the ad
    dimension, and do not depend on the account list or on any business rule.
    """
    store = TableStore(spark, folder)
    if _stage_name_history(store, tables, tables.manifest(AD_SPEND)):
        store.commit()
    return store.read(AD_NAMINGS)


class IncrementalSeriesStore:
    """Daily series per ad id over the retention period. A refresh rewrites only changed days.

    Unknown and inactive ads are also stored and are filtered out on read, so an ad that later
    becomes known or active already has its history.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._spark, self._folder = spark, folder

    def exists(self) -> bool:
        """Return whether a series has been stored."""
        return TableStore(self._spark, self._folder).has(AD_DAYS)

    def advance(self, data: AdData, with_updates: bool = False) -> list[date]:
        """Refresh the series up to the run date of ``data`` and return the days that changed.

        The sources do not mark new rows, and rows can arrive weeks late. Source manifests identify
        the months that may have changed; if the files are unchanged, only unstored days are read.
        One narrow scan computes a checksum for each candidate day. Only days whose checksum differs
        from the stored one are then aggregated by ad and overwritten, or deleted.
        """
        store = TableStore(self._spark, self._folder)
        store.pin(tenants=data.settings.tenants)
        retention = data.settings.retained_period
        if (stored_as_of := store.notes.get("as_of", "")) > retention.end.isoformat():
            raise ValueError(
                f"the series cannot go back from {stored_as_of} to {retention.end}"
            )
        old_metadata = store.notes.get("basis", {})
        new_metadata = _input_metadata(data, with_updates)
        if new_metadata == old_metadata:
            return []

        old_checksums = store.notes.get("checksums", {})
        stale_days = _find_stale_days(retention, old_metadata, new_metadata)
        fresh_days = {
            day.isoformat() for day in retention.days() if day not in stale_days
        }
        checksums = {
            day: old_checksums[day] for day in fresh_days & old_checksums.keys()
        }
        if stale_days:
            checksums |= _daily_checksums(
                _read_inputs(data, with_updates, _merge_consecutive_days(stale_days))
            )
        changed_days = sorted(
            {
                date.fromisoformat(day)
                for day, _ in checksums.items() ^ old_checksums.items()
            }
        )
        if changed_days or not store.has(AD_DAYS):
            changed_periods = _merge_consecutive_days(
                day for day in changed_days if day >= retention.start
            )
            daily_df = aggregate_ad_days(
                *_read_inputs(data, with_updates, changed_periods)
            ).select(*DAY_KEY, *MEASURES)
            partitions = tuple(f"day={day}" for day in changed_days)
            store.replace_partitions(
                AD_DAYS, daily_df.hint("rebalance", "day"), partitions
            )
        names_changed = _stage_name_history(
            store, data.tables, new_metadata[AD_SPEND.name]
        )
        if names_changed or new_metadata["all_days"] != old_metadata.get("all_days"):
            listed_df = catalog.filter_listed_spend(
                store.read(AD_NAMINGS), data.accounts
            )
            store.replace(_KNOWN_ADS, catalog.known_ads(listed_df))
        store.commit(
            as_of=retention.end.isoformat(), checksums=checksums, basis=new_metadata
        )
        return changed_days

    def read(self) -> DataFrame:
        """Return the daily series for known, active ads."""
        store = TableStore(self._spark, self._folder)
        daily_df = filter_active_ads(store.read(AD_DAYS)).join(
            store.read(_KNOWN_ADS), AD_KEY
        )
        return daily_df.select(*DAY_KEY, *MEASURES)


def _stage_name_history(store: TableStore, tables: Tables, manifest: Manifest) -> bool:
    """Stage the name history for months whose files changed, and return whether any did."""

    def build_monthly_history(spend: DataFrame) -> DataFrame:
        return catalog.build_name_history(spend, "trunc(date, 'month') AS month").hint(
            "rebalance", "month"
        )

    months = changed_months(store.notes.get("named_from"), manifest)
    if months is None:
        store.replace(AD_NAMINGS, build_monthly_history(tables.ad_spend))
    elif months:
        partitions = tuple(map(month_partition, months))
        store.replace_partitions(
            AD_NAMINGS,
            build_monthly_history(tables.in_months(AD_SPEND, months)),
            partitions,
        )
    store.notes["named_from"] = manifest
    return months != set()


def _input_metadata(data: AdData, with_updates: bool) -> dict[str, Any]:
    """Return metadata identifying all inputs of the series, without scanning fact tables."""
    tables = data.tables
    retention = data.settings.retained_period
    accounts_checksum = tables.ad_accounts.selectExpr(
        checksum(catalog.ACCOUNT_KEY)
    ).first()[0]
    # A deal update can remove a lead from any day, so a change here invalidates all days.
    updates_manifest = tables.manifest(DEAL_UPDATES) if with_updates else None
    return {
        "period": [retention.start.isoformat(), retention.end.isoformat()],
        "all_days": [accounts_checksum, updates_manifest, data.settings.crm.attended],
        **{schema.name: tables.manifest(schema) for schema in (AD_SPEND, DEALS)},
    }


def _find_stale_days(
    retention: Period, old_metadata: dict[str, Any], new_metadata: dict[str, Any]
) -> list[date]:
    """Return the days in the retention period that are not yet stored or whose inputs changed."""
    if old_metadata.get("all_days") != new_metadata["all_days"]:
        return retention.days()
    changes = [
        changed_months(old_metadata[name], new_metadata[name])
        for name in (AD_SPEND.name, DEALS.name)
    ]
    stored_start, stored_end = map(date.fromisoformat, old_metadata["period"])
    return [
        day
        for day in retention.days()
        if not stored_start <= day <= stored_end
        or any(months is None or day.replace(day=1) in months for months in changes)
    ]


def _read_inputs(
    data: AdData, with_updates: bool, periods: Sequence[Period]
) -> tuple[DataFrame, DataFrame]:
    """Read the spend rows and leads for ``periods``, pushing the date filters down to the scans."""

    def extract_leads(deals: DataFrame) -> DataFrame:
        period_deals = deals.filter(in_periods("created_at", periods))
        return lead_outcomes(period_deals, data.settings.retained_period, data.settings)

    spend, deals = (
        data.tables.during(schema, *periods) for schema in (AD_SPEND, DEALS)
    )
    media = media_rows(catalog.filter_listed_spend(spend, data.accounts))
    if with_updates:
        return media, apply_updates(deals, data.tables.deal_updates, extract_leads)
    return media, extract_leads(deals)


def _daily_checksums(inputs: Iterable[DataFrame]) -> dict[str, str]:
    """Compute a checksum per day over the input columns that the series depends on."""
    combined_df = union_by_name(inputs).drop("deal_id", "revenue")
    checksums_df = combined_df.groupBy("day").agg(*exprs(checksum(combined_df.columns)))
    return {
        day.isoformat(): day_checksum for day, day_checksum in checksums_df.collect()
    }


def _merge_consecutive_days(days: Iterable[date]) -> list[Period]:
    """Merge sorted days into the fewest contiguous periods."""
    runs = groupby(
        enumerate(days), lambda indexed_day: indexed_day[1].toordinal() - indexed_day[0]
    )
    return [Period.spanning(*(day for _, day in run)) for _, run in runs]
