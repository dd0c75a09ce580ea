"""Access to a run's source tables."""

import uuid
from collections.abc import Callable, Collection
from datetime import date
from functools import cache

from pyspark.sql import DataFrame, SparkSession

from leadline.functions.sql import array_of
from leadline.operators.rows import filter_by_values, union_by_name
from leadline.periods import Period, in_periods
from leadline.settings import DEFAULTS, Settings
from leadline.sources import manifest, schemas
from leadline.sources.manifest import Manifest, TenantMonth
from leadline.sources.schemas import SourceSchema
from leadline.storage.store import TableStore, Table


class Tables:
    """Lazily loaded source tables, validated against their schemas and filtered by tenant."""

    by_month = False

    def __init__(
        self,
        open_table: Callable[[SourceSchema], DataFrame],
        settings: Settings = DEFAULTS,
    ) -> None:
        self.named_tenants = settings.tenants
        self._open_table = cache(open_table)
        self._opened: dict[SourceSchema, DataFrame] = {}

    @staticmethod
    def open(
        spark: SparkSession, folder: str, settings: Settings = DEFAULTS
    ) -> "Tables":
        """Open the tables in a lake, or in a folder containing one ``<table>.parquet`` per table."""
        lake = TableStore(spark, folder)
        if lake.version:
            return LakeTables(spark, lake, settings)
        return _FileTables(spark, folder, settings)

    def __getitem__(self, schema: SourceSchema) -> DataFrame:
        if schema not in self._opened:
            self._opened[schema] = self._checked(schema, self._open_table(schema))
        return self._opened[schema]

    def during(
        self, schema: SourceSchema, *periods: Period, undated: bool = False
    ) -> DataFrame:
        """Return the rows dated within any of the periods, plus null-dated rows if ``undated``.

        Lake tables use partition pruning to read only the matching months.
        """
        df = self._open_table(schema)
        if self.by_month:
            df = df.filter(
                in_periods(
                    "month", [period.whole_months() for period in periods], undated
                )
            )
        return self._checked(schema, df).filter(
            in_periods(schema.date_column, periods, undated)
        )

    def in_months(
        self, schema: SourceSchema, months: Collection[date | None]
    ) -> DataFrame:
        """Return the rows in the given months. A ``None`` entry selects rows with a null date."""
        periods = (
            Period(month, month).whole_months()
            for month in sorted(filter(None, months))
        )
        return self.during(schema, *periods, undated=None in months)

    def manifest(self, schema: SourceSchema) -> Manifest:
        """Return the manifest that later runs use for change detection.

        Without files to inspect, the digest is random so that all months count as changed.
        """
        return {manifest.ALL_MONTHS: uuid.uuid4().hex}

    @property
    def partial(self) -> bool:
        """Whether the run is restricted to specific tenants."""
        return self.named_tenants is not None

    @property
    def deals(self) -> DataFrame:
        """One row per lead, including its downstream outcomes."""
        return self[schemas.DEALS]

    @property
    def deal_updates(self) -> DataFrame:
        """The deal change feed. Each row is the full state of a deal after an update."""
        return self[schemas.DEAL_UPDATES]

    @property
    def appointments(self) -> DataFrame:
        """One row per calendar entry."""
        return self[schemas.APPOINTMENTS]

    @property
    def sales_orders(self) -> DataFrame:
        """One row per order."""
        return self[schemas.SALES_ORDERS]

    @property
    def ad_spend(self) -> DataFrame:
        """One or more additive rows per ad and day."""
        return self[schemas.AD_SPEND]

    @property
    def ad_accounts(self) -> DataFrame:
        """The ad accounts included in the scoreboard."""
        return self[schemas.AD_ACCOUNTS]

    def tenants(self, *source_schemas: SourceSchema) -> DataFrame:
        """Return the configured tenants if set, otherwise the distinct tenants in the given tables."""
        if self.partial:
            return _tenants_to_df(
                self[source_schemas[0]].sparkSession, self.named_tenants
            )
        return union_by_name(
            self[schema].select("tenant") for schema in source_schemas
        ).distinct()

    def _checked(self, schema: SourceSchema, df: DataFrame) -> DataFrame:
        return filter_by_values(schema.conform(df), tenant=self.named_tenants)


class LakeTables(Tables):
    """Source tables from one lake snapshot, with tenants and months taken from partition paths."""

    by_month = True

    def __init__(
        self, spark: SparkSession, lake: TableStore, settings: Settings = DEFAULTS
    ) -> None:
        super().__init__(lambda schema: lake.read(landed(schema)), settings)
        self._spark = spark
        self._partitions = cache(lambda schema: lake.partitions(landed(schema)))

    def slices(self, schema: SourceSchema) -> dict[TenantMonth, str]:
        """Map each partition of the run's tenants to its folder."""
        folders = {
            TenantMonth.named(name): folder
            for name, folder in self._partitions(schema).items()
        }
        selected_keys = (
            key
            for key in folders
            if not self.partial or key.tenant in self.named_tenants
        )
        return {key: folders[key] for key in selected_keys}

    def manifest(self, schema: SourceSchema) -> Manifest:
        return manifest.build_lake_manifest(self.slices(schema))

    def tenants(self, *source_schemas: SourceSchema) -> DataFrame:
        stored_tenants = (
            tenant for schema in source_schemas for tenant, _ in self.slices(schema)
        )
        return _tenants_to_df(
            self._spark, self.named_tenants if self.partial else set(stored_tenants)
        )


class _FileTables(Tables):
    def __init__(self, spark: SparkSession, folder: str, settings: Settings) -> None:
        super().__init__(
            lambda schema: spark.read.parquet(self._path(schema)), settings
        )
        self._folder = folder

    def manifest(self, schema: SourceSchema) -> Manifest:
        return manifest.build_folder_manifest(
            self._open_table(schema), self._path(schema), self.named_tenants
        )

    def _path(self, schema: SourceSchema) -> str:
        return f"{self._folder}/{schema.name}.parquet"


def landed(schema: SourceSchema) -> Table:
    """Return a source's lake table, partitioned by tenant and, if it has a date column, by month."""
    return Table(
        schema.name, ("tenant", "month") if schema.date_column else ("tenant",)
    )


def _tenants_to_df(spark: SparkSession, tenants: Collection[str]) -> DataFrame:
    tenant_array = f"CAST({array_of(sorted(set(tenants)))} AS ARRAY<STRING>)"
    return spark.sql(f"SELECT explode({tenant_array}) AS tenant")
