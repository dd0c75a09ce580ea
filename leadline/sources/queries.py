"""Named jobs that ingest, validate and update source tables.

Each job writes to ``output`` (a new scratch folder by default), then reads back and returns the
result.
"""

from pyspark.sql import DataFrame, SparkSession

from leadline.functions.sql import literal
from leadline.operators.rows import union_by_name
from leadline.session import run_concurrently, new_scratch_folder
from leadline.settings import DEFAULTS, Settings
from leadline.sources import extracts, validation
from leadline.sources.changes import CurrentDeals, split_into_batches
from leadline.sources.history import DealHistory
from leadline.sources.schemas import DEALS
from leadline.sources.tables import Tables


def source_validation(
    spark: SparkSession,
    source: str,
    settings: Settings = DEFAULTS,
    output: str | None = None,
) -> DataFrame:
    """Quarantine invalid source rows and count them per tenant, table and violated rule."""
    output = output or new_scratch_folder(spark, "validation")
    validation.validate(spark, Tables.open(spark, source, settings), output, settings)
    return validation.count_violations(spark, output)


def deal_extract_load(
    spark: SparkSession,
    source: str,
    settings: Settings = DEFAULTS,
    output: str | None = None,
) -> DataFrame:
    """Export the deals to CSV and JSON, then read both extracts back losslessly."""
    output = output or new_scratch_folder(spark, "extracts")
    deals = Tables.open(spark, source, settings).deals
    folders = {fmt: f"{output}/{fmt}" for fmt in extracts.FORMATS}
    run_concurrently(
        spark, lambda fmt: extracts.write_extract(deals, folders[fmt], fmt), folders
    )
    return union_by_name(
        extracts.read_extract(spark, folder, fmt, DEALS).selectExpr(
            f"{literal(fmt)} AS file_format", "*"
        )
        for fmt, folder in folders.items()
    )


def deal_upsert(
    spark: SparkSession,
    source: str,
    settings: Settings = DEFAULTS,
    output: str | None = None,
    num_batches: int = 3,
) -> DataFrame:
    """Load one row per deal, upsert the updates in batches and return the current deals."""
    tables = Tables.open(spark, source, settings)
    current_deals = CurrentDeals(
        spark, output or new_scratch_folder(spark, "current-deals"), settings.layout
    )
    current_deals.load(tables.deals)
    for batch in split_into_batches(tables.deal_updates, num_batches):
        current_deals.merge(batch)
    return current_deals.read()


def deal_history(
    spark: SparkSession,
    source: str,
    settings: Settings = DEFAULTS,
    output: str | None = None,
    num_batches: int = 3,
) -> DataFrame:
    """Build the SCD2 deal history and return every version with its validity interval.

    Batches are merged newest first, as in a backfill, so older updates arrive out of order.
    """
    tables = Tables.open(spark, source, settings)
    history = DealHistory(
        spark, output or new_scratch_folder(spark, "deal-history"), settings.layout
    )
    history.load(tables.deals)
    for batch in reversed(split_into_batches(tables.deal_updates, num_batches)):
        history.merge(batch)
    return history.read()
