"""Estimate SDR booking performance, controlling for the quality of the ads behind their leads."""

from pyspark.sql import DataFrame

from leadline.functions.sql import exprs, sums
from leadline.functions.text import strip
from leadline.operators.joins import with_group_totals
from leadline.session import checkpoint, get_shuffle_partitions
from leadline.settings import Settings
from leadline.team.monthly import sdr_leads

# Pseudo-counts that smooth source rates towards the tenant's rate, and SDR factors towards 1.
_PRIOR_LEADS = 10
_PRIOR_BOOKINGS = 5
_ITERATIONS_PER_CHECKPOINT = 4
CELLS_PER_TASK = 2_000_000


def fit_booking_factors(
    deals: DataFrame,
    settings: Settings,
    sweeps: int = 20,
    cells_per_task: int = CELLS_PER_TASK,
) -> DataFrame:
    """Fit each SDR's ``factor``: actual bookings over those expected from their leads' sources.

    A lead's booking probability is modelled as its source's rate times its SDR's factor, and the
    two are fitted by alternating updates. Leads are first aggregated into (SDR, source) cells.
    The cells are cached twice, partitioned by SDR and by source, so each iteration shuffles only
    partial sums and never the cells.
    """
    cells = _cells(deals, settings, cells_per_task)
    by_name, by_source = (
        cells.repartition(
            get_shuffle_partitions(cells.sparkSession), *_block_key(side)
        ).persist()
        for side in ("name", "source")
    )
    rate = (
        f"(sum(booked) + {_PRIOR_LEADS} * max(tenant_rate))"
        f" / ({_PRIOR_LEADS} + sum(leads * factor)) AS rate"
    )
    expected = "sum(leads * rate)"
    factor = f"(sum(booked) + {_PRIOR_BOOKINGS}) / ({expected} + {_PRIOR_BOOKINGS}) AS factor"
    try:
        with_factors = by_name.selectExpr("*", "1D AS factor")
        for iteration in range(1, sweeps + 1):
            with_rates = _join_totals(
                by_source, _aggregate_side(with_factors, "source", rate), "source"
            )
            if iteration < sweeps:
                factors = _aggregate_side(with_rates, "name", factor)
                factors = (
                    factors
                    if iteration % _ITERATIONS_PER_CHECKPOINT
                    else checkpoint(factors)
                )
                with_factors = _join_totals(by_name, factors, "name")
        aggregates = [
            *sums("leads", "booked"),
            f"{expected} AS expected_booked",
            factor,
        ]
        return checkpoint(with_rates.groupBy("tenant", "name").agg(*exprs(*aggregates)))
    finally:
        by_name.unpersist()
        by_source.unpersist()


def _cells(deals: DataFrame, settings: Settings, cells_per_task: int) -> DataFrame:
    """Count leads and bookings per SDR and source.

    Each name and source gets a numeric surrogate key, which is cheaper to group by than a string.
    Keys with too many cells for one task are salted into multiple parts.
    """
    # Map a null source to an empty key. The prefix keeps it distinct from every non-null source.
    keys = [
        "tenant",
        f"{strip('name')} AS name",
        "coalesce('=' || source_id, '') AS source",
    ]
    counts = (
        sdr_leads(deals, settings)
        .groupBy(*exprs(*keys))
        .agg(*exprs(*sums("leads", "booked")))
    )
    cells = checkpoint(counts.selectExpr("*", "monotonically_increasing_id() AS cell"))
    tenant_rate = "(sum(booked) + 1) / (sum(leads) + 2) AS tenant_rate"
    cells = with_group_totals(cells, ["tenant"], "cell", tenant_rate)
    for side in ("name", "source"):
        key_aggs = [
            f"min(cell) AS {side}_id",
            f"ceil(count(*) / {cells_per_task}) AS {side}_parts",
        ]
        cells = with_group_totals(
            checkpoint(cells), ["tenant", side], "cell", *key_aggs
        )
        cells = cells.selectExpr(
            "*", f"pmod(xxhash64(cell), {side}_parts) AS {side}_part"
        )
    return checkpoint(cells.drop("cell", "source"))


def _block_key(side: str) -> list[str]:
    return [f"{side}_id", f"{side}_part"]


def _aggregate_side(cells: DataFrame, side: str, aggregate: str) -> DataFrame:
    """Aggregate per name or source, replicating the result to every salt value in one shuffle."""
    all_salts = f"explode(sequence(0L, {side}_parts - 1)) AS {side}_part"
    replicated = cells.selectExpr(f"* EXCEPT ({side}_part)", all_salts)
    return replicated.groupBy(*_block_key(side)).agg(*exprs(aggregate))


def _join_totals(cells: DataFrame, totals: DataFrame, side: str) -> DataFrame:
    return cells.join(totals.hint("shuffle_hash"), _block_key(side))
