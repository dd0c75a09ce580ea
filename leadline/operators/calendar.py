"""Operators on tables with at most a few rows per key and day.

Group size is bounded by the number of days, not by fact volume, so window functions are safe here.
"""

from collections.abc import Iterable, Mapping, Sequence
from datetime import timedelta

from pyspark.sql import DataFrame

from leadline.functions.sql import exprs, explode_variants, label, literal, sums
from leadline.periods import Period

PERIOD_COLUMNS = ["period", "start_day", "end_day"]
IN_PERIOD = "day BETWEEN start_day AND end_day"


def with_periods(df: DataFrame, periods: Mapping[str, Period]) -> DataFrame:
    """Repeat each row for every named period, adding its name and bounds."""
    variants = (
        {
            "period": literal(name),
            "start_day": literal(period.start),
            "end_day": literal(period.end),
        }
        for name, period in periods.items()
    )
    return df.selectExpr("*", explode_variants(variants))


def compact_days(
    daily_df: DataFrame,
    keys: Sequence[str],
    measures: Sequence[str],
    periods: Iterable[Period],
) -> DataFrame:
    """Pre-aggregate each key's days into one ``day`` row per interval between period boundaries.

    Period totals are unchanged. Each day is summed once, however many periods contain it, leaving
    only a few rows per key to be repeated for each period.
    """
    boundaries = sorted(
        {day for period in periods for day in (period.start, period.end + timedelta(1))}
    )
    cases_desc = ((f"day >= {literal(start)}", start) for start in reversed(boundaries))
    interval_start = label(*cases_desc, otherwise=boundaries[0] - timedelta(1))
    return daily_df.groupBy(*keys, *exprs(f"{interval_start} AS day")).agg(
        *exprs(*sums(*measures))
    )


def period_totals(
    daily_df: DataFrame,
    keys: Sequence[str],
    measures: Sequence[str],
    periods: Mapping[str, Period],
    keep_empty: bool = False,
) -> DataFrame:
    """Sum the measures per key for several, possibly overlapping, periods in one pass.

    With ``keep_empty``, a key gets zeros for periods in which it has no rows.
    """
    exploded_df = with_periods(daily_df, periods)
    if not keep_empty:
        exploded_df = exploded_df.filter(IN_PERIOD)
    return exploded_df.groupBy(*keys, *PERIOD_COLUMNS).agg(
        *exprs(*sums(*measures, where=IN_PERIOD))
    )


def clamp_periods(
    daily_df: DataFrame, keys: Sequence[str], periods: Mapping[str, Period]
) -> DataFrame:
    """Like ``with_periods``, but clamp the period bounds to each key's date range.

    ``clamped`` indicates whether either bound was adjusted.
    """
    window = f"OVER (PARTITION BY {', '.join(keys)})"
    bounds_df = daily_df.selectExpr(
        "*", f"min(day) {window} AS _first", f"max(day) {window} AS _last"
    )
    return with_periods(bounds_df, periods).selectExpr(
        *daily_df.columns,
        "period",
        "least(greatest(start_day, _first), _last) AS start_day",
        "least(greatest(end_day, _first), _last) AS end_day",
        "start_day < _first OR end_day > _last AS clamped",
    )


def with_run_ids(
    df: DataFrame, keys: Sequence[str], day_col: str, value_col: str, step: int = 0
) -> DataFrame:
    """Add a ``run`` ID that increments whenever a value is not the previous value plus ``step``.

    This is gaps-and-islands grouping: a step of 0 groups consecutive equal values, and any other
    step groups gapless sequences.
    """
    window = f"OVER (PARTITION BY {', '.join(keys)} ORDER BY {day_col})"
    return df.selectExpr(
        "*", f"NOT ({value_col} <=> lag({value_col}) {window} + {step}) AS _starts"
    ).selectExpr(*df.columns, f"count_if(_starts) {window} AS run")


def with_recency_rank(df: DataFrame, keys: Sequence[str], day_col: str) -> DataFrame:
    """Add ``recency``: 0 for a key's latest row, 1 for the previous one, ignoring date gaps."""
    window = f"OVER (PARTITION BY {', '.join(keys)} ORDER BY {day_col} DESC)"
    return df.selectExpr("*", f"row_number() {window} - 1 AS recency")
