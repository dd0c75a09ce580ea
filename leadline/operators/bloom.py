"""A Bloom filter in plain SQL, used to drop non-matching rows before a join's shuffle.

Spark injects its own runtime filter only if the other side is a simple scan of a few MB.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import get, try_mod

from leadline.functions.sql import exprs

# Caps the filter sent to every task at 8 MB.
MAX_CELLS = 1 << 20
# Above this many keys, most non-matching rows pass as false positives.
MAX_USEFUL_KEYS = 32 * MAX_CELLS
# Below this size, shuffling the whole table is faster than building a filter.
MIN_BYTES_TO_FILTER = 2 << 20

_HASH_SHIFTS = (32, 38, 44, 50)


class BloomFilter:
    """A blocked Bloom filter over a DataFrame's keys. Each key sets four bits in one 64-bit cell.

    The filter is a scalar subquery, so it is evaluated lazily. It has at most ``MAX_CELLS`` cells;
    additional keys only raise the false positive rate. It depends only on the keys, so results are
    deterministic across uses and retries.

    Pass ``n_keys`` if the key count is known. It affects only the size: a ``keys_per_cell`` of four
    gives a false positive rate of about 0.5%, and two gives about 0.1%. Otherwise the filter sizes
    itself to one cell per key, which costs two extra stages, one of which runs as a single task.
    """

    def __init__(
        self,
        rows: DataFrame,
        keys: Sequence[str],
        n_keys: int | None = None,
        keys_per_cell: int = 4,
    ) -> None:
        self._types = dict(rows.select(*keys).dtypes)
        masks = rows.selectExpr(f"xxhash64({', '.join(keys)}) AS hashed").selectExpr(
            f"{_cell_index('hashed')} AS cell", f"{_bit_mask('hashed')} AS bits"
        )
        folded = (
            _fold_to_fit(masks)
            if n_keys is None
            else _fold_cells(masks, n_keys // keys_per_cell)
        )
        sorted_cells = "sort_array(collect_list(struct(cell, bits))).bits"
        self._cells = _merge_cells(folded).selectExpr(sorted_cells).scalar()

    def may_hold(self, *key_exprs: str) -> Column:
        """Return a non-null membership predicate with false positives but no false negatives.

        The key is read from columns with the filter's key names, unless ``key_exprs`` are given.
        """
        typed_keys = zip(key_exprs or self._types, self._types.values(), strict=True)
        hashed = f"xxhash64({', '.join(f'try_cast({key} AS {dtype})' for key, dtype in typed_keys)})"
        cell, mask = exprs(_cell_index(hashed), _bit_mask(hashed))
        stored_bits = get(self._cells, try_mod(cell, F.size(self._cells)))
        return stored_bits.bitwiseAND(mask).eqNullSafe(mask)


def is_worth_filtering(df: DataFrame) -> bool:
    """Return whether the optimizer's size estimate is large enough for a filter to save time."""
    estimated_bytes = df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    return int(str(estimated_bytes)) >= MIN_BYTES_TO_FILTER


def _fold_cells(masks: DataFrame, max_index: int) -> DataFrame:
    """Fold the bit masks into cells 0 to ``max_index``, adding a zero mask for every cell."""
    size = min(max_index + 1, MAX_CELLS)
    zero_masks = masks.sparkSession.range(size).selectExpr(
        "int(id) AS cell", "0L AS bits"
    )
    return masks.selectExpr(f"cell % {size} AS cell", "bits").union(zero_masks)


def _fold_to_fit(masks: DataFrame) -> DataFrame:
    """Fold like ``_fold_cells``, sized to the number of cells occupied out of ``MAX_CELLS``."""
    occupied = _merge_cells(masks).selectExpr(
        "collect_list(struct(cell, bits)) AS filled"
    )
    zero_masks = (
        "transform(filled, (taken, cell) -> named_struct('cell', cell, 'bits', 0L))"
    )
    # Compute the size in a separate projection, or every exploded row would carry the whole array.
    return (
        occupied.selectExpr(
            "size(filled) AS size", f"concat(filled, {zero_masks}) AS cells"
        )
        .selectExpr("size", "inline(cells)")
        .selectExpr("cell % size AS cell", "bits")
    )


def _merge_cells(masks: DataFrame) -> DataFrame:
    return masks.groupBy("cell").agg(*exprs("bit_or(bits) AS bits"))


def _cell_index(hash_expr: str) -> str:
    return f"int({hash_expr} & {MAX_CELLS - 1})"


def _bit_mask(hash_expr: str) -> str:
    return " | ".join(
        f"shiftleft(1L, int(shiftright({hash_expr}, {n}) & 63))" for n in _HASH_SHIFTS
    )
