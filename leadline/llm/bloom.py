"""A Bloom filter over 64-bit hashes, built with Spark and broadcast for vectorized lookups."""

from dataclasses import dataclass

import numpy as np
from pyspark import Broadcast
from pyspark.sql import DataFrame

from leadline.functions.sql import exprs

# Caps the collected and broadcast filter at 32 MB. More keys only raise the false positive rate.
_MAX_CELLS = 1 << 22
_HASH_SHIFTS = (32, 38, 44, 50)


@dataclass(frozen=True)
class BloomFilter:
    """A blocked Bloom filter in which each key sets four bits of a single 64-bit cell."""

    cells: Broadcast

    def find(self, hashes: np.ndarray) -> np.ndarray:
        """Return the indices of all hashes present in the filter, plus a few false positives."""
        cells = self.cells.value
        cell_bits = cells[hashes & (len(cells) - 1)]
        candidates = np.flatnonzero(cell_bits)
        for shift in _HASH_SHIFTS:
            candidates = candidates[
                cell_bits[candidates] >> (hashes[candidates] >> shift & 63) & 1 == 1
            ]
        return candidates


def build_bloom_filter(hashes: DataFrame) -> BloomFilter:
    """Build a Bloom filter from a single-column DataFrame of hashes."""
    num_cells = min(_MAX_CELLS, 2 << hashes.count().bit_length())
    bitmask = " | ".join(
        f"shiftleft(1L, int(shiftright(key, {n}) & 63))" for n in _HASH_SHIFTS
    )
    nonzero_cells = (
        hashes.toDF("key")
        .groupBy(*exprs(f"key & {num_cells - 1} AS cell"))
        .agg(*exprs(f"bit_or({bitmask}) AS bits"))
        .toArrow()
    )
    cells = np.zeros(num_cells, np.int64)
    cells[nonzero_cells["cell"].to_numpy()] = nonzero_cells["bits"].to_numpy()
    return BloomFilter(hashes.sparkSession.sparkContext.broadcast(cells))
