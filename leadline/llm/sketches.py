"""Shingle sets, bottom-k sketches, and the estimated and exact similarity checks for a pair.

A single hash function maps shingles to 64 bits. A set is stored as its sorted hashes, and its
sketch is the first k of them.
"""

from dataclasses import dataclass
from itertools import accumulate
from math import comb

import numpy as np
import pyarrow as pa

from leadline.llm.words import (
    NON_SPACE,
    sizes_to_offsets,
    to_list_array,
    concat_ranges,
    split_words,
    totals,
)


@dataclass(frozen=True)
class SimilarityConfig:
    """Settings for linking documents whose Jaccard similarity is at least ``min_percent``.

    ``miss_chance`` bounds the sketches' false negative probability for a pair at that threshold.
    """

    shingle_words: int = 5
    min_percent: int = 80
    sketch_size: int = 64
    miss_chance: float = 1e-9

    def __post_init__(self) -> None:
        if not 0 < 100 * self.min_matches <= self.min_percent * self.sketch_size:
            raise ValueError(
                "the sketch is too small for this similarity and miss chance"
            )

    @property
    def min_matches(self) -> int:
        """Minimum number of shared values in a full union sketch for a pair to be verified."""
        k = self.sketch_size
        threshold = self.min_percent / 100
        binomial_pmf = (
            comb(k, n) * threshold**n * (1 - threshold) ** (k - n) for n in range(k)
        )
        return sum(cdf <= self.miss_chance for cdf in accumulate(binomial_pmf))


def build_shingle_sets(texts: pa.Array, width: int) -> pa.ListArray:
    """Return each text's sorted, distinct shingle hashes.

    A text with fewer than ``width`` words yields a single shingle of all its words.
    """
    words = split_words(texts, NON_SPACE, lower=True)
    shingle_counts = np.minimum(words.counts, np.maximum(words.counts - width + 1, 1))
    hashes = words.shingles(width)[0][concat_ranges(words.bounds[:-1], shingle_counts)]
    offsets = sizes_to_offsets(shingle_counts)
    for doc_hashes in np.split(hashes, offsets[1:-1]):
        doc_hashes.sort()
    is_distinct = np.ones(len(hashes) + 1, bool)
    is_distinct[1:-1] = hashes[1:] != hashes[:-1]
    is_distinct[offsets] = True
    return to_list_array(totals(is_distinct, offsets), hashes[is_distinct[:-1]])


def count_union_sketch_matches(
    query: np.ndarray, candidates: list[np.ndarray], sketch_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return, per candidate, the number of shared values in the union sketch and that sketch's size.

    The union sketch is the ``sketch_size`` smallest values of ``query`` and the candidate combined.
    """
    is_shared, query_ranks, offsets = _merge(query, candidates)
    sizes = np.diff(offsets)
    unshared_before = sizes_to_offsets(~is_shared)
    union_ranks = (
        query_ranks
        + unshared_before[:-1]
        - np.repeat(unshared_before[offsets[:-1]], sizes)
    )
    union_sizes = len(query) + np.diff(unshared_before[offsets])
    return totals(is_shared & (union_ranks < sketch_size), offsets), np.minimum(
        union_sizes, sketch_size
    )


def intersection_and_union_sizes(
    query: np.ndarray, candidates: list[np.ndarray]
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sizes of each candidate set's intersection and union with ``query``."""
    is_shared, _, offsets = _merge(query, candidates)
    intersection_sizes = totals(is_shared, offsets)
    return intersection_sizes, len(query) + np.diff(offsets) - intersection_sizes


def _merge(query: np.ndarray, candidates: list[np.ndarray]) -> tuple[np.ndarray, ...]:
    """Look up the concatenated candidate values in the sorted ``query``.

    Returns a membership mask, the number of query values below each value, and candidate offsets.
    """
    candidate_values = np.concatenate(candidates)
    query_ranks = np.searchsorted(query, candidate_values)
    return (
        query.take(query_ranks, mode="clip") == candidate_values,
        query_ranks,
        sizes_to_offsets(list(map(len, candidates))),
    )
