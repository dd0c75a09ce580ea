"""A single island of an island-model grouping genetic algorithm for bin packing.

Based on Falkenauer, "A Hybrid Grouping Genetic Algorithm for Bin Packing" (1996), in which each
gene is a whole bin. A packing is an array mapping each item to a bin id, consecutive from 0.
"""

from bisect import bisect_left, insort
from collections.abc import Iterable

import numpy as np

_UNASSIGNED = -1
# Crossover injects up to this many candidate donor bins, plus one more per this many candidates.
_CROSSOVER_BINS = 16
# Mutation repacks bins in groups of about this size, keeping its cost linear in the number of bins.
_GROUP_BINS = 48


class Island:
    """Evolves packings for one list of items. Results are deterministic for a given seed."""

    def __init__(self, lengths: np.ndarray, capacity: int, seed: Iterable[int]) -> None:
        self._lengths = lengths.astype(np.int64)
        self._capacity = capacity
        self._random = np.random.default_rng(list(seed))
        self.fewest = bin_count_lower_bound(self._lengths, capacity)

    def founder(self) -> np.ndarray:
        """Build the initial packing using best-fit decreasing."""
        return self._best_fit(np.full(len(self._lengths), _UNASSIGNED))

    def evolve(
        self, population: list[np.ndarray], population_size: int, generations: int
    ) -> list[np.ndarray]:
        """Return the fittest packings, best first, stopping early if one is provably optimal."""
        population = self._fittest(population, population_size)
        for _ in range(generations):
            if population[0].max() < self.fewest:
                break
            donor = population[self._random.integers(len(population))]
            receiver = population[self._random.integers(len(population), size=2).min()]
            offspring = self.cross(receiver, donor)
            children = [
                self.mutate(offspring, shuffled=True),
                self.mutate(population[0]),
            ]
            population = self._fittest([*children, *population], population_size)
        return population

    def cross(self, receiver: np.ndarray, donor: np.ndarray) -> np.ndarray:
        """Perform crossover by injecting well-filled donor bins intact into the receiver.

        Receiver bins that contain an injected item are removed, and their remaining items are
        reassigned using best-fit decreasing.
        """
        donor_loads = self._loads(donor)
        gains = np.bincount(donor, donor_loads[donor] - self._loads(receiver)[receiver])
        candidate_bins = np.flatnonzero(
            (gains > 0) & (donor_loads >= np.median(donor_loads))
        )
        selected_bins = self._random.permutation(candidate_bins)[
            : _CROSSOVER_BINS + len(candidate_bins) // _CROSSOVER_BINS
        ]
        is_injected = np.isin(donor, selected_bins)
        child = np.where(
            np.isin(receiver, receiver[is_injected]), _UNASSIGNED, receiver
        )
        child[is_injected] = donor[is_injected] + receiver.max() + 1
        return self._best_fit(child)

    def mutate(self, packing: np.ndarray, shuffled: bool = False) -> np.ndarray:
        """Repack a random sample of bins, weighted by free space, into fuller bins.

        The sample size is roughly the number of partially filled bins. Each group of bins is
        accepted or reverted on its own fitness, so a regression in one cannot mask a gain in
        another. Items are packed longest first, or in random order if ``shuffled`` to explore
        packings that the sorted order cannot reach.
        """
        loads = self._loads(packing)
        free_space = self._capacity - loads
        weights = free_space + free_space.mean() + 1e-9
        n_samples = _GROUP_BINS + np.count_nonzero(free_space)
        selected_bins = np.unique(
            self._random.choice(len(free_space), n_samples, p=weights / weights.sum())
        )
        groups = np.array_split(
            self._random.permutation(selected_bins),
            len(selected_bins) // _GROUP_BINS + 1,
        )
        bin_to_group = np.full(len(loads), len(groups))
        for group_id, bins in enumerate(groups):
            bin_to_group[bins] = group_id
        sort_keys = self._random.random(len(packing)) if shuffled else -self._lengths
        sorted_items = np.lexsort([sort_keys, bin_to_group[packing]])
        items_by_group = np.split(
            sorted_items, np.cumsum(np.bincount(bin_to_group[packing]))
        )
        child = packing.copy()
        for bins, items in zip(groups, items_by_group, strict=False):
            lengths = dict(
                zip(items.tolist(), self._lengths[items].tolist(), strict=True)
            )
            new_bins = list(self._full_bins(dict(lengths)))
            new_loads = np.array(
                [sum(map(lengths.get, bin_items)) for bin_items in new_bins]
            )
            if _fitness(new_loads) <= _fitness(loads[bins]):
                for bin_id, bin_items in zip(bins, new_bins, strict=False):
                    child[bin_items] = bin_id
        return self._best_fit(child)

    def _full_bins(self, unassigned: dict[int, int]) -> Iterable[list[int]]:
        """Start each bin with the next item, then fill it as far as possible using subset sum."""
        while unassigned:
            first_item = next(iter(unassigned))
            free_space = self._capacity - unassigned.pop(first_item)
            candidates = [
                item for item, length in unassigned.items() if length <= free_space
            ]
            # Bit s of subset_sums[i] is set if a subset of the first i candidates sums to s.
            subset_sums = [1]
            capacity_mask = (2 << free_space) - 1
            for item in candidates:
                if subset_sums[-1] >> free_space:
                    break
                subset_sums.append(
                    (subset_sums[-1] | subset_sums[-1] << unassigned[item])
                    & capacity_mask
                )
            items = [first_item]
            target_sum = subset_sums[-1].bit_length() - 1
            for i in reversed(range(len(subset_sums) - 1)):
                if not subset_sums[i] >> target_sum & 1:
                    items.append(candidates[i])
                    target_sum -= unassigned.pop(candidates[i])
            yield items

    def _best_fit(self, packing: np.ndarray) -> np.ndarray:
        """Place each unassigned item, longest first, in the fullest bin that can hold it."""
        is_assigned = packing != _UNASSIGNED
        loads = np.bincount(packing[is_assigned], self._lengths[is_assigned]).astype(
            np.int64
        )
        partial_bins = np.flatnonzero((loads > 0) & (loads < self._capacity))
        open_bins = sorted(
            zip((self._capacity - loads[partial_bins]).tolist(), partial_bins.tolist())
        )
        next_bin_id = len(loads)
        for item, length in self._longest_first(packing).items():
            index = bisect_left(open_bins, (length,))
            if index < len(open_bins):
                free_space, bin_id = open_bins.pop(index)
            else:
                free_space = self._capacity
                bin_id = next_bin_id
                next_bin_id = next_bin_id + 1
            packing[item] = bin_id
            if free_space > length:
                insort(open_bins, (free_space - length, bin_id))
        return (np.cumsum(np.bincount(packing) > 0) - 1)[packing]

    def _longest_first(self, packing: np.ndarray) -> dict[int, int]:
        """Map unassigned items to their lengths, in descending order of length."""
        unassigned = np.flatnonzero(packing == _UNASSIGNED)
        unassigned = unassigned[np.argsort(-self._lengths[unassigned], kind="stable")]
        return dict(
            zip(unassigned.tolist(), self._lengths[unassigned].tolist(), strict=True)
        )

    def _fittest(
        self, packings: list[np.ndarray], population_size: int
    ) -> list[np.ndarray]:
        by_fitness = {}
        for packing in packings:
            by_fitness.setdefault(_fitness(self._loads(packing)), packing)
        return [by_fitness[fitness] for fitness in sorted(by_fitness)[:population_size]]

    def _loads(self, packing: np.ndarray) -> np.ndarray:
        return np.bincount(packing, self._lengths).astype(np.int64)


def bin_count_lower_bound(lengths: np.ndarray, capacity: int) -> int:
    """Compute Martello and Toth's L2 lower bound on the number of bins.

    For each threshold up to half the capacity, items below the threshold are ignored, and an item
    that leaves less free space than the threshold counts as a whole bin.
    """
    sorted_lengths = np.sort(lengths)
    prefix_sums = np.concatenate([[0], np.cumsum(sorted_lengths)])
    thresholds = np.arange(capacity // 2 + 1)
    small_end = np.searchsorted(sorted_lengths, thresholds)
    large_start = np.searchsorted(sorted_lengths, capacity - thresholds, side="right")
    bounds = (
        len(sorted_lengths)
        - large_start
        - (prefix_sums[small_end] - prefix_sums[large_start]) // capacity
    )
    return int(max(bounds.max(), np.count_nonzero(2 * sorted_lengths > capacity)))


def _fitness(loads: np.ndarray) -> tuple[int, int]:
    """Return a sort key (lower is better): fewer bins, then uneven loads, which help free a bin."""
    return len(loads), -int(loads @ loads)
