"""Build suffix arrays over the words of a text batch, using a few int32 arrays of that length."""

import numpy as np

from leadline.llm.words import WordBatch

_WORDS_AT_ONCE = 1 << 18


def build_suffix_array(words: WordBatch) -> tuple[np.ndarray, np.ndarray]:
    """Return the suffix array, sorted within each text, and its longest common prefix (LCP) array.

    A suffix is identified by the index of its first word and stops at the end of its text.
    """
    suffix_lengths = words.remaining.astype(np.int32)
    order = _sort_suffixes(words, suffix_lengths)
    return order, _build_lcp_array(words, order, suffix_lengths)


def _sort_suffixes(words: WordBatch, suffix_lengths: np.ndarray) -> np.ndarray:
    """Sort suffixes by prefix doubling, breaking ties each round by the rank of a later suffix.

    Tied groups are refined in place, a few at a time. Reading ranks already refined in the same
    round is safe, as they only add information; see Larsson and Sadakane, "Faster Suffix Sorting"
    (2007).
    """
    size = len(words.codes)
    order = np.arange(size, dtype=np.int32)
    rank = np.zeros(size + 1, np.int32)
    rank[:size] = np.repeat(words.bounds[:-1].astype(np.int32) + 1, words.counts)
    is_tied, depth = np.ones(size, bool), 0
    while is_tied.any():
        chunk_bounds = np.unique([*rank[order[::_WORDS_AT_ONCE]] - 1, size])
        for start, end in zip(chunk_bounds, chunk_bounds[1:], strict=False):
            slots = np.arange(start, end, dtype=np.int32)[is_tied[start:end]]
            suffixes = order[slots]
            keys = rank[suffixes].astype(np.int64)
            keys <<= 32
            if depth:
                keys |= rank[
                    np.where(suffix_lengths[suffixes] > depth, suffixes + depth, size)
                ]
            else:
                keys |= words.codes[suffixes]
            order[slots] = suffixes = suffixes[np.argsort(keys)]
            keys.sort()
            is_group_start = np.ones(len(slots) + 1, bool)
            is_group_start[1:-1] = keys[1:] != keys[:-1]
            del keys
            rank[suffixes] = (
                np.maximum.accumulate(np.where(is_group_start[:-1], slots, 0)) + 1
            )
            is_tied[slots] = ~(is_group_start[:-1] & is_group_start[1:])
        depth = max(2 * depth, 1)
    return order


def _build_lcp_array(
    words: WordBatch, order: np.ndarray, suffix_lengths: np.ndarray
) -> np.ndarray:
    """Compute the LCP, in words, of each suffix and its predecessor in sorted order.

    Based on Kärkkäinen, Manzini and Puglisi, "Permuted Longest-Common-Prefix Array" (2009). If two
    adjacent suffixes are preceded by the same word, their LCP is one less than that of the suffixes
    starting at that word. Only the remaining (irreducible) pairs are compared word by word, which
    takes at most ``2 n log n`` steps in total.
    """
    codes, size = words.codes, len(order)
    is_text_start = np.zeros(size + 1, bool)
    is_text_start[words.bounds] = True
    prev_codes = np.where(is_text_start[order], -1, codes[order - 1])
    slots = np.flatnonzero((prev_codes != np.roll(prev_codes, 1)) & ~is_text_start[:-1])
    match_ends = np.arange(size, dtype=np.int32)
    for start in range(0, len(slots), _WORDS_AT_ONCE):
        current, previous = (
            order[slots[start : start + _WORDS_AT_ONCE] - lag] for lag in (0, 1)
        )
        max_lengths = np.minimum(suffix_lengths[current], suffix_lengths[previous])
        match_ends[current] += _common_prefix_lengths(
            codes, current, previous, max_lengths
        )
    return np.maximum.accumulate(match_ends)[order] - order


def _common_prefix_lengths(
    codes: np.ndarray, left: np.ndarray, right: np.ndarray, max_lengths: np.ndarray
) -> np.ndarray:
    """Return the LCP of each suffix pair. The step size grows as fewer pairs remain active."""
    lengths, active, step = np.zeros(len(left), np.int32), np.arange(len(left)), 1
    while len(active):
        offsets = lengths[active, None] + np.arange(step, dtype=np.int32)
        lhs, rhs = (
            codes.take(pos[active, None] + offsets, mode="clip")
            for pos in (left, right)
        )
        matches = (lhs == rhs) & (offsets < max_lengths[active, None])
        all_match = matches.all(axis=1)
        lengths[active] += np.where(all_match, step, matches.argmin(axis=1)).astype(
            np.int32
        )
        active = active[all_match]
        step = min(4 * step, _WORDS_AT_ONCE // max(len(active), 1))
    return lengths
