"""Quality rules that detect repetitive documents using a word-level suffix array.

Suffixes that share a prefix are adjacent in the suffix array, so every repeated passage corresponds
to an LCP (longest common prefix) interval. The deepest interval containing a suffix gives the
longest repeat starting at that position. That repeat is maximal unless the one starting a word
earlier extends as far. The rules measure the union of the maximal repeats.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadline.functions.sql import literal
from leadline.llm.corpus import TEXT, Columns, annotate
from leadline.llm.suffix_arrays import build_suffix_array
from leadline.llm.words import (
    NON_SPACE,
    WordBatch,
    sizes_to_offsets,
    to_list_array,
    split_words,
    totals,
    utf8_bytes,
)

_METRICS_SCHEMA = (
    "n_words BIGINT, word_chars BIGINT, n_repeat_words BIGINT, repeat_chars BIGINT,"
    " longest_repeat BIGINT, repeat_spans ARRAY<STRUCT<start: BIGINT, end: BIGINT>>"
)
_SYMBOL_PATTERN = literal("[#*$%&|<>]")
_WORD_PATTERN = literal(r"[^ \t-\r]")


@dataclass(frozen=True)
class QualityRules:
    """Thresholds that a document must satisfy. Fields ending in ``_pct`` are percentages."""

    min_words: int = 10
    min_repeat_words: int = 5
    max_repeated_words_pct: int = 20
    max_repeated_chars_pct: int = 20
    max_repeat_words: int = 100


def measure_repetition(docs: DataFrame, min_repeat_words: int = 5) -> DataFrame:
    """Add metrics for passages of at least ``min_repeat_words`` words that repeat within a text.

    Words are split on ASCII whitespace and compared exactly. Occurrences may overlap, and the first
    occurrence also counts. Adds the totals ``n_words`` and ``word_chars``, the same counts within
    repeats as ``n_repeat_words`` and ``repeat_chars``, ``longest_repeat`` in words, and
    ``repeat_spans`` in code points. Existing columns with these names are replaced. Each row is
    measured independently on its full text, so duplicate rows get the same metrics and a null or
    empty text gets zeros. Empty input gives empty output.
    """

    def compute_metrics(texts: pa.Array) -> Columns:
        words = split_words(texts, NON_SPACE)
        starts, ends = _find_maximal_repeats(words, min_repeat_words)
        doc_indices = np.searchsorted(words.bounds, starts, side="right") - 1
        longest_repeat = np.zeros(len(texts), np.int64)
        np.maximum.at(longest_repeat, doc_indices, ends - starts)
        starts, ends = _merge_spans(starts, ends, doc_indices)
        span_offsets = np.searchsorted(starts, words.bounds)
        word_lengths = pc.utf8_length(words.vocabulary).to_numpy()[words.codes]
        char_offsets = sizes_to_offsets(word_lengths)
        first_word_start, last_word_start = _to_code_point_offsets(
            texts, words.first_bytes[np.stack([starts, ends - 1])]
        )
        spans = pa.StructArray.from_arrays(
            [first_word_start, last_word_start + word_lengths[ends - 1]],
            ["start", "end"],
        )
        return (
            words.counts,
            np.diff(char_offsets[words.bounds]),
            totals(ends - starts, span_offsets),
            totals(char_offsets[ends] - char_offsets[starts], span_offsets),
            longest_repeat,
            to_list_array(np.diff(span_offsets), spans),
        )

    return annotate(docs, _METRICS_SCHEMA, compute_metrics)


def apply_quality_rules(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Add the ``measure_repetition`` metrics, symbol and duplicate line counts, and quality flags.

    ``n_symbols`` counts markup characters and ``n_dup_lines`` counts non-blank lines that duplicate
    an earlier line. ``base_failed`` flags documents with too few words (including null or empty
    texts) or too many repeated words. ``kept`` also enforces the limits on repeated characters and
    the longest repeat. Thresholds are inclusive. Existing columns with these names are replaced.
    """
    non_blank_lines = (
        f"filter(split({TEXT}, '\\n'), line -> line RLIKE {_WORD_PATTERN})"
    )
    base_failed = (
        f"(n_words < {rules.min_words}"
        f" OR 100 * n_repeat_words > {rules.max_repeated_words_pct} * n_words)"
    )
    column_exprs = {
        "n_symbols": f"bigint(regexp_count({TEXT}, {_SYMBOL_PATTERN}))",
        "n_dup_lines": f"bigint(size({non_blank_lines}) - size(array_distinct({non_blank_lines})))",
        "base_failed": base_failed,
        "kept": f"NOT {base_failed} AND longest_repeat <= {rules.max_repeat_words}"
        f" AND 100 * repeat_chars <= {rules.max_repeated_chars_pct} * word_chars",
    }
    with_metrics = measure_repetition(docs, rules.min_repeat_words)
    return with_metrics.withColumns(
        {name: F.expr(expr) for name, expr in column_exprs.items()}
    )


def _find_maximal_repeats(
    words: WordBatch, min_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and end word indices of repeat occurrences not contained in a longer one."""
    suffix_array, lcp = build_suffix_array(words)
    repeat_lengths = np.zeros_like(lcp)
    repeat_lengths[suffix_array] = np.maximum(lcp, np.roll(lcp, -1))
    starts = np.flatnonzero(
        (repeat_lengths >= min_words) & (repeat_lengths >= np.roll(repeat_lengths, 1))
    )
    return starts, starts + repeat_lengths[starts]


def _merge_spans(
    starts: np.ndarray, ends: np.ndarray, doc_indices: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Merge overlapping or adjacent spans within each text. Starts and ends must be ascending."""
    is_new_span = np.ones(len(starts), bool)
    is_new_span[1:] = (starts[1:] > ends[:-1]) | (doc_indices[1:] != doc_indices[:-1])
    return starts[is_new_span], ends[np.roll(is_new_span, -1)]


def _to_code_point_offsets(texts: pa.Array, byte_offsets: np.ndarray) -> np.ndarray:
    """Convert byte offsets in the batch to code point offsets within their texts."""
    data, text_offsets = utf8_bytes(texts)
    continuation_offsets = np.flatnonzero(np.frombuffer(data, np.uint8) >> 6 == 2)
    text_starts = text_offsets[
        np.searchsorted(text_offsets, byte_offsets, side="right") - 1
    ]
    n_continuations = np.searchsorted(
        continuation_offsets, byte_offsets
    ) - np.searchsorted(continuation_offsets, text_starts)
    return byte_offsets - text_starts - n_continuations
