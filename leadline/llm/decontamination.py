"""Detect benchmark contamination in documents using a prefix-filtered set join.

Each benchmark item is split into sliding windows, each represented as a set of positional word
shingles. A document span of the same length matches a window if enough of those shingles appear at
the same offsets. If up to ``m`` shingles may be missing, any ``m + 1`` of them (the prefix) must
include at least one match. The join therefore needs only the prefixes, which are built from the
shingles that are rarest in the corpus. Each joined shingle determines a candidate alignment for the
window; out-of-bounds candidates are dropped and the rest are verified word by word. A window shared
by many items, such as a common instruction, is joined and verified once, and its items are looked
up afterwards.

The corpus is scanned twice, to count shingles and to probe, and is never shuffled: a size-bounded
Bloom filter discards irrelevant shingles within each task.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from leadline.functions.sql import exprs
from leadline.llm.bloom import BloomFilter, build_bloom_filter
from leadline.llm.corpus import (
    DOCUMENT_KEY,
    TEXT,
    Columns,
    map_batches,
    split_text_batches,
    exclude_documents,
)
from leadline.llm.words import (
    ALPHANUMERIC,
    WordBatch,
    to_list_array,
    concat_ranges,
    split_words,
)
from leadline.operators.joins import lookup
from leadline.session import checkpoint

_PROBES_PER_BATCH = 20_000
_KEY_SCHEMA = "STRUCT<unnamed: BOOLEAN, doc_id: BIGINT, text_hash: BIGINT>"


@dataclass(frozen=True)
class MatchConfig:
    """Criteria for matching a benchmark item in a document.

    An item shorter than ``window_words`` forms a single window, and a window shorter than
    ``shingle_words`` forms a single shingle. ``containment`` is the fraction of a window's shingles
    that must match: 1 requires a verbatim match, and lower values tolerate word substitutions.
    """

    window_words: int = 10
    shingle_words: int = 3
    containment: float = 1.0

    def __post_init__(self) -> None:
        if not (0 < self.containment <= 1 <= self.shingle_words <= self.window_words):
            raise ValueError(
                "containment must be in (0, 1], and a shingle fit in a window"
            )


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, matching: MatchConfig = MatchConfig()
) -> DataFrame:
    """Match documents against a benchmark of ``item_id`` and ``text``, one result per input row.

    Returns ``doc_id``, ``n_words``, ``hit_spans`` (matched word ranges, zero-based and
    end-exclusive), ``n_hit`` (their total length) and ``item_ids`` (the distinct matched ids, as
    sorted strings).

    Words are runs of ASCII letters, digits and characters from other scripts, with A-Z lowercased.
    Null or empty text has no words, in either input. Rows with a null or duplicate ``doc_id`` each
    get their own result. Items with the same id count as one, and an item with a null id produces
    hits but is not listed. Text is never truncated and other columns are ignored. Empty ``docs``
    produces empty output, and an empty benchmark produces no hits.
    """
    windows = _distinct_windows(benchmark, matching)
    documents, hits = _occurrences(docs, windows, matching)
    window_spec = "PARTITION BY row ORDER BY start, end"
    preceding_rows = f"{window_spec} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    merged_spans = checkpoint(
        hits.repartition("row")
        .selectExpr(
            "*", f"coalesce(start > max(end) OVER ({preceding_rows}), true) AS opens"
        )
        .selectExpr("*", f"count_if(opens) OVER ({window_spec}) AS run")
        .groupBy("row", "run")
        .agg(
            *exprs(
                "min(start) AS start",
                "max(end) AS end",
                "collect_set(item_set) AS sets",
            )
        )
        .groupBy("row")
        .agg(
            *exprs(
                "sort_array(collect_list(struct(start, end))) AS hit_spans",
                "sum(end - start) AS n_hit",
                "array_distinct(flatten(collect_list(sets))) AS sets",
            )
        )
    )
    item_sets = (
        windows.select("item_set", "item_ids")
        .dropDuplicates(["item_set"])
        .hint("merge")
    )
    matched_items = (
        lookup(
            merged_spans.selectExpr("row", "explode(sets) AS item_set"),
            item_sets,
            ["item_set"],
        )
        .groupBy("row")
        .agg(
            *exprs(
                "sort_array(array_distinct(flatten(collect_list(item_ids)))) AS item_ids"
            )
        )
    )
    contamination = merged_spans.join(matched_items.hint("merge"), "row").hint("merge")
    return documents.join(contamination, "row", "left").selectExpr(
        "key.doc_id",
        "n_words",
        "coalesce(hit_spans, array()) AS hit_spans",
        "coalesce(n_hit, 0) AS n_hit",
        "coalesce(item_ids, array()) AS item_ids",
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, matching: MatchConfig = MatchConfig()
) -> DataFrame:
    """Return the rows for which ``find_contamination`` reports no hits, keeping all columns."""
    windows = _distinct_windows(
        benchmark.selectExpr("NULL AS item_id", "text"), matching
    )
    _, hits = _occurrences(docs, windows, matching)
    return exclude_documents(docs, hits)


def _occurrences(
    docs: DataFrame, windows: DataFrame, matching: MatchConfig
) -> tuple[DataFrame, DataFrame]:
    """Return the documents and their verified window matches, both keyed by ``row``."""
    shingles = windows.selectExpr(
        "item_set",
        "words",
        f"least(size(words), {matching.shingle_words}) AS width",
        "size(hashes) AS n_shingles",
        "posexplode(hashes) AS (place, shingle)",
    )
    max_window_words, widths = shingles.selectExpr(
        "max(size(words))", "collect_set(width)"
    ).first()
    widths = widths or [matching.shingle_words]
    frequencies = _count_shingle_frequencies(
        docs, build_bloom_filter(shingles.select("shingle")), widths
    )
    prefixes = checkpoint(_select_prefix_shingles(shingles, frequencies, matching))
    context_radius = max((max_window_words or 0) - matching.shingle_words, 0)
    prefix_filter = build_bloom_filter(prefixes.select("shingle"))
    scanned = checkpoint(_probe(docs, prefix_filter, widths, context_radius))
    shingle_matches = "slice(context, lead - place + n, width) = slice(words, n, width)"
    # Force a sort-merge join: Spark would estimate the size of the prefixes from the much smaller
    # benchmark and might broadcast them.
    hits = (
        lookup(
            scanned.filter("shingle IS NOT NULL"),
            prefixes.hint("merge"),
            ["shingle"],
            "inner",
        )
        .selectExpr(
            "*", "position - place AS start", "position - place + size(words) AS end"
        )
        .filter(
            "CASE WHEN size(words) > n_words OR start < 0 OR end > n_words THEN false"
            f" ELSE size(filter(sequence(1, n_shingles), n -> {shingle_matches})) >= needed END"
        )
        .select("row", "key", "item_set", "start", "end")
    )
    return scanned.filter("shingle IS NULL").select("row", "key", "n_words"), hits


def _distinct_windows(benchmark: DataFrame, matching: MatchConfig) -> DataFrame:
    """Return each distinct window's ``words``, shingle ``hashes``, ``item_ids`` and ``item_set``.

    ``item_set`` is a digest of ``item_ids``.
    """
    window_size = matching.window_words
    width = matching.shingle_words

    def extract_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in split_text_batches(batches):
            words = _tokenize_batch(batch)
            remaining = words.remaining
            row_indices = words.owners
            starts = np.flatnonzero(
                (remaining >= window_size) | (remaining == words.counts[row_indices])
            )
            sizes = np.minimum(remaining[starts], window_size)
            shingle_counts = np.maximum(sizes - width + 1, 1)
            hashes = to_list_array(
                shingle_counts,
                words.shingles(width)[0][concat_ranges(starts, shingle_counts)],
            )
            yield batch["item_id"].take(row_indices[starts]), words.spell(
                starts, starts + sizes
            ), hashes

    items = benchmark.selectExpr("string(item_id) AS item_id", f"{TEXT} AS text")
    return checkpoint(
        map_batches(
            items,
            "item_id STRING, words ARRAY<STRING>, hashes ARRAY<BIGINT>",
            extract_windows,
        )
        .groupBy("hashes", "words")
        .agg(*exprs("sort_array(collect_set(item_id)) AS item_ids"))
        .selectExpr("*", "md5(to_json(item_ids)) AS item_set")
    )


def _count_shingle_frequencies(
    docs: DataFrame, bloom_filter: BloomFilter, widths: list[int]
) -> DataFrame:
    """Count the corpus-wide ``frequency`` of each ``shingle`` that passes the Bloom filter."""

    def count_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in split_text_batches(batches):
            yield np.unique(
                _find_candidate_shingles(_tokenize_batch(batch), bloom_filter, widths)[
                    1
                ],
                return_counts=True,
            )

    return (
        map_batches(
            docs.selectExpr(f"{TEXT} AS text"),
            "shingle BIGINT, n BIGINT",
            count_shingles,
        )
        .groupBy("shingle")
        .agg(*exprs("sum(n) AS frequency"))
    )


def _select_prefix_shingles(
    shingles: DataFrame, frequencies: DataFrame, matching: MatchConfig
) -> DataFrame:
    """Select each window's ``m + 1`` rarest shingles, where ``m`` is the allowed mismatch count."""
    threshold = Fraction(str(matching.containment))
    min_matches = (
        f"ceil(bigint(n_shingles) * {threshold.numerator} / {threshold.denominator})"
    )
    rank = (
        "row_number() OVER (PARTITION BY words ORDER BY frequency NULLS FIRST, place)"
    )
    return (
        lookup(shingles, frequencies, ["shingle"])
        .selectExpr("*", f"{min_matches} AS needed", f"{rank} AS rank")
        .filter("rank <= n_shingles - needed + 1 AND frequency > 0")
        .drop("rank", "frequency")
    )


def _probe(
    docs: DataFrame, bloom_filter: BloomFilter, widths: list[int], context_radius: int
) -> DataFrame:
    """Emit one row per document with a null shingle, plus one per shingle that passes the filter.

    Shingle rows include the shingle's ``position`` and the surrounding ``context`` words, of which
    ``lead`` precede the shingle.
    """

    def probe_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in split_text_batches(batches):
            words = _tokenize_batch(batch)
            doc_columns = [batch["row"], batch["key"], pa.array(words.counts)]
            yield *doc_columns, *[pa.nulls(len(batch))] * 4
            positions, hashes = _find_candidate_shingles(words, bloom_filter, widths)
            for offset in range(0, len(positions), _PROBES_PER_BATCH):
                chunk = slice(offset, offset + _PROBES_PER_BATCH)
                starts = positions[chunk]
                row_indices = np.searchsorted(words.bounds, starts, side="right") - 1
                context_starts = np.maximum(
                    starts - context_radius, words.bounds[row_indices]
                )
                context_ends = np.minimum(
                    starts + max(widths) + context_radius, words.bounds[row_indices + 1]
                )
                shingle_columns = (
                    hashes[chunk],
                    starts - words.bounds[row_indices],
                    starts - context_starts,
                )
                chunk_doc_columns = (column.take(row_indices) for column in doc_columns)
                yield *chunk_doc_columns, *shingle_columns, words.spell(
                    context_starts, context_ends
                )

    keyed_docs = docs.select("doc_id", "text").selectExpr(
        "monotonically_increasing_id() AS row",
        f"{DOCUMENT_KEY} AS key",
        f"{TEXT} AS text",
    )
    schema = (
        f"row BIGINT, key {_KEY_SCHEMA}, n_words BIGINT,"
        " shingle BIGINT, position BIGINT, lead INT, context ARRAY<STRING>"
    )
    return map_batches(keyed_docs, schema, probe_partition)


def _find_candidate_shingles(
    words: WordBatch, bloom_filter: BloomFilter, widths: list[int]
) -> tuple[np.ndarray, np.ndarray]:
    """Return positions and hashes of complete shingles of the given widths that pass the filter."""
    positions = []
    hashes = []
    remaining = words.remaining
    for width, shingles in zip(widths, words.shingles(*widths), strict=True):
        candidates = bloom_filter.find(shingles)
        positions.append(candidates[remaining[candidates] >= width])
        hashes.append(shingles[positions[-1]])
    return np.concatenate(positions), np.concatenate(hashes)


def _tokenize_batch(batch: pa.RecordBatch) -> WordBatch:
    return split_words(batch["text"], ALPHANUMERIC, lower=True)
