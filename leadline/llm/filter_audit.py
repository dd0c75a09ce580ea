"""Audit how corpus filters overlap and what each one removes under every possible ordering.

Each document is reduced to a bitmask with one bit per failed filter, and each corpus part to one
row of counts per mask. These counts are sufficient to evaluate any ordering. A recursive query then
enumerates all prefixes of all orderings: each iteration extends every prefix with each unused
filter, joins the part's mask counts, and computes that step's metrics from the bits applied so far.

Texts are read once and never shuffled. A part has at most ``2 ** filters`` masks regardless of its
document count, and duplicates and labels are looked up with salted joins.
"""

from collections.abc import Mapping

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from leadline.functions.sql import exprs, explode_variants, literal
from leadline.llm.corpus import Columns, annotate
from leadline.llm.words import NON_SPACE, build_byte_classes, split_words, utf8_bytes
from leadline.operators.joins import lookup
from leadline.session import checkpoint

# Maps each filter's letter to its failure condition on the ``compute_document_stats`` columns.
FILTERS = {
    "A": "n_words < 200",
    "B": "100 * n_distinct_words < 50 * n_words",
    "C": "100 * n_capitals > 2 * n_chars",
    "D": "n_symbols > 0",
    "E": "is_copy",
}
# Eight filters already produce 40,320 orderings.
MAX_FILTERS = 8

_CAPITAL_OR_SYMBOL = build_byte_classes(rb"[A-Z]", rb"[#$%&*|]")
_STATS_SCHEMA = "n_chars BIGINT, n_words BIGINT, n_distinct_words BIGINT, n_capitals BIGINT, n_symbols BIGINT"
# Each per-step metric is defined by the count column to sum and a predicate on the mask.
_FAILS = "cell.mask & bit <> 0"
_REACHES = "cell.mask & applied = 0"
_METRICS = {
    "kept": ("documents", f"{_REACHES} AND NOT {_FAILS}"),
    "removed": ("documents", f"{_REACHES} AND {_FAILS}"),
    "redundant": ("documents", f"NOT {_REACHES} AND {_FAILS}"),
    "unique_fails": ("documents", "cell.mask = bit"),
    "good_lost": ("good", f"{_REACHES} AND {_FAILS}"),
    "toxic_lost": ("toxic", f"{_REACHES} AND {_FAILS}"),
}


def audit_filters(
    docs: DataFrame, labels: DataFrame, filters: Mapping[str, str] = FILTERS
) -> DataFrame:
    """Return filter metrics per ``part``, ``filter_order`` and ``step``, including zero counts.

    ``part`` is the document's ``source``, with null mapped to the empty string. ``filter`` is the
    letter applied at that step. The metrics count documents that are ``kept`` after the step,
    ``removed`` by it, ``redundant`` (fail it but were removed earlier) and ``unique_fails`` (fail
    only this filter). ``good_lost`` and ``toxic_lost`` count labelled documents among the removed.
    ``shapley`` is the filter's total removals across all orderings, which equals its Shapley value
    times the number of orderings.

    Every row counts as a document, including duplicates. A document is good or toxic if any label
    with its ``doc_id`` has ``quality`` or ``toxic`` set to 1; a null id matches no label. Null
    texts are treated as empty, long texts are not truncated, and other columns are ignored. Empty
    input returns no rows.
    """
    letters = "".join(filters)
    if (
        not letters.isalpha()
        or list(letters) != list(filters)
        or len(letters) > MAX_FILTERS
    ):
        raise ValueError(f"name 1 to {MAX_FILTERS} filters, each by one letter")
    step_metrics = count_by_filter_prefix(
        count_by_filter_mask(compute_document_stats(docs), labels, filters), letters
    )
    order_prefixes = step_metrics.filter(f"step = {len(filters)}").selectExpr(
        "part",
        "prefix AS filter_order",
        "explode(transform(sequence(1, step), size -> left(prefix, size))) AS prefix",
    )
    return order_prefixes.join(
        step_metrics.hint("merge"), ["part", "prefix"]
    ).selectExpr(
        "part",
        "filter_order",
        "step",
        *_METRICS,
        "sum(removed) OVER (PARTITION BY part, right(prefix, 1)) AS shapley",
        "right(prefix, 1) AS filter",
    )


def compute_document_stats(docs: DataFrame) -> DataFrame:
    """Return each row's ``doc_id``, ``part`` and the statistics that filter conditions can use.

    Words are split on ASCII whitespace and compared exactly. ``n_capitals`` counts A-Z and
    ``n_symbols`` counts the characters ``#$%&*|``. ``is_copy`` is true if a row with a smaller id,
    in any part, has the same SHA-256 text digest. Rows that share an id are therefore not
    duplicates of each other, and rows with a null id take no part in duplicate detection.
    """
    hashed_docs = docs.selectExpr(
        "bigint(doc_id) AS doc_id",
        "coalesce(string(source), '') AS part",
        "unhex(sha2(coalesce(string(text), ''), 256)) AS digest",
        "text",
    )
    doc_stats = checkpoint(
        annotate(hashed_docs, _STATS_SCHEMA, _compute_text_stats).drop("text")
    )
    duplicate_groups = (
        doc_stats.groupBy("digest")
        .agg(*exprs("min(doc_id) AS original", "count(*) AS copies"))
        .filter("copies > 1")
    )
    return lookup(doc_stats, duplicate_groups, ["digest"]).selectExpr(
        "* EXCEPT (digest, original, copies)",
        "coalesce(doc_id > original, false) AS is_copy",
    )


def count_by_filter_mask(
    doc_stats: DataFrame, labels: DataFrame, filters: Mapping[str, str]
) -> DataFrame:
    """Count all ``documents``, and the ``good`` and ``toxic`` ones, per ``part`` and ``mask``.

    Bit n of the mask is set if the n-th failure condition is true. A null result counts as a pass.
    """
    bit_exprs = (
        f"if({condition}, {1 << i}, 0)" for i, condition in enumerate(filters.values())
    )
    doc_masks = doc_stats.selectExpr(
        "doc_id", "part", f"{' | '.join(bit_exprs)} AS mask"
    )
    doc_labels = labels.groupBy(*exprs("bigint(doc_id) AS doc_id")).agg(
        *exprs("bool_or(quality = 1) AS good", "bool_or(toxic = 1) AS toxic")
    )
    return (
        lookup(checkpoint(doc_masks), doc_labels.filter("good OR toxic"), ["doc_id"])
        .groupBy("part", "mask")
        .agg(
            *exprs(
                "count(*) AS documents",
                "count_if(good) AS good",
                "count_if(toxic) AS toxic",
            )
        )
    )


def count_by_filter_prefix(mask_counts: DataFrame, letters: str) -> DataFrame:
    """Compute the last ``step``'s metrics for each ``part`` and ``prefix`` of a filter ordering."""
    collect_expr = "collect_list(struct(mask, documents, good, toxic)) AS cells"
    parts = checkpoint(mask_counts.groupBy("part").agg(*exprs(collect_expr)))
    next_filter_expr = explode_variants(
        {"letter": literal(c), "bit": str(1 << i)} for i, c in enumerate(letters)
    )
    metric_exprs = (
        f"aggregate(cells, 0L, (total, cell) -> total + if({predicate}, cell.{count_col}, 0))"
        for count_col, predicate in _METRICS.values()
    )
    # LIMIT ALL disables Spark's recursion row limit. The query ends once every filter is applied.
    query = f"""
        WITH RECURSIVE steps (part, prefix, step, applied, {", ".join(_METRICS)}) AS (
            SELECT part, '', 0, 0, {", ".join("0L" for _ in _METRICS)} FROM {{parts}}
            UNION ALL
            SELECT part, concat(prefix, letter), step + 1, applied | bit, {", ".join(metric_exprs)}
            FROM (SELECT part, prefix, step, applied, {next_filter_expr} FROM steps)
            JOIN {{parts}} USING (part)
            WHERE applied & bit = 0
        )
        SELECT * EXCEPT (applied) FROM steps WHERE step > 0 LIMIT ALL
    """
    return checkpoint(mask_counts.sparkSession.sql(query, parts=parts))


def _compute_text_stats(texts: pa.Array) -> Columns:
    words = split_words(texts, NON_SPACE)
    doc_word_keys = np.sort(words.owners << 32 | words.codes)
    distinct_counts = np.bincount(
        doc_word_keys[np.diff(doc_word_keys, prepend=-1) != 0] >> 32,
        minlength=len(texts),
    )
    data, offsets = utf8_bytes(texts)
    byte_classes = np.frombuffer(data.translate(_CAPITAL_OR_SYMBOL), np.uint8)
    class_counts = (
        np.diff(np.searchsorted(np.flatnonzero(byte_classes == class_id), offsets))
        for class_id in (1, 2)
    )
    return pc.utf8_length(texts), words.counts, distinct_counts, *class_counts
