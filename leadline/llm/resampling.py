"""Importance resampling to select documents that resemble a target corpus.

Based on Xie et al., "Data Selection for Language Models via Importance Resampling" (2023). Unigrams
and bigrams of words and punctuation runs are hashed into buckets, giving one distribution for the
target and one for the raw corpus. A document's weight is the likelihood ratio of its n-grams under
the two. Adding Gumbel noise to the log weights and taking the top ``k`` samples ``k`` documents
without replacement, in proportion to their weights.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import desc_nulls_last

from leadline.llm.corpus import (
    DOCUMENT_KEY,
    TEXT,
    Columns,
    annotate,
    map_batches,
    split_text_batches,
)
from leadline.llm.words import ALPHANUMERIC_OR_PUNCTUATION, split_words
from leadline.operators.ordering import with_row_numbers
from leadline.session import checkpoint

_RANDOM_BITS = 52


def fit_log_ratios(
    target: DataFrame, raw: DataFrame, n_buckets: int = 10_000, prior: float = 10.0
) -> np.ndarray:
    """Return the log ratio of target probability to raw probability for each bucket.

    Target counts are smoothed with an average of ``prior`` pseudo-counts per bucket, distributed
    like the raw corpus, so a small target gives ratios near 1 and an empty one exactly 1. Null texts
    have no n-grams.
    """
    raw_counts = _count_buckets(raw, n_buckets) + 1
    raw_probs = raw_counts / raw_counts.sum()
    target_counts = _count_buckets(target, n_buckets)
    return np.log(
        (target_counts / raw_probs + prior * n_buckets)
        / (target_counts.sum() + prior * n_buckets)
    )


def add_importance_weights(docs: DataFrame, log_ratios: np.ndarray) -> DataFrame:
    """Add ``n_grams`` and ``log_weight``, replacing existing columns with those names.

    Each row is weighted independently on its full text. A null or empty text gets 0 for both.
    """

    def compute_weights(texts: pa.Array) -> Columns:
        bucket_ids, doc_indices = _hash_ngrams(texts, len(log_ratios))
        ngram_counts = np.bincount(doc_indices, minlength=len(texts))
        return ngram_counts, np.bincount(
            doc_indices, log_ratios[bucket_ids], len(texts)
        )

    return annotate(docs, "n_grams BIGINT, log_weight DOUBLE", compute_weights)


def resample(
    docs: DataFrame, log_ratios: np.ndarray, fraction: float, seed: int = 0
) -> DataFrame:
    """Sample a fraction of the rows, returning all with ``doc_id``, weights, ``rank`` and ``kept``.

    ``score`` is the log weight per n-gram, which is comparable across text lengths. Exactly
    ``round(fraction * n)`` of the ``n`` rows with at least one n-gram are kept; null and empty texts
    rank last and are never kept. The noise depends only on the seed, id and text, so the sample is
    independent of partitioning. Duplicate rows tie and get consecutive ranks, null ids are treated
    like any other id, and other columns are ignored. Texts are never truncated, and empty input
    gives empty output. Ranking uses a range-partitioned sort, so no task holds the whole sample.
    """
    random_bits = f"shiftrightunsigned(xxhash64({seed}, key), {64 - _RANDOM_BITS})"
    gumbel_noise = f"-ln(-ln(({random_bits} + 0.5D) / {1 << _RANDOM_BITS}))"
    keyed_docs = docs.selectExpr(f"{DOCUMENT_KEY} AS key", "text")
    weighted = checkpoint(add_importance_weights(keyed_docs, log_ratios).drop("text"))
    sample_size = round(fraction * weighted.filter("n_grams > 0").count())
    perturbed = weighted.selectExpr(
        "*",
        "0 AS corpus",
        f"if(n_grams > 0, log_weight + {gumbel_noise}, NULL) AS perturbed",
    )
    order_by = [desc_nulls_last("perturbed"), "key"]
    return with_row_numbers(
        perturbed, ["corpus"], order_by, position_type="BIGINT"
    ).selectExpr(
        "key.doc_id",
        "n_grams",
        "log_weight",
        "log_weight / greatest(n_grams, 1) AS score",
        "position AS rank",
        f"position <= {sample_size} AND n_grams > 0 AS kept",
    )


def _count_buckets(docs: DataFrame, n_buckets: int) -> np.ndarray:
    """Count n-grams per bucket across all texts, pre-aggregating within each partition."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        counts = np.zeros(n_buckets, np.int64)
        for batch in split_text_batches(batches):
            counts += np.bincount(
                _hash_ngrams(batch["text"], n_buckets)[0], minlength=n_buckets
            )
        yield np.flatnonzero(counts), counts[counts > 0]

    partial_counts = map_batches(
        docs.selectExpr(f"{TEXT} AS text"), "bucket INT, n BIGINT", count_partition
    )
    bucket_ids, total_counts = (
        partial_counts.groupBy("bucket").sum("n").toArrow().columns
    )
    return np.bincount(bucket_ids.to_numpy(), total_counts.to_numpy(), n_buckets)


def _hash_ngrams(texts: pa.Array, n_buckets: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the bucket and document index of every unigram and bigram."""
    words = split_words(texts, ALPHANUMERIC_OR_PUNCTUATION, lower=True)
    unigrams, bigrams = words.shingles(1, 2)
    doc_indices = words.owners
    has_next_word = words.remaining > 1
    hashes = np.concatenate([unigrams, bigrams[has_next_word]])
    return (hashes & 0x7FFFFFFF) * n_buckets >> 31, np.concatenate(
        [doc_indices, doc_indices[has_next_word]]
    )
