"""Sample documents whose n-grams are more likely under a target dataset than under their corpus.

Based on Xie et al., "Data Selection for Language Models via Importance Resampling" (2023). Each
n-gram is mapped to a bucket by ``head_tail``. Exact bucket counts for the target and the corpus
give each bucket a log-likelihood ratio (its gain), and a document's weight is the sum of its
features' gains. Taking the top weights after adding Gumbel noise samples without replacement.

Gains and noise are integers, in thousandths of a nat. Their sums do not depend on batching or task
order, so samples are exactly reproducible. No text is shuffled.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import asc_nulls_last, desc

from leadline.functions.sql import literal
from leadline.llm.corpus import TEXT, Columns, annotate, map_batches, split_text_batches
from leadline.llm.head_tail import Head, HeadSize, split_feature_words, fit_head
from leadline.llm.words import totals
from leadline.operators.ordering import with_row_numbers
from leadline.operators.rows import union_by_name
from leadline.session import checkpoint

_STEPS_PER_NAT = 1000
# approx_percentile has a relative error of 1 / accuracy. The cutoff allows a 10x safety margin.
_PERCENTILE_ACCURACY = 10_000


@dataclass(frozen=True)
class FeatureConfig:
    """N-grams of 1 to ``longest`` words, including repeats, hashed into ``buckets`` buckets."""

    longest: int = 3
    buckets: int = 10_000
    head: HeadSize = HeadSize()


@dataclass(frozen=True)
class ImportanceModel:
    """A fitted model: the n-gram to bucket mapping and each bucket's log-likelihood ratio."""

    head: Callable[[], Head]
    longest: int
    gains: np.ndarray


def fit_importance(
    docs: DataFrame, target: DataFrame, config: FeatureConfig = FeatureConfig()
) -> ImportanceModel:
    """Fit the model to the ``text`` feature counts of both tables, with add-one smoothing.

    Duplicate rows count once per occurrence, null texts have no features, and other columns are
    ignored. A table without features gets a uniform distribution.
    """
    head = fit_head(docs, config.buckets, config.head).broadcast(docs.sparkSession)
    raw_counts, target_counts = (
        count_bucket_features(df, head, config.longest) + 1 for df in (docs, target)
    )
    ratios = (
        target_counts
        * float(raw_counts.sum())
        / (raw_counts * float(target_counts.sum()))
    )
    gains = [math.floor(_STEPS_PER_NAT * math.log(ratio)) for ratio in ratios]
    return ImportanceModel(head, config.longest, np.array(gains, np.int64))


def count_bucket_features(
    docs: DataFrame, head: Callable[[], Head], max_ngram: int
) -> np.ndarray:
    """Count features per bucket across all texts. Each task emits at most one row per bucket."""
    n_buckets = head().buckets

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        counts = np.zeros(n_buckets, np.int64)
        for batch in split_text_batches(batches):
            for _, buckets in head().features(
                split_feature_words(batch["text"]), max_ngram
            ):
                counts += np.bincount(buckets, minlength=n_buckets)
        yield np.flatnonzero(counts), counts[counts > 0]

    partial = map_batches(
        docs.selectExpr(f"{TEXT} AS text"), "bucket INT, n BIGINT", count_partition
    )
    buckets, sums = partial.groupBy("bucket").sum("n").toArrow().columns
    counts = np.zeros(n_buckets, np.int64)
    counts[buckets.to_numpy()] = sums.to_numpy()
    return counts


def add_weights(docs: DataFrame, model: ImportanceModel) -> DataFrame:
    """Add ``n_words``, ``n_features`` and ``weight``, replacing existing columns of those names.

    A row's weight depends only on its full text. Null or empty texts get 0 in all three columns.
    """

    def compute_weights(texts: pa.Array) -> Columns:
        words = split_feature_words(texts)
        feature_counts, weights = np.zeros((2, len(texts)), np.int64)
        for starts, buckets in model.head().features(words, model.longest):
            bounds = np.searchsorted(starts, words.bounds)
            feature_counts += np.diff(bounds)
            weights += totals(model.gains[buckets], bounds)
        return words.counts, feature_counts, weights

    return annotate(
        docs, "n_words BIGINT, n_features BIGINT, weight BIGINT", compute_weights
    )


def sample_by_importance(
    docs: DataFrame,
    model: ImportanceModel,
    percent: int = 5,
    min_words: int = 20,
    seed: int = 42,
) -> DataFrame:
    """Sample ``percent`` percent, rounded down, of the rows with at least ``min_words`` words.

    Returns every row with ``doc_id``, the ``add_weights`` columns, ``score`` (weight plus noise)
    and ``rank`` in the sample, which is null for unselected rows. The noise depends only on the
    seed and the id. Ties are broken by ascending id, nulls last. Duplicate rows are separate
    candidates with consecutive ranks. Texts are never truncated, other columns are ignored, and
    empty input gives empty output.

    Only rows above a conservative percentile cutoff are sorted. The sort is range-partitioned, so
    no single task holds the whole sample.
    """
    if not 0 <= percent <= 100:
        raise ValueError("percent must be between 0 and 100")
    digest = f"sha2(concat({literal(f'{seed}:')}, coalesce(string(doc_id), '')), 256)"
    uniform = f"(bigint(conv(left({digest}, 8), 16, 10)) + 0.5D) / {1 << 32}"
    noise = f"floor(-{_STEPS_PER_NAT} * ln(-ln({uniform})))"
    weighted = add_weights(docs.selectExpr("bigint(doc_id) AS doc_id", "text"), model)
    scored = checkpoint(
        weighted.selectExpr("* EXCEPT (text)", f"weight + {noise} AS score")
    )

    is_eligible = f"n_words >= {min_words}"
    quantile = max(0.0, 1 - percent / 100 - 10 / _PERCENTILE_ACCURACY)
    percentile = (
        f"approx_percentile(score, {literal(quantile)}, {_PERCENTILE_ACCURACY})"
    )
    n_eligible, cutoff = (
        scored.filter(is_eligible).selectExpr("count(*)", percentile).first()
    )
    is_candidate = f"({is_eligible} AND score >= {cutoff or 0})"
    candidates = scored.filter(is_candidate).selectExpr("*", "0 AS corpus")
    order = [desc("score"), asc_nulls_last("doc_id"), "n_features"]
    ranked = with_row_numbers(candidates, ["corpus"], order, position_type="BIGINT")
    return union_by_name([ranked, scored.filter(f"NOT {is_candidate}")]).selectExpr(
        *scored.columns,
        f"if(position <= {n_eligible * percent // 100}, position, NULL) AS rank",
    )
