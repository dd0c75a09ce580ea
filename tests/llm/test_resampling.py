import math
import re
from collections import Counter
from contextlib import nullcontext

import numpy as np
import pytest
import xxhash

from leadline.llm import queries
from leadline.llm.corpus import DOCUMENT_KEY, read_table
from leadline.llm.resampling import fit_log_ratios, resample, add_importance_weights
from tests.llm.corpora import (
    collect_multiset,
    documents,
    edge_case_rows,
    random_text,
    stored,
    table,
)


def test_weight_is_target_to_raw_likelihood_ratio(spark):
    n_buckets = 1 << 20
    target_df = documents(spark, [(1, "a a")])
    raw_df = documents(spark, [(1, "a a"), (2, "b!")])
    log_ratios = fit_log_ratios(target_df, raw_df, n_buckets, prior=1 / n_buckets)
    # The target has "a" twice and "a a" once, plus one pseudo-count that follows the raw distribution.
    unigram_ratio, bigram_ratio = (
        (count * (6 + n_buckets) / (count + 1) + 1) / 4 for count in (2, 1)
    )
    weighted_df = add_importance_weights(
        documents(spark, [(1, "A a"), (2, "b!")]), log_ratios
    )
    assert sorted(collect_multiset(weighted_df, "doc_id", "n_grams", "log_weight")) == [
        (1, 3, pytest.approx(math.log(unigram_ratio * unigram_ratio * bigram_ratio))),
        (2, 3, pytest.approx(3 * math.log(1 / 4))),
    ]


def buckets_of(text):
    def hash_to_bucket(*ngram):
        state = 0
        for word in reversed(ngram):
            state = (
                (state + xxhash.xxh3_64_intdigest(word)) * 0x9E3779B97F4A7C15 % 2**64
            )
            state ^= state >> 32
        return state % 2**31 * 10_000 >> 31

    words = re.findall(
        rb"[0-9a-z\x80-\xff]+|[^0-9a-z\x80-\xff \t-\r]+", text.encode().lower()
    )
    return [*map(hash_to_bucket, words), *map(hash_to_bucket, words, words[1:])]


def test_weights_gumbel_ranks_and_selection_match_reference(spark):
    texts = [f"{random_text(n, 1 + n % 9, vocabulary=30)}, É!" for n in range(300)]
    docs = documents(spark, enumerate(texts))
    raw_counts, target_counts = (
        Counter(sum(map(buckets_of, corpus), [])) for corpus in (texts, texts[:40])
    )

    def log_ratio(bucket):
        raw_prob = (raw_counts[bucket] + 1) / (raw_counts.total() + 10_000)
        return math.log(
            (target_counts[bucket] + 100 * raw_prob)
            / (target_counts.total() + 100)
            / raw_prob
        )

    weights = [sum(map(log_ratio, buckets_of(text))) for text in texts]
    hashes = collect_multiset(docs, "doc_id", f"xxhash64(0, {DOCUMENT_KEY})")
    hash_bits = {n: hash_value % 2**64 >> 12 for n, hash_value in hashes}
    expected_order = sorted(
        hash_bits,
        key=lambda n: math.log(-math.log((hash_bits[n] + 0.5) / 2**52)) - weights[n],
    )
    ranked_df = resample(
        docs, fit_log_ratios(docs.filter("doc_id < 40"), docs, prior=0.01), 0.2
    )
    assert sorted(
        collect_multiset(ranked_df, "rank", "doc_id", "log_weight", "kept")
    ) == [
        (rank, n, pytest.approx(weights[n]), rank <= 60)
        for rank, n in enumerate(expected_order, 1)
    ]


@pytest.mark.parametrize(
    ("labels", "kept"),
    [
        ([], 8),
        ([(1, None)], 8),
        ([(1, 1), (1, 1), (None, 1), (1, 0), (2, None)], 6),
        ([(1, 0)], 0),
    ],
)
def test_empty_null_duplicate_and_all_negative_labels(spark, tmp_path, labels, kept):
    docs = table(
        spark, ((n, random_text(n, 9)) for n in range(8)), "doc_id BIGINT, text STRING"
    )
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    table(spark, labels, "doc_id BIGINT, quality INT").write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    with nullcontext() if kept else pytest.raises(ValueError, match="good quality"):
        assert (
            queries.quality_sample(spark, str(tmp_path)).filter("kept").count() == kept
        )


def test_samples_documents_in_proportion_to_weights(uncoalesced):
    docs = uncoalesced.range(100_000).selectExpr(
        "id AS doc_id", "if(id % 2 = 0, 'a', 'b') AS text"
    )
    target_df = docs.filter("text = 'a' OR doc_id % 8 = 1")
    log_ratios = fit_log_ratios(target_df, docs, prior=1e-6)
    sampled_ids = collect_multiset(
        resample(docs, log_ratios, 0.02).filter("kept"), "doc_id"
    )
    assert len(sampled_ids) == 2000
    assert np.mean([doc_id % 2 == 0 for (doc_id,) in sampled_ids]) == pytest.approx(
        0.8, abs=0.03
    )
    assert (
        collect_multiset(
            resample(docs.repartition(3), log_ratios, 0.02).filter("kept"), "doc_id"
        )
        == sampled_ids
    )
    assert (
        collect_multiset(
            resample(docs, log_ratios, 0.02, seed=1).filter("kept"), "doc_id"
        )
        != sampled_ids
    )


@pytest.mark.parametrize("share", [0, 0.5, 1])
def test_ranks_edge_case_rows_and_never_samples_empty_texts(spark, share):
    docs = documents(spark, edge_case_rows())
    ranked_rows = (
        resample(docs, fit_log_ratios(docs.limit(0), docs), share)
        .sort("rank")
        .collect()
    )
    n_non_empty = sum(bool((text or "").strip()) for _, text in edge_case_rows())
    assert Counter(row.doc_id for row in ranked_rows) == Counter(
        doc_id for doc_id, _ in edge_case_rows()
    )
    assert [
        (row.rank, row.kept, row.n_grams > 0, row.log_weight) for row in ranked_rows
    ] == [
        (n + 1, n < round(share * n_non_empty), n < n_non_empty, 0)
        for n in range(len(ranked_rows))
    ]


def test_handles_empty_input(spark):
    docs = documents(spark, [])
    assert resample(docs, fit_log_ratios(docs, docs), 0.5).isEmpty()


def test_selection_agrees_with_held_out_sample_labels(spark, sample, tmp_path):
    (tmp_path / "documents.parquet").symlink_to(f"{sample}/documents.parquet")
    training_labels_df = read_table(spark, sample, "labels").filter("doc_id % 3 > 0")
    training_labels_df.write.parquet(str(tmp_path / "labels.parquet"))
    kept_by_id = dict(
        collect_multiset(
            queries.quality_sample(spark, str(tmp_path)), "doc_id", "kept"
        ).keys()
    )
    held_out = [
        row for row in stored(sample, "labels", "doc_id", "quality") if row[0] % 3 == 0
    ]
    assert (
        np.mean([kept_by_id[doc_id] for doc_id, is_good in held_out if is_good]) >= 0.9
    )
    assert (
        np.mean([kept_by_id[doc_id] for doc_id, is_good in held_out if not is_good])
        <= 0.3
    )
