import math
import re
import zlib
from collections import Counter
from hashlib import sha256

import pyarrow as pa
import pytest

from leadline.llm import head_tail, queries
from leadline.llm.head_tail import Head, HeadSize, split_feature_words, fit_head
from leadline.llm.target_selection import (
    FeatureConfig,
    sample_by_importance,
    fit_importance,
    add_weights,
)
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assert_matches_reference_sql,
    collect_multiset,
    documents,
    edge_case_rows,
    random_text,
)


def split_words(text):
    return re.findall(rb"[0-9a-z\x80-\xff]+", (text or "").encode().lower())


def hash_ngrams_to_buckets(text, widths=(1, 2, 3)):
    words = split_words(text)
    ngrams = (
        words[start : start + width]
        for width in widths
        for start in range(len(words) - width + 1)
    )
    return [zlib.crc32(b" ".join(ngram)) % 10_000 for ngram in ngrams]


def reference_selection(rows, target_rows, percent):
    raw_counts = Counter(
        bucket for _, text in rows for bucket in hash_ngrams_to_buckets(text)
    )
    target_counts = Counter(
        bucket for _, text in target_rows for bucket in hash_ngrams_to_buckets(text)
    )
    smoothed_totals = raw_counts.total() + 10_000, target_counts.total() + 10_000
    log_ratios = {
        bucket: math.floor(
            1000
            * math.log(
                (target_counts[bucket] + 1)
                * smoothed_totals[0]
                / ((n + 1) * smoothed_totals[1])
            )
        )
        for bucket, n in raw_counts.items()
    }
    scored = []
    for doc_id, text in rows:
        hash_bits = int(
            sha256(f"42:{'' if doc_id is None else doc_id}".encode()).hexdigest()[:8],
            16,
        )
        gumbel_noise = math.floor(
            -1000 * math.log(-math.log((hash_bits + 0.5) / 2**32))
        )
        buckets = hash_ngrams_to_buckets(text)
        weight = sum(map(log_ratios.get, buckets))
        scored.append(
            (
                doc_id,
                len(split_words(text)),
                len(buckets),
                weight,
                weight + gumbel_noise,
            )
        )
    scored.sort(key=lambda row: (row[1] < 20, -row[4], row[0] is None, row[0], row[2]))
    sample_size = sum(row[1] >= 20 for row in scored) * percent // 100
    return Counter(
        (*row, rank if rank <= sample_size else None)
        for rank, row in enumerate(scored, 1)
    )


@pytest.mark.parametrize(
    ("words", "pairs"),
    [
        ([], []),
        (["w1", "w2", "é", "y" * 31, "y" * 32], []),
        (
            ["w1", "w2", "w3", "é"],
            [("w1", "w2"), ("w3", "w3"), ("é", "w1"), ("w1", "w4")],
        ),
    ],
)
def test_head_and_tail_features_match_crc_of_joined_words(words, pairs):
    texts = [text or "" for text in EDGE_CASE_TEXTS]
    texts += [random_text(1, 400, 6), f"é W1,w2 {'y' * 31} {'y' * 32}"]
    features = Head.of(words, pairs, 10_000).features(
        split_feature_words(pa.array(texts)), 4
    )
    for width, (_, buckets) in enumerate(features, 1):
        assert buckets.tolist() == [
            b for text in texts for b in hash_ngrams_to_buckets(text, [width])
        ]


def test_computes_crc_directly_only_for_ngrams_ending_in_tail_word(spark, monkeypatch):
    corpus = documents(spark, [(1, "a b " * 50 + "c c c rare"), (2, None)])
    head = fit_head(corpus, 10_000, HeadSize(words=2, pairs=1))
    crc_inputs = []
    original_crc32 = zlib.crc32
    monkeypatch.setattr(
        head_tail.zlib,
        "crc32",
        lambda *args: crc_inputs.append(args[0]) or original_crc32(*args),
    )
    list(head.features(split_feature_words(pa.array(["a b b a c a"])), 3))
    assert [data for data in crc_inputs if data != b" "] == [b"c"] * 3


@pytest.mark.parametrize(("percent", "head"), [(5, HeadSize()), (100, HeadSize(0, 0))])
def test_sampling_edge_case_rows_matches_reference(uncoalesced, percent, head):
    rows = [
        *edge_case_rows(),
        *((n, random_text(n % 150, 17 + n % 7, 40)) for n in range(400)),
    ]
    target_rows = [(1, random_text(7, 300, 20)), (1, None), (None, random_text(1, 30))]
    docs = documents(uncoalesced, rows).repartition(5)
    model = fit_importance(
        docs, documents(uncoalesced, target_rows), FeatureConfig(head=head)
    )
    assert collect_multiset(
        sample_by_importance(docs, model, percent)
    ) == reference_selection(rows, target_rows, percent)
    assert add_weights(docs, model).columns[-3:] == ["n_words", "n_features", "weight"]


def test_breaks_score_ties_by_smaller_doc_id(spark):
    rows = [(n, random_text(1, 20)) for n in range(3000)]
    docs = documents(spark, rows)
    actual = collect_multiset(
        sample_by_importance(docs, fit_importance(docs, docs.limit(0)), 50)
    )
    assert actual == reference_selection(rows, [], 50)
    assert len({row[4] for row in actual if row[5]}) < 1500


@pytest.mark.parametrize("rows", [[], [(1, None), (2, "too short")]])
def test_samples_nothing_without_eligible_documents(spark, rows):
    docs = documents(spark, rows)
    assert collect_multiset(
        sample_by_importance(docs, fit_importance(docs, docs))
    ) == reference_selection(rows, rows, 5)


def test_target_sample_matches_reference_sql(spark, sample):
    result_df = queries.target_sample(spark, sample)
    assert {dtype for _, dtype in result_df.dtypes} == {"bigint"}
    assert_matches_reference_sql(result_df, "target_sample", sample)
