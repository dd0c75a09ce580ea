import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from leadline.llm import queries
from leadline.llm.near_duplicates import drop_near_duplicates, group_near_duplicates
from leadline.llm.sketches import SimilarityConfig, count_union_sketch_matches
from leadline.llm.verification import LinkVerifier
from tests.llm.corpora import (
    collect_multiset,
    documents,
    edge_case_rows,
    random_text,
    stored,
)


def extract_shingles(text, width):
    words = (text or "").encode().lower().split()
    return {
        tuple(words[n : n + width])
        for n in range(max(len(words) - width + 1, bool(words)))
    }


def reference_near_duplicates(rows, width=5):
    shingle_sets = [extract_shingles(text, width) for _, text in rows]
    groups = [{n} for n in range(len(rows))]
    for (n, left), (m, right) in combinations(enumerate(shingle_sets), 2):
        n_shared = len(left & right) if m not in groups[n] else 0
        if n_shared and 100 * n_shared >= 80 * (len(left) + len(right) - n_shared):
            groups[n] |= groups[m]
            for member in groups[n]:
                groups[member] = groups[n]
    for (doc_id, _), shingles, group in zip(rows, shingle_sets, groups, strict=True):
        component_id = min({rows[member][0] for member in group} - {None}, default=None)
        yield doc_id, len(shingles), component_id, doc_id == component_id


def apply_random_edits(text, seed, n_edits):
    rng, words = random.Random(seed), text.split()
    for position in rng.sample(range(len(words)), n_edits):
        words[position] = f"edit{rng.randrange(2)}"
    return " ".join(words)


@pytest.fixture
def compared_pairs(monkeypatch):
    """Record the number of candidate pairs submitted to each verification round."""
    counts, original_links = [], LinkVerifier.links

    def spy_links(verifier, requests):
        counts.append(
            requests.selectExpr("coalesce(sum(size(partners)), 0)").first()[0]
        )
        return original_links(verifier, requests)

    monkeypatch.setattr(LinkVerifier, "links", spy_links)
    return counts


def test_union_sketch_is_bottom_k_of_both_sketches():
    rng = np.random.default_rng(0)
    sketch, *others = (
        np.sort(rng.choice(30, n, replace=False)) for n in (8, 8, 8, 3, 1, 8)
    )
    unions = [sorted({*sketch, *other})[:8] for other in others]
    expected = [
        len({*union} & {*sketch} & {*other}) for union, other in zip(unions, others)
    ]
    assert count_union_sketch_matches(sketch, others, 8)[0].tolist() == expected


def test_rejects_too_small_sketch_size():
    with pytest.raises(ValueError, match="too small"):
        SimilarityConfig(sketch_size=8)


@pytest.mark.parametrize("pivots", [2, 256])
def test_groups_near_similarity_threshold_match_brute_force(spark, pivots):
    texts = [
        apply_random_edits(random_text(base_seed, 130), n, 1 + n % 4)
        for base_seed in range(3)
        for n in range(70)
    ]
    chain_words = random_text(9, 700).split()
    texts += [
        " ".join(chain_words[start : start + 94])
        for start in (*range(0, 400, 10), 401, 412)
    ]
    texts += [random_text(n, n % 9, vocabulary=2).upper() for n in range(60)] + texts[
        :30
    ]
    random.Random(0).shuffle(texts)
    rows = list(enumerate(texts))
    groups_df = group_near_duplicates(documents(spark, rows), pivots=pivots)
    assert collect_multiset(groups_df) == Counter(reference_near_duplicates(rows))


def test_skewed_groups_and_templates_avoid_all_pairs_comparison(
    uncoalesced, compared_pairs
):
    copies = [random_text(0, 100)] * 1000
    near_copies = [f"{random_text(1, 100)} tail{n}" for n in range(1000)]
    templated = [
        f"{random_text(2, 100)} {random_text(10 + n, 14 + n % 50)}" for n in range(1000)
    ]
    docs = documents(uncoalesced, enumerate(copies + near_copies + templated))
    component_sizes = collect_multiset(group_near_duplicates(docs), "component_id")
    assert component_sizes == {(0,): 1000, (1000,): 1000} | {
        (n,): 1 for n in range(2000, 3000)
    }
    assert sum(compared_pairs) < 10_000


def test_handles_edge_case_rows(spark):
    rows = [
        *edge_case_rows(),
        (3, apply_random_edits(random_text(2, 150_000), 0, 50)),
        (4, "WORD\n"),
        (5, ""),
    ]
    docs = documents(spark, rows)
    expected = list(reference_near_duplicates(rows))
    assert collect_multiset(group_near_duplicates(docs)) == Counter(expected)
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.dtypes == docs.dtypes
    assert collect_multiset(deduplicated_df, "doc_id", "text") == {
        row: 1 for row, e in zip(rows, expected) if e[-1]
    }


def test_handles_empty_input(spark):
    assert group_near_duplicates(documents(spark, [])).isEmpty()


def test_sample_groups_match_brute_force(spark, sample):
    expected = reference_near_duplicates(
        stored(sample, "documents", "doc_id", "text"), width=4
    )
    assert collect_multiset(queries.near_duplicate_groups(spark, sample)) == Counter(
        expected
    )
