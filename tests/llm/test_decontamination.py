import hashlib
import re
from collections import Counter, defaultdict

import pytest

from leadline.llm import bloom, decontamination, queries
from leadline.llm.decontamination import (
    MatchConfig,
    drop_contaminated,
    find_contamination,
)
from tests.llm.corpora import (
    collect_multiset,
    documents,
    edge_case_rows,
    random_text,
    stored,
    table,
    with_conflicting_columns,
)


def split_words(text):
    return re.findall(
        rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
    )


def reference_contamination(rows, items, ngram_size=10):
    item_ids_by_ngram = defaultdict(set)
    for item_id, text in items:
        words = split_words(text)
        for start in range(max(len(words) - ngram_size + 1, bool(words))):
            item_ids_by_ngram[tuple(words[start : start + ngram_size])].add(item_id)
    ngram_sizes = set(map(len, item_ids_by_ngram))
    for doc_id, text in rows:
        words = split_words(text)
        hit_positions = set()
        matched_ids = set()
        for ngram_size in ngram_sizes:
            for start in range(len(words) - ngram_size + 1):
                if (
                    ngram := tuple(words[start : start + ngram_size])
                ) in item_ids_by_ngram:
                    hit_positions.update(range(start, start + ngram_size))
                    matched_ids |= item_ids_by_ngram[ngram] - {None}
        yield doc_id, len(words), len(hit_positions), ",".join(
            sorted(map(str, matched_ids))
        )


def benchmark(spark, items):
    return with_conflicting_columns(table(spark, items, "item_id BIGINT, text STRING"))


def summary(result):
    return collect_multiset(
        result, "doc_id", "n_words", "n_hit", "array_join(item_ids, ',')"
    )


@pytest.mark.parametrize("filter_cells", [1, 1 << 22])
def test_small_vocabulary_matches_brute_force_reference(
    uncoalesced, monkeypatch, filter_cells
):
    monkeypatch.setattr(bloom, "_MAX_CELLS", filter_cells)
    rows = [(n, random_text(n, n % 40, vocabulary=5)) for n in range(200)]
    items = [(n, random_text(-n, 2 + n % 11, vocabulary=5)) for n in range(1, 15)]
    docs = documents(uncoalesced, rows)
    config = MatchConfig(window_words=5)
    result = find_contamination(docs, benchmark(uncoalesced, items), config)
    assert summary(result) == Counter(reference_contamination(rows, items, 5))


def test_handles_edge_cases_in_documents_and_benchmark(spark):
    rows = [
        *edge_case_rows(),
        (1, "la " * 3000),
        (2, "É-b"),
        (3, "é_B"),
        (4, "a b"),
        (5, "c"),
    ]
    items = [
        (10, random_text(1, 30).upper()),
        *[(9, random_text(1, 12))] * 2,
        (None, random_text(4, 11)),
    ]
    items += [
        (1, None),
        (2, "?!"),
        (3, "Word"),
        (3, "é b"),
        (4, "la " * 12),
        (5, "a b c"),
    ]
    docs = documents(spark, rows)
    expected = list(reference_contamination(rows, items))
    assert summary(find_contamination(docs, benchmark(spark, items))) == Counter(
        expected
    )
    clean_docs = drop_contaminated(docs, benchmark(spark, items))
    assert clean_docs.dtypes == docs.dtypes
    assert collect_multiset(clean_docs, "doc_id", "text") == Counter(
        r for r, e in zip(rows, expected) if not e[2]
    )


def test_prefix_shared_by_all_items_is_verified_once_per_position(spark, monkeypatch):
    original_occurrences = decontamination._occurrences
    hit_counts = []

    def occurrences_spy(*args):
        rows, hits = original_occurrences(*args)
        hit_counts.append(hits.count())
        return rows, hits

    monkeypatch.setattr(decontamination, "_occurrences", occurrences_spy)
    rows, items = (
        [(n, f"{random_text(1, 13)} {side}{n}") for n in range(1000)] for side in "ab"
    )
    result = find_contamination(documents(spark, rows), benchmark(spark, items))
    assert (collect_multiset(result, "n_hit", "size(item_ids)"), hit_counts) == (
        {(13, 1000): 1000},
        [4000],
    )


def test_handles_empty_documents_or_benchmark(spark):
    rows = [(1, "a b")]
    assert summary(
        find_contamination(documents(spark, rows), benchmark(spark, []))
    ) == {(1, 2, 0, ""): 1}
    assert find_contamination(documents(spark, []), benchmark(spark, rows)).isEmpty()


def test_lower_containment_threshold_matches_items_with_one_word_replaced(spark):
    item = "a b c d e f g h i j k l"
    rows = [
        (1, f"x {item.replace('f', 'y')} z"),
        (2, item.replace("c", "y").replace("j", "y")),
    ]
    rows += [(3, item[2:])]
    config = MatchConfig(window_words=50, containment=0.7)
    result = find_contamination(
        documents(spark, rows), benchmark(spark, [(1, item)]), config
    )
    assert {row.doc_id: row.hit_spans for row in result.collect()} == {
        1: [(1, 13)],
        2: [],
        3: [],
    }


def test_sample_matches_brute_force_reference(spark, sample):
    rows = stored(sample, "documents", "doc_id", "text")
    expected = Counter(
        (
            *row,
            ids.count(",") + bool(ids),
            hashlib.sha256(ids.encode()).hexdigest(),
            bool(ids),
        )
        for *row, ids in reference_contamination(
            rows, stored(sample, "benchmark", "item_id", "text")
        )
    )
    assert collect_multiset(queries.benchmark_contamination(spark, sample)) == expected
    assert any(row[-1] for row in expected)
