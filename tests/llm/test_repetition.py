import random
import re
import tracemalloc
from collections import Counter
from itertools import groupby
from os.path import commonprefix

import pyarrow as pa
import pytest

from leadline.llm import queries
from leadline.llm.repetition import (
    QualityRules,
    apply_quality_rules,
    measure_repetition,
)
from leadline.llm.suffix_arrays import build_suffix_array
from leadline.llm.words import NON_SPACE, split_words
from tests.llm.corpora import (
    collect_multiset,
    documents,
    edge_case_rows,
    random_text,
    stored,
)

WORD = re.compile(r"[^\x20\x09-\x0D]+")
BASE_COLUMNS = [
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]


def find_repeated_positions(words, width):
    ngrams = [tuple(words[n : n + width]) for n in range(len(words) - width + 1)]
    counts = Counter(ngrams)
    return {
        n + k
        for n, ngram in enumerate(ngrams)
        if counts[ngram] > 1
        for k in range(width)
    }


def reference_base_measures(doc_id, text):
    text = text or ""
    words = WORD.findall(text)
    lines = list(filter(WORD.search, text.split("\n")))
    n_repeat_words = len(find_repeated_positions(words, 5))
    counts = len(words), sum(map(len, words)), sum(map(text.count, "#*$%&|<>"))
    failed = len(words) < 10 or 100 * n_repeat_words > 20 * len(words)
    return doc_id, *counts, len(lines) - len(set(lines)), n_repeat_words, failed


@pytest.mark.parametrize("words_at_once", [16, 1 << 18])
def test_suffix_array_matches_naive_sort(monkeypatch, words_at_once):
    monkeypatch.setattr("leadline.llm.suffix_arrays._WORDS_AT_ONCE", words_at_once)
    texts = [random_text(n, n % 70, vocabulary=1 + n % 3) for n in range(200)]
    words = split_words(pa.array(texts), NON_SPACE)
    doc_indices = words.owners.tolist()
    codes = words.codes.tolist()
    suffixes = [
        [doc_index, *codes[n : words.bounds[doc_index + 1]]]
        for n, doc_index in enumerate(doc_indices)
    ]
    suffix_array, lcp = build_suffix_array(words)
    assert [suffixes[n] for n in suffix_array] == sorted(suffixes)
    adjacent_pairs = zip([[], *sorted(suffixes)], sorted(suffixes))
    assert lcp.tolist() == [len(commonprefix(pair)[1:]) for pair in adjacent_pairs]


def test_peak_memory_does_not_grow_with_repeat_length():
    words = split_words(pa.array([f"{random_text(1, 1000)} " * 1000]), NON_SPACE)
    tracemalloc.start()
    _, lcp = build_suffix_array(words)
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert lcp.max() == 999_000 and peak_bytes < 44 * len(lcp)


def test_repeat_spans_and_longest_repeat_match_ngram_reference(spark):
    rng = random.Random(0)
    texts = [
        "".join(rng.choices(["é ", "😀b\n", " c\t"], k=n % 45)) for n in range(300)
    ]
    for row in measure_repetition(documents(spark, enumerate(texts)), 3).collect():
        matches = list(WORD.finditer(row.text))
        words = [match[0] for match in matches]
        positions = find_repeated_positions(words, 3)
        runs = [
            [*run]
            for is_repeated, run in groupby(range(len(words)), positions.__contains__)
            if is_repeated
        ]
        assert row.repeat_spans == [
            (matches[r[0]].start(), matches[r[-1]].end()) for r in runs
        ]
        assert row.repeat_chars == sum(len(words[n]) for n in positions)
        lengths = [n for n in range(3, len(words)) if find_repeated_positions(words, n)]
        assert row.longest_repeat == max(lengths, default=0)


def test_quality_thresholds_at_boundary_values(spark):
    def repeat_passage(passage, n_filler_words):
        return (
            f"{passage} {' '.join(f'{n:03d}' for n in range(n_filler_words))} {passage}"
        )

    five_words = "aaa bbb ccc ddd eee"
    cases = {
        repeat_passage(five_words, 40): (False, True),
        repeat_passage(five_words, 39): (True, False),
        repeat_passage(five_words + "e", 40): (False, False),
        repeat_passage(five_words + " fff", 200): (False, True),
        repeat_passage(five_words + " fff ggg", 200): (False, False),
        repeat_passage("", 10): (False, True),
        repeat_passage("", 9): (True, False),
    }
    rules = QualityRules(max_repeat_words=6)
    result_df = apply_quality_rules(documents(spark, enumerate(cases)), rules)
    assert {
        row.text: (row.base_failed, row.kept) for row in result_df.collect()
    } == cases


def test_handles_edge_case_rows_and_empty_input(spark):
    repetitive_rows = [(1, "la " * 200_000), (2, "<a>\n \n \n<a>\n<a>\r\n<a>")]
    for rows in (edge_case_rows() + repetitive_rows, [(1, "")], []):
        result_df = apply_quality_rules(documents(spark, rows))
        assert collect_multiset(result_df, "doc_id", *BASE_COLUMNS) == Counter(
            reference_base_measures(*row) for row in rows
        )


def test_sample_metrics_match_ngram_reference(spark, sample):
    rows = stored(sample, "documents", "doc_id", "text")
    result_df = queries.repetition_quality(spark, sample)
    assert collect_multiset(result_df, "doc_id", *BASE_COLUMNS) == Counter(
        reference_base_measures(*row) for row in rows
    )
    assert result_df.filter("base_failed AND kept").isEmpty()
