import re
from collections import Counter
from itertools import permutations

import pytest

from leadline.llm import queries
from leadline.llm.filter_audit import audit_filters
from tests.llm.corpora import (
    assert_matches_reference_sql,
    collect_multiset,
    edge_case_rows,
    random_text,
    table,
    with_conflicting_columns,
)


def run_audit(spark, rows, labels=(), **options):
    docs_df = with_conflicting_columns(
        table(spark, rows, "doc_id BIGINT, text STRING, source STRING")
    )
    labels_df = with_conflicting_columns(
        table(spark, labels, "doc_id BIGINT, quality INT, toxic INT")
    )
    return audit_filters(docs_df, labels_df, **options)


def failed_filters(doc_id, text, rows):
    words = re.findall(r"[^ \t-\r]+", text)
    same_text_ids = [
        other_id
        for other_id, other_text, _ in rows
        if (other_text or "") == text and other_id is not None
    ]
    conditions = {
        "A": len(words) < 200,
        "B": 2 * len(set(words)) < len(words),
        "C": 50 * len(re.findall("[A-Z]", text)) > len(text),
        "D": re.search("[#$%&*|]", text),
        "E": doc_id is not None and min(same_text_ids) < doc_id,
    }
    return {letter for letter, fails in conditions.items() if fails}


def reference_filter_audit(rows, labels):
    quality_ids, toxic_ids = (
        {row[0] for row in labels if row[n] == 1} - {None} for n in (1, 2)
    )
    filter_results = [
        (source or "", n, failed_filters(n, text or "", rows))
        for n, text, source in rows
    ]
    steps, shapley = [], Counter()
    for source in {row[0] for row in filter_results}:
        source_docs = [row[1:] for row in filter_results if row[0] == source]
        for order in map("".join, permutations("ABCDE")):
            remaining = source_docs
            for step, letter in enumerate(order, 1):
                removed = [doc_id for doc_id, failed in remaining if letter in failed]
                remaining = [
                    (doc_id, failed)
                    for doc_id, failed in remaining
                    if letter not in failed
                ]
                redundant = sum(letter in failed for _, failed in source_docs) - len(
                    removed
                )
                exclusive = sum(failed == {letter} for _, failed in source_docs)
                removed_by_label = (
                    sum(doc_id in labeled_ids for doc_id in removed)
                    for labeled_ids in (quality_ids, toxic_ids)
                )
                steps.append(
                    (
                        source,
                        order,
                        step,
                        len(remaining),
                        len(removed),
                        redundant,
                        exclusive,
                        *removed_by_label,
                    )
                )
                shapley[source, letter] += len(removed)
    letters = (row[1][row[2] - 1] for row in steps)
    return Counter(
        (*row, shapley[row[0], c], c) for row, c in zip(steps, letters, strict=True)
    )


def test_edge_case_counts_match_brute_force_over_all_filter_orders(uncoalesced):
    boundary_texts = [
        *(random_text(8, length) for length in (199, 200)),
        *("a b " * 2 + extra for extra in ("", "a")),
        *("É" + "A" + "é" * length for length in (47, 48)),
        *(f"{random_text(9, 300)} {symbol}" for symbol in "#$%&*|<"),
        *[random_text(10, 250)] * 30,
        random_text(11, 250, 20).upper(),
    ]
    texts = [*edge_case_rows(), *enumerate(boundary_texts)]
    rows = [
        (*row, ["web", None, "", "it's {odd}"][n % 4]) for n, row in enumerate(texts)
    ]
    labels = [(n, n % 2, int(n % 3 == 0)) for n in range(30)]
    labels += [
        (900, 1, None),
        (951, 0, 0),
        (951, 1, 1),
        (951, 1, 1),
        (None, 1, 1),
        (77_777, 1, 1),
    ]
    assert collect_multiset(
        run_audit(uncoalesced, rows, labels)
    ) == reference_filter_audit(rows, labels)


def test_supports_custom_filters_and_rows_beyond_cte_recursion_limit(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.cteRecursionRowLimit", 10)
    rows = [(n, "a b c"[: n % 3 * 2 + 1], str(n // 3)) for n in range(60)]
    steps = run_audit(
        session, rows, filters={"x": "n_words < 3", "y": "nullif(n_words, 2) <> 2"}
    )
    assert collect_multiset(
        steps, "filter_order", "step", "kept", "removed", "redundant", "shapley"
    ) == {
        ("xy", 1, 1, 2, 0, 3): 20,
        ("xy", 2, 0, 1, 1, 3): 20,
        ("yx", 1, 1, 2, 0, 3): 20,
        ("yx", 2, 0, 1, 1, 3): 20,
    }


def test_handles_empty_input_and_rejects_multi_letter_filter_names(spark):
    assert run_audit(spark, [], [(1, 1, 1)]).isEmpty()
    with pytest.raises(ValueError, match="one letter"):
        run_audit(spark, [], filters={"short": "n_words < 3"})


def test_sample_matches_reference_sql(spark, sample):
    steps = queries.filter_interactions(spark, sample)
    assert [dtype for _, dtype in steps.dtypes] == ["string"] * 2 + [
        "int",
        *["bigint"] * 7,
        "string",
    ]
    assert_matches_reference_sql(steps, "filter_interactions", sample)
