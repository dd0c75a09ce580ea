import re
from collections import Counter

import pytest

from leadline.llm import fingerprints
from leadline.llm.fingerprints import (
    FingerprintConfig,
    containment,
    fingerprint_documents,
    jaccard_similarity,
)
from tests.llm.corpora import (
    collect_multiset,
    documents,
    edge_case_rows,
    random_text,
    table,
)


def shingles_of(text):
    data = re.sub(rb"[ \t-\r]+", b" ", (text or "").encode().lower())
    padded = data and data.ljust(24, b"\xff")
    return {padded[offset : offset + 24] for offset in range(len(padded) - 23)}


def hash_shingle(shingle):
    state = 0
    for offset in range(0, len(shingle), 8):
        state ^= int.from_bytes(shingle[offset : offset + 8], "little")
        for multiplier in (0xBF58476D1CE4E5B9, 0x94D049BB133111EB):
            state = state * multiplier % 2**64
            state ^= state >> 31
    return state >> 1


def reference_sketch(scale, *texts):
    hashes = sorted(
        {hash_shingle(shingle) for text in texts for shingle in shingles_of(text)}
    )
    return (
        scale,
        min(hashes, default=None),
        tuple(h for h in hashes if h < 2**63 / scale),
    )


def compare_fingerprints(spark, pairs, *expressions, scales=(32, 32)):
    """Evaluate SQL expressions on the fingerprints ``a`` and ``b`` of each text pair, in input order."""
    pairs_df = table(spark, pairs, "text STRING, other STRING").coalesce(1)
    first_df = fingerprint_documents(pairs_df, FingerprintConfig(scales[0]))
    second_df = first_df.selectExpr("fingerprint AS a", "other AS text")
    both_df = fingerprint_documents(
        second_df, FingerprintConfig(scales[1])
    ).withColumnRenamed("fingerprint", "b")
    return list(map(tuple, both_df.selectExpr(*expressions).collect()))


@pytest.mark.parametrize("scale", [3, 32])
def test_keeps_all_hashes_below_threshold(spark, scale):
    rows = [*edge_case_rows(), *((n, " A\t\nb  " + "é" * n + " ") for n in range(30))]
    docs = documents(spark, rows).selectExpr("*", "1 AS fingerprint")
    result_df = fingerprint_documents(docs, FingerprintConfig(scale))
    assert result_df.columns == docs.columns
    sketches = result_df.select("doc_id", "fingerprint.*").collect()
    assert Counter((*row[:3], tuple(row.hashes)) for row in sketches) == Counter(
        (doc_id, *reference_sketch(scale, text)) for doc_id, text in rows
    )


def test_estimates_containment_in_100x_longer_text(spark):
    book = random_text(1, 100_000)
    passages = [
        book[9000 : 9000 + 1500 * n] + random_text(2, 1100)[: 1500 * (4 - n)]
        for n in range(5)
    ]
    pairs = [(passage, book) for passage in passages]
    estimates = compare_fingerprints(
        spark, pairs, containment("a", "b"), jaccard_similarity("a", "b")
    )
    book_shingles = shingles_of(book)
    for shingles, (containment_score, jaccard_score) in zip(
        map(shingles_of, passages), estimates, strict=True
    ):
        assert containment_score == pytest.approx(
            len(shingles & book_shingles) / len(shingles), abs=0.1
        )
        assert jaccard_score == pytest.approx(
            len(shingles & book_shingles) / len(shingles | book_shingles), abs=0.003
        )
    assert (estimates[0][0], estimates[-1][0]) == (0, 1)


def test_empty_sketches_match_only_on_equal_min_hash(spark):
    pairs = [
        (None, ""),
        ("a  b", "A b"),
        ("a b", "a c"),
        ("", random_text(1, 99)),
        (random_text(1, 99), None),
    ]
    actual = compare_fingerprints(
        spark, pairs, containment("a", "b"), jaccard_similarity("a", "b")
    )
    assert actual == [(1, 1), (1, 1), (0, 0), (0, 0), (0, 0)]
    assert compare_fingerprints(
        spark, pairs[:1], fingerprints.serialize_fingerprint("a")
    ) == [("32::",)]


@pytest.mark.parametrize("scales", [(8, 8), (4, 16), (16, 4)])
def test_fingerprints_merge_and_compare_at_coarser_scale(spark, scales):
    pairs = [
        (random_text(1, 200), random_text(1, 600)),
        (random_text(2, 200), random_text(3, 9)),
        ("short", None),
    ]
    merge_expr = fingerprints.merge_fingerprints("a", "b")
    actual = compare_fingerprints(
        spark, pairs, merge_expr, containment("a", "b"), scales=scales
    )
    for texts, ((scale, min_hash, hashes), _) in zip(pairs, actual, strict=True):
        assert (scale, min_hash, tuple(hashes)) == reference_sketch(max(scales), *texts)
    assert [containment_score for _, containment_score in actual] == [1, 0, 0]


def test_containment_in_hash_pool_matches_reference(uncoalesced):
    corpus = [random_text(1, 500), random_text(2, 500), random_text(2, 500), None]
    new_rows = [
        (1, f"{corpus[0]} {random_text(3, 500)}"),
        *[(2, corpus[1][:900])] * 9,
        (None, corpus[0]),
        (None, ""),
    ]
    pools = [
        fingerprints.build_hash_pool(
            fingerprint_documents(documents(uncoalesced, enumerate(texts)))
        )
        for texts in (corpus[:2], corpus[2:])
    ]
    fingerprinted_df = fingerprint_documents(documents(uncoalesced, new_rows))
    pool_hashes = set(reference_sketch(32, *corpus)[2])
    expected = Counter()
    for doc_id, text in new_rows:
        doc_hashes = set(reference_sketch(32, text)[2])
        n_shared = len(doc_hashes & pool_hashes)
        expected[
            doc_id,
            len(doc_hashes),
            n_shared,
            n_shared / len(doc_hashes) if doc_hashes else None,
        ] += 1
    assert (
        collect_multiset(
            fingerprints.containment_in_pool(fingerprinted_df, pools[0].union(pools[1]))
        )
        == expected
    )


def test_handles_empty_input_and_rejects_invalid_config(spark):
    assert fingerprint_documents(documents(spark, [])).isEmpty()
    with pytest.raises(ValueError, match="multiple of 8"):
        FingerprintConfig(shingle_bytes=20)
