"""Tests for language identification. The sentences in this module are synthetic."""

import random
import zlib
from base64 import b64encode
from collections import Counter
from hashlib import shake_128
from string import ascii_lowercase

import numpy as np
import pytest

from leadline.llm import language, queries
from leadline.llm.corpus import read_table
from leadline.llm.language import (
    HypervectorSpace,
    identify_language,
    filter_known_languages,
    fit_profiles,
)
from tests.llm.corpora import collect_multiset, documents, edge_case_rows, stored, table

TRAINING_SAMPLES = [
    (
        "en",
        "The weather is fine, and the children are playing in the garden with their friends.",
    ),
    ("en", "There is nothing that they would rather do this evening."),
    (
        "de",
        "Das Wetter ist schön, und die Kinder spielen mit ihren Freunden im Garten.",
    ),
    ("ja", "今日は天気が良くて、子供たちは友達と庭で遊んでいます。"),
]


def make_training_df(spark, rows):
    return table(spark, rows, "lang STRING, text STRING")


def reference_profile(texts, dimensions):
    """Build the unit-norm profile of the texts, one trigram at a time, from bipolar (+1/-1) vectors."""

    def char_vector(char, shift):
        digest = shake_128(f"0:{ord(char)}".encode()).digest(dimensions // 8)
        return np.roll(
            1.0 - 2 * np.unpackbits(np.frombuffer(digest, np.uint8)), 8 * shift
        )

    words = "".join(c if c.isalpha() else " " for c in " ".join(texts).lower()).split()
    counts = Counter(f" {word} "[n : n + 3] for word in words for n in range(len(word)))
    total = sum(
        round(4 * count**0.5)
        * char_vector(a, 2)
        * char_vector(b, 1)
        * char_vector(c, 0)
        for (a, b, c), count in counts.items()
    )
    return total / np.linalg.norm(total)


@pytest.mark.parametrize("chars_at_once", [7, 1 << 21])
def test_scores_equal_cosine_similarity_of_trigram_profiles(
    uncoalesced, monkeypatch, chars_at_once
):
    monkeypatch.setattr(language, "_CHARS_AT_ONCE", chars_at_once)
    invalid_samples = [(None, "no label"), ("fr", None), ("fr", "123")]
    profiles = fit_profiles(
        make_training_df(uncoalesced, TRAINING_SAMPLES + invalid_samples),
        HypervectorSpace(512),
    )
    assert profiles.languages == ["de", "en", "ja"]
    lang_by_text = {
        "THEY are in the_garden!": "en",
        "die schönen Kinder": "de",
        "友達と遊んで": "ja",
    }
    for row in identify_language(
        documents(uncoalesced, enumerate(lang_by_text)), profiles
    ).collect():
        prototype = reference_profile(
            [text for lang, text in TRAINING_SAMPLES if lang == lang_by_text[row.text]],
            512,
        )
        assert row.lang_pred == lang_by_text[row.text]
        assert row.score == pytest.approx(
            reference_profile([row.text], 512) @ prototype
        )


def test_edge_case_rows_are_undetermined_iff_they_have_no_letters(spark):
    profiles = fit_profiles(make_training_df(spark, TRAINING_SAMPLES))
    predictions = identify_language(
        documents(spark, edge_case_rows()), profiles
    ).collect()
    assert Counter((row.doc_id, row.text) for row in predictions) == Counter(
        edge_case_rows()
    )
    for row in predictions:
        assert (row.lang_pred != "und") == any(map(str.isalpha, row.text or ""))
        assert 0 <= row.score <= (row.lang_pred != "und")
    assert identify_language(documents(spark, []), profiles).isEmpty()


def test_breaks_ties_alphabetically_and_enforces_max_languages(spark):
    training_df = make_training_df(spark, [("b", "same"), ("a", "same")])
    predictions_df = identify_language(
        documents(spark, [(1, "same")]), fit_profiles(training_df)
    )
    assert collect_multiset(predictions_df, "lang_pred", "score") == {("a", 1): 1}
    with pytest.raises(ValueError, match="more than 1 languages"):
        fit_profiles(training_df, max_languages=1)


def test_filter_drops_unknown_languages(spark):
    docs = documents(
        spark, enumerate(["the garden", None, "42", "Сегодня хорошая погода"])
    )
    filtered_df = filter_known_languages(
        docs, fit_profiles(make_training_df(spark, TRAINING_SAMPLES))
    )
    assert (filtered_df.dtypes, sorted(collect_multiset(filtered_df, "doc_id"))) == (
        docs.dtypes,
        [(0,)],
    )
    empty_profiles = fit_profiles(make_training_df(spark, []))
    assert sorted(
        collect_multiset(filter_known_languages(docs, empty_profiles), "doc_id")
    ) == [(0,), (3,)]
    assert collect_multiset(
        identify_language(docs, empty_profiles), "lang_pred", "score"
    ) == {("und", 0): 4}


def test_calibrated_profiles_reject_noise_and_unknown_languages_in_same_script(
    spark, sample
):
    rng = random.Random(0)
    docs = read_table(spark, sample, "documents")
    noise = ["".join(rng.choices(ascii_lowercase, k=6)) for _ in range(5000)]
    unknown_texts = [
        " ".join(noise[:9]),
        " ".join(noise),
        b64encode(rng.randbytes(9000)).decode(),
        "Tänään on kaunis päivä ja lapset leikkivät puutarhassa. Illalla menemme järvelle uimaan.",
        "Hoje o tempo está bonito e as crianças brincam no jardim. À noite vamos nadar no lago.",
    ]
    training_df = docs.filter("doc_id % 3 > 0")
    held_out_df = docs.filter("doc_id % 3 = 0")
    profiles = language.calibrate_profiles(fit_profiles(training_df), training_df)
    assert filter_known_languages(
        documents(spark, enumerate(unknown_texts)), profiles
    ).isEmpty()
    assert (
        filter_known_languages(held_out_df, profiles).count()
        >= 0.99 * held_out_df.count()
    )


def test_accuracy_on_held_out_sample_documents(spark, sample):
    labels = dict(stored(sample, "documents", "doc_id", "lang"))
    held_out = [
        row
        for row in queries.document_languages(spark, sample).collect()
        if row.held_out
    ]
    assert {row.doc_id for row in held_out} == {
        n for n in labels if zlib.crc32(b"%d" % n) % 4 == 2
    }
    assert np.mean([row.lang_pred == labels[row.doc_id] for row in held_out]) >= 0.98


def test_calibration_covers_rare_languages_in_large_corpus(spark):
    common_df = spark.range(60_000).selectExpr(
        "'en' AS lang", "'the garden ' || id AS text"
    )
    words = ["сегодня", "καλημέρα", "今日は天気", "გამარჯობა", "բարեւ", "שלום"]
    variants_df = make_training_df(
        spark, [(word, f"{word} {n}") for word in words for n in range(20)]
    )
    # Give each rare language one text in each half of the hash split.
    rare_groups = variants_df.selectExpr(
        "*", "pmod(xxhash64(text), 2) AS half"
    ).groupBy("lang", "half")
    docs = common_df.union(rare_groups.agg({"text": "min"}).drop("half"))
    profiles = language.calibrate_profiles(
        fit_profiles(docs, HypervectorSpace(256)), docs, min_texts=1
    )
    assert profiles.typical[:, -1] == pytest.approx([1] * 7)
