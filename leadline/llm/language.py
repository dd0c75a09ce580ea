"""Language identification with hyperdimensional profiles.

Based on Joshi, Halseth and Kanerva, "Language Geometry Using Random Indexing" (2016). Each letter
has a random vector of +1 and -1 values. A trigram vector binds (multiplies) its letter vectors,
each rotated by its position. A text vector bundles (sums) its trigram vectors, and a language's
prototype is the bundle of all its training text. A text is assigned the language whose prototype
has the highest cosine similarity.

Trigrams are weighted by the square root of their count so that a few frequent ones do not dominate.
Weights are rounded to integers, which makes sums independent of batching and task order.
"""

from collections.abc import Iterator
from dataclasses import dataclass, replace
from hashlib import shake_128
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from leadline.functions.sql import exprs, is_in
from leadline.llm.corpus import TEXT, Columns, annotate, map_batches, split_text_batches
from leadline.operators.rows import union_by_name
from leadline.storage.scratch import scratch_tables

UNDETERMINED = "und"

_SPACE_CODE_POINT = ord(" ")
_LETTER_BITS = 21
_WEIGHT_STEPS = 4
# Bundles are summed in blocks of this many texts and distinct trigrams.
_BLOCK_TEXTS, _BLOCK_TRIGRAMS = 512, 512
_CHARS_AT_ONCE = 1 << 21
# A text's size class is the bit length of its distinct trigram count.
_SIZE_CLASSES = 32
# Scores are binned at this precision so that computing a median takes bounded memory.
_SCORE_DECIMALS = 4


@dataclass(frozen=True)
class HypervectorSpace:
    """Letter vectors determined by the letter and seed. ``dimensions`` must be a multiple of 8."""

    dimensions: int = 2048
    seed: int = 0

    def bundle(
        self, trigrams: np.ndarray, group_ids: np.ndarray, counts: np.ndarray, n: int
    ) -> np.ndarray:
        """Sum weighted trigram vectors for each of ``n`` groups. Input must be sorted by trigram."""
        is_first = np.diff(trigrams, prepend=-1) != 0
        distinct_trigrams = trigrams[is_first]
        column_indices = np.cumsum(is_first) - 1
        packed_vectors = self._bind(distinct_trigrams)
        weights = np.rint(_WEIGHT_STEPS * np.sqrt(counts))
        exact_dtype = (
            np.float32
            if weights.max(initial=0) * _BLOCK_TRIGRAMS < 1 << 24
            else np.float64
        )
        negative_sums = np.zeros((n, self.dimensions))
        for start in range(0, len(distinct_trigrams), _BLOCK_TRIGRAMS):
            bits = np.unpackbits(
                packed_vectors[start : start + _BLOCK_TRIGRAMS], axis=1
            ).astype(exact_dtype)
            block_slice = slice(
                *np.searchsorted(column_indices, [start, start + len(bits)])
            )
            block_weights = np.zeros((n, len(bits)), exact_dtype)
            block_weights[
                group_ids[block_slice], column_indices[block_slice] - start
            ] = weights[block_slice]
            negative_sums += block_weights @ bits
        return np.bincount(group_ids, weights, n)[:, None] - 2 * negative_sums

    def _bind(self, trigrams: np.ndarray) -> np.ndarray:
        """Return trigram vectors as packed bits. A set bit means -1, so multiplication is XOR."""
        code_points = [
            trigrams >> (_LETTER_BITS * i) & ((1 << _LETTER_BITS) - 1) for i in range(3)
        ]
        letters, letter_indices = np.unique(np.stack(code_points), return_inverse=True)
        n_bytes = self.dimensions // 8
        digests = (
            shake_128(f"{self.seed}:{letter}".encode()).digest(n_bytes)
            for letter in letters
        )
        vectors = np.frombuffer(b"".join(digests), np.uint8).reshape(-1, n_bytes)
        first, second, third = (
            np.roll(vectors, i, axis=1)[letter_indices[i]] for i in range(3)
        )
        return first ^ second ^ third


@dataclass(frozen=True)
class LanguageProfiles:
    """The sorted ``languages``, with one unit-length row per language in ``prototypes``.

    After calibration, ``typical`` holds one row per language with its typical score by size class.
    """

    space: HypervectorSpace
    languages: list[str]
    prototypes: np.ndarray
    typical: np.ndarray | None = None


def fit_profiles(
    docs: DataFrame,
    space: HypervectorSpace = HypervectorSpace(),
    max_languages: int = 1000,
) -> LanguageProfiles:
    """Fit one prototype per ``lang`` by bundling all of its ``text``.

    Rows with a null ``lang`` or no letters are ignored, and duplicate rows each count. Only the
    prototypes are collected to the driver. Raises ``ValueError`` if there are more than
    ``max_languages`` languages.
    """

    def count_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in split_text_batches(batches):
            labels = batch["lang"].dictionary_encode()
            trigrams, label_ids, counts = _count_trigrams(
                batch["text"], labels.indices.to_numpy()
            )
            yield labels.dictionary.take(label_ids), trigrams, counts

    def bundle_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            lang, trigrams, counts = batch.sort_by("trigram").columns
            labels = lang.dictionary_encode()
            arrays = (
                column.to_numpy() for column in (trigrams, labels.indices, counts)
            )
            partial_sums = space.bundle(*arrays, len(labels.dictionary))
            label_ids, dimensions = np.indices(partial_sums.shape).reshape(2, -1)
            yield labels.dictionary.take(label_ids), dimensions, partial_sums.ravel()

    labelled_docs = docs.filter("lang IS NOT NULL").selectExpr(
        "string(lang) AS lang", f"{TEXT} AS text"
    )
    trigram_counts = (
        map_batches(
            labelled_docs, "lang STRING, trigram BIGINT, n BIGINT", count_batches
        )
        .groupBy("lang", "trigram")
        .sum("n")
    )
    language_rows = sorted(
        map_batches(
            trigram_counts, "lang STRING, dimension INT, part DOUBLE", bundle_batches
        )
        .groupBy("lang", "dimension")
        .agg(*exprs("sum(part) AS total"))
        .groupBy("lang")
        .agg(
            *exprs("sort_array(collect_list(struct(dimension, total))).total AS vector")
        )
        .take(max_languages + 1)
    )
    if len(language_rows) > max_languages:
        raise ValueError(f"the training rows name more than {max_languages} languages")
    vectors = np.array([row.vector for row in language_rows]).reshape(
        -1, space.dimensions
    )
    prototypes = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    return LanguageProfiles(space, [row.lang for row in language_rows], prototypes)


def calibrate_profiles(
    profiles: LanguageProfiles, docs: DataFrame, min_texts: int = 5
) -> LanguageProfiles:
    """Add typical scores per language and size class, estimated by two-fold cross-validation.

    Cosine similarity rises with text length, even for random letters, so no single threshold fits
    all texts. Rows with a ``lang`` are deduplicated and split into two folds by text hash, and
    profiles fitted on each fold score the other. Each size class's median is scaled by how a
    language's scores compare with those of all languages. A class with fewer than ``min_texts``
    texts falls back to the median of shorter texts, and a language with no scored texts gets a
    typical score of 0.
    """
    labelled_docs = docs.filter("lang IS NOT NULL").selectExpr(
        "string(lang) AS lang", "text"
    )
    with scratch_tables(docs.sparkSession) as materialize:
        # Repartition first so that no task buffers its whole input to remove a few duplicates.
        hashed_docs = labelled_docs.selectExpr("xxhash64(text) AS hashed", "*")
        distinct_docs = materialize(hashed_docs.repartition("hashed").distinct())
        even_fold, odd_fold = (
            distinct_docs.filter(f"pmod(hashed, 2) = {fold}") for fold in range(2)
        )
        splits = [(even_fold, odd_fold), (odd_fold, even_fold)]
        medians = (
            union_by_name(
                _score_held_out(train_docs, held_out_docs, profiles.space)
                for train_docs, held_out_docs in splits
            )
            .filter(f"lang_pred = lang AND {is_in('lang', profiles.languages)}")
            .groupBy(
                "size", "lang", *exprs(f"round(score, {_SCORE_DECIMALS}) AS score")
            )
            .agg(*exprs("count(*) AS n"))
            .rollup("size", "lang")
            .agg(*exprs("percentile(score, 0.5, n) AS median", "sum(n) AS texts"))
            .filter(f"lang IS NOT NULL OR size IS NOT NULL AND texts >= {min_texts}")
            .collect()
        )
    median_by_size = np.zeros(_SIZE_CLASSES)
    for row in medians:
        if row.lang is None:
            median_by_size[row.size] = row.median
    observed, expected = np.zeros((2, len(profiles.languages)))
    for row in medians:
        if row.lang is not None and median_by_size[row.size]:
            observed[profiles.languages.index(row.lang)] += row.texts * row.median
            expected[profiles.languages.index(row.lang)] += (
                row.texts * median_by_size[row.size]
            )
    scale_factors = observed / np.maximum(expected, 1e-9)
    return replace(
        profiles, typical=np.outer(scale_factors, np.maximum.accumulate(median_by_size))
    )


def identify_language(docs: DataFrame, profiles: LanguageProfiles) -> DataFrame:
    """Add ``lang_pred`` and its cosine ``score`` (0 to 1), replacing any columns with those names.

    Each row, including duplicates, is classified independently from its full text. A text that is
    null or has no letters gets ``und`` with score 0, as does every text if the profiles are empty.
    Ties go to the alphabetically first language. Empty input returns no rows.
    """

    def predict(texts: pa.Array) -> Columns:
        label_ids, scores, _ = _predict(texts, profiles)
        return pa.array([UNDETERMINED, *profiles.languages]).take(label_ids), scores

    return annotate(docs, "lang_pred STRING, score DOUBLE", predict)


def filter_known_languages(
    docs: DataFrame,
    profiles: LanguageProfiles,
    min_score: float = 0.05,
    min_typical_ratio: float = 0.5,
) -> DataFrame:
    """Keep rows whose text matches a profiled language, preserving all columns.

    Texts that are null, have no letters or score below ``min_score`` are dropped, which excludes
    unknown scripts. Excluding noise and other languages in a known script requires
    ``calibrate_profiles``: those texts score below ``min_typical_ratio`` times the typical score.
    If the profiles are empty, every row that contains a letter is kept.
    """
    if not profiles.languages:
        return docs.filter(rf"{TEXT} RLIKE '\\p{{L}}'")

    def is_known_language(texts: pa.Array) -> Columns:
        label_ids, scores, size_classes = _predict(texts, profiles)
        typical_scores = (
            0
            if profiles.typical is None
            else profiles.typical[label_ids - 1, size_classes]
        )
        return [
            (scores > 0)
            & (scores >= np.maximum(min_score, min_typical_ratio * typical_scores))
        ]

    flagged_docs = annotate(
        docs.selectExpr("struct(*) AS doc", "text"), "known BOOLEAN", is_known_language
    )
    return flagged_docs.filter("known").select("doc.*")


def _score_held_out(
    train_docs: DataFrame, held_out_docs: DataFrame, space: HypervectorSpace
) -> DataFrame:
    """Fit on ``train_docs``; add ``lang_pred``, ``score`` and ``size`` class to held-out rows."""
    profiles = fit_profiles(train_docs, space)

    def predict(texts: pa.Array) -> Columns:
        label_ids, scores, size_classes = _predict(texts, profiles)
        return (
            pa.array([None, *profiles.languages], pa.string()).take(label_ids),
            scores,
            size_classes,
        )

    return annotate(held_out_docs, "lang_pred STRING, score DOUBLE, size INT", predict)


def _predict(
    texts: pa.Array, profiles: LanguageProfiles
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each text's 1-based language index (0 if undetermined), score and size class."""
    blocks = (
        texts[start : start + _BLOCK_TEXTS]
        for start in range(0, len(texts), _BLOCK_TEXTS)
    )
    block_results = zip(
        *(_cosine_similarities(block, profiles) for block in blocks), strict=True
    )
    similarities, distinct_counts = map(np.concatenate, block_results)
    return (
        similarities.argmax(axis=1),
        similarities.max(axis=1).clip(0, 1),
        np.frexp(distinct_counts)[1],
    )


def _cosine_similarities(
    texts: pa.Array, profiles: LanguageProfiles
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's cosine similarities to the prototypes and its distinct trigram count.

    Column 0 is a sentinel that wins the argmax when no language can be determined.
    """
    trigrams, text_indices, counts = _count_trigrams(texts, np.arange(len(texts)))
    text_vectors = profiles.space.bundle(trigrams, text_indices, counts, len(texts))
    norms = np.linalg.norm(text_vectors, axis=1, keepdims=True)
    similarities = text_vectors @ profiles.prototypes.T / np.maximum(norms, 1)
    distinct_counts = np.bincount(text_indices, minlength=len(texts))
    return (
        np.hstack([np.where(norms > 0, -2, 0), similarities.round(9)]),
        distinct_counts,
    )


def _count_trigrams(texts: pa.Array, group_ids: np.ndarray) -> tuple[np.ndarray, ...]:
    """Count trigrams per group, returning trigram, group id and count arrays sorted by trigram."""
    lowercased = pc.utf8_lower(texts)
    padded = f" {'  '.join(lowercased.to_pylist())} "
    letters = _mask_non_letters(np.frombuffer(padded.encode("utf-32-le"), np.uint32))
    char_group_ids = np.repeat(
        group_ids.astype(np.int32), pc.utf8_length(lowercased).to_numpy() + 2
    )
    partial_counts = []
    for start in range(1, len(letters), _CHARS_AT_ONCE):
        positions = start + np.flatnonzero(
            letters[start : start + _CHARS_AT_ONCE] != _SPACE_CODE_POINT
        )
        trigrams = (
            letters[positions - 1].astype(np.int64) << _LETTER_BITS | letters[positions]
        )
        trigrams = trigrams << _LETTER_BITS | letters[positions + 1]
        occurrences = pa.table({"trigram": trigrams, "of": char_group_ids[positions]})
        partial_counts.append(
            occurrences.group_by(["trigram", "of"], False).aggregate(
                [([], "count_all")]
            )
        )
    grouped = pa.concat_tables(partial_counts).group_by(["trigram", "of"], False)
    counts = (
        grouped.aggregate([("count_all", "sum")])
        if len(partial_counts) > 1
        else partial_counts[0]
    )
    sort_order = np.argsort(counts["trigram"].to_numpy())
    return tuple(column.to_numpy()[sort_order] for column in counts.columns)


def _mask_non_letters(code_points: np.ndarray) -> np.ndarray:
    """Replace every non-letter code point with a space."""
    lookup_table = np.zeros(code_points.max() + 1, np.uint32)
    lookup_table[code_points] = _SPACE_CODE_POINT
    letters = [
        code_point
        for code_point in np.flatnonzero(lookup_table).tolist()
        if chr(code_point).isalpha()
    ]
    lookup_table[letters] = letters
    return lookup_table[code_points]
