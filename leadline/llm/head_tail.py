"""Hash word n-grams into CRC-32 buckets using a broadcast cache of the most frequent words.

A few thousand words, the head of the vocabulary, make up most of any text. Their CRC states are
precomputed and broadcast, along with the states and buckets of their most frequent bigrams. CRC is
linear, so an n-gram can be extended by a head word without reading any bytes: its state is shifted
by the word's length using four table lookups, then XORed with the word's own state. All other
words, the tail, are hashed directly. Both paths yield the CRC of the space-joined words, so the
choice of head does not affect results.
"""

import zlib
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import product
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import desc

from leadline.llm.corpus import TEXT, Columns, map_batches, split_text_batches
from leadline.llm.words import ALPHANUMERIC, WordBatch, split_words
from leadline.session import checkpoint

# Longer words stay in the tail, so the head's size in bytes is bounded by its word count.
_MAX_WORD_BYTES = 31
_MIN_BATCH_COUNT = 2
# A task aggregates and flushes its buffered counts once they exceed this many rows.
_MAX_BUFFERED_CANDIDATES = 1 << 19
_TAIL_INDEX = -1


@dataclass(frozen=True)
class HeadSize:
    """Maximum word and bigram counts for a head. The defaults use at most 4 MB for any corpus."""

    words: int = 1 << 15
    pairs: int = 1 << 15


@dataclass(frozen=True)
class Head:
    """Precomputed CRC states for head words, plus states and buckets for selected bigrams of them.

    ``opening`` holds each word's state at the start of an n-gram, and ``following`` holds its state
    with a leading space.
    """

    buckets: int
    words: pa.Array
    opening: np.ndarray
    following: np.ndarray
    advances: np.ndarray
    moves: np.ndarray
    pairs: pa.Array
    pair_states: np.ndarray
    pair_buckets: np.ndarray

    @classmethod
    def of(
        cls, words: Sequence[str], bigrams: Sequence[Sequence[str]], n_buckets: int
    ) -> Self:
        """Build a head from the words within the length limit and the bigrams of those words."""
        words = [word for word in words if len(word.encode()) <= _MAX_WORD_BYTES]
        word_to_id = {word: word_id for word_id, word in enumerate(words)}
        bigrams_by_key = {
            word_to_id[first] * len(words) + word_to_id[second]: f"{first} {second}"
            for first, second in bigrams
            if first in word_to_id and second in word_to_id
        }
        pair_states = _crc32_states(bigrams_by_key.values())
        return cls(
            buckets=n_buckets,
            words=pa.array(words, pa.large_string()),
            opening=_crc32_states(words),
            following=_crc32_states(f" {word}" for word in words),
            advances=np.array([len(word.encode()) + 1 for word in words], np.int64),
            moves=_build_crc_shift_tables(),
            pairs=pa.array(list(bigrams_by_key), pa.int64()),
            pair_states=pair_states,
            pair_buckets=pair_states % n_buckets,
        )

    def broadcast(self, spark: SparkSession) -> Callable[[], "Head"]:
        """Broadcast the lookup tables and return a function that tasks call to get the head."""
        broadcast_tables = spark.sparkContext.broadcast(vars(self))
        return lambda: Head(**broadcast_tables.value)

    def features(
        self, words: WordBatch, max_width: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the start positions and buckets of n-grams for each width up to ``max_width``."""
        code_to_head_id = (
            pc.index_in(words.vocabulary, self.words).fill_null(_TAIL_INDEX).to_numpy()
        )
        in_tail = code_to_head_id == _TAIL_INDEX
        tail_words = words.vocabulary.filter(in_tail).cast(pa.large_binary())
        word_bytes = np.empty(len(code_to_head_id), object)
        word_bytes[in_tail] = tail_words.to_numpy(zero_copy_only=False)
        initial_states = np.empty(len(code_to_head_id), np.int64)
        initial_states[~in_tail] = self.opening[code_to_head_id[~in_tail]]
        initial_states[in_tail] = np.fromiter(
            map(zlib.crc32, word_bytes[in_tail]), np.int64
        )

        codes, remaining = words.codes, words.remaining
        head_ids = code_to_head_id[codes].astype(np.int64)
        starts = np.arange(len(codes))
        states = initial_states[codes]
        yield starts, states % self.buckets
        for width in range(2, max_width + 1):
            within_text = remaining[starts] >= width
            starts = starts[within_text]
            states = states[within_text]
            buckets = np.empty_like(states)
            is_miss = np.ones(len(starts), bool)
            if width == 2:
                hits, pair_indices = self._find_pairs(
                    head_ids[starts], head_ids[starts + 1]
                )
                states[hits], buckets[hits] = (
                    self.pair_states[pair_indices],
                    self.pair_buckets[pair_indices],
                )
                is_miss[hits] = False
            ends = starts[is_miss] + width - 1
            states[is_miss] = self._extend(
                states[is_miss], head_ids[ends], word_bytes, codes[ends]
            )
            buckets[is_miss] = states[is_miss] % self.buckets
            yield starts, buckets

    def _find_pairs(
        self, first_ids: np.ndarray, second_ids: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the input positions of cached bigrams and their indices in ``pairs``."""
        candidates = np.flatnonzero(
            (first_ids != _TAIL_INDEX) & (second_ids != _TAIL_INDEX)
        )
        keys = first_ids[candidates] * len(self.words) + second_ids[candidates]
        pair_indices = pc.index_in(keys, self.pairs).fill_null(_TAIL_INDEX).to_numpy()
        return (
            candidates[pair_indices != _TAIL_INDEX],
            pair_indices[pair_indices != _TAIL_INDEX],
        )

    def _extend(
        self,
        states: np.ndarray,
        head_ids: np.ndarray,
        word_bytes: np.ndarray,
        codes: np.ndarray,
    ) -> np.ndarray:
        """Extend each state by a space and a word, found by head id or, in the tail, by code."""
        extended = np.empty_like(states)
        in_tail = head_ids == _TAIL_INDEX
        cached_ids = head_ids[~in_tail]
        extended[~in_tail] = (
            self._move(states[~in_tail], self.advances[cached_ids])
            ^ self.following[cached_ids]
        )
        states_after_space = self._move(states[in_tail], 1) ^ zlib.crc32(b" ")
        tail_states = map(
            zlib.crc32, word_bytes[codes[in_tail]], states_after_space.tolist()
        )
        extended[in_tail] = np.fromiter(tail_states, np.int64)
        return extended

    def _move(self, states: np.ndarray, n_bytes: np.ndarray | int) -> np.ndarray:
        """Return each state's contribution to the CRC after ``n_bytes`` more bytes."""
        shifted = np.zeros_like(states)
        for byte_index, table in enumerate(self.moves):
            shifted ^= table[n_bytes * 256 + (states >> 8 * byte_index & 255)]
        return shifted


def fit_head(docs: DataFrame, n_buckets: int, size: HeadSize = HeadSize()) -> Head:
    """Build a head from the corpus's most frequent words and their most frequent bigrams.

    A word or bigram is counted only in batches where it occurs more than once. This keeps the long
    tail out of the shuffle and barely affects the counts of frequent terms. Ties are broken
    lexicographically. Null texts have no words, and a corpus without words gives an empty head.
    """

    def count_candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        buffer = []
        for batch in split_text_batches(batches):
            buffer.append(_count_recurring_ngrams(split_feature_words(batch["text"])))
            if sum(map(len, buffer)) > _MAX_BUFFERED_CANDIDATES:
                yield _sum_counts(buffer)
                buffer = []
        if buffer:
            yield _sum_counts(buffer)

    texts = docs.selectExpr(f"{TEXT} AS text")
    partial_counts = map_batches(
        texts, "first STRING, second STRING, n BIGINT", count_candidates
    )
    counts = checkpoint(
        partial_counts.groupBy("first", "second").agg(F.sum("n").alias("n"))
    )

    def collect_top_ngrams(condition: str, limit: int) -> list[tuple[str, str]]:
        top_ngrams = (
            counts.filter(condition).sort(desc("n"), "first", "second").limit(limit)
        )
        return list(
            zip(*top_ngrams.drop("n").toArrow().to_pydict().values(), strict=True)
        )

    words = [word for word, _ in collect_top_ngrams("second IS NULL", size.words)]
    return Head.of(
        words, collect_top_ngrams("second IS NOT NULL", size.pairs), n_buckets
    )


def split_feature_words(texts: pa.Array) -> WordBatch:
    """Tokenize texts into runs of ASCII alphanumerics and non-ASCII characters, lowercasing A-Z."""
    return split_words(texts, ALPHANUMERIC, lower=True)


def _count_recurring_ngrams(words: WordBatch) -> pa.Table:
    """Count recurring short words (with a null ``second``) and recurring bigrams of those words."""
    vocabulary = words.vocabulary
    codes = words.codes.astype(np.int64)
    word_counts = np.bincount(codes, minlength=len(vocabulary))
    is_short = pc.binary_length(vocabulary).to_numpy() <= _MAX_WORD_BYTES
    is_eligible = is_short & (word_counts >= _MIN_BATCH_COUNT)
    starts = np.flatnonzero(
        is_eligible[codes[:-1]] & is_eligible[codes[1:]] & (words.remaining[:-1] > 1)
    )
    bigrams, bigram_counts = np.unique(
        codes[starts] << 32 | codes[starts + 1], return_counts=True
    )
    bigrams = bigrams[bigram_counts >= _MIN_BATCH_COUNT]
    bigram_counts = bigram_counts[bigram_counts >= _MIN_BATCH_COUNT]
    unigrams = np.flatnonzero(is_eligible)
    second_words = [
        pa.nulls(len(unigrams), vocabulary.type),
        vocabulary.take(bigrams & 0xFFFFFFFF),
    ]
    return pa.table(
        {
            "first": vocabulary.take(np.concatenate([unigrams, bigrams >> 32])),
            "second": pa.concat_arrays(second_words),
            "n": np.concatenate([word_counts[unigrams], bigram_counts]),
        }
    )


def _sum_counts(partial_counts: list[pa.Table]) -> Columns:
    groups = pa.concat_tables(partial_counts).group_by(
        ["first", "second"], use_threads=False
    )
    return [
        column.combine_chunks() for column in groups.aggregate([("n", "sum")]).columns
    ]


def _crc32_states(texts: Iterable[str]) -> np.ndarray:
    return np.array([zlib.crc32(text.encode()) for text in texts], np.int64)


def _build_crc_shift_tables() -> np.ndarray:
    """Tabulate each of the four state bytes' CRC contribution by shift distance and byte value."""
    combinations = product(range(4), map(bytes, range(_MAX_WORD_BYTES + 2)), range(256))
    contributions = (
        zlib.crc32(zeros, value << 8 * byte_index) ^ zlib.crc32(zeros)
        for byte_index, zeros, value in combinations
    )
    return np.fromiter(contributions, np.int64).reshape(4, -1)
