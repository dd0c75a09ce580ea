"""Split a batch of texts into words and shingles, stored as flat arrays."""

import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def build_byte_classes(*patterns: bytes) -> bytes:
    """Build a lookup table from each byte to its first matching pattern (1-based), or 0 if none."""
    classes = list(enumerate(map(re.compile, patterns), 1))
    return bytes(
        next(
            (class_id for class_id, pattern in classes if pattern.match(bytes([byte]))),
            0,
        )
        for byte in range(256)
    )


NON_SPACE = build_byte_classes(rb"[^ \t-\r]")
ALPHANUMERIC = build_byte_classes(rb"[0-9A-Za-z\x80-\xff]")
ALPHANUMERIC_OR_PUNCTUATION = build_byte_classes(
    rb"[0-9A-Za-z\x80-\xff]", rb"[^ \t-\r]"
)


@dataclass(frozen=True)
class WordBatch:
    """Dictionary-encoded words of a text batch. Text ``i`` spans ``bounds[i]:bounds[i + 1]``."""

    vocabulary: pa.Array
    codes: np.ndarray
    bounds: np.ndarray
    first_bytes: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    @property
    def owners(self) -> np.ndarray:
        """The index of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    @property
    def remaining(self) -> np.ndarray:
        """The number of words from each word to the end of its text, inclusive."""
        return np.repeat(self.bounds[1:], self.counts) - np.arange(len(self.codes))

    def shingles(self, *widths: int) -> list[np.ndarray]:
        """For each width, return the 64-bit hash of the shingle starting at each word.

        A shingle truncated by the end of its text has the same hash as that shorter shingle.
        """
        vocab = self.vocabulary.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
        hashes = np.fromiter(
            map(xxhash.xxh3_64_intdigest, vocab), np.uint64, len(vocab)
        )
        max_width = max(widths)
        positions = np.arange(len(self.codes)) + self.owners * max_width
        padded = np.zeros(len(self.codes) + len(self.counts) * max_width, np.uint64)
        padded[positions] = hashes[self.codes]
        running_hash = np.zeros_like(padded)
        hashes_by_width = {}
        for width in range(1, max_width + 1):
            running_hash = padded[:-width] + running_hash[1:]
            running_hash *= _HASH_MULTIPLIER
            running_hash ^= running_hash >> np.uint64(32)
            if width in widths:
                hashes_by_width[width] = running_hash[positions].view(np.int64)
        return [hashes_by_width[width] for width in widths]

    def spell(self, starts: np.ndarray, ends: np.ndarray) -> pa.ListArray:
        """Decode each word range into a list of strings."""
        decoded = self.vocabulary.take(self.codes[concat_ranges(starts, ends - starts)])
        return to_list_array(ends - starts, decoded.cast(pa.string()))


def split_words(texts: pa.Array, byte_classes: bytes, lower: bool = False) -> WordBatch:
    """Split texts into maximal runs of one byte class, except class 0. ``lower`` lowercases A-Z."""
    data, offsets = utf8_bytes(texts)
    class_ids = np.frombuffer(data.translate(byte_classes), np.uint8)
    is_boundary = np.ones(len(data) + 1, bool)
    is_boundary[1:-1] = class_ids[1:] != class_ids[:-1]
    is_boundary[offsets] = True
    run_offsets = np.flatnonzero(is_boundary)
    runs = to_binary_array(data.lower() if lower else data, run_offsets).view(
        pa.large_string()
    )
    word_runs = np.flatnonzero(class_ids[run_offsets[:-1]] > 0)
    encoded = runs.take(word_runs).dictionary_encode()
    word_offsets = run_offsets[word_runs]
    bounds = np.searchsorted(word_offsets, offsets)
    return WordBatch(
        encoded.dictionary, encoded.indices.to_numpy(), bounds, word_offsets
    )


def utf8_bytes(texts: pa.Array) -> tuple[bytes, np.ndarray]:
    """Return the concatenated bytes of non-null texts and the offsets that delimit them."""
    binary = texts.cast(pa.large_binary())
    _, offsets, data = binary.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        binary.offset : binary.offset + len(binary) + 1
    ]
    return data[offsets[0] : offsets[-1]].to_pybytes(), offsets - offsets[0]


def to_binary_array(data: bytes | np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a zero-copy binary array with one value per pair of consecutive offsets."""
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the offsets that delimit consecutive segments of the given sizes."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def totals(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sum the integers in each segment. Empty segments sum to 0."""
    return np.diff(sizes_to_offsets(values)[bounds])


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Return the concatenated indices of all ranges."""
    offsets = sizes_to_offsets(sizes)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], sizes)


def to_list_array(sizes: np.ndarray, values: np.ndarray | pa.Array) -> pa.ListArray:
    """Group consecutive values into lists of the given sizes."""
    return pa.ListArray.from_arrays(
        pa.array(sizes_to_offsets(sizes), pa.int32()), values
    )
