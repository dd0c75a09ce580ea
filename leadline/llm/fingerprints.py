"""FracMinHash fingerprints for comparing texts of very different lengths.

Based on Irber et al., "Lightweight Compositional Analysis of Metagenomes with FracMinHash" (2022).
A fingerprint keeps every shingle hash in a fixed fraction of the hash range, so it grows with the
text, and whether a shingle is sampled does not depend on the rest of the text. A passage's hashes
are a subset of those of a book that quotes it, whereas a fixed-size sketch would keep almost none
of them. The fingerprint of several texts is the union of their fingerprints.

A fingerprint is a struct of ``scale``, the sorted ``hashes``, and ``least``, the minimum hash over
all shingles, used as a fallback when a text is too short to have any sampled hashes. Fingerprints
are computed in Python, and compared and merged with SQL expressions.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, expr, inline, struct

from leadline.functions.sql import exprs, record
from leadline.llm.corpus import Columns, make_text_udf, sanitize_text
from leadline.llm.spans import let
from leadline.llm.words import sizes_to_offsets, to_list_array, utf8_bytes
from leadline.operators.joins import lookup
from leadline.session import checkpoint

_FINGERPRINT_SCHEMA = "scale INT, least BIGINT, hashes ARRAY<BIGINT>"
_MAX_HASH = (1 << 63) - 1
_BLANK, _PADDING = ord(" "), 0xFF
_NORMALIZATION_TABLE = bytes.maketrans(b"\t\n\v\f\r", b"     ").lower()
_CHUNK_BYTES = 1 << 16
# Multipliers from the SplitMix64 generator.
_HASH_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


@dataclass(frozen=True)
class FingerprintConfig:
    """Settings for sampling one in ``scale`` shingles. Byte shingles work for any script."""

    scale: int = 32
    shingle_bytes: int = 24

    def __post_init__(self) -> None:
        if self.scale < 1 or self.shingle_bytes < 8 or self.shingle_bytes % 8:
            raise ValueError(
                "the scale must be positive, and a shingle a multiple of 8 bytes"
            )


def fingerprint_documents(
    docs: DataFrame, config: FingerprintConfig = FingerprintConfig(), **columns: str
) -> DataFrame:
    """Add a ``fingerprint`` of each row's full ``text``, replacing any column of that name.

    Pass ``columns`` to map other output columns to text columns instead; all share a single pass.

    A-Z is lowercased and runs of ASCII whitespace collapse to one space. A text shorter than a
    shingle counts as one shingle. A null or empty text has no shingles and a null ``least``. A
    fingerprint depends only on the text, so identical texts and duplicate rows get identical
    fingerprints. Empty input returns no rows.
    """

    def fingerprint_batch(texts: pa.Array) -> Columns:
        return np.full(len(texts), config.scale), *_compute_fingerprints(texts, config)

    columns = columns or {"fingerprint": "text"}
    fingerprint_udf = make_text_udf(
        docs.sparkSession, _FINGERPRINT_SCHEMA, fingerprint_batch
    )
    output_cols = (
        fingerprint_udf(expr(sanitize_text(text_col))).alias(name)
        for name, text_col in columns.items()
    )
    return docs.drop(*columns).select("*", inline(array(struct(*output_cols))))


def containment(part: str, whole: str) -> str:
    """Build SQL estimating the fraction (0 to 1) of ``part``'s shingles that are in ``whole``.

    Fingerprints with different scales are compared at the coarser one. If ``part`` has no hashes at
    that scale, the result is 1 when the minimum hashes match (as for two empty texts), otherwise 0.
    """
    sample_size = f"size({_hashes_at_scale(part, f'{whole}.scale')})"
    return _estimate_jaccard(part, whole, sample_size)


def jaccard_similarity(left: str, right: str) -> str:
    """Build SQL estimating Jaccard similarity. Scales and edge cases follow ``containment``."""
    return _estimate_jaccard(left, right, f"size({_union_hashes(left, right)})")


def merge_fingerprints(left: str, right: str) -> str:
    """Build SQL for the union of two fingerprints at the coarser of their scales."""
    return record(
        {
            "scale": f"greatest({left}.scale, {right}.scale)",
            "least": f"least({left}.least, {right}.least)",
            "hashes": f"sort_array({_union_hashes(left, right)})",
        }
    )


def serialize_fingerprint(fingerprint: str) -> str:
    """Build SQL formatting a fingerprint as ``scale:least:hash,hash,...``, with hashes in hex."""
    hex_hashes = (
        f"array_join(transform({fingerprint}.hashes, value -> hex(value)), ',')"
    )
    return f"concat_ws(':', {fingerprint}.scale, coalesce(hex({fingerprint}.least), ''), {hex_hashes})"


def build_hash_pool(fingerprinted_docs: DataFrame) -> DataFrame:
    """Merge a table's fingerprints into one row per ``hash``, so no task holds the full set.

    The union of two pools is the pool of the combined tables.
    """
    return fingerprinted_docs.selectExpr(
        "explode(fingerprint.hashes) AS hash"
    ).distinct()


def containment_in_pool(fingerprinted_docs: DataFrame, pool: DataFrame) -> DataFrame:
    """Compute each row's containment in an existing hash pool built with the same config.

    Returns ``doc_id``, ``n_hashes``, ``n_shared`` and their ratio ``containment``, which is null
    for a row without hashes. Rows with null or duplicate ids each get their own result.
    """
    doc_hashes = fingerprinted_docs.selectExpr("doc_id", "fingerprint.hashes")
    indexed_docs = checkpoint(
        doc_hashes.selectExpr("*", "monotonically_increasing_id() AS row")
    )
    exploded_hashes = indexed_docs.selectExpr(
        "row", "doc_id", "explode_outer(hashes) AS hash"
    )
    pool_hashes = pool.select("hash").distinct().selectExpr("hash", "true AS held")
    return (
        lookup(exploded_hashes, pool_hashes, ["hash"])
        .groupBy("row", "doc_id")
        .agg(*exprs("count(hash) AS n_hashes", "count(held) AS n_shared"))
        .selectExpr("* EXCEPT (row)", "try_divide(n_shared, n_hashes) AS containment")
    )


def _estimate_jaccard(left: str, right: str, sample_size: str) -> str:
    intersection_size = f"size(array_intersect({left}.hashes, {right}.hashes))"
    return f"coalesce(try_divide({intersection_size}, {sample_size}), double({left}.least <=> {right}.least))"


def _union_hashes(left: str, right: str) -> str:
    return f"array_union({_hashes_at_scale(left, f'{right}.scale')}, {_hashes_at_scale(right, f'{left}.scale')})"


def _hashes_at_scale(fingerprint: str, scale: str) -> str:
    """Build SQL for a fingerprint's hashes, downsampled to ``scale`` if that is coarser."""
    filtered = f"filter({fingerprint}.hashes, value -> value <= threshold)"
    downsampled = let("threshold", f"{_MAX_HASH} div {scale}", filtered)
    return f"if({scale} > {fingerprint}.scale, {downsampled}, {fingerprint}.hashes)"


def _compute_fingerprints(
    texts: pa.Array, config: FingerprintConfig
) -> tuple[pa.Array, pa.ListArray]:
    """Return each text's minimum hash and sampled hashes, hashing one chunk of bytes at a time."""
    width = config.shingle_bytes
    data, offsets = _normalise_texts(texts, width)
    min_hashes = np.full(len(texts), _MAX_HASH)
    sampled_chunks = [np.empty((2, 0), np.int64)]
    for start in range(0, len(data) - width + 1, _CHUNK_BYTES):
        hashes = _hash_shingles(data[start : start + _CHUNK_BYTES + width - 1], width)
        hashes_per_text = np.diff(offsets.clip(start, start + len(hashes)))
        text_indices = np.repeat(np.arange(len(texts)), hashes_per_text)
        within_text = (
            np.arange(start + width, start + width + len(hashes))
            <= offsets[1:][text_indices]
        )
        hashes = hashes[within_text]
        text_indices = text_indices[within_text]
        np.minimum.at(min_hashes, text_indices, hashes)
        is_sampled = hashes <= _MAX_HASH // config.scale
        sampled_chunks.append(np.stack([hashes[is_sampled], text_indices[is_sampled]]))
    entries = np.concatenate(sampled_chunks, axis=1)
    entries = entries[:, np.lexsort(entries)]
    hashes, text_indices = entries[:, np.diff(entries, prepend=-1).any(axis=0)]
    sizes = np.bincount(text_indices, minlength=len(texts))
    return pa.array(min_hashes, mask=np.diff(offsets) == 0), to_list_array(
        sizes, hashes
    )


def _normalise_texts(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated normalised texts and offsets, padding short texts to one shingle."""
    raw_bytes, raw_offsets = utf8_bytes(texts)
    data = np.frombuffer(raw_bytes.translate(_NORMALIZATION_TABLE), np.uint8)
    is_extra_space = np.zeros(len(data) + 1, bool)
    is_extra_space[1:-1] = (data[1:] == _BLANK) & (data[:-1] == _BLANK)
    is_extra_space[raw_offsets] = False
    offsets = raw_offsets - np.searchsorted(np.flatnonzero(is_extra_space), raw_offsets)
    sizes = np.diff(offsets)
    pad_sizes = np.where(sizes > 0, (width - sizes).clip(0), 0)
    padded = np.insert(
        data[~is_extra_space[:-1]], np.repeat(offsets[1:], pad_sizes), _PADDING
    )
    return padded, sizes_to_offsets(sizes + pad_sizes)


def _hash_shingles(data: np.ndarray, width: int) -> np.ndarray:
    """Return a 63-bit hash of every ``width``-byte window, reading eight bytes at a time."""
    n_shingles = len(data) - width + 1
    hashes = np.zeros(n_shingles, np.uint64)
    for offset in range(0, width, 8):
        hashes ^= np.ndarray(n_shingles, "<u8", data, offset, strides=1)
        for multiplier in _HASH_MULTIPLIERS:
            hashes *= multiplier
            hashes ^= hashes >> np.uint64(31)
    return (hashes >> np.uint64(1)).view(np.int64)
