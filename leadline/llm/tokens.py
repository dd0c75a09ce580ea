"""Compute exact token ids and counts for documents of any length using overlapping chunks.

A tokenizer needs a few hundred bytes of memory per token, so long documents are encoded in chunks.
Chunks are cut at arbitrary offsets, which makes the tokens near both ends unreliable. Adjacent
chunks are therefore spliced inside their overlap, away from both cuts, at a word boundary where
they agree on the offsets and ids of the complete words on either side.

Such a boundary is also a boundary in the full text. The left chunk is correct from its own splice
point onward and contains the end of both words. The right chunk is correct from the boundary
onward, because the tokenizer keeps no state between words. If the overlap has no such boundary it
is widened, in the worst case until the right chunk replaces the left one.
"""

from bisect import bisect_left
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from leadline.llm.corpus import Columns, annotate
from leadline.llm.encoders import (
    ENCODING_BATCH_BYTES,
    ID_BYTES,
    Encoder,
    packed,
    broadcast_encoder,
)

_OVERLAP_GROWTH_FACTOR = 4


@dataclass(frozen=True)
class ChunkingConfig:
    """The number of new characters per chunk and its initial overlap with the previous chunk."""

    chars: int = 16_384
    overlap: int = 128

    def __post_init__(self) -> None:
        if min(self.chars, self.overlap) < 1:
            raise ValueError("chunks and overlaps need at least one character")


def count_tokens(
    docs: DataFrame, tokenizer: str, chunking: ChunkingConfig = ChunkingConfig()
) -> DataFrame:
    """Add ``n_bytes`` and ``n_tokens``, replacing existing columns of those names.

    Every row is counted, including duplicates, and only its text is read. Null or empty texts have
    zero bytes and tokens. Counts match encoding the full text at once, regardless of its length or
    the chunking. Empty input gives empty output.
    """
    encoder = broadcast_encoder(docs.sparkSession, tokenizer)

    def count_batch(texts: pa.Array) -> Columns:
        ids = encode_documents(encoder(), texts, chunking)
        return pc.binary_length(texts), pc.divide(pc.binary_length(ids), ID_BYTES)

    return annotate(
        docs, "n_bytes BIGINT, n_tokens BIGINT", count_batch, ENCODING_BATCH_BYTES
    )


def encode_documents(
    encoder: Encoder, texts: pa.Array, chunking: ChunkingConfig
) -> pa.Array:
    """Return the packed token ids of each text. Texts that fit in one chunk are batch-encoded."""
    is_long = pc.greater(pc.utf8_length(texts), chunking.chars)
    spliced_ids = [
        b"".join(map(packed, iter_spliced_ids(encoder, text.as_py(), chunking)))
        for text in texts.filter(is_long)
    ]
    short_ids = encoder.encode_all(pc.if_else(is_long, "", texts))
    return pc.replace_with_mask(
        short_ids, is_long, pa.array(spliced_ids, short_ids.type)
    )


def iter_spliced_ids(
    encoder: Encoder, text: str, chunking: ChunkingConfig
) -> Iterator[list[int]]:
    """Yield a text's token ids in segments, from one splice point to the next."""
    left, cursor = _Chunk(encoder, text, 0, chunking.chars), 0
    overlap = chunking.overlap
    while left.end < len(text):
        if left.end - overlap <= left.start:
            # Doubling the chunk keeps the work linear on long spans without word boundaries.
            left = _Chunk(encoder, text, left.start, 2 * left.end - left.start)
            overlap = chunking.overlap
            continue
        right = _Chunk(encoder, text, left.end - overlap, left.end + chunking.chars)
        safe_range = right.start + encoder.reach, left.end - encoder.reach
        left_bounds, right_bounds = left.boundaries(*safe_range), right.boundaries(
            *safe_range
        )
        splice = next(
            (k for k, i in left_bounds.items() if i >= cursor and k in right_bounds),
            None,
        )
        if splice is None:
            overlap *= _OVERLAP_GROWTH_FACTOR
            continue
        yield left.ids[cursor : left_bounds[splice]]
        left, cursor, overlap = right, right_bounds[splice], chunking.overlap
    yield left.ids[cursor:]


class _Chunk:
    """A character range of a text, encoded independently."""

    def __init__(self, encoder: Encoder, text: str, start: int, end: int) -> None:
        self.start, self.end = start, end
        self.ids, self._tokens, self._span_of = encoder.encode_with_offsets(
            text[start:end]
        )

    def boundaries(self, start: int, end: int) -> dict[tuple, int]:
        """Map each adjacent word pair in a range, by offsets and ids, to its boundary token index."""
        first, last = (
            bisect_left(self._tokens, pos, key=self._char_of) for pos in (start, end)
        )
        tokens = self._tokens[first:last]
        offsets = list(map(self._char_of, tokens))
        return {
            (*offsets[i - 1 : i + 2], *self.ids[tokens[i - 1] : tokens[i + 1]]): tokens[
                i
            ]
            for i in range(1, len(offsets) - 1)
            if offsets[i - 1] < offsets[i] < offsets[i + 1]
        }

    def _char_of(self, token_index: int) -> int:
        return self.start + self._span_of(token_index)[0]
