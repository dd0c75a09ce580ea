import random
from array import array
from collections import Counter
from functools import cache

import pyarrow as pa
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from leadline.llm import queries
from leadline.llm.encoders import (
    WordCachingEncoder,
    load_encoder,
    resolve_tokenizer_path,
)
from leadline.llm.tokens import (
    ChunkingConfig,
    count_tokens,
    encode_documents,
    iter_spliced_ids,
)
from tests.llm.corpora import (
    collect_multiset,
    documents,
    edge_case_rows,
    random_text,
    stored,
)

TOKENIZERS = ["word_bpe_49k.json", "byte_bpe_50k.json", "piece_bpe_32k.model"]
CHUNKINGS = [
    ChunkingConfig(1, 1),
    ChunkingConfig(70, 3),
    ChunkingConfig(300, 40),
    ChunkingConfig(),
]
# Synthetic fragments that tokenize differently when split at a chunk boundary.
TEXT_FRAGMENTS = [
    *"Hello world. été, ÉTÉ!! ß ẞ İ ΟΔΟΣ 's 'll ' 123 4 ... <|endoftext|> <| |> 漢字 😀 a< Ÿ".split(),
    *[
        " ",
        " ",
        " ",
        "\n",
        "\t\x0b\x0c\r",
        "\u00a0",
        "\x1c",
        "\x85",
        " " * 60,
        "ab" * 90,
    ],
    *["e\u0301", "J\u030c", "\u0301", "e" + "\u0316" * 70 + "\u0301", "\u0338"],
    "\u1112\u1161\u11ab",
]


@cache
def encoder(name):
    return load_encoder(name, resolve_tokenizer_path(name).read_bytes())


@cache
def library(name):
    if name.endswith(".model"):
        return SentencePieceProcessor(
            model_file=str(resolve_tokenizer_path(name))
        ).encode
    tokenizer = Tokenizer.from_file(str(resolve_tokenizer_path(name)))
    return lambda text: tokenizer.encode(text, add_special_tokens=False).ids


def reference_token_counts(rows):
    encode = library(queries.TOKENIZER)
    return [
        (doc_id, len((text or "").encode()), len(encode(text or "")))
        for doc_id, text in rows
    ]


@pytest.mark.parametrize("name", TOKENIZERS)
@pytest.mark.parametrize("chunking", CHUNKINGS)
def test_chunked_encoding_matches_full_text_encoding(name, chunking):
    rng = random.Random(0)
    texts = [
        "".join(rng.choices(TEXT_FRAGMENTS, k=rng.randrange(150))) for _ in range(120)
    ]
    encoded = encode_documents(encoder(name), pa.array(texts), chunking).to_pylist()
    assert [array("I", ids).tolist() for ids in encoded] == list(
        map(library(name), texts)
    )


def test_word_cache_matches_library_for_all_latin_letters_and_suffixes():
    assert isinstance(encoder(queries.TOKENIZER), WordCachingEncoder)
    texts = [
        f"{a}{b} x{a}{b}{b}"
        for a in map(chr, range(384))
        for b in map(chr, range(33, 128))
    ]
    encoded = encoder(queries.TOKENIZER).encode_all(pa.array(texts)).to_pylist()
    assert [array("I", ids).tolist() for ids in encoded] == [
        *map(library(queries.TOKENIZER), texts)
    ]


def test_chunk_overlap_grows_only_around_spans_without_boundaries(monkeypatch):
    text_encoder = encoder(queries.TOKENIZER)
    chunk_sizes = []
    original_encode = text_encoder.encode_with_offsets
    monkeypatch.setattr(
        text_encoder,
        "encode_with_offsets",
        lambda t: chunk_sizes.append(len(t)) or original_encode(t),
    )
    text = f"{random_text(0, 2000)} {'z' * 1500} {random_text(1, 2000)}"
    ids = [
        token
        for chunk_ids in iter_spliced_ids(text_encoder, text, ChunkingConfig(1000, 64))
        for token in chunk_ids
    ]
    assert ids == library(queries.TOKENIZER)(text)
    assert 1064 < max(chunk_sizes) < 5000
    assert chunk_sizes[1:4] == chunk_sizes[-4:-1] == [1064] * 3


def test_handles_edge_case_rows_and_empty_input(spark):
    for rows in (edge_case_rows(), []):
        counts_df = count_tokens(documents(spark, rows), queries.TOKENIZER)
        assert collect_multiset(counts_df, "doc_id", "n_bytes", "n_tokens") == Counter(
            reference_token_counts(rows)
        )


def test_sample_token_counts_match_library(spark, sample):
    expected = reference_token_counts(stored(sample, "documents", "doc_id", "text"))
    assert collect_multiset(queries.token_counts(spark, sample)) == Counter(
        (*r, r[2] > 2048) for r in expected
    )
