"""A common interface to pretrained tokenizers: ``tokenizers`` (.json) and SentencePiece (.model)."""

import json
import os
import re
from array import array
from collections.abc import Callable
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from leadline.llm.words import NON_SPACE, to_binary_array, split_words, utf8_bytes

ID_BYTES = 4
# Larger batches have a lower proportion of distinct words to encode.
ENCODING_BATCH_BYTES = 2 << 20

_MAX_CACHED_WORDS = 200_000
_MAX_CACHED_WORD_LENGTH = 40
_LATIN_WORD = r"^(?P<letters>[A-Za-zÀ-ÖØ-öø-ÿ]+)(?P<punctuation>[!-&(-/:;?]*)$"
_LOWER_LATIN = re.compile("[a-zß-öø-ÿ]+")
# Pipeline config of a tokenizer that discards whitespace, so no token or merge spans two words.
_WORDWISE_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
_WORDWISE_PRE_TOKENIZERS = [
    {
        "type": "Split",
        "pattern": {
            "Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
        },
        "behavior": "Removed",
        "invert": True,
    },
    {
        "type": "ByteLevel",
        "add_prefix_space": False,
        "trim_offsets": True,
        "use_regex": False,
    },
]


class Tokens(NamedTuple):
    """Token ids, the first token index of each independently merged word, and a span lookup."""

    ids: list[int]
    word_tokens: list[int]
    span_of: Callable[[int], tuple[int, int]]


class Encoder:
    """Encodes text with library defaults, without adding special tokens, truncating or padding."""

    # Distance in characters from a split point within which a special token may be misparsed.
    reach = 1

    def encode(self, text: str) -> list[int]:
        """Return the token ids for a text."""
        raise NotImplementedError

    def encode_with_offsets(self, text: str) -> Tokens:
        """Return the token ids for a text, along with word starts and token offsets."""
        raise NotImplementedError

    def encode_all(self, texts: pa.Array) -> pa.Array:
        """Return the packed token ids for each text."""
        return pa.array(
            [packed(self.encode(text.as_py())) for text in texts], pa.large_binary()
        )


class JsonEncoder(Encoder):
    """Encoder for any tokenizer supported by the ``tokenizers`` library."""

    def __init__(self, definition: bytes) -> None:
        self._tokenizer = Tokenizer.from_buffer(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        added_tokens = self._tokenizer.get_added_tokens_decoder().values()
        self.reach = max((len(token.content) for token in added_tokens), default=1)

    def encode(self, text: str) -> list[int]:
        return self._tokenizer.encode(text, add_special_tokens=False).ids

    def encode_with_offsets(self, text: str) -> Tokens:
        encoding = self._tokenizer.encode(text, add_special_tokens=False)
        word_starts = np.flatnonzero(np.diff(encoding.word_ids, prepend=-1))
        return Tokens(encoding.ids, word_starts.tolist(), encoding.token_to_chars)


class WordCachingEncoder(JsonEncoder):
    """Encoder that caches token ids per word, for tokenizers that encode words independently."""

    def __init__(self, definition: bytes) -> None:
        super().__init__(definition)
        self._known: dict[str, bytes] = {}
        self._merge = self._tokenizer.model.tokenize
        pre_tokenize = self._tokenizer.pre_tokenizer.pre_tokenize_str
        letters = filter(_LOWER_LATIN.match, map(chr, range(256)))
        self._spelling = {ord(letter): pre_tokenize(letter)[0][0] for letter in letters}

    def encode_all(self, texts: pa.Array) -> pa.Array:
        words = split_words(texts, NON_SPACE)
        # The tokenizer would lowercase these letters and split off the punctuation anyway.
        latin_matches = pc.extract_regex(words.vocabulary, _LATIN_WORD)
        stems = pc.coalesce(
            pc.utf8_lower(pc.struct_field(latin_matches, "letters")), words.vocabulary
        )
        punctuation = pc.struct_field(latin_matches, "punctuation").fill_null("")
        encoded = pc.binary_join_element_wise(
            self._recall(stems), self._recall(punctuation), b""
        )
        data, offsets = utf8_bytes(encoded.take(words.codes))
        return to_binary_array(data, offsets[words.bounds])

    def _recall(self, words: pa.Array) -> pa.Array:
        dict_encoded = words.dictionary_encode()
        get_cached = self._known.get
        distinct_words = dict_encoded.dictionary.to_numpy(zero_copy_only=False)
        ids = [get_cached(word) or self._learn(word) for word in distinct_words]
        return pa.array(ids, pa.binary()).take(dict_encoded.indices)

    def _learn(self, word: str) -> bytes:
        if _LOWER_LATIN.fullmatch(word):
            ids = packed(
                [token.id for token in self._merge(word.translate(self._spelling))]
            )
        else:
            ids = packed(self.encode(word))
        if (
            len(self._known) < _MAX_CACHED_WORDS
            and len(word) <= _MAX_CACHED_WORD_LENGTH
        ):
            self._known[word] = ids
        return ids


class SentencePieceEncoder(Encoder):
    """Encoder for a SentencePiece model whose pieces do not cross whitespace (the default)."""

    def __init__(self, definition: bytes) -> None:
        self._processor = SentencePieceProcessor(model_proto=definition)

    def encode(self, text: str) -> list[int]:
        return self._processor.encode(text)

    def encode_with_offsets(self, text: str) -> Tokens:
        encoding = self._processor.encode(text, out_type="offset_mapping")
        piece_pairs = enumerate(
            zip(["", *encoding["pieces"]], encoding["pieces"], strict=False)
        )
        word_starts = [
            i
            for i, (prev, piece) in piece_pairs
            if piece[0] == "▁" and prev[-1:] != "▁"
        ]
        return Tokens(encoding["ids"], word_starts, encoding["offsets"].__getitem__)


def load_encoder(filename: str, definition: bytes) -> Encoder:
    """Create the appropriate encoder from a tokenizer file's name and contents."""
    if filename.endswith(".model"):
        return SentencePieceEncoder(definition)
    config = json.loads(definition)
    supports_word_cache = (
        (config["normalizer"] or {}).get("normalizers") == _WORDWISE_NORMALIZERS
        and (config["pre_tokenizer"] or {}).get("pretokenizers")
        == _WORDWISE_PRE_TOKENIZERS
        and all(
            re.fullmatch(r"<\S+>", token["content"]) for token in config["added_tokens"]
        )
    )
    return (
        WordCachingEncoder(definition)
        if supports_word_cache
        else JsonEncoder(definition)
    )


def resolve_tokenizer_path(tokenizer: str) -> Path:
    """Resolve a bare filename against ``TOKENIZER_DIR``; return any other path unchanged."""
    return (
        Path(tokenizer)
        if os.sep in tokenizer
        else Path(os.environ["TOKENIZER_DIR"], tokenizer)
    )


def broadcast_encoder(spark: SparkSession, tokenizer: str) -> Callable[[], Encoder]:
    """Broadcast a tokenizer file and return a getter that lazily loads one encoder per worker."""
    broadcast = spark.sparkContext.broadcast(
        {"definition": resolve_tokenizer_path(tokenizer).read_bytes()}
    )

    def get_encoder() -> Encoder:
        cache = broadcast.value
        if "encoder" not in cache:
            cache["encoder"] = load_encoder(tokenizer, cache["definition"])
        return cache["encoder"]

    return get_encoder


def packed(ids: list[int]) -> bytes:
    """Serialize token ids as contiguous unsigned 32-bit integers."""
    return array("I", ids).tobytes()
