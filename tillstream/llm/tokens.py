"""Encode text using a ``tokenizers`` file. Token ids are serialized as little-endian unsigned 32-bit integers."""

import json
import os
import re
import struct
from collections.abc import Callable, Sequence
from functools import lru_cache
from pathlib import Path

from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from tillstream.sources import files

ID_BYTES = 4
Encoder = Callable[[bytes], bytes]

_REMEMBERED_WORDS = 500_000
_LONGEST_REMEMBERED_WORD = 48
# Pipeline config of tokenizers that drop whitespace and encode each lowercased run of letters independently.
_WORDWISE_STEPS = {
    "normalizer": {
        "type": "Sequence",
        "normalizers": [
            {"type": "NFC"},
            {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
            {"type": "Lowercase"},
        ],
    },
    "pre_tokenizer": {
        "type": "Sequence",
        "pretokenizers": [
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
        ],
    },
}
_PLAIN_WORD = re.compile(r"([A-Za-zÀ-ÖØ-öø-ÿ]+)([!-&(-/:;?]*)")


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the URI of a local tokenizer file. ``folder`` defaults to the ``TOKENIZER_DIR`` environment variable."""
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise ValueError(f"Set TOKENIZER_DIR to the folder that holds {name}.")
    return f"file://{Path(folder, name).resolve()}"


def load_encoder(spark: SparkSession, path: str, end_id: int) -> Encoder:
    """Return an encoder for Spark tasks that tokenizes UTF-8 text without special tokens, then appends ``end_id``.

    The tokenizer file scales with the vocabulary size and is broadcast, so executors need no local copy.
    Invalid UTF-8 is decoded as the replacement character.
    """
    definition = spark.sparkContext.broadcast(files.read_bytes(spark, path).decode())
    end_bytes = _serialize_ids([end_id])
    encoder_cache: list[Encoder] = []

    def encode(text: bytes) -> bytes:
        if not encoder_cache:
            encoder_cache.append(text_encoder(definition.value))
        return encoder_cache[0](text) + end_bytes

    return encode


@lru_cache(maxsize=1)
def text_encoder(definition: str) -> Encoder:
    """Build an encoder from a tokenizer's JSON definition. Each worker caches it across tasks."""
    tokenizer = Tokenizer.from_str(definition)
    config = json.loads(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    added_tokens_are_tags = all(
        re.fullmatch(r"<\S+>", token["content"]) for token in config["added_tokens"]
    )
    if added_tokens_are_tags and all(
        config[step] == value for step, value in _WORDWISE_STEPS.items()
    ):
        encode_word = _WordIdCache(tokenizer).__getitem__
        return lambda text: b"".join(map(encode_word, text.split()))
    return lambda text: _encode_text(tokenizer, text.decode(errors="replace"))


def _serialize_ids(ids: Sequence[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


def _encode_text(tokenizer: Tokenizer, text: str) -> bytes:
    return _serialize_ids(tokenizer.encode(text, add_special_tokens=False).ids)


class _WordIdCache(dict):
    """Lazy cache of token ids per word. Words repeat, so this is several times faster than encoding whole texts.

    A run of Latin-1 letters needs no normalization except lowercasing, so it goes directly to the tokenizer's model.
    """

    def __init__(self, tokenizer: Tokenizer) -> None:
        self._tokenizer = tokenizer
        self._model = tokenizer.model
        letters = filter(_PLAIN_WORD.fullmatch, map(chr, range(256)))
        self._spelling = {
            ord(letter): tokenizer.pre_tokenizer.pre_tokenize_str(letter)[0][0]
            for letter in letters
        }

    def __missing__(self, word: bytes) -> bytes:
        text = word.decode(errors="replace")
        if not (match := _PLAIN_WORD.fullmatch(text)):
            ids = _encode_text(self._tokenizer, text)
        elif (letters := match[1].lower()) != text:
            ids = self[letters.encode()] + self[match[2].encode()]
        else:
            byte_level_text = text if text.isascii() else text.translate(self._spelling)
            ids = _serialize_ids(
                [token.id for token in self._model.tokenize(byte_level_text)]
            )
        if len(self) >= _REMEMBERED_WORDS:
            # Frequent words tend to be cached early, so evict only the newest 20% of entries.
            for _ in range(_REMEMBERED_WORDS // 5):
                self.popitem()
        if len(word) <= _LONGEST_REMEMBERED_WORD:
            self[word] = ids
        return ids
