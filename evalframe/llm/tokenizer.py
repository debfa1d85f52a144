"""Encode whole documents as token ids, using any ``tokenizer.json`` supported by the ``tokenizers`` package."""

import json
import os
import re
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from evalframe.llm.chunks import (
    BYTE_CHARACTERS,
    TOKEN_ID,
    ChunkEncoder,
    pack_ids,
    survives_cutting,
)
from evalframe.llm.planning import cache_per_worker
from evalframe.llm.ragged import Ragged

Encoder = Callable[[pa.Array], Ragged]

# Normalizer and pre-tokenizer config for tokenizers that lowercase text and drop whitespace.
_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_WORD_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
_WORD_SPLITTERS = [
    {
        "type": "Split",
        "pattern": {"Regex": _WORD_PATTERN},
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
# For a word of Latin-1 letters, the steps above reduce to lowercasing and byte-level encoding.
_PLAIN_WORD = re.compile("[ \n]?([A-Za-zÀ-ÖØ-öø-ÿ]+)")


def get_tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a vocabulary file in ``directory``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)


def make_document_encoder(spark: SparkSession, path: str, eos_id: int) -> Encoder:
    """Build an executor-side function that encodes each text and appends ``eos_id``, but no other special tokens.

    The tokenizer file is read on the driver and shipped to the executors, so they need no local copy. Its
    truncation and padding settings are ignored.
    """
    with open(path, encoding="utf-8") as file:
        tokenizer_json = file.read()
    get_encoder = cache_per_worker(spark, lambda: load_encoder(tokenizer_json))

    def encode(texts: pa.Array) -> Ragged:
        ids = get_encoder()(texts)
        return Ragged.of_lengths(
            np.insert(ids.values, ids.offsets[1:], eos_id), ids.lengths + 1
        )

    return encode


def load_encoder(tokenizer_json: str) -> Encoder:
    """Load a word-by-word encoder if it is known to produce identical ids, or a whole-text encoder otherwise."""
    # Spark already runs one task per core.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_str(tokenizer_json)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    tokenize_word = tokenizer.model.tokenize

    def encode_text(text: str) -> bytes:
        return pack_ids(tokenizer.encode(text, add_special_tokens=False).ids)

    def encode_chunk(chunk: str) -> bytes:
        if match := _PLAIN_WORD.fullmatch(chunk):
            word = match[1].lower()
            byte_level_word = (
                word
                if word.isascii()
                else word.encode().decode("latin-1").translate(BYTE_CHARACTERS)
            )
            return pack_ids([token.id for token in tokenize_word(byte_level_word)])
        return encode_text(chunk)

    if _supports_word_encoding(json.loads(tokenizer_json)):
        return ChunkEncoder(lambda chunks: map(encode_chunk, chunks))
    return lambda texts: Ragged.of_bytes(
        pa.array(map(encode_text, texts.to_pylist()), pa.large_binary()), TOKEN_ID
    )


def _supports_word_encoding(config: dict) -> bool:
    return (
        (config["normalizer"] or {}).get("normalizers") == _WORD_NORMALIZERS
        and (config["pre_tokenizer"] or {}).get("pretokenizers") == _WORD_SPLITTERS
        and not config["model"].get("dropout")
        and all(
            survives_cutting(token) and not token["content"].isalpha()
            for token in config["added_tokens"]
        )
    )
