"""Chunked tokenization that caches the token ids of each distinct word.

A pre-tokenizer never lets a token span certain boundaries, so splitting a text there and encoding each chunk gives
the same ids as encoding the whole text. Chunks repeat so often in natural language that most are cache hits.
"""

import string
import struct
from collections.abc import Callable, Iterable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from evalframe.functions import ColumnOrName
from evalframe.llm.ragged import Ragged

# Token ids are stored in binary columns as little-endian unsigned 32-bit integers.
TOKEN_ID = np.dtype("<u4")

# Bytes that map to themselves in a byte-level vocabulary. The rest map to code points starting at U+0100.
_PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
BYTE_CHARACTERS = {byte: chr(byte) for byte in _PRINTABLE_BYTES} | {
    byte: chr(0x100 + index)
    for index, byte in enumerate(sorted(set(range(256)) - set(_PRINTABLE_BYTES)))
}

_REMEMBERED_CHUNKS = 400_000
# The second-to-last UTF-8 byte of every non-ASCII whitespace character.
_WIDE_SPACE_BYTES = b"\xc2\x9a\x80\x81"


def _byte_mask(members: bytes) -> np.ndarray:
    return np.isin(np.arange(256), list(members))


_LETTER = _byte_mask(string.ascii_letters.encode())
_VISIBLE = _byte_mask(bytes(range(0x21, 0x7F)))
_MAY_BE_WIDE_SPACE = _byte_mask(_WIDE_SPACE_BYTES)


def sanitise_text(text: ColumnOrName) -> Column:
    """Replace null with an empty string and invalid UTF-8 with U+FFFD, so Python can decode the text."""
    return F.coalesce(F.make_valid_utf8(text), F.lit(""))


def pack_ids(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


def chunk_bounds(texts: Ragged) -> np.ndarray:
    """Return the byte offsets where texts can safely be split, including each text's start and end.

    Boundaries fall before the first space or line feed of a whitespace run, and between an ASCII letter and a
    full stop or comma.
    """
    data = texts.values
    is_boundary = np.zeros(len(data) + 1, bool)
    space_offsets = np.flatnonzero((data == ord(" ")) | (data == ord("\n")))
    prev_byte = data.take(space_offsets - 1, mode="clip")
    second_prev_byte = data.take(space_offsets - 2, mode="clip")
    is_boundary[space_offsets] = _VISIBLE[prev_byte] | (
        (prev_byte >= 0x80) & ~_MAY_BE_WIDE_SPACE[second_prev_byte]
    )
    punctuation_offsets = np.flatnonzero((data == ord(".")) | (data == ord(",")))
    is_boundary[punctuation_offsets] = _LETTER[
        data.take(punctuation_offsets - 1, mode="clip")
    ]
    is_boundary[texts.offsets] = True
    return np.flatnonzero(is_boundary)


def survives_cutting(added_token: dict) -> bool:
    """Return whether every match of a tokenizer's added token is preserved when the text is chunked."""
    if added_token["lstrip"] or added_token["rstrip"] or added_token["single_word"]:
        return False
    return not any(
        character.isspace() or character in ".," for character in added_token["content"]
    )


class ChunkEncoder:
    """Encodes texts using a function that maps chunks to packed ids, with a bounded cache of the results."""

    def __init__(self, encode_chunks: Callable[[list[str]], Iterable[bytes]]) -> None:
        self._encode_chunks = encode_chunks
        self._known: dict[str, bytes] = {}

    def __call__(self, texts: pa.Array) -> Ragged:
        text_bytes = Ragged.of_bytes(texts)
        boundaries = chunk_bounds(text_bytes)
        chunks = Ragged(text_bytes.values, boundaries).to_bytes().dictionary_encode()
        unique_chunks = (
            chunks.dictionary.cast(pa.string()).to_numpy(zero_copy_only=False).tolist()
        )
        ids = Ragged.of_bytes(
            pa.array(self._look_up(unique_chunks), pa.large_binary()).take(
                chunks.indices
            ),
            TOKEN_ID,
        )
        return Ragged(
            ids.values, ids.offsets[np.searchsorted(boundaries, text_bytes.offsets)]
        )

    def _look_up(self, chunks: list[str]) -> list[bytes]:
        cache = self._known
        cache_misses = [chunk for chunk in chunks if chunk not in cache]
        cache.update(zip(cache_misses, self._encode_chunks(cache_misses)))
        packed_ids = [cache[chunk] for chunk in chunks]
        # Evict the newest entries first, since frequent chunks tend to be cached early.
        for _ in range(len(cache) - _REMEMBERED_CHUNKS):
            cache.popitem()
        return packed_ids
