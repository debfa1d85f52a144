"""Vectorised Simple-8b encoding of token ids.

The top four bits of each 64-bit word are a selector that sets how many codes are packed into the other 60. Ids are
encoded by frequency rank, so common ids need fewer bits. An id that occurs only once isn't worth a dictionary
entry: it gets a short escape code and is stored in full in a separate array. Words never cross block boundaries
and each block's offsets are stored, so any range of ids can be decoded without decoding earlier blocks.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa

from evalframe.llm.chunks import TOKEN_ID

# Codes per word and bits per code, indexed by selector.
COUNTS = np.array([240, 120, 60, 30, 20, 15, 12, 10, 8, 7, 6, 5, 4, 3, 2, 1])
WIDTHS = np.array([0, 0, 1, 2, 3, 4, 5, 6, 7, 8, 10, 12, 15, 20, 30, 60])

BLOCK_IDS = 2048
ESCAPE = 1
_PAYLOAD_BITS = 60


class Packed(NamedTuple):
    """Encoded token ids. Both offset arrays have one entry per block plus a final end offset."""

    words: np.ndarray
    word_offsets: np.ndarray
    escape_offsets: np.ndarray
    escapes: np.ndarray
    id_of_code: np.ndarray


def pack(ids: np.ndarray) -> Packed:
    codes, code_to_id = _rank_by_frequency(ids)
    starts, selectors = _choose_words(codes)
    words = np.empty(len(starts), np.uint64)
    for selector, word_indices, slots, width in _selector_layouts(selectors):
        offsets = starts[word_indices]
        word = np.full(len(word_indices), selector << _PAYLOAD_BITS, np.uint64)
        for slot in slots:
            word |= codes[offsets + slot].astype(np.uint64) << (slot * width)
        words[word_indices] = word
    escaped = np.flatnonzero(codes == ESCAPE)
    blocks = np.arange(0, len(ids) + BLOCK_IDS, BLOCK_IDS)
    return Packed(
        words,
        np.searchsorted(starts, blocks),
        np.searchsorted(escaped, blocks),
        ids[escaped],
        code_to_id,
    )


def unpack(packed: Packed, start: int, stop: int) -> np.ndarray:
    """Return the ids at positions ``[start, stop)``, decoding only the blocks that contain them."""
    first_block = start // BLOCK_IDS
    end_block = -(-stop // BLOCK_IDS)
    words = packed.words[
        packed.word_offsets[first_block] : packed.word_offsets[end_block]
    ]
    selectors = (words >> _PAYLOAD_BITS).astype(np.uint8)
    counts = COUNTS[selectors]
    starts = np.cumsum(counts) - counts
    codes = np.zeros(counts.sum(), np.uint32)
    for _, word_indices, slots, width in _selector_layouts(selectors):
        offsets = starts[word_indices]
        word = words[word_indices]
        for slot in slots:
            codes[offsets + slot] = word >> (slot * width) & ((1 << width) - 1)
    ids = packed.id_of_code[codes]
    ids[codes == ESCAPE] = packed.escapes[
        packed.escape_offsets[first_block] : packed.escape_offsets[end_block]
    ]
    return ids[start - first_block * BLOCK_IDS : stop - first_block * BLOCK_IDS]


def _selector_layouts(
    selectors: np.ndarray,
) -> list[tuple[int, np.ndarray, range, int]]:
    """Return (selector, word indices, slots of non-zero width, bit width) for each selector in use."""
    unique_selectors = np.flatnonzero(np.bincount(selectors)).tolist()
    return [
        (
            sel,
            np.flatnonzero(selectors == sel),
            range(COUNTS[sel] if WIDTHS[sel] else 0),
            int(WIDTHS[sel]),
        )
        for sel in unique_selectors
    ]


def _rank_by_frequency(ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    encoded = pa.array(ids).dictionary_encode()
    unique_ids = encoded.dictionary.to_numpy()
    indices = encoded.indices.to_numpy()
    frequency = np.bincount(indices)
    ranked = np.lexsort((unique_ids, -frequency))[: np.count_nonzero(frequency > 1)]
    ranks = np.arange(len(ranked))
    ranks += ranks >= ESCAPE
    index_to_code = np.full(len(unique_ids), ESCAPE, np.uint32)
    index_to_code[ranked] = ranks
    code_to_id = np.zeros(len(ranked) + 2, TOKEN_ID)
    code_to_id[ranks] = unique_ids[ranked]
    return index_to_code[indices], code_to_id


def _choose_words(codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each word's start offset and the densest selector that the block's next codes can fill."""
    n_blocks = -(-len(codes) // BLOCK_IDS)
    sentinel = 255
    bits = np.full(n_blocks * BLOCK_IDS, sentinel, np.uint8)
    bits[: len(codes)] = np.frexp(np.arange(codes.max(initial=0) + 1))[1].astype(
        np.uint8
    )[codes]
    max_bits = np.pad(
        bits.reshape(n_blocks, BLOCK_IDS),
        ((0, 0), (0, COUNTS[0])),
        constant_values=sentinel,
    )

    # If a selector fits, so do all sparser ones, so the number that fit identifies the densest.
    selectors = np.full((n_blocks, BLOCK_IDS), len(COUNTS), np.uint8)
    window = 1
    for count, width in zip(COUNTS[::-1].tolist(), WIDTHS[::-1].tolist()):
        shift = count - window
        max_bits = np.maximum(
            max_bits[:, : max_bits.shape[1] - shift], max_bits[:, shift:]
        )
        window = count
        selectors -= max_bits[:, :BLOCK_IDS] <= width
    selectors = selectors.ravel()

    # Advance through all blocks in lockstep, one word per iteration.
    is_start = np.zeros(len(codes), bool)
    cursors = np.arange(0, len(codes), BLOCK_IDS)
    while len(cursors):
        is_start[cursors] = True
        cursors = cursors + COUNTS[selectors[cursors]]
        cursors = cursors[(cursors % BLOCK_IDS > 0) & (cursors < len(codes))]
    starts = np.flatnonzero(is_start)
    return starts, selectors[starts]
