"""Byte-level BPE encoding and decoding.

Each word starts as one token per byte. A segment tree stores the merge rank of every adjacent pair, so its root
identifies the leftmost pair with the lowest rank. Each merge updates three leaves, so encoding a word of ``n``
bytes takes ``O(n log n)`` time, even for long or repetitive input.

Only pre-tokenization is delegated to the ``tokenizers`` package, because character classification depends on the
version of its Unicode tables.
"""

import json
import re
from collections.abc import Iterator, Mapping, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers.pre_tokenizers import ByteLevel

from evalframe.llm.chunks import (
    BYTE_CHARACTERS,
    TOKEN_ID,
    ChunkEncoder,
    pack_ids,
    survives_cutting,
    sanitise_text,
)
from evalframe.llm.planning import cache_per_worker
from evalframe.llm.ragged import Ragged, slice_by_bytes

_BYTE_OF_CHARACTER = {character: byte for byte, character in BYTE_CHARACTERS.items()}

# Leaves store ``rank << 32 | position``, so ties in rank resolve to the leftmost pair.
_POSITION_BITS = 32
_POSITION_MASK = (1 << _POSITION_BITS) - 1
_NO_RANK = 1 << 27
_NO_PAIR = _NO_RANK << _POSITION_BITS


def merge_pairs(
    tokens: list[int], ranks: Mapping[tuple[int, int], int], merged_ids: Sequence[int]
) -> list[int]:
    """Replace the leftmost lowest-ranked pair with ``merged_ids[rank]`` until no merge applies."""
    size = len(tokens)
    if size < 2:
        return tokens
    tokens = [*tokens, None]
    next_pos = list(range(1, size + 2))
    prev_pos = list(range(-1, size))

    def get_leaf_value(position: int) -> int:
        rank = ranks.get((tokens[position], tokens[next_pos[position]]))
        return _NO_PAIR if rank is None else rank << _POSITION_BITS | position

    def update_tree(position: int, value: int) -> None:
        node = size + position
        while node and tree[node] != value:
            tree[node] = value
            if tree[node ^ 1] < value:
                value = tree[node ^ 1]
            node >>= 1

    tree = [_NO_PAIR] * size + [get_leaf_value(position) for position in range(size)]
    for node in range(size - 1, 0, -1):
        tree[node] = min(tree[2 * node], tree[2 * node + 1])

    while tree[1] != _NO_PAIR:
        left = tree[1] & _POSITION_MASK
        right = next_pos[left]
        tokens[left], tokens[right] = merged_ids[tree[1] >> _POSITION_BITS], None
        next_pos[left] = next_pos[right]
        prev_pos[next_pos[right]] = left
        update_tree(right, _NO_PAIR)
        update_tree(left, get_leaf_value(left))
        if left:
            update_tree(prev_pos[left], get_leaf_value(prev_pos[left]))
    return [token for token in tokens if token is not None]


class ByteBpe:
    """The vocabulary and merges of a byte-level BPE ``tokenizer.json``. Truncation and padding are ignored."""

    def __init__(self, path: str) -> None:
        with open(path, encoding="utf-8") as file:
            config = json.load(file)
        _require_plain_byte_level(config)
        vocabulary = config["model"]["vocab"]
        merges = [
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in config["model"]["merges"]
        ]
        self.byte_ids = {
            character: vocabulary[character] for character in _BYTE_OF_CHARACTER
        }
        self.ranks = {
            (vocabulary[left], vocabulary[right]): rank
            for rank, (left, right) in enumerate(merges)
        }
        self.merged = [vocabulary[left + right] for left, right in merges]
        self.added_ids = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        bytes_by_id = {
            token_id: bytes(map(_BYTE_OF_CHARACTER.get, token))
            for token, token_id in vocabulary.items()
        }
        bytes_by_id |= {
            token_id: token.encode() for token, token_id in self.added_ids.items()
        }
        # The extra trailing entry decodes all unknown ids to empty bytes.
        self.spellings = [
            bytes_by_id.get(token_id, b"") for token_id in range(max(bytes_by_id) + 2)
        ]

    def encoder(self) -> ChunkEncoder:
        pre_tokenize = ByteLevel(add_prefix_space=False).pre_tokenize_str
        added_longest_first = sorted(self.added_ids, key=len, reverse=True)
        split_on_added_tokens = re.compile(
            f"({'|'.join(map(re.escape, added_longest_first)) or '(?!)'})"
        ).split

        def encode_chunk(chunk: str) -> bytes:
            ids = []
            for part in split_on_added_tokens(chunk):
                if part in self.added_ids:
                    ids.append(self.added_ids[part])
                    continue
                for word, _ in pre_tokenize(part):
                    ids += merge_pairs(
                        [self.byte_ids[character] for character in word],
                        self.ranks,
                        self.merged,
                    )
            return pack_ids(ids)

        return ChunkEncoder(lambda chunks: map(encode_chunk, chunks))


def _require_plain_byte_level(config: dict) -> None:
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    unsupported_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    if (
        model["type"] != "BPE"
        or any(map(model.get, unsupported_options))
        or config["normalizer"]
        or pre_tokenizer.get("type") != "ByteLevel"
        or pre_tokenizer["add_prefix_space"]
        or not pre_tokenizer.get("use_regex", True)
        or not all(map(survives_cutting, config["added_tokens"]))
    ):
        raise ValueError(
            "only plain byte-level BPE is supported: no normalizer, affixes, dropout or own split"
        )


def encode(
    docs: DataFrame, model: ByteBpe, text_col: str = "text", output_col: str = "ids"
) -> DataFrame:
    """Add each text's token ids as a binary column of little-endian unsigned 32-bit integers.

    Special tokens are not inserted, but any that appear in the text are encoded. Null or empty text produces no
    ids. Rows are encoded independently, regardless of length or duplicates, and without a shuffle. All input
    columns are preserved, except that an existing ``output_col`` is replaced. Empty input gives empty output.
    """
    get_encoder = cache_per_worker(docs.sparkSession, model.encoder)

    @F.arrow_udf("binary")
    def encode_texts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for row_slice in slice_by_bytes(texts):
                yield get_encoder()(texts[row_slice]).to_bytes()

    # Mark the UDF nondeterministic, or the optimizer may re-evaluate it for each expression that reads the ids.
    return docs.withColumn(
        output_col, encode_texts.asNondeterministic()(sanitise_text(text_col))
    )


def decode(
    docs: DataFrame, model: ByteBpe, ids_col: str = "ids", output_col: str = "decoded"
) -> DataFrame:
    """Decode a column of token ids into a text column, including special tokens.

    Null decodes to an empty string, unknown ids are skipped, and invalid UTF-8 becomes U+FFFD. All input columns
    are preserved, except that an existing ``output_col`` is replaced.
    """
    vocab_bc = docs.sparkSession.sparkContext.broadcast(
        pa.array(model.spellings, pa.large_binary())
    )

    @F.arrow_udf("string")
    def decode_ids(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for row_slice in slice_by_bytes(batch):
                tokens = Ragged.of_bytes(batch[row_slice], TOKEN_ID)
                token_bytes = Ragged.of_bytes(
                    vocab_bc.value.take(tokens.values.clip(max=len(vocab_bc.value) - 1))
                )
                texts = (
                    Ragged(token_bytes.values, token_bytes.offsets[tokens.offsets])
                    .to_bytes()
                    .to_pylist()
                )
                yield pa.array(
                    [text.decode(errors="replace") for text in texts], pa.string()
                )

    return docs.withColumn(output_col, decode_ids(ids_col))
