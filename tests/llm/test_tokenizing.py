"""Tests for the BPE encoder and chunked encoding against the tokenizers package."""

import json
import random
import struct
from pathlib import Path

import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from evalframe.llm import bpe, chunks
from evalframe.llm.queries import BYTE_TOKENIZER, WORD_TOKENIZER
from evalframe.llm.tokenizer import load_encoder, get_tokenizer_path
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    with_conflicting_columns,
    make_documents,
    reference_token_ids,
    edge_case_rows,
    unpack_ids,
)
from tests.support import assert_same_rows, make_df, records, collect_tuples


@pytest.fixture(scope="module")
def model():
    return bpe.ByteBpe(get_tokenizer_path(BYTE_TOKENIZER))


@pytest.fixture(scope="module")
def scrambled():
    """Return edge-case texts and fuzzed strings that mix word-boundary cases with arbitrary characters."""
    rng = random.Random(0)
    fragments = [
        *"aeZ09 \n\t\r.,'!<|>\x00\x1c\x85\xa0\xb5\xc9\xd7\xdf\xe9\xff\u0301\u03a3\u1680\u2003\u2028\u205f\u3000"
    ]
    fragments += [
        "  ",
        " the",
        "'s",
        "'ll",
        "ing",
        "<|endoftext|>",
        "<|startoftext|>",
        "\u0130",
        "\u6f22",
        "\U0001f527",
    ]

    def random_fragment():
        random_char = chr(
            rng.choice([rng.randrange(0xD800), rng.randrange(0xE000, 0x34000)])
        )
        return rng.choice(fragments) if rng.random() < 0.9 else random_char

    return [text or "" for text in EDGE_CASE_TEXTS] + [
        "".join(random_fragment() for _ in range(i % 30)) for i in range(6000)
    ]


def encode_texts(encoder, texts):
    ids = encoder(pa.array(["padding", *texts])[1:])
    return [ids[i].tolist() for i in range(len(texts))]


def test_bpe_ids_match_tokenizers_library(model, scrambled):
    assert encode_texts(model.encoder(), scrambled) == reference_token_ids(
        BYTE_TOKENIZER, scrambled
    )


@pytest.mark.parametrize("name", [WORD_TOKENIZER, BYTE_TOKENIZER])
def test_chunked_encoding_matches_reference_with_small_cache(
    name, scrambled, monkeypatch
):
    monkeypatch.setattr(chunks, "_REMEMBERED_CHUNKS", 50)
    encoder = load_encoder(Path(get_tokenizer_path(name)).read_text(encoding="utf-8"))
    assert encode_texts(encoder, scrambled[:3000]) + encode_texts(
        encoder, scrambled[3000:]
    ) == reference_token_ids(name, scrambled)
    assert encode_texts(encoder, ["", ""]) == [[], []]


def test_merge_pairs_merges_leftmost_lowest_rank_first():
    rng = random.Random(0)
    for _ in range(1000):
        pairs = {(rng.randrange(5), rng.randrange(5)) for _ in range(12)}
        ranks, merged_ids = {pair: rank for rank, pair in enumerate(pairs)}, [
            rng.randrange(6) for _ in pairs
        ]
        word = rng.choices(range(3), k=rng.randint(0, 40))
        expected = list(word)
        while candidates := [
            (ranks[pair], i)
            for i, pair in enumerate(zip(expected, expected[1:]))
            if pair in ranks
        ]:
            rank, i = min(candidates)
            expected[i : i + 2] = [merged_ids[rank]]
        assert bpe.merge_pairs(word, ranks, merged_ids) == expected


def test_edge_case_documents_round_trip(model):
    rows = edge_case_rows()
    actual = records(
        bpe.decode(
            bpe.encode(with_conflicting_columns(make_documents(rows)), model), model
        )
    )
    expected = reference_token_ids(BYTE_TOKENIZER, [text for _, text in rows])
    assert_same_rows(
        [
            (row["doc_id"], unpack_ids(row["ids"]), row["decoded"], row["size"])
            for row in actual
        ],
        [
            (doc_id, ids, text or "", "clutter")
            for (doc_id, text), ids in zip(rows, expected)
        ],
    )
    assert bpe.decode(bpe.encode(make_documents([]), model), model).isEmpty()


def test_decoding_arbitrary_ids_matches_tokenizers_library(model):
    rng = random.Random(0)
    sequences = [
        [rng.choice([rng.randrange(256), 50256, 60000, 8582]) for _ in range(9)]
        for _ in range(300)
    ]
    rows = [(i, struct.pack("<9I", *ids)) for i, ids in enumerate(sequences)] + [
        (300, None)
    ]
    expected = Tokenizer.from_file(get_tokenizer_path(BYTE_TOKENIZER)).decode_batch(
        [*sequences, []], skip_special_tokens=False
    )
    decoded_df = bpe.decode(make_df("number int, ids binary", rows), model)
    assert collect_tuples(decoded_df, "number", "decoded") == list(enumerate(expected))


def test_rejects_unsupported_tokenizer_configs(tmp_path):
    config = json.loads(
        Path(get_tokenizer_path(BYTE_TOKENIZER)).read_text(encoding="utf-8")
    )
    config["added_tokens"][0]["lstrip"] = True
    (tmp_path / "stripping.json").write_text(json.dumps(config))
    for path in (get_tokenizer_path(WORD_TOKENIZER), str(tmp_path / "stripping.json")):
        with pytest.raises(ValueError, match="plain byte-level"):
            bpe.ByteBpe(path)
