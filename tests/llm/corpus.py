"""Small test corpora and helpers. All texts are synthetic."""

import random
import struct

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from evalframe.llm.tokenizer import get_tokenizer_path
from tests.support import make_df

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\r\x0b\x0c ",
    "a",
    "It's  two\n\n spaces,and I'LL   stop. ",
    "gr\xfcn Stra\xdfe \xc9T\xc9 e\u0301t\u0301e \u0130stanbul \u039f\u0394\u039f\u03a3 \u6f22\u5b57\u3000 \U0001f527",
    "no\xa0 break\u2003 \u2028\nline\x85 \x1c\x00 end",
    "before <|endoftext|> after<|endoftext|><|startoftext|>, <|ENDOFTEXT|>",
    "3.14, 1,000.5 ... e.g., x.\u0301",
    "ab" * 20_000,
    "A long one, line after line.\n" * 8_000,
]

# Column names that the operators use internally.
CONFLICTING_COLUMNS = [
    "_interval",
    "_key",
    "_place",
    "_tie",
    "cell",
    "chunk",
    "digest",
    "folded",
    "group",
    "ids",
    "length",
    "node",
    "offset",
    "place",
    "pool",
    "score",
    "secrets",
    "shard",
    "size",
    "slot",
    "start",
    "toxic",
]


def make_documents(rows) -> DataFrame:
    return make_df("doc_id bigint, text string", rows)


def edge_case_rows() -> list[tuple]:
    """Return rows for the edge-case texts, plus a duplicate row, a duplicate ID and a null ID."""
    return [
        *enumerate(EDGE_CASE_TEXTS),
        (-7, "twice over"),
        (-7, "twice over"),
        (3, "same id"),
        (None, "no id"),
    ]


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: F.lit("clutter") for name in CONFLICTING_COLUMNS})


def random_words(rng: random.Random, n_words: int) -> list[str]:
    syllables = [
        "an",
        "ber",
        "co",
        "dur",
        "en",
        "fa",
        "gor",
        "hu",
        "ma",
        "ne",
        "pur",
        "re",
        "ta",
        "von",
        "we",
        "zo",
    ]
    return [
        "".join(rng.choices(syllables, k=rng.randint(1, 3))) for _ in range(n_words)
    ]


def reference_token_ids(
    tokenizer_name: str, texts: list[str | None]
) -> list[list[int]]:
    tokenizer = Tokenizer.from_file(get_tokenizer_path(tokenizer_name))
    return [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]


def unpack_ids(packed_ids: bytes) -> list[int]:
    return list(struct.unpack(f"<{len(packed_ids) // 4}I", packed_ids))
