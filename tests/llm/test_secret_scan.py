"""Test secret patterns, the token-efficiency check and redaction. All credentials are fake."""

import hashlib
import itertools
import random
import string
import uuid

import pyarrow as pa
import pytest

from evalframe.llm.queries import BYTE_RANKS, BYTE_TOKENIZER, secret_report
from evalframe.llm.secret_scan import Scanner, find_secrets, redact_secrets
from evalframe.llm.tokenizer import get_tokenizer_path
from tests.llm.corpus import (
    with_conflicting_columns,
    make_documents,
    reference_token_ids,
    edge_case_rows,
    random_words,
)
from tests.support import collect_tuples

RANDOM_KEY = "zK8vQ2xWp7Lm4Rt9YbN3cJ6h"
HEX = "0123456789abcdef01234567"


@pytest.fixture(scope="module")
def scanner():
    return Scanner(get_tokenizer_path(BYTE_RANKS))


def scan_text(scanner, text):
    def extract_matches(source_text, spans):
        return [(span.kind, source_text[span.start : span.end]) for span in spans]

    return scanner.scan(pa.array([text]), extract_matches, [])[0]


@pytest.mark.parametrize(
    ("text", "expected"),
    [
        ("\"API_Key\" :  'hunter2'", [("assign", "hunter2")]),
        ("passwd=12345 apikey=123456", [("assign", "123456")]),
        ("secret: token: swallowed", []),
        ("token\t= tabbed, to\u212aen=kelvin, \u017fecret=long_s", []),
        (f"token={HEX}", [("assign", HEX), ("hex", HEX)]),
        (f"{HEX[1:]} g{HEX}G", [("hex", HEX)]),
        ("AKIA" + "A" * 15 + " AKIA" + "A" * 16, [("access", "AKIA" + "A" * 16)]),
        (
            f"Bearer {RANDOM_KEY}==, x={RANDOM_KEY}",
            [("random", f"{RANDOM_KEY}=="), ("random", RANDOM_KEY)],
        ),
        (f"secret={RANDOM_KEY}", [("assign", RANDOM_KEY)]),
    ],
)
def test_detects_secret_spans(scanner, text, expected):
    assert scan_text(scanner, text) == expected


def test_words_identifiers_and_digests_are_not_flagged(scanner):
    non_secrets = [
        "Donaudampfschifffahrtsgesellschaft Gr\xf6\xdfenschchtzpfxqzkvbwJq7",
        "getElementsByTagNameNS XMLHttpRequestUpload AbstractSingletonProxyFactoryBean2",
        "x86_64-linux-gnu/libgcc_s /usr/lib/jvm/jdk17/bin MAX_TCP_WND_SZ_V6",
        "2025-01-06T00-00-00Z 550e8400-e29b-41d4-a716-446655440000 01ARZ3NDEKTSV4RRFFQ69G5FAV",
        hashlib.sha1(b"").hexdigest().upper(),
        "sha256-47DEQpj8HBSa+/TImW+5JCeuQeRkm5NMpJWZG3hSuFU=",
    ]
    assert scan_text(scanner, " ".join(non_secrets)) == []


@pytest.mark.parametrize(
    "letters",
    [string.ascii_letters + "+/", string.ascii_lowercase, string.ascii_uppercase],
)
def test_detects_random_keys_with_high_recall(scanner, letters):
    rng = random.Random(0)
    keys = [
        "".join(rng.choices(letters + string.digits, k=rng.randint(20, 60)))
        for _ in range(500)
    ]
    assert (
        len({key for _, key in scan_text(scanner, " and ".join(keys))} & set(keys))
        >= 490
    )


@pytest.mark.parametrize("letters", [string.ascii_lowercase, string.ascii_uppercase])
@pytest.mark.parametrize("prefix", ["", "sk_live_", "/v1/keys/"])
def test_detects_single_case_alphabetic_keys(scanner, letters, prefix):
    rng = random.Random(0)
    keys = ["".join(rng.choices(letters, k=32)) for _ in range(500)]
    assert (
        len(
            {
                key
                for _, key in scan_text(scanner, " ".join(prefix + key for key in keys))
            }
            & set(keys)
        )
        >= 475
    )


def test_ignores_uuids_in_paths_and_after_prefixes(scanner):
    rng = random.Random(0)
    ids = [uuid.UUID(int=rng.getrandbits(128)) for _ in range(200)]
    assert (
        scan_text(
            scanner,
            " ".join(
                f"req_{id_} https://a.example/u/{id_}/view /{id_}/{id_}" for id_ in ids
            ),
        )
        == []
    )


def test_reports_only_requested_kinds():
    commit_hash = hashlib.sha1(b"").hexdigest()
    text = f"https://a.example/commit/{commit_hash} token={commit_hash} {RANDOM_KEY}"
    scanner = Scanner(get_tokenizer_path(BYTE_RANKS), kinds=["assign", "random"])
    assert scan_text(scanner, text) == [("assign", commit_hash), ("random", RANDOM_KEY)]
    assert (
        scan_text(Scanner(get_tokenizer_path(BYTE_RANKS), kinds=["hex"]), text)
        == [("hex", commit_hash)] * 2
    )


def test_random_spans_match_naive_scan_of_known_candidates(scanner):
    rng = random.Random(1)

    def make_key(alphabet):
        return "".join(rng.choices(alphabet, k=rng.randint(10, 32)))

    def make_sample():
        """Return non-secret text and a candidate that only the token-efficiency check can classify."""
        non_secrets = [
            "",
            "",
            f"req_{uuid.UUID(int=rng.getrandbits(128))} ",
            "/usr/lib/x86_64-linux-gnu/jdk17 ",
        ]
        keys = [
            make_key(string.ascii_lowercase),
            make_key(string.ascii_uppercase),
            "x9Y" + make_key(string.hexdigits),
        ]
        return " " + rng.choice(non_secrets), rng.choice(
            [*keys, "".join(random_words(rng, 7))]
        )

    parts = [part for _ in range(1000) for part in make_sample()]
    end_offsets = list(itertools.accumulate(map(len, parts)))
    candidates = zip(
        parts[1::2], end_offsets[1::2], reference_token_ids(BYTE_TOKENIZER, parts[1::2])
    )
    low_efficiency = [
        (part, end) for part, end, ids in candidates if len(part) < 2 * len(ids)
    ]
    expected = [
        (end - len(part), end)
        for part, end in low_efficiency
        if len(part) >= (24 if part.isalpha() else 16)
    ]
    assert (
        [span[1:] for span in scanner.spans("".join(parts)) if span.kind == "random"]
        == expected
        != []
    )


def test_scans_long_repetitive_strings_in_linear_time(scanner):
    long_strings = [
        "q" * 10**6 + "1q",
        "a-" * 500_000 + "+",
        "token" + " " * 10**6,
        "Zx" * 500_000 + "\xe9",
    ]
    assert all(
        kind == "random" for kind, _ in scan_text(scanner, " ".join(long_strings))
    )


def test_span_offsets_are_code_points_from_start_of_text(scanner):
    padding = "\U0001f527 \xe9 " * 100_000
    docs_df = with_conflicting_columns(
        make_documents(
            [
                (1, f"{padding}password=hunter2"),
                (2, None),
                (3, ""),
                (3, ""),
                (None, RANDOM_KEY),
            ]
        )
    )
    assert collect_tuples(find_secrets(docs_df, scanner), "doc_id", "secrets") == [
        (None, [{"kind": "random", "start": 0, "end": 24}]),
        (1, [{"kind": "assign", "start": 400_009, "end": 400_016}]),
        (2, []),
        (3, []),
        (3, []),
    ]
    assert find_secrets(make_documents([]), scanner).isEmpty()


def test_reported_assignment_span_starts_at_key_name(spark, tmp_path):
    make_documents([(1, f"\xe9 Token: '{HEX}' password=12345")]).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    spans = "assign:2:34,hex:10:34"
    digest = hashlib.sha256(spans.encode()).hexdigest()
    assert collect_tuples(secret_report(spark, str(tmp_path))) == [
        (1, 1, 0, 1, digest, spans)
    ]


def test_redaction_merges_overlapping_spans_and_preserves_other_text(scanner):
    clean_rows = [
        row for row in edge_case_rows() if not (row[1] or "").startswith("abab")
    ]
    redacted_df = redact_secrets(
        with_conflicting_columns(
            make_documents([*clean_rows, (99, f"\xe9 token={HEX}xyz; {RANDOM_KEY}")])
        ),
        scanner,
    )
    assert collect_tuples(redacted_df) == collect_tuples(
        with_conflicting_columns(
            make_documents([*clean_rows, (99, "\xe9 token=<SECRET>; <SECRET>")])
        )
    )
    assert redact_secrets(make_documents([]), scanner).isEmpty()
