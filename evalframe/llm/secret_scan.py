"""Find and redact credentials in text.

Secrets with a recognisable format are detected by regex. The rest are detected by token efficiency: a BPE
vocabulary trained on natural language averages three to five characters per token on words and names, but only
one or two on random strings.
"""

import base64
import re
from collections.abc import Callable, Collection, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from evalframe.llm.chunks import sanitise_text
from evalframe.llm.planning import cache_per_worker

# Secret kind -> (regex, minimum secret length). The last capture group contains the secret.
PATTERNS = {
    "assign": (
        r"""(?i:(password|passwd|secret|token|api_?key))["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        6,
    ),
    "access": (r"(AKIA[A-Z0-9]{16,})", 20),
    "hex": (r"([0-9a-f]{24,})", 24),
}
RANDOM = "random"
KINDS = (*PATTERNS, RANDOM)

# Allowlist of digests and identifiers that may look random but are not secrets.
KNOWN_FORMATS = {
    "MD5 or SHA digest": r"(?i:[0-9a-f]{32}|[0-9a-f]{40}|[0-9a-f]{56}|[0-9a-f]{64}|[0-9a-f]{96}|[0-9a-f]{128})",
    "integrity digest": r"sha(?:1|256|384|512)-.+",
    "UUID": r"(?i:[0-9a-f]{8}(?:-[0-9a-f]{4}){3}-[0-9a-f]{12})",
    "ULID": r"0[0-9A-HJKMNP-TV-Z]{25}",
}
# Strings with a high token count only because they have many parts. Each long run of letters is checked separately.
NAME_FORMATS = {
    "number, date or timestamp": r"[0-9+/_TZ-]+",
    "word, snake_case name or path": r"[/_-]*+(?:(?:[A-Z]?[a-z]++|[A-Z]++)?[0-9]*+(?:[/_-]++|$))++",
    "camelCase name": r"[A-Z]?[a-z]{2,}+(?:[A-Z][a-z]{2,}+)++[0-9]*",
}
# Pre-tokenisation regex used with the ``.tiktoken`` rank files.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

_KEY_ALPHABET = "[A-Za-z0-9+/_-]"
# A string adjacent to one of these letters is part of an accented word.
_ACCENTED = "[À-ÖØ-öø-ɏ]"
# Tokenise long strings in chunks of this length to keep the cost linear.
_CHUNK_LENGTH = 512
_SPANS_TYPE = "array<struct<kind: string, start: bigint, end: bigint>>"


class Span(NamedTuple):
    """The location of a secret as code point offsets; ``end`` is exclusive."""

    kind: str
    start: int
    end: int


class Scanner:
    """Detect secrets by regex and by token efficiency, using the vocabulary in a ``.tiktoken`` rank file.

    Matches of ``KNOWN_FORMATS`` are first excluded from each run of standard or URL-safe Base64 characters. A
    remaining substring is flagged as random if it has at least ``min_length`` characters and fewer than
    ``max_ratio`` characters per token. Word-like strings must reach 1.5 times ``min_length``, because a rare
    medium-length word can need as many tokens as a random string. Only the given ``kinds`` are detected.

    By default, the span of an assignment covers only the value, which is the part to redact. With ``whole_matches``
    it starts at the key name instead, for use in reports.
    """

    def __init__(
        self,
        vocabulary_path: str,
        min_length: int = 16,
        max_ratio: float = 2.0,
        kinds: Collection[str] = KINDS,
        whole_matches: bool = False,
    ) -> None:
        if not set(kinds) <= set(KINDS):
            raise ValueError(f"the kinds of secrets are {KINDS}")
        with open(vocabulary_path, "rb") as file:
            ranks = {
                base64.b64decode(token): int(rank)
                for token, rank in map(bytes.split, file)
            }
        self._encoding = tiktoken.Encoding(
            "ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
        )
        self._min_length = min_length
        self._max_ratio = max_ratio
        self._kinds = set(kinds)
        self._whole_matches = whole_matches
        self._patterns = [
            (kind, re.compile(regex, re.ASCII), min_len)
            for kind, (regex, min_len) in PATTERNS.items()
        ]
        self._known = re.compile(
            f"(?<![A-Za-z0-9])(?:{'|'.join(KNOWN_FORMATS.values())})(?![A-Za-z0-9])"
        )
        self._name = re.compile("|".join(NAME_FORMATS.values()))
        self._letters = re.compile(f"[A-Za-z]{{{min_length * 3 // 2},}}[0-9]*")
        key_re = f"{_KEY_ALPHABET}{{{min_length},}}"
        self._candidates = re.compile(
            f"(?<!{_KEY_ALPHABET}|{_ACCENTED}){key_re}+(?!{_ACCENTED})(?:==?(?![\\w\"']))?"
        )
        self._anything = "|".join([key_re, *(regex for regex, _ in PATTERNS.values())])

    def characters_per_token(self, text: str) -> float:
        chunks = (
            text[start : start + _CHUNK_LENGTH]
            for start in range(0, len(text), _CHUNK_LENGTH)
        )
        return len(text) / sum(
            len(self._encoding.encode_ordinary(chunk)) for chunk in chunks
        )

    def spans(self, text: str) -> list[Span]:
        """Return the spans of the secrets in ``text``, ordered by start offset, then by kind.

        Spans of different kinds may overlap, but a random string that is already fully covered is omitted.
        """
        findings = [
            Span(kind, *match.span(0 if self._whole_matches else pattern.groups))
            for kind, pattern, min_len in self._patterns
            if kind in self._kinds
            for match in pattern.finditer(text)
            if len(match[pattern.groups]) >= min_len
        ]
        covered = np.zeros(len(text), bool)
        for span in findings:
            covered[span.start : span.end] = True
        findings += [
            Span(RANDOM, start, end)
            for start, end in (self._suspects(text) if RANDOM in self._kinds else ())
            if end - start >= self._min_length
            and not covered[start:end].all()
            and self.characters_per_token(text[start:end]) < self._max_ratio
        ]
        return sorted(findings, key=lambda span: span.start)

    def _suspects(self, text: str) -> Iterator[tuple[int, int]]:
        for candidate in self._candidates.finditer(text):
            known_bounds = [
                pos
                for match in self._known.finditer(text, *candidate.span())
                for pos in match.span()
            ]
            bounds = [candidate.start(), *known_bounds, candidate.end()]
            for start, end in zip(bounds[::2], bounds[1::2]):
                if self._name.fullmatch(text[start:end].rstrip("=")):
                    yield from (
                        match.span()
                        for match in self._letters.finditer(text, start, end)
                    )
                else:
                    yield start, end

    def scan(
        self,
        texts: pa.Array,
        on_match: Callable[[str, list[Span]], object],
        default: object,
    ) -> list:
        """Return ``on_match(text, spans)`` for each text that contains secrets, and ``default`` for the rest."""
        results = [default] * len(texts)
        # Prefilter in one linear Arrow pass to avoid converting most texts to Python strings.
        for row in pc.indices_nonzero(
            pc.match_substring_regex(texts, self._anything)
        ).to_pylist():
            text = texts[row].as_py()
            if spans := self.spans(text):
                results[row] = on_match(text, spans)
        return results


def find_secrets(
    docs: DataFrame,
    scanner: Scanner,
    text_col: str = "text",
    output_col: str = "secrets",
) -> DataFrame:
    """Add an array column of detected secrets, each with ``kind``, ``start`` and ``end`` (see ``Scanner.spans``).

    Null or empty text yields an empty array, and empty input yields an empty result. Each row is scanned in full
    and independently, including long and duplicate texts, with no shuffle. All input columns are preserved, except
    that an existing ``output_col`` is overwritten.
    """
    get_scanner = cache_per_worker(docs.sparkSession, lambda: scanner)

    @F.arrow_udf(_SPANS_TYPE)
    def find_secret_spans(texts: pa.Array) -> pa.Array:
        span_type = pa.struct(
            {"kind": pa.string(), "start": pa.int64(), "end": pa.int64()}
        )
        return pa.array(
            get_scanner().scan(texts, lambda _, spans: spans, []), pa.list_(span_type)
        )

    return docs.withColumn(output_col, find_secret_spans(sanitise_text(text_col)))


def redact_secrets(
    docs: DataFrame, scanner: Scanner, text_col: str = "text", mask: str = "<SECRET>"
) -> DataFrame:
    """Replace each secret with ``mask``, merging overlapping secrets into a single mask.

    All rows and columns are preserved. Text without secrets, including null or empty text, is left unchanged.
    """
    get_scanner = cache_per_worker(docs.sparkSession, lambda: scanner)

    def mask_spans(original: str, spans: list[Span]) -> str:
        parts, position = [], 0
        for span in spans:
            if span.start >= position:
                parts.append(original[position : span.start])
            position = max(position, span.end)
        return mask.join([*parts, original[position:]])

    @F.arrow_udf("string")
    def redact_or_null(texts: pa.Array) -> pa.Array:
        return pa.array(get_scanner().scan(texts, mask_spans, None), pa.string())

    return docs.withColumn(
        text_col, F.coalesce(redact_or_null(sanitise_text(text_col)), text_col)
    )
