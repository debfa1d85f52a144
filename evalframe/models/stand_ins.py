"""Deterministic fake models and judges for running a job without an accelerator or network access.

They are based on word overlap. Their scores are only useful for testing a job and don't reflect any real model.
"""

import functools
import json
import re
import zlib
from collections.abc import Mapping, Sequence

from evalframe.functions.text import WORD_PATTERN
from evalframe.models import (
    Completion,
    Endpoint,
    Judge,
    JudgedCase,
    Measurement,
    Model,
    Prompt,
    Reply,
    Request,
)
from evalframe.models.concurrency import ConcurrencyConfig, make_concurrent_model
from evalframe.settings import (
    CONTEXTUAL_RELEVANCY,
    CORRECTNESS,
    FAITHFULNESS,
    MAX_NEW_TOKENS,
    RELEVANCY,
    SEQUENCE_LIMIT,
)

_WORD = re.compile(WORD_PATTERN)
_SECTION = re.compile(r"<(\w+)>\n(.*?)\n</\1>", re.DOTALL)

# Maps each metric to (source field, target field). The score is the fraction of source words found in the target.
_COMPARED_FIELDS = {
    RELEVANCY: ("input", "actual_output"),
    CORRECTNESS: ("expected_output", "actual_output"),
    FAITHFULNESS: ("actual_output", "retrieval_context"),
    CONTEXTUAL_RELEVANCY: ("input", "retrieval_context"),
}


def _extract_words(text: str | None) -> list[str]:
    return _WORD.findall(text or "")


def mirror_model(name: str, adapter: str | None) -> Model:
    """Return a model that reverses the prompt's word order, applying a real model's input and output limits."""

    def generate(prompt: Prompt) -> Completion:
        tokens = _extract_words(prompt.text)
        output_tokens = tokens[:SEQUENCE_LIMIT][::-1][:MAX_NEW_TOKENS]
        return Completion(
            " ".join(output_tokens), len(tokens), len(tokens) > SEQUENCE_LIMIT
        )

    return lambda prompts: map(generate, prompts)


def unreliable_model(name: str, adapter: str | None) -> Model:
    """Return a concurrent ``mirror_model`` that simulates an overloaded provider.

    Prompts over the input limit are rejected. Based on prompt length, one request in fifty always times out, and
    one in seven is rate limited on its first attempt.
    """
    base_model = mirror_model(name, adapter)
    rate_limited = set()

    def generate(prompt: Prompt) -> Completion:
        if len(prompt.text) % 50 == 0:
            raise TimeoutError("no reply in time")
        if len(prompt.text) % 7 == 0 and prompt not in rate_limited:
            rate_limited.add(prompt)
            raise ConnectionError("HTTP 429: rate_limit")
        rate_limited.discard(prompt)
        [completion] = base_model([prompt])
        if completion.truncated:
            raise ValueError("the prompt is too long")
        return completion

    return make_concurrent_model(generate, ConcurrencyConfig(first_wait_seconds=0))


def keyword_model(name: str, adapter: str | None) -> Model:
    """Return a model that echoes the longer words of the question and, if provided, the baseline answer."""
    return lambda prompts: [_answer_with_keywords(prompt) for prompt in prompts]


def tunable_keyword_model(name: str, adapter: str | None) -> Model:
    """Return a ``keyword_model`` whose adapter is a list of learned words appended to every answer."""
    learned_words = _extract_words(adapter)
    return lambda prompts: [
        _answer_with_keywords(prompt, learned_words) for prompt in prompts
    ]


def recorded_model(name: str | None, adapter: str | None, field: str) -> Model:
    """Return a model that replays ``field`` from a JSON prompt of recorded answers, or an error if it is missing."""

    def generate(prompt: Prompt) -> Completion:
        recorded = json.loads(prompt.text)
        return (
            Completion(recorded[field])
            if field in recorded
            else Completion(None, error=f"no {field} was recorded")
        )

    return lambda prompts: map(generate, prompts)


def _answer_with_keywords(
    prompt: Prompt, learned_words: Sequence[str] = ()
) -> Completion:
    long_words = [
        word
        for word in _extract_words(prompt.question)
        + _extract_words(prompt.baseline_answer)
        if len(word) > 3
    ]
    return Completion(" ".join(dict.fromkeys([*long_words, *learned_words])))


def recall_judge(name: str | None, shortest_word: int = 1) -> Judge:
    """Return a word-overlap judge that scores correctness as recall against the expected answer."""
    return _make_overlap_judge(_COMPARED_FIELDS, shortest_word=shortest_word)


def precision_judge(name: str | None) -> Judge:
    """Return a word-overlap judge that scores correctness as precision against the expected answer."""
    return _make_overlap_judge(
        {**_COMPARED_FIELDS, CORRECTNESS: ("actual_output", "expected_output")}
    )


def rubric_judge(name: str | None) -> Judge:
    """Return a ``recall_judge`` that excludes the rubric's words from matching, so the rubric affects the score."""
    return _make_overlap_judge(_COMPARED_FIELDS, heeds_rubric=True)


def _make_overlap_judge(
    compared_fields: Mapping[str, tuple[str, str]],
    heeds_rubric: bool = False,
    shortest_word: int = 1,
) -> Judge:
    @functools.lru_cache(maxsize=len(JudgedCase._fields))
    def get_distinct_words(text: str) -> frozenset[str]:
        return frozenset(
            word for word in _extract_words(text) if len(word) >= shortest_word
        )

    def get_field_words(case: JudgedCase, field: str) -> frozenset[str]:
        value = getattr(case, field)
        return get_distinct_words(
            value if isinstance(value, str) else "\n".join(value or [])
        )

    def measure(metric: str, case: JudgedCase) -> Measurement:
        source_field, target_field = compared_fields[metric]
        source_words = get_field_words(case, source_field)
        if heeds_rubric:
            source_words -= get_field_words(case, "rubric")
        if not source_words:
            raise ValueError(f"{source_field} has no words")
        n_matched = len(source_words & get_field_words(case, target_field))
        return Measurement(
            n_matched / len(source_words), f"{n_matched} of {len(source_words)} words"
        )

    return measure


def overlap_endpoint(name: str) -> Endpoint:
    """Return an endpoint that mimics a verbose remote judge, scoring word overlap in a request's last two sections."""

    def send(request: Request) -> Reply:
        reference, candidate = [text for _, text in _SECTION.findall(request.text)[-2:]]
        reference_words = set(_extract_words(reference))

        def score_overlap(text: str) -> float:
            words = set(_extract_words(text))
            return len(words & reference_words) / len(words) if words else 0.0

        if request.reply_schema == "score":
            body = {
                "score": round(10 * score_overlap(candidate)),
                "reason": "word overlap",
            }
        else:
            statements = [
                part for part in re.split(r"[.\n]", candidate) if _extract_words(part)
            ]
            body = {
                "verdicts": [
                    {"verdict": "yes" if score_overlap(part) >= 0.5 else "no"}
                    for part in statements
                ]
            }
        return Reply(f"My assessment:\n```json\n{json.dumps(body)}\n```")

    return send


def unreliable_endpoint(name: str) -> Endpoint:
    """Return an ``overlap_endpoint`` where about one attempt in twelve is rate limited, times out or is truncated."""
    base_endpoint = overlap_endpoint(name)

    def send(request: Request) -> Reply:
        bucket = zlib.crc32(f"{request.attempt} {request.text}".encode()) % 37
        if bucket == 0:
            raise ConnectionError("HTTP 429: rate_limit")
        if bucket == 1:
            raise TimeoutError("no reply in time")
        reply = base_endpoint(request)
        return Reply(reply.text[:20]) if bucket == 2 else reply

    return send


def overcharging_endpoint(name: str) -> Endpoint:
    """Return an endpoint that charges twice the token count in a request's metadata, or reports no usage if absent."""
    generic_reply = json.dumps({"score": 0, "reason": "not read", "verdicts": []})
    return lambda request: Reply(
        generic_reply, None if request.metadata is None else 2 * int(request.metadata)
    )
