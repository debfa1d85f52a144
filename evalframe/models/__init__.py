"""Interfaces for user-supplied models and judges.

Each is supplied as a loader: a picklable function that runs inside a Spark task and returns the model
or judge callable. A task calls the loader once per model or judge in its input. The judge name is None
if the input doesn't specify one. Results are stored under their loader's ``identity``.
"""

from collections.abc import Callable, Iterable, Sequence
from typing import NamedTuple

# Error for a request that the model never sent. Unlike a failed request, it is retried on restart.
POSTPONED = "postponed: the provider is unavailable"


class ProviderUnavailableError(RuntimeError):
    """The model or judge provider is unavailable. Results so far are persisted, and a restart resumes from them."""


class Prompt(NamedTuple):
    """Model input. ``text`` is the prompt to send; the other fields are for models that format their own input."""

    text: str
    question: str
    baseline_answer: str | None = None


class Completion(NamedTuple):
    """Model output. A failed request has an ``error`` and no answer."""

    answer: str | None
    prompt_tokens: int | None = None
    truncated: bool | None = None
    error: str | None = None


class JudgedCase(NamedTuple):
    """A test case for a judge. ``rubric`` holds the correctness criteria, if the job was given any."""

    input: str
    actual_output: str
    expected_output: str
    retrieval_context: list[str] | None = None
    rubric: str | None = None


class Measurement(NamedTuple):
    """A score, with the judge's raw output for logging."""

    score: float | None
    raw: str | None = None


class Request(NamedTuple):
    """A request to a remote judge. ``reply_schema`` is 'score', 'verdicts' or None for free text.

    ``attempt`` is the number of previous attempts at the same call. ``metadata`` is supplied by the caller.
    """

    text: str
    reply_schema: str | None
    max_tokens: int
    attempt: int = 0
    metadata: str | None = None


class Reply(NamedTuple):
    text: str
    total_tokens: int | None = None


# Returns completions for a batch of prompts, in order. Loaded by model name and adapter (None before fine-tuning).
# If it raises, only the failing prompt is left without an answer.
Model = Callable[[Sequence[Prompt]], Iterable[Completion]]
ModelLoader = Callable[[str, str | None], Model]

# Evaluates one metric on one case and raises on failure. Loaded by judge name.
Judge = Callable[[str, JudgedCase], Measurement]
JudgeLoader = Callable[[str | None], Judge]

# Sends one request and raises on provider errors. May be shared across threads. Loaded by judge name.
Endpoint = Callable[[Request], Reply]
EndpointLoader = Callable[[str | None], Endpoint]


def to_utf8_safe(value: object) -> str | None:
    """Convert model or judge output to a string, replacing characters that UTF-8 can't encode. None is preserved."""
    return None if value is None else str(value).encode(errors="replace").decode()


def format_error(error: Exception) -> str:
    return to_utf8_safe(f"{type(error).__name__}: {error}")
