"""Build a concurrent model with retries from a single-prompt function, such as a remote API call."""

import time
import urllib.error
from collections.abc import Callable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from evalframe.models import POSTPONED, Completion, Model, Prompt, format_error

# Retryable HTTP client errors: Request Timeout and Too Many Requests.
_TRANSIENT_STATUSES = (408, 429)


@dataclass(frozen=True)
class ConcurrencyConfig:
    """Limits on concurrent ``requests`` per task and ``attempts`` per request. The backoff doubles after each failure.

    A provider is considered unavailable once ``outage_after`` consecutive requests have exhausted their attempts.
    """

    requests: int = 8
    attempts: int = 3
    first_wait_seconds: float = 1.0
    outage_after: int = 16

    def __post_init__(self) -> None:
        if min(self.requests, self.attempts, self.outage_after) < 1:
            raise ValueError(
                "at least one request, one attempt and one failure must be allowed"
            )


def make_concurrent_model(
    generate: Callable[[Prompt], Completion],
    config: ConcurrencyConfig = ConcurrencyConfig(),
) -> Model:
    """Return a model that calls ``generate`` from a thread pool, preserving prompt order.

    Timeouts, connection errors, rate limits and server errors are retried. A request that fails permanently yields
    a completion with an ``error``, without blocking or repeating other requests. During an outage, a circuit breaker
    immediately marks requests that haven't started as ``POSTPONED`` instead of waiting for each to fail.
    """
    consecutive_failures = 0

    def generate_with_retries(prompt: Prompt) -> Completion:
        for attempt in range(config.attempts - 1):
            try:
                return generate(prompt)
            except Exception as error:
                if not is_transient_error(error):
                    raise
            time.sleep(config.first_wait_seconds * 2**attempt)
        return generate(prompt)

    def generate_with_circuit_breaker(prompt: Prompt) -> Completion:
        nonlocal consecutive_failures
        if consecutive_failures >= config.outage_after:
            return Completion(None, error=POSTPONED)
        try:
            completion, consecutive_failures = generate_with_retries(prompt), 0
            return completion
        except Exception as error:
            consecutive_failures = (
                consecutive_failures + 1 if is_transient_error(error) else 0
            )
            return Completion(None, error=format_error(error))

    def model(prompts: Sequence[Prompt]) -> Iterator[Completion]:
        with ThreadPoolExecutor(config.requests) as pool:
            yield from pool.map(generate_with_circuit_breaker, prompts)

    return model


def is_transient_error(error: Exception) -> bool:
    """Return whether an error indicates a temporary provider failure rather than an invalid request."""
    if isinstance(error, urllib.error.HTTPError):
        return error.code in _TRANSIENT_STATUSES or error.code >= 500
    return isinstance(error, OSError)
