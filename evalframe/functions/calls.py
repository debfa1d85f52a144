"""Column expressions for judge calls: request text, token usage, error classification and reply parsing."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from evalframe.functions import ColumnOrName, to_column
from evalframe.functions.text import estimated_tokens, strip
from evalframe.settings import (
    LAST_ATTEMPT,
    RATE_LIMIT_WAIT_SECONDS,
    RETRY_WAIT_SECONDS,
    Budget,
)

# Appended to every judge request. Scores are only comparable if this wording stays the same.
JSON_INSTRUCTION = (
    "CRITICAL INSTRUCTION: Output ONLY valid JSON exactly matching the requested format. "
    "Do NOT output conversational text, markdown formatting, or any other extra keys."
)
# Matches provider error messages that indicate rate limiting.
RATE_LIMIT_PATTERN = "(?i)429|rate_limit"
FENCE = "```"

# Anchored so that matching stays linear-time even on a reply full of opening brackets.
_BRACKET_SPAN = r"(?s)\A[^{\[]*+([{\[].*[}\]])"
_FROM_BRACKET = r"(?s)[{\[].*"
_FENCED_TEXT = rf"(?s)\A{FENCE}(?:json)?(.*?)(?:{FENCE}|\z)"


def request_text(prompt: ColumnOrName) -> Column:
    return F.concat(prompt, F.lit(f"\n\n{JSON_INSTRUCTION}"))


def estimate_request_tokens(budget: Budget) -> Column:
    """Return the tokens to reserve for a request: the estimate for ``prompt`` plus the maximum reply length."""
    return estimated_tokens("prompt") + budget.reply_tokens


def attempt_tokens(budget: Budget) -> Column:
    """Return an attempt's token usage: the provider-reported ``total_tokens``, falling back to the estimate."""
    return F.coalesce("total_tokens", estimate_request_tokens(budget))


def classify_attempt() -> Column:
    """Classify an attempt as 'replied', 'rate_limit', 'terminal' or 'retry' based on ``error`` and ``attempt``."""
    error = F.col("error")
    return (
        F.when(error.isNull(), "replied")
        .when(error.rlike(RATE_LIMIT_PATTERN), "rate_limit")
        .when(F.col("attempt") >= LAST_ATTEMPT, "terminal")
        .otherwise("retry")
    )


def backoff_seconds(kind: ColumnOrName) -> Column:
    """Return the backoff delay in seconds after an attempt of the given kind."""
    kind = to_column(kind)
    return (
        F.when(kind == "rate_limit", RATE_LIMIT_WAIT_SECONDS)
        .when(kind == "retry", RETRY_WAIT_SECONDS)
        .otherwise(0)
    )


def failure_outcome(last_kind: ColumnOrName, last_attempt: ColumnOrName) -> Column:
    """Return the status of a failed call: 'open' (retries remain), 'exhausted' (by rate limits) or 'terminal'."""
    return (
        F.when(to_column(last_attempt) < LAST_ATTEMPT, "open")
        .when(to_column(last_kind) == "rate_limit", "exhausted")
        .otherwise("terminal")
    )


def call_outcome(last_kind: ColumnOrName, last_attempt: ColumnOrName) -> Column:
    """Return a call's status after its highest-numbered attempt, regardless of the reply's content."""
    has_reply = to_column(last_kind) == "replied"
    return F.when(has_reply, "replied").otherwise(
        failure_outcome(last_kind, last_attempt)
    )


def bracket_span(reply: ColumnOrName) -> Column:
    """Extract the text from the first opening to the last closing bracket or brace, or '' if there is no match."""
    return F.regexp_extract(reply, _BRACKET_SPAN, 1)


def extract_from_first_bracket(reply: ColumnOrName) -> Column:
    """Extract the text from the first opening bracket or brace to the end, or '' if there is no match."""
    return F.regexp_extract(reply, _FROM_BRACKET, 0)


def extract_fenced_text(reply: ColumnOrName) -> Column:
    """Extract the content of the fenced code block at the start of a reply."""
    return strip(F.regexp_extract(reply, _FENCED_TEXT, 1))
