"""Queries on the judge call log: requests, replies, errors and rate limits."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from evalframe.learning.regressions import fit_token_use
from evalframe.models.identity import fingerprint
from evalframe.operators import attempts, budget, ledger, replies, retries
from evalframe.settings import ATTEMPT_KEY, Budget
from evalframe.sources.store import Store
from evalframe.sources.tables import read_table
from evalframe.sources.versions import table_version


def _read_judge_calls(spark: SparkSession, tables: str) -> DataFrame:
    return read_table(spark, tables, "judge_calls")


def estimate_tokens(spark: SparkSession, tables: str) -> DataFrame:
    """Build each call's request, estimate its tokens and check whether it fits the per-minute budget."""
    calls = attempts.first_attempts(
        _read_judge_calls(spark, tables), "prompt", "reply_schema"
    )
    return budget.prepare_requests(calls).drop("prompt", "reply_schema")


def extract_json(spark: SparkSession, tables: str) -> DataFrame:
    """Extract the payload from each raw reply, stripping surrounding prose and code fences."""
    raw_replies = attempts.deduplicate_attempts(
        _read_judge_calls(spark, tables).filter(F.col("reply").isNotNull()), "reply"
    )
    return replies.extract_payloads(raw_replies).drop("reply")


def normalise_json(spark: SparkSession, tables: str) -> DataFrame:
    """Normalise each payload to strict JSON, leaving unparsable payloads unchanged."""
    return replies.normalise_payloads(extract_json(spark, tables)).drop(
        "method", "payload"
    )


def validate_json(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Validate each reply against its requested schema.

    Writes ``replies`` to two partitions in one pass: typed values to ``route=valid``, and raw text with its
    status to ``route=quarantine``.
    """
    validatable = attempts.deduplicate_attempts(
        replies.filter_validatable_replies(_read_judge_calls(spark, tables)),
        "reply_schema",
        "reply",
    )
    is_invalid = F.col("status") != replies.VALID
    routed = replies.validate_replies(validatable).select(
        *ATTEMPT_KEY,
        "status",
        *replies.PARSED_COLUMNS,
        F.when(is_invalid, F.col("reply")).alias("reply"),
        F.when(is_invalid, "quarantine").otherwise("valid").alias("route"),
    )
    return (
        Store(spark, output)
        .write("replies", routed, partition_by=["route"])
        .drop("reply", "route")
    )


def reply_faults(spark: SparkSession, tables: str) -> DataFrame:
    """Report rejection reasons per judge: truncation, missing JSON, syntax error, trailing text or schema mismatch."""
    validatable = replies.filter_validatable_replies(_read_judge_calls(spark, tables))
    deduplicated = attempts.deduplicate_attempts(
        validatable, "judge", "reply_schema", "reply"
    )
    return replies.fault_report(replies.validate_replies(deduplicated))


def classify_attempts(spark: SparkSession, tables: str) -> DataFrame:
    """Classify each attempt under the retry policy, adding its backoff delay and its call's final outcome."""
    return attempts.classify_attempts(_read_judge_calls(spark, tables))


def charged_tokens(spark: SparkSession, tables: str) -> DataFrame:
    """Return the actual, estimated and charged judge tokens per run and stage."""
    return attempts.charged_tokens(_read_judge_calls(spark, tables))


def judge_error_report(spark: SparkSession, tables: str) -> DataFrame:
    """Report failed requests, backoff time and the most common error per judge and day."""
    return attempts.error_report(_read_judge_calls(spark, tables))


def distinct_prompts_estimate(spark: SparkSession, tables: str) -> DataFrame:
    """Estimate distinct prompt and case counts per judge to show how much budget is spent on duplicates."""
    return attempts.estimate_distinct_prompts(_read_judge_calls(spark, tables))


def token_estimate_fit(spark: SparkSession, tables: str) -> DataFrame:
    """Regress each judge's actual token usage on prompt length and compare it with the fixed estimate."""
    return fit_token_use(_read_judge_calls(spark, tables))


def usage_60s(spark: SparkSession, tables: str) -> DataFrame:
    """Compute each judge's rolling 60-second call and token usage at every attempt, and flag budget violations."""
    return budget.rolling_usage(_read_judge_calls(spark, tables))


def judge_debt(
    spark: SparkSession, tables: str, limits: Budget = Budget()
) -> DataFrame:
    """Compute the tokens charged per judge and minute, and the overage carried over from earlier minutes."""
    return ledger.minute_ledger(
        ledger.minute_charges(_read_judge_calls(spark, tables), limits), limits
    )


def plan_waves(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Schedule all calls for resending in one-minute waves that fit the budget.

    Writes ``plan`` sorted by wave to enable data skipping when reading a single wave. Calls that
    individually exceed the budget go to the ``quarantined=true`` partition.
    """
    plan = budget.plan_waves(_read_judge_calls(spark, tables))
    sorted_plan = plan.orderBy("quarantined", "wave", "judge", "call_id")
    return (
        Store(spark, output)
        .write("plan", sorted_plan, partition_by=["quarantined"])
        .select(*plan.columns)
    )


def judge_retry_rounds(
    spark: SparkSession,
    tables: str,
    output: str | None = None,
    send: retries.Sender | None = None,
) -> DataFrame:
    """Send all calls in up to five rounds of attempts and return the totals per round.

    Replays the logged responses by default; to call a real judge, pass a sender from ``make_rate_limited_sender``.
    Logs every attempt and writes calls that exhausted their retries to ``given_up``. The output directory
    cannot be reused with a different sender or, for a real judge, with different calls.
    """
    log = _read_judge_calls(spark, tables)
    store = Store(spark, output)
    request_columns = ["reply_schema", "prompt"] if send else []
    calls = attempts.first_attempts(log, "judge", *request_columns)
    store.pin(sender=fingerprint(send), calls=send and table_version(calls))
    attempt_log = retries.send_in_rounds(
        calls, send or retries.make_replay_sender(log), store / "attempt_log"
    )
    store.write(
        "given_up", retries.given_up(attempt_log).select("call_id", "judge", "error")
    )
    return retries.round_totals(attempt_log)
