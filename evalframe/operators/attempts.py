"""Aggregate the attempts in a judge's call log. The log may contain duplicate rows, which are counted once."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from evalframe.functions import ColumnOrName
from evalframe.functions.calls import (
    classify_attempt,
    call_outcome,
    failure_outcome,
    estimate_request_tokens,
    backoff_seconds,
)
from evalframe.functions.text import preview
from evalframe.operators.replies import VALID
from evalframe.settings import ATTEMPT_KEY, Budget

_SECONDS_PER_DAY = 86_400
# A sketch of 2^14 hashes is exact up to that many distinct values and has a standard error of 0.8% above that.
_SKETCH_BITS = 14


def deduplicate_attempts(log: DataFrame, *columns: ColumnOrName) -> DataFrame:
    """Return one row per attempt with the given columns, projecting first to avoid shuffling the other columns."""
    return log.select(*ATTEMPT_KEY, *columns).distinct()


def first_attempts(log: DataFrame, *columns: ColumnOrName) -> DataFrame:
    """Return one row per call with the given columns from its lowest-numbered attempt."""
    return _select_attempt_per_call(log, F.min_by, columns)


def last_attempts(log: DataFrame, *columns: ColumnOrName) -> DataFrame:
    """Return one row per call with the given columns from its highest-numbered attempt."""
    return _select_attempt_per_call(log, F.max_by, columns)


def _select_attempt_per_call(
    log: DataFrame,
    agg_fn: Callable[[str, str], Column],
    columns: Sequence[ColumnOrName],
) -> DataFrame:
    projected = log.select(*ATTEMPT_KEY, *columns)
    value_columns = [name for name in projected.columns if name not in ATTEMPT_KEY]
    return projected.groupBy("call_id").agg(
        *[agg_fn(name, "attempt").alias(name) for name in value_columns]
    )


def classify_attempts(log: DataFrame) -> DataFrame:
    """Classify each attempt under the retry policy, and add its backoff time and the outcome of its call."""
    attempts = deduplicate_attempts(log, classify_attempt().alias("kind"))
    # After deduplication, the retry policy's attempt limit bounds the size of each window partition.
    call_window = Window.partitionBy("call_id")
    outcome = F.max_by(call_outcome("kind", "attempt"), "attempt").over(call_window)
    return attempts.withColumns(
        {"wait_seconds": backoff_seconds("kind"), "call_outcome": outcome}
    )


def call_results(validated_attempts: DataFrame) -> DataFrame:
    """Aggregate attempts with a ``status`` column into one row per call, with its first valid attempt and outcome.

    A reply that fails validation doesn't count as a success, so a call is 'ok' only if it has a valid reply.
    """
    valid_attempt = F.when(F.col("status") == VALID, F.col("attempt"))
    failure = failure_outcome(F.max_by(classify_attempt(), "attempt"), F.max("attempt"))
    return validated_attempts.groupBy("call_id").agg(
        F.count("*").alias("attempts"),
        F.min(valid_attempt).alias("accepted_attempt"),
        F.min_by("score", valid_attempt).alias("score"),
        F.when(F.count(valid_attempt) > 0, "ok").otherwise(failure).alias("outcome"),
    )


def charged_tokens(log: DataFrame, budget: Budget = Budget()) -> DataFrame:
    """Return charged tokens, estimated tokens and their sum per run, stage and judge.

    Only attempts with a reply are charged. ``booked_tokens`` is the usage seen by a rate limiter that records
    an estimate before each attempt and the actual charge after each reply.
    """
    replied = F.col("replied")
    attempts = deduplicate_attempts(
        log,
        "run_id",
        "stage",
        "judge",
        "total_tokens",
        F.col("reply").isNotNull().alias("replied"),
        estimate_request_tokens(budget).alias("estimate"),
    )
    totals = attempts.groupBy("run_id", "stage", "judge").agg(
        F.count("*").alias("n_attempts"),
        F.count_if(replied).alias("n_replies"),
        F.count_if(replied & F.col("total_tokens").isNull()).alias("n_estimated"),
        F.sum(
            F.when(replied, F.coalesce("total_tokens", "estimate")).otherwise(0)
        ).alias("charged_tokens"),
        F.sum("estimate").alias("estimated_tokens"),
    )
    return totals.withColumn(
        "booked_tokens", F.expr("charged_tokens + estimated_tokens")
    )


def error_report(log: DataFrame) -> DataFrame:
    """Report failed attempts, total backoff time and the most common error per judge and UTC day."""
    group_keys = ["judge", "call_date"]
    utc_date = F.date_from_unix_date(
        F.floor(F.unix_seconds("ts") / _SECONDS_PER_DAY).cast("int")
    )
    attempts = deduplicate_attempts(
        log,
        "judge",
        utc_date.alias("call_date"),
        classify_attempt().alias("kind"),
        preview("error").alias("error"),
    )
    totals = attempts.groupBy(*group_keys).agg(
        F.count("*").alias("n_attempts"),
        F.count_distinct("call_id").alias("n_calls"),
        F.count_if(F.col("kind") == "rate_limit").alias("n_rate_limited"),
        F.count_if(F.col("kind").isin("retry", "terminal")).alias("n_other_errors"),
        F.sum(backoff_seconds("kind")).alias("wait_seconds"),
    )
    top_errors = (
        attempts.filter(F.col("error").isNotNull())
        .groupBy(*group_keys, "error")
        .count()
        .groupBy(*group_keys)
        .agg(F.min_by("error", F.struct(-F.col("count"), "error")).alias("top_error"))
    )
    return totals.join(top_errors, group_keys, "left")


def estimate_distinct_prompts(log: DataFrame) -> DataFrame:
    """Return the attempt count and approximate distinct counts of prompts and cases per judge and stage.

    A theta sketch keeps the smallest hashes, so its estimate doesn't depend on row order.
    """
    digests = {
        "distinct_prompts": F.xxhash64("prompt"),
        "distinct_cases": F.xxhash64("run_id", "idx"),
    }
    attempts = deduplicate_attempts(
        log, "judge", "stage", *[value.alias(name) for name, value in digests.items()]
    )
    estimates = [
        F.least(
            F.theta_sketch_estimate(F.theta_sketch_agg(name, _SKETCH_BITS)),
            F.count("*"),
        ).alias(name)
        for name in digests
    ]
    return attempts.groupBy("judge", "stage").agg(
        F.count("*").alias("n_attempts"), *estimates
    )
