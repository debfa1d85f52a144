"""Ingest raw judge attempts: validate every reply, accept the first valid one per call and retain the rest.

Each incremental load appends only new attempts, as three Parquet tables that are committed together:

- ``attempts``: raw replies and errors with their status, clustered by run
- ``accepted``: typed values of each call's first valid reply
- ``rejected``: replies that failed validation, with the raw text, payload, reason and underlying error
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from evalframe.functions.calls import bracket_span
from evalframe.operators.attempts import call_results, first_attempts
from evalframe.operators.replies import (
    PARSED_COLUMNS,
    VALID,
    validate_attempts,
    classify_faults,
)
from evalframe.settings import ATTEMPT_KEY, SCORE_KEY
from evalframe.sources.indexed_log import IndexedLog
from evalframe.sources.store import Store

_ACCEPTED_COLUMNS = [*SCORE_KEY, "judge", "reply_schema", *PARSED_COLUMNS, "text"]


def run(calls: DataFrame, store: Store) -> DataFrame:
    """Load attempts idempotently and return the outcome of every call in the store.

    To identify new attempts, only the earlier loads that could contain these calls are scanned.
    """
    log = IndexedLog(store, "attempts", ATTEMPT_KEY, calls.select(*ATTEMPT_KEY).schema)
    new_attempts = (
        calls.drop("prompt")
        .distinct()
        .join(log.lookup(calls), ATTEMPT_KEY, "left_anti")
    )
    # Range partitions instead of a folder per run: Parquet statistics allow data skipping, and large runs span files.
    clustered = new_attempts.repartitionByRange(
        "run_id", *ATTEMPT_KEY
    ).sortWithinPartitions("run_id", *ATTEMPT_KEY)
    with store.commit("load") as commit:
        logged = log.write(commit, validate_attempts(clustered).drop("payload"))
        free_text = F.when(
            F.col("reason").isNull() & F.col("verdicts").isNull(), F.col("reply")
        )
        valid_attempts = logged.filter(F.col("status") == VALID).withColumn(
            "text", free_text
        )
        rejected = classify_faults(
            logged.filter((F.col("status") != VALID) & F.col("reply").isNotNull())
        ).select(
            *ATTEMPT_KEY,
            *SCORE_KEY,
            "judge",
            "reply_schema",
            "reply",
            bracket_span("reply").alias("payload"),
            F.col("status").alias("reason"),
            "fault",
            "fault_position",
        )
        commit.write_all(
            {"accepted": _get_earliest_attempts(valid_attempts), "rejected": rejected}
        )
    return call_results(store.read_log("attempts", logged.schema))


def read_run(store: Store, run_id: int) -> DataFrame:
    """Read the logged attempts for one run."""
    return store.read_log("attempts").filter(F.col("run_id") == run_id)


def read_accepted(store: Store) -> DataFrame:
    """Read each call's accepted reply, keeping the lowest attempt number regardless of load order."""
    return _get_earliest_attempts(store.read_log("accepted"))


def _get_earliest_attempts(valid_attempts: DataFrame) -> DataFrame:
    accepted = first_attempts(
        valid_attempts, F.col("attempt").alias("first_attempt"), *_ACCEPTED_COLUMNS
    )
    return accepted.withColumnRenamed("first_attempt", "attempt")
