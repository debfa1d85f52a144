"""Send judge calls in rounds, retrying only the calls that have not yet succeeded."""

from collections.abc import Callable, Iterable, Iterator, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from evalframe.functions.calls import classify_attempt
from evalframe.operators import ledger
from evalframe.settings import LAST_ATTEMPT
from evalframe.sources.indexed_log import IndexedLog
from evalframe.sources.scratch import materialise
from evalframe.sources.store import Commit, Store

RESPONSE_SCHEMA = "reply string, total_tokens bigint, error string"

_LAST_WAVES = "last_waves"

# Takes the calls, the attempt number and each judge's latest wave. Yields one or more DataFrames with each call's
# key, judge and response, plus its ledger entry if calls are sent in waves.
Sender = Callable[[DataFrame, int, DataFrame], Iterable[DataFrame]]


def send_in_rounds(
    calls: DataFrame, send: Sender, log: Store, key: Sequence[str] = ("call_id",)
) -> DataFrame:
    """Send each call until it succeeds or exhausts its attempts.

    Each part of a round is committed before the next is sent, and a restart sends only calls with no
    stored response. Stops early when a round has no failures.

    Reads only the commits that may contain these calls and returns all attempts in them. Every commit carries the
    judges' balances forward, so no other commits need to be scanned for them.
    """
    key = list(key)
    attempt_schema = StructType.fromDDL(
        f"judge string, attempt int, {ledger.ENTRY_SCHEMA}, {RESPONSE_SCHEMA}"
    )
    schema = StructType([*calls.select(*key).schema, *attempt_schema])
    indexed_log = IndexedLog(log, "attempts", key, schema)
    commits = indexed_log.commits_for(calls)
    last_waves = _last_waves(indexed_log, log.commits())
    last_written = None

    def read_attempts(commit_name: str) -> DataFrame:
        return indexed_log.read(
            [commit for commit in commits if commit.name == commit_name]
        )

    pending = calls
    for attempt in range(LAST_ATTEMPT + 1):
        commit_name = f"attempt-{attempt}"
        unsent = pending.join(read_attempts(commit_name), key, "left_anti")
        if (
            all(commit.name != commit_name for commit in commits)
            or not unsent.isEmpty()
        ):
            for responses in send(unsent, attempt, last_waves):
                missing_fields = [
                    field
                    for field in attempt_schema
                    if field.name not in responses.columns
                ]
                attempts = responses.withColumns(
                    {
                        field.name: F.lit(None).cast(field.dataType)
                        for field in missing_fields
                    }
                )
                attempts = attempts.withColumn("attempt", F.lit(attempt))
                with log.commit(commit_name, last_written) as commit:
                    waves = ledger.wave_ledger(
                        indexed_log.write(
                            commit, attempts.select(*schema.names), last_written
                        )
                    )
                    last_waves = commit.write(
                        _LAST_WAVES, ledger.last_waves(waves.unionByName(last_waves))
                    )
                commits.append(last_written := commit)
        failed = read_attempts(commit_name).filter(F.col("error").isNotNull())
        if failed.isEmpty():
            break
        pending = calls.join(failed, key, "left_semi")
        if attempt == 0:
            # Few calls need a retry, so materialise them to avoid rescanning all calls on each later attempt.
            calls = pending = materialise(pending)
    return indexed_log.read(commits)


def _last_waves(log: IndexedLog, commits: Sequence[Commit]) -> DataFrame:
    if commits and _LAST_WAVES in commits[-1].tables():
        return commits[-1].read(_LAST_WAVES, ledger.WAVE_SCHEMA)
    return ledger.last_waves(ledger.wave_ledger(log.read(commits)))


def make_replay_sender(call_log: DataFrame) -> Sender:
    """Create a sender that replays responses from a call log, to analyse retries without calling a judge."""

    def send(
        calls: DataFrame, attempt: int, previous_waves: DataFrame
    ) -> Iterator[DataFrame]:
        responses = call_log.filter(F.col("attempt") == attempt).select(
            "call_id", "attempt", "reply", "total_tokens", "error"
        )
        error = F.when(F.col("attempt").isNull(), "no response was recorded").otherwise(
            F.col("error")
        )
        yield calls.join(
            responses.dropDuplicates(["call_id"]), "call_id", "left"
        ).withColumn("error", error)

    return send


def given_up(attempts: DataFrame) -> DataFrame:
    """Return the calls that failed on their final allowed attempt, with that attempt's error."""
    return attempts.filter(
        (F.col("attempt") == LAST_ATTEMPT) & F.col("error").isNotNull()
    )


def round_totals(attempts: DataFrame) -> DataFrame:
    """Count the calls sent and their outcomes per judge and round."""
    kind = F.col("kind")
    return (
        attempts.withColumn("kind", classify_attempt())
        .groupBy("judge", F.col("attempt").alias("round_no"))
        .agg(
            F.count("*").alias("n_sent"),
            F.count_if(kind == "replied").alias("n_replied"),
            F.count_if(kind == "rate_limit").alias("n_rate_limited"),
            F.count_if(kind.isin("retry", "terminal")).alias("n_other_failed"),
            F.count_if((kind != "replied") & (F.col("attempt") == LAST_ATTEMPT)).alias(
                "n_given_up"
            ),
        )
    )
