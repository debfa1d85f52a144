"""Send calls to remote judges, enforcing each judge's rate limit across the cluster."""

import itertools
import time
from collections.abc import Iterable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from operator import itemgetter

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from evalframe.functions.calls import request_text
from evalframe.functions.numbers import floor_div
from evalframe.models import (
    Endpoint,
    EndpointLoader,
    ProviderUnavailableError,
    Request,
    format_error,
    to_utf8_safe,
)
from evalframe.models.concurrency import is_transient_error
from evalframe.models.identity import Declared
from evalframe.operators import ledger
from evalframe.operators.budget import assign_waves, prepare_requests
from evalframe.operators.ordering import SortOrder, random_order
from evalframe.operators.replies import VALID, validate_attempts
from evalframe.operators.retries import RESPONSE_SCHEMA, Sender
from evalframe.settings import Budget
from evalframe.sources.scratch import materialise

OVER_BUDGET = "over the token budget"

_MAX_TASKS = 1024
# Limits on commit growth: the maximum factor between consecutive commits, and the maximum calls per judge.
_COMMIT_GROWTH = 8
_COMMIT_CALLS = 2**19
# Return responses from Python in batches, and write small files so one judge's responses can be validated in parallel.
_BATCH_ROWS = 2**11
_FILE_ROWS = 2**15
_REQUEST_COLUMNS = [
    "part",
    "request_text",
    "reply_schema",
    "attempt",
    "metadata",
    "estimated_tokens",
]
_OUTCOME_SCHEMA = f"{RESPONSE_SCHEMA}, {ledger.ENTRY_SCHEMA}, streak bigint"


@dataclass(frozen=True)
class PacingConfig:
    """Settings for sending waves of requests. An interruption or executor loss resends at most one commit's calls.

    A part holds ``waves_per_commit`` waves of a judge's calls, based on token estimates. Each commit initially covers
    one part. If several parts can be sent within ``commit_seconds``, later commits cover several to reduce commit
    overhead. This never happens with one-minute waves; set ``commit_seconds`` to 0 to disable it.

    A provider is considered unavailable once a wave ends with ``outage_after`` consecutive transient failures
    (timeouts, connection errors, rate limits or server errors). Set it to 0 to disable outage detection, so that
    failing calls always exhaust their attempts.
    """

    wave_seconds: float = 60.0
    waves_per_commit: int = 5
    threads: int = 16
    outage_after: int = 64
    commit_seconds: float = 60.0

    def is_outage(self, consecutive_failures: int) -> bool:
        return 0 < self.outage_after <= consecutive_failures

    def parts_after(self, n_parts: int, elapsed_seconds: float, budget: Budget) -> int:
        """Return the number of parts for the next commit, given the previous commit's size and duration."""
        target_parts = int(n_parts * self.commit_seconds / elapsed_seconds)
        return max(
            1,
            min(
                target_parts,
                n_parts * _COMMIT_GROWTH,
                _COMMIT_CALLS // (self.waves_per_commit * budget.calls),
            ),
        )


def make_rate_limited_sender(
    load_endpoint: EndpointLoader,
    budget: Budget = Budget(),
    pacing: PacingConfig = PacingConfig(),
    key: Sequence[str] = ("call_id",),
    order: SortOrder | None = None,
) -> Sender:
    """Create a rate-limited sender for calls with ``judge``, ``prompt`` and ``reply_schema`` columns.

    Each judge's calls are split into parts, in the given ``order`` or in random order by default. One task per judge
    sends a part, filling each wave as far as the ``ledger`` allows; token debt carries over across parts, attempts
    and restarts. The task sleeps a full period before each wave, which guarantees at most one wave per period, even
    after a task retry, and provides the backoff for failed calls. A reply that fails validation is recorded as an
    error so that the call is retried. A call that exceeds the budget on its own fails without being sent.

    If a judge's provider is unavailable, no further waves are sent to it and ``ProviderUnavailableError`` is raised
    after the current commit. Unsent calls get no response, so they keep all their attempts for a restart.
    """
    id_columns = [*key, "judge", "reply_schema"]

    def send(
        calls: DataFrame, attempt: int, previous_waves: DataFrame
    ) -> Iterator[DataFrame]:
        if calls.sparkSession.conf.get("spark.speculation", "false").lower() == "true":
            raise RuntimeError(
                "turn spark.speculation off: a speculative task would send its waves twice"
            )
        metadata = F.col("metadata") if "metadata" in calls.columns else F.lit(None)
        requests = prepare_requests(calls, budget).withColumn(
            "metadata", metadata.cast("string")
        )
        sizes = materialise(
            requests.select(*key, "judge", "estimated_tokens", "over_budget")
        )
        if not sizes.where("over_budget").isEmpty():
            yield sizes.where("over_budget").withColumn("error", F.lit(OVER_BUDGET))
        sendable = sizes.where("NOT over_budget").fillna({"judge": ""})
        waves = assign_waves(
            sendable,
            ["judge"],
            order or random_order(attempt, *key, n_rows=sizes.count()),
            budget,
        )
        parts = waves.select(
            *key, "position", floor_div("wave", pacing.waves_per_commit).alias("part")
        )
        scheduled = requests.select(
            *id_columns, "prompt", "metadata", "estimated_tokens"
        ).join(parts, list(key))
        # Sort within files so each commit can skip the pages of other parts without shuffling the prompts again.
        staged = materialise(scheduled.sortWithinPartitions("part")).withColumn(
            "attempt", F.lit(attempt)
        )
        validation_error = F.when(
            F.col("status") != VALID, F.concat(F.lit("rejected reply: "), "status")
        )
        n_parts = staged.agg(F.coalesce(F.max("part") + 1, F.lit(0))).first()[0]
        offset, count, failure_counts = 0, 1, {}
        while offset < n_parts:
            start_time = time.monotonic()
            # Any judge with calls in this part also had calls in the previous one, so its balance is recorded there.
            balances = {
                judge: balance
                for judge, *balance in ledger.compute_balances(
                    previous_waves, budget
                ).collect()
            }
            pending = staged.where(F.col("part").between(offset, offset + count - 1))
            responses = _send_part(
                pending,
                id_columns,
                load_endpoint,
                budget,
                pacing,
                balances,
                failure_counts,
            )
            attempts = materialise(responses, file_rows=_FILE_ROWS)
            previous_waves = ledger.wave_ledger(attempts)
            yield validate_attempts(attempts).withColumn(
                "error", F.coalesce("error", validation_error)
            )
            failure_counts = _count_consecutive_failures(attempts)
            if unavailable := [
                judge
                for judge, n_failures in failure_counts.items()
                if pacing.is_outage(n_failures)
            ]:
                raise ProviderUnavailableError(
                    f"the judges {unavailable} don't reply; run the job again once their provider is back"
                )
            offset = offset + count
            count = pacing.parts_after(count, time.monotonic() - start_time, budget)

    # Budget and pacing don't affect replies, so they are excluded from the sender's identity.
    return Declared(send, load_endpoint)


def _count_consecutive_failures(attempts: DataFrame) -> dict[str | None, int]:
    """Return the consecutive failure count for each judge whose last request failed with a transient error."""
    return dict(
        attempts.groupBy("judge")
        .agg(F.max_by("streak", "wave").alias("streak"))
        .where("streak > 0")
        .collect()
    )


def _send_part(
    pending: DataFrame,
    id_columns: Sequence[str],
    load_endpoint: EndpointLoader,
    budget: Budget,
    pacing: PacingConfig,
    balances: Mapping[str | None, Sequence[int]],
    failure_counts: Mapping[str | None, int],
) -> DataFrame:
    outcome_schema = StructType.fromDDL(_OUTCOME_SCHEMA)
    arrow_schema = to_arrow_schema(outcome_schema)

    def send_to_judge(
        judge: str | None, batches: Iterable[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        pending_ids = []

        def iter_requests() -> Iterator[tuple]:
            for batch in batches:
                pending_ids.append(batch.select(id_columns))
                yield from zip(
                    *[
                        batch[name].to_numpy(zero_copy_only=False).tolist()
                        for name in _REQUEST_COLUMNS
                    ]
                )

        account = ledger.TokenAccount(budget, *balances.get(judge, ()))
        attempts = _send_requests(
            load_endpoint(judge),
            iter_requests(),
            account,
            pacing,
            failure_counts.get(judge, 0),
        )
        while rows := list(itertools.islice(attempts, _BATCH_ROWS)):
            calls = pa.concat_batches(pending_ids)
            pending_ids[:] = [calls.slice(len(rows))]
            columns = [
                pa.array(values, field.type)
                for values, field in zip(zip(*rows), arrow_schema)
            ]
            yield pa.record_batch(
                [*calls.slice(0, len(rows)).columns, *columns],
                names=[*id_columns, *outcome_schema.names],
            )

    def send_waves(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for judge, judge_batches in itertools.groupby(
            _split_by_judge(batches), lambda batch: batch["judge"][0].as_py()
        ):
            yield from send_to_judge(judge, judge_batches)

    # Range partitioning gives each judge its own task; hash collisions would make some judges wait for others.
    ordered = pending.repartitionByRange(_MAX_TASKS, "judge").sortWithinPartitions(
        "judge", "position"
    )
    requests = ordered.withColumn("request_text", request_text("prompt")).select(
        *dict.fromkeys([*id_columns, *_REQUEST_COLUMNS])
    )
    return requests.mapInArrow(
        send_waves, StructType([*pending.select(*id_columns).schema, *outcome_schema])
    )


def _split_by_judge(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        ends = pc.run_end_encode(batch["judge"]).run_ends.to_pylist()
        yield from (
            batch.slice(start, end - start)
            for start, end in itertools.pairwise([0, *ends])
        )


def _send_requests(
    endpoint: Endpoint,
    requests: Iterator[tuple],
    account: ledger.TokenAccount,
    pacing: PacingConfig,
    consecutive_failures: int,
) -> Iterator[tuple]:
    """Send one judge's requests in waves, stopping on an outage.

    Takes rows of ``_REQUEST_COLUMNS`` and yields one ``_OUTCOME_SCHEMA`` row per request sent.
    """
    budget = account.budget

    def call_endpoint(
        request: tuple,
    ) -> tuple[str | None, int | None, str | None, bool]:
        _, text, reply_schema, attempt, metadata, _ = request
        try:
            reply, tokens = endpoint(
                Request(text, reply_schema, budget.reply_tokens, attempt, metadata)
            )
            return (
                to_utf8_safe(reply),
                None if tokens is None else int(tokens),
                None,
                False,
            )
        except Exception as error:
            return None, None, format_error(error), is_transient_error(error)

    with ThreadPoolExecutor(pacing.threads) as pool:
        # Bypass a single-thread pool: it adds no concurrency, and dispatch takes longer than a fast endpoint call.
        map_fn = pool.map if pacing.threads > 1 else map
        # Waves never span parts, so the ledger is independent of the number of parts per commit.
        for _, part_requests in itertools.groupby(requests, itemgetter(0)):
            pending = list(itertools.islice(part_requests, budget.calls))
            while pending:
                if pacing.is_outage(consecutive_failures):
                    return
                estimates = [request[-1] for request in pending]
                idle_periods = account.idle_until_room_for(estimates[0])
                time.sleep((1 + idle_periods) * pacing.wave_seconds)
                responses = list(
                    map_fn(call_endpoint, pending[: account.admits(estimates)])
                )
                for _, _, _, is_transient in responses:
                    consecutive_failures = (
                        consecutive_failures + 1 if is_transient else 0
                    )
                total_charged = 0
                for (reply, tokens, error, _), estimate in zip(responses, estimates):
                    total_charged += (
                        charged := ledger.tokens_to_charge(tokens, estimate)
                    )
                    yield reply, tokens, error, account.wave, account.debt, idle_periods, estimate, charged, consecutive_failures
                account.settle(total_charged)
                pending = [
                    *pending[len(responses) :],
                    *itertools.islice(part_requests, len(responses)),
                ]
