"""Tests for the token ledger's per-wave invariants. All requests and replies are synthetic."""

import collections
import itertools
import random
import threading
import time
from pathlib import Path

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from evalframe.jobs import token_ledger
from evalframe.models import ProviderUnavailableError, Reply, stand_ins
from evalframe.operators.ledger import minute_charges, minute_ledger
from evalframe.operators.pacing import PacingConfig
from evalframe.plans.jobs import token_ledger_job
from evalframe.settings import Budget
from tests.support import timestamp_at, make_df, records, run_sql, collect_tuples

CALLS_SCHEMA = (
    "call_id bigint, judge string, prompt string, metadata string, reply_schema string"
)
SMALL_BUDGET = Budget(calls=5, token_limit=100, safety=1.0, reply_tokens=10)


def greedy_last_wave(calls, budget):
    """Return the last wave index after assigning each call, in order, to the earliest wave the budget allows."""
    wave, debt, wave_calls = 0, 0, []
    for call in calls:
        while (
            len(wave_calls) == budget.calls
            or debt + total([*wave_calls, call], "estimated") > budget.tokens
        ):
            wave = wave + 1
            debt = max(0, debt + total(wave_calls, "charged") - budget.tokens)
            wave_calls = []
        wave_calls.append(call)
    return wave


def total(calls, token_type):
    return sum(call[f"{token_type}_tokens"] for call in calls)


def assert_valid_ledger(sent_calls, budget):
    by_judge = collections.defaultdict(list)
    for call in sorted(sent_calls, key=lambda call: call["call_id"]):
        if call["estimated_tokens"] > budget.tokens:
            assert call["charged_tokens"] is call["wave"] is call["debt"] is None
        else:
            by_judge[call["judge"]].append(call)
    for calls in by_judge.values():
        assert [call["wave"] for call in calls] == sorted(
            call["wave"] for call in calls
        )
        waves = {
            wave: list(wave_calls)
            for wave, wave_calls in itertools.groupby(calls, lambda call: call["wave"])
        }
        debt = 0
        for wave_calls in (waves.get(wave, []) for wave in range(max(waves) + 1)):
            assert {call["debt"] for call in wave_calls} <= {debt} and len(
                wave_calls
            ) <= budget.calls
            assert (
                not wave_calls or debt + total(wave_calls, "estimated") <= budget.tokens
            )
            debt = max(0, debt + total(wave_calls, "charged") - budget.tokens)
        assert max(waves) <= 1.25 * greedy_last_wave(calls, budget) + 2


def test_charges_above_estimate_throttle_later_waves(store, tally):
    def endpoint(request):
        tally.add(f"{time.time():020.6f}")
        return Reply("text", 2 * int(request.metadata))

    calls_df = make_df(
        CALLS_SCHEMA,
        [(call_id, "j", "word" * 40, "50") for call_id in range(6)]
        + [(9, "j", "word" * 91)],
    )
    sent_df = token_ledger.run(
        calls_df,
        store,
        lambda name: endpoint,
        SMALL_BUDGET,
        PacingConfig(wave_seconds=0.3),
    )
    assert collect_tuples(sent_df, "call_id", "wave") == [
        (0, 0),
        (1, 0),
        (2, 2),
        (3, 2),
        (4, 4),
        (5, 4),
        (9, None),
    ]
    assert collect_tuples(store.latest().read("ledger")) == [
        ("j", wave, 0, min(wave, 1), 2, 100, 200) for wave in (0, 2, 4)
    ]
    assert collect_tuples(
        store.latest().read("quarantined_calls"), "call_id", "estimated_tokens"
    ) == [(9, 101)]
    timestamps = list(map(float, tally.events()))
    assert (
        len(timestamps) == 6
        and timestamps[2] - timestamps[1] >= 0.6
        and timestamps[4] - timestamps[3] >= 0.6
    )


def test_restart_preserves_debt_and_skips_committed_calls(store, tally, stop_at_commit):
    def load_endpoint(name):
        def endpoint(request):
            tally.add(request.text.split()[0])
            return stand_ins.overcharging_endpoint(name)(request)

        return endpoint

    rng = random.Random(3)
    rows = [
        (
            n**3,
            rng.choice("aaaaAb"),
            f"{n**3} " + "word" * rng.choice([0, 5, 20, 85, 95]),
            metadata,
        )
        for n, metadata in zip(
            range(-150, 150), rng.choices([None, "-1", "0", "9", "30", "260"], k=300)
        )
    ]

    def run_job(call_rows, loader=load_endpoint, **options):
        return records(
            token_ledger.run(
                make_df(CALLS_SCHEMA, call_rows),
                store,
                loader,
                SMALL_BUDGET,
                PacingConfig(0, 20),
                **options,
            )
        )

    with stop_at_commit("attempt-0", skip=1):
        run_job(rows[:200])
    committed_ids = {
        str(call_id)
        for (call_id,) in collect_tuples(
            (store / "attempt_log").read_log("attempts"), "call_id"
        )
    }
    assert_valid_ledger(run_job(rows[:200]), SMALL_BUDGET)
    sent_calls = run_job(rows)
    assert_valid_ledger(sent_calls, SMALL_BUDGET)
    assert len(sent_calls) == 300 and any(call["debt"] for call in sent_calls)
    assert committed_ids and all(
        tally.events().count(call_id) == 1 for call_id in committed_ids
    )
    with pytest.raises(ValueError, match="endpoint"):
        run_job(rows, stand_ins.overcharging_endpoint)
    assert_valid_ledger(
        run_job(rows[-9:], stand_ins.overcharging_endpoint, afresh=True), SMALL_BUDGET
    )


def test_fast_waves_are_batched_into_fewer_commits_with_same_ledger(store):
    calls_df = make_df(
        CALLS_SCHEMA, [(n, "ab"[n % 10 == 0], "word", str(n % 31)) for n in range(50)]
    )

    def run_job(subdir, pacing):
        sent_df = token_ledger.run(
            calls_df,
            store / subdir,
            stand_ins.overcharging_endpoint,
            SMALL_BUDGET,
            pacing,
        )
        return collect_tuples(sent_df), len((store / subdir / "attempt_log").commits())

    batched_rows, n_commits = run_job("shared", PacingConfig(0, 2))
    assert len(batched_rows) == 50 and 1 < n_commits <= 3
    assert run_job("single", PacingConfig(0, 2, commit_seconds=0)) == (batched_rows, 5)


def test_commit_growth_is_capped_by_duration_and_size():
    assert [
        PacingConfig().parts_after(1, seconds, Budget()) for seconds in (301, 61, 20, 1)
    ] == [1, 1, 3, 8]
    assert PacingConfig().parts_after(64, 120, Budget()) == 32
    assert (
        PacingConfig().parts_after(800, 1, Budget())
        * PacingConfig.waves_per_commit
        * Budget.calls
        <= 2**19
    )
    assert PacingConfig(commit_seconds=0).parts_after(1, 0.001, Budget()) == 1


def test_large_partition_streams_on_one_thread_with_bounded_memory(spark, store):
    def load_endpoint(name):
        thread_id = threading.get_ident()
        initial_bytes = pa.total_allocated_bytes()

        def endpoint(request):
            allocated_mb = (pa.total_allocated_bytes() - initial_bytes) // 10**6
            return Reply(
                f"{request.metadata} {threading.get_ident() == thread_id} {allocated_mb < 30}"
            )

        return endpoint

    calls_df = spark.range(45_000).selectExpr(
        "id AS call_id",
        "if(id % 100 = 0, NULL, 'j') AS judge",
        "repeat('word', 250) AS prompt",
        "string(id) AS metadata",
        "string(NULL) AS reply_schema",
    )
    sent_df = token_ledger.run(
        calls_df, store, load_endpoint, pacing=PacingConfig(0, 1000, threads=1)
    )
    assert (
        sent_df.filter(
            F.col("reply") == F.concat("call_id", F.lit(" True True"))
        ).count()
        == 45_000
    )
    assert_valid_ledger(records(sent_df), Budget())


def test_debt_carries_over_without_reading_old_commits_and_changed_calls_are_resent(
    store,
):
    def endpoint(request):
        return Reply(request.text.split()[0], int(request.metadata))

    def run_job(*calls):
        sent_df = token_ledger.run(
            make_df(CALLS_SCHEMA, calls),
            store,
            lambda name: endpoint,
            SMALL_BUDGET,
            PacingConfig(0),
        )
        return collect_tuples(sent_df, "call_id", "reply", "wave", "debt")

    assert run_job((1, "a", "first", "130")) == [(1, "first", 0, 0)]
    assert run_job((2, "b", "second", "5"), (3, "b", "third", "5")) == [
        (2, "second", 0, 0),
        (3, "third", 0, 0),
    ]
    # Corrupt the only commit with an attempt for judge "a" so that reading it would fail.
    for path in Path((store / "attempt_log").commits()[0].path).rglob("*.parquet"):
        path.write_text("no Parquet")
    rerun_rows = run_job(
        (2, "b", "second", "5"), (3, "b", "reworded", "5"), (4, "a", "fourth", "5")
    )
    assert rerun_rows == [
        (2, "second", 0, 0),
        (3, "reworded", 1, 0),
        (4, "fourth", 1, 30),
    ]


@pytest.mark.parametrize("waves_per_commit", [1, 20])
def test_outage_aborts_sending_and_restart_completes_all_calls(
    store, tally, tmp_path, waves_per_commit
):
    recovery_marker = tmp_path / "recovered"

    def endpoint(request):
        call_id = int(request.metadata)
        tally.add(request.metadata)
        if 3 <= call_id < 100 and not recovery_marker.exists():
            raise ConnectionError("the provider is down")
        return Reply("text")

    calls_df = make_df(
        CALLS_SCHEMA,
        [
            (n, "down" if n < 100 else "up", "word", str(n))
            for n in [*range(14), 100, 101]
        ],
    )
    pacing = PacingConfig(0, waves_per_commit, outage_after=6)
    with pytest.raises(ProviderUnavailableError, match=r"\['down'\]"):
        token_ledger.run(calls_df, store, lambda name: endpoint, SMALL_BUDGET, pacing)
    assert sorted(map(int, tally.events())) == [*range(10), 100, 101]
    recovery_marker.touch()
    sent_df = token_ledger.run(
        calls_df, store, lambda name: endpoint, SMALL_BUDGET, PacingConfig(0)
    )
    assert collect_tuples(sent_df, "reply", "error") == [("text", None)] * 16
    assert sorted(map(int, tally.events())) == sorted(
        [*range(14), *range(3, 10), 100, 101]
    )


@pytest.mark.parametrize(
    ("error", "every", "outage_after"),
    [(ValueError, 1, 2), (OSError, 2, 2), (OSError, 1, 0)],
)
def test_no_outage_for_bad_requests_intermittent_failures_or_disabled_detection(
    store, error, every, outage_after
):
    def endpoint(request):
        if request.attempt == 0 and int(request.metadata) % every == 0:
            raise error("failed")
        return Reply("text")

    calls_df = make_df(
        CALLS_SCHEMA, [(call_id, "j", "word", str(call_id)) for call_id in range(11)]
    )
    sent_df = token_ledger.run(
        calls_df,
        store,
        lambda name: endpoint,
        SMALL_BUDGET,
        PacingConfig(0, outage_after=outage_after),
    )
    assert collect_tuples(sent_df, "reply") == [("text",)] * 11


@pytest.mark.parametrize("source", ["sample_tables", "awkward_tables"])
def test_logged_calls_are_charged_twice_their_latest_attempt_tokens(
    spark, request, source
):
    tables = request.getfixturevalue(source)
    sent_calls = records(token_ledger_job(spark, tables))
    assert_valid_ledger(sent_calls, Budget())
    query = """
        SELECT DISTINCT ON (call_id) call_id, judge, length(prompt) // 4 + 1024 AS estimated_tokens,
               if(estimated_tokens > 140000, NULL, if(total_tokens >= 0, 2 * total_tokens, estimated_tokens))
        FROM judge_calls ORDER BY call_id, attempt DESC
    """
    expected = [tuple(call.values()) for call in run_sql(query, tables)]
    assert sorted(tuple(call.values())[:4] for call in sent_calls) == expected


def test_minute_ledger_debt_matches_iterative_reference():
    rng = random.Random(4)
    reported_tokens = [None, -1, 0, 30, 70, 100, 450]
    calls = [
        (rng.choice("aab"), rng.randrange(18_000), rng.choice(reported_tokens))
        for _ in range(400)
    ]
    log = [
        {
            "call_id": call_id,
            "attempt": 0,
            "judge": judge,
            "ts": timestamp_at(second),
            "prompt": "",
            "total_tokens": tokens,
        }
        for call_id, (judge, second, tokens) in enumerate(calls)
    ]
    charges_by_minute, expected = collections.defaultdict(list), []
    for judge, second, tokens in calls:
        charges_by_minute[judge, second // 60].append(
            SMALL_BUDGET.reply_tokens if tokens in (None, -1) else tokens
        )
    for judge in "ab":
        debt = 0
        for minute in range(300):
            charges = charges_by_minute[judge, minute]
            opening_debt = debt
            debt = max(0, debt + sum(charges) - SMALL_BUDGET.tokens)
            expected += (
                [
                    (
                        judge,
                        timestamp_at(60 * minute),
                        len(charges),
                        10 * len(charges),
                        sum(charges),
                        opening_debt,
                        debt,
                    )
                ]
                if charges
                else []
            )
    assert (
        collect_tuples(
            minute_ledger(
                minute_charges(make_df("judge_calls", log + log[:50]), SMALL_BUDGET),
                SMALL_BUDGET,
            )
        )
        == expected
    )
    assert 50 < sum(row[5] > 0 for row in expected) < len(expected) - 50
