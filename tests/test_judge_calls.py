"""Tests for rolling usage, wave planning and retries of judge calls."""

import collections
import random

import pytest
from pyspark.sql import functions as F

from evalframe.functions.calls import JSON_INSTRUCTION
from evalframe.models import Reply
from evalframe.operators import budget, retries
from evalframe.operators.pacing import PacingConfig, make_rate_limited_sender
from evalframe.plans import equivalent_sql, judge_calls
from evalframe.settings import Budget
from tests.support import timestamp_at, make_df, records, run_sql, collect_tuples


def test_attempt_leaves_rolling_window_after_exactly_one_minute():
    offsets = enumerate([-0.5, 59.499999, 59.5, 59.5, 119.499999, 500])
    log = [
        {
            "call_id": n,
            "attempt": 0,
            "judge": "j",
            "ts": timestamp_at(s),
            "total_tokens": 10**n,
        }
        for n, s in offsets
    ]
    usage = collect_tuples(
        budget.rolling_usage(make_df("judge_calls", log * 2)),
        "call_id",
        "calls_60s",
        "tokens_60s",
    )
    assert usage == [
        (0, 1, 1),
        (1, 2, 11),
        (2, 3, 1110),
        (3, 3, 1110),
        (4, 3, 11100),
        (5, 1, 100000),
    ]


def test_rolling_usage_with_book_twice_double_counts_answered_calls():
    defaults = {"attempt": 0, "judge": "j", "prompt": "12345678"}
    log = [
        {
            **defaults,
            "call_id": 1,
            "ts": timestamp_at(0),
            "reply": "",
            "total_tokens": 50,
        },
        {**defaults, "call_id": 2, "ts": timestamp_at(1)},
    ]
    usage_df = budget.rolling_usage(make_df("judge_calls", log), book_twice=True)
    assert collect_tuples(usage_df, "calls_60s", "tokens_60s") == [
        (2, 1026 + 50),
        (3, 1026 + 50 + 1026),
    ]


def min_wave_count(costs, limits):
    n_waves, n_calls, n_tokens = 0, limits.calls, 0
    for cost in costs:
        if n_calls == limits.calls or n_tokens + cost > limits.tokens:
            n_waves, n_calls, n_tokens = n_waves + 1, 0, 0
        n_calls, n_tokens = n_calls + 1, n_tokens + cost
    return n_waves


def assert_valid_plan(plan, limits):
    by_judge = collections.defaultdict(list)
    for call in sorted(plan, key=lambda call: call["call_id"]):
        assert (
            call["quarantined"]
            == (call["estimated_tokens"] > limits.tokens)
            == (call["wave"] is None)
        )
        if not call["quarantined"]:
            by_judge[call["judge"]].append((call["wave"], call["estimated_tokens"]))
    for calls in by_judge.values():
        wave_ids, costs = zip(*calls)
        waves = collections.defaultdict(list)
        for wave_id, cost in calls:
            waves[wave_id].append(cost)
        assert list(wave_ids) == sorted(wave_ids) and list(waves) == list(
            range(len(waves))
        )
        assert all(
            len(wave) <= limits.calls and sum(wave) <= limits.tokens
            for wave in waves.values()
        )
        assert len(waves) <= min_wave_count(costs, limits) * 33 / 32 + 1


@pytest.mark.parametrize(
    "limits",
    [Budget(5, 100, 1.0, 10), Budget(1, 100, 1.0, 0), Budget(1000, 60, 1.0, 1)],
)
def test_plan_waves_respects_budget_with_near_minimal_wave_count(limits):
    rng = random.Random(5)
    log = [
        {
            "call_id": n**3,
            "attempt": 0,
            "judge": rng.choice("aaab"),
            "prompt": "word" * rng.choice([0, 1, 5, 5, 20, 41, 90, 101]),
        }
        for n in range(-1500, 1500)
    ]
    plan = records(budget.plan_waves(make_df("judge_calls", log), limits))
    assert len(plan) == len(log)
    assert_valid_plan(plan, limits)


@pytest.mark.parametrize("source", ["sample_tables", "awkward_tables"])
def test_every_logged_call_is_planned(spark, request, source):
    tables = request.getfixturevalue(source)
    plan_df = judge_calls.plan_waves(spark, tables)
    assert_valid_plan(records(plan_df), Budget())
    expected_calls = run_sql(equivalent_sql("estimate_tokens"), tables)
    assert collect_tuples(plan_df, "call_id", "estimated_tokens") == sorted(
        (call["call_id"], call["estimated_tokens"]) for call in expected_calls
    )


def test_sends_logged_calls_to_endpoint_unless_over_budget(store, tally):
    def endpoint(request):
        tally.add(request.text)
        return Reply("free text", 12)

    calls_df = make_df(
        "judge_calls",
        [{"call_id": size, "judge": "j", "prompt": "x" * size} for size in (1, 999)],
    )
    send = make_rate_limited_sender(
        lambda name: endpoint, Budget(5, 100, 1.0, 10), PacingConfig(wave_seconds=0)
    )
    attempts_df = retries.send_in_rounds(
        calls_df.select("call_id", "judge", "prompt", "reply_schema"), send, store
    )
    assert tally.events() == [f"x\n\n{JSON_INSTRUCTION}"]
    assert collect_tuples(
        attempts_df.filter("error IS NULL"), "call_id", "reply", "total_tokens"
    ) == [(1, "free text", 12)]
    assert collect_tuples(retries.given_up(attempts_df), "call_id", "error") == [
        (999, "over the token budget")
    ]


def flaky_sender(sent):
    """Return a sender that logs attempts to ``sent`` and fails the first n attempts of call n."""

    def send(calls_df, attempt, earlier_waves):
        sent.extend(
            (attempt, call_id) for (call_id,) in collect_tuples(calls_df, "call_id")
        )
        error = F.when(F.col("call_id") > attempt, f"failure {attempt}")
        yield calls_df.withColumns(
            {
                "error": error,
                "reply": F.lit("text"),
                "total_tokens": F.lit(1).cast("bigint"),
            }
        )

    return send


def test_retries_stop_early_when_no_calls_are_pending(store):
    sent = []
    retries.send_in_rounds(
        make_df("call_id bigint, judge string", [(0, "j"), (1, "j")]),
        flaky_sender(sent),
        store,
    )
    assert sent == [(0, 0), (0, 1), (1, 1)]
    assert len(store.commits()) == 2


def test_restart_repeats_only_uncommitted_attempt(store, stop_at_commit):
    sent = []
    calls_df = make_df("call_id bigint, judge string", [(1, "j"), (9, "j")])
    with stop_at_commit("attempt-2"):
        retries.send_in_rounds(calls_df, flaky_sender([]), store)
    attempts_df = retries.send_in_rounds(calls_df, flaky_sender(sent), store)
    assert sent == [(2, 9), (3, 9), (4, 9)]
    assert collect_tuples(retries.given_up(attempts_df), "call_id", "error") == [
        (9, "failure 4")
    ]
