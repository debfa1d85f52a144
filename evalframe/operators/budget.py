"""A judge's rate budget: what requests will cost, how the budget was used, and how to stay within it."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from evalframe.functions.calls import (
    attempt_tokens,
    estimate_request_tokens,
    request_text,
)
from evalframe.functions.numbers import floor_div
from evalframe.operators.attempts import deduplicate_attempts, first_attempts
from evalframe.operators.ordering import (
    SortOrder,
    by_id,
    by_position,
    number_rows,
    with_prefix_sums,
)
from evalframe.settings import ATTEMPT_KEY, Budget
from evalframe.sources.scratch import materialise

# Instants are in microseconds.
_SECOND, _MINUTE = 1_000_000, 60_000_000
_FULL_WAVES_PER_CHUNK = 32


def prepare_requests(calls: DataFrame, budget: Budget = Budget()) -> DataFrame:
    """Add each call's ``estimated_tokens``, ``request_text`` and ``json_mode``.

    ``over_budget`` marks a call that not even an unused minute can hold.
    """
    return calls.withColumns(
        {
            "estimated_tokens": estimate_request_tokens(budget),
            "request_text": request_text("prompt"),
            "json_mode": F.col("reply_schema").isNotNull(),
            "over_budget": estimate_request_tokens(budget) > budget.tokens,
        }
    )


def rolling_usage(
    log: DataFrame, budget: Budget = Budget(), book_twice: bool = False
) -> DataFrame:
    """For each attempt: its judge's calls and tokens over the last 60 seconds, and whether they were too many.

    An attempt enters the load when it is sent and leaves it a minute later, so the load is a running total
    of those changes, which takes linear time where a sliding frame would take quadratic time. Changes at
    one instant are added up first and each second is a window of its own, so a burst is spread over many tasks.

    ``book_twice`` gives the view of a rate limiter that books an estimate before each attempt and, as
    another call, the charge after each reply.
    """
    calls, tokens = F.lit(1), attempt_tokens(budget)
    if book_twice:
        replies = F.col("reply").isNotNull().cast("int")
        calls = 1 + replies
        tokens = estimate_request_tokens(budget) + replies * tokens
    # Keys that can't be null get no null checks from the joins, so all branches share one scan of the log.
    instant = F.coalesce(F.unix_micros("ts"), F.lit(0)).alias("instant")
    attempts = deduplicate_attempts(
        log, "judge", instant, calls.alias("calls"), tokens.alias("tokens")
    )
    attempts = attempts.withColumns(
        {"name": F.col("judge"), "judge": F.xxhash64("judge")}
    )
    return attempts.join(_usage_at_timestamps(attempts), ["judge", "instant"]).select(
        *ATTEMPT_KEY,
        F.col("name").alias("judge"),
        F.timestamp_micros("instant").alias("ts"),
        "calls_60s",
        "tokens_60s",
        (F.col("calls_60s") > budget.calls).alias("over_calls"),
        (F.col("tokens_60s") > budget.tokens).alias("over_tokens"),
    )


def _usage_at_timestamps(attempts: DataFrame) -> DataFrame:
    """``calls_60s`` and ``tokens_60s`` at each instant at which a judge was sent something."""
    weights = ("calls", "tokens")
    signed = attempts.withColumn("sign", F.explode(F.lit([1, -1])))
    changes = (
        signed.groupBy(
            "judge", F.expr(f"instant + if(sign < 0, {_MINUTE}, 0) AS instant")
        )
        .agg(
            *[F.expr(f"sum(sign * {name}) AS {name}") for name in weights],
            *[
                F.expr(f"sum(if(sign < 0, {name}, 0)) AS leaving_{name}")
                for name in weights
            ],
        )
        .withColumn("second", F.col("instant") - F.pmod("instant", _SECOND))
    )

    # A minute starts with the load of exactly those attempts that leave during it.
    minute = Window.partitionBy(
        "judge", F.col("second") - F.pmod("second", _MINUTE)
    ).orderBy("second")
    whole, earlier = (
        minute.rowsBetween(Window.unboundedPreceding, end)
        for end in (Window.unboundedFollowing, -1)
    )

    def opening(name: str) -> Column:
        before = F.coalesce(F.sum(name).over(earlier), F.lit(0))
        return (F.sum(f"leaving_{name}").over(whole) + before).alias(f"opening_{name}")

    sums = [
        F.sum(name).alias(name)
        for weight in weights
        for name in (weight, f"leaving_{weight}")
    ]
    seconds = (
        changes.groupBy("judge", "second")
        .agg(*sums)
        .select("judge", "second", *map(opening, weights))
    )
    so_far = Window.partitionBy("judge", "second").orderBy("instant")
    load = {
        f"{name}_60s": F.col(f"opening_{name}") + F.sum(name).over(so_far)
        for name in weights
    }
    loads = changes.join(seconds, ["judge", "second"]).withColumns(load)
    return loads.filter("calls + leaving_calls > 0").select("judge", "instant", *load)


def assign_waves(
    calls: DataFrame, group: Sequence[str], order: SortOrder, budget: Budget
) -> DataFrame:
    """Add ``position`` and ``wave``, both counting from 0 in ``order``. No wave of a group exceeds the budget.

    Every call must fit the budget by its own ``estimated_tokens``. Filling waves greedily is optimal but
    sequential, so it is done in chunks of 32 waves' worth of calls, side by side. Each chunk leaves one
    wave part-filled at most: the plan is within 1/32 of the shortest possible, plus one wave.
    """
    call = F.struct("position", *[name for name in calls.columns if name not in group])
    chunks = materialise(
        number_rows(calls, group, order, "position")
        .groupBy(
            *group,
            floor_div("position", budget.calls * _FULL_WAVES_PER_CHUNK).alias("chunk"),
        )
        .agg(F.sort_array(F.collect_list(call)).alias("calls"))
        .withColumn(
            "cuts", _greedy_wave_boundaries(F.col("calls.estimated_tokens"), budget)
        )
        .withColumn("n_waves", F.size("cuts") - 1)
    )
    offsets = with_prefix_sums(
        chunks.drop("calls", "cuts"),
        group,
        by_position("chunk"),
        {"first_wave": F.col("n_waves")},
    )
    waves = "transform(sequence(1, n_waves), w -> slice(calls, cuts[w - 1] + 1, cuts[w] - cuts[w - 1]))"
    return (
        chunks.join(offsets.drop("n_waves"), [*group, "chunk"])
        .selectExpr(*group, "first_wave", f"posexplode({waves}) AS (wave_no, members)")
        .selectExpr(*group, "first_wave + wave_no AS wave", "inline(members)")
        .select(*calls.columns, "position", "wave")
    )


def _greedy_wave_boundaries(tokens: Column, budget: Budget) -> Column:
    """The positions at which waves start in a list of calls' tokens, followed by the list's length."""

    def state(cuts: Column, seen: Column, load: Column) -> Column:
        return F.struct(
            cuts.alias("cuts"), seen.alias("seen"), load.cast("bigint").alias("load")
        )

    def add_call(before: Column, cost: Column) -> Column:
        cuts = before["cuts"]
        seen = before["seen"]
        load = before["load"]
        fits = (seen - F.element_at(cuts, -1) < budget.calls) & (
            load + cost <= budget.tokens
        )
        in_new_wave = state(F.array_append(cuts, seen), seen + 1, cost)
        return F.when(fits, state(cuts, seen + 1, load + cost)).otherwise(in_new_wave)

    start = state(F.lit([0]), F.lit(0), F.lit(0))
    return F.aggregate(
        tokens, start, add_call, lambda end: F.array_append(end["cuts"], end["seen"])
    )


def plan_waves(log: DataFrame, budget: Budget = Budget()) -> DataFrame:
    """Plan sending every logged call again, in ``call_id`` order, one wave per judge and minute.

    A call that exceeds the budget on its own is ``quarantined`` and has no wave.
    """
    calls = materialise(
        first_attempts(
            log, "judge", estimate_request_tokens(budget).alias("estimated_tokens")
        )
    )
    calls = calls.withColumn("quarantined", F.col("estimated_tokens") > budget.tokens)
    planned = assign_waves(
        calls.filter("NOT quarantined"), ["judge"], by_id("call_id"), budget
    )
    return planned.drop("position").unionByName(
        calls.filter("quarantined"), allowMissingColumns=True
    )
