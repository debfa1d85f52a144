"""Track each judge's actual token usage so that later request waves compensate for earlier budget overruns.

Waves are sized from estimates, since actual usage is known only after a request completes. Usage above the
per-minute budget carries over as debt, which reduces the next wave's capacity; a wave is idle if no request fits.
Unused budget doesn't carry over. Long-run usage therefore never greatly exceeds the budget, even with poor estimates.

Every attempt is logged with the ``ENTRY_SCHEMA`` fields, so the ledger is committed together with the responses.
``minute_ledger`` applies the same rules to any call log by wall-clock minute, which gives the balance of a judge
shared by several jobs.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from evalframe.functions.calls import estimate_request_tokens
from evalframe.settings import ATTEMPT_KEY, Budget

# ``debt`` is the wave's opening debt, and ``idle_before`` counts the idle waves immediately before it.
ENTRY_SCHEMA = "wave bigint, debt bigint, idle_before bigint, estimated_tokens bigint, charged_tokens bigint"
WAVE_SCHEMA = f"judge string, n_requests bigint, {ENTRY_SCHEMA}"


@dataclass
class TokenAccount:
    """Rate-limit state for one judge: its next ``wave`` and that wave's opening ``debt``."""

    budget: Budget
    wave: int = 0
    debt: int = 0

    def idle_until_room_for(self, estimated_tokens: int) -> int:
        """Skip waves until the debt is low enough for the request to fit, and return the number skipped."""
        idle_waves = max(0, (self.debt + estimated_tokens - 1) // self.budget.tokens)
        self.wave, self.debt = self.wave + idle_waves, max(
            0, self.debt - idle_waves * self.budget.tokens
        )
        return idle_waves

    def admits(self, estimates: Sequence[int]) -> int:
        """Return how many of the next requests fit within the wave's token and call limits."""
        remaining_tokens = self.budget.tokens - self.debt
        count = 0
        while (
            count < min(len(estimates), self.budget.calls)
            and estimates[count] <= remaining_tokens
        ):
            remaining_tokens = remaining_tokens - estimates[count]
            count = count + 1
        return count

    def settle(self, charged_tokens: int) -> None:
        self.wave, self.debt = self.wave + 1, max(
            0, self.debt + charged_tokens - self.budget.tokens
        )


def tokens_to_charge(reported_tokens: int | None, estimated_tokens: int) -> int:
    """Return the reported token usage, or the estimate if it is missing or negative (e.g. for a failed request)."""
    return (
        estimated_tokens
        if reported_tokens is None or reported_tokens < 0
        else reported_tokens
    )


def wave_ledger(attempts: DataFrame) -> DataFrame:
    """Return the debt, request count, and estimated and charged tokens per judge and non-empty wave."""
    return (
        attempts.filter(F.col("debt").isNotNull())
        .groupBy("judge", "wave", "debt", "idle_before")
        .agg(
            F.count("*").alias("n_requests"),
            *[
                F.sum(name).alias(name)
                for name in ("estimated_tokens", "charged_tokens")
            ],
        )
    )


def last_waves(waves: DataFrame) -> DataFrame:
    """Return each judge's latest ``wave_ledger`` row, which is sufficient to compute its balance."""
    return waves.groupBy("judge").agg(
        *[F.max_by(name, "wave").alias(name) for name in waves.drop("judge").columns]
    )


def compute_balances(waves: DataFrame, budget: Budget) -> DataFrame:
    """Compute each judge's ``next_wave`` and ``next_debt`` from its latest wave."""
    balance_cols = (F.col("wave") + 1).alias("next_wave"), _closing_debt(budget).alias(
        "next_debt"
    )
    return last_waves(waves).select("judge", *balance_cols)


def minute_charges(call_log: DataFrame, budget: Budget) -> DataFrame:
    """Total the requests and estimated and charged tokens per judge and ``minute`` of a batch or streaming call log."""
    estimate = estimate_request_tokens(budget)
    charged = F.when(F.col("total_tokens") >= 0, F.col("total_tokens")).otherwise(
        estimate
    )
    token_cols = {"estimated_tokens": estimate, "charged_tokens": charged}
    return (
        call_log.select(
            *ATTEMPT_KEY,
            "judge",
            "ts",
            *[value.alias(name) for name, value in token_cols.items()],
        )
        .dropDuplicates(ATTEMPT_KEY)
        .groupBy("judge", F.window("ts", "1 minute")["start"].alias("minute"))
        .agg(
            F.count("*").alias("n_requests"),
            *[F.sum(name).alias(name) for name in token_cols],
        )
    )


def minute_ledger(charges: DataFrame, budget: Budget) -> DataFrame:
    """Add each minute's opening ``debt`` and ``closing_debt`` to the output of ``minute_charges``.

    Debt is defined recursively but needs no loop: it equals the running total of charges less budget, minus that
    total's running minimum. The window has at most one row per judge and minute, regardless of call volume.
    """
    window = Window.partitionBy("judge").orderBy("minute")
    cumulative_budget = F.expr("unix_seconds(minute) div 60") * budget.tokens
    excess = (
        F.sum("charged_tokens").over(window)
        - F.col("charged_tokens")
        - cumulative_budget
    )
    with_debt = charges.withColumn("excess", excess).withColumn(
        "debt", F.col("excess") - F.min("excess").over(window)
    )
    return with_debt.withColumn("closing_debt", _closing_debt(budget)).drop("excess")


def _closing_debt(budget: Budget) -> Column:
    return F.greatest(F.col("debt") + F.col("charged_tokens") - budget.tokens, F.lit(0))
