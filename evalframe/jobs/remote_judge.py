"""Score cases with remote judge models under cluster-wide rate limits."""

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from evalframe.functions.grading import score_list
from evalframe.functions.text import preview
from evalframe.models import EndpointLoader
from evalframe.models.identity import fingerprint
from evalframe.operators.budget import prepare_requests
from evalframe.operators.pacing import (
    OVER_BUDGET,
    PacingConfig,
    make_rate_limited_sender,
)
from evalframe.operators.retries import given_up, send_in_rounds
from evalframe.operators.rubrics import (
    CALL_KEY,
    RUBRICS,
    Rubric,
    build_judge_prompts,
    reply_scores,
)
from evalframe.settings import CASE_KEY, CORRECTNESS, Budget
from evalframe.sources.scratch import materialise
from evalframe.sources.store import Store


@dataclass(frozen=True)
class RemoteJudge:
    """Drop-in replacement for a judge loader in any evaluation job.

    Calls are sent in waves, throttled by the actual token usage of earlier waves. Each call is attempted up to five
    times and logged on return, so a restart skips calls with a stored response. Writes these subdirectories to the
    job's store:

    - ``attempt_log``: every attempt with its raw response or error, wave and token usage
    - ``unscored``: calls that individually exceed the budget (``over_budget``) or exhausted retries (``given_up``)
    """

    load_endpoint: EndpointLoader
    budget: Budget = Budget()
    pacing: PacingConfig = PacingConfig()
    rubrics: Mapping[str, Rubric] = field(default_factory=RUBRICS.copy)

    def judge_cases(self, test_cases: DataFrame, store: Store) -> DataFrame:
        """Return one checkpoint entry per test case, including its correctness ``rubric`` and ``errors``."""
        endpoint_fingerprint = fingerprint(self.load_endpoint)
        calls = prepare_requests(
            build_judge_prompts(test_cases, self.rubrics, endpoint_fingerprint),
            self.budget,
        )
        send = make_rate_limited_sender(
            self.load_endpoint, self.budget, self.pacing, CALL_KEY
        )
        attempts = send_in_rounds(
            calls.filter("NOT over_budget"), send, store / "attempt_log", CALL_KEY
        )
        terminal_results = reply_scores(attempts, self.rubrics).unionByName(
            given_up(attempts).select(*CALL_KEY, "error"), allowMissingColumns=True
        )
        outcomes = materialise(
            calls.select(*CALL_KEY, "judge", "estimated_tokens", "over_budget")
            .join(terminal_results, CALL_KEY, "left")
            .withColumn(
                "error",
                F.when(F.col("over_budget"), OVER_BUDGET).otherwise(F.col("error")),
            )
        )
        unscored = outcomes.filter(F.col("score").isNull()).drop("score")
        (store / "unscored").write_all(
            {
                "over_budget": unscored.filter("over_budget"),
                "given_up": unscored.filter("NOT over_budget"),
            }
        )
        failures = F.collect_list(
            F.when(F.col("score").isNull(), F.struct("metric", "error"))
        )
        results = outcomes.groupBy(*CASE_KEY).agg(
            score_list().alias("scores"), F.sort_array(failures).alias("errors")
        )
        default_rubric = (
            self.rubrics[CORRECTNESS].task if CORRECTNESS in self.rubrics else None
        )
        entries = test_cases.join(results, CASE_KEY, "left").select(
            *CASE_KEY,
            preview("input").alias("question"),
            F.map_from_entries(F.coalesce("scores", F.array())).alias("scores"),
            F.coalesce("rubric", F.lit(default_rubric)).alias("rubric"),
            F.map_from_entries("errors").alias("errors"),
            F.lit(endpoint_fingerprint).alias("maker"),
        )
        return materialise(entries)
