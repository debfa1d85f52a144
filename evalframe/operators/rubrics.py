"""Build per-metric prompts for a remote judge model and convert its replies to scores."""

from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from evalframe.functions.text import empty_if_null, strip
from evalframe.operators.replies import SCORE_FORMAT, VERDICTS_FORMAT, validate_replies
from evalframe.settings import (
    CASE_KEY,
    CONTEXTUAL_RELEVANCY,
    CORRECTNESS,
    FAITHFULNESS,
    RELEVANCY,
)

CALL_KEY = [*CASE_KEY, "metric", "call_digest"]
MAX_RATING = 10


class Rubric(NamedTuple):
    """The judge's task, the case fields included in the prompt, and the expected reply format."""

    task: str
    fields: tuple[str, ...]
    reply_schema: str


RUBRICS = {
    RELEVANCY: Rubric(
        "Split actual_output into statements. Does each of them help to answer input?",
        ("input", "actual_output"),
        VERDICTS_FORMAT,
    ),
    CORRECTNESS: Rubric(
        "Take expected_output as the truth. How correct is actual_output as an answer to input?",
        ("input", "expected_output", "actual_output"),
        SCORE_FORMAT,
    ),
    FAITHFULNESS: Rubric(
        "Split actual_output into claims. Is each of them consistent with retrieval_context?",
        ("retrieval_context", "actual_output"),
        VERDICTS_FORMAT,
    ),
    CONTEXTUAL_RELEVANCY: Rubric(
        "Split retrieval_context into statements. Does each of them bear on input?",
        ("input", "retrieval_context"),
        VERDICTS_FORMAT,
    ),
}
_FORMAT_INSTRUCTIONS = {
    SCORE_FORMAT: f'Reply as {{"score": 0 to {MAX_RATING}, "reason": "one sentence"}}.',
    VERDICTS_FORMAT: 'Reply as {"verdicts": [{"verdict": "yes", "no" or "idk"}, one for each]}.',
}


def _lookup_by_metric(values: Mapping[str, Column | str]) -> Column:
    return F.coalesce(
        *[F.when(F.col("metric") == metric, value) for metric, value in values.items()]
    )


def _reply_schema(rubrics: Mapping[str, Rubric]) -> Column:
    return _lookup_by_metric(
        {metric: rubric.reply_schema for metric, rubric in rubrics.items()}
    )


def build_judge_prompts(
    test_cases: DataFrame, rubrics: Mapping[str, Rubric], endpoint: str
) -> DataFrame:
    """Build one call per test case and metric, with its ``prompt`` and requested ``reply_schema``.

    A case's own ``rubric`` overrides the correctness task. The ``call_digest`` hashes the prompt, judge and
    ``endpoint``, so a stored reply is reused only for an identical call.
    """

    def build_prompt(metric: str, rubric: Rubric) -> Column:
        task = (
            F.coalesce("rubric", F.lit(rubric.task))
            if metric == CORRECTNESS
            else F.lit(rubric.task)
        )
        sections = [
            F.concat(F.lit(f"<{name}>\n"), name, F.lit(f"\n</{name}>"))
            for name in rubric.fields
        ]
        return F.concat_ws(
            "\n\n",
            F.concat(task, F.lit(f" {_FORMAT_INSTRUCTIONS[rubric.reply_schema]}")),
            *sections,
        )

    return (
        test_cases.withColumn(
            "retrieval_context", empty_if_null(F.array_join("retrieval_context", "\n"))
        )
        .withColumn("metric", F.explode("metrics"))
        .withColumn(
            "prompt",
            _lookup_by_metric(
                {
                    metric: build_prompt(metric, rubric)
                    for metric, rubric in rubrics.items()
                }
            ),
        )
        .withColumn("call_digest", F.xxhash64("prompt", "judge", F.lit(endpoint)))
        .select(
            *CALL_KEY, "judge", "prompt", _reply_schema(rubrics).alias("reply_schema")
        )
    )


def reply_scores(
    attempts: DataFrame, rubrics: Mapping[str, Rubric] = RUBRICS
) -> DataFrame:
    """Compute a score from 0 to 1 for each call with an accepted reply.

    Ratings are divided by ``MAX_RATING``. Verdicts are scored as the fraction that aren't 'no', or 1 if there are none.
    """
    accepted = attempts.filter(F.col("error").isNull()).withColumn(
        "reply_schema", _reply_schema(rubrics)
    )
    n_negative = F.array_size(
        F.filter("verdicts", lambda verdict: strip(verdict).rlike("(?i)^no$"))
    )
    verdict_score = 1 - n_negative / F.greatest(F.array_size("verdicts"), F.lit(1))
    rating_score = F.greatest(
        F.lit(0.0), F.least(F.lit(1.0), F.col("score") / MAX_RATING)
    )
    score = F.when(F.col("reply_schema") == SCORE_FORMAT, rating_score).otherwise(
        verdict_score
    )
    return validate_replies(accepted).select(*CALL_KEY, score.alias("score"))
