"""Rescore both stages of each run with the same correctness rubric, so the gain reflects only the model change.

Only scores that are missing or were produced with a different rubric are recomputed. Writes to the store:

- ``cases``: the old and new score for each case and stage
- ``gains``: each run's gain, verdict and rubric mismatch, 'before' and 'after' rescoring
- ``measurements``: a log of judge results with the ``metric_scores`` schema; read it with ``read_measurements``
"""

import functools
from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from evalframe.jobs.evaluation import score_cases
from evalframe.jobs.remote_judge import RemoteJudge
from evalframe.models import JudgeLoader
from evalframe.operators import comparison
from evalframe.operators.cases import align_answers, to_test_cases
from evalframe.operators.joins import join_skewed_groups
from evalframe.operators.scores import current_scores, matches_stage_and_metric
from evalframe.settings import (
    BASE,
    BATCH_ROWS,
    CASE_KEY,
    CORRECTNESS,
    POST,
    SCORE_KEY,
    STAGES,
)
from evalframe.sources.scratch import materialise
from evalframe.sources.store import Store
from evalframe.sources.tables import SCHEMAS

_KEY = ["run_id", "stage", "idx"]
_OUTCOME_COLUMNS = ["score", "error", "rubric"]
_MEASUREMENTS_TABLE = "measurements"


def run(
    baseline: DataFrame,
    tuned: DataFrame,
    measurements: DataFrame,
    store: Store,
    judge: JudgeLoader | RemoteJudge,
    rubrics: Mapping[str, str | None] | None = None,
    runs: DataFrame | None = None,
    batch_rows: int = BATCH_ROWS,
) -> DataFrame:
    """Run the job and return the ``state`` ('kept', 'stale' or 'missing') and scores for each case and stage.

    Each run uses its latest post-tuning rubric, unless ``rubrics`` overrides it for the stage. Cases with neither
    are excluded. ``runs`` provides each run's judge. A restart does not repeat completed judge calls.
    """
    correctness = measurements.filter(matches_stage_and_metric(metric=CORRECTNESS))
    existing_scores = materialise(
        current_scores(correctness.select(*SCORE_KEY, "score_id", "score", "rubric"))
    )
    cases = _with_states(
        _union_stage_answers(baseline, tuned), existing_scores, rubrics or {}
    )
    if runs is not None:
        cases = join_skewed_groups(
            cases, runs.select("run_id", "judge"), ["run_id"], "left"
        )
    cases = materialise(cases)
    pending = cases.filter("state != 'kept'")
    judged = functools.reduce(
        DataFrame.union,
        [
            _score_pending_cases(pending, stage, judge, store, batch_rows)
            for stage in STAGES
        ],
    )
    _append(judged, measurements, store)

    final_score = F.when(F.col("state") == "kept", F.col("old_score")).otherwise(
        F.col("score")
    )
    results = cases.join(judged.select(*_KEY, "score"), _KEY, "left").select(
        *_KEY,
        "rubric",
        "state",
        "old_score",
        final_score.alias("score"),
        final_score.isNull().alias("failed"),
    )
    old_scores = existing_scores.withColumn("score_id", F.lit(0))
    new_scores = judged.withColumn("score_id", F.lit(1))
    rescored = old_scores.unionByName(new_scores.drop("error"))
    gains = _compute_gains(existing_scores, "before").union(
        _compute_gains(rescored, "after")
    )
    return store.write_all({"cases": results, "gains": gains})["cases"]


def read_measurements(store: Store) -> DataFrame:
    """Read all measurements logged by this job. Their IDs exceed the input's, so the two can be unioned."""
    return (store / _MEASUREMENTS_TABLE).read_log(
        _MEASUREMENTS_TABLE, SCHEMAS["metric_scores"]
    )


def _union_stage_answers(baseline: DataFrame, tuned: DataFrame) -> DataFrame:
    def tag_stage(stage: str, df: DataFrame, column: str) -> DataFrame:
        return df.selectExpr(
            *CASE_KEY,
            f"'{stage}' AS stage",
            "question",
            "expected_answer",
            f"{column} AS answer",
        )

    return tag_stage(BASE, baseline, "generated_answer").union(
        tag_stage(POST, align_answers(baseline, tuned), "finetuned_answer")
    )


def _with_states(
    answers: DataFrame, existing_scores: DataFrame, rubrics: Mapping[str, str | None]
) -> DataFrame:
    latest_rubrics = (
        existing_scores.filter(
            matches_stage_and_metric(POST) & F.col("rubric").isNotNull()
        )
        .groupBy("run_id")
        .agg(F.max_by("rubric", "score_id").alias("rubric"))
    )
    overrides = [
        F.when(matches_stage_and_metric(stage), F.lit(rubric))
        for stage, rubric in rubrics.items()
    ]
    old_scores = existing_scores.selectExpr(
        *_KEY, "score AS old_score", "rubric AS old_rubric"
    )
    state = "CASE WHEN old_score IS NULL THEN 'missing' WHEN old_rubric = rubric THEN 'kept' ELSE 'stale' END"
    return (
        join_skewed_groups(
            answers.join(old_scores, _KEY, "left"), latest_rubrics, ["run_id"], "left"
        )
        .withColumn("rubric", F.coalesce(*overrides, "rubric"))
        .filter(F.col("rubric").isNotNull())
        .withColumn("state", F.expr(state))
        .drop("old_rubric")
    )


def _score_pending_cases(
    pending: DataFrame,
    stage: str,
    judge: JudgeLoader | RemoteJudge,
    store: Store,
    batch_rows: int,
) -> DataFrame:
    test_cases = to_test_cases(
        pending.filter(matches_stage_and_metric(stage)), "answer"
    ).withColumn("metrics", F.lit([CORRECTNESS]))
    entries = score_cases(test_cases, judge, store / stage, batch_rows)
    outcome_columns = {
        name: F.try_element_at(f"{name}s", F.lit(CORRECTNESS))
        for name in ("score", "error")
    }
    labelled = entries.withColumns(
        {"stage": F.lit(stage), "metric": F.lit(CORRECTNESS), **outcome_columns}
    )
    return labelled.select(*SCORE_KEY, *_OUTCOME_COLUMNS)


def _append(judged: DataFrame, measurements: DataFrame, store: Store) -> None:
    """Append results to the log, skipping those that match the latest record for their key."""
    logged = read_measurements(store)
    columns = [*SCORE_KEY, *_OUTCOME_COLUMNS]
    new_results = join_skewed_groups(
        judged, current_scores(logged).select(*columns), columns, "left_anti"
    )
    max_id = (
        measurements.select("score_id")
        .union(logged.select("score_id"))
        .agg(F.max("score_id"))
        .first()[0]
    )
    # IDs are unique within a task and their ranges are disjoint across tasks, so they stay unique on task retry.
    score_id = F.monotonically_increasing_id() + (max_id or 0) + 1
    log_records = new_results.select(
        score_id.alias("score_id"), *columns, F.current_timestamp().alias("scored_at")
    )
    (store / _MEASUREMENTS_TABLE).write(_MEASUREMENTS_TABLE, log_records)


def _compute_gains(measurements: DataFrame, phase: str) -> DataFrame:
    deltas = comparison.with_verdict(
        comparison.metric_deltas(comparison.compare_scores(measurements))
    )
    gain = F.col("avg_score_change").alias("gain")
    return deltas.select(
        "run_id", F.lit(phase).alias("moment"), gain, "verdict", "rubric_mismatch"
    )
