"""Separate a tuned model's skill from the ease of the questions that it happened to get.

The model is ``score = mean + skill(run) + ease(question)``, fitted by least squares with a unit ridge
penalty on every skill and ease. For given skills the best eases have a closed form, which leaves one
linear equation per run. Conjugate gradients solve these with joins and aggregations; both runs and
questions stay in tables, and only a few sums per step leave the cluster.

What makes the system hard is that runs with the same questions can all trade skill against ease. The
preconditioner moves such a cohort as one, exactly so if its runs share all their questions, which brings
the number of steps down to a handful.
"""

import math
from typing import NamedTuple

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from evalframe.operators.joins import join_skewed_groups
from evalframe.sources.scratch import materialise


class SkillFit(NamedTuple):
    runs: DataFrame
    questions: DataFrame


def fit_skills(
    observations: DataFrame, tolerance: float = 5e-4, max_steps: int = 1000
) -> SkillFit:
    """Fit rows of ``run_id``, ``row_id`` and ``score``. No skill is further than ``tolerance`` from exact."""
    observations = materialise(observations.select("run_id", "row_id", "score"))
    mean = observations.agg(F.avg("score")).first()[0]
    centred = observations.withColumn(
        "excess", F.col("score") - F.lit(mean).cast("double")
    )
    questions = centred.groupBy("row_id").agg(
        (1 / (F.count("*") + 1)).alias("weight"),
        F.sum("excess").alias("question_excess"),
        F.min("run_id").alias("first_run"),
    )
    runs = (
        join_skewed_groups(centred, questions, ["row_id"])
        .groupBy("run_id")
        .agg(
            F.count("*").alias("n"),
            F.avg("score").alias("avg_score"),
            F.expr("sum(excess - weight * question_excess) AS residual"),
            F.min("first_run").alias("cohort"),
            F.expr("1 + sum(weight) AS row_sum"),
            F.lit(0.0).alias("skill"),
        )
    )
    if mean is not None:
        runs = _solve(observations, materialise(runs), tolerance, max_steps)
    skills = runs.select("run_id", "n", "avg_score", "skill")
    eases = (
        join_skewed_groups(centred, skills.select("run_id", "skill"), ["run_id"])
        .groupBy("row_id")
        .agg(
            F.count("*").alias("n"),
            F.expr("sum(excess - skill) / (count(*) + 1) AS ease"),
        )
    )
    return SkillFit(skills, eases)


def _solve(
    observations: DataFrame, runs: DataFrame, tolerance: float, max_steps: int
) -> DataFrame:
    """Preconditioned conjugate gradients, in the form of Chronopoulos and Gear: one action per step.

    The system's matrix has a non-negative inverse, so the largest ratio of a run's residual to its row
    sum bounds the error of every skill. That bound, not a count of steps, ends the iteration.
    """
    state = runs.withColumns({"direction": F.lit(0.0), "direction_image": F.lit(0.0)})
    previous_norm = step_size = None
    for _ in range(max_steps):
        sums = Observation()
        state = materialise(
            _with_matrix_vector_product(
                observations, _with_preconditioned_residual(state)
            ).observe(
                sums,
                F.expr("sum(residual * guess) AS norm"),
                F.expr("sum(image * guess) AS curvature"),
                F.expr("max(abs(residual) / row_sum) AS error_bound"),
            )
        )
        norm, curvature, error_bound = (
            sums.get[name] for name in ("norm", "curvature", "error_bound")
        )
        if error_bound <= tolerance:
            return state
        if not math.isfinite(norm):
            raise OverflowError("the scores are too large to fit")
        momentum = 0.0 if previous_norm is None else norm / previous_norm
        step_size = norm / (
            curvature - (momentum * norm / step_size if momentum else 0.0)
        )
        previous_norm = norm
        direction = F.col("guess") + momentum * F.col("direction")
        direction_image = F.col("image") + momentum * F.col("direction_image")
        state = state.withColumns(
            {
                "direction": direction,
                "direction_image": direction_image,
                "skill": F.col("skill") + step_size * direction,
                "residual": F.col("residual") - step_size * direction_image,
            }
        )
    raise RuntimeError(f"the skills are not within {tolerance} after {max_steps} steps")


def _with_preconditioned_residual(runs: DataFrame) -> DataFrame:
    """Add ``guess``: the correction that would remove the residual if each cohort shared all questions."""
    cohorts = runs.groupBy("cohort").agg(
        F.expr("sum(residual) * (1 / sum(row_sum) - 1 / sum(n + 1)) AS shift")
    )
    shifted = join_skewed_groups(runs, cohorts, ["cohort"])
    return shifted.withColumn("guess", F.expr("residual / (n + 1) + shift")).drop(
        "shift"
    )


def _with_matrix_vector_product(observations: DataFrame, runs: DataFrame) -> DataFrame:
    """Add ``image``: the system's matrix times ``guess``, by way of the questions and back."""
    absorbed = (
        join_skewed_groups(observations, runs.select("run_id", "guess"), ["run_id"])
        .groupBy("row_id")
        .agg(F.expr("sum(guess) / (count(*) + 1) AS absorbed"))
    )
    per_run = (
        join_skewed_groups(observations, absorbed, ["row_id"])
        .groupBy("run_id")
        .agg(F.sum("absorbed").alias("absorbed"))
    )
    return (
        runs.join(per_run, "run_id")
        .withColumn("image", F.expr("(n + 1) * guess - absorbed"))
        .drop("absorbed")
    )
