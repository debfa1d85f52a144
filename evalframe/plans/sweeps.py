"""Queries and model fitting across all runs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from evalframe.learning import pass_predictor
from evalframe.learning.regressions import fit_gain
from evalframe.learning.skill import fit_skills
from evalframe.operators import scores, sweeps
from evalframe.operators.batches import repartition_by_key
from evalframe.settings import BASE, CASE_KEY, PASS_THRESHOLD, POST
from evalframe.sources.scratch import materialise
from evalframe.sources.store import Store
from evalframe.sources.tables import read_tables


def sweep_leaderboard(spark: SparkSession, tables: str) -> DataFrame:
    """Rank runs by post-tuning correctness per dataset and judge, including gain and best validation loss."""
    return sweeps.leaderboard(
        *read_tables(spark, tables, "eval_runs", "metric_scores", "trainer_log")
    )


def isolated_changes(spark: SparkSession, tables: str) -> DataFrame:
    """Find consecutive runs that differ in one hyperparameter and report the change in correctness."""
    return sweeps.isolated_changes(
        *read_tables(spark, tables, "eval_runs", "metric_scores")
    )


def sweep_gain_fit(spark: SparkSession, tables: str) -> DataFrame:
    """Regress correctness gain on learning rate, epochs and adapter rank across all runs."""
    return fit_gain(*read_tables(spark, tables, "eval_runs", "metric_scores"))


def hard_questions(spark: SparkSession, tables: str) -> DataFrame:
    """Find questions that no fine-tuned model answered correctly, to identify gaps in the training data."""
    return sweeps.hard_questions(
        *read_tables(spark, tables, "baseline_answers", "metric_scores", "qa_rows")
    )


def judge_agreement(spark: SparkSession, tables: str) -> DataFrame:
    """Measure agreement between two judge models on identical answers."""
    return sweeps.judge_agreement(
        *read_tables(spark, tables, "eval_runs", "baseline_answers", "metric_scores")
    )


def score_quantiles(spark: SparkSession, tables: str) -> DataFrame:
    """Compute score quantiles per judge, stage and metric across all runs."""
    return scores.score_quantiles(
        *read_tables(spark, tables, "eval_runs", "metric_scores")
    )


def run_skill_fit(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Estimate each fine-tuned model's skill, controlling for question difficulty, and write ``question_ease``."""
    fit = fit_skills(
        sweeps.scored_questions(
            *read_tables(spark, tables, "baseline_answers", "metric_scores"), POST
        )
    )
    Store(spark, output).write("question_ease", fit.questions)
    return fit.runs


def correctness_predictor(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Train and save a pass/fail classifier for baseline correctness, and return its held-out predictions.

    Every fifth question is held out with all its answers, so the model is tested on unseen questions.
    """
    answers, measurements = read_tables(
        spark, tables, "baseline_answers", "metric_scores"
    )
    scored = repartition_by_key(
        sweeps.scored_questions(answers, measurements, BASE), *CASE_KEY
    )
    labelled = scored.withColumns(
        {
            "passed": F.col("score") >= PASS_THRESHOLD,
            "held_out": F.col("row_id") % 5 == 0,
        }
    )
    examples = materialise(
        pass_predictor.with_features(labelled).select(
            *CASE_KEY, "passed", "held_out", "features"
        )
    )
    store = Store(spark, output)
    pass_predictor.train(examples.filter("NOT held_out"), store)
    return pass_predictor.predict(examples.filter("held_out").drop("held_out"), store)
