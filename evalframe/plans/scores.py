"""Queries that summarise recorded scores and use them to triage and rank cases."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from evalframe.operators import cases, reports, scores
from evalframe.operators import triage as triaging
from evalframe.settings import BASE, CASE_KEY, SCORE_KEY
from evalframe.sources.scratch import materialise
from evalframe.sources.store import Store
from evalframe.sources.tables import read_table, read_tables


def valid_scores(spark: SparkSession, tables: str) -> DataFrame:
    """Return the latest score per case, stage and metric, if that score is finite."""
    return scores.valid_scores(read_table(spark, tables, "metric_scores")).select(
        *SCORE_KEY, "score"
    )


def case_scores(spark: SparkSession, tables: str) -> DataFrame:
    """Aggregate scores into one row per measured case and stage."""
    return scores.case_results(read_table(spark, tables, "metric_scores")).select(
        "run_id", "stage", "idx", "scores"
    )


def metric_summary(spark: SparkSession, tables: str) -> DataFrame:
    """Compute the mean score and pass rate per run, stage and metric."""
    return scores.metric_summary(read_table(spark, tables, "metric_scores"))


def failed_cases(spark: SparkSession, tables: str) -> DataFrame:
    """Return the cases where the judge failed on some or all metrics, with the first error."""
    return scores.failed_cases(read_table(spark, tables, "metric_scores"))


def score_lists(spark: SparkSession, tables: str) -> DataFrame:
    """Collect scores into one list per run, stage and metric, and report where position and case index diverge."""
    return scores.score_lists(read_table(spark, tables, "metric_scores"))


def score_pages(spark: SparkSession, tables: str) -> DataFrame:
    """Paginate scores per run, stage and metric, for runs too large for a single list."""
    return scores.score_pages(read_table(spark, tables, "metric_scores"))


def run_summary(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Build each run's nested baseline summary, and write rounded ``summaries`` and their ``case_scores`` as JSON."""
    runs, answers, measurements = read_tables(
        spark, tables, "eval_runs", "baseline_answers", "metric_scores"
    )
    runs = reports.with_sample_count(
        runs.select("run_id", "model", "dataset_id", "judge"), answers
    )
    results = materialise(
        scores.case_results(measurements.filter(scores.matches_stage_and_metric(BASE)))
    )
    summaries = reports.run_summaries(runs, results)
    documents = {
        "summaries": reports.summary_documents(summaries, rounded=True),
        "case_scores": results.select(
            *CASE_KEY, F.map_from_entries("scores").alias("scores")
        ).orderBy(*CASE_KEY),
    }
    Store(spark, output).write_all(documents, "json")
    return summaries.select(
        "run_id",
        "model",
        "dataset_id",
        "judge",
        "threshold",
        "n_samples",
        "n_failed",
        "metrics",
    )


def _triage_all_cases(spark: SparkSession, tables: str) -> DataFrame:
    answers, measurements = read_tables(
        spark, tables, "baseline_answers", "metric_scores"
    )
    return triaging.attach_scores(answers.select(*CASE_KEY), measurements)


def attach_scores(spark: SparkSession, tables: str) -> DataFrame:
    """Join each answered case with its post-tuning scores and failure cluster."""
    aligned = cases.align_answers(
        *read_tables(spark, tables, "baseline_answers", "tuned_answers")
    )
    return triaging.attach_scores(
        aligned.drop("context", "context_list"),
        read_table(spark, tables, "metric_scores"),
    )


def triage(spark: SparkSession, tables: str) -> DataFrame:
    """Assign each case to a failure cluster: relevant and correct, relevant but incorrect, or irrelevant."""
    return triaging.with_cluster_size(_triage_all_cases(spark, tables))


def cluster_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Count cases per run and failure cluster."""
    return triaging.cluster_counts(_triage_all_cases(spark, tables))


def misplaced_cases(spark: SparkSession, tables: str) -> DataFrame:
    """Find cases that are misreported when scores are matched to cases by list position."""
    return triaging.misplaced_cases(
        *read_tables(spark, tables, "baseline_answers", "metric_scores")
    )


def _select_cases_with_texts(
    spark: SparkSession, tables: str, pick: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    baseline, tuned, measurements = read_tables(
        spark, tables, "baseline_answers", "tuned_answers", "metric_scores"
    )
    answered_keys = baseline.select(*CASE_KEY).join(tuned, CASE_KEY, "left_semi")
    return triaging.with_texts(
        pick(materialise(triaging.attach_scores(answered_keys, measurements))),
        baseline,
        tuned,
    )


def cluster_head(spark: SparkSession, tables: str) -> DataFrame:
    """Return the first three cases per run and failure cluster."""
    return _select_cases_with_texts(spark, tables, triaging.cluster_heads).drop(
        "baseline_answer"
    )


def top_pairs(spark: SparkSession, tables: str) -> DataFrame:
    """Return each run's top five fine-tuned answers by correctness, with the expected and baseline answers."""
    return _select_cases_with_texts(spark, tables, triaging.best_cases)


def worst_pairs(spark: SparkSession, tables: str) -> DataFrame:
    """Return each run's bottom five fine-tuned answers by correctness, with the expected and baseline answers."""
    return _select_cases_with_texts(spark, tables, triaging.worst_cases)
