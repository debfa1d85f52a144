"""Evaluate every run's base model: sample held-out questions, generate answers, score them and summarise.

Writes these JSON tables to the store:

- ``answers``: every case with its generated answer
- ``summaries``: one document per run, and ``case_scores``: per-case scores in ``idx`` order
- ``quarantined_cases``: cases without a question, which count as failed
- ``failed_requests``: cases whose model request failed, with the error; these also count as failed
- ``unusable_runs``: runs whose dataset has no detectable question or answer column, with the columns found
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from evalframe.jobs.evaluation import (
    Evaluator,
    baseline_answer_set,
    sample_questions,
    failed_requests,
    summarise_entries,
    add_unscored_entries,
)
from evalframe.operators.fields import apply_fields, profile_fields
from evalframe.operators.joins import join_skewed_groups
from evalframe.operators.judging import RECORDED_SCHEMA, as_metric_scores
from evalframe.operators.prompts import expand_by_run
from evalframe.operators.reports import summary_rows
from evalframe.settings import BASE, CASE_KEY, EvalSettings
from evalframe.sources.scratch import materialise
from evalframe.sources.store import Store
from evalframe.sources.tables import SCHEMAS


def run(
    runs: DataFrame,
    qa_rows: DataFrame,
    store: Store,
    evaluator: Evaluator,
    settings: EvalSettings = EvalSettings(),
    afresh: bool = False,
) -> DataFrame:
    """Run the baseline evaluation and return aggregates per run and metric.

    A restart skips cases already completed with the same model and judge. ``afresh`` forces a full recompute.
    """
    checkpoint_store = store.since_fresh_start(afresh)
    questions = materialise(sample_questions(qa_rows, settings))
    profile = profile_fields(questions, ["dataset_id"], "idx")
    datasets = profile.selectExpr(
        "dataset_id",
        "usable",
        "columns_found",
        "n_rows AS n_samples",
        "has_context AS uses_context",
    )
    runs = join_skewed_groups(runs, datasets, ["dataset_id"], "left")
    cases = materialise(
        expand_by_run(apply_fields(questions, profile, ["dataset_id"]), runs).select(
            *CASE_KEY,
            "row_id",
            "question",
            "expected_answer",
            "context",
            "uses_context",
            "model",
            "judge",
            "system_prompt",
        )
    )
    quarantined = cases.filter(F.col("question").isNull())
    answers = evaluator.answer(
        cases.filter(F.col("question").isNotNull()), checkpoint_store
    )
    entries = add_unscored_entries(
        evaluator.score(answers, checkpoint_store, BASE), quarantined
    )
    usable_runs = runs.filter("usable").select(
        "run_id", "model", "dataset_id", "judge", "system_prompt", "n_samples"
    )
    tables = {
        "answers": baseline_answer_set(answers),
        "summaries": summarise_entries(usable_runs, entries, settings.threshold),
        "case_scores": entries.orderBy(*CASE_KEY),
        "quarantined_cases": quarantined.select(
            *CASE_KEY, "row_id", F.lit("no_question").alias("reason")
        ),
        "failed_requests": failed_requests(answers),
        "unusable_runs": runs.filter("usable IS NOT TRUE").select(
            "run_id",
            "dataset_id",
            F.coalesce("columns_found", F.array()).alias("columns_found"),
        ),
    }
    summaries = store.write_all(tables, "json")["summaries"]
    return summary_rows(summaries).select(
        "run_id", "metric", "n_samples", "n_failed", "n", "avg_score", "pass_rate"
    )


def read_recorded_tables(store: Store) -> dict[str, DataFrame]:
    """Read the job's latest commit as ``eval_runs``, ``baseline_answers`` and ``metric_scores``."""
    latest_commit = store.latest()
    return {
        "eval_runs": latest_commit.read("summaries", SCHEMAS["eval_runs"], "json"),
        "baseline_answers": latest_commit.read(
            "answers", SCHEMAS["baseline_answers"], "json"
        ),
        "metric_scores": as_metric_scores(
            latest_commit.read("case_scores", RECORDED_SCHEMA, "json"), BASE
        ),
    }
