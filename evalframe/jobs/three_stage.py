"""Run baseline evaluation, tuning and post-tuning evaluation in sequence, sharing data only through files.

Each stage atomically commits its JSON tables to its own subdirectory of the store, so the stages can run at
different times and on different clusters:

- ``baseline``: ``answers``, ``failed_requests``, ``case_scores`` and ``summaries``
- ``tuning``: ``training_rows`` and the trained ``adapters``
- ``post``: the post-tuning report tables, including ``tuned_answers``, ``summaries`` and
  ``delta_reports``

The baseline stage reads the ``question`` and ``answer`` columns as is. To use other column names or the
context metrics, run ``baseline_eval`` with the ``baseline`` subdirectory as its output instead.
"""

import dataclasses
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from evalframe.functions.text import empty_if_null
from evalframe.jobs.evaluation import (
    Evaluator,
    baseline_answer_set,
    sample_questions,
    evaluate_tuned,
    failed_requests,
    summarise_entries,
)
from evalframe.models.identity import fingerprint
from evalframe.operators.joins import join_skewed_groups
from evalframe.operators.judging import RECORDED_SCHEMA, as_metric_scores
from evalframe.operators.prompts import answered_rows, expand_by_run
from evalframe.operators.reports import summary_rows, with_sample_count
from evalframe.settings import BASE, POST, TRAIN, EvalSettings, ReportSettings
from evalframe.sources.scratch import materialise
from evalframe.sources.store import Commit, Store
from evalframe.sources.tables import SCHEMAS
from evalframe.sources.versions import table_version

STAGES = ("baseline", "tuning", "post")

# Takes the training rows of all datasets and the runs; returns each run's ``run_id`` and ``adapter``.
# An adapter is a string the model loader can resolve, such as the path to the tuned weights.
Trainer = Callable[[DataFrame, DataFrame], DataFrame]

_SCHEMAS = {
    "answers": SCHEMAS["baseline_answers"],
    "tuned_answers": "run_id bigint, idx bigint, finetuned_answer string",
    "case_scores": RECORDED_SCHEMA,
    "summaries": (
        "run_id bigint, model string, judge string, system_prompt string, n_samples bigint, "
        "metrics map<string,struct<avg_score:double,pass_rate:double,n:bigint>>"
    ),
    "adapters": "run_id bigint, adapter string",
    "deltas": "run_id bigint, metric string, n bigint, base_avg double, post_avg double, verdict string",
}
_EVAL_RUN_COLUMNS = ["run_id", "dataset_id", "model", "judge", "system_prompt"]
_RESULT_TABLES = {"baseline": "summaries", "tuning": "adapters", "post": "deltas"}


def run(
    runs: DataFrame,
    qa_rows: DataFrame,
    store: Store,
    evaluator: Evaluator,
    trainer: Trainer | None,
    stages: Sequence[str] = STAGES,
    settings: EvalSettings = EvalSettings(),
    report_settings: ReportSettings = ReportSettings(),
    afresh: bool = False,
) -> DataFrame:
    """Run the selected stages, skipping finished ones, and return the result of the last selected stage.

    The result is the summaries for 'baseline', the adapters for 'tuning', and each metric's mean before and
    after tuning with the run's verdict for 'post'. Both evaluations use ``settings.threshold``.

    A finished stage is not rerun, so it rejects changes to its runs, rows, settings, rubrics, model, judge or
    trainer. ``trainer`` may be None once tuning has finished. ``afresh`` reruns the selected stages from scratch.
    The 'post' stage counts as finished only for the baseline and tuning commits it was computed from.
    """
    if not stages or not set(stages) <= set(STAGES):
        raise ValueError(f"choose one or more of the stages {STAGES}, not {stages!r}")
    report_settings = dataclasses.replace(report_settings, threshold=settings.threshold)
    stage_stores = {
        stage: (store / stage).since_fresh_start(afresh and stage in stages)
        for stage in STAGES
    }
    if "baseline" in stages and _get_finished_commit(store, "baseline"):
        _validate_baseline_makers(store, evaluator)
    for stage, score_stage, stage_settings in (
        ("baseline", BASE, settings),
        ("post", POST, report_settings),
    ):
        if stage in stages:
            (stage_stores["baseline"] / "both").pin(threshold=settings.threshold)
            fingerprints = {
                "model": fingerprint(evaluator.load_model),
                "grading": evaluator.grading(score_stage),
            }
            stage_stores[stage].pin(
                **dataclasses.asdict(stage_settings), **fingerprints
            )
    if "tuning" in stages and trainer is not None:
        stage_stores["tuning"].pin(trainer=fingerprint(trainer))
    for stage, columns, split in (
        ("baseline", _EVAL_RUN_COLUMNS, settings.split),
        ("tuning", ["*"], TRAIN),
    ):
        if stage in stages:
            inputs = runs.select(*columns), _filter_to_used_datasets(
                qa_rows.filter(F.col("split") == split), runs
            )
            _record_inputs(
                stage_stores[stage],
                inputs,
                is_finished=bool(_get_finished_commit(store, stage)),
            )

    if "baseline" in stages and not _get_finished_commit(store, "baseline"):
        _run_baseline_stage(runs, qa_rows, store / "baseline", evaluator, settings)
    if "tuning" in stages and not _get_finished_commit(store, "tuning"):
        _run_tuning_stage(runs, qa_rows, store / "tuning", trainer)
    if "post" in stages and not _get_finished_commit(store, "post"):
        _post(store, evaluator, report_settings)
    last_stage = max(stages, key=STAGES.index)
    return _read_stage_table(store, last_stage, _RESULT_TABLES[last_stage])


def read_recorded_tables(store: Store) -> dict[str, DataFrame]:
    """Read the finished stages' outputs as ``baseline_answers``, ``tuned_answers`` and ``metric_scores``.

    These are the inputs to the sweep report and to comparisons within and across runs.
    """
    tuned = _read_stage_table(store, "post", "tuned_answers")
    baseline_scores = as_metric_scores(
        _read_stage_table(store, "baseline", "case_scores"), BASE
    )
    post_scores = as_metric_scores(
        _read_stage_table(store, "post", "case_scores"), POST
    )
    return {
        "baseline_answers": _read_stage_table(store, "baseline", "answers"),
        "tuned_answers": tuned,
        "metric_scores": baseline_scores.union(post_scores),
    }


def _get_finished_commit(store: Store, stage: str) -> Commit | None:
    """Return a stage's result commit, or None if it is missing or invalidated by a fresh start or upstream change."""
    commits = (store / stage).commits_since_fresh_start()
    return (
        commits[-1]
        if commits and (stage != "post" or commits[-1].name == _post_name(store))
        else None
    )


def _post_name(store: Store) -> str:
    commit_numbers = [
        commit.number if (commit := _get_finished_commit(store, stage)) else 0
        for stage in STAGES[:2]
    ]
    return "baseline-{}-tuning-{}".format(*commit_numbers)


def _read_stage_table(
    store: Store, stage: str, table: str, schema: str | None = None
) -> DataFrame:
    commit = _get_finished_commit(store, stage)
    if not commit or table not in commit.tables():
        raise FileNotFoundError(
            f"{store.path} has no {table} of stage '{stage}'; run that stage first"
        )
    return commit.read(table, schema or _SCHEMAS[table], "json")


def _validate_baseline_makers(store: Store, evaluator: Evaluator) -> None:
    """Validate the fingerprints stored in the baseline rows, since output from ``baseline_eval`` is not pinned."""
    fingerprints = {
        "answers": fingerprint(evaluator.load_model),
        "case_scores": evaluator.grading(BASE)[0],
    }
    for table, expected in fingerprints.items():
        if _read_stage_table(store, "baseline", table, "maker string").dropna().take(
            1
        ) not in ([], [(expected,)]):
            raise ValueError(
                f"the baseline in {store.path} has another model or grading; start afresh"
            )


def _record_inputs(
    stage_store: Store, tables: Sequence[DataFrame], is_finished: bool
) -> None:
    """Record a stage's input version. Inputs may change until it finishes; only changed cases are recomputed."""
    input_log = stage_store / "inputs"
    version = "-and-".join(map(table_version, tables))
    input_commits = input_log.commits()
    if not (is_finished and input_commits):
        input_log.mark(version)
    elif input_commits[-1].name != version:
        raise ValueError(
            f"{stage_store.path} was finished with other runs or rows; start afresh"
        )


def _filter_to_used_datasets(df: DataFrame, runs: DataFrame) -> DataFrame:
    return join_skewed_groups(
        df, runs.select("dataset_id").distinct(), ["dataset_id"], "left_semi"
    )


def _run_baseline_stage(
    runs: DataFrame,
    qa_rows: DataFrame,
    store: Store,
    evaluator: Evaluator,
    settings: EvalSettings,
) -> None:
    questions = sample_questions(qa_rows, settings).select(
        "dataset_id",
        "idx",
        "row_id",
        empty_if_null("question").alias("question"),
        F.col("answer").alias("expected_answer"),
        empty_if_null("context").alias("context"),
    )
    runs = runs.select(*_EVAL_RUN_COLUMNS)
    log_store = store.since_fresh_start()
    answers = evaluator.answer(materialise(expand_by_run(questions, runs)), log_store)
    entries = evaluator.score(answers, log_store, BASE)
    tables = {
        "answers": baseline_answer_set(answers),
        "failed_requests": failed_requests(answers),
        "case_scores": entries,
        "summaries": summarise_entries(
            with_sample_count(runs, answers), entries, settings.threshold
        ),
    }
    store.write_all(tables, "json")


def _run_tuning_stage(
    runs: DataFrame, qa_rows: DataFrame, store: Store, trainer: Trainer
) -> None:
    filtered_rows = _filter_to_used_datasets(answered_rows(qa_rows, TRAIN), runs)
    with store.commit() as commit:
        training_rows = commit.write("training_rows", filtered_rows, "json")
        commit.write(
            "adapters", trainer(training_rows, runs).select("run_id", "adapter"), "json"
        )


def _post(store: Store, evaluator: Evaluator, settings: ReportSettings) -> None:
    answers = _read_stage_table(store, "baseline", "answers").withColumnRenamed(
        "generated_answer", "baseline_answer"
    )
    summaries = _read_stage_table(store, "baseline", "summaries")
    adapters = _read_stage_table(store, "tuning", "adapters").filter(
        F.col("adapter").isNotNull()
    )
    runs = summaries.drop("metrics").join(adapters, "run_id")
    # Scope cached answers to the tuning commit, since retraining may reuse adapter names for different weights.
    scope = F.lit(f"tuning {_get_finished_commit(store, 'tuning').number}")
    cases = materialise(
        join_skewed_groups(answers, runs.drop("n_samples"), ["run_id"]).withColumn(
            "scope", scope
        )
    )
    tables = evaluate_tuned(
        runs, cases, summary_rows(summaries), store / "post", evaluator, settings
    )
    tables["runs_without_adapter"] = summaries.join(
        adapters, "run_id", "left_anti"
    ).select("run_id")
    with (store / "post").commit(_post_name(store)) as commit:
        commit.write_all(tables, "json")
