"""Steps shared by the evaluation jobs."""

import logging
from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from evalframe.functions import chat
from evalframe.functions.text import empty_if_null, preview
from evalframe.jobs.remote_judge import RemoteJudge
from evalframe.models import JudgeLoader, ModelLoader
from evalframe.models.identity import fingerprint
from evalframe.operators import comparison, reports
from evalframe.operators.cases import answer_drift, to_test_cases
from evalframe.operators.inference import generate, smoke_test_model
from evalframe.operators.joins import join_skewed_groups
from evalframe.operators.judging import judge_cases
from evalframe.operators.ordering import by_id, number_rows
from evalframe.operators.prompts import with_template
from evalframe.operators.resume import score_map_to_list
from evalframe.operators.sampling import sample_exact, sample_stratified
from evalframe.operators.triage import with_cluster
from evalframe.settings import (
    BATCH_ROWS,
    CASE_KEY,
    CORRECTNESS,
    POST,
    RELEVANCY,
    EvalSettings,
    ReportSettings,
)
from evalframe.sources.scratch import materialise
from evalframe.sources.store import Store

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class Evaluator:
    """A model and a judge. Both checkpoint their results in the job's store to avoid repeating requests.

    The system prompt and question are sent to the model as one message. If ``templates`` is set, it must cover all
    models, and the message is formatted with the model's chat template. ``rubrics`` maps each stage to its
    correctness rubric, which is recorded with the scores.

    At most ``model_tasks`` tasks call the model concurrently. Failed requests are retried only if
    ``retry_failed`` is set.
    """

    load_model: ModelLoader
    judge: JudgeLoader | RemoteJudge
    batch_rows: int = BATCH_ROWS
    templates: DataFrame | None = None
    rubrics: Mapping[str, str | None] = field(default_factory=dict)
    model_tasks: int | None = None
    retry_failed: bool = False

    def answer(self, cases: DataFrame, store: Store) -> DataFrame:
        """Smoke-test the model on one case, then add its ``answer`` or ``error`` and its identity (``maker``)."""
        if self.templates is None:
            prompts = cases.withColumn("prompt", chat.user_content())
        else:
            missing_template_error = F.raise_error(
                F.concat(F.lit("no chat template for the model "), "model")
            )
            prompt = F.coalesce(chat.inference_prompt(), missing_template_error)
            prompts = with_template(cases, self.templates, "left").withColumn(
                "prompt", prompt
            )
        answer_log = store / "answer_log"
        smoke_test_model(prompts, self.load_model, answer_log)
        answers = generate(
            prompts,
            self.load_model,
            answer_log,
            self.batch_rows,
            self.model_tasks,
            self.retry_failed,
        )
        return materialise(answers.select(*cases.columns, "answer", "error", "maker"))

    def score(self, answers: DataFrame, store: Store, stage: str) -> DataFrame:
        """Return one checkpoint entry per case. Cases whose request failed aren't judged and have no scores."""
        answers_with_rubric = answers.withColumn(
            "rubric", F.lit(self.rubrics.get(stage)).cast("string")
        )
        test_cases = to_test_cases(
            answers_with_rubric.filter(F.col("error").isNull()), "answer"
        )
        entries = score_cases(test_cases, self.judge, store, self.batch_rows)
        return add_unscored_entries(entries, answers.filter(F.col("error").isNotNull()))

    def grading(self, stage: str) -> tuple:
        """Return the judge fingerprint and rubrics that, along with the cases, determine a stage's scores."""
        if isinstance(self.judge, RemoteJudge):
            return (
                fingerprint(self.judge.load_endpoint),
                self.rubrics.get(stage),
                self.judge.rubrics,
            )
        return fingerprint(self.judge), self.rubrics.get(stage)


def score_cases(
    test_cases: DataFrame,
    judge: JudgeLoader | RemoteJudge,
    store: Store,
    batch_rows: int,
) -> DataFrame:
    """Return one entry per test case with its ``scores``, ``rubric`` and ``errors``, from a local or remote judge."""
    if isinstance(judge, RemoteJudge):
        return judge.judge_cases(test_cases, store)
    entries = judge_cases(
        test_cases, judge, store / "checkpoint_log", batch_rows, compression="gzip"
    )
    return entries.drop("measurements", "reused")


def add_unscored_entries(entries: DataFrame, failed_cases: DataFrame) -> DataFrame:
    """Append an entry with empty scores for each case that couldn't be judged, so that it counts as failed."""
    unscored = failed_cases.select(
        *CASE_KEY,
        preview(empty_if_null("question")).alias("question"),
        F.create_map().alias("scores"),
    )
    return entries.unionByName(unscored, allowMissingColumns=True)


def failed_requests(answers: DataFrame) -> DataFrame:
    return answers.filter(F.col("error").isNotNull()).select(
        *CASE_KEY, "error", "maker"
    )


def report_unchanged(aligned_answers: DataFrame, store: Store) -> DataFrame:
    """Commit and return runs whose answers all match the baseline, which usually means the adapter wasn't attached."""
    unchanged = (
        answer_drift(aligned_answers).filter("unchanged").select("run_id", "n_cases")
    )
    written = (store / "unchanged").write("runs", unchanged, "json")
    if count := written.count():
        logger.warning(
            "The new model changed no answer in %d runs, which %s/unchanged lists",
            count,
            store.path,
        )
    return written


def sample_questions(qa_rows: DataFrame, settings: EvalSettings) -> DataFrame:
    """Sample and index each dataset's cases. All runs on a dataset share the same sample."""
    split_rows = qa_rows.filter(F.col("split") == settings.split)
    if settings.per_category is None:
        return sample_exact(split_rows, settings.sample_size, settings.seed)
    sampled = sample_stratified(
        split_rows, settings.per_category, settings.seed
    ).select(*split_rows.columns)
    return number_rows(materialise(sampled), ["dataset_id"], by_id("row_id"), "idx")


def baseline_answer_set(answers: DataFrame) -> DataFrame:
    """Project the base model's answers to the columns used downstream."""
    return answers.selectExpr(
        *CASE_KEY,
        "row_id",
        "question",
        "expected_answer",
        "answer AS generated_answer",
        "context",
        "maker",
    )


def summarise_entries(
    runs: DataFrame, entries: DataFrame, threshold: float
) -> DataFrame:
    """Aggregate checkpoint entries into one summary document per run. Cases with no scores count as failed."""
    results = entries.select(
        "run_id",
        score_map_to_list().alias("scores"),
        (F.size("scores") == 0).alias("failed"),
    )
    return reports.summary_documents(reports.run_summaries(runs, results, threshold))


def evaluate_tuned(
    runs: DataFrame,
    cases: DataFrame,
    baseline: DataFrame,
    store: Store,
    evaluator: Evaluator,
    settings: ReportSettings,
    full_refresh: bool = False,
) -> dict[str, DataFrame]:
    """Evaluate the tuned models on the baseline cases, compare the scores and return the output tables by name.

    ``cases`` must include ``adapter`` and ``baseline_answer``. ``baseline`` has the pre-tuning
    ``avg_score`` and ``pass_rate`` per run and metric. Runs whose answers are all unchanged are
    reported before judging starts.
    """
    checkpoint_store = store.since_fresh_start(full_refresh)
    answers = evaluator.answer(cases, checkpoint_store)
    is_answered = F.col("error").isNull()
    unchanged = report_unchanged(
        answers.filter(is_answered).withColumnRenamed("answer", "finetuned_answer"),
        store,
    )
    diagnostic_tables = {
        "failed_requests": failed_requests(answers),
        "unchanged_runs": unchanged,
    }
    if settings.skip_unchanged:
        runs, answers = (
            join_skewed_groups(df, unchanged, ["run_id"], "left_anti")
            for df in (runs, answers)
        )
    entries = evaluator.score(answers, checkpoint_store, POST)
    scored_answers = (
        answers.filter(is_answered)
        .join(entries.select(*CASE_KEY, "scores"), CASE_KEY)
        .select(
            *CASE_KEY,
            "question",
            "expected_answer",
            "baseline_answer",
            F.col("answer").alias("finetuned_answer"),
            "context",
            F.try_element_at("scores", F.lit(RELEVANCY)).alias("relevancy"),
            F.try_element_at("scores", F.lit(CORRECTNESS)).alias("correctness"),
        )
    )
    triaged = materialise(with_cluster(scored_answers, settings.threshold))
    summaries = materialise(summarise_entries(runs, entries, settings.threshold))
    base_metrics = baseline.selectExpr(
        "run_id", "metric", "avg_score AS base_avg", "pass_rate AS base_pass_rate"
    )
    post_metrics = reports.summary_rows(summaries).selectExpr(
        "run_id", "metric", "n", "avg_score AS post_avg", "pass_rate AS post_pass_rate"
    )
    deltas = comparison.metric_deltas(
        post_metrics.join(base_metrics, ["run_id", "metric"], "left")
    )
    return {
        "tuned_answers": triaged,
        "case_scores": entries,
        "summaries": summaries,
        "deltas": comparison.with_verdict(deltas),
        "delta_reports": reports.delta_documents(runs, deltas),
        **reports.case_reports(triaged, settings),
        **diagnostic_tables,
    }
