"""Entry points that run ``evalframe.jobs`` on a directory of input tables with default settings and stub models."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from evalframe.functions.text import empty_if_null
from evalframe.jobs import (
    archive_audit,
    archive_delta,
    artifact_bundles,
    baseline_eval,
    handover_export,
    judge_log,
    live_eval,
    post_eval,
    reevaluation,
    response_loss,
    resume_scoring,
    rubric_rescore,
    sweep_report,
    text_repair,
    three_stage,
    token_ledger,
    training_data,
)
from evalframe.jobs.evaluation import Evaluator
from evalframe.jobs.remote_judge import RemoteJudge
from evalframe.learning.word_models import learn_common_words
from evalframe.models import EndpointLoader, ModelLoader, stand_ins
from evalframe.operators.attempts import last_attempts
from evalframe.operators.cases import align_answers
from evalframe.operators.pacing import PacingConfig
from evalframe.settings import CASE_KEY
from evalframe.sources.scratch import materialise
from evalframe.sources.store import Store
from evalframe.sources.tables import read_table, read_tables


def baseline_eval_job(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Evaluate each run's base model, from question sampling to score aggregation."""
    evaluator = Evaluator(stand_ins.keyword_model, stand_ins.precision_judge)
    return baseline_eval.run(
        *read_tables(spark, tables, "eval_runs", "qa_rows"),
        Store(spark, output),
        evaluator
    )


def live_judged_eval_job(
    spark: SparkSession,
    tables: str,
    output: str | None = None,
    load_model: ModelLoader = stand_ins.keyword_model,
    load_endpoint: EndpointLoader = stand_ins.unreliable_endpoint,
    wave_seconds: float = 0.01,
) -> DataFrame:
    """Run a resumable evaluation against remote judges, with rate limiting and retries.

    The stub endpoint runs inside the Spark tasks and simulates intermittent failures.
    ``wave_seconds`` replaces the one-minute rate limit window.
    """
    inputs = read_tables(spark, tables, "eval_runs", "chat_templates", "qa_rows")
    judge = RemoteJudge(load_endpoint, pacing=PacingConfig(wave_seconds))
    return live_eval.run(*inputs, Store(spark, output), load_model, judge)


def training_data_job(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Build and write the chat-formatted training texts for each run."""
    inputs = read_tables(spark, tables, "eval_runs", "chat_templates", "qa_rows")
    return training_data.run(*inputs, Store(spark, output))


def handover_export_job(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Export each run's recorded baseline to an archive directory and read the archives back."""
    inputs = read_tables(
        spark, tables, "eval_runs", "baseline_answers", "metric_scores"
    )
    return handover_export.run(*inputs, Store(spark, output))


def post_eval_job(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Evaluate each fine-tuned model from its archive files and compare it with its baseline."""
    evaluator = Evaluator(stand_ins.keyword_model, stand_ins.recall_judge)
    return post_eval.run(
        read_table(spark, tables, "archive_files"), Store(spark, output), evaluator
    )


def three_stage_job(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Run baseline evaluation, fine-tuning and post-tuning evaluation in sequence for every run."""
    runs, qa_rows = read_tables(spark, tables, "eval_runs", "qa_rows")
    evaluator = Evaluator(stand_ins.tunable_keyword_model, stand_ins.recall_judge)
    return three_stage.run(
        runs, qa_rows, Store(spark, output), evaluator, learn_common_words
    )


def resume_scoring_job(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Resume interrupted baseline scoring and summarise the checkpointed and new scores together."""
    answers, lines = read_tables(spark, tables, "baseline_answers", "checkpoint_lines")
    return resume_scoring.run(
        answers, lines, Store(spark, output), stand_ins.recall_judge
    )


def judge_log_job(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Aggregate the raw attempt log into one outcome per judge call."""
    return judge_log.run(read_table(spark, tables, "judge_calls"), Store(spark, output))


def sweep_report_job(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Build the full post-tuning report for every run from recorded answers and scores."""
    inputs = read_tables(
        spark, tables, "baseline_answers", "tuned_answers", "metric_scores"
    )
    return sweep_report.run(*inputs, Store(spark, output))


def archive_delta_job(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Write a delta report for each archived experiment from its two summary files."""
    return archive_delta.run(
        read_table(spark, tables, "archive_files"), Store(spark, output)
    )


def archive_audit_job(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Reconcile each archived baseline summary with its per-case scores."""
    return archive_audit.run(
        read_table(spark, tables, "archive_files"), Store(spark, output)
    )


def rubric_rescore_job(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Rescore cases whose scores are missing or were not produced with the run's latest rubric."""
    inputs = read_tables(
        spark, tables, "baseline_answers", "tuned_answers", "metric_scores"
    )
    return rubric_rescore.run(*inputs, Store(spark, output), stand_ins.rubric_judge)


def train_text_repair_job(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Migrate legacy training texts to the current chat format."""
    return text_repair.run(
        *read_tables(spark, tables, "train_texts", "chat_templates"),
        Store(spark, output)
    )


def reevaluation_job(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Report the cost of five passes over one store: initial, rerun, new judge, new model and full refresh.

    The old model replays each case's baseline answer and the new one its fine-tuned answer, using the same prompts.
    """
    baseline, tuned = read_tables(spark, tables, "baseline_answers", "tuned_answers")
    aligned = align_answers(baseline, tuned.fillna({"finetuned_answer": ""}), "left")
    answers_json = F.to_json(
        F.struct(
            empty_if_null("baseline_answer").alias("baseline_answer"),
            "finetuned_answer",
        )
    )
    cases = materialise(
        aligned.select(
            *CASE_KEY, "question", "expected_answer", answers_json.alias("prompt")
        )
    )
    old_model = partial(stand_ins.recorded_model, field="baseline_answer")
    new_model = partial(stand_ins.recorded_model, field="finetuned_answer")
    old_judge, new_judge = (
        partial(stand_ins.recall_judge, shortest_word=length) for length in (1, 4)
    )
    store = Store(spark, output)
    for model, judge in [(old_model, old_judge)] * 2 + [
        (old_model, new_judge),
        (new_model, new_judge),
    ]:
        reevaluation.run(cases, store, model, judge)
    reevaluation.run(cases, store, new_model, new_judge, afresh=True)
    return reevaluation.read_summaries(store)


def token_ledger_job(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Replay all logged calls, throttled by the token ledger, to an endpoint that charges twice the recorded tokens.

    The stub needs no delay between waves and repeating a call is free, so commits are large.
    """
    recorded_tokens = F.col("total_tokens").cast("string").alias("metadata")
    calls = last_attempts(
        read_table(spark, tables, "judge_calls"),
        "judge",
        "prompt",
        "reply_schema",
        recorded_tokens,
    )
    pacing = PacingConfig(wave_seconds=0, waves_per_commit=128, threads=1)
    results = token_ledger.run(
        calls, Store(spark, output), stand_ins.overcharging_endpoint, pacing=pacing
    )
    return results.drop("reply", "error")


def response_loss_job(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Tokenise each fine-tuning row and compute the base model's loss on its response tokens."""
    inputs = read_tables(
        spark, tables, "eval_runs", "chat_templates", "qa_rows", "base_weights"
    )
    return response_loss.run(*inputs, Store(spark, output)).drop(
        "tokens", "target_mask"
    )


def artifact_bundle_job(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Pack each archive into one ZIP file per stage, then load the members using only those files."""
    store = Store(spark, output)
    artifact_bundles.pack(read_table(spark, tables, "archive_files"), store / "packed")
    # Each member came from a single row, so it is small enough to load back into one.
    return artifact_bundles.load(
        (store / "packed").path, store / "loaded", row_bytes=2**31
    ).drop("address")
