"""Queries that generate answers, score them and checkpoint progress."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from evalframe.models import JudgeLoader, ModelLoader, stand_ins
from evalframe.operators import cases, inference, judging, prompts, resume, scores
from evalframe.settings import CASE_KEY
from evalframe.sources import checkpoint_log
from evalframe.sources.scratch import materialise
from evalframe.sources.store import Store
from evalframe.sources.tables import read_table, read_tables


def generate_batch(
    spark: SparkSession,
    tables: str,
    output: str | None = None,
    load_model: ModelLoader = stand_ins.mirror_model,
) -> DataFrame:
    """Run batch inference on the case prompts, and write the answers and ``quarantined_cases``."""
    case_prompts = prompts.build_prompts(
        *read_tables(spark, tables, "baseline_answers", "eval_runs", "chat_templates")
    )
    valid_prompts = case_prompts.filter("status = 'ok'")
    store = Store(spark, output)
    store.write(
        "quarantined_cases",
        case_prompts.filter("status != 'ok'").select(*CASE_KEY, "status"),
    )
    log = store / "answer_log"
    inference.smoke_test_model(valid_prompts, load_model, log)
    return inference.generate(valid_prompts, load_model, log).select(
        *CASE_KEY, "answer", "prompt_tokens", "truncated"
    )


def generate_remotely(
    spark: SparkSession,
    tables: str,
    output: str | None = None,
    load_model: ModelLoader = stand_ins.unreliable_model,
    max_tasks: int | None = None,
    retry_failed: bool = False,
) -> DataFrame:
    """Generate answers concurrently with a remote model, recording an error for cases that fail permanently."""
    case_prompts = prompts.build_prompts(
        *read_tables(spark, tables, "baseline_answers", "eval_runs", "chat_templates")
    )
    valid_prompts = case_prompts.filter("status = 'ok'")
    log = Store(spark, output) / "answer_log"
    answers = inference.generate(
        valid_prompts, load_model, log, max_tasks=max_tasks, retry_failed=retry_failed
    )
    return answers.select(*CASE_KEY, "answer", "error")


def judge_test_cases(spark: SparkSession, tables: str) -> DataFrame:
    """Convert baseline answers to judge test cases, including context only for runs with enough context coverage."""
    answers = cases.with_context(read_table(spark, tables, "baseline_answers"))
    return cases.to_test_cases(answers).drop("metrics", "judge", "rubric")


def case_metric_grid(spark: SparkSession, tables: str) -> DataFrame:
    """List the (case, metric) pairs each run requires, in evaluation order."""
    return cases.measurement_grid(read_table(spark, tables, "baseline_answers"))


def judge_batch(
    spark: SparkSession,
    tables: str,
    output: str | None = None,
    load_judge: JudgeLoader = stand_ins.recall_judge,
) -> DataFrame:
    """Score every case on every metric, and log the scores, raw outputs and errors."""
    test_cases = cases.to_test_cases(
        cases.with_context(read_table(spark, tables, "baseline_answers"))
    )
    entries = judging.judge_cases(
        test_cases, load_judge, Store(spark, output), file_format="parquet"
    )
    return judging.measurement_rows(entries)


def checkpoint_read(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Recover completed cases and their scores from corrupt checkpoint logs, and write ``skipped_lines``."""
    parsed = checkpoint_log.parse_lines(read_table(spark, tables, "checkpoint_lines"))
    parsed = materialise(
        parsed.withColumn("line", F.when(F.col("idx").isNull(), F.col("line")))
    )
    Store(spark, output).write("skipped_lines", checkpoint_log.skipped_lines(parsed))
    return checkpoint_log.deduplicate_entries(parsed)


def damaged_log_lines(spark: SparkSession, tables: str) -> DataFrame:
    """Return malformed checkpoint log lines with the reason and location of each error."""
    return checkpoint_log.skipped_lines(
        checkpoint_log.parse_lines(read_table(spark, tables, "checkpoint_lines"))
    )


def checkpoint_append(
    spark: SparkSession, tables: str, output: str | None = None, batches: int = 3
) -> DataFrame:
    """Append each case's baseline scores to a checkpoint log in batches, and read the log back."""
    entries = resume.checkpoint_entries(
        *read_tables(spark, tables, "baseline_answers", "metric_scores")
    )
    return resume.append_entries(entries, Store(spark, output), batches).withColumn(
        "scores", resume.score_map_to_list()
    )


def pending_cases(spark: SparkSession, tables: str) -> DataFrame:
    """Return the cases still pending after an interrupted scoring pass."""
    answers, lines = read_tables(spark, tables, "baseline_answers", "checkpoint_lines")
    return resume.pending_cases(answers, checkpoint_log.read_entries(lines)).select(
        *CASE_KEY, "row_id", "question"
    )


def merge_scored(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Write and return one set of baseline scores per case, preferring checkpointed scores over new ones."""
    lines, measurements = read_tables(
        spark, tables, "checkpoint_lines", "metric_scores"
    )
    return Store(spark, output).write(
        "cases", resume.merge_scored(checkpoint_log.read_entries(lines), measurements)
    )


def score_upsert(
    spark: SparkSession, tables: str, output: str | None = None, batches: int = 3
) -> DataFrame:
    """Upsert all measurements into the current scores table in batches, and read the table back."""
    measurements = read_table(spark, tables, "metric_scores")
    return scores.upsert_scores(measurements, Store(spark, output), batches=batches)
