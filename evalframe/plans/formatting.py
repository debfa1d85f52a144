"""Queries that build prompts and training texts, and audit existing training texts."""

from pyspark.sql import DataFrame, SparkSession

from evalframe.operators import prompts, text_audits
from evalframe.sources.store import Store
from evalframe.sources.tables import read_table, read_tables


def build_prompt(spark: SparkSession, tables: str) -> DataFrame:
    """Return each case's inference prompt, or a status explaining why it couldn't be built."""
    case_prompts = prompts.build_prompts(
        *read_tables(spark, tables, "baseline_answers", "eval_runs", "chat_templates")
    )
    return case_prompts.select("run_id", "idx", "status", "prompt")


def to_messages(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Convert each run's tuning rows to two-message chats.

    Rows missing a question or an answer are written to ``quarantined_rows``.
    """
    runs, qa_rows = read_tables(spark, tables, "eval_runs", "qa_rows")
    Store(spark, output).write(
        "quarantined_rows", prompts.unanswered_rows(qa_rows, *prompts.TUNING_SPLITS)
    )
    return prompts.training_chats(runs, qa_rows)


def render_text(spark: SparkSession, tables: str) -> DataFrame:
    """Render each run's tuning rows as training texts, using its model's chat template."""
    qa_rows, runs, templates = read_tables(
        spark, tables, "qa_rows", "eval_runs", "chat_templates"
    )
    return prompts.render_texts(
        prompts.answered_rows(qa_rows, *prompts.TUNING_SPLITS), runs, templates
    )


def render_conversations(spark: SparkSession, tables: str) -> DataFrame:
    """Render chats of any length as training text for a model without a system role."""
    return prompts.render_conversations(read_table(spark, tables, "conversations"))


def detect_template(spark: SparkSession, tables: str) -> DataFrame:
    """Detect each training text's template family and check it against the first text in its export."""
    return text_audits.detect_templates(read_table(spark, tables, "train_texts"))


def response_spans(spark: SparkSession, tables: str) -> DataFrame:
    """Return the spans of each training text that contribute to the loss in response-only training."""
    return text_audits.response_spans(read_table(spark, tables, "train_texts"))


def format_mismatches(spark: SparkSession, tables: str) -> DataFrame:
    """Return the training texts that don't start with their inference prompt."""
    return text_audits.format_mismatches(
        *read_tables(spark, tables, "train_texts", "chat_templates")
    )


def length_audit(spark: SparkSession, tables: str) -> DataFrame:
    """Count the texts whose estimated length exceeds the sequence limit, per run and split."""
    return text_audits.length_audit(
        *read_tables(spark, tables, "eval_runs", "chat_templates", "qa_rows")
    )


def length_quantiles(spark: SparkSession, tables: str) -> DataFrame:
    """Summarise the distribution of training text lengths per model, to help choose a sequence limit."""
    return text_audits.length_quantiles(read_table(spark, tables, "train_texts"))
