"""Input table schemas and readers. Each table is ``<folder>/<name>.parquet``, a single file or a folder of files."""

from pyspark.sql import DataFrame, SparkSession

SCHEMAS = {
    "qa_rows": (
        "row_id bigint, dataset_id bigint, split string, category string, "
        "question string, input string, query string, prompt string, instruction string, "
        "answer string, expected_answer string, output string, response string, completion string, "
        "context string, retrieval_context array<string>, reference string, passage string, "
        "background string"
    ),
    "eval_runs": (
        "run_id bigint, dataset_id bigint, model string, judge string, system_prompt string, "
        "lora_r int, lora_alpha int, epochs int, batch_size int, grad_accumulation int, "
        "learning_rate double, weight_decay double, started_at timestamp"
    ),
    "chat_templates": "model string, user_marker string, model_marker string, end_marker string",
    "baseline_answers": (
        "run_id bigint, idx bigint, row_id bigint, question string, expected_answer string, "
        "generated_answer string, context string, context_list array<string>"
    ),
    "tuned_answers": "run_id bigint, idx bigint, finetuned_answer string, generated_at timestamp",
    "metric_scores": (
        "score_id bigint, run_id bigint, stage string, idx bigint, metric string, score double, "
        "error string, rubric string, scored_at timestamp"
    ),
    "checkpoint_lines": "line_id bigint, run_id bigint, line string",
    "judge_calls": (
        "call_id bigint, attempt int, run_id bigint, stage string, idx bigint, metric string, "
        "judge string, ts timestamp, reply_schema string, prompt string, reply string, "
        "total_tokens bigint, error string"
    ),
    "trainer_log": (
        "log_id bigint, run_id bigint, step bigint, loss double, eval_loss double, logged_at timestamp"
    ),
    "train_texts": (
        "text_id bigint, export_id bigint, model string, system_prompt string, question string, text string"
    ),
    "archive_files": "archive_id bigint, file_name string, content string",
    "base_weights": "model string, token bigint, next_token bigint, weight double",
    "conversations": "conv_id bigint, turn bigint, role string, text string",
}


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read an input table with its declared schema. Columns missing from the files are null."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{folder}/{name}.parquet")


def read_tables(spark: SparkSession, folder: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, folder, name) for name in names]


def stream_table(
    spark: SparkSession, folder: str, name: str, max_bytes_per_trigger: int = 2**33
) -> DataFrame:
    """Read an input table as a file stream with a bounded micro-batch size."""
    # A file stream requires a folder or a glob pattern; using a glob also supports single-file tables.
    pattern = f"{folder}/{{{name}.parquet}}"
    reader = spark.readStream.schema(SCHEMAS[name]).option(
        "maxBytesPerTrigger", max_bytes_per_trigger
    )
    # By default a file stream skips files that are a week older than its newest one.
    return reader.option("maxFileAge", "36500d").parquet(pattern)
