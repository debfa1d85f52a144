"""Build inference prompts, training chats and training texts."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from evalframe.functions import chat
from evalframe.functions.text import empty_if_null, strip
from evalframe.operators.joins import join_skewed_groups
from evalframe.operators.ordering import by_id, number_rows
from evalframe.operators.sampling import shuffle_rows
from evalframe.settings import CASE_KEY, SEED, TRAIN, VALIDATION

TUNING_SPLITS = (TRAIN, VALIDATION)


def answered_rows(qa_rows: DataFrame, *splits: str) -> DataFrame:
    """Return the rows in the given splits with a non-null question and answer, regardless of length."""
    rows = qa_rows.filter(F.col("split").isin(*splits)).filter(
        "question IS NOT NULL AND answer IS NOT NULL"
    )
    return rows.select("row_id", "dataset_id", "split", "question", "answer")


def unanswered_rows(qa_rows: DataFrame, *splits: str) -> DataFrame:
    """Return the rows in the given splits that ``answered_rows`` excludes, with a ``reason`` column."""
    rows = qa_rows.filter(F.col("split").isin(*splits)).filter(
        "question IS NULL OR answer IS NULL"
    )
    reason = F.when(F.col("question").isNull(), "no_question").otherwise("no_answer")
    return rows.select(
        "row_id", "dataset_id", "split", "question", "answer", reason.alias("reason")
    )


def with_template(df: DataFrame, templates: DataFrame, how: str = "inner") -> DataFrame:
    """Add the chat template markers for each row's model."""
    return join_skewed_groups(df, templates, ["model"], how)


def expand_by_run(df: DataFrame, runs: DataFrame) -> DataFrame:
    """Join to ``runs`` on ``dataset_id``, repeating each row for every run on its dataset."""
    return join_skewed_groups(df, runs, ["dataset_id"])


def build_prompts(cases: DataFrame, runs: DataFrame, templates: DataFrame) -> DataFrame:
    """Add each case's ``model`` and ``prompt``, and a ``status`` that explains null prompts."""
    run_templates = with_template(
        runs.select("run_id", "model", "system_prompt"), templates, "left"
    )
    status = (
        F.when(F.col("model").isNull(), "no_run")
        .when(F.col("user_marker").isNull(), "no_template")
        .when(F.col("question").isNull(), "no_question")
        .otherwise("ok")
    )
    return join_skewed_groups(cases, run_templates, ["run_id"], "left").select(
        *CASE_KEY,
        "question",
        "expected_answer",
        "model",
        status.alias("status"),
        chat.inference_prompt().alias("prompt"),
    )


def training_chats(runs: DataFrame, qa_rows: DataFrame) -> DataFrame:
    """Convert each run's train and validation rows to template-independent, two-message chats."""
    rows = expand_by_run(answered_rows(qa_rows, *TUNING_SPLITS), runs)
    return rows.select(
        "run_id", "row_id", "split", chat.training_messages().alias("messages")
    )


def render_texts(df: DataFrame, runs: DataFrame, templates: DataFrame) -> DataFrame:
    """Render each question and answer as a training ``text`` for every run whose model has a template."""
    expanded = expand_by_run(df, with_template(runs, templates))
    return expanded.select(
        "run_id", "row_id", "split", chat.training_text().alias("text")
    )


def with_training_order(qa_rows: DataFrame, seed: int = SEED) -> DataFrame:
    """Number rows per dataset and split: train rows in random order, validation rows by ``row_id``.

    All runs on a dataset share this order, so it is computed before the rows are expanded per run.
    """
    train = shuffle_rows(answered_rows(qa_rows, TRAIN), seed, ["dataset_id"])
    validation = answered_rows(qa_rows, VALIDATION)
    return train.unionByName(
        number_rows(validation, ["dataset_id"], by_id("row_id"), "row_position")
    )


def render_conversations(
    turns: DataFrame, template: chat.Template = chat.TURN
) -> DataFrame:
    """Render each chat that has a user message as one text for a model without a system role.

    System messages are prepended to the first user message and 'assistant' is mapped to 'model'. Rows are
    deduplicated, and those without a turn, a text or a known role are dropped. A chat's turns are collected into
    one row only because the output is a single value.
    """
    valid_turns = turns.dropna(subset=["turn", "text"]).filter(
        F.col("role").isin("system", chat.USER, "assistant", chat.MODEL)
    )
    chats = valid_turns.groupBy("conv_id").agg(
        F.sort_array(F.collect_set(F.struct("turn", "role", "text"))).alias("turns")
    )
    chat_parts = chats.filter(F.array_contains("turns.role", chat.USER)).select(
        "conv_id",
        F.filter("turns", lambda turn: turn["role"] == "system").alias("system"),
        F.filter("turns", lambda turn: turn["role"] != "system").alias("spoken"),
        *[F.lit(marker).alias(name) for name, marker in template._asdict().items()],
    )
    system_texts = F.transform(
        "system.text", lambda text: F.concat(strip(text), F.lit(chat.SYSTEM_SEPARATOR))
    )
    first_user_index = F.array_position("spoken.role", chat.USER).cast("int") - 1
    prefixes = F.array_append(
        F.array_repeat(F.lit(""), first_user_index), F.array_join(system_texts, "")
    )
    messages = F.zip_with(
        "spoken",
        prefixes,
        lambda turn, prefix: chat.message(
            F.when(turn["role"] == chat.USER, chat.USER).otherwise(chat.MODEL),
            F.concat(empty_if_null(prefix), strip(turn["text"])),
        ),
    )
    return chat_parts.select(
        "conv_id",
        F.size("spoken").cast("bigint").alias("n_messages"),
        chat.render(messages).alias("text"),
    )
