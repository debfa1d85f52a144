"""Audits of training texts: chat template, response spans, prompt format and length."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from evalframe.functions import chat
from evalframe.functions.numbers import running_sums
from evalframe.functions.text import (
    common_prefix_length,
    estimated_tokens,
    strip,
    estimate_tokens_from_length,
)
from evalframe.operators.joins import join_skewed_groups
from evalframe.operators.prompts import (
    TUNING_SPLITS,
    answered_rows,
    expand_by_run,
    with_template,
)
from evalframe.settings import HELD_OUT, SEQUENCE_LIMIT


def detect_templates(texts: DataFrame) -> DataFrame:
    """Detect each text's template family and markers, and check the family against its export's first text.

    A trainer takes its markers from the first text, so a text from a different family is masked incorrectly.
    """
    family = chat.by_detected_template("text", lambda template: template.family)
    detected = texts.select(
        "text_id",
        "export_id",
        F.coalesce(family, F.lit("unknown")).alias("family"),
        chat.by_detected_template("text", lambda template: template.user_marker).alias(
            "instruction_marker"
        ),
        chat.by_detected_template("text", lambda template: template.model_marker).alias(
            "response_marker"
        ),
    )
    exports = detected.groupBy("export_id").agg(
        F.min_by("family", "text_id").alias("export_family")
    )
    return join_skewed_groups(detected, exports, ["export_id"]).withColumn(
        "agrees", F.expr("family = export_family")
    )


def response_spans(texts: DataFrame) -> DataFrame:
    """Return one row per span that contributes to the loss. Texts with an unknown template produce no rows.

    A span starts after a response marker and ends before the next instruction marker or at the end of the text.
    """
    exchanges = chat.by_detected_template(
        "text",
        lambda template: chat.split_exchanges("text", F.lit(template.user_marker)),
    )
    split_texts = texts.select(
        "text_id",
        exchanges.alias("parts"),
        chat.by_detected_template(
            "text", lambda template: F.lit(len(template.user_marker))
        ).alias("gap"),
        chat.by_detected_template("text", lambda template: template.model_marker).alias(
            "model_marker"
        ),
    )

    def build_span(exchange: Column, next_start: Column) -> Column:
        return F.struct(
            chat.extract_response(exchange, "model_marker").alias("text"),
            (next_start - F.col("gap")).alias("end"),
        )

    next_starts = running_sums(
        F.transform("parts", lambda exchange: F.length(exchange) + F.col("gap"))
    )
    spans = F.filter(
        F.zip_with("parts", next_starts, build_span),
        lambda span: span["text"].isNotNull(),
    )
    return split_texts.select(
        "text_id", F.posexplode(spans).alias("span_no", "span")
    ).selectExpr(
        "text_id",
        "span_no",
        "span.end - length(span.text) AS span_start",
        "length(span.text) AS span_length",
        "span.text AS span_text",
    )


def format_mismatches(texts: DataFrame, templates: DataFrame) -> DataFrame:
    """Return the texts that don't start with the inference prompt for the same question."""
    with_prompts = with_template(texts, templates, "left").withColumn(
        "prompt", chat.inference_prompt()
    )
    prefix_mismatch = ~F.col("text").startswith(F.col("prompt"))
    reason = (
        F.when(F.col("user_marker").isNull(), "no_template")
        .when(F.col("question").isNull(), "no_question")
        .when(F.col("text").isNull(), "no_text")
        .when(prefix_mismatch, "differs")
    )
    return with_prompts.filter(reason.isNotNull()).select(
        "text_id",
        "export_id",
        reason.alias("reason"),
        F.when(prefix_mismatch, common_prefix_length("text", "prompt")).alias(
            "common_length"
        ),
    )


def length_audit(
    runs: DataFrame,
    templates: DataFrame,
    qa_rows: DataFrame,
    limit: int = SEQUENCE_LIMIT,
) -> DataFrame:
    """Count the texts over the sequence limit and the tokens that would be truncated, per run and split.

    For held-out rows, only the prompt is counted. Texts are not rendered: a run adds the same number of
    characters to every row, so it is joined to its dataset's length histogram instead of the individual rows.
    """
    has_answer = F.col("split") != HELD_OUT
    lengths = answered_rows(qa_rows, *TUNING_SPLITS, HELD_OUT).select(
        "dataset_id",
        "split",
        F.length(strip("question")).alias("question_length"),
        F.when(has_answer, F.length(strip("answer")))
        .otherwise(0)
        .alias("answer_length"),
    )
    histogram = (
        lengths.selectExpr(
            "dataset_id",
            "split",
            "stack(2, false, question_length, true, question_length + answer_length) AS (whole, length)",
        )
        .groupBy("dataset_id", "split", "whole", "length")
        .count()
    )
    run_overheads = with_template(
        runs.withColumn("question", F.lit("")), templates
    ).select(
        "run_id",
        "dataset_id",
        F.length(chat.inference_prompt()).alias("prompt_frame"),
        F.length("end_marker").alias("answer_frame"),
    )
    is_full_text = F.col("whole")
    template_overhead = F.col("prompt_frame") + F.when(
        is_full_text & has_answer, F.col("answer_frame")
    ).otherwise(0)
    tokens = estimate_tokens_from_length(F.col("length") + template_overhead)

    def weighted_sum_if(condition: Column, value: Column | int = 1) -> Column:
        return F.sum(F.when(condition, F.col("count") * value).otherwise(0))

    exceeds_limit = tokens > limit
    return (
        expand_by_run(histogram, run_overheads)
        .groupBy("run_id", "split")
        .agg(
            weighted_sum_if(is_full_text).alias("n_rows"),
            weighted_sum_if(is_full_text & exceeds_limit).alias("n_over"),
            (
                weighted_sum_if(is_full_text & exceeds_limit)
                / weighted_sum_if(is_full_text)
            ).alias("share_over"),
            weighted_sum_if(~is_full_text & exceeds_limit).alias("n_prompt_over"),
            F.max(tokens).alias("max_tokens"),
            weighted_sum_if(is_full_text & exceeds_limit, tokens - limit).alias(
                "tokens_lost"
            ),
        )
    )


def length_quantiles(texts: DataFrame) -> DataFrame:
    """Compute approximate token length quantiles and exact counts of texts over common limits, per model."""
    tokens = F.col("tokens")
    quantiles = F.percentile_approx(tokens, [0.5, 0.95, 0.99], accuracy=10_000)
    return (
        texts.filter(F.col("text").isNotNull())
        .select("model", estimated_tokens("text").alias("tokens"))
        .groupBy("model")
        .agg(
            F.count("*").alias("n_texts"),
            *[
                quantiles[index].alias(name)
                for index, name in enumerate(["p50", "p95", "p99"])
            ],
            F.max(tokens).alias("max_tokens"),
            *[
                F.count_if(tokens > limit).alias(f"n_over_{limit}")
                for limit in (512, 1024)
            ],
        )
    )
