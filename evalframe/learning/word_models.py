"""Word-count models used as proxies for a fine-tuned language model. They are trained on answers only."""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from evalframe.functions.numbers import floor_div
from evalframe.functions.text import empty_if_null, words
from evalframe.operators.joins import join_skewed_groups
from evalframe.operators.ordering import by_position, top_n_per_group, with_prefix_sums
from evalframe.operators.prompts import answered_rows
from evalframe.operators.sampling import shuffle_rows
from evalframe.operators.trainer_log import export_sort_key
from evalframe.settings import CHECKPOINT_INTERVAL, SEED, TRAIN, VALIDATION
from evalframe.sources.scratch import materialise


class FrequencyFit(NamedTuple):
    """Validation ``losses`` per checkpoint, plus each dataset's best checkpoint and its word counts."""

    losses: DataFrame
    best_steps: DataFrame
    word_counts: DataFrame


def learn_common_words(
    training_rows: DataFrame, runs: DataFrame, size: int = 5
) -> DataFrame:
    """Build each run's ``adapter`` from the ``size`` words that appear in the most answers in its dataset."""
    doc_frequencies = (
        training_rows.select(
            "dataset_id", F.explode(F.array_distinct(words("answer"))).alias("word")
        )
        .groupBy("dataset_id", "word")
        .count()
    )
    top_words = (
        top_n_per_group(
            doc_frequencies, ["dataset_id"], [F.desc("count"), "word"], size, "place"
        )
        .groupBy("dataset_id")
        .agg(
            F.array_join(
                F.sort_array(F.collect_list(F.struct("place", "word")))["word"], " "
            ).alias("words")
        )
    )
    return join_skewed_groups(runs, top_words, ["dataset_id"], "left").select(
        "run_id", empty_if_null("words").alias("adapter")
    )


def fit_word_frequencies(
    qa_rows: DataFrame, rows_per_step: int = 16, seed: int = SEED
) -> FrequencyFit:
    """Train an add-one smoothed unigram model per dataset on shuffled batches, validating at every checkpoint.

    With counts c, their total T and vocabulary size V, the loss is ln(T + V) minus the mean of ln(c + 1)
    over the validation words. That mean changes only when a word's count does, so all checkpoint losses
    come from cumulative sums. This avoids a sequential loop and a cross join of checkpoints with the vocabulary.
    """
    counts = materialise(_counts_per_checkpoint(qa_rows, rows_per_step, seed))
    validation_counts = (
        answered_rows(qa_rows, VALIDATION)
        .select("dataset_id", F.explode(words("answer")).alias("word"))
        .groupBy("dataset_id", "word")
        .agg(F.count("*").alias("in_validation"))
    )
    word_keys = ["dataset_id", "word"]
    checkpoint_order = by_position("checkpoint")
    cumulative_counts = with_prefix_sums(
        counts, word_keys, checkpoint_order, {"before": F.col("count")}
    )
    increments = materialise(
        join_skewed_groups(cumulative_counts, validation_counts, word_keys, "left")
        .groupBy("dataset_id", "checkpoint")
        .agg(
            F.max("step").alias("step"),
            F.sum("count").alias("new_occurrences"),
            F.expr("count_if(before = 0 AND count > 0) AS new_words"),
            F.expr(
                "coalesce(sum(in_validation * log1p(count / (before + 1))), 0) AS new_evidence"
            ),
        )
    )
    dataset_stats = (
        increments.groupBy("dataset_id")
        .agg((F.sum("new_words") + 1).alias("vocabulary_size"))
        .join(
            validation_counts.groupBy("dataset_id").agg(
                F.sum("in_validation").alias("n_validation")
            ),
            "dataset_id",
            "left",
        )
    )
    sum_columns = {
        "occurrences": F.col("new_occurrences"),
        "evidence": F.col("new_evidence"),
    }
    losses = materialise(
        join_skewed_groups(
            with_prefix_sums(increments, ["dataset_id"], checkpoint_order, sum_columns),
            dataset_stats,
            ["dataset_id"],
        )
        .withColumn("train_words", F.expr("occurrences + new_occurrences"))
        .selectExpr(
            "dataset_id",
            "step",
            "train_words",
            "vocabulary_size",
            "ln(train_words + vocabulary_size) - (evidence + new_evidence) / n_validation AS eval_loss",
        )
    )
    best_steps = losses.groupBy("dataset_id").agg(
        F.min_by(F.struct("*"), export_sort_key()).alias("best")
    )
    best_steps = best_steps.select("best.*")
    word_counts = (
        join_skewed_groups(
            counts,
            best_steps.selectExpr("dataset_id", "step AS best_step"),
            ["dataset_id"],
        )
        .filter("step <= best_step AND count > 0")
        .groupBy(*word_keys)
        .agg(F.sum("count").alias("count"))
    )
    return FrequencyFit(losses.drop("vocabulary_size"), best_steps, word_counts)


def _counts_per_checkpoint(
    qa_rows: DataFrame, rows_per_step: int, seed: int
) -> DataFrame:
    """Count word occurrences per checkpoint interval. Answers with no words produce '' with a count of 0."""
    train_rows = shuffle_rows(answered_rows(qa_rows, TRAIN), seed, ["dataset_id"])
    return (
        train_rows.select(
            "dataset_id",
            floor_div("row_position", rows_per_step * CHECKPOINT_INTERVAL).alias(
                "checkpoint"
            ),
            (floor_div("row_position", rows_per_step) + 1).alias("step"),
            F.explode_outer(words("answer")).alias("occurrence"),
        )
        .groupBy("dataset_id", "checkpoint", empty_if_null("occurrence").alias("word"))
        .agg(F.count("occurrence").alias("count"), F.max("step").alias("step"))
    )
