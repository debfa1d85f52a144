"""Queries on fine-tuning schedules and losses."""

from pyspark.sql import DataFrame, SparkSession

from evalframe.learning.word_models import fit_word_frequencies
from evalframe.operators import schedule, trainer_log
from evalframe.sources.store import Store
from evalframe.sources.tables import read_table, read_tables


def training_steps(spark: SparkSession, tables: str) -> DataFrame:
    """Count each run's optimizer steps, warmup steps and checkpoints, and flag runs too short to checkpoint."""
    return schedule.plan_steps(
        *read_tables(spark, tables, "eval_runs", "qa_rows")
    ).select(
        "run_id",
        "n_train",
        "effective_batch",
        "total_steps",
        "warmup_steps",
        "n_checkpoints",
        "saves_nothing",
    )


def training_manifest(spark: SparkSession, tables: str) -> DataFrame:
    """Map each training row to its micro-batch and optimizer step for every run and epoch."""
    return schedule.training_manifest(
        *read_tables(spark, tables, "eval_runs", "qa_rows")
    )


def learning_rate_schedule(spark: SparkSession, tables: str) -> DataFrame:
    """Compute the learning rate per run and optimizer step, for comparison with the loss curve."""
    return schedule.step_learning_rates(
        schedule.plan_steps(*read_tables(spark, tables, "eval_runs", "qa_rows"))
    )


def best_checkpoint(spark: SparkSession, tables: str) -> DataFrame:
    """Select each run's checkpoint with the lowest validation loss, and the three checkpoints to retain."""
    return trainer_log.select_best_checkpoints(read_table(spark, tables, "trainer_log"))


def overfit_runs(spark: SparkSession, tables: str) -> DataFrame:
    """Flag runs whose validation loss increased while training loss kept decreasing."""
    return trainer_log.overfit_runs(read_table(spark, tables, "trainer_log"))


def response_model_training(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Train a word-frequency model per dataset, save each best model and return the validation losses."""
    fit = fit_word_frequencies(read_table(spark, tables, "qa_rows"))
    Store(spark, output).write_all(
        {"best_steps": fit.best_steps, "word_counts": fit.word_counts}
    )
    return fit.losses
