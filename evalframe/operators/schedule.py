"""Training schedules computed before fine-tuning starts: steps, row assignments and learning rates."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from evalframe.functions.numbers import floor_div, ceil_div
from evalframe.operators.joins import join_skewed_groups
from evalframe.operators.prompts import answered_rows, expand_by_run
from evalframe.operators.sampling import shuffle_rows
from evalframe.settings import CHECKPOINT_INTERVAL, SEED, TRAIN, WARMUP_PERCENT

_STEPS_PER_BLOCK = 65_536


def plan_steps(runs: DataFrame, qa_rows: DataFrame) -> DataFrame:
    """Add ``n_train``, ``effective_batch``, ``total_steps``, ``warmup_steps`` and ``n_checkpoints`` to each run.

    ``saves_nothing`` flags a run that ends before its first checkpoint. A run whose epochs or batch
    sizes are below 1 can't train, so all of these columns except ``n_train`` are null.
    """
    train_counts = (
        answered_rows(qa_rows, TRAIN)
        .groupBy("dataset_id")
        .agg(F.count("*").alias("n_train"))
    )
    can_train = F.least("epochs", "batch_size", "grad_accumulation") >= 1
    effective_batch = F.when(
        can_train, F.col("batch_size").cast("bigint") * F.col("grad_accumulation")
    )
    return (
        join_skewed_groups(runs, train_counts, ["dataset_id"], "left")
        .withColumns(
            {
                "n_train": F.coalesce("n_train", F.lit(0)),
                "effective_batch": effective_batch,
            }
        )
        .withColumn(
            "total_steps",
            ceil_div(F.col("n_train") * F.col("epochs"), F.col("effective_batch")),
        )
        .withColumn(
            "warmup_steps", ceil_div(F.col("total_steps") * WARMUP_PERCENT, 100)
        )
        .withColumn("n_checkpoints", floor_div("total_steps", CHECKPOINT_INTERVAL))
        .withColumn("saves_nothing", F.col("n_checkpoints") == 0)
    )


def assign_training_steps(rows: DataFrame) -> DataFrame:
    """Repeat training rows for each ``epoch`` and assign each to a ``micro_batch`` and ``step``.

    The input must include ``row_position`` and the run columns from ``plan_steps``. Every epoch uses the
    same row order, and batches can span epoch boundaries.
    """
    return (
        rows.filter("total_steps > 0")
        .withColumn("epoch", F.explode(F.sequence(F.lit(0), F.col("epochs") - 1)))
        .withColumn("row_position", F.expr("epoch * n_train + row_position"))
        .withColumn("micro_batch", F.expr("row_position div batch_size"))
        .withColumn("step", F.expr("micro_batch div grad_accumulation + 1"))
    )


def training_manifest(
    runs: DataFrame, qa_rows: DataFrame, seed: int = SEED
) -> DataFrame:
    """Return the micro-batch and optimizer step of each training row, per run and epoch."""
    shuffled = shuffle_rows(
        answered_rows(qa_rows, TRAIN).select("dataset_id", "row_id"),
        seed,
        ["dataset_id"],
    )
    assignments = assign_training_steps(
        expand_by_run(shuffled, plan_steps(runs, qa_rows))
    )
    return assignments.select(
        "run_id",
        "epoch",
        "row_id",
        "row_position",
        "micro_batch",
        "step",
        *_step_flags(),
    )


def _step_flags() -> list[Column]:
    return [
        (F.col("step") <= F.col("warmup_steps")).alias("is_warmup"),
        (F.col("step") % CHECKPOINT_INTERVAL == 0).alias("is_checkpoint"),
    ]


def step_learning_rates(planned_runs: DataFrame) -> DataFrame:
    """Return the learning rate at every step of the runs from ``plan_steps``.

    The schedule is a linear warmup from 0 followed by cosine decay.
    """
    block_end = F.least(F.col("first_step") + (_STEPS_PER_BLOCK - 1), "total_steps")
    steps = (
        planned_runs.filter("total_steps > 0")
        .withColumn(
            "first_step",
            F.explode(F.sequence(F.lit(1), "total_steps", F.lit(_STEPS_PER_BLOCK))),
        )
        .repartition("run_id", "first_step")
        .withColumn("step", F.explode(F.sequence("first_step", block_end)))
    )
    completed_steps = F.col("step") - 1
    warmup_steps = F.col("warmup_steps")
    decay = (
        1
        + F.cos(
            F.pi()
            * (completed_steps - warmup_steps)
            / (F.col("total_steps") - warmup_steps)
        )
    ) / 2
    rate = F.col("learning_rate") * F.when(
        completed_steps < warmup_steps, completed_steps / warmup_steps
    ).otherwise(decay)
    return steps.select("run_id", "step", rate.alias("learning_rate"), *_step_flags())
