"""Trainer log analysis: best checkpoint selection and overfitting detection."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from evalframe.functions.numbers import finite
from evalframe.operators.joins import join_skewed_groups
from evalframe.operators.ordering import top_n_per_group
from evalframe.settings import CHECKPOINTS_TO_KEEP


def _last_logged_value(name: str) -> Column:
    """Aggregate a step's entries to the latest non-null value, since a restart may log the step again."""
    return F.max_by(name, F.when(F.col(name).isNotNull(), F.col("log_id"))).alias(name)


def get_checkpoints(log: DataFrame) -> DataFrame:
    """Return one row per run and evaluation step, with its latest ``eval_loss``."""
    return (
        log.filter(F.col("eval_loss").isNotNull())
        .groupBy("run_id", "step")
        .agg(_last_logged_value("eval_loss"))
    )


def _best_checkpoint_aggs() -> list[Column]:
    """Build aggregates for a run's best checkpoint: the lowest finite loss, with ties broken by earliest step."""
    best = F.min(F.when(finite("eval_loss").isNotNull(), F.struct("eval_loss", "step")))
    return [best["step"].alias("best_step"), best["eval_loss"].alias("best_eval_loss")]


def export_sort_key() -> Column:
    """Build a key that sorts the checkpoint to export first: the best one, or the last if no loss is finite."""
    loss, step = finite("eval_loss"), F.col("step")
    return F.struct(loss.isNull(), loss, F.when(loss.isNull(), -step).otherwise(step))


def get_best_losses(log: DataFrame) -> DataFrame:
    """Return ``n_checkpoints``, ``best_step`` and ``best_eval_loss`` per run.

    The last two are null if the run has no finite loss.
    """
    return (
        get_checkpoints(log)
        .groupBy("run_id")
        .agg(F.count("*").alias("n_checkpoints"), *_best_checkpoint_aggs())
    )


def select_best_checkpoints(
    log: DataFrame, max_checkpoints: int = CHECKPOINTS_TO_KEEP
) -> DataFrame:
    """Return each run's best checkpoint and up to ``max_checkpoints`` steps to retain: the best, then the latest."""
    latest = (
        top_n_per_group(
            get_checkpoints(log), ["run_id"], [F.desc("step")], max_checkpoints, "place"
        )
        .groupBy("run_id")
        .agg(F.sort_array(F.collect_list("step"), asc=False).alias("latest_steps"))
    )
    steps_by_priority = F.array_distinct(
        F.array_compact(F.array_prepend("latest_steps", F.col("best_step")))
    )
    retained_steps = F.sort_array(F.slice(steps_by_priority, 1, max_checkpoints))
    return (
        get_best_losses(log)
        .join(latest, "run_id")
        .withColumn("kept_steps", retained_steps)
        .drop("latest_steps")
    )


def tuning_progress(log: DataFrame) -> DataFrame:
    """Return each run's last checkpoint, divergence flag, best checkpoint and checkpoint count since the best."""
    checkpoints = get_checkpoints(log)
    runs = checkpoints.groupBy("run_id").agg(
        F.count("*").alias("n_checkpoints"),
        F.max("step").alias("last_step"),
        finite(F.max_by("eval_loss", "step")).isNull().alias("diverged"),
        *_best_checkpoint_aggs(),
    )
    after_best = (F.col("step") > F.col("best_step")).cast("int")
    return (
        join_skewed_groups(checkpoints, runs, ["run_id"])
        .groupBy(*runs.columns)
        .agg(F.sum(after_best).alias("n_since_best"))
    )


def overfit_runs(log: DataFrame) -> DataFrame:
    """Flag runs whose validation loss increased after their best step while their training loss decreased.

    Only steps where both losses are finite are considered.
    """
    step_losses = log.groupBy("run_id", "step").agg(
        _last_logged_value("loss"), _last_logged_value("eval_loss")
    )
    finite_losses = step_losses.filter(
        finite("loss").isNotNull() & finite("eval_loss").isNotNull()
    )
    best_and_final = finite_losses.groupBy("run_id").agg(
        F.count("*").alias("n_points"),
        F.min(F.struct("eval_loss", "step", "loss")).alias("best"),
        F.max(F.struct("step", "eval_loss", "loss")).alias("final"),
    )
    return best_and_final.selectExpr(
        "run_id",
        "n_points",
        "best.step AS best_step",
        "final.step AS last_step",
        "final.eval_loss - best.eval_loss AS eval_loss_rise",
        "best.loss - final.loss AS train_loss_fall",
        "final.eval_loss - final.loss AS final_gap",
    ).withColumn("overfit", F.expr("eval_loss_rise > 0 AND train_loss_fall > 0"))
