"""Cross-run analysis: rankings, hyperparameter effects, hard questions and inter-judge agreement."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from evalframe.functions.numbers import snapped_delta, round_exact, weighted_mean
from evalframe.operators.comparison import mean_correctness
from evalframe.operators.joins import join_skewed_groups
from evalframe.operators.ordering import by_score, by_time, number_rows
from evalframe.operators.scores import matches_stage_and_metric, valid_scores
from evalframe.operators.trainer_log import get_best_losses
from evalframe.settings import BASE, CASE_KEY, CORRECTNESS, PASS_THRESHOLD, POST
from evalframe.sources.scratch import materialise

TRAINING_SETTINGS = (
    "lora_r",
    "lora_alpha",
    "epochs",
    "batch_size",
    "grad_accumulation",
    "learning_rate",
    "weight_decay",
)


def scored_questions(
    cases: DataFrame, measurements: DataFrame, stage: str
) -> DataFrame:
    """Join cases to their correctness ``score`` at the given stage, dropping unscored cases."""
    scores = valid_scores(
        measurements.filter(matches_stage_and_metric(stage, CORRECTNESS))
    )
    return cases.join(scores.select(*CASE_KEY, "score"), CASE_KEY)


def leaderboard(
    runs: DataFrame, measurements: DataFrame, trainer_log: DataFrame
) -> DataFrame:
    """Rank comparable runs (same dataset and judge) by post-tuning correctness."""
    scored = mean_correctness(measurements).filter("n_post > 0")
    # Round so that floating-point summation order can't break a tie.
    derived_columns = {
        "gain": snapped_delta("base_avg", "post_avg"),
        "rank_by": -round_exact("post_avg", 9),
    }
    run_scores = runs.select("run_id", "dataset_id", "judge", "model").join(
        scored.withColumns(derived_columns), "run_id"
    )
    ranked = number_rows(
        materialise(run_scores),
        ["dataset_id", "judge"],
        by_score(F.col("rank_by"), "run_id"),
        "ahead",
    )
    return ranked.join(get_best_losses(trainer_log), "run_id", "left").selectExpr(
        "run_id",
        "dataset_id",
        "judge",
        "model",
        "ahead + 1 AS place",
        "n_post",
        "post_avg",
        "gain",
        "best_eval_loss",
    )


def isolated_changes(runs: DataFrame, measurements: DataFrame) -> DataFrame:
    """Find consecutive runs that differ in exactly one training setting, with the change in correctness.

    Runs are ordered by start time within each dataset and model. A pair must share its judge and system prompt.
    """
    sweep_key = ["dataset_id", "model"]
    means = mean_correctness(
        measurements.filter(matches_stage_and_metric(POST))
    ).select("run_id", "post_avg")
    runs_with_defaults = runs.withColumn(
        "weight_decay", F.coalesce("weight_decay", F.lit(0.0))
    )
    numbered = number_rows(
        runs_with_defaults, sweep_key, by_time("started_at", "run_id"), "position"
    )
    run = F.struct("run_id", "judge", "system_prompt", "post_avg", *TRAINING_SETTINGS)
    # Each run belongs to two pairs: as the newer run at its own position and as the older run at the next.
    run_pairs = (
        numbered.join(means, "run_id", "left")
        .withColumn("is_older", F.explode(F.lit([False, True])))
        .groupBy(*sweep_key, F.col("position") + F.col("is_older").cast("int"))
        .agg(
            F.max(F.when(F.col("is_older"), run)).alias("old"),
            F.max(F.when(~F.col("is_older"), run)).alias("new"),
        )
        .filter("old.judge = new.judge AND old.system_prompt = new.system_prompt")
    )
    settings = [
        F.expr(
            f"struct('{name}' AS setting, double(old.{name}) AS old_value, double(new.{name}) AS new_value)"
        )
        for name in TRAINING_SETTINGS
    ]
    changed_settings = F.filter(
        F.array(*settings), lambda item: item["old_value"] != item["new_value"]
    )
    return run_pairs.filter(F.size(changed_settings) == 1).select(
        "new.run_id",
        F.col("old.run_id").alias("previous_run_id"),
        F.inline(changed_settings),
        F.col("old.post_avg").alias("previous_avg"),
        "new.post_avg",
        snapped_delta("old.post_avg", "new.post_avg").alias("effect"),
    )


def hard_questions(
    cases: DataFrame,
    measurements: DataFrame,
    qa_rows: DataFrame,
    threshold: float = PASS_THRESHOLD,
) -> DataFrame:
    """Return questions that were scored after tuning in at least two runs and never reached the pass threshold."""
    per_run = (
        scored_questions(cases, measurements, POST)
        .groupBy("row_id", "run_id")
        .agg(
            F.count("*").alias("n"),
            F.sum("score").alias("total"),
            F.max("score").alias("best"),
            F.min("idx").alias("idx"),
        )
    )
    failing_questions = (
        per_run.groupBy("row_id")
        .agg(
            F.count("*").alias("n_runs"),
            (F.sum("total") / F.sum("n")).alias("avg_score"),
            F.max("best").alias("best_score"),
            F.min("run_id").alias("run_id"),
            F.min_by("idx", "run_id").alias("idx"),
        )
        .filter((F.col("n_runs") >= 2) & (F.col("best_score") < threshold))
    )
    return (
        failing_questions.join(cases.select(*CASE_KEY, "question"), CASE_KEY)
        .join(qa_rows.select("row_id", "dataset_id", "category"), "row_id", "left")
        .select(
            "row_id",
            "dataset_id",
            "category",
            "question",
            "n_runs",
            "avg_score",
            "best_score",
        )
    )


def judge_agreement(
    runs: DataFrame,
    cases: DataFrame,
    measurements: DataFrame,
    threshold: float = PASS_THRESHOLD,
) -> DataFrame:
    """Compute pairwise agreement between judges' correctness ratings of identical baseline answers.

    Ratings are first deduplicated across runs to one per answer and judge, and answers with the same ratings
    are aggregated into one row with a count. Only judges are paired, never runs, and each pair is one output row.
    """
    answered = cases.filter(F.col("generated_answer").isNotNull()).select(
        *CASE_KEY,
        "row_id",
        F.unhex(F.sha2("generated_answer", 256)).alias("answer_digest"),
    )
    rating_set_counts = (
        join_skewed_groups(
            scored_questions(answered, measurements, BASE),
            runs.select("run_id", "judge"),
            ["run_id"],
        )
        .groupBy("row_id", "answer_digest", "judge")
        .agg(F.min_by("score", F.struct(*CASE_KEY)).alias("rating"))
        .groupBy("row_id", "answer_digest")
        .agg(F.sort_array(F.collect_list(F.struct("judge", "rating"))).alias("panel"))
        .filter("size(panel) > 1")
        .groupBy("panel")
        .count()
    )
    rating_a = F.col("a.rating")
    rating_b = F.col("b.rating")
    judges_agree = (rating_a >= threshold) == (rating_b >= threshold)
    return (
        rating_set_counts.selectExpr("count", "panel", "posexplode(panel) AS (seat, a)")
        .selectExpr("count", "a", "explode(slice(panel, seat + 2, size(panel))) AS b")
        .groupBy(F.col("a.judge").alias("judge_a"), F.col("b.judge").alias("judge_b"))
        .agg(
            F.sum("count").alias("n_items"),
            weighted_mean(rating_a, "count").alias("avg_a"),
            weighted_mean(rating_b, "count").alias("avg_b"),
            weighted_mean(F.abs(rating_a - rating_b), "count").alias("mean_abs_diff"),
            weighted_mean(judges_agree.cast("int"), "count").alias("pass_agreement"),
        )
    )
