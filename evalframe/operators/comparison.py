"""Compare a run's evaluation scores before and after fine-tuning."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from evalframe.functions.grading import latest_score, zero_if_null, verdict
from evalframe.functions.numbers import snapped_delta, fraction_where, snap_to_zero
from evalframe.operators.joins import join_skewed_groups
from evalframe.operators.scores import (
    current_scores,
    matches_stage_and_metric,
    valid_scores,
)
from evalframe.settings import BASE, CASE_KEY, CORRECTNESS, PASS_THRESHOLD, POST, STAGES

STAT_COLUMNS = ["base_avg", "post_avg", "base_pass_rate", "post_pass_rate"]
DELTA_COLUMNS = ["avg_score_change", "relative_change_percent", "pass_rate_change"]


def _filter_compared_stages(
    measurements: DataFrame, metric: str | None = None
) -> DataFrame:
    return measurements.filter(
        F.col("stage").isin(*STAGES) & matches_stage_and_metric(metric=metric)
    )


def _score_at(stage: str) -> Column:
    return F.when(F.col("stage") == stage, F.col("score"))


def stage_aggregates(threshold: float) -> list[Column]:
    """Return aggregate expressions for each stage's score count, mean and pass rate, ignoring null scores."""
    stage_scores = {stage: _score_at(stage) for stage in STAGES}
    return [
        *[F.count(stage_scores[stage]).alias(f"n_{stage}") for stage in STAGES],
        *[F.avg(stage_scores[stage]).alias(f"{stage}_avg") for stage in STAGES],
        *[
            fraction_where(stage_scores[stage] >= threshold).alias(f"{stage}_pass_rate")
            for stage in STAGES
        ],
    ]


def compare_scores(
    measurements: DataFrame, threshold: float = PASS_THRESHOLD
) -> DataFrame:
    """Compute both stages' statistics per run and metric. A stage without scores has a null mean and pass rate.

    ``rubric_mismatch`` flags scores from different rubrics, where the rubric change confounds the effect of tuning.
    """
    rubric_digest = F.when(F.col("rubric").isNotNull(), F.xxhash64("rubric"))
    scores = valid_scores(
        _filter_compared_stages(measurements).withColumn("rubric", rubric_digest)
    )
    mismatch = ~F.min("rubric").eqNullSafe(F.max("rubric"))
    return scores.groupBy("run_id", "metric").agg(
        *stage_aggregates(threshold), mismatch.alias("rubric_mismatch")
    )


def compare_summaries(summaries: DataFrame, key: str = "run_id") -> DataFrame:
    """Pivot summary rows into the means and pass rates of ``compare_scores``, treating nulls in a row as 0."""

    def stage_stat(stage: str, name: str) -> Column:
        return F.max(F.when(F.col("stage") == stage, zero_if_null(name)))

    return summaries.groupBy(key, "metric").agg(
        *[stage_stat(stage, "avg_score").alias(f"{stage}_avg") for stage in STAGES],
        *[
            stage_stat(stage, "pass_rate").alias(f"{stage}_pass_rate")
            for stage in STAGES
        ],
    )


def metric_deltas(comparison: DataFrame) -> DataFrame:
    """Compute deltas for each metric scored after tuning. A missing baseline is treated as 0."""
    percent_change = F.when(
        F.col("base_avg") > 0, F.col("avg_score_change") / F.col("base_avg") * 100
    )
    return (
        comparison.filter(F.col("post_avg").isNotNull())
        .withColumn("has_baseline", F.col("base_avg").isNotNull())
        .withColumns(
            {name: zero_if_null(name) for name in ("base_avg", "base_pass_rate")}
        )
        .withColumn("avg_score_change", snapped_delta("base_avg", "post_avg"))
        .withColumn("relative_change_percent", zero_if_null(percent_change))
        .withColumn(
            "pass_rate_change", snapped_delta("base_pass_rate", "post_pass_rate")
        )
    )


def baseline_only(comparison: DataFrame, key: str = "run_id") -> DataFrame:
    """Return the metrics with no post-tuning scores, which ``metric_deltas`` excludes."""
    return comparison.filter(F.col("post_avg").isNull()).select(
        key, "metric", "base_avg", "base_pass_rate"
    )


def correctness_gain() -> Column:
    """Return an aggregate that extracts the change in mean correctness from a run's deltas, or null if missing."""
    return F.max(F.when(F.col("metric") == CORRECTNESS, F.col("avg_score_change")))


def with_verdict(deltas: DataFrame, key: str = "run_id") -> DataFrame:
    """Add the run's verdict to each metric delta. Runs have few metrics, so window partitions stay small."""
    gains = deltas.withColumn("gain", correctness_gain().over(Window.partitionBy(key)))
    return gains.withColumn("verdict", verdict("gain")).drop("gain")


def mean_correctness(measurements: DataFrame) -> DataFrame:
    """Compute each stage's correctness score count and mean for every run measured on correctness."""
    scores = current_scores(_filter_compared_stages(measurements, CORRECTNESS))
    stats = scores.groupBy("run_id").agg(*stage_aggregates(PASS_THRESHOLD))
    return stats.select("run_id", "n_base", "n_post", "base_avg", "post_avg")


def run_verdicts(means: DataFrame) -> DataFrame:
    """Add the verdict to the output of ``mean_correctness``. A missing baseline is treated as 0."""
    gains = means.withColumn("gain", F.col("post_avg") - zero_if_null("base_avg"))
    return gains.withColumn("verdict", verdict("gain")).drop("gain")


def category_deltas(
    cases: DataFrame,
    qa_rows: DataFrame,
    measurements: DataFrame,
    threshold: float = PASS_THRESHOLD,
) -> DataFrame:
    """Compare correctness before and after tuning per run and question category."""
    scored_cases = valid_scores(
        _filter_compared_stages(measurements, CORRECTNESS)
    ).join(cases.select(*CASE_KEY, "row_id"), CASE_KEY)
    return (
        join_skewed_groups(
            scored_cases, qa_rows.select("row_id", "category"), ["row_id"], "left"
        )
        .groupBy("run_id", F.coalesce("category", F.lit("unknown")).alias("category"))
        .agg(*stage_aggregates(threshold))
        .withColumn("avg_score_change", snapped_delta("base_avg", "post_avg"))
    )


def score_pairs(measurements: DataFrame, metric: str | None = None) -> DataFrame:
    """Return the ``base`` and ``post`` scores and their ``change`` for each case and metric that has both."""
    return (
        _filter_compared_stages(measurements, metric)
        .groupBy(*CASE_KEY, "metric")
        .agg(
            *[
                latest_score(matches_stage_and_metric(stage)).alias(stage)
                for stage in STAGES
            ]
        )
        .withColumn("change", F.col(POST) - F.col(BASE))
        .filter(F.col("change").isNotNull())
    )


def paired_deltas(
    measurements: DataFrame, threshold: float = PASS_THRESHOLD
) -> DataFrame:
    """Compute paired-difference statistics per run and metric. Pairing by case controls for question difficulty."""
    base, post = F.col(BASE), F.col(POST)
    return (
        score_pairs(measurements)
        .groupBy("run_id", "metric")
        .agg(
            F.count("*").alias("n_pairs"),
            F.count_if(post > base).alias("n_better"),
            F.count_if(post < base).alias("n_worse"),
            F.count_if(post == base).alias("n_equal"),
            F.count_if((base < threshold) & (post >= threshold)).alias(
                "n_newly_passing"
            ),
            F.count_if((base >= threshold) & (post < threshold)).alias(
                "n_newly_failing"
            ),
            snap_to_zero(F.avg("change")).alias("mean_change"),
            snap_to_zero(F.stddev_samp("change") / F.sqrt(F.count("*"))).alias(
                "std_error"
            ),
        )
    )


def threshold_sweep(
    measurements: DataFrame, threshold_pcts: Sequence[int] = (50, 60, 70, 80, 90)
) -> DataFrame:
    """Compute both pass rates and their delta per run, metric and threshold in a single pass."""
    rates = [
        F.struct(
            F.lit(percent).alias("threshold_pct"),
            zero_if_null(fraction_where(_score_at(BASE) >= percent / 100)).alias(
                "base_pass_rate"
            ),
            fraction_where(_score_at(POST) >= percent / 100).alias("post_pass_rate"),
        )
        for percent in threshold_pcts
    ]
    return (
        valid_scores(_filter_compared_stages(measurements))
        .groupBy("run_id", "metric")
        .agg(F.array(*rates).alias("rates"))
        .select("run_id", "metric", F.inline("rates"))
        .filter(F.col("post_pass_rate").isNotNull())
        .withColumn(
            "pass_rate_change", snapped_delta("base_pass_rate", "post_pass_rate")
        )
    )
