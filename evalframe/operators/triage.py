"""Assign cases to failure clusters and select cases for manual review.

Unlike in means and pass rates, a missing score is treated as 0 here, so that no case is excluded.
"""

import itertools

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from evalframe.functions.grading import CLUSTERS, cluster, latest_score, zero_if_null
from evalframe.operators.cases import align_answers
from evalframe.operators.joins import join_skewed_groups
from evalframe.operators.ordering import by_id, top_n_per_group, number_rows
from evalframe.operators.scores import matches_stage_and_metric, valid_scores
from evalframe.settings import (
    ANSWER_METRICS,
    CASE_KEY,
    CORRECTNESS,
    PASS_THRESHOLD,
    POST,
    RELEVANCY,
    SCORE_KEY,
    STAGES,
    ReportSettings,
)
from evalframe.sources.scratch import materialise

_SCORE_COLUMNS = {"relevancy": RELEVANCY, "correctness": CORRECTNESS}
_TEXT_COLUMNS = ["question", "expected_answer", "baseline_answer", "finetuned_answer"]


def with_cluster(cases: DataFrame, threshold: float = PASS_THRESHOLD) -> DataFrame:
    """Set missing ``relevancy`` and ``correctness`` to 0 and add the ``cluster`` column."""
    filled = cases.withColumns({name: zero_if_null(name) for name in _SCORE_COLUMNS})
    return filled.withColumn("cluster", cluster("relevancy", "correctness", threshold))


def get_post_scores(measurements: DataFrame) -> DataFrame:
    """Return the current ``relevancy`` and ``correctness`` of each case measured after tuning."""
    return (
        measurements.filter(matches_stage_and_metric(POST))
        .groupBy(*CASE_KEY)
        .agg(
            *[
                latest_score(matches_stage_and_metric(metric=metric)).alias(name)
                for name, metric in _SCORE_COLUMNS.items()
            ]
        )
    )


def attach_scores(
    cases: DataFrame, measurements: DataFrame, threshold: float = PASS_THRESHOLD
) -> DataFrame:
    """Add each case's post-tuning ``relevancy``, ``correctness`` and ``cluster``."""
    return with_cluster(
        cases.join(get_post_scores(measurements), CASE_KEY, "left"), threshold
    )


def cluster_counts(triaged: DataFrame) -> DataFrame:
    """Count each run's cases in each of the three clusters, including empty clusters."""
    counts = [
        F.struct(
            F.lit(name).alias("cluster"),
            F.count_if(F.col("cluster") == name).alias("n_cases"),
        )
        for name in CLUSTERS
    ]
    return (
        triaged.groupBy("run_id")
        .agg(F.array(*counts).alias("counts"))
        .select("run_id", F.inline("counts"))
    )


def with_cluster_size(triaged: DataFrame) -> DataFrame:
    sizes = triaged.groupBy("run_id", "cluster").agg(F.count("*").alias("cluster_size"))
    return join_skewed_groups(triaged, sizes, ["run_id", "cluster"])


def misplaced_cases(
    cases: DataFrame, measurements: DataFrame, threshold: float = PASS_THRESHOLD
) -> DataFrame:
    """Return the cases whose cluster changes when scores are joined by list position instead of by key.

    In a list without placeholders, one failed measurement shifts every later score by one position. The result
    identifies the unreliable rows in a report built that way. Both lists hold a run's cases in ``idx`` order,
    so neither gaps in ``idx`` nor orphaned scores cause a shift.
    """
    cases = cases.select(*CASE_KEY)
    scores = valid_scores(measurements.filter(matches_stage_and_metric(POST))).join(
        cases, CASE_KEY, "left_semi"
    )
    materialised = materialise(scores.select(*SCORE_KEY, "score_id", "score"))
    numbered_scores = number_rows(
        materialised, ["run_id", "metric"], by_id("idx"), "position"
    ).withColumn("idx", F.col("position"))
    numbered_cases = number_rows(cases, ["run_id"], by_id("idx"), "position")
    by_position = attach_scores(
        numbered_cases.selectExpr("run_id", "position AS idx", "idx AS own_idx"),
        numbered_scores,
        threshold,
    )
    positional_clusters = by_position.selectExpr(
        "run_id", "own_idx AS idx", "cluster AS cluster_by_position"
    )
    compared = attach_scores(positional_clusters, measurements, threshold).select(
        *CASE_KEY, "cluster", "cluster_by_position"
    )
    return compared.filter("cluster != cluster_by_position")


def cluster_heads(
    triaged: DataFrame, size: int = ReportSettings.inspected_cases
) -> DataFrame:
    """Return the first ``size`` cases per run and cluster, for manual review."""
    first_cases = top_n_per_group(
        triaged, ["run_id", "cluster"], ["idx"], size, "place"
    )
    return first_cases.select(
        "run_id", "cluster", "place", *_display_columns(first_cases)
    )


def best_cases(
    triaged: DataFrame,
    size: int = ReportSettings.ranked_cases,
    best_from: float = ReportSettings.best_from,
) -> DataFrame:
    """Return each run's top cases by correctness, out of the ``n_qualified`` that score at least ``best_from``."""
    qualified = triaged.filter(F.col("correctness") >= best_from)
    return _rank_cases(qualified, -F.col("correctness"), size, "n_qualified")


def worst_cases(
    triaged: DataFrame, size: int = ReportSettings.ranked_cases
) -> DataFrame:
    """Return each run's bottom cases by correctness, with its total case count as ``n_cases``."""
    return _rank_cases(triaged, F.col("correctness"), size, "n_cases")


def _rank_cases(
    cases: DataFrame, rank_by: Column, size: int, count_column: str
) -> DataFrame:
    counts = cases.groupBy("run_id").agg(F.count("*").alias(count_column))
    ranked = top_n_per_group(cases, ["run_id"], [rank_by, "idx"], size, "place")
    return ranked.join(counts, "run_id").select(
        "run_id", "place", *_display_columns(ranked), count_column
    )


def _display_columns(cases: DataFrame) -> list[str]:
    return [
        "idx",
        *[name for name in _TEXT_COLUMNS if name in cases.columns],
        *_SCORE_COLUMNS,
    ]


def with_texts(selected: DataFrame, baseline: DataFrame, tuned: DataFrame) -> DataFrame:
    """Insert the question and answer columns after ``idx`` for cases selected by key and score only.

    The selection is materialised first, so Spark knows it is small and can avoid shuffling the other cases' texts.
    """
    selected = materialise(selected)
    texts = align_answers(
        baseline.join(selected, CASE_KEY, "left_semi"),
        tuned.join(selected, CASE_KEY, "left_semi"),
    )
    insert_at = selected.columns.index("idx") + 1
    return selected.join(texts, CASE_KEY).select(
        *selected.columns[:insert_at], *_TEXT_COLUMNS, *selected.columns[insert_at:]
    )


def cluster_transitions(
    cases: DataFrame, measurements: DataFrame, threshold: float = PASS_THRESHOLD
) -> DataFrame:
    """Return the transition matrix from baseline to post-tuning clusters, as nine rows per run."""

    def get_stage_cluster(stage: str) -> Column:
        relevancy, correctness = [
            zero_if_null(latest_score(matches_stage_and_metric(stage, metric)))
            for metric in ANSWER_METRICS
        ]
        return cluster(relevancy, correctness, threshold).alias(stage)

    def aggregate_transition(base_cluster: str, post_cluster: str) -> Column:
        n_cases = F.count_if(
            (F.col("base") == base_cluster) & (F.col("post") == post_cluster)
        )
        return F.struct(
            F.lit(base_cluster).alias("base_cluster"),
            F.lit(post_cluster).alias("post_cluster"),
            n_cases.alias("n_cases"),
            (n_cases / F.count("*")).alias("case_share"),
        )

    answer_measurements = measurements.filter(F.col("metric").isin(*ANSWER_METRICS))
    clusters = answer_measurements.groupBy(*CASE_KEY).agg(
        *map(get_stage_cluster, STAGES)
    )
    default_cluster = cluster(F.lit(0.0), F.lit(0.0), threshold)
    return (
        cases.join(clusters, CASE_KEY, "left")
        .withColumns({stage: F.coalesce(stage, default_cluster) for stage in STAGES})
        .groupBy("run_id")
        .agg(
            F.array(
                *itertools.starmap(
                    aggregate_transition, itertools.product(CLUSTERS, repeat=2)
                )
            ).alias("moves")
        )
        .select("run_id", F.inline("moves"))
    )
