"""Deduplicate logged measurements into current scores and summarise them.

A metric may be measured on a case more than once. The measurement with the highest ``score_id`` is used,
even if it failed. A null or non-finite score is treated as missing and excluded from means and pass rates.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from evalframe.functions.grading import score_aggregates, score_list
from evalframe.functions.numbers import finite
from evalframe.functions.text import preview
from evalframe.operators.batches import split_batches
from evalframe.operators.joins import join_skewed_groups
from evalframe.settings import PASS_THRESHOLD, SCORE_KEY
from evalframe.sources.keyed_table import KeyedTable
from evalframe.sources.store import Store
from evalframe.sources.versions import table_version

_METRIC_KEY = ["run_id", "stage", "metric"]
_SCORE_TABLE_SCHEMA = (
    "run_id bigint, stage string, idx bigint, metric string, "
    "score_id bigint, score double, error string, scored_at timestamp"
)


def matches_stage_and_metric(
    stage: str | None = None, metric: str | None = None
) -> Column:
    """Build a filter condition on stage, metric or both."""
    condition = F.lit(True)
    for name, value in (("stage", stage), ("metric", metric)):
        if value is not None:
            condition &= F.col(name) == value
    return condition


def current_scores(measurements: DataFrame) -> DataFrame:
    """Return the latest measurement per case, stage and metric, with non-finite scores set to null."""
    value_columns = [name for name in measurements.columns if name not in SCORE_KEY]
    # One aggregate per column lets Spark prune unused columns, especially text, before the shuffle.
    latest = measurements.groupBy(*SCORE_KEY).agg(
        *[F.max_by(name, "score_id").alias(name) for name in value_columns]
    )
    return latest.withColumn("score", finite("score"))


def valid_scores(measurements: DataFrame) -> DataFrame:
    """Return the current scores, excluding missing ones."""
    return current_scores(measurements).filter(F.col("score").isNotNull())


def summarise(
    scores: DataFrame, group_columns: Sequence[str], threshold: float = PASS_THRESHOLD
) -> DataFrame:
    """Compute ``n``, ``avg_score`` and ``pass_rate`` for each group with a non-null score."""
    return (
        scores.filter(F.col("score").isNotNull())
        .groupBy(*group_columns)
        .agg(*score_aggregates(threshold))
    )


def metric_summary(
    measurements: DataFrame, threshold: float = PASS_THRESHOLD
) -> DataFrame:
    """Compute the mean score and pass rate per run, stage and metric."""
    return summarise(current_scores(measurements), _METRIC_KEY, threshold)


def case_results(measurements: DataFrame) -> DataFrame:
    """Return one row per measured case and stage, with its ``scores``, ``failed_metrics`` and first error.

    A missing score counts as a failure only if it has an error. A case is marked ``failed`` if it has
    at least one failure and no valid score.
    """
    failed_metric = F.when(
        F.col("score").isNull() & F.col("error").isNotNull(), F.col("metric")
    )
    return (
        current_scores(measurements.withColumn("error", preview("error")))
        .groupBy("run_id", "stage", "idx")
        .agg(
            score_list().alias("scores"),
            F.sort_array(F.collect_list(failed_metric)).alias("failed_metrics"),
            F.min_by("error", failed_metric).alias("error_preview"),
        )
        .withColumn("failed", F.expr("size(scores) = 0 AND size(failed_metrics) > 0"))
    )


def failed_cases(measurements: DataFrame) -> DataFrame:
    """Return cases with a failed measurement, labelled 'failed' if they have no score and 'partial' otherwise."""
    return (
        case_results(measurements)
        .filter("size(failed_metrics) > 0")
        .selectExpr(
            "run_id",
            "stage",
            "idx",
            "if(failed, 'failed', 'partial') AS kind",
            "bigint(size(scores)) AS n_scored",
            "failed_metrics",
            "error_preview",
        )
    )


def score_pages(measurements: DataFrame) -> DataFrame:
    """Collect scores per run, stage and metric in case order, in pages of at most 65,536 cases."""
    return (
        valid_scores(measurements)
        .groupBy(*_METRIC_KEY, F.shiftright("idx", 16).alias("page"))
        .agg(F.sort_array(F.collect_list(F.struct("idx", "score"))).alias("scores"))
    )


def score_lists(measurements: DataFrame) -> DataFrame:
    """Concatenate the pages from ``score_pages`` into one list, for consumers that read scores by position.

    ``first_shift`` is the first position that doesn't match its score's ``idx``. A list has to fit in one row,
    so runs with more than about ten million cases must be read in pages.
    """
    pages = F.sort_array(F.collect_list(F.struct("page", "scores")))
    flattened = (
        score_pages(measurements)
        .groupBy(*_METRIC_KEY)
        .agg(F.flatten(pages["scores"]).alias("scores"))
    )
    mismatch_flags = F.transform(
        "scores", lambda item, position: item["idx"] != position
    )
    return flattened.select(
        *_METRIC_KEY,
        F.size("scores").cast("bigint").alias("n"),
        "scores",
        (F.nullif(F.array_position(mismatch_flags, True), F.lit(0)) - 1).alias(
            "first_shift"
        ),
    )


def score_quantiles(runs: DataFrame, measurements: DataFrame) -> DataFrame:
    """Compute the exact score range and approximate quantiles per judge, stage and metric across all runs."""
    quantiles = F.percentile_approx("score", [0.1, 0.5, 0.9], accuracy=1000)
    return (
        join_skewed_groups(
            valid_scores(measurements), runs.select("run_id", "judge"), ["run_id"]
        )
        .groupBy("judge", "stage", "metric")
        .agg(
            F.count("*").alias("n"),
            F.min("score").alias("min_score"),
            *[
                quantiles[index].alias(name)
                for index, name in enumerate(["p10", "p50", "p90"])
            ],
            F.max("score").alias("max_score"),
        )
    )


def score_table(store: Store) -> KeyedTable:
    """Return the persisted table of current scores."""
    return KeyedTable(
        store, _SCORE_TABLE_SCHEMA, SCORE_KEY, precedence=F.col("score_id")
    )


def upsert_scores(
    measurements: DataFrame,
    store: Store,
    delivery_id: str | None = None,
    batches: int = 1,
) -> DataFrame:
    """Upsert new, duplicate or late-arriving measurements into the score table and return its contents.

    ``delivery_id`` identifies these measurements and defaults to their content hash. Each batch is committed
    separately, so retrying an interrupted call resumes from the first uncommitted batch.
    """
    table = score_table(store)
    updates = measurements.select(
        *SCORE_KEY, "score_id", finite("score").alias("score"), "error", "scored_at"
    )
    delivery_id = delivery_id or table_version(updates)
    for batch_number, batch in enumerate(
        split_batches(updates, ["score_id"], batches), start=1
    ):
        table.upsert(batch, f"{delivery_id}-{batch_number}-of-{batches}")
    return table.read()
