"""Streaming per-run aggregates over logs in which a later row may supersede an earlier one.

Streaming aggregations don't support retractions. Instead, each batch is upserted into a table of current rows,
the affected blocks are re-aggregated with the batch operators, and the per-block partial aggregates are merged
for each affected run. The tables are stored in buckets of at most about ``bucket_rows`` rows, which split as they
fill. A batch reads only the affected buckets, plus one aggregate row per block of its runs, so the cost scales with
the batch rather than with the full history.
"""

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from evalframe.functions.numbers import finite, weighted_mean
from evalframe.operators import comparison, trainer_log, triage
from evalframe.operators.reports import compute_run_stats
from evalframe.operators.scores import matches_stage_and_metric
from evalframe.settings import CASE_KEY, CORRECTNESS, PASS_THRESHOLD, POST, STAGES
from evalframe.sources.checkpoint_log import parse_lines
from evalframe.sources.range_table import BUCKET_ROWS, RangeTable
from evalframe.sources.store import Store
from evalframe.streaming.live_table import PUBLISHED, LiveTable
from evalframe.streaming.touched import block_index

Operator = Callable[[DataFrame], DataFrame]


class _KeyedStream(NamedTuple):
    """A stream to deduplicate by ``key``, keeping the highest precedence. The key starts with run ID and position."""

    rows: DataFrame
    key: Sequence[str]
    precedence: Column


def _aggregate_per_run(
    stream: _KeyedStream,
    store: Store,
    bucket_rows: int,
    aggregate: Operator,
    merge: Operator,
    result_key: Sequence[str] = ("run_id",),
    present: Operator = lambda df: df,
    **settings: object,
) -> LiveTable:
    """Maintain per-run aggregates: ``aggregate`` computes partial aggregates per run, and ``merge`` combines them."""
    position_col = stream.key[1]

    def aggregate_blocks(df: DataFrame) -> DataFrame:
        rekeyed_df = df.withColumn(
            "run_id", F.struct("run_id", block_index(position_col))
        )
        return (
            aggregate(rekeyed_df)
            .withColumnRenamed("run_id", "unit")
            .select("unit.*", "*")
            .drop("unit")
        )

    def build_stats_table(
        folder: str, stats_df: DataFrame, key: Sequence[str]
    ) -> RangeTable:
        return RangeTable(
            store / folder,
            stats_df.schema.toDDL(),
            key,
            ["run_id"],
            bucket_rows=bucket_rows,
        )

    block_key = ["run_id", block_index(position_col)]
    current_table = RangeTable(
        store / "current",
        stream.rows.schema.toDDL(),
        stream.key,
        block_key,
        stream.precedence,
        bucket_rows,
    )
    empty_stats_df = aggregate_blocks(store.read_folders([], stream.rows.schema))
    blocks_table = build_stats_table("blocks", empty_stats_df, [*result_key, "block"])
    published_table = build_stats_table(PUBLISHED, merge(empty_stats_df), result_key)

    def apply_batch(batch_df: DataFrame, batch_name: str) -> None:
        current_table.upsert(batch_df, batch_name)
        blocks_table.upsert(aggregate_blocks(current_table.touched()), batch_name)
        published_table.upsert(merge(blocks_table.touched()), batch_name)

    return LiveTable(
        stream.rows,
        store,
        apply_batch,
        lambda: present(published_table.read()),
        settings,
    )


def live_summary(
    lines_df: DataFrame,
    store: Store,
    threshold: float = PASS_THRESHOLD,
    bucket_rows: int = BUCKET_ROWS,
) -> LiveTable:
    """Track each run's mean score and pass rate per metric from a stream of checkpoint log lines."""

    def aggregate(cases_df: DataFrame) -> DataFrame:
        return compute_run_stats(
            cases_df.withColumn("failed", F.size("scores") == 0), threshold
        )

    def merge(blocks_df: DataFrame) -> DataFrame:
        mean_exprs = [
            weighted_mean(name, "n").alias(name) for name in ("avg_score", "pass_rate")
        ]
        metric_stats = F.when(
            F.col("n") > 0, F.struct("metric", "n", "avg_score", "pass_rate")
        )
        # Keep a run's metrics in one row, so that the upsert removes a metric once no entry contains it.
        return (
            blocks_df.select("run_id", F.inline_outer("metrics"))
            .groupBy("run_id", "metric")
            .agg(F.sum("n").alias("n"), *mean_exprs)
            .groupBy("run_id")
            .agg(F.sort_array(F.collect_list(metric_stats)).alias("metrics"))
        )

    def explode_metrics(runs_df: DataFrame) -> DataFrame:
        return runs_df.select("run_id", F.inline("metrics"))

    entries_df = (
        parse_lines(lines_df)
        .filter(F.col("idx").isNotNull())
        .select(*CASE_KEY, "line_id", "scores")
    )
    stream = _KeyedStream(entries_df, CASE_KEY, precedence=F.bitwise_not("line_id"))
    return _aggregate_per_run(
        stream,
        store,
        bucket_rows,
        aggregate,
        merge,
        present=explode_metrics,
        threshold=threshold,
    )


def _build_score_stream(measurements_df: DataFrame) -> _KeyedStream:
    key = [*CASE_KEY, "stage", "metric"]
    return _KeyedStream(
        measurements_df.select(*key, "score_id", finite("score").alias("score")),
        key,
        F.col("score_id"),
    )


def live_cluster_counts(
    measurements_df: DataFrame,
    store: Store,
    threshold: float = PASS_THRESHOLD,
    bucket_rows: int = BUCKET_ROWS,
) -> LiveTable:
    """Count each run's cases per failure cluster from a stream of measurements."""
    key = ["run_id", "cluster"]

    def aggregate(scores_df: DataFrame) -> DataFrame:
        return triage.cluster_counts(
            triage.with_cluster(triage.get_post_scores(scores_df), threshold)
        )

    def merge(blocks_df: DataFrame) -> DataFrame:
        return blocks_df.groupBy(*key).agg(F.sum("n_cases").alias("n_cases"))

    stream = _build_score_stream(measurements_df.filter(matches_stage_and_metric(POST)))
    return _aggregate_per_run(
        stream, store, bucket_rows, aggregate, merge, key, threshold=threshold
    )


def live_verdicts(
    measurements_df: DataFrame, store: Store, bucket_rows: int = BUCKET_ROWS
) -> LiveTable:
    """Track each run's verdict and mean correctness at both stages from a stream of measurements."""

    def merge(blocks_df: DataFrame) -> DataFrame:
        means_df = blocks_df.groupBy("run_id").agg(
            *[F.sum(f"n_{stage}").alias(f"n_{stage}") for stage in STAGES],
            *[
                weighted_mean(f"{stage}_avg", f"n_{stage}").alias(f"{stage}_avg")
                for stage in STAGES
            ],
        )
        return comparison.run_verdicts(means_df)

    stream = _build_score_stream(
        measurements_df.filter(matches_stage_and_metric(metric=CORRECTNESS))
    )
    return _aggregate_per_run(
        stream, store, bucket_rows, comparison.mean_correctness, merge
    )


def live_tuning_progress(
    log_df: DataFrame, store: Store, bucket_rows: int = BUCKET_ROWS
) -> LiveTable:
    """Track each run's latest and best checkpoints from a stream of trainer log rows."""

    def merge(blocks_df: DataFrame) -> DataFrame:
        block_best = F.when(
            F.col("best_step").isNotNull(),
            F.struct("best_eval_loss", "best_step", "block"),
        )
        n_since_best = F.expr(
            "if(block = best.block, n_since_best, int(block > best.block) * n_checkpoints)"
        )
        return (
            blocks_df.withColumn(
                "best", F.min(block_best).over(Window.partitionBy("run_id"))
            )
            .groupBy("run_id")
            .agg(
                F.max("last_step").alias("last_step"),
                F.max_by("diverged", "last_step").alias("diverged"),
                F.min("best.best_step").alias("best_step"),
                F.min("best.best_eval_loss").alias("best_eval_loss"),
                F.sum(n_since_best).alias("n_since_best"),
            )
        )

    losses_df = log_df.filter(F.col("eval_loss").isNotNull()).select(
        "run_id", "step", "log_id", "eval_loss"
    )
    stream = _KeyedStream(losses_df, ["run_id", "step"], F.col("log_id"))
    return _aggregate_per_run(
        stream, store, bucket_rows, trainer_log.tuning_progress, merge
    )
