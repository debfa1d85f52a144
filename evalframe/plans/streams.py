"""Streaming queries. Each streams its input table, processes all available data and returns the stored result.

Rerunning with the same ``output`` processes only new files. With a trigger ``interval`` such as
'1 minute', the query keeps running instead.
"""

from pyspark.sql import DataFrame, SparkSession

from evalframe.models import JudgeLoader, stand_ins
from evalframe.sources.store import Store
from evalframe.sources.tables import read_table, stream_table
from evalframe.streaming import judge, runs


def stream_summary(
    spark: SparkSession,
    tables: str,
    output: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Update each run's metric means and pass rates as checkpoint log lines arrive."""
    lines = stream_table(spark, tables, "checkpoint_lines")
    return runs.live_summary(lines, Store(spark, output)).run(interval)


def stream_triage(
    spark: SparkSession,
    tables: str,
    output: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Update each run's failure cluster counts as new or revised post-tuning scores arrive."""
    measurements = stream_table(spark, tables, "metric_scores")
    return runs.live_cluster_counts(measurements, Store(spark, output)).run(interval)


def stream_verdict(
    spark: SparkSession,
    tables: str,
    output: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Update each run's correctness gain and verdict as scores arrive for both stages."""
    measurements = stream_table(spark, tables, "metric_scores")
    return runs.live_verdicts(measurements, Store(spark, output)).run(interval)


def stream_best_checkpoint(
    spark: SparkSession,
    tables: str,
    output: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Track the current best checkpoint of each active fine-tuning run."""
    log = stream_table(spark, tables, "trainer_log")
    return runs.live_tuning_progress(log, Store(spark, output)).run(interval)


def stream_usage(
    spark: SparkSession,
    tables: str,
    output: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Track each judge's calls and tokens in sliding one-minute windows, and flag windows over budget."""
    attempts = stream_table(spark, tables, "judge_calls")
    return judge.live_usage(attempts, Store(spark, output)).run(interval)


def stream_judge_debt(
    spark: SparkSession,
    tables: str,
    output: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Track each judge's carried-over token overage per minute, across all jobs that share the judge."""
    attempts = stream_table(spark, tables, "judge_calls")
    return judge.live_debt(attempts, Store(spark, output)).run(interval)


def stream_call_outcomes(
    spark: SparkSession,
    tables: str,
    output: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Track the state of each judge call, handling late and out-of-order attempts."""
    attempts = stream_table(spark, tables, "judge_calls")
    return judge.live_call_outcomes(attempts, Store(spark, output)).run(interval)


def stream_judge_replies(
    spark: SparkSession,
    tables: str,
    output: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Validate incoming replies, route them to the valid or quarantine table and count both."""
    attempts = stream_table(spark, tables, "judge_calls")
    return judge.live_reply_routing(attempts, Store(spark, output)).run(interval)


def stream_score_answers(
    spark: SparkSession,
    tables: str,
    output: str | None = None,
    interval: str | None = None,
    load_judge: JudgeLoader = stand_ins.recall_judge,
) -> DataFrame:
    """Score fine-tuned answers as they arrive, judging each case only once to avoid duplicate charges."""
    answers = stream_table(spark, tables, "tuned_answers")
    cases = read_table(spark, tables, "baseline_answers")
    return (
        judge.live_scores(answers, cases, Store(spark, output), load_judge)
        .run(interval)
        .drop("error")
    )
