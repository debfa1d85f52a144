"""Queries that compare each run's results before and after tuning."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from evalframe.learning.bootstrap import gain_intervals
from evalframe.operators import cases, comparison, reports, triage
from evalframe.sources.store import Store
from evalframe.sources.tables import read_table, read_tables


def metric_delta(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Compare each run's metrics before and after tuning. Writes the ``figures`` and ``baseline_only`` tables."""
    compared = comparison.compare_scores(read_table(spark, tables, "metric_scores"))
    with Store(spark, output).commit() as commit:
        compared = commit.write("figures", compared)
        commit.write("baseline_only", comparison.baseline_only(compared))
    return comparison.metric_deltas(compared).select(
        "run_id",
        "metric",
        *comparison.STAT_COLUMNS,
        *comparison.DELTA_COLUMNS,
        "has_baseline",
        "rubric_mismatch"
    )


def verdict(spark: SparkSession, tables: str) -> DataFrame:
    """Return each run's mean correctness before and after tuning, with a verdict based on the gain."""
    return comparison.run_verdicts(
        comparison.mean_correctness(read_table(spark, tables, "metric_scores"))
    )


def delta_report(spark: SparkSession, tables: str) -> DataFrame:
    """Build one nested report per run, with per-metric statistics, rounded deltas and the verdict."""
    deltas = comparison.metric_deltas(
        comparison.compare_scores(read_table(spark, tables, "metric_scores"))
    )
    # Deltas often fall exactly on a rounding midpoint. Pre-round so that summation order can't change the result.
    return reports.delta_reports(
        deltas.withColumns(
            {name: F.round(name, 10) for name in comparison.DELTA_COLUMNS}
        )
    )


def category_delta(spark: SparkSession, tables: str) -> DataFrame:
    """Compute the change in correctness after tuning, per run and question category."""
    return comparison.category_deltas(
        *read_tables(spark, tables, "baseline_answers", "qa_rows", "metric_scores")
    )


def paired_delta(spark: SparkSession, tables: str) -> DataFrame:
    """Summarise paired per-case deltas: gains, regressions and the mean change with its standard error."""
    return comparison.paired_deltas(read_table(spark, tables, "metric_scores"))


def delta_bootstrap(spark: SparkSession, tables: str) -> DataFrame:
    """Compute a 95% bootstrap confidence interval for each run's correctness gain, to assess its significance."""
    return gain_intervals(read_table(spark, tables, "metric_scores"))


def threshold_sweep(spark: SparkSession, tables: str) -> DataFrame:
    """Compute each run's pass rates and their deltas across a range of pass thresholds."""
    return comparison.threshold_sweep(read_table(spark, tables, "metric_scores"))


def cluster_transitions(spark: SparkSession, tables: str) -> DataFrame:
    """Count each run's case transitions from baseline to post-tuning failure clusters."""
    return triage.cluster_transitions(
        *read_tables(spark, tables, "baseline_answers", "metric_scores")
    )


def answer_drift(spark: SparkSession, tables: str) -> DataFrame:
    """Report whether each run's answers changed, grew longer or became empty after tuning."""
    return cases.answer_drift(
        cases.align_answers(
            *read_tables(spark, tables, "baseline_answers", "tuned_answers")
        )
    )
