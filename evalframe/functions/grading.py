"""Grading rules that derive summary statistics, clusters and verdicts from scores."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from evalframe.functions import ColumnOrName, to_column
from evalframe.functions.numbers import finite, round_exact, fraction_where
from evalframe.settings import ANSWER_METRICS, CONTEXT_COVERAGE_PERCENT, CONTEXT_METRICS

CLUSTERS = ("A", "B", "C")

# Verdict labels and the minimum gain in mean correctness that each requires.
SIGNIFICANT = "SIGNIFICANT IMPROVEMENT"
SIGNIFICANT_FROM = 0.15
MODERATE = "MODERATE IMPROVEMENT"
MODERATE_FROM = 0.05
FLAT = "MARGINAL / FLAT"

# Decimal places for values in reports and checkpoint entries.
FIGURE_PLACES = 4
PERCENT_PLACES = 2
ENTRY_PLACES = 3


def zero_if_null(score: ColumnOrName) -> Column:
    return F.coalesce(score, F.lit(0.0))


def has_enough_context(n_covered: ColumnOrName, n_rows: ColumnOrName) -> Column:
    """Check whether enough rows have context for the context metrics to be representative."""
    return to_column(n_covered) * 100 >= to_column(n_rows) * CONTEXT_COVERAGE_PERCENT


def metrics_for(uses_context: ColumnOrName) -> Column:
    """Return the names of the metrics to compute, in order."""
    all_metrics = F.lit([*ANSWER_METRICS, *CONTEXT_METRICS])
    return F.when(to_column(uses_context), all_metrics).otherwise(
        F.lit(list(ANSWER_METRICS))
    )


def latest_score(condition: Column) -> Column:
    """Aggregate function: return the latest score matching ``condition``, or null if that measurement failed."""
    return finite(F.max_by("score", F.when(condition, F.col("score_id"))))


def score_aggregates(threshold: float) -> list[Column]:
    """Return the ``n``, ``avg_score`` and ``pass_rate`` aggregates over ``score``, ignoring nulls."""
    return [
        F.count("score").alias("n"),
        F.avg("score").alias("avg_score"),
        fraction_where(F.col("score") >= threshold).alias("pass_rate"),
    ]


def score_list() -> Column:
    """Aggregate function: collect a case's non-null scores as (metric, score) structs, sorted by metric."""
    return F.sort_array(
        F.collect_list(F.when(F.col("score").isNotNull(), F.struct("metric", "score")))
    )


def cluster(
    relevancy: ColumnOrName, correctness: ColumnOrName, threshold: float
) -> Column:
    """Assign a cluster: 'A' (relevant and correct), 'B' (relevant but incorrect) or 'C' (not relevant)."""
    return (
        F.when(to_column(relevancy) < threshold, "C")
        .when(to_column(correctness) < threshold, "B")
        .otherwise("A")
    )


def verdict(gain: ColumnOrName) -> Column:
    """Map a gain in mean correctness to a verdict. Negative and null gains count as flat."""
    rounded_gain = round_exact(gain, FIGURE_PLACES)
    return (
        F.when(rounded_gain >= SIGNIFICANT_FROM, SIGNIFICANT)
        .when(rounded_gain >= MODERATE_FROM, MODERATE)
        .otherwise(FLAT)
    )
