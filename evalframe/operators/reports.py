"""Build nested report documents and case lists for reviewing a run.

A document contains only run-level statistics. Cases are stored in a separate table because a run may
have too many to fit in one row.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from evalframe.functions.grading import (
    FIGURE_PLACES,
    FLAT,
    PERCENT_PLACES,
    score_aggregates,
    verdict,
)
from evalframe.functions.numbers import round_exact
from evalframe.operators import triage
from evalframe.operators.comparison import correctness_gain
from evalframe.settings import PASS_THRESHOLD, ReportSettings


def with_sample_count(runs: DataFrame, cases: DataFrame) -> DataFrame:
    """Add ``n_samples``, the number of cases in each run."""
    counts = cases.groupBy("run_id").agg(F.count("*").alias("n_samples"))
    return runs.join(counts, "run_id", "left").fillna({"n_samples": 0})


def compute_run_stats(
    results: DataFrame, threshold: float = PASS_THRESHOLD
) -> DataFrame:
    """Compute each run's ``n_failed`` and ``metrics``, an array of per-metric statistics sorted by name.

    ``results`` has one row per case, with a ``scores`` array and a ``failed`` flag. Failed cases have no scores.
    """
    # inline_outer keeps an unscored case as one row with a null metric, so one pass counts scores and failures.
    per_metric = (
        results.select("run_id", "failed", F.inline_outer("scores"))
        .groupBy("run_id", "metric")
        .agg(*score_aggregates(threshold), F.count_if("failed").alias("n_failed"))
    )
    stats = F.when(F.col("n") > 0, F.struct("metric", "avg_score", "pass_rate", "n"))
    return per_metric.groupBy("run_id").agg(
        F.sum("n_failed").alias("n_failed"),
        F.sort_array(F.collect_list(stats)).alias("metrics"),
    )


def run_summaries(
    runs: DataFrame, results: DataFrame, threshold: float = PASS_THRESHOLD
) -> DataFrame:
    """Add ``threshold`` and the ``compute_run_stats`` columns to every run, including unscored runs."""
    return runs.join(compute_run_stats(results, threshold), "run_id", "left").select(
        *runs.columns,
        F.coalesce("n_failed", F.lit(0)).alias("n_failed"),
        F.lit(float(threshold)).alias("threshold"),
        F.coalesce("metrics", F.array()).alias("metrics"),
    )


def summary_documents(summaries: DataFrame, rounded: bool = False) -> DataFrame:
    """Convert each summary's metrics to a map keyed by name. Leave them unrounded if a downstream stage reads them."""

    def build_stats(metric: Column) -> Column:
        stats = {name: metric[name] for name in ("avg_score", "pass_rate")}
        if rounded:
            stats = {
                name: round_exact(value, FIGURE_PLACES) for name, value in stats.items()
            }
        return F.struct(
            *[value.alias(name) for name, value in stats.items()],
            metric["n"].alias("n"),
        )

    return summaries.withColumn(
        "metrics",
        F.map_from_arrays("metrics.metric", F.transform("metrics", build_stats)),
    )


def summary_rows(documents: DataFrame) -> DataFrame:
    """Flatten summary documents to one row per metric."""
    exploded = documents.select("*", F.explode("metrics").alias("metric", "figures"))
    return exploded.select("*", "figures.*").drop("metrics", "figures")


def delta_reports(deltas: DataFrame, key: str = "run_id") -> DataFrame:
    """Return one row per run with per-metric statistics before and after tuning, rounded deltas and a verdict."""
    metric = F.struct(
        "metric",
        F.expr(
            "struct(base_avg AS avg_score, base_pass_rate AS pass_rate) AS baseline"
        ),
        F.expr(
            "struct(post_avg AS avg_score, post_pass_rate AS pass_rate) AS fine_tuned"
        ),
        F.struct(
            round_exact("avg_score_change", FIGURE_PLACES).alias("avg_score_change"),
            round_exact("relative_change_percent", PERCENT_PLACES).alias(
                "relative_change_percent"
            ),
            round_exact("pass_rate_change", FIGURE_PLACES).alias("pass_rate_change"),
        ).alias("delta"),
    )
    reports = deltas.groupBy(key).agg(
        F.sort_array(F.collect_list(metric)).alias("metrics"),
        correctness_gain().alias("gain"),
    )
    return reports.select(key, "metrics", verdict("gain").alias("verdict"))


def delta_documents(
    runs: DataFrame, deltas: DataFrame, key: str = "run_id"
) -> DataFrame:
    """Build a delta report for every run, including unscored runs, with metrics keyed by name."""
    reports = runs.select(key).join(delta_reports(deltas, key), key, "left")
    metrics = F.coalesce("metrics", F.array())
    metric_map = F.map_from_arrays(
        metrics["metric"], F.transform(metrics, lambda item: item.dropFields("metric"))
    )
    return reports.withColumn("metrics", metric_map).fillna({"verdict": FLAT})


def case_reports(triaged: DataFrame, settings: ReportSettings) -> dict[str, DataFrame]:
    """Return a tuned model's cluster counts and its inspected, best and worst cases, keyed by table name."""
    inspected = triaged.filter(F.col("cluster") == settings.inspected_cluster)
    tables = {
        "inspected_cases": triage.cluster_heads(inspected, settings.inspected_cases),
        "best_cases": triage.best_cases(
            triaged, settings.ranked_cases, settings.best_from
        ),
        "worst_cases": triage.worst_cases(triaged, settings.ranked_cases),
    }
    sorted_tables = {
        name: cases.sortWithinPartitions("run_id", "place")
        for name, cases in tables.items()
    }
    return {"cluster_counts": triage.cluster_counts(triaged), **sorted_tables}
