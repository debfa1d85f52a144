"""Build the full post-tuning report for every run in a sweep from recorded answers and scores.

Writes these Parquet tables to the store; read them with ``read_report``:

- ``runs``: one overview row per run
- ``cases``: baseline and tuned answers side by side, with their scores and cluster
- ``summaries``: per-metric aggregates for both stages
- ``cluster_counts``, ``inspected_cases``, ``best_cases`` and ``worst_cases``
- ``delta_reports``: one nested report per run
- ``quarantined_answers`` and ``quarantined_scores``: rows with no matching case
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from evalframe.functions.grading import CLUSTERS, FLAT
from evalframe.operators import comparison, reports
from evalframe.operators.cases import align_answers, find_unmatched_rows
from evalframe.operators.joins import join_skewed_groups
from evalframe.operators.scores import current_scores, summarise
from evalframe.operators.triage import attach_scores
from evalframe.settings import SCORE_KEY, ReportSettings
from evalframe.sources.scratch import materialise
from evalframe.sources.store import Store, commit_number


def run(
    baseline: DataFrame,
    tuned: DataFrame,
    measurements: DataFrame,
    store: Store,
    settings: ReportSettings = ReportSettings(),
) -> DataFrame:
    """Write reports for the given runs and return their overview. Only these runs' earlier reports are superseded."""
    scores = materialise(
        current_scores(measurements.select(*SCORE_KEY, "score_id", "score"))
    )
    summaries = summarise(scores, ["run_id", "stage", "metric"], settings.threshold)
    deltas = comparison.metric_deltas(comparison.compare_summaries(summaries))
    with store.commit() as commit:
        scored_answers = attach_scores(
            align_answers(baseline, tuned, "left"), scores, settings.threshold
        )
        cases = commit.write("cases", scored_answers)
        tables = {
            "runs": _build_overview(cases, scores, settings),
            "summaries": summaries,
            "delta_reports": reports.delta_documents(
                cases.select("run_id").distinct(), deltas
            ),
            "quarantined_answers": find_unmatched_rows(tuned, cases).distinct(),
            "quarantined_scores": find_unmatched_rows(measurements, cases).distinct(),
            **reports.case_reports(cases, settings),
        }
        return commit.write_all(tables)["runs"]


def _build_overview(
    cases: DataFrame, scores: DataFrame, settings: ReportSettings
) -> DataFrame:
    correctness = F.col("correctness")
    counts = cases.groupBy("run_id").agg(
        F.count("*").alias("n_cases"),
        F.count("finetuned_answer").alias("n_answered"),
        *[
            F.count_if(F.col("cluster") == name).alias(f"n_{name.lower()}")
            for name in CLUSTERS
        ],
        F.min_by(
            "idx",
            F.when(correctness >= settings.best_from, F.struct(-correctness, "idx")),
        ).alias("best_idx"),
        F.min_by("idx", F.struct(correctness, "idx")).alias("worst_idx"),
    )
    verdicts = comparison.run_verdicts(comparison.mean_correctness(scores)).selectExpr(
        "run_id",
        "base_avg AS base_correctness",
        "post_avg AS post_correctness",
        "verdict",
    )
    return counts.join(verdicts, "run_id", "left").fillna({"verdict": FLAT})


def read_report(store: Store, table: str) -> DataFrame:
    """Read a report table, keeping only the rows from each run's latest commit."""
    rows, runs = [
        store.read_log(name).withColumn("_commit", commit_number())
        for name in (table, "runs")
    ]
    run_commits = rows.select("run_id", "_commit").union(
        runs.select("run_id", "_commit")
    )
    latest_commits = run_commits.groupBy("run_id").agg(
        F.max("_commit").alias("_commit")
    )
    return join_skewed_groups(
        rows, latest_commits, ["run_id", "_commit"], "left_semi"
    ).drop("_commit")
