"""Reconcile the aggregates reported in each archived baseline summary with its per-case scores.

Writes these Parquet tables to the store, overwriting them on a rerun:

- ``case_scores``: one row per archive, case and metric
- ``audit``: the recomputed and reported aggregates per archive and metric
- ``unreadable_files``, plus ``stray_files`` for folder input
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from evalframe.operators.scores import summarise
from evalframe.settings import PASS_THRESHOLD
from evalframe.sources import archives
from evalframe.sources.scratch import materialise
from evalframe.sources.store import Store

_KEY = ["archive_id", "metric"]
# Maximum rounding error: scores are stored to three decimal places, and aggregates to four.
_TOLERANCE = 0.00055


def run(
    files: DataFrame | str, store: Store, threshold: float = PASS_THRESHOLD
) -> DataFrame:
    """Audit an ``archive_files`` table or a folder and return the ``audit`` table.

    ``status`` is 'unstated' if a reported aggregate is missing. Otherwise it names the first mismatch ('count',
    'mean' or 'pass_rate'), or is 'ok' if there is none.
    """
    files, skipped_file_tables = archives.resolve_archive_files(store.spark, files)
    summaries = files.filter(F.col("file_name") == archives.BASE_SUMMARY_FILE)
    parsed = materialise(
        archives.parse_files(summaries, cases_of=[archives.BASE_SUMMARY_FILE])
    )
    reported_metrics = archives.extract_summary_metrics(parsed).selectExpr(
        *_KEY,
        "if(n_is_integer, n, NULL) AS stated_n",
        "avg_score AS stated_avg",
        "pass_rate AS stated_pass_rate"
    )
    status = (
        F.when(
            F.expr(
                "stated_n IS NULL OR stated_avg IS NULL OR stated_pass_rate IS NULL"
            ),
            "unstated",
        )
        .when(F.col("n") != F.col("stated_n"), "count")
        .when(F.abs(F.col("avg_score") - F.col("stated_avg")) > _TOLERANCE, "mean")
        .when(
            F.abs(F.col("pass_rate") - F.col("stated_pass_rate")) > _TOLERANCE,
            "pass_rate",
        )
        .otherwise("ok")
    )
    exploded_scores = archives.case_scores(parsed).select(
        "archive_id", "idx", F.inline("scores")
    )
    with store.commit() as commit:
        scores = commit.write("case_scores", exploded_scores)
        audit = (
            summarise(scores, _KEY, threshold)
            .join(reported_metrics, _KEY, "full")
            .fillna({"n": 0})
        )
        tables = {
            "audit": audit.withColumn("status", status),
            "unreadable_files": archives.unreadable_files(parsed),
        }
        return commit.write_all(tables | skipped_file_tables)["audit"]
