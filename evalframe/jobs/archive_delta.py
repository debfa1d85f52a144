"""Compare the stored baseline and post-tuning summaries of every archived experiment.

Writes these JSON tables to the store:

- ``delta_reports``: one nested report per archive, with rounded deltas and the verdict
- ``baseline_only``: metrics that weren't scored again after tuning
- ``unqualified_archives``: archives with a missing or unreadable summary
- ``stray_files`` (folder input only): files in subfolders whose name isn't an archive id
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from evalframe.operators import comparison
from evalframe.operators.reports import delta_documents
from evalframe.sources import archives
from evalframe.sources.archives import BASE_SUMMARY_FILE, POST_SUMMARY_FILE, file_state
from evalframe.sources.scratch import materialise
from evalframe.sources.store import Store

_KEY = "archive_id"


def run(files: DataFrame | str, store: Store) -> DataFrame:
    """Compare summaries in an ``archive_files`` table or a folder and return the unrounded deltas and verdicts."""
    files, skipped_file_tables = archives.resolve_archive_files(store.spark, files)
    is_summary = F.col("file_name").isin(BASE_SUMMARY_FILE, POST_SUMMARY_FILE)
    parsed = materialise(
        archives.parse_files(archives.without_content(files, ~is_summary))
    )
    states = parsed.groupBy(_KEY).agg(
        file_state(BASE_SUMMARY_FILE).alias("base_state"),
        file_state(POST_SUMMARY_FILE).alias("post_state"),
    )
    is_valid = F.expr("base_state = 'ok' AND post_state = 'ok'")
    valid_archives = states.filter(is_valid)
    compared = materialise(
        comparison.compare_summaries(
            archives.extract_summary_metrics(parsed), _KEY
        ).join(valid_archives, _KEY, "left_semi")
    )
    deltas = comparison.metric_deltas(compared)
    tables = {
        "delta_reports": delta_documents(valid_archives, deltas, _KEY),
        "baseline_only": comparison.baseline_only(compared, _KEY),
        "unqualified_archives": states.filter(~is_valid),
        **skipped_file_tables,
    }
    store.write_all(tables, "json")
    return comparison.with_verdict(deltas, _KEY).select(
        _KEY,
        "metric",
        "base_avg",
        "base_pass_rate",
        "post_avg",
        "post_pass_rate",
        *comparison.DELTA_COLUMNS,
        "verdict"
    )
