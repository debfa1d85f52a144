"""Evaluate each tuned model using its experiment's handover files.

The model is loaded from the archive's base model and adapter. Writes these JSON tables to the store:

- ``tuned_answers``: every case with its baseline and tuned answers, scores and cluster
- ``summaries``: post-tuning aggregates per archive, and ``case_scores``: per-case scores
- ``cluster_counts``, ``inspected_cases``, ``best_cases`` and ``worst_cases``
- ``deltas`` and the nested ``delta_reports``, both with the verdict
- ``failed_requests``: cases whose model request failed, with the error
- ``unchanged_runs``: archives whose answers all match the baseline; also written to the ``unchanged`` subfolder
  before judging starts
- ``unqualified_archives``: archives with a missing or unreadable file
- ``stray_files`` (folder input only): files in subfolders whose name isn't an archive id
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from evalframe.jobs.evaluation import Evaluator, evaluate_tuned
from evalframe.jobs.handover_export import resolve_archive_folder
from evalframe.operators.joins import join_skewed_groups
from evalframe.settings import ReportSettings
from evalframe.sources import archives
from evalframe.sources.scratch import materialise
from evalframe.sources.store import Store
from evalframe.sources.versions import ID_PLACEHOLDER, folder_versions

DEFAULT_SYSTEM_PROMPT = "Answer the question briefly and exactly."


def run(
    files: DataFrame | str,
    store: Store,
    evaluator: Evaluator,
    system_prompt: str = DEFAULT_SYSTEM_PROMPT,
    settings: ReportSettings = ReportSettings(),
    adapter: str | None = None,
    names: archives.FileNames = archives.FileNames(),
    afresh: bool = False,
) -> DataFrame:
    """Run the post-tuning evaluation and return aggregates per archive and metric.

    A restart skips cases already completed with the same model, adapter and judge. ``afresh`` forces a full recompute.

    ``files`` is an ``archive_files`` table (e.g. from loaded bundles), a folder of archives, or the output of
    ``handover_export``. ``names`` specifies the file names used in that input.
    ``system_prompt`` is the fallback when a summary doesn't record the prompt its model was tuned with.
    ``adapter`` is a template for adapter names, with ``{id}`` for the archive id. If omitted, only archives with
    an adapter file are evaluated, and the adapter name is the archive id. An adapter counts as changed if its adapter
    file changes or, when its name is an absolute path, if any file under that path changes.
    """
    source = (
        resolve_archive_folder(store.spark, files) if isinstance(files, str) else files
    )
    files, skipped_file_tables = archives.resolve_archive_files(store.spark, source)
    files = archives.without_content(
        archives.normalise_file_names(files, names), F.col("file_name") == ""
    )
    parsed = materialise(archives.parse_files(files, cases_of=[archives.ANSWERS_FILE]))
    states = archives.get_handover_states(parsed, needs_adapter=adapter is None)
    states = materialise(states.fillna({"system_prompt": system_prompt}))
    runs = states.filter("ready").selectExpr(
        "archive_id AS run_id",
        "model",
        "judge",
        "system_prompt",
        "n_answers AS n_samples",
    )
    answers = archives.extract_answer_cases(parsed).withColumnsRenamed(
        {"archive_id": "run_id", "generated_answer": "baseline_answer"}
    )
    models = _with_adapters(runs.drop("n_samples"), files, adapter or ID_PLACEHOLDER)
    cases = materialise(join_skewed_groups(answers, models, ["run_id"]))
    baseline = archives.extract_summary_metrics(
        parsed.filter(F.col("file_name") == archives.BASE_SUMMARY_FILE)
    )
    baseline = baseline.withColumnRenamed("archive_id", "run_id")
    tables = evaluate_tuned(runs, cases, baseline, store, evaluator, settings, afresh)
    tables = {
        name: df.withColumnRenamed("run_id", "archive_id")
        for name, df in tables.items()
    }
    tables["unqualified_archives"] = states.filter("NOT ready").select(
        "archive_id", "answers_state", "scores_state", "has_adapter"
    )
    deltas = store.write_all(tables | skipped_file_tables, "json")["deltas"]
    return deltas.select(
        "archive_id", "metric", "n", "post_avg", "post_pass_rate", "base_avg", "verdict"
    )


def _with_adapters(runs: DataFrame, files: DataFrame, template: str) -> DataFrame:
    """Add each run's ``adapter`` and a ``scope`` fingerprinting its files, since retraining doesn't change its name."""
    configs = files.filter(F.col("file_name") == archives.ADAPTER_FILE).groupBy(
        F.col("archive_id").alias("run_id")
    )
    configs = configs.agg(F.max(F.sha2("content", 256)).alias("config"))
    weight_versions = folder_versions(runs.sparkSession, template).toDF(
        "run_id", "weights"
    )
    adapter_name = F.replace(
        F.lit(template), F.lit(ID_PLACEHOLDER), F.col("run_id").cast("string")
    ).alias("adapter")
    versioned_runs = runs.join(configs, "run_id", "left").join(
        weight_versions, "run_id", "left"
    )
    return versioned_runs.select(
        *runs.columns,
        adapter_name,
        F.concat_ws(" ", "config", "weights").alias("scope")
    )
