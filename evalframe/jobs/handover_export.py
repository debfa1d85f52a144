"""Export each run's baseline as an archive folder for post-tuning evaluation.

Commits these outputs to the store:

- ``archives``: one subfolder per run with its answers and summary, each a pretty-printed JSON document
- ``cases_without_run``, ``scores_without_case`` and any ``stray_files`` among the archives, as Parquet tables
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from evalframe.functions.grading import ENTRY_PLACES
from evalframe.functions.numbers import round_exact
from evalframe.operators import reports
from evalframe.operators.cases import find_unmatched_rows
from evalframe.operators.joins import join_skewed_groups
from evalframe.operators.ordering import by_id, number_rows
from evalframe.operators.scores import case_results, matches_stage_and_metric
from evalframe.settings import BASE, CASE_KEY, PASS_THRESHOLD
from evalframe.sources import archives
from evalframe.sources.archive_writer import PART_CASES, write_archives
from evalframe.sources.scratch import materialise
from evalframe.sources.store import Store

# Subfolder of a baseline evaluation's output where the CLI writes the export.
HANDOVER = "handover"
_ARCHIVES = "archives"


def run(
    runs: DataFrame,
    answers: DataFrame,
    measurements: DataFrame,
    store: Store,
    threshold: float = PASS_THRESHOLD,
    part_cases: int = PART_CASES,
) -> DataFrame:
    """Export recorded tables, e.g. from ``baseline_eval.read_recorded_tables``, then read back and return the cases.

    Cases are reindexed consecutively from 0. Scores are rounded to three decimal places; aggregates are computed
    from unrounded scores and rounded to four. Large runs are serialised in parallel, in chunks of ``part_cases``.
    """
    measurements = measurements.filter(matches_stage_and_metric(BASE))
    cases = join_skewed_groups(answers, runs.select("run_id"), ["run_id"], "left_semi")
    results = materialise(
        number_rows(cases.select(*CASE_KEY), ["run_id"], by_id("idx"), "position")
        .join(case_results(measurements), CASE_KEY, "left")
        .select(
            *CASE_KEY,
            "position",
            F.coalesce("scores", F.array()).alias("scores"),
            "failed",
        )
    )
    run_metadata = runs.selectExpr(
        "run_id", "model", "string(dataset_id) AS dataset", "judge", "system_prompt"
    )
    summaries = reports.run_summaries(
        reports.with_sample_count(run_metadata, results), results, threshold
    )
    documents = reports.summary_documents(
        summaries.filter("n_samples > 0"), rounded=True
    )
    scored_cases = cases.join(results, CASE_KEY).withColumn(
        "scores", F.transform("scores", _round_score)
    )
    quarantine_tables = {
        "cases_without_run": join_skewed_groups(
            answers, runs.select("run_id"), ["run_id"], "left_anti"
        ),
        "scores_without_case": find_unmatched_rows(measurements, answers).distinct(),
    }
    with store.commit() as commit:
        write_archives(
            documents, scored_cases, f"{commit.path}/{_ARCHIVES}", part_cases
        )
        files, skipped_file_tables = archives.resolve_archive_files(
            store.spark, f"{commit.path}/{_ARCHIVES}"
        )
        commit.write_all(quarantine_tables | skipped_file_tables)
    # Filter first so that each side of the join parses only the files it needs.
    written_answers, written_scores = (
        archives.parse_files(files.filter(F.col("file_name") == name), cases_of=[name])
        for name in (archives.ANSWERS_FILE, archives.BASE_SUMMARY_FILE)
    )
    return archives.extract_raw_answers(written_answers).join(
        archives.case_scores(written_scores), ["archive_id", "idx"]
    )


def resolve_archive_folder(spark: SparkSession, path: str) -> str:
    """Resolve the output folder of this job or a baseline evaluation to its latest export; return other paths as is."""
    for store in (Store(spark, path) / HANDOVER, Store(spark, path)):
        if (commits := store.commits()) and _ARCHIVES in commits[-1].tables():
            return f"{commits[-1].path}/{_ARCHIVES}"
    return path


def _round_score(item: Column) -> Column:
    return item.withField("score", round_exact(item["score"], ENTRY_PLACES))
