"""Queries on the files passed between pipeline stages."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from evalframe.operators import cases
from evalframe.sources import archives
from evalframe.sources.answer_sets import read_answers, write_answers
from evalframe.sources.scratch import materialise
from evalframe.sources.store import Store
from evalframe.sources.tables import read_table, read_tables


def _parse_readable_files(
    spark: SparkSession, tables: str, output: str | None, *file_names: str
) -> DataFrame:
    files = read_table(spark, tables, "archive_files").filter(
        F.col("file_name").isin(*file_names)
    )
    parsed = materialise(archives.parse_files(files, cases_of=[archives.ANSWERS_FILE]))
    Store(spark, output).write("unreadable_files", archives.unreadable_files(parsed))
    return parsed


def handover_check(spark: SparkSession, tables: str) -> DataFrame:
    """Check whether each experiment's baseline files and adapter are present and readable."""
    parsed = archives.parse_files(read_table(spark, tables, "archive_files"))
    return archives.get_handover_states(parsed).drop("model", "judge", "system_prompt")


def answers_read(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Parse all archived answer files into one table of numbered cases. Writes ``unreadable_files``."""
    return archives.extract_answer_cases(
        _parse_readable_files(spark, tables, output, archives.ANSWERS_FILE)
    )


def summary_explode(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Explode all summary files into one table with a row per metric. Writes ``unreadable_files``."""
    summaries = _parse_readable_files(
        spark, tables, output, archives.BASE_SUMMARY_FILE, archives.POST_SUMMARY_FILE
    )
    return archives.extract_summary_metrics(summaries).drop("n_is_integer")


def answers_roundtrip(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Write every run's baseline answers as JSON for the next stage and read them back."""
    store = Store(spark, output)
    write_answers(read_table(spark, tables, "baseline_answers"), store)
    return read_answers(store).drop("row_id")


def align_answers(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Join each case's expected, baseline and tuned answers into one row, and write the result as JSON."""
    aligned = cases.align_answers(
        *read_tables(spark, tables, "baseline_answers", "tuned_answers")
    )
    store = Store(spark, output)
    write_answers(aligned, store)
    return read_answers(store, aligned.schema)
