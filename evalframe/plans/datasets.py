"""Queries on the QA datasets: splits, column profiling and sampling."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from evalframe.operators import fields, sampling
from evalframe.settings import HELD_OUT, SPLIT_KEY, TRAIN
from evalframe.sources.splits import read_split, write_splits
from evalframe.sources.store import Store
from evalframe.sources.tables import read_table


def _read_qa_split(spark: SparkSession, tables: str, split: str) -> DataFrame:
    return read_table(spark, tables, "qa_rows").filter(F.col("split") == split)


def _profile_qa_fields(spark: SparkSession, tables: str) -> DataFrame:
    return fields.profile_fields(read_table(spark, tables, "qa_rows"))


def split_read(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Write the QA datasets partitioned by split, then read the held-out split without scanning the others."""
    store = Store(spark, output)
    write_splits(read_table(spark, tables, "qa_rows"), store)
    return read_split(store, HELD_OUT).select(
        "row_id",
        "dataset_id",
        "category",
        "question",
        "answer",
        "context",
        "retrieval_context",
    )


def split_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Return the row counts and populated columns per dataset and split."""
    return _profile_qa_fields(spark, tables).select(
        *SPLIT_KEY, "n_rows", "columns_found", "n_question", "n_answer", "n_context"
    )


def resolve_fields(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Resolve each split's question, answer and context columns. Writes ``splits`` and ``unusable_splits``."""
    profile = _profile_qa_fields(spark, tables).select(
        *SPLIT_KEY,
        "first_row_id",
        "question_field",
        "answer_field",
        "context_field",
        "usable",
        "columns_found"
    )
    with Store(spark, output).commit() as commit:
        profile = commit.write("splits", profile)
        commit.write(
            "unusable_splits",
            profile.filter("NOT usable").select(*SPLIT_KEY, "columns_found"),
        )
    return profile.drop("columns_found")


def standardise_qa(spark: SparkSession, tables: str) -> DataFrame:
    """Convert all datasets to a common schema of numbered rows with question, expected answer and context text."""
    return fields.standardise(read_table(spark, tables, "qa_rows"))


def context_coverage(spark: SparkSession, tables: str) -> DataFrame:
    """Check whether each split has enough rows with context to enable the two context metrics."""
    return _profile_qa_fields(spark, tables).select(
        *SPLIT_KEY, "context_field", "n_rows", "n_covered", "has_context", "metrics"
    )


def sample_exact(spark: SparkSession, tables: str) -> DataFrame:
    """Draw a reproducible sample of 54 held-out questions from each dataset, numbered as cases."""
    return sampling.sample_exact(_read_qa_split(spark, tables, HELD_OUT)).select(
        "row_id", "dataset_id", "idx", "category"
    )


def sample_stratified(spark: SparkSession, tables: str) -> DataFrame:
    """Draw a reproducible sample of six held-out questions per category from each dataset."""
    return sampling.sample_stratified(
        _read_qa_split(spark, tables, HELD_OUT).select(
            "row_id", "dataset_id", "category"
        )
    )


def shuffle_positions(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Shuffle all training rows globally and write them so that sorting the files by name preserves that order."""
    shuffled = sampling.shuffle_rows(_read_qa_split(spark, tables, TRAIN)).orderBy(
        "row_position"
    )
    return (
        Store(spark, output)
        .write("training_rows", shuffled)
        .select("row_id", "dataset_id", "row_position")
    )
