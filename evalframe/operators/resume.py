"""Resume an interrupted scoring pass from its checkpoint log."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from evalframe.functions.grading import ENTRY_PLACES, score_list
from evalframe.functions.numbers import round_exact
from evalframe.functions.text import empty_if_null, preview
from evalframe.operators.batches import bounded_batches
from evalframe.operators.scores import current_scores, matches_stage_and_metric
from evalframe.settings import BASE, CASE_KEY
from evalframe.sources.checkpoint_log import ENTRY_SCHEMA
from evalframe.sources.indexed_log import IndexedLog
from evalframe.sources.scratch import materialise
from evalframe.sources.store import Store


def pending_cases(cases: DataFrame, entries: DataFrame) -> DataFrame:
    """Return the cases without a checkpoint entry. An entry marks its case complete even if it has no scores."""
    return cases.join(entries, CASE_KEY, "left_anti")


def score_map_to_list(map_column: str = "scores") -> Column:
    """Convert a metric-to-score map to an array of structs sorted by metric."""
    return F.sort_array(F.map_entries(map_column)).cast(
        "array<struct<metric:string,score:double>>"
    )


def _baseline_scores(measurements: DataFrame, score: Column) -> DataFrame:
    current = current_scores(
        measurements.filter(matches_stage_and_metric(BASE))
    ).withColumn("score", score)
    return current.groupBy(*CASE_KEY).agg(score_list().alias("scores"))


def merge_scored(entries: DataFrame, measurements: DataFrame) -> DataFrame:
    """Return each case's baseline scores from its checkpoint entry, else from fresh measurements, never a mix."""
    fresh_scores = _baseline_scores(measurements, F.col("score")).withColumnRenamed(
        "scores", "fresh_scores"
    )
    return entries.join(fresh_scores, CASE_KEY, "full").select(
        *CASE_KEY,
        F.when(F.col("scores").isNull(), "fresh")
        .otherwise("checkpoint")
        .alias("source"),
        F.coalesce("scores", "fresh_scores").alias("scores"),
    )


def checkpoint_entries(cases: DataFrame, measurements: DataFrame) -> DataFrame:
    """Build one checkpoint entry per measured case, with rounded baseline scores and a question preview."""
    scores = _baseline_scores(measurements, round_exact("score", ENTRY_PLACES))
    questions = cases.select(
        *CASE_KEY, preview(empty_if_null("question")).alias("question")
    )
    return questions.join(scores, CASE_KEY).withColumn(
        "scores", F.map_from_entries("scores")
    )


def append_entries(entries: DataFrame, log: Store, batches: int = 1) -> DataFrame:
    """Append new entries to a JSON Lines log in roughly ``batches`` commits, and return the full log.

    The check for existing entries reads only the commits that may contain these cases.
    """
    indexed_log = IndexedLog(log, "entries", CASE_KEY, ENTRY_SCHEMA, "json")
    new_entries = materialise(entries)
    if log.commits():
        new_entries = materialise(
            pending_cases(new_entries, indexed_log.lookup(new_entries))
        )
    for batch, _ in bounded_batches(
        new_entries, CASE_KEY, math.ceil(new_entries.count() / batches) or 1
    ):
        indexed_log.append(batch)
    return indexed_log.read()
