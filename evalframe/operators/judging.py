"""Run a user-supplied judge over test cases."""

import functools
import math
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from evalframe.functions.text import preview
from evalframe.models import Judge, JudgedCase, JudgeLoader, format_error, to_utf8_safe
from evalframe.models.identity import fingerprint
from evalframe.operators.batches import (
    RESULTS,
    is_well_partitioned,
    process_incrementally,
)
from evalframe.settings import BATCH_ROWS, CASE_KEY, CORRECTNESS
from evalframe.sources.checkpoint_log import ENTRY_SCHEMA
from evalframe.sources.indexed_log import IndexedLog
from evalframe.sources.store import Store

_MEASUREMENTS_SCHEMA = (
    "measurements array<struct<metric:string,score:double,raw:string,error:string>>"
)
_MEASUREMENTS_ARROW_TYPE = pa.list_(
    pa.struct(
        {
            "metric": pa.string(),
            "score": pa.float64(),
            "raw": pa.string(),
            "error": pa.string(),
        }
    )
)
JUDGED_SCHEMA = f"{ENTRY_SCHEMA}, rubric string, {_MEASUREMENTS_SCHEMA}, case_digest bigint, maker string"
# Schema of the per-case scores written by the evaluation jobs.
RECORDED_SCHEMA = (
    f"{ENTRY_SCHEMA}, rubric string, errors map<string,string>, maker string"
)
JUDGED_KEY = ["maker", *CASE_KEY, "case_digest"]
_JUDGE_INPUT_COLUMNS = ["judge", "metrics", *JudgedCase._fields]


def _with_cache_key(test_cases: DataFrame, load_judge: JudgeLoader) -> DataFrame:
    """Add the judge loader's fingerprint (``maker``) and a digest of the case's text, rubric, metrics and judge."""
    digest = F.xxhash64(
        *_JUDGE_INPUT_COLUMNS, *[F.isnull(name) for name in _JUDGE_INPUT_COLUMNS]
    )
    return test_cases.withColumns(
        {"maker": F.lit(fingerprint(load_judge)), "case_digest": digest}
    )


def measure(test_cases: DataFrame, load_judge: JudgeLoader) -> DataFrame:
    """Score each test case's ``metrics`` with its ``judge`` and return one checkpoint entry per case.

    Each entry holds the ``scores`` and all ``measurements``, including the judge's raw output or error. An error
    affects only that measurement. A case's text is serialised to Python once rather than once per metric.
    """
    cases = _with_cache_key(test_cases, load_judge).withColumn(
        "question", preview("input")
    )
    passthrough_cols = [*JUDGED_KEY, "question", "rubric"]

    def measure_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        get_judge = functools.cache(load_judge)
        for batch in batches:
            columns = batch.select(_JUDGE_INPUT_COLUMNS).to_pydict()
            cases = map(JudgedCase, *[columns[name] for name in JudgedCase._fields])
            results = [
                [_try_metric(get_judge(judge), metric, case) for metric in metrics]
                for judge, metrics, case in zip(
                    columns["judge"], columns["metrics"], cases
                )
            ]
            measurements = pa.array(results, _MEASUREMENTS_ARROW_TYPE)
            yield batch.select(passthrough_cols).append_column(
                "measurements", measurements
            )

    schema = f"{cases.select(*passthrough_cols).schema.toDDL()}, {_MEASUREMENTS_SCHEMA}"
    measured = cases.select(*JUDGED_KEY, "question", *_JUDGE_INPUT_COLUMNS).mapInArrow(
        measure_partition, schema
    )
    scores = _map_by_metric("score").alias("scores")
    return measured.select(
        *CASE_KEY, "question", scores, "rubric", "measurements", "case_digest", "maker"
    )


def _try_metric(judge: Judge, metric: str, case: JudgedCase) -> dict:
    try:
        measurement = judge(metric, case)
        is_valid = measurement.score is not None and math.isfinite(measurement.score)
        score = float(measurement.score) if is_valid else None
        return {"metric": metric, "score": score, "raw": to_utf8_safe(measurement.raw)}
    except Exception as error:
        return {"metric": metric, "error": format_error(error)}


def _map_by_metric(field: str) -> Column:
    non_null = F.filter(
        "measurements", lambda measurement: measurement[field].isNotNull()
    )
    return F.map_from_arrays(non_null["metric"], non_null[field])


def judge_cases(
    test_cases: DataFrame,
    load_judge: JudgeLoader,
    log_store: Store,
    batch_rows: int = BATCH_ROWS,
    file_format: str = "json",
    in_ranges: bool = True,
    compression: str | None = None,
) -> DataFrame:
    """Return one entry per test case, either ``reused`` from the checkpoint log or newly judged and appended.

    Judge failures are also checkpointed and aren't retried. An entry is reused only if the case's text, rubric,
    metrics, judge and ``maker`` are unchanged, so stale scores are never returned.

    If the log is always read in full, pass ``in_ranges=False`` to skip the sort needed to commit by run range.
    ``compression`` applies to new commits; existing commits are readable regardless of their codec.
    """

    def process_batch(batch: DataFrame, n_tasks: int) -> DataFrame:
        partitioned = (
            batch
            if is_well_partitioned(batch, n_tasks)
            else batch.repartition(n_tasks, F.xxhash64(*CASE_KEY))
        )
        return measure(partitioned, load_judge)

    indexed_log = IndexedLog(
        log_store, RESULTS, JUDGED_KEY, JUDGED_SCHEMA, file_format, compression
    )
    entries = process_incrementally(
        _with_cache_key(test_cases, load_judge),
        process_batch,
        indexed_log,
        batch_rows,
        in_ranges=in_ranges,
    )
    return entries.drop("case_digest").withColumn("errors", _map_by_metric("error"))


def as_metric_scores(entries: DataFrame, stage: str) -> DataFrame:
    """Convert judged entries to the ``metric_scores`` schema used by all reports.

    An entry has one score or error per metric, so ``score_id`` isn't needed for deduplication and is always 0.
    """
    metrics = F.concat(
        F.map_keys("scores"), F.coalesce(F.map_keys("errors"), F.array())
    )
    return entries.withColumn("metric", F.explode(metrics)).select(
        F.lit(0).cast("bigint").alias("score_id"),
        "run_id",
        F.lit(stage).alias("stage"),
        "idx",
        "metric",
        F.try_element_at("scores", "metric").alias("score"),
        F.try_element_at("errors", "metric").alias("error"),
        F.when(F.col("metric") == CORRECTNESS, F.col("rubric")).alias("rubric"),
    )


def measurement_rows(entries: DataFrame) -> DataFrame:
    """Explode judged entries into one row per measurement, with truncated error messages."""
    return entries.select(*CASE_KEY, F.inline("measurements")).select(
        *CASE_KEY,
        "metric",
        "score",
        F.col("error").isNotNull().alias("failed"),
        preview("error").alias("error"),
    )
