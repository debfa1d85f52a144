"""Run a user-supplied model over a table of prompts."""

import functools
import itertools
import logging
from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from evalframe.functions.text import preview
from evalframe.models import (
    POSTPONED,
    Completion,
    Model,
    ModelLoader,
    ProviderUnavailableError,
    Prompt,
    format_error,
    to_utf8_safe,
)
from evalframe.models.identity import fingerprint
from evalframe.operators.batches import (
    RESULTS,
    may_have_duplicates,
    is_well_partitioned,
    key_digest,
    process_incrementally,
)
from evalframe.operators.joins import join_skewed_groups
from evalframe.settings import BATCH_ROWS
from evalframe.sources.indexed_log import IndexedLog
from evalframe.sources.scratch import materialise
from evalframe.sources.store import Store

logger = logging.getLogger(__name__)

SMOKE_TEST_PREVIEW_LENGTH = 150
SMOKE_TEST_CASES = 5

# All model inputs, plus ``scope``. Rows that match on all of these columns share one answer.
_REQUEST_COLUMNS = [
    "model",
    "adapter",
    "prompt",
    "question",
    "baseline_answer",
    "scope",
]
_KEY = ["maker", "request_id"]
_ANSWER_SCHEMA = "maker string, request_id string, answer string, prompt_tokens bigint, truncated boolean, error string"


def generate(
    prompts: DataFrame,
    load_model: ModelLoader,
    log_store: Store,
    batch_rows: int = BATCH_ROWS,
    max_tasks: int | None = None,
    retry_failed: bool = False,
) -> DataFrame:
    """Run inference on rows with ``model``, ``prompt`` and ``question`` columns and add the ``Completion`` fields.

    ``adapter`` and ``baseline_answer`` are optional inputs. Answers are cached in ``log_store``, keyed by the model
    loader's fingerprint (``maker``) and a request digest. Runs in a sweep, which mostly send the same requests to one
    model, therefore generate each answer once, and a restart skips cached (``reused``) answers. Answers are never
    shared across models or across ``scope`` values, such as different revisions of the weights.

    A failed request gets an ``error`` instead of an answer. Failures are cached too, and are retried only with
    ``retry_failed``. If the model postpones a request, the batch is committed and ``ProviderUnavailableError`` is
    raised; a restart retries the postponed requests. At most ``max_tasks`` tasks call the model concurrently.
    """
    requests = _with_request_key(prompts, load_model)
    digest = key_digest(_KEY).alias("_request")

    def process_batch(batch: DataFrame, n_tasks: int) -> DataFrame:
        if (
            not max_tasks
            and is_well_partitioned(batch, n_tasks)
            and _has_one_model(batch)
            and not may_have_duplicates(batch, _KEY)
        ):
            return _run_inference(batch, load_model)
        # Range partitioning limits the models each task loads, yet spreads a heavily used model over many tasks.
        sort_cols = ["model", "adapter", "request_id"]
        partitioned = batch.repartitionByRange(
            min(n_tasks, max_tasks or n_tasks), *sort_cols
        ).distinct()
        return _run_inference(partitioned.sortWithinPartitions(*sort_cols), load_model)

    def filter_reusable(cached: DataFrame) -> DataFrame:
        answered = cached.where(F.col("error").isNull())
        failed = cached.where(F.col("error") != POSTPONED)
        if retry_failed or failed.isEmpty():
            return answered
        unanswered = failed.select("*", digest).join(
            answered.select(digest), "_request", "left_anti"
        )
        return answered.unionByName(
            materialise(unanswered.dropDuplicates(["_request"]).drop("_request"))
        )

    def raise_if_postponed(committed: DataFrame) -> None:
        if n_postponed := committed.where(F.col("error") == POSTPONED).count():
            raise ProviderUnavailableError(
                f"the model postponed {n_postponed} requests; run the job again once its provider is back"
            )

    # Skip range-based commits: a range of digests doesn't narrow down which requests a commit contains.
    inputs = requests.select(*_KEY, *_REQUEST_COLUMNS)
    answers = process_incrementally(
        inputs,
        process_batch,
        _open_indexed_log(log_store),
        batch_rows,
        filter_reusable,
        raise_if_postponed,
        in_ranges=False,
    )
    answer_cols = answers.drop("request_id").columns
    join_inputs = requests.select(*prompts.columns, digest), answers.select(
        *answer_cols, digest
    )
    return join_skewed_groups(*join_inputs, ["_request"]).drop("_request")


def smoke_test_model(
    prompts: DataFrame, load_model: ModelLoader, log_store: Store
) -> None:
    """Generate, cache and log one answer for a model with no cached results, so that a broken model fails fast.

    Raises ``RuntimeError`` and caches nothing if the model fails on five distinct questions, or on all if fewer.
    """
    model_fingerprint = fingerprint(load_model)
    errors = []
    if any(
        min_key[0] == model_fingerprint
        for min_key, _ in _open_indexed_log(log_store).ranges()
    ):
        return
    candidates = _with_request_key(prompts, load_model)
    while len(errors) < SMOKE_TEST_CASES and (case := candidates.first()):
        request = prompts.sparkSession.range(1, numPartitions=1).select(
            *[
                F.lit(case[name]).cast("string").alias(name)
                for name in [*_KEY, *_REQUEST_COLUMNS]
            ]
        )
        result = materialise(_run_inference(request, load_model))
        texts = [F.lit(case.question), F.col("answer"), F.lit(case.expected_answer)]
        error, *previews = result.select(
            "error", *[preview(text, SMOKE_TEST_PREVIEW_LENGTH) for text in texts]
        ).first()
        if error is None:
            _open_indexed_log(log_store).append(result)
            logger.info("Trial case: question %r, answer %r, expected %r", *previews)
            return
        errors.append(error)
        candidates = candidates.where(~F.col("question").eqNullSafe(case.question))
    if errors:
        raise RuntimeError(f"the model failed on every trial case: {errors}")


def _has_one_model(requests: DataFrame) -> bool:
    return requests.select("model", "adapter").distinct().count() == 1


def _open_indexed_log(log_store: Store) -> IndexedLog:
    return IndexedLog(log_store, RESULTS, _KEY, _ANSWER_SCHEMA)


def _with_request_key(prompts: DataFrame, load_model: ModelLoader) -> DataFrame:
    missing_cols = {
        name: F.lit(None).cast("string")
        for name in _REQUEST_COLUMNS
        if name not in prompts.columns
    }
    key_cols = {
        "maker": F.lit(fingerprint(load_model)),
        "request_id": F.sha2(F.to_json(F.struct(*_REQUEST_COLUMNS)), 256),
    }
    return prompts.withColumns(missing_cols).withColumns(key_cols)


def _run_inference(requests: DataFrame, load_model: ModelLoader) -> DataFrame:
    schema = to_arrow_schema(StructType.fromDDL(_ANSWER_SCHEMA))

    def infer_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        get_model = functools.lru_cache(maxsize=1)(load_model)
        for batch in batches:
            for model_key, group in itertools.groupby(
                batch.to_pylist(), lambda row: (row["model"], row["adapter"])
            ):
                rows = list(group)
                prompts = [
                    Prompt(row["prompt"], row["question"], row["baseline_answer"])
                    for row in rows
                ]
                answers = [
                    {
                        **row,
                        **completion._asdict(),
                        "answer": to_utf8_safe(completion.answer),
                    }
                    for row, completion in zip(
                        rows, _complete_with_recovery(get_model(*model_key), prompts)
                    )
                ]
                yield pa.RecordBatch.from_pylist(answers, schema)

    return requests.mapInArrow(infer_partition, _ANSWER_SCHEMA)


def _complete_with_recovery(
    model: Model, prompts: Sequence[Prompt]
) -> list[Completion]:
    """Return one completion per prompt, even if the model raises.

    After an exception, partial results are kept and the batch size resets to 1, then doubles after each success.
    An error is recorded only for a single-prompt batch, so an oversized batch doesn't lose any answers.
    """
    completions, batch_size = [], len(prompts)
    while batch := prompts[len(completions) : len(completions) + batch_size]:
        results = []
        try:
            for completion in model(batch):
                results.append(completion)
        except Exception as error:
            completions += (
                results
                if results or len(batch) > 1
                else [Completion(None, error=format_error(error))]
            )
            batch_size = 1
        else:
            completions += [
                completion for _, completion in zip(batch, results, strict=True)
            ]
            batch_size *= 2
    return completions
