"""Incrementally re-evaluate cases in one store, recomputing only stale results.

Each call runs one pass. A cached answer or judge result, including a failure, is reused if and only if its input
texts and the fingerprint of its model or judge are unchanged. Changing the judge therefore triggers no inference, and
changing the model rescores only the answers that changed.

Each pass is committed as ``pass-<number>`` with these Parquet tables:

- ``cases``: each case's answer and score, with the fingerprints of the model and judge that produced them
- ``failed_requests``: cases where inference failed, with the error; these are not judged
- ``summary``: per run, the number of cases sent to the model and to the judge, and the mean score

Before judging, runs whose new model changed no answers are written to ``runs`` in the ``unchanged`` subdirectory.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from evalframe.functions import chat
from evalframe.functions.text import empty_if_null
from evalframe.jobs.evaluation import report_unchanged
from evalframe.models import JudgeLoader, ModelLoader
from evalframe.operators.cases import to_test_cases
from evalframe.operators.inference import generate
from evalframe.operators.joins import join_skewed_groups
from evalframe.operators.judging import judge_cases
from evalframe.settings import BATCH_ROWS, CASE_KEY, CORRECTNESS
from evalframe.sources.scratch import materialise
from evalframe.sources.store import Store

# Columns that together identify the model used for a case.
_MODEL_COLUMNS = ["answer_maker", "model", "adapter"]


def run(
    cases: DataFrame,
    store: Store,
    load_model: ModelLoader,
    load_judge: JudgeLoader,
    afresh: bool = False,
    metric: str = CORRECTNESS,
    batch_rows: int = BATCH_ROWS,
    model_tasks: int | None = None,
    retry_failed: bool = False,
) -> DataFrame:
    """Run one pass and return its summary. ``afresh`` invalidates earlier results for this and later passes.

    ``cases`` requires ``run_id``, ``idx``, ``question`` and ``expected_answer``. Optional columns are ``model``,
    ``adapter``, ``judge``, ``rubric`` and ``prompt``, which is sent instead of the question.
    """
    log_store = store.since_fresh_start(afresh)
    previous_commits = store.commits()
    null_string = F.lit(None).cast("string")
    defaults = {
        "prompt": empty_if_null("question"),
        "model": null_string,
        "adapter": null_string,
    }
    prompts = cases.withColumns(
        {name: value for name, value in defaults.items() if name not in cases.columns}
    )
    prompts = prompts.withColumns(
        {"question": empty_if_null("question"), "scope": F.concat_ws(":", *CASE_KEY)}
    )
    answers = generate(
        prompts,
        load_model,
        log_store / "answer_log",
        batch_rows,
        model_tasks,
        retry_failed,
    )
    answers = materialise(
        answers.drop("prompt").withColumnsRenamed({"maker": "answer_maker"})
    )
    successful_answers = answers.filter(F.col("error").isNull())
    if previous_commits:
        report_unchanged(
            _pair_with_previous_answers(
                previous_commits[-1].read("cases"), successful_answers
            ),
            store,
        )

    test_cases = to_test_cases(successful_answers, "answer").withColumn(
        "metrics", F.lit([metric])
    )
    entries = judge_cases(
        test_cases,
        load_judge,
        log_store / "checkpoint_log",
        batch_rows,
        "parquet",
        in_ranges=False,
    )
    scores = entries.select(
        *CASE_KEY,
        F.try_element_at("scores", F.lit(metric)).alias("score"),
        F.try_element_at("errors", F.lit(metric)).alias("judge_error"),
        F.col("maker").alias("score_maker"),
        (~F.col("reused")).alias("judged"),
    )
    outcomes = answers.select(
        *CASE_KEY, "answer", "error", *_MODEL_COLUMNS, (~F.col("reused")).alias("asked")
    )
    pass_no = len(previous_commits) + 1
    with store.commit(f"pass-{pass_no}") as commit:
        results = commit.write("cases", outcomes.join(scores, CASE_KEY, "left"))
        failed = results.filter(F.col("error").isNotNull()).select(
            *CASE_KEY, "error", *_MODEL_COLUMNS
        )
        return commit.write_all(
            {"failed_requests": failed, "summary": _summarise_pass(results, pass_no)}
        )["summary"]


def recorded_cases(answers: DataFrame, runs: DataFrame) -> DataFrame:
    """Join the cases in ``baseline_answers`` to their run's model, judge and system prompt."""
    settings = runs.select("run_id", "model", "judge", "system_prompt")
    cases = answers.select(
        *CASE_KEY, empty_if_null("question").alias("question"), "expected_answer"
    )
    return join_skewed_groups(cases, settings, ["run_id"]).withColumn(
        "prompt", chat.user_content()
    )


def read_summaries(store: Store) -> DataFrame:
    """Read the summaries of all passes."""
    return store.read_log("summary")


def _pair_with_previous_answers(
    previous_cases: DataFrame, current_answers: DataFrame
) -> DataFrame:
    """Return the previous and current answers for cases whose model changed since the previous pass."""
    model = F.struct(*_MODEL_COLUMNS)
    before = previous_cases.filter(F.col("error").isNull()).select(
        *CASE_KEY, F.col("answer").alias("baseline_answer"), model.alias("before")
    )
    after = current_answers.select(
        *CASE_KEY, F.col("answer").alias("finetuned_answer"), model.alias("after")
    )
    changed = before.join(after, CASE_KEY).filter(F.col("before") != F.col("after"))
    # Most passes use a single, unchanged model. Skip the join in that case to avoid shuffling the answers.
    return (
        changed
        if before.select("before").union(after.select("after")).distinct().count() > 1
        else changed.limit(0)
    )


def _summarise_pass(results: DataFrame, pass_no: int) -> DataFrame:
    return results.groupBy("run_id").agg(
        F.lit(pass_no).alias("pass_no"),
        F.count_if("asked").alias("n_asked"),
        F.count_if("judged").alias("n_judged"),
        F.count("score").alias("n"),
        F.avg("score").alias("avg_score"),
    )
