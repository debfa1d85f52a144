"""Resume interrupted baseline scoring: judge only pending cases, then summarise existing and new scores.

New entries are appended under the store's ``passes`` subdirectory. Writes these JSON tables to the store:

- ``summaries``: one document per run
- ``case_scores``: each run's cases ordered by ``idx``, with a ``resumed`` flag
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from evalframe.functions.grading import score_aggregates
from evalframe.jobs.evaluation import summarise_entries
from evalframe.models import JudgeLoader
from evalframe.operators.cases import to_test_cases
from evalframe.operators.judging import judge_cases
from evalframe.operators.resume import pending_cases
from evalframe.settings import BATCH_ROWS, CASE_KEY, PASS_THRESHOLD
from evalframe.sources.checkpoint_log import read_entries
from evalframe.sources.scratch import materialise
from evalframe.sources.store import Store


def run(
    answers: DataFrame,
    checkpoint_lines: DataFrame,
    store: Store,
    load_judge: JudgeLoader,
    resume: bool = True,
    threshold: float = PASS_THRESHOLD,
    batch_rows: int = BATCH_ROWS,
) -> DataFrame:
    """Run the job and return aggregates per run and metric, with counts of resumed and new scores.

    ``checkpoint_lines`` holds the raw lines of previous checkpoint logs. ``resume=False`` starts a new pass
    that ignores them and all previous batches, without deleting anything. ``resume=True`` continues the
    latest pass, regardless of how it was started.
    """
    passes = store / "passes"
    if not resume or not passes.commits():
        passes.mark("resumed" if resume else "afresh")
    current_pass = passes.latest()
    resumed = materialise(
        read_entries(checkpoint_lines.filter(F.lit(current_pass.name == "resumed")))
    )
    pending_test_cases = to_test_cases(pending_cases(answers, resumed))
    new_entries = judge_cases(
        pending_test_cases,
        load_judge,
        Store(store.spark, current_pass.path),
        batch_rows,
    )
    entries = resumed.selectExpr(
        *CASE_KEY, "question", "map_from_entries(scores) AS scores", "true AS resumed"
    ).union(new_entries.selectExpr(*CASE_KEY, "question", "scores", "false AS resumed"))
    runs = (
        answers.selectExpr("run_id", "1 AS cases")
        .union(resumed.selectExpr("run_id", "0 AS cases"))
        .groupBy("run_id")
        .agg(F.sum("cases").alias("n_samples"))
    )
    tables = {
        "summaries": summarise_entries(runs, entries, threshold),
        "case_scores": entries.orderBy(*CASE_KEY),
    }
    scores = store.write_all(tables, "json")["case_scores"]
    return (
        scores.select("run_id", "resumed", F.explode("scores").alias("metric", "score"))
        .groupBy("run_id", "metric")
        .agg(
            F.count_if("resumed").alias("n_resumed"),
            F.count_if(~F.col("resumed")).alias("n_fresh"),
            *score_aggregates(threshold),
        )
        .drop("n")
    )
