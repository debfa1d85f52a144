"""Build test cases for the judge and compare baseline and fine-tuned answers."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from evalframe.functions.grading import has_enough_context, metrics_for
from evalframe.functions.text import TEXT_LIST, is_filled, empty_if_null, to_text
from evalframe.operators.joins import join_skewed_groups
from evalframe.operators.ordering import by_id, number_rows
from evalframe.settings import BASE, CASE_KEY, STAGES


def context_text() -> Column:
    """Return a recorded case's context as text, using ``context_list`` if it is not null and ``context`` otherwise."""
    has_context_list = F.col("context_list").isNotNull()
    return F.when(has_context_list, to_text("context_list", TEXT_LIST)).otherwise(
        to_text("context")
    )


def summarise_context_usage(answers: DataFrame) -> DataFrame:
    """Return each run's ``n_cases`` and ``uses_context``, which is true when enough of its cases have context."""
    has_context_list = F.col("context_list").isNotNull()
    has_context = F.when(
        has_context_list, is_filled("context_list", TEXT_LIST)
    ).otherwise(is_filled("context"))
    return answers.groupBy("run_id").agg(
        F.count("*").alias("n_cases"),
        has_enough_context(F.count_if(has_context), F.count("*")).alias("uses_context"),
    )


def with_context(answers: DataFrame) -> DataFrame:
    """Add the run-level ``uses_context`` flag to recorded answers and convert ``context`` to text."""
    return join_skewed_groups(
        answers, summarise_context_usage(answers), ["run_id"]
    ).withColumn("context", context_text())


def to_test_cases(
    answers: DataFrame, answer_column: str = "generated_answer"
) -> DataFrame:
    """Convert answers to judge test cases with the ``metrics`` to measure. Null inputs and outputs become empty strings.

    Context is included only where a ``uses_context`` column is true. The optional ``judge`` column names
    the judge to load, and the optional ``rubric`` column specifies how to grade correctness.
    """
    null_string = F.lit(None).cast("string")
    defaults = {
        "uses_context": F.lit(False),
        "context": F.lit(""),
        "judge": null_string,
        "rubric": null_string,
    }
    answers = answers.withColumns(
        {name: value for name, value in defaults.items() if name not in answers.columns}
    )
    return answers.select(
        *CASE_KEY,
        empty_if_null("question").alias("input"),
        empty_if_null(answer_column).alias("actual_output"),
        empty_if_null("expected_answer").alias("expected_output"),
        F.when(F.col("uses_context") & is_filled("context"), F.array("context")).alias(
            "retrieval_context"
        ),
        metrics_for("uses_context").alias("metrics"),
        "judge",
        "rubric",
    )


def measurement_grid(answers: DataFrame) -> DataFrame:
    """Return every measurement a run needs at both stages, numbered in execution order (by case, then metric)."""
    cases = number_rows(answers.select(*CASE_KEY), ["run_id"], by_id("idx"), "case_no")
    return (
        join_skewed_groups(cases, summarise_context_usage(answers), ["run_id"])
        .withColumn("stage", F.explode(F.lit(list(STAGES))))
        .withColumn(
            "metrics", metrics_for(F.col("uses_context") & (F.col("stage") == BASE))
        )
        .select("*", F.posexplode("metrics").alias("metric_no", "metric"))
        .selectExpr(
            "run_id",
            "stage",
            "idx",
            "metric",
            "case_no * size(metrics) + metric_no AS call_no",
            "n_cases * size(metrics) AS total_calls",
        )
    )


def align_answers(
    baseline: DataFrame, tuned: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join each case's expected, baseline and tuned answers into one row.

    The join key is the run and ``idx``, so a missing answer doesn't misalign the others. With ``how="left"``,
    cases without a tuned answer are kept.
    """
    deduplicated_tuned = tuned.select(*CASE_KEY, "finetuned_answer").dropDuplicates(
        CASE_KEY
    )
    return baseline.join(deduplicated_tuned, CASE_KEY, how).select(
        *CASE_KEY,
        "question",
        "expected_answer",
        F.col("generated_answer").alias("baseline_answer"),
        "finetuned_answer",
        "context",
        "context_list",
    )


def find_unmatched_rows(df: DataFrame, cases: DataFrame) -> DataFrame:
    """Return the rows whose run and ``idx`` don't match any case."""
    return join_skewed_groups(df, cases.select(*CASE_KEY), CASE_KEY, "left_anti")


def answer_drift(aligned: DataFrame) -> DataFrame:
    """Summarise how tuning changed the answers per run. ``unchanged`` suggests that the adapter wasn't attached."""
    baseline = empty_if_null("baseline_answer")
    tuned = empty_if_null("finetuned_answer")
    return aligned.groupBy("run_id").agg(
        F.count("*").alias("n_cases"),
        F.count_if(tuned == baseline).alias("n_identical"),
        F.count_if(F.length(tuned) > F.length(baseline)).alias("n_longer"),
        F.count_if(tuned == "").alias("n_empty"),
        F.avg(F.length(baseline)).alias("base_avg_length"),
        F.avg(F.length(tuned)).alias("tuned_avg_length"),
        F.bool_and(tuned == baseline).alias("unchanged"),
    )
