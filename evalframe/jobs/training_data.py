"""Prepare chat-formatted fine-tuning texts for each run, with the training split shuffled.

Writes these Parquet tables to the store:

- ``texts``: partitioned by split; reading a partition's files in name order yields each run's texts by position
- ``run_plans``: each run's instruction and response markers, total steps and warmup steps
- ``split_sizes``: row counts per dataset for both splits
- ``quarantined_rows``: rows with a null question or answer
- ``runs_without_template``
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from evalframe.functions import chat
from evalframe.operators import prompts
from evalframe.operators.schedule import plan_steps
from evalframe.settings import SEED, SPLIT_KEY
from evalframe.sources.store import Store


def run(
    runs: DataFrame,
    templates: DataFrame,
    qa_rows: DataFrame,
    store: Store,
    seed: int = SEED,
) -> DataFrame:
    """Run the job and return the texts read back from the store."""
    tuning_rows = qa_rows.filter(F.col("split").isin(*prompts.TUNING_SPLITS))
    templated_runs = prompts.with_template(runs, templates)
    texts = (
        prompts.expand_by_run(
            prompts.with_training_order(tuning_rows, seed), templated_runs
        )
        # Render after the shuffle, since sampling the range boundaries evaluates the upstream step twice.
        .repartitionByRange("run_id", "row_position")
        .select(
            "run_id",
            "row_id",
            "split",
            "row_position",
            chat.training_text().alias("text"),
        )
        .sortWithinPartitions("split", "run_id", "row_position")
    )
    plans = plan_steps(templated_runs, tuning_rows).selectExpr(
        "run_id",
        "user_marker AS instruction_marker",
        "model_marker AS response_marker",
        "n_train",
        "total_steps",
        "warmup_steps",
    )
    reports = {
        "run_plans": plans,
        "split_sizes": tuning_rows.groupBy(*SPLIT_KEY).agg(
            F.count("*").alias("n_rows")
        ),
        "quarantined_rows": prompts.unanswered_rows(
            tuning_rows, *prompts.TUNING_SPLITS
        ),
        "runs_without_template": prompts.with_template(
            runs, templates, "left_anti"
        ).select("run_id", "model"),
    }
    with store.commit() as commit:
        commit.write_all(reports)
        return commit.write("texts", texts, partition_by=["split"]).select(
            *texts.columns
        )
