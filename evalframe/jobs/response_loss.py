"""Tokenise each run's fine-tuning texts into masked sequences and compute the baseline loss.

Writes these Parquet tables to the store:

- ``sequences``: each row's tokens after truncation, target mask and loss, partitioned by split
- ``run_losses``: loss per run and split, with all target tokens weighted equally
- ``rows_without_target``: rows whose prompt alone reaches the sequence limit, leaving no training signal
- ``quarantined_rows``: rows with a null question or answer
- ``runs_without_template``
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from evalframe.functions import chat
from evalframe.operators import prompts
from evalframe.operators.joins import join_skewed_groups
from evalframe.operators.response_loss import compute_loss, run_losses, tokenise
from evalframe.settings import SEQUENCE_LIMIT
from evalframe.sources.scratch import materialise
from evalframe.sources.store import Store

# Runs that share this key render identical texts, which is common within a sweep.
_FORMAT_KEY = ["dataset_id", "model", "system_prompt"]


def run(
    runs: DataFrame,
    templates: DataFrame,
    qa_rows: DataFrame,
    weights: DataFrame,
    store: Store,
    limit: int = SEQUENCE_LIMIT,
) -> DataFrame:
    """Run the job and return the stored sequences. Loss is computed once for runs with identical texts."""
    formats = runs.groupBy(*_FORMAT_KEY).agg(F.min("run_id").alias("format_id"))
    rows = prompts.answered_rows(qa_rows, *prompts.TUNING_SPLITS)
    texts = prompts.expand_by_run(
        rows, prompts.with_template(formats, templates)
    ).select(
        "format_id",
        "row_id",
        "split",
        "model",
        "user_marker",
        "model_marker",
        chat.training_text().alias("text"),
    )
    losses = compute_loss(materialise(tokenise(texts, limit)), weights)
    run_formats = join_skewed_groups(runs, formats, _FORMAT_KEY).select(
        "run_id", "format_id"
    )
    by_run = join_skewed_groups(losses, run_formats, ["format_id"]).select(
        "run_id", *losses.drop("format_id").columns
    )
    with store.commit() as commit:
        sequences = commit.write("sequences", by_run, partition_by=["split"]).select(
            *by_run.columns
        )
        reports = {
            "run_losses": run_losses(sequences),
            "rows_without_target": sequences.filter("n_targets = 0").select(
                "run_id", "row_id", "split", "n_tokens"
            ),
            "quarantined_rows": prompts.unanswered_rows(
                qa_rows, *prompts.TUNING_SPLITS
            ),
            "runs_without_template": prompts.with_template(
                runs, templates, "left_anti"
            ).select("run_id", "model"),
        }
        commit.write_all(reports)
    return sequences
