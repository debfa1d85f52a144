"""Run the baseline evaluation against live models, using chat-formatted prompts and remote judges.

Writes the outputs of ``baseline_eval`` and ``RemoteJudge`` to the store, plus a ``skipped`` subfolder with the
``runs`` whose model has no chat template.
"""

from pyspark.sql import DataFrame

from evalframe.jobs import baseline_eval
from evalframe.jobs.evaluation import Evaluator
from evalframe.jobs.remote_judge import RemoteJudge
from evalframe.models import ModelLoader
from evalframe.operators.prompts import with_template
from evalframe.settings import BASE, BATCH_ROWS, EvalSettings
from evalframe.sources.store import Store


def run(
    runs: DataFrame,
    templates: DataFrame,
    qa_rows: DataFrame,
    store: Store,
    load_model: ModelLoader,
    judge: RemoteJudge,
    settings: EvalSettings = EvalSettings(),
    rubric: str | None = None,
    afresh: bool = False,
    model_tasks: int | None = None,
    retry_failed: bool = False,
) -> DataFrame:
    """Run the live evaluation and return aggregates per run and metric."""
    (store / "skipped").write(
        "runs", with_template(runs, templates, "left_anti").select("run_id", "model")
    )
    evaluator = Evaluator(
        load_model,
        judge,
        BATCH_ROWS,
        templates,
        {BASE: rubric},
        model_tasks,
        retry_failed,
    )
    return baseline_eval.run(
        with_template(runs, templates, "left_semi"),
        qa_rows,
        store,
        evaluator,
        settings,
        afresh,
    )
