"""Command-line interface. Run ``python -m evalframe <command>`` or ``spark-submit evalframe/__main__.py``."""

import argparse
import inspect
import logging
import pkgutil
from argparse import Namespace
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from evalframe.functions.grading import CLUSTERS
from evalframe.jobs import (
    archive_audit,
    archive_delta,
    artifact_bundles,
    baseline_eval,
    handover_export,
    judge_log,
    live_eval,
    post_eval,
    reevaluation,
    response_loss,
    resume_scoring,
    rubric_rescore,
    sweep_report,
    text_repair,
    three_stage,
    token_ledger,
    training_data,
)
from evalframe.jobs.evaluation import Evaluator
from evalframe.jobs.remote_judge import RemoteJudge
from evalframe.models.identity import Declared
from evalframe.operators.attempts import last_attempts
from evalframe.operators.pacing import PacingConfig
from evalframe.plans.catalog import QUERIES
from evalframe.session import build_session
from evalframe.settings import (
    BATCH_ROWS,
    CORRECTNESS,
    SEQUENCE_LIMIT,
    STAGES,
    Budget,
    EvalSettings,
    ReportSettings,
)
from evalframe.sources.archives import FileNames
from evalframe.sources.checkpoint_log import read_log_files
from evalframe.sources.store import Store
from evalframe.sources.tables import read_table, read_tables


def _accepts_parameter(query: Callable, parameter: str) -> bool:
    return parameter in inspect.signature(query).parameters


def _resolve_import(name: str) -> object:
    try:
        return pkgutil.resolve_name(name)
    except (ImportError, AttributeError) as error:
        raise argparse.ArgumentTypeError(str(error)) from error


def _callable_option(help_text: str) -> dict:
    return {
        "type": _resolve_import,
        "required": True,
        "metavar": "MODULE:NAME",
        "help": help_text,
    }


def _option_with_default(default: object, help_text: str) -> dict:
    return {
        "type": type(default),
        "default": default,
        "help": f"{help_text} (default: %(default)s)",
    }


_OPTIONS = {
    "name": {
        "choices": QUERIES,
        "metavar": "NAME",
        "help": "a name from the command 'list'",
    },
    "stream": {
        "choices": [
            name
            for name, query in QUERIES.items()
            if _accepts_parameter(query, "interval")
        ]
    },
    "--tables": {"required": True, "help": "folder of the input tables"},
    "--archives": {
        "required": True,
        "help": "folder with a subfolder per archive, or output of an earlier stage",
    },
    "--bundles": {
        "required": True,
        "help": "folder with ZIP files in a subfolder per archive, or a packed one",
    },
    "--answers-file": {
        "help": "name of the baseline's answer file; for bundles, that of their member"
    },
    "--scores-file": {
        "help": "name of the baseline's summary file; for bundles, that of their member"
    },
    "--adapter-file": {
        "help": "name of the adapter's file; for bundles, that of their member"
    },
    "--baseline": {"help": "output folder of a baseline evaluation"},
    "--adapter": {
        "help": "name of each archive's adapter, with {id} for its id; spares the adapter file"
    },
    "--logs": {
        "help": "folder of <run_id>.jsonl checkpoint logs, in place of the table checkpoint_lines"
    },
    "--output": {
        "required": True,
        "help": "folder for the results; use the same one to resume",
    },
    "--model": _callable_option("the model loader"),
    "--judge": _callable_option("the judge loader"),
    "--endpoint": _callable_option("the loader of a remote judge's endpoint"),
    "--base-rubric": {"help": "text by which correctness is graded before tuning"},
    "--post-rubric": {"help": "text by which correctness is graded after tuning"},
    "--trainer": _callable_option("the trainer"),
    "--model-id": {
        "help": "declare the model's identity, in place of a digest of its code and settings"
    },
    "--judge-id": {"help": "declare the identity of the judge or endpoint"},
    "--trainer-id": {"help": "declare the trainer's identity"},
    "--model-tasks": {
        "type": int,
        "help": "most tasks that may call the model at a time",
    },
    "--retry-failed": {
        "action": "store_true",
        "help": "ask the model again where a request failed before",
    },
    "--skip-unchanged": {
        "action": "store_true",
        "help": "don't judge runs whose tuned model changed no answer",
    },
    "--metric": _option_with_default(CORRECTNESS, "metric to measure"),
    "--weights": {
        "help": "Parquet table of the weights to measure, in place of the table base_weights"
    },
    "--sequence-limit": _option_with_default(
        SEQUENCE_LIMIT, "tokens that are kept of each text"
    ),
    "--split": _option_with_default(EvalSettings.split, "split to evaluate on"),
    "--sample-size": _option_with_default(EvalSettings.sample_size, "cases per run"),
    "--per-category": {
        "type": int,
        "help": "cases per category, in place of the sample size",
    },
    "--seed": _option_with_default(EvalSettings.seed, "seed of samples and shuffles"),
    "--threshold": _option_with_default(
        EvalSettings.threshold, "score from which an answer passes"
    ),
    "--best-from": _option_with_default(
        ReportSettings.best_from, "correctness from which a case may count as best"
    ),
    "--ranked-cases": _option_with_default(
        ReportSettings.ranked_cases, "best and worst cases to show"
    ),
    "--cluster": {
        **_option_with_default(ReportSettings.inspected_cluster, "cluster to inspect"),
        "choices": CLUSTERS,
    },
    "--inspected-cases": _option_with_default(
        ReportSettings.inspected_cases, "cases to show of that cluster"
    ),
    "--batch-rows": _option_with_default(
        BATCH_ROWS, "most model or judge results per commit"
    ),
    "--system-prompt": _option_with_default(
        post_eval.DEFAULT_SYSTEM_PROMPT, "system prompt that the models were tuned with"
    ),
    "--calls": _option_with_default(
        Budget.calls, "a judge's limit of calls per minute"
    ),
    "--token-limit": _option_with_default(
        Budget.token_limit, "a judge's limit of tokens per minute"
    ),
    "--wave-seconds": _option_with_default(
        PacingConfig.wave_seconds, "rest before each wave of judge calls"
    ),
    "--outage-after": _option_with_default(
        PacingConfig.outage_after,
        "stop once so many judge calls in a row get no reply; 0 for never",
    ),
    "--stages": {
        "nargs": "+",
        "choices": three_stage.STAGES,
        "default": three_stage.STAGES,
        "help": "stages to run",
    },
    "--every": _option_with_default("1 minute", "how often to look for new files"),
    "--afresh": {
        "action": "store_true",
        "help": "reuse no earlier result; later runs go on from this one",
    },
}
_SAMPLING_OPTIONS = [
    "--split",
    "--sample-size",
    "--per-category",
    "--seed",
    "--threshold",
]
_BUDGET_OPTIONS = ["--calls", "--token-limit", "--wave-seconds", "--outage-after"]
# A tuple defines a required, mutually exclusive option group.
_JUDGE_OPTIONS = [
    ("--judge", "--endpoint"),
    "--judge-id",
    *_BUDGET_OPTIONS,
    "--batch-rows",
]
_LOCAL_JUDGE_OPTIONS = ["--judge", "--judge-id", "--batch-rows"]
_ENDPOINT_OPTIONS = ["--endpoint", "--judge-id", *_BUDGET_OPTIONS]
_MODEL_OPTIONS = [
    "--model",
    "--model-id",
    "--model-tasks",
    "--retry-failed",
    "--afresh",
]
_EVALUATOR_OPTIONS = [*_MODEL_OPTIONS, *_JUDGE_OPTIONS]
_TUNED_EVAL_OPTIONS = [*_EVALUATOR_OPTIONS, "--skip-unchanged"]
_TUNING_OPTIONS = ["--trainer", "--trainer-id", "--stages"]
_FILE_NAME_OPTIONS = ["--answers-file", "--scores-file", "--adapter-file"]
_HANDOVER_OPTIONS = [("--archives", "--bundles"), *_FILE_NAME_OPTIONS, "--adapter"]
_RUBRIC_OPTIONS = ["--base-rubric", "--post-rubric"]
_DISPLAY_OPTIONS = ["--best-from", "--ranked-cases", "--cluster", "--inspected-cases"]
_REPORT_OPTIONS = ["--threshold", *_DISPLAY_OPTIONS]


def _build_eval_settings(args: Namespace) -> EvalSettings:
    return EvalSettings(
        args.split, args.sample_size, args.seed, args.threshold, args.per_category
    )


def _build_report_settings(args: Namespace) -> ReportSettings:
    display_options = (
        args.best_from,
        args.ranked_cases,
        args.cluster,
        args.inspected_cases,
    )
    return ReportSettings(
        args.threshold, *display_options, getattr(args, "skip_unchanged", False)
    )


def _resolve_file_names(args: Namespace, defaults: FileNames) -> FileNames:
    overrides = {
        "answers": args.answers_file,
        "base_summary": args.scores_file,
        "adapter": args.adapter_file,
    }
    return defaults._replace(
        **{field: name for field, name in overrides.items() if name}
    )


def _build_bundle_layout(args: Namespace) -> artifact_bundles.Layout:
    members = _resolve_file_names(args, artifact_bundles.MEMBER_NAMES)
    return artifact_bundles.Layout(artifact_bundles.stage_members(FileNames(), members))


def _declare_identities(args: Namespace) -> None:
    id_options = {
        "model": "model_id",
        "judge": "judge_id",
        "endpoint": "judge_id",
        "trainer": "trainer_id",
    }
    for component, id_option in id_options.items():
        if getattr(args, component, None) and (
            identity := getattr(args, id_option, None)
        ):
            setattr(args, component, Declared(getattr(args, component), identity))


def _export_baseline(summary_df: DataFrame, store: Store, args: Namespace) -> DataFrame:
    """Export a completed baseline evaluation so that ``post-eval`` can use its output directory as input."""
    recorded_tables = baseline_eval.read_recorded_tables(store).values()
    handover_export.run(
        *recorded_tables, store / handover_export.HANDOVER, args.threshold
    )
    return summary_df


def _build_remote_judge(args: Namespace) -> RemoteJudge:
    pacing = PacingConfig(args.wave_seconds, outage_after=args.outage_after)
    return RemoteJudge(args.endpoint, Budget(args.calls, args.token_limit), pacing)


def _get_rubrics(args: Namespace) -> dict[str, str | None]:
    return {stage: getattr(args, f"{stage}_rubric", None) for stage in STAGES}


def _build_evaluator(args: Namespace) -> Evaluator:
    judge = args.judge or _build_remote_judge(args)
    return Evaluator(
        args.model,
        judge,
        args.batch_rows,
        None,
        _get_rubrics(args),
        args.model_tasks,
        args.retry_failed,
    )


def _run_baseline_eval(spark: SparkSession, store: Store, args: Namespace) -> DataFrame:
    """Evaluate each run's base model."""
    inputs = read_tables(spark, args.tables, "eval_runs", "qa_rows")
    return _export_baseline(
        baseline_eval.run(
            *inputs,
            store,
            _build_evaluator(args),
            _build_eval_settings(args),
            args.afresh,
        ),
        store,
        args,
    )


def _run_live_eval(spark: SparkSession, store: Store, args: Namespace) -> DataFrame:
    """Evaluate each run's base model on chat-formatted prompts using remote judges."""
    inputs = read_tables(spark, args.tables, "eval_runs", "chat_templates", "qa_rows")
    options = args.base_rubric, args.afresh, args.model_tasks, args.retry_failed
    summary_df = live_eval.run(
        *inputs,
        store,
        args.model,
        _build_remote_judge(args),
        _build_eval_settings(args),
        *options,
    )
    return _export_baseline(summary_df, store, args)


def _run_handover_export(
    spark: SparkSession, store: Store, args: Namespace
) -> DataFrame:
    """Export each run's recorded baseline as an archive directory for post-eval."""
    if args.baseline:
        inputs = baseline_eval.read_recorded_tables(
            Store(spark, args.baseline)
        ).values()
    else:
        inputs = read_tables(
            spark, args.tables, "eval_runs", "baseline_answers", "metric_scores"
        )
    return handover_export.run(*inputs, store, args.threshold)


def _run_training_data(spark: SparkSession, store: Store, args: Namespace) -> DataFrame:
    """Prepare the fine-tuning data for each run."""
    inputs = read_tables(spark, args.tables, "eval_runs", "chat_templates", "qa_rows")
    return training_data.run(*inputs, store, args.seed)


def _run_post_eval(spark: SparkSession, store: Store, args: Namespace) -> DataFrame:
    """Evaluate each fine-tuned model from its exported artifacts."""
    files = args.archives
    file_names = _resolve_file_names(
        args, artifact_bundles.MEMBER_NAMES if args.bundles else FileNames()
    )
    if args.bundles:
        files = artifact_bundles.as_archive_files(
            _run_bundle_load(spark, store / "bundles", args)
        )
    options = (
        args.system_prompt,
        _build_report_settings(args),
        args.adapter,
        file_names,
        args.afresh,
    )
    return post_eval.run(files, store, _build_evaluator(args), *options)


def _run_bundle_pack(spark: SparkSession, store: Store, args: Namespace) -> DataFrame:
    """Pack each archive into one ZIP file per stage."""
    return artifact_bundles.pack(
        handover_export.resolve_archive_folder(spark, args.archives),
        store,
        _build_bundle_layout(args),
    )


def _run_bundle_load(spark: SparkSession, store: Store, args: Namespace) -> DataFrame:
    """Load the members of ZIP bundles and report corrupt files and incomplete archives."""
    return artifact_bundles.load(args.bundles, store, _build_bundle_layout(args))


def _run_reevaluate(spark: SparkSession, store: Store, args: Namespace) -> DataFrame:
    """Re-evaluate the recorded cases, recomputing only results invalidated by a new model or judge."""
    cases_df = reevaluation.recorded_cases(
        *read_tables(spark, args.tables, "baseline_answers", "eval_runs")
    )
    options = (
        args.afresh,
        args.metric,
        args.batch_rows,
        args.model_tasks,
        args.retry_failed,
    )
    return reevaluation.run(cases_df, store, args.model, args.judge, *options)


def _run_send_calls(spark: SparkSession, store: Store, args: Namespace) -> DataFrame:
    """Replay the logged judge calls against an endpoint, tracking token usage in a ledger."""
    calls_df = last_attempts(
        read_table(spark, args.tables, "judge_calls"), "judge", "prompt", "reply_schema"
    )
    judge = _build_remote_judge(args)
    return token_ledger.run(
        calls_df, store, judge.load_endpoint, judge.budget, judge.pacing, args.afresh
    )


def _run_response_loss(spark: SparkSession, store: Store, args: Namespace) -> DataFrame:
    """Write masked token sequences for fine-tuning and compute a model's loss on the response tokens."""
    *inputs, weights_df = read_tables(
        spark, args.tables, "eval_runs", "chat_templates", "qa_rows", "base_weights"
    )
    weights_df = spark.read.parquet(args.weights) if args.weights else weights_df
    response_loss.run(*inputs, weights_df, store, args.sequence_limit)
    return store.latest().read("run_losses")


def _run_three_stage(spark: SparkSession, store: Store, args: Namespace) -> DataFrame:
    """Run baseline evaluation, fine-tuning and post-tuning evaluation."""
    inputs = read_tables(spark, args.tables, "eval_runs", "qa_rows")
    options = (
        args.stages,
        _build_eval_settings(args),
        _build_report_settings(args),
        args.afresh,
    )
    return three_stage.run(
        *inputs, store, _build_evaluator(args), args.trainer, *options
    )


def _run_resume_scoring(
    spark: SparkSession, store: Store, args: Namespace
) -> DataFrame:
    """Resume interrupted baseline scoring."""
    answers_df = read_table(spark, args.tables, "baseline_answers")
    log_lines_df = (
        read_log_files(spark, args.logs)
        if args.logs
        else read_table(spark, args.tables, "checkpoint_lines")
    )
    return resume_scoring.run(
        answers_df,
        log_lines_df,
        store,
        args.judge,
        not args.afresh,
        args.threshold,
        args.batch_rows,
    )


def _run_judge_log(spark: SparkSession, store: Store, args: Namespace) -> DataFrame:
    """Load and validate raw judge attempts."""
    return judge_log.run(*read_tables(spark, args.tables, "judge_calls"), store)


def _run_sweep_report(spark: SparkSession, store: Store, args: Namespace) -> DataFrame:
    """Report on every run of a sweep."""
    inputs = read_tables(
        spark, args.tables, "baseline_answers", "tuned_answers", "metric_scores"
    )
    return sweep_report.run(*inputs, store, _build_report_settings(args))


def _run_archive_delta(spark: SparkSession, store: Store, args: Namespace) -> DataFrame:
    """Write a delta report for each archived experiment."""
    return archive_delta.run(args.archives, store)


def _run_archive_audit(spark: SparkSession, store: Store, args: Namespace) -> DataFrame:
    """Check archived baseline summaries against their per-case scores."""
    return archive_audit.run(args.archives, store, args.threshold)


def _run_rubric_rescore(
    spark: SparkSession, store: Store, args: Namespace
) -> DataFrame:
    """Rescore each run so that both stages use the same rubric."""
    *inputs, runs_df = read_tables(
        spark,
        args.tables,
        "baseline_answers",
        "tuned_answers",
        "metric_scores",
        "eval_runs",
    )
    return rubric_rescore.run(
        *inputs,
        store,
        args.judge or _build_remote_judge(args),
        _get_rubrics(args),
        runs_df,
        args.batch_rows,
    )


def _run_text_repair(spark: SparkSession, store: Store, args: Namespace) -> DataFrame:
    """Migrate legacy training texts to the current chat format."""
    return text_repair.run(
        *read_tables(spark, args.tables, "train_texts", "chat_templates"), store
    )


def _run_query(spark: SparkSession, store: Store, args: Namespace) -> DataFrame:
    """Run a predefined query and write its output to the 'result' subdirectory."""
    query = QUERIES[args.name]
    output_kwargs = (
        {"output": store.path} if _accepts_parameter(query, "output") else {}
    )
    return (store / "result").write(
        args.name, query(spark, args.tables, **output_kwargs)
    )


def _run_watch(spark: SparkSession, store: Store, args: Namespace) -> DataFrame:
    """Run a streaming query continuously, writing its output to the 'published' subdirectory."""
    return QUERIES[args.stream](spark, args.tables, store.path, args.every)


_COMMANDS = {
    "baseline-eval": (
        _run_baseline_eval,
        ["--tables", *_EVALUATOR_OPTIONS, "--base-rubric", *_SAMPLING_OPTIONS],
    ),
    "live-eval": (
        _run_live_eval,
        [
            "--tables",
            *_MODEL_OPTIONS,
            *_ENDPOINT_OPTIONS,
            "--base-rubric",
            *_SAMPLING_OPTIONS,
        ],
    ),
    "training-data": (_run_training_data, ["--tables", "--seed"]),
    "handover-export": (
        _run_handover_export,
        [("--tables", "--baseline"), "--threshold"],
    ),
    "response-loss": (
        _run_response_loss,
        ["--tables", "--weights", "--sequence-limit"],
    ),
    "bundle-pack": (_run_bundle_pack, ["--archives", *_FILE_NAME_OPTIONS]),
    "bundle-load": (_run_bundle_load, ["--bundles", *_FILE_NAME_OPTIONS]),
    "post-eval": (
        _run_post_eval,
        [
            *_HANDOVER_OPTIONS,
            *_TUNED_EVAL_OPTIONS,
            "--post-rubric",
            "--system-prompt",
            *_REPORT_OPTIONS,
        ],
    ),
    "three-stage": (
        _run_three_stage,
        [
            "--tables",
            *_TUNED_EVAL_OPTIONS,
            *_RUBRIC_OPTIONS,
            *_TUNING_OPTIONS,
            *_SAMPLING_OPTIONS,
            *_DISPLAY_OPTIONS,
        ],
    ),
    "reevaluate": (
        _run_reevaluate,
        ["--tables", *_MODEL_OPTIONS, *_LOCAL_JUDGE_OPTIONS, "--metric"],
    ),
    "resume-scoring": (
        _run_resume_scoring,
        ["--tables", "--logs", *_LOCAL_JUDGE_OPTIONS, "--afresh", "--threshold"],
    ),
    "send-calls": (_run_send_calls, ["--tables", *_ENDPOINT_OPTIONS, "--afresh"]),
    "judge-log": (_run_judge_log, ["--tables"]),
    "sweep-report": (_run_sweep_report, ["--tables", *_REPORT_OPTIONS]),
    "archive-delta": (_run_archive_delta, ["--archives"]),
    "archive-audit": (_run_archive_audit, ["--archives", "--threshold"]),
    "rubric-rescore": (
        _run_rubric_rescore,
        ["--tables", *_JUDGE_OPTIONS, *_RUBRIC_OPTIONS],
    ),
    "text-repair": (_run_text_repair, ["--tables"]),
    "query": (_run_query, ["name", "--tables"]),
    "watch": (_run_watch, ["stream", "--tables", "--every"]),
}


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="evalframe", description="Spark jobs around tuning and judging models."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="List the ready-made queries.")
    for name, (handler, options) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(handler=handler)
        for option in [*options, "--output"]:
            if isinstance(option, tuple):
                group = subparser.add_mutually_exclusive_group(required=True)
                for alternative in option:
                    group.add_argument(
                        alternative, **{**_OPTIONS[alternative], "required": False}
                    )
            else:
                subparser.add_argument(option, **_OPTIONS[option])
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    args = build_parser().parse_args(argv)
    if args.command == "list":
        print(
            "\n".join(
                f"{name:26} {inspect.getdoc(query).splitlines()[0]}"
                for name, query in QUERIES.items()
            )
        )
        return
    _declare_identities(args)
    logging.basicConfig()
    logging.getLogger("evalframe").setLevel(logging.INFO)
    spark = SparkSession.getActiveSession() or build_session()
    args.handler(spark, Store(spark, args.output), args).show(truncate=40)
