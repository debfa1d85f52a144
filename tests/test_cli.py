"""End-to-end CLI tests. The archive data is synthetic."""

import json
import threading
import time
from pathlib import Path

import pytest

from evalframe import cli
from evalframe.plans.catalog import QUERIES
from tests.support import collect_tuples

MODEL_ARGS = ["--model", "evalframe.models.stand_ins:keyword_model"]
JUDGE_ARGS = ["--judge", "evalframe.models.stand_ins:recall_judge"]
TRAINER_ARGS = ["--trainer", "evalframe.learning.word_models:learn_common_words"]
ENDPOINT_ARGS = [
    "--endpoint",
    "evalframe.models.stand_ins:overlap_endpoint",
    "--wave-seconds",
    "0",
]
TABLE_COMMANDS = {
    "baseline-eval": [
        *MODEL_ARGS,
        *JUDGE_ARGS,
        "--sample-size",
        "3",
        "--split",
        "validation",
    ],
    "live-eval": [*MODEL_ARGS, *ENDPOINT_ARGS, "--sample-size", "3"],
    "training-data": ["--seed", "1"],
    "three-stage": [*MODEL_ARGS, *JUDGE_ARGS, *TRAINER_ARGS, "--stages", "tuning"],
    "resume-scoring": [*JUDGE_ARGS, "--afresh"],
    "handover-export": [],
    "rubric-rescore": [
        *JUDGE_ARGS,
        "--base-rubric",
        "Be fair.",
        "--post-rubric",
        "Be fair.",
    ],
    "reevaluate": [
        *MODEL_ARGS,
        *JUDGE_ARGS,
        "--model-id",
        "keywords-1",
        "--model-tasks",
        "2",
        "--afresh",
    ],
    "send-calls": [
        "--endpoint",
        "evalframe.models.stand_ins:overcharging_endpoint",
        "--wave-seconds",
        "0",
    ],
    "response-loss": ["--sequence-limit", "512"],
    "text-repair": [],
    "judge-log": [],
    "sweep-report": ["--threshold", "0.5"],
}


@pytest.mark.parametrize("command", TABLE_COMMANDS)
def test_table_commands_write_and_print_results(sample_tables, store, capsys, command):
    cli.main(
        [
            command,
            "--tables",
            sample_tables,
            "--output",
            store.path,
            *TABLE_COMMANDS[command],
        ]
    )
    assert (store / "tuning" if command == "three-stage" else store).latest().tables()
    assert capsys.readouterr().out.count("\n|") > 1


@pytest.mark.parametrize(
    "command",
    [["post-eval", *MODEL_ARGS, *ENDPOINT_ARGS], ["archive-delta"]],
    ids=lambda args: args[0],
)
def test_archive_commands_print_verdict(tmp_path, store, capsys, command):
    files = {
        "baseline_answers": [{"question": "Check pump", "expected_answer": "pump"}],
        "baseline_scores": {},
        "post_eval_scores": {"metrics": {"Correctness": {"avg_score": 1}}},
        "adapter_config": {},
    }
    folder = tmp_path / "archives" / "12"
    folder.mkdir(parents=True)
    for name, content in files.items():
        (folder / f"{name}.json").write_text(json.dumps(content, indent=2))
    cli.main([*command, "--archives", str(folder.parent), "--output", store.path])
    assert "SIGNIFICANT" in capsys.readouterr().out


def test_post_eval_reads_baseline_eval_output(sample_tables, store, caplog):
    baseline = store / "baseline"
    post = store / "post"
    sample_args = ["--tables", sample_tables, "--per-category", "1"]
    cli.main(
        [
            "baseline-eval",
            *sample_args,
            "--output",
            baseline.path,
            *MODEL_ARGS,
            *JUDGE_ARGS,
        ]
    )
    skipped_file = Path(
        (baseline / "handover").latest().path, "archives", "notes", "todo.json"
    )
    skipped_file.parent.mkdir()
    skipped_file.write_text("{}")
    extra_args = [
        "--adapter",
        "adapters/{id}",
        "--cluster",
        "C",
        "--inspected-cases",
        "1",
    ]
    cli.main(
        [
            "post-eval",
            "--archives",
            baseline.path,
            "--output",
            post.path,
            *MODEL_ARGS,
            *JUDGE_ARGS,
            *extra_args,
        ]
    )

    def read(stage, table, *columns):
        return collect_tuples(stage.latest().read(table, file_format="json"), *columns)

    answers = read(baseline, "answers", "run_id", "question", "generated_answer")
    assert (
        answers
        and read(post, "tuned_answers", "archive_id", "question", "baseline_answer")
        == answers
    )
    means = {
        (run, metric): mean
        for run, metric, mean in read(
            post, "deltas", "archive_id", "metric", "base_avg"
        )
    }
    for run, mean in read(
        baseline, "summaries", "run_id", "metrics.Correctness.avg_score"
    ):
        assert means[run, "Correctness"] == pytest.approx(mean, abs=5.1e-5)
    assert read(post, "summaries", "system_prompt") == read(
        baseline, "summaries", "system_prompt"
    )
    assert set(read(post, "inspected_cases", "cluster", "place")) == {("C", 1)}
    assert read(post, "stray_files", "path") == [(f"file:{skipped_file}",)]
    assert caplog.text.count("Trial case") == 2


@pytest.mark.parametrize("name", ["verdict", "metric_delta"])
def test_query_command_writes_results(sample_tables, store, name):
    cli.main(["query", name, "--tables", sample_tables, "--output", store.path])
    assert (store / "result").latest().read(name).count()


def test_watch_command_runs_until_stream_is_stopped(
    spark, sample_tables, store, capsys
):
    def stop_after_first_batch():
        deadline = time.monotonic() + 120
        while not (store / "published").commits() and time.monotonic() < deadline:
            time.sleep(0.2)
        for query in spark.streams.active:
            query.processAllAvailable()
            query.stop()

    threading.Thread(target=stop_after_first_batch, daemon=True).start()
    cli.main(
        [
            "watch",
            "stream_verdict",
            "--tables",
            sample_tables,
            "--output",
            store.path,
            "--every",
            "1 second",
        ]
    )
    assert "IMPROVEMENT" in capsys.readouterr().out


def test_list_command_prints_all_queries(capsys):
    cli.main(["list"])
    assert [line.split()[0] for line in capsys.readouterr().out.splitlines()] == list(
        QUERIES
    )
