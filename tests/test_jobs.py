"""Tests for job outputs and restart behavior. All texts and replies are synthetic."""

import json
import time
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from evalframe.functions.calls import JSON_INSTRUCTION
from evalframe.jobs import (
    archive_delta,
    baseline_eval,
    handover_export,
    judge_log,
    live_eval,
    post_eval,
    resume_scoring,
    rubric_rescore,
    sweep_report,
    three_stage,
    training_data,
)
from evalframe.jobs.evaluation import Evaluator
from evalframe.jobs.remote_judge import RemoteJudge
from evalframe.learning.word_models import learn_common_words
from evalframe.models import Reply, stand_ins
from evalframe.operators.comparison import compare_scores
from evalframe.operators.pacing import PacingConfig
from evalframe.operators.scores import failed_cases
from evalframe.plans.jobs import live_judged_eval_job
from evalframe.settings import CORRECTNESS, RELEVANCY, Budget, EvalSettings
from tests.support import assert_same_rows, timestamp_at, make_df, collect_tuples

RUN = {
    "run_id": 1,
    "dataset_id": 1,
    "model": "small",
    "judge": "strict",
    "system_prompt": " Be brief. ",
    "lora_r": 4,
    "lora_alpha": 8,
    "epochs": 1,
    "batch_size": 2,
    "grad_accumulation": 1,
    "learning_rate": 0.05,
}


def runs(*overrides):
    return make_df("eval_runs", [{**RUN, **override} for override in overrides or [{}]])


def templates():
    return make_df("chat_templates", [("small", "[[ask]]\n", "[[say]]\n", "[[end]]\n")])


def qa_rows(**splits):
    fields = ("question", "answer", "context")
    rows = [
        {"split": split, **dict(zip(fields, row))}
        for split, split_rows in splits.items()
        for row in split_rows
    ]
    return make_df(
        "qa_rows",
        [{"row_id": row_id, "dataset_id": 1, **row} for row_id, row in enumerate(rows)],
    )


def read_json_lines(store, table):
    files = sorted(Path(store.latest().path, table).glob("*.json"))
    return [
        json.loads(line) for path in files for line in path.read_bytes().splitlines()
    ]


@pytest.fixture
def evaluator(tally):
    """Return an evaluator whose stub model and judge record each call."""

    def load_model(name, adapter):
        def model(prompts):
            for prompt in prompts:
                tally.add(f"answer {adapter} {prompt.question}")
            return stand_ins.tunable_keyword_model(name, adapter)(prompts)

        return model

    def judge(metric, case):
        tally.add(f"judge {metric} {case.input} {case.actual_output}")
        return stand_ins.recall_judge(None)(metric, case)

    return Evaluator(load_model, lambda name: judge)


def assert_called_once_each(tally, expected_count):
    assert len(tally.events()) == len(set(tally.events())) == expected_count


def test_baseline_eval_reports_skipped_inputs_and_resumes(
    store, evaluator, tally, stop_at_commit
):
    qa_df = qa_rows(
        golden_eval=[("Check pump gr\xfcn", "pump"), (None, "seal"), ("?", "")]
    )
    runs_df = runs({}, {"run_id": 2, "dataset_id": 2}, {"run_id": 3, "dataset_id": 3})
    qa_df = qa_df.union(
        make_df(
            "qa_rows",
            [{"row_id": 9, "dataset_id": 2, "split": "golden_eval", "query": "only"}],
        )
    )
    with stop_at_commit("result", store):
        baseline_eval.run(runs_df, qa_df, store, evaluator)
    result = baseline_eval.run(runs_df, qa_df, store, evaluator)
    assert collect_tuples(result) == [
        (1, RELEVANCY, 3, 2, 1, 0.5, 0.0),
        (1, CORRECTNESS, 3, 2, 1, 1.0, 1.0),
    ]
    assert_called_once_each(tally, 2 + 4)
    assert [case["idx"] for case in read_json_lines(store, "case_scores")] == [0, 1, 2]
    assert [case["idx"] for case in read_json_lines(store, "quarantined_cases")] == [1]
    assert {
        run["run_id"]: run["columns_found"]
        for run in read_json_lines(store, "unusable_runs")
    } == {2: ["query"], 3: []}
    assert {case["generated_answer"] for case in read_json_lines(store, "answers")} == {
        "Check pump",
        "",
    }


def test_rerun_scores_only_changed_questions_and_drops_stale_scores(
    store, evaluator, tally
):
    unchanged = ("Check pump", "pump")
    baseline_eval.run(
        runs(),
        qa_rows(golden_eval=[unchanged, ("Check hose", "hose"), ("Gone", "Gone")]),
        store,
        evaluator,
    )
    result = baseline_eval.run(
        runs(),
        qa_rows(golden_eval=[unchanged, ("Check seal", "oil")]),
        store,
        evaluator,
    )
    assert collect_tuples(result, "metric", "n", "avg_score") == [
        (RELEVANCY, 2, 1.0),
        (CORRECTNESS, 2, 0.5),
    ]
    assert_called_once_each(tally, 4 * 3)


def test_evaluator_with_templates_rejects_model_without_template(store):
    evaluator = Evaluator(
        stand_ins.mirror_model, stand_ins.recall_judge, templates=templates()
    )
    with pytest.raises(
        PySparkException, match="no chat template for the model unknown"
    ):
        baseline_eval.run(
            runs({"model": "unknown"}),
            qa_rows(golden_eval=[("q", "a")]),
            store,
            evaluator,
        )


def test_training_data_is_overwritten_on_rerun(store):
    qa_df = qa_rows(
        train=[(f" q{n} ", f"a{n}") for n in range(41)] + [("q", None)],
        validation=[("v", "")],
    )
    runs_df = runs({}, {"run_id": 2, "model": "unknown"})
    first_positions = collect_tuples(
        training_data.run(runs_df, templates(), qa_df, store), "row_id", "row_position"
    )
    rerun_df = training_data.run(runs_df, templates(), qa_df, store, seed=1)
    assert (
        rerun_df.count() == 42
        and collect_tuples(rerun_df, "row_id", "row_position") != first_positions
    )
    assert (
        rerun_df.filter("row_id = 0").first().text
        == "[[ask]]\nBe brief.\n\nq0[[end]]\n[[say]]\na0[[end]]\n"
    )
    commit = store.latest()
    files = sorted(Path(commit.path, "texts", "split=train").glob("*.parquet"))
    assert [
        position
        for path in files
        for position in pq.read_table(path)["row_position"].to_pylist()
    ] == [*range(41)]
    assert collect_tuples(commit.read("run_plans")) == [
        (1, "[[ask]]\n", "[[say]]\n", 41, 21, 1)
    ]
    assert collect_tuples(commit.read("split_sizes")) == [
        (1, "train", 42),
        (1, "validation", 1),
    ]
    assert collect_tuples(commit.read("quarantined_rows"), "row_id", "reason") == [
        (41, "no_answer")
    ]
    assert collect_tuples(commit.read("runs_without_template")) == [(2, "unknown")]


def archive(archive_id, **files):
    return [
        (archive_id, f"{name}.json", json.dumps(content, indent=2))
        for name, content in files.items()
    ]


def summary(**means):
    return {
        "metrics": {
            name: {"avg_score": mean, "pass_rate": 0.5} for name, mean in means.items()
        }
    }


def test_post_eval_writes_reports_and_is_idempotent(store, evaluator, tally):
    answers = [
        {
            "question": "Check pump",
            "expected_answer": "pump seal",
            "generated_answer": "seal",
        },
        {"question": "Check hose", "expected_answer": 25, "generated_answer": ""},
    ]
    files_df = make_df(
        "archive_files",
        archive(
            1,
            baseline_answers=answers,
            baseline_scores=summary(Correctness=0.4),
            adapter_config={},
        )
        + archive(2, baseline_answers=answers, baseline_scores=[]),
    )
    for _ in range(2):
        post_eval.run(files_df, store, evaluator)
    assert_called_once_each(tally, 2 + 4)
    assert read_json_lines(store, "unqualified_archives") == [
        {
            "archive_id": 2,
            "answers_state": "ok",
            "scores_state": "unreadable",
            "has_adapter": False,
        }
    ]
    assert {
        row["cluster"]: row["n_cases"]
        for row in read_json_lines(store, "cluster_counts")
    } == {"A": 1, "B": 1, "C": 0}
    for table, expected in {
        "inspected_cases": [1],
        "best_cases": [0],
        "worst_cases": [1, 0],
    }.items():
        assert [case["idx"] for case in read_json_lines(store, table)] == expected
    (report,) = read_json_lines(store, "delta_reports")
    assert report["verdict"] == "MODERATE IMPROVEMENT"
    assert report["metrics"][CORRECTNESS]["delta"]["relative_change_percent"] == 25.0


def test_export_writes_indented_json_with_reindexed_cases_and_rounded_scores(store):
    cases = [
        (1, 9, 0, None, "b", "c", "hidden", [" x ", None]),
        (1, 4, 0, "gr\xfcn?", "a", "", "y"),
        (2, 0, 0),
    ]
    scores = [
        (1, 1, "base", 4, "m", 0.69996),
        (2, 1, "base", 9, "m", None, "failed"),
        (3, 1, "base", 5, "m", 1.0),
    ]
    handover_export.run(
        runs(),
        make_df("baseline_answers", cases),
        make_df("metric_scores", scores),
        store,
    )
    settings = {
        "model": "small",
        "dataset": "1",
        "judge": "strict",
        "system_prompt": " Be brief. ",
    }
    expected = {
        "baseline_answers.json": [
            {
                "question": "gr\xfcn?",
                "expected_answer": "a",
                "generated_answer": "",
                "context": "y",
            },
            {
                "question": None,
                "expected_answer": "b",
                "generated_answer": "c",
                "context": [" x ", None],
            },
        ],
        "baseline_scores.json": {
            **settings,
            "n_samples": 2,
            "n_failed": 1,
            "threshold": 0.7,
            "metrics": {"m": {"avg_score": 0.7, "pass_rate": 0.0, "n": 1}},
            "per_case": [
                {"idx": 0, "question": "gr\xfcn?", "scores": {"m": 0.7}},
                {"idx": 1, "question": "", "scores": {}},
            ],
        },
    }
    actual = {
        path.name: path.read_text("utf-8")
        for path in Path(store.latest().path).glob("archives/1/*")
    }
    assert actual == {
        name: json.dumps(value, indent=2, ensure_ascii=False) + "\n"
        for name, value in expected.items()
    }
    assert collect_tuples(store.latest().read("cases_without_run"), "run_id") == [(2,)]
    assert collect_tuples(store.latest().read("scores_without_case"), "idx") == [(5,)]


def test_archive_delta_writes_one_rounded_report_per_archive(store):
    files = (
        archive(
            1,
            baseline_scores=summary(Correctness=0.3, Old=0.9),
            post_eval_scores=summary(Correctness=2 / 3),
        )
        + archive(2, baseline_scores={}, post_eval_scores={})
        + archive(3, adapter_config={})
    )
    archive_delta.run(make_df("archive_files", files), store)
    expected_stats = {
        "baseline": {"avg_score": 0.3, "pass_rate": 0.5},
        "fine_tuned": {"avg_score": 2 / 3, "pass_rate": 0.5},
        "delta": {
            "avg_score_change": 0.3667,
            "relative_change_percent": 122.22,
            "pass_rate_change": 0.0,
        },
    }
    assert sorted(
        read_json_lines(store, "delta_reports"), key=lambda report: report["archive_id"]
    ) == [
        {
            "archive_id": 1,
            "metrics": {CORRECTNESS: expected_stats},
            "verdict": "SIGNIFICANT IMPROVEMENT",
        },
        {"archive_id": 2, "metrics": {}, "verdict": "MARGINAL / FLAT"},
    ]
    assert [row["metric"] for row in read_json_lines(store, "baseline_only")] == ["Old"]
    assert [
        row["archive_id"] for row in read_json_lines(store, "unqualified_archives")
    ] == [3]


def test_three_stages_share_state_only_through_files(store, evaluator, tally):
    qa_df = qa_rows(
        golden_eval=[("Check pump", "oil seal")],
        train=[("q", "oil seal"), (None, "ignored")],
    )

    def run_stages(stages, inputs=(runs(), qa_df), trainer=learn_common_words):
        return three_stage.run(*inputs, store, evaluator, trainer, stages)

    run_stages(["baseline"])
    with pytest.raises(FileNotFoundError, match="tuning"):
        run_stages(["post"])
    assert collect_tuples(run_stages(["tuning"])) == [(1, "oil seal")]
    result = collect_tuples(run_stages(["post"], inputs=(None, None)))
    assert result[1] == (1, CORRECTNESS, 1, 0.0, 1.0, "SIGNIFICANT IMPROVEMENT")
    assert collect_tuples(run_stages(three_stage.STAGES, trainer=None)) == result
    assert_called_once_each(tally, 2 + 4)
    for name, value in {"seed": 1, "threshold": 0.5}.items():
        with pytest.raises(ValueError, match=name):
            three_stage.run(
                runs(),
                qa_df,
                store,
                evaluator,
                learn_common_words,
                settings=EvalSettings(**{name: value}),
            )
    with pytest.raises(ValueError, match="grading"):
        three_stage.run(
            runs(),
            qa_df,
            store,
            Evaluator(evaluator.load_model, stand_ins.precision_judge),
            None,
        )


def test_baseline_eval_output_feeds_downstream_stages_and_sweep_report(
    store, evaluator
):
    qa_df = qa_rows(
        golden_eval=[("Check pump", "oil pump", "context")], train=[("q", "oil")]
    )
    baseline_eval.run(runs(), qa_df, store / "baseline", evaluator)
    result = three_stage.run(runs(), qa_df, store, evaluator, learn_common_words)
    assert collect_tuples(result, "metric", "base_avg", "post_avg") == [
        (RELEVANCY, 1.0, 1.0),
        (CORRECTNESS, 0.5, 1.0),
    ]
    overview_df = sweep_report.run(
        *three_stage.read_recorded_tables(store).values(), store / "report"
    )
    assert collect_tuples(
        overview_df, "n_answered", "n_a", "base_correctness", "post_correctness"
    ) == [(1, 1, 0.5, 1.0)]


def test_stage_rubrics_and_errors_propagate_to_reports(store):
    rubrics = {"base": "Be kind.", "post": "Be harsh."}
    evaluator = Evaluator(
        stand_ins.tunable_keyword_model, stand_ins.recall_judge, rubrics=rubrics
    )
    qa_df = qa_rows(
        golden_eval=[("Check pump", "pump"), ("Check hose", "?")], train=[("q", "oil")]
    )
    three_stage.run(runs(), qa_df, store, evaluator, learn_common_words)
    scores_df = three_stage.read_recorded_tables(store)["metric_scores"]
    assert collect_tuples(compare_scores(scores_df), "metric", "rubric_mismatch") == [
        (RELEVANCY, False),
        (CORRECTNESS, True),
    ]
    failures = collect_tuples(failed_cases(scores_df), "stage", "idx", "error_preview")
    assert failures == [
        (stage, 1, "ValueError: expected_output has no words") for stage in rubrics
    ]


def test_rescoring_judges_only_stale_and_missing_scores_once_each(store, tally):
    def judge(metric, case):
        tally.add(f"{case.actual_output} by {case.rubric}")
        return stand_ins.rubric_judge(None)(metric, case)

    baseline_df = make_df(
        "baseline_answers",
        [(1, 0, 0, "q", "oil pump", "pump"), (1, 1, 1, "q", "oil", "x"), (2, 0, 0)],
    )
    tuned_df = make_df("tuned_answers", [(1, 0, "tuned", timestamp_at(0))] * 2)
    score_rows = [
        (1, 1, "base", 0, CORRECTNESS, 0.2, None, "old"),
        (7, 1, "post", 0, CORRECTNESS, 0.9, None, "oil"),
    ]
    inputs = (
        baseline_df,
        tuned_df,
        make_df("metric_scores", score_rows),
        store,
        lambda name: judge,
    )
    for _ in range(2):
        assert collect_tuples(rubric_rescore.run(*inputs)) == [
            (1, "base", 0, "oil", "stale", 0.2, 1.0, False),
            (1, "base", 1, "oil", "missing", None, None, True),
            (1, "post", 0, "oil", "kept", 0.9, 0.9, False),
        ]
    assert tally.events() == ["pump by oil", "x by oil"]
    gains = collect_tuples(
        store.latest().read("gains"), "moment", "verdict", "rubric_mismatch"
    )
    assert gains == [
        ("after", "MARGINAL / FLAT", False),
        ("before", "SIGNIFICANT IMPROVEMENT", True),
    ]
    measurements_df = rubric_rescore.read_measurements(store).selectExpr(
        "idx", "score_id > 7", "rubric", "error IS NULL"
    )
    assert collect_tuples(measurements_df) == [
        (0, True, "oil", True),
        (1, True, "oil", False),
    ]

    rescored_df = rubric_rescore.run(*inputs, rubrics={"base": "pump"}).filter(
        "stage = 'base'"
    )
    assert collect_tuples(rescored_df, "run_id", "idx", "score") == [
        (1, 0, 0.0),
        (1, 1, 0.0),
        (2, 0, None),
    ]
    assert (
        len(set(collect_tuples(rubric_rescore.read_measurements(store), "score_id")))
        == len(tally.events())
        == 5
    )


def test_resume_scoring_skips_committed_batches_unless_resume_is_disabled(
    store, evaluator, tally, stop_at_commit
):
    answers_df = make_df(
        "baseline_answers",
        [(1, idx, idx, f"q{idx}", "pump", "pump") for idx in range(21)],
    )
    checkpoint_df = make_df(
        "checkpoint_lines",
        [(1, 1, '{"idx": 0, "scores": {"Correctness": 0}}'), (2, 1, '{"idx": 1, "s')],
    )

    def run_job(**options):
        result = resume_scoring.run(
            answers_df, checkpoint_df, store, evaluator.judge, batch_rows=10, **options
        )
        return collect_tuples(
            result.filter(result.metric == CORRECTNESS), "n_resumed", "n_fresh"
        )

    with stop_at_commit("result", skip=1):
        run_job()
    first_batch_files = Path(store.path, "passes").glob("*/00000001-*/results/*.json")
    n_uncommitted = 40 - 2 * sum(
        len(path.read_text().splitlines()) for path in first_batch_files
    )
    assert run_job() == [(1, 20)]
    assert 0 < n_uncommitted < 40 and len(tally.events()) == 40 + n_uncommitted
    assert not any("q0 " in event for event in tally.events())
    assert [case["idx"] for case in read_json_lines(store, "case_scores")] == [
        *range(21)
    ]
    assert run_job(resume=False) == run_job() == [(0, 21)]
    assert len(tally.events()) == 40 + n_uncommitted + 42


def test_judge_log_deduplicates_attempts_and_accepts_earliest_valid_reply(store):
    def make_attempts(*rows):
        defaults = {
            "stage": "base",
            "idx": 0,
            "metric": "m",
            "judge": "j",
            "ts": timestamp_at(0),
            "reply_schema": "score",
        }
        row_dicts = [
            dict(zip(("run_id", "call_id", "attempt", "reply", "error"), row))
            for row in rows
        ]
        return make_df("judge_calls", [{**defaults, **row} for row in row_dicts])

    first_batch = [
        (1, 1, 2, '{"score": 2, "reason": "late"}'),
        (1, 1, 0, "so {broken} sorry"),
        (2, 2, 4, None, "429"),
    ]
    judge_log.run(make_attempts(*first_batch, *first_batch), store)
    result = judge_log.run(
        make_attempts(*first_batch, (1, 1, 1, '{"score": 9, "reason": "early"}')), store
    )
    assert collect_tuples(result) == [
        (1, 3, 1, 9.0, "ok"),
        (2, 1, None, None, "exhausted"),
    ]
    assert collect_tuples(judge_log.read_run(store, 1), "attempt") == [(0,), (1,), (2,)]
    assert collect_tuples(
        judge_log.read_accepted(store), "attempt", "score", "reason"
    ) == [(1, 9.0, "early")]
    rejected = collect_tuples(store.read_log("rejected"), "reply", "payload", "reason")
    assert rejected == [("so {broken} sorry", "{broken}", "bad_json")]


def test_sweep_report_rerun_overwrites_only_input_runs(store):
    def write_report(run_ids, score):
        baseline_df = make_df(
            "baseline_answers",
            [(run_id, 0, 0, "q", "a", "before") for run_id in run_ids],
        )
        tuned_df = make_df(
            "tuned_answers",
            [
                (run_id, idx, "after", timestamp_at(0))
                for run_id in run_ids
                for idx in (0, 7, 7)
            ],
        )
        scores = [
            (idx, run_id, "post", idx, CORRECTNESS, score)
            for run_id in run_ids
            for idx in (0, 8)
        ]
        sweep_report.run(baseline_df, tuned_df, make_df("metric_scores", scores), store)

    def read_rows(table, *columns):
        return collect_tuples(
            sweep_report.read_report(store, table), "run_id", *columns
        )

    write_report([1, 2], 0.9)
    write_report([2], 0.0)
    assert read_rows("runs", "post_correctness") == [(1, 0.9), (2, 0.0)]
    assert read_rows("best_cases") == [(1,)]
    assert read_rows("delta_reports", "verdict") == [
        (1, "SIGNIFICANT IMPROVEMENT"),
        (2, "MARGINAL / FLAT"),
    ]
    assert read_rows("quarantined_answers", "idx") == [(1, 7), (2, 7)]
    assert read_rows("quarantined_scores", "idx") == [(1, 8), (2, 8)]


def test_live_eval_retries_within_budget_and_does_not_resend_on_rerun(store, tally):
    def endpoint(request):
        prior_attempts = sum(event.endswith(request.text) for event in tally.events())
        tally.add(f"{time.time():020.6f} {request.text}")
        if request.reply_schema == "verdicts":
            return Reply('Here: {"verdicts": [{"verdict": "yes"}, {"verdict": " No"}]}')
        if prior_attempts == 0 or "doomed" in request.text:
            raise ConnectionError("HTTP 429")
        return Reply(
            "no JSON"
            if prior_attempts == 1
            else '{"score": 8, "reason": "close\nenough"}'
        )

    qa_df = qa_rows(
        golden_eval=[
            ("Check pump", "a", "c"),
            ("doomed", "a", "c"),
            ("long", "word " * 2000, "c"),
        ]
    )
    judge = RemoteJudge(
        lambda name: endpoint,
        Budget(4, 2000, safety=1.0, reply_tokens=10),
        PacingConfig(0.4, 2),
    )
    runs_df = runs({}, {"run_id": 2, "model": "unknown"})
    for _ in range(2):
        result = live_eval.run(
            runs_df, templates(), qa_df, store, stand_ins.mirror_model, judge
        )
    assert collect_tuples((store / "skipped").latest().read("runs")) == [(2, "unknown")]
    assert "say end pump Check brief Be ask" in {
        case["generated_answer"] for case in read_json_lines(store, "answers")
    }
    assert collect_tuples(result, "metric", "n", "avg_score") == [
        (RELEVANCY, 3, 0.5),
        ("ContextualRelevancyMetric", 3, 0.5),
        (CORRECTNESS, 1, 0.8),
        ("FaithfulnessMetric", 3, 0.5),
    ]
    timestamps = [float(event.split()[0]) for event in tally.events()]
    assert len(timestamps) == 9 + 3 + 5
    assert all(
        later - earlier >= 0.4 for earlier, later in zip(timestamps, timestamps[4:])
    )
    unscored = (store / "unscored").latest()
    assert collect_tuples(unscored.read("given_up"), "idx", "error") == [
        (1, "ConnectionError: HTTP 429")
    ]
    assert collect_tuples(unscored.read("over_budget"), "idx", "metric") == [
        (2, CORRECTNESS)
    ]


def test_live_judged_eval_job_respects_budget_retries_and_resumes(
    spark, sample_tables, store, tally, stop_at_commit
):
    def load_endpoint(name):
        def send(request):
            tally.add(f"{request.attempt} {request.text}")
            return Reply(
                stand_ins.unreliable_endpoint(name)(request).text,
                len(request.text) // 4,
            )

        return send

    def run_job():
        return collect_tuples(
            live_judged_eval_job(
                spark, sample_tables, store.path, load_endpoint=load_endpoint
            )
        )

    with stop_at_commit("attempt-1"):
        run_job()
    assert (result := run_job())
    assert_same_rows(run_job(), result)
    attempts_df = (store / "attempt_log").read_log("attempts")
    n_sent = dict(collect_tuples(attempts_df.groupBy("attempt").count()))
    n_failed = dict(
        collect_tuples(
            attempts_df.filter("error IS NOT NULL AND attempt < 4")
            .groupBy("attempt")
            .count()
        )
    )
    assert (
        n_failed
        == {attempt - 1: count for attempt, count in n_sent.items() if attempt}
        != {}
    )
    error_types = {
        error.split(":")[0]
        for (error,) in collect_tuples(attempts_df.dropna(subset="error"), "error")
    }
    assert error_types == {"ConnectionError", "TimeoutError", "rejected reply"}
    # Only the calls in the interrupted commit are sent twice.
    assert len(tally.events()) == sum(n_sent.values()) + n_sent[1]
    reserved_tokens = F.sum(
        F.coalesce("total_tokens", F.lit(0))
        - len(JSON_INSTRUCTION) // 4
        - 1
        + Budget.reply_tokens
    )
    waves = collect_tuples(
        attempts_df.groupBy("judge", "attempt", "wave").agg(
            F.count("*"), reserved_tokens
        )
    )
    assert any(wave for _, _, wave, *_ in waves)
    assert all(
        calls <= Budget.calls and tokens <= Budget().tokens
        for *_, calls, tokens in waves
    )
