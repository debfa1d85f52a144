"""Tests for running user-supplied models and judges. Hosts, keys and replies are synthetic."""

import io
import json
import math
import os
import urllib.request

import pytest
from pyspark import TaskContext
from pyspark.errors import PythonException
from pyspark.sql import functions as F

from evalframe.jobs.remote_judge import RemoteJudge
from evalframe.models import Completion, Measurement, Prompt, Reply, Request, stand_ins
from evalframe.models.chat_api import ChatApi
from evalframe.operators.cases import to_test_cases
from evalframe.operators.inference import generate
from evalframe.operators.judging import as_metric_scores, judge_cases, measurement_rows
from evalframe.operators.pacing import PacingConfig
from evalframe.operators.rubrics import RUBRICS
from evalframe.operators.scores import failed_cases
from tests.support import make_df, collect_tuples

PROMPTS_SCHEMA = "idx int, model string, prompt string, question string"


def test_generate_deduplicates_requests_and_reuses_loaded_models(store, tally):
    def load_model(name, adapter):
        tally.add("load")

        def model(prompts):
            for prompt in prompts:
                tally.add(f"{name} {prompt.text}")
                yield Completion(f"{name} says {prompt.text}")

        return model

    rows = [(idx, f"m{idx % 2}", f"p{idx % 25}", "q") for idx in range(200)]
    for _ in range(2):
        answers = generate(
            make_df(PROMPTS_SCHEMA, rows), load_model, store, batch_rows=30
        )
        assert collect_tuples(answers, "idx", "answer") == [
            (idx, f"{name} says {text}") for idx, name, text, _ in rows
        ]
    model_calls = [event for event in tally.events() if event != "load"]
    assert len(model_calls) == len(set(model_calls)) == 50
    assert len(store.commits()) == 2
    assert tally.events().count("load") <= 10


def test_task_retry_does_not_duplicate_or_drop_answers(store, tally):
    loaded_models = []

    def load_model(name, adapter):
        if loaded_models and TaskContext.get().attemptNumber() == 0:
            tally.add("died")
            os._exit(1)
        loaded_models.append(name)
        return lambda prompts: [Completion(name) for _ in prompts]

    rows = [(idx, f"m{idx}", "p", "q") for idx in range(40)]
    answers = generate(make_df(PROMPTS_SCHEMA, rows), load_model, store)
    assert collect_tuples(answers, "idx", "answer") == [row[:2] for row in rows]
    assert tally.events()


def test_generate_fails_when_model_returns_too_few_answers(store):
    with pytest.raises(PythonException, match="shorter"):
        generate(
            make_df(PROMPTS_SCHEMA, [(0, "m", "p", "q")]),
            lambda name, adapter: lambda prompts: [],
            store,
        )
    assert not store.commits()


def test_judge_exception_does_not_affect_other_measurements(store):
    def judge(metric, case):
        if (metric, case.input) == ("Correctness", "breaks"):
            raise RuntimeError("x" * 500)
        return Measurement(math.nan if case.input == "no number" else 1, "raw output")

    answers = [
        {"run_id": 1, "idx": idx, "question": text}
        for idx, text in enumerate(["breaks", "no number"])
    ]
    entries = judge_cases(
        to_test_cases(make_df("baseline_answers", answers)), lambda name: judge, store
    )
    assert collect_tuples(
        measurement_rows(entries), "idx", "metric", "score", "failed", "error"
    ) == [
        (0, "AnswerRelevancyMetric", 1.0, False, None),
        (0, "Correctness", None, True, "RuntimeError: " + "x" * 86),
        (1, "AnswerRelevancyMetric", None, False, None),
        (1, "Correctness", None, False, None),
    ]
    logged = collect_tuples(
        entries.filter("idx = 0"), "measurements.raw", "measurements.error"
    )
    assert logged == [(["raw output", None], [None, "RuntimeError: " + "x" * 500])]


def test_malformed_measurement_does_not_affect_other_cases(store):
    outputs = {
        "text": Measurement("0.8"),
        "none": None,
        "bare": 0.8,
        "odd output": Measurement(0.8, ["\ud83d"]),
    }
    answers = make_df(
        "baseline_answers",
        [(1, idx, idx, question) for idx, question in enumerate(outputs)],
    )
    entries = judge_cases(
        to_test_cases(answers),
        lambda name: lambda metric, case: outputs[case.input],
        store,
    )
    actual = collect_tuples(
        measurement_rows(entries).filter("metric = 'Correctness'"),
        "idx",
        "score",
        "failed",
    )
    assert actual == [
        (0, None, True),
        (1, None, True),
        (2, None, True),
        (3, 0.8, False),
    ]
    assert collect_tuples(
        failed_cases(as_metric_scores(entries, "base")), "idx", "kind"
    ) == [(n, "failed") for n in range(3)]


def test_cached_scores_are_keyed_by_judge_and_rubric(store, tally):
    def make_loader(score):
        def judge(metric, case):
            tally.add(f"{score} {metric} {case.rubric}")
            return Measurement(score / len(case.rubric))

        return lambda name: judge

    answers = make_df("baseline_answers", [(1, 0, 0, "q")])
    for score, rubric in ((0.9, "a"), (0.1, "a"), (0.1, "ab"), (0.9, "a")):
        entries = judge_cases(
            to_test_cases(answers.withColumn("rubric", F.lit(rubric))),
            make_loader(score),
            store,
        )
        assert collect_tuples(entries, "scores.Correctness", "rubric") == [
            (score / len(rubric), rubric)
        ]
    assert len(tally.events()) == len(set(tally.events())) == 6


def test_remote_judge_rescores_only_metric_with_changed_rubric(store, tally):
    def endpoint(request):
        tally.add(request.text)
        return Reply(
            json.dumps(
                {
                    "score": 1 if "harsh" in request.text else 9,
                    "reason": "",
                    "verdicts": [],
                }
            )
        )

    cases = to_test_cases(make_df("baseline_answers", [(1, 0, 0, "q")]))
    for task, score in (("Be kind.", 0.9), ("Be harsh.", 0.1)):
        rubrics = {**RUBRICS, "Correctness": RUBRICS["Correctness"]._replace(task=task)}
        entries = RemoteJudge(
            lambda name: endpoint, pacing=PacingConfig(0), rubrics=rubrics
        ).judge_cases(cases, store)
        assert collect_tuples(entries, "scores.Correctness", "rubric") == [
            (score, task)
        ]
    assert len(tally.events()) == 3


def test_remote_judge_rescores_only_changed_answers(store, tally):
    def endpoint(request):
        tally.add(request.text)
        return stand_ins.overlap_endpoint("judge")(request)

    judge = RemoteJudge(lambda name: endpoint, pacing=PacingConfig(wave_seconds=0))
    for second_answer, score in (("seal", 1.0), ("wrong", 0.0)):
        answers = make_df(
            "baseline_answers",
            [(1, 0, 0, "a", "pump", "pump"), (1, 1, 1, "b", "seal", second_answer)],
        )
        entries = judge.judge_cases(to_test_cases(answers), store)
        assert collect_tuples(entries, "idx", "scores.Correctness") == [
            (0, 1.0),
            (1, score),
        ]
    assert len(tally.events()) == len(set(tally.events())) == 6


def test_chat_api_sends_zero_temperature_requests_with_api_key_from_env(monkeypatch):
    sent = []

    def fake_urlopen(request, timeout):
        sent.append(
            (
                request.full_url,
                request.get_header("Authorization"),
                json.loads(request.data),
            )
        )
        choice = {"text": " plain ", "message": {"content": " chat "}}
        return io.StringIO(
            json.dumps(
                {"choices": [choice], "usage": {"prompt_tokens": 3, "total_tokens": 5}}
            )
        )

    monkeypatch.setattr(urllib.request, "urlopen", fake_urlopen)
    monkeypatch.setenv("JUDGE_KEY", "not-a-key")
    api = ChatApi("https://models.invalid/v1/", "JUDGE_KEY")
    assert api.endpoint("judge")(Request("rate it", "score", 64)) == Reply(" chat ", 5)
    assert list(api.chat_model("base", None)([Prompt("ask", "q")])) == [
        Completion("chat", 3)
    ]
    assert list(api.text_model("base", "tuned")([Prompt("ask", "q")])) == [
        Completion("plain", 3)
    ]
    assert sent[0] == (
        "https://models.invalid/v1/chat/completions",
        "Bearer not-a-key",
        {
            "model": "judge",
            "temperature": 0,
            "messages": [{"role": "user", "content": "rate it"}],
            "max_tokens": 64,
            "response_format": {"type": "json_object"},
        },
    )
    assert sent[2][0] == "https://models.invalid/v1/completions"
    assert sent[2][2] == {
        "model": "tuned",
        "temperature": 0,
        "prompt": "ask",
        "max_tokens": 256,
    }


def test_missing_api_key_raises_on_endpoint_load(monkeypatch):
    monkeypatch.delenv("JUDGE_KEY", raising=False)
    with pytest.raises(RuntimeError, match="JUDGE_KEY"):
        ChatApi("https://models.invalid/v1", "JUDGE_KEY").endpoint("judge")
