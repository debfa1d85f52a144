"""Tests for caching and invalidation when jobs rerun in the same directory. All texts and hosts are synthetic."""

import dataclasses
import io
import json
import threading
import time
import urllib.error
import urllib.request
from pathlib import Path

import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F

from evalframe.jobs import (
    baseline_eval,
    judge_log,
    post_eval,
    reevaluation,
    three_stage,
)
from evalframe.jobs.evaluation import Evaluator, score_cases
from evalframe.jobs.remote_judge import RemoteJudge
from evalframe.models import (
    Completion,
    Measurement,
    ProviderUnavailableError,
    Prompt,
    stand_ins,
)
from evalframe.models.chat_api import ChatApi
from evalframe.models.concurrency import ConcurrencyConfig, make_concurrent_model
from evalframe.operators.batches import RESULTS, process_incrementally
from evalframe.operators.cases import to_test_cases
from evalframe.operators.inference import generate
from evalframe.operators.judging import judge_cases
from evalframe.operators.pacing import PacingConfig
from evalframe.settings import CORRECTNESS, ReportSettings
from evalframe.sources import indexed_log
from evalframe.sources.folders import read_text
from evalframe.sources.indexed_log import IndexedLog
from evalframe.sources.versions import folder_versions, table_version
from tests.support import timestamp_at, make_df, collect_tuples
from tests.test_jobs import archive, read_json_lines, qa_rows, runs, summary

PROMPTS_SCHEMA = "idx int, model string, prompt string, question string"


def make_stub_loader(tally, **answers):
    """Return a loader whose model looks up answers by question and raises ``KeyError`` for unknown questions."""

    def answer(prompt, adapter):
        tally.add(f"ask {prompt.question}")
        return Completion(answers[prompt.question].format(adapter=adapter))

    return lambda name, adapter: lambda prompts: (
        answer(prompt, adapter) for prompt in prompts
    )


def grading(tally, **settings):
    """Return a loader whose judge scores an answer as ``weight`` times its length."""

    def judge(metric, case):
        if metric == CORRECTNESS:
            tally.add(f"judge {case.actual_output}")
        return Measurement(settings["weight"] * len(case.actual_output))

    return lambda name: judge


def calls(tally):
    return tuple(
        sum(event.startswith(prefix) for event in tally.events())
        for prefix in ("ask", "judge")
    )


def collect_correctness(result, column):
    return [
        value
        for (value,) in collect_tuples(
            result.filter(F.col("metric") == CORRECTNESS), column
        )
    ]


def test_baseline_recomputes_only_changed_results(store, tally):
    def evaluate(answer, weight, **options):
        evaluator = Evaluator(
            make_stub_loader(tally, q=answer), grading(tally, weight=weight)
        )
        result = baseline_eval.run(
            runs(), qa_rows(golden_eval=[("q", "a")]), store, evaluator, **options
        )
        return *collect_correctness(result, "avg_score"), *calls(tally)

    assert evaluate("a", 0.25) == evaluate("a", 0.25) == (0.25, 1, 1)
    assert evaluate("a", 0.125) == (0.125, 1, 2)
    assert evaluate("zzzz", 0.125) == (0.5, 2, 3)
    assert (
        evaluate("zzzz", 0.125, afresh=True) == evaluate("zzzz", 0.125) == (0.5, 3, 4)
    )


class FakeApi(ChatApi):
    """Fake client that returns its base URL as the answer and the URL's last digit as the judge score."""

    def _chat(self, model, content, **options):
        verdict = json.dumps(
            {"score": int(self.base_url[-1]), "reason": "", "verdicts": []}
        )
        return verdict if "response_format" in options else self.base_url, {}


def test_cached_answers_and_scores_are_keyed_by_provider(store):
    for model, judge in ((1, 1), (1, 2), (2, 2)):
        model_api, judge_api = (
            FakeApi(f"https://models.invalid/v{version}") for version in (model, judge)
        )
        evaluator = Evaluator(
            model_api.chat_model,
            RemoteJudge(judge_api.endpoint, pacing=PacingConfig(0)),
        )
        result = baseline_eval.run(
            runs(), qa_rows(golden_eval=[("q", "a")]), store, evaluator
        )
        assert collect_correctness(result, "avg_score") == [judge / 10]
        assert [
            case["generated_answer"] for case in read_json_lines(store, "answers")
        ] == [model_api.base_url]


def test_completed_stages_reject_changed_rows_models_or_trainers_until_reset(
    store, tally
):
    def evaluate(answer, adapter, expected="a", train=(), **options):
        def trainer(rows, runs):
            return runs.select("run_id", F.lit(adapter).alias("adapter"))

        evaluator = Evaluator(
            make_stub_loader(tally, q=answer), grading(tally, weight=0.125)
        )
        rows = qa_rows(golden_eval=[("q", expected)], train=train)
        return three_stage.run(runs(), rows, store, evaluator, trainer, **options)

    assert collect_correctness(evaluate("{adapter}", "x"), "post_avg") == [0.125]
    with pytest.raises(ValueError, match="model"):
        evaluate("other", "x")
    with pytest.raises(ValueError, match="trainer"):
        evaluate("{adapter}", "xy")
    with pytest.raises(
        ValueError, match="baseline was finished with other runs or rows"
    ):
        evaluate("{adapter}", "x", expected="corrected")
    with pytest.raises(ValueError, match="tuning was finished with other runs or rows"):
        evaluate("{adapter}", "x", train=[("new", "row")])
    evaluate("{adapter}", "xy", stages=["tuning"], afresh=True)
    with pytest.raises(FileNotFoundError, match="post"):
        three_stage.read_recorded_tables(store)
    for _ in range(2):
        assert collect_correctness(evaluate("{adapter}", "xy"), "post_avg") == [0.25]
    assert calls(tally) == (3, 3)


def test_post_eval_reports_unchanged_runs_before_judging(
    store, tally, stop_at_commit, caplog
):
    def make_files(rank):
        def make_archive(archive_id, answer):
            answers = [
                {"question": "q", "expected_answer": "a", "generated_answer": answer}
            ]
            return archive(
                archive_id,
                baseline_answers=answers,
                baseline_scores=summary(),
                adapter_config={"r": rank},
            )

        return make_df(
            "archive_files", make_archive(1, "same") + make_archive(2, "before")
        )

    evaluator = Evaluator(
        make_stub_loader(tally, q="same"), grading(tally, weight=0.125)
    )
    with stop_at_commit("result", store / "checkpoint_log"):
        post_eval.run(make_files(8), store, evaluator)
    assert read_json_lines(store / "unchanged", "runs") == [{"run_id": 1, "n_cases": 1}]
    assert "changed no answer in 1 runs" in caplog.text and calls(tally) == (2, 2)
    result = post_eval.run(
        make_files(16), store, evaluator, settings=ReportSettings(skip_unchanged=True)
    )
    assert collect_correctness(result, "archive_id") == [2] and calls(tally) == (4, 3)
    assert read_json_lines(store, "unchanged_runs") == [{"archive_id": 1, "n_cases": 1}]


def test_new_weights_at_same_path_invalidate_cached_answers(store, tally, tmp_path):
    def write_weights(archive_id, weights):
        folder = tmp_path / f"run {archive_id}.out" / "final"
        folder.mkdir(parents=True, exist_ok=True)
        (folder / "weights").write_text(weights)

    def load_model(name, adapter):
        tally.add(f"ask {Path(adapter).name}")
        return lambda prompts: [
            Completion(Path(adapter, "final", "weights").read_text()) for _ in prompts
        ]

    def evaluate():
        files = [*archive(1, **archive_docs), *archive(10, **archive_docs)]
        evaluator = Evaluator(load_model, grading(tally, weight=0.125))
        result = post_eval.run(
            make_df("archive_files", files),
            store,
            evaluator,
            adapter=f"{tmp_path}/run {{id}}.out",
        )
        return collect_correctness(result, "post_avg"), calls(tally)

    archive_docs = {
        "baseline_answers": [{"question": "q", "expected_answer": "a"}],
        "baseline_scores": summary(),
    }
    write_weights(1, "x")
    write_weights(10, "x")
    assert evaluate() == ([0.125, 0.125], (2, 2))
    write_weights(10, "xy")
    assert evaluate() == ([0.125, 0.25], (3, 3))


def test_versions_reflect_table_content_and_tolerate_missing_folders(spark, tmp_path):
    tables = [
        [],
        [("a", None)],
        [(None, "a")],
        [("a", None)] * 3,
        [("a", None), ("b", "c")],
        [("b", "c"), ("a", None)],
    ]
    versions = [table_version(make_df("x string, y string", rows)) for rows in tables]
    assert len(set(versions)) == 5 and versions[-1] == versions[-2]
    for name in (
        "{id}",
        "tuned:team:{id}",
        "https://models.invalid/{id}",
        f"{tmp_path}/absent/{{id}}",
        str(tmp_path),
    ):
        assert folder_versions(spark, name).isEmpty()


def test_reevaluation_records_provenance_failures_and_unchanged_runs(store, tally):
    cases = make_df(
        "baseline_answers",
        [(1, 0, 0, "a"), (1, 1, 1, "lost"), (2, 0, 0, "a"), (2, 1, 1, "b")],
    )
    judge = grading(tally, weight=0.25)
    old = make_stub_loader(tally, a="x", b="y")
    new = make_stub_loader(tally, a="x", b="zzz")
    for model in (old, old, new):
        reevaluation.run(cases, store, model, judge)
    assert collect_tuples(reevaluation.read_summaries(store)) == [
        (1, 1, 2, 1, 1, 0.25),
        (1, 2, 0, 0, 1, 0.25),
        (1, 3, 2, 0, 1, 0.25),
        (2, 1, 2, 2, 2, 0.25),
        (2, 2, 0, 0, 2, 0.25),
        (2, 3, 2, 1, 2, 0.5),
    ]
    assert calls(tally)[1] == 4 and tally.events().count("ask a") == 4
    assert read_json_lines(store / "unchanged", "runs") == [{"run_id": 1, "n_cases": 1}]
    assert collect_tuples(
        store.latest().read("failed_requests"), "run_id", "idx", "error"
    ) == [(1, 1, "KeyError: 'lost'")]
    provenance = set(
        collect_tuples(
            store.read_log("cases").dropna(subset="score"),
            "answer_maker",
            "score_maker",
        )
    )
    assert len(provenance) == 2 and len({judge for _, judge in provenance}) == 1


@pytest.mark.parametrize("style", ["lazy", "eager", "concurrent"])
def test_failed_requests_are_isolated_and_retried_only_on_demand(
    store, tally, tmp_path, style
):
    outage_flag = tmp_path / "outage"
    outage_flag.touch()

    def answer(prompt):
        tally.add(f"{prompt.text} in task {TaskContext.get().partitionId()}")
        if prompt.text in ("p3", "p20") and outage_flag.exists():
            raise TimeoutError("no reply")
        return Completion(prompt.text.upper())

    model = {
        "lazy": lambda prompts: map(answer, prompts),
        "eager": lambda prompts: list(map(answer, prompts)),
        "concurrent": make_concurrent_model(
            answer, ConcurrencyConfig(first_wait_seconds=0)
        ),
    }[style]

    def collect_answers(**options):
        prompts = make_df(
            PROMPTS_SCHEMA, [(idx, "m", f"p{idx}", "q") for idx in range(40)]
        )
        return collect_tuples(
            generate(prompts, lambda *_: model, store, max_tasks=2, **options),
            "idx",
            "answer",
            "error",
        )

    successful = [(idx, f"P{idx}", None) for idx in range(40)]
    expected = [
        (row[0], None, "TimeoutError: no reply") if row[0] in (3, 20) else row
        for row in successful
    ]
    assert collect_answers() == expected
    initial_calls = tally.events()
    assert {event[-1] for event in initial_calls} == {"0", "1"}
    assert (
        style == "eager"
        or sum(not event.startswith(("p3 ", "p20 ")) for event in initial_calls) == 38
    )
    outage_flag.unlink()
    assert collect_answers() == expected and tally.events() == initial_calls
    assert collect_answers(retry_failed=True) == collect_answers() == successful
    assert len(tally.events()) == len(initial_calls) + 2


def test_outage_aborts_job_after_checkpointing_and_fails_only_sent_requests(
    store, tally
):
    def answer(prompt):
        tally.add(prompt.text)
        if 15 < len(tally.events()) <= 21:
            raise ConnectionError("the provider is down")
        return Completion(prompt.text.upper())

    def load_model(name, adapter):
        return make_concurrent_model(
            answer,
            ConcurrencyConfig(
                requests=1, attempts=2, first_wait_seconds=0, outage_after=3
            ),
        )

    def collect_errors(**options):
        prompts = make_df(
            PROMPTS_SCHEMA, [(idx, "m", f"p{idx}", "q") for idx in range(40)]
        )
        return collect_tuples(
            generate(prompts, load_model, store, batch_rows=20, max_tasks=1, **options),
            "error",
        )

    with pytest.raises(ProviderUnavailableError, match="postponed 2 requests"):
        collect_errors()
    assert len(store.commits()) == 1 and len(tally.events()) == 15 + 3 * 2
    assert (
        collect_errors()
        == [(None,)] * 37 + [("ConnectionError: the provider is down",)] * 3
    )
    assert (
        collect_errors(retry_failed=True) == [(None,)] * 40
        and len(tally.events()) == 40 + 3 * 2
    )


def test_unanswered_case_counts_as_failed_and_broken_model_commits_nothing(
    store, tally
):
    rows = qa_rows(golden_eval=[("lost", "a"), ("q", "a")])
    judge = grading(tally, weight=1)
    with pytest.raises(RuntimeError, match="every trial case"):
        baseline_eval.run(
            runs(), rows, store, Evaluator(make_stub_loader(tally), judge)
        )
    assert not (store / "answer_log").commits()
    result = baseline_eval.run(
        runs(), rows, store, Evaluator(make_stub_loader(tally, q="a"), judge)
    )
    assert (
        set(collect_tuples(result, "n_samples", "n_failed", "n")) == {(2, 1, 1)}
        and calls(tally)[1] == 1
    )
    assert [
        (case["idx"], case["error"])
        for case in read_json_lines(store, "failed_requests")
    ] == [(0, "KeyError: 'lost'")]


def test_remote_model_limits_concurrent_requests(monkeypatch):
    lock = threading.Lock()
    in_flight = set()
    in_flight_counts = []
    sent = []

    def fake_urlopen(request, timeout):
        prompt = json.loads(request.data)["prompt"]
        with lock:
            sent.append(prompt)
            in_flight.add(prompt)
            in_flight_counts.append(len(in_flight))
        time.sleep(0.05)
        in_flight.remove(prompt)
        if prompt == "dead" or (prompt == "slow" and sent.count(prompt) == 1):
            raise TimeoutError("timed out")
        if prompt == "bad":
            raise urllib.error.HTTPError(
                request.full_url, 400, "Bad Request", None, None
            )
        return io.StringIO(json.dumps({"choices": [{"text": prompt}]}))

    monkeypatch.setattr(urllib.request, "urlopen", fake_urlopen)
    model = ChatApi(
        "https://models.invalid", concurrency=ConcurrencyConfig(4, 3, 0)
    ).text_model("m", None)
    texts = ["dead", "bad", "slow", *map(str, range(20))]
    completions = list(model([Prompt(text, "q") for text in texts]))
    assert [completion.answer for completion in completions] == [None, None, *texts[2:]]
    assert (
        completions[0].error == "TimeoutError: timed out"
        and "400" in completions[1].error
    )
    assert [sent.count(text) for text in texts] == [3, 1, 2, *[1] * 20] and max(
        in_flight_counts
    ) == 4


def test_batches_respect_size_limit_and_read_only_their_own_files(
    spark, store, monkeypatch
):
    input_files = []

    def process_batch(batch, n_tasks):
        input_files.extend(batch.inputFiles())
        return batch

    log = IndexedLog(store, RESULTS, ["id"], "id bigint")
    results = process_incrementally(
        spark.range(204).select((F.col("id") % 102).alias("id")),
        process_batch,
        log,
        batch_rows=3,
    )
    assert collect_tuples(results) == [(row_id, False) for row_id in range(102)]
    assert log.ranges() == [((start,), (start + 2,)) for start in range(0, 102, 3)]
    assert len(input_files) == len(set(input_files)) == 34

    index_files = []
    monkeypatch.setattr(
        indexed_log,
        "read_text",
        lambda _, path: index_files.append(path) or read_text(spark, path),
    )
    assert collect_tuples(log.lookup(spark.range(4, 5))) == [(3,), (4,), (5,)]
    assert [int(Path(path).parent.name[:8]) for path in index_files] == [34, 32]


def test_reuses_cached_items_without_shuffle_and_batches_new_items_without_key_ranges(
    spark, store
):
    log = IndexedLog(store, RESULTS, ["id"], "id bigint")
    batch_sizes = []

    def process_batch(batch, n_tasks):
        batch_sizes.append(batch.count())
        return batch

    def process(*ids):
        return process_incrementally(
            make_df(log.schema, zip(ids)),
            process_batch,
            log,
            batch_rows=4,
            in_ranges=False,
        )

    assert collect_tuples(process(*range(9))) == [
        (row_id, False) for row_id in range(9)
    ]
    rerun_df = process(*range(9))
    assert collect_tuples(rerun_df) == [(row_id, True) for row_id in range(9)]
    assert "Exchange" not in rerun_df._jdf.queryExecution().executedPlan().toString()
    assert collect_tuples(process(*[1, 7, *range(9, 14)] * 2)) == [
        (row_id, row_id < 9) for row_id in (1, 7, *range(9, 14))
    ]
    assert sum(batch_sizes) == 14 and max(batch_sizes) <= 4


def test_many_distinct_requests_to_one_model_are_not_shuffled(spark, store):
    def model(prompts):
        ids = [int(prompt.text) for prompt in prompts]
        return [
            Completion(str(row_id), row_id - previous_id)
            for previous_id, row_id in zip([0, *ids], ids)
        ]

    prompts = spark.range(0, 48_000, 1, 8).selectExpr(
        "id", "'m' AS model", "string(id) AS prompt", "'q' AS question"
    )
    answers = collect_tuples(
        generate(prompts, lambda *_: model, store), "id", "answer", "prompt_tokens"
    )
    assert [row[:2] for row in answers] == [
        (row_id, str(row_id)) for row_id in range(48_000)
    ]
    assert sum(step == 1 for *_, step in answers) > 47_900


def test_lookup_prunes_commits_by_key_range(store):
    log = IndexedLog(store, "rows", ["name", "id"], "name string, id bigint")
    store.write("rows", make_df(log.schema, [("from before the index", 0)]))
    for rows in (
        [("a", 0), ("a", 9)],
        [("a", 10), ("a", 19)],
        [],
        [("a", 15), ("b", -5)],
        [("\xe9", 2**62)],
    ):
        log.append(make_df(log.schema, rows))

    def get_scanned_commits(*keys):
        return {
            int(Path(path).parts[-3][:8])
            for path in log.lookup(make_df(log.schema, keys)).inputFiles()
        }

    assert (
        get_scanned_commits()
        == get_scanned_commits(("a", -1), ("b", 0), ("\xe9", 2**62 + 1))
        == {1}
    )
    assert get_scanned_commits(("a", 9), ("\xe9", 2**62)) == {1, 2, 6}
    assert get_scanned_commits(("a", 19)) == {1, 3, 5}
    assert get_scanned_commits(("a", 0), ("a", 20)) == {1, 2, 5}
    assert (
        dataclasses.replace(log, store=store / "empty")
        .lookup(make_df(log.schema, [("a", 1)]))
        .isEmpty()
    )


def test_incremental_load_skips_non_overlapping_commits(store):
    def make_attempts(*call_ids):
        return make_df(
            "judge_calls",
            [
                (call_id, 0, 1, "base", 0, "m", "j", timestamp_at(0))
                for call_id in call_ids
            ],
        )

    judge_log.run(make_attempts(1, 2), store)
    judge_log.run(make_attempts(5, 6), store)
    # Corrupt the first commit so that any attempt to read it fails.
    for path in Path(store.commits()[0].path, "attempts").glob("*.parquet"):
        path.write_text("no Parquet")
    judge_log.run(make_attempts(0, 6, 7), store)
    assert collect_tuples(store.latest().read("attempts"), "call_id") == [(0,), (7,)]


def test_evaluation_compresses_score_log_and_resumes_from_uncompressed_log(store):
    cases = to_test_cases(
        make_df(
            "baseline_answers",
            [(1, idx, idx, f"q {idx}", "a", "a") for idx in range(1000)],
        )
    )
    log = store / "checkpoint_log"
    judge_cases(cases.filter("idx < 500"), stand_ins.recall_judge, log)
    assert collect_tuples(
        score_cases(cases, stand_ins.recall_judge, store, 1000), "idx"
    ) == list(zip(range(1000)))
    assert collect_tuples(log.read_log(RESULTS, file_format="json"), "idx") == list(
        zip(range(1000))
    )
    raw_size, compressed_size = (
        sum(file.stat().st_size for file in Path(commit.path).rglob("part-*"))
        for commit in log.commits()
    )
    assert 5 * compressed_size < raw_size
