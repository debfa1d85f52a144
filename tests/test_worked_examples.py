"""Test queries on small synthetic tables against hand-calculated expected results."""

import datetime
import hashlib
import json
import math

import pyarrow.parquet as pq
import pytest

from evalframe.plans.catalog import QUERIES
from evalframe.settings import ANSWER_METRICS, CONTEXT_METRICS, CORRECTNESS, RELEVANCY
from evalframe.sources.tables import SCHEMAS
from tests.support import arrow_table, assert_same_rows, timestamp_at, collect_tuples

RUN = {
    "dataset_id": 1,
    "model": "m",
    "judge": "j",
    "system_prompt": " S ",
    "lora_r": 4,
    "lora_alpha": 8,
    "epochs": 1,
    "batch_size": 1,
    "grad_accumulation": 1,
    "learning_rate": 0.1,
    "started_at": timestamp_at(0),
}


@pytest.fixture
def query(spark, tmp_path):
    def run_query(name, **tables):
        for table in SCHEMAS:
            pq.write_table(
                arrow_table(table, tables.get(table, [])), tmp_path / f"{table}.parquet"
            )
        return collect_tuples(QUERIES[name](spark, str(tmp_path)))

    return run_query


def runs(*overrides):
    return [
        {**RUN, "run_id": run_id, **override}
        for run_id, override in enumerate(overrides, start=1)
    ]


def make_measurements(*rows):
    """Build sequentially numbered rows from ``(run_id, stage, idx, score[, metric])``, defaulting to correctness."""
    return [
        (measurement_id, *row[:3], (*row, CORRECTNESS)[4], row[3])
        for measurement_id, row in enumerate(rows)
    ]


def test_cluster_transitions(query):
    scores = make_measurements(
        *[
            (1, "base", 0, 0.7, RELEVANCY),
            (1, "base", 0, 0.6999),
            (1, "post", 0, 0.7, RELEVANCY),
            (1, "post", 0, 0.7),
        ],
        *[
            (1, stage, 1, 0.9, metric)
            for stage in ("base", "post")
            for metric in ANSWER_METRICS
        ],
        *[
            (1, "post", 1, math.nan, RELEVANCY),
            (1, "post", 2, 1.0),
            (1, "post", 9, 1.0, RELEVANCY),
        ],
    )
    actual = query(
        "cluster_transitions",
        baseline_answers=[(1, idx, idx) for idx in range(4)],
        metric_scores=scores * 2,
    )
    counts = {("B", "A"): 1, ("A", "C"): 1, ("C", "C"): 2}
    assert actual == [
        (1, a, b, counts.get((a, b), 0), counts.get((a, b), 0) / 4)
        for a in "ABC"
        for b in "ABC"
    ]


def test_find_single_setting_changes(query):
    sweep = runs(
        {"weight_decay": None},
        {"weight_decay": 0.0, "lora_r": 8},
        {"lora_r": 16, "learning_rate": math.nan},
        {"lora_r": 16, "learning_rate": math.nan, "weight_decay": 0.5},
        {
            "lora_r": 32,
            "learning_rate": math.nan,
            "weight_decay": 0.5,
            "judge": "other",
        },
        {"epochs": 3, "started_at": timestamp_at(-1)},
    )
    scores = make_measurements(
        (1, "post", 0, 0.2),
        (1, "post", 1, 0.4),
        (2, "post", 0, 0.3),
        (6, "post", 0, 0.8),
        (4, "post", 0, 1),
    )
    assert_same_rows(
        query("isolated_changes", eval_runs=sweep, metric_scores=scores),
        [
            (1, 6, "epochs", 3.0, 1.0, 0.8, 0.3, -0.5),
            (2, 1, "lora_r", 4.0, 8.0, 0.3, 0.3, 0.0),
            (4, 3, "weight_decay", 0.0, 0.5, None, 1.0, None),
        ],
    )


def test_hard_questions(query):
    # Row 10 is hard, 11 was passed once, 12 has scores from one run only, and 13 is hard but not in the dataset.
    cases = [
        (1, 0, 10, "unscored"),
        (2, 5, 10, None),
        (3, 0, 10, "later"),
        (2, 0, 11),
        (3, 1, 11),
    ]
    cases += [(2, 1, 12), (2, 2, 12), (3, 2, 12), (2, 3, 13, "lost"), (3, 3, 13, "too")]
    case_scores = [math.inf, 0.6999, 0.1001, 0.7, 0.0, 0.1, 0.1, None, 0.0, 0.5]
    scores = make_measurements(
        (3, "post", 0, 0.9),
        *[
            (run, "post", idx, score)
            for (run, idx, *_), score in zip(cases, case_scores)
        ],
    )
    actual = query(
        "hard_questions",
        baseline_answers=cases,
        metric_scores=scores,
        qa_rows=[(10, 7, "train", "oil")],
    )
    assert_same_rows(
        actual,
        [(10, 7, "oil", None, 2, 0.4, 0.6999), (13, None, None, "lost", 2, 0.25, 0.5)],
    )


def test_judge_agreement(query):
    answers = {
        1: ["same", "same", None, "mine"],
        2: ["same", "same", None, "other"],
        3: ["same", "same"],
    }
    run_scores = {1: [0.7, None, 1, 1], 2: [0.69, 0.1, 1, 1], 3: [0.0, 0.3]}
    cases = [
        (run, idx, idx, "q", "a", answer)
        for run in answers
        for idx, answer in enumerate(answers[run])
    ]
    scores = make_measurements(
        *[
            (run, "base", idx, score)
            for run in run_scores
            for idx, score in enumerate(run_scores[run])
        ]
    )
    eval_runs = runs({"judge": "a"}, {"judge": "Z"}, {"judge": "a"})
    actual = query(
        "judge_agreement",
        eval_runs=eval_runs,
        baseline_answers=cases,
        metric_scores=scores,
    )
    assert_same_rows(actual, [("Z", "a", 2, 0.395, 0.5, 0.105, 0.5)])


def test_sweep_leaderboard(query):
    scores = make_measurements(
        *[
            (1, "post", 0, 0.3),
            (1, "base", 0, 0.5),
            (2, "post", 0, 0.2),
            (2, "post", 1, 0.4),
            (2, "base", 0, 0.3),
        ],
        *[
            (3, "post", 0, 0.9),
            (4, "post", 0, 0.9),
            (4, "post", 0, None),
            (5, "post", 0, 0.0),
            (9, "post", 0, 1.0),
        ],
    )
    losses = [
        (1, 1, 5, None, 0.1),
        (2, 1, 5, None, 2.0),
        (3, 1, 10, None, 1.5),
        (4, 2, 5, None, -math.inf),
    ]
    sweep = runs({}, {}, {}, {}, {"judge": "k"})
    assert_same_rows(
        query(
            "sweep_leaderboard",
            eval_runs=sweep,
            metric_scores=scores,
            trainer_log=losses,
        ),
        [
            (3, 1, "j", "m", 1, 1, 0.9, None, None),
            (1, 1, "j", "m", 2, 1, 0.3, -0.2, 1.5),
            (2, 1, "j", "m", 3, 2, 0.3, 0.0, None),
            (5, 1, "k", "m", 1, 1, 0.0, None, None),
        ],
    )


def test_flag_overfit_runs(query):
    entries = [
        *[
            (1, 5, 3.0, 1.0),
            (1, 10, 2.5, 1.0),
            (1, 15, 9.0, None),
            (1, 15, None, 1.5),
            (1, 15, 2.0, None),
        ],
        *[
            (1, 20, 1.0, None),
            (1, 25, 1.0, math.nan),
            (2, 5, 1.0, 1.0),
            (2, 10, 1.0, 3.0),
            (3, 5, None, 1.0),
        ],
    ]
    actual = query(
        "overfit_runs",
        trainer_log=[(log_id, *entry) for log_id, entry in enumerate(entries)] * 2,
    )
    assert actual == [
        (1, 3, 5, 15, 0.5, 1.0, -0.5, True),
        (2, 2, 5, 10, 2.0, 0.0, 2.0, False),
    ]


def test_length_audit(query):
    # Prompt length is the question length plus 6 characters; the full text adds the answer plus 1 character.
    texts = [
        ("train", " q ", "\N{WRENCH}" * 4091),
        ("train", "q", "a" * 4092),
        ("train", "q" * 4094, "a" * 7),
        ("train", "q" * 9000, None),
        ("golden_eval", "qq", "a" * 9000),
        ("test", "q", "a"),
    ]
    rows = [
        dict(row_id=n, dataset_id=1, split=split, question=q, answer=a)
        for n, (split, q, a) in enumerate(texts)
    ]
    sweep = runs({}, {"model": "unknown"})
    actual = query(
        "length_audit",
        eval_runs=sweep,
        chat_templates=[("m", "<", ">", ".")],
        qa_rows=rows,
    )
    assert actual == [
        (1, "golden_eval", 1, 0, 0.0, 0, 2, 0),
        (1, "train", 3, 2, 2 / 3, 1, 1027, 4),
    ]


def test_case_metric_grid(query):
    # Run 1 has context in exactly four of five cases. In run 2 an empty list takes precedence over the only context.
    contexts = {
        9: (" ", None),
        2: (None, [""]),
        4: ("c", None),
        7: ("c", None),
        0: ("", None),
    }
    cases = [
        (1, idx, 0, None, None, None, *context) for idx, context in contexts.items()
    ]
    actual = query(
        "case_metric_grid",
        baseline_answers=[*cases, (2, 3, 0, None, None, None, "c", [])],
    )
    expected = [
        (run, stage, idx, metric, position, len(indexes) * len(metrics))
        for run, stage, indexes, metrics in [
            (1, "base", [0, 2, 4, 7, 9], ANSWER_METRICS + CONTEXT_METRICS),
            (1, "post", [0, 2, 4, 7, 9], ANSWER_METRICS),
            (2, "base", [3], ANSWER_METRICS),
            (2, "post", [3], ANSWER_METRICS),
        ]
        for position, (idx, metric) in enumerate(
            (idx, metric) for idx in indexes for metric in metrics
        )
    ]
    assert (
        actual == sorted(expected)
        and (1, "base", 9, "ContextualRelevancyMetric", 19, 20) in actual
    )


def test_misplaced_cases(query):
    # Case 2 does not exist, so its scores are excluded from the lists. Correctness scoring failed for case 0,
    # leaving [0.9, 0.1, 0.7] to be matched by position to cases 0, 1, 3 and 4, so case 4 gets no score.
    relevancy = [
        (1, "post", idx, 0.0 if idx == 2 else 0.9, RELEVANCY) for idx in range(5)
    ]
    correctness = [
        (1, "post", idx, score) for idx, score in enumerate([None, 0.9, 1.0, 0.1, 0.7])
    ]
    # Run 2 has no missing scores, so its index gap causes no misalignment.
    complete_scores = [(2, "post", 6, 1.0, metric) for metric in ANSWER_METRICS]
    cases = [(1, 0, 0), (1, 1, 0), (1, 3, 0), (1, 4, 0), (2, 6, 0)]
    actual = query(
        "misplaced_cases",
        baseline_answers=cases,
        metric_scores=make_measurements(*relevancy, *correctness, *complete_scores),
    )
    assert actual == [
        (1, 0, "B", "A"),
        (1, 1, "A", "B"),
        (1, 3, "B", "A"),
        (1, 4, "A", "B"),
    ]


def test_learning_rate_schedule(query):
    rows = [
        dict(row_id=row_id, dataset_id=1, split="train", question="q", answer="a")
        for row_id in range(7)
    ]
    sweep = runs({"batch_size": 2}, {"batch_size": 7}, {"epochs": 0}, {"dataset_id": 2})
    assert_same_rows(
        query("learning_rate_schedule", eval_runs=sweep, qa_rows=rows),
        [
            (1, 1, 0.0, True, False),
            (1, 2, 0.1, False, False),
            (1, 3, 0.075, False, False),
            (1, 4, 0.025, False, False),
            (2, 1, 0.0, True, False),
        ],
    )


def test_score_pages(query):
    scores = make_measurements(
        *[(1, "post", idx, 0.5) for idx in (65_536, 65_535, 3, 0, -1)],
        (1, "post", 3, None),
    )
    actual = query("score_pages", metric_scores=scores)
    pages = [
        (page, [item["idx"] for item in page_scores])
        for *_, page, page_scores in actual
    ]
    assert pages == [(-1, [-1]), (0, [0, 65_535]), (1, [65_536])]


def test_archive_audit_job(query):
    entries = [
        {
            "idx": 0,
            "scores": {
                "ok": 0.7,
                "count": True,
                "mean": 0.5,
                "rate": 0.6999,
                "bare": 1,
                "x": "1",
            },
        },
        {"idx": 0, "scores": {"ok": 0}},
        {"idx": 1.0, "scores": {"ok": 0}},
        7,
        {"idx": 2, "scores": {"ok": False}},
    ]
    reported = {
        "ok": (2, 0.3505, 0.5),
        "count": (2, 0, 0),
        "mean": (1, 0.5006, 1),
        "rate": (1, 0.7, 1),
        "x": (1.0, 1, 1),
    }
    metrics = {
        name: dict(zip(("n", "avg_score", "pass_rate"), stats))
        for name, stats in reported.items()
    }
    summary = {
        "superseded": [{"idx": 5, "scores": {"old": 1}}],
        "metrics": metrics,
        "per_case": entries,
    }
    content = json.dumps(summary).replace("superseded", "per_case")
    files = [
        (1, "baseline_scores.json", content),
        (2, "baseline_scores.json", content[:-1]),
    ]
    assert query("archive_audit_job", archive_files=files) == [
        (1, "bare", 1, 1.0, 1.0, None, None, None, "unstated"),
        (1, "count", 1, 1.0, 1.0, 2, 0.0, 0.0, "count"),
        (1, "mean", 1, 0.5, 0.0, 1, 0.5006, 1.0, "mean"),
        (1, "ok", 2, 0.35, 0.5, 2, 0.3505, 0.5, "ok"),
        (1, "rate", 1, 0.6999, 0.0, 1, 0.7, 1.0, "pass_rate"),
        (1, "x", 0, None, None, None, 1.0, 1.0, "unstated"),
    ]


def test_train_text_repair_job(query):
    # The conversations are synthetic test data.
    current = "[[ask]]\nS\n\nq[[end]]\n[[say]]\na[[end]]\n"
    legacy = "<bos><|turn>system\nx<turn|>\n<start_of_turn>user\n?[[end]]\n<|turn>assistant\n a\xa0<end_of_turn>\n"
    extra_turns = "[[ask]]\n<bos>[[end]][[end]]\n[[say]]\n[[end]]\n" * 5000
    malformed = [
        None,
        "",
        current[:-1],
        current + " ",
        f" {current}",
        current + "<bos>",
        "[[ask]]\n" + current,
    ]
    rows = [
        (text_id, 1, "m", " S ", " q", text)
        for text_id, text in enumerate([current, legacy + extra_turns, *malformed])
    ]
    rows += [(20, 1, "m", "S", None, None), (21, 1, "other", "S", None, None)]
    templates = [("m", "[[ask]]\n", "[[say]]\n", "[[end]]\n")]
    assert query(
        "train_text_repair_job", train_texts=rows, chat_templates=templates
    ) == [
        (0, "unchanged", current),
        (1, "repaired", current + extra_turns),
        *[(text_id, "unparsable", None) for text_id in range(2, 9)],
        (20, "no_question", None),
        (21, "no_template", None),
    ]


def test_best_checkpoint(query):
    losses = [
        (1, 5, 0.5),
        (1, 10, 0.1),
        (1, 15, 0.5),
        (1, 20, math.nan),
        (1, 25, -math.inf),
        (1, 10, 0.9),
    ]
    losses += [
        (1, 30, None),
        *[(2, step, math.inf) for step in (5, 10, 15, 20)],
        (3, 5, 2.0),
        (4, 5, None),
    ]
    log_rows = [
        (log_id, run_id, step, 1.0, loss)
        for log_id, (run_id, step, loss) in enumerate(losses)
    ]
    assert query("best_checkpoint", trainer_log=log_rows * 2) == [
        (1, 5, 5, 0.5, [5, 20, 25]),
        (2, 4, None, None, [10, 15, 20]),
        (3, 1, 5, 2.0, [5]),
    ]


def make_train_rows(count):
    """Build ``count`` valid training rows, plus one row with no answer and one in the validation split."""
    rows = [{"split": "train", "answer": ""}] * count + [
        {"split": "train"},
        {"split": "validation", "answer": "a"},
    ]
    return [
        {"row_id": row_id, "dataset_id": 1, "question": "q", **row}
        for row_id, row in enumerate(rows)
    ]


def test_training_manifest(query):
    first, second, third = sorted(
        range(3), key=lambda row_id: hashlib.md5(b"42:%d" % row_id).hexdigest()
    )
    sweep = runs(
        {"epochs": 2, "batch_size": 2, "grad_accumulation": 2},
        {"epochs": 2},
        {"batch_size": 0},
    )
    actual = query("training_manifest", eval_runs=sweep, qa_rows=make_train_rows(3))
    assert actual[:6] == sorted(
        [
            (1, 0, first, 0, 0, 1, True, False),
            (1, 0, second, 1, 0, 1, True, False),
            (1, 0, third, 2, 1, 1, True, False),
            (1, 1, first, 3, 1, 1, True, False),
            (1, 1, second, 4, 2, 2, False, False),
            (1, 1, third, 5, 2, 2, False, False),
        ]
    )
    flagged = [row for row in actual[6:] if any(row[-2:])]
    assert len(actual) == 12 and flagged == [
        (2, 0, first, 0, 0, 1, True, False),
        (2, 1, second, 4, 4, 5, False, True),
    ]


def test_training_steps(query):
    sweep = runs(
        {"batch_size": 4, "grad_accumulation": 4},
        {"epochs": 100},
        {"dataset_id": 2},
        {"epochs": 0},
    )
    assert query("training_steps", eval_runs=sweep, qa_rows=make_train_rows(241)) == [
        (1, 241, 16, 16, 1, 3, False),
        (2, 241, 1, 24_100, 723, 4820, False),
        (3, 0, 1, 0, 0, 0, True),
        (4, 241, None, None, None, None, None),
    ]


def test_context_coverage(query):
    at_threshold = [{"context": "", "retrieval_context": [None]}] * 4 + [
        {"context": "c", "retrieval_context": []}
    ]
    splits = {
        "a": at_threshold,
        "b": [{"passage": " "}] * 3 + [{"passage": ""}],
        "c": [{}, {"context": "too late"}],
    }
    rows = [
        {"dataset_id": 1, "split": split, **row}
        for split in splits
        for row in splits[split]
    ]
    assert query(
        "context_coverage",
        qa_rows=[{"row_id": row_id, **row} for row_id, row in enumerate(rows)],
    ) == [
        (1, "a", "retrieval_context", 5, 4, True, [*ANSWER_METRICS, *CONTEXT_METRICS]),
        (1, "b", "passage", 4, 3, False, [*ANSWER_METRICS]),
        (1, "c", None, 2, 0, False, [*ANSWER_METRICS]),
    ]


def test_detect_template(query):
    texts = [
        (1, "<start_of_turn>user"),
        (1, "<start_of_turn>user <|turn>users"),
        (2, None),
        (2, "<|turn>User"),
    ]
    rows = [
        (text_id, export_id, "m", "S", "q", text)
        for text_id, (export_id, text) in enumerate(texts)
    ]
    assert query("detect_template", train_texts=rows) == [
        (
            0,
            1,
            "start_of_turn",
            "<start_of_turn>user\n",
            "<start_of_turn>model\n",
            "start_of_turn",
            True,
        ),
        (1, 1, "turn", "<|turn>user\n", "<|turn>model\n", "start_of_turn", False),
        (2, 2, "unknown", None, None, "unknown", True),
        (3, 2, "unknown", None, None, "unknown", True),
    ]


def test_find_format_mismatches(query):
    prompt = "<u>S\n\n\N{WRENCH}<e><m>"
    texts = [
        prompt,
        prompt + "answer",
        prompt[:-1],
        prompt.lower(),
        prompt.replace("<e>", " "),
        "",
        None,
    ]
    rows = [("m", "\t\N{WRENCH} ", text) for text in texts] + [
        ("m", None, None),
        ("other", None, None),
    ]
    rows = [
        (text_id, 9, model, " S ", *rest) for text_id, (model, *rest) in enumerate(rows)
    ]
    assert query(
        "format_mismatches",
        train_texts=rows,
        chat_templates=[("m", "<u>", "<m>", "<e>")],
    ) == [
        *[
            (text_id, 9, "differs", length)
            for text_id, length in ((2, 12), (3, 3), (4, 7), (5, 0))
        ],
        (6, 9, "no_text", None),
        (7, 9, "no_question", None),
        (8, 9, "no_template", None),
    ]


def test_render_conversations(query):
    # The conversations are synthetic test data.
    turns = [
        (0, "assistant", "Hi"),
        (3, "user", " b "),
        (3, "user", "a"),
        (9, "system", "S "),
        (5, "model", ""),
    ]
    turns += [(None, "user", "x"), (4, "user", None), (4, "User", "x")]
    rows = [(1, *turn) for turn in turns * 2] + [(2, 0, "assistant", "alone")]
    messages = ["model\nHi", "user\nS\n\nb", "user\na", "model\n"]
    assert query("render_conversations", conversations=rows) == [
        (1, 4, "".join(f"<|turn>{message}<turn|>\n" for message in messages))
    ]


def test_pending_cases_and_merged_scores(query):
    # The malformed lines are synthetic test data.
    lines = [
        '{"idx": 0, "scores": {"a": true, "Z": 0.5, "t": "1"}}',
        '{"idx": 0, "scores": {"a": 0}}',
        '{"idx": 1}',
    ]
    lines += ['{"idx": 2.0}', '{"idx": 3}{"idx": 3}', '{"idx": 9}']
    tables = {
        "checkpoint_lines": [(line_id, 1, line) for line_id, line in enumerate(lines)],
        "baseline_answers": [
            *[(1, idx, 10 + idx, f"q{idx}") for idx in range(4)],
            (2, 0, 10),
        ],
        "metric_scores": make_measurements(
            *[(1, "base", idx, 0.25) for idx in (1, 2, 3)],
            (1, "base", 3, None),
            (2, "post", 0, 1.0),
        ),
    }
    assert query("pending_cases", **tables) == [
        (1, 2, 12, "q2"),
        (1, 3, 13, "q3"),
        (2, 0, 10, None),
    ]
    assert query("merge_scored", **tables) == [
        (
            1,
            0,
            "checkpoint",
            [{"metric": "Z", "score": 0.5}, {"metric": "a", "score": 1.0}],
        ),
        (1, 1, "checkpoint", []),
        (1, 2, "fresh", [{"metric": CORRECTNESS, "score": 0.25}]),
        (1, 3, "fresh", []),
        (1, 9, "checkpoint", []),
    ]


def test_score_lists(query):
    scores = make_measurements(
        *[(1, "base", idx, idx / 4) for idx in (2, 1, 0)],
        (1, "base", 1, math.nan),
        (1, "post", 0, 1.0),
    )
    assert query(
        "score_lists", metric_scores=scores + [(9, 2, "base", 0, CORRECTNESS, None)]
    ) == [
        (
            1,
            "base",
            CORRECTNESS,
            2,
            [{"idx": 0, "score": 0.0}, {"idx": 2, "score": 0.5}],
            1,
        ),
        (1, "post", CORRECTNESS, 1, [{"idx": 0, "score": 1.0}], None),
    ]


def attempts(*overrides):
    """Build two copies of each judge call attempt. The default prompt (7 code points) is estimated at 1,025 tokens."""
    defaults = {
        "attempt": 0,
        "run_id": 1,
        "stage": "base",
        "judge": "j",
        "ts": timestamp_at(0),
        "prompt": "\N{WRENCH}" * 7,
    }
    return [
        {**defaults, "call_id": call_id, **override}
        for call_id, override in enumerate(overrides)
    ] * 2


def test_charged_tokens(query):
    calls = attempts(
        {"reply": "r", "total_tokens": 30},
        {"reply": ""},
        {"total_tokens": 99},
        {"judge": "J"},
    )
    assert query("charged_tokens", judge_calls=calls) == [
        (1, "base", "J", 1, 0, 0, 0, 1025, 1025),
        (1, "base", "j", 3, 2, 1, 1055, 3075, 4130),
    ]


def test_judge_error_report(query):
    errors = ["HTTP 14290", "RATE_LIMIT", "", "x" * 100 + "a", "x" * 100 + "b"]
    retries = [
        {"call_id": 9, "attempt": attempt, "error": error}
        for attempt, error in enumerate(errors)
    ]
    calls = attempts(
        *retries,
        {"ts": timestamp_at(86_399.9)},
        {"ts": timestamp_at(86_400)},
        *[{"judge": "k", "error": e} for e in "aB"],
    )
    assert query("judge_error_report", judge_calls=calls) == [
        ("j", datetime.date(2025, 1, 6), 6, 2, 2, 3, 50, "x" * 100),
        ("j", datetime.date(2025, 1, 7), 1, 1, 0, 0, 0, None),
        ("k", datetime.date(2025, 1, 6), 2, 2, 0, 2, 10, "B"),
    ]


def test_token_estimate_fit(query):
    # The fitted line 1023 + x / 2 has residuals -1, 2 and -1; the fixed estimate has residuals -2, 2 and 0.
    points = [
        {"prompt": "x" * length, "total_tokens": tokens}
        for length, tokens in ((0, 1022), (4, 1027), (8, 1026))
    ]
    actual = query(
        "token_estimate_fit",
        judge_calls=attempts(*points, {}, {"judge": "k", "total_tokens": 1020}),
    )
    expected = [
        ("j", 3, 0.5, 1023.0, math.sqrt(2), math.sqrt(8 / 3), 1),
        ("k", 1, None, None, None, 5.0, 0),
    ]
    assert_same_rows(actual, expected)


def make_paired_measurements(*pairs):
    return make_measurements(
        *[
            (1, stage, idx, s)
            for idx, pair in enumerate(pairs)
            for stage, s in zip(("base", "post"), pair)
        ]
    )


def test_category_delta(query):
    actual = query(
        "category_delta",
        qa_rows=[
            (0, 1, "s", "oil"),
            (1, 1, "s", "oil"),
            (2, 1, "s", "Oil"),
            (3, 1, "s", None),
        ],
        baseline_answers=[(1, idx, idx) for idx in range(5)],
        metric_scores=make_paired_measurements(
            (0.1, 0.3), (0.2, 0.0), (0.7, None), (0.5, 1.0), (math.nan, 0.5), (1.0, 1.0)
        ),
    )
    expected = [
        (1, "Oil", 1, 0, 0.7, None, 1.0, None, None),
        (1, "oil", 2, 2, 0.15, 0.15, 0.0, 0.0, 0.0),
        (1, "unknown", 1, 2, 0.5, 0.75, 0.0, 0.5, 0.25),
    ]
    assert_same_rows(actual, expected)
    assert actual[1][-1] == 0


def test_paired_delta(query):
    # The deltas are 0.5, 0.5, -0.25 and 0: their mean is 3/16, and the sum of squared deviations is 27/64.
    scores = make_paired_measurements(
        (0.25, 0.75), (0.0, 0.5), (0.75, 0.5), (0.7, 0.7), (None, 1.0)
    )
    actual = query(
        "paired_delta",
        metric_scores=[
            *scores,
            (20, 2, "base", 0, "m", 0.5),
            (21, 2, "post", 0, "m", 1.0),
        ],
    )
    assert_same_rows(
        actual,
        [
            (1, CORRECTNESS, 4, 2, 1, 1, 1, 1, 3 / 16, 3 / 16),
            (2, "m", 1, 1, 0, 0, 1, 0, 0.5, None),
        ],
    )


def test_threshold_sweep(query):
    scores = make_paired_measurements(
        (0.5, 0.6), (0.6999, 0.7), (None, 0.8), (None, 7.0)
    )
    actual = query(
        "threshold_sweep",
        metric_scores=[
            *scores,
            (20, 2, "post", 0, "m", 0.5),
            (21, 3, "base", 0, "m", 1),
        ],
    )
    pass_rates = [(50, 1, 1), (60, 0.5, 1), (70, 0, 0.75), (80, 0, 0.5), (90, 0, 0.25)]
    assert actual[:5] == [
        (1, CORRECTNESS, threshold, base, post, post - base)
        for threshold, base, post in pass_rates
    ]
    assert actual[5:] == [
        (2, "m", threshold, 0, threshold == 50, threshold == 50)
        for threshold, _, _ in pass_rates
    ]


def test_answer_drift(query):
    answers = [
        (1, "ab", "ab"),
        (1, "\xe9", "e\u0301"),
        (1, "abc", None),
        (1, "ab", "Ab"),
        (2, None, ""),
        (3, "x", "y"),
    ]
    baseline = [
        (run_id, idx, idx, "q", "a", before)
        for idx, (run_id, before, _) in enumerate(answers)
    ]
    tuned = [
        (run_id, idx, after, timestamp_at(0))
        for idx, (run_id, _, after) in enumerate(answers[:-1])
    ] + [(2, 9, "z", timestamp_at(0))]
    assert query(
        "answer_drift", baseline_answers=baseline, tuned_answers=tuned * 2
    ) == [
        (1, 4, 1, 1, 1, 2.0, 1.5, False),
        (2, 1, 1, 0, 1, 0.0, 0.0, True),
    ]
