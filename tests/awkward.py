"""Generate small input tables with the edge cases that the schemas allow.

They contain negative, very large and sparse IDs, a skewed run that holds a third of the rows, ties, duplicates,
unmatched join keys and malformed JSON. All texts, chat turns and corrupted lines are synthetic.
"""

import json
import math
import random
from pathlib import Path

import pyarrow.parquet as pq

from evalframe.settings import ANSWER_METRICS, CONTEXT_METRICS
from tests.support import arrow_table, timestamp_at

RUN_IDS = [1, -7, 0, 2**40, *range(2, 22)]
DATASET_IDS = [1, -3, 2**50, 4, 5, 6, 7]
IDX_VALUES = [0, 1, 2, 4, -1, 70_000, 2**41, *range(5, 70)]
JUDGES = ["judge-a", "judge-b", "Judge-A", ""]
MODELS = {
    "turns": ("<|turn>user\n", "<|turn>model\n", "<turn|>\n"),
    "starts": ("<start_of_turn>user\n", "<start_of_turn>model\n", "<end_of_turn>\n"),
    "brackets": ("[[ask]]\n", "[[say]]\n", "[[end]]\n"),
}
SCORES = [
    0.0,
    0.1,
    0.25,
    0.5,
    0.6,
    0.6996,
    0.7,
    0.7,
    0.8125,
    1.0,
    1.0,
    7.0,
    -0.5,
    0.0005,
    None,
    math.nan,
    math.inf,
]
ERRORS = [
    None,
    None,
    None,
    "",
    "HTTP 14290",
    "RATE_LIMIT hit",
    "rate limit",
    "\N{SNOWMAN}" * 120,
]
PADDING = [
    "",
    "",
    " ",
    "\t\n",
    "\x1c",
    "\x85",
    "\N{IDEOGRAPHIC SPACE}",
    "\N{ZERO WIDTH SPACE}",
]
WORDS = 'Check check the brake pump hose 25 Nm oil seal gr\xfcn \N{WRENCH} a_b "quoted" back\\slash \x00'.split()

REPLIES = [
    '{"score": 7, "reason": "fine"}',
    '{"score": 1, "score": 6.5e0, "reason": "line\nbreak", "extra": {"a": 1, "a": 2}}',
    '{"score": "7", "reason": "text"}',
    '{"score": true, "reason": "flag"}',
    '{"score": 3, "reason": 3}',
    '{"score": 3, "reason": "first", "reason": null}',
    '{"Score": 3, "reason": "case"}',
    '{"score": NaN, "reason": ""}',
    '{"score": 3, "reason": "comma",}',
    'Sure!\n```json\n{"verdicts": [{"verdict": "no", "verdict": "yes"}, {"verdict": ""}]}\n```',
    '{"verdicts": []}',
    '{"verdicts": [{"verdict": "yes"}, "yes"]}',
    '{"verdicts": [null]}',
    '{"verdicts": {"verdict": "yes"}}',
    '{"verdicts": "[]"}',
    '[{"score": 7, "reason": "wrapped"}]',
    '{"verdicts": []} {"verdicts": []}',
    '{"verdicts": []}, {"verdicts": []}',
    "{'score': 7}",
    "} backwards {",
    " ```json\n 12.50 \n``` bye",
    "```JSON\ntrue",
    "``````",
    '"tab\tinside"',
    "null",
    "",
    None,
]
LINES = [
    '{"idx": #, "question": "caf\\u00e9", "scores": {"Correctness": 0.7, "AnswerRelevancyMetric": 0.25}}',
    ' {"idx": #, "scores": {"Correctness": true, "z": false, "text": "0.8", "none": null, "list": [1]}}\t',
    '{"idx": 999, "idx": #, "question": 5, "scores": {"Correctness": 0.1, "Correctness": 9e-1}}',
    '{"idx": #, "scores": {"Correctness": 1, "Correctness": "later text"}}',
    '{"idx": #, "scores": [0.5]}',
    '{"idx": #, "scores": {}}',
    '{"idx": #}',
    '{"idx": #.0}',
    '{"idx": "#"}',
    '{"idx": true}',
    '{"idx": #}{"idx": #}',
    '{"idx": #, "question": "raw\ttab"}',
    '{"idx": #, "scores": {"Correctness": NaN}}',
    '[{"idx": #}]',
    "{'idx': #}",
    '{"idx": #, "sco',
    " ",
]


def write_tables(output_dir: Path, seed: int = 0) -> None:
    for name, rows in _TableGenerator(seed).build().items():
        pq.write_table(arrow_table(name, rows), output_dir / f"{name}.parquet")


class _TableGenerator(random.Random):
    def build(self) -> dict[str, list]:
        qa_rows = self.qa_rows()
        cases = [
            (run_id, idx)
            for run_id in [*RUN_IDS[:-2], 404]
            for idx in IDX_VALUES[: 70 if run_id == 1 else 6]
        ]
        row_ids = [row["row_id"] for row in qa_rows[:60]] + [404]
        return {
            "qa_rows": qa_rows,
            "eval_runs": [self.run(run_id) for run_id in RUN_IDS],
            "chat_templates": [(model, *markers) for model, markers in MODELS.items()],
            "baseline_answers": [
                self.answer(*case, self.choice(row_ids)) for case in cases
            ],
            "tuned_answers": self.copied(
                [
                    (*case, self.text(), timestamp_at(0))
                    for case in self.most(cases) + [(1, 404)]
                ]
            ),
            "metric_scores": self.copied(
                self.measurements([*cases, (1, 404), (505, 0)])
            ),
            "checkpoint_lines": self.log_lines([*cases, (505, 0)]),
            "judge_calls": self.copied(self.attempts(cases)),
            "trainer_log": self.copied(
                [self.logged_step(log_id) for log_id in range(-20, 200)]
            ),
            "train_texts": [self.train_text(text_id) for text_id in range(-20, 120)],
            "archive_files": [
                (archive_id, *file)
                for archive_id in range(-3, 30)
                for file in self.most(self.archive())
            ],
            "conversations": self.copied([self.turn() for _ in range(150)]),
            "base_weights": [
                (model, token, next_token, self.choice([*SCORES, 900.0, -math.inf]))
                for model in ("turns", "starts", "unused")
                for token in (-1, 10, 32, 101, 195, 256)
                for next_token in self.sample(range(-2, 258), 90)
            ],
        }

    def most(self, items: list) -> list:
        return [item for item in items if self.random() < 0.9]

    def copied(self, rows: list) -> list:
        rows = rows + self.choices(rows, k=len(rows) // 5) + rows[:1] * 30
        return self.sample(rows, len(rows))

    def text(self) -> str | None:
        if self.random() < 0.15:
            return self.choice([None, "", " ", "\N{SNOWMAN}", "long answer " * 600])
        return (
            self.choice(PADDING)
            + " ".join(self.choices(WORDS, k=self.randint(1, 8)))
            + self.choice(PADDING)
        )

    def texts(self) -> list[str | None] | None:
        return self.choice([None, [], [None], *[[self.text() for _ in range(3)]] * 12])

    def qa_rows(self) -> list[dict]:
        aliases = [
            ("question", "answer", "context"),
            ("question", "answer", "retrieval_context"),
            ("question", "input", "answer", "output", "passage", "background"),
            ("instruction", "completion"),
            ("query",),
            ("question", "answer", "reference"),
        ]
        splits = (
            ["train"] * 5 + ["golden_eval"] * 3 + ["validation", "Train", "", "a/b=c"]
        )
        rows = []
        for base_id in self.sample(range(-300, 300), 600):
            dataset_idx = self.choice([0, 0, 0, 0, 1, 2, 3, 4, 5])
            row = {
                name: self.texts() if name == "retrieval_context" else self.text()
                for name in aliases[dataset_idx]
            }
            row["row_id"], row["dataset_id"] = base_id**7, DATASET_IDS[dataset_idx]
            row["split"], row["category"] = self.choice(splits), self.choice(
                [None, "unknown", "oil", "Oil", "oil "]
            )
            rows.append(row)
        return rows

    def run(self, run_id: int) -> dict:
        def pick_value(default: object, *alternatives: object) -> object:
            return (
                default
                if run_id == 1 or self.random() < 0.85
                else self.choice(alternatives)
            )

        return {
            "run_id": run_id,
            "dataset_id": 1 if run_id % 2 else self.choice(DATASET_IDS),
            "model": pick_value("turns", "starts", "brackets", "no template"),
            "judge": pick_value(JUDGES[run_id % 2], *JUDGES),
            "system_prompt": pick_value("\N{EM SPACE}Be brief.\n", ""),
            "lora_r": pick_value(8, 4, 0),
            "lora_alpha": pick_value(16, 32),
            "epochs": pick_value(2, 3, 0, -1),
            "batch_size": pick_value(2, 3, 0, 2**31 - 1),
            "grad_accumulation": pick_value(2, 1),
            "learning_rate": pick_value(1e-5, 2e-4, math.nan, 0.0),
            "weight_decay": pick_value(None, 0.0, 0.05),
            "started_at": timestamp_at(self.choice([0, 0, 1, 10**7, -(2 * 10**9)])),
        }

    def answer(self, run_id: int, idx: int, row_id: int) -> tuple:
        context = (
            (self.text(), None)
            if run_id % 3
            else (self.choice([None, "x"]), self.texts())
        )
        generated = self.choice(
            [self.text(), "Check the brake hose", "Check the brake hose"]
        )
        return (run_id, idx, row_id, self.text(), self.text(), generated, *context)

    def measurements(self, cases: list[tuple]) -> list[tuple]:
        keys = [
            (run_id, stage, idx, metric)
            for run_id, idx in cases
            for stage in {2: ["base"], 3: ["post"], 4: ["Post"]}.get(
                run_id, ["base", "post"]
            )
            for metric in [
                *ANSWER_METRICS,
                self.choice([*CONTEXT_METRICS, "correctness"]),
            ]
        ]
        keys = self.most(keys) + self.choices(keys, k=200)
        rubrics = [None, "strict", "strict", "strict", "strict", "Strict"]
        return [
            (
                score_id,
                *key,
                self.choice(SCORES),
                self.choice(ERRORS),
                self.choice(rubrics),
                timestamp_at(self.randrange(99)),
            )
            for score_id, key in enumerate(keys, start=-50)
        ]

    def log_lines(self, cases: list[tuple]) -> list[tuple]:
        sampled = enumerate(self.choices(cases, k=300), start=-50)
        return [
            (line_id, run_id, self.choice(LINES).replace("#", str(idx)))
            for line_id, (run_id, idx) in sampled
        ][::-1]

    def attempts(self, cases: list[tuple]) -> list[tuple]:
        time_offsets = [
            0,
            0,
            0,
            10,
            59.999999,
            60,
            60.000001,
            86_399.999999,
            86_400,
            -(2 * 10**9) - 0.5,
        ]
        rows = []
        for call_idx in range(-100, 200):
            run_id, idx = self.choice(cases)
            for attempt in self.sample([0, 0, 1, 2, 3, 4, 4, 6], self.randint(1, 4)):
                prompt = (
                    "x" * (555_904 + 4 * call_idx)
                    if call_idx in (0, 1)
                    else self.text() or ""
                )
                response_schema = self.choice(
                    ["score", "score", "verdicts", "verdicts", None, "other"]
                )
                judge = self.choice(JUDGES + JUDGES[:1] * 4)
                sent_at = timestamp_at(self.choice(time_offsets))
                response = (
                    self.choice(REPLIES),
                    self.choice([None, 0, 900, 1500]),
                    self.choice(ERRORS),
                )
                request = (
                    run_id,
                    "base",
                    idx,
                    "Correctness",
                    judge,
                    sent_at,
                    response_schema,
                    prompt,
                )
                rows.append((call_idx**7, attempt, *request, *response))
        return list({row[:2]: row for row in rows}.values())

    def logged_step(self, log_id: int) -> tuple:
        loss = self.choice(
            [0.5, 1.0, 1.0, 1.5, 2.0, 2.5, math.nan, math.inf, -math.inf]
        )
        losses = self.choice(
            [(loss, None), (None, loss), (None, loss), (loss, 1.25), (None, None)]
        )
        return (
            log_id,
            self.choice(RUN_IDS + [1] * 10),
            self.choice([-5, 0, 5, 10, 15, 2**40]),
            *losses,
            timestamp_at(0),
        )

    def train_text(self, text_id: int) -> tuple:
        model = self.choice(list(MODELS))
        question = self.text()
        user_marker, model_marker, end_marker = MODELS[model]
        prompt = f"{user_marker}Be brief.\n\n{(question or '').strip()}{end_marker}{model_marker}"
        fragments = [
            user_marker,
            model_marker,
            model_marker,
            end_marker,
            user_marker.strip(),
            "\N{WRENCH} oil",
            *MODELS["starts"],
        ]
        tail = "".join(self.choices(fragments, k=self.randrange(8)))
        text = self.choice(
            [prompt + tail] * 4 + [prompt[: self.randrange(60)], tail + prompt, None]
        )
        return (
            text_id,
            text_id % 9,
            self.choice([model] * 9 + ["no template"]),
            " Be brief.",
            question,
            text,
        )

    def archive(self) -> list[tuple]:
        def make_metric_stats() -> dict:
            avg_score, pass_rate = self.choices(
                [0, 0.1, 0.25, 0.55, 0.75, 1, -0.5, None, "0.5", True], k=2
            )
            return dict(
                self.most(
                    [("avg_score", avg_score), ("pass_rate", pass_rate), ("n", 3)]
                )
            )

        def make_summary() -> dict:
            metrics = {
                name: make_metric_stats()
                for name in self.most([*ANSWER_METRICS, "a.b c"])
            }
            metrics_field = self.choice(
                [metrics] * 8 + [{}, None, [1], {"Correctness": None}]
            )
            return {
                "model": "turns",
                "n_samples": self.choice([3, "3"]),
                "threshold": 0.7,
                "metrics": metrics_field,
            }

        def make_case() -> dict:
            fields = {
                "question": self.text(),
                "expected_answer": self.choice([self.text(), self.text(), -25, 0]),
                "generated_answer": self.text(),
                "context": self.choice([self.text(), self.texts()]),
            }
            return dict(self.most(list(fields.items())))

        def to_fuzzed_json(document: object) -> str | None:
            text = json.dumps(document, indent=2, ensure_ascii=self.random() < 0.5)
            return self.choice(
                [text] * 25
                + [f"\n{text} ", text[:-1], text + text, "", None, "null", "[]", "{}"]
            )

        return [
            (
                "baseline_answers.json",
                to_fuzzed_json([make_case() for _ in range(self.randrange(6))]),
            ),
            ("baseline_scores.json", to_fuzzed_json(make_summary())),
            ("post_eval_scores.json", to_fuzzed_json(make_summary())),
            ("adapter_config.json", to_fuzzed_json({"base_model": "turns"})),
            ("Baseline_Answers.json", "[1]"),
        ]

    def turn(self) -> tuple:
        role = self.choice(
            ["system", "user", "user", "assistant", "model", "User", "tool", None]
        )
        return (
            self.choice([1] * 10 + list(range(20))),
            self.choice([None, -1, 0, 1, 1, 2, 9]),
            role,
            self.text(),
        )
