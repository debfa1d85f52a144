"""Tests comparing model fits and approximate aggregates with exact or brute-force results."""

import collections
import math

import numpy as np
import pytest

from evalframe.learning import pass_predictor
from evalframe.learning.bootstrap import gain_intervals
from evalframe.learning.skill import fit_skills
from evalframe.learning.word_models import fit_word_frequencies
from evalframe.operators.attempts import estimate_distinct_prompts
from evalframe.plans import equivalent_sql, formatting, judge_calls, sweeps
from tests.support import make_df, records, run_sql, collect_tuples

SCORES_SQL = (
    f"(SELECT * FROM {equivalent_sql('shared/current_scores')} WHERE score IS NOT NULL)"
)
PARAMETRIZE_SOURCES = pytest.mark.parametrize(
    "source", ["sample_tables", "awkward_tables"]
)


def reference_skill_fit(observations):
    effects = sorted(
        {("run", run) for run, _, _ in observations}
        | {("row", row) for _, row, _ in observations}
    )
    design = np.array(
        [
            [effect in (("run", run), ("row", row)) for effect in effects]
            for run, row, _ in observations
        ],
        float,
    )
    scores = np.array([score for _, _, score in observations])
    solution = np.linalg.solve(
        design.T @ design + np.eye(len(effects)), design.T @ (scores - scores.mean())
    )
    return [
        {key: value for (kind, key), value in zip(effects, solution) if kind == factor}
        for factor in ("run", "row")
    ]


def test_skill_fit_matches_reference_for_chain_of_overlapping_runs():
    rng = np.random.default_rng(0)
    observations = [
        (run, row, run / 12 + rng.normal(0, 0.1))
        for run in range(12)
        for row in [*range(run * 20, run * 20 + 40), run * 20]
    ]
    fit = fit_skills(
        make_df("run_id bigint, row_id bigint, score double", observations)
    )
    expected_skill, expected_ease = reference_skill_fit(observations)
    assert dict(collect_tuples(fit.runs, "run_id", "skill")) == pytest.approx(
        expected_skill, abs=1e-3
    )
    assert dict(collect_tuples(fit.questions, "row_id", "ease")) == pytest.approx(
        expected_ease, abs=1e-3
    )


@PARAMETRIZE_SOURCES
def test_skill_fit_matches_reference_for_recorded_runs(spark, request, source, store):
    tables = request.getfixturevalue(source)
    observations = run_sql(
        f"""SELECT run_id, row_id, score FROM {SCORES_SQL} JOIN baseline_answers USING (run_id, idx)
            WHERE stage = 'post' AND metric = 'Correctness'""",
        tables,
    )
    expected_skill, expected_ease = reference_skill_fit(
        [tuple(row.values()) for row in observations]
    )
    skills_df = sweeps.run_skill_fit(spark, tables, store.path)
    assert dict(collect_tuples(skills_df, "run_id", "skill")) == pytest.approx(
        expected_skill, abs=1e-3
    )
    assert dict(collect_tuples(skills_df, "run_id", "n")) == collections.Counter(
        row["run_id"] for row in observations
    )
    assert dict(
        collect_tuples(store.latest().read("question_ease"), "row_id", "ease")
    ) == pytest.approx(expected_ease, abs=1e-3)


def test_gain_intervals_match_reference_bootstrap():
    rng = np.random.default_rng(1)
    deltas = {
        -1: rng.integers(-3, 8, 54) / 10,
        2: rng.normal(0, 0.3, 2000),
        3: np.array([0.0] * 29 + [1.0]),
        4: np.full(20, 0.25),
        5: 0.5 + rng.uniform(0, 0.001, 40),
        6: np.ones(19),
    }
    rows = [
        {
            "score_id": 0,
            "run_id": run,
            "stage": stage,
            "idx": idx,
            "metric": "Correctness",
            "score": score,
        }
        for run, values in deltas.items()
        for idx, value in enumerate(values)
        for stage, score in (("base", 0.0), ("post", value))
    ]
    intervals = collect_tuples(gain_intervals(make_df("metric_scores", rows)))
    assert [row[0] for row in intervals] == [-1, 2, 3, 4, 5]
    for run, n_pairs, mean_change, ci_low, ci_high, clear_gain in intervals:
        means = rng.choice(deltas[run], (5000, n_pairs)).mean(axis=1)
        tolerance = means.std() / 4 + 1e-9
        assert (
            np.quantile(means, 0.005) - tolerance
            <= ci_low
            <= np.quantile(means, 0.05) + tolerance
        )
        assert (
            np.quantile(means, 0.95) - tolerance
            <= ci_high
            <= np.quantile(means, 0.995) + tolerance
        )
        assert (mean_change, clear_gain) == (
            pytest.approx(deltas[run].mean()),
            ci_low > 0,
        )
    reordered_result = gain_intervals(
        make_df("metric_scores", rows[::-1]).repartition(3)
    )
    assert collect_tuples(reordered_result, "run_id", "ci_low", "ci_high") == [
        (row[0], *row[3:5]) for row in intervals
    ]


def assert_quantile(values, estimate, quantile, rank_error):
    assert estimate in values
    assert np.mean(np.array(values) < estimate) <= quantile + rank_error
    assert np.mean(np.array(values) <= estimate) >= quantile - rank_error


@PARAMETRIZE_SOURCES
def test_score_quantiles(spark, request, source):
    tables = request.getfixturevalue(source)
    query = f"SELECT judge, stage, metric, list(score) FROM {SCORES_SQL} JOIN eval_runs USING (run_id) GROUP BY ALL"
    groups = sorted(tuple(row.values()) for row in run_sql(query, tables))
    for actual, (*key, values) in zip(
        collect_tuples(sweeps.score_quantiles(spark, tables)), groups, strict=True
    ):
        assert (*actual[:5], actual[8]) == (*key, len(values), min(values), max(values))
        for estimate, quantile in zip(actual[5:8], (0.1, 0.5, 0.9)):
            assert_quantile(values, estimate, quantile, 0.01)


@PARAMETRIZE_SOURCES
def test_length_quantiles(spark, request, source):
    tables = request.getfixturevalue(source)
    query = "SELECT model, list(length(text) // 4) FROM train_texts WHERE text IS NOT NULL GROUP BY ALL"
    groups = sorted(tuple(row.values()) for row in run_sql(query, tables))
    for actual, (model, values) in zip(
        collect_tuples(formatting.length_quantiles(spark, tables)), groups, strict=True
    ):
        over_limit_counts = [
            sum(value > limit for value in values) for limit in (512, 1024)
        ]
        assert (*actual[:2], *actual[5:]) == (
            model,
            len(values),
            max(values),
            *over_limit_counts,
        )
        for estimate, quantile in zip(actual[2:5], (0.5, 0.95, 0.99)):
            assert_quantile(values, estimate, quantile, 0.001)


@PARAMETRIZE_SOURCES
def test_distinct_prompt_estimate_is_exact_at_low_cardinality(spark, request, source):
    tables = request.getfixturevalue(source)
    expected = run_sql(
        """SELECT judge, stage, count(*), count(DISTINCT prompt), count(DISTINCT (run_id, idx))
           FROM (SELECT DISTINCT * FROM judge_calls) GROUP BY ALL""",
        tables,
    )
    assert collect_tuples(
        judge_calls.distinct_prompts_estimate(spark, tables)
    ) == sorted(tuple(row.values()) for row in expected)


def test_distinct_prompt_estimate_is_accurate_and_order_independent_at_high_cardinality(
    spark,
):
    log_df = spark.range(300_000).selectExpr(
        "id AS call_id",
        "0 AS attempt",
        "'j' AS judge",
        "'base' AS stage",
        "string(id % 100000) AS prompt",
        "id div 100 AS run_id",
        "id % 50 AS idx",
    )
    (estimate,) = collect_tuples(estimate_distinct_prompts(log_df))
    assert estimate[2:] == (
        300_000,
        pytest.approx(100_000, rel=0.03),
        pytest.approx(150_000, rel=0.03),
    )
    assert collect_tuples(
        estimate_distinct_prompts(log_df.union(log_df).coalesce(1))
    ) == [estimate]


def test_pass_predictor_meets_auc_threshold_on_held_out_questions(spark, data_folder):
    predictions = collect_tuples(
        sweeps.correctness_predictor(spark, f"{data_folder}/sf0.01"),
        "passed",
        "probability",
    )
    passed, failed = [
        np.array([prob for label, prob in predictions if label is target])
        for target in (True, False)
    ]
    assert len(predictions) >= 200
    assert (np.sign(passed[:, None] - failed).mean() + 1) / 2 >= 0.8


def test_pass_predictor_returns_one_half_for_single_class_training_data(store):
    schema = "question string, expected_answer string, generated_answer string, passed boolean"
    answers_df = make_df(
        schema, [(None, None, None, True), ("why", "the pump", "", True)]
    )
    examples_df = pass_predictor.with_features(answers_df)
    pass_predictor.train(examples_df, store)
    assert collect_tuples(
        pass_predictor.predict(examples_df, store), "probability"
    ) == [(0.5,), (0.5,)]


def test_word_model_keeps_best_step_or_falls_back_to_last():
    def make_rows(dataset_id, split, answer, count):
        return [
            {"dataset_id": dataset_id, "split": split, "question": "", "answer": answer}
        ] * count

    rows = (
        make_rows(1, "train", "oil oil", 12)
        + make_rows(1, "validation", "unseen", 1)
        + make_rows(2, "train", "seal", 12)
    )
    fit = fit_word_frequencies(
        make_df("qa_rows", [{**row, "row_id": n} for n, row in enumerate(rows)]), 1
    )
    assert collect_tuples(fit.best_steps, "dataset_id", "step", "eval_loss") == [
        (1, 5, pytest.approx(math.log(12))),
        (2, 12, None),
    ]
    assert collect_tuples(fit.word_counts) == [(1, "oil", 10), (2, "seal", 12)]
    assert len(records(fit.losses)) == 6
