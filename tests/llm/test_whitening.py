"""Tests for PCA whitening against a NumPy reference over all rows, including duplicates."""

import math

import numpy as np
import pytest

from evalframe.llm import queries, vectors
from evalframe.llm.whitening import Moments, Whitener, Whitening
from tests.llm.corpus import with_conflicting_columns
from tests.support import make_df, records, collect_tuples

INVALID_VECTORS = [
    (-1, None),
    (-2, [1.0, None]),
    (-3, [math.nan, 1.0]),
    (-4, [1.0, math.inf]),
]


def table(rows, element_type="double"):
    return make_df(f"vec_id bigint, embedding array<{element_type}>", rows)


def make_skewed_matrix(n_distinct=400, n_copies=2500):
    """Return correlated vectors with duplicates. By default, one vector accounts for most rows."""
    rng = np.random.default_rng(0)
    distinct = rng.standard_normal((n_distinct, 6)) @ rng.standard_normal((6, 6))
    return np.vstack([distinct, distinct[:50], np.tile(distinct[0], (n_copies, 1))])


def reference_whitening(matrix, training_matrix, n_components):
    mean = training_matrix.mean(axis=0)
    _, singular_values, components = np.linalg.svd(
        training_matrix - mean, full_matrices=False
    )
    variances = singular_values**2 / len(training_matrix)
    whitened = (matrix - mean) @ components.T / np.sqrt(variances)
    return whitened[:, :n_components], (variances / variances.sum())[:n_components]


def assert_equal_up_to_signs(actual, expected):
    np.testing.assert_allclose(
        actual * np.sign((actual * expected).sum(axis=0)), expected, atol=1e-7
    )


@pytest.mark.parametrize("count_copies", [True, False])
def test_count_copies_controls_duplicate_weighting(many_tasks, count_copies):
    matrix = make_skewed_matrix()
    whitening = Whitening(
        table(enumerate(matrix.tolist())).repartition(7), 4, count_copies
    )
    training_matrix = matrix if count_copies else np.unique(matrix, axis=0)
    expected, variance_ratios = reference_whitening(matrix, training_matrix, 4)
    ids, actual = zip(*collect_tuples(whitening.rows(), "vec_id", "whitened"))
    assert ids == tuple(range(len(matrix))) and whitening.whitener.moments.n == len(
        training_matrix
    )
    assert_equal_up_to_signs(np.array(actual), expected)
    np.testing.assert_allclose(whitening.whitener.explained, variance_ratios)
    assert whitening.identity_error() < 1e-10


def test_saved_model_whitens_unseen_vectors(store):
    matrix = make_skewed_matrix(n_copies=0)
    unseen_vectors = np.eye(6)
    empty_whitener = Whitener.fit(Moments(0, [], np.zeros(0), np.zeros((0, 0))))
    for fitted in (
        empty_whitener,
        Whitening(table(enumerate(matrix.tolist()))).whitener,
    ):
        fitted.save(store)
        whitener = Whitener.load(store)
        np.testing.assert_equal(vars(whitener), vars(fitted))
    actual = collect_tuples(
        table(enumerate(unseen_vectors.tolist())).select("vec_id", whitener.project())
    )
    assert_equal_up_to_signs(
        np.array([vector for _, vector in actual]),
        reference_whitening(unseen_vectors, matrix, 6)[0],
    )


def assert_report_correct(report_df, ids, matrix):
    n = len(matrix)
    sums = [sum(column) for column in zip(*matrix)]
    deviations = [
        sum((n * value - total) ** 2 for value, total in zip(vector, sums))
        for vector in matrix
    ]
    shifted = np.array(matrix) - np.array(matrix[0])
    expected, variance_ratios = reference_whitening(shifted, shifted, 8)
    rows = collect_tuples(report_df)
    components = range(1, len(variance_ratios) + 1)
    assert [row[:4] for row in rows] == [
        (vec_id, component, n, deviation)
        for vec_id, deviation in zip(ids, deviations)
        for component in components
    ]
    assert_equal_up_to_signs(
        np.array([row[4] for row in rows]).reshape(n, -1), expected
    )
    np.testing.assert_allclose([row[5] for row in rows], np.tile(variance_ratios, n))
    assert len({row[6] for row in rows}) == 1 and rows[0][6] < 1e-7


def test_preserves_precision_with_large_offset():
    matrix = (
        np.floor(make_skewed_matrix(200, 100) * 100).astype(np.int64) + 10**9
    ).tolist()
    assert_report_correct(
        queries.whitening_report(table(enumerate(matrix), "bigint")),
        range(len(matrix)),
        matrix,
    )


def test_report_matches_reference_on_sample_embeddings(spark, data_folder):
    embeddings_df = queries.read_corpus_table(
        spark, f"{data_folder}/sf0.01", "embeddings"
    )
    fixed_point_df = embeddings_df.select(
        "vec_id", vectors.fixed_point("embedding", 10).alias("embedding")
    )
    assert_report_correct(
        queries.whitening_report(fixed_point_df), *zip(*collect_tuples(fixed_point_df))
    )


def test_deviation_is_null_on_overflow():
    report_df = queries.whitening_report(
        table([(0, [2**62]), (1, [2**62]), (2, [-(2**63)])], "bigint")
    )
    assert collect_tuples(report_df, "vec_id", "component", "deviation") == [
        (0, 1, None),
        (1, 1, None),
        (2, 1, None),
    ]


def test_handles_edge_case_rows_and_conflicting_columns():
    valid_rows = [
        (None, [0.0, 2.0]),
        (1, [0.0, -2.0]),
        (2, [1.0]),
        (2, [1.0]),
        (3, [-2.0, 0.0]),
        (4, []),
    ]
    df = with_conflicting_columns(table(valid_rows + INVALID_VECTORS)).selectExpr(
        "*", "1 AS whitened", "1 AS copies", "1 AS _digest"
    )
    whitened_df = Whitening(df).rows()
    assert sorted(whitened_df.columns) == sorted(df.columns)
    assert {row["digest"] for row in records(whitened_df)} == {"clutter"}
    expected = [[3**0.5, 0], [-(3**0.5), 0], [0, 1], [0, 1], [0, -2], [0, 0]]
    ids, actual = zip(*collect_tuples(whitened_df, "vec_id", "whitened"))
    assert ids == (None, 1, 2, 2, 3, 4)
    np.testing.assert_allclose(actual, expected, atol=1e-12)


@pytest.mark.parametrize(
    ("matrix", "n_components"),
    [
        ([], 0),
        ([[0.1, 0.7]] * 3, 0),
        ([[0.1 * step, 0.2 * step, 5.0] for step in range(9)], 1),
        ([[1.0, 0.0], [-1.0, 0.0], [0.0, 1.0], [0.0, -1.0]], 2),
    ],
)
def test_drops_zero_variance_components(matrix, n_components):
    whitening = Whitening(table([*enumerate(matrix), *INVALID_VECTORS]), 8)
    assert [
        len(vector) for (vector,) in collect_tuples(whitening.rows(), "whitened")
    ] == [n_components] * len(matrix)
    assert whitening.identity_error() < 1e-12


def test_report_is_empty_for_empty_input():
    assert queries.whitening_report(table([], "bigint")).isEmpty()
