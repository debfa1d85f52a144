"""Test residue arithmetic against Python integers, and hard negative mining against a brute-force scan."""

import random

import numpy as np
import pytest

from evalframe.llm import equivalents, queries, residues
from evalframe.llm.hard_negatives import MiningSettings, mine_hard_negatives
from tests.llm.corpus import with_conflicting_columns
from tests.support import assert_matches_sql, make_df, collect_tuples


def table(rows, label_type="int"):
    return make_df(f"vec_id bigint, label {label_type}, embedding array<bigint>", rows)


def dot(left, right):
    return sum(a * b for a, b in zip(left, right))


def brute_force_triplets(anchors, rows, mining=MiningSettings()):
    triplets = []
    for anchor_id, label, vector in anchors:
        scored = [
            (row[0], row[1] == label, dot(vector, row[2]))
            for row in rows
            if row[0] != anchor_id
        ]
        scored.sort(key=lambda row: (-row[2], row[0]))
        for positive_id, _, score in [row for row in scored if row[1]][
            : mining.n_positives
        ]:
            low, high = mining.least_percent * score, mining.most_percent * score
            negatives = [
                row for row in scored if not row[1] and low <= 100 * row[2] <= high
            ][: mining.n_negatives]
            triplets += [
                (anchor_id, positive_id, rank, row[0], score, row[2])
                for rank, row in enumerate(negatives, 1)
            ]
    return sorted(triplets)


@pytest.mark.parametrize(
    ("n_dims", "size"),
    [(1, 1), (3, 9), (64, 256), (5000, 2**15), (64, 2**27), (1, 2**31 - 1)],
)
def test_scores_are_exact_beyond_float32_precision(n_dims, size):
    rng = np.random.default_rng(n_dims)
    extremes = np.array([[size], [-size], [0], [min(size, 125)]]).repeat(n_dims, axis=1)
    left, right = (
        np.vstack([rng.integers(-size, size + 1, (12, n_dims)), extremes])
        for _ in range(2)
    )
    scores = residues.ResidueMatrix(right, residues.score_bound(left, right)).scores(
        left
    )
    assert scores.tolist() == [
        [dot(a, b) for b in right.tolist()] for a in left.tolist()
    ]


def test_selects_fewest_primes_for_score_bound():
    assert [
        len(residues.select_primes(bound))
        for bound in (0, 125, 126, 30245, 30246, 2**62)
    ] == [1, 1, 2, 2, 3, 9]
    with pytest.raises(ValueError, match="bigint"):
        residues.select_primes(2**63)


@pytest.mark.parametrize(
    ("size", "mining"),
    [
        (256, MiningSettings()),
        (256, MiningSettings(tile_anchors=7, tile_rows=60)),
        (1, MiningSettings(3, 4, tile_anchors=20, tile_rows=100)),
        (2**29, MiningSettings(2, 3, -100, 100)),
    ],
)
def test_mining_matches_brute_force_with_ties_duplicates_and_label_skew(
    many_tasks, size, mining
):
    rng = random.Random(size)
    labels = [0] * 12 + list(range(1, 25))
    rows = [
        (n - 99, rng.choice(labels), [rng.randint(-size, size) for _ in range(6)])
        for n in range(400)
    ]
    rows += [(1000 + n, n % 3, rows[0][2]) for n in range(200)] + [
        (5000, 77, rows[1][2])
    ]
    anchors = rows[::20]
    expected = brute_force_triplets(anchors, rows, mining)
    assert (
        expected
        and collect_tuples(mine_hard_negatives(table(anchors), table(rows), mining))
        == expected
    )


def test_score_range_bounds_are_inclusive():
    scores = {1: 10, 2: 9, 3: 3, 4: 2, 5: 0, 6: -4}
    rows = [
        (0, "a", [1]),
        (7, "a", [10]),
        (8, "a", [0]),
        (9, "a", [-10]),
        *[(n, "b", [scores[n]]) for n in scores],
    ]
    actual = collect_tuples(
        mine_hard_negatives(table(rows[:1], "string"), table(rows, "string"))
    )
    assert actual == [(0, 7, 1, 2, 10, 9), (0, 7, 2, 3, 10, 3), (0, 8, 1, 5, 0, 0)]


def test_handles_edge_case_rows_and_conflicting_columns():
    valid_rows = [
        (0, 1, [3, 1]),
        (1, 1, [4]),
        (2, 2, [2, 1, 9]),
        (2, 2, [2, 1, 9]),
        (3, 2, []),
        (4, 1, []),
    ]
    invalid_rows = [
        (None, 2, [3]),
        (5, None, [3]),
        (6, 2, None),
        (7, 2, [3, None]),
        (8, 1, [2**40]),
        (9, 1, [-(2**63)]),
    ]
    extra_cols = [
        f"'x' AS {name}"
        for name in ("lows", "window", "rank", "block", "anchor", "n_blocks")
    ]
    anchors_df, corpus_df = (
        with_conflicting_columns(table(rows + invalid_rows)).selectExpr(
            "*", *extra_cols
        )
        for rows in (valid_rows[:1] * 2, valid_rows)
    )
    assert (
        collect_tuples(mine_hard_negatives(anchors_df, corpus_df))
        == brute_force_triplets(valid_rows[:1], valid_rows)
        != []
    )
    assert (
        mine_hard_negatives(table([]), corpus_df).isEmpty()
        and mine_hard_negatives(anchors_df, table([])).isEmpty()
    )


def test_rejects_float_embeddings():
    df = make_df("vec_id bigint, label int, embedding array<float>", [])
    with pytest.raises(TypeError, match="fixed_point"):
        mine_hard_negatives(df, df)


def test_training_triplets_match_sql_on_sample_embeddings(spark, data_folder):
    tables = f"{data_folder}/sf0.01"
    triplets_df = queries.training_triplets(
        queries.read_corpus_table(spark, tables, "embeddings")
    )
    sql = (
        f"WITH labelled AS (FROM embeddings) FROM ({equivalents.TRAINING_TRIPLETS_SQL})"
    )
    assert assert_matches_sql(triplets_df, sql, tables)
