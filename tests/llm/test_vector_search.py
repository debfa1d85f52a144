"""Tests for exact and approximate vector search against brute-force k-NN."""

import math

import numpy as np
import pyarrow as pa
import pytest

from evalframe.llm import bit_codes, voronoi_search
from evalframe.llm.vectors import recall
from tests.llm.corpus import with_conflicting_columns
from tests.support import assert_same_rows, make_df, collect_tuples

INVALID_VECTORS = [
    (90, None),
    (91, [1.0, None]),
    (92, [math.nan, 1.0]),
    (93, [1.0, -math.inf]),
    (None, [9.0, 9.0]),
]


def table(rows, element_type="double"):
    return make_df(f"vec_id bigint, embedding array<{element_type}>", rows)


def brute_force_knn(queries, data, k):
    def find_nearest(query_id, query):
        scored = [
            (vec_id, sum(a * b for a, b in zip(query, vector)))
            for vec_id, vector in data
            if vec_id != query_id
        ]
        return sorted(scored, key=lambda hit: (-hit[1], hit[0]))[:k]

    return [
        (query[0], rank, *hit)
        for query in queries
        for rank, hit in enumerate(find_nearest(*query), start=1)
    ]


def make_clustered_vectors(n_rows, n_dims, cluster_std, seed=0):
    rng = np.random.default_rng(seed)
    centroids = rng.standard_normal((20, n_dims))
    centroids /= np.linalg.norm(centroids, axis=1, keepdims=True)
    return centroids[rng.integers(0, 20, n_rows)] + cluster_std * rng.standard_normal(
        (n_rows, n_dims)
    )


DISTRIBUTIONS = {
    "tight clusters": lambda: make_clustered_vectors(1500, 8, 0.01) * 256,
    "lengths that differ": lambda: make_clustered_vectors(1500, 3, 0.2)
    * np.geomspace(1, 3000, 1500)[:, None],
    "mostly ties and zeros": lambda: make_clustered_vectors(1500, 2, 0.5),
    "a third alike": lambda: np.vstack(
        [make_clustered_vectors(1000, 8, 1) * 50, np.full((500, 8), 60)]
    ),
    "beyond the precision of doubles": lambda: make_clustered_vectors(1500, 4, 1) * 3
    + 10**9,
}


@pytest.mark.parametrize("shape", DISTRIBUTIONS)
def test_voronoi_search_matches_brute_force(shape):
    rows = list(enumerate(DISTRIBUTIONS[shape]().astype(int).tolist(), start=-700))
    data_df = table(rows, "bigint").repartition(3)
    queries_df = table(rows[::15], "bigint")
    result_df = voronoi_search.top_k(
        queries_df, data_df, 5, sample_rows=300, tile_queries=6, tile_rows=400
    )
    assert collect_tuples(result_df) == brute_force_knn(rows[::15], rows, 5)


def test_routing_limits_replication_of_clustered_and_unclustered_vectors():
    rows = list(enumerate(make_clustered_vectors(2500, 16, 0.005).tolist()))
    routes = voronoi_search.plan_routes(table(rows[::10]), table(rows), 5)
    n_groups = routes.queries.select("group").distinct().count()
    assert n_groups > 10 and routes.data.count() < 0.2 * n_groups * len(rows)
    unclustered_df = table(
        list(enumerate(make_clustered_vectors(2500, 64, 10).tolist()))
    )
    assert (
        voronoi_search.plan_routes(
            unclustered_df.limit(250), unclustered_df, 5
        ).data.count()
        == 2500
    )


def test_exact_search_handles_edge_case_vectors():
    valid_rows = [
        (1, [1.0, 2.0]),
        (2, [0.0, 0.0]),
        (3, [3.0]),
        (4, [-1.0, 0.5, 7.0]),
        (5, [1.0, 2.0]),
        (5, [1.0, 2.0]),
    ]
    df = with_conflicting_columns(table(valid_rows + INVALID_VECTORS, "float"))
    assert collect_tuples(voronoi_search.top_k(df, df, 9)) == brute_force_knn(
        valid_rows[:-1], valid_rows, 9
    )
    for queries_df, data_df in (
        (df, table([])),
        (table([]), df),
        (table(valid_rows[:1]), table(valid_rows[:1])),
    ):
        assert voronoi_search.top_k(queries_df, data_df, 3).isEmpty()


def test_integer_scores_are_clamped_to_bigint_range():
    rows = [(1, [2**40]), (2, [2**40]), (3, [-(2**40)]), (4, [])]
    result_df = voronoi_search.top_k(
        table(rows[:1], "bigint"), table(rows, "bigint"), 3
    )
    assert collect_tuples(result_df) == [
        (1, 1, 2, 2**63 - 1),
        (1, 2, 4, 0),
        (1, 3, 3, -(2**63)),
    ]


@pytest.mark.parametrize(
    ("n_dims", "spread"), [(64, 10), (64, 0.01), (200, 0.1), (3, 1)]
)
def test_bit_index_reaches_90_percent_recall_with_exact_scores(store, n_dims, spread):
    rows = list(enumerate(make_clustered_vectors(3000, n_dims, spread).tolist()))
    bit_codes.build_index(table(rows), store, sample_rows=500)
    index = bit_codes.BitIndex(store.latest())
    assert index.rows.count() == len(rows)
    result_df = index.search(table(rows[::100]), 20, tile_queries=20, tile_rows=2000)
    exact_df = make_df(
        "query_id bigint, rank int, vec_id bigint, score double",
        brute_force_knn(rows[::100], rows, 20),
    )
    assert (
        recall(result_df, exact_df)
        >= 0.9
        > recall(result_df.filter("rank > 3"), exact_df)
    )
    actual = collect_tuples(result_df)
    reranked = [
        brute_force_knn(
            [query], [rows[row[2]] for row in actual if row[0] == query[0]], 20
        )
        for query in rows
    ]
    assert len(actual) == 30 * 20
    assert_same_rows(actual, sum(reranked, []))


def test_shuffle_scales_linearly_on_clustered_data_and_excludes_embeddings(store):
    shuffle_sizes = []
    for n_rows in (2000, 4000, 8000):
        rows = list(enumerate(make_clustered_vectors(n_rows, 32, 0.01).tolist()))
        routes = bit_codes.build_index(table(rows), store).plan_routes(
            table(rows[::20]), 20, 50, 250
        )
        assert "embedding" not in routes.codes.columns
        replica_counts = [
            df.groupBy().sum(fanout_col).first()[0]
            for df, fanout_col in zip(routes, ("n_blocks", "n_slices"))
        ]
        shuffle_sizes.append(sum(replica_counts))
    assert (
        shuffle_sizes[1] < 2.3 * shuffle_sizes[0]
        and shuffle_sizes[2] < 2.3 * shuffle_sizes[1]
    )


def test_estimates_are_unbiased_with_calibrated_errors():
    matrix = make_clustered_vectors(4000, 64, 1)
    rotation = np.linalg.qr(np.random.default_rng(1).standard_normal((128, 64))).Q.T
    quantiser = bit_codes.Quantiser(np.zeros((1, 64)), rotation)
    estimates = quantiser.estimate(
        matrix[:20], pa.Table.from_struct_array(quantiser.encode(matrix))
    )
    z_scores = np.array(
        [
            (estimate - matrix @ query) / error
            for query, (estimate, error) in zip(matrix, estimates)
        ]
    )
    assert abs(z_scores.mean()) < 0.05 and 0.5 < z_scores.std() < 1.1


def test_approximate_search_handles_edge_case_vectors(store):
    valid_rows = [
        (1, [1.0, 2.0]),
        (3, [3.0]),
        (4, [-1.0, 0.5, 7.0]),
        (2, [1.0, 2.0]),
        (5, [1.0, 2.0]),
        (5, [1.0, 2.0]),
    ]
    df = with_conflicting_columns(
        table([*valid_rows, *INVALID_VECTORS, (94, [0.0, -0.0]), (95, [])], "float")
    )
    index = bit_codes.build_index(df, store)
    assert collect_tuples(index.search(df, 9)) == sorted(
        brute_force_knn(valid_rows[:-1], valid_rows, 9)
    )
    assert (
        index.search(table([]), 3).isEmpty()
        and bit_codes.build_index(table([]), store).search(df, 3).isEmpty()
    )
