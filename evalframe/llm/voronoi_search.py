"""Exact top-k inner product search, implemented as a Voronoi kNN join (Lu et al., 2012).

An extra coordinate lifts all candidates onto a sphere, and queries are scaled onto its equator. In that space the
nearest neighbour has the largest inner product, and the triangle inequality holds. Both inputs are partitioned
into the Voronoi cells of a set of pivots. Per-cell statistics bound each query cell's search radius, and hence the
minimum distance from its own pivot at which a candidate can be in range of that cell. Query cells with largely
overlapping candidates are grouped, and each candidate is replicated only to the groups that may need it.

Pruning depends on the data: it removes nearly all the work for clustered vectors, and none for uniformly
distributed high-dimensional vectors. Task size is bounded either way.
"""

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from evalframe.llm import vectors
from evalframe.llm.ragged import slice_by_weight
from evalframe.sources.scratch import materialise

# Tolerance for distances on the unit sphere, well above the rounding error introduced by the lifting.
_EPSILON = 1e-6


class Routes(NamedTuple):
    """Queries and candidates, with each row tagged with its destination ``group``."""

    queries: DataFrame
    data: DataFrame
    n_dims: int


class _CellStats(NamedTuple):
    """Point count and maximum distance from the pivot for each cell."""

    counts: np.ndarray
    radii: np.ndarray


def top_k(
    queries: DataFrame, data: DataFrame, k: int, **size_options: int
) -> DataFrame:
    """Return up to ``k`` candidates with the largest inner product for each query, excluding its own ``vec_id``.

    The output has ``query_id``, ``rank`` (1-based), ``vec_id`` and ``score``; ties go to the smaller id. Integer
    vectors give integer scores, clamped to the bigint range. Rows with a null id or vector, or a null, NaN or infinite
    component, are dropped. If either input is empty, so is the result. Shorter vectors are zero-padded. Duplicate
    candidates are ranked separately, while queries are deduplicated by id, keeping the greatest vector. Other
    columns are ignored. ``size_options`` are passed to ``plan_routes`` and don't affect the result.
    """
    if k < 1:
        raise ValueError("k must be positive")
    routes = plan_routes(queries, data, k, **size_options)
    return vectors.search_tiles(
        routes.queries, routes.data, routes.n_dims, k, _estimate_inner_products
    )


def plan_routes(
    queries: DataFrame,
    data: DataFrame,
    k: int,
    max_pivots: int = 512,
    sample_rows: int = 8192,
    tile_queries: int = 16384,
    tile_rows: int = 16384,
) -> Routes:
    """Group the queries and route candidates to the groups that need them. Pivots are fitted on a bounded sample."""
    data = vectors.filter_finite_vectors(data)
    profile = vectors.profile_vectors(data, sample_rows)
    pivots = vectors.fit_centroids(
        _map_to_unit_ball(profile.sample, profile.max_norm),
        min(max_pivots, math.isqrt(profile.n_rows)),
    )
    data = materialise(_assign_cells(data, pivots, profile.max_norm))
    queries = materialise(
        _assign_cells(
            vectors.deduplicate_by_id(vectors.filter_finite_vectors(queries)),
            pivots,
            None,
        )
    )

    query_stats = _compute_cell_stats(queries, len(pivots))
    data_stats = _compute_cell_stats(data, len(pivots))
    pivot_dists = np.array([np.linalg.norm(pivots - pivot, axis=1) for pivot in pivots])
    # bounds[i, j]: a candidate in cell j closer than this to its pivot is out of range for all queries in cell i.
    bounds = (
        pivot_dists
        - (query_stats.radii + _search_radii(data, query_stats, pivot_dists, k))[
            :, None
        ]
        - _EPSILON
    )
    candidate_counts = data_stats.counts * (data_stats.radii >= bounds)

    query_routes, data_routes = [], []
    for group, cells in enumerate(
        _group_cells(query_stats.counts, pivot_dists, candidate_counts, tile_queries)
    ):
        min_dists, data_cells = bounds[cells].min(axis=0), np.flatnonzero(
            candidate_counts[cells].any(axis=0)
        )
        n_splits = [
            math.ceil(query_stats.counts[cells].sum() / tile_queries),
            data_stats.counts[data_cells].sum() // tile_rows + 1,
        ]
        query_routes += [(cell, group, *map(int, n_splits), 0.0) for cell in cells]
        data_routes += [
            (cell, group, *map(int, n_splits), float(min_dists[cell]))
            for cell in data_cells.tolist()
        ]
    return Routes(
        _apply_routes(queries, query_routes),
        _apply_routes(data, data_routes),
        profile.n_dims,
    )


def _map_to_unit_ball(matrix: np.ndarray, max_norm: float | None) -> np.ndarray:
    """Map vectors into the unit ball. ``max_norm`` is the largest norm for candidates, or None for queries."""
    norms = np.linalg.norm(matrix, axis=1, keepdims=True)
    if max_norm is None:
        return np.hstack([matrix / np.where(norms > 0, norms, 1), np.zeros_like(norms)])
    return np.hstack(
        [matrix / max_norm, np.sqrt(np.maximum(1 - (norms / max_norm) ** 2, 0))]
    )


def _assign_cells(
    df: DataFrame, pivots: np.ndarray, max_norm: float | None
) -> DataFrame:
    @F.arrow_udf("cell bigint, distance double")
    def find_nearest_pivot(embeddings: pa.Array) -> pa.Array:
        points = _map_to_unit_ball(
            vectors.to_matrix(embeddings, pivots.shape[1] - 1), max_norm
        )
        cells = vectors.nearest_centroid(points, pivots)
        return pa.StructArray.from_arrays(
            [cells, np.linalg.norm(points - pivots[cells], axis=1)],
            ["cell", "distance"],
        )

    return df.withColumn("place", find_nearest_pivot("embedding")).select(
        "vec_id", "embedding", "place.*"
    )


def _compute_cell_stats(df: DataFrame, n_cells: int) -> _CellStats:
    stats = _CellStats(np.zeros(n_cells, np.int64), np.zeros(n_cells))
    for cell, count, radius in (
        df.groupBy("cell").agg(F.count("*"), F.max("distance")).collect()
    ):
        stats.counts[cell], stats.radii[cell] = count, radius
    return stats


def _search_radii(
    data: DataFrame, query_stats: _CellStats, pivot_dists: np.ndarray, k: int
) -> np.ndarray:
    """Return a radius per cell within which each of its queries has ``k`` candidates, excluding self-matches."""
    rank = F.row_number().over(Window.partitionBy("cell").orderBy("distance", "vec_id"))
    nearest = (
        data.select("vec_id", "cell", "distance", rank.alias("place"))
        .filter(F.col("place") <= k + 1)
        .toArrow()
    )
    _, unique_indices = np.unique(nearest["vec_id"].to_numpy(), return_index=True)
    if len(unique_indices) <= k:
        return np.full(len(pivot_dists), np.inf)
    cells = nearest["cell"].to_numpy()[unique_indices]
    distances = nearest["distance"].to_numpy()[unique_indices]
    return query_stats.radii + [
        np.partition(row[cells] + distances, k)[k] for row in pivot_dists
    ]


def _group_cells(
    query_counts: np.ndarray,
    pivot_dists: np.ndarray,
    candidate_counts: np.ndarray,
    max_queries: int,
) -> Iterator[list[int]]:
    """Greedily group query cells, nearest first, if their candidates overlap the group's (Jaccard index >= 0.5)."""
    remaining = np.flatnonzero(query_counts).tolist()
    while remaining:
        group = [remaining.pop()]
        required = candidate_counts[group[0]]
        n_queries = query_counts[group[0]]
        for cell in sorted(remaining, key=pivot_dists[group[0]].item):
            union = np.maximum(required, candidate_counts[cell])
            if (
                n_queries + query_counts[cell] <= max_queries
                and 2 * np.minimum(required, candidate_counts[cell]).sum()
                >= union.sum()
            ):
                remaining.remove(cell)
                group.append(cell)
                required = union
                n_queries = n_queries + query_counts[cell]
        yield group


def _apply_routes(df: DataFrame, routes: list[tuple]) -> DataFrame:
    names = ["cell", "group", "n_slices", "n_blocks", "least"]
    schema = pa.schema(
        {name: pa.float64() if name == "least" else pa.int64() for name in names}
    )
    routes_df = df.sparkSession.createDataFrame(
        pa.Table.from_pylist([dict(zip(names, row)) for row in routes], schema)
    )
    # Small enough to broadcast: there is at most one route per pair of pivots.
    routed = df.join(F.broadcast(routes_df), "cell").filter(
        F.col("distance") >= F.col("least")
    )
    return routed.select("vec_id", "embedding", "group", "n_slices", "n_blocks")


def _estimate_inner_products(
    queries: np.ndarray, _: pa.Table, block: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield each query's scores, computed by matrix multiplication, and an upper bound on their rounding error."""
    queries = queries.astype(np.float64)
    block = block.astype(np.float64)
    error_factor = (
        4
        * block.shape[1]
        * np.finfo(np.float64).eps
        * np.linalg.norm(block, axis=1).max()
    )
    for batch in slice_by_weight(np.full(len(queries), len(block)), 2**21):
        yield from zip(
            queries[batch] @ block.T,
            error_factor * np.linalg.norm(queries[batch], axis=1),
        )
