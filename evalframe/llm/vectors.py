"""Shared helpers for vector operators. Tables have ``vec_id`` and ``embedding``; similarity is the inner product.

Searches run in tiles, each pairing a bounded slice of queries with a bounded block of candidates. A tile emits only
the top k for each query, so a vector pair becomes a row only if it could be in the final result.
"""

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, PandasCogroupedOps, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from evalframe.llm.planning import bounded_sample
from evalframe.llm.ragged import Ragged

# Takes a tile's queries, its candidate block and the block's vectors. For each query, yields the estimated
# candidate scores and an upper bound on how much the exact scores can exceed them.
Estimator = Callable[
    [np.ndarray, pa.Table, np.ndarray], Iterator[tuple[np.ndarray, np.ndarray]]
]

TILE_KEY = ["group", "slice", "block"]
_LLOYD_STEPS = 5
# This multiple of ``k`` candidates is scored first to set the pruning threshold for the rest.
_INITIAL_CANDIDATE_FACTOR = 4


class VectorProfile(NamedTuple):
    n_rows: int
    n_dims: int
    max_norm: float
    sample: np.ndarray


def is_finite(vector_col: str) -> Column:
    """Return true if the vector is non-null with no null, NaN or infinite component; otherwise false or null."""
    return F.forall(vector_col, lambda x: F.abs(x.cast("double")) < float("inf"))


def filter_finite_vectors(df: DataFrame) -> DataFrame:
    """Select ``vec_id`` and ``embedding`` from rows with a non-null id and a finite vector."""
    is_valid = F.col("vec_id").isNotNull() & is_finite("embedding")
    return df.where(is_valid).select(F.col("vec_id").cast("bigint"), "embedding")


def fixed_point(vector_col: str, fractional_bits: int) -> Column:
    """Scale a vector and round it down to integers. Non-finite vectors become null."""
    scale = 2**fractional_bits
    return F.when(
        is_finite(vector_col),
        F.transform(vector_col, lambda x: F.floor(scale * x.cast("double"))),
    )


def deduplicate_by_id(vectors: DataFrame) -> DataFrame:
    return vectors.groupBy("vec_id").agg(F.max("embedding").alias("embedding"))


def profile_vectors(vectors: DataFrame, sample_rows: int) -> VectorProfile:
    """Compute summary statistics over all vectors and collect a sample of at most ``sample_rows``."""
    norm_sq = F.aggregate("embedding", F.lit(0.0), lambda acc, x: acc + F.pow(x, 2))
    n_rows, n_dims, max_norm = vectors.agg(
        F.count("*"), F.max(F.size("embedding")), F.sqrt(F.max(norm_sq))
    ).first()
    sample = bounded_sample(vectors, n_rows, sample_rows).toArrow()["embedding"]
    return VectorProfile(
        n_rows, n_dims or 1, max_norm or 1.0, to_matrix(sample, n_dims or 1)
    )


def to_matrix(
    column: pa.Array | pa.ChunkedArray, n_dims: int, dtype: type = np.float64
) -> np.ndarray:
    """Convert a list column to a matrix with one vector per row, zero-padded or truncated to ``n_dims``."""
    vectors = Ragged.of_lists(column)
    matrix = np.zeros((len(vectors), vectors.lengths.max(initial=n_dims)), dtype)
    matrix[np.arange(matrix.shape[1]) < vectors.lengths[:, None]] = vectors.values
    return matrix[:, :n_dims]


def nearest_centroid(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return (points @ centroids.T - (centroids**2).sum(axis=1) / 2).argmax(axis=1)


def fit_centroids(sample: np.ndarray, n_centroids: int) -> np.ndarray:
    """Run a few k-means iterations, initialised from the first rows. The sample must be in random order."""
    if not len(sample):
        return np.zeros((1, sample.shape[1]))
    centroids = sample[:n_centroids]
    for _ in range(_LLOYD_STEPS):
        labels = nearest_centroid(sample, centroids)
        centroids = np.array(
            [sample[labels == label].mean(axis=0) for label in np.unique(labels)]
        )
    return centroids


def search_tiles(
    queries: DataFrame, data: DataFrame, n_dims: int, k: int, estimator: Estimator
) -> DataFrame:
    """Return each query's top ``k`` in its ``group`` as ``query_id``, ``rank`` (1-based), ``vec_id`` and ``score``.

    Both inputs need ``n_slices`` and ``n_blocks``: the group's number of query slices and candidate blocks.
    Scores are exact: integers if both inputs are integral, doubles otherwise. Ties go to the smaller id.
    """
    is_integral = all(
        isinstance(df.schema["embedding"].dataType.elementType, IntegralType)
        for df in (queries, data)
    )
    dtype, score_type = (np.int64, "bigint") if is_integral else (np.float64, "double")

    def search_tile(query_slice: pa.Table, block: pa.Table) -> pa.Table:
        query_ids = query_slice["vec_id"].to_numpy()
        ids = block["vec_id"].to_numpy()
        points, vectors = (
            to_matrix(table["embedding"], n_dims, dtype)
            for table in (query_slice, block)
        )
        results = [(query_ids[:0], ids[:0], np.zeros(0, dtype))]
        if len(query_slice) and len(block):
            for query_id, point, (estimates, errors) in zip(
                query_ids, points, estimator(points, block, vectors)
            ):
                indices = _select_candidates(
                    point,
                    vectors,
                    estimates,
                    errors,
                    np.flatnonzero(ids != query_id),
                    k,
                )
                results.append(
                    rerank(query_id, point, ids[indices], vectors[indices], k)
                )
        return pa.table(
            [np.concatenate(column) for column in zip(*results)],
            ["query_id", "vec_id", "score"],
        )

    hits = cogroup_tiles(queries, data).applyInArrow(
        search_tile, f"query_id bigint, vec_id bigint, score {score_type}"
    )
    return merge_tiles(hits, k)


def rerank(
    query_id: int, query: np.ndarray, ids: np.ndarray, vectors: np.ndarray, k: int
) -> tuple[np.ndarray, ...]:
    """Score candidates exactly and return the top ``k`` as ``query_id``, ``vec_id`` and ``score`` arrays."""
    scores = _exact_scores(query, vectors)
    top_indices = np.lexsort((~ids, scores))[::-1][:k]
    return np.full(len(top_indices), query_id), ids[top_indices], scores[top_indices]


def merge_tiles(hits: DataFrame, k: int) -> DataFrame:
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    return hits.select("query_id", rank.alias("rank"), "vec_id", "score").where(
        F.col("rank") <= k
    )


def cogroup_tiles(queries: DataFrame, data: DataFrame) -> PandasCogroupedOps:
    """Within each ``group``, cogroup each of the ``n_slices`` query slices with each of the ``n_blocks`` blocks."""
    slices = _salt_and_replicate(queries, "slice", "block")
    blocks = _salt_and_replicate(data, "block", "slice")
    return slices.groupBy(*TILE_KEY).cogroup(blocks.groupBy(*TILE_KEY))


def _salt_and_replicate(df: DataFrame, salt_col: str, other_col: str) -> DataFrame:
    """Hash each row into one ``salt_col`` bucket and replicate it across all ``other_col`` buckets."""
    salted = df.withColumn(
        salt_col, F.pmod(F.xxhash64("vec_id"), F.col(f"n_{salt_col}s")).cast("int")
    )
    replicated = salted.withColumn(
        other_col,
        F.explode(F.sequence(F.lit(0), F.col(f"n_{other_col}s").cast("int") - 1)),
    )
    return replicated.drop("n_slices", "n_blocks")


def _select_candidates(
    query: np.ndarray,
    vectors: np.ndarray,
    estimates: np.ndarray,
    errors: np.ndarray,
    indices: np.ndarray,
    k: int,
) -> np.ndarray:
    """Shortlist the best estimates, then add any index whose upper bound reaches their ``k``-th exact score."""
    shortlist_size = _INITIAL_CANDIDATE_FACTOR * k
    if len(indices) <= shortlist_size:
        return indices
    shortlist = indices[
        np.argpartition(estimates[indices], -shortlist_size)[-shortlist_size:]
    ]
    threshold = np.sort(vectors[shortlist].astype(np.float64) @ query)[-k]
    is_candidate = estimates + errors >= threshold
    is_candidate[shortlist] = True
    return indices[is_candidate[indices]]


def _exact_scores(query: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    # Unlike a matrix product, this sums every row in the same order, so equal vectors get identical scores.
    scores = (vectors * query).sum(axis=1)
    if scores.dtype == np.int64:
        limits = np.iinfo(np.int64)
        float_scores = vectors.astype(np.float64) @ query
        scores[float_scores >= limits.max], scores[float_scores <= limits.min] = (
            limits.max,
            limits.min,
        )
    return scores


def recall(retrieved: DataFrame, exact: DataFrame) -> float:
    """Return the fraction of exact neighbours that were retrieved, or 1 if there are none."""
    hits = retrieved.select("query_id", "vec_id", F.lit(1.0).alias("hit")).distinct()
    hit_rate = (
        exact.join(hits, ["query_id", "vec_id"], "left")
        .agg(F.avg(F.coalesce("hit", F.lit(0.0))))
        .first()[0]
    )
    return 1.0 if hit_rate is None else hit_rate
