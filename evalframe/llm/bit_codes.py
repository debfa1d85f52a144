"""Approximate top-k search by inner product over randomly rotated one-bit codes (Gao and Long, 2024).

A vector is stored as its nearest centre, the signs of what remains after a random rotation, and two scalars. The
first makes the inner product of a query with those signs an unbiased estimate. The second is the standard error of
that estimate. A search has three steps:

1. A query is routed to the centres whose radius lets them hold one of its k best.
2. There it meets the codes alone, and shortlists the rows whose estimate, give or take a few standard errors, may be
   among the k best. So there is no number of candidates to tune.
3. Only the shortlisted vectors are fetched, each once per tile, and are scored exactly.

On clustered vectors a query meets one cluster, and the work grows with the table. On vectors that are spread evenly
over many dimensions no centre can be ruled out, and every query scans all codes, in bounded tiles.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from evalframe.llm import vectors
from evalframe.llm.ragged import Ragged, slice_by_weight
from evalframe.sources.scratch import materialise
from evalframe.sources.store import Commit, Store

_WORD_BITS = 64
# A query is rounded to so many bit planes, which adds little to the error of the codes.
_QUERY_BITS = 4
_CODE_COLUMNS = ["centre", "code", "scale", "spread"]
# Allowance for rounding in the bounds of a centre, relative to their size.
_TOLERANCE = 1e-9


@dataclass(frozen=True)
class Quantiser:
    """``rotation`` has orthonormal rows, one per dimension, and a column per bit."""

    centres: np.ndarray
    rotation: np.ndarray

    def encode(self, matrix: np.ndarray) -> pa.StructArray:
        centre = vectors.nearest_centroid(matrix, self.centres)
        rotated = (matrix - self.centres[centre]) @ self.rotation
        n_bits = rotated.shape[1]
        squares = (rotated**2).sum(axis=1)
        magnitudes = np.abs(rotated).sum(axis=1)
        scale = squares / np.where(magnitudes > 0, magnitudes, 1)
        spread = np.sqrt(np.maximum(scale**2 * n_bits - squares, 0) / (n_bits - 1))
        code = Ragged.of_lengths(
            np.packbits(rotated > 0), np.full(len(matrix), n_bits // 8)
        ).to_bytes()
        return pa.StructArray.from_arrays(
            [centre, code, scale, spread, np.sqrt(squares)],
            [*_CODE_COLUMNS, "distance"],
        )

    def estimate(
        self, queries: np.ndarray, coded: pa.Table
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For each query, its estimated inner products with the coded vectors and their standard errors."""
        words = (
            Ragged.of_bytes(coded["code"], np.uint64)
            .values.reshape(len(coded), -1)
            .T.copy()
        )
        ones = np.bitwise_count(words).sum(axis=0, dtype=np.float64)
        centre, scale, spread = (
            coded[name].to_numpy() for name in ("centre", "scale", "spread")
        )
        for query in queries:
            rotated = query @ self.rotation
            low = rotated.min()
            step = np.ptp(rotated) / (2**_QUERY_BITS - 1) or 1.0
            levels = np.rint((rotated - low) / step).astype(np.uint8)
            under_ones = np.zeros(len(coded), np.uint32)
            for bit in range(_QUERY_BITS):
                plane = np.packbits(levels >> bit & 1).view(np.uint64)
                under_ones += (
                    np.bitwise_count(words & plane[:, None]).sum(
                        axis=0, dtype=np.uint32
                    )
                    << bit
                )
            with_signs = (
                2 * step * under_ones + 2 * low * ones - (low + step * levels).sum()
            )
            yield (self.centres @ query)[
                centre
            ] + scale * with_signs, spread * np.linalg.norm(query)


class Routes(NamedTuple):
    """Both sides of a search, each row with the ``group`` of centres that it goes to."""

    queries: DataFrame
    codes: DataFrame


class BitIndex:
    """An index that ``build_index`` has committed, now or in an earlier application."""

    def __init__(self, commit: Commit) -> None:
        self.rows = commit.read("vectors")
        self.quantiser = Quantiser(*map(np.array, commit.read("quantiser").first()))
        self._n_rows, self._n_ids, self._radii = summary = np.zeros(
            (3, len(self.quantiser.centres))
        )
        for centre, *figures in commit.read("centres").collect():
            summary[:, centre] = figures

    def search(
        self,
        queries: DataFrame,
        k: int,
        confidence: float = 1.9,
        tile_queries: int = 2**14,
        tile_rows: int = 2**15,
    ) -> DataFrame:
        """The ``k`` nearest rows of another ``vec_id`` that are found for each query, or all if there are fewer.

        Gives ``query_id``, ``rank`` (from 1), ``vec_id`` and ``score``, which is exact; ties go to the smaller id.
        A neighbour is missed only if its estimate falls short by more than ``confidence`` standard errors.

        Queries that ``build_index`` would leave out get no rows, and of queries with one id the greatest vector
        stands for all. The tile sizes bound what a task holds at once.
        """
        if k < 1:
            raise ValueError("k must be positive")
        quantiser = self.quantiser
        routes = self.plan_routes(queries, k, tile_queries, tile_rows)
        tile = vectors.TILE_KEY
        embedding = routes.queries.select("embedding").schema.toDDL()

        def shortlist(key: tuple, asked: pa.Table, coded: pa.Table) -> pa.Table:
            listed = _select_candidates(quantiser, asked, coded, k, confidence)
            return pa.table(
                [pa.repeat(part, len(listed)) for part in key] + listed.columns,
                tile + listed.column_names,
            )

        def rerank(asked: pa.Table, fetched: pa.Table) -> pa.Table:
            return _rerank(asked, fetched, len(quantiser.rotation), k)

        schema = f"group int, slice int, block int, query_id long, {embedding}, chosen binary, row_id long, place long"
        listed = materialise(
            vectors.cogroup_tiles(*routes).applyInArrow(shortlist, schema)
        )
        asked = listed.filter(F.col("row_id").isNull()).select(
            *tile, "query_id", "embedding", "chosen"
        )
        wanted = listed.filter(F.col("row_id").isNotNull()).select(
            *tile, "row_id", "place"
        )
        fetched = wanted.toDF(*wanted.columns).join(
            self.rows.select("row_id", "vec_id", "embedding"), "row_id"
        )
        tiles = asked.groupBy(*tile).cogroup(fetched.groupBy(*tile))
        return vectors.merge_tiles(
            tiles.applyInArrow(rerank, "query_id bigint, vec_id bigint, score double"),
            k,
        )

    def plan_routes(
        self, queries: DataFrame, k: int, tile_queries: int, tile_rows: int
    ) -> Routes:
        """Put neighbouring centres into groups that fill a tile, and send each query to the groups that it needs."""
        centres = self.quantiser.centres
        n_ids = self._n_ids
        radii = self._radii
        in_chain = _order_by_nearest_neighbour(centres)
        group_of = np.zeros(len(centres), np.int32)
        for number, members in enumerate(
            slice_by_weight(self._n_rows[in_chain].astype(np.int64), tile_rows)
        ):
            group_of[in_chain[members]] = number
        membership = np.eye(group_of.max() + 1, dtype=np.float32)[group_of]

        @F.arrow_udf("array<int>")
        def needed_groups(embeddings: pa.Array) -> pa.Array:
            points = vectors.to_matrix(embeddings, centres.shape[1])
            needed = (
                _candidate_centre_mask(points, centres, n_ids, radii, k) @ membership
                > 0
            )
            return Ragged.of_lengths(
                needed.nonzero()[1].astype(np.int32), needed.sum(axis=1)
            ).to_lists()

        routed = materialise(
            vectors.deduplicate_by_id(_filter_searchable_vectors(queries)).withColumn(
                "group", needed_groups("embedding")
            )
        )
        asked = routed.withColumn("group", F.explode("group"))
        n_asked = dict(asked.groupBy("group").count().collect())
        n_offered = np.bincount(group_of, self._n_rows)
        parts = {
            "n_slices": [
                math.ceil(n_asked.get(group, 0) / tile_queries)
                for group in range(len(n_offered))
            ],
            "n_blocks": [max(1, round(n_rows / tile_rows)) for n_rows in n_offered],
        }
        tiling = {name: F.lit(counts)[F.col("group")] for name, counts in parts.items()}
        codes = self.rows.select(
            "row_id",
            "vec_id",
            *_CODE_COLUMNS,
            F.lit(group_of.tolist())[F.col("centre")].alias("group"),
        )
        return Routes(
            asked.withColumns(tiling),
            codes.withColumns(tiling).filter(F.col("n_slices") > 0),
        )


def _order_by_nearest_neighbour(centres: np.ndarray) -> np.ndarray:
    """An order in which each centre is followed by the nearest one that is left."""
    chain, left = [0], list(range(1, len(centres)))
    while left:
        chain.append(
            left.pop(vectors.nearest_centroid(centres[chain[-1:]], centres[left])[0])
        )
    return np.array(chain)


def _candidate_centre_mask(
    queries: np.ndarray,
    centres: np.ndarray,
    n_ids: np.ndarray,
    radii: np.ndarray,
    k: int,
) -> np.ndarray:
    """For each query and centre, whether its best possible score reaches one that ``k`` other rows are sure to have."""
    reach = np.outer(
        np.linalg.norm(queries, axis=1),
        radii + _TOLERANCE * (radii + np.linalg.norm(centres, axis=1)),
    )
    middle = queries @ centres.T
    surest_first = np.argsort(reach - middle, axis=1)
    sure = np.take_along_axis(middle - reach, surest_first, axis=1)
    needed = sure.max(
        axis=1,
        where=n_ids[surest_first].cumsum(axis=1) > k,
        initial=-np.inf,
        keepdims=True,
    )
    return (middle + reach >= needed) & (n_ids > 0)


def _select_candidates(
    quantiser: Quantiser, asked: pa.Table, coded: pa.Table, k: int, confidence: float
) -> pa.Table:
    """A row per query with a bit for each ``chosen`` place of the block, and a row per place that any has chosen.

    So a tile's output is bounded even where a crowd of near copies can't be told apart by their codes.
    """
    asked = asked if len(coded) else asked[:0]
    ids = coded["vec_id"].to_numpy()
    by_any = np.zeros(len(coded), bool)
    bitmaps = []
    points = vectors.to_matrix(asked["embedding"], len(quantiser.rotation))
    for query_id, (estimates, errors) in zip(
        asked["vec_id"].to_numpy(), quantiser.estimate(points, coded)
    ):
        chosen = ids != query_id
        margins = confidence * errors
        if chosen.sum() > k:
            chosen &= (
                estimates + margins
                >= np.partition((estimates - margins)[chosen], -k)[-k]
            )
        bitmaps.append(np.packbits(chosen).tobytes())
        by_any |= chosen
    queries = {
        "query_id": asked["vec_id"],
        "embedding": asked["embedding"],
        "chosen": pa.array(bitmaps, pa.binary()),
    }
    places = {"row_id": coded["row_id"].filter(by_any), "place": np.flatnonzero(by_any)}
    return pa.concat_tables(
        [pa.table(queries), pa.table(places)], promote_options="default"
    )


def _rerank(asked: pa.Table, fetched: pa.Table, n_dims: int, k: int) -> pa.Table:
    ids = fetched["vec_id"].to_numpy()
    places = fetched["place"].to_numpy()
    points, matrix = (
        vectors.to_matrix(side["embedding"], n_dims) for side in (asked, fetched)
    )
    bitmaps = Ragged.of_bytes(asked["chosen"])
    found = [(ids[:0], ids[:0], np.zeros(0))]
    for number, query_id in enumerate(asked["query_id"].to_numpy()):
        rows = np.flatnonzero(np.unpackbits(bitmaps[number])[places])
        found.append(
            vectors.rerank(query_id, points[number], ids[rows], matrix[rows], k)
        )
    return pa.table(
        [np.concatenate(column) for column in zip(*found)],
        ["query_id", "vec_id", "score"],
    )


def build_index(
    data: DataFrame,
    store: Store,
    min_bits: int = 128,
    n_centres: int = 512,
    sample_rows: int = 8192,
    seed: int = 0,
) -> BitIndex:
    """Encode every row's ``embedding`` and commit the codes with the vectors, which aren't shuffled.

    Only the centres are fitted, on at most ``sample_rows`` vectors and at least eight each. A code has a bit per
    dimension, but at least ``min_bits``, since short codes leave too much to rerank.

    Rows without a ``vec_id``, and vectors that are null, zero or have a null, NaN or infinite component, are left
    out; the index may be empty. Shorter vectors count as padded with zeros. Repeated rows are each indexed, and
    other columns are ignored.
    """
    data = _filter_searchable_vectors(data)
    found = vectors.profile_vectors(data, sample_rows)
    n_dims = found.n_dims
    n_bits = _WORD_BITS * math.ceil(max(n_dims, min_bits) / _WORD_BITS)
    rotation = np.linalg.qr(
        np.random.default_rng(seed).standard_normal((n_bits, n_dims))
    ).Q.T
    quantiser = Quantiser(
        vectors.fit_centroids(
            found.sample, min(n_centres, len(found.sample) // 8 or 1)
        ),
        rotation,
    )

    @F.arrow_udf(
        "centre bigint, code binary, scale double, spread double, distance double"
    )
    def encode(embeddings: pa.Array) -> pa.Array:
        return quantiser.encode(vectors.to_matrix(embeddings, n_dims))

    fitted = pa.table(
        {"centres": [quantiser.centres.tolist()], "rotation": [rotation.tolist()]}
    )
    with store.commit("index") as commit:
        coded = data.withColumns(
            {"row_id": F.monotonically_increasing_id(), "coded": encode("embedding")}
        )
        stored = commit.write(
            "vectors", coded.select("row_id", "vec_id", "embedding", "coded.*")
        )
        summary = stored.groupBy("centre").agg(
            F.count("*"), F.count_distinct("vec_id"), F.max("distance")
        )
        commit.write("centres", summary.toDF("centre", "n_rows", "n_ids", "radius"))
        commit.write("quantiser", data.sparkSession.createDataFrame(fitted))
    return BitIndex(commit)


def _filter_searchable_vectors(rows: DataFrame) -> DataFrame:
    return vectors.filter_finite_vectors(rows).filter(
        F.exists("embedding", lambda component: component != 0)
    )
