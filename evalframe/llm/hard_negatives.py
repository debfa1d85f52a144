"""Mine triplets for contrastive training from labelled, fixed-point embeddings.

The most informative negatives score nearly as high as the positive, but one that scores too high is probably a
mislabelled match. Negatives are therefore selected from a score window below the positive's score.

Anchors are scored against rows in tiles of bounded size, in two passes: first against rows with the same label, to
find the positives and derive the windows, then against all rows. Each tile computes exact scores using ``residues``
and emits only the top k per window.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from evalframe.llm import residues, vectors
from evalframe.llm.planning import materialise_lookup_table
from evalframe.llm.ragged import Ragged
from evalframe.operators.joins import join_skewed_groups
from evalframe.sources.scratch import materialise

# Approximate number of scores a tile computes per batch, sized to fit in the CPU cache.
_SCORE_BATCH_SIZE = 2**19
_FULL_SCORE_RANGE = -(2**63), 2**63 - 1


@dataclass(frozen=True)
class MiningSettings:
    """Settings for hard negative mining.

    Negatives must score between ``least_percent`` and ``most_percent`` of the positive's score, inclusive. Each
    task holds about ``tile_anchors`` anchor vectors and ``tile_rows`` candidate vectors at a time.
    """

    n_positives: int = 5
    n_negatives: int = 10
    least_percent: int = 30
    most_percent: int = 90
    tile_anchors: int = 2**15
    tile_rows: int = 2**15

    def __post_init__(self) -> None:
        if (
            min(self.n_positives, self.n_negatives, self.tile_anchors, self.tile_rows)
            < 1
        ):
            raise ValueError("counts and tile sizes must be positive")
        if not -100 <= self.least_percent <= self.most_percent <= 100:
            raise ValueError(
                "the window must lie within the positive's score and not be reversed"
            )


def mine_hard_negatives(
    anchors: DataFrame, data: DataFrame, settings: MiningSettings = MiningSettings()
) -> DataFrame:
    """Return triplets of each anchor, its top positives, and the top negatives in each positive's score window.

    Both inputs have ``vec_id``, ``label`` and an integer ``embedding``. Positives share the anchor's label and
    negatives do not. Rows are ranked by descending exact inner product with the anchor, with ties broken by the
    smaller id. The result has ``anchor_id``, ``positive_id``, ``rank`` (1-based), ``negative_id``,
    ``positive_score`` and ``negative_score``. Rows with the anchor's id are excluded from its positives and
    negatives. A positive with an empty window, for example because its score is negative, produces no rows.

    Rows are dropped if the id, label, vector or any vector element is null, or if the vector's norm is large enough
    (2^31) that scores might overflow a bigint. Either input may be empty. Vectors with fewer dimensions are treated
    as zero-padded. Duplicate rows in ``data`` count separately, while anchors are deduplicated by id, keeping the
    greatest (label, embedding). Other columns are ignored.
    """
    max_anchor = F.max(F.struct("label", "embedding")).alias("anchor")
    anchors = materialise(
        _filter_valid_rows(anchors)
        .groupBy("vec_id")
        .agg(max_anchor)
        .select("vec_id", "anchor.*")
    )
    data = materialise(_filter_valid_rows(data))

    unbounded_anchors = anchors.withColumns(
        {
            name: F.array(F.lit(bound))
            for name, bound in zip(("lows", "highs"), _FULL_SCORE_RANGE)
        }
    )
    n_anchors, n_rows = anchors.count(), data.count()
    nearest = _top_k_in_windows(
        *_tile_by_label(unbounded_anchors, data, n_rows, settings),
        True,
        settings.n_positives
    )
    sorted_positives = F.sort_array(
        F.collect_list(F.struct("rank", "vec_id", "score"))
    ).alias("positives")
    positives = materialise(nearest.groupBy("anchor_id").agg(sorted_positives))

    def scale_score(score: Column, percent: int) -> Column:
        return score.cast("decimal(19, 0)") * percent / 100

    windows = positives.select(
        F.col("anchor_id").alias("vec_id"),
        F.transform(
            "positives.score",
            lambda score: F.ceil(scale_score(score, settings.least_percent)),
        ).alias("lows"),
        F.transform(
            "positives.score",
            lambda score: F.floor(scale_score(score, settings.most_percent)),
        ).alias("highs"),
    )
    n_slices = n_anchors // settings.tile_anchors + 1
    n_blocks = n_rows // settings.tile_rows + 1
    tiling = {
        "group": F.lit(0),
        "n_slices": F.lit(n_slices),
        "n_blocks": F.lit(n_blocks),
    }
    bounded_anchors = anchors.join(windows, "vec_id").withColumns(tiling)
    negatives = _top_k_in_windows(
        bounded_anchors, data.withColumns(tiling), False, settings.n_negatives
    )
    positive = F.col("positives")[F.col("window")]
    return negatives.join(positives, "anchor_id").select(
        "anchor_id",
        positive["vec_id"].alias("positive_id"),
        "rank",
        F.col("vec_id").alias("negative_id"),
        positive["score"].alias("positive_score"),
        F.col("score").alias("negative_score"),
    )


def _filter_valid_rows(df: DataFrame) -> DataFrame:
    if not isinstance(df.schema["embedding"].dataType.elementType, IntegralType):
        raise TypeError("embeddings must be integers; see vectors.fixed_point")
    squared_norm = F.aggregate(
        "embedding", F.lit(0.0), lambda acc, x: acc + x.cast("double") * x
    )
    is_valid = (
        F.col("vec_id").isNotNull()
        & F.col("label").isNotNull()
        & (squared_norm < residues.SQUARED_NORM_LIMIT)
    )
    return df.filter(is_valid).select(
        F.col("vec_id").cast("bigint"), F.col("label").cast("string"), "embedding"
    )


def _tile_by_label(
    anchors: DataFrame, data: DataFrame, n_rows: int, settings: MiningSettings
) -> list[DataFrame]:
    """Hash labels into groups, so that rare labels share a tile and frequent ones are split across several."""

    def count_splits(df: DataFrame, split_size: int, output_col: str) -> DataFrame:
        return df.groupBy("group").agg(
            F.ceil(F.count("*") / split_size).alias(output_col)
        )

    group = F.pmod(F.xxhash64("label"), F.lit(n_rows // settings.tile_rows + 1))
    anchors, data = (df.withColumn("group", group) for df in (anchors, data))
    slices = count_splits(anchors, settings.tile_anchors, "n_slices")
    blocks = count_splits(data, settings.tile_rows, "n_blocks")
    tiling = materialise_lookup_table(slices.join(blocks, "group"))
    return [join_skewed_groups(df, tiling, ["group"]) for df in (anchors, data)]


def _top_k_in_windows(
    anchors: DataFrame, data: DataFrame, same_label: bool, k: int
) -> DataFrame:
    """Return the top ``k`` rows in each anchor's group per ``window``, an index into its ``lows`` and ``highs``."""

    def search_tile(anchor_slice: pa.Table, block: pa.Table) -> pa.Table:
        results = [(np.zeros(0, np.int64),) * 4]
        if len(anchor_slice) and len(block):
            results += _search_block(
                anchor_slice, block.sort_by("vec_id"), same_label, k
            )
        return pa.table(
            [np.concatenate(column) for column in zip(*results)],
            ["anchor_id", "window", "vec_id", "score"],
        )

    bounds = {name: F.col(name).cast("array<bigint>") for name in ("lows", "highs")}
    tiles = vectors.cogroup_tiles(anchors.withColumns(bounds), data)
    tile_top_k = tiles.applyInArrow(
        search_tile, "anchor_id bigint, window bigint, vec_id bigint, score bigint"
    )
    rank = F.row_number().over(
        Window.partitionBy("anchor_id", "window").orderBy(F.desc("score"), "vec_id")
    )
    return tile_top_k.withColumn("rank", rank).filter(F.col("rank") <= k)


def _search_block(
    anchors: pa.Table, block: pa.Table, same_label: bool, k: int
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield each anchor's top matches in ``block`` as column arrays. The block must be sorted by id."""
    anchor_ids = anchors["vec_id"].to_numpy()
    ids = block["vec_id"].to_numpy()
    unique_labels = block["label"].unique()
    anchor_labels, labels = (
        pc.index_in(table["label"], unique_labels).fill_null(-1).to_numpy()
        for table in (anchors, block)
    )
    lows = Ragged.of_lists(anchors["lows"])
    highs = Ragged.of_lists(anchors["highs"])
    for anchor, scores in enumerate(
        _score_rows(anchors["embedding"], block["embedding"])
    ):
        eligible = ((labels == anchor_labels[anchor]) == same_label) & (
            ids != anchor_ids[anchor]
        )
        rows = np.flatnonzero(eligible & (scores >= int(lows[anchor].min())))
        scores = scores[rows].astype(np.int64)
        top_k = [
            _top_k_indices(scores, low, high, k)
            for low, high in zip(lows[anchor], highs[anchor])
        ]
        windows = np.repeat(np.arange(len(top_k)), [len(indices) for indices in top_k])
        selected = np.concatenate(top_k)
        yield np.full(len(selected), anchor_ids[anchor]), windows, ids[
            rows[selected]
        ], scores[selected]


def _score_rows(
    query_vectors: pa.ChunkedArray, candidate_vectors: pa.ChunkedArray
) -> Iterator[np.ndarray]:
    n_dims = pc.max(pc.list_value_length(candidate_vectors)).as_py()
    queries, candidates = (
        vectors.to_matrix(column, n_dims, np.int64)
        for column in (query_vectors, candidate_vectors)
    )
    residue_matrix = residues.ResidueMatrix(
        candidates, residues.score_bound(queries, candidates)
    )
    batch_size = math.ceil(_SCORE_BATCH_SIZE / len(candidates))
    for start in range(0, len(queries), batch_size):
        yield from residue_matrix.scores(queries[start : start + batch_size])


def _top_k_indices(scores: np.ndarray, low: int, high: int, k: int) -> np.ndarray:
    """Return the indices of the ``k`` highest scores in ``[low, high]``, breaking ties by the lower index."""
    indices = np.flatnonzero((scores >= low) & (scores <= high))
    if len(indices) > k:
        indices = indices[scores[indices] >= np.partition(scores[indices], -k)[-k]]
    return indices[np.argsort(-scores[indices], kind="stable")[:k]]
