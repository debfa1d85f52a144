"""Link all 64-bit fingerprints within a Hamming radius using covering locality-sensitive hashing (Pagh, 2016).

Each bit position is assigned a vector of ``radius + 1`` bits. Each nonzero vector ``v`` of that length defines a hash
table, whose mask selects the positions having an odd inner product with ``v``. The vectors of the positions where two
near-duplicates differ cannot span the whole space, so some ``v`` is orthogonal to all of them and the pair collides in
that table. There are no false negatives. Each mask keeps about half of the bits, so unrelated fingerprints rarely
collide, even among billions.
"""

import functools
import itertools

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from evalframe.llm.components import union_components
from evalframe.llm.planning import group_round_robin, materialise_lookup_table
from evalframe.operators.joins import join_skewed_groups
from evalframe.sources.scratch import materialise

# The number of hash tables doubles with each increment of the radius.
MAX_RADIUS = 8
BUCKET_LIMIT = 1024

_N_BITS = 64
_CELL_POSTINGS = 2**19


def covering_masks(radius: int, bits: int = -1) -> list[int]:
    """Return ``2 ** (radius + 1) - 1`` masks over the set ``bits``; any ``radius`` bits are all clear in some mask.

    Masks are signed, like a bigint. If more than ``radius`` bits are set, no mask is zero.
    """
    positions = np.array(
        [position for position in range(_N_BITS) if bits >> position & 1], np.uint64
    )
    return (
        (_build_mask_matrix(radius)[:, : len(positions)] << positions)
        .sum(axis=1)
        .view(np.int64)
        .tolist()
    )


@functools.cache
def _build_mask_matrix(radius: int) -> np.ndarray:
    """Build the mask-by-bit matrix, greedily choosing each bit's vector to minimise random collisions."""
    codes = np.arange(1, 2 ** (radius + 1))
    parities = np.bitwise_count(codes[:, None] & codes) & 1
    collision_probs, columns = np.ones(len(codes)), []
    for _ in range(_N_BITS):
        columns.append(parities[(parities * collision_probs).sum(axis=1).argmax()])
        collision_probs /= 1 + columns[-1]
    return np.stack(columns, axis=1).astype(np.uint64)


def connecting_edges(
    fingerprints: DataFrame, radius: int, bucket_limit: int = BUCKET_LIMIT
) -> DataFrame:
    """Return edges from ``node`` to a smaller ``root`` with the same connected components as all matching pairs.

    ``fingerprints`` is scanned more than once, and its ``fingerprint`` column must be unique and non-null. Buckets
    are partitioned into cells of bounded size. Each cell emits one edge per linked fingerprint, regardless of how
    many matching pairs it finds.

    Buckets with more than ``bucket_limit`` members are rehashed on the bits that vary within the bucket. This loses
    no matches and converges quickly, because each round halves the varying bits. The cost therefore stays linear
    for large clusters of near-duplicates.
    """
    if not 0 <= radius <= MAX_RADIUS or bucket_limit < 2**radius:
        raise ValueError(
            f"the radius must be from 0 to {MAX_RADIUS}, and the bucket limit at least 2 ** radius"
        )

    @F.arrow_udf("array<bigint>")
    def build_masks(varying_bits: pa.Array) -> pa.Array:
        return pa.array(
            [covering_masks(radius, bits) for bits in varying_bits.to_pylist()],
            pa.list_(pa.int64()),
        )

    def get_cell_count(n_members: int) -> int:
        return n_members * len(masks) // _CELL_POSTINGS + 1

    masks, edges = covering_masks(radius), []
    n_cells = get_cell_count(fingerprints.count())
    # Repartition first: fingerprints are so small on disk that a few scan tasks would generate all the postings.
    members = fingerprints.repartition(n_cells, "fingerprint").withColumn(
        "bucket", F.lit(0)
    )
    postings = _post(members, F.lit(masks).cast("array<bigint>"))
    while True:
        hot_buckets = materialise_lookup_table(
            postings.groupBy("bucket").count().filter(F.col("count") > bucket_limit)
        )
        edges.append(
            _link_within_buckets(
                join_skewed_groups(postings, hot_buckets, ["bucket"], "left_anti"),
                n_cells,
                radius,
            )
        )
        if not (n_hot_postings := hot_buckets.agg(F.sum("count")).first()[0]):
            return materialise(functools.reduce(DataFrame.union, edges).distinct())
        members = materialise(
            join_skewed_groups(postings, hot_buckets, ["bucket"], "left_semi")
        )
        n_cells = get_cell_count(n_hot_postings)
        varying_bits = (
            F.bit_or("fingerprint")
            .bitwiseXOR(F.bit_and("fingerprint"))
            .alias("varying")
        )
        bucket_masks = (
            members.groupBy("bucket")
            .agg(varying_bits)
            .select("bucket", build_masks("varying").alias("masks"))
        )
        with_masks = join_skewed_groups(
            members.repartition(n_cells, "bucket", "fingerprint"),
            materialise_lookup_table(bucket_masks),
            ["bucket"],
        )
        postings = _post(with_masks, F.col("masks"))


def _post(members: DataFrame, masks: Column) -> DataFrame:
    """Hash each bucket member into one sub-bucket per mask."""
    bucket = F.xxhash64(
        "bucket", "mask", F.col("fingerprint").bitwiseAND(F.col("mask"))
    )
    return members.withColumn("mask", F.explode(masks)).select(
        bucket.alias("bucket"), "fingerprint"
    )


def _link_within_buckets(postings: DataFrame, n_cells: int, radius: int) -> DataFrame:
    def find_edges(cell: pa.Table) -> pa.Table:
        order = np.argsort(cell["bucket"].to_numpy())
        buckets, fingerprints = (
            cell[name].to_numpy()[order] for name in ("bucket", "fingerprint")
        )
        same_as_next = buckets[:-1] == buckets[1:]
        has_collision = np.append(same_as_next, False) | np.append(False, same_as_next)
        buckets = buckets[has_collision]
        bits = fingerprints[has_collision].view(np.uint64)
        unique_fingerprints, vertices = np.unique(
            fingerprints[has_collision], return_inverse=True
        )
        roots = np.arange(len(unique_fingerprints))
        left = np.arange(len(buckets))
        # Vectorised across all buckets: each iteration compares members that are ``offset`` positions apart.
        for offset in itertools.count(1):
            left = left[left + offset < len(buckets)]
            left = left[buckets[left] == buckets[left + offset]]
            if not len(left):
                break
            matches = left[np.bitwise_count(bits[left] ^ bits[left + offset]) <= radius]
            union_components(roots, vertices[matches], vertices[matches + offset])
        non_roots = np.flatnonzero(roots != np.arange(len(unique_fingerprints)))
        return pa.table(
            {
                "node": unique_fingerprints[non_roots],
                "root": unique_fingerprints[roots[non_roots]],
            }
        )

    cells = postings.withColumn("cell", F.pmod("bucket", F.lit(n_cells)).cast("int"))
    return group_round_robin(cells, "cell").applyInArrow(
        find_edges, "node bigint, root bigint"
    )
