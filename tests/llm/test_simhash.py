"""Tests for SimHash fingerprints and near-duplicate groups against brute-force references."""

import itertools
import random
import re
import string

import numpy as np
import pyarrow.parquet as pq
import pytest
import xxhash
from pyspark.sql import functions as F

from evalframe.llm import covering, queries, simhash
from evalframe.llm.components import connected_components
from tests.llm.corpus import (
    with_conflicting_columns,
    make_documents,
    edge_case_rows,
    random_words,
)
from tests.support import assert_same_rows, make_df, collect_tuples

LOWER_CASE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def to_int64(value):
    return value - (value >> 63 << 64)


def reference_fingerprint(text, shingle_size=4):
    words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(LOWER_CASE))
    shingles = [
        words[start : start + shingle_size]
        for start in range(max(len(words) - shingle_size, 0) + 1)
        if words
    ]
    hashes = np.array(
        [xxhash.xxh64(" ".join(shingle), seed=42).intdigest() for shingle in shingles],
        np.uint64,
    )
    return to_int64(
        sum(
            1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
        )
    )


def reference_components(fingerprints, radius):
    """Map each fingerprint to the smallest fingerprint in its connected component."""
    unvisited = np.unique(np.array(fingerprints, np.int64))
    roots = {}
    while len(unvisited):
        frontier = [unvisited[0]]
        root = int(unvisited[0])
        unvisited = unvisited[1:]
        while frontier:
            node = frontier.pop()
            roots[int(node)] = root
            is_neighbour = (
                np.bitwise_count((unvisited ^ node).view(np.uint64)) <= radius
            )
            frontier = [*frontier, *unvisited[is_neighbour]]
            unvisited = unvisited[~is_neighbour]
    return roots


def reference_groups(rows):
    doc_fingerprints = [(doc_id, reference_fingerprint(text)) for doc_id, text in rows]
    roots = reference_components(
        [fingerprint for _, fingerprint in doc_fingerprints], 4
    )
    min_doc_ids = {}
    for doc_id, fingerprint in sorted(
        row for row in doc_fingerprints if row[0] is not None
    ):
        min_doc_ids.setdefault(roots[fingerprint], doc_id)
    return [
        (doc_id, fingerprint, min_doc_ids.get(roots[fingerprint]))
        for doc_id, fingerprint in doc_fingerprints
    ]


@pytest.mark.parametrize(
    ("radius", "bits"),
    [(0, -1), (3, -1), (4, -1), (4, 0xF0F0_0000_FF01), (6, 0xFFFF << 48)],
)
def test_masks_cover_all_bit_differences_within_radius(radius, bits):
    bit_values = [1 << position for position in range(64) if bits >> position & 1]
    differences = np.array(
        [sum(subset) for subset in itertools.combinations(bit_values, radius)],
        np.uint64,
    )
    masks = np.array(covering.covering_masks(radius, bits)).view(np.uint64)
    assert (
        len(masks) == 2 ** (radius + 1) - 1
        and masks.all()
        and not (masks & ~np.uint64(sum(bit_values))).any()
    )
    assert np.logical_or.reduce([differences & mask == 0 for mask in masks]).all()


def test_each_mask_keeps_at_least_half_of_the_bits():
    assert (
        np.bitwise_count(np.array(covering.covering_masks(4)).view(np.uint64)).min()
        == 32
    )


@pytest.mark.parametrize(
    ("radius", "bucket_limit"), [(4, 1024), (4, 16), (2, 4), (0, 1)]
)
def test_components_match_reference_for_chains_and_dense_clusters(
    many_tasks, radius, bucket_limit
):
    rng = random.Random(radius)

    def flip_bits(value, count, bit_width=64):
        return value ^ sum(
            1 << position for position in rng.sample(range(bit_width), count)
        )

    values = []
    for _ in range(60):
        flip_counts = rng.choices([radius, radius, radius + 1], k=12)
        values += itertools.accumulate(
            flip_counts, flip_bits, initial=rng.getrandbits(64)
        )
    values += [flip_bits(2**63, rng.randint(0, 11), bit_width=22) for _ in range(500)]
    fingerprints = sorted({to_int64(value) for value in values})
    edges = covering.connecting_edges(
        make_df("fingerprint bigint", zip(fingerprints)), radius, bucket_limit
    )
    expected = [
        (node, root)
        for node, root in reference_components(fingerprints, radius).items()
        if node != root
    ]
    assert collect_tuples(connected_components(edges), "node", "root") == sorted(
        expected
    )


def test_dense_cluster_yields_far_fewer_edges_than_matching_pairs():
    cluster_df = make_df("fingerprint bigint", zip(range(4096)))
    n_pairs = 4096 * (12 + 66 + 220 + 495) // 2
    assert covering.connecting_edges(cluster_df, 4).count() < n_pairs / 100


def test_handles_edge_case_texts_duplicate_rows_and_conflicting_columns():
    rows = [
        *edge_case_rows(),
        (20, "A  B\tc\r\nD"),
        (21, "a b c d"),
        (22, "a b c d e"),
        (23, "\xc9"),
        (24, "\xe9"),
    ]
    docs = with_conflicting_columns(make_documents(rows)).withColumns(
        {"fingerprint": F.lit("x"), "component_id": F.lit("x")}
    )
    assert_same_rows(collect_tuples(simhash.groups(docs)), reference_groups(rows))
    deduplicated_df = simhash.drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert_same_rows(
        collect_tuples(deduplicated_df, "doc_id", "text"),
        [row for row in rows if row[0] not in (1, 2, 21)],
    )
    assert (
        simhash.groups(make_documents([])).isEmpty()
        and simhash.drop_near_duplicates(make_documents([])).isEmpty()
    )


def test_handles_skew_from_exact_and_near_duplicates(many_tasks):
    rng = random.Random(1)
    words = random_words(rng, 300)
    near_duplicates = [[*words[:i], f"new{i}", *words[i + 1 :]] for i in range(300)]
    texts = (
        [words] * 2500 + near_duplicates + [random_words(rng, 30) for _ in range(2000)]
    )
    rows = list(zip(rng.sample(range(-9000, 9000), len(texts)), map(" ".join, texts)))
    expected = reference_groups(rows)
    assert collect_tuples(
        simhash.groups(make_documents(rows).repartition(8))
    ) == sorted(expected)
    assert sum(row[2] == expected[0][2] for row in expected[2500:2800]) > 250


def test_groups_match_reference_on_sample_documents(spark, data_folder):
    data_dir = f"{data_folder}/sf0.01"
    rows = [
        (row["doc_id"], row["text"])
        for row in pq.read_table(f"{data_dir}/documents.parquet").to_pylist()
    ]
    expected = [
        (doc_id, f"{fingerprint % 2**64:016x}", component_id)
        for doc_id, fingerprint, component_id in reference_groups(rows)
    ]
    assert collect_tuples(queries.fingerprint_groups(spark, data_dir)) == sorted(
        expected
    )
