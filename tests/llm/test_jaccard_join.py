"""Test the Jaccard join against a brute-force all-pairs comparison."""

import itertools
import random
from fractions import Fraction

import numpy as np
import pytest

from evalframe.llm.components import connected_components
from evalframe.llm.count_tree import CountTree
from evalframe.llm.jaccard_join import JaccardJoin, drop_near_duplicates
from evalframe.llm.prefix_cells import CellPlan
from evalframe.llm.ragged import Ragged
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    with_conflicting_columns,
    make_documents,
    random_words,
)
from tests.support import make_df, collect_tuples


def shingles(text, width):
    words = (text or "").encode().lower().split()
    return {
        tuple(words[start : start + width])
        for start in range(max(len(words) - width, 0) + 1)
        if words
    }


def brute_force_join(rows, width=5, threshold_percent=75):
    shingle_sets = {doc_id: shingles(text, width) for doc_id, text in rows}
    edges = [
        (left, right, overlap, union)
        for left, right in itertools.combinations(sorted(shingle_sets), 2)
        if (overlap := len(shingle_sets[left] & shingle_sets[right]))
        and 100 * overlap
        >= threshold_percent
        * (union := len(shingle_sets[left]) + len(shingle_sets[right]) - overlap)
    ]
    components, degrees = {doc_id: {doc_id} for doc_id in shingle_sets}, dict.fromkeys(
        shingle_sets, 0
    )
    for left, right, *_ in edges:
        degrees[left] += 1
        degrees[right] += 1
        if right not in components[left]:
            components |= dict.fromkeys(
                merged := components[left] | components[right], merged
            )
    return edges, [
        (doc_id, len(shingle_sets[doc_id]), min(components[doc_id]), degrees[doc_id])
        for doc_id in sorted(shingle_sets)
    ]


def collect_document_results(join):
    return collect_tuples(join.groups().join(join.link_counts(), "doc_id"))


def make_near_duplicate_corpus(seed):
    """Generate clusters of chained near-duplicates, some sharing a passage, plus texts from a two-word vocabulary."""
    rng = random.Random(seed)
    shared_passage, texts = random_words(rng, 60), []
    for cluster_size in [120, 25, *rng.choices([1, 1, 2, 5], k=40)]:
        cluster = [
            random_words(rng, rng.choice([3, 12, 80, 300]))
            + shared_passage * rng.randint(0, 1)
        ]
        while len(cluster) < cluster_size:
            words = list(rng.choice(cluster))
            for _ in range(rng.randint(0, 3)):
                pos = rng.randrange(len(words) + 1)
                words[pos : pos + rng.randint(0, 2)] = random_words(
                    rng, rng.randint(0, 2)
                )
            cluster.append(words)
        texts += map(" ".join, cluster)
    texts += [" ".join(rng.choices("ab", k=rng.randint(1, 40))) for _ in range(60)]
    return list(zip(rng.sample(range(-500, 500), len(texts)), texts))


@pytest.mark.parametrize(
    ("seed", "width", "percent"), [(1, 5, 75), (2, 2, 40), (3, 3, 100)]
)
def test_pairs_and_components_match_brute_force_with_small_chunks_and_cells(
    seed, width, percent
):
    rows = make_near_duplicate_corpus(seed)
    edges, expected_groups = brute_force_join(rows, width, percent)
    join = JaccardJoin(
        make_documents(rows).repartition(5),
        width,
        percent / 100,
        chunk_bytes=60_000,
        cell_shingles=6000,
    )
    assert collect_document_results(join) == expected_groups
    representatives = {
        representative for _, representative in collect_tuples(join.representatives())
    }
    assert len(representatives) == len({text for _, text in rows})
    assert collect_tuples(join.pairs()) == [
        edge for edge in edges if representatives.issuperset(edge[:2])
    ]


def test_handles_edge_case_texts_and_threshold_boundary():
    words = [f"w{i}" for i in range(104)]
    boundary_texts = [" ".join(words), " ".join(words[:79]), " ".join(words[26:])]
    similar_texts = [
        "Two\tWORDS",
        " two words\n",
        "two\xa0words",
        "two words two",
        "\xc9",
        "\xe9",
    ]
    rows = list(
        enumerate([*boundary_texts, *similar_texts, *EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS])
    )
    actual = collect_document_results(
        JaccardJoin(with_conflicting_columns(make_documents(rows)))
    )
    assert actual == brute_force_join(rows)[1]
    assert [component_id for _, _, component_id, _ in actual[:12]] == [
        0,
        0,
        2,
        3,
        3,
        5,
        6,
        7,
        8,
        9,
        10,
        11,
    ]


def test_large_cluster_needs_few_probes_per_document_and_includes_outliers(monkeypatch):
    def spy_meetings(plan):
        probe_counts.append(original_meetings(plan).filter("is_visitor").count())
        return original_meetings(plan)

    def replace_words(words, prefix, positions):
        return [
            f"{prefix}-{pos}" if pos in positions else word
            for pos, word in enumerate(words)
        ]

    base_words = [f"w{i}" for i in range(104)]
    cluster = [replace_words(base_words, i, [i % 104]) for i in range(3000)]
    # Each outlier just meets the threshold with one cluster member; each non-match just misses it with all of them.
    outliers = [
        replace_words(cluster[104 * i + 50], f"o{i}", [3, 10 + i, 80 + i])
        for i in range(5)
    ]
    non_matches = [replace_words(base_words, f"s{i}", [10, 30, 70]) for i in range(5)]
    rows = list(
        enumerate(" ".join(words) for words in cluster + outliers + non_matches)
    )
    probe_counts = []
    original_meetings = CellPlan.meetings
    monkeypatch.setattr(CellPlan, "meetings", spy_meetings)
    groups_df = JaccardJoin(make_documents(rows), cell_shingles=12_000).groups()
    assert collect_tuples(groups_df, "doc_id", "component_id") == [
        (doc_id, doc_id * (doc_id >= 3005)) for doc_id, _ in rows
    ]
    # The cluster spans about 60 cells.
    assert len(probe_counts) == 2 and sum(probe_counts) < 15 * len(rows)


def test_deduplication_keeps_one_document_per_group_and_preserves_columns():
    rows = [
        (5, "a b"),
        (2, "A b"),
        (2, "A b"),
        (7, "c"),
        (7, "d"),
        (8, None),
        (9, None),
        (None, "a b"),
        (None, "a b"),
    ]
    docs_df = with_conflicting_columns(make_documents(rows)).select(
        "text", "_place", "doc_id", "digest"
    )
    deduped_df = drop_near_duplicates(docs_df)
    assert deduped_df.columns == docs_df.columns
    assert collect_tuples(deduped_df, "doc_id", "text") == [
        (None, "a b"),
        (None, "a b"),
        (2, "A b"),
        (7, "c"),
        (8, None),
        (9, None),
    ]


def test_handles_empty_input():
    join = JaccardJoin(make_documents([]))
    assert join.groups().isEmpty() and join.pairs().isEmpty()


def test_count_vectors_prune_unrelated_sets_and_keep_similar_sets():
    rng = np.random.default_rng(0)
    sets = rng.integers(-(2**63), 2**63, (400, 100))
    sets[200:, :90] = sets[:200, :90]
    rows, sizes = np.arange(400), np.full(400, 100)
    tree = CountTree(
        Ragged.of_lengths(sets.ravel(), sizes), sizes, rows, Fraction(3, 4)
    )
    candidates = [
        pair
        for probes, members in tree.candidates(rows)
        for pair in zip(probes, members)
    ]
    assert sorted(candidates) == [(row + 200, row) for row in range(200)]


def test_connected_components_labels_long_paths_and_stars_with_min_vertex():
    path = random.Random(0).sample(range(200), 200)
    edges = [*zip(path, path[1:]), *[(5000, leaf) for leaf in range(1000, 1300)]]
    components_df = connected_components(
        make_df(
            "node bigint, root bigint", [(max(edge), min(edge)) for edge in edges * 2]
        )
    )
    assert collect_tuples(components_df) == [
        (node, 1000 * (node > 200))
        for node in [*range(1, 200), *range(1001, 1300), 5000]
    ]
