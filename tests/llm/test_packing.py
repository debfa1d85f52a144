"""Test bin packing against exhaustive search, and packed documents against the reference tokenizer."""

import collections
import functools
import math
import random

import pytest

from evalframe.llm import packing
from evalframe.llm.bin_packing import (
    best_fit_decreasing,
    pack_lengths,
    reduce_by_dominance,
)
from evalframe.llm.queries import WORD_TOKENIZER
from evalframe.llm.tokenizer import get_tokenizer_path
from tests.llm.corpus import (
    with_conflicting_columns,
    make_documents,
    reference_token_ids,
    edge_case_rows,
    random_words,
    unpack_ids,
)
from tests.support import assert_same_rows, records, collect_tuples


def optimal_bin_count(lengths, capacity):
    @functools.cache
    def min_bins(remaining, free_space):
        if not remaining:
            return 0
        options = [
            (length, remaining[:i] + remaining[i + 1 :])
            for i, length in enumerate(remaining)
            if length <= free_space
        ]
        return min(
            [min_bins(rest, free_space - length) for length, rest in options]
            or [1 + min_bins(remaining, capacity)]
        )

    return min_bins(tuple(sorted(lengths)), 0)


def test_dominance_reduction_preserves_optimal_bin_count():
    rng = random.Random(0)
    bin_size_counts = collections.Counter()
    for _ in range(1500):
        min_length = rng.randint(1, 10)
        lengths = [
            rng.randint(min_length, rng.choice([14, 30]))
            for _ in range(rng.randint(0, 9))
        ]
        fixed_bins, remaining = reduce_by_dominance(lengths, 30)
        assert sorted(sum(fixed_bins, remaining)) == sorted(lengths) and all(
            sum(items) <= 30 for items in fixed_bins
        )
        assert len(fixed_bins) + optimal_bin_count(remaining, 30) == optimal_bin_count(
            lengths, 30
        ), lengths
        bin_size_counts.update(map(len, fixed_bins))
    assert sorted(bin_size_counts) == [1, 2, 3]


def test_fixes_only_dominant_bins_and_packs_remainder_with_best_fit():
    lengths = [20, 13, 7, 9, 5, 4, 3, 3, 2]
    assert reduce_by_dominance(lengths, 20) == ([[20], [13, 7]], [2, 3, 3, 4, 5, 9])
    assert pack_lengths(lengths, 20)[2:] == [[9, 5, 4, 2], [3, 3]]
    assert best_fit_decreasing([7, 5, 4, 1], 10) == [[7], [5, 4, 1]]


def assert_valid_packing(rows, pieces, capacity):
    expected = [
        (doc_id, start // capacity, start, (ids + [1])[start : start + capacity])
        for (doc_id, _), ids in zip(
            rows, reference_token_ids(WORD_TOKENIZER, [text for _, text in rows])
        )
        for start in range(0, len(ids) + 1, capacity)
    ]
    assert_same_rows(
        [
            (row["doc_id"], row["piece"], row["start"], unpack_ids(row["ids"]))
            for row in pieces
        ],
        expected,
    )
    sequence_lengths = collections.Counter()
    for row in sorted(pieces, key=lambda row: row["offset"]):
        assert (row["offset"], row["length"]) == (
            sequence_lengths[row["sequence_id"]],
            len(row["ids"]) // 4,
        )
        sequence_lengths[row["sequence_id"]] += row["length"]
    assert max(sequence_lengths.values()) <= capacity
    return len(sequence_lengths) - math.ceil(sequence_lengths.total() / capacity)


def test_packs_edge_case_and_capacity_boundary_documents():
    rows = edge_case_rows() + [
        (100 + n_words, "a " * n_words) for n_words in (510, 511, 512, 1023)
    ]
    pieces_df = packing.pack_documents(
        with_conflicting_columns(make_documents(rows)),
        get_tokenizer_path(WORD_TOKENIZER),
        capacity=512,
    )
    assert assert_valid_packing(rows, records(pieces_df), 512) <= 1


def test_pooled_packing_is_near_optimal_and_independent_of_partitioning():
    rng = random.Random(1)
    rows = [
        (doc_id, " ".join(random_words(rng, int(rng.expovariate(1 / 25)))))
        for doc_id in range(2000)
    ]
    first_df, second_df = (
        packing.pack_documents(
            docs_df,
            get_tokenizer_path(WORD_TOKENIZER),
            capacity=256,
            pool_bytes=200_000,
        )
        for docs_df in (make_documents(rows), make_documents(rows[::-1]).repartition(3))
    )
    pieces = records(first_df)
    n_pools = len({row["sequence_id"] >> 32 for row in pieces})
    assert 1 < n_pools and assert_valid_packing(rows, pieces, 256) <= n_pools
    assert collect_tuples(first_df) == collect_tuples(second_df)

    expected_sequences = collections.defaultdict(bytes)
    for row in sorted(pieces, key=lambda row: row["offset"]):
        expected_sequences[row["sequence_id"]] += row["ids"]
    assert (
        dict(collect_tuples(packing.assemble_sequences(first_df), "sequence_id", "ids"))
        == expected_sequences
    )


def test_pool_skewed_by_duplicate_rows_is_packed_in_batches():
    rows = [(None, "a a a")] * 25_000
    pieces_df = packing.pack_documents(
        make_documents(rows),
        get_tokenizer_path(WORD_TOKENIZER),
        capacity=100,
        pool_bytes=100_000,
    )
    assert assert_valid_packing(rows, records(pieces_df), 100) == 0


def test_handles_empty_input_and_rejects_zero_capacity():
    assert packing.pack_documents(
        make_documents([]), get_tokenizer_path(WORD_TOKENIZER)
    ).isEmpty()
    with pytest.raises(ValueError, match="one token"):
        packing.pack_documents(
            make_documents([]), get_tokenizer_path(WORD_TOKENIZER), capacity=0
        )
