"""Compute word shingles and their document frequencies across a corpus.

Shingles are stored as 64-bit hashes, so the probability of a hash collision between two documents of a million
words each is about 5e-8.
"""

import math
from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from evalframe.llm.planning import group_round_robin
from evalframe.llm.ragged import (
    Ragged,
    slice_by_bytes,
    contiguous,
    find,
    ranges,
    find_run_starts,
)

_GOLDEN_RATIO = 0x9E3779B97F4A7C15
_COUNTS_SCHEMA = "chunk int, bucket int, codes binary, counts binary"
_SHINGLE_SETS_SCHEMA = (
    "digest binary, node bigint, copies bigint, size bigint, shingles array<bigint>"
)


def shingle_sets(texts: pa.Array, width: int) -> Ragged:
    """Return the distinct hashes of each text's ``width``-word shingles, in ascending order.

    Text is split on ASCII whitespace, with A-Z lowercased. A text with fewer than ``width`` words yields one
    shingle, and a text with no words yields none.
    """
    sets = [
        row
        for rows in slice_by_bytes(texts)
        for row in _shingle_rows(texts[rows], width)
    ]
    return Ragged.of_lengths(
        np.concatenate([np.zeros(0, np.uint64), *sets]), [len(row) for row in sets]
    )


def _shingle_rows(texts: pa.Array, width: int) -> Iterator[np.ndarray]:
    trimmed = pc.ascii_trim_whitespace(pc.ascii_lower(texts))
    word_lists = pc.ascii_split_whitespace(trimmed)
    words = word_lists.flatten().cast(pa.binary()).dictionary_encode()
    word_hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, words.dictionary.to_numpy(zero_copy_only=False)),
        np.uint64,
    )

    # Zero-pad short texts to the width of one shingle.
    n_words = word_lists.value_lengths().to_numpy()
    n_slots = np.maximum(n_words, width)
    starts = np.cumsum(n_slots) - n_slots
    padded = np.zeros(n_slots.sum() + width, np.uint64)
    padded[ranges(starts, n_words)] = word_hashes[words.indices.to_numpy()]
    hashes = np.zeros(n_slots.sum(), np.uint64)
    for offset in range(width):
        hashes += padded[offset : offset + len(hashes)]
        hashes *= _GOLDEN_RATIO
        hashes ^= hashes >> 32

    counts = np.where(pc.binary_length(trimmed).to_numpy() > 0, n_slots - width + 1, 0)
    for start, count in zip(starts.tolist(), counts.tolist()):
        row = np.sort(hashes[start : start + count])
        yield row[find_run_starts(row)]


def find_shared_shingles(
    texts: DataFrame,
    distinct_texts: DataFrame,
    n_chunks: int,
    width: int,
    min_shared_ratio: Fraction,
) -> DataFrame:
    """Return each distinct text's shingle count (``size``) and its potentially shared ``shingles``, rarest first.

    ``texts`` has the columns ``doc_id``, ``digest`` and ``text``. ``distinct_texts`` has one row per ``digest``,
    with ``node`` (a representative document id) and ``copies``. A text that shares less than ``min_shared_ratio``
    of its shingles gets an empty array.

    The texts are shuffled once into chunks, which are read twice. In the first pass, each chunk pre-aggregates its
    shingle counts and sends them to hash buckets, packed as four-byte values. In the second, it receives the global
    counts of the shingles that occur more than once. Each shingle is therefore sent once per chunk regardless of
    its frequency, and unique shingles are never sent back. Counts are keyed by a hash prefix, so collisions can
    only overestimate a frequency, and do so consistently for every text.
    """
    bucket_bits = math.ceil(math.log2(n_chunks))
    dropped_bits = 32 - bucket_bits

    def read_chunk(chunk: pa.Table) -> tuple[pa.Table, Ragged]:
        nodes = chunk.select(["digest", "node", "copies"]).drop_null()
        text_indices = pc.index_in(
            nodes["digest"], pc.if_else(chunk["node"].is_null(), chunk["digest"], None)
        )
        return nodes, shingle_sets(contiguous(chunk["text"].take(text_indices)), width)

    def count_shingles(chunk: pa.Table) -> pa.Table:
        _, sets = read_chunk(chunk)
        keys = np.sort(sets.values >> dropped_bits)
        run_starts = find_run_starts(keys)
        keys, counts = keys[run_starts], np.diff(run_starts, append=len(keys))
        starts = find_run_starts(keys >> 32)
        return _build_counts_table(
            np.full(len(starts), chunk["chunk"][0].as_py()),
            keys[starts] >> 32,
            starts,
            keys,
            counts,
        )

    def filter_shared(chunk: pa.Table, totals: pa.Table) -> pa.Table:
        nodes, sets = read_chunk(chunk)
        totals = totals.sort_by("bucket")
        codes, counts = (
            Ragged.of_bytes(totals[name], np.uint32) for name in ("codes", "counts")
        )
        keys = (
            np.repeat(totals["bucket"].to_numpy().astype(np.uint64), codes.lengths)
            << 32
            | codes.values
        )
        frequency = np.append(counts.values, np.uint32(1))[
            find(keys, sets.values >> dropped_bits)
        ]

        shared = np.flatnonzero(frequency > 1)
        n_shared = np.diff(np.searchsorted(shared, sets.offsets))
        meets_threshold = (
            n_shared * min_shared_ratio.denominator
            >= sets.lengths * min_shared_ratio.numerator
        )
        selected = Ragged.of_lengths(
            shared[np.repeat(meets_threshold, n_shared)], n_shared * meets_threshold
        )
        # The sort is stable, so shingles with equal frequency stay in hash order.
        rarest_first = selected.values[
            np.lexsort((frequency[selected.values], selected.owners()))
        ]
        shingles = Ragged(sets.values[rarest_first].view(np.int64), selected.offsets)
        return nodes.append_column("size", pa.array(sets.lengths)).append_column(
            "shingles", shingles.to_lists()
        )

    def assign_chunk(id_col: str) -> Column:
        return (
            F.pmod(F.xxhash64(id_col, "digest"), F.lit(n_chunks))
            .cast("int")
            .alias("chunk")
        )

    # Partition by id as well as digest to avoid skew from duplicates. Each distinct text goes to its node's chunk.
    markers = distinct_texts.select(assign_chunk("node"), "digest", "node", "copies")
    chunked = texts.select(assign_chunk("doc_id"), "digest", "text").unionByName(
        markers, allowMissingColumns=True
    )
    partial_counts = group_round_robin(chunked, "chunk").applyInArrow(
        count_shingles, _COUNTS_SCHEMA
    )
    totals = group_round_robin(partial_counts, "bucket").applyInArrow(
        _sum_bucket_counts, _COUNTS_SCHEMA
    )
    return (
        group_round_robin(chunked, "chunk")
        .cogroup(group_round_robin(totals, "chunk"))
        .applyInArrow(filter_shared, _SHINGLE_SETS_SCHEMA)
    )


def _sum_bucket_counts(tallies: pa.Table) -> pa.Table:
    """Sum a bucket's partial counts and return, per chunk, the totals of its codes that occur more than once."""
    codes, counts = (
        Ragged.of_bytes(tallies[name], np.uint32) for name in ("codes", "counts")
    )
    order = np.argsort(codes.values)
    run_starts = find_run_starts(codes.values[order])
    sums = np.add.reduceat(counts.values[order], run_starts, dtype=np.int64).clip(
        max=2**32 - 1
    )
    totals = np.empty(len(order), np.uint32)
    totals[order] = np.repeat(
        sums.astype(np.uint32), np.diff(run_starts, append=len(order))
    )
    shared = np.flatnonzero(totals > 1)
    source_rows = np.searchsorted(codes.offsets, shared, side="right") - 1
    starts = find_run_starts(source_rows)
    chunk, bucket = (
        tallies[name].to_numpy()[source_rows[starts]] for name in ("chunk", "bucket")
    )
    return _build_counts_table(
        chunk, bucket, starts, codes.values[shared], totals[shared]
    )


def _build_counts_table(
    chunk: np.ndarray,
    bucket: np.ndarray,
    starts: np.ndarray,
    codes: np.ndarray,
    counts: np.ndarray,
) -> pa.Table:
    offsets = np.append(starts, len(codes))
    packed = [
        Ragged(values.astype(np.uint32), offsets).to_bytes()
        for values in (codes, counts)
    ]
    return pa.table(
        [chunk.astype(np.int32), bucket.astype(np.int32), *packed],
        ["chunk", "bucket", "codes", "counts"],
    )
