"""Check block-wise row numbering, prefix sums and sampling against a plain Python sort."""

import hashlib
import itertools
import random

import pytest
from pyspark.sql import functions as F

from evalframe.operators import ordering, sampling
from tests.support import timestamp_at, make_df, collect_tuples


def digest(row_id, seed=42):
    return hashlib.md5(f"{seed}:{row_id}".encode()).hexdigest()


ORDERS = {
    "id": (lambda: ordering.by_id("id"), lambda row: row["id"]),
    "shuffle": (
        lambda: ordering.random_order(42, "id", n_rows=10**6),
        lambda row: digest(row["id"]),
    ),
    "score": (
        lambda: ordering.by_score(-F.col("score"), "id"),
        lambda row: (-row["score"], row["id"]),
    ),
    "time": (lambda: ordering.by_time("ts", "id"), lambda row: (row["ts"], row["id"])),
}


@pytest.mark.parametrize("name", ORDERS)
def test_prefix_sums_follow_sort_order(name):
    rng = random.Random(3)
    ids = {-(2**63), 2**63 - 1, *range(65_500, 65_600)}
    ids |= {
        rng.randint(-(2**bits), 2**bits) for bits in range(1, 63) for _ in range(20)
    }
    rows = [
        {
            "group": rng.choice([1, 1, 2, 3]),
            "id": row_id,
            "weight": rng.randint(-3, 9),
            "score": rng.choice([0.0, -0.0, 0.7, 0.70001, 1e300, rng.random()]),
            "ts": timestamp_at(rng.choice([0, 0, -1, rng.uniform(-2e9, 2e9)])),
        }
        for row_id in ids
    ]
    make_order, sort_key = ORDERS[name]
    expected = []
    for group in (1, 2, 3):
        group_rows = sorted(
            (row for row in rows if row["group"] == group), key=sort_key
        )
        prefix_sums = itertools.accumulate(
            (row["weight"] for row in group_rows), initial=0
        )
        expected += [
            (row["id"], position, total)
            for position, (row, total) in enumerate(zip(group_rows, prefix_sums))
        ]
    df = make_df(
        "group int, id bigint, weight int, score double, ts timestamp", rows
    ).repartition(5)
    totals = ordering.with_prefix_sums(
        df, ["group"], make_order(), {"place": F.lit(1), "total": F.col("weight")}
    )
    assert collect_tuples(totals, "id", "place", "total") == sorted(expected)


@pytest.mark.parametrize("size", [3, 1200])
@pytest.mark.parametrize("partitions", [1, 7])
def test_sample_order_is_randomised_only_when_dataset_exceeds_sample_size(
    size, partitions
):
    datasets = {
        surplus: range(surplus * 10**4, surplus * 10**4 + size + surplus)
        for surplus in (-1, 0, 1, 50)
    }
    df = make_df(
        "dataset_id bigint, row_id bigint",
        [(key, row) for key, ids in datasets.items() for row in ids],
    )
    expected = [
        (key, idx, row_id)
        for key, ids in datasets.items()
        for idx, row_id in enumerate(
            sorted(ids, key=lambda row: digest(row, 7))[:size] if key > 0 else ids
        )
    ]
    sample = sampling.sample_exact(df.repartition(partitions), size, seed=7)
    assert collect_tuples(sample, "dataset_id", "idx", "row_id") == expected


@pytest.mark.parametrize("size", [6, 1200])
def test_stratified_sample_treats_null_as_a_stratum(size):
    df = make_df(
        "dataset_id bigint, category string, row_id bigint",
        [(1, None, row) for row in range(1300)],
    )
    actual = collect_tuples(
        sampling.sample_stratified(df, size), "draw", "row_id", "stratum_size"
    )
    assert actual == [
        (draw, row, 1300)
        for draw, row in enumerate(sorted(range(1300), key=digest)[:size], start=1)
    ]
