"""Tests for shard assignment, using a global sort as the reference."""

import collections
import itertools
import random

import pytest
from pyspark.sql import functions as F

from evalframe.llm import sharding
from tests.llm.corpus import with_conflicting_columns, make_documents, edge_case_rows
from tests.support import make_df, records, collect_tuples

KEY_GENERATORS = {
    "spread": lambda rng, i: rng.randint(-(2**63), 2**63 - 1),
    "bunched": lambda rng, i: int(2 ** rng.uniform(0, 62)),
    "a third alike": lambda rng, i: 17 if i % 3 == 0 else i // 4,
    "all null": lambda rng, i: None,
}


def shard(rows, n_shards, **options):
    df = make_df("key bigint, tie bigint, size bigint", rows).repartition(4)
    return sharding.assign_shards(
        df, n_shards, F.col("size"), F.col("key"), F.col("tie"), **options
    )


@pytest.mark.parametrize("keys", KEY_GENERATORS)
def test_shards_are_sorted_contiguous_and_balanced(keys):
    rng = random.Random(0)
    rows = [
        (KEY_GENERATORS[keys](rng, i), i, rng.randint(1, 200)) for i in range(20_000)
    ]
    actual = collect_tuples(shard(rows, 7), "shard", "slot", "key", "tie", "size")
    assert [row[2:] for row in actual] == sorted(
        rows, key=lambda row: (row[0] or 0, row[1])
    )
    total_size = sum(size for *_, size in rows)
    cumulative_size = 0
    for i, (shard_id, shard_rows) in enumerate(
        itertools.groupby(actual, lambda row: row[0])
    ):
        _, slots, _, _, sizes = zip(*shard_rows)
        assert shard_id == i and slots == tuple(range(len(slots)))
        assert abs(cumulative_size - total_size * i / 7) <= 0.001 * total_size / 7
        cumulative_size += sum(sizes)


def test_single_key_shard_is_numbered_in_parallel_with_one_shuffle(spark, many_tasks):
    sharded_df = sharding.assign_shards(
        spark.range(60_000), 1, F.lit(10), F.lit(1), F.col("id")
    )
    partition_sizes = collections.Counter(
        collect_tuples(sharded_df.select(F.spark_partition_id() + 0 * F.col("slot")))
    )
    assert max(partition_sizes.values()) < 0.2 * 60_000
    plan = sharded_df._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 1 and "Python" not in plan and "Join" not in plan


def test_key_is_split_across_shards_only_when_needed_for_balance():
    rows = [(1, 1, 100), (2, 1, 10), (2, 2, 10), (3, 1, 100)]
    assert [
        shard_id for _, shard_id in collect_tuples(shard(rows, 2), "key", "shard")
    ] == [0, 1, 1, 1]
    rows = [(1, 1, 10), (2, 1, 100), (2, 2, 100), (3, 1, 10)]
    assert [
        shard_id for _, shard_id in collect_tuples(shard(rows, 2), "key", "shard")
    ] == [0, 0, 1, 1]


def test_preserves_columns_and_assigns_slots_for_edge_case_documents():
    docs = with_conflicting_columns(make_documents(edge_case_rows()))
    sharded_df = sharding.shard_documents(docs, 24)
    other_cols = [name for name in docs.columns if name not in ("shard", "slot")]
    assert sharded_df.columns == docs.columns and collect_tuples(
        sharded_df, *other_cols
    ) == collect_tuples(docs, *other_cols)
    sizes = collections.Counter(row["shard"] for row in records(sharded_df))
    assert collect_tuples(sharded_df, "shard", "slot") == [
        (shard_id, slot) for shard_id in range(24) for slot in range(sizes[shard_id])
    ]


def test_empty_input_invalid_sizes_and_zero_shards():
    assert sharding.shard_documents(make_documents([]), 3).isEmpty()
    assert collect_tuples(shard([(1, 1, None), (2, None, -5)], 3), "slot") == [
        (0,),
        (1,),
    ]
    with pytest.raises(ValueError, match="one shard"):
        shard([], 0)
