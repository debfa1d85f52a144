"""Tests that query plans scale to large and skewed inputs."""

import contextlib
import io
import re

import pytest
from pyspark.sql import functions as F

from evalframe.operators import ordering, triage
from evalframe.operators.budget import rolling_usage
from evalframe.operators.joins import join_skewed_groups
from evalframe.operators.sampling import shuffle_rows
from evalframe.operators.text_audits import response_spans
from evalframe.plans import datasets, judge_calls, scores
from evalframe.sources.scratch import materialise
from tests.support import make_df, collect_tuples


def explain_plan(df):
    with contextlib.redirect_stdout(io.StringIO()) as buffer:
        df.explain("formatted")
    return buffer.getvalue()


@pytest.fixture
def crowded(spark):
    """Return a skewed DataFrame with a third of its rows in one run, in a session configured to treat it as large."""
    session = spark.newSession()
    for name, value in {
        "spark.sql.shuffle.partitions": "32",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "200k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "200k",
    }.items():
        session.conf.set(name, value)
    return session.range(900_000, numPartitions=16).withColumn(
        "run_id", F.expr("if(id % 3 = 0, 0, id div 50)")
    )


def largest_task_share(df):
    """Return the largest fraction of rows processed by a single task in the final stage."""
    sizes = (
        df.groupBy("task").agg(F.count("*").alias("size"), F.max(F.hash("*"))).collect()
    )
    return max(row.size for row in sizes) / sum(row.size for row in sizes)


def test_skewed_run_is_split_when_joined_to_run_totals(crowded):
    totals = crowded.groupBy("run_id").count()
    partition_id = F.spark_partition_id()
    assert (
        largest_task_share(
            crowded.join(totals, "run_id").withColumn("task", partition_id)
        )
        > 1 / 3
    )
    assert (
        largest_task_share(
            join_skewed_groups(crowded, totals, ["run_id"]).withColumn(
                "task", partition_id
            )
        )
        < 0.1
    )


def test_skewed_run_is_split_in_chained_joins_on_same_key(crowded):
    min_ids, max_ids = [
        crowded.groupBy("run_id").agg(agg_fn("id").alias(agg_fn.__name__))
        for agg_fn in (F.min, F.max)
    ]
    for joined in (
        join_skewed_groups(
            join_skewed_groups(crowded, min_ids, ["run_id"]), max_ids, ["run_id"]
        ),
        join_skewed_groups(
            crowded, join_skewed_groups(min_ids, max_ids, ["run_id"]), ["run_id"]
        ),
    ):
        assert (
            largest_task_share(joined.withColumn("task", F.spark_partition_id())) < 0.1
        )


def test_skew_join_is_null_safe():
    df = make_df("key int", [(None,), (0,), (1,)])
    groups = make_df("key bigint, name string", [(None, "a"), (0, "b")])
    assert collect_tuples(join_skewed_groups(df, groups, ["key"], "left")) == [
        (None, "a"),
        (0, "b"),
        (1, None),
    ]


def test_row_numbering_distributes_skewed_run_across_tasks(crowded):
    ordered = ordering.number_rows(
        crowded, ["run_id"], ordering.by_id("id"), "position"
    )
    shuffled = shuffle_rows(crowded.withColumnRenamed("id", "row_id"), group=["run_id"])
    for numbered in (ordered, shuffled):
        assert (
            largest_task_share(numbered.withColumn("task", F.spark_partition_id()))
            < 0.1
        )


def test_random_order_block_size_stays_bounded_as_input_grows(spark):
    for n_rows, n_blocks in ((100, 1), (500_000, 31)):
        sizes = (
            spark.range(n_rows)
            .groupBy(*ordering.random_order(42, "id", n_rows=n_rows).blocks)
            .count()
            .collect()
        )
        assert len(sizes) == n_blocks and max(size for _, size in sizes) < 17_000


def test_rolling_usage_distributes_skewed_timestamp_across_tasks(crowded):
    log = crowded.selectExpr(
        "id AS call_id",
        "0 AS attempt",
        "'judge' AS judge",
        "timestamp_micros(if(run_id = 0, 0, id * 60)) AS ts",
        "'' AS prompt",
        "2L AS total_tokens",
    )
    usage = rolling_usage(log)
    assert largest_task_share(usage.withColumn("task", F.spark_partition_id())) < 0.1
    assert collect_tuples(usage.agg(F.min("calls_60s"), F.max("tokens_60s"))) == [
        (300_033, 1_800_000)
    ]


@pytest.mark.parametrize("query", [datasets.sample_exact, datasets.sample_stratified])
def test_top_n_limit_is_applied_before_shuffle(spark, sample_tables, query):
    assert re.search(
        r"row_number\(\), \d+, Partial", explain_plan(query(spark, sample_tables))
    )


@pytest.mark.parametrize(
    "query", [scores.top_pairs, scores.worst_pairs, scores.cluster_head]
)
def test_cases_are_ranked_without_text_columns(
    spark, sample_tables, monkeypatch, query
):
    def materialise_spy(df):
        plans.append(explain_plan(df))
        return materialise(df)

    plans = []
    for module in (scores, triage):
        monkeypatch.setattr(module, "materialise", materialise_spy)
    assert "Window" not in explain_plan(query(spark, sample_tables))
    assert re.search(r"row_number\(\), \d+, Partial", plans[-1])
    assert not re.search(r"question|_answer\b", "".join(plans))


@pytest.mark.parametrize(
    ("query", "unread"),
    [
        (scores.metric_summary, "error"),
        (scores.triage, "question"),
        (judge_calls.classify_attempts, "prompt"),
    ],
)
def test_unused_text_columns_are_pruned(spark, sample_tables, query, unread):
    schemas = re.findall(r"ReadSchema: (.*)", explain_plan(query(spark, sample_tables)))
    assert schemas and not any(unread in schema for schema in schemas)


def test_finds_all_response_spans_in_very_long_chat():
    # Synthetic chat data.
    exchange = "<|turn>user\nWhy?<turn|>\n<|turn>model\nWear.<turn|>\n"
    spans = response_spans(
        make_df("train_texts", [{"text_id": 1, "text": exchange * 30_000}])
    )
    start = exchange.index("Wear")
    assert collect_tuples(spans, "span_no", "span_start") == [
        (i, i * len(exchange) + start) for i in range(30_000)
    ]


def test_stage_filter_is_pushed_down_to_scan(spark, sample_tables):
    assert "EqualTo(stage,post)" in explain_plan(scores.triage(spark, sample_tables))
