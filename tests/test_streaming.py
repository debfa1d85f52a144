"""Tests that streaming results match batch results regardless of batching, restarts, replays and duplicate files."""

import random
import shutil
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from evalframe.models import Measurement
from evalframe.plans import streams
from evalframe.sources import range_table
from evalframe.sources.range_table import RangeTable
from evalframe.sources.store import Store
from evalframe.sources.tables import stream_table
from evalframe.streaming.runs import live_summary, live_verdicts
from evalframe.streaming.touched import AffectedBlocks
from tests.support import (
    SimulatedCrash,
    arrow_table,
    timestamp_at,
    make_df,
    collect_tuples,
)

STREAMED_TABLES = {
    streams.stream_summary: "checkpoint_lines",
    streams.stream_triage: "metric_scores",
    streams.stream_verdict: "metric_scores",
    streams.stream_best_checkpoint: "trainer_log",
    streams.stream_usage: "judge_calls",
    streams.stream_judge_debt: "judge_calls",
    streams.stream_call_outcomes: "judge_calls",
    streams.stream_judge_replies: "judge_calls",
    streams.stream_score_answers: "tuned_answers",
}


def append_stream_file(tables_dir, table_name, rows):
    target_dir = tables_dir / f"{table_name}.parquet"
    target_dir.mkdir(exist_ok=True)
    staging_path = tables_dir / "arriving"
    pq.write_table(
        rows if hasattr(rows, "schema") else arrow_table(table_name, rows), staging_path
    )
    staging_path.rename(target_dir / f"part-{len(list(target_dir.iterdir()))}.parquet")


def simulate_crash_before_commit(store):
    """Delete the latest checkpoint commit to simulate a crash between writing a batch and committing its progress."""
    commits_dir = Path(store.path, "progress", "commits")
    last_batch_id = max(
        int(path.name) for path in commits_dir.iterdir() if path.name.isdigit()
    )
    for path in commits_dir.iterdir():
        if path.name.lstrip(".").split(".")[0] == str(last_batch_id):
            path.unlink()


def test_running_stream_retracts_metric_when_its_only_entry_is_superseded(
    spark, tmp_path, store
):
    append_stream_file(
        tmp_path, "checkpoint_lines", [(2, 1, '{"idx": 0, "scores": {"late": 1}}')]
    )
    summary = live_summary(
        stream_table(spark, str(tmp_path), "checkpoint_lines"), store
    )
    assert collect_tuples(summary.read()) == []
    query = summary.start("100 milliseconds")
    try:
        query.processAllAvailable()
        assert collect_tuples(summary.read()) == [(1, "late", 1, 1.0, 1.0)]
        for line in [(3, 1, "made-up junk"), (1, 1, '{"idx": 0}')]:
            append_stream_file(tmp_path, "checkpoint_lines", [line])
            query.processAllAvailable()
        assert collect_tuples(summary.read()) == []
    finally:
        query.stop()
    with pytest.raises(ValueError, match="other values of threshold"):
        live_summary(
            stream_table(spark, str(tmp_path), "checkpoint_lines"), store, threshold=0.5
        ).start()


@pytest.mark.parametrize("n_blocks", [0, 2, 50])
def test_batch_selects_only_affected_blocks_of_large_run(n_blocks):
    schema = "run_id bigint, idx bigint"
    stored_df = make_df(
        schema,
        [
            (run_id, block * 2**16 + 9)
            for run_id in (1, 2, 3)
            for block in range(-60, 60)
        ],
    )
    affected = AffectedBlocks(
        make_df(
            schema,
            [
                (run_id, -block * 2**16)
                for run_id in (1, 3)
                for block in range(n_blocks)
            ],
        )
    )
    expected = sorted(
        (run_id, -block * 2**16 + 9) for run_id in (1, 3) for block in range(n_blocks)
    )
    assert (
        collect_tuples(affected.blocks(stored_df.filter(affected.nearby()))) == expected
    )


def test_batch_with_oldest_and_newest_runs_prunes_other_buckets(spark, tmp_path, store):
    def make_score(score_id, run_id, idx):
        return (score_id, run_id, "post", idx, "Correctness", 0.5)

    def run_stream():
        return live_verdicts(
            stream_table(spark, str(tmp_path), "metric_scores"), store, bucket_rows=1
        ).run()

    history = [
        make_score(1, 1, 0),
        make_score(2, 1, 70_000),
        make_score(3, 450_000, 0),
        make_score(4, 900_000, 0),
    ]
    append_stream_file(tmp_path, "metric_scores", history)
    run_stream()
    # Corrupt the files for the middle run and the oldest run's completed block so that reading them would fail.
    data_files = [
        *Path(store.path, "current").rglob("*.parquet"),
        *Path(store.path, "blocks").rglob("*.parquet"),
    ]
    for path in data_files:
        if any(
            row["run_id"] == 450_000 or row.get("score_id") == 1
            for row in pq.ParquetFile(path).read().to_pylist()
        ):
            path.write_text("no Parquet")
    batch = [make_score(5, 1, 70_001), make_score(6, 900_000, 1)]
    append_stream_file(tmp_path, "metric_scores", batch)
    assert collect_tuples(run_stream(), "run_id", "n_post") == [
        (1, 3),
        (450_000, 1),
        (900_000, 2),
    ]
    all_scores_df = spark.read.parquet(f"{tmp_path}/metric_scores.parquet")
    filtered_df = all_scores_df.filter(
        AffectedBlocks(make_df("metric_scores", batch)).nearby()
    )
    assert collect_tuples(filtered_df, "score_id") == [(2,), (4,), (5,), (6,)]


def test_rows_read_per_batch_stay_bounded_as_history_grows_tenfold(
    spark, tmp_path, store, monkeypatch
):
    file_row_counts = []
    original_read_folders = Store.read_folders

    def spy_read_folders(self, folders, schema):
        files = [
            path
            for folder in folders
            for path in Path(self.path, folder).glob("*.parquet")
        ]
        file_row_counts.extend(pq.read_metadata(path).num_rows for path in files)
        return original_read_folders(self, folders, schema)

    def measure_rows_read(cases):
        lines = [
            (run_id * 10**7 + idx, run_id, f'{{"idx": {idx}, "scores": {{"m": 1}}}}')
            for run_id, idx in cases
        ]
        append_stream_file(tmp_path, "checkpoint_lines", lines)
        file_row_counts.clear()
        build_summary().start().awaitTermination()
        return sum(file_row_counts)

    def build_summary():
        return live_summary(
            stream_table(spark, str(tmp_path), "checkpoint_lines"),
            store,
            bucket_rows=200,
        )

    monkeypatch.setattr(Store, "read_folders", spy_read_folders)
    rows_read = []
    for start, end in ((1, 200), (200, 2000)):
        # Run IDs are consecutive, and the data is skewed: run 0 holds a third of all cases.
        large_run_cases = [(0, 100 * i) for i in range(2 * start, 2 * end)]
        measure_rows_read(
            large_run_cases
            + [(run_id, idx) for run_id in range(start, end) for idx in range(4)]
        )
        rows_read.append(
            measure_rows_read([(0, 200 * end - 1), (end // 2, 4), (end - 1, 4)])
        )
    # The batch reads three buckets from each of three tables, and each bucket is 50-100% full.
    assert 0 < max(rows_read) <= min(3 * 3 * 200, 2 * min(rows_read))
    assert collect_tuples(build_summary().read().selectExpr("count(*)", "sum(n)")) == [
        (2000, 6 * 1999 + 6)
    ]


def test_bucket_compaction_and_splitting_preserve_all_rows(
    store, monkeypatch, stop_at_commit
):
    def open_table():
        return RangeTable(store, schema, ["unit", "key"], ["unit"], bucket_rows=12)

    monkeypatch.setattr(range_table, "_MAX_FOLDERS", 2)
    monkeypatch.setattr(range_table, "_WHOLE_DIRECTORY_EVERY", 4)
    schema, rng, expected = "unit bigint, key int, value int", random.Random(0), {}
    with stop_at_commit("batch-0"):
        open_table().upsert(make_df(schema, [(99, 0, 0)]), "batch-0")
    for batch_id, batch_size in enumerate([40, 3, 0, 25, 25, 1, 25]):
        units = rng.choices([*range(-6, 6), 2**62, 3, 3, 3, 3], k=batch_size)
        batch = {(unit, rng.randrange(30)): batch_id for unit in units}
        expected |= batch
        open_table().upsert(
            make_df(schema, [(*key, value) for key, value in batch.items()]),
            f"batch-{batch_id}",
        )
        open_table().upsert(make_df(schema, [(99, 0, 0)]), f"batch-{batch_id}")
        assert collect_tuples(open_table().touched()) == sorted(
            (*key, value) for key, value in expected.items() if key[0] in units
        )
    assert collect_tuples(open_table().read()) == sorted(
        (*key, value) for key, value in expected.items()
    )
    units_per_file = [
        pq.ParquetFile(path.removeprefix("file://")).read()["unit"]
        for path in open_table().read().inputFiles()
    ]
    assert len(units_per_file) > 6 and all(
        len(units) <= 24 or len(units.unique()) == 1 for units in units_per_file
    )


def test_crash_between_table_writes_loses_no_data(spark, tmp_path, store, monkeypatch):
    def failing_upsert(table, df, batch):
        if "verdict" in df.columns:
            raise SimulatedCrash
        return original_upsert(table, df, batch)

    append_stream_file(
        tmp_path, "metric_scores", [(1, 1, "post", 0, "Correctness", 0.1)]
    )
    original_upsert = RangeTable.upsert
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(RangeTable, "upsert", failing_upsert)
        streams.stream_verdict(spark, str(tmp_path), store.path)
    result_df = streams.stream_verdict(spark, str(tmp_path), store.path)
    assert collect_tuples(result_df) == [(1, 0, 1, None, 0.1, "MODERATE IMPROVEMENT")]


def test_streamed_cases_are_judged_once_and_unmatched_answers_are_quarantined(
    spark, tmp_path, store, tally
):
    def judge(metric, case):
        tally.add(f"{case.input} {metric}")
        return Measurement(1.0)

    append_stream_file(
        tmp_path, "baseline_answers", [(1, idx, idx, f"q{idx}") for idx in range(2)]
    )
    for batch_indices in ([0, 0, 9], [0, 1, 9]):
        append_stream_file(
            tmp_path,
            "tuned_answers",
            [(1, idx, "answer", timestamp_at(0)) for idx in batch_indices],
        )
        streams.stream_score_answers(
            spark, str(tmp_path), store.path, load_judge=lambda name: judge
        )
        simulate_crash_before_commit(store)
    assert len(tally.events()) == len(set(tally.events())) == 4
    assert collect_tuples(
        (store / "published").read_log("quarantine"), "run_id", "idx"
    ) == [(1, 9)]
    with pytest.raises(ValueError, match="other values of judge"):
        streams.stream_score_answers(spark, str(tmp_path), store.path)
