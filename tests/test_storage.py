"""Tests for stores, keyed tables and file sources. The corrupt files are synthetic."""

import itertools
import json
import math
from pathlib import Path
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from evalframe.operators import fields, resume, scores
from evalframe.plans import datasets, handover, scoring
from evalframe.sources import archives, checkpoint_log, scratch, splits
from evalframe.sources.keyed_table import KeyedTable
from evalframe.sources.tables import read_table
from tests.support import SimulatedCrash, arrow_table, make_df, collect_tuples


def test_incomplete_commit_is_not_visible_and_previous_commit_stays_readable(
    spark, store
):
    store.write("numbers", spark.range(2))
    with pytest.raises(SimulatedCrash), store.commit("broken") as commit:
        commit.write("numbers", spark.range(100))
        raise SimulatedCrash
    assert "broken" not in store
    assert store.latest().read("numbers").count() == 2
    store.write("numbers", spark.range(3))
    assert store.latest().read("numbers").count() == 3
    assert store.read_log("numbers").count() == 5


def test_store_preserves_unrelated_files(spark, store):
    unrelated_file = Path(store.path, "note.txt")
    unrelated_file.parent.mkdir()
    unrelated_file.write_text("mine")
    store.write("numbers", spark.range(2))
    store.write("numbers", spark.range(2))
    assert unrelated_file.read_text() == "mine"


def test_empty_store_has_no_data_and_rejects_invalid_commit_name(store):
    assert store.read_log("numbers", "id bigint").count() == 0
    with pytest.raises(FileNotFoundError):
        store.latest()
    with pytest.raises(ValueError, match="commit name"):
        store.mark("../elsewhere")


def test_scratch_tables_are_written_to_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    assert all(
        checkpoint_dir in path
        for path in scratch.materialise(spark.range(3)).inputFiles()
    )


def test_cluster_requires_checkpoint_dir():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.scratch_folder(
            SimpleNamespace(conf={}, sparkContext=spark_context), "table"
        )


def test_latest_upsert_wins_across_compactions(store):
    table = KeyedTable(store, "key int, value int", ["key"], merge_after=2)
    for i in range(7):
        table.upsert(make_df("key int, value int", [(i, i), (-1, i)]), f"batch-{i}")
    table.upsert(make_df("key int, value int", [(-1, 0)]), "batch-0")
    assert collect_tuples(table.read()) == [(-1, 6), *[(i, i) for i in range(7)]]
    assert len({Path(path).parent for path in table.read().inputFiles()}) <= 3


def make_measurement(score_id, idx, score):
    return {
        "score_id": score_id,
        "run_id": 1,
        "stage": "base",
        "idx": idx,
        "metric": "m",
        "score": score,
    }


def test_current_scores_are_independent_of_batch_order(store):
    batches = {
        "early": [make_measurement(1, 0, 0.9), make_measurement(2, 1, 0.1)],
        "late": [
            make_measurement(3, 0, math.nan),
            make_measurement(3, 0, math.nan),
            make_measurement(4, 2, 7.0),
        ],
    }
    for first, second in itertools.permutations(batches):
        for name in (first, second, first):
            scores_df = scores.upsert_scores(
                make_df("metric_scores", batches[name]), store / first, name
            )
        assert collect_tuples(scores_df, "idx", "score_id", "score") == [
            (0, 3, None),
            (1, 2, 0.1),
            (2, 4, 7.0),
        ]


def test_upsert_distinguishes_batches_with_same_count_and_max_id_and_skips_replays(
    spark, tmp_path, store
):
    for i, score_ids in enumerate([(1, 9), (5, 9), (9, 5)]):
        (tables_dir := tmp_path / str(i)).mkdir()
        batch = arrow_table(
            "metric_scores",
            [make_measurement(score_id, score_id, 0.5) for score_id in score_ids],
        )
        pq.write_table(batch, tables_dir / "metric_scores.parquet")
        scores_df = scoring.score_upsert(spark, str(tables_dir), store.path, batches=1)
    assert collect_tuples(scores_df, "idx") == [(1,), (5,), (9,)]
    assert len(store.commits()) == 2


def test_upsert_resumes_from_first_uncommitted_batch(store, stop_at_commit):
    scores_df = make_df(
        "metric_scores", [make_measurement(idx, idx, 0.5) for idx in range(30)]
    )
    with stop_at_commit("all-2-of-3"):
        scores.upsert_scores(scores_df, store, "all", batches=3)
    assert 0 < scores.score_table(store).read().count() < 30
    assert scores.upsert_scores(scores_df, store, "all", batches=3).count() == 30
    assert [commit.name for commit in store.commits()] == [
        "all-1-of-3",
        "all-2-of-3",
        "all-3-of-3",
    ]


def test_append_skips_existing_entries(store):
    def make_entries(count):
        return make_df(
            checkpoint_log.ENTRY_SCHEMA,
            [(1, idx, "q", {"m": 0.5}) for idx in range(count)],
        )

    def snapshot_files():
        return {path: path.read_text() for path in Path(store.path).rglob("*.json")}

    resume.append_entries(make_entries(10), store, batches=2)
    before = snapshot_files()
    assert collect_tuples(
        resume.append_entries(make_entries(15), store, batches=2), "idx"
    ) == [(idx,) for idx in range(15)]
    assert before.items() <= snapshot_files().items()
    entries = [
        json.loads(line) for text in before.values() for line in text.splitlines()
    ]
    assert {"run_id": 1, "idx": 0, "question": "q", "scores": {"m": 0.5}} in entries


def test_log_line_order_is_preserved_across_input_partitions(spark, tmp_path):
    lines = [json.dumps({"idx": i % 50, "scores": {"m": i}}) for i in range(500)]
    (tmp_path / "7.jsonl").write_text("\n".join(["", '{"idx": 0, "sco', *lines]))
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "1000")
    entries_df = checkpoint_log.read_entries(
        checkpoint_log.read_log_files(session, str(tmp_path))
    )
    assert collect_tuples(entries_df, "run_id", "idx", "scores.score") == [
        (7, idx, [idx]) for idx in range(50)
    ]


def test_answer_files_preserve_number_formatting(spark, tmp_path):
    (tmp_path / "3").mkdir()
    content = '[\n {"question": "gr\xfcn?", "expected_answer": 1.50, "context": [0, " a ", null]}\n]'
    (tmp_path / "3" / archives.ANSWERS_FILE).write_text(content, encoding="utf-8")
    parsed_df = archives.parse_files(
        archives.read_archive_folders(spark, str(tmp_path)), [archives.ANSWERS_FILE]
    )
    assert collect_tuples(archives.extract_answer_cases(parsed_df)) == [
        (3, 0, "gr\xfcn?", "1.50", "", "0\na")
    ]


def parse_full_and_truncated(spark, root_dir, file_name, document):
    """Write the document as archive 1 and a copy missing its last character as archive 2, then parse both."""
    content = json.dumps(document)
    for archive_id, text in ((1, content), (2, content[:-1])):
        (root_dir / str(archive_id)).mkdir()
        (root_dir / str(archive_id) / file_name).write_text(text)
    # Spark keeps several copies of each row, so reading both files in parallel would nearly exhaust the heap.
    files_df = archives.read_archive_folders(spark, str(root_dir)).coalesce(1)
    parsed_df = scratch.materialise(archives.parse_files(files_df, [file_name]))
    assert collect_tuples(archives.unreadable_files(parsed_df)) == [(2, file_name)]
    return parsed_df


@pytest.mark.parametrize(("n_cases", "length"), [(242, 580_000), (1, 21_000_000)])
def test_large_answer_file_yields_all_cases_unless_truncated(
    spark, tmp_path, n_cases, length
):
    parsed_df = parse_full_and_truncated(
        spark, tmp_path, archives.ANSWERS_FILE, [{"context": "x" * length}] * n_cases
    )
    cases_df = archives.extract_answer_cases(parsed_df).select(
        "archive_id", "idx", F.length("context")
    )
    assert collect_tuples(cases_df) == [(1, idx, length) for idx in range(n_cases)]


def test_extracts_metrics_and_scores_from_million_case_summary(spark, tmp_path):
    summary = {
        "per_case": [{"idx": idx, "scores": {"m": 0.5}} for idx in range(1_100_000)],
        "metrics": {"m": {"n": 7}},
    }
    parsed_df = parse_full_and_truncated(
        spark, tmp_path, archives.BASE_SUMMARY_FILE, summary
    )
    assert collect_tuples(
        archives.extract_summary_metrics(parsed_df), "archive_id", "metric", "n"
    ) == [(1, "m", 7)]
    assert archives.case_scores(parsed_df).count() == 1_100_000


def test_unexpected_paths_are_reported_and_skipped(spark, tmp_path, caplog):
    unexpected_paths = ["07/a.json", "7/9/a.json", "a.json", "notes/a.json"]
    for name in ["7/a.json", *unexpected_paths, "7.jsonl", "notes.jsonl"]:
        (tmp_path / name).parent.mkdir(exist_ok=True)
        (tmp_path / name).write_text("{}")
    assert collect_tuples(archives.read_archive_folders(spark, f"{tmp_path}/")) == [
        (7, "a.json", "{}")
    ]
    assert collect_tuples(archives.stray_files(spark, str(tmp_path))) == [
        (f"file:{tmp_path}/{name}",) for name in unexpected_paths
    ]
    assert collect_tuples(
        checkpoint_log.read_log_files(spark, str(tmp_path)), "run_id"
    ) == [(7,)]
    assert "notes.jsonl" in caplog.text


def test_read_split_prunes_other_partitions(spark, awkward_tables, store):
    qa_df = read_table(spark, awkward_tables, "qa_rows")
    for _ in range(2):
        splits.write_splits(qa_df, store)
    for path in Path(store.path).rglob("split=train/*.parquet"):
        path.write_text("no Parquet")
    for split in ("golden_eval", "a/b=c"):
        expected_df = qa_df.filter(F.col("split") == split)
        assert collect_tuples(
            splits.read_split(store, split), *qa_df.columns
        ) == collect_tuples(expected_df)


def test_standardise_allows_missing_optional_columns():
    schema = "row_id bigint, dataset_id bigint, split string, query string, output int, context array<string>"
    df = make_df(schema, [(9, 1, "train", "How many?", 4, [" a ", "b"])])
    assert collect_tuples(fields.standardise(df)) == [
        (9, 1, "train", 0, "How many?", "4", "a\nb")
    ]


def test_shuffled_rows_are_sorted_by_position_across_files(
    spark, awkward_tables, store
):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    row_count = datasets.shuffle_positions(session, awkward_tables, store.path).count()
    files = sorted(Path(store.path).rglob("*.parquet"))
    assert len(files) > 1
    assert [
        pos for path in files for pos in pq.read_table(path)["row_position"].to_pylist()
    ] == [*range(row_count)]


def test_written_answers_preserve_non_ascii_text(spark, awkward_tables, store):
    initial_count = handover.answers_roundtrip(
        spark, awkward_tables, store.path
    ).count()
    assert (
        handover.answers_roundtrip(spark, awkward_tables, store.path).count()
        == initial_count
    )
    content = "".join(
        path.read_text(encoding="utf-8")
        for path in Path(store.latest().path).rglob("*.json")
    )
    assert "gr\xfcn" in content and "\N{WRENCH}" in content
