"""Tests for the quarantine tables and other side outputs that queries write alongside their results."""

import json
import logging
from pathlib import Path

import pytest

from evalframe.plans import equivalent_sql, scores, scoring
from evalframe.plans.catalog import QUERIES
from tests.support import assert_matches_sql, records


def shared_sql(name):
    return equivalent_sql(f"shared/{name}")


SIDE_OUTPUTS = {
    "resolve_fields": (
        "unusable_splits",
        f"""SELECT dataset_id, split, columns_found FROM ({equivalent_sql("resolve_fields")})
            JOIN ({equivalent_sql("split_counts")}) USING (dataset_id, split) WHERE NOT usable""",
    ),
    "to_messages": (
        "quarantined_rows",
        """SELECT row_id, dataset_id, split, question, answer,
                  if(question IS NULL, 'no_question', 'no_answer') AS reason
           FROM qa_rows WHERE split IN ('train', 'validation') AND question || answer IS NULL""",
    ),
    "answers_read": (
        "unreadable_files",
        f"SELECT archive_id, file_name FROM {shared_sql('documents')} WHERE doc IS NULL AND file_name LIKE '%_answers%'",
    ),
    "summary_explode": (
        "unreadable_files",
        f"SELECT archive_id, file_name FROM {shared_sql('documents')} WHERE doc IS NULL AND file_name LIKE '%_scores%'",
    ),
    "generate_batch": (
        "quarantined_cases",
        f"SELECT run_id, idx, status FROM ({equivalent_sql('build_prompt')}) WHERE status <> 'ok'",
    ),
    "metric_delta": (
        "baseline_only",
        f"""SELECT run_id, metric, avg_score AS base_avg, pass_rate AS base_pass_rate
            FROM ({equivalent_sql("metric_summary")}) ANTI JOIN {shared_sql("metric_deltas")} USING (run_id, metric)
            WHERE stage = 'base'""",
    ),
}


@pytest.mark.parametrize("name", SIDE_OUTPUTS)
def test_side_output_matches_sql(spark, awkward_tables, store, name):
    table, statement = SIDE_OUTPUTS[name]
    QUERIES[name](spark, awkward_tables, store.path)
    assert assert_matches_sql(store.latest().read(table), statement, awkward_tables)


def test_checkpoint_read_reports_invalid_lines_as_skipped(spark, awkward_tables, store):
    def is_valid_entry(line):
        try:
            return "NaN" not in line and type(json.loads(line)["idx"]) is int
        except (ValueError, TypeError):
            return False

    scoring.checkpoint_read(spark, awkward_tables, store.path)
    lines = records(spark.read.parquet(f"{awkward_tables}/checkpoint_lines.parquet"))
    skipped_ids = {
        row["line_id"] for row in records(store.latest().read("skipped_lines"))
    }
    assert skipped_ids == {
        row["line_id"] for row in lines if not is_valid_entry(row["line"])
    }


def test_only_quarantined_replies_keep_their_raw_text(spark, awkward_tables, store):
    QUERIES["validate_json"](spark, awkward_tables, store.path)
    valid, rejected = [
        records(store.latest().read(f"replies/route={name}"))
        for name in ("valid", "quarantine")
    ]
    assert {(row["status"], row["reply"]) for row in valid} == {("valid", None)}
    assert {row["status"] for row in rejected} == {
        "no_payload",
        "bad_json",
        "bad_shape",
    }
    assert all(row["reply"] is not None for row in rejected)


def test_run_summary_writes_rounded_metrics_and_sorted_cases(
    spark, awkward_tables, store
):
    def read_documents(table):
        files = sorted(Path(store.latest().path, table).glob("*.json"))
        return [
            json.loads(line) for path in files for line in path.read_text().splitlines()
        ]

    summaries = {
        row["run_id"]: row
        for row in records(scores.run_summary(spark, awkward_tables, store.path))
    }
    assert sorted(
        document["run_id"] for document in read_documents("summaries")
    ) == sorted(summaries)
    for document in read_documents("summaries"):
        assert document["metrics"] == {
            item["metric"]: {
                name: round(item[name], 4) for name in ("avg_score", "pass_rate", "n")
            }
            for item in summaries[document["run_id"]]["metrics"]
        }
    case_keys = [
        (case["run_id"], case["idx"]) for case in read_documents("case_scores")
    ]
    assert case_keys and case_keys == sorted(set(case_keys))


def test_generate_batch_logs_one_smoke_test_case(spark, awkward_tables, caplog):
    with caplog.at_level(logging.INFO, "evalframe"):
        scoring.generate_batch(spark, awkward_tables)
    (log_record,) = [
        record for record in caplog.records if record.name.startswith("evalframe")
    ]
    assert len(log_record.args) == 3 and all(
        len(preview or "") <= 150 for preview in log_record.args
    )
