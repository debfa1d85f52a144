"""Write baselines as archive directories in the format that ``archives`` reads."""

import itertools
import json
from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from evalframe.functions.numbers import floor_div
from evalframe.functions.text import PREVIEW_LENGTH
from evalframe.operators.batches import repartition_by_key
from evalframe.sources.archives import (
    ANSWER_TEXT_FIELDS,
    ANSWERS_FILE,
    BASE_SUMMARY_FILE,
)
from evalframe.sources.folders import create_empty_file, to_uri
from evalframe.sources.scratch import materialise, temporary_path
from evalframe.sources.task_files import copy_into, create_file

PART_CASES = 2**14

_INDENT = "  "
_SLICE_ROWS = 128


def write_archives(
    summaries: DataFrame,
    cases: DataFrame,
    output_dir: str,
    cases_per_part: int = PART_CASES,
) -> None:
    """Write one subdirectory per ``run_id`` in ``summaries``, containing its answers file and baseline summary.

    ``cases`` must include the text fields, both context columns, a ``scores`` list and a ``position`` less than the
    run's ``n_samples``. Cases are serialised in parallel, in parts of ``cases_per_part`` rows. Single-part runs are
    written directly to the target. Parts of larger runs are staged in the scratch directory, then concatenated in
    order into one JSON document with a plain byte copy. Task retries are idempotent: they rewrite the same files.
    """
    spark = summaries.sparkSession
    target_uri = to_uri(spark, output_dir)
    staging_uri = to_uri(spark, temporary_path(spark))

    def write_parts(rows: Iterator[dict]) -> None:
        for (run_id, part), part_rows in itertools.groupby(
            rows, lambda row: (row["run_id"], row["part"])
        ):
            header = next(part_rows)
            part_uri = (
                f"{target_uri}/{run_id}"
                if header["n_parts"] == 1
                else f"{staging_uri}/{run_id}/{part}"
            )
            _write_part(part_uri, header, part_rows)

    def concat_parts(files: Iterator[dict]) -> None:
        for file in files:
            with create_file(
                f"{target_uri}/{file['run_id']}/{file['name']}"
            ) as output_file:
                for part in range(file["n_parts"]):
                    copy_into(
                        output_file,
                        f"{staging_uri}/{file['run_id']}/{part}/{file['name']}",
                    )

    summary = F.to_json(F.struct(*summaries.drop("run_id").columns)).alias("summary")
    runs = materialise(
        summaries.select(
            "run_id",
            summary,
            F.ceil(F.col("n_samples") / cases_per_part).alias("n_parts"),
        )
    )
    headers = runs.withColumn(
        "part", F.explode(F.sequence(F.lit(0), F.col("n_parts") - 1))
    )
    archive_rows = cases.withColumn(
        "part", floor_div("position", cases_per_part)
    ).unionByName(headers, allowMissingColumns=True)
    # Header rows have a null position, so they sort before the cases in their part.
    _write_partitions(
        repartition_by_key(archive_rows, "run_id", "part").sortWithinPartitions(
            "run_id", "part", "position"
        ),
        write_parts,
    )
    file_names = F.explode(F.lit([ANSWERS_FILE, BASE_SUMMARY_FILE])).alias("name")
    _write_partitions(
        repartition_by_key(
            runs.filter("n_parts > 1").select("run_id", "n_parts", file_names),
            "run_id",
            "name",
        ),
        concat_parts,
    )
    create_empty_file(spark, f"{output_dir}/_SUCCESS")


def _write_partitions(
    df: DataFrame, write_rows: Callable[[Iterator[dict]], None]
) -> None:
    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        slices = (
            batch.slice(start, _SLICE_ROWS)
            for batch in batches
            for start in range(0, len(batch), _SLICE_ROWS)
        )
        write_rows(row for batch_slice in slices for row in batch_slice.to_pylist())
        return iter(())

    df.mapInArrow(write_partition, "run_id bigint").write.save(
        format="noop", mode="append"
    )


def _write_part(part_uri: str, header: dict, cases: Iterable[dict]) -> None:
    with create_file(f"{part_uri}/{ANSWERS_FILE}") as answers_file, create_file(
        f"{part_uri}/{BASE_SUMMARY_FILE}"
    ) as summary_file:
        if header["part"] == 0:
            answers_file.write(b"[")
            summary_file.write(
                _to_indented_json({**json.loads(header["summary"]), "per_case": []}, 0)
                .lstrip()
                .removesuffix(b"]\n}")
            )
        for case in cases:
            context = (
                case["context"]
                if case["context_list"] is None
                else case["context_list"]
            )
            answer = {
                **{name: case[name] for name in ANSWER_TEXT_FIELDS},
                "context": context,
            }
            scores_by_metric = {
                item["metric"]: item["score"] for item in case["scores"]
            }
            idx, question = case["position"], (case["question"] or "")[:PREVIEW_LENGTH]
            separator = b"," if idx else b""
            answers_file.write(separator + _to_indented_json(answer, 1))
            summary_file.write(
                separator
                + _to_indented_json(
                    {"idx": idx, "question": question, "scores": scores_by_metric}, 2
                )
            )
        if header["part"] == header["n_parts"] - 1:
            answers_file.write(b"\n]\n")
            summary_file.write(f"\n{_INDENT}]\n}}\n".encode())


def _to_indented_json(value: dict, depth: int) -> bytes:
    text = "\n" + json.dumps(value, indent=_INDENT, ensure_ascii=False, allow_nan=False)
    return text.replace("\n", "\n" + _INDENT * depth).encode()
