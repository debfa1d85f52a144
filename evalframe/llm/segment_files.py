"""Binary files written directly by tasks, for formats that have no Spark writer (see ``task_files``).

Each task writes one file of independently readable segments and returns one manifest row per segment. Spark
commits those rows once per task, so the manifest is the source of truth: a failed or retried attempt can leave an
orphan file, but the manifest never references a duplicate or partially written one.
"""

import uuid
from collections.abc import Iterable, Iterator
from itertools import chain

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from evalframe.session import fixed_task_count
from evalframe.sources.folders import to_uri
from evalframe.sources.store import Commit
from evalframe.sources.task_files import create_file, read_range

MANIFEST = "manifest"
# ``segment`` increases monotonically across and within the partitions of the write stage.
MANIFEST_SCHEMA = "segment bigint, file string, offset bigint, length bigint"


def get_files_dir(commit: Commit) -> str:
    return to_uri(commit.spark, f"{commit.path}/files")


def write_segments(
    output_dir: str, suffix: str, segments: Iterable[tuple[bytes, dict]]
) -> Iterator[pa.RecordBatch]:
    """Write this task's file and yield its manifest rows, including the integer stats passed with each segment."""
    segments = iter(segments)
    if (first := next(segments, None)) is None:
        return
    partition_id = TaskContext.get().partitionId()
    name = f"part-{partition_id:07d}-{uuid.uuid4().hex}{suffix}"
    rows = []
    with create_file(f"{output_dir}/{name}") as file:
        for segment_id, (content, stats) in enumerate(
            chain([first], segments), partition_id << 32
        ):
            rows.append(
                {
                    "segment": segment_id,
                    "file": name,
                    "offset": file.tell(),
                    "length": len(content),
                    **stats,
                }
            )
            file.write(content)
    schema = pa.schema(
        {column: pa.string() if column == "file" else pa.int64() for column in rows[0]}
    )
    yield pa.RecordBatch.from_pylist(rows, schema)


def list_segments(commit: Commit) -> DataFrame:
    """Return the commit's manifest with each segment's ``path``, repartitioned for parallel reads."""
    path = F.concat(F.lit(f"{get_files_dir(commit)}/"), "file")
    return (
        commit.read(MANIFEST)
        .withColumn("path", path)
        .repartition(fixed_task_count(commit.spark))
    )


def read_segments(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[dict, bytes]]:
    """Yield each manifest row from ``list_segments`` together with its segment's bytes."""
    for batch in batches:
        for row in batch.to_pylist():
            yield row, read_range(row["path"], row["offset"], row["length"])
