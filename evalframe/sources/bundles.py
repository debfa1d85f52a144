"""Read and write bundles: standard ZIP files, ``<folder>/<archive_id>/<bundle>.zip``, that package a stage's files.

Each member is a row with inline ``content``. Members too large to inline have an ``address`` instead and are streamed.
"""

import itertools
import shutil
import uuid
import zipfile
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from evalframe.operators.batches import repartition_by_key
from evalframe.sources.archives import extract_archive_id
from evalframe.sources.folders import to_uri
from evalframe.sources.json_pieces import MAX_INLINE_BYTES
from evalframe.sources.scratch import materialise, temporary_path
from evalframe.sources.task_files import copy_into, create_file, open_file

_SIZES_SCHEMA = "archive_id bigint, bundle string, n_members bigint, n_bytes bigint, zip_bytes bigint"
_MEMBERS_SCHEMA = "path string, member string, n_bytes bigint, content binary, address string, problem string"


def write_bundles(members: DataFrame, folder: str) -> DataFrame:
    """Write one ZIP file per ``archive_id`` and ``bundle``, and return the uncompressed and compressed sizes.

    Members are sorted by name and stored with a fixed timestamp, so the output is deterministic, even across task
    retries. Members are deduplicated by name, keeping an arbitrary row.
    """
    output_uri = to_uri(members.sparkSession, folder)
    schema = to_arrow_schema(StructType.fromDDL(_SIZES_SCHEMA))

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in batch.to_pylist())
        sizes = []
        for (archive_id, bundle), files in itertools.groupby(
            rows, lambda row: (row["archive_id"], row["bundle"])
        ):
            zip_stats = _write_zip(f"{output_uri}/{archive_id}/{bundle}.zip", files)
            sizes.append({"archive_id": archive_id, "bundle": bundle, **zip_stats})
        yield pa.RecordBatch.from_pylist(sizes, schema)

    partitioned = repartition_by_key(
        members.withColumn("content", F.col("content").cast("binary")),
        "archive_id",
        "bundle",
    )
    return materialise(
        partitioned.sortWithinPartitions("archive_id", "bundle", "member").mapInArrow(
            write_partition, _SIZES_SCHEMA
        )
    )


def read_bundles(
    spark: SparkSession, folder: str, max_inline_bytes: int = MAX_INLINE_BYTES
) -> DataFrame:
    """Read one row per bundle ``member`` with its ``n_bytes``, extracting those over ``max_inline_bytes`` to scratch.

    A ZIP file that has any corruption or is not in an archive folder produces a single row with its ``path``
    and ``problem``.
    """
    scratch_uri = to_uri(spark, temporary_path(spark))
    schema = to_arrow_schema(StructType.fromDDL(_MEMBERS_SCHEMA))

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for file in (row for batch in batches for row in batch.to_pylist()):
            rows = (
                _extract_zip(file["path"], scratch_uri, max_inline_bytes)
                if file["placed"]
                else [{"problem": "in no archive"}]
            )
            yield pa.RecordBatch.from_pylist(
                [{"path": file["path"], **row} for row in rows], schema
            )

    # Use the file listing because a scan would silently skip empty files.
    input_files = spark.read.load(
        folder, "binaryFile", pathGlobFilter="*.zip", recursiveFileLookup=True
    ).inputFiles()
    paths = spark.createDataFrame(
        pa.table({"path": pa.array(input_files, pa.string())})
    )
    archive_id = extract_archive_id(spark, folder, "path")
    rows = repartition_by_key(
        paths.withColumn("placed", archive_id.isNotNull()), "path"
    ).mapInArrow(read_partition, _MEMBERS_SCHEMA)
    bundle = F.regexp_extract("path", r"([^/]*)\.zip$", 1)
    text = F.col("content").cast("string")
    return materialise(
        rows.withColumns({"archive_id": archive_id, "bundle": bundle, "content": text})
    )


def _write_zip(uri: str, members: Iterable[dict]) -> dict:
    with create_file(uri) as file:
        with zipfile.ZipFile(file, "w") as bundle:
            for name, group in itertools.groupby(
                members, lambda member: member["member"]
            ):
                member, entry = next(group), zipfile.ZipInfo(name)
                entry.compress_type, is_large = (
                    zipfile.ZIP_DEFLATED,
                    member["content"] is None,
                )
                with bundle.open(entry, "w", force_zip64=is_large) as entry_stream:
                    if is_large:
                        copy_into(entry_stream, member["address"])
                    else:
                        entry_stream.write(member["content"])
        sizes = [entry.file_size for entry in bundle.infolist()]
        return {
            "n_members": len(sizes),
            "n_bytes": sum(sizes),
            "zip_bytes": file.tell(),
        }


def _extract_zip(uri: str, scratch_uri: str, max_inline_bytes: int) -> list[dict]:
    def extract_member(bundle: zipfile.ZipFile, entry: zipfile.ZipInfo) -> dict:
        row = {"member": entry.filename, "n_bytes": entry.file_size}
        if entry.file_size <= max_inline_bytes:
            return row | {"content": bundle.read(entry)}
        # Use a random name instead of the member's name to prevent path traversal.
        extracted_uri = f"{scratch_uri}/{uuid.uuid4().hex}"
        with bundle.open(entry) as source, create_file(extracted_uri) as target:
            shutil.copyfileobj(source, target)
        return row | {"address": extracted_uri}

    with open_file(uri) as file:
        try:
            bundle = zipfile.ZipFile(file)
            entries = {
                entry.filename: entry
                for entry in bundle.infolist()
                if not entry.is_dir()
            }
            return [extract_member(bundle, entry) for entry in entries.values()]
        # Catch broadly: each codec raises its own exception types, and a corrupt header may specify any codec.
        except Exception as error:
            return [{"problem": ascii(error)}]
