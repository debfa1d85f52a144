"""Split large JSON files into chunks that can be parsed in parallel, regardless of formatting.

A task that starts mid-file knows neither its nesting depth nor whether it is inside a string, so it scans its byte
range for both starting states. Cumulative sums over a few per-range statistics then determine each range's actual
starting state and depth. No heuristics are involved.

Files are split just before an object that is an element of the main array. With a synthetic prefix and suffix, each
chunk is a standalone JSON document, and the file is a single valid JSON value if and only if every chunk is.
"""

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from evalframe.operators.batches import repartition_by_key
from evalframe.sources.task_files import read_range

# Maximum size for inlining a file in a row when it is only copied, not parsed.
MAX_INLINE_BYTES = 2**25
# Parsing needs about ten times the input size in memory, in each of an executor's Python workers.
CHUNK_BYTES = 2**22

# outcomes[0] assumes that the range starts outside a string, and outcomes[1] that it starts inside one.
_SCAN_SCHEMA = "n_quotes bigint, outcomes array<struct<depth_change bigint, cut_depth bigint, cut bigint>>"
_NEXT_OBJECT = re.compile(rb",[ \t\n\r]*+\{")
_IS_STRUCTURAL_BYTE = np.isin(np.arange(256), list(b'"[]{}'))
_DEPTH_CHANGE = np.array(
    [(byte in b"[{") - (byte in b"]}") for byte in range(256)], np.int8
)
_LOOKBACK_BYTES = 4096


def split_files(files: DataFrame, chunk_bytes: int = CHUNK_BYTES) -> DataFrame:
    """Explode each file into one row per chunk, with the chunk's ``start`` and ``end`` byte offsets.

    Input rows have an ``address``, a ``length`` and a ``member``: the top-level field that holds the array, or null
    if the file itself is the array. Chunks are about ``chunk_bytes`` in size, but array elements are never split.
    """
    scan_type = StructType.fromDDL(_SCAN_SCHEMA)
    arrow_type = to_arrow_type(scan_type)

    def scan_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scan_results = [
                _scan_byte_range(row["address"], row["start"], row["size"])
                for row in batch.to_pylist()
            ]
            yield batch.append_column("survey", pa.array(scan_results, arrow_type))

    ranges = files.withColumn(
        "start",
        F.explode(F.sequence(F.lit(0), F.col("length") - 1, F.lit(chunk_bytes))),
    )
    ranges = ranges.withColumn(
        "size", F.least(F.col("length") - F.col("start"), F.lit(chunk_bytes))
    )
    schema = StructType([*ranges.schema]).add("survey", scan_type)
    file_window = Window.partitionBy("address").orderBy("start")

    def sum_preceding(name: str) -> Column:
        return F.coalesce(
            F.sum(name).over(file_window.rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        )

    item_depth = 1 + F.col("member").isNotNull().cast("int")
    is_item_boundary = (
        sum_preceding("outcome.depth_change") + F.col("outcome.cut_depth") == item_depth
    )
    chunks = (
        repartition_by_key(ranges, "address", "start")
        .mapInArrow(scan_partition, schema)
        .withColumn(
            "outcome", F.col("survey.outcomes")[sum_preceding("survey.n_quotes") % 2]
        )
        .withColumn(
            "start",
            F.when(F.col("start") == 0, 0).when(is_item_boundary, F.col("outcome.cut")),
        )
        .where(F.col("start").isNotNull())
        .select(
            *files.columns,
            "start",
            F.coalesce(F.lead("start").over(file_window), "length").alias("end"),
        )
    )
    return repartition_by_key(chunks, "address", "start")


def piece_text(piece: dict) -> str:
    """Read a ``split_files`` chunk as standalone JSON. All but a file's last chunk end with the placeholder item 0."""
    opening, closing = (
        ("[", "0]") if piece["member"] is None else (f'{{"{piece["member"]}":[', "0]}")
    )
    prefix = opening if piece["start"] else ""
    suffix = closing if piece["end"] < piece["length"] else ""
    content = read_range(
        piece["address"], piece["start"], piece["end"] - piece["start"]
    )
    return b"".join([prefix.encode(), content, suffix.encode()]).decode()


def _scan_byte_range(uri: str, start: int, size: int) -> dict:
    """Return a byte range's quote count, plus its depth change and candidate split point for each starting state.

    Of the objects that follow a comma, only the shallowest can be elements of the file's main array.
    """
    escape_offset = _count_preceding_backslashes(uri, start) % 2
    content = read_range(uri, start - escape_offset, size + escape_offset)
    content = content.replace(b"\\\\", b"__").replace(b'\\"', b"__")[escape_offset:]
    data = np.frombuffer(content, np.uint8)
    token_offsets = np.flatnonzero(_IS_STRUCTURAL_BYTE[data])
    is_quote = data[token_offsets] == ord('"')
    object_indices = np.searchsorted(
        token_offsets, [match.end() - 1 for match in _NEXT_OBJECT.finditer(content)]
    )
    outcomes = []
    for starts_in_string in (False, True):
        outside_string = np.logical_xor.accumulate(is_quote) == starts_in_string
        depth_changes = _DEPTH_CHANGE[data[token_offsets]] * outside_string
        outcome = {"depth_change": int(depth_changes.sum())}
        if len(candidates := object_indices[outside_string[object_indices]]):
            depths = np.cumsum(depth_changes)[candidates] - 1
            outcome |= {
                "cut_depth": int(depths.min()),
                "cut": start + int(token_offsets[candidates[depths.argmin()]]),
            }
        outcomes.append(outcome)
    return {"n_quotes": int(is_quote.sum()), "outcomes": outcomes}


def _count_preceding_backslashes(uri: str, end: int) -> int:
    start = end
    while size := min(start, _LOOKBACK_BYTES):
        stripped_size = len(read_range(uri, start - size, size).rstrip(b"\\"))
        start -= size - stripped_size
        if stripped_size:
            break
    return end - start
