"""Read the checkpoint log of a scoring pass: JSON Lines with one entry per completed case."""

import logging
import re

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from evalframe.functions.strict_json import (
    INTEGER,
    SCORE,
    STRING,
    MapShape,
    StructShape,
    diagnose_json,
    with_json,
)
from evalframe.settings import CASE_KEY
from evalframe.sources.folders import list_names

logger = logging.getLogger(__name__)

ENTRY_SCHEMA = "run_id bigint, idx bigint, question string, scores map<string,double>"
_ENTRY_JSON_SCHEMA = StructShape(idx=INTEGER, question=STRING, scores=MapShape(SCORE))


def read_log_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read ``<folder>/<run_id>.jsonl`` files as a ``checkpoint_lines`` table.

    A line's id is the byte offset of its file block plus its row number within the block. This preserves
    line order regardless of how many tasks read the file. Files that aren't named after a run id are
    skipped with a warning.
    """
    for name in list_names(spark, folder):
        if name.endswith(".jsonl") and not re.fullmatch(
            r"-?\d{1,19}", name.partition(".")[0]
        ):
            logger.warning(
                "%s/%s is not named by a run id and is passed over", folder, name
            )
    run_id = F.substring_index("_metadata.file_name", ".", 1).try_cast("bigint")
    lines = (
        spark.read.text(folder, pathGlobFilter="*.jsonl")
        .filter(run_id.isNotNull())
        .select(
            run_id.alias("run_id"),
            F.col("_metadata.file_block_start").alias("block_start"),
            F.monotonically_increasing_id().alias("read_order"),
            F.col("value").alias("line"),
        )
    )
    row_in_block = F.row_number().over(
        Window.partitionBy("run_id", "block_start").orderBy("read_order")
    )
    return lines.select(
        (F.col("block_start") + row_in_block).alias("line_id"), "run_id", "line"
    )


def parse_lines(lines: DataFrame) -> DataFrame:
    """Add ``idx``, ``question`` and ``scores`` to raw log lines; ``idx`` is null for invalid entries.

    A valid entry is exactly one JSON object with an integer ``idx``. Its scores are the numbers and booleans
    in its ``scores`` object, sorted by metric.
    """
    valid_scores = F.filter(
        "_json.value.scores", lambda member: member["value"].isNotNull()
    )
    scores = F.coalesce(F.sort_array(valid_scores), F.array()).cast(
        "array<struct<metric:string,score:double>>"
    )
    fields = {
        "idx": F.col("_json.value.idx"),
        "question": F.col("_json.value.question"),
        "scores": scores,
    }
    return (
        with_json(lines, "_json", "line", _ENTRY_JSON_SCHEMA)
        .withColumns(fields)
        .drop("_json")
    )


def skipped_lines(parsed_lines: DataFrame) -> DataFrame:
    """Return the lines that are not valid entries, with the error type (``fault``) and its ``position``.

    'cut' (truncated) suggests a crash, and 'trailing' suggests a missing newline or a concurrent writer. The other
    types are 'blank', 'syntax' and 'no_idx' (valid JSON without an integer ``idx``), which has no position.
    """
    skipped = parsed_lines.filter(F.col("idx").isNull()).withColumn(
        "found", diagnose_json("line")
    )
    error_type = F.coalesce("found.kind", F.lit("no_idx")).alias("fault")
    return skipped.select("run_id", "line_id", "line", error_type, "found.position")


def deduplicate_entries(parsed_lines: DataFrame) -> DataFrame:
    """Return the earliest valid entry for each case."""
    return (
        parsed_lines.filter(F.col("idx").isNotNull())
        .groupBy(*CASE_KEY)
        .agg(
            F.min("line_id").alias("line_id"),
            F.min_by("question", "line_id").alias("question"),
            F.min_by("scores", "line_id").alias("scores"),
        )
    )


def read_entries(lines: DataFrame) -> DataFrame:
    """Return the completed cases and their scores, skipping corrupt and duplicate log lines."""
    return deduplicate_entries(parse_lines(lines))
