"""Intermediate tables, kept in the shared folder that ``spark.checkpoint.dir`` names."""

import functools
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

from evalframe.session import is_local
from evalframe.sources.folders import create_temporary_folder

# Compresses text and hex digests much better than Spark's default, Snappy.
PARQUET_CODEC = "zstd"

_session_folder = functools.cache(create_temporary_folder)


def scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique path that is accessible to every executor."""
    return f"{_shared_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


def temporary_path(spark: SparkSession) -> str:
    """Like ``scratch_folder``, but the contents are deleted when the application ends."""
    return f"{_session_folder(spark, _shared_folder(spark))}/{uuid.uuid4().hex}"


def materialise(
    df: DataFrame, *partition_by: str, file_rows: int | None = None
) -> DataFrame:
    """Write a DataFrame to temporary Parquet files and read it back. ``file_rows`` optionally caps the rows per file.

    Unlike a cache, the copy survives executor loss. It is kept until the application ends.
    """
    spark = df.sparkSession
    path = temporary_path(spark)
    if partition_by:
        # Rebalance to avoid writing a small file per task in every partition.
        df = df.hint("rebalance", *partition_by)
    options = {"maxRecordsPerFile": file_rows} if file_rows else {}
    df.write.options(**options).parquet(
        path, partitionBy=list(partition_by), compression=PARQUET_CODEC
    )
    return spark.read.schema(df.schema).parquet(path)


def _shared_folder(spark: SparkSession) -> str:
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not is_local(spark):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    return _session_folder(spark, f"file://{tempfile.gettempdir()}")
