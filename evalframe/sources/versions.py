"""Table and folder fingerprints that link stored results to their inputs."""

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from evalframe.functions import ColumnOrName
from evalframe.sources.folders import qualify_path, has_glob_match

ID_PLACEHOLDER = "{id}"

_ABSOLUTE_PATH = re.compile(r"/|(?!https?:)\w+:/")


def table_version(rows: DataFrame) -> str:
    """Return an order-independent fingerprint of the rows."""
    null_flags = [F.isnull(name) for name in rows.columns]
    n_rows, checksum = rows.agg(
        F.count("*"), _hash_sum(*rows.columns, *null_flags)
    ).first()
    return f"{n_rows}-rows-{int(checksum or 0) % 2**64:016x}"


def folder_versions(spark: SparkSession, template: str) -> DataFrame:
    """Return the ``id`` and ``version`` of each folder or file matching the template, where ``{id}`` is an integer.

    A version hashes the paths, sizes and modification times of all files under the path, without opening them. The
    result is empty if the template has no ``{id}`` or is not an absolute path (e.g. the name of a served adapter).
    """
    glob_path = template.replace(ID_PLACEHOLDER, "*")
    if (
        ID_PLACEHOLDER not in template
        or not _ABSOLUTE_PATH.match(template)
        or not has_glob_match(spark, glob_path)
    ):
        return spark.createDataFrame([], "id bigint, version string").limit(0)
    prefix, *rest = map(re.escape, qualify_path(spark, template).split(ID_PLACEHOLDER))
    id_regex = f"^{prefix}(?<id>-?[0-9]+)" + r"\k<id>".join(rest) + "(?:/|$)"
    files_df = spark.read.load(glob_path, "binaryFile", recursiveFileLookup=True)
    files_by_id = files_df.groupBy(
        F.regexp_extract("path", id_regex, 1).try_cast("bigint").alias("id")
    )
    return files_by_id.agg(
        _hash_sum("path", "length", "modificationTime").cast("string").alias("version")
    ).dropna()


def _hash_sum(*columns: ColumnOrName) -> Column:
    """Sum the row hashes. XOR is unsuitable because duplicate rows would cancel out."""
    return F.sum(F.xxhash64(*columns).cast("decimal(38)"))
