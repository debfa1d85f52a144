"""File operations that PySpark doesn't expose, for any file system that Spark supports."""

import uuid
from contextlib import closing

from pyspark.sql import SparkSession


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names in a folder, or an empty list if it doesn't exist."""
    file_system, path = _resolve_hadoop_path(spark, folder)
    statuses = file_system.listStatus(path) if file_system.exists(path) else []
    if not statuses:
        return []
    # Fetch all paths as one string, "{parent/a,parent/b}", since thousands of Py4J calls would take seconds.
    paths = getattr(spark._jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths(statuses)
    listing = getattr(spark._jvm, "org.apache.commons.lang3.ArrayUtils").toString(paths)
    return sorted(
        entry[:-1]
        for entry in listing.split(f"{paths[0].getParent()}".rstrip("/") + "/")[1:]
    )


def has_glob_match(spark: SparkSession, pattern: str) -> bool:
    """Return whether a glob pattern matches any file or folder."""
    file_system, path = _resolve_hadoop_path(spark, pattern)
    return bool(file_system.globStatus(path))


def create_empty_file(spark: SparkSession, location: str) -> None:
    write_text(spark, location, "")


def write_text(spark: SparkSession, location: str, text: str) -> None:
    """Write a small text file. Fails if the file already exists."""
    file_system, path = _resolve_hadoop_path(spark, location)
    with closing(file_system.create(path, False)) as file:
        file.write(text.encode())


def read_text(spark: SparkSession, location: str) -> str:
    file_system, path = _resolve_hadoop_path(spark, location)
    with closing(file_system.open(path)) as file:
        return bytes(file.readAllBytes()).decode()


def create_temporary_folder(spark: SparkSession, parent: str) -> str:
    """Create a uniquely named folder that is deleted on application exit. ``parent`` is left in place."""
    location = f"{parent}/temporary-{uuid.uuid4().hex}"
    file_system, path = _resolve_hadoop_path(spark, location)
    file_system.mkdirs(path)
    file_system.deleteOnExit(path)
    return location


def qualify_path(spark: SparkSession, location: str) -> str:
    """Return the fully qualified path, in the form that Spark uses to report file paths."""
    file_system, path = _resolve_hadoop_path(spark, location)
    return file_system.makeQualified(path).toString()


def to_uri(spark: SparkSession, location: str) -> str:
    """Convert a location to an absolute URI that resolves consistently across machines and libraries."""
    file_system, path = _resolve_hadoop_path(spark, location)
    return file_system.makeQualified(path).toUri().toASCIIString()


def _resolve_hadoop_path(spark: SparkSession, location: str) -> tuple:
    path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(location)
    return path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()), path
