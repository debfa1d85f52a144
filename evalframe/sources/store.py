"""Output folders with atomic commits.

Every write goes to a new numbered subfolder, which is committed by creating an empty marker file next to it::

    reports/00000001-result/<table>/part-*
    reports/00000001-result.committed

A log is read across all commits; a result is read from the latest one, so a rerun replaces it. Nothing
is overwritten or deleted, so an interrupted job leaves the previous state intact, even on object stores.
Each folder supports only one writer at a time.
"""

import hashlib
import re
from collections.abc import Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from evalframe.sources.folders import create_empty_file, list_names
from evalframe.sources.scratch import PARQUET_CODEC, scratch_folder

Schema = StructType | str

_WRITE_OPTIONS = {
    "json": {"ignoreNullFields": "false"},
    "parquet": {"compression": PARQUET_CODEC},
}
_COMMIT_MARKER = ".committed"
_RESETS_FOLDER = "fresh_starts"
_COMMIT_NAME = re.compile(r"[\w-]+")
_COMMIT_FOLDER = re.compile(rf"(\d{{8}})-({_COMMIT_NAME.pattern})")


@dataclass(frozen=True)
class Commit:
    """A subfolder of a store whose tables become visible atomically."""

    spark: SparkSession
    path: str
    number: int
    name: str

    @property
    def folder(self) -> str:
        """The path relative to the store."""
        return self.path.rpartition("/")[2]

    def write(
        self,
        table: str,
        df: DataFrame,
        file_format: str = "parquet",
        partition_by: Sequence[str] = (),
        compression: str | None = None,
    ) -> DataFrame:
        """Write a table and read it back. JSON is written as UTF-8 JSON Lines, including null fields."""
        options = _WRITE_OPTIONS.get(file_format, {}) | (
            {"compression": compression} if compression else {}
        )
        df.write.save(
            f"{self.path}/{table}",
            file_format,
            partitionBy=list(partition_by),
            **options,
        )
        return self.read(table, df.schema, file_format)

    def write_all(
        self, tables: Mapping[str, DataFrame], file_format: str = "parquet"
    ) -> dict[str, DataFrame]:
        """Write independent tables concurrently, so that small ones don't leave the cluster idle."""
        with ThreadPoolExecutor(len(tables)) as pool:
            futures = {
                table: pool.submit(
                    inheritable_thread_target(self.spark)(self.write),
                    table,
                    df,
                    file_format,
                )
                for table, df in tables.items()
            }
        return {table: future.result() for table, future in futures.items()}

    def read(
        self, table: str, schema: Schema | None = None, file_format: str = "parquet"
    ) -> DataFrame:
        return _load(self.spark, [f"{self.path}/{table}"], schema, file_format)

    def tables(self) -> list[str]:
        return list_names(self.spark, self.path)


class Store:
    """A folder of commits. The path defaults to a new folder in the shared scratch space."""

    def __init__(self, spark: SparkSession, path: str | None = None) -> None:
        self.spark = spark
        self.path = path or scratch_folder(spark, "output")

    def __truediv__(self, subfolder: str) -> "Store":
        return Store(self.spark, f"{self.path}/{subfolder}")

    def __contains__(self, name: str) -> bool:
        return any(commit.name == name for commit in self.commits())

    def commits(self) -> list[Commit]:
        """Return the completed commits, oldest first."""
        names = list_names(self.spark, self.path)
        return self._parse(
            [
                name.removesuffix(_COMMIT_MARKER)
                for name in names
                if name.endswith(_COMMIT_MARKER)
            ]
        )

    def latest(self) -> Commit:
        commits = self.commits()
        if not commits:
            raise FileNotFoundError(f"nothing has been committed to {self.path}")
        return commits[-1]

    @contextmanager
    def commit(
        self, name: str = "result", after: Commit | None = None
    ) -> Iterator[Commit]:
        """Open a commit that becomes visible when the block exits without an error.

        A writer can pass the commit it has just completed as ``after`` to avoid listing the folder.
        """
        if not _COMMIT_NAME.fullmatch(name):
            raise ValueError(
                f"a commit name may hold letters, digits, '_' and '-' only: {name!r}"
            )
        started_commits = (
            [after] if after else self._parse(list_names(self.spark, self.path))
        )
        number = started_commits[-1].number + 1 if started_commits else 1
        commit = Commit(self.spark, f"{self.path}/{number:08d}-{name}", number, name)
        yield commit
        create_empty_file(self.spark, commit.path + _COMMIT_MARKER)

    def mark(self, name: str) -> Commit:
        """Record an event as an empty commit."""
        with self.commit(name) as commit:
            return commit

    def pin(self, **settings: object) -> None:
        """Pin the settings that the store's contents depend on, so that resuming with different ones fails."""
        fingerprint = hashlib.sha256(
            repr(sorted(settings.items())).encode()
        ).hexdigest()[:16]
        settings_store = self / "settings"
        if not settings_store.commits():
            settings_store.mark(fingerprint)
        elif fingerprint not in settings_store:
            names = ", ".join(settings)
            raise ValueError(
                f"{self.path} was begun with other values of {names}; start afresh or in a new folder"
            )

    def since_fresh_start(self, reset: bool = False) -> "Store":
        """Return the store that a job resumes from. ``reset`` starts an empty one, which later calls reuse."""
        resets_store = self / _RESETS_FOLDER
        if reset:
            resets_store.mark(f"after-{len(self.commits())}")
        resets = resets_store.commits()
        return Store(self.spark, resets[-1].path) if resets else self

    def commits_since_fresh_start(self) -> list[Commit]:
        resets = (self / _RESETS_FOLDER).commits()
        return self.commits()[
            int(resets[-1].name.removeprefix("after-")) if resets else 0 :
        ]

    def write_all(
        self, tables: Mapping[str, DataFrame], file_format: str = "parquet"
    ) -> dict[str, DataFrame]:
        """Commit independent tables atomically and read them back."""
        with self.commit() as commit:
            return commit.write_all(tables, file_format)

    def write(
        self,
        table: str,
        df: DataFrame,
        file_format: str = "parquet",
        partition_by: Sequence[str] = (),
    ) -> DataFrame:
        """Commit a single table and read it back."""
        with self.commit() as commit:
            return commit.write(table, df, file_format, partition_by)

    def read_log(
        self,
        table: str,
        schema: Schema | None = None,
        file_format: str = "parquet",
        commits: Sequence[Commit] | None = None,
        **options: str,
    ) -> DataFrame:
        """Read a table across all commits, or the given ones. A schema is required if there are no commits."""
        commits = self.commits() if commits is None else commits
        if not commits and schema is None:
            raise FileNotFoundError(f"nothing has been committed to {self.path}")
        return _load(
            self.spark,
            [f"{commit.path}/{table}" for commit in commits],
            schema,
            file_format,
            **options,
        )

    def read_folders(self, folders: Sequence[str], schema: Schema) -> DataFrame:
        """Read only the given Parquet folders, whose paths are relative to the store."""
        return _load(
            self.spark,
            [f"{self.path}/{folder}" for folder in folders],
            schema,
            "parquet",
        )

    def _parse(self, names: Sequence[str]) -> list[Commit]:
        matches = filter(None, map(_COMMIT_FOLDER.match, names))
        return [
            Commit(self.spark, f"{self.path}/{match[0]}", int(match[1]), match[2])
            for match in matches
        ]


def commit_number() -> Column:
    """Return the source commit number for each row of ``Store.read_log``."""
    return F.regexp_extract(
        "_metadata.file_path", r"/(\d{8})-[^/]+/[^/]+/[^/]+$", 1
    ).cast("int")


def _load(
    spark: SparkSession,
    paths: list[str],
    schema: Schema | None,
    file_format: str,
    **options: str,
) -> DataFrame:
    if not paths:
        return spark.createDataFrame([], schema).limit(0)
    options |= {"mode": "FAILFAST"} if file_format == "json" else {}
    return spark.read.load(paths, file_format, schema, **options)
