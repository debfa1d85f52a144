"""A merge-on-read table with one current row per key, supporting upserts on plain Parquet."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from evalframe.sources.store import Commit, Store

PRECEDENCE = "_precedence"

_MERGED_PREFIX = "merged-level-"


class KeyedTable:
    """A table where upserts append only the incoming rows and reads keep the highest-precedence row per key.

    ``precedence`` is a bigint expression over the row. If omitted, the latest upsert takes precedence. Every
    ``merge_after`` commits at the same level are compacted into one commit at the next level. Reads therefore
    open few commits, and a row is rewritten only a logarithmic number of times.

    This suits keys that arrive in any order. For lookups by key, use a ``RangeTable``.
    """

    def __init__(
        self,
        store: Store,
        schema: str,
        key: Sequence[str],
        precedence: Column | None = None,
        merge_after: int = 8,
    ) -> None:
        if merge_after < 2:
            raise ValueError("a merge needs at least two commits")
        self._store = store
        self._stored_schema = StructType.fromDDL(f"{schema}, {PRECEDENCE} bigint")
        self._key = list(key)
        self._precedence = precedence
        self._merge_after = merge_after
        # Cached commit list. After its first commit, this instance is the sole writer and needn't relist the folder.
        self._own_view: list[Commit] | None = None

    def upsert(self, df: DataFrame, batch_name: str) -> DataFrame:
        """Upsert a batch and return its stored rows. Idempotent: an already committed ``batch_name`` is not reapplied.

        Without a precedence expression, keys must be unique within the batch.
        """
        if batch_name.startswith(_MERGED_PREFIX):
            raise ValueError(
                f"batch names that start with {_MERGED_PREFIX!r} are reserved"
            )
        commits = self._commits()
        existing_commits = [commit for commit in commits if commit.name == batch_name]
        if existing_commits:
            return self._stored(existing_commits)

        def build_updates(commit: Commit) -> DataFrame:
            if self._precedence is None:
                return df.withColumn(PRECEDENCE, F.lit(commit.number).cast("bigint"))
            return deduplicate_by_precedence(
                df.withColumn(PRECEDENCE, self._precedence), self._key
            )

        return self._stored(
            self._append(self._merge_full_levels(commits), batch_name, build_updates)[
                -1:
            ]
        )

    def read(self) -> DataFrame:
        """Return the current row for each key."""
        commits = _active_commits(self._commits())
        df = self._stored(commits)
        return (
            deduplicate_by_precedence(df, self._key) if len(commits) > 1 else df
        ).drop(PRECEDENCE)

    def _commits(self) -> list[Commit]:
        return self._own_view or self._store.commits()

    def _append(
        self,
        commits: list[Commit],
        name: str,
        build_rows: Callable[[Commit], DataFrame],
    ) -> list[Commit]:
        # Invalidate the cache first: a failed write leaves an orphaned folder that only a fresh listing can detect.
        after, self._own_view = self._own_view and commits[-1], None
        with self._store.commit(name, after) as commit:
            commit.write("rows", build_rows(commit).sortWithinPartitions(*self._key))
        self._own_view = [*commits, commit]
        return self._own_view

    def _merge_full_levels(self, commits: list[Commit]) -> list[Commit]:
        candidates = _active_commits(commits)[-self._merge_after :]
        if len(candidates) < self._merge_after or _compaction_level(
            candidates[0]
        ) != _compaction_level(candidates[-1]):
            return commits
        compacted_df = deduplicate_by_precedence(
            self._stored(candidates), self._key
        ).orderBy(*self._key)
        return self._merge_full_levels(
            self._append(
                commits,
                f"{_MERGED_PREFIX}{_compaction_level(candidates[-1]) + 1}",
                lambda _: compacted_df,
            )
        )

    def _stored(self, commits: Sequence[Commit]) -> DataFrame:
        return self._store.read_log("rows", self._stored_schema, commits=commits)


def deduplicate_by_precedence(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return the highest-precedence row for each key."""
    aggregations = [
        F.max_by(name, PRECEDENCE).alias(name) for name in df.columns if name not in key
    ]
    return df.groupBy(*key).agg(*aggregations).select(*df.columns)


def _compaction_level(commit: Commit) -> int:
    return (
        int(commit.name.removeprefix(_MERGED_PREFIX))
        if commit.name.startswith(_MERGED_PREFIX)
        else 0
    )


def _active_commits(commits: Sequence[Commit]) -> list[Commit]:
    """Return the commits to read. A compacted commit supersedes the lower-level commits immediately before it."""
    active: list[Commit] = []
    for commit in commits:
        while active and _compaction_level(active[-1]) < _compaction_level(commit):
            active.pop()
        active.append(commit)
    return active
