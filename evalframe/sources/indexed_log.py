"""A log that records each commit's min/max key, so that lookups can skip commits that cannot match.

A commit's index file merges in the most recent index files that are no larger than itself and links to the one before
those. The ranges of ``n`` commits are thus read from about ``log n`` files, and each is rewritten about as many times.
"""

import bisect
import json
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from evalframe.sources.folders import read_text, write_text
from evalframe.sources.key_ranges import Key, find_range_index
from evalframe.sources.store import Commit, Schema, Store

_INDEX_FILE = "key_ranges.json"


@dataclass(frozen=True)
class IndexedLog:
    """A single ``table`` spanning a store's commits. The ``key`` columns must be non-null integers or strings.

    Narrower key ranges make data skipping more effective, so partition batches by key range rather than by hash.
    """

    store: Store
    table: str
    key: Sequence[str]
    schema: Schema
    file_format: str = "parquet"
    compression: str | None = None

    def append(self, df: DataFrame, after: Commit | None = None) -> Commit:
        with self.store.commit(after=after) as commit:
            self.write(commit, df, after)
        return commit

    def write(
        self, commit: Commit, df: DataFrame, after: Commit | None = None
    ) -> DataFrame:
        """Write the table and its index to an open commit, and return the rows read back from storage."""
        written_df = commit.write(
            self.table, df, self.file_format, compression=self.compression
        )
        key = F.struct(*self.key)
        index = {
            "ranges": [
                [commit.number, *written_df.agg(F.min(key), F.max(key)).first()]
            ],
            "earlier": None,
        }
        for folder, ranges in self._index_files(
            [after] if after else self.store.commits()
        ):
            if len(ranges) > len(index["ranges"]):
                index["earlier"] = folder
                break
            index["ranges"] += ranges
        write_text(self.store.spark, f"{commit.path}/{_INDEX_FILE}", json.dumps(index))
        return written_df

    def read(self, commits: Sequence[Commit] | None = None) -> DataFrame:
        return self.store.read_log(self.table, self.schema, self.file_format, commits)

    def lookup(self, lookup_keys: DataFrame) -> DataFrame:
        """Read all rows from the commits that may contain a lookup key. Other commits are skipped."""
        return self.read(self.commits_for(lookup_keys))

    def commits_for(self, lookup_keys: DataFrame) -> list[Commit]:
        """Return the commits whose key range contains a lookup key, plus any unindexed commits."""
        commits = self.store.commits()
        ranges = self._ranges(commits)
        lower_bounds = sorted({bounds[0] for bounds in ranges.values() if bounds})
        key = F.struct(*self.key)
        key_type = lookup_keys.select(*self.key).schema
        # One key per lower bound is enough: a range matches iff it contains the smallest key at or above that bound.
        min_keys_df = lookup_keys.groupBy(
            find_range_index(key, key_type, lower_bounds).alias("passed")
        ).agg(F.min(key))
        min_keys = (
            sorted(tuple(min_key) for _, min_key in min_keys_df.collect())
            if lower_bounds
            else []
        )

        def contains_lookup_key(bounds: tuple[Key, Key] | None) -> bool:
            return bounds is not None and bisect.bisect_left(
                min_keys, bounds[0]
            ) < bisect.bisect_right(min_keys, bounds[1])

        return [
            commit
            for commit in commits
            if commit.number not in ranges or contains_lookup_key(ranges[commit.number])
        ]

    def ranges(self) -> list[tuple[Key, Key]]:
        """Return the min and max key of each non-empty indexed commit, sorted by key."""
        return sorted(filter(None, self._ranges(self.store.commits()).values()))

    def _ranges(self, commits: Sequence[Commit]) -> dict[int, tuple[Key, Key] | None]:
        entries = (
            entry for _, ranges in self._index_files(commits) for entry in ranges
        )
        return {
            number: min_key and (tuple(min_key), tuple(max_key))
            for number, min_key, max_key in entries
        }

    def _index_files(self, commits: Sequence[Commit]) -> Iterator[tuple[str, list]]:
        """Yield the folder and key ranges of each file in the last commit's index chain, newest first."""
        folder = (
            commits[-1].folder
            if commits and _INDEX_FILE in commits[-1].tables()
            else None
        )
        while folder:
            index = json.loads(
                read_text(self.store.spark, f"{self.store.path}/{folder}/{_INDEX_FILE}")
            )
            yield folder, index["ranges"]
            folder = index["earlier"]
